import random
import re
from itertools import groupby

import numpy as np
import pytest

from plantlake.llm import jobs
from plantlake.llm.inputs import DOCUMENTS
from plantlake.llm.periodic_runs import (
    RunRules,
    find_periodic_runs,
    find_minimizers,
    find_runs_per_text,
)
from plantlake.llm.words import lengths_to_offsets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_handles_edge_case_tables,
    generate_random_words,
    apply_to_texts,
    read_table_rows,
)
from tests.support import get_physical_plan


def brute_force_runs(words, min_repeats=4, min_words=6):
    """Return ``(start, length, period)`` for every periodic run by comparing words at every lag."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.flatnonzero(word_ids[period:] == word_ids[:-period]).tolist()
        for _, group in groupby(
            enumerate(matches if len(matches) >= period else ()),
            lambda pair: pair[1] - pair[0],
        ):
            (_, start), *rest = group
            if (length := len(rest) + 1 + period) >= max(
                min_words, min_repeats * period
            ):
                periods.setdefault((start, length), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def brute_force(text):
    """Return the text's periodic runs and the text with each run collapsed to its first period."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = brute_force_runs(words)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return runs, " ".join(word for i, word in enumerate(words) if i not in dropped)


def outcome(row):
    return list(map(tuple, row.runs)), row.collapsed


def generate_nested_repeats(rng, depth):
    if not depth:
        return rng.choices(range(3), k=rng.randrange(1, 4))
    unit = generate_nested_repeats(rng, depth - 1) + generate_nested_repeats(
        rng, rng.randrange(depth)
    )
    return (unit * 6)[
        : rng.choice([1, 3, 4, 4, 5]) * len(unit) + rng.randrange(-1, 2)
    ] + generate_nested_repeats(rng, 0)


def runs_of(sequences, rules):
    runs_per_text = find_runs_per_text(
        np.concatenate(sequences).astype(np.int32),
        lengths_to_offsets(list(map(len, sequences))),
        rules,
    )
    return [[tuple(run.values()) for run in runs] for runs in runs_per_text.to_pylist()]


@pytest.mark.parametrize("width", [1, 2, 16])
def test_minimizers_match_sliding_window_minima(width):
    hashes = np.random.default_rng(width).integers(0, 40, 500).astype(np.uint64)
    windows = [range(start, start + width) for start in range(len(hashes) - width + 1)]
    expected = {
        i for window in windows for i in window if hashes[i] == min(hashes[window])
    }
    assert set(find_minimizers(hashes, width)) == expected


@pytest.mark.parametrize(
    "rules",
    [RunRules(), RunRules(scanned_lags=1), RunRules(3, 1, 2), RunRules(5, 40, 4)],
)
def test_nested_and_overlapping_runs_match_brute_force(rules):
    rng, fibonacci, thue_morse = (
        random.Random(12),
        [0],
        [i.bit_count() % 2 for i in range(1024)],
    )
    while len(fibonacci) < 900:
        fibonacci = [
            word for symbol in fibonacci for word in ([0] if symbol else [0, 1])
        ]
    sequences = [
        [],
        fibonacci,
        thue_morse * 4,
        [0] * 300,
        [0] * 5,
        [],
        *(generate_nested_repeats(rng, n % 4) for n in range(400)),
    ]
    expected = [
        brute_force_runs(words, rules.min_repeats, rules.min_words)
        for words in sequences
    ]
    assert runs_of(sequences, rules) == expected and any(
        run[2] > 64 for runs in expected for run in runs
    )


def test_detects_every_period_at_four_repeats_but_not_one_word_short():
    periods = range(2, 300)
    sequences = [[1000] * (period % 3) + list(range(period)) * 4 for period in periods]
    assert runs_of(sequences, RunRules()) == [
        [(period % 3, 4 * period, period)] for period in periods
    ]
    assert not any(runs_of([words[:-1] for words in sequences], RunRules()))


def test_edge_case_texts_match_brute_force(frame):
    texts = [
        None,
        "",
        "a a a a a",
        "a\ta\na\ra\va\fa ",
        "a A a A a A a A b",
        "x y " * 7,
        *EDGE_CASE_TEXTS,
    ]
    texts.append("start " + "la la la la la la hey " * 4 + "la la")
    assert list(map(outcome, apply_to_texts(frame, find_periodic_runs, texts))) == list(
        map(brute_force, texts)
    )


def test_long_texts_and_periods_are_not_truncated(frame):
    passage = " ".join(generate_random_words(70_001, "passage"))
    rows = apply_to_texts(
        frame, find_periodic_runs, ["so " * 1_000_000, f"first {f'{passage} ' * 4}last"]
    )
    assert outcome(rows[0]) == ([(0, 1_000_000, 1)], "so")
    assert outcome(rows[1]) == ([(1, 280_004, 70_001)], f"first {passage} last")


def test_handles_edge_case_tables(frame):
    assert_handles_edge_case_tables(
        frame, find_periodic_runs, value="on and on and on and on and on"
    )


def test_job_matches_brute_force_without_shuffle(spark, tiny_dir):
    result_df = jobs.collapsed_documents(spark, tiny_dir)
    expected = {
        row["doc_id"]: brute_force(row["text"])
        for row in read_table_rows(DOCUMENTS, tiny_dir)
    }
    assert {row.doc_id: outcome(row) for row in result_df.collect()} == expected
    assert "Exchange" not in get_physical_plan(result_df)
