import random
import re

import pytest

from plantlake.llm import jobs
from plantlake.llm.decontamination import WORD_REGEX, find_benchmark_overlap
from tests.llm.support import (
    LONG_TEXT,
    assert_handles_edge_case_tables,
    assert_equals_sql,
    apply_to_texts,
)

ITEM_SCHEMA = "item_id bigint, text string"


def words(text):
    return re.findall(WORD_REGEX, (text or "").encode().lower().decode())


def brute_force_contamination(text, items, ngram_size):
    doc_words = words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words(item_text)
        width = min(ngram_size, len(item_words))
        for start in range(len(doc_words) - width + 1 if width else 0):
            if any(
                doc_words[start : start + width] == item_words[offset : offset + width]
                for offset in range(len(item_words))
            ):
                matched_positions |= set(range(start, start + width))
                matched_ids.add(str(item_id))
    return matched_positions, sorted(matched_ids - {"None"})


@pytest.mark.parametrize("automaton_bytes", [10**6, 150])
def test_overlap_matches_brute_force_with_single_or_multiple_automata(
    frame, automaton_bytes
):
    rng = random.Random(1)

    def generate_text(max_words):
        sampled_words = (
            rng.choice(["a", "A", "ab", "é", "É", "7"])
            for _ in range(rng.randint(2, max_words))
        )
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_"]) for word in sampled_words
        )

    items = [(item_id, generate_text(7)) for item_id in range(22)] + [
        (30, None),
        (31, " ... "),
        (None, generate_text(5)),
    ]
    items += [items[0], (40, items[0][1])]
    texts = [generate_text(40) for _ in range(80)] + [
        None,
        "",
        items[0][1],
        items[0][1],
    ]
    benchmark = frame(ITEM_SCHEMA, items)
    rows = apply_to_texts(
        frame,
        lambda df: find_benchmark_overlap(
            df, benchmark, 4, automaton_bytes=automaton_bytes
        ),
        texts,
    )
    assert len(rows) == len(texts) and sum(row.n_hit > 0 for row in rows) > 40
    for row in rows:
        matched_positions, item_ids = brute_force_contamination(row.text, items, 4)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words(row.text)),
            len(matched_positions),
            item_ids,
        )
        assert [
            position
            for span in row.spans
            for position in range(span.first_word, span.end_word)
        ] == sorted(matched_positions)
        for span in row.spans:
            assert (
                words(row.text[span.start : span.end])
                == words(row.text)[span.first_word : span.end_word]
            )


def test_finds_questions_and_answers_at_original_offsets_in_long_text(frame):
    benchmark = frame(
        "item_id string, question string, answer string",
        [("q1", "What is café?", "A hot drink")],
    )
    text = f"🙂 -- WHAT... is\ncafé!! {LONG_TEXT} (a hot, drink) but not a hot drinker"
    (row,) = apply_to_texts(
        frame,
        lambda df: find_benchmark_overlap(
            df, benchmark, item_texts=["question", "answer"]
        ),
        [text],
    )
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHAT... is\ncafé",
        "a hot, drink",
    ]
    assert (row.n_hit, row.item_ids) == (6, ["q1"])


def test_empty_benchmark_matches_nothing(frame):
    (row,) = apply_to_texts(
        frame,
        lambda df: find_benchmark_overlap(df, frame(ITEM_SCHEMA, [])),
        ["two words"],
    )
    assert (row.n_words, row.n_hit, row.spans, row.item_ids) == (2, 0, [], [])


@pytest.mark.parametrize("automaton_bytes", [100, 8])
def test_handles_edge_case_tables(frame, automaton_bytes):
    benchmark = frame(f"{ITEM_SCHEMA}, spans int", [(1, "some"), (2, "words")])
    assert_handles_edge_case_tables(
        frame,
        lambda df: find_benchmark_overlap(
            df, benchmark, automaton_bytes=automaton_bytes
        ),
    )


def test_job_matches_sql_query(spark, sample_dir):
    assert_equals_sql(
        jobs.benchmark_contamination(spark, sample_dir),
        "benchmark_contamination",
        sample_dir,
    )
