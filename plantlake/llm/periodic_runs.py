"""Detect periodic runs (tandem repeats): spans in which a word, line or passage repeats consecutively.

Short periods are found by comparing the word sequence with itself at each lag. Longer periods are found with
minimizers at doubling scales. At scale s, an n-gram has 2s words, and a minimizer is the n-gram with the smallest hash
in a window of s consecutive n-grams. A run with four repeats of a period q, where s < q <= 2s, contains such a window
and its copy q words later. Their minimizers are equal and no n-gram between them matches, so consecutive equal
minimizers identify every such period. Each pair is a seed, which is then extended by comparing the actual words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plantlake.llm.tasks import TextFunction, annotate
from plantlake.llm.words import lengths_to_offsets

_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_RESULT_TYPE = pa.struct({"runs": pa.list_(_RUN_TYPE), "collapsed": pa.string()})
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]


@dataclass(frozen=True)
class RunRules:
    """Settings for periodic run detection.

    Attributes:
        min_repeats: Minimum number of full periods in a run. Must be at least three.
        min_words: Minimum run length in words.
        scanned_lags: Largest period found by direct scan. Must be a power of two. Only affects performance.
    """

    min_repeats: int = 4
    min_words: int = 6
    scanned_lags: int = 16

    def __post_init__(self) -> None:
        if self.min_repeats < 3 or self.scanned_lags.bit_count() != 1:
            raise ValueError(
                "runs need three repeats or more, and scanned_lags must be a power of two"
            )

    def shortest(self, period: int) -> int:
        """Return the minimum length of a run with the given period."""
        return max(self.min_words, self.min_repeats * period)


def _find_runs_by_scan(word_ids: np.ndarray, rules: RunRules) -> Iterator[Run]:
    for lag in range(1, rules.scanned_lags + 1):
        matches = np.concatenate([[False], word_ids[lag:] == word_ids[:-lag], [False]])
        starts, ends = np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2).T
        lengths = ends - starts + lag
        is_run = lengths >= rules.shortest(lag)
        yield from (
            (start, length, lag)
            for start, length in zip(starts[is_run].tolist(), lengths[is_run].tolist())
        )


def _double_ngram_hashes(hashes: np.ndarray, ngram_length: int) -> np.ndarray:
    """Combine n-gram hashes into the hashes of n-grams twice as long."""
    mixed = (
        hashes * _HASH_MULTIPLIER + np.roll(hashes, -ngram_length)
    ) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def _sliding_window_extreme(
    values: np.ndarray, width: int, reducer: np.ufunc
) -> np.ndarray:
    """Return the minimum or maximum of each sliding window. ``width`` must be a power of two."""
    for power in range(width.bit_length() - 1):
        values = reducer(values[: -(1 << power)], values[1 << power :])
    return values


def find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the positions holding the minimum hash of at least one window, including ties."""
    minima = np.pad(_sliding_window_extreme(hashes, width, np.minimum), width - 1)
    return np.flatnonzero(_sliding_window_extreme(minima, width, np.maximum) == hashes)


def _find_seeds(
    hashes: np.ndarray, scale: int, width: int
) -> Iterator[tuple[int, int]]:
    """Return sorted (position, period) pairs for minimizers that next recur at a distance in (scale, 2 * scale]."""
    positions = find_minimizers(hashes, width)
    positions = positions[np.argsort(hashes[positions], kind="stable")]
    starts = positions[:-1]
    periods = np.diff(positions)
    is_seed = (
        (hashes[starts] == hashes[positions[1:]])
        & (scale < periods)
        & (periods <= 2 * scale)
    )
    return iter(sorted(zip(starts[is_seed].tolist(), periods[is_seed].tolist())))


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the longest common prefix length. The sequences must differ before the shorter one ends."""
    offset = 0
    step = 64
    min_length = min(len(left), len(right))
    while not (
        mismatches := left[offset:min_length][:step] != right[offset:min_length][:step]
    ).any():
        offset, step = offset + step, 2 * step
    return offset + int(mismatches.argmax())


def _find_runs_from_seeds(
    word_ids: np.ndarray, text_lengths: np.ndarray, rules: RunRules
) -> Iterator[Run]:
    """Seed and extend runs, skipping texts too short for a scale. ``text_lengths`` holds each word's text length."""
    hashes = word_ids.astype(np.uint64)
    word_indices = np.arange(len(word_ids), dtype=np.int32)
    scale = 1
    while (
        is_long_enough := text_lengths
        > rules.min_repeats * max(scale, rules.scanned_lags)
    ).any():
        if not is_long_enough.all():
            hashes = hashes[is_long_enough]
            word_indices = word_indices[is_long_enough]
            text_lengths = text_lengths[is_long_enough]
        hashes = _double_ngram_hashes(hashes, scale)
        end_by_period = {}
        # A run of only three repeats is too short for a window wider than one n-gram.
        seeds = (
            _find_seeds(hashes, scale, scale if rules.min_repeats > 3 else 1)
            if scale >= rules.scanned_lags
            else ()
        )
        for position, period in seeds:
            if (seed := int(word_indices[position])) + period >= end_by_period.get(
                period, 0
            ):
                start = seed - _common_prefix_length(
                    word_ids[:seed][::-1], word_ids[: seed + period][::-1]
                )
                end = end_by_period[period] = (
                    seed
                    + period
                    + _common_prefix_length(word_ids[seed:], word_ids[seed + period :])
                )
                if end - start >= rules.shortest(period):
                    yield start, end - start, period
        scale *= 2


def find_runs_per_text(
    word_ids: np.ndarray, offsets: np.ndarray, rules: RunRules
) -> pa.ListArray:
    """Return the runs in each text, given a flat array of non-negative word ids and the texts' offsets into it."""
    # Insert a unique sentinel before each text and after the last so that runs cannot cross text boundaries.
    sentinel_positions = offsets + np.arange(len(offsets))
    word_counts = np.diff(offsets)
    delimited_ids = np.insert(word_ids, offsets, -1 - np.arange(len(offsets)))
    text_lengths = np.append(0, np.repeat(word_counts, word_counts + 1))
    all_runs = np.array(
        sorted(
            [
                *_find_runs_by_scan(delimited_ids, rules),
                *_find_runs_from_seeds(delimited_ids, text_lengths, rules),
            ]
        ),
        np.int64,
    )
    # Multiples of a period produce the same span, so deduplicate on (start, length).
    all_runs = all_runs.reshape(-1, 3)[
        np.unique(all_runs.reshape(-1, 3)[:, :2], axis=0, return_index=True)[1]
    ]
    starts, lengths, periods = all_runs[np.lexsort((all_runs[:, 2], all_runs[:, 0]))].T
    relative_starts = (
        starts - sentinel_positions[np.searchsorted(sentinel_positions, starts) - 1] - 1
    )
    runs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], fields=list(_RUN_TYPE)
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, sentinel_positions), runs)


def _find_and_collapse(rules: RunRules, texts: pa.Array) -> pa.Array:
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word)
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    runs = find_runs_per_text(
        words.dictionary_encode().indices.to_numpy(), offsets, rules
    )

    starts, lengths, periods = (field.to_numpy() for field in runs.values.flatten())
    starts = starts + offsets[runs.value_parent_indices().to_numpy()]
    keep_mask = np.ones(len(words), bool)
    for first_repeat, end in zip(
        (starts + periods).tolist(), (starts + lengths).tolist()
    ):
        keep_mask[first_repeat:end] = False
    collapsed = pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
        ),
        " ",
    )
    return pa.StructArray.from_arrays([runs, collapsed], fields=list(_RESULT_TYPE))


def _build_run_finder(rules: RunRules) -> TextFunction:
    return partial(_find_and_collapse, rules)


def find_periodic_runs(
    documents: DataFrame, rules: RunRules = RunRules(), text: str = "text"
) -> DataFrame:
    """Add ``runs``, all periodic runs in the full text, and ``collapsed``, the text with the repeats removed.

    Words are split on ASCII whitespace and compared exactly. Each run is a maximal span with a zero-based word offset
    ``start``, a ``length`` and its smallest ``period``. Runs may overlap or nest, and are sorted by start, then period.
    ``collapsed`` drops every word after the first period of a run and joins the rest with single spaces.
    There are no false positives, and a run is missed only if two nearby n-grams have a 64-bit hash collision.

    Null texts and texts without words have no runs and collapse to an empty string. A text of n words takes
    O(n log^2 n) time regardless of its periods. No shuffle is required.
    """
    return annotate(documents, text, partial(_build_run_finder, rules), _RESULT_TYPE)
