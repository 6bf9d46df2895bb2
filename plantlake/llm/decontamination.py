"""Detect benchmark questions and answers in training documents.

All word windows of the normalised benchmark texts are compiled into one Aho-Corasick automaton, which scans each
normalised document once regardless of the number of windows. Matches are mapped back to offsets in the original text.
Documents are neither shuffled nor exploded into n-grams.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from plantlake.functions.logic import total
from plantlake.llm.columns import text_or_empty, unique_column_name, expand_struct
from plantlake.llm.tasks import annotate
from plantlake.operators.joins import join_lookup

WORD_REGEX = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Safe to apply to raw UTF-8: every byte of a non-ASCII character counts as part of a word.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if re.match(WORD_REGEX, chr(byte)) else ord(" ")
    for byte in bytes(range(256)).lower()
)
_SPAN_TYPE = pa.struct(
    {name: pa.int64() for name in ("first_word", "end_word", "start", "end")}
)
_MATCHES_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


def _join_with_boundaries(words: Sequence[bytes]) -> str:
    """Join and pad words with single spaces so that only whole words match, decoding one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


class _OverlapScanner:
    def __init__(self, items: Sequence[tuple[str | None, str]], window: int) -> None:
        item_ids_by_pattern = defaultdict(set)
        for item_id, text in items:
            words = text.encode().translate(_BYTE_NORMALIZATION_TABLE).split()
            for start in range(max(1, len(words) - window + 1) if words else 0):
                item_ids_by_pattern[
                    _join_with_boundaries(words[start : start + window])
                ].add(item_id)
        self._item_ids = [
            tuple(item_ids - {None}) for item_ids in item_ids_by_pattern.values()
        ]
        self._lengths = [pattern.count(" ") - 1 for pattern in item_ids_by_pattern]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(item_ids_by_pattern):
            self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(self._scan, texts.cast(pa.binary()).to_pylist()), _MATCHES_TYPE
        )

    def _occurrences(self, normalised: str) -> Iterator[tuple[int, int]]:
        """Yield the pattern id and exclusive end word index of each match, ordered by end position."""
        n_words, offset = 0, 0
        for last_space, pattern_id in (
            self._automaton.iter(normalised) if self._lengths else ()
        ):
            n_words = n_words + normalised.count(" ", offset, last_space)
            offset = last_space
            yield pattern_id, n_words

    def _scan(self, text: bytes) -> tuple[int, list[tuple], list[str]]:
        normalised = text.translate(_BYTE_NORMALIZATION_TABLE)
        words = normalised.split()
        pattern_ids, word_ranges = set(), []
        for pattern_id, end in self._occurrences(_join_with_boundaries(words)):
            pattern_ids.add(pattern_id)
            first = end - self._lengths[pattern_id]
            while word_ranges and word_ranges[-1][1] >= first:
                first = min(first, word_ranges.pop()[0])
            word_ranges.append((first, end))
        # Normalisation preserves character positions, so these offsets also apply to the original text.
        word_offsets = (
            [
                word.span()
                for word in re.finditer("[^ ]+", normalised.decode(errors="replace"))
            ]
            if word_ranges
            else []
        )
        spans = [
            (first, end, word_offsets[first][0], word_offsets[end - 1][1])
            for first, end in word_ranges
        ]
        return (
            len(words),
            spans,
            sorted(
                {
                    item_id
                    for pattern_id in pattern_ids
                    for item_id in self._item_ids[pattern_id]
                }
            ),
        )


def _merge_spans(spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField(
            "end_word", greatest(last["end_word"], span["end_word"])
        )
        extended = extended.withField("end", greatest(last["end"], span["end"]))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(span["first_word"] <= last["end_word"], merged).otherwise(
            array_append(acc, span)
        )

    return aggregate(array_sort(spans), F.slice(spans, 1, 0), add_span)


def _merge_scan_results(
    scanned: DataFrame, text: str, other_scans: DataFrame
) -> DataFrame:
    """Merge in the matches from the other benchmark shards, joining on a hash of the text."""
    digest_col = unique_column_name(scanned, "digest")
    extra_col = unique_column_name(scanned, "more")
    hits = other_scans.filter(size("spans") > 0).select(
        sha2("text", 256).alias(digest_col), "spans", "item_ids"
    )
    agg_exprs = [
        flatten(collect_list(name)).alias(name) for name in ("spans", "item_ids")
    ]
    hits = hits.distinct().groupBy(digest_col).agg(struct(*agg_exprs).alias(extra_col))
    joined = join_lookup(
        scanned.withColumn(digest_col, sha2(text_or_empty(text), 256)), hits, digest_col
    )
    merged_columns = {
        "spans": coalesce(
            _merge_spans(concat("spans", col(extra_col)["spans"])), "spans"
        ),
        "item_ids": coalesce(
            array_sort(array_union("item_ids", col(extra_col)["item_ids"])), "item_ids"
        ),
    }
    return joined.withColumns(merged_columns).drop(digest_col, extra_col)


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    automaton_bytes: int = 1 << 20,
) -> DataFrame:
    """Find where each document contains ``window`` consecutive words of a benchmark item, or all of a shorter item.

    ``item_texts`` names the benchmark's text columns, such as question and answer. Words are the matches of
    ``WORD_REGEX`` after lower-casing A-Z. Adds ``n_words``; ``n_hit``, the number of words in any match; ``spans``,
    the runs of matched words as zero-based, half-open ranges of words (``first_word``, ``end_word``) and of code points
    in the original text (``start``, ``end``); and ``item_ids``, the ids of the matched items as sorted strings.

    Null and empty texts, in either input, have no words and match nothing. Items that share a window are all
    reported, and duplicate items are reported once. Items with a null id still match but are omitted from ``item_ids``.

    An automaton uses about 500 bytes of memory per benchmark byte. A benchmark larger than ``automaton_bytes``
    is split into shards of about that size, each scanned separately; the result is the same.
    """
    texts = explode(array(*item_texts)).alias("text")
    items = (
        benchmark.select(col(item_id).cast("string").alias("item_id"), texts)
        .filter("text != ''")
        .distinct()
    )
    n_shards = items.agg(total(octet_length("text"))).first()[0] // automaton_bytes + 1

    def scan_shard(df: DataFrame, column: str, shard: int) -> DataFrame:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        ).collect()
        return annotate(
            df,
            column,
            partial(_OverlapScanner, list(map(tuple, shard_items)), window),
            _MATCHES_TYPE,
        )

    scanned = scan_shard(documents, text, 0)
    if n_shards > 1:
        other_scans = (
            scan_shard(documents.select(col(text).alias("text")), "text", shard)
            for shard in range(1, n_shards)
        )
        scanned = _merge_scan_results(
            scanned, text, reduce(DataFrame.union, other_scans)
        )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return expand_struct(scanned, struct(n_hit.alias("n_hit")))
