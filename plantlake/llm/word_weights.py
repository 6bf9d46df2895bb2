"""Per-word log-odds weights learnt from labelled examples and aggregated into dense features for tree models.

With bag-of-words features, a tree needs one split per word. A single split on the strongest weight replaces them.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    from_json,
    lit,
    log,
    lower,
    map_from_arrays,
    regexp_extract_all,
    right,
    transform,
    try_element_at,
)

from plantlake.llm.columns import let

# Words are keyed by the hash of their suffix, so that "dbpassword" matches "password" and "apikey" matches "key".
_SUFFIX_LENGTHS = (6, 5, 4, 3)
_MIN_EXAMPLES = 5


def _hash_word_suffix(word: Column, suffix_length: int = _SUFFIX_LENGTHS[0]) -> Column:
    return F.hash(right(word, lit(suffix_length)))


def extract_words(text: Column) -> Column:
    """Tokenize text into lowercase runs of ASCII letters, splitting camel case."""
    return transform(
        regexp_extract_all(text, lit("[A-Z]+(?![a-z])|[A-Z]?[a-z]+"), 0),
        lambda word: lower(word),
    )


@dataclass(frozen=True)
class WordWeights:
    """The log odds of a positive label for each hashed word, relative to the baseline over all examples."""

    by_hash: Mapping[int, float] = field(default_factory=dict)

    def of(self, words: Column, min_suffix_length: int = _SUFFIX_LENGTHS[-1]) -> Column:
        """Look up each word's weight, falling back to its longest known suffix and then to 0."""
        hashes = from_json(lit(json.dumps(list(self.by_hash))), "array<int>")
        weights = from_json(
            lit(json.dumps(list(self.by_hash.values()))), "array<double>"
        )
        weight_map = map_from_arrays(hashes, weights)
        suffix_lengths = [n for n in _SUFFIX_LENGTHS if n >= min_suffix_length]
        return transform(
            words,
            lambda word: coalesce(
                *(weight_map[_hash_word_suffix(word, n)] for n in suffix_lengths),
                lit(0.0)
            ),
        )

    def features(
        self, words: Column, min_suffix_length: int = _SUFFIX_LENGTHS[-1]
    ) -> Column:
        """Return the maximum, minimum, last and total word weight, or zeros if there are no words."""

        def aggregate_weights(weights: Column) -> Column:
            total = aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
            stats = (
                array_max(weights),
                array_min(weights),
                try_element_at(weights, lit(-1)),
                total,
            )
            return array(*(coalesce(stat, lit(0.0)) for stat in stats))

        return let(self.of(words, min_suffix_length), aggregate_weights)


def fit_word_weights(
    examples_df: DataFrame, words: Column, label_col: str, max_words: int
) -> WordWeights:
    """Fit weights for the ``max_words`` most frequent words against a boolean label. Rare words are ignored."""
    log_odds = log((count_if(label_col) + 1) / (count_if(~col(label_col)) + 1))
    hashes_df = examples_df.select(
        label_col,
        explode(array_distinct(transform(words, lambda word: _hash_word_suffix(word)))),
    )
    stats_df = hashes_df.groupBy("col").agg(log_odds, count("*").alias("examples"))
    top_words = (
        stats_df.filter(col("examples") >= _MIN_EXAMPLES)
        .orderBy(desc("examples"), "col")
        .take(max_words)
    )
    (base_log_odds,) = examples_df.agg(log_odds).first()
    return WordWeights(
        {
            word_hash: round(word_log_odds - base_log_odds, 2)
            for word_hash, word_log_odds, _ in top_words
        }
    )
