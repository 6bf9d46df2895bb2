"""Match names against a table of wildcard patterns without a cross join.

Each pattern is indexed by one blocking key that every match must contain: its literal prefix or one of its n-grams,
whichever is shared by the fewest other patterns. An equi-join then pairs the pattern only with names that have that
key. A pattern with no literal characters is indexed by the empty prefix and is compared with every name.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_prepend,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    flatten,
    greatest,
    left,
    lit,
    max_by,
    posexplode,
    rlike,
    rtrim,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from plantlake.functions.stored_patterns import (
    like_to_regex,
    literal_parts,
    escape_char_classes,
)
from plantlake.operators.ranking import top_per_group
from plantlake.sources.checkpoints import materialize

_NGRAM_LENGTH = 8


def _key(text: Column, is_prefix: bool) -> Column:
    return struct(lit(is_prefix).alias("is_beginning"), text.alias("text"))


def _ngram_keys(text: Column, length: Column) -> Column:
    positions = sequence(lit(1), greatest(lit(1), F.length(text) - length + 1))
    return transform(
        positions, lambda position: _key(substring(text, position, length), False)
    )


def _index_patterns(patterns: DataFrame, pattern: Column) -> DataFrame:
    """Return each pattern row as an ``_entry`` struct, with its ``_regex`` and blocking ``_key``."""
    literals = literal_parts("_pattern")
    non_prefix_literals = F.filter(
        literals, lambda literal, index: (index > 0) & (literal != "")
    )
    ngram_keys = flatten(
        transform(
            non_prefix_literals,
            lambda literal: _ngram_keys(literal, lit(_NGRAM_LENGTH)),
        )
    )
    entries = patterns.select(
        pattern.alias("_pattern"), struct(*patterns.columns).alias("_entry")
    ).dropna()
    candidate_keys = entries.withColumn(
        "_key",
        explode(array_distinct(array_prepend(ngram_keys, _key(literals[0], True)))),
    )
    with_key_counts = candidate_keys.withColumn(
        "count", count("*").over(Window.partitionBy("_key"))
    )
    key_priority = [
        col("_key.text") == "",
        "count",
        desc("_key.is_beginning"),
        -F.length("_key.text"),
        "_key",
    ]
    best_keys = top_per_group(with_key_counts, ["_entry"], key_priority, 1, "_rank")
    return materialize(
        best_keys.select("_entry", like_to_regex("_pattern").alias("_regex"), "_key")
    )


def join_candidate_patterns(
    names: DataFrame,
    name_column: str,
    patterns: DataFrame,
    pattern_column: str,
    bracket_classes: bool = False,
) -> DataFrame:
    """Join each row of ``names`` to every distinct pattern ``_entry`` indexed by one of its blocking keys.

    Keys with no indexed pattern produce a null entry, so every name has a row with key position ``_place`` 0.
    """
    pattern_index = _index_patterns(
        patterns,
        col(pattern_column) if bracket_classes else escape_char_classes(pattern_column),
    )
    key_type_filters = [col("_key.is_beginning"), ~col("_key.is_beginning")]
    key_lengths = pattern_index.agg(
        array(
            *(
                collect_set(when(condition, F.length("_key.text")))
                for condition in key_type_filters
            )
        )
    ).scalar()
    prefix_keys = transform(
        array_append(col("_lengths")[0], 0),
        lambda length: _key(left(name_column, length), True),
    )
    ngram_keys = flatten(
        transform(
            col("_lengths")[1], lambda length: _ngram_keys(col(name_column), length)
        )
    )
    with_lengths = names.withColumn("_lengths", key_lengths)
    keys = posexplode(array_distinct(concat(prefix_keys, ngram_keys))).alias(
        "_place", "_key"
    )
    return (
        with_lengths.select(*names.columns, keys)
        .join(pattern_index, "_key", "left")
        .drop("_key")
    )


def matching_patterns(
    names: DataFrame,
    name_column: str,
    patterns: DataFrame,
    pattern_column: str,
    bracket_classes: bool = False,
) -> DataFrame:
    """Join each row of ``names`` to every distinct ``_entry`` whose pattern matches. Nulls never match."""
    candidates = join_candidate_patterns(
        names, name_column, patterns, pattern_column, bracket_classes
    )
    return candidates.filter(rlike(name_column, "_regex")).drop("_regex", "_place")


def match_best_pattern(
    names: DataFrame,
    name_column: str,
    patterns: DataFrame,
    pattern_column: str,
    bracket_classes: bool = False,
) -> DataFrame:
    """Add the best matching pattern's columns and a ``matching_patterns`` count to each row of ``names``.

    The longest pattern wins, ignoring trailing spaces; ties go to the lexicographically greatest. Unmatched
    names get nulls. Names must be unique in ``names``.
    """
    specificity = struct(
        F.length(rtrim(col("_entry")[pattern_column])),
        col("_entry")[pattern_column],
        "_entry",
    )
    return (
        join_candidate_patterns(
            names, name_column, patterns, pattern_column, bracket_classes
        )
        .withColumn("_entry", when(rlike(name_column, "_regex"), col("_entry")))
        .filter("_entry IS NOT NULL OR _place = 0")
        .groupBy(*names.columns)
        .agg(
            max_by("_entry", specificity).alias("_best"),
            count("_entry").alias("matching_patterns"),
        )
        .select(*names.columns, "_best.*", "matching_patterns")
    )
