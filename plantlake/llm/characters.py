"""Character statistics of strings as Spark SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    transform,
    try_divide,
)

from plantlake.llm.columns import let


def match_ratio(text: Column, pattern: str) -> Column:
    """Return the fraction of characters covered by matches of a regular expression, or null for an empty string."""
    return 1 - try_divide(F.length(regexp_replace(text, pattern, "")), F.length(text))


def entropy(text: Column) -> Column:
    """Return the Shannon entropy in bits per character. Counts by sorting, so cost is independent of alphabet size."""
    runs = regexp_extract_all(
        array_join(sort_array(split(text, "")), ""), lit(r"(?s)(.)\1*+"), 0
    )
    probabilities = let(
        F.length(text),
        lambda length: transform(runs, lambda run: F.length(run) / length),
    )
    return aggregate(
        probabilities,
        lit(0.0),
        lambda acc, probability: acc - probability * log2(probability),
    )
