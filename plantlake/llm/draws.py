"""Deterministic random expressions for synthetic training data, seeded only by the row's ``id`` and a ``purpose`` salt."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    elt,
    inline,
    lit,
    pmod,
    sequence,
    split,
    transform,
    xxhash64,
)

from plantlake.functions.logic import case_when

SYLLABLES = [
    consonant + vowel
    for consonant in "b ch d g k l m n p r s st t th v w".split()
    for vowel in "aeiou"
]


def number(purpose: str | Column, upper_bound: int) -> Column:
    """Return a pseudorandom integer in ``[0, upper_bound)``."""
    return pmod(xxhash64("id", lit(purpose)), lit(upper_bound)).cast("int")


def random_choice(purpose: str | Column, options: Sequence[str]) -> Column:
    """Pick one of the given strings at random."""
    return split(lit("\0".join(options)), "\0")[number(purpose, len(options))]


def random_concat(
    parts: Sequence[str],
    min_parts: int,
    max_parts: int,
    separator: str = "",
    purpose: str = "length",
) -> Column:
    """Concatenate between ``min_parts`` and ``max_parts`` strings, sampled from ``parts`` with replacement."""
    positions = sequence(lit(1), min_parts + number(purpose, max_parts - min_parts + 1))
    return array_join(
        transform(
            positions, lambda pos: random_choice(xxhash64(lit(purpose), pos), parts)
        ),
        separator,
    )


def random_column_choice(purpose: str, *options: Column | str) -> Column:
    """Pick one of the given columns or string literals at random."""
    return elt(number(purpose, len(options)) + 1, *map(lit, options))


def with_round_robin_columns(
    df: DataFrame, column_names: Sequence[str], templates: Sequence[tuple]
) -> DataFrame:
    """Return ``id`` and the named columns, filled from ``templates`` in round-robin order by ``id``."""
    structs = [
        F.struct(
            *(lit(value).alias(name) for value, name in zip(template, column_names))
        )
        for template in templates
    ]
    selected = case_when(
        (col("id") % len(templates) == index, struct)
        for index, struct in enumerate(structs)
    )
    return df.select("id", inline(array(selected)))
