"""Helpers for adding an operator's output columns to a DataFrame with arbitrary existing column names."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, inline, lit, transform


def explode_structs(df: DataFrame, structs: Column) -> DataFrame:
    """Explode an array of structs into one row each, with the fields replacing any columns of the same name."""
    fields = inline(structs)
    replaced_names = {name.lower() for name in df.select(fields).columns}
    passthrough_names = [
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in replaced_names
    ]
    return df.select(*(f"`{name}`" for name in passthrough_names), fields)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any columns of the same name.

    The struct is unpacked by a generator, so Spark evaluates it only once regardless of how its fields are used later.
    """
    return explode_structs(df, array(struct))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark doesn't eliminate common subexpressions in lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def text_or_empty(column: str | Column) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(column, lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
