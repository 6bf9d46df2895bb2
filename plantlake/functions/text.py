"""Helpers for parsing values from free text. Malformed input returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    instr,
    lit,
    nullif,
    substring,
    substring_index,
    trim,
    when,
)

from plantlake.functions import ColumnOrName, as_column

# A cast alone would also accept 'NaN', '1d', '2026-1-5' or a timestamp with a time zone.
_NUMBER_REGEX = r"\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})? *\z"
_MINUTE_TIMESTAMP_REGEX = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d"


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def before(text: ColumnOrName, separator: str) -> Column:
    """Return the substring before the first separator, or the entire text if there is none."""
    return substring_index(text, separator, 1)


def substring_after_last(text: ColumnOrName, separator: str) -> Column:
    """Return the substring after the last separator, or the entire text if there is none."""
    return substring_index(text, separator, -1)


def between(text: ColumnOrName, open_delim: str, close_delim: str) -> Column:
    """Return the substring between the first occurrences of two delimiters, or null unless both appear in order."""
    open_pos = instr(text, open_delim)
    close_pos = instr(text, close_delim)
    start = open_pos + len(open_delim)
    return when(
        (open_pos > 0) & (close_pos >= start), substring(text, start, close_pos - start)
    )


def parse_number(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a numeric string, ignoring surrounding spaces. Decimal types are rounded half up."""
    text = as_column(text)
    return when(text.rlike(_NUMBER_REGEX), text.try_cast(data_type))


def parse_timestamp(text: ColumnOrName, *, with_seconds: bool) -> Column:
    """Strictly parse a timestamp as ``yyyy-MM-dd HH:mm``, or ``yyyy-MM-dd HH:mm:ss`` if ``with_seconds`` is set."""
    text = as_column(text)
    format_regex = _MINUTE_TIMESTAMP_REGEX + (r":\d\d\z" if with_seconds else r"\z")
    return when(text.rlike(format_regex), text.try_cast("timestamp_ntz"))
