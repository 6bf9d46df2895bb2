"""Deterministic hashed keys for joining datasets without storing a person's raw id."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    octet_length,
    sha2,
    substring,
    trim,
    unhex,
    upper,
    when,
)

from plantlake.functions import ColumnOrName, as_column

# Width of the id field in the access system; any further characters are not significant.
ID_WIDTH = 50


def _normalize_id(raw_id: ColumnOrName) -> Column:
    # substring scans character by character, so skip it when the byte length is already within the limit.
    fits_width = octet_length(raw_id) <= ID_WIDTH
    return trim(
        when(fits_width, as_column(raw_id)).otherwise(substring(raw_id, 1, ID_WIDTH))
    )


def is_valid_id(raw_id: ColumnOrName) -> Column:
    """Check whether an id is non-blank. Returns null for a null id."""
    return _normalize_id(raw_id) != ""


def packed_key(raw_id: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest of an id, ignoring case and surrounding spaces."""
    return unhex(sha2(upper(_normalize_id(raw_id)), 256))


def anonymous_key(raw_id: ColumnOrName) -> Column:
    """Return ``packed_key`` as upper-case hex, the format used in output tables."""
    return F.hex(packed_key(raw_id))


def to_integer_key(key: ColumnOrName) -> Column:
    """Derive a non-negative 31-bit surrogate from an anonymous key, for mapping tools that need integer ids."""
    return (
        conv(substring(key, 1, 8), 16, 10)
        .cast("long")
        .bitwiseAND(0x7FFFFFFF)
        .cast("int")
    )
