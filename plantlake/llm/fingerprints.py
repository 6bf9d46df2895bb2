"""Order-independent document fingerprints that support incremental updates without rereading the document.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors modulo 2^32 in each
lane: a homomorphic hash of the multiset of paragraphs (Bellare and Micciancio, 1997). Inserting or deleting
paragraphs adds or subtracts their fingerprint, and a corpus fingerprint is the sum of its document fingerprints.

Vector entries are small and signed, so the sum is also a random projection of the multiset, which
``fingerprint_similarity`` uses to estimate document overlap. The hash detects accidental changes but is not
cryptographically secure. Everything is implemented with native Spark SQL expressions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    array_repeat,
    array_sort,
    coalesce,
    col,
    collect_list,
    conv,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftright,
    split,
    sqrt,
    struct,
    substring,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from plantlake.functions import ColumnOrName, as_column
from plantlake.llm.columns import let, text_or_empty, expand_struct

NUM_LANES = 64
_MODULUS = 1 << 32
_ENTRY_BITS = 12
_HEX_DIGITS_PER_LANE = 8


def _to_hex(lanes: Column) -> Column:
    return array_join(
        transform(
            lanes,
            lambda lane: lpad(
                F.hex(pmod(lane, lit(_MODULUS))), _HEX_DIGITS_PER_LANE, "0"
            ),
        ),
        "",
    )


def _to_lanes(fingerprint: ColumnOrName) -> Column:
    """Decode a hex fingerprint into signed integer lanes. Null is treated as the fingerprint of empty text."""

    def parse_lane(digits: Column, position: Column) -> Column:
        unsigned = conv(
            substring(
                digits, position * _HEX_DIGITS_PER_LANE + 1, _HEX_DIGITS_PER_LANE
            ),
            16,
            10,
        ).cast("long")
        return coalesce((unsigned + _MODULUS // 2) % _MODULUS - _MODULUS // 2, lit(0))

    positions = sequence(lit(0), lit(NUM_LANES - 1))
    return let(
        as_column(fingerprint),
        lambda digits: transform(
            positions, lambda position: parse_lane(digits, position)
        ),
    )


def fingerprint(text: ColumnOrName) -> Column:
    """Compute the fingerprint of the full text as 512 hex digits, treating each non-empty line as a paragraph.

    Texts with the same multiset of paragraphs have the same fingerprint, regardless of order. Null and empty
    texts have no paragraphs and produce an all-zero fingerprint.
    """

    def add_digest(lanes: Column, digest: Column) -> Column:
        return transform(
            lanes,
            lambda value, lane: value
            + shiftright(xxhash64(lane, digest), 64 - _ENTRY_BITS),
        )

    paragraphs = array_remove(split(text_or_empty(text), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))
    return aggregate(
        digests, array_repeat(lit(0).cast("long"), NUM_LANES), add_digest, _to_hex
    )


def _combine_lanes(
    left: ColumnOrName, right: ColumnOrName, combine: Callable[[Column, Column], Column]
) -> Column:
    return zip_with(_to_lanes(left), _to_lanes(right), combine)


def insert_paragraphs(current: ColumnOrName, text: ColumnOrName) -> Column:
    """Return the updated fingerprint after inserting the paragraphs of ``text`` anywhere in the document."""
    return _to_hex(
        _combine_lanes(current, fingerprint(text), lambda lane, added: lane + added)
    )


def delete_paragraphs(current: ColumnOrName, text: ColumnOrName) -> Column:
    """Return the updated fingerprint after deleting the paragraphs of ``text`` from the document."""
    return _to_hex(
        _combine_lanes(current, fingerprint(text), lambda lane, removed: lane - removed)
    )


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the cosine similarity (0 to 1) of two documents' paragraph counts from their fingerprints.

    The standard error is at most 1/8. The result is exactly 1 for equal fingerprints, and exactly 0 between
    an empty and a non-empty document.
    """

    def dot(a: Column, b: Column) -> Column:
        return aggregate(
            zip_with(a, b, lambda x, y: x.cast("double") * y),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    def cosine_similarity(a: Column, b: Column) -> Column:
        estimate = try_divide(dot(a, b), sqrt(dot(a, a) * dot(b, b)))
        return when(a == b, 1.0).otherwise(
            least(greatest(estimate, lit(0.0)), lit(1.0))
        )

    return let(
        _to_lanes(left),
        lambda a: let(_to_lanes(right), lambda b: cosine_similarity(a, b)),
    )


def with_fingerprints(
    rows: DataFrame, text: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add a column with the fingerprint of each row's text. Requires no shuffle and supports text of any length."""
    return expand_struct(rows, struct(fingerprint(text).alias(name)))


def aggregate_fingerprints(
    rows: DataFrame, *keys: str, name: str = "fingerprint"
) -> DataFrame:
    """Combine document fingerprints into one per group, so corpora can be compared regardless of storage layout."""
    lanes = rows.select(
        struct(*keys, lit(0)).alias("key"),
        posexplode(_to_lanes(name)).alias("lane", "value"),
    )
    lane_sums = lanes.groupBy("key", "lane").agg(
        (F.sum(col("value").cast("decimal(20)")) % _MODULUS).alias("value")
    )
    sorted_lanes = array_sort(
        collect_list(struct("lane", col("value").cast("long").alias("value")))
    )["value"]
    return (
        lane_sums.groupBy("key")
        .agg(_to_hex(sorted_lanes).alias(name))
        .select(*(f"key.{key}" for key in keys), name)
    )
