"""Join helpers: size-checked broadcast joins, salted joins for skewed keys, and null-safe semi and anti joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from plantlake.config import get_broadcast_bytes, get_shuffle_partitions
from plantlake.functions.logic import total
from plantlake.sources.checkpoints import materialize
from plantlake.sources.tables import is_within_broadcast_limit

_BYTES_PER_FIELD = 16
# Any key outside the 1,000 most frequent holds less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_ROWS_PER_SALT_BUCKET = 25
_SALT_BUCKETS_PER_PARTITION = 8

JoinKey = str | Sequence[str]


def _key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _is_scalar_or_struct(data_type: DataType) -> bool:
    """Return whether the type is atomic or a (nested) struct of atomic types, with no arrays or maps."""
    if isinstance(data_type, StructType):
        return all(_is_scalar_or_struct(field.dataType) for field in data_type)
    return isinstance(data_type, AtomicType)


def _materialize_and_check_size(lookup: DataFrame) -> tuple[DataFrame, bool]:
    size_bytes = F.count("*") * (_BYTES_PER_FIELD * len(lookup.columns))
    for field in lookup.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_bytes += total(octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            size_bytes += total(octet_length(to_json(field.name)))
    materialized = materialize(lookup)
    return materialized, materialized.agg(size_bytes).first()[0] <= get_broadcast_bytes(
        lookup.sparkSession
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a derived lookup table and add a broadcast hint if it fits the broadcast limit.

    Spark can't know the size of an aggregate until it has already started shuffling the other side of the join.
    Above the limit, the materialized lookup uses a shuffle join whose skew adaptive query execution can handle.
    """
    materialized, is_small = _materialize_and_check_size(lookup)
    return broadcast(materialized) if is_small else materialized


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: JoinKey, how: str = "left"
) -> DataFrame:
    """Run a left or inner shuffle join, salting the hot keys of ``rows`` (including null) to avoid skew.

    Rows with a hot key are assigned to salt buckets by a hash of their content, and the matching lookup rows are
    replicated for each bucket. ``rows`` is scanned twice, the first time only to count its keys.
    """
    keys = _key_columns(key)
    key_hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in keys)})"
    key_hash = expr(key_hash_sql)
    key_counts = (
        rows.groupBy(key_hash.alias("code"))
        .count()
        .filter(col("count") > _ROWS_PER_SALT_BUCKET)
    )
    hot_key_counts = dict(key_counts.orderBy(desc("count"), "code").take(_MAX_HOT_KEYS))
    if not hot_key_counts:
        return rows.join(lookup, keys, how)

    max_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        rows.sparkSession
    )
    map_entries = ", ".join(
        f"{hot_hash}L, {min(count // _ROWS_PER_SALT_BUCKET + 1, max_buckets)}L"
        for hot_hash, count in hot_key_counts.items()
    )
    is_hot = expr(
        f"{key_hash_sql} IN ({', '.join(f'{hot_hash}L' for hot_hash in hot_key_counts)})"
    )
    num_buckets = when(is_hot, expr(f"map({map_entries})")[key_hash]).otherwise(1)
    hash_columns = [
        col(f"`{field.name}`")
        for field in rows.schema
        if _is_scalar_or_struct(field.dataType)
    ]
    salt_column = "_slice" + "_" * max(map(len, rows.columns + lookup.columns))
    salted = rows.withColumn(
        salt_column, pmod(xxhash64(lit(0), *hash_columns), num_buckets)
    )
    replicated = lookup.withColumn(
        salt_column, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*keys, salt_column], how).drop(salt_column)


class Lookup:
    """A materialized lookup table that uses a broadcast join if it is small and a salted join otherwise."""

    def __init__(self, rows: DataFrame, key: JoinKey) -> None:
        self.rows, self.is_small = _materialize_and_check_size(rows)
        self._key = _key_columns(key)

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Left or inner join ``rows`` to the lookup table."""
        if self.is_small:
            return rows.join(broadcast(self.rows), self._key, how)
        return salted_join(rows, self.rows, self._key, how)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: JoinKey, how: str = "left"
) -> DataFrame:
    """Join to a single-use ``Lookup``."""
    return Lookup(lookup, key).join(rows, how)


def join_catalog(
    rows: DataFrame, reference_df: DataFrame, key: JoinKey, how: str = "left"
) -> DataFrame:
    """Join to a ``ReferenceTable``, or to a DataFrame derived from one that is no larger.

    A small reference table already has a broadcast hint. For a larger one, ``rows`` is materialized and salted.
    """
    if is_within_broadcast_limit(reference_df):
        return rows.join(reference_df, _key_columns(key), how)
    return salted_join(materialize(rows), reference_df, key, how)


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    renamed_keys = keys.toDF(*(f"_wanted_{name}" for name in keys.columns))
    return rows.join(
        renamed_keys,
        [col(name).eqNullSafe(col(f"_wanted_{name}")) for name in keys.columns],
        how,
    )


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows that match a row of ``keys`` on all its columns, using null-safe equality."""
    return _filter_by_keys(rows, keys, "left_semi")


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows that match a row of ``keys`` on all its columns, using null-safe equality."""
    return _filter_by_keys(rows, keys, "left_anti")
