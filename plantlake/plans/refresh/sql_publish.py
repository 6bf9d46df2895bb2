"""Publish the gold products for SQL tools, with a change report for each refresh."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from plantlake.config import AS_OF, estimate_partitions
from plantlake.operators.ordered import find_hot_groups
from plantlake.plans.refresh.products import PRODUCTS, DataProduct, RefreshContext
from plantlake.plans.workforce.people import EXCLUDED_SITES
from plantlake.plans.workforce.records import checkpoint_dated_assignments
from plantlake.sources.runs import resumable_run
from plantlake.sources.warehouse import Transaction, Warehouse

REFRESH_CUTOFFS = (datetime(2026, 4, 12), None)
_REPORT_TABLE = "gold_change_report"
# Types that cast to string losslessly, so distinct values give distinct strings.
_HASHABLE_TYPES = {
    "string",
    "boolean",
    "int",
    "bigint",
    "double",
    "date",
    "timestamp_ntz",
}


def _row_hash(dtypes: dict[str, str]) -> Column:
    """Return a row fingerprint: a struct of the SHA-256 of the hashable columns, plus the other columns as is."""

    def encode_with_length_prefix(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0, so equal values hash the same.
        text = (col(name) + 0.0 if dtypes[name] == "double" else col(name)).cast(
            "string"
        )
        return concat_ws(":", octet_length(text).cast("string"), text)

    encoded_cols = [
        encode_with_length_prefix(name)
        for name in dtypes
        if dtypes[name] in _HASHABLE_TYPES
    ]
    unhashable_cols = [name for name in dtypes if dtypes[name] not in _HASHABLE_TYPES]
    return struct(
        unhex(sha2(concat_ws(",", *encoded_cols), 256)).alias("_digest"),
        *unhashable_cols,
    )


def count_changes(
    current: DataFrame, previous: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row with the current row count and the number of added, removed and changed keys.

    Both inputs must be unique on ``key``. Comparisons are null-safe, including on keys. Only keys and row hashes are
    shuffled, partitioned by entity (the first key column) so that its long, repeated ID compresses well. Skewed
    entities are spread across partitions by the full key.
    """
    if previous.isEmpty():
        return current.selectExpr(
            "count(*) AS row_count",
            "count(*) AS added_rows",
            "0L AS removed_rows",
            "0L AS changed_rows",
        )

    row_hash = _row_hash(
        {name: data_type for name, data_type in current.dtypes if name not in key}
    )
    new_hashes = current.select(*key, row_hash.alias("new"))
    old_hashes = previous.select(*key, row_hash.alias("old"))
    entity_hash = xxhash64(key[0])
    hot_keys = find_hot_groups(
        current.select(key[0]).union(previous.select(key[0])), entity_hash
    )
    hash_pairs = (
        new_hashes.unionByName(old_hashes, allowMissingColumns=True)
        .withColumn(
            "_slice",
            when(entity_hash.isin(hot_keys), xxhash64(*key)).otherwise(entity_hash),
        )
        .repartition(
            estimate_partitions(
                current.sparkSession, current.count() + previous.count()
            ),
            "_slice",
        )
        .groupBy(*key, "_slice")
        .agg(F.max("new").alias("new"), F.max("old").alias("old"))
    )
    return hash_pairs.agg(
        count("new").alias("row_count"),
        count_if(isnull("old")).alias("added_rows"),
        count_if(isnull("new")).alias("removed_rows"),
        count_if(col("new") != col("old")).alias("changed_rows"),
    )


def _stage_product(
    change: Transaction,
    product: DataProduct,
    refresh: RefreshContext,
    number: int,
    report: str,
) -> None:
    staged, published = product.folder.stage(change, product.build(refresh))
    product.check(staged)
    label_cols = lit(number).alias("refresh_number"), lit(product.name).alias("product")
    change.replace(
        _REPORT_TABLE,
        count_changes(staged, published, product.key).select(*label_cols, "*"),
        part=report,
    )


def gold_sql_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    excluded_sites: Sequence[str] = EXCLUDED_SITES,
    cutoffs: Sequence[datetime | None] = REFRESH_CUTOFFS,
) -> DataFrame:
    """Publish the four gold products to fixed paths that any SQL tool can read, and report what changed.

    Each product is written to ``<output>/current/<product>`` and registered as a temp view of the same name. One
    refresh runs per cutoff, over the rows loaded before it (all rows for None); scheduled runs pass just ``[None]``.
    An interrupted run resumes where it stopped, even between two directory renames, and returns the same report as
    an uninterrupted one.
    """
    warehouse = Warehouse(spark, output_dir)
    report_parts = []
    refreshes = [
        RefreshContext(spark, input_dir, as_of, excluded_sites, cutoff)
        for cutoff in cutoffs
    ]
    refreshes[0].require_declared_schemas()
    with (
        resumable_run(
            warehouse,
            "gold for SQL",
            "; ".join(refresh.settings for refresh in refreshes),
        ) as run_step,
        checkpoint_dated_assignments(spark, input_dir) as assignments,
    ):
        for number, base_refresh in enumerate(refreshes, start=1):
            refresh = replace(base_refresh, assignments=assignments)
            for product in PRODUCTS:
                report_parts.append(report := f"{product.name}_{number}")
                run_step(
                    report,
                    partial(
                        _stage_product,
                        product=product,
                        refresh=refresh,
                        number=number,
                        report=report,
                    ),
                )
                product.offer_to_sql(warehouse)
    return warehouse.read(_REPORT_TABLE, report_parts)
