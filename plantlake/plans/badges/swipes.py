"""Swipe anonymization: the first step of every badge job, so raw employee ids never propagate downstream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, to_date, upper, when

from plantlake.functions.identity import anonymous_key, is_valid_id, packed_key
from plantlake.functions.text import before
from plantlake.operators.ordered import in_ranges
from plantlake.sources.tables import SWIPES
from plantlake.sources.warehouse import Warehouse

EMPLOYEE_KEY = "anon_employee_key"


def is_attributable() -> Column:
    """Return whether a raw swipe has both a timestamp and a valid employee id."""
    return col("swipe_timestamp").isNotNull() & is_valid_id("employee_id")


def extract_site(door_name: str) -> Column:
    """Extract the upper-cased site prefix from a door name."""
    return upper(before(door_name, "-"))


def with_anonymous_key(swipes: DataFrame, packed: bool = False) -> DataFrame:
    """Replace the employee id with its anonymous key and add ``swipe_date``.

    A ``packed`` key is half the size, so it is cheaper to shuffle and sort. Use it when keys are only
    counted, or are formatted for output later.
    """
    key_func = packed_key if packed else anonymous_key
    return swipes.select(
        key_func("employee_id").alias(EMPLOYEE_KEY),
        "swipe_timestamp",
        to_date("swipe_timestamp").alias("swipe_date"),
        "card_number",
        "door_name",
        "loaded_at",
    )


def anonymize(swipes: DataFrame, packed: bool = False) -> DataFrame:
    """Filter to attributable swipes and anonymize their employee ids. Duplicates are kept."""
    return with_anonymous_key(swipes.filter(is_attributable()), packed)


def get_unattributable_swipes(swipes: DataFrame) -> DataFrame:
    """Return the swipes that ``anonymize`` rejects, with ``employee_id`` dropped and a ``reason`` added."""
    reason = (
        when(col("employee_id").isNull(), "missing_id")
        .when(~is_valid_id("employee_id"), "blank_id")
        .when(col("swipe_timestamp").isNull(), "missing_time")
    )
    return (
        swipes.withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .drop("employee_id")
    )


def _cluster_by_employee(packed_swipes: DataFrame, row_count: int) -> DataFrame:
    """Cluster swipes by employee, so files store each key about once instead of in every row.

    When sorted by time, the keys of a large workforce overflow Parquet's dictionary encoding.
    A hot key is split across partitions by timestamp.
    """
    sort_cols = EMPLOYEE_KEY, "swipe_timestamp"
    # Salt with the source partition id to spread large numbers of exact duplicates, which no data column can split.
    salted = packed_swipes.withColumn("_source", spark_partition_id())
    clustered = (
        in_ranges(salted, row_count, *sort_cols, "_source")
        .drop("_source")
        .sortWithinPartitions(*sort_cols)
    )
    return clustered.withColumn(EMPLOYEE_KEY, F.hex(EMPLOYEE_KEY))


def badge_swipes_anonymized(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full anonymized swipe history and quarantine unattributable swipes."""
    swipes = SWIPES.read(spark, input_dir)
    with Warehouse(spark, output_dir).change() as txn:
        txn.replace("badge_swipe_quarantine", get_unattributable_swipes(swipes))
        return txn.replace(
            "badge_swipe_anonymized",
            _cluster_by_employee(anonymize(swipes, packed=True), swipes.count()),
        )
