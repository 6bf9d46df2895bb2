"""Data quality metrics for the delay feed, used to detect upstream format changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from plantlake.functions.clock import week_start
from plantlake.plans.delays.messages import MESSAGE_COLUMNS, parse_reports
from plantlake.plans.delays.reasons import parse_entries
from plantlake.sources.tables import DELAY_FEED


def summarize_feed_outcomes(feed: DataFrame) -> DataFrame:
    """Count distinct messages and redeliveries per week, source and outcome, with each outcome's share of its source.

    The outcome is 'readable' or the validation error found during parsing. Sources that no job consumes are
    grouped under 'other'.
    """
    is_known_source = coalesce(
        col("source_system").isin("floor", "erp", "entry"), lit(False)
    )
    unknown_source_messages = feed.filter(~is_known_source).withColumns(
        {"source_system": lit("other"), "problem": lit("unknown_source")}
    )
    reports, entries = (
        parse(feed).select(*MESSAGE_COLUMNS, "problem")
        for parse in (parse_reports, parse_entries)
    )
    message_count = count_distinct("message_id")
    source_total = F.sum("message_count").over(
        Window.partitionBy("week_start", "source_system")
    )
    return (
        reports.unionByName(entries)
        .unionByName(unknown_source_messages)
        .groupBy(
            week_start("received_at").alias("week_start"),
            "source_system",
            coalesce("problem", lit("readable")).alias("outcome"),
        )
        .agg(
            message_count.alias("message_count"),
            (count("*") - message_count).alias("redeliveries"),
        )
        .withColumn("share_of_source", col("message_count") / source_total)
    )


def delay_feed_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report weekly counts of readable, invalid, redelivered and unknown-source delay messages."""
    return summarize_feed_outcomes(DELAY_FEED.read(spark, input_dir))
