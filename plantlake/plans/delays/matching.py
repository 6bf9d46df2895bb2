"""Deduplicate delays reported by both the shop-floor and work-order (ERP) systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, struct, try_add, try_sum, when

from plantlake.functions.clock import MINUTE, ORIGIN, timestamp_literal, to_seconds
from plantlake.operators.intervals import match_by_overlap, span
from plantlake.plans.delays.messages import DELAY_KEY, read_delays
from plantlake.sources.checkpoints import materialize

_SOURCES = ("floor", "erp")
# Duration cap: far beyond Spark's maximum timestamp, but small enough to avoid arithmetic overflow.
_UNBOUNDED_MINUTES = 2**50


def reconcile_delays(delays: DataFrame) -> DataFrame:
    """Match overlapping floor and ERP delays by lot and stage, returning one row per pair or unmatched delay.

    Longer overlaps are matched first, with ties broken by the lowest ID. ``net_minutes`` runs from the earliest
    start to the latest end, while ``reported_minutes`` is the sum reported by both systems. ``delay_end`` is null
    if it exceeds the supported timestamp range.
    """
    start = to_seconds("delay_start")
    end = start + least("delay_minutes", lit(_UNBOUNDED_MINUTES)) * MINUTE
    spans = materialize(
        delays.select(
            *DELAY_KEY, "delay_minutes", span(struct("batch_id", "step"), start, end)
        )
    )
    source_spans = [
        spans.filter(col("source_system") == source).selectExpr(
            "delay_id AS id", "span"
        )
        for source in _SOURCES
    ]
    matches = match_by_overlap(*source_spans).selectExpr(
        "'erp' AS source_system", "right_id AS delay_id", "left_id"
    )
    floor_id = expr("if(source_system = 'floor', delay_id, left_id)")
    return (
        spans.join(matches, list(DELAY_KEY), "left")
        .groupBy(
            floor_id.alias("floor_delay_id"),
            when(floor_id.isNull(), col("delay_id")),
            "span.key",
        )
        .agg(
            F.max(expr("if(source_system = 'erp', delay_id, NULL)")).alias(
                "erp_delay_id"
            ),
            F.min("span.start").alias("start"),
            F.max("span.end").alias("end"),
            try_sum("delay_minutes").alias("reported_minutes"),
        )
        .select(
            "floor_delay_id",
            "erp_delay_id",
            "key.*",
            *(
                try_add(
                    timestamp_literal(ORIGIN), col(bound).try_cast("interval second")
                ).alias(f"delay_{bound}")
                for bound in ("start", "end")
            ),
            "reported_minutes",
            ((col("end") - col("start")) / MINUTE).alias("net_minutes"),
        )
    )


def delay_cross_source_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate delays reported by both systems and compute the net minutes lost."""
    return reconcile_delays(read_delays(spark, input_dir))
