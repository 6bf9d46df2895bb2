"""Anonymized employee dimension, shared-card groups and approximate distinct counts of people."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)

from plantlake.config import AS_OF
from plantlake.functions.clock import month_start, week_start
from plantlake.functions.identity import anonymous_key
from plantlake.functions.text import is_blank
from plantlake.operators.components import connected_components
from plantlake.operators.joins import Lookup, join_lookup
from plantlake.plans.badges.paths import build_movements, get_map_swipes
from plantlake.plans.badges.sessions import build_sessions
from plantlake.plans.badges.swipes import EMPLOYEE_KEY, anonymize, extract_site
from plantlake.sources.checkpoints import materialize
from plantlake.sources.tables import SWIPES
from plantlake.sources.warehouse import Warehouse

# 2^14 registers: at most 16 KiB per sketch, for a standard error under 1%.
_HLL_LG_CONFIG_K = 14


def build_employee_dimension(
    swipes: DataFrame, sessions: DataFrame, segments: DataFrame
) -> DataFrame:
    """Build one row per anonymized employee key from raw swipes, with swipe statistics and session and segment counts.

    Blank employee IDs share one key, as they do on the movement map.
    """
    swipe_stats = (
        swipes.dropna(subset=["employee_id", "swipe_timestamp"])
        .groupBy("employee_id", "card_number")
        .agg(
            F.min("swipe_timestamp").alias("first"),
            F.max("swipe_timestamp").alias("last"),
            count("*").alias("swipes"),
        )
        .groupBy(anonymous_key("employee_id").alias(EMPLOYEE_KEY))
        .agg(
            F.min("first").alias("first_swipe"),
            F.max("last").alias("last_swipe"),
            F.sum("swipes").alias("swipe_count"),
            count_distinct("card_number").alias("card_count"),
            count_distinct("employee_id").alias("id_spellings"),
        )
    )
    return (
        swipe_stats.join(
            sessions.groupBy(EMPLOYEE_KEY).agg(count("*").alias("session_count")),
            EMPLOYEE_KEY,
            "left",
        )
        .join(
            segments.groupBy(EMPLOYEE_KEY).agg(count("*").alias("segment_count")),
            EMPLOYEE_KEY,
            "left",
        )
        .fillna(0)
    )


def group_by_shared_cards(anonymized_swipes: DataFrame) -> DataFrame:
    """Group employee keys into connected components linked by shared cards, each identified by its smallest key."""
    card = when(~is_blank("card_number"), col("card_number")).alias("card")
    employee_cards = materialize(
        anonymized_swipes.select(EMPLOYEE_KEY, card).distinct()
    )
    # Link each card's users to the one with the smallest key, which connects them without generating all pairs.
    card_lookup = Lookup(
        employee_cards.dropna()
        .groupBy("card")
        .agg(F.min(EMPLOYEE_KEY).alias("first_user")),
        "card",
    )
    components = connected_components(
        card_lookup.join(employee_cards, "inner").select(EMPLOYEE_KEY, "first_user")
    )

    members = materialize(
        card_lookup.join(employee_cards)
        .groupBy(EMPLOYEE_KEY)
        .agg(count_if(col(EMPLOYEE_KEY) == col("first_user")).alias("cards"))
        .join(components.withColumnRenamed("node", EMPLOYEE_KEY), EMPLOYEE_KEY, "left")
        .withColumn("component", coalesce("component", EMPLOYEE_KEY))
    )
    groups = members.groupBy("component").agg(
        F.min(EMPLOYEE_KEY).alias("group_key"),
        count("*").alias("group_size"),
        F.sum("cards").alias("group_cards"),
    )
    return join_lookup(members, groups, "component").drop("component", "cards")


def build_daily_sketches(anonymized_swipes: DataFrame) -> DataFrame:
    """Aggregate the swipe count and a HyperLogLog sketch of employee keys per site and day."""
    return (
        anonymized_swipes.filter("door_name IS NOT NULL")
        .groupBy(extract_site("door_name").alias("site"), "swipe_date")
        .agg(
            count("*").alias("swipe_count"),
            hll_sketch_agg(EMPLOYEE_KEY, _HLL_LG_CONFIG_K).alias("people_sketch"),
        )
    )


def estimate_people_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct people per site by day, week and month."""
    period_starts = {
        "day": col("swipe_date"),
        "week": week_start("swipe_date"),
        "month": month_start("swipe_date"),
    }
    return (
        sketches.withColumns(period_starts)
        .unpivot(
            ["site", "swipe_count", "people_sketch"],
            list(period_starts),
            "period",
            "period_start",
        )
        .groupBy("site", "period", "period_start")
        .agg(
            F.sum("swipe_count").alias("swipe_count"),
            hll_sketch_estimate(hll_union_agg("people_sketch")).alias("approx_people"),
        )
    )


def anon_employee_dim(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish the anonymized employee dimension that links the session table and the movement map."""
    swipes = SWIPES.read(spark, input_dir)
    dimension = build_employee_dimension(
        swipes,
        build_sessions(swipes, as_of),
        build_movements(get_map_swipes(swipes, as_of)),
    )
    return Warehouse(spark, output_dir).publish("anon_employee_dim", dimension)


def shared_card_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find employee keys linked by shared cards, which can indicate borrowed cards or duplicate identities."""
    return group_by_shared_cards(anonymize(SWIPES.read(spark, input_dir)))


def approx_distinct_people(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish HyperLogLog sketches per site and day, and use them to estimate distinct people by day, week and month."""
    sketches = build_daily_sketches(anonymize(SWIPES.read(spark, input_dir)))
    return estimate_people_by_period(
        Warehouse(spark, output_dir).publish("site_day_people_sketch", sketches)
    )
