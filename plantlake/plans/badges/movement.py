"""Movement analytics: door-to-door flows, frequent routes, door centrality and impossible travel."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    lead,
    struct,
    try_divide,
    when,
)

from plantlake.functions.clock import hours_between
from plantlake.functions.geo import distance_km
from plantlake.functions.text import is_blank
from plantlake.operators.centrality import page_rank
from plantlake.operators.ordered import Ordering, apply_ordered
from plantlake.operators.ranking import top_per_group
from plantlake.plans.badges.doors import build_door_lookup
from plantlake.plans.badges.paths import (
    CARD_KEY,
    SWIPE_ORDER,
    is_plausible_duration,
    build_movements,
    pair_with_next_swipe,
    with_coordinates,
    with_successor,
)
from plantlake.plans.badges.swipes import EMPLOYEE_KEY, anonymize, extract_site
from plantlake.sources.checkpoints import materialize
from plantlake.sources.tables import DOOR_LOCATIONS, SWIPES

TOP_ROUTES_PER_SITE = 10
MAX_WALKING_KMH = 20
MAX_DRIVING_KMH = 150
MIN_DISTANCE_KM = 0.05
_ROUTE_COLUMNS = ("door_1", "door_2", "door_3")


def door_flows(segments: DataFrame) -> DataFrame:
    """Aggregate segment count, distinct people, mean duration and share of origin traffic per ordered door pair."""
    origin_total = F.sum("segment_count").over(Window.partitionBy("origin_door_name"))
    return (
        segments.dropna(subset=["origin_door_name", "end_door_name"])
        .groupBy("origin_door_name", "end_door_name")
        .agg(
            count("*").alias("segment_count"),
            count_distinct(EMPLOYEE_KEY).alias("people"),
            avg("duration_hours").alias("avg_hours"),
        )
        .withColumn("share_of_origin", col("segment_count") / origin_total)
    )


def _extract_routes(swipes: DataFrame, ordering: Ordering) -> DataFrame:
    """Return a three-door route for each pair of a card's consecutive movements that share their middle swipe."""
    segment = struct("origin_badge_time", "origin_door_name", "end_door_name")
    movements = pair_with_next_swipe(swipes, ordering).filter(is_plausible_duration())
    movement_pairs = ordering.with_neighbours(
        movements, lambda window: {"onward": lead(segment).over(window)}
    )
    return (
        movement_pairs.filter(
            "onward.origin_badge_time = end_badge_time AND onward.origin_door_name = end_door_name"
        )
        .select(
            EMPLOYEE_KEY, "origin_door_name", "end_door_name", "onward.end_door_name"
        )
        .toDF(EMPLOYEE_KEY, *_ROUTE_COLUMNS)
        .dropna()
    )


def get_top_routes(
    anonymized_swipes: DataFrame, per_site: int = TOP_ROUTES_PER_SITE
) -> DataFrame:
    """Return the most frequent three-door routes starting at each site, breaking ties by door name."""
    routes = apply_ordered(
        anonymized_swipes.select(*CARD_KEY, *SWIPE_ORDER),
        CARD_KEY,
        SWIPE_ORDER,
        _extract_routes,
    )
    route_counts = routes.groupBy(*_ROUTE_COLUMNS).agg(
        count("*").alias("occurrences"), count_distinct(EMPLOYEE_KEY).alias("people")
    )
    site_routes = route_counts.withColumn("site", extract_site("door_1"))
    ranked = top_per_group(
        site_routes,
        ["site"],
        [desc("occurrences"), *_ROUTE_COLUMNS],
        per_site,
        "route_rank",
    )
    return ranked.select("site", "route_rank", *_ROUTE_COLUMNS, "occurrences", "people")


def door_centrality(flows: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each door's PageRank over the weighted flow graph, along with its arrival and departure counts."""
    flow_counts = flows.select("origin_door_name", "end_door_name", "segment_count")
    edges = materialize(flow_counts.toDF("source", "target", "weight"))
    traffic = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, arrivals, departures)"
        )
        .groupBy("node")
        .agg(
            F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures")
        )
    )
    return (
        page_rank(edges, damping)
        .join(traffic, "node")
        .withColumnRenamed("node", "door_name")
    )


def too_fast(
    geocoded_pairs: DataFrame,
    walking_kmh: float,
    driving_kmh: float,
    min_distance_km: float,
) -> DataFrame:
    """Return swipe pairs that are simultaneous or exceed walking speed within a site or driving speed between sites."""
    max_speed = when(
        extract_site("origin_door_name") == extract_site("end_door_name"), walking_kmh
    ).otherwise(driving_kmh)
    distance = distance_km(
        "origin_latitude", "origin_longitude", "end_latitude", "end_longitude"
    )
    endpoint_columns = (
        "origin_badge_time",
        "origin_door_name",
        "end_badge_time",
        "end_door_name",
    )
    is_simultaneous = col("origin_badge_time") == col("end_badge_time")
    return (
        geocoded_pairs.select(
            *CARD_KEY, *endpoint_columns, distance.alias("distance_km")
        )
        .withColumn(
            "speed_kmh",
            try_divide(
                "distance_km", hours_between("origin_badge_time", "end_badge_time")
            ),
        )
        .withColumn(
            "reason",
            when(is_simultaneous, "same_instant").when(
                col("speed_kmh") > max_speed, "too_fast"
            ),
        )
        .filter(
            col("reason").isNotNull()
            & (col("distance_km") > 0)
            & (col("distance_km") >= min_distance_km)
        )
    )


def door_flow_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the movements between each pair of access points over the full history."""
    return door_flows(
        build_movements(anonymize(SWIPES.read(spark, input_dir), packed=True))
    )


def frequent_door_routes(
    spark: SparkSession, input_dir: str, per_site: int = TOP_ROUTES_PER_SITE
) -> DataFrame:
    """List the most common three-door routes for each site."""
    return get_top_routes(
        anonymize(SWIPES.read(spark, input_dir), packed=True), per_site
    )


def door_traffic_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score how central each access point is to movement through the facilities."""
    return door_centrality(door_flow_matrix(spark, input_dir))


def impossible_movements(
    spark: SparkSession,
    input_dir: str,
    walking_kmh: float = MAX_WALKING_KMH,
    driving_kmh: float = MAX_DRIVING_KMH,
    min_distance_km: float = MIN_DISTANCE_KM,
) -> DataFrame:
    """Detect impossible travel, which can indicate cloned cards, clock skew or incorrect door coordinates.

    Each swipe is compared with the card's next swipe, regardless of the time gap. Simultaneous swipes have null speed.
    ``min_distance_km`` reflects the precision of the door coordinates: doors matching the same pattern share a
    location, so shorter distances are inconclusive. Set it to 0 to include every nonzero distance.
    """
    swipes = SWIPES.read(spark, input_dir)
    doors = build_door_lookup(swipes, DOOR_LOCATIONS.read(spark, input_dir))
    # Exclude swipes without a card number, since they may come from multiple cards.
    card_swipes = (
        anonymize(swipes)
        .filter(~is_blank("card_number"))
        .select(*CARD_KEY, *SWIPE_ORDER)
    )
    pairs = apply_ordered(card_swipes, CARD_KEY, SWIPE_ORDER, with_successor)
    return too_fast(
        with_coordinates(pairs, doors), walking_kmh, driving_kmh, min_distance_km
    )
