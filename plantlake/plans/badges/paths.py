"""Movement segments, built by pairing each swipe with the next swipe of the same card."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lead, lit, struct

from plantlake.config import AS_OF
from plantlake.functions.clock import (
    HOUR,
    interval,
    timestamp_literal,
    rounded_hours,
    seconds_between,
)
from plantlake.functions.identity import to_integer_key
from plantlake.functions.logic import flag
from plantlake.operators.checks import require_empty
from plantlake.operators.ordered import DUPLICATE_COUNT_COLUMN, Ordering, apply_ordered
from plantlake.plans.badges.doors import build_door_lookup
from plantlake.plans.badges.swipes import EMPLOYEE_KEY, anonymize, with_anonymous_key
from plantlake.sources.checkpoints import materialize
from plantlake.sources.tables import DOOR_LOCATIONS, SWIPES
from plantlake.sources.warehouse import Warehouse

# A longer gap between two swipes is treated as an absence rather than a movement between doors.
MAX_SEGMENT_HOURS = 12
MAP_WINDOW_DAYS = 10

CARD_KEY = (EMPLOYEE_KEY, "card_number")
SWIPE_ORDER = ("swipe_timestamp", "door_name")
MAP_POINT_TABLE = "badge_map_point"
MAP_POINT_KEY = (*CARD_KEY, "point_sequence")


def is_plausible_duration(max_hours: int = MAX_SEGMENT_HOURS) -> Column:
    """Return a predicate for segments short enough to count as a movement."""
    return col("end_badge_time") - col("origin_badge_time") <= interval(
        max_hours * HOUR
    )


def with_successor(swipes: DataFrame, ordering: Ordering) -> DataFrame:
    """Add origin door and time columns from each swipe, and end columns from the next swipe, if any."""
    paired = ordering.with_neighbours(
        swipes,
        lambda window: {
            "end_door_name": lead("door_name").over(window),
            "end_badge_time": lead("swipe_timestamp").over(window),
        },
    )
    return paired.withColumns(
        {
            "origin_door_name": col("door_name"),
            "origin_badge_time": col("swipe_timestamp"),
        }
    )


def pair_with_next_swipe(swipes: DataFrame, ordering: Ordering) -> DataFrame:
    """Add the origin and end columns, keeping only swipes whose successor is strictly later."""
    return with_successor(swipes, ordering).filter("end_badge_time > swipe_timestamp")


def build_segments(
    anonymized_swipes: DataFrame, numbered: bool = True, size: int | None = None
) -> DataFrame:
    """Build a segment, with ``duration_hours``, from each swipe to the next one for the same employee key and card.

    Simultaneous swipes are ordered by door and form no segments with each other. ``segment_order`` is the origin's
    position among all of the card's swipes, so they leave gaps in it. ``size`` is passed to ``apply_ordered``.
    """

    def pair_swipes(swipes: DataFrame, ordering: Ordering) -> DataFrame:
        if numbered:
            with_prior_count = ordering.with_prior(
                swipes, earlier=(F.sum, DUPLICATE_COUNT_COLUMN)
            )
            swipes = with_prior_count.withColumn(
                "segment_order",
                coalesce("earlier", lit(0)) + col(DUPLICATE_COUNT_COLUMN),
            )
        return pair_with_next_swipe(swipes, ordering).drop("earlier", *SWIPE_ORDER)

    segments = apply_ordered(
        anonymized_swipes.select(*CARD_KEY, *SWIPE_ORDER),
        CARD_KEY,
        SWIPE_ORDER,
        pair_swipes,
        size,
    )
    return segments.withColumn(
        "duration_hours",
        rounded_hours(seconds_between("origin_badge_time", "end_badge_time")),
    )


def build_movements(anonymized_swipes: DataFrame, size: int | None = None) -> DataFrame:
    """Build the segments with a plausible duration, without ``segment_order``."""
    return build_segments(anonymized_swipes, numbered=False, size=size).filter(
        is_plausible_duration()
    )


def with_coordinates(segments: DataFrame, doors: DataFrame) -> DataFrame:
    """Join origin and end coordinates from a door lookup, and set ``has_coordinates`` if all four are non-null."""
    has_coordinates = lit(True)
    for endpoint in ("origin", "end"):
        door_col = f"{endpoint}_door_name"
        latitude_col = f"{endpoint}_latitude"
        longitude_col = f"{endpoint}_longitude"
        coordinates = doors.select("door_name", "latitude", "longitude").toDF(
            door_col, latitude_col, longitude_col
        )
        segments = segments.join(coordinates, door_col, "left")
        has_coordinates &= (
            col(latitude_col).isNotNull() & col(longitude_col).isNotNull()
        )
    return segments.withColumn("has_coordinates", flag(has_coordinates))


def segments_to_points(segments: DataFrame) -> DataFrame:
    """Explode each geocoded segment into an origin point and an end point, preserving segment order."""

    def build_point(point_order: int, endpoint: str) -> Column:
        return struct(
            (col("segment_order") * 10 + point_order).alias("point_sequence"),
            "segment_order",
            lit(point_order).alias("point_order"),
            lit(endpoint.title()).alias("point_type"),
            col(f"{endpoint}_badge_time").alias("point_time"),
            *(
                col(f"{endpoint}_{name}").alias(name)
                for name in ("door_name", "latitude", "longitude")
            ),
        )

    exploded_points = inline(array(build_point(1, "origin"), build_point(2, "end")))
    with_path_id = segments.withColumn("path_id", to_integer_key(EMPLOYEE_KEY))
    return with_path_id.select(
        "path_id", *CARD_KEY, exploded_points, "duration_hours", "has_coordinates"
    )


def in_map_window(
    as_of: datetime = AS_OF, window_days: int = MAP_WINDOW_DAYS
) -> Column:
    """Return a predicate for swipes in the ``window_days`` days before ``as_of``."""
    swipe_time = col("swipe_timestamp")
    return (swipe_time >= timestamp_literal(as_of - timedelta(days=window_days))) & (
        swipe_time < timestamp_literal(as_of)
    )


def get_map_swipes(
    swipes: DataFrame,
    as_of: datetime = AS_OF,
    window_days: int = MAP_WINDOW_DAYS,
    packed: bool = False,
) -> DataFrame:
    """Return anonymized swipes from the ``window_days`` days before ``as_of``.

    Unlike in other jobs, blank employee IDs are kept: they share one key, but each card still has its own path.
    """
    return with_anonymous_key(
        swipes.filter(in_map_window(as_of, window_days)).filter(
            "employee_id IS NOT NULL"
        ),
        packed,
    )


def swipes_to_map_points(
    anonymized_swipes: DataFrame,
    locations: DataFrame,
    max_hours: int = MAX_SEGMENT_HOURS,
    ignore_case: bool = False,
) -> DataFrame:
    """Convert swipes to map points sorted by employee key, card, segment and point. Input keys may be binary."""
    segments = build_segments(anonymized_swipes).filter(
        is_plausible_duration(max_hours)
    )
    # Materialize because a global sort reads its input twice, first to sample the range partition bounds.
    geocoded = materialize(
        with_coordinates(
            segments, build_door_lookup(anonymized_swipes, locations, ignore_case)
        )
    )
    ordered = geocoded.orderBy(*CARD_KEY, "segment_order")
    return segments_to_points(
        ordered.withColumn(EMPLOYEE_KEY, F.hex(EMPLOYEE_KEY))
        if (EMPLOYEE_KEY, "binary") in ordered.dtypes
        else ordered
    )


def build_map_points(
    swipes: DataFrame,
    locations: DataFrame,
    as_of: datetime = AS_OF,
    window_days: int = MAP_WINDOW_DAYS,
    max_hours: int = MAX_SEGMENT_HOURS,
    ignore_case: bool = False,
) -> DataFrame:
    """Build map points for recent movements from raw swipes."""
    return swipes_to_map_points(
        get_map_swipes(swipes, as_of, window_days, packed=True),
        locations,
        max_hours,
        ignore_case,
    )


def check_durations(points: DataFrame, max_hours: int = MAX_SEGMENT_HOURS) -> None:
    """Raise if any point's segment duration is null or outside the range 0 to ``max_hours``."""
    hours = col("duration_hours")
    require_empty(
        points.filter(hours.isNull() | ~hours.between(0, max_hours)),
        "map points out of duration bounds",
    )


def badge_pathing_points(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    window_days: int = MAP_WINDOW_DAYS,
    max_hours: int = MAX_SEGMENT_HOURS,
    ignore_case: bool = False,
) -> DataFrame:
    """Publish recent anonymized movements as origin and end points for a map.

    A segment shows where a card was swiped next, not the route taken. ``ignore_case`` applies to door patterns.
    """
    swipes = SWIPES.read_around(
        spark, input_dir, as_of - timedelta(days=window_days), as_of
    )
    points = build_map_points(
        swipes,
        DOOR_LOCATIONS.read(spark, input_dir),
        as_of,
        window_days,
        max_hours,
        ignore_case,
    )
    check_durations(points, max_hours)
    return Warehouse(spark, output_dir).publish(MAP_POINT_TABLE, points)


def badge_path_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_hours: int = MAX_SEGMENT_HOURS,
) -> DataFrame:
    """Publish segments for the full history, flagging unrealistic gaps instead of dropping them."""
    swipes = SWIPES.read(spark, input_dir)
    doors = build_door_lookup(swipes, DOOR_LOCATIONS.read(spark, input_dir))
    suffixes = ("door_name", "badge_time", "latitude", "longitude")
    endpoint_columns = [
        f"{endpoint}_{suffix}" for endpoint in ("origin", "end") for suffix in suffixes
    ]
    segments = with_coordinates(build_segments(anonymize(swipes)), doors).select(
        *CARD_KEY,
        "segment_order",
        *endpoint_columns,
        "duration_hours",
        flag(~is_plausible_duration(max_hours)).alias("unrealistic_gap_flag"),
        "has_coordinates",
    )
    return Warehouse(spark, output_dir).publish("badge_path_segment", segments)
