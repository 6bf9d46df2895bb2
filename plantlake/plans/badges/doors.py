"""Resolve door names to locations using the table of location patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, upper

from plantlake.operators.joins import broadcast_if_small
from plantlake.operators.pattern_lookup import match_best_pattern
from plantlake.sources.tables import DOOR_LOCATIONS, SWIPES


def map_doors(
    swipes: DataFrame,
    locations: DataFrame,
    ignore_case: bool = False,
    bracket_classes: bool = False,
) -> DataFrame:
    """Return one row per door name in the swipes, with its most specific location pattern and swipe count.

    Brackets in a pattern are literal unless ``bracket_classes`` is set, which makes ``[1-9]`` a character class.
    """
    doors = (
        swipes.filter("door_name IS NOT NULL")
        .groupBy("door_name")
        .agg(count("*").alias("swipe_count"))
    )
    normalize = upper if ignore_case else col
    patterns = locations.withColumn("pattern", normalize("door_name_pattern"))
    mapped = match_best_pattern(
        doors.withColumn("name", normalize("door_name")),
        "name",
        patterns,
        "pattern",
        bracket_classes,
    )
    return mapped.select(
        "door_name", *locations.columns, "matching_patterns", "swipe_count"
    )


def build_door_lookup(
    swipes: DataFrame, locations: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Build a lookup table of mapped doors, keyed by name. Patterns are matched once per door, not per swipe."""
    mapped = map_doors(swipes, locations, ignore_case).filter("matching_patterns > 0")
    return broadcast_if_small(mapped.select("door_name", *locations.columns))


def door_coordinate_mapping(
    spark: SparkSession,
    input_dir: str,
    ignore_case: bool = False,
    bracket_classes: bool = False,
) -> DataFrame:
    """Show how every door maps to coordinates, exposing unmapped doors and overlapping patterns."""
    return map_doors(
        SWIPES.read(spark, input_dir),
        DOOR_LOCATIONS.read(spark, input_dir),
        ignore_case,
        bracket_classes,
    )
