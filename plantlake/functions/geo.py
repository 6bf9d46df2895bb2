"""Distances between latitude/longitude coordinates given in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def distance_km(
    latitude_1: str, longitude_1: str, latitude_2: str, longitude_2: str
) -> Column:
    """Return the great-circle distance using the haversine formula, or null if any coordinate is null."""
    lat_1, lon_1, lat_2, lon_2 = map(
        radians, (latitude_1, longitude_1, latitude_2, longitude_2)
    )
    lon_term = cos(lat_1) * cos(lat_2) * sin((lon_2 - lon_1) / 2) ** 2
    haversine = sin((lat_2 - lat_1) / 2) ** 2 + lon_term
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))
