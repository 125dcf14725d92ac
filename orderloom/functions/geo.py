"""Column expressions for geospatial distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Return the great-circle distance between two points in degrees; null if any coordinate is null, never NaN."""
    haversine = _haversine(lat2 - lat1) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * _haversine(lng2 - lng1)
    # Floating-point error can push the value just outside [0, 1]. least and greatest skip nulls, hence the null check.
    clamped = F.when(
        (lat1 + lng1 + lat2 + lng2).isNotNull(),
        F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0)),
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped))
