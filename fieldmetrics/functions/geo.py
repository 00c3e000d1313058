"""Geospatial helpers. Coordinates are in degrees and assume a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldmetrics.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def is_valid_position(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check that coordinates are in range and not (0, 0), which devices report without a GPS fix."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def great_circle_km(
    from_lat: ColumnOrName,
    from_lon: ColumnOrName,
    to_lat: ColumnOrName,
    to_lon: ColumnOrName,
) -> Column:
    """Return the haversine distance in km between two positions; null if either is invalid."""
    lat_term = F.sin(F.radians(as_column(to_lat) - as_column(from_lat)) / 2)
    lon_term = F.sin(F.radians(as_column(to_lon) - as_column(from_lon)) / 2)
    haversine = (
        lat_term * lat_term
        + F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat)) * lon_term * lon_term
    )
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    return F.when(
        is_valid_position(from_lat, from_lon) & is_valid_position(to_lat, to_lon),
        distance,
    )


def unit_vector(latitude: ColumnOrName, longitude: ColumnOrName) -> dict[str, Column]:
    """Convert a valid position to a unit vector with components ``x``, ``y`` and ``z``.

    Euclidean distance between these vectors gives the same ordering as great-circle distance.
    """
    is_valid = is_valid_position(latitude, longitude)
    latitude = F.when(is_valid, F.radians(latitude))
    longitude = F.radians(longitude)
    return {
        "x": F.cos(latitude) * F.cos(longitude),
        "y": F.cos(latitude) * F.sin(longitude),
        "z": F.sin(latitude),
    }
