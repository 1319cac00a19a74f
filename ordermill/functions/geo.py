"""Distances between points, each a struct of ``latitude`` and ``longitude`` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def great_circle_km(here: Column, there: Column) -> Column:
    """Compute the great-circle distance in kilometers using the haversine formula."""
    lat_term = F.pow(sin(radians(there["latitude"] - here["latitude"]) / 2), 2)
    lon_term = F.pow(sin(radians(there["longitude"] - here["longitude"]) / 2), 2)
    lon_scale = cos(radians(here["latitude"])) * cos(radians(there["latitude"]))
    return (
        2
        * EARTH_RADIUS_KM
        * asin(sqrt(least(lat_term + lon_scale * lon_term, lit(1.0))))
    )


def squared_degrees(here: Column, there: Column) -> Column:
    """Compute the squared Euclidean distance in degrees, without longitude wraparound."""
    delta_lat, delta_lon = (
        there[axis] - here[axis] for axis in ("latitude", "longitude")
    )
    return F.pow(delta_lat, 2) + F.pow(delta_lon, 2)


def space_coordinates_km(place: Column) -> list[Column]:
    """Convert a point to Earth-centered Cartesian coordinates (x, y, z) in kilometers."""
    lat = radians(place["latitude"])
    lon = radians(place["longitude"])
    xy_radius = EARTH_RADIUS_KM * cos(lat)
    return [xy_radius * cos(lon), xy_radius * sin(lon), EARTH_RADIUS_KM * sin(lat)]
