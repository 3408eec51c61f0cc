"""Position validation, bounding-box prefilter and circular geofence."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import (
    DEFAULT_CENTER_LAT,
    DEFAULT_CENTER_LON,
    DEFAULT_RADIUS_NM,
    bounding_box,
    haversine_nm,
    valid_position,
)


def valid_positions(df: DataFrame) -> DataFrame:
    """Rows with a non-NULL position inside the valid coordinate ranges."""
    return df.filter(valid_position("latitude", "longitude"))


def bbox_prefilter(
    df: DataFrame,
    center_lat: float = DEFAULT_CENTER_LAT,
    center_lon: float = DEFAULT_CENTER_LON,
    radius_nm: float = DEFAULT_RADIUS_NM,
) -> DataFrame:
    """Valid rows inside the latitude-longitude box around the circle, bounds inclusive.

    The half-widths are ``r/60`` degrees of latitude and ``r/(60 cos lat0)``
    degrees of longitude, the cheap box the ingest uses before the exact
    distance. Plain range predicates on the coordinate columns are pushed
    into the Parquet scan, so row groups outside the box are skipped.
    """
    dlat = radius_nm / 60.0
    dlon = radius_nm / (60.0 * math.cos(math.radians(center_lat)))
    lat, lon = F.col("latitude"), F.col("longitude")
    return valid_positions(df).filter(
        (lat >= center_lat - dlat) & (lat <= center_lat + dlat)
        & (lon >= center_lon - dlon) & (lon <= center_lon + dlon)
    )


def geofence(
    df: DataFrame,
    center_lat: float = DEFAULT_CENTER_LAT,
    center_lon: float = DEFAULT_CENTER_LON,
    radius_nm: float = DEFAULT_RADIUS_NM,
    distance_col: str = "distance_from_center_nm",
) -> DataFrame:
    """Valid rows within ``radius_nm`` of the centre, with their distance to it.

    A box that provably encloses the circle is applied first; it is pushed
    down to the scan and spares the trigonometry for far-away rows without
    changing the result.
    """
    lat_min, lat_max, lon_min, lon_max = bounding_box(center_lat, center_lon, radius_nm)
    cond = valid_position("latitude", "longitude") & F.col("latitude").between(lat_min, lat_max)
    if lon_min is not None:
        cond = cond & F.col("longitude").between(lon_min, lon_max)
    dist = haversine_nm("latitude", "longitude", center_lat, center_lon)
    return (
        df.filter(cond)
        .withColumn(distance_col, dist)
        .filter(F.col(distance_col) <= F.lit(float(radius_nm)))
    )
