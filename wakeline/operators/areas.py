"""Circular areas of interest: membership, entries and exits, dwell time, per-area analysis.

Matching reports to areas is a spatial join. Instead of pairing every
report with every area, each area is expanded to the coarse grid cells its
bounding box covers and each report is keyed by its own cell, which turns
the match into an equi-join on the cell followed by the exact distance test.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS_NM, epoch_seconds, haversine_nm, utc_day, valid_position
from wakeline.operators.tracks import with_previous

AREA_CELL_DEG = 0.5
DWELL_MAX_STEP_SECONDS = 1800


def area_cells(areas: DataFrame, cell_deg: float = AREA_CELL_DEG) -> DataFrame:
    """Each area with every coarse cell that its bounding box touches.

    The box half-widths never undercut the circle (the latitude span uses
    the exact angular radius; the longitude span the exact formula where the
    circle stays clear of the poles, else the full circle of longitudes).
    Cells across the antimeridian wrap around.
    """
    ang = F.col("radius_nm") / F.lit(EARTH_RADIUS_NM)
    dlat = F.greatest(F.col("radius_nm") / 60.0, F.degrees(ang))
    cos0 = F.cos(F.radians("center_lat"))
    ratio = F.sin(F.least(ang, F.lit(math.pi / 2))) / cos0
    dlon = F.greatest(F.col("radius_nm") / (60.0 * cos0), F.degrees(F.asin(F.least(ratio, F.lit(1.0)))))
    polar = (F.col("center_lat") + dlat >= 90.0) | (F.col("center_lat") - dlat <= -90.0) | (ratio >= 1.0) | (dlon >= 180.0)
    n_lon = int(round(360.0 / cell_deg))
    lat_lo = F.floor(F.greatest(F.col("center_lat") - dlat, F.lit(-90.0)) / cell_deg)
    lat_hi = F.floor(F.least(F.col("center_lat") + dlat, F.lit(90.0)) / cell_deg)
    lon_lo = F.when(polar, F.lit(-n_lon // 2)).otherwise(F.floor((F.col("center_lon") - dlon) / cell_deg))
    lon_hi = F.when(polar, F.lit(n_lon // 2 - 1)).otherwise(F.floor((F.col("center_lon") + dlon) / cell_deg))
    cells = areas.select(
        "area_id", "center_lat", "center_lon", "radius_nm",
        F.explode(F.sequence(lat_lo.cast("long"), lat_hi.cast("long"))).alias("cell_lat"),
        F.sequence(lon_lo.cast("long"), lon_hi.cast("long")).alias("_lons"),
    ).select("*", F.explode("_lons").alias("_lon")).drop("_lons")
    wrapped = F.pmod(F.col("_lon") + n_lon // 2, F.lit(n_lon)) - n_lon // 2
    return cells.withColumn("cell_lon", wrapped.cast("long")).drop("_lon").distinct()


def _cell_keys(lat: Column, lon: Column, cell_deg: float) -> list[Column]:
    n_lon = int(round(360.0 / cell_deg))
    wrapped = F.pmod(F.floor(lon / cell_deg) + n_lon // 2, F.lit(n_lon)) - n_lon // 2  # 180 degrees east is 180 west
    return [F.floor(lat / cell_deg).cast("long").alias("cell_lat"), wrapped.cast("long").alias("cell_lon")]


def _match(points: DataFrame, areas: DataFrame, lat: str, lon: str, cell_deg: float) -> DataFrame:
    keyed = points.select("*", *_cell_keys(F.col(lat), F.col(lon), cell_deg))
    joined = keyed.join(area_cells(areas, cell_deg), ["cell_lat", "cell_lon"], "inner")
    return joined.drop("cell_lat", "cell_lon")


def area_membership(positions: DataFrame, areas: DataFrame, cell_deg: float = AREA_CELL_DEG) -> DataFrame:
    """One row per valid report and area containing it, with the distance to the area centre."""
    valid = positions.filter(valid_position("latitude", "longitude"))
    m = _match(valid, areas, "latitude", "longitude", cell_deg)
    m = m.withColumn("distance_nm", haversine_nm("latitude", "longitude", "center_lat", "center_lon"))
    return m.filter(F.col("distance_nm") <= F.col("radius_nm")).drop("center_lat", "center_lon", "radius_nm")


def pings_per_area(pings: DataFrame, areas: DataFrame, cell_deg: float = AREA_CELL_DEG) -> DataFrame:
    """Valid pings once for each area they lie in, with ``area_id`` and ``distance_from_center_nm``."""
    return area_membership(pings, areas.select("area_id", "center_lat", "center_lon", "radius_nm"), cell_deg).withColumnRenamed(
        "distance_nm", "distance_from_center_nm"
    )


def _track_steps(positions: DataFrame) -> DataFrame:
    valid = positions.filter(valid_position("latitude", "longitude"))
    return with_previous(valid, ["timestamp", "latitude", "longitude"])


def _inside(lat: str, lon: str) -> Column:
    return haversine_nm(lat, lon, "center_lat", "center_lon") <= F.col("radius_nm")


def area_transitions(positions: DataFrame, areas: DataFrame, cell_deg: float = AREA_CELL_DEG) -> DataFrame:
    """Times at which vessels enter or leave areas, from consecutive valid reports.

    An enter is an inside report whose previous report (if any) was outside
    that area; an exit an outside report whose previous report was inside.
    Enters are matched on the current position's cell, exits on the
    previous position's cell, so no report is paired with every area.
    """
    steps = _track_steps(positions)
    enters = _match(steps, areas, "latitude", "longitude", cell_deg).filter(
        _inside("latitude", "longitude")
        & (F.col("prev_latitude").isNull() | ~F.coalesce(_inside("prev_latitude", "prev_longitude"), F.lit(False)))
    ).withColumn("event", F.lit("enter"))
    exits = _match(steps.filter(F.col("prev_latitude").isNotNull()), areas, "prev_latitude", "prev_longitude", cell_deg)
    exits = exits.filter(_inside("prev_latitude", "prev_longitude") & ~_inside("latitude", "longitude")).withColumn(
        "event", F.lit("exit")
    )
    cols = ["mmsi", "area_id", "timestamp", "event", "latitude", "longitude"]
    return enters.select(*cols).unionByName(exits.select(*cols))


def area_dwell(positions: DataFrame, areas: DataFrame, max_step_seconds: int = DWELL_MAX_STEP_SECONDS,
               cell_deg: float = AREA_CELL_DEG) -> DataFrame:
    """Per vessel and area: inside reports and time inside, counting steps of at most ``max_step_seconds``."""
    steps = _track_steps(positions)
    inside = _match(steps, areas, "latitude", "longitude", cell_deg).filter(_inside("latitude", "longitude"))
    gap = epoch_seconds("timestamp") - epoch_seconds("prev_timestamp")
    counted = (
        F.col("prev_latitude").isNotNull()
        & F.coalesce(_inside("prev_latitude", "prev_longitude"), F.lit(False))
        & (gap <= max_step_seconds)
    )
    return inside.groupBy("area_id", "mmsi").agg(
        F.count(F.lit(1)).alias("n_pings_inside"),
        F.coalesce(F.sum(F.when(counted, gap)), F.lit(0)).cast("long").alias("dwell_seconds"),
    )


def area_daily_traffic(members: DataFrame) -> DataFrame:
    """Reports, distinct vessels and mean sog per area and UTC day."""
    return members.groupBy("area_id", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.count_distinct("mmsi").alias("n_vessels"),
        F.avg("sog").alias("mean_sog"),
    )
