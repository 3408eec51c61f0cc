"""Vessels on collision course: who would meet if everybody held course and speed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import epoch_seconds
from wakeline.operators.motion import close_legs, distance_at, motion
from wakeline.operators.proximity import MAX_PAIR_NM

LOOK_AHEAD_SECONDS = 600
MAX_PING_AGE_SECONDS = 180
# Projected courses are long and straight, so they are compared in longer pieces than tracks.
PIECE_SECONDS = 120
PIECE_CUBE_NM = 1.0
# Nautical miles per degree of latitude on the sphere of mean Earth radius.
NM_PER_DEGREE = 60.0405


def _course() -> Column:
    """Course over ground, else heading; values outside [0, 360) mean "not available"."""
    def known(c: str) -> Column:
        return F.when((F.col(c) >= 0) & (F.col(c) < 360), F.col(c).cast("double"))
    return F.coalesce(known("cog"), known("heading"))


def projected_courses(pings: DataFrame) -> DataFrame:
    """Per whole minute and vessel: its latest recent ping's course, held for ten minutes."""
    d = pings.withColumns({"t0": epoch_seconds("timestamp"), "course": _course()})
    d = d.filter(F.col("sog").isNotNull() & F.col("course").isNotNull())
    minutes = F.sequence(F.ceil(F.col("t0") / 60), F.floor((F.col("t0") + MAX_PING_AGE_SECONDS) / 60))
    latest = d.withColumn("m", F.explode(minutes)).groupBy("mmsi", "m").agg(
        F.max(F.struct("t0", "latitude", "longitude", "sog", "course")).alias("p")
    )
    p = F.col("p")
    degrees = p["sog"] / 3600.0 / NM_PER_DEGREE
    course = F.radians(p["course"])
    start = F.col("m") * 60
    return latest.select(
        "mmsi", start.alias("minute"), (start + 1).alias("t_from"), (start + LOOK_AHEAD_SECONDS).alias("t_to"),
        motion(p["t0"], p["latitude"], p["longitude"], degrees * F.cos(course),
               degrees * F.sin(course) / F.cos(F.radians(p["latitude"]))).alias("motion"),
        p["course"].alias("course"),
    )


def collision_courses(pings: DataFrame, max_nm: float = MAX_PAIR_NM) -> DataFrame:
    """Per minute: pairs still over ``max_nm`` apart that would come within it in ten minutes."""
    near = close_legs(projected_courses(pings), max_nm, ["minute"], PIECE_SECONDS, PIECE_CUBE_NM)
    now = distance_at(F.col("motion_1"), F.col("motion_2"), F.col("minute"))
    best = near.withColumn("distance_nm", now).filter(F.col("distance_nm") > float(max_nm)).groupBy(
        "minute", "mmsi_1", "mmsi_2", "distance_nm"
    ).agg(F.min("closest").alias("c"))
    return best.select(
        F.timestamp_seconds("minute").alias("minute"), "mmsi_1", "mmsi_2", "distance_nm",
        (F.col("c.t") - F.col("minute")).cast("int").alias("seconds_to_closest"),
        F.col("c.distance_nm").alias("closest_distance_nm"),
    )
