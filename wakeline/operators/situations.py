"""Near misses by the rules of the road: how two vessels met, who had to give way, how close they passed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import epoch_seconds
from wakeline.operators.motion import SLICE_SECONDS, distance_at, leg_slices, position_at

# A pair meets anew after this long without a collision course.
MEETING_GAP_SECONDS = 300
# How long after a meeting's start the vessels' real distance is followed.
PASSING_SECONDS = 900
# Views, in degrees from a vessel's own course: abaft the beam by 22.5 degrees, and nearly ahead.
ABAFT = (112.5, 247.5)
AHEAD = 10.0
_PAIR = ["mmsi_1", "mmsi_2", "minute"]


def meeting_starts(courses: DataFrame) -> DataFrame:
    """The first minute of each meeting of two vessels on collision course."""
    before = F.lag("minute").over(Window.partitionBy("mmsi_1", "mmsi_2").orderBy("minute"))
    d = courses.select("mmsi_1", "mmsi_2", epoch_seconds("minute").alias("minute")).withColumn("before", before)
    return d.filter(F.col("before").isNull() | (F.col("minute") - F.col("before") > MEETING_GAP_SECONDS)).drop("before")


def _bearing(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Direction in which the great circle to the second position starts, degrees from north."""
    p, q, turn = F.radians(lat1), F.radians(lat2), F.radians(lon2 - lon1)
    return F.degrees(F.atan2(F.sin(turn) * F.cos(q), F.cos(p) * F.sin(q) - F.sin(p) * F.cos(q) * F.cos(turn)))


def passing_distances(meetings: DataFrame, legs: DataFrame) -> DataFrame:
    """Per meeting: the smallest distance in the quarter of an hour from its start, second by second.

    ``legs`` are the vessels' tracks. Meetings without a second at which both positions are known are absent.
    """
    end = F.col("minute") + PASSING_SECONDS
    slices = F.sequence(F.floor(F.col("minute") / SLICE_SECONDS), F.floor(end / SLICE_SECONDS))
    d = meetings.select(*_PAIR, F.explode(slices).alias("slice"))
    cut = leg_slices(legs)
    for i in (1, 2):
        side = cut.select(F.col("mmsi").alias(f"mmsi_{i}"), "slice", *[F.col(c).alias(f"{c}_{i}") for c in ("t_from", "t_to", "motion")])
        d = d.join(side, [f"mmsi_{i}", "slice"])
    d = d.withColumns({"lo": F.greatest("t_from_1", "t_from_2", "minute"), "hi": F.least(F.col("t_to_1"), F.col("t_to_2"), end)})
    seconds = d.filter(F.col("lo") <= F.col("hi")).withColumn("t", F.explode(F.sequence("lo", "hi")))
    apart = distance_at(F.col("motion_1"), F.col("motion_2"), F.col("t"))
    return seconds.groupBy(*_PAIR).agg(F.min(apart).alias("passed_nm"))


def encounter_situations(courses: DataFrame, projected: DataFrame, legs: DataFrame) -> DataFrame:
    """One row per meeting on collision course, judged at its first minute.

    ``overtaking``: one vessel comes up from well behind the other and gives way. ``head-on``:
    each sees the other ahead, and both give way. ``crossing``: the vessel that has the other on its
    starboard side gives way. ``give_way_mmsi`` is NULL when both or neither give way, ``passed_nm`` when their positions
    aren't known afterwards.
    """
    starts = meeting_starts(courses)
    d = starts
    for i in (1, 2):
        lat, lon = position_at(F.col("motion"), F.col("minute"))
        d = d.join(projected.select(
            F.col("mmsi").alias(f"mmsi_{i}"), "minute", lat.alias(f"lat_{i}"), lon.alias(f"lon_{i}"), F.col("course").alias(f"course_{i}")
        ), [f"mmsi_{i}", "minute"])
    here, there = (F.col("lat_1"), F.col("lon_1")), (F.col("lat_2"), F.col("lon_2"))
    d = d.withColumns({
        "view_1": F.pmod(_bearing(*here, *there) - F.col("course_1"), F.lit(360.0)),
        "view_2": F.pmod(_bearing(*there, *here) - F.col("course_2"), F.lit(360.0)),
    })
    views = F.col("view_1"), F.col("view_2")
    behind_1, behind_2 = ((v > ABAFT[0]) & (v < ABAFT[1]) for v in views)
    ahead_1, ahead_2 = ((v <= AHEAD) | (v >= 360.0 - AHEAD) for v in views)
    situation = F.when(behind_1 | behind_2, "overtaking").when(ahead_1 & ahead_2, "head-on").otherwise("crossing")
    d = d.withColumn("situation", situation)
    crossing = F.col("situation") == "crossing"
    yields_1 = F.when(crossing, views[0] < 180.0).otherwise(behind_2)
    yields_2 = F.when(crossing, views[1] < 180.0).otherwise(behind_1)
    one = F.when(yields_1 & ~yields_2, F.col("mmsi_1")).when(yields_2 & ~yields_1, F.col("mmsi_2"))
    return d.join(passing_distances(starts, legs), _PAIR, "left").select(
        "mmsi_1", "mmsi_2", F.timestamp_seconds("minute").alias("minute"), "situation", one.alias("give_way_mmsi"), "passed_nm"
    )
