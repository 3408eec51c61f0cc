"""Closest approach of vessel pairs from interpolated tracks, and signs of a collision around it.

Pings of two vessels are up to minutes apart. Here each vessel moves evenly
from ping to ping, and distances are taken at common whole seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import epoch_seconds
from wakeline.operators.motion import SLICE_SECONDS, distance_at, leg_slices, motion, position_at
from wakeline.operators.movement import GAP_SECONDS
from wakeline.operators.proximity import MAX_PAIR_NM
from wakeline.operators.tracks import MAX_IMPLIED_SPEED_KNOTS, step_kinematics

# Two vessels are in contact once they are this close to their smallest distance.
CONTACT_MARGIN_NM = 0.01
# Time before and after contact in which speeds are compared, and the pause after which silence counts.
EVIDENCE_SECONDS = 600
SILENT_AFTER_SECONDS = 60
STOPPED_KNOTS = 0.5


def track_legs(pings: DataFrame) -> DataFrame:
    """Even motion between a vessel's consecutive pings.

    A silence that ends a voyage (over 30 minutes) and a jump faster than
    any vessel sails have no leg: the vessel's position is unknown there.
    """
    d = step_kinematics(pings)
    d = d.filter((F.col("delta_seconds") > 0) & (F.col("delta_seconds") <= GAP_SECONDS)
                 & (F.col("implied_speed_knots") <= MAX_IMPLIED_SPEED_KNOTS))
    east = F.col("longitude") - F.col("prev_longitude")
    east = east - F.round(east / 360.0) * 360.0
    start = epoch_seconds("prev_timestamp")
    return d.select(
        "mmsi", start.alias("t_from"), epoch_seconds("timestamp").alias("t_to"),
        motion(start, F.col("prev_latitude"), F.col("prev_longitude"),
               (F.col("latitude") - F.col("prev_latitude")) / F.col("delta_seconds"),
               east / F.col("delta_seconds")).alias("motion"),
    )


def closest_approach(meetings: DataFrame, max_nm: float = MAX_PAIR_NM) -> DataFrame:
    """Per vessel pair that came within ``max_nm``: the first second of its smallest distance, and both positions.

    ``meetings`` are the :func:`~wakeline.operators.motion.close_legs` of the vessels' :func:`track_legs`.
    """
    best = meetings.groupBy("mmsi_1", "mmsi_2").agg(F.min(F.struct("closest", "motion_1", "motion_2")).alias("b"))
    at = F.col("b.closest.t")
    (lat1, lon1), (lat2, lon2) = position_at(F.col("b.motion_1"), at), position_at(F.col("b.motion_2"), at)
    return best.filter(F.col("b.closest.distance_nm") <= float(max_nm)).select(
        "mmsi_1", "mmsi_2", F.timestamp_seconds(at).alias("cpa_time"),
        F.col("b.closest.distance_nm").alias("cpa_distance_nm"),
        lat1.alias("latitude_1"), lon1.alias("longitude_1"), lat2.alias("latitude_2"), lon2.alias("longitude_2"),
    )


def first_contacts(meetings: DataFrame, approaches: DataFrame) -> DataFrame:
    """Per pair of ``approaches``: the first second within ``CONTACT_MARGIN_NM`` of its smallest distance."""
    limit = F.col("cpa_distance_nm") + CONTACT_MARGIN_NM
    near = meetings.join(approaches.select("mmsi_1", "mmsi_2", "cpa_distance_nm"), ["mmsi_1", "mmsi_2"])
    near = near.filter(F.col("closest.distance_nm") <= limit)
    # The vessels are in contact at each of these closest seconds, so nothing after the first of them matters.
    known = near.groupBy("mmsi_1", "mmsi_2").agg(F.min("closest.t").alias("known"))
    near = near.join(known, ["mmsi_1", "mmsi_2"]).filter(F.col("lo") <= F.col("known"))
    seconds = near.withColumn("t", F.explode(F.sequence("lo", F.least("hi", "known"))))
    seconds = seconds.withColumn("d", distance_at(F.col("motion_1"), F.col("motion_2"), F.col("t")))
    first = seconds.filter(F.col("d") <= limit).groupBy("mmsi_1", "mmsi_2", "cpa_distance_nm").agg(
        F.min(F.struct("t", "d")).alias("c")
    )
    return first.select("mmsi_1", "mmsi_2", "cpa_distance_nm", F.col("c.t").alias("contact"), F.col("c.d").alias("contact_nm"))


def _speed_of_approach(contacts: DataFrame, legs: DataFrame) -> DataFrame:
    """Adds ``approach_knots``: how fast the distance shrank in the minute before contact."""
    before = F.col("contact") - 60
    slices = leg_slices(legs)
    out = contacts
    for side in ("1", "2"):
        s = slices.select(F.col("mmsi").alias(f"mmsi_{side}"), "slice", "t_from", "t_to", F.col("motion").alias(f"m_{side}"))
        probe = contacts.select("mmsi_1", "mmsi_2", "contact", F.floor(before / SLICE_SECONDS).alias("slice"))
        found = probe.join(s, [f"mmsi_{side}", "slice"]).filter(before.between(F.col("t_from"), F.col("t_to")))
        found = found.groupBy("mmsi_1", "mmsi_2").agg(F.min(f"m_{side}").alias(f"m_{side}"))  # a ping ends one leg and starts the next
        out = out.join(found, ["mmsi_1", "mmsi_2"], "left")
    gone = distance_at(F.col("m_1"), F.col("m_2"), before) - F.col("contact_nm")
    return out.withColumn("approach_knots", gone * 60.0).drop("m_1", "m_2")


def collision_evidence(meetings: DataFrame, legs: DataFrame, reports: DataFrame) -> DataFrame:
    """Per closest approach: how fast it was, and whether each vessel then stopped or fell silent.

    ``reports`` are all reports received, wherever they lie. A vessel is
    ``silent`` without a report from one to ten minutes after contact,
    ``stopped`` when its mean speed fell below half a knot, else
    ``continued``. A pair is ``suspect`` unless both continued.
    """
    contacts = _speed_of_approach(first_contacts(meetings, closest_approach(meetings)), legs)
    wide = EVIDENCE_SECONDS
    sides = contacts.select("mmsi_1", "mmsi_2", "contact", F.posexplode(F.array("mmsi_1", "mmsi_2")).alias("side", "mmsi"))
    spans = F.sequence(F.floor((F.col("contact") - wide) / wide), F.floor((F.col("contact") + wide) / wide))
    heard = reports.select("mmsi", "sog", epoch_seconds("timestamp").alias("t"))
    heard = heard.withColumn("span", F.floor(F.col("t") / wide))
    near = sides.withColumn("span", F.explode(spans)).join(heard, ["mmsi", "span"])
    age = F.col("t") - F.col("contact")
    facts = {}
    for i in (0, 1):
        mine = F.col("side") == i
        facts[f"speed_before_{i + 1}"] = F.avg(F.when(mine & age.between(-wide, -1), F.col("sog")))
        facts[f"speed_after_{i + 1}"] = F.avg(F.when(mine & age.between(1, wide), F.col("sog")))
        facts[f"heard_{i + 1}"] = F.count_if(mine & age.between(SILENT_AFTER_SECONDS, wide))
    seen = near.groupBy("mmsi_1", "mmsi_2").agg(*[c.alias(n) for n, c in facts.items()])

    def after(i: int):
        stopped = (F.col(f"speed_before_{i}") >= STOPPED_KNOTS) & (F.col(f"speed_after_{i}") < STOPPED_KNOTS)
        return F.when(F.coalesce(F.col(f"heard_{i}"), F.lit(0)) == 0, "silent").when(stopped, "stopped").otherwise("continued")

    return contacts.join(seen, ["mmsi_1", "mmsi_2"], "left").select(
        "mmsi_1", "mmsi_2", F.timestamp_seconds("contact").alias("contact_time"), "cpa_distance_nm", "approach_knots",
        "speed_before_1", "speed_after_1", after(1).alias("after_1"),
        "speed_before_2", "speed_after_2", after(2).alias("after_2"),
        ((after(1) != "continued") | (after(2) != "continued")).alias("suspect"),
    )
