"""Pairs of vessels in straight motion that come close, to the second.

A leg is a time span in which a vessel moves evenly: ``mmsi``, ``t_from`` and
``t_to`` (epoch seconds, both inclusive) and ``motion``, a struct with a
reference second, the position at it and the change of both coordinates per
second. Legs are cut into short slices, each keyed by the cubes its path
touches, so that only vessels near each other at the same time meet in the
join: neither slow reporters nor cell edges lose a pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.functions.geo import EARTH_RADIUS_NM, haversine_nm

SLICE_SECONDS = 30
CUBE_NM = 0.5
# Room for the curve of a slice's path between its ends.
SLACK_NM = 0.01


def motion(t0: Column, lat: Column, lon: Column, lat_rate: Column, lon_rate: Column) -> Column:
    """Even motion through (``lat``, ``lon``) at second ``t0``; rates in degrees per second."""
    return F.struct(t0.alias("t0"), lat.alias("lat"), lon.alias("lon"),
                    lat_rate.alias("lat_rate"), lon_rate.alias("lon_rate"))


def position_at(m: Column, second: Column) -> tuple[Column, Column]:
    dt = second - m["t0"]
    return m["lat"] + dt * m["lat_rate"], m["lon"] + dt * m["lon_rate"]


def distance_at(m1: Column, m2: Column, second: Column) -> Column:
    return haversine_nm(*position_at(m1, second), *position_at(m2, second))


def leg_slices(legs: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Legs cut at multiples of ``slice_seconds``, with the number of each ``slice``."""
    start = F.col("slice") * slice_seconds
    numbers = F.sequence(F.floor(F.col("t_from") / slice_seconds), F.floor(F.col("t_to") / slice_seconds))
    return legs.withColumn("slice", F.explode(numbers)).withColumns({
        "t_from": F.greatest("t_from", start),
        "t_to": F.least(F.col("t_to"), start + slice_seconds - 1),
    })


def _cartesian(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    phi, lmb = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_NM)
    return r * F.cos(phi) * F.cos(lmb), r * F.cos(phi) * F.sin(lmb), r * F.sin(phi)


def _closest(pairs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Smallest distance of every pair between its seconds ``lo`` and ``hi``, and the first second of it."""
    first, last = (pairs[c].to_numpy() for c in ("lo", "hi"))
    sides = [{f: pairs[c].field(f).to_numpy() for f in ("t0", "lat", "lon", "lat_rate", "lon_rate")} for c in ("motion_1", "motion_2")]

    def places(second: np.ndarray) -> list[np.ndarray]:
        return [m[c] + (second - m["t0"]) * m[f"{c}_rate"] for m in sides for c in ("lat", "lon")]

    def distance(second: np.ndarray) -> np.ndarray:
        lat1, lon1, lat2, lon2 = map(np.radians, places(second))
        a = np.sin((lat2 - lat1) / 2.0) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2.0) ** 2
        a = np.minimum(a, 1.0)
        return np.arctan2(np.sqrt(a), np.sqrt(1.0 - a)) * 2.0 * EARTH_RADIUS_NM

    lat1, lon1, lat2, lon2 = places(first)
    one, two = sides
    shrink, gap = np.cos(np.radians((lat1 + lat2) / 2.0)), lon2 - lon1
    x, y = (gap - np.round(gap / 360.0) * 360.0) * shrink, lat2 - lat1
    vx, vy = (two["lon_rate"] - one["lon_rate"]) * shrink, two["lat_rate"] - one["lat_rate"]
    speed2 = vx * vx + vy * vy
    wait = np.where(speed2 > 0, -(x * vx + y * vy) / np.where(speed2 > 0, speed2, 1.0), 0.0)
    best = first + np.clip(np.floor(wait + 0.5), 0, last - first).astype(np.int64)
    nearest = distance(best)
    # The plane's scale is off a little, which hardly changes the distance but, for vessels that close in slowly,
    # moves the second; the sphere decides, by ever smaller steps for as long as the distance falls.
    longest = int((last - first).max(initial=0))
    for step in (1 << i for i in reversed(range(longest.bit_length()))):
        middle = best
        for second in (np.maximum(middle - step, first), np.minimum(middle + step, last)):
            there = distance(second)
            better = (there < nearest) | ((there == nearest) & (second < best))
            nearest, best = np.where(better, there, nearest), np.where(better, second, best)
    return nearest, best


def _may_meet(lo: Column, hi: Column, max_nm: float) -> Column:
    """Whether the slices ``a`` and ``b``, taken as straight lines through space, come within ``max_nm`` from ``lo`` to ``hi``."""
    apart = [F.col(f"a.at_{i}") - F.col(f"b.at_{i}") for i in range(3)]
    drift = [F.col(f"a.pace_{i}") - F.col(f"b.pace_{i}") for i in range(3)]

    def dot(p: list[Column], q: list[Column]) -> Column:
        return p[0] * q[0] + p[1] * q[1] + p[2] * q[2]

    speed2 = dot(drift, drift)
    closest = F.when(speed2 > 0, F.greatest(lo, F.least(hi, -dot(apart, drift) / speed2))).otherwise(lo)
    return dot(apart, apart) + closest * (2.0 * dot(apart, drift) + closest * speed2) <= (max_nm + 2 * SLACK_NM) ** 2


def close_legs(legs: DataFrame, max_nm: float, by: Sequence[str] = (), slice_seconds: int = SLICE_SECONDS,
               cube_nm: float = CUBE_NM) -> DataFrame:
    """Slices of two vessels' legs that come within ``max_nm`` of each other.

    Returns ``by``, ``mmsi_1 < mmsi_2``, both motions, the shared seconds
    ``lo`` to ``hi`` and ``closest`` (``distance_nm`` and its second ``t``). A
    slice pair that shares several cubes appears once for each. Longer slices and
    wider cubes suit legs of many minutes: they make fewer rows, and no fewer pairs.
    """
    d = leg_slices(legs, slice_seconds)
    places = {end: _cartesian(*position_at(F.col("motion"), F.col(end))) for end in ("t_from", "t_to")}
    # As rows of their own, the ends are worked out once a slice and not again for every use below.
    line = F.struct(*[c.alias(f"{end}_{i}") for end, place in places.items() for i, c in enumerate(place)])
    d = d.withColumn("line", F.explode(F.array(line)))
    ends = [(F.col(f"line.t_from_{i}"), F.col(f"line.t_to_{i}")) for i in range(3)]
    # Each slice as a straight line: its place at the slice's first second, and its way per second.
    start = F.col("slice") * slice_seconds
    d = d.withColumns({f"pace_{i}": (q - p) / F.greatest(F.col("t_to") - F.col("t_from"), F.lit(1)) for i, (p, q) in enumerate(ends)})
    d = d.withColumns({f"at_{i}": p - F.col(f"pace_{i}") * (F.col("t_from") - start) for i, (p, _) in enumerate(ends)})
    reach = max_nm / 2.0 + SLACK_NM
    cubes = [f"cube_{i}" for i in range(3)]
    for name, (p, q) in zip(cubes, ends):
        first, last = F.floor((F.least(p, q) - reach) / cube_nm), F.floor((F.greatest(p, q) + reach) / cube_nm)
        d = d.withColumn(name, F.explode(F.sequence(first, last)))
    a, b = d.alias("a"), d.alias("b")
    lo, hi = F.greatest("a.t_from", "b.t_from"), F.least("a.t_to", "b.t_to")
    same = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in [*by, "slice", *cubes]]
    begin = F.col("a.slice") * slice_seconds
    near = _may_meet(lo - begin, hi - begin, max_nm)
    pairs = a.join(b, [*same, F.col("a.mmsi") < F.col("b.mmsi"), lo <= hi, near]).select(
        *[F.col(f"a.{k}") for k in by], F.col("a.mmsi").alias("mmsi_1"), F.col("b.mmsi").alias("mmsi_2"),
        F.col("a.motion").alias("motion_1"), F.col("b.motion").alias("motion_2"), lo.alias("lo"), hi.alias("hi"),
    )

    def within_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance, second = _closest(batch)
            closest = pa.StructArray.from_arrays([pa.array(distance), pa.array(second)], ["distance_nm", "t"])
            yield batch.append_column("closest", closest).filter(pa.array(distance <= max_nm))

    closest = T.StructType().add("distance_nm", "double").add("t", "long")
    return pairs.mapInArrow(within_reach, T.StructType([*pairs.schema, T.StructField("closest", closest)]))
