"""Closest approach, collision signs and collision courses against plain loops over every second."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS_NM
from wakeline.operators.approach import closest_approach, collision_evidence, track_legs
from wakeline.operators.courses import collision_courses
from wakeline.operators.motion import close_legs, motion

T0 = dt.datetime(2021, 12, 1, 6, 0, 0)
EPOCH = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
PINGS = (
    "timestamp timestamp, mmsi long, latitude double, longitude double, sog double, navigational_status string, "
    "name string, ship_type string, cog double, heading long"
)


def _ping(second, mmsi, lat, lon, sog=6.0, cog=None, heading=None):
    return (T0 + dt.timedelta(seconds=second), mmsi, lat, lon, sog, "x", None, None, cog, heading)


def _nm(lat1, lon1, lat2, lon2):
    p, q = math.radians(lat1), math.radians(lat2)
    a = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_NM * math.asin(math.sqrt(a))


def _tracks(seed):
    """Six made-up vessels that report every 20 to 400 seconds and sail through the same water."""
    rng = random.Random(seed)
    tracks = {}
    for mmsi in range(1, 7):
        second, lat, lon = rng.randrange(100), 55.0 + rng.uniform(-0.01, 0.01), 14.0 + rng.uniform(-0.01, 0.01)
        tracks[mmsi] = []
        while second < 3000:
            tracks[mmsi].append((second, lat, lon))
            step = rng.randrange(20, 400)
            second, lat, lon = second + step, lat + rng.uniform(-1, 1) * step * 2e-5, lon + rng.uniform(-1, 1) * step * 3e-5
    return tracks


def _at(track, second):
    for (s, la, lo), (t, lb, lp) in zip(track, track[1:]):
        if s <= second <= t:
            w = (second - s) / (t - s)
            return la + w * (lb - la), lo + w * (lp - lo)
    return None


@pytest.mark.parametrize("seed", [1, 2])
def test_closest_approach_equals_every_second(spark, seed):
    tracks = _tracks(seed)
    pings = spark.createDataFrame([_ping(*p[:1], m, *p[1:]) for m, track in tracks.items() for p in track], PINGS)
    got = closest_approach(close_legs(track_legs(pings), 0.1)).collect()
    expected = {}
    for a in tracks:
        for b in range(a + 1, 7):
            both = [(s, _at(tracks[a], s), _at(tracks[b], s)) for s in range(3000)]
            d = min(_nm(*p, *q) for _, p, q in both if p and q)
            if d <= 0.1:
                expected[a, b] = d
    assert expected and {(r.mmsi_1, r.mmsi_2): pytest.approx(r.cpa_distance_nm, abs=1e-9) for r in got} == expected


def test_pair_is_found_across_the_antimeridian(spark):
    rows = [_ping(0, 1, 10.0, 179.999), _ping(60, 1, 10.0, -179.999), _ping(0, 2, 10.0, -179.999), _ping(60, 2, 10.0, 179.999)]
    row = closest_approach(close_legs(track_legs(spark.createDataFrame(rows, PINGS)), 0.1)).collect()[0]
    assert row.cpa_time == T0 + dt.timedelta(seconds=30) and row.cpa_distance_nm < 1e-6


def test_vessel_that_stops_and_vessel_that_falls_silent(spark):
    # 1 sails east and stops at the meeting point, 2 comes from the north and is not heard again
    rows = [_ping(s, 1, 55.0, 14.0 + 5e-5 * min(s, 600), 6.0 if s < 600 else 0.1) for s in range(0, 1200, 30)]
    rows += [_ping(s, 2, 55.0 + 5e-5 * (600 - s), 14.03, 9.0) for s in range(0, 601, 30)]
    pings = spark.createDataFrame(rows, PINGS)
    legs = track_legs(pings)
    row = collision_evidence(close_legs(legs, 0.11), legs, pings).collect()[0]
    assert (row.after_1, row.after_2, row.suspect) == ("stopped", "silent", True)
    assert row.speed_before_1 == pytest.approx(6.0) and row.speed_before_2 == pytest.approx(9.0)
    contact = row.contact_time - T0
    assert 590 <= contact.total_seconds() <= 600 and row.approach_knots == pytest.approx(12.5, abs=1.0)


def test_collision_courses_equal_every_second(spark):
    rng = random.Random(5)
    pings = [
        _ping(rng.randrange(0, 240), m, 55.0 + rng.uniform(-0.01, 0.01), 14.0 + rng.uniform(-0.02, 0.02), rng.choice([4.0, 12.0, None]),
              rng.choice([rng.uniform(0, 360), 360.0, None]), rng.choice([rng.randrange(360), 511]))
        for m in range(1, 25) for _ in range(2)
    ]
    pings = list({(p[0], p[1]): p for p in pings}.values())
    expected = {}
    for minute in range(0, 480, 60):
        held = {}
        for when, m, lat, lon, sog, *_, cog, heading in sorted(pings, key=lambda p: p[0]):
            age = minute - (when - T0).total_seconds()
            course = cog if cog is not None and cog < 360 else heading if heading < 360 else None
            if 0 <= age <= 180 and sog is not None and course is not None:
                held[m] = (age, lat, lon, sog / 3600 / 60.0405, math.radians(course))

        def place(m, s):
            age, lat, lon, v, c = held[m]
            return lat + (age + s) * v * math.cos(c), lon + (age + s) * v * math.sin(c) / math.cos(math.radians(lat))

        for a in held:
            for b in held:
                if a < b and _nm(*place(a, 0), *place(b, 0)) > 0.1:
                    d, s = min((_nm(*place(a, s), *place(b, s)), s) for s in range(1, 601))
                    if d <= 0.1:
                        expected[EPOCH + minute, a, b] = (s, pytest.approx(d, abs=1e-9))
    got = collision_courses(spark.createDataFrame(pings, PINGS)).collect()
    found = {(int(r.minute.replace(tzinfo=dt.timezone.utc).timestamp()), r.mmsi_1, r.mmsi_2): (r.seconds_to_closest, r.closest_distance_nm) for r in got}
    assert expected and found == expected


def test_slowly_closing_courses_meet_at_the_exact_second(spark):
    """Pairs on nearly the same course, each against a look at all of the next 600 seconds."""
    rng = np.random.default_rng(8)
    rows = []
    for pair in range(60):
        course, sog = rng.uniform(0, 360), rng.uniform(5, 20)
        for i, east in enumerate((0.0, rng.uniform(0.0031, 0.0036))):
            rows.append((dt.datetime(2021, 12, 1, 10), 2 * pair + i, 50.0 + pair / 10, 14 + east, round(sog + i * 0.1, 1),
                         float(round(course - i * rng.uniform(0, 2), 1) % 360), None))
    pings = spark.createDataFrame(rows, "timestamp timestamp, mmsi long, latitude double, longitude double, sog double, cog double, heading long")
    t, n_found = np.arange(1, 601), 0
    for found in collision_courses(pings).filter(F.col("minute") == F.lit(dt.datetime(2021, 12, 1, 10))).collect():
        places = []
        for _, _, lat, lon, sog, cog, _ in (rows[found.mmsi_1], rows[found.mmsi_2]):
            moved = sog * t / 3600 / 60.0405
            places.append((np.radians(lat + moved * np.cos(np.radians(cog))),
                           np.radians(lon + moved * np.sin(np.radians(cog)) / np.cos(np.radians(lat)))))
        (la1, lo1), (la2, lo2) = places
        a = np.sin((la2 - la1) / 2) ** 2 + np.cos(la1) * np.cos(la2) * np.sin((lo2 - lo1) / 2) ** 2
        n_found += 1
        assert found.seconds_to_closest == int(t[np.argmin(a)])
    assert n_found > 5


def test_distances_of_many_pairs_are_not_computed_one_by_one(spark):
    lane = spark.range(3).select(
        F.col("id").alias("mmsi"), F.lit(0).cast("long").alias("t_from"), F.lit(59).cast("long").alias("t_to"),
        motion(F.lit(0).cast("long"), F.lit(55.0), F.lit(14.0) + F.col("id") * 1e-3, F.lit(0.0), F.col("id") * -2e-5).alias("motion"),
    )
    close = close_legs(lane, 0.1)
    plan = close._jdf.queryExecution().executedPlan().toString()
    assert "lambda" not in plan and "MapInArrow" in plan
    moments = {(r.mmsi_1, r.mmsi_2, r.lo): r.closest.t for r in close.collect()}
    assert moments[0, 1, 30] == 50 and moments[0, 2, 30] == 50 and moments[0, 1, 0] == 29


def test_longer_slices_find_the_same_closest_seconds(spark):
    rng = np.random.default_rng(8)
    rows = [(i, 60, 659, (60, *map(float, p), *map(float, v))) for i, (p, v) in enumerate(
        zip(rng.uniform((55.0, 14.0), (55.05, 14.1), (60, 2)), rng.normal(scale=4e-5, size=(60, 2))))]
    legs = spark.createDataFrame(rows, "mmsi long, t_from long, t_to long, motion struct<t0: long, lat: double, lon: double, lat_rate: double, lon_rate: double>")

    def meetings(**sizes) -> dict:
        found = close_legs(legs, 0.1, **sizes).groupBy("mmsi_1", "mmsi_2").agg(F.min("closest").alias("c")).collect()
        return {(r["mmsi_1"], r["mmsi_2"]): tuple(r["c"]) for r in found}

    def apart(one, two):
        seconds = np.arange(60, 660)
        (lat1, lon1), (lat2, lon2) = (
            [np.radians(m[1 + k] + (seconds - m[0]) * m[3 + k]) for k in (0, 1)] for m in (one[3], two[3]))
        a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
        return (2 * EARTH_RADIUS_NM * np.arcsin(np.sqrt(a))).min()

    close = {(a[0], b[0]) for i, a in enumerate(rows) for b in rows[i + 1:] if apart(a, b) <= 0.1}
    long_slices = meetings(slice_seconds=120, cube_nm=1.0)
    assert len(close) > 20 and set(long_slices) == close and long_slices == meetings()
