"""Proximity search: exactness of the cube join, grid-search edge cases, geometry."""

import math

import pytest
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_nm
from wakeline.operators.proximity import complete_pairs, proximity_candidates

SNAP = "mmsi long, time_bucket long, timestamp timestamp, latitude double, longitude double, name string, sog double, lat_cell long, lon_cell long"


def _snaps(spark, points, bucket=0):
    import datetime as dt

    rows = []
    for i, (lat, lon) in enumerate(points):
        rows.append((1000 + i, bucket, dt.datetime(2021, 12, 1, 0, 0, 5), lat, lon, f"V{i}", 5.0,
                     math.floor(lat / 0.004), math.floor(lon / 0.004)))
    return spark.createDataFrame(rows, SNAP)


def _brute(points, lo, hi):
    from math import atan2, cos, radians, sin, sqrt

    R = 6371.0088 * 0.539956803
    out = set()
    for i, (la1, lo1) in enumerate(points):
        for j, (la2, lo2) in enumerate(points):
            if i >= j:
                continue
            p1, p2 = radians(la1), radians(la2)
            a = sin((p2 - p1) / 2) ** 2 + cos(p1) * cos(p2) * sin((radians(lo2) - radians(lo1)) / 2) ** 2
            d = 2 * atan2(sqrt(min(a, 1.0)), sqrt(1 - min(a, 1.0))) * R
            if lo <= d <= hi:
                out.add((1000 + i, 1000 + j))
    return out


def test_complete_search_equals_brute_force(spark):
    import random

    rnd = random.Random(7)
    points = []
    for clat, clon in [(55.2279, 14.2450), (0.0, 179.9995), (89.9995, 10.0), (-89.9996, -60.0), (55.0, -179.9999)]:
        for _ in range(25):
            points.append((max(-90.0, min(90.0, clat + rnd.uniform(-0.002, 0.002))),
                           ((clon + rnd.uniform(-0.003, 0.003) + 180.0) % 360.0) - 180.0))
    got = {(r[0], r[1]) for r in complete_pairs(_snaps(spark, points)).select("mmsi_1", "mmsi_2").collect()}
    assert got == _brute(points, 0.01, 0.1)


def test_complete_event_longitude_wraps(spark):
    df = complete_pairs(_snaps(spark, [(0.0, 179.9995), (0.0, -179.9995)]))
    row = df.collect()[0]
    assert row["event_longitude"] == pytest.approx(-180.0)
    assert row["pair_distance_nm"] == pytest.approx(0.060041, abs=1e-6)


@pytest.mark.parametrize(
    "a,b,expected",
    [
        ((55.2250, 14.2450), (55.2255, 14.2450), 1),  # one cell, inside the band
        ((55.2279, 14.2450), (55.2281, 14.2450), 0),  # across a cell edge
        ((55.2250, 14.2445), (55.2250, 14.2470), 0),  # outside the 0.002-degree box
        ((55.2250, 14.2450), (55.2251, 14.2450), 0),  # closer than 0.01 NM
    ],
)
def test_grid_search_edge_cases(spark, a, b, expected):
    assert proximity_candidates(_snaps(spark, [a, b])).count() == expected


def test_pair_found_has_midpoint(spark):
    import datetime as dt

    rows = [
        (1, 0, dt.datetime(2021, 12, 1, 0, 0, 5), 55.2250, 14.2450, "A", 5.0, 13806, 3561),
        (2, 0, dt.datetime(2021, 12, 1, 0, 0, 10), 55.2255, 14.2450, None, 5.0, 13806, 3561),
    ]
    r = proximity_candidates(spark.createDataFrame(rows, SNAP)).collect()[0]
    assert r["pair_distance_nm"] == pytest.approx(0.030020, abs=1e-6)
    assert r["event_timestamp"] == dt.datetime(2021, 12, 1, 0, 0, 7)
    assert r["name_2"] is None


@pytest.mark.parametrize(
    "p,q,nm",
    [((55.225, 14.245), (56.225, 14.245), 60.040540), ((55.225, 14.245), (55.225, 15.245), 34.244142),
     ((0.0, 179.9995), (0.0, -179.9995), 0.060041), ((56.0, 15.6), (55.225, 14.245), 65.391935)],
)
def test_haversine_distances(spark, p, q, nm):
    df = spark.range(1).select(haversine_nm(F.lit(p[0]), F.lit(p[1]), F.lit(q[0]), F.lit(q[1])).alias("d"))
    assert df.first()["d"] == pytest.approx(nm, abs=1e-6)
