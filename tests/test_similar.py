"""Similar voyages against the plain recurrence over all pairs of voyages, on made-up tracks."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from wakeline.functions.geo import EARTH_RADIUS_NM
from wakeline.operators.movement import summarise_voyages
from wakeline.operators.similar import path_gap, path_gaps, similar_voyages

T0 = dt.datetime(2021, 12, 1)
PINGS = "mmsi long, voyage_no int, timestamp timestamp, latitude double, longitude double, step_nm double"


def _nm(p, q):
    a, b = math.radians(p[0]), math.radians(q[0])
    h = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(q[1] - p[1]) / 2) ** 2
    return 2 * EARTH_RADIUS_NM * math.asin(math.sqrt(h))


def _plain_gap(a, b):
    table = {}
    for i, p in enumerate(a):
        for j, q in enumerate(b):
            before = [table[c] for c in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if c in table]
            table[i, j] = max(_nm(p, q), min(before, default=0.0))
    return table[len(a) - 1, len(b) - 1]


def _path(rng, route, shift, n):
    steps = sorted([0.0, 1.0, *(rng.random() for _ in range(n - 2))])
    (y0, x0), (y1, x1) = route
    return [(y0 + s * (y1 - y0) + rng.uniform(-shift, shift), x0 + s * (x1 - x0) + rng.uniform(-shift, shift)) for s in steps]


def test_gap_equals_plain_recurrence():
    rng = random.Random(3)
    for _ in range(300):
        a = _path(rng, ((55.0, 14.0), (55.02, 14.05)), 0.006, rng.randrange(2, 15))
        b = _path(rng, ((55.0, 14.0), (55.02, 14.05)), 0.006, rng.randrange(2, 15))
        a, b = a[:rng.randrange(1, 16)], b[:rng.randrange(1, 16)]
        limit, want = rng.choice([0.3, 0.6, 1.0, 3.0]), _plain_gap(a, b)
        got = path_gap(np.radians(a), np.radians(b), limit)
        assert got == (pytest.approx(want, abs=1e-9) if want <= limit else None)


def test_many_pairs_at_once_equal_plain_recurrence():
    rng = random.Random(4)
    pairs = [[_path(rng, ((55.0, 14.0), (55.02, 14.05)), 0.006, rng.randrange(2, 15))[:rng.randrange(1, 16)] for _ in "ab"] for _ in range(200)]
    found = path_gaps(*[[np.radians(path) for path in side] for side in zip(*pairs)], 1.0)
    wanted = [_plain_gap(a, b) for a, b in pairs]
    assert [gap is None for gap in found] == [gap > 1.0 for gap in wanted] and None in found
    assert all(gap is None or gap == pytest.approx(want) for gap, want in zip(found, wanted))


def test_pairs_equal_brute_force(spark):
    rng = random.Random(4)
    routes = [((55.0, 14.0), (55.1, 14.2)), ((55.1, 14.2), (55.0, 14.0)), ((55.0, 179.95), (55.1, -179.85)), ((55.0, 14.0), (55.1, 14.0))]
    voyages = {}
    for mmsi in range(1, 9):
        for no in range(1, 5):
            (y0, x0), (y1, x1) = rng.choice(routes)
            path = _path(rng, ((y0, x0), (y1, x1 + 360 if x1 < x0 - 180 else x1)), rng.choice([0.001, 0.004]), 30)
            voyages[mmsi, no] = [(y, x - 360 if x > 180 else x) for y, x in path]
    voyages[9, 1] = [(55.0, 14.0), (55.001, 14.001)]  # too short to compare
    voyages[9, 2] = voyages[9, 1]
    rows = [
        (m, no, T0 + dt.timedelta(hours=5 * no, seconds=60 * i + m), *p, _nm(path[i - 1], p) if i else None)
        for (m, no), path in voyages.items() for i, p in enumerate(path)
    ]
    rng.shuffle(rows)
    pings = spark.createDataFrame(rows, PINGS)
    got = {(r.mmsi_1, r.voyage_no_1, r.mmsi_2, r.voyage_no_2): (r.gap_nm, r.lag_seconds)
           for r in similar_voyages(pings, summarise_voyages(pings)).collect()}
    keys = sorted(k for k in voyages if k[0] < 9)
    want = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            gap = _plain_gap(voyages[a], voyages[b])
            if gap <= 0.5:
                want[(*a, *b)] = (pytest.approx(gap, abs=1e-9), 18000 * (b[1] - a[1]) + b[0] - a[0])
    assert len(want) > 20 and got == want


def test_no_voyages(spark):
    pings = spark.createDataFrame([], PINGS)
    assert similar_voyages(pings, summarise_voyages(pings)).collect() == []
