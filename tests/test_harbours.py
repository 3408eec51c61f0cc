"""Harbour zones against a plain search over all pairs of made-up stays."""

import datetime as dt
import random

import pytest

from tests.test_motion import _nm
from wakeline.operators.harbours import harbour_zones, zones_as_areas

T0 = dt.datetime(2021, 12, 1)
STAYS = "mmsi long, start_time timestamp, mean_latitude double, mean_longitude double"


def _plain_zones(stays):
    near = [[j for j, q in enumerate(stays) if _nm(*p[2:], *q[2:]) <= 0.3] for p in stays]
    crowded = {i for i, n in enumerate(near) if len({stays[j][0] for j in n}) >= 5}
    zones, seen = {}, set()
    for start in sorted(crowded):
        if start in seen:
            continue
        core, todo = set(), [start]
        while todo:
            i = todo.pop()
            if i not in core:
                core.add(i)
                todo += [j for j in near[i] if j in crowded]
        seen |= core
        members = {j for i in core for j in near[i]}
        lat = sum(stays[j][2] for j in members) / len(members)
        lon = sum(stays[j][3] for j in members) / len(members)
        radius = max(_nm(*stays[j][2:], lat, lon) for j in members)
        zones[min(stays[i][:2] for i in core)] = (
            *(pytest.approx(v, abs=1e-7) for v in (lat, lon, radius)), len(members), len({stays[j][0] for j in members}))
    return zones


@pytest.mark.parametrize("seed, spread", [(1, 0.004), (2, 0.012)])
def test_zones_equal_plain_search(spark, seed, spread):
    rng = random.Random(seed)
    places = [(55.0 + rng.uniform(0, 0.06), 14.0 + rng.uniform(0, 0.1)) for _ in range(9)]
    stays = []
    for i in range(260):
        lat, lon = rng.choice(places)
        stays.append((rng.randrange(1, 14), T0 + dt.timedelta(minutes=i), lat + rng.gauss(0, spread), lon + rng.gauss(0, 2 * spread)))
    stays += [(99, T0 + dt.timedelta(minutes=i), 54.0, 13.0) for i in range(20)]  # one vessel at its own berth
    zones = harbour_zones(spark.createDataFrame(stays, STAYS))
    got = {(r.first_mmsi, r.first_start): tuple(r)[2:] for r in zones.collect()}
    want = _plain_zones(stays)
    assert want and got == want
    areas = zones_as_areas(zones)
    assert areas.columns == ["area_id", "area_name", "center_lat", "center_lon", "radius_nm"]
    assert areas.select("area_id").distinct().count() == len(want)


def test_no_stays(spark):
    assert harbour_zones(spark.createDataFrame([], STAYS)).collect() == []
