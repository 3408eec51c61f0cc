"""Open-ended track jobs: simplification tolerance, convoys, routes."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from wakeline.operators.patterns import convoys
from wakeline.operators.simplify import simplify_tracks
from wakeline.operators.tracks import minute_snapshots
from wakeline.plans import profiles

T0 = dt.datetime(2021, 12, 1, 6, 0, 0)
PINGS = "timestamp timestamp, mmsi long, latitude double, longitude double, sog double, navigational_status string, name string, ship_type string"


def _seg_dist(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    seg = dx * dx + dy * dy
    t = 0.0 if seg == 0 else min(1.0, max(0.0, ((px - ax) * dx + (py - ay) * dy) / seg))
    return math.hypot(px - ax - t * dx, py - ay - t * dy)


def test_simplified_tracks_stay_within_tolerance(spark, sf001):
    from wakeline.plans.profiles import _denoised

    pings = _denoised(spark, sf001).select("mmsi", "timestamp", "latitude", "longitude")
    kept = simplify_tracks(pings, tolerance_nm=0.05).toPandas()
    full = pings.dropDuplicates(["mmsi", "timestamp"]).toPandas()
    assert 0 < len(kept) < len(full)
    for mmsi, g in full.groupby("mmsi"):
        g = g.sort_values("timestamp")
        k = kept[kept.mmsi == mmsi].sort_values("timestamp")
        assert k.timestamp.iloc[0] == g.timestamp.iloc[0] and k.timestamp.iloc[-1] == g.timestamp.iloc[-1]
        kt = k.timestamp.to_numpy()
        for r in g.itertuples():
            i = np.searchsorted(kt, np.datetime64(r.timestamp), side="right")
            if i == 0 or kt[i - 1] == np.datetime64(r.timestamp):
                continue
            a, b = k.iloc[i - 1], k.iloc[i]
            c = math.cos(math.radians((a.latitude + b.latitude) / 2)) * 60
            d = _seg_dist(r.longitude * c, r.latitude * 60, a.longitude * c, a.latitude * 60, b.longitude * c, b.latitude * 60)
            assert d <= 0.05 + 1e-3


def test_convoy_of_three_found(spark):
    rows = []
    for m in range(15):
        t = T0 + dt.timedelta(minutes=m, seconds=10)
        for k, mmsi in enumerate([11, 12, 13]):
            rows.append((t, mmsi, 55.0 + 0.002 * k + 0.003 * m, 14.0, 8.0, "x", None, "Cargo"))
        rows.append((t, 14, 55.5, 14.5, 8.0, "x", None, "Cargo"))
    snaps = minute_snapshots(spark.createDataFrame(rows, PINGS))
    got = convoys(snaps).collect()
    assert len(got) == 1 and got[0]["members"] == [11, 12, 13] and got[0]["n_minutes"] == 15


def test_routes_assign_every_voyage(spark, sf001):
    routes = profiles.route_clustering(spark, sf001)
    voyages = profiles.vessel_voyages(spark, sf001)
    assert routes.count() == voyages.count()
    assert routes.filter((F.col("route_id") < 0) | (F.col("route_id") > 7)).count() == 0
