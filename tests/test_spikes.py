"""GPS-jump removal: one-pass gate against the iterative rule, and brute force."""

import datetime as dt
import math

import pandas as pd

from wakeline.operators.spikes import iterative_spike_removal
from wakeline.operators.tracks import PING_COLUMNS, TRACK_ORDER, denoise_tracks
from wakeline.plans.encounters import _analysis

SCHEMA = "timestamp timestamp, mmsi long, latitude double, longitude double, sog double, navigational_status string, name string, ship_type string"


def _spike_track(spark):
    t0 = dt.datetime(2021, 12, 1, 0, 0, 0)
    lats = [55.000, 55.001, 55.100, 55.002, 55.003]
    rows = [(t0 + dt.timedelta(minutes=i), 9, lat, 14.0, 5.0, "Under way", "X", "Cargo") for i, lat in enumerate(lats)]
    rows.append((t0 + dt.timedelta(minutes=4), 9, 55.003, 14.0, 5.0, "Under way", "X", "Cargo"))  # repeated time
    return spark.createDataFrame(rows, SCHEMA)


def test_one_pass_gate_loses_the_ping_after_a_spike(spark):
    kept = sorted(r["latitude"] for r in denoise_tracks(_spike_track(spark)).collect())
    assert kept == [55.0, 55.001, 55.003]


def test_iterative_rule_keeps_it(spark):
    kept = sorted(r["latitude"] for r in iterative_spike_removal(_spike_track(spark)).collect())
    assert kept == [55.0, 55.001, 55.002, 55.003]


def _brute(pdf: pd.DataFrame) -> set:
    R = 6371.0088 * 0.539956803
    out = set()
    pdf = pdf.sort_values(["mmsi", *TRACK_ORDER], na_position="last", kind="mergesort")
    for mmsi, g in pdf.groupby("mmsi", sort=False):
        if len(g) < 3:
            continue
        last = None
        for r in g.itertuples(index=False):
            t = r.timestamp.timestamp()
            if last is None:
                last = (t, r.latitude, r.longitude)
                out.add((mmsi, r.timestamp, r.latitude, r.longitude))
                continue
            p1, p2 = math.radians(last[1]), math.radians(r.latitude)
            a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
                (math.radians(r.longitude) - math.radians(last[2])) / 2) ** 2
            d = math.atan2(math.sqrt(min(a, 1)), math.sqrt(1 - min(a, 1))) * 2 * R
            if t > last[0] and d / ((t - last[0]) / 3600) <= 40.0:
                last = (t, r.latitude, r.longitude)
                out.add((mmsi, r.timestamp, r.latitude, r.longitude))
    return out


def test_iterative_rule_equals_sequential_scan(spark, sf001):
    moving = _analysis(spark, sf001).moving.select(*PING_COLUMNS)
    got = {(r["mmsi"], pd.Timestamp(r["timestamp"]), r["latitude"], r["longitude"])
           for r in iterative_spike_removal(moving, chunk_seconds=600).collect()}
    pdf = moving.toPandas()
    want = {(m, pd.Timestamp(t), la, lo) for m, t, la, lo in _brute(pdf)}
    assert got == want


def test_an_id_shared_by_two_vessels_needs_no_more_passes_for_a_longer_track(spark):
    t0 = dt.datetime(2021, 12, 1)

    def jobs(hours: int) -> int:
        rows = [(t0 + dt.timedelta(minutes=5 * i + 2 * far), 9, 55.0 + far, 14.0, 5.0, "Under way", "X", "Cargo")
                for i in range(12 * hours) for far in (0, 1)]
        spark.sparkContext.setJobGroup(f"shared-id-{hours}", "an id shared by two vessels")
        kept = iterative_spike_removal(spark.createDataFrame(rows, SCHEMA)).collect()
        assert len(kept) == 12 * hours and {r["latitude"] for r in kept} == {55.0}
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"shared-id-{hours}"))

    assert jobs(14) < jobs(4) + 10
