"""Cleaning and ranking rules on small hand-built tracks."""

import datetime as dt

from wakeline.operators import encounters as enc
from wakeline.operators import tracks as trk

T0 = dt.datetime(2021, 12, 1, 0, 0, 0)
PINGS = "timestamp timestamp, mmsi long, latitude double, longitude double, sog double, navigational_status string, name string, ship_type string"


def _p(mmsi, sec, lat=55.2, lon=14.2, sog=5.0, status="Under way using engine", name="A", st="Cargo"):
    return (T0 + dt.timedelta(seconds=sec), mmsi, lat, lon, sog, status, name, st)


def test_ship_type_exclusion(spark):
    rows = [_p(1, 0, st="TUG"), _p(2, 0, st="Towing long/wide"), _p(3, 0, st="Cargo"), _p(4, 0, st=None),
            _p(5, 0, st="Search and rescue (SAR)")]
    kept = {r["mmsi"] for r in trk.exclude_service_vessels(spark.createDataFrame(rows, PINGS)).collect()}
    assert kept == {3, 4}


def test_status_filter_is_exact(spark):
    rows = [_p(1, 0, status="Moored"), _p(1, 10, status="moored"), _p(1, 20, status=None), _p(1, 30)]
    kept = sorted(r["navigational_status"] for r in trk.moving_vessels(spark.createDataFrame(rows, PINGS)).collect())
    assert kept == ["Under way using engine", "moored"]


def test_lower_median_decides_moving(spark):
    rows = [_p(1, 0, sog=0.2), _p(1, 10, sog=0.9), _p(2, 0, sog=0.5), _p(3, 0, sog=None)]
    kept = {r["mmsi"] for r in trk.moving_vessels(spark.createDataFrame(rows, PINGS)).collect()}
    assert kept == {2}


def test_repeated_times_and_short_tracks(spark):
    rows = [_p(1, 0), _p(1, 0, lat=55.2001), _p(1, 0, lat=55.2002), _p(2, 0), _p(2, 60, lat=55.201)]
    out = trk.clean_tracks(spark.createDataFrame(rows, PINGS)).collect()
    assert [(r["mmsi"], r["latitude"]) for r in out] == [(1, 55.2)]


def test_trajectory_window_edge(spark):
    rows = [_p(1, 0), _p(1, 600), _p(1, 1201)]
    events = spark.createDataFrame(
        [(1, None, 2, None, T0 + dt.timedelta(seconds=600), 55.2, 14.2, 0.05)],
        "mmsi_1 long, name_1 string, mmsi_2 long, name_2 string, event_timestamp timestamp, "
        "event_latitude double, event_longitude double, pair_distance_nm double",
    )
    got = [r["timestamp"] for r in enc.event_trajectory(spark.createDataFrame(rows, PINGS), events).collect()]
    assert got == [T0, T0 + dt.timedelta(seconds=600)]


def _cands(spark, rows):
    schema = ("mmsi_1 long, name_1 string, timestamp_1 timestamp, latitude_1 double, longitude_1 double, "
              "mmsi_2 long, name_2 string, timestamp_2 timestamp, latitude_2 double, longitude_2 double, "
              "pair_distance_nm double, event_timestamp timestamp, event_latitude double, event_longitude double")
    full = [(m1, n1, T0 + dt.timedelta(minutes=k), 55.0, 14.0, m2, n2, T0 + dt.timedelta(minutes=k), 55.0, 14.0, d,
             T0 + dt.timedelta(minutes=k), 55.0, 14.0) for m1, n1, m2, n2, d, k in rows]
    return spark.createDataFrame(full, schema)


def test_name_change_splits_encounters(spark):
    c = _cands(spark, [(1, "A", 2, "B", 0.05, 0), (1, None, 2, "B", 0.04, 1)])
    assert enc.encounter_summary(c).count() == 2
    ev = enc.closest_events(enc.encounter_summary_with_events(c)).collect()[0]
    assert ev["name_1"] is None and ev["pair_distance_nm"] == 0.04


def test_ties_rank_in_opposite_directions(spark):
    rows = [(1, "A", 2, "B", 0.03, 0)] + [(3, "C", 4, "D", 0.03 if k == 0 else 0.05, k) for k in range(5)]
    c = _cands(spark, rows)
    top = enc.top_encounters(enc.encounter_summary(c)).collect()
    assert [(r["mmsi_1"], r["n_events"]) for r in top] == [(1, 1), (3, 5)]
    ev = enc.closest_events(enc.encounter_summary_with_events(c)).collect()[0]
    assert (ev["mmsi_1"], ev["mmsi_2"]) == (3, 4)


def test_no_candidates_gives_empty_results(spark):
    c = _cands(spark, [(1, "A", 2, "B", 0.03, 0)]).limit(0)
    assert enc.closest_events(enc.encounter_summary_with_events(c)).count() == 0
    assert enc.top_encounters(enc.encounter_summary(c)).count() == 0
