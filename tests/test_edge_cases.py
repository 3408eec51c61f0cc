"""Long chains, long fields, repeats, hot spots of the calendar and the map: small inputs with known results."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from wakeline.functions.text import csv_fields
from wakeline.operators.areas import area_membership
from wakeline.operators.encounters import network_components
from wakeline.operators.learning import report_features
from wakeline.operators.patterns import convoys
from wakeline.operators.spikes import iterative_spike_removal
from wakeline.operators.tracks import minute_snapshots, with_running_count
from wakeline.plans import encounters, ingest, state
from wakeline.sources.reports import STORED_COLUMNS
from wakeline.sources.sinks import read_ping_store

T0 = dt.datetime(2021, 12, 5, 10, 0)
PINGS = ("timestamp timestamp, mmsi long, latitude double, longitude double, sog double, "
         "navigational_status string, name string, ship_type string")


def ping(seconds, mmsi=1, lat=55.0, lon=14.0, sog=8.0):
    return (T0 + dt.timedelta(seconds=seconds), mmsi, lat, lon, sog, "x", None, "Cargo")


def test_a_chain_of_encounters_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)], "mmsi_1 long, mmsi_2 long")
    rows = network_components(chain).collect()
    assert len(rows) == 201 and {r.component_id for r in rows} == {0} and {r.component_size for r in rows} == {201}
    assert sorted(r.n_links for r in rows) == [1, 1] + [2] * 199


def test_long_quoted_fields(spark):
    long = "x" * 100_000
    lines = [f'a,"{long}",b', 'a,"' + '""' * 50_000 + '",b', f'a,"{long}']
    fields = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "line string").select(csv_fields("line")).collect()]
    assert fields == [["a", long, "b"], ["a", '"' * 50_000, "b"], ["a", long]]


def test_passing_vessels_make_no_convoy(spark):
    rows = []
    for m in range(18):
        rows += [ping(60 * m, mmsi, 55 + 0.002 * i + 0.003 * m) for i, mmsi in enumerate((11, 12))]
        rows.append(ping(60 * m, 100 + m, 55 + 0.003 * m + 0.001))
    assert convoys(minute_snapshots(spark.createDataFrame(rows, PINGS))).count() == 0


def test_a_visitor_does_not_end_a_convoy(spark):
    rows = []
    for m in range(18):
        rows += [ping(60 * m, mmsi, 55 + 0.002 * i + 0.003 * m) for i, mmsi in enumerate((11, 12, 13))]
        if 7 <= m < 11:
            rows.append(ping(60 * m, 5, 55 + 0.003 * m + 0.001))
    found = convoys(minute_snapshots(spark.createDataFrame(rows, PINGS))).collect()
    assert [(r.members, r.n_minutes) for r in found] == [([11, 12, 13], 18)]


def sailing(minutes_by_mmsi, lat=55.0):
    """Vessels that sail side by side in the given minutes."""
    return [ping(60 * m, mmsi, lat + 0.001 * (mmsi % 10) + 0.003 * m) for mmsi, minutes in minutes_by_mmsi.items() for m in minutes]


def test_vessels_that_join_and_leave_do_not_end_a_convoy(spark):
    rows = sailing({11: range(24), 12: range(24), 13: range(24), 14: range(12), 15: range(6, 18)})
    (found,) = convoys(minute_snapshots(spark.createDataFrame(rows, PINGS))).collect()
    assert (found.start_time, found.n_minutes, found.members) == (T0, 24, [11, 12, 13, 14, 15])


def test_a_convoy_that_splits_goes_on_as_two(spark):
    # The smaller part leaves in minute 12; its time counts from nine minutes before.
    rows = sailing({m: range(12) for m in range(11, 18)})
    rows += [ping(60 * m, i, 55 + 0.001 * (i % 10) + 0.003 * m + (0.5 if i < 14 else 0)) for i in range(11, 18) for m in range(12, 30)]
    found = convoys(minute_snapshots(spark.createDataFrame(rows, PINGS))).collect()
    assert sorted((r.members, r.n_minutes) for r in found) == [([11, 12, 13], 27), (list(range(11, 18)), 30)]


def test_repeats_of_a_first_row_belong_to_its_run(spark):
    rows = [(*ping(0), False), (*ping(60), False), (*ping(60), True), (*ping(60), False)]
    d = with_running_count(spark.createDataFrame(rows, PINGS + ", starts boolean"), "starts", "run")
    assert sorted((r.timestamp, r.run) for r in d.collect()) == [(T0, 0)] + [(T0 + dt.timedelta(seconds=60), 1)] * 3


def test_next_speed_across_a_chunk_edge(spark):
    rows = [ping(s, lat=55 + s / 1e5, sog=float(i)) for i, s in enumerate((500, 590, 610, 700, 1250))]
    found = {r.sog: r.next_sog_f for r in report_features(spark.createDataFrame(rows, PINGS)).collect()}
    assert found == {0.0: 1.0, 1.0: 2.0, 2.0: 3.0, 3.0: 4.0, 4.0: -1.0}


def test_spike_removal_carries_a_state_over_chunks(spark):
    # No ping of the far track can be reached from the second one for several one-minute chunks.
    rows = [ping(0), ping(30, lat=55.001)] + [ping(60 * i, lat=55.08) for i in range(1, 15)]
    kept = iterative_spike_removal(spark.createDataFrame(rows, PINGS), chunk_seconds=60).collect()
    first = min(i for i in range(1, 15) if 0.079 * 60.0405 <= 40 * (60 * i - 30) / 3600)
    assert first > 5 and len(kept) == 2 + 15 - first


def test_longitude_180_belongs_to_areas_on_both_sides(spark):
    areas = spark.createDataFrame([(1, "a", 0.0, 179.9, 20.0), (2, "b", 0.0, -179.9, 20.0)],
                                  "area_id long, area_name string, center_lat double, center_lon double, radius_nm double")
    rows = [ping(0, lat=0.0, lon=180.0), ping(0, lat=0.0, lon=-180.0)]
    assert area_membership(spark.createDataFrame(rows, PINGS), areas).count() == 4


def test_state_without_exports(spark, tmp_path):
    schema = PINGS + ", received_at timestamp, source_file string"
    assert state.merge_exports(spark.createDataFrame([], schema), str(tmp_path / "s")) == 0
    assert state.read_state(spark, str(tmp_path / "s")).count() == 0


def test_pings_without_ship_type(spark):
    rows = [ping(60 * i, mmsi, 55 + 0.001 * i, 14 + 0.0005 * mmsi) for i in range(5) for mmsi in (1, 2)]
    pings = spark.createDataFrame(rows, PINGS)
    found = encounters.EncounterAnalysis(pings.drop("ship_type", "name")).event.collect()
    assert found == encounters.EncounterAnalysis(pings).event.collect() and len(found) == 1


HEADER = "# Timestamp,MMSI,Latitude,Longitude,SOG,Navigational status,Name,Ship type"
RECORD = "05/12/2021 10:00:00,219000001,55.2,14.2,5.0,x,A,Cargo"


def export(spark, name, *lines):
    return spark.createDataFrame([(name, i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")


def test_an_export_that_becomes_invalid_loses_its_rows(spark, tmp_path):
    store = str(tmp_path / "store")
    for lines, kept in (((HEADER, RECORD), 1), ((HEADER.replace("MMSI,", "Id,"), RECORD), 0)):
        both = export(spark, "2021.csv", *lines).unionByName(export(spark, "b.csv", HEADER, RECORD))
        ingest.ingest_reports(both, store, pattern=None)
        found = [r.source_file for r in read_ping_store(spark, store, STORED_COLUMNS).collect()]
        assert sorted(found) == ["2021"] * kept + ["b"]


def test_a_store_of_rejected_exports_is_empty(spark, tmp_path):
    store = str(tmp_path / "store")
    ingest.ingest_reports(export(spark, "a.csv", "x,y", "1,2"), store, pattern=None)
    assert read_ping_store(spark, store, STORED_COLUMNS).count() == 0


def test_each_day_is_analysed_by_itself(spark, sf0001):
    rows = encounters.daily_encounter_runs(spark, sf0001).collect()
    day = max(rows, key=lambda r: (r.n_candidates, r.source_file))
    positions = spark.read.parquet(os.path.join(sf0001, "positions.parquet")).filter(F.col("source_file") == day.source_file)
    alone = encounters.analyse_positions(positions)
    assert (day.n_loaded, day.n_denoised) == (alone.pings.count(), alone.denoised.count())
    event = alone.event.collect()
    assert [getattr(day, c) for c in ("mmsi_1", "mmsi_2")] == ([event[0].mmsi_1, event[0].mmsi_2] if event else [None, None])
    assert len({r.source_file for r in rows}) == len(rows)
