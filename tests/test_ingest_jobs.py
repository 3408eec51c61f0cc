"""Raw-export ingest: reference SQL agreement, per-file store and edge cases."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck, rows_of
from wakeline.functions.text import csv_fields, normalize_header
from wakeline.plans import ingest as jobs
from wakeline.plans import ingest_oracle as sql
from wakeline.sources.reports import STORED_COLUMNS, MissingColumnsError
from wakeline.sources.sinks import ping_store, read_ping_store

JOBS = [
    "normalize_report_headers", "validate_report_headers", "parse_report_lines",
    "quarantine_report_lines", "ingest_retention_report", "file_completeness_check",
    "ingest_daily_reports", "ingest_new_files", "positions_retention_by_file",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001), getattr(sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["parse_report_lines", "quarantine_report_lines", "ingest_daily_reports"])
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), getattr(sql, name.upper() + "_SQL"))


def test_header_names(spark):
    df = spark.createDataFrame([("# Timestamp",), ("Ship type",), ("A#B",), ("Speed (kn)",), ("SOG ",), ("Ørn",)], "h string")
    got = [r[0] for r in df.select(normalize_header(F.col("h"))).collect()]
    assert got == ["timestamp", "ship_type", "ab", "speed_kn", "sog", "rn"]


def test_csv_fields_honour_quotes(spark):
    df = spark.createDataFrame([('a,"b, c",,"x""y", d ',), ('1,"open, quote',), ("",)], "line string")
    got = [r[0] for r in df.select(csv_fields("line")).collect()]
    assert got == [["a", "b, c", "", 'x"y', " d "], ["1", "open, quote"], [""]]


def _lines(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


HEADER = "# Timestamp,MMSI,Latitude,Longitude,Navigational status,SOG,Name,Ship type"
SWAPPED = "MMSI,# Timestamp,Longitude,Latitude,Navigational status,SOG,Name,Ship type"


def test_reordered_header_binds_by_name(spark):
    lines = _lines(spark, {
        "aisdk-2021-12-01.csv": [HEADER, "01/12/2021 00:00:05,219000001,55.2250,14.2450,Under way,5.1,ALPHA,Cargo"],
        "aisdk-2021-12-02.csv": [SWAPPED, "219000001,01/12/2021 00:00:05,14.2450,55.2250,Under way,5.1,ALPHA,Cargo"],
    })
    ing = jobs.ReportIngest(lines)
    got = rows_of(ing.stored.drop("source_file"))
    assert len(got) == 2 and got[0] == got[1]


def test_ingest_store_replaces_only_its_file(spark):
    store = tempfile.mkdtemp(prefix="wakeline-store-")
    first = _lines(spark, {
        "aisdk-2021-12-01.csv": [HEADER, "01/12/2021 00:00:05,219000001,55.2250,14.2450,Under way,5.1,A,Cargo"],
        "aisdk-2021-12-02.csv": [HEADER, "02/12/2021 00:00:05,219000002,55.2250,14.2450,Under way,5.1,B,Cargo"],
    })
    jobs.ingest_reports(first, store, pattern="aisdk-2021-12-*.csv")
    again = _lines(spark, {
        "aisdk-2021-12-02.csv": [HEADER, "02/12/2021 00:00:09,219000002,57.0,10.0,Under way,5.1,B,Cargo"],
    })
    jobs.ingest_reports(again, store, pattern="aisdk-2021-12-*.csv")
    stored = read_ping_store(spark, store, STORED_COLUMNS)
    by_file = {r["source_file"]: r["n"] for r in stored.groupBy("source_file").agg(F.count("*").alias("n")).collect()}
    assert by_file == {"aisdk-2021-12-01": 1}
    listed = {r["dataset"]: r["n_rows"] for r in ping_store(spark, store).files().collect()}
    assert listed == {"aisdk-2021-12-01": 1, "aisdk-2021-12-02": None}


def test_ingest_needs_a_matching_file(spark):
    lines = _lines(spark, {"other.csv": [HEADER]})
    with pytest.raises(FileNotFoundError):
        jobs.ingest_reports(lines, tempfile.mkdtemp(), pattern="aisdk-2021-12-*.csv")


def test_strict_ingest_names_missing_columns(spark):
    lines = _lines(spark, {"aisdk-2021-12-03.csv": ["# Timestamp,MMSI,Longitude,SOG", "x,y,z,w"]})
    with pytest.raises(MissingColumnsError, match="aisdk-2021-12-03.csv lacks latitude, navigational_status"):
        jobs.ingest_reports(lines, tempfile.mkdtemp(), strict=True)


def test_incremental_ingest_is_idempotent(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "report_lines.parquet"))
    deliveries = spark.read.parquet(os.path.join(sf001, "report_files.parquet"))
    store = tempfile.mkdtemp(prefix="wakeline-store-")
    jobs.apply_new_deliveries(lines, deliveries, store)
    once = rows_of(read_ping_store(spark, store, STORED_COLUMNS))
    assert jobs.apply_new_deliveries(lines, deliveries, store).count() == 0
    assert rows_of(read_ping_store(spark, store, STORED_COLUMNS)) == once


def test_area_store_equals_the_default_ingest_and_replaces_only_its_files(spark, sf001):
    from pyspark.sql import functions as F

    from wakeline.plans import ingest
    from wakeline.sources.tables import read_report_lines, shared_dir

    lines = read_report_lines(spark, sf001)
    areas = spark.createDataFrame(
        [(1, 55.225, 14.245, 50.0), (2, -40.0, 100.0, 5.0)], "area_id long, center_lat double, center_lon double, radius_nm double"
    )
    store = shared_dir(spark, "areas")
    counts = ingest.ingest_areas(lines, areas, store)
    expected = ingest.ingest_daily_reports(spark, sf001)
    got = ingest.read_area_store(spark, store)
    assert got.select("area_id").distinct().collect() == [(1,)]
    assert got.drop("area_id").exceptAll(expected).count() == 0 and got.count() == expected.count()
    assert sum(kept for _, _, _, kept in counts) == expected.count()
    name = next(f for area, f, _, kept in counts if area == 1 and kept)
    again = lines.filter((F.col("file_name") == name + ".csv") & (F.col("line_no") == 0))  # now a header only
    ingest.ingest_areas(again, areas, store)
    left = ingest.read_area_store(spark, store)
    assert left.filter(F.col("source_file") == name).count() == 0
    assert left.count() == expected.filter(F.col("source_file") != name).count()
