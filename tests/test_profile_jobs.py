"""Quality, density and movement jobs agree with their reference SQL."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from wakeline.functions.text import canonical_name
from wakeline.plans import profiles as jobs
from wakeline.plans import profiles_oracle as sql

JOBS = [
    "duplicate_ping_report", "dedup_positions", "late_report_audit", "invalid_mmsi_report",
    "vessel_name_history", "ship_type_conflicts", "data_quality_by_file", "status_speed_conflicts",
    "shared_mmsi_detection", "traffic_density_grid", "hourly_traffic_density", "ais_gap_detection",
    "vessel_voyages", "vessel_daily_distance", "stationary_periods", "ping_rate_per_vessel",
    "speed_consistency", "vessel_track_summary", "speed_profile_by_ship_type", "approx_top_busy_cells",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001), getattr(sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["duplicate_ping_report", "data_quality_by_file", "vessel_voyages", "stationary_periods"])
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), getattr(sql, name.upper() + "_SQL"))


def test_approx_distinct_vessels_close_to_exact(spark, sf001):
    exact = {(r[0], r[1]): r[3] for r in jobs.traffic_density_grid(spark, sf001).collect()}
    approx = jobs.approx_distinct_vessels_per_cell(spark, sf001).collect()
    assert len(approx) == len(exact)
    close = sum(abs(r["approx_vessels"] - exact[(r[0], r[1])]) <= 0.1 * exact[(r[0], r[1])] for r in approx)
    assert close >= 0.95 * len(approx)
    assert all(r["approx_vessels"] == 1 for r in approx if exact[(r[0], r[1])] == 1)


def test_canonical_names_are_stable(spark):
    names = ["KAPDIK 17", "kapdik  17 ", "KAPDIK 17@@@@@@", " Kapdik\t17", "ørn", "@@@", "   "]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    once = df.select(canonical_name(F.col("n")).alias("c"))
    got = [r[0] for r in once.collect()]
    assert got == ["KAPDIK 17"] * 4 + ["ØRN", None, None]
    twice = [r[0] for r in once.select(canonical_name(F.col("c"))).collect()]
    assert twice == got
