"""Area jobs: reference SQL agreement, and the per-area analysis against one run per area."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck, rows_of
from wakeline.operators.areas import area_membership as members_of
from wakeline.operators.tracks import PING_COLUMNS
from wakeline.plans import areas as jobs
from wakeline.plans import areas_oracle as sql
from wakeline.plans.encounters import EncounterAnalysis, closest_encounter
from wakeline.sources.tables import read_areas, read_positions

JOBS = ["area_membership", "area_entries_exits", "area_dwell_time", "area_traffic_daily"]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001), getattr(sql, name.upper() + "_SQL"))


def test_per_area_analysis_equals_separate_runs(spark, sf001):
    areas = read_areas(spark, sf001)
    members = members_of(read_positions(spark, sf001), areas)
    want_events, want_counts = [], []
    for (area_id,) in areas.select("area_id").collect():
        one = EncounterAnalysis(members.filter(F.col("area_id") == area_id).select(*PING_COLUMNS))
        want_events += [(area_id, *r) for r in rows_of(one.event)]
        enc = one.encounters
        n_pairs = enc.select("mmsi_1", "mmsi_2").distinct().count()
        n_cand = enc.agg(F.sum("n_events")).first()[0] or 0
        want_counts.append((area_id, n_cand, enc.count(), n_pairs))
    assert rows_of(jobs.closest_encounter_per_area(spark, sf001)) == sorted(want_events, key=repr)
    assert rows_of(jobs.encounters_per_area(spark, sf001)) == sorted(want_counts, key=repr)


def test_default_area_matches_closest_encounter(spark, sf001):
    per_area = jobs.closest_encounter_per_area(spark, sf001).filter(F.col("area_id") == 1).drop("area_id")
    assert rows_of(per_area) == rows_of(closest_encounter(spark, sf001))
