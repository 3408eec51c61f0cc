"""Physical plans: no cartesian or nested-loop joins, no row-at-a-time Python, skew-safe windows."""

import re
from dataclasses import replace

import pytest

from wakeline.plans import areas, encounters, profiles


def closest_encounter(spark, data_dir):
    """The plan that the job of this name runs before it returns its result."""
    return replace(encounters._analysis(spark, data_dir), counts=encounters.StageCounts()).event


JOBS = [
    closest_encounter, encounters.event_trajectory, encounters.complete_proximity_search,
    encounters.all_encounter_trajectories, encounters.blackout_after_encounter, areas.area_entries_exits,
    areas.closest_encounter_per_area, profiles.vessel_voyages, profiles.stationary_periods,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_shape(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    # windows ordered by report time are partitioned by a time chunk too, never by vessel alone
    windows = 0
    for line in plan.splitlines():
        m = re.search(r"Window \[.*\], \[([^\]]*)\], \[([^\]]*)\]\s*$", line)
        if m and re.search(r"(^|, )(timestamp|event_timestamp|t)#", m.group(2)):
            windows += 1
            assert "chunk" in m.group(1), line[:200]
    assert windows > 0 or "Window" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = closest_encounter(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for schema in re.findall(r"ReadSchema: (struct<[^>]*>)", plan):
        assert "received_at" not in schema and "source_file" not in schema
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude)" in plan


def test_counting_stages_scans_nothing_twice(spark, sf0001):
    def reused(analysis):
        pairs = analysis.summary
        pairs.collect()
        return pairs._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("ReusedExchange")

    plain = encounters._analysis(spark, sf0001)
    assert reused(replace(plain, counts=encounters.StageCounts())) == reused(plain) > 0
