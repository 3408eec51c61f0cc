"""The encounter jobs agree with their reference SQL on the sample tables."""

import pytest

from tests.oracle import assert_same, duck
from wakeline.plans import encounters as jobs
from wakeline.plans import encounters_oracle as sql

JOBS = [
    "geofence_positions", "bbox_prefilter", "exclude_service_vessels", "vessel_median_speed", "moving_vessels",
    "step_kinematics", "denoise_tracks", "minute_snapshots", "proximity_candidates",
    "encounter_summary", "top_encounters", "closest_encounter", "event_trajectory",
    "analysis_stage_funnel", "closest_encounter_per_day", "closest_encounter_per_vessel",
    "all_encounter_trajectories",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001), getattr(sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["closest_encounter", "analysis_stage_funnel", "denoise_tracks"])
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), getattr(sql, name.upper() + "_SQL"))


MORE = [
    "encounter_episodes", "loitering_pairs", "blackout_after_encounter", "encounters_with_vessel_types",
    "encounter_network_components", "complete_proximity_search", "distance_band_histogram",
    "proximity_search_recall",
]


@pytest.mark.parametrize("name", MORE)
def test_derived_job_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001), getattr(sql, name.upper() + "_SQL"))
