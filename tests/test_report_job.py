"""The reporting job: stage counts, the top encounters, the event and its trajectory."""

from tests.oracle import rows_of
from wakeline.plans.encounters import EncounterAnalysis, _analysis, closest_encounter, run_encounter_report


def test_report_logs_stages_and_returns_event(spark, sf001):
    lines = []
    event, trajectory = run_encounter_report(_analysis(spark, sf001), report=lines.append)
    stages = [line.split(":")[0] for line in lines[:7]]
    assert stages == ["loaded", "ship_type_filtered", "moving", "denoised", "snapshots", "candidates", "encounters"]
    assert lines[7] == "top encounters:" and len(lines) > 8
    assert rows_of(event) == rows_of(closest_encounter(spark, sf001))
    assert trajectory.count() > 0


def test_counts_of_one_run_equal_the_funnel(spark, sf0001):
    analysis = _analysis(spark, sf0001)
    assert analysis.run() == {row["stage"]: row["n_rows"] for row in _analysis(spark, sf0001).funnel().collect()}
    nothing = EncounterAnalysis(analysis.pings.limit(0))
    assert set(nothing.run(keep_tracks=True).values()) == {0} and nothing.event.count() == 0
