"""Defects of made-up reports, repeated rows included."""

import datetime as dt

from wakeline.operators.quality import quality_by_file

T = dt.datetime(2021, 12, 1)
REPORTS = """timestamp timestamp, mmsi long, latitude double, longitude double, sog double, navigational_status string,
    name string, ship_type string, received_at timestamp, source_file string"""


def test_copies_count_for_every_defect_and_meet_before_they_are_gathered(spark):
    good = (T, 219000001, 55.0, 14.0, 5.0, "Moored", "A", "Cargo", T, "a")
    empty = (T, 219000001, None, 14.0, None, None, None, None, T, "a")
    away = (T, 219000001, 91.0, 181.0, 5.0, "Moored", "A", "Cargo", T, "b")
    found = quality_by_file(spark.createDataFrame([good, good, empty, empty, empty, away], REPORTS))
    assert sorted(tuple(r) for r in found.collect()) == [("a", 5, 3, 0, 0, 3, 3, 3, 3), ("b", 1, 0, 1, 1, 0, 0, 0, 0)]
    steps = [line for line in found._jdf.queryExecution().sparkPlan().toString().splitlines() if "Aggregate" in line or "Exchange" in line or "Repartition" in line]
    assert "Exchange" in steps[-1] or "Repartition" in steps[-1]
