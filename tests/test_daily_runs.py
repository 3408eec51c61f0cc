"""Daily runs over a store: chosen days, missing columns, and the command line."""

from pyspark.sql import functions as F

from wakeline.__main__ import main
from wakeline.plans import encounters
from wakeline.sources.tables import read_positions


def test_chosen_days_and_missing_columns(spark, sf0001, tmp_path):
    positions = read_positions(spark, sf0001)
    plain = encounters.analyse_days(encounters.store_daily_pings(positions.drop("name", "ship_type"), str(tmp_path / "a")), "*-12-1?")
    rows = plain.collect()
    names = {r[0] for r in positions.select("source_file").distinct().collect()}
    assert {r.source_file for r in rows} == {name for name in names if "-12-1" in name} and rows
    assert all(r.name_1 is None for r in rows) and sum(r.n_loaded for r in rows) > 0


def test_the_command_line_takes_an_area_and_days(spark, sf0001, tmp_path):
    main(["ingest", "--lines", f"{sf0001}/report_lines.parquet", "--store", str(tmp_path / "s"), "--radius", "20"])
    stored = encounters.ping_store(spark, str(tmp_path / "s")).read()
    assert 0 < stored.agg(F.max("distance_from_center_nm")).first()[0] <= 20
    main(["report", "--store", str(tmp_path / "s"), "--days", "aisdk-2021-12-0*"])
