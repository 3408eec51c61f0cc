"""Commits that change many datasets at once: readers, stopped writes, competing writers, files left out."""

import pytest
from pyspark.sql import functions as F

from wakeline.functions.geo import hilbert_index
from wakeline.operators.geofence import geofence
from wakeline.sources import snapshots
from wakeline.sources.sinks import PING_STORE_SCHEMA, ping_store, read_pings_in_area

SCHEMA = "day string, n long"


def values(table):
    return sorted((r.day, r.n) for r in table.read().collect())


def test_a_commit_is_seen_whole_or_not_at_all(spark, tmp_path, monkeypatch):
    table = snapshots.SnapshotTable(spark, str(tmp_path / "t"), SCHEMA, "day", ["n"])
    odd = "x y%:é+=/"
    assert table.read().count() == 0
    table.replace(spark.createDataFrame([("a", 1), ("b", 2), (odd, 3)], SCHEMA), ["a", "c"], spark.range(2))
    old = [("a", 1), ("b", 2), (odd, 3)]
    assert values(table) == old and table.applied("id long").count() == 2
    reader = table.read()
    change = spark.createDataFrame([("a", 10), ("a", 11), ("c", 4)], SCHEMA)
    with monkeypatch.context() as stopped:
        stopped.setattr(table, "_publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            table.replace(change, ["b"])
    assert values(table) == old
    assert table.replace(change, ["b"], spark.range(5, 6)) == 2
    assert values(table) == [("a", 10), ("a", 11), ("c", 4), (odd, 3)]
    assert sorted(r.id for r in table.applied("id long").collect()) == [0, 1, 5]
    assert sorted((r.day, r.n) for r in reader.collect()) == old
    assert [r.n for r in table.read(F.col("most_n") >= 10).collect()] == [10, 11]


def test_the_slower_of_two_writers_must_try_again(spark, tmp_path, monkeypatch):
    table = snapshots.SnapshotTable(spark, str(tmp_path / "t"), SCHEMA, "day")
    rows = spark.createDataFrame([("a", 1)], SCHEMA)
    table.replace(rows)
    monkeypatch.setattr(table, "version", lambda: 0)
    with pytest.raises(snapshots.CommitConflict):
        table.replace(rows)


def test_neighbours_on_the_curve_are_neighbours_on_the_map(spark):
    cells = spark.range(64).select((F.col("id") % 8).alias("x"), F.floor(F.col("id") / 8).alias("y"))
    placed = cells.select("x", "y", hilbert_index(F.col("y") * 22.5 - 90, F.col("x") * 45.0 - 180, bits=3).alias("d")).orderBy("d").collect()
    assert [r.d for r in placed] == list(range(64))
    assert all(abs(a.x - b.x) + abs(a.y - b.y) == 1 for a, b in zip(placed, placed[1:]))


def test_places_on_the_curve_are_looked_up_in_generated_code(spark):
    at = spark.range(500).select((F.rand(1) * 180 - 90).alias("latitude"), (F.rand(2) * 360 - 180).alias("longitude")).checkpoint()
    placed = at.select(hilbert_index(bits=16).alias("fine"), hilbert_index(bits=6).alias("coarse"))
    assert "lambda" not in placed._jdf.queryExecution().optimizedPlan().toString()
    assert all(r.fine >> 20 == r.coarse for r in placed.collect())


def test_an_area_opens_only_files_that_overlap_it(spark, tmp_path):
    pings = spark.range(20_000).select(
        F.timestamp_seconds("id").alias("timestamp"), F.col("id").alias("mmsi"), (F.rand(1) * 20 + 50).alias("latitude"),
        (F.rand(2) * 20 + 5).alias("longitude"), F.lit(1.0).alias("sog"), *(F.lit("").alias(c) for c in ("navigational_status", "name", "ship_type")),
        F.lit(0.0).alias("distance_from_center_nm"), F.when(F.col("id") % 2 == 0, "even").otherwise("odd").alias("source_file"),
    ).checkpoint()
    store = ping_store(spark, str(tmp_path / "s"), rows_per_file=500)
    store.replace(pings)
    assert store.read().schema == spark.createDataFrame([], PING_STORE_SCHEMA).schema
    inside = read_pings_in_area(spark, str(tmp_path / "s"), 55.0, 10.0, 60.0)
    assert inside.count() == geofence(pings, 55.0, 10.0, 60.0).count() > 0
    assert len(inside.inputFiles()) < store.files().count() / 4


def test_the_sort_compares_columns_not_expressions(spark, tmp_path):
    table = snapshots.SnapshotTable(spark, str(tmp_path / "t"), SCHEMA, "day", order=[F.col("n") % 7])
    rows = table._ordered(spark.createDataFrame([("a", 8), ("a", 1), ("a", 5)], f"{SCHEMA}").withColumn("dataset", F.col("day")))
    assert rows.columns == ["day", "n", "dataset"] and rows.collect()[-1].n == 5
    sorts = [line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Sort [" in line]
    assert sorts and not any("%" in line for line in sorts)
