"""A per-vessel state table merged from daily exports, idempotent under reruns.

The table is stored as versioned Parquet snapshots; a merge writes the next
version in full and only then records the merged files with that version
in a log. Readers use the newest version named in the log, so a merge that
stops half-way is invisible and simply runs again. Files already in the
log are skipped, so reapplying an export changes nothing, and exports can
be merged in any order because the per-vessel combination (latest fix,
earliest time, set of files) is associative and commutative.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.geofence import geofence
from wakeline.sources.tables import path_exists, read_positions, shared_dir

STATE_COLUMNS = [
    "mmsi", "timestamp", "latitude", "longitude", "sog", "navigational_status", "name", "ship_type",
    "first_seen", "n_files",
]
_FIX = ["timestamp", "latitude", "longitude", "sog", "navigational_status", "name", "ship_type"]


def _latest_key() -> F.Column:
    """Newest fix first, then newest arrival, then smallest latitude and longitude."""
    return F.struct(
        F.col("timestamp").alias("k1"), F.col("received_at").alias("k2"),
        (-F.col("latitude")).alias("k3"), (-F.col("longitude")).alias("k4"),
        *[F.col(c) for c in _FIX],
    )


def vessel_summary(pings: DataFrame) -> DataFrame:
    """Per vessel: its latest fix (as a struct), its first time and the set of its files."""
    return pings.groupBy("mmsi").agg(
        F.max(_latest_key()).alias("latest"),
        F.min("timestamp").alias("first_seen"),
        F.array_sort(F.collect_set("source_file")).alias("files"),
    )


def _log_path(state_dir: str) -> str:
    return os.path.join(state_dir, "_merged_files")


def merged_files(spark: SparkSession, state_dir: str) -> DataFrame | None:
    path = _log_path(state_dir)
    return spark.read.parquet(path) if path_exists(spark, path) else None


def current_version(spark: SparkSession, state_dir: str) -> int | None:
    log = merged_files(spark, state_dir)
    return None if log is None else log.agg(F.max("version")).first()[0]


def read_state_summary(spark: SparkSession, state_dir: str) -> DataFrame | None:
    v = current_version(spark, state_dir)
    return None if v is None else spark.read.parquet(os.path.join(state_dir, f"version={v}"))


def merge_exports(positions: DataFrame, state_dir: str, files: list[str] | None = None) -> int:
    """Merges the geofenced pings of the given exports (all when ``None``) not merged before.

    Returns the number of newly merged exports.
    """
    spark = positions.sparkSession
    candidates = positions.select("source_file").distinct()
    if files is not None:
        candidates = candidates.filter(F.col("source_file").isin(files))
    log = merged_files(spark, state_dir)
    if log is not None:
        candidates = candidates.join(log.select("source_file"), "source_file", "left_anti")
    todo = [r[0] for r in candidates.collect()]
    if not todo and log is not None:
        return 0
    fresh = vessel_summary(geofence(positions.filter(F.col("source_file").isin(todo))))
    old = read_state_summary(spark, state_dir)
    if old is None:
        combined = fresh
    else:
        both = old.alias("o").join(fresh.alias("n"), "mmsi", "full_outer")
        combined = both.select(
            "mmsi",
            F.greatest("o.latest", "n.latest").alias("latest"),
            F.least("o.first_seen", "n.first_seen").alias("first_seen"),
            F.array_sort(F.array_union(F.coalesce("o.files", F.array()), F.coalesce("n.files", F.array())))
            .alias("files"),
        )
    version = (current_version(spark, state_dir) or 0) + 1
    combined.write.mode("overwrite").parquet(os.path.join(state_dir, f"version={version}"))
    # An entry without a name records a state that has no export yet.
    entries = spark.createDataFrame([(f, version) for f in todo or [None]], "source_file string, version long")
    entries.write.mode("append").parquet(_log_path(state_dir))
    return len(todo)


def read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The vessel state table: latest fix, first time seen and number of merged exports."""
    s = read_state_summary(spark, state_dir)
    return s.select(
        "mmsi", *[F.col(f"latest.{c}").alias(c) for c in _FIX], "first_seen",
        F.size("files").cast("long").alias("n_files"),
    )


def daily_vessel_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the daily exports in three groups, newest first, then reapplies one; returns the state."""
    positions = read_positions(spark, data_dir)
    state = shared_dir(spark, "vessel-state")
    names = sorted((r[0] for r in positions.select("source_file").distinct().collect()), reverse=True)
    third = max(1, len(names) // 3)
    for group in (names[:third], names[third:2 * third], names[2 * third:], names[:1]):
        merge_exports(positions, state, group)
    return read_state(spark, state)
