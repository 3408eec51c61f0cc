"""Data-quality profiles of raw position reports.

All of them are grouped aggregates; Spark combines them partially on every
task before the shuffle, so a hot vessel id or export file never reaches one
task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import epoch_seconds, utc_day
from wakeline.functions.text import canonical_name
from wakeline.operators.tracks import PING_COLUMNS, STATIONARY_STATUSES

# Vessel ids are nine-digit numbers.
MMSI_MIN = 100_000_000
MMSI_MAX = 999_999_999
LATE_AFTER_SECONDS = 600
# A stationary status with a reported speed above this many knots is a conflict.
STATUS_CONFLICT_KNOTS = 2.0


def duplicate_pings(positions: DataFrame) -> DataFrame:
    """Vessel-time pairs reported more than once, and whether the copies agree.

    ``n_positions`` counts distinct (latitude, longitude) pairs, NULL being a
    value; ``n_exact`` is rows minus distinct rows over all columns.
    """
    cols = positions.columns
    return (
        positions.groupBy("mmsi", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct("latitude", "longitude")).alias("n_positions"),
            F.count_distinct(F.struct(*cols)).alias("_n_distinct"),
        )
        .filter(F.col("n_rows") > 1)
        .select("mmsi", "timestamp", "n_rows", "n_positions",
                (F.col("n_rows") - F.col("_n_distinct")).alias("n_exact"))
    )


def dedup_positions(positions: DataFrame, report_columns: Sequence[str] = PING_COLUMNS) -> DataFrame:
    """One row per distinct report: the earliest arrival and the file it came in.

    Copies agree on every ping column (NULLs equal). ``received_at`` is the
    earliest arrival and ``source_file`` that arrival's file, the smallest
    name if several arrived at once.
    """
    first = F.min(F.struct("received_at", "source_file")).alias("_first")
    return positions.groupBy(*report_columns).agg(first).select(
        *report_columns, F.col("_first.received_at").alias("received_at"),
        F.col("_first.source_file").alias("source_file"),
    )


def late_reports(positions: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per export file: rows, late rows, the largest delay and rows of another UTC day."""
    delay = epoch_seconds("received_at") - epoch_seconds("timestamp")
    return positions.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay > late_after_seconds).alias("n_late"),
        F.max(delay).cast("long").alias("max_delay_s"),
        F.count_if(utc_day("timestamp") != utc_day("received_at")).alias("n_other_day"),
    )


def invalid_mmsi(positions: DataFrame) -> DataFrame:
    """Vessel ids that are not nine-digit numbers, with volume and time span."""
    bad = ~F.col("mmsi").between(MMSI_MIN, MMSI_MAX)
    return positions.filter(bad).groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def name_history(positions: DataFrame) -> DataFrame:
    """Every name a vessel broadcast, exactly as written, with first and last use."""
    return positions.filter(F.col("name").isNotNull()).groupBy("mmsi", "name").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def canonical_names(positions: DataFrame) -> DataFrame:
    """Each vessel's raw names with their canonical form."""
    raw = positions.filter(F.col("name").isNotNull()).select("mmsi", F.col("name").alias("raw_name")).distinct()
    return raw.withColumn("canonical_name", canonical_name("raw_name"))


def ship_type_conflicts(positions: DataFrame) -> DataFrame:
    """Vessels reported with two or more ship types (exact text)."""
    types = positions.filter(F.col("ship_type").isNotNull()).groupBy("mmsi").agg(
        F.array_sort(F.collect_set("ship_type")).alias("ship_types")
    )
    return types.select(
        "mmsi", "ship_types",
        F.size("ship_types").cast("int").alias("n_types"),
        F.size(F.array_distinct(F.transform("ship_types", F.lower))).cast("int").alias("n_types_ignoring_case"),
    ).filter(F.col("n_types") >= 2)


def quality_by_file(positions: DataFrame) -> DataFrame:
    """Per export file: counts of the defects the analysis must cope with.

    Copies of a row meet in one task before they are counted. Few rows have
    any, so gathering them within each part of the input would fill memory in vain.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    null_pos = lat.isNull() | lon.isNull()
    defects = {
        "n_null_position": null_pos,
        "n_not_available": (lat == 91.0) | (lon == 181.0),
        "n_out_of_range": ~null_pos & ~(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)),
        "n_null_sog": F.col("sog").isNull(),
        "n_null_status": F.col("navigational_status").isNull(),
        "n_null_name": F.col("name").isNull(),
    }
    copies = positions.repartition(*positions.columns).groupBy(*positions.columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.groupBy("source_file").agg(
        F.sum("_n").alias("n_rows"),
        *(F.sum(F.when(defect, F.col("_n")).otherwise(0)).alias(name) for name, defect in defects.items()),
        F.sum(F.col("_n") - 1).alias("n_repeated"),
    )


def status_speed_conflicts(pings: DataFrame, min_knots: float = STATUS_CONFLICT_KNOTS) -> DataFrame:
    """Vessels that report a stationary status while their sog says they move."""
    stationary = F.col("navigational_status").isin(STATIONARY_STATUSES)
    conflict = stationary & (F.col("sog") > float(min_knots))
    return (
        pings.groupBy("mmsi")
        .agg(
            F.count_if(conflict).alias("n_conflicts"),
            F.count_if(stationary).alias("n_stationary_status"),
            F.min(F.when(conflict, F.col("timestamp"))).alias("first_conflict"),
            F.max(F.when(conflict, F.col("timestamp"))).alias("last_conflict"),
        )
        .filter(F.col("n_conflicts") > 0)
    )


def shared_ids(steps: DataFrame, max_knots: float = 40.0, min_steps: int = 10, min_share: float = 0.2) -> DataFrame:
    """Ids whose consecutive reports keep implying impossible speeds (shared transponder ids)."""
    speed = F.col("implied_speed_knots")
    per = steps.groupBy("mmsi").agg(
        F.count(speed).alias("n_steps"), F.count_if(speed > float(max_knots)).alias("n_jumps")
    )
    return per.withColumn("jump_share", F.try_divide(F.col("n_jumps"), F.col("n_steps"))).filter(
        (F.col("n_steps") >= min_steps) & (F.col("jump_share") >= min_share)
    )
