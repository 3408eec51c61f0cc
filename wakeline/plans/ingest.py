"""Ingest of raw daily CSV exports into a per-file store of geofenced pings.

``ReportIngest`` holds every step as a lazy DataFrame. ``ingest_reports``
is the batch job: it rejects files lacking required columns, writes one
Parquet dataset per export, writes the quarantine table and reports
retention per file. ``apply_new_deliveries`` applies only deliveries not yet
committed and records them in the same step, so stopped, restarted or
repeated runs converge to the same store.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import DEFAULT_CENTER_LAT, DEFAULT_CENTER_LON, DEFAULT_RADIUS_NM, hilbert_index
from wakeline.functions.text import glob_regex
from wakeline.operators.areas import pings_per_area
from wakeline.plans.encounters import EncounterAnalysis
from wakeline.sources import reports as rep
from wakeline.sources.sinks import PING_STORE_SCHEMA, ping_store, read_ping_store, write_table
from wakeline.sources.snapshots import SnapshotTable
from wakeline.sources.tables import (
    read_areas,
    read_positions,
    read_report_files,
    read_report_lines,
    shared_dir,
    stored,
)

log = logging.getLogger(__name__)

# Default file-name pattern of the December 2021 daily exports.
DEFAULT_PATTERN = "aisdk-2021-12-*.csv"


@dataclass
class ReportIngest:
    """Every step of the ingest of raw export lines, as lazy DataFrames."""

    lines: DataFrame
    center_lat: float = DEFAULT_CENTER_LAT
    center_lon: float = DEFAULT_CENTER_LON
    radius_nm: float = DEFAULT_RADIUS_NM

    @cached_property
    def headers(self) -> DataFrame:
        return rep.header_fields(self.lines)

    @cached_property
    def layout(self) -> DataFrame:
        return rep.header_layout(self.lines)

    @cached_property
    def parsed(self) -> DataFrame:
        return rep.parse_records(self.lines, self.layout)

    @cached_property
    def classified(self) -> DataFrame:
        return rep.classify_records(self.parsed, self.center_lat, self.center_lon, self.radius_nm)

    @cached_property
    def stored(self) -> DataFrame:
        return rep.stored_rows(self.classified)

    @cached_property
    def quarantine(self) -> DataFrame:
        return rep.quarantined_lines(self.classified)

    @cached_property
    def retention(self) -> DataFrame:
        return rep.retention_counts(self.classified, self.layout)


@dataclass
class IngestResult:
    store_dir: str
    rejected: list
    retention: list


def _file_report(ingest: ReportIngest) -> tuple[list, list]:
    """One small job: files lacking required columns, and retention of the valid ones."""
    ok = F.col("reason").isNull() | (F.col("reason") == rep.OUTSIDE_AREA)
    counts = ingest.classified.groupBy("file_name").agg(
        F.count_if(ok).alias("rows_before"), F.count_if(F.col("reason").isNull()).alias("rows_after")
    )
    rows = ingest.layout.select("file_name", "missing_columns", "is_valid").join(counts, "file_name", "left").collect()
    rejected = [(r["file_name"], list(r["missing_columns"])) for r in rows if not r["is_valid"]]
    retention = [
        {"file_name": r["file_name"], "rows_before": r["rows_before"] or 0, "rows_after": r["rows_after"] or 0}
        for r in rows if r["is_valid"]
    ]
    return sorted(rejected), retention


def _dataset(file_name: str) -> str:
    """The name under which an export is stored."""
    return re.sub(r"\.csv$", "", file_name)


def ingest_reports(
    lines: DataFrame,
    store_dir: str,
    pattern: str | None = DEFAULT_PATTERN,
    quarantine_dir: str | None = None,
    strict: bool = False,
    report=log.info,
    **area,
) -> IngestResult:
    """The batch ingest job over raw export lines.

    Only files whose name matches the glob ``pattern`` take part; none
    matching is an error. Files lacking a required column are reported by
    name with their missing columns (or, with ``strict``, raise
    :class:`MissingColumnsError`) and store nothing. Every other file's
    geofenced rows replace that file's dataset in ``store_dir``; rejected
    lines go to ``quarantine_dir`` with their reason. All datasets change in
    one step, so readers never see half an ingest. Retention per file is one
    aggregate over the parsed lines (a streaming pass with a small shuffle).
    """
    if pattern:
        lines = lines.filter(F.col("file_name").rlike(glob_regex(pattern)))
    if lines.select("file_name").limit(1).count() == 0:
        raise FileNotFoundError(f"no raw export matches {pattern!r}")
    ingest = ReportIngest(lines, **area)
    rejected, retention = _file_report(ingest)
    for name, missing in rejected:
        log.error("rejected %s: missing required columns %s", name, missing)
    if rejected and strict:
        raise rep.MissingColumnsError(
            "; ".join(f"{name} lacks {', '.join(missing)}" for name, missing in rejected)
        )
    names = [name for name, _ in rejected] + [r["file_name"] for r in retention]
    ping_store(lines.sparkSession, store_dir).replace(ingest.stored, map(_dataset, names))
    if quarantine_dir:
        write_table(ingest.quarantine, quarantine_dir)
    for r in sorted(retention, key=lambda r: r["file_name"]):
        report(f"{r['file_name']}: {r['rows_before']:,} -> {r['rows_after']:,}")
    return IngestResult(store_dir, rejected, retention)


# One store for many areas ---------------------------------------------------------------

AREA_STORE_SCHEMA = f"{PING_STORE_SCHEMA}, area_id bigint, area_file string"


def area_store(spark: SparkSession, store_dir: str) -> SnapshotTable:
    """The store of pings of many areas: one dataset, named by ``area_file``, per area and source file."""
    return SnapshotTable(spark, store_dir, AREA_STORE_SCHEMA, "area_file", order=[hilbert_index()])


def ingest_areas(lines: DataFrame, areas: DataFrame, store_dir: str, report=log.info) -> list:
    """Ingests raw export lines for several areas, one dataset per area and source file.

    ``areas`` has ``area_id``, ``center_lat``, ``center_lon`` and ``radius_nm``;
    name another centre and radius by giving a table with that row. A run
    replaces only the datasets of its own areas and files, also by nothing
    when no row is left. Files that lack required columns store nothing and
    are reported as errors. Returns (area, source file, rows with valid
    positions, rows kept), one for each area and file.
    """
    spark = lines.sparkSession
    ingest = ReportIngest(lines)
    for name, missing in ingest.layout.filter(~F.col("is_valid")).select("file_name", "missing_columns").collect():
        log.error("rejected %s: missing required columns %s", name, missing)
    valid = F.col("reason").isNull() | (F.col("reason") == rep.OUTSIDE_AREA)
    pings = ingest.classified.filter(valid).select(
        rep.source_file_of("file_name").alias("source_file"), *rep.REPORT_COLUMNS
    )
    pings = stored(pings, "valid-pings")  # parsed once, for the store and the counts
    before = pings.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_before"))
    files = ingest.layout.select(rep.source_file_of("file_name").alias("source_file")).join(before, "source_file", "left")
    kept = pings_per_area(pings, areas).groupBy("area_id", "source_file").agg(F.count(F.lit(1)).alias("rows_after"))
    counts = {(r["area_id"], r["source_file"]): r["rows_after"] for r in kept.collect()}
    area_ids = [r[0] for r in areas.select("area_id").distinct().orderBy("area_id").collect()]
    retention = [(a, f, n or 0, counts.get((a, f), 0)) for f, n in sorted(files.collect()) for a in area_ids]
    rows = pings_per_area(pings, areas).withColumn("area_file", F.concat_ws(":", "area_id", "source_file"))
    area_store(spark, store_dir).replace(rows, (f"{area}:{name}" for area, name, _, _ in retention))
    for area, name, rows_before, rows_after in retention:
        report(f"area {area}, {name}: {rows_before:,} -> {rows_after:,}")
    return retention


def read_area_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The pings of all areas, with ``area_id``."""
    return area_store(spark, store_dir).read().select("area_id", *rep.STORED_COLUMNS)


# Incremental ingest ---------------------------------------------------------------------

DELIVERY_SCHEMA = "file_name string, arrived_at timestamp, status string, committed_at timestamp"


def apply_new_deliveries(
    lines: DataFrame,
    deliveries: DataFrame,
    store_dir: str,
    until=None,
    report=log.info,
    **area,
) -> DataFrame:
    """Applies the deliveries not yet committed and returns them as committed.

    ``deliveries`` lists (``file_name``, ``arrived_at``, ...). Deliveries that
    arrived after ``until`` (when given) wait for a later run. For every file
    with a pending delivery its lines, and no others, are read and ingested
    again. Their rows replace the file's dataset in the same step that records
    the deliveries, so a run stopped at any point leaves the old rows and is
    simply repeated, and a run with nothing pending writes nothing. Files
    lacking required columns are reported and recorded with status
    ``rejected`` so they are not retried.
    """
    spark = lines.sparkSession
    store = ping_store(spark, store_dir)
    pending = deliveries.select("file_name", "arrived_at").distinct()
    if until is not None:
        pending = pending.filter(F.col("arrived_at") <= F.lit(until))
    done = store.applied(DELIVERY_SCHEMA)
    # One short row per file delivered since the last run.
    todo = pending.join(done, ["file_name", "arrived_at"], "left_anti").collect()
    if not todo:
        report("no new deliveries")
        return done.limit(0)
    names = sorted({row["file_name"] for row in todo})
    ingest = ReportIngest(lines.filter(F.col("file_name").isin(names)), **area)
    missing_columns = dict(ingest.layout.filter(~F.col("is_valid")).select("file_name", "missing_columns").collect())
    for name, missing in sorted(missing_columns.items()):
        log.error("rejected %s: missing required columns %s", name, missing)
    now = datetime.now(timezone.utc)
    committed = spark.createDataFrame(
        [(*row, "rejected" if row["file_name"] in missing_columns else "stored", now) for row in todo], DELIVERY_SCHEMA
    )
    store.replace(ingest.stored, map(_dataset, names), committed)
    report(f"committed {len(todo)} deliveries")
    return committed


# Jobs over a data folder -------------------------------------------------------------------


def _ingest(spark: SparkSession, data_dir: str) -> ReportIngest:
    return ReportIngest(read_report_lines(spark, data_dir))


def normalize_report_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header field of every export with its normalised column name."""
    return _ingest(spark, data_dir).headers


def validate_report_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: the required columns its header lacks, and whether it is valid."""
    layout = _ingest(spark, data_dir).layout.select("file_name", "missing_columns", "is_valid")
    for name, missing in layout.filter(~F.col("is_valid")).drop("is_valid").collect():
        log.error("%s lacks required columns %s", name, missing)
    return layout


def parse_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of every non-blank record line of the valid exports."""
    parsed = _ingest(spark, data_dir).parsed
    return parsed.filter(F.col("is_valid")).select("file_name", "line_no", *rep.REPORT_COLUMNS)


def quarantine_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record lines the ingest rejects, with the first reason; written as a quarantine table."""
    out = shared_dir(spark, "quarantine")
    write_table(_ingest(spark, data_dir).quarantine, out)
    return spark.read.parquet(out)


def ingest_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid export: rows with valid positions before the geofence and rows kept after it."""
    return _ingest(spark, data_dir).retention


def file_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: declared against received record lines, and a status."""
    return rep.completeness(read_report_files(spark, data_dir), read_report_lines(spark, data_dir))


def ingest_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the batch ingest into a new store and returns the stored pings."""
    store = shared_dir(spark, "ping-store")
    ingest_reports(read_report_lines(spark, data_dir), store, pattern=None)
    return read_ping_store(spark, store, rep.STORED_COLUMNS)


def ingest_reports_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the ingest for every listed sea area into a new store and returns the stored pings."""
    store = shared_dir(spark, "area-store")
    ingest_areas(read_report_lines(spark, data_dir), read_areas(spark, data_dir), store)
    return read_area_store(spark, store)


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental ingest as a scheduler runs it: mid-way through the deliveries, then all, then again.

    The second run applies only what arrived since the first (including
    redeliveries, which replace their file's rows) and the third finds
    nothing new; the store equals one full ingest of the listed files.
    """
    store = shared_dir(spark, "ping-store")
    lines = read_report_lines(spark, data_dir)
    deliveries = read_report_files(spark, data_dir)
    secs = F.unix_seconds("arrived_at")
    middle = deliveries.agg(F.timestamp_seconds(((F.min(secs) + F.max(secs)) / 2).cast("long"))).first()[0]
    if middle is not None:
        apply_new_deliveries(lines, deliveries, store, until=middle)
    apply_new_deliveries(lines, deliveries, store)
    apply_new_deliveries(lines, deliveries, store)
    return read_ping_store(spark, store, rep.STORED_COLUMNS)


def raw_reports_closest_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw exports through ingest (written per file first) and analysis to the closest encounter."""
    store = shared_dir(spark, "ping-store")
    ingest_reports(read_report_lines(spark, data_dir), store, pattern=None)
    pings = read_ping_store(spark, store, rep.STORED_COLUMNS)
    return EncounterAnalysis(pings).event


def positions_retention_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed daily export: all rows, rows with valid positions, rows inside the 50 NM area."""
    from wakeline.functions.geo import haversine_nm, valid_position

    p = read_positions(spark, data_dir)
    valid = valid_position("latitude", "longitude")
    kept = valid & (
        haversine_nm("latitude", "longitude", DEFAULT_CENTER_LAT, DEFAULT_CENTER_LON) <= DEFAULT_RADIUS_NM
    )
    return p.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(valid).alias("rows_valid"),
        F.count_if(kept).alias("rows_kept"),
    )
