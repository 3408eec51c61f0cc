"""Keeping the ranking of encounters up to date as exports are delivered and redelivered.

Each day is analysed by itself, and its encounters are stored as one dataset. A
new delivery only replaces the days it touches, which takes back whatever they
gave before; the ranking sums up the stored days.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.plans.encounters import EncounterAnalysis, report_top
from wakeline.plans.ingest import DELIVERY_SCHEMA, apply_new_deliveries
from wakeline.sources.reports import source_file_of
from wakeline.sources.sinks import ping_store
from wakeline.sources.snapshots import SnapshotTable
from wakeline.sources.tables import read_report_files, read_report_lines, shared_dir

log = logging.getLogger(__name__)

GROUP = ["mmsi_1", "mmsi_2", "name_1", "name_2"]
DAY_SCHEMA = """day string, mmsi_1 bigint, mmsi_2 bigint, name_1 string, name_2 string,
    n_events bigint, min_distance double"""
ANALYSED_SCHEMA = "file_name string, arrived_at timestamp"


def day_store(spark: SparkSession, folder: str) -> SnapshotTable:
    """The encounters of each day, one dataset a day."""
    return SnapshotTable(spark, folder, DAY_SCHEMA, "day")


def read_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters over all stored days: how many minutes, how close, and the last day they met."""
    return day_store(spark, folder).read().groupBy(*GROUP).agg(
        F.sum("n_events").alias("n_events"), F.min("min_distance").alias("min_distance"),
        F.max(F.col("day").cast("date")).alias("last_day"),
    )


def update_ranking(
    lines: DataFrame, deliveries: DataFrame, pings_dir: str, ranking_dir: str, until=None, report=log.info
) -> DataFrame:
    """Ingests new deliveries, analyses the days they touch again, and returns the ranking.

    ``deliveries`` has ``file_name``, ``arrived_at`` and ``file_day``. A day's
    pings are those of all files whose latest delivery names it; when a file
    moves to another day, both are analysed. The days' encounters and the note
    that these deliveries are analysed are committed in one step, so a run that
    stopped is completed by the next one, and a run without news changes nothing.
    """
    spark = lines.sparkSession
    apply_new_deliveries(lines, deliveries, pings_dir, until, report)
    days, pings = day_store(spark, ranking_dir), ping_store(spark, pings_dir)
    held = pings.applied(DELIVERY_SCHEMA).select("file_name", "arrived_at")
    # One short row per new delivery, and per file of the days these touch.
    new = held.join(days.applied(ANALYSED_SCHEMA), ["file_name", "arrived_at"], "left_anti").collect()
    if new:
        names = sorted({row["file_name"] for row in new})
        named = deliveries.select("file_name", "arrived_at", "file_day").join(held, ["file_name", "arrived_at"])
        touched = [row[0] for row in named.filter(F.col("file_name").isin(names)).select("file_day").distinct().collect()]
        latest = named.groupBy("file_name").agg(F.max_by("file_day", "arrived_at").alias("day"))
        files = latest.filter(F.col("day").isin(touched)).select(source_file_of("file_name").alias("dataset"), F.col("day").cast("string"))
        files = spark.createDataFrame(files.collect(), "source_file string, day string")
        stored = pings.read(F.col("dataset").isin([row["source_file"] for row in files.collect()]))
        found = EncounterAnalysis(stored.join(F.broadcast(files), "source_file"), by=("day",)).encounters
        days.replace(found, map(str, touched), spark.createDataFrame(new, ANALYSED_SCHEMA))
        report(f"analysed {len(touched)} days")
    ranking = read_ranking(spark, ranking_dir)
    report_top(ranking, report)
    return ranking


def encounter_ranking_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keeps a new ranking as a scheduler does: after half of the deliveries' time, at its end, and once more."""
    lines, deliveries = read_report_lines(spark, data_dir), read_report_files(spark, data_dir)
    folders = shared_dir(spark, "ping-store"), shared_dir(spark, "encounter-days")
    arrived = F.unix_seconds("arrived_at")
    middle = deliveries.agg(F.timestamp_seconds(((F.min(arrived) + F.max(arrived)) / 2).cast("long"))).first()[0]
    for until in (middle, None, None):
        ranking = update_ranking(lines, deliveries, *folders, until=until)
    return ranking
