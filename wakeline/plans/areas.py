"""Jobs over areas of interest, including the encounter analysis run per area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import areas as ar
from wakeline.operators.tracks import PING_COLUMNS
from wakeline.plans.encounters import EncounterAnalysis
from wakeline.sources.tables import read_areas, read_positions


def area_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid report assigned to each area that contains it."""
    m = ar.area_membership(read_positions(spark, data_dir), read_areas(spark, data_dir))
    return m.select("area_id", "timestamp", "mmsi", "latitude", "longitude", "sog", "distance_nm")


def area_entries_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times at which each vessel enters or leaves each area."""
    return ar.area_transitions(read_positions(spark, data_dir), read_areas(spark, data_dir))


def area_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time each vessel spent inside each area."""
    return ar.area_dwell(read_positions(spark, data_dir), read_areas(spark, data_dir))


def area_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports, distinct vessels and mean speed per area and day."""
    m = ar.area_membership(read_positions(spark, data_dir), read_areas(spark, data_dir))
    return ar.area_daily_traffic(m)


def per_area_analysis(spark: SparkSession, data_dir: str) -> EncounterAnalysis:
    """The encounter analysis keyed by area: medians, tracks and pairs are computed per area."""
    areas = read_areas(spark, data_dir)
    members = ar.area_membership(read_positions(spark, data_dir), areas)
    return EncounterAnalysis(members.select("area_id", *PING_COLUMNS), by=("area_id",))


def encounters_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates, encounters and vessel pairs of the analysis run separately for every area."""
    a = per_area_analysis(spark, data_dir)
    per = a.encounters.groupBy("area_id").agg(
        F.sum("n_events").alias("n_candidates"),
        F.count(F.lit(1)).alias("n_encounters"),
        F.count_distinct("mmsi_1", "mmsi_2").alias("n_vessel_pairs"),
    )
    ids = read_areas(spark, data_dir).select("area_id")
    return ids.join(per, "area_id", "left").select(
        "area_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                     for c in ["n_candidates", "n_encounters", "n_vessel_pairs"]]
    )


def closest_encounter_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest-encounter report for every area with at least one candidate."""
    return per_area_analysis(spark, data_dir).event
