"""Movement profiles of vessel tracks: gaps, voyages, distances, stops, rates.

Every track-ordered step goes through the chunked window helpers of
:mod:`wakeline.operators.tracks`, so a vessel id with a huge share of the
rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import epoch_seconds, haversine_nm, utc_day
from wakeline.operators.tracks import (
    CHUNK_COL,
    lower_median,
    step_kinematics,
    with_previous,
    with_running_count,
)

GAP_SECONDS = 1800
SLOW_KNOTS = 0.5
MIN_STOP_SECONDS = 600


def _steps(pings: DataFrame) -> DataFrame:
    d = with_previous(pings, ["timestamp", "latitude", "longitude"])
    return d.withColumn("_gap", epoch_seconds("timestamp") - epoch_seconds("prev_timestamp")).withColumn(
        "_step_nm", haversine_nm("prev_latitude", "prev_longitude", "latitude", "longitude")
    )


def reporting_gaps(pings: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Silences between consecutive pings of a vessel longer than ``gap_seconds``."""
    d = _steps(pings).filter(F.col("_gap") > gap_seconds)
    return d.select(
        "mmsi",
        F.col("prev_timestamp").alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        F.col("_gap").cast("long").alias("gap_seconds"),
        F.col("prev_latitude").alias("start_latitude"),
        F.col("prev_longitude").alias("start_longitude"),
        F.col("latitude").alias("end_latitude"),
        F.col("longitude").alias("end_longitude"),
        F.col("_step_nm").alias("gap_distance_nm"),
    )


def voyage_pings(pings: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """The pings of each voyage: a vessel's track up to its next reporting gap over ``gap_seconds``.

    ``step_nm`` is the distance from the voyage's previous ping, NULL for its first.
    """
    d = _steps(pings)
    d = d.withColumn("_starts", F.col("prev_timestamp").isNull() | (F.col("_gap") > gap_seconds))
    return with_running_count(d, "_starts", "voyage_no").select(
        "mmsi", F.col("voyage_no").cast("int").alias("voyage_no"), "timestamp", "latitude", "longitude",
        F.when(~F.col("_starts"), F.col("_step_nm")).alias("step_nm"),
    )


def summarise_voyages(pings: DataFrame) -> DataFrame:
    """One row per voyage of :func:`voyage_pings`: its start, end, number of pings and length."""
    first = F.min(F.struct("timestamp", "latitude", "longitude"))
    last = F.max(F.struct("timestamp", "latitude", "longitude"))
    agg = pings.groupBy("mmsi", "voyage_no").agg(
        first.alias("_a"), last.alias("_b"),
        F.count(F.lit(1)).alias("n_pings"), F.coalesce(F.sum("step_nm"), F.lit(0.0)).alias("distance_nm"),
    )
    return agg.select(
        "mmsi", "voyage_no",
        F.col("_a.timestamp").alias("start_time"), F.col("_b.timestamp").alias("end_time"),
        F.col("_a.latitude").alias("start_latitude"), F.col("_a.longitude").alias("start_longitude"),
        F.col("_b.latitude").alias("end_latitude"), F.col("_b.longitude").alias("end_longitude"),
        "n_pings", "distance_nm",
    )


def voyages(pings: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Splits each track at reporting gaps over ``gap_seconds`` and summarises each voyage."""
    return summarise_voyages(voyage_pings(pings, gap_seconds))


def daily_distance(pings: DataFrame) -> DataFrame:
    """Distance sailed per vessel and UTC day; a step belongs to the day of its later ping."""
    d = _steps(pings)
    return d.groupBy("mmsi", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.coalesce(F.sum("_step_nm"), F.lit(0.0)).alias("distance_nm"),
    )


def stationary_periods(
    pings: DataFrame, slow_knots: float = SLOW_KNOTS, min_seconds: int = MIN_STOP_SECONDS
) -> DataFrame:
    """Maximal runs of consecutive pings under ``slow_knots`` lasting ``min_seconds`` or more.

    A NULL or faster speed ends a run. Runs are numbered with a track-ordered
    running count of run starts and then summarised by a grouped aggregate.
    """
    slow = F.col("sog").isNotNull() & (F.col("sog") < float(slow_knots))
    d = pings.withColumn("_slow", F.coalesce(slow, F.lit(False)))
    d = with_previous(d, ["_slow"])
    d = d.withColumn("_starts", F.col("_slow") & ~F.coalesce(F.col("prev__slow"), F.lit(False)))
    d = with_running_count(d, "_starts", "_run").filter(F.col("_slow"))
    runs = d.groupBy("mmsi", "_run").agg(
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("n_pings"),
        F.avg("latitude").alias("mean_latitude"),
        F.avg("longitude").alias("mean_longitude"),
    )
    keep = epoch_seconds("end_time") - epoch_seconds("start_time") >= min_seconds
    return runs.filter(keep).drop("_run")


def ping_rate(pings: DataFrame) -> DataFrame:
    """Rows, distinct fix times and intervals between consecutive distinct times per vessel."""
    totals = pings.groupBy("mmsi").agg(F.count(F.lit(1)).alias("n_pings"))
    times = pings.select("mmsi", "timestamp").distinct()
    d = with_previous(times, ["timestamp"], order=["timestamp"])
    interval = (epoch_seconds("timestamp") - epoch_seconds("prev_timestamp")).cast("long")
    per = d.withColumn("_iv", interval).groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("n_times"),
        lower_median("_iv").cast("long").alias("median_interval_s"),
        F.max("_iv").alias("max_interval_s"),
    )
    return totals.join(per, "mmsi").select("mmsi", "n_pings", "n_times", "median_interval_s", "max_interval_s")


def speed_consistency(pings: DataFrame) -> DataFrame:
    """Per vessel: how far reported sog differs from the speed implied by positions."""
    d = step_kinematics(pings)
    ok = F.col("implied_speed_knots").isNotNull() & F.col("sog").isNotNull()
    diff = F.abs(F.col("sog") - F.col("implied_speed_knots"))
    return d.filter(ok).groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.avg(diff).alias("mean_abs_diff_knots"),
        F.max(diff).alias("max_abs_diff_knots"),
    )


def track_summary(pings: DataFrame) -> DataFrame:
    """One profile row per vessel: span, volume, latest name and type, median sog."""
    neg_t = -F.unix_micros("timestamp")

    def latest(c: str):
        return F.min(F.when(F.col(c).isNotNull(), F.struct(neg_t.alias("k"), F.col(c).alias("v"))))["v"]

    return pings.groupBy("mmsi").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("n_pings"),
        latest("name").alias("latest_name"),
        latest("ship_type").alias("latest_ship_type"),
        F.count_distinct("name").alias("n_names"),
        lower_median("sog").alias("median_sog"),
    )


def speed_profile(pings: DataFrame, slow_knots: float = SLOW_KNOTS) -> DataFrame:
    """Reported speed statistics per ship-type label (exact text, NULL a group)."""
    d = pings.filter(F.col("sog").isNotNull())
    return d.groupBy("ship_type").agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.count_distinct("mmsi").alias("n_vessels"),
        F.avg("sog").alias("mean_sog"),
        lower_median("sog").alias("median_sog"),
        (F.count_if(F.col("sog") < float(slow_knots)) / F.count(F.lit(1))).alias("share_below_half"),
    )
