"""The encounter analysis: from position reports to the closest encounter.

Chain: geofence -> drop service vessels -> keep moving vessels -> denoise
tracks -> minute snapshots -> proximity candidates -> encounter summary ->
closest event -> trajectories around it. ``EncounterAnalysis`` holds every
stage as a lazy DataFrame; the functions at the bottom are the jobs.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import DEFAULT_CENTER_LAT, DEFAULT_CENTER_LON, DEFAULT_RADIUS_NM
from wakeline.functions.text import glob_regex
from wakeline.operators import encounters as enc
from wakeline.operators import proximity as prox
from wakeline.operators import tracks as trk
from wakeline.operators.geofence import geofence
from wakeline.sources.sinks import ping_store
from wakeline.sources.snapshots import SnapshotTable
from wakeline.sources.tables import read_positions, shared_dir, stored

log = logging.getLogger(__name__)

GEOFENCED_COLUMNS = trk.PING_COLUMNS + ["received_at", "source_file", "distance_from_center_nm"]


class StageCounts:
    """Counts the rows of each stage while they pass by, so that no stage is computed again for its count."""

    def __init__(self):
        self.observations: dict[str, Observation] = {}

    def watch(self, stage: str, rows: DataFrame) -> DataFrame:
        self.observations[stage] = Observation(f"{stage}-{uuid.uuid4().hex}")
        return rows.observe(self.observations[stage], F.count(F.lit(1)).alias("n_rows"))

    def get(self) -> dict[str, int]:
        """The counts, after an action; a stage that Spark could skip, for want of input, had no rows."""
        # The Python property ``get`` fails on a skipped stage, the map behind it is then empty.
        return {stage: observed._jo.getAsJava().get("n_rows") or 0 for stage, observed in self.observations.items()}


@dataclass
class EncounterAnalysis:
    """Every stage of the encounter analysis over a table of geofenced pings.

    ``by`` lists extra key columns (such as ``area_id``) that split the whole
    analysis into independent groups run in one job.
    """

    pings: DataFrame
    by: Sequence[str] = ()
    ignored_ship_types: Sequence[str] = tuple(trk.SERVICE_SHIP_TYPES)
    min_median_knots: float = trk.MIN_MEDIAN_SOG_KNOTS
    max_speed_knots: float = trk.MAX_IMPLIED_SPEED_KNOTS
    min_points: int = trk.MIN_TRACK_POINTS
    max_pair_nm: float = prox.MAX_PAIR_NM
    min_pair_nm: float = prox.MIN_PAIR_NM
    box_deg: float = prox.PAIR_BOX_DEG
    counts: StageCounts | None = None

    def _watched(self, stage: str, rows: DataFrame) -> DataFrame:
        return self.counts.watch(stage, rows) if self.counts else rows

    @property
    def keys(self) -> list[str]:
        return [*self.by, "mmsi"]

    @cached_property
    def filtered(self) -> DataFrame:
        cols = [*self.by, *trk.PING_COLUMNS]
        pings = self._watched("loaded", self.pings)
        for column in ("name", "ship_type"):  # without ship types no vessel is a service vessel
            if column not in pings.columns:
                pings = pings.withColumn(column, F.lit(None).cast("string"))
        kept = trk.exclude_service_vessels(pings.select(*cols), self.ignored_ship_types)
        return self._watched("ship_type_filtered", kept)

    @cached_property
    def moving(self) -> DataFrame:
        return trk.moving_vessels(self.filtered, self.min_median_knots, keys=self.keys)

    @cached_property
    def denoised(self) -> DataFrame:
        clean = trk.clean_tracks(
            self.filtered, self.min_median_knots, self.max_speed_knots, self.min_points, keys=self.keys,
            watch=lambda rows: self._watched("moving", rows),
        )
        return self._watched("denoised", clean)

    @cached_property
    def snapshots(self) -> DataFrame:
        return self._watched("snapshots", trk.minute_snapshots(self.denoised, keys=self.keys))

    @cached_property
    def candidates(self) -> DataFrame:
        pairs = prox.proximity_candidates(
            self.snapshots, self.max_pair_nm, self.min_pair_nm, self.box_deg, by=self.by
        )
        return self._watched("candidates", pairs)

    @cached_property
    def summary(self) -> DataFrame:
        return enc.encounter_summary_with_events(self.candidates, by=self.by)

    @cached_property
    def encounters(self) -> DataFrame:
        return self.summary.drop("_best")

    @cached_property
    def event(self) -> DataFrame:
        return enc.closest_events(self.summary, by=self.by)

    def top(self, k: int = enc.TOP_ENCOUNTERS) -> DataFrame:
        return enc.top_encounters(self.encounters, k)

    def trajectory(self) -> DataFrame:
        return enc.event_trajectory(self.denoised, self.event, by=self.by)

    def run(self, keep_tracks: bool = False) -> dict[str, int]:
        """Computes the encounters once, keeps them for later steps, and returns every stage's row count.

        With ``keep_tracks`` the denoised tracks are kept too, in the shared
        checkpoint folder.
        """
        watched = replace(self, counts=StageCounts())
        if keep_tracks:
            shared_dir(self.pings.sparkSession, "encounter-report")  # sets the checkpoint folder
            self.__dict__["denoised"] = watched.__dict__["denoised"] = watched.denoised.checkpoint()
        self.__dict__["summary"] = stored(watched.summary, "encounter-summary")
        return watched.counts.get() | {"encounters": self.summary.count()}

    def funnel(self) -> DataFrame:
        """Row counts per stage, in one job whose branches share their shuffles."""
        stages = [
            ("loaded", self.pings), ("ship_type_filtered", self.filtered), ("moving", self.moving),
            ("denoised", self.denoised), ("snapshots", self.snapshots),
            ("candidates", self.candidates), ("encounters", self.encounters),
        ]
        parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(s).alias("stage"), "n_rows")
                 for s, df in stages]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def geofenced_positions(
    positions: DataFrame,
    center_lat: float = DEFAULT_CENTER_LAT,
    center_lon: float = DEFAULT_CENTER_LON,
    radius_nm: float = DEFAULT_RADIUS_NM,
) -> DataFrame:
    """Position reports within the area, with their distance from its centre."""
    return geofence(positions, center_lat, center_lon, radius_nm).select(*GEOFENCED_COLUMNS)


def analyse_positions(positions: DataFrame, **params) -> EncounterAnalysis:
    """The analysis over typed position reports geofenced to the default area."""
    return EncounterAnalysis(geofenced_positions(positions), **params)


def report_top(encounters: DataFrame, report=log.info) -> None:
    """Shows the closest encounters, or that there are none."""
    top = enc.top_encounters(encounters).collect()
    report("top encounters:")
    for row in top:
        report(
            f"  {row['rank']:>2} {row['mmsi_1']} {row['name_1']} / {row['mmsi_2']} {row['name_2']}"
            f"  n_events={row['n_events']} min_distance={row['min_distance']:.6f} nm"
        )
    if not top:
        report("no proximity events found")


def report_encounters(analysis: EncounterAnalysis, keep_tracks: bool = False, report=log.info) -> DataFrame:
    """Runs the analysis once, reports its stage counts and top encounters, and returns the closest one."""
    for stage, n_rows in analysis.run(keep_tracks).items():
        report(f"{stage}: {n_rows:,} rows")
    report_top(analysis.encounters, report)
    return analysis.event


def run_encounter_report(analysis: EncounterAnalysis, report=log.info):
    """Runs the analysis as the reporting job does and returns ``(event, trajectory)``.

    The denoised tracks are checkpointed to the shared checkpoint folder, so
    the later stages and the trajectory reuse them instead of recomputing the
    cleaning, and a lost executor does not replay the whole lineage. Stage
    counts and the top encounters are reported on the way; with no candidate
    the event and trajectory are empty DataFrames, not an error.
    """
    return report_encounters(analysis, keep_tracks=True, report=report), analysis.trajectory()


# Jobs over a data folder -------------------------------------------------------------


def _analysis(spark: SparkSession, data_dir: str) -> EncounterAnalysis:
    return analyse_positions(read_positions(spark, data_dir))


def geofence_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid reports within 50 NM of the default centre, with their distance to it."""
    return geofenced_positions(read_positions(spark, data_dir))


def bbox_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid reports inside the latitude-longitude box around the default 50 NM circle."""
    from wakeline.operators.geofence import bbox_prefilter as box

    return box(read_positions(spark, data_dir))


def exclude_service_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geofenced pings without tugs, towing, SAR, port tenders and law enforcement."""
    return _analysis(spark, data_dir).filtered


def vessel_median_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel, the exact lower median sog of its geofenced pings."""
    return trk.median_speed(geofence_positions(spark, data_dir))


def approx_vessel_median_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel, a sketch-based median sog in bounded memory."""
    return trk.approx_median_speed(geofence_positions(spark, data_dir))


def moving_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings of moving vessels without stationary-status pings."""
    return _analysis(spark, data_dir).moving.select(*trk.PING_COLUMNS)


def step_kinematics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every geofenced ping with its previous ping and the implied step."""
    pings = geofence_positions(spark, data_dir).select(*trk.PING_COLUMNS)
    return trk.step_kinematics(pings).select(
        *trk.PING_COLUMNS, "prev_latitude", "prev_longitude", "prev_timestamp",
        "delta_seconds", "step_distance_nm", "implied_speed_knots",
    )


def denoise_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denoised pings: moving vessels without GPS jumps, repeated times or short tracks."""
    return _analysis(spark, data_dir).denoised.select(*trk.PING_COLUMNS)


def minute_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One denoised ping per vessel and minute, with its grid cell."""
    return _analysis(spark, data_dir).snapshots


def proximity_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close vessel pairs in the same minute and grid cell, with the event midpoint."""
    return _analysis(spark, data_dir).candidates


def complete_proximity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every same-minute pair in the distance band, with no grid or box losses."""
    return prox.complete_pairs(_analysis(spark, data_dir).snapshots)


def encounter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate count and minimum distance per vessel pair and names."""
    return _analysis(spark, data_dir).encounters


def top_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 closest encounters, ranked."""
    return _analysis(spark, data_dir).top()


def closest_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest encounter between two moving vessels, after a report of stage counts and the top 20."""
    return report_encounters(_analysis(spark, data_dir))


def event_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both vessels' denoised pings ten minutes either side of the closest encounter."""
    return _analysis(spark, data_dir).trajectory()


def analysis_stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each stage of the analysis."""
    return _analysis(spark, data_dir).funnel()


def closest_encounter_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest candidate of each UTC day, with the day's candidate count."""
    return enc.closest_per_day(_analysis(spark, data_dir).candidates)


def closest_encounter_per_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vessel's nearest-neighbour candidate and its number of candidates."""
    return enc.closest_per_vessel(_analysis(spark, data_dir).candidates)


def all_encounter_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every candidate pair, both tracks ten minutes either side of its closest moment."""
    a = _analysis(spark, data_dir)
    return enc.windowed_tracks(a.denoised, enc.pair_closest_moments(a.candidates))


def distance_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-minute vessel pairs per 0.01 NM distance bin below 0.3 NM."""
    return prox.distance_band_histogram(_analysis(spark, data_dir).snapshots)


def encounter_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A pair's close minutes grouped into separate meetings (gaps over five minutes)."""
    return enc.encounter_episodes(_analysis(spark, data_dir).candidates)


def loitering_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that stayed close for fifteen minute buckets or more in one meeting."""
    return enc.loitering_pairs(enc.encounter_episodes(_analysis(spark, data_dir).candidates))


def blackout_after_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair's closest moment: each vessel's silence afterwards and a suspect flag."""
    a = _analysis(spark, data_dir)
    return enc.blackout_after(a.candidates, a.denoised)


def encounters_with_vessel_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encounter summary with each vessel's usual ship type."""
    a = _analysis(spark, data_dir)
    return enc.with_vessel_types(a.encounters, a.denoised)


def encounter_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessels grouped into connected clusters linked by encounters."""
    from wakeline.sources.tables import shared_dir

    shared_dir(spark, "components")
    return enc.network_components(_analysis(spark, data_dir).encounters)


def proximity_search_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: pairs the grid search finds against the complete search."""
    a = _analysis(spark, data_dir)
    return enc.recall_by_day(a.candidates, prox.complete_pairs(a.snapshots))


# Map layers of the closest encounter


def track_polylines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One time-ordered line per vessel of the closest encounter."""
    from wakeline.operators import layers

    a = _analysis(spark, data_dir)
    return layers.track_polylines(a.event, a.trajectory())


def ping_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled point per trajectory ping of the closest encounter."""
    from wakeline.operators import layers

    a = _analysis(spark, data_dir)
    return layers.ping_features(a.event, a.trajectory())


def event_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled point of the closest encounter."""
    from wakeline.operators import layers

    return layers.event_features(_analysis(spark, data_dir).event)


def write_encounter_map(analysis: EncounterAnalysis, out_dir: str, report=log.info) -> DataFrame:
    """Writes the closest encounter's map as newline-delimited GeoJSON features.

    With no encounter nothing is written and the absence is reported.
    Returns the feature table.
    """
    from wakeline.operators import layers
    from wakeline.sources.sinks import write_geojson_lines

    features = layers.map_features(analysis.event, analysis.trajectory())
    if analysis.event.limit(1).count() == 0:
        report("no encounter found; no map written")
        return features
    write_geojson_lines(features, out_dir)
    report(f"encounter map written to {out_dir}")
    return features


def encounter_trajectory_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest encounter and both tracks as map features, also written as GeoJSON lines."""
    from wakeline.sources.tables import shared_dir

    out = shared_dir(spark, "encounter-map")
    return write_encounter_map(_analysis(spark, data_dir), out)


def iterative_spike_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving vessels' tracks without GPS jumps, each ping compared with the last kept ping."""
    from wakeline.operators.spikes import iterative_spike_removal as remove_spikes
    from wakeline.sources.tables import shared_dir

    shared_dir(spark, "spikes")
    return remove_spikes(_analysis(spark, data_dir).moving)


def store_daily_pings(positions: DataFrame, store_dir: str) -> SnapshotTable:
    """Stores the geofenced pings of typed reports, one dataset per ``source_file``, also for days without any.

    ``name`` and ``ship_type`` may be missing from ``positions`` and are then NULL.
    """
    pings = geofence(positions, DEFAULT_CENTER_LAT, DEFAULT_CENTER_LON, DEFAULT_RADIUS_NM)
    for column in {"name", "ship_type"} - set(positions.columns):
        pings = pings.withColumn(column, F.lit(None).cast("string"))
    store = ping_store(positions.sparkSession, store_dir)
    store.replace(pings, (row[0] for row in positions.select("source_file").distinct().collect()))
    return store


def analyse_days(store: SnapshotTable, pattern: str = "*") -> DataFrame:
    """The encounter analysis of every stored day by itself: its row counts and its closest encounter.

    Each dataset whose name matches the glob ``pattern`` is analysed as if it
    were the only one, so other days never change a day's row. Days without a
    candidate have NULL in the encounter's columns.
    """
    chosen = F.col("dataset").rlike(glob_regex(pattern))
    analysis = EncounterAnalysis(store.read(chosen), by=("source_file",))
    stages = {
        "n_loaded": analysis.pings, "n_moving": analysis.moving, "n_denoised": analysis.denoised,
        "n_candidates": analysis.candidates,
    }
    rows = store.files().filter(chosen).select(F.col("dataset").alias("source_file")).distinct()
    for name, stage in stages.items():
        counts = stage.groupBy("source_file").agg(F.count(F.lit(1)).alias(name))
        rows = rows.join(counts, "source_file", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("long"))
    return rows.join(analysis.event, "source_file", "left").select("source_file", *stages, *enc.EVENT_COLUMNS)


def daily_encounter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores every day's pings and analyses each day by itself."""
    return analyse_days(store_daily_pings(read_positions(spark, data_dir), shared_dir(spark, "daily-pings")))
