"""Jobs profiling reports, vessels and traffic: data quality, density and movement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import approach, courses
from wakeline.operators import density as den
from wakeline.operators import movement as mov
from wakeline.operators import quality as qa
from wakeline.operators.approach import CONTACT_MARGIN_NM, closest_approach, track_legs
from wakeline.operators.geofence import geofence
from wakeline.operators.motion import close_legs
from wakeline.operators.proximity import MAX_PAIR_NM
from wakeline.operators.tracks import PING_COLUMNS, clean_tracks, exclude_service_vessels
from wakeline.plans.encounters import _analysis, analyse_positions, geofence_positions, step_kinematics
from wakeline.sources.sinks import write_map_tiles, write_table
from wakeline.sources.tables import read_positions, read_table, shared_dir, stored


def _denoised(spark: SparkSession, data_dir: str) -> DataFrame:
    return _analysis(spark, data_dir).denoised


def _geofenced(spark: SparkSession, data_dir: str) -> DataFrame:
    return geofence_positions(spark, data_dir).select(*PING_COLUMNS)


# Data quality over all reports


def duplicate_ping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessel-time pairs reported more than once, and whether the copies agree on position."""
    return qa.duplicate_pings(read_positions(spark, data_dir))


def dedup_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports without repeated receptions (first arrival kept), written as a table."""
    out = shared_dir(spark, "dedup-positions")
    write_table(qa.dedup_positions(read_positions(spark, data_dir)), out)
    return spark.read.parquet(out)


def late_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily export: late rows, largest delay and rows belonging to another day."""
    return qa.late_reports(read_positions(spark, data_dir))


def invalid_mmsi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessel ids that are not nine digits, with volume and time span."""
    return qa.invalid_mmsi(read_positions(spark, data_dir))


def vessel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name each vessel broadcast, with first and last use."""
    return qa.name_history(read_positions(spark, data_dir))


def canonical_vessel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw broadcast names mapped to a canonical form."""
    return qa.canonical_names(read_positions(spark, data_dir))


def ship_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessels reported with more than one ship type."""
    return qa.ship_type_conflicts(read_positions(spark, data_dir))


def data_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily export: counts of missing, unavailable and out-of-range values and repeats."""
    return qa.quality_by_file(read_positions(spark, data_dir))


def status_speed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessels reporting a stationary status at speeds above 2 knots."""
    return qa.status_speed_conflicts(_geofenced(spark, data_dir))


def shared_mmsi_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose steps keep implying impossible speeds: several transponders on one id."""
    return qa.shared_ids(step_kinematics(spark, data_dir))


# Traffic density


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings and distinct vessels per 0.004-degree cell."""
    return den.density_grid(_geofenced(spark, data_dir))


def hourly_traffic_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vessels, pings and mean sog per UTC hour and 0.1-degree cell."""
    return den.hourly_density(_geofenced(spark, data_dir))


def approx_distinct_vessels_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct vessels and exact pings per 0.004-degree cell."""
    return den.approx_density_grid(_geofenced(spark, data_dir))


def approx_top_busy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest cells by report count."""
    return den.busiest_cells(_geofenced(spark, data_dir))


# Movement


def ais_gap_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting silences over 30 minutes in denoised tracks."""
    return mov.reporting_gaps(_denoised(spark, data_dir))


def vessel_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denoised tracks split into voyages at gaps over 30 minutes."""
    return mov.voyages(_denoised(spark, data_dir))


def vessel_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance each moving vessel sailed per UTC day."""
    return mov.daily_distance(_denoised(spark, data_dir))


def stationary_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays of at least ten minutes below 0.5 knots."""
    return mov.stationary_periods(_geofenced(spark, data_dir))


def ping_rate_per_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings, distinct fix times and typical reporting interval per vessel."""
    return mov.ping_rate(_geofenced(spark, data_dir))


def speed_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel, reported sog against the speed implied by successive positions."""
    return mov.speed_consistency(_denoised(spark, data_dir))


def vessel_track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per vessel seen in the area."""
    return mov.track_summary(_geofenced(spark, data_dir))


def speed_profile_by_ship_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported speed statistics per ship-type label."""
    return mov.speed_profile(_geofenced(spark, data_dir))


# Learned labels


def ship_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """A predicted ship type for vessels that never report a usable one."""
    from wakeline.operators.learning import infer_ship_types

    return infer_ship_types(_geofenced(spark, data_dir))


def stationary_status_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether reports with a missing or unknown status come from a stationary vessel."""
    from wakeline.operators.learning import classify_stationary

    return classify_stationary(_geofenced(spark, data_dir))


# Patterns over tracks


def track_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denoised tracks reduced to the pings needed to stay within 0.05 NM of the full track."""
    from wakeline.operators.simplify import simplify_tracks

    return simplify_tracks(_denoised(spark, data_dir))


def smoothed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely position, speed and course at every ping of moving vessels, from tracks without GPS jumps."""
    from wakeline.operators.smoothing import smooth_tracks
    from wakeline.plans.encounters import iterative_spike_removal

    return smooth_tracks(iterative_spike_removal(spark, data_dir))


def interpolated_closest_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of vessels that came within 0.1 NM: their closest approach, from interpolated tracks."""
    legs = track_legs(_denoised(spark, data_dir))
    return closest_approach(close_legs(legs, MAX_PAIR_NM))


def collision_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closest approaches with signs of a collision: a fast approach, then a vessel that stops or falls silent."""
    reports = read_positions(spark, data_dir).unionByName(
        read_table(spark, data_dir, "course_reports"), allowMissingColumns=True
    )
    legs = stored(track_legs(analyse_positions(reports).denoised), "track-legs")
    meetings = stored(close_legs(legs, MAX_PAIR_NM + CONTACT_MARGIN_NM), "meetings")
    return approach.collision_evidence(meetings, legs, reports)


def collision_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute by minute: vessels that would meet within ten minutes if both held course and speed."""
    reports = exclude_service_vessels(geofence(read_table(spark, data_dir, "course_reports")))
    return courses.collision_courses(clean_tracks(reports))


def convoy_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of three or more vessels within 0.5 NM of each other for ten minutes or more."""
    from wakeline.operators.patterns import convoys
    from wakeline.sources.tables import shared_dir

    shared_dir(spark, "convoys")
    return convoys(_analysis(spark, data_dir).snapshots)


def route_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voyages assigned to common routes by start, end and mean position."""
    from wakeline.operators.learning import cluster_routes, voyage_paths

    pings = stored(mov.voyage_pings(_denoised(spark, data_dir)), "voyage-pings")
    paths = voyage_paths(pings, mov.summarise_voyages(pings))
    return cluster_routes(stored(paths.sort("mmsi", "voyage_no"), "voyage-paths"))  # the first centres depend on the order


def similar_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of voyages that followed the same path within 0.5 NM: vessels in company, or on a regular run."""
    from wakeline.operators.similar import similar_voyages as same_path

    reports = read_positions(spark, data_dir).unionByName(
        read_table(spark, data_dir, "liner_reports"), allowMissingColumns=True
    )
    pings = stored(mov.voyage_pings(analyse_positions(reports).denoised), "voyage-pings")
    return same_path(pings, mov.summarise_voyages(pings))


def track_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """All voyages as map tiles, thinned for each zoom level, written so that a viewer can load any one tile."""
    from wakeline.operators.tiles import thin_voyages, track_tiles

    lines = stored(thin_voyages(mov.voyage_pings(_denoised(spark, data_dir))), "thinned-lines")
    out = shared_dir(spark, "map-tiles")
    tiles = track_tiles(lines)
    write_map_tiles(tiles, out)
    return spark.read.schema(tiles.schema).parquet(out).select(*tiles.columns[:3], "mmsi", "voyage_no", "part_no", "points")


def encounter_situations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near misses: the kind of meeting, who had to give way, and how close the vessels really passed."""
    from wakeline.operators.situations import encounter_situations as judge

    reports = exclude_service_vessels(geofence(read_table(spark, data_dir, "course_reports")))
    pings = stored(clean_tracks(reports), "course-pings")
    meetings = stored(courses.collision_courses(pings), "collision-courses")
    return judge(meetings, courses.projected_courses(pings), track_legs(pings))


def harbour_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harbours and anchorages from where vessels lie still; also written as an areas table for the per-area jobs."""
    from wakeline.operators import harbours

    zones = stored(harbours.harbour_zones(stationary_periods(spark, data_dir)), "harbour-zones")
    write_table(harbours.zones_as_areas(zones), shared_dir(spark, "harbour-areas"))
    return zones


def weekly_median_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vessel's median speed per week (from Monday), merged from stored daily sketches."""
    from wakeline.operators.speed_sketches import daily_speed_sketches, median_speeds

    days = stored(daily_speed_sketches(_geofenced(spark, data_dir)), "speed-sketches")
    return median_speeds(days, "mmsi", F.trunc("day", "week").alias("week"))
