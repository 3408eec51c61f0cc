"""Map layers around encounters: track lines, ping markers, event points, GeoJSON.

Everything is computed as tables, for any number of events at once; a map
viewer only has to draw them. Track lines collect the pings of one vessel
within one event window, which is bounded by the window length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.labels import fixed, time_text, vessel_label


def _event_vessels(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """The two vessels of each event with the event's name for them."""
    return events.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.col("mmsi_1").alias("mmsi"), F.col("name_1").alias("event_name")),
                F.struct(F.col("mmsi_2").alias("mmsi"), F.col("name_2").alias("event_name")),
            )
        ).alias("v"),
    ).select(*by, "v.mmsi", "v.event_name")


def track_polylines(events: DataFrame, trajectory: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One time-ordered line per vessel of each event, labelled with the event's name."""
    by = list(by)
    named = trajectory.join(F.broadcast(_event_vessels(events, by)), by + ["mmsi"], "inner")
    pts = named.groupBy(*by, "mmsi", "event_name").agg(
        F.sort_array(F.collect_list(F.struct("timestamp", "latitude", "longitude"))).alias("_p")
    )
    points = F.transform("_p", lambda p: F.struct(p["latitude"].alias("latitude"), p["longitude"].alias("longitude")))
    return pts.select(
        *by, "mmsi", F.col("event_name").alias("name"),
        vessel_label(F.col("event_name"), F.col("mmsi")).alias("label"),
        F.col("_p")[0]["latitude"].alias("start_latitude"),
        F.col("_p")[0]["longitude"].alias("start_longitude"),
        points.alias("points"),
    )


def ping_features(events: DataFrame, trajectory: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One labelled point per trajectory ping: vessel, time, position and speed."""
    by = list(by)
    named = trajectory.join(F.broadcast(_event_vessels(events, by)), by + ["mmsi"], "inner")
    label = F.concat(
        vessel_label(F.col("event_name"), F.col("mmsi")), F.lit(" | "), time_text(F.col("timestamp")),
        F.lit(" | ("), fixed(F.col("latitude"), 6), F.lit(", "), fixed(F.col("longitude"), 6), F.lit(") | "),
        fixed(F.col("sog"), 2), F.lit(" kn"),
    )
    return named.select(*by, "mmsi", "timestamp", "latitude", "longitude", "sog", label.alias("label"))


def event_features(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The labelled point of each event: time, both vessels and the distance."""
    label = F.concat(
        time_text(F.col("event_timestamp")), F.lit(" | "),
        vessel_label(F.col("name_1"), F.col("mmsi_1")), F.lit(" | "),
        vessel_label(F.col("name_2"), F.col("mmsi_2")), F.lit(" | "),
        fixed(F.col("pair_distance_nm"), 4), F.lit(" nm"),
    )
    return events.select(*by, "event_timestamp", "event_latitude", "event_longitude", label.alias("label"))


def map_features(events: DataFrame, trajectory: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """All features of the event map: track lines, ping points and event points.

    ``coordinates`` holds ``[longitude, latitude]`` pairs (one pair for a point).
    """
    by = list(by)
    tracks = track_polylines(events, trajectory, by).select(
        *by, F.lit("track").alias("kind"), "mmsi", F.lit("LineString").alias("geometry_type"),
        F.transform("points", lambda p: F.array(p["longitude"], p["latitude"])).alias("coordinates"), "label",
    )
    pings = ping_features(events, trajectory, by).select(
        *by, F.lit("ping").alias("kind"), "mmsi", F.lit("Point").alias("geometry_type"),
        F.array(F.array("longitude", "latitude")).alias("coordinates"), "label",
    )
    points = event_features(events, by).select(
        *by, F.lit("event").alias("kind"), F.lit(None).cast("bigint").alias("mmsi"), F.lit("Point").alias("geometry_type"),
        F.array(F.array("event_longitude", "event_latitude")).alias("coordinates"), "label",
    )
    return tracks.unionByName(pings).unionByName(points)
