"""Writers: the per-file ping store, quarantine tables and GeoJSON layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import bounding_box, hilbert_index
from wakeline.functions.text import glob_regex
from wakeline.operators.geofence import geofence
from wakeline.sources.snapshots import SnapshotTable


PING_STORE_SCHEMA = """timestamp timestamp, mmsi bigint, latitude double, longitude double, sog double,
    navigational_status string, name string, ship_type string, distance_from_center_nm double, source_file string"""


def ping_store(spark: SparkSession, store_dir: str, rows_per_file: int = 5_000_000) -> SnapshotTable:
    """The store of geofenced pings: one dataset per ``source_file``, each ordered along a Hilbert curve."""
    return SnapshotTable(
        spark, store_dir, PING_STORE_SCHEMA, "source_file", ["latitude", "longitude"], [hilbert_index()], rows_per_file
    )


def read_ping_store(spark: SparkSession, store_dir: str, columns: list[str], pattern: str = "*") -> DataFrame:
    """The newest pings of all datasets whose name matches the glob ``pattern``; other datasets aren't opened."""
    return ping_store(spark, store_dir).read(F.col("dataset").rlike(glob_regex(pattern))).select(*columns)


def read_pings_in_area(spark: SparkSession, store_dir: str, center_lat: float, center_lon: float, radius_nm: float) -> DataFrame:
    """The stored pings within a circle, with their distance from its centre.

    Only files whose bounds overlap the circle's box are opened.
    """
    lat_min, lat_max, lon_min, lon_max = bounding_box(center_lat, center_lon, radius_nm)
    overlap = (F.col("least_latitude") <= lat_max) & (F.col("most_latitude") >= lat_min)
    if lon_min is not None:
        overlap &= (F.col("least_longitude") <= lon_max) & (F.col("most_longitude") >= lon_min)
    return geofence(ping_store(spark, store_dir).read(overlap), center_lat, center_lon, radius_nm)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes a Snappy Parquet table."""
    df.write.mode(mode).option("compression", "snappy").parquet(path)


def write_map_tiles(tiles: DataFrame, path: str) -> None:
    """Writes map tiles in folders by zoom level and column, sorted by tile within each file.

    Busy tiles are spread over several files.
    """
    tile = ["zoom", "tile_x", "tile_y"]
    ordered = tiles.repartitionByRange(*tile, "mmsi", "voyage_no").sortWithinPartitions(*tile)
    ordered.write.mode("overwrite").partitionBy("zoom", "tile_x").parquet(path)


def read_map_tile(spark: SparkSession, path: str, zoom: int, tile_x: int, tile_y: int) -> DataFrame:
    """The lines of one tile; opens only its folder and skips the blocks of other tiles there."""
    column = spark.read.parquet(path).filter((F.col("zoom") == zoom) & (F.col("tile_x") == tile_x))
    return column.filter(F.col("tile_y") == tile_y)


def write_geojson_lines(features: DataFrame, out_dir: str) -> None:
    """Writes one GeoJSON Feature per line (newline-delimited GeoJSON).

    ``features`` has ``geometry_type``, ``coordinates`` (``[lon, lat]``
    pairs; a Point uses the first pair) and any property columns.
    """
    props = [c for c in features.columns if c not in ("geometry_type", "coordinates")]
    geometry = F.struct(
        F.col("geometry_type").alias("type"),
        F.when(F.col("geometry_type") == "Point", F.to_json(F.col("coordinates")[0]))
        .otherwise(F.to_json(F.col("coordinates"))).alias("coordinates"),
    )
    feature = F.concat(
        F.lit('{"type":"Feature","geometry":{"type":"'), geometry["type"],
        F.lit('","coordinates":'), geometry["coordinates"],
        F.lit('},"properties":'), F.to_json(F.struct(*props)), F.lit("}"),
    )
    features.select(feature.alias("value")).write.mode("overwrite").text(out_dir)
