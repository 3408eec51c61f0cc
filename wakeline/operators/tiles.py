"""Map tiles of vessel tracks: lines thinned for each zoom level and cut at tile edges.

Tiles are those of common web maps (Mercator, ``2 ** zoom`` tiles each
way). Only the thinning, by voyage and day, runs in Python; cutting
lines and joining the pieces within a tile are column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.batches import whole_groups
from wakeline.functions.geo import utc_day
from wakeline.operators.simplify import line_detail
from wakeline.operators.tracks import with_previous, with_running_count

ZOOMS = range(6, 13)
# Largest distance of a ping from its thinned line, in tile widths: one pixel of a 256-pixel tile.
TOLERANCE = 1 / 256
_LINE = ["mmsi", "voyage_no", "zoom"]
_FIX = ["timestamp", "latitude", "longitude"]


def _place(lat: Column, lon: Column, zoom: Column) -> tuple[Column, Column]:
    """Where a position lies on the map, in tiles from its north-west corner."""
    tiles = F.pow(F.lit(2.0), zoom)
    return tiles * (lon + 180.0) / 360.0, tiles * (1.0 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2.0


def _position(x: Column, y: Column, zoom: Column) -> tuple[Column, Column]:
    tiles = F.pow(F.lit(2.0), zoom)
    return F.degrees(F.atan(F.sinh(math.pi * (1.0 - 2.0 * y / tiles)))), x / tiles * 360.0 - 180.0


def thin_voyages(pings: DataFrame, zooms: Sequence[int] = ZOOMS, tolerance: float = TOLERANCE) -> DataFrame:
    """The pings that each voyage's line keeps at each zoom level.

    A voyage's first and last ping of every day always stay, so days are
    thinned independently and none is split over tasks.
    """
    day = ["mmsi", "voyage_no", "day"]

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches, day):
            x = rows["longitude"].to_numpy() / 360.0
            y = np.arcsinh(np.tan(np.radians(rows["latitude"].to_numpy()))) / (2 * math.pi)
            detail = line_detail(x, y, starts, min(tolerance / 2 ** zoom for zoom in zooms))
            for zoom in zooms:
                kept = rows.filter(pa.array(detail > tolerance / 2 ** zoom))
                level = pa.array(np.full(kept.num_rows, zoom, dtype=np.int32))
                yield from kept.append_column("zoom", level).select([*_LINE, *_FIX]).to_batches()

    rows = pings.select("mmsi", "voyage_no", F.unix_date(utc_day("timestamp")).alias("day"), *_FIX)
    return rows.repartition(*day).sortWithinPartitions(*day, "timestamp").mapInArrow(
        thin, "mmsi long, voyage_no int, zoom int, timestamp timestamp, latitude double, longitude double"
    )


def _cuts(start: Column, end: Column) -> Column:
    """Where on an edge, from 0 to 1, it crosses whole numbers."""
    first, last = F.ceil(F.least(start, end)), F.floor(F.greatest(start, end))
    crossed = F.when((first <= last) & (start != end), F.sequence(first, last)).otherwise(F.array().cast("array<long>"))
    return F.transform(crossed, lambda line: (line - start) / (end - start))


def _pieces(line: DataFrame) -> DataFrame:
    """Each line's edges, cut where they leave a tile, with both ends' positions and the tile."""
    edges = with_previous(line, ["latitude", "longitude"], keys=_LINE, order=["timestamp"]).filter(F.col("prev_latitude").isNotNull())
    zoom = F.col("zoom")
    x0, y0 = _place(F.col("prev_latitude"), F.col("prev_longitude"), zoom)
    x1, y1 = _place(F.col("latitude"), F.col("longitude"), zoom)
    edges = edges.select("*", F.inline(F.array(F.struct(x0.alias("x0"), y0.alias("y0"), x1.alias("x1"), y1.alias("y1")))))
    edges = edges.filter((F.col("x0") != F.col("x1")) | (F.col("y0") != F.col("y1")))
    cuts = F.concat(F.array(F.lit(0.0), F.lit(1.0)), _cuts(F.col("x0"), F.col("x1")), _cuts(F.col("y0"), F.col("y1")))
    edges = edges.withColumn("cuts", F.array_sort(F.array_distinct(cuts)))
    spans = F.transform(F.slice("cuts", F.lit(1), F.size("cuts") - 1), lambda cut, i: F.struct(
        cut.alias("from"), F.get(F.col("cuts"), i + 1).alias("to")))
    d = edges.select("*", F.posexplode(spans).alias("piece", "span"))

    def along(share: Column) -> tuple[Column, Column]:
        return F.col("x0") + share * (F.col("x1") - F.col("x0")), F.col("y0") + share * (F.col("y1") - F.col("y0"))

    def point(share: Column) -> Column:
        lat, lon = _position(*along(share), zoom)
        return F.struct(
            F.when(share == 0, F.col("prev_latitude")).when(share == 1, F.col("latitude")).otherwise(lat).alias("latitude"),
            F.when(share == 0, F.col("prev_longitude")).when(share == 1, F.col("longitude")).otherwise(lon).alias("longitude"),
        )

    middle_x, middle_y = along((F.col("span.from") + F.col("span.to")) / 2.0)
    return d.select(
        *_LINE, "timestamp", "piece", F.floor(middle_x).cast("int").alias("tile_x"), F.floor(middle_y).cast("int").alias("tile_y"),
        point(F.col("span.from")).alias("start"), point(F.col("span.to")).alias("end"),
    )


def track_tiles(lines: DataFrame) -> DataFrame:
    """Cuts thinned lines (:func:`thin_voyages`) into parts, each an unbroken stretch within one tile.

    A voyage's parts in a tile are numbered in sailing order. Put together, all parts of a voyage at a zoom level are its
    thinned line. Voyages with a single position have no line.
    """
    order = ["timestamp", "piece"]
    d = with_previous(_pieces(lines), ["tile_x", "tile_y"], keys=_LINE, order=order)
    same = (F.col("prev_tile_x") == F.col("tile_x")) & (F.col("prev_tile_y") == F.col("tile_y"))
    d = with_running_count(d.withColumn("_enters", ~F.coalesce(same, F.lit(False))), "_enters", "part", keys=_LINE, order=order)
    tile = ["zoom", "tile_x", "tile_y", "mmsi", "voyage_no"]
    parts = d.groupBy(*tile, "part").agg(F.array_sort(F.collect_list(F.struct("timestamp", "piece", "start", "end"))).alias("p"))
    in_order = Window.partitionBy(*tile).orderBy("part")
    return parts.select(
        *tile, F.row_number().over(in_order).alias("part_no"),
        F.concat(F.array(F.col("p")[0]["start"]), F.col("p.end")).alias("points"),
    )
