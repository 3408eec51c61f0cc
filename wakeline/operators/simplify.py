"""Track simplification for map layers: Douglas-Peucker within time chunks, short ones first.

Each vessel's track is cut into time chunks whose first and last pings are
always kept; inside a chunk, Douglas-Peucker keeps the fewest pings such
that every dropped ping lies within the tolerance of the simplified line.
Chunks are simplified independently in ``mapInPandas`` over partitions
sorted by (vessel, chunk, time), one chunk in memory at a time. A first pass
over short chunks leaves few pings, which a second pass joins over whole
days; each pass may use half the tolerance, so their sum holds.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.tracks import CHUNK_SECONDS

SIMPLIFY_TOLERANCE_NM = 0.05
_CH = "_simplify_chunk"


def line_detail(x: np.ndarray, y: np.ndarray, starts: np.ndarray, finest: float = 0.0) -> np.ndarray:
    """Per point: the tolerance up to which Douglas-Peucker drops it from its line, for all tolerances from ``finest`` on.

    A point stays at every smaller tolerance; one that ``finest`` drops has 0, ends of lines have infinity. Lines lie end to
    end and begin at ``starts``. The point where a stretch is split doesn't depend on the tolerance, which only
    tells when to stop, so one pass serves them all. The stretches of all lines are split at once, step by step.
    """
    a, b = starts, np.append(starts, len(x))[1:] - 1
    detail, limit = np.zeros(len(x)), np.full(len(starts), np.inf)
    detail[a] = detail[b] = np.inf
    while (split := b - a > 1).any():
        a, b, limit = a[split], b[split], limit[split]
        size = b - a - 1
        first = np.cumsum(size) - size
        inner = np.arange(size.sum()) + np.repeat(a + 1 - first, size)
        dx, dy = x[b] - x[a], y[b] - y[a]
        length2 = np.repeat(dx * dx + dy * dy, size)
        dx, dy = np.repeat(dx, size), np.repeat(dy, size)
        px, py = x[inner] - np.repeat(x[a], size), y[inner] - np.repeat(y[a], size)
        along = np.clip((px * dx + py * dy) / np.where(length2 > 0, length2, 1.0), 0.0, 1.0)
        apart = np.hypot(px - along * dx, py - along * dy)
        furthest = np.maximum.reduceat(apart, first)
        at_most = np.flatnonzero(apart == np.repeat(furthest, size))
        middle = inner[at_most[np.searchsorted(at_most, first)]]
        limit = np.minimum(limit, furthest)
        kept = limit > finest
        a, middle, b, limit = a[kept], middle[kept], b[kept], limit[kept]
        detail[middle] = limit
        a, b, limit = np.concatenate([a, middle]), np.concatenate([middle, b]), np.tile(limit, 2)
    return detail


def douglas_peucker(x: np.ndarray, y: np.ndarray, tol: float) -> np.ndarray:
    """Which points of one line stay, so that the others lie within ``tol`` of it."""
    return line_detail(x, y, np.zeros(min(len(x), 1), dtype=int), tol) > tol


def _flush(rows: list, tol: float) -> list:
    lat = np.array([r[2] for r in rows])
    lon = np.array([r[3] for r in rows])
    lat0 = math.radians(float(lat.mean()))
    keep = douglas_peucker(lon * 60.0 * math.cos(lat0), lat * 60.0, tol)
    return [r for r, k in zip(rows, keep) if k]


def _simplifier(tol: float):
    def run(batches):
        key, group = None, []
        out_cols = ["mmsi", "timestamp", "latitude", "longitude"]
        for pdf in batches:
            kept = []
            for r in pdf[["mmsi", _CH, "latitude", "longitude", "timestamp"]].itertuples(index=False, name=None):
                k = (r[0], r[1])
                if k != key and group:
                    kept.extend(_flush(group, tol))
                    group = []
                key = k
                group.append((r[0], r[4], r[2], r[3]))
            if kept:
                yield pd.DataFrame(kept, columns=out_cols)
        if group:
            yield pd.DataFrame(_flush(group, tol), columns=out_cols)
    return run


def _pass(rows: DataFrame, tolerance_nm: float, chunk_seconds: int) -> DataFrame:
    keyed = rows.withColumn(_CH, F.floor(F.unix_seconds("timestamp") / chunk_seconds).cast("long"))
    ordered = keyed.repartition("mmsi", _CH).sortWithinPartitions("mmsi", _CH, "timestamp")
    return ordered.mapInPandas(_simplifier(tolerance_nm), rows.schema)


def simplify_tracks(pings: DataFrame, tolerance_nm: float = SIMPLIFY_TOLERANCE_NM,
                    chunk_seconds: tuple[int, int] = (CHUNK_SECONDS, 86400)) -> DataFrame:
    """The pings each vessel's simplified track keeps (``mmsi``, time, position).

    Distances are measured in a local plane (nautical miles east and north),
    accurate to well below the tolerance over a chunk's extent.
    """
    rows = pings.select("mmsi", "timestamp", "latitude", "longitude").dropDuplicates(["mmsi", "timestamp"])
    for seconds in chunk_seconds:
        rows = _pass(rows, tolerance_nm / len(chunk_seconds), seconds)
    return rows
