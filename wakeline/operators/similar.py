"""Voyages that followed the same path, by discrete Fréchet distance.

The distance is that of two people who walk from ping to ping along one
voyage each, never back, and keep their longest distance as short as
possible. Two voyages within a limit must also start, end and reach
furthest in every direction within that limit of each other. A join on
these few numbers finds the candidates, and no pair is lost by it; only
candidates have their pings compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS_NM, epoch_seconds, haversine_nm, unit_cube_keys

SAME_PATH_NM = 0.5
MIN_VOYAGE_NM = 5.0
_KEY = ["mmsi", "voyage_no"]
#: Pairs of paths compared at once.
_AT_ONCE = 256


def _on_sphere(path: np.ndarray) -> np.ndarray:
    y, x = path[:, 0], path[:, 1]
    return np.stack([np.cos(y) * np.cos(x), np.cos(y) * np.sin(x), np.sin(y)])


def path_gap(a: np.ndarray, b: np.ndarray, max_nm: float) -> float | None:
    """Discrete Fréchet distance of two paths, or None when it is over ``max_nm``."""
    return path_gaps([a], [b], max_nm)[0]


def path_gaps(firsts: list[np.ndarray], seconds: list[np.ndarray], max_nm: float) -> list[float | None]:
    """Discrete Fréchet distance of each path of ``firsts`` from its partner in ``seconds``, None when over ``max_nm``.

    Paths are (latitude, longitude) rows in radians. Goes through each pair's table of
    pings diagonal by diagonal, for all pairs at once, and only where both paths can still be within the limit,
    so memory grows with the length of the paths and time with the pings that are close.
    Squared chords stand for distances, as both grow together.
    """
    a, b = _on_sphere(np.concatenate(firsts)), _on_sphere(np.concatenate(seconds))
    n, m = (np.array([len(path) for path in paths]) for paths in (firsts, seconds))
    limit = (2 * np.sin(max_nm / EARTH_RADIUS_NM / 2)) ** 2
    pair, a0, b0 = np.arange(len(n)), np.cumsum(n) - n, np.cumsum(m) - m
    cell0 = a0 + pair  # a pair has a cell for every ping of its first path, counted from 1
    found = np.full(len(n), np.inf)
    # The two diagonals before, the cells with values within the limit, and from which to which ping each pair has some.
    older, last = np.full(len(a[0]) + len(n), np.inf), np.full(len(a[0]) + len(n), np.inf)
    older_cells = last_cells = np.empty(0, dtype=np.int64)
    nowhere = np.stack([np.full(len(n), len(a[0])), np.full(len(n), -2)])
    older_span, last_span = nowhere, np.full((2, len(n)), -1)
    k = 0
    while len(pair):
        low = np.maximum(np.maximum(np.minimum(older_span[0], last_span[0]), k - m + 1), 0)
        high = np.minimum(np.minimum(np.maximum(older_span[1], last_span[1]) + 1, k), n - 1) + 1
        width = np.maximum(high - low, 0)
        row = np.repeat(np.arange(len(pair)), width)
        ping = np.arange(len(row)) + (low - np.cumsum(width) + width)[row]
        cell = cell0[row] + ping
        apart = a[:, a0[row] + ping] - b[:, b0[row] + k - ping]
        gap = np.einsum("ij,ij->j", apart, apart)
        if k:
            gap = np.maximum(gap, np.minimum(np.minimum(last[cell], last[cell + 1]), older[cell]))
        near = np.flatnonzero(gap <= limit)
        older[older_cells] = np.inf
        older_cells, last_cells = last_cells, cell[near] + 1
        older[last_cells] = gap[near]
        older, last = last, older
        older_span, last_span = last_span if k else nowhere, nowhere[:, :len(pair)].copy()
        row, ping = row[near], ping[near]
        new = np.diff(row, prepend=-1, append=-1) != 0
        last_span[0, row[new[:-1]]], last_span[1, row[new[1:]]] = ping[new[:-1]], ping[new[1:]]
        done = k == n + m - 2
        found[pair[done]] = last[(cell0 + n)[done]]
        go_on = ~done & (np.maximum(older_span[1], last_span[1]) >= 0)
        if not go_on.all():
            pair, a0, b0, cell0, n, m = (values[go_on] for values in (pair, a0, b0, cell0, n, m))
            older_span, last_span = older_span[:, go_on], last_span[:, go_on]
        k += 1
    gaps = 2 * EARTH_RADIUS_NM * np.arcsin(np.sqrt(np.minimum(found, 4.0)) / 2)
    return [float(gap) if np.isfinite(value) else None for gap, value in zip(gaps, found)]


def _paths(lists: pa.ListArray) -> list[np.ndarray]:
    ends = lists.offsets.to_numpy()
    values = lists.values.to_numpy(zero_copy_only=False).reshape(-1, 2)
    return [values[s // 2:e // 2] for s, e in zip(ends, ends[1:])]


def _gaps(max_nm: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, seconds = _paths(batch.column("path_1")), _paths(batch.column("path_2"))
            parts = range(0, len(firsts), _AT_ONCE)
            gaps = [gap for i in parts for gap in path_gaps(firsts[i:i + _AT_ONCE], seconds[i:i + _AT_ONCE], max_nm)]
            gaps = pa.array(gaps, pa.float64())
            kept = [batch.column(c) for c in batch.schema.names[:5]]
            yield pa.RecordBatch.from_arrays([*kept, gaps], [*batch.schema.names[:5], "gap_nm"])
    return run


def voyage_shapes(voyage_pings: DataFrame, voyages: DataFrame) -> DataFrame:
    """Per voyage: start time, first and last position, and the box around it."""
    box = voyage_pings.groupBy(*_KEY).agg(
        F.min("latitude").alias("south"), F.max("latitude").alias("north"),
    )
    ends = ["start_time", "start_latitude", "start_longitude", "end_latitude", "end_longitude"]
    return voyages.select(*_KEY, *ends).join(box, _KEY)


def candidate_pairs(shapes: DataFrame, max_nm: float = SAME_PATH_NM) -> DataFrame:
    """Pairs of voyages whose starts, ends, and furthest points north and south are within ``max_nm``."""
    starts, own_start = unit_cube_keys("start_latitude", "start_longitude", max_nm)
    ends, own_end = unit_cube_keys("end_latitude", "end_longitude", max_nm)
    names = [f"cube_{i}" for i in range(6)]
    first, second = shapes, shapes.select("*", *[c.alias(n) for c, n in zip([*own_start, *own_end], names)])
    for name, span in zip(names, [*starts, *ends]):
        first = first.withColumn(name, F.explode(span))
    a, b = first.alias("a"), second.alias("b")
    degrees = float(np.degrees(max_nm / EARTH_RADIUS_NM)) * (1 + 1e-9)

    def near(end: str):
        return haversine_nm(f"a.{end}_latitude", f"a.{end}_longitude", f"b.{end}_latitude", f"b.{end}_longitude") <= max_nm

    return a.join(
        b,
        [F.col(f"a.{n}") == F.col(f"b.{n}") for n in names]
        + [F.struct("a.mmsi", "a.voyage_no") < F.struct("b.mmsi", "b.voyage_no"), near("start"), near("end")]
        + [F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) <= degrees for c in ("south", "north")],
    ).select(
        *[F.col(f"{side}.{c}").alias(f"{c}_{i}") for i, side in ((1, "a"), (2, "b")) for c in _KEY],
        (epoch_seconds("b.start_time") - epoch_seconds("a.start_time")).alias("lag_seconds"),
    )


def similar_voyages(voyage_pings: DataFrame, voyages: DataFrame, max_nm: float = SAME_PATH_NM,
                    min_voyage_nm: float = MIN_VOYAGE_NM) -> DataFrame:
    """Pairs of voyages of at least ``min_voyage_nm`` whose paths stay within ``max_nm`` of each other.

    Direction matters, time doesn't: ``lag_seconds`` tells how much later the second voyage began.
    A voyage's path is one row; its pings have different times, so its
    length is bounded by the voyage's duration.
    """
    long_ones = voyages.filter(F.col("distance_nm") >= float(min_voyage_nm))
    pings = voyage_pings.join(long_ones.select(*_KEY), _KEY, "left_semi")
    pairs = candidate_pairs(voyage_shapes(pings, long_ones), max_nm)
    steps = F.array_sort(F.collect_list(F.struct("timestamp", F.radians("latitude").alias("y"), F.radians("longitude").alias("x"))))
    paths = pings.groupBy(*_KEY).agg(F.flatten(F.transform(steps, lambda p: F.array(p["y"], p["x"]))).alias("path"))
    for i in (1, 2):
        pairs = pairs.join(paths.select(*[F.col(c).alias(f"{c}_{i}") for c in (*_KEY, "path")]), [f"{c}_{i}" for c in _KEY])
    columns = ["mmsi_1", "voyage_no_1", "mmsi_2", "voyage_no_2", "lag_seconds"]
    # Comparing two paths takes long for its few bytes, so the pairs are spread by number, not by size.
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = pairs.select(*columns, "path_1", "path_2").repartition(tasks, *columns[:4]).mapInArrow(
        _gaps(max_nm), "mmsi_1 long, voyage_no_1 int, mmsi_2 long, voyage_no_2 int, lag_seconds long, gap_nm double"
    )
    return found.filter(F.col("gap_nm").isNotNull()).select(*columns[:4], "gap_nm", "lag_seconds")
