"""Iterative GPS-spike removal: every ping is compared with the last *kept* ping.

The rule is sequential along a track, which no window function expresses.
Yet the ping kept after a given one never depends on those kept before it, so
tracks are cut into time chunks that are followed independently:

1. Every chunk lists its open ends, the pings with no successor inside it.
2. Each open end is followed through the vessel's next chunk, to the open end
   it leads to there; one that reaches nothing yet goes on to the chunk after.
   Most reach the chunk's first ping, whose open end is known already, so only
   the others have the chunk's pings looked through.
3. These short tables tell, from a vessel's first ping on, with which ping its
   track enters every chunk, and from there each chunk knows what to keep.

The result equals a single sequential pass, while no vessel's track ever sits
in one task, and an id shared by many vessels needs no more passes than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.batches import whole_groups
from wakeline.functions.geo import EARTH_RADIUS_NM
from wakeline.operators.tracks import MAX_IMPLIED_SPEED_KNOTS, MIN_TRACK_POINTS, PING_COLUMNS, TRACK_ORDER, _order_cols
from wakeline.sources.tables import stored

SPIKE_CHUNK_SECONDS = 3600
_CH = "_spike_chunk"
_CHUNK = ["mmsi", _CH]
_FIX = ["_second", "latitude", "longitude"]
_FIX_TYPES = "_second long, latitude double, longitude double"
_HEAD = [f"_head_{c}" for c in _FIX]
_TO = [f"_to_{c}" for c in _FIX]
_STEP_TYPES = f"mmsi long, {_CH} long, {_FIX_TYPES}, _to__second long, _to_latitude double, _to_longitude double"
#: Distances computed at once.
_AT_ONCE = 1 << 18


def _successors(rows: pa.Table, starts: np.ndarray, max_knots: float) -> np.ndarray:
    """Per row: the first later ping of its chunk within reach at ``max_knots``, or -1.

    Rows with ``_enters`` are pings of earlier chunks, which nothing leads to.
    """
    n = rows.num_rows
    second, is_ping = rows["_second"].to_numpy(), ~rows["_enters"].to_numpy()
    lat, lon = (np.radians(rows[c].to_numpy()) for c in ("latitude", "longitude"))
    cos_lat = np.cos(lat)
    end = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n)))
    found = np.full(n, -1)
    seeking, skipped, width = np.flatnonzero(np.arange(n) + 1 < end), 1, 1
    while seeking.size:
        i, j = seeking[:, None], seeking[:, None] + np.arange(skipped, skipped + width)
        inside = j < end[i]
        j = np.minimum(j, n - 1)
        hours = (second[j] - second[i]) / 3600.0
        a = np.sin((lat[j] - lat[i]) / 2.0) ** 2 + cos_lat[i] * cos_lat[j] * np.sin((lon[j] - lon[i]) / 2.0) ** 2
        a = np.minimum(a, 1.0)
        distance = np.arctan2(np.sqrt(a), np.sqrt(1.0 - a)) * 2.0 * EARTH_RADIUS_NM
        near = inside & is_ping[j] & (hours > 0) & (distance <= max_knots * hours)
        hit = near.any(axis=1)
        found[seeking[hit]] = j[hit, near[hit].argmax(axis=1)]
        skipped += width
        seeking = seeking[~hit & (seeking + skipped < end[seeking])]
        width = max(1, min(2 * width, _AT_ONCE // max(seeking.size, 1)))
    return found


def _ends(successors: np.ndarray) -> np.ndarray:
    """Per row: the last row of the chain that starts with it."""
    ends = np.where(successors < 0, np.arange(len(successors)), successors)
    while (further := ends[ends]).tolist() != ends.tolist():
        ends = further
    return ends


def _sorted_chunks(rows: DataFrame, entering: DataFrame | None = None, order=_FIX) -> DataFrame:
    rows = rows.withColumn("_enters", F.lit(False))
    if entering is not None:
        rows = rows.unionByName(entering.withColumn("_enters", F.lit(True)), allowMissingColumns=True)
    return rows.repartition("mmsi", _CH).sortWithinPartitions("mmsi", _CH, F.desc("_enters"), *_order_cols(order))


def _open_ends(fixes: DataFrame, max_knots: float) -> DataFrame:
    """The pings of every chunk without a successor in it, with the chunk's first ping; ``_first`` marks the one that leads to."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches, _CHUNK):
            successors = _successors(rows, starts, max_knots)
            first = np.zeros(rows.num_rows, dtype=bool)
            first[_ends(successors)[starts]] = True
            open_ends = np.flatnonzero(successors < 0)
            heads = rows.select(_FIX).take(starts[np.searchsorted(starts, open_ends, "right") - 1])
            found = rows.select(["mmsi", _CH, *_FIX]).take(open_ends).append_column("_first", pa.array(first[open_ends]))
            for name, column in zip(_HEAD, heads.columns):
                found = found.append_column(name, column)
            yield from found.to_batches()

    return _sorted_chunks(fixes).mapInArrow(
        find, f"mmsi long, {_CH} long, {_FIX_TYPES}, _first boolean, _head__second long, _head_latitude double, _head_longitude double"
    )


def _met(entering: DataFrame, heads: DataFrame, max_knots: float) -> DataFrame:
    """Adds where each entering ping leads to if it reaches its chunk's first ping, and whether it does (``_near``)."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            turns = np.arange(2 * n).reshape(2, n).T.ravel()  # every entering ping, then the first one of its chunk
            pairs = {c: pa.concat_arrays([batch[c], batch[head]]).take(pa.array(turns)) for c, head in zip(_FIX, _HEAD)}
            successors = _successors(pa.table(pairs | {"_enters": turns < n}), np.arange(0, 2 * n, 2), max_knots)
            yield batch.select(["mmsi", _CH, *_FIX, *_TO]).append_column("_near", pa.array(successors[::2] >= 0))

    return entering.join(heads, ["mmsi", _CH]).mapInArrow(meet, f"{_STEP_TYPES}, _near boolean")


def _followed(fixes: DataFrame, entering: DataFrame, max_knots: float) -> DataFrame:
    """Where each entering ping leads to in its chunk: ``_to``, itself if it reaches nothing there."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches, _CHUNK):
            ends = _ends(_successors(rows, starts, max_knots))
            enters = np.flatnonzero(rows["_enters"].to_numpy())
            out = rows.select(["mmsi", _CH, *_FIX]).take(enters)
            for name, column in zip(_TO, rows.select(_FIX).take(ends[enters]).columns):
                out = out.append_column(name, column)
            yield from out.to_batches()

    return _sorted_chunks(fixes, entering).mapInArrow(follow, _STEP_TYPES)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Picks, chunk by chunk, the step that starts where the vessel's track has got to."""
    vessel = chunk = at = None
    for batch in batches:
        picked = []
        columns = (batch.column(i).to_pylist() for i in range(batch.num_columns))
        for i, (mmsi, ch, *fix, to_second, to_lat, to_lon) in enumerate(zip(*columns)):
            if mmsi != vessel:  # a vessel's first step has no start
                vessel, chunk, at = mmsi, ch, [to_second, to_lat, to_lon]
            elif ch != chunk and fix == at:
                picked.append(i)
                chunk, at = ch, [to_second, to_lat, to_lon]
        yield batch.select(["mmsi", _CH, *_FIX]).take(pa.array(picked, pa.int64()))


def _keeper(max_knots: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches, _CHUNK):
            successors = _successors(rows, starts, max_knots).tolist()
            kept = np.zeros(rows.num_rows, dtype=bool)
            for i in starts.tolist():
                while i >= 0:
                    kept[i] = True
                    i = successors[i]
            kept &= ~rows["_enters"].to_numpy()
            yield from rows.select(PING_COLUMNS).filter(pa.array(kept)).to_batches()
    return keep


def iterative_spike_removal(
    df: DataFrame,
    max_speed_knots: float = MAX_IMPLIED_SPEED_KNOTS,
    min_points: int = MIN_TRACK_POINTS,
    chunk_seconds: int = SPIKE_CHUNK_SECONDS,
) -> DataFrame:
    """Keeps the first ping and every ping reachable from the last kept one at ``max_speed_knots``.

    A ping is kept when its time is after the last kept ping's and the
    haversine distance from it over the elapsed hours is at most the limit.
    Vessels with fewer than ``min_points`` input pings are dropped. The pings
    and the short tables between the steps are stored in the shared
    checkpoint folder.
    """
    second = F.unix_seconds("timestamp")
    rows = df.select(*PING_COLUMNS, second.alias("_second"), F.floor(second / chunk_seconds).cast("long").alias(_CH))
    rows = stored(rows, "track-pings")
    # Track lengths reach the rows by vessel and chunk, so that a vessel with very many reports stays spread.
    by_vessel = Window.partitionBy("mmsi")
    chunks = rows.groupBy("mmsi", _CH).agg(F.count(F.lit(1)).alias("_n")).select(
        "mmsi", _CH, F.sum("_n").over(by_vessel).alias("_n"), F.lead(_CH).over(by_vessel.orderBy(_CH)).alias("_next")
    )
    chunks = stored(chunks.filter(F.col("_n") >= min_points).drop("_n"), "track-chunks")
    rows = rows.join(chunks.select("mmsi", _CH).repartition("mmsi", _CH), ["mmsi", _CH], "left_semi")
    fixes = rows.select("mmsi", _CH, *_FIX)

    def moved_on(ends: DataFrame) -> DataFrame:
        onward = ends.join(chunks.filter("_next is not null"), ["mmsi", _CH])
        return onward.select("mmsi", F.col("_next").alias(_CH), *_FIX)

    ends = stored(_open_ends(fixes, max_speed_knots), "open-ends")
    heads = ends.filter("_first").select("mmsi", _CH, *_HEAD, *(F.col(c).alias(to) for c, to in zip(_FIX, _TO)))
    steps = heads.select("mmsi", _CH, *(F.lit(None).cast(ends.schema[c].dataType).alias(c) for c in _FIX), *_TO)
    entering = moved_on(ends).distinct()
    while True:
        met = stored(_met(entering, heads, max_speed_knots), "met-chunks")
        steps = steps.unionByName(met.filter("_near").drop("_near"))
        entering = met.filter("not _near").select("mmsi", _CH, *_FIX)
        if entering.isEmpty():
            break
        near = fixes.join(entering.select("mmsi", _CH).distinct(), ["mmsi", _CH], "left_semi")
        followed = stored(_followed(near, entering, max_speed_knots), "followed-ends")
        steps = steps.unionByName(followed)
        entering = moved_on(followed.filter("_to__second = _second"))
    entries = steps.repartition("mmsi").sortWithinPartitions("mmsi", _CH).mapInArrow(
        _entries, f"mmsi long, {_CH} long, {_FIX_TYPES}"
    )
    return _sorted_chunks(rows, entries, TRACK_ORDER).mapInArrow(_keeper(max_speed_knots), df.select(*PING_COLUMNS).schema)
