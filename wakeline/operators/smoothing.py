"""Smoothed tracks: a vessel's likely positions, speed and course from noisy fixes.

Each coordinate of a voyage follows the curve that stays closest to the fixes
while bending least, a cubic smoothing spline. Only the nearest fixes matter, so
tracks are smoothed day by day with a few hours of the days around, which gives
the same curve and lets busy vessels spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.batches import whole_groups
from wakeline.operators.courses import NM_PER_DEGREE
from wakeline.operators.movement import GAP_SECONDS

#: Weight of the squared second derivative (in seconds) against the squared distance from the fixes.
STIFFNESS = 10_000.0
PART_SECONDS = 24 * 3600
#: The effect of a fix fades by a factor of e within a minute, or within one fix where they are minutes apart.
OVERLAP_SECONDS = 3 * 3600


def smoothing_spline(
    times: np.ndarray, values: np.ndarray, stiffness: float = STIFFNESS, starts: Sequence[int] = (0,)
) -> tuple[np.ndarray, np.ndarray]:
    """Values and slopes at ``times`` of the curves through the columns of ``values``.

    Many curves can lie end to end; ``starts`` has the first point of each. A
    curve of one point has no slope (NaN). Solves the splines' equations for
    their second derivatives, which link each inner point with two neighbours on
    either side, by one pass forwards and one back.
    """
    linked = np.ones(len(times) + 1, dtype=bool)  # whether a point continues the curve of the one before
    linked[[*starts, len(times)]] = False
    steps = np.where(linked[1:-1], np.diff(times), 0.0)
    rates = np.divide(1.0, steps, out=np.zeros_like(steps), where=linked[1:-1])
    inner = linked[:-1] & linked[1:]
    before, after = np.append(0.0, rates), np.append(rates, 0.0)
    middle = -(before + after)
    own = (np.append(0.0, steps) + np.append(steps, 0.0)) / 3 + stiffness * (before**2 + middle**2 + after**2)
    next_one = steps / 6 + stiffness * rates * (middle[:-1] + middle[1:])
    next_two = stiffness * rates[:-1] * rates[1:]

    def turns(points: np.ndarray) -> np.ndarray:
        """How much the slope changes at each point, from and to zero at a curve's ends."""
        return np.diff(np.diff(points, axis=0) * rates[:, None], axis=0, prepend=0, append=0)

    bends = _solved(
        np.where(inner, own, 1.0).tolist(), np.where(inner[:-1] & inner[1:], next_one, 0.0).tolist(),
        np.where(inner[:-2] & inner[2:], next_two, 0.0).tolist(), np.where(inner[:, None], turns(values), 0.0),
    )
    fitted = values - stiffness * turns(bends)
    slopes, steps = np.diff(fitted, axis=0) * rates[:, None], steps[:, None]
    first = slopes - steps * (2 * bends[:-1] + bends[1:]) / 6
    last = slopes + steps * (bends[:-1] + 2 * bends[1:]) / 6
    nowhere = np.full((1, values.shape[1]), np.nan)
    to_last = np.where(linked[:-1, None], np.concatenate([nowhere, last]), np.nan)
    return fitted, np.where(linked[1:, None], np.concatenate([first, nowhere]), to_last)


def _solved(own: list[float], next_one: list[float], next_two: list[float], right: np.ndarray) -> np.ndarray:
    """Solves a symmetric system with two bands beside the diagonal, for every column of ``right``."""
    pivots, near, far = [], [0.0], [0.0, 0.0]
    d1 = d2 = 0.0
    for i, value in enumerate(own):
        pivot = value - near[-1] ** 2 * d1 - far[-2] ** 2 * d2
        near.append((next_one[i] - near[-1] * far[-1] * d1) / pivot if i < len(next_one) else 0.0)
        far.append(next_two[i] / pivot if i < len(next_two) else 0.0)
        pivots.append(pivot)
        d1, d2 = pivot, d1
    columns = []
    for column in right.T.tolist():
        part, x1, x2 = [], 0.0, 0.0
        for i, value in enumerate(column):
            x1, x2 = value - near[i] * x1 - far[i] * x2, x1
            part.append(x1)
        x1 = x2 = 0.0
        for i in range(len(part) - 1, -1, -1):
            x1, x2 = part[i] / pivots[i] - near[i + 1] * x1 - far[i + 2] * x2, x1
            part[i] = x1
        columns.append(part)
    return np.array(columns).T


def _smoothed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smooths the unbroken stretches of each vessel and part, sorted by time."""
    for rows, starts in whole_groups(batches, ["mmsi", "part"]):
        micros = rows["timestamp"].cast(pa.int64()).to_numpy()
        first = np.zeros(len(micros), dtype=bool)
        first[starts] = True
        once = first | (np.diff(micros, prepend=0) != 0)
        rows, micros, first = rows.filter(pa.array(once)), micros[once], first[once]
        starts = np.flatnonzero(first | (np.diff(micros, prepend=0) > GAP_SECONDS * 1_000_000))
        places = np.column_stack([rows[c].to_numpy() for c in ("latitude", "longitude")])
        fitted, slopes = smoothing_spline((micros - micros.min()) / 1e6, places, starts=starts)
        north, east = slopes.T * 3600 * NM_PER_DEGREE
        east = east * np.cos(np.radians(fitted[:, 0]))
        course = np.degrees(np.arctan2(east, north)) % 360
        columns = [*fitted.T, np.hypot(north, east), np.where(course == 360, 0.0, course)]
        smooth = rows.select(["mmsi", "timestamp"])
        for name, column in zip(("latitude", "longitude", "speed_knots", "course"), columns):
            smooth = smooth.append_column(name, pa.array(column, from_pandas=True))
        inside = micros // (PART_SECONDS * 1_000_000) == rows["part"].to_numpy()
        yield from smooth.filter(pa.array(inside)).to_batches()


def smooth_tracks(pings: DataFrame) -> DataFrame:
    """The smoothed position, speed over ground and course of every ping.

    ``pings`` has ``mmsi``, ``timestamp``, ``latitude`` and ``longitude``; of
    repeated times one stays. A silence of over ``GAP_SECONDS`` ends a voyage. A
    voyage of one ping keeps its position, with NULL speed and course.
    """
    seconds = F.unix_seconds("timestamp")
    parts = F.sequence(
        F.floor((seconds - OVERLAP_SECONDS) / PART_SECONDS), F.floor((seconds + OVERLAP_SECONDS) / PART_SECONDS)
    )
    rows = pings.select("mmsi", "timestamp", "latitude", "longitude", F.explode(parts).alias("part"))
    ordered = rows.repartition("mmsi", "part").sortWithinPartitions("mmsi", "part", "timestamp", "latitude", "longitude")
    return ordered.mapInArrow(
        _smoothed, "mmsi long, timestamp timestamp, latitude double, longitude double, speed_knots double, course double"
    )
