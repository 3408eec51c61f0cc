"""Smoothed tracks against a dense solution, straight lines, parts, and planted noise."""

import numpy as np
from pyspark.sql import functions as F

from wakeline.operators.smoothing import STIFFNESS, smooth_tracks, smoothing_spline


def dense(times, values):
    """The same curve from full matrices: the sum of squares plus the roughness, minimised."""
    n, h = len(times), np.diff(times)
    second, roughness = np.zeros((n - 2, n)), np.zeros((n - 2, n - 2))
    for i in range(n - 2):
        second[i, i : i + 3] = 1 / h[i], -1 / h[i] - 1 / h[i + 1], 1 / h[i + 1]
        roughness[i, i] = (h[i] + h[i + 1]) / 3
        if i:
            roughness[i, i - 1] = roughness[i - 1, i] = h[i] / 6
    return np.linalg.solve(np.eye(n) + STIFFNESS * second.T @ np.linalg.inv(roughness) @ second, values)


def test_spline_equals_the_dense_solution():
    rng = np.random.default_rng(3)
    for n in (3, 4, 5, 40):
        times = np.cumsum(rng.integers(1, 300, n)).astype(float)
        values = rng.normal(size=(n, 2))
        fitted, slopes = smoothing_spline(times, values)
        assert np.allclose(fitted, dense(times, values))
        # The slope at a point is that of the curve: adding a line adds the line's slope.
        assert np.allclose(smoothing_spline(times, values + 0.01 * times[:, None])[1], slopes + 0.01)


def test_parts_join_to_one_curve_and_noise_shrinks(spark):
    rng = np.random.default_rng(4)
    seconds = np.cumsum(rng.integers(2, 25, 3000))
    true = np.column_stack([55 + seconds * 2e-5, 14 + 0.05 * np.sin(seconds / 3000)])
    noisy = true + rng.normal(scale=3e-4, size=true.shape)
    rows = [(1, int(s), *map(float, p)) for s, p in zip(seconds, noisy)]
    rows += [(2, 10 * i, 55.0 + 0.001 * i, 14.0) for i in range(6)] + [(3, 5, 55.0, 14.0), (3, 5, 55.0, 14.0), (3, 4000, 56.0, 14.0)]
    pings = spark.createDataFrame(rows, "mmsi long, s long, latitude double, longitude double")
    found = smooth_tracks(pings.withColumn("timestamp", F.timestamp_seconds("s"))).withColumn("s", F.unix_seconds("timestamp"))
    found = found.orderBy("mmsi", "s").toPandas()
    track = found[found.mmsi == 1][["latitude", "longitude"]].to_numpy()
    assert np.allclose(track, smoothing_spline(seconds.astype(float), noisy)[0], atol=1e-9)
    assert np.abs(track - true).mean() < 0.6 * np.abs(noisy - true).mean()
    straight = found[found.mmsi == 2]
    assert np.allclose(straight.latitude, 55 + 0.001 * np.arange(6)) and np.allclose(straight.speed_knots, 0.36 * 60.0405, atol=1e-3)
    assert np.allclose(np.minimum(straight.course, 360 - straight.course), 0, atol=1e-6)
    alone = found[found.mmsi == 3]
    assert alone.latitude.tolist() == [55.0, 56.0] and alone.speed_knots.isna().all() and alone.course.isna().all()


def test_rare_fixes_follow_one_curve_from_day_to_day(spark):
    rng = np.random.default_rng(5)
    seconds = np.arange(0, 3 * 86400, 1500)
    places = np.column_stack([55 + np.cumsum(rng.normal(scale=0.01, size=len(seconds))), np.full(len(seconds), 14.0)])
    pings = spark.createDataFrame([(1, int(s), *map(float, p)) for s, p in zip(seconds, places)], "mmsi long, s long, latitude double, longitude double")
    found = smooth_tracks(pings.withColumn("timestamp", F.timestamp_seconds("s"))).orderBy("timestamp").toPandas()
    slopes = smoothing_spline(seconds.astype(float), places)[1]
    assert np.allclose(found.speed_knots, np.abs(slopes[:, 0]) * 3600 * 60.0405, atol=2e-3)


def test_curves_that_lie_end_to_end_stay_apart():
    rng = np.random.default_rng(6)
    times, values = np.cumsum(rng.integers(1, 300, 50)).astype(float), rng.normal(size=(50, 2))
    starts = [0, 1, 3, 6, 30]
    together = smoothing_spline(times, values, starts=starts)
    alone = [smoothing_spline(times[a:b], values[a:b]) for a, b in zip(starts, [*starts[1:], 50])]
    for found, parts in zip(together, zip(*alone)):
        assert np.allclose(found, np.concatenate(parts), equal_nan=True)
