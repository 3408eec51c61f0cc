"""Medians from merged daily sketches against the speeds themselves."""

import datetime as dt
import random

from wakeline.operators.speed_sketches import daily_speed_sketches, median_speeds


def test_median_rank_over_any_days(spark):
    rng = random.Random(2)
    rows = [(m, dt.datetime(2021, 12, d, rng.randrange(24)), rng.choice([None, float("nan")]) if rng.random() < 0.02 else
             round(rng.gauss(8 + m + d / 5, 3), 3)) for m in (1, 2) for d in range(1, 11) for _ in range(2500)]
    rows += [(3, dt.datetime(2021, 12, 2), 4.0), (3, dt.datetime(2021, 12, 3), 6.0), (3, dt.datetime(2021, 12, 3), 7.0), (4, dt.datetime(2021, 12, 2), None)]
    days = daily_speed_sketches(spark.createDataFrame(rows, "mmsi long, timestamp timestamp, sog double")).cache()
    for first, last in ((1, 10), (2, 3), (4, 9)):
        chosen = days.filter(f"day between '2021-12-{first:02}' and '2021-12-{last:02}'")
        for r in median_speeds(chosen, "mmsi").collect():
            speeds = sorted(s for m, t, s in rows if m == r.mmsi and first <= t.day <= last and s is not None and s == s)
            assert r.n_speeds == len(speeds) and r.mmsi != 4
            rank = speeds.index(r.median_sog) + 1
            assert abs(rank - (len(speeds) + 1) // 2) <= 0.01 * len(speeds)
