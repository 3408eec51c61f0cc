"""Chunked track windows equal plain per-vessel windows on random tracks."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wakeline.operators.tracks import TRACK_ORDER, _order_cols, with_previous, with_running_count

SCHEMA = "timestamp timestamp, mmsi long, latitude double, longitude double, sog double, navigational_status string, name string, ship_type string"


def _random_tracks(seed):
    rnd = random.Random(seed)
    t0 = dt.datetime(2021, 12, 1)
    rows = []
    for mmsi in range(3):
        t = 0
        for _ in range(rnd.randint(1, 120)):
            t += rnd.choice([0, 0, 1, 7, 30, 59, 60, 61, 600, 4000])  # repeats, short steps and long gaps
            rows.append((t0 + dt.timedelta(seconds=t), mmsi, 55 + rnd.random() / 100, 14 + rnd.random() / 100,
                         rnd.choice([None, 0.1, 5.0]), rnd.choice([None, "Moored", "Under way using engine"]),
                         rnd.choice([None, "A"]), "Cargo"))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_chunked_lag_and_running_count_equal_plain_windows(spark, seed):
    df = spark.createDataFrame(_random_tracks(seed), SCHEMA).withColumn("flag", F.col("sog").isNull())
    w = Window.partitionBy("mmsi").orderBy(*_order_cols(TRACK_ORDER))
    plain = df.select(
        *TRACK_ORDER, "mmsi",
        F.lag("latitude").over(w).alias("prev_latitude"), F.lag("timestamp").over(w).alias("prev_timestamp"),
        F.sum(F.col("flag").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("n"),
    )
    chunked = with_running_count(
        with_previous(df, ["latitude", "timestamp"], chunk_seconds=60), "flag", "n", chunk_seconds=60
    ).select(*TRACK_ORDER, "mmsi", "prev_latitude", "prev_timestamp", "n")
    def key(r):
        return tuple((x is None, x) for x in r)

    assert sorted(chunked.collect(), key=key) == sorted(plain.collect(), key=key)
