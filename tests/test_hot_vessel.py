"""A vessel id holding most rows is spread over many tasks by the track windows."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from wakeline.operators.tracks import clean_tracks

SCHEMA = "timestamp timestamp, mmsi long, latitude double, longitude double, sog double, navigational_status string, name string, ship_type string"


def test_hot_vessel_is_split_across_partitions(spark):
    t0 = dt.datetime(2021, 12, 1)
    hot = spark.range(18000).select(
        (F.lit(t0) + F.make_interval(secs=F.col("id") * 2)).alias("timestamp"), F.lit(123456789).cast("long").alias("mmsi"),
        (55.0 + F.col("id") * 1e-6).alias("latitude"), F.lit(14.0).alias("longitude"), F.lit(6.0).alias("sog"),
        F.lit("Under way using engine").alias("navigational_status"), F.lit("SHARED").alias("name"),
        F.lit("Cargo").alias("ship_type"),
    )
    others = spark.range(2000).select(
        (F.lit(t0) + F.make_interval(secs=(F.col("id") % 200) * 10)).alias("timestamp"), (F.col("id") % 10 + 1).alias("mmsi"),
        (55.1 + F.col("id") * 1e-6).alias("latitude"), F.lit(14.1).alias("longitude"), F.lit(6.0).alias("sog"),
        F.lit("Under way using engine").alias("navigational_status"), F.lit("X").alias("name"), F.lit("Cargo").alias("ship_type"),
    )
    pings = spark.createDataFrame(hot.unionByName(others).rdd, SCHEMA)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        cleaned = clean_tracks(pings)
        shares = [r["count"] for r in cleaned.groupBy(F.spark_partition_id()).count().collect()]
        plain = pings.withColumn("p", F.lag("latitude").over(Window.partitionBy("mmsi").orderBy("timestamp")))
        plain_shares = [r[1] for r in plain.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)), F.max("p")).collect()]
    finally:
        spark.conf.set(key, old)
    assert sum(shares) == cleaned.count() == 18000 + 10 * 20  # the other vessels repeat each time ten times
    assert max(shares) <= 0.4 * sum(shares)
    assert max(plain_shares) >= 0.9 * sum(plain_shares)
