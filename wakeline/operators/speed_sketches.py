"""Median speeds of any range of days from small stored summaries, without reading pings again.

A sketch holds a sample of a vessel's speeds on one day from which any
quantile can be told within a known rank error; sketches of several days merge into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import utc_day

# Size of a sketch: ranks are off by about 0.4 % of the speeds; up to as many speeds are kept exactly.
SKETCH_SIZE = 800


def daily_speed_sketches(pings: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Per vessel and UTC day with a reported speed: ``n_speeds`` and the sketch ``speeds``."""
    known = pings.filter(F.col("sog").isNotNull() & ~F.isnan("sog"))
    return known.groupBy("mmsi", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_speeds"), F.kll_sketch_agg_double("sog", size).alias("speeds")
    )


def median_speeds(sketches: DataFrame, *by: str | Column) -> DataFrame:
    """The median speed per ``by`` (such as the vessel), over all days in ``sketches``."""
    merged = sketches.groupBy(*by).agg(F.sum("n_speeds").alias("n_speeds"), F.kll_merge_agg_double("speeds").alias("speeds"))
    return merged.withColumn("median_sog", F.kll_sketch_get_quantile_double("speeds", F.lit(0.5))).drop("speeds")
