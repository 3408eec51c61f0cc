"""Daily CSV exports read straight from files into the line table.

``spark.read.text`` splits large files into blocks read in parallel; every
line keeps its file name and block. Line numbers are rebuilt without a
per-file window: each line's position inside its block comes from the
partition-local row id, and each block's offset from a running sum of the
line counts of the file's earlier blocks (a small per-block table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_csv_exports(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file matching ``path`` as (``file_name``, ``line_no``, ``line``).

    ``line_no`` counts from 0 (the header) in file order; blank lines are
    kept. Lines end with LF or CR LF. A path that matches no file raises an error.
    """
    text = F.when(F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        text.alias("line"),
    )
    blocks = raw.groupBy("file_name", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return raw.join(blocks, ["file_name", "_block"]).select(
        "file_name", (F.col("_offset") + F.col("_id") - F.col("_first")).cast("long").alias("line_no"), "line"
    )
