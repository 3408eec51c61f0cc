"""Continuous ingest of raw CSV exports as their deliveries arrive.

The delivery manifest is read as a stream; every micro-batch applies its
deliveries with the incremental ingest, whose commit log makes each
delivery land exactly once (a replayed micro-batch finds its deliveries
committed, or redoes the same idempotent per-file overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.plans.ingest import ReportIngest, apply_new_deliveries
from wakeline.sources import reports as rep
from wakeline.sources.tables import stored
from wakeline.streaming.sinks import write_batch


def run_report_ingest(
    spark: SparkSession,
    deliveries_dir: str,
    lines: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    quarantine_dir: str,
    schema: T.StructType,
    files_per_batch: int = 256,
):
    """Streams delivery records (``file_name``, ``arrived_at``, ...) into the per-file ping store.

    ``lines`` holds the raw lines of every delivered file; a micro-batch reads
    those of its own files once, and only from where they lie when ``lines`` is
    stored in the order of ``file_name``. Lines of files
    lacking required columns are written to ``quarantine_dir`` with their
    reason and the files are committed as rejected, never retried.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(deliveries_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        names = [row["file_name"] for row in batch.select("file_name").distinct().collect()]
        delivered = stored(lines.filter(F.col("file_name").isin(names)), "delivered-lines")
        rejected = ReportIngest(delivered).quarantine.filter(F.col("reason") == rep.INVALID_FILE)
        write_batch(rejected, quarantine_dir, batch_id)
        apply_new_deliveries(delivered, batch, store_dir)

    q = (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    from wakeline.sources.sinks import read_ping_store

    return read_ping_store(spark, store_dir, rep.STORED_COLUMNS)
