"""Streaming jobs on small feeds built here: lateness, restarts and upserts."""

import datetime as dt
import os
import tempfile

SCHEMA = (
    "timestamp timestamp, mmsi long, latitude double, longitude double, sog double, navigational_status string, "
    "name string, ship_type string, received_at timestamp, source_file string"
)
T0 = dt.datetime(2021, 12, 1, 12, 0, 0)


def _row(mmsi, sec, delay, lat=55.225, lon=14.245, status="Under way using engine"):
    t = T0 + dt.timedelta(seconds=sec)
    return (t, mmsi, lat, lon, 5.0, status, f"V{mmsi}", "Cargo", t + dt.timedelta(seconds=delay), "aisdk-2021-12-01")


def _write_feed(spark, feed, batches):
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(feed)


def _dirs():
    root = tempfile.mkdtemp(prefix="wakeline-stream-")
    return [os.path.join(root, x) for x in ("feed", "out", "ckpt")]


BATCHES = [
    [_row(1, 0, 5), _row(1, 10, 5), _row(2, 20, 5), _row(3, 30, 700)],  # the last one arrives too late
    [_row(1, 70, 5), _row(2, 65, 500), _row(1, 4000, 3)],
]


def test_a_delivery_reads_only_the_lines_of_its_files(spark, tmp_path, monkeypatch):
    from wakeline.streaming import reports

    # Files made up for the test; only one of them is delivered.
    lines = spark.createDataFrame([("a.csv", 0, "MMSI"), ("b.csv", 0, "MMSI")], "file_name string, line_no long, line string")
    deliveries = spark.sql("select 'a.csv' as file_name, timestamp'2021-12-01' as arrived_at")
    deliveries.write.parquet(str(tmp_path / "feed"))
    seen = []
    monkeypatch.setattr(reports, "apply_new_deliveries", lambda given, *_: seen.extend(r.file_name for r in given.collect()))
    folders = (str(tmp_path / name) for name in ("store", "checkpoint", "quarantine"))
    reports.run_report_ingest(spark, str(tmp_path / "feed"), lines, *folders, deliveries.schema)
    assert seen == ["a.csv"]
