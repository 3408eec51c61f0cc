"""Reading exports from CSV files: line numbering across file blocks, then ingest."""

import os
import tempfile

from wakeline.plans.ingest import ReportIngest
from wakeline.sources.csv_files import read_csv_exports

HEADER = "# Timestamp,Transponder,MMSI,Latitude,Longitude,Navigational status,ROT,SOG,COG,Heading,Name,Ship type,Destination"


def _files():
    # made-up export lines for the test, including a quoted comma, a blank line and a truncated line
    day1 = [HEADER] + [
        f"01/12/2021 00:{m:02d}:05,Class A,219000001,55.{2250 + m},14.2450,Under way using engine,,5.1,1,1,ALPHA,Cargo,X"
        for m in range(40)
    ] + ['01/12/2021 00:50:05,Class A,219000002,55.2300,14.2450,Moored,,0.0,1,1,"BETA, II",Cargo,Y', "", "01/12/2021 00:5"]
    day2 = ["MMSI,Latitude,Longitude,# Timestamp,SOG,Navigational status,Name,Ship type"] + [
        f"219000003,55.{3000 + m},14.3,02/12/2021 01:{m:02d}:00,7.0,Under way using engine,GAMMA,Fishing" for m in range(30)
    ]
    return {"aisdk-2021-12-01.csv": day1, "aisdk-2021-12-02.csv": day2}


def test_line_numbers_survive_file_splits(spark):
    folder = tempfile.mkdtemp(prefix="wakeline-csv-")
    files = _files()
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = sorted(tuple(r) for r in read_csv_exports(spark, os.path.join(folder, "aisdk-2021-12-*.csv")).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted((name, i, line) for name, lines in files.items() for i, line in enumerate(lines))
    assert got == want


def test_files_feed_the_ingest(spark):
    folder = tempfile.mkdtemp(prefix="wakeline-csv-")
    for name, lines in _files().items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    ingest = ReportIngest(read_csv_exports(spark, os.path.join(folder, "*.csv")))
    stored = ingest.stored.collect()
    assert {r["source_file"] for r in stored} == {"aisdk-2021-12-01", "aisdk-2021-12-02"}
    assert any(r["name"] == "BETA, II" for r in stored)
    assert len(stored) == 71
