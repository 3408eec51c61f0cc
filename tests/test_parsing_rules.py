"""Field parsing of raw export lines, on made-up lines written for the test."""

import datetime as dt

from wakeline.plans.ingest import ReportIngest

HEADER = "# Timestamp,MMSI,Latitude,Longitude,Navigational status,SOG,Name,Ship type"


def _parse(spark, records):
    rows = [("aisdk-2021-12-01.csv", 0, HEADER)] + [("aisdk-2021-12-01.csv", i + 1, r) for i, r in enumerate(records)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    ing = ReportIngest(lines)
    return {r["line_no"]: r for r in ing.parsed.collect()}, {r["line_no"]: r["reason"] for r in ing.quarantine.collect()}


def test_values_parse_or_become_null(spark):
    parsed, reasons = _parse(spark, [
        "01/12/2021 00:00:05,219000001,55.2250,14.2450,Under way using engine,5.1,ALPHA ,Cargo",
        "31/02/2021 00:00:05,219000002,55.2250,14.2450,Moored,n/a,,Cargo",
        "1/12/2021 00:00:05,219000001.7, 55.2250 ,14.2450 ,Moored,,BETA,",
        "2021-12-01 00:00:05,abc,91,181,Moored,0.0,X,Y",
        "01/12/2021 00:00:05,219000009,55.2250",
        "   ",
        '01/12/2021 00:00:07,219000010,55.2250,14.2450,Moored,1.0,"GAMMA, THE",Cargo',
    ])
    first = parsed[1]
    assert first["timestamp"] == dt.datetime(2021, 12, 1, 0, 0, 5) and first["mmsi"] == 219000001
    assert first["name"] == "ALPHA " and first["sog"] == 5.1
    assert parsed[2]["timestamp"] is None and parsed[2]["sog"] is None and parsed[2]["name"] is None
    assert parsed[3]["timestamp"] is None and parsed[3]["mmsi"] is None
    assert parsed[3]["latitude"] == 55.225 and parsed[3]["longitude"] == 14.245 and parsed[3]["ship_type"] is None
    assert parsed[4]["latitude"] == 91.0 and parsed[4]["mmsi"] is None
    assert parsed[5]["longitude"] is None and parsed[5]["navigational_status"] is None
    assert 6 not in parsed  # blank line
    assert parsed[7]["name"] == "GAMMA, THE"
    assert reasons == {2: "missing_key", 3: "missing_key", 4: "missing_key", 5: "missing_key"}
