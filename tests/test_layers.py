"""Map layers: reference SQL agreement, GeoJSON output and the empty case."""

import glob
import json
import os
import tempfile

import pytest

from tests.oracle import assert_same, duck
from wakeline.plans import encounters as jobs
from wakeline.plans import encounters_oracle as sql
from wakeline.plans.encounters import EncounterAnalysis, write_encounter_map
from wakeline.sources.tables import read_positions


@pytest.mark.parametrize("name", ["track_polylines", "ping_features", "event_feature"])
def test_layer_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001), getattr(sql, name.upper() + "_SQL"))


def test_map_written_as_geojson_lines(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="wakeline-map-"), "map")
    features = write_encounter_map(jobs._analysis(spark, sf001), out).collect()
    lines = [json.loads(line) for f in glob.glob(os.path.join(out, "part-*")) for line in open(f)]
    assert len(lines) == len(features)
    kinds = sorted({f["properties"]["kind"] for f in lines})
    assert kinds == ["event", "ping", "track"]
    ping = next(f for f in lines if f["properties"]["kind"] == "ping")
    assert ping["geometry"]["type"] == "Point" and -180 <= ping["geometry"]["coordinates"][0] <= 180
    tracks = [f for f in lines if f["properties"]["kind"] == "track"]
    assert all(f["geometry"]["type"] == "LineString" for f in tracks)


def test_no_encounter_writes_nothing(spark, sf001):
    from pyspark.sql import functions as F

    lonely = read_positions(spark, sf001).filter(F.col("mmsi") == 219000044)
    analysis = EncounterAnalysis(jobs.geofenced_positions(lonely))
    out = os.path.join(tempfile.mkdtemp(prefix="wakeline-map-"), "map")
    messages = []
    features = write_encounter_map(analysis, out, report=messages.append)
    assert features.count() == 0 and not os.path.exists(out)
    assert analysis.event.count() == 0 and analysis.trajectory().count() == 0
    assert messages == ["no encounter found; no map written"]


def test_numbers_round_by_the_stored_double(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from pyspark.sql import functions as F

    from wakeline.functions.labels import fixed

    values = [1.005, 1.115, 0.125, 2.675, -1.005, -0.125, 0.0, 12.345678, 99.995, 0.375, 55.225]
    rows = spark.createDataFrame([(v,) for v in [*values, None]], "v double").select("v", fixed(F.col("v"), 2).alias("t"))
    for v, text in rows.collect():
        assert text == ("unknown" if v is None else str(Decimal(v).quantize(Decimal("0.01"), ROUND_HALF_UP)))
