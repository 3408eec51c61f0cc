"""Learned labels: held-out accuracy on the sample tables."""

from pyspark.sql import functions as F

from wakeline.operators import learning
from wakeline.plans.profiles import _geofenced


def _held_out(df):
    return (F.col("mmsi") % 5) == 0


def test_ship_types_beat_the_majority_label(spark, data_root):
    import os

    # sf0.1: the smaller samples hold too few labelled vessels to measure accuracy
    pings = _geofenced(spark, os.path.join(data_root, "sf0.1"))
    model, feats, labels = learning.ship_type_model(pings, train=lambda d: d.filter(~_held_out(d)))
    test = feats.join(labels, "mmsi").filter(_held_out(feats))
    scored = learning._decode(model, model.transform(test), "pred")
    rows = scored.select("label", "pred").collect()
    assert rows, "no held-out vessels"
    accuracy = sum(r["label"] == r["pred"] for r in rows) / len(rows)
    majority = max(sum(r["label"] == lab for r in rows) for lab in {r["label"] for r in rows}) / len(rows)
    assert accuracy > majority


def test_stationary_reports_are_recognised(spark, sf001):
    feats = learning.report_features(_geofenced(spark, sf001))
    model = learning.stationary_model(feats, train=lambda d: d.filter(~_held_out(d)))
    test = feats.withColumn("state", learning.status_label()).filter(F.col("state").isNotNull() & _held_out(feats))
    scored = learning._decode(model, model.transform(test), "pred")
    acc = scored.agg(F.avg((F.col("pred") == F.col("state")).cast("double"))).first()[0]
    assert acc >= 0.9


def test_outputs_cover_unlabelled_rows(spark, sf001):
    from wakeline.plans import profiles

    types = profiles.ship_type_inference(spark, sf001)
    labels = learning.vessel_labels(_geofenced(spark, sf001))
    vessels = _geofenced(spark, sf001).select("mmsi").distinct()
    assert types.count() == vessels.join(labels, "mmsi", "left_anti").count()
    assert types.filter((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
    status = profiles.stationary_status_classifier(spark, sf001)
    assert status.count() == _geofenced(spark, sf001).filter(learning.status_label().isNull()).count()


def test_the_forest_learns_from_equal_reports_by_their_number(spark):
    from pyspark.ml.feature import Bucketizer

    # Reports made up for the test: two kinds, the first of them very common.
    kinds = [(0.0, "stationary"), (9.0, "moving")]
    rows = spark.range(1010).select((F.col("id") >= 1000).cast("int").alias("kind"))
    rows = rows.join(spark.createDataFrame([(i, speed, state) for i, (speed, state) in enumerate(kinds)], "kind int, speed double, state string"), "kind")
    features = rows.select("state", *[(F.lit(0.0) if c.endswith("_missing") else F.col("speed")).alias(c) for c in learning.REPORT_FEATURES])
    measured = [c for c in learning.REPORT_FEATURES if not c.endswith("_missing")]
    ranges = Bucketizer(inputCols=measured, outputCols=[f"{c}_range" for c in measured],
                        splitsArray=[[-float("inf"), 1.0, float("inf")]] * len(measured))
    counts = learning.counted_reports(features, ranges).select("state", "n_reports").collect()
    assert sorted(map(tuple, counts)) == [("moving", 10.0), ("stationary", 1000.0)]


def test_routes_are_learned_from_stored_voyages(spark, tmp_path, monkeypatch):
    """Clustering goes over its input many times, which must not work out the tracks anew."""
    from pyspark.sql import functions as F

    from wakeline.operators import learning
    from wakeline.plans.profiles import route_clustering

    at = F.col("id") % 60
    text = {"navigational_status": "Under way using engine", "name": "A", "ship_type": "Cargo", "source_file": "day"}
    spark.range(240).select(
        F.timestamp_seconds(1_638_360_000 + 60 * at).alias("timestamp"), (219_000_000 + F.floor(F.col("id") / 60)).alias("mmsi"),
        (55.2 + 0.002 * at).alias("latitude"), F.lit(14.2).alias("longitude"), F.lit(7.0).alias("sog"),
        *(F.lit(value).alias(name) for name, value in text.items()), F.timestamp_seconds(F.lit(1_638_370_000)).alias("received_at"),
    ).write.parquet(str(tmp_path / "positions.parquet"))
    monkeypatch.setattr(learning, "cluster_routes", lambda paths: paths)
    paths = route_clustering(spark, str(tmp_path))
    plan = paths._jdf.queryExecution().optimizedPlan().toString()
    assert not any(step in plan for step in ("Window", "Join", "Aggregate"))
    rows = paths.collect()
    assert len(rows) == 4 and all(r.n_pings == 60 and abs(r.mean_y - 60 * (55.2 + 0.059)) < 1e-6 for r in rows)
