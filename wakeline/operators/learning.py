"""Learned labels from movement: ship types of silent vessels, stationary reports.

Features are aggregated with Spark (per vessel, or per report from its track
neighbourhood) and the models are Spark MLlib random forests, so training
and scoring are distributed like every other step. Reports are many but alike:
trees only tell apart a few dozen values of a feature, so reports that agree in
all of them are learned from together, by their number.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer, IndexToString, QuantileDiscretizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import DEFAULT_CENTER_LAT, epoch_seconds
from wakeline.operators.tracks import STATIONARY_STATUSES, step_kinematics, with_previous
from wakeline.sources.tables import stored

# Ship-type labels that carry no information about the vessel.
UNINFORMATIVE_TYPES = ["undefined", "other"]
# Statuses that declare a vessel under way.
MOVING_STATUSES = ["Under way using engine", "Under way sailing", "Engaged in fishing"]


def vessel_labels(pings: DataFrame) -> DataFrame:
    """Per vessel: its most frequent informative ship type, lower-cased and trimmed (ties: smallest)."""
    t = F.lower(F.trim(F.col("ship_type")))
    counts = (
        pings.withColumn("_t", t)
        .filter(F.col("_t").isNotNull() & ~F.col("_t").isin(UNINFORMATIVE_TYPES) & (F.col("_t") != ""))
        .groupBy("mmsi", "_t").agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.groupBy("mmsi").agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("_t").alias("t"))).alias("_b"))
    return best.select("mmsi", F.col("_b.t").alias("label"))


def _share(cond: Column) -> Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


# Words of AIS navigational-status texts that hint at a vessel's type,
# matched lower-case: sailing, fishing, towing, draught-constrained,
# restricted manoeuvrability, high-speed craft, at anchor, moored.
STATUS_HINTS = ["sailing", "fishing", "towing", "draught", "restricted", "hsc", "anchor", "moored"]
# Speed bands in knots for the share of reports in each.
SPEED_BANDS = [(0.5, 3.0), (3.0, 6.0), (6.0, 9.0), (9.0, 12.0), (12.0, 16.0), (16.0, 25.0), (25.0, 1000.0)]

VESSEL_FEATURES = [
    "n_pings", "mean_sog", "max_sog", "std_sog", "p90_sog", "median_moving_sog", "share_slow",
    "pings_per_hour", "span_hours", "lat_span", "lon_span", "share_engine", "share_status_null", "n_statuses",
    *[f"share_status_{w}" for w in STATUS_HINTS],
    *[f"share_speed_{i}" for i in range(len(SPEED_BANDS))],
]


def vessel_features(pings: DataFrame) -> DataFrame:
    """Movement features per vessel from its own pings (never its type or name)."""
    status = F.col("navigational_status")
    span = (epoch_seconds(F.max("timestamp")) - epoch_seconds(F.min("timestamp"))) / 3600.0
    f = pings.groupBy("mmsi").agg(
        F.count(F.lit(1)).cast("double").alias("n_pings"),
        F.coalesce(F.avg("sog"), F.lit(-1.0)).alias("mean_sog"),
        F.coalesce(F.max("sog"), F.lit(-1.0)).alias("max_sog"),
        F.coalesce(F.stddev_pop("sog"), F.lit(0.0)).alias("std_sog"),
        F.coalesce(F.percentile_approx("sog", 0.9), F.lit(-1.0)).alias("p90_sog"),
        _share(F.col("sog") < 0.5).alias("share_slow"),
        F.coalesce(F.percentile_approx(F.when(F.col("sog") >= 0.5, F.col("sog")), 0.5), F.lit(-1.0))
        .alias("median_moving_sog"),
        *[_share((F.col("sog") >= lo) & (F.col("sog") < hi)).alias(f"share_speed_{i}")
          for i, (lo, hi) in enumerate(SPEED_BANDS)],
        *[_share(F.lower(status).contains(w)).alias(f"share_status_{w}") for w in STATUS_HINTS],
        span.alias("span_hours"),
        (F.max("latitude") - F.min("latitude")).alias("lat_span"),
        (F.max("longitude") - F.min("longitude")).alias("lon_span"),
        _share(status == "Under way using engine").alias("share_engine"),
        _share(status.isNull()).alias("share_status_null"),
        F.count_distinct(status).cast("double").alias("n_statuses"),
    )
    return f.withColumn("pings_per_hour", F.col("n_pings") / F.greatest(F.col("span_hours"), F.lit(1.0 / 60)))


def _forest(features: list[str], label_col: str, seed: int, trees: int = 200, depth: int = 6,
            weight_col: str = "") -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol=label_col, outputCol="_label", handleInvalid="keep"),
        VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep"),
        RandomForestClassifier(featuresCol="_features", labelCol="_label", numTrees=trees, maxDepth=depth, seed=seed,
                               weightCol=weight_col),
    ])


def ship_type_model(pings: DataFrame, train: Callable[[DataFrame], DataFrame] | None = None, seed: int = 7):
    """Trains the ship-type forest on labelled vessels; returns (model, features, labels)."""
    feats = vessel_features(pings)
    labels = vessel_labels(pings)
    labelled = feats.join(labels, "mmsi")
    data = train(labelled) if train else labelled
    model = _forest(VESSEL_FEATURES, "label", seed).fit(data)
    return model, feats, labels


def _decode(model, scored: DataFrame, out: str) -> DataFrame:
    names = model.stages[0].labels
    return IndexToString(inputCol="prediction", outputCol=out, labels=names).transform(scored)


def infer_ship_types(pings: DataFrame, seed: int = 7) -> DataFrame:
    """A predicted ship type and its confidence for every vessel without an informative label."""
    model, feats, labels = ship_type_model(pings, seed=seed)
    unlabelled = feats.join(labels, "mmsi", "left_anti")
    scored = _decode(model, model.transform(unlabelled.withColumn("label", F.lit(None).cast("string"))), "predicted_ship_type")
    return scored.select(
        "mmsi", "predicted_ship_type", F.array_max(vector_to_array("probability")).alias("confidence")
    )


REPORT_FEATURES = [
    "sog_f", "sog_missing", "implied_f", "implied_missing", "delta_f", "step_f", "prev_sog_f", "next_sog_f",
]
# Ranges into which a measured feature is cut, as many as a tree of the forest tells apart.
FEATURE_RANGES = 32
_RANGED = [c if c.endswith("_missing") else f"{c}_range" for c in REPORT_FEATURES]


def report_features(pings: DataFrame) -> DataFrame:
    """Per report: its speed, the implied speed and step to the previous report, neighbours' speeds."""
    steps = step_kinematics(pings, carry=["sog"])
    rev = steps.withColumn("_neg_t", F.timestamp_seconds(-epoch_seconds("timestamp")))
    nxt = with_previous(rev, ["sog"], prefix="nextrep_", order=["_neg_t", "latitude", "longitude", "sog", "name",
                                                                  "navigational_status", "ship_type"])
    return nxt.select(
        "*",
        F.coalesce("sog", F.lit(-1.0)).alias("sog_f"),
        F.col("sog").isNull().cast("double").alias("sog_missing"),
        F.coalesce("implied_speed_knots", F.lit(-1.0)).alias("implied_f"),
        F.col("implied_speed_knots").isNull().cast("double").alias("implied_missing"),
        F.coalesce("delta_seconds", F.lit(-1.0)).alias("delta_f"),
        F.coalesce("step_distance_nm", F.lit(-1.0)).alias("step_f"),
        F.coalesce("prev_sog", F.lit(-1.0)).alias("prev_sog_f"),
        F.coalesce("nextrep_sog", F.lit(-1.0)).alias("next_sog_f"),
    )


def status_label() -> Column:
    s = F.col("navigational_status")
    return F.when(s.isin(STATIONARY_STATUSES), "stationary").when(s.isin(MOVING_STATUSES), "moving")


def counted_reports(features: DataFrame, ranges: Bucketizer) -> DataFrame:
    """Labelled reports by their feature ranges and ``state``, with their number ``n_reports``."""
    return ranges.transform(features).groupBy(*_RANGED, "state").agg(F.count(F.lit(1)).cast("double").alias("n_reports"))


def stationary_model(features: DataFrame, train: Callable[[DataFrame], DataFrame] | None = None, seed: int = 7):
    """A forest that tells stationary from moving reports, learned from all that state it."""
    labelled = features.withColumn("state", status_label()).filter(F.col("state").isNotNull())
    data = train(labelled) if train else labelled
    measured = [c for c in REPORT_FEATURES if not c.endswith("_missing")]
    ranges = QuantileDiscretizer(
        inputCols=measured, outputCols=[f"{c}_range" for c in measured], numBuckets=FEATURE_RANGES, handleInvalid="keep"
    ).fit(data)
    counts = stored(counted_reports(data, ranges), "counted-reports")
    # Few bytes, but much work: spread over all cores, and sorted so that runs agree.
    tasks = counts.sparkSession.sparkContext.defaultParallelism
    counts = counts.repartition(tasks, *counts.columns).sortWithinPartitions(*counts.columns)
    forest = _forest(_RANGED, "state", seed, weight_col="n_reports").fit(counts)
    return PipelineModel([forest.stages[0], ranges, *forest.stages[1:]])


def classify_stationary(pings: DataFrame, seed: int = 7) -> DataFrame:
    """``is_stationary`` for every report whose status is missing, unknown or uninformative."""
    feats = stored(report_features(pings), "report-features")
    model = stationary_model(feats, seed=seed)
    unlabelled = feats.filter(status_label().isNull()).withColumn("state", F.lit(None).cast("string"))
    scored = _decode(model, model.transform(unlabelled), "_pred")
    return scored.select("mmsi", "timestamp", "latitude", "longitude", (F.col("_pred") == "stationary").alias("is_stationary"))


ROUTE_FEATURES = ["start_y", "start_x", "end_y", "end_x", "mean_y", "mean_x"]


def voyage_paths(pings: DataFrame, voyages_table: DataFrame) -> DataFrame:
    """Voyages with their start, end and mean position in nautical miles (east, north).

    ``pings`` are those of :func:`~wakeline.operators.movement.voyage_pings`.
    """
    means = pings.groupBy("mmsi", "voyage_no").agg(
        F.avg("latitude").alias("mean_latitude"), F.avg("longitude").alias("mean_longitude")
    )
    v = voyages_table.join(means, ["mmsi", "voyage_no"])
    k = 60.0 * math.cos(math.radians(DEFAULT_CENTER_LAT))  # one scale for all, so that a port has one place
    return v.select(
        "*",
        (F.col("start_latitude") * 60.0).alias("start_y"), (F.col("start_longitude") * k).alias("start_x"),
        (F.col("end_latitude") * 60.0).alias("end_y"), (F.col("end_longitude") * k).alias("end_x"),
        (F.col("mean_latitude") * 60.0).alias("mean_y"), (F.col("mean_longitude") * k).alias("mean_x"),
    )


def cluster_routes(paths: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Assigns voyages to ``k`` routes with k-means on start, end and mean position (NM).

    Adds ``route_id`` and ``route_distance_nm`` (distance to the route's centre
    in the six-dimensional feature space). ``paths`` is read several times.
    """
    from pyspark.ml.clustering import KMeans

    data = VectorAssembler(inputCols=ROUTE_FEATURES, outputCol="_f").transform(paths)
    model = KMeans(featuresCol="_f", predictionCol="route_id", k=k, seed=seed, maxIter=40).fit(data)
    centres = model.clusterCenters()
    scored = model.transform(data)
    dist_cols = []
    for i, c in enumerate(centres):
        dist_cols.append(F.when(F.col("route_id") == i, F.sqrt(sum(
            (F.col(f) - F.lit(float(c[j]))) ** 2 for j, f in enumerate(ROUTE_FEATURES)))))
    return scored.select(
        "mmsi", "voyage_no", "start_time", "end_time", "start_latitude", "start_longitude",
        "end_latitude", "end_longitude", "n_pings", "distance_nm",
        F.col("route_id").cast("int").alias("route_id"), F.coalesce(*dist_cols).alias("route_distance_nm"),
    )
