"""Space-time self-joins that pair up vessel snapshots close to each other.

Two searches are offered:

* ``proximity_candidates`` -- the grid search: snapshots pair up only with
  the same minute bucket and the same 0.004-degree cell, inside a 0.002-degree
  box and a distance band. It is an equi-join on (bucket, cell), so the
  shuffle is keyed and each key holds the vessels of one cell-minute.
* ``complete_pairs`` -- an exact search for every pair within a distance in
  the same bucket, wherever the points lie. Points are mapped onto 3-D
  cubes on the sphere; one side is expanded to the (at most eight) cubes its
  neighbourhood touches, the other keyed by its own cube, which again gives
  an equi-join that finds each pair exactly once, across cell edges, the
  antimeridian and the poles.

Neither search emits all pairs of a bucket: keys are physical neighbourhoods,
whose occupancy is bounded by how many vessels fit in a few hundred metres.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_nm, mid_longitude_wrapped, mid_time, unit_cube_keys

MAX_PAIR_NM = 0.1
MIN_PAIR_NM = 0.01
PAIR_BOX_DEG = 0.002

SNAPSHOT_FIELDS = ["mmsi", "name", "timestamp", "latitude", "longitude"]

CANDIDATE_COLUMNS = [
    "mmsi_1", "name_1", "timestamp_1", "latitude_1", "longitude_1",
    "mmsi_2", "name_2", "timestamp_2", "latitude_2", "longitude_2",
    "pair_distance_nm", "event_timestamp", "event_latitude", "event_longitude",
]


def _side(snaps: DataFrame, suffix: str, keep: Sequence[str]) -> DataFrame:
    cols = [F.col(c).alias(f"{c}_{suffix}") for c in SNAPSHOT_FIELDS]
    return snaps.select(*[F.col(k) for k in keep], *cols)


def _finish(pairs: DataFrame, by: Sequence[str], wrap_longitude: bool) -> DataFrame:
    lon = (
        mid_longitude_wrapped("longitude_1", "longitude_2")
        if wrap_longitude
        else (F.col("longitude_1") + F.col("longitude_2")) / 2.0
    )
    return pairs.select(
        *by,
        *CANDIDATE_COLUMNS[:11],
        mid_time("timestamp_1", "timestamp_2").alias("event_timestamp"),
        ((F.col("latitude_1") + F.col("latitude_2")) / 2.0).alias("event_latitude"),
        lon.alias("event_longitude"),
    )


def proximity_candidates(
    snapshots: DataFrame,
    max_nm: float = MAX_PAIR_NM,
    min_nm: float = MIN_PAIR_NM,
    box_deg: float = PAIR_BOX_DEG,
    by: Sequence[str] = (),
) -> DataFrame:
    """Pairs of snapshots in the same bucket and grid cell, within the box and band.

    ``mmsi_1 < mmsi_2``; ``pair_distance_nm`` is the haversine distance, kept
    between ``min_nm`` and ``max_nm`` inclusive. The event time is the mean of
    the two ping times rounded down to a second, and the event position the
    plain mean of the two positions. ``by`` names extra grouping columns
    (such as an area id) that both sides must share.
    """
    by = list(by)
    keys = by + ["time_bucket", "lat_cell", "lon_cell"]
    # Both sides are the same frame under two aliases, so their shuffles on
    # the join keys are one exchange, reused, and the snapshots upstream are
    # computed once.
    a, b = snapshots.alias("a"), snapshots.alias("b")
    cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys] + [
        F.col("a.mmsi") < F.col("b.mmsi"),
        F.abs(F.col("a.latitude") - F.col("b.latitude")) <= F.lit(float(box_deg)),
        F.abs(F.col("a.longitude") - F.col("b.longitude")) <= F.lit(float(box_deg)),
    ]
    pairs = a.join(b, cond, "inner").select(
        *[F.col(f"a.{k}").alias(k) for k in by],
        *[F.col(f"a.{c}").alias(f"{c}_1") for c in SNAPSHOT_FIELDS],
        *[F.col(f"b.{c}").alias(f"{c}_2") for c in SNAPSHOT_FIELDS],
    )
    pairs = pairs.withColumn(
        "pair_distance_nm", haversine_nm("latitude_1", "longitude_1", "latitude_2", "longitude_2")
    ).filter(F.col("pair_distance_nm").between(float(min_nm), float(max_nm)))
    return _finish(pairs, by, wrap_longitude=False)


def complete_pairs(
    snapshots: DataFrame,
    max_nm: float = MAX_PAIR_NM,
    min_nm: float = MIN_PAIR_NM,
    by: Sequence[str] = (),
    strict_max: bool = False,
) -> DataFrame:
    """Every pair of snapshots in the same bucket whose distance lies in the band.

    Exact: no grid-cell or box losses. With ``strict_max`` the upper bound is
    exclusive. Columns as in :func:`proximity_candidates`, with the event
    longitude averaged the short way round.
    """
    by = list(by)
    base = by + ["time_bucket"]
    spans1, _ = unit_cube_keys("latitude_1", "longitude_1", float(max_nm))
    a = _side(snapshots, "1", base)
    for i, span in enumerate(spans1):
        a = a.withColumn(f"_k{i}", F.explode(span))
    _, own2 = unit_cube_keys("latitude_2", "longitude_2", float(max_nm))
    b = _side(snapshots, "2", base)
    for i, o in enumerate(own2):
        b = b.withColumn(f"_k{i}", o)
    keys = base + ["_k0", "_k1", "_k2"]
    pairs = a.join(b, keys, "inner").filter(F.col("mmsi_1") < F.col("mmsi_2"))
    dist = haversine_nm("latitude_1", "longitude_1", "latitude_2", "longitude_2")
    upper = (F.col("pair_distance_nm") < float(max_nm)) if strict_max else (F.col("pair_distance_nm") <= float(max_nm))
    pairs = pairs.withColumn("pair_distance_nm", dist).filter(
        (F.col("pair_distance_nm") >= float(min_nm)) & upper
    )
    return _finish(pairs, by, wrap_longitude=True)


def distance_band_histogram(snapshots: DataFrame, max_nm: float = 0.3, bin_nm: float = 0.01) -> DataFrame:
    """Counts same-bucket vessel pairs by distance bin below ``max_nm``.

    ``bin = floor(d / bin_nm)``; ``n_pairs`` counts pairs and
    ``n_vessel_pairs`` distinct id pairs per bin.
    """
    pairs = complete_pairs(snapshots, max_nm=max_nm, min_nm=0.0, strict_max=True)
    return (
        pairs.withColumn("bin", F.floor(F.col("pair_distance_nm") / F.lit(float(bin_nm))).cast("int"))
        .groupBy("bin")
        .agg(
            F.count(F.lit(1)).alias("n_pairs"),
            F.count_distinct("mmsi_1", "mmsi_2").alias("n_vessel_pairs"),
        )
    )
