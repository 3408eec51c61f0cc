"""Encounter summaries, rankings, the closest event and trajectories around it.

Rankings are written as aggregates of ordered structs (``min(struct(...))``)
rather than sorts: a struct compares field by field, so its minimum is the
first row of the ranking, and the aggregate combines partially on every task
before any shuffle. Tables of winners hold one row per group and are the
only ones broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.graph import connected_components
from wakeline.operators.tracks import CHUNK_COL, CHUNK_SECONDS
from wakeline.sources.tables import stored

EVENT_COLUMNS = [
    "mmsi_1", "name_1", "mmsi_2", "name_2", "event_timestamp",
    "event_latitude", "event_longitude", "pair_distance_nm",
]
TRAJECTORY_COLUMNS = ["timestamp", "mmsi", "name", "latitude", "longitude", "sog"]
TRAJECTORY_WINDOW_SECONDS = 600
TOP_ENCOUNTERS = 20


def encounter_summary(candidates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per id pair and names: ``n_events`` (minute buckets) and ``min_distance``.

    Names are part of the key exactly as written, NULL being a value of its
    own, so a renamed vessel splits a pair into several rows.
    """
    return candidates.groupBy(*by, "mmsi_1", "mmsi_2", "name_1", "name_2").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("pair_distance_nm").alias("min_distance"),
    )


def top_encounters(encounters: DataFrame, k: int = TOP_ENCOUNTERS) -> DataFrame:
    """The ``k`` closest encounters with ``rank`` 1..k.

    Ordered by distance, then fewer events first, then ids and names with
    NULL names first. ``limit`` plans as a top-k per partition, so only
    ``k`` rows per task travel.
    """
    order = [
        F.col("min_distance").asc(), F.col("n_events").asc(),
        F.col("mmsi_1").asc(), F.col("mmsi_2").asc(),
        F.col("name_1").asc_nulls_first(), F.col("name_2").asc_nulls_first(),
    ]
    top = encounters.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "mmsi_1", "mmsi_2", "name_1", "name_2", "n_events", "min_distance",
    )


def _best_candidate_key():
    return F.struct("pair_distance_nm", "timestamp_1", *[c for c in EVENT_COLUMNS if c != "pair_distance_nm"])


def encounter_summary_with_events(candidates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """:func:`encounter_summary` plus ``_best``: each group's closest candidate (as a struct).

    Carrying the best candidate inside the one aggregate lets the closest
    event be picked from this small table without a second pass over the
    candidates.
    """
    return candidates.groupBy(*by, "mmsi_1", "mmsi_2", "name_1", "name_2").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("pair_distance_nm").alias("min_distance"),
        F.min(_best_candidate_key()).alias("_best"),
    )


def closest_events(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The event report per group of ``by`` from :func:`encounter_summary_with_events`.

    The winning group has the smallest ``min_distance``, then most events,
    then ids and names ascending with NULL names first. Among all candidates
    of the winning ids, whatever their names, the smallest distance and then
    the earliest ``timestamp_1`` wins. Two chained partial aggregates do it
    without a join: per id pair, the pair's best group rank and its best
    candidate over all names; per group of ``by``, the pair with the best
    rank (the minimum of the pairs' minima is the overall minimum).
    """
    by = list(by)
    rank = F.struct(
        F.col("min_distance"), (-F.col("n_events")).alias("neg_events"),
        "mmsi_1", "mmsi_2", "name_1", "name_2",
    )
    pairs = summary.groupBy(*by, "mmsi_1", "mmsi_2").agg(F.min(rank).alias("_r"), F.min("_best").alias("_e"))
    picked = pairs.groupBy(*by).agg(F.min(F.struct("_r", "_e")).alias("_w"))
    # without grouping keys an empty input still aggregates to one NULL row
    picked = picked.filter(F.col("_w").isNotNull())
    return picked.select(*by, *[F.col(f"_w._e.{c}").alias(c) for c in EVENT_COLUMNS])


def pair_closest_moments(candidates: DataFrame) -> DataFrame:
    """Per id pair, its candidate with the smallest distance, then earliest ``timestamp_1``."""
    key = F.struct("pair_distance_nm", "timestamp_1", "event_timestamp")
    return (
        candidates.groupBy("mmsi_1", "mmsi_2")
        .agg(F.min(key).alias("_m"))
        .select(
            "mmsi_1", "mmsi_2",
            F.col("_m.event_timestamp").alias("event_timestamp"),
            F.col("_m.pair_distance_nm").alias("pair_distance_nm"),
        )
    )


def event_trajectory(
    pings: DataFrame,
    events: DataFrame,
    window_seconds: int = TRAJECTORY_WINDOW_SECONDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Both vessels' pings within ``window_seconds`` of each event, inclusive.

    ``events`` holds at most one row per group of ``by`` (the closest-event
    report), so it is broadcast; ``pings`` are the denoised pings, whose own
    names are kept. Sorted by time, then vessel.
    """
    by = list(by)
    probes = events.select(
        *by, "event_timestamp", F.explode(F.array("mmsi_1", "mmsi_2")).alias("mmsi")
    )
    t = F.unix_seconds("timestamp")
    e = F.unix_seconds("event_timestamp")
    joined = pings.join(F.broadcast(probes), by + ["mmsi"], "inner").filter(
        F.abs(t - e) <= F.lit(window_seconds)
    )
    return joined.select(*by, *TRAJECTORY_COLUMNS).orderBy(*by, "timestamp", "mmsi")


def windowed_tracks(
    pings: DataFrame,
    moments: DataFrame,
    window_seconds: int = TRAJECTORY_WINDOW_SECONDS,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """For every pair moment, both vessels' pings within ``window_seconds`` of it.

    A range join: each moment is expanded to the vessel-chunks its window
    overlaps and equi-joined with the pings on ``(mmsi, track_chunk)``, then
    the exact time condition applies. No pair table is broadcast, since it
    grows with the data.
    """
    probes = moments.select(
        "mmsi_1", "mmsi_2", "event_timestamp",
        F.explode(F.array("mmsi_1", "mmsi_2")).alias("mmsi"),
    )
    e = F.unix_seconds("event_timestamp")
    first = F.floor((e - window_seconds) / F.lit(chunk_seconds))
    last = F.floor((e + window_seconds) / F.lit(chunk_seconds))
    probes = probes.withColumn(CHUNK_COL, F.explode(F.sequence(first.cast("long"), last.cast("long"))))
    p = pings.withColumn(CHUNK_COL, F.floor(F.unix_seconds("timestamp") / F.lit(chunk_seconds)).cast("long")) \
        if CHUNK_COL not in pings.columns else pings
    joined = p.join(probes, ["mmsi", CHUNK_COL], "inner").filter(
        F.abs(F.unix_seconds("timestamp") - e) <= F.lit(window_seconds)
    )
    return joined.select(
        "mmsi_1", "mmsi_2", "event_timestamp", "mmsi", "timestamp", "name", "latitude", "longitude", "sog"
    )


def closest_per_day(candidates: DataFrame) -> DataFrame:
    """Per UTC day of the event: its closest candidate and the day's candidate count."""
    from wakeline.functions.geo import utc_day

    key = F.struct(
        "pair_distance_nm", "timestamp_1", "mmsi_1", "mmsi_2",
        "name_1", "name_2", "event_timestamp", "event_latitude", "event_longitude",
    )
    per = candidates.groupBy(utc_day("event_timestamp").alias("day")).agg(
        F.min(key).alias("_c"), F.count(F.lit(1)).alias("n_candidates")
    )
    return per.select(
        "day", *[F.col(f"_c.{c}").alias(c) for c in EVENT_COLUMNS], "n_candidates"
    )


def closest_per_vessel(candidates: DataFrame) -> DataFrame:
    """Per vessel in any candidate: its nearest-neighbour event and candidate count."""
    sides = candidates.select(
        F.explode(
            F.array(
                F.struct(F.col("mmsi_1").alias("mmsi"), F.col("mmsi_2").alias("other_mmsi"),
                         F.col("name_2").alias("other_name")),
                F.struct(F.col("mmsi_2").alias("mmsi"), F.col("mmsi_1").alias("other_mmsi"),
                         F.col("name_1").alias("other_name")),
            )
        ).alias("s"),
        "event_timestamp", "pair_distance_nm",
    ).select("s.*", "event_timestamp", "pair_distance_nm")
    key = F.struct("pair_distance_nm", "event_timestamp", "other_mmsi", "other_name")
    per = sides.groupBy("mmsi").agg(F.min(key).alias("_c"), F.count(F.lit(1)).alias("n_candidates"))
    return per.select(
        "mmsi",
        F.col("_c.other_mmsi").alias("other_mmsi"),
        F.col("_c.other_name").alias("other_name"),
        F.col("_c.event_timestamp").alias("event_timestamp"),
        F.col("_c.pair_distance_nm").alias("pair_distance_nm"),
        "n_candidates",
    )


EPISODE_GAP_SECONDS = 300
LONG_EPISODE_BUCKETS = 15
SILENCE_SUSPECT_SECONDS = 600


def encounter_episodes(candidates: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """Groups a pair's close minutes into meetings split by gaps over ``gap_seconds``.

    Each pair's candidates are ordered by event time; the previous event
    comes from the chunked track window, so a pair that meets all month long
    is still spread over tasks.
    """
    from wakeline.operators.tracks import with_previous, with_running_count

    keys = ("mmsi_1", "mmsi_2")
    order = ["event_timestamp", "timestamp_1"]
    d = with_previous(candidates, ["event_timestamp"], keys=keys, order=order)
    gap = F.unix_seconds("event_timestamp") - F.unix_seconds("prev_event_timestamp")
    d = d.withColumn("_starts", F.col("prev_event_timestamp").isNull() | (gap > gap_seconds))
    d = with_running_count(d, "_starts", "episode_no", keys=keys, order=order)
    closest = F.min(F.struct("pair_distance_nm", "event_timestamp", "event_latitude", "event_longitude"))
    agg = d.groupBy("mmsi_1", "mmsi_2", "episode_no").agg(
        F.min("event_timestamp").alias("episode_start"),
        F.max("event_timestamp").alias("episode_end"),
        F.count(F.lit(1)).alias("n_buckets"),
        closest.alias("_c"),
    )
    return agg.select(
        "mmsi_1", "mmsi_2", F.col("episode_no").cast("int").alias("episode_no"), "episode_start", "episode_end",
        "n_buckets", F.col("_c.pair_distance_nm").alias("min_distance"),
        F.col("_c.event_latitude").alias("closest_latitude"), F.col("_c.event_longitude").alias("closest_longitude"),
    )


def loitering_pairs(episodes: DataFrame, min_buckets: int = LONG_EPISODE_BUCKETS) -> DataFrame:
    """Pairs with at least one meeting lasting ``min_buckets`` minute buckets or more."""
    long_ep = F.col("n_buckets") >= min_buckets
    return (
        episodes.groupBy("mmsi_1", "mmsi_2")
        .agg(
            F.count_if(long_ep).alias("n_long_episodes"),
            F.max("n_buckets").alias("longest_buckets"),
            F.sum("n_buckets").alias("total_buckets"),
            F.min(F.when(long_ep, F.col("episode_start"))).alias("first_start"),
        )
        .filter(F.col("n_long_episodes") > 0)
    )


def next_report_after(probes: DataFrame, pings: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """For each probe (``mmsi``, ``probe_time``, ...), the first ping of that vessel strictly after it.

    An as-of lookup without a per-vessel window: pings in the probe's own
    time chunk are searched with an equi-join on (vessel, chunk); when none
    follows there, the answer is the first ping of the next non-empty chunk,
    found on a small per-chunk table (one row per vessel and chunk). Adds
    ``next_time`` (NULL when the vessel never reports again).
    """
    def chunk(c: str):
        return F.floor(F.unix_seconds(c) / F.lit(chunk_seconds)).cast("long")

    p = pings.select("mmsi", "timestamp", chunk("timestamp").alias(CHUNK_COL))
    pr = probes.withColumn(CHUNK_COL, chunk("probe_time"))
    keys = [c for c in pr.columns]
    same = (
        pr.join(p, ["mmsi", CHUNK_COL], "left")
        .withColumn("_t", F.when(F.col("timestamp") > F.col("probe_time"), F.col("timestamp")))
        .groupBy(*keys)
        .agg(F.min("_t").alias("_same"))
    )
    heads = p.groupBy("mmsi", CHUNK_COL).agg(F.min("timestamp").alias("_head"))
    probe_chunks = pr.select("mmsi", CHUNK_COL).distinct().withColumn("_head", F.lit(None).cast("timestamp"))
    table = heads.unionByName(probe_chunks).groupBy("mmsi", CHUNK_COL).agg(F.min("_head").alias("_head"))
    later = Window.partitionBy("mmsi").orderBy(F.col(CHUNK_COL).desc()).rowsBetween(Window.unboundedPreceding, -1)
    table = table.withColumn("_next_head", F.last("_head", ignorenulls=True).over(later))
    out = same.join(table.select("mmsi", CHUNK_COL, "_next_head"), ["mmsi", CHUNK_COL], "left")
    return out.withColumn("next_time", F.coalesce("_same", "_next_head")).drop("_same", "_next_head", CHUNK_COL)


def blackout_after(candidates: DataFrame, pings: DataFrame, suspect_seconds: int = SILENCE_SUSPECT_SECONDS) -> DataFrame:
    """For each pair's closest moment, how long each vessel stayed silent afterwards."""
    moments = pair_closest_moments(candidates)
    probes = moments.select(
        "mmsi_1", "mmsi_2", F.col("event_timestamp").alias("probe_time"), "pair_distance_nm",
        F.posexplode(F.array("mmsi_1", "mmsi_2")).alias("side", "mmsi"),
    )
    nxt = next_report_after(probes, pings)
    silence = (F.unix_seconds("next_time") - F.unix_seconds("probe_time")).cast("long")
    per = nxt.groupBy("mmsi_1", "mmsi_2", "probe_time", "pair_distance_nm").agg(
        F.max(F.when(F.col("side") == 0, silence)).alias("silence_1_s"),
        F.max(F.when(F.col("side") == 1, silence)).alias("silence_2_s"),
    )
    def long_or_none(c):
        return F.col(c).isNull() | (F.col(c) > suspect_seconds)
    return per.select(
        "mmsi_1", "mmsi_2", F.col("probe_time").alias("event_timestamp"), "pair_distance_nm",
        "silence_1_s", "silence_2_s", (long_or_none("silence_1_s") | long_or_none("silence_2_s")).alias("suspect"),
    )


def usual_ship_types(pings: DataFrame) -> DataFrame:
    """Per vessel: its most frequent non-NULL ship type, ties to the smallest text."""
    counts = pings.filter(F.col("ship_type").isNotNull()).groupBy("mmsi", "ship_type").agg(
        F.count(F.lit(1)).alias("n")
    )
    best = counts.groupBy("mmsi").agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("ship_type"))).alias("_t"))
    return best.select("mmsi", F.col("_t.ship_type").alias("ship_type"))


def with_vessel_types(encounters: DataFrame, pings: DataFrame) -> DataFrame:
    """The encounter summary with each vessel's usual ship type."""
    types = usual_ship_types(pings)
    t1 = types.select(F.col("mmsi").alias("mmsi_1"), F.col("ship_type").alias("ship_type_1"))
    t2 = types.select(F.col("mmsi").alias("mmsi_2"), F.col("ship_type").alias("ship_type_2"))
    return encounters.join(t1, "mmsi_1", "left").join(t2, "mmsi_2", "left").select(
        "mmsi_1", "mmsi_2", "name_1", "name_2", "n_events", "min_distance", "ship_type_1", "ship_type_2"
    )


def network_components(encounters: DataFrame) -> DataFrame:
    """Connected components of the graph linking vessels that had an encounter.

    Each component is named by its smallest vessel id, however long its chains are.
    """
    edges = stored(encounters.select("mmsi_1", "mmsi_2").distinct(), "encounter-links")
    labels = stored(
        connected_components(edges).select(F.col("node").alias("mmsi"), F.col("component").alias("component_id")), "components"
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    both = edges.unionByName(edges.select(F.col("mmsi_2").alias("mmsi_1"), F.col("mmsi_1").alias("mmsi_2")))
    degree = both.groupBy(F.col("mmsi_1").alias("mmsi")).agg(F.count_distinct("mmsi_2").alias("n_links"))
    return labels.join(sizes, "component_id").join(degree, "mmsi").select(
        "mmsi", "component_id", "component_size", "n_links"
    )


def recall_by_day(found: DataFrame, complete: DataFrame) -> DataFrame:
    """Per UTC day: pairs found by the grid search against the complete search."""
    from wakeline.functions.geo import utc_day

    c = complete.groupBy(utc_day("event_timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n_complete"))
    f = found.groupBy(utc_day("event_timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n_found"))
    out = c.join(f, "day", "left").withColumn("n_found", F.coalesce("n_found", F.lit(0)).cast("long"))
    return out.select(
        "day", "n_complete", "n_found", (F.col("n_complete") - F.col("n_found")).alias("n_missed"),
        (F.col("n_found") / F.col("n_complete")).alias("recall"),
    )
