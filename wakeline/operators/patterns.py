"""Group movement patterns: convoys of three or more vessels sailing together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wakeline.functions.geo import epoch_seconds
from wakeline.operators.graph import connected_components
from wakeline.operators.proximity import complete_pairs
from wakeline.operators.tracks import with_previous, with_running_count
from wakeline.sources.tables import stored

CONVOY_NM = 0.5
CONVOY_MIN_VESSELS = 3
CONVOY_MIN_MINUTES = 10
CONVOY_MAX_GAP_SECONDS = 120


def lasting_companions(pairs: DataFrame, min_minutes: int, max_gap_seconds: int) -> DataFrame:
    """The minutes of each pair that belong to a stretch of ``min_minutes`` or more together.

    ``pairs`` has ``time_bucket``, ``mmsi_1``, ``mmsi_2``. Minutes at most
    ``max_gap_seconds`` apart belong to one stretch, and so do those between them.
    """
    keys = ("mmsi_1", "mmsi_2")
    d = pairs.select(*keys, "time_bucket").distinct().withColumn("t", F.timestamp_seconds("time_bucket"))
    d = with_previous(d, ["t"], keys=keys, order=["t"])
    gap = epoch_seconds("t") - epoch_seconds("prev_t")
    d = d.withColumn("_starts", F.coalesce(gap > max_gap_seconds, F.lit(True)))
    d = d.withColumn("_after", F.when(~F.col("_starts"), epoch_seconds("prev_t").cast("long") + 60).otherwise(F.col("time_bucket")))
    d = with_running_count(d, "_starts", "_stretch", keys=keys, order=["t"])
    d = stored(d.select(*keys, "time_bucket", "_after", "_stretch"), "companions")
    lasting = d.groupBy(*keys, "_stretch").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_minutes)
    minutes = F.explode(F.sequence("_after", "time_bucket", F.lit(60).cast("long"))).alias("time_bucket")
    return d.join(lasting, [*keys, "_stretch"], "left_semi").select(*keys, minutes)


def steady_groups(groups: DataFrame, min_vessels: int, min_minutes: int) -> DataFrame:
    """Vessels that share a group in each of the ``min_minutes`` minutes from ``t`` on.

    ``groups`` has ``mmsi``, ``t`` (whole minutes in seconds) and ``place``, the
    vessel's group in that minute. Returns ``t``, ``lead`` (the smallest member)
    and ``mmsi`` for ``min_vessels`` or more. Vessels are compared by the groups
    they pass through, not in pairs, so large groups cost no more than their size.
    """
    ahead = Window.partitionBy("mmsi").orderBy("t").rangeBetween(0, 60 * (min_minutes - 1))
    paths = groups.select("mmsi", "t", F.collect_list("place").over(ahead).alias("path"))
    together = paths.filter(F.size("path") == min_minutes).groupBy("t", "path").agg(F.collect_list("mmsi").alias("members"))
    return together.filter(F.size("members") >= min_vessels).select(
        "t", F.array_min("members").alias("lead"), F.explode("members").alias("mmsi")
    )


def followed(steady: DataFrame, min_vessels: int) -> DataFrame:
    """Adds ``convoy``, the same for steady groups that carry each other on from minute to minute.

    A group goes on as the one that takes most of its vessels, at least
    ``min_vessels``, and each group continues one other at most. So a convoy
    that splits goes on as its larger part, and the rest begins a new one,
    whose time includes the last minutes before the split.
    """
    later = steady.select((F.col("t") - 60).alias("t"), "mmsi", F.col("lead").alias("next_lead"))
    shared = steady.join(later, ["t", "mmsi"]).groupBy("t", "lead", "next_lead").agg(F.count(F.lit(1)).alias("n"))
    most = [F.col("n").desc(), "lead", "next_lead"]
    best = [F.row_number().over(Window.partitionBy("t", side).orderBy(*most)) for side in ("lead", "next_lead")]
    steps = shared.filter(F.col("n") >= min_vessels).select("*", best[0].alias("_on"), best[1].alias("_from")).filter("_on = 1 and _from = 1")
    chains = connected_components(
        steps.select(F.struct("t", "lead").alias("a"), F.struct((F.col("t") + 60).alias("t"), F.col("next_lead").alias("lead")).alias("b"))
    ).select(F.col("node.t").alias("t"), F.col("node.lead").alias("lead"), "component")
    return steady.join(chains, ["t", "lead"], "left").select(
        "t", "mmsi", F.coalesce("component", F.struct("t", "lead")).alias("convoy")
    )


def convoys(
    snapshots: DataFrame,
    within_nm: float = CONVOY_NM,
    min_vessels: int = CONVOY_MIN_VESSELS,
    min_minutes: int = CONVOY_MIN_MINUTES,
    max_gap_seconds: int = CONVOY_MAX_GAP_SECONDS,
) -> DataFrame:
    """Groups of ``min_vessels`` or more vessels that sail together for ``min_minutes`` or more.

    Two vessels are companions while they stay within ``within_nm`` for at
    least ``min_minutes``, so vessels that only pass by link nobody. Each
    minute, companions form groups. Vessels that share a group for
    ``min_minutes`` on end are a convoy, whoever else joins or leaves; it lasts
    while ``min_vessels`` of them carry on. ``members`` are all who sailed with
    it for ``min_minutes`` or more. Gaps of at most ``max_gap_seconds`` count as
    time together, also in ``n_minutes``.
    """
    pairs = complete_pairs(snapshots, max_nm=within_nm, min_nm=0.0).withColumn(
        "time_bucket", (F.floor(epoch_seconds("timestamp_1") / 60) * 60).cast("long")
    )
    links = lasting_companions(pairs, min_minutes, max_gap_seconds)
    ends = [F.struct("time_bucket", F.col(c).alias("mmsi")).alias(c) for c in ("mmsi_1", "mmsi_2")]
    groups = connected_components(links.select(*ends)).select(
        "node.mmsi", F.col("node.time_bucket").alias("t"), F.col("component.mmsi").alias("place")
    )
    steady = stored(steady_groups(groups, min_vessels, min_minutes), "steady-groups")
    found = followed(steady, min_vessels).groupBy("convoy").agg(
        F.min("t").alias("first"), (F.max("t") + 60 * (min_minutes - 1)).alias("last"), F.array_sort(F.collect_set("mmsi")).alias("members")
    )
    return found.select(
        F.col("members")[0].alias("lead_mmsi"), F.timestamp_seconds("first").alias("start_time"),
        F.timestamp_seconds("last").alias("end_time"), ((F.col("last") - F.col("first")) / 60 + 1).cast("long").alias("n_minutes"),
        F.size("members").cast("long").alias("n_members"), "members",
    )
