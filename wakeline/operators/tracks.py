"""Per-vessel track operators: ordering, previous ping, cleaning and denoising.

A vessel's track is its pings ordered by time. Track-ordered computations
(previous ping, running counts) are window functions, but a window
partitioned by vessel id alone would send every ping of one id to a single
task. Real feeds contain ids that hold a large share of all rows (a default
id shared by unconfigured transponders), so every track window here is
partitioned by ``(vessel, time chunk)`` instead. Values that cross a chunk
boundary are stitched from a small per-chunk summary table (one row per
vessel and chunk), which a second, tiny window orders by chunk. The result
is identical to a window over the whole track while no task ever holds more
than one chunk of one vessel.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_nm, time_bucket

# Columns of a ping, in their stored order.
PING_COLUMNS = [
    "timestamp", "mmsi", "latitude", "longitude", "sog",
    "navigational_status", "name", "ship_type",
]

# Total order of a vessel's pings: time first, then the other ping fields,
# ascending with NULLs last, so that repeated timestamps are ordered too.
TRACK_ORDER = [
    "timestamp", "latitude", "longitude", "sog",
    "name", "navigational_status", "ship_type",
]

# Ship-type labels whose vessels loiter next to others (matched lower-case,
# as substrings): tugs, towing, search and rescue, port tenders, law enforcement.
SERVICE_SHIP_TYPES = ["tug", "towing", "sar", "port tender", "law enforcement"]

# Navigational statuses that declare a vessel stationary (exact, case-sensitive).
STATIONARY_STATUSES = ["At anchor", "Moored", "Aground"]

MIN_MEDIAN_SOG_KNOTS = 0.5
MAX_IMPLIED_SPEED_KNOTS = 40.0
MIN_TRACK_POINTS = 3

# Width of the time chunks that split a vessel's track across tasks. It is a
# multiple of the one-minute snapshot bucket so that buckets never straddle
# chunks.
CHUNK_SECONDS = 600
CHUNK_COL = "track_chunk"
_LAST_CHUNK = 2**62


def add_track_chunk(df: DataFrame, chunk_seconds: int = CHUNK_SECONDS, time_col: str = "timestamp") -> DataFrame:
    """Adds ``track_chunk``, the epoch-aligned chunk of ``chunk_seconds`` of each ping.

    Rows without a time fall into a last chunk so they keep their place at
    the end of the track order. An existing chunk of the same time column is
    kept, and with it the layout of the rows.
    """
    if CHUNK_COL in df.columns and time_col == TRACK_ORDER[0]:
        return df
    chunk = F.floor(F.unix_seconds(F.col(time_col)) / F.lit(chunk_seconds))
    return df.withColumn(CHUNK_COL, F.coalesce(chunk, F.lit(_LAST_CHUNK)).cast("long"))


def _order_cols(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in order]


def _order_key(order: Sequence[str]) -> Column:
    """A struct that sorts like ``order`` ascending with NULLs last."""
    fields = []
    for i, c in enumerate(order):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    return F.struct(*fields)


def _track_summary(
    d: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    order: Sequence[str],
    track_count: str | None = None,
) -> DataFrame:
    """Per ``(keys, chunk)``: the previous chunk's last row and optional track totals.

    One partial aggregate gives each chunk's last row and size; a window on
    this small table (partitioned by track, ordered by chunk) carries the
    last row of the previous non-empty chunk forward and sums the track's
    size.
    """
    part = [*keys, CHUNK_COL]
    summary = d.groupBy(*part).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), _order_key(order)).alias("_tail"),
        F.count(F.lit(1)).alias("_chunk_rows"),
    )
    by_chunk = Window.partitionBy(*keys).orderBy(CHUNK_COL)
    cols = [*part, F.lag("_tail").over(by_chunk).alias("_prev_tail")]
    if track_count:
        cols.append(F.sum("_chunk_rows").over(Window.partitionBy(*keys)).alias(track_count))
    return summary.select(*cols)


def with_previous(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = ("mmsi",),
    order: Sequence[str] = TRACK_ORDER,
    prefix: str = "prev_",
    chunk_seconds: int = CHUNK_SECONDS,
    track_count: str | None = None,
    track_table: DataFrame | None = None,
) -> DataFrame:
    """Adds ``prev_<c>``: the value of ``c`` on the preceding row of the same track.

    ``keys`` identify a track and ``order`` sorts it (its first column must be
    the time column). The first row of a track gets NULLs. Equivalent to
    ``lag(c).over(Window.partitionBy(*keys).orderBy(*order))`` but skew-safe:
    the window runs per ``(keys, chunk)`` and the first row of each chunk
    takes the last row of the previous non-empty chunk from a small summary.

    ``track_count`` names an optional column with the track's row count.
    ``track_table`` is an optional per-track table (one row per ``keys``)
    whose columns are attached to every row through the small summary, so
    per-vessel facts reach the rows without joining the rows on the vessel
    id alone (which would put a hot id into one task); it is an inner join,
    so it also filters tracks.
    """
    keys = list(keys)
    d = add_track_chunk(df, chunk_seconds, order[0])
    part = keys + [CHUNK_COL]
    w = Window.partitionBy(*part).orderBy(*_order_cols(order))
    lags = {"_is_head": F.lag(F.lit(1)).over(w).isNull(), **{f"_lag_{c}": F.lag(c).over(w) for c in columns}}
    d_w = d.withColumns(lags)
    # The summary is a partial aggregate over a second columnar scan; reading
    # it from the windowed rows instead would sort the rows twice.
    summary = _track_summary(d, columns, keys, order, track_count)
    if track_table is not None:
        summary = summary.join(track_table, keys, "inner")
    # The small summary was last shuffled by track alone (for its chunk-ordered
    # window); laying it out by (track, chunk) keeps the joined rows spread by
    # chunk even when adaptive execution streams the summary side.
    summary = summary.repartition(*part)
    out = d_w.join(summary, part, "inner" if track_table is not None else "left")
    prev = {
        f"{prefix}{c}": F.when(F.col("_is_head"), F.col("_prev_tail")[c]).otherwise(F.col(f"_lag_{c}"))
        for c in columns
    }
    other_time = [] if order[0] == TRACK_ORDER[0] else [CHUNK_COL]
    return out.withColumns(prev).drop("_is_head", "_prev_tail", *[f"_lag_{c}" for c in columns], *other_time)


def with_running_count(
    df: DataFrame,
    flag: str,
    out: str,
    keys: Sequence[str] = ("mmsi",),
    order: Sequence[str] = TRACK_ORDER,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Adds ``out``: how many rows up to and including this one have ``flag`` true.

    This numbers segments of a track (voyages, runs, sessions) when ``flag``
    marks segment starts. Computed per chunk and offset by the totals of the
    earlier chunks of the same track, so hot tracks stay split across tasks.
    """
    keys = list(keys)
    d = add_track_chunk(df, chunk_seconds, order[0])
    part = keys + [CHUNK_COL]
    as_int = F.col(flag).cast("int")
    # Of rows equal in ``order`` the flagged one comes first, so that repeats of a segment's first row belong to it.
    w = Window.partitionBy(*part).orderBy(*_order_cols(order), F.col(flag).desc()).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", F.sum(as_int).over(w))
    totals = d.groupBy(*part).agg(F.sum(as_int).alias("_chunk_total"))
    wc = Window.partitionBy(*keys).orderBy(CHUNK_COL).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, F.coalesce(F.sum("_chunk_total").over(wc), F.lit(0)).alias("_offset"))
    offsets = offsets.repartition(*part)  # joined rows stay laid out by (track, chunk)
    return (
        d.join(offsets, part, "left")
        .withColumn(out, (F.col("_local") + F.col("_offset")).cast("long"))
        .drop("_local", "_offset", *([] if order[0] == TRACK_ORDER[0] else [CHUNK_COL]))
    )


def step_kinematics(
    df: DataFrame,
    keys: Sequence[str] = ("mmsi",),
    chunk_seconds: int = CHUNK_SECONDS,
    track_count: str | None = None,
    track_table: DataFrame | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Adds the previous ping and the implied time step, distance and speed.

    ``carry`` names further columns whose previous values are wanted too
    (as ``prev_<column>``), taken in the same pass.

    ``delta_seconds`` is the time since the previous ping, ``step_distance_nm``
    the great-circle distance from it and ``implied_speed_knots`` their ratio
    when the step is positive (NULL otherwise and for a track's first ping).
    """
    d = with_previous(
        df, ["latitude", "longitude", "timestamp", *carry], keys=keys, chunk_seconds=chunk_seconds,
        track_count=track_count, track_table=track_table,
    )
    delta = (F.unix_seconds("timestamp") - F.unix_seconds("prev_timestamp")).cast("double")
    dist = F.when(
        F.col("prev_latitude").isNotNull(),
        haversine_nm("prev_latitude", "prev_longitude", "latitude", "longitude"),
    )
    d = d.withColumns({"delta_seconds": delta, "step_distance_nm": dist})
    speed = F.when(F.col("delta_seconds") > 0, F.col("step_distance_nm") / (F.col("delta_seconds") / 3600.0))
    return d.withColumn("implied_speed_knots", speed)


def exclude_service_vessels(df: DataFrame, ignored: Sequence[str] = SERVICE_SHIP_TYPES) -> DataFrame:
    """Drops pings whose lower-cased ship type contains any ignored label; NULL types stay."""
    if not ignored or "ship_type" not in df.columns:
        return df
    st = F.lower(F.col("ship_type"))
    hit = None
    for label in ignored:
        term = st.contains(label.lower())
        hit = term if hit is None else (hit | term)
    return df.filter(F.coalesce(~hit, F.lit(True)))


def lower_median(col: str) -> Column:
    """Exact lower median of a numeric column as an aggregate expression.

    The smallest observed value with at least half of the non-NULL values at
    or below it. ``percentile_disc`` aggregates partially (value counts per
    group), so a huge group costs memory only per distinct value.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`)")


def median_speed(df: DataFrame, keys: Sequence[str] = ("mmsi",)) -> DataFrame:
    """Per track: ``median_sog`` (lower median of non-NULL sog) and ``n_speeds``."""
    return df.groupBy(*keys).agg(
        lower_median("sog").alias("median_sog"),
        F.count("sog").alias("n_speeds"),
    )


def approx_median_speed(df: DataFrame, keys: Sequence[str] = ("mmsi",), accuracy: int = 10000) -> DataFrame:
    """Per track: a median sog from a bounded-memory quantile sketch.

    The rank error is at most ``n / accuracy``; vessels without any speed are
    absent.
    """
    return (
        df.filter(F.col("sog").isNotNull())
        .groupBy(*keys)
        .agg(F.percentile_approx("sog", 0.5, accuracy).alias("approx_median_sog"))
    )


def _stationary_dropped(df: DataFrame, stationary_statuses: Sequence[str]) -> DataFrame:
    status = F.col("navigational_status")
    return df.filter(status.isNotNull() & ~status.isin(list(stationary_statuses)))


def moving_vessel_ids(df: DataFrame, min_median_knots: float = MIN_MEDIAN_SOG_KNOTS,
                      keys: Sequence[str] = ("mmsi",)) -> DataFrame:
    """Tracks whose lower-median sog over all their pings is at least ``min_median_knots``."""
    return median_speed(df, keys).filter(F.col("median_sog") >= F.lit(float(min_median_knots))).select(*keys)


def moving_vessels(
    df: DataFrame,
    min_median_knots: float = MIN_MEDIAN_SOG_KNOTS,
    stationary_statuses: Sequence[str] = STATIONARY_STATUSES,
    keys: Sequence[str] = ("mmsi",),
) -> DataFrame:
    """Pings of vessels whose lower-median sog is at least ``min_median_knots``.

    The median covers all input pings of the vessel, slow and moored ones
    included; vessels without any speed are dropped. Pings whose status is
    NULL or exactly one of ``stationary_statuses`` are then dropped. The
    vessel table is small (one row per vessel): Catalyst broadcasts it when
    its estimated size allows, and otherwise adaptive execution splits a hot
    vessel's partition of the sort-merge join.
    """
    movers = moving_vessel_ids(df, min_median_knots, keys)
    return _stationary_dropped(df.join(movers, list(keys), "left_semi"), stationary_statuses)


def _speed_gate(steps: DataFrame, max_speed_knots: float) -> Column:
    return F.col("prev_timestamp").isNull() | (F.col("implied_speed_knots") <= F.lit(float(max_speed_knots)))


_STEP_COLUMNS = ["prev_latitude", "prev_longitude", "prev_timestamp",
                 "delta_seconds", "step_distance_nm", "implied_speed_knots"]


def denoise_tracks(
    df: DataFrame,
    max_speed_knots: float = MAX_IMPLIED_SPEED_KNOTS,
    min_points: int = MIN_TRACK_POINTS,
    keys: Sequence[str] = ("mmsi",),
    chunk_seconds: int = CHUNK_SECONDS,
    track_table: DataFrame | None = None,
    watch: Callable[[DataFrame], DataFrame] = lambda steps: steps,
) -> DataFrame:
    """Removes GPS jumps and repeated times, then drops short tracks.

    A ping is kept when it is the track's first, or when its time is after
    the previous input ping and the implied speed from that ping is at most
    ``max_speed_knots``. The previous ping is the preceding input row whether
    or not it survives, so a single spike removes itself and the ping after
    it. Tracks with fewer than ``min_points`` input pings (counted before the
    gate) are dropped. The output keeps ``track_chunk`` and stays partitioned
    by vessel and chunk. ``watch`` may observe the rows before any is dropped.
    """
    steps = watch(step_kinematics(df, keys=keys, chunk_seconds=chunk_seconds,
                                  track_count="_n_points", track_table=track_table))
    return (
        steps.filter(_speed_gate(steps, max_speed_knots) & (F.col("_n_points") >= min_points))
        .drop("_n_points", *_STEP_COLUMNS)
    )


def clean_tracks(
    df: DataFrame,
    min_median_knots: float = MIN_MEDIAN_SOG_KNOTS,
    max_speed_knots: float = MAX_IMPLIED_SPEED_KNOTS,
    min_points: int = MIN_TRACK_POINTS,
    stationary_statuses: Sequence[str] = STATIONARY_STATUSES,
    keys: Sequence[str] = ("mmsi",),
    chunk_seconds: int = CHUNK_SECONDS,
    watch: Callable[[DataFrame], DataFrame] = lambda steps: steps,
) -> DataFrame:
    """``denoise_tracks(moving_vessels(df))`` in a single pass over the rows.

    The median test keeps or drops whole vessels, so it commutes with the
    per-vessel track window: the status filter (row-local) runs first, the
    window runs on the remaining rows, and the moving-vessel table is joined
    to the small per-chunk summary instead of the rows. The rows are
    shuffled once, by vessel and time chunk. ``watch`` may observe the rows of
    moving vessels on their way.
    """
    movers = moving_vessel_ids(df, min_median_knots, keys)
    rows = _stationary_dropped(df, stationary_statuses)
    return denoise_tracks(rows, max_speed_knots, min_points, keys, chunk_seconds, movers, watch)


def minute_snapshots(
    df: DataFrame,
    bucket_seconds: int = 60,
    cell_deg: float = 0.004,
    keys: Sequence[str] = ("mmsi",),
) -> DataFrame:
    """One ping per vessel and time bucket: the earliest, with its grid cell.

    Grouping includes ``track_chunk`` when present; buckets nest inside
    chunks, so the groups are unchanged and the aggregation reuses the
    partitioning of the denoised tracks without another shuffle.
    """
    keys = list(keys)
    nested = CHUNK_COL in df.columns and CHUNK_SECONDS % bucket_seconds == 0
    group = keys + ([CHUNK_COL] if nested else []) + ["time_bucket"]
    first = F.min(F.struct("timestamp", "latitude", "longitude", "sog", "name")).alias("_p")
    snaps = df.withColumn("time_bucket", time_bucket("timestamp", bucket_seconds)).groupBy(*group).agg(first)
    return snaps.select(
        *keys,
        "time_bucket",
        F.col("_p.timestamp").alias("timestamp"),
        F.col("_p.latitude").alias("latitude"),
        F.col("_p.longitude").alias("longitude"),
        F.col("_p.name").alias("name"),
        F.col("_p.sog").alias("sog"),
        F.floor(F.col("_p.latitude") / F.lit(float(cell_deg))).cast("long").alias("lat_cell"),
        F.floor(F.col("_p.longitude") / F.lit(float(cell_deg))).cast("long").alias("lon_cell"),
    )
