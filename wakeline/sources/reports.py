"""Raw daily CSV exports: headers, validation, typed parsing and classification.

The exports arrive as text lines (``file_name``, ``line_no``, ``line``);
line 0 of each file is its header. Every file is bound by its own header,
never by column position across files, because exports reorder, rename and
drop columns. All parsing is done with native expressions on the lines, so
one job handles any number of files with differing layouts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import (
    DEFAULT_CENTER_LAT,
    DEFAULT_CENTER_LON,
    DEFAULT_RADIUS_NM,
    bounding_box,
    haversine_nm,
)
from wakeline.functions.text import (
    csv_fields,
    empty_as_null,
    normalize_header,
    parse_decimal,
    parse_integer,
    parse_report_timestamp,
)

# Columns an export must have, and columns that become NULL when absent.
REQUIRED_COLUMNS = ["timestamp", "mmsi", "latitude", "longitude", "sog", "navigational_status"]
OPTIONAL_COLUMNS = ["name", "ship_type"]
REPORT_COLUMNS = [
    "timestamp", "mmsi", "latitude", "longitude", "sog", "navigational_status", "name", "ship_type",
]
STORED_COLUMNS = ["source_file", *REPORT_COLUMNS, "distance_from_center_nm"]

# Quarantine reasons, in the order they are tested.
INVALID_FILE = "invalid_file"
MISSING_KEY = "missing_key"
OUT_OF_RANGE = "out_of_range"
OUTSIDE_AREA = "outside_area"


class MissingColumnsError(ValueError):
    """A raw export lacks columns the ingest needs."""


def header_fields(lines: DataFrame) -> DataFrame:
    """One row per file and header field: position (from 1), raw text and normalised name."""
    headers = lines.filter(F.col("line_no") == 0).groupBy("file_name").agg(F.min("line").alias("line"))
    return headers.select(
        "file_name", F.posexplode(csv_fields("line")).alias("pos", "raw_header")
    ).select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_header",
        normalize_header(F.col("raw_header")).alias("column_name"),
    )


def header_layout(lines: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per file: where each ping column sits and which required ones are missing.

    ``pos_<column>`` is the first header position with that normalised name
    (NULL when absent). ``missing_columns`` lists absent required names in
    ascending order; files without a header line miss all of them.
    """
    files = lines.select("file_name").distinct()
    fields = header_fields(lines)
    positions = fields.groupBy("file_name").agg(
        *[F.min(F.when(F.col("column_name") == c, F.col("position"))).alias(f"pos_{c}") for c in REPORT_COLUMNS]
    )
    layout = files.join(positions, "file_name", "left")
    missing = F.filter(
        F.array(*[F.when(F.col(f"pos_{c}").isNull(), F.lit(c)) for c in sorted(required)]),
        lambda x: x.isNotNull(),
    )
    return layout.withColumn("missing_columns", missing).withColumn(
        "is_valid", F.size("missing_columns") == 0
    )


def _field(fields, pos_col: str):
    return empty_as_null(F.get(fields, F.col(pos_col) - 1))


def record_lines(lines: DataFrame) -> DataFrame:
    """Record lines (``line_no > 0``) that are not blank."""
    return lines.filter((F.col("line_no") > 0) & ~F.col("line").rlike(r"^\s*$"))


def parse_records(lines: DataFrame, layout: DataFrame | None = None) -> DataFrame:
    """Typed ping fields of every non-blank record line of every file.

    Lines of files without a usable header keep NULL fields and
    ``is_valid = false``. Unparseable values become NULL; text fields are
    kept exactly as written, empty ones as NULL.
    """
    layout = layout if layout is not None else header_layout(lines)
    recs = record_lines(lines).join(layout, "file_name", "left")
    f = csv_fields("line")
    recs = recs.withColumn("_f", f)
    typed = F.struct(
        F.coalesce(F.col("is_valid"), F.lit(False)).alias("is_valid"),
        parse_report_timestamp(_field(F.col("_f"), "pos_timestamp")).alias("timestamp"),
        parse_integer(_field(F.col("_f"), "pos_mmsi")).alias("mmsi"),
        parse_decimal(_field(F.col("_f"), "pos_latitude")).alias("latitude"),
        parse_decimal(_field(F.col("_f"), "pos_longitude")).alias("longitude"),
        parse_decimal(_field(F.col("_f"), "pos_sog")).alias("sog"),
        _field(F.col("_f"), "pos_navigational_status").alias("navigational_status"),
        _field(F.col("_f"), "pos_name").alias("name"),
        _field(F.col("_f"), "pos_ship_type").alias("ship_type"),
    )
    # The typed fields are produced by a generator so that later filters on
    # them (stored or quarantined rows) are evaluated on the parsed values
    # instead of being pushed below them and re-parsing the line for every use.
    return recs.select("file_name", "line_no", "line", F.inline(F.array(typed)))


def classify_records(
    parsed: DataFrame,
    center_lat: float = DEFAULT_CENTER_LAT,
    center_lon: float = DEFAULT_CENTER_LON,
    radius_nm: float = DEFAULT_RADIUS_NM,
) -> DataFrame:
    """Adds ``distance_from_center_nm`` and ``reason``: NULL for stored rows, else why not.

    Reasons in test order: the file lacks a required column, a key field is
    NULL, a coordinate is out of range, the position is outside the area.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    keys_ok = F.col("timestamp").isNotNull() & F.col("mmsi").isNotNull() & lat.isNotNull() & lon.isNotNull()
    in_range = lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    lat_min, lat_max, lon_min, lon_max = bounding_box(center_lat, center_lon, radius_nm)
    in_box = lat.between(lat_min, lat_max)
    if lon_min is not None:
        in_box = in_box & lon.between(lon_min, lon_max)
    dist = F.when(keys_ok & in_range & in_box, haversine_nm(lat, lon, center_lat, center_lon))
    out = parsed.withColumn("distance_from_center_nm", dist)
    reason = (
        F.when(~F.col("is_valid"), F.lit(INVALID_FILE))
        .when(~keys_ok, F.lit(MISSING_KEY))
        .when(~in_range, F.lit(OUT_OF_RANGE))
        .when(F.coalesce(F.col("distance_from_center_nm") > float(radius_nm), F.lit(True)), F.lit(OUTSIDE_AREA))
    )
    return out.withColumn("reason", reason)


def source_file_of(file_name) -> F.Column:
    """Dataset name of an export: the file name without its ``.csv`` extension."""
    c = file_name if isinstance(file_name, F.Column) else F.col(file_name)
    return F.regexp_replace(c, r"\.csv$", "")


def stored_rows(classified: DataFrame) -> DataFrame:
    """The rows the ingest stores, with their source dataset name."""
    return classified.filter(F.col("reason").isNull()).select(
        source_file_of("file_name").alias("source_file"), *REPORT_COLUMNS, "distance_from_center_nm"
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Record lines the ingest does not store, with the first reason and the raw text."""
    return classified.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def retention_counts(classified: DataFrame, layout: DataFrame) -> DataFrame:
    """Per valid file: rows with valid keys and coordinates, and rows kept by the geofence."""
    ok = F.col("reason").isNull() | (F.col("reason") == OUTSIDE_AREA)
    counts = classified.filter(F.col("is_valid")).groupBy("file_name").agg(
        F.count_if(ok).alias("rows_before"), F.count_if(F.col("reason").isNull()).alias("rows_after")
    )
    valid = layout.filter(F.col("is_valid")).select("file_name")
    return valid.join(counts, "file_name", "left").select(
        "file_name",
        F.coalesce(F.col("rows_before"), F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce(F.col("rows_after"), F.lit(0)).cast("long").alias("rows_after"),
    )


def completeness(report_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per delivery: declared record count against record lines received.

    Status is ``missing`` with no lines, ``short`` or ``long`` against the
    declared count, else ``complete``; blank lines count as received.
    """
    received = lines.filter(F.col("line_no") > 0).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("received_lines")
    )
    out = report_files.join(received, "file_name", "left").withColumn(
        "received_lines", F.coalesce(F.col("received_lines"), F.lit(0)).cast("long")
    )
    n, d = F.col("received_lines"), F.col("declared_lines")
    status = (
        F.when(n == 0, "missing").when(n < d, "short").when(n > d, "long").otherwise("complete")
    )
    return out.select("file_name", "arrived_at", "declared_lines", "received_lines", status.alias("status"))
