"""Reference SQL (DuckDB dialect) stating what the raw-export ingest jobs return.

Queries run over views named like the input tables (``report_lines``,
``report_files``, ``positions``). CSV fields are split by first cutting the
line at double quotes: commas inside quoted segments are masked, the line
is split at the remaining commas, and quotes are removed per field.
"""

from wakeline.plans.encounters_oracle import _hav

_MASK = "chr(1)"


def _fields(line: str) -> str:
    masked = (
        f"array_to_string(list_transform(string_split({line}, '\"'), "
        f"lambda s, i: CASE WHEN i % 2 = 0 THEN replace(s, ',', {_MASK}) ELSE s END), '\"')"
    )
    field = f"replace(f, {_MASK}, ',')"
    return (
        f"list_transform(string_split({masked}, ','), lambda f: "
        f"CASE WHEN {field} LIKE '\"%' THEN replace("
        f"CASE WHEN length({field}) >= 2 AND {field} LIKE '%\"' THEN {field}[2:-2] ELSE {field}[2:] END, "
        f"'\"\"', '\"') ELSE {field} END)"
    )


_COLS = ["timestamp", "mmsi", "latitude", "longitude", "sog", "navigational_status", "name", "ship_type"]
_REQUIRED = ["latitude", "longitude", "mmsi", "navigational_status", "sog", "timestamp"]


def _get(col: str) -> str:
    return f"(CASE WHEN pos_{col} IS NULL OR pos_{col} > len(f) THEN NULL ELSE nullif(f[pos_{col}], '') END)"


_DEC = r"'\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"

INGEST_CTES = f"""
hdr AS (SELECT file_name, min(line) AS line FROM report_lines WHERE line_no = 0 GROUP BY file_name),
hsplit AS (SELECT file_name, {_fields('line')} AS f FROM hdr),
hfields AS (
  SELECT file_name, CAST(generate_subscripts(f, 1) AS INTEGER) AS position, unnest(f) AS raw_header FROM hsplit
),
headers AS (
  SELECT file_name, position, raw_header,
         regexp_replace(regexp_replace(replace(lower(raw_header), '#', ''), '[^a-z0-9]+', '_', 'g'),
                        '^_+|_+$', '', 'g') AS column_name
  FROM hfields
),
files AS (SELECT DISTINCT file_name FROM report_lines),
layout0 AS (
  SELECT f.file_name, {', '.join(f"min(CASE WHEN h.column_name = '{c}' THEN h.position END) AS pos_{c}" for c in _COLS)}
  FROM files f LEFT JOIN headers h USING (file_name) GROUP BY f.file_name
),
layout AS (
  SELECT *, list_filter([{', '.join(f"CASE WHEN pos_{c} IS NULL THEN '{c}' END" for c in _REQUIRED)}],
                        lambda x: x IS NOT NULL) AS missing_columns
  FROM layout0
),
recs AS (
  SELECT r.file_name, r.line_no, r.line, coalesce(len(l.missing_columns) = 0, false) AS is_valid,
         {_fields('r.line')} AS f, l.* EXCLUDE (file_name, missing_columns)
  FROM report_lines r LEFT JOIN layout l USING (file_name)
  WHERE r.line_no > 0 AND NOT regexp_full_match(r.line, '\\s*')
),
parsed AS (
  SELECT file_name, line_no, line, is_valid,
    CASE WHEN regexp_full_match({_get('timestamp')}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN timezone('UTC', try_strptime({_get('timestamp')}, '%d/%m/%Y %H:%M:%S')) END AS timestamp,
    CASE WHEN regexp_full_match({_get('mmsi')}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({_get('mmsi')}) AS BIGINT) END AS mmsi,
    CASE WHEN regexp_full_match({_get('latitude')}, {_DEC}) THEN TRY_CAST(trim({_get('latitude')}) AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match({_get('longitude')}, {_DEC}) THEN TRY_CAST(trim({_get('longitude')}) AS DOUBLE) END AS longitude,
    CASE WHEN regexp_full_match({_get('sog')}, {_DEC}) THEN TRY_CAST(trim({_get('sog')}) AS DOUBLE) END AS sog,
    {_get('navigational_status')} AS navigational_status,
    {_get('name')} AS name,
    {_get('ship_type')} AS ship_type
  FROM recs
),
classified AS (
  SELECT *,
    CASE WHEN NOT is_valid THEN 'invalid_file'
         WHEN timestamp IS NULL OR mmsi IS NULL OR latitude IS NULL OR longitude IS NULL THEN 'missing_key'
         WHEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180 THEN 'out_of_range'
         WHEN {_hav('55.225e0', '14.245e0', 'latitude', 'longitude')} > 50.0e0 THEN 'outside_area'
    END AS reason,
    CASE WHEN is_valid AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
         THEN {_hav('55.225e0', '14.245e0', 'latitude', 'longitude')} END AS distance_from_center_nm
  FROM parsed
)
"""

NORMALIZE_REPORT_HEADERS_SQL = f"WITH {INGEST_CTES} SELECT file_name, position, raw_header, column_name FROM headers"
VALIDATE_REPORT_HEADERS_SQL = f"""WITH {INGEST_CTES}
SELECT file_name, missing_columns, len(missing_columns) = 0 AS is_valid FROM layout"""
PARSE_REPORT_LINES_SQL = f"""WITH {INGEST_CTES}
SELECT file_name, line_no, {', '.join(_COLS)} FROM parsed WHERE is_valid"""
QUARANTINE_REPORT_LINES_SQL = f"""WITH {INGEST_CTES}
SELECT file_name, line_no, reason, line FROM classified WHERE reason IS NOT NULL"""
INGEST_RETENTION_REPORT_SQL = f"""WITH {INGEST_CTES}
SELECT l.file_name,
       count(c.line_no) FILTER (WHERE c.reason IS NULL OR c.reason = 'outside_area') AS rows_before,
       count(c.line_no) FILTER (WHERE c.reason IS NULL) AS rows_after
FROM layout l LEFT JOIN classified c USING (file_name)
WHERE len(l.missing_columns) = 0
GROUP BY l.file_name"""
INGEST_DAILY_REPORTS_SQL = f"""WITH {INGEST_CTES}
SELECT regexp_replace(file_name, '\\.csv$', '') AS source_file, {', '.join(_COLS)}, distance_from_center_nm
FROM classified WHERE reason IS NULL"""
INGEST_NEW_FILES_SQL = f"""WITH {INGEST_CTES}
SELECT regexp_replace(file_name, '\\.csv$', '') AS source_file, {', '.join(_COLS)}, distance_from_center_nm
FROM classified WHERE reason IS NULL AND file_name IN (SELECT file_name FROM report_files)"""
FILE_COMPLETENESS_CHECK_SQL = """
SELECT f.file_name, f.arrived_at, f.declared_lines, coalesce(r.n, 0) AS received_lines,
       CASE WHEN coalesce(r.n, 0) = 0 THEN 'missing' WHEN coalesce(r.n, 0) < f.declared_lines THEN 'short'
            WHEN coalesce(r.n, 0) > f.declared_lines THEN 'long' ELSE 'complete' END AS status
FROM report_files f
LEFT JOIN (SELECT file_name, count(*) AS n FROM report_lines WHERE line_no > 0 GROUP BY file_name) r USING (file_name)"""
POSITIONS_RETENTION_BY_FILE_SQL = f"""
SELECT source_file, count(*) AS n_rows,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90
                   AND longitude BETWEEN -180 AND 180) AS rows_valid,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90
                   AND longitude BETWEEN -180 AND 180
                   AND {_hav('55.225e0', '14.245e0', 'latitude', 'longitude')} <= 50.0e0) AS rows_kept
FROM positions GROUP BY source_file"""
