"""Reference SQL (DuckDB dialect) for the quality, density and movement jobs."""

from wakeline.plans.encounters_oracle import ANALYSIS_CTES, PING_COLS, _hav

_ALL = "timestamp, mmsi, latitude, longitude, sog, navigational_status, name, ship_type, received_at, source_file"
_ORDER = (
    "timestamp ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST, sog ASC NULLS LAST, "
    "name ASC NULLS LAST, navigational_status ASC NULLS LAST, ship_type ASC NULLS LAST"
)

DUPLICATE_PING_REPORT_SQL = f"""
SELECT mmsi, timestamp, count(*) AS n_rows,
       count(DISTINCT (latitude, longitude)) AS n_positions,
       count(*) - count(DISTINCT ({_ALL})) AS n_exact
FROM positions GROUP BY mmsi, timestamp HAVING count(*) > 1"""

DEDUP_POSITIONS_SQL = f"""
SELECT {PING_COLS}, min(received_at) AS received_at,
       min(source_file) FILTER (WHERE received_at = first_arrival) AS source_file
FROM (SELECT *, min(received_at) OVER (PARTITION BY {PING_COLS}) AS first_arrival FROM positions)
GROUP BY {PING_COLS}"""

LATE_REPORT_AUDIT_SQL = """
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch(received_at) - epoch(timestamp) > 600) AS n_late,
       CAST(max(epoch(received_at) - epoch(timestamp)) AS BIGINT) AS max_delay_s,
       count(*) FILTER (WHERE CAST(timezone('UTC', timestamp) AS DATE) <> CAST(timezone('UTC', received_at) AS DATE)) AS n_other_day
FROM positions GROUP BY source_file"""

INVALID_MMSI_REPORT_SQL = """
SELECT mmsi, count(*) AS n_rows, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM positions WHERE mmsi NOT BETWEEN 100000000 AND 999999999 GROUP BY mmsi"""

VESSEL_NAME_HISTORY_SQL = """
SELECT mmsi, name, min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(*) AS n_rows
FROM positions WHERE name IS NOT NULL GROUP BY mmsi, name"""

SHIP_TYPE_CONFLICTS_SQL = """
SELECT mmsi, list_sort(list(DISTINCT ship_type)) AS ship_types, CAST(count(DISTINCT ship_type) AS INTEGER) AS n_types,
       CAST(count(DISTINCT lower(ship_type)) AS INTEGER) AS n_types_ignoring_case
FROM positions WHERE ship_type IS NOT NULL GROUP BY mmsi HAVING count(DISTINCT ship_type) >= 2"""

DATA_QUALITY_BY_FILE_SQL = f"""
SELECT source_file, count(*) AS n_rows,
  count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS n_null_position,
  count(*) FILTER (WHERE latitude = 91 OR longitude = 181) AS n_not_available,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL
                   AND NOT (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)) AS n_out_of_range,
  count(*) FILTER (WHERE sog IS NULL) AS n_null_sog,
  count(*) FILTER (WHERE navigational_status IS NULL) AS n_null_status,
  count(*) FILTER (WHERE name IS NULL) AS n_null_name,
  count(*) - count(DISTINCT ({_ALL})) AS n_repeated
FROM positions GROUP BY source_file"""

STATUS_SPEED_CONFLICTS_SQL = f"""WITH {ANALYSIS_CTES}
SELECT mmsi,
  count(*) FILTER (WHERE navigational_status IN ('At anchor', 'Moored', 'Aground') AND sog > 2) AS n_conflicts,
  count(*) FILTER (WHERE navigational_status IN ('At anchor', 'Moored', 'Aground')) AS n_stationary_status,
  min(timestamp) FILTER (WHERE navigational_status IN ('At anchor', 'Moored', 'Aground') AND sog > 2) AS first_conflict,
  max(timestamp) FILTER (WHERE navigational_status IN ('At anchor', 'Moored', 'Aground') AND sog > 2) AS last_conflict
FROM geofenced GROUP BY mmsi
HAVING count(*) FILTER (WHERE navigational_status IN ('At anchor', 'Moored', 'Aground') AND sog > 2) > 0"""

SHARED_MMSI_DETECTION_SQL = f"""WITH {ANALYSIS_CTES},
steps AS (
  SELECT mmsi, CASE WHEN epoch(timestamp) - epoch(pt) > 0 THEN
      {_hav('pla', 'plo', 'latitude', 'longitude')} / ((epoch(timestamp) - epoch(pt)) / 3600.0) END AS v
  FROM (SELECT *, lag(latitude) OVER w AS pla, lag(longitude) OVER w AS plo, lag(timestamp) OVER w AS pt
        FROM geofenced WINDOW w AS (PARTITION BY mmsi ORDER BY {_ORDER}))
)
SELECT mmsi, count(v) AS n_steps, count(*) FILTER (WHERE v > 40) AS n_jumps,
       count(*) FILTER (WHERE v > 40) / count(v) AS jump_share
FROM steps GROUP BY mmsi
HAVING count(v) >= 10 AND count(*) FILTER (WHERE v > 40) / count(v) >= 0.2"""

TRAFFIC_DENSITY_GRID_SQL = f"""WITH {ANALYSIS_CTES}
SELECT CAST(floor(latitude / 0.004e0) AS BIGINT) AS lat_cell, CAST(floor(longitude / 0.004e0) AS BIGINT) AS lon_cell,
       count(*) AS n_pings, count(DISTINCT mmsi) AS n_vessels
FROM geofenced GROUP BY ALL"""

HOURLY_TRAFFIC_DENSITY_SQL = f"""WITH {ANALYSIS_CTES}
SELECT to_timestamp(floor(epoch(timestamp) / 3600) * 3600) AS hour,
       CAST(floor(latitude / 0.1e0) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.1e0) AS BIGINT) AS cell_lon,
       count(DISTINCT mmsi) AS n_vessels, count(*) AS n_pings, avg(sog) AS mean_sog
FROM geofenced GROUP BY ALL"""

_DENOISED_STEPS = f"""
dsteps AS (
  SELECT *, epoch(timestamp) - epoch(pt) AS gap,
         {_hav('pla', 'plo', 'latitude', 'longitude')} AS step_nm
  FROM (SELECT *, lag(latitude) OVER w AS pla, lag(longitude) OVER w AS plo, lag(timestamp) OVER w AS pt
        FROM denoised WINDOW w AS (PARTITION BY mmsi ORDER BY {_ORDER}))
)"""

AIS_GAP_DETECTION_SQL = f"""WITH {ANALYSIS_CTES}, {_DENOISED_STEPS}
SELECT mmsi, pt AS gap_start, timestamp AS gap_end, CAST(gap AS BIGINT) AS gap_seconds,
       pla AS start_latitude, plo AS start_longitude, latitude AS end_latitude, longitude AS end_longitude,
       step_nm AS gap_distance_nm
FROM dsteps WHERE gap > 1800"""

VESSEL_VOYAGES_SQL = f"""WITH {ANALYSIS_CTES}, {_DENOISED_STEPS},
numbered AS (
  SELECT *, (pt IS NULL OR gap > 1800) AS starts,
         sum(CASE WHEN pt IS NULL OR gap > 1800 THEN 1 ELSE 0 END) OVER (PARTITION BY mmsi ORDER BY {_ORDER}
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS voyage_no
  FROM dsteps
)
SELECT mmsi, CAST(voyage_no AS INTEGER) AS voyage_no, min(timestamp) AS start_time, max(timestamp) AS end_time,
       arg_min(latitude, timestamp) AS start_latitude, arg_min(longitude, timestamp) AS start_longitude,
       arg_max(latitude, timestamp) AS end_latitude, arg_max(longitude, timestamp) AS end_longitude,
       count(*) AS n_pings, coalesce(sum(step_nm) FILTER (WHERE NOT starts), 0.0) AS distance_nm
FROM numbered GROUP BY mmsi, voyage_no"""

VESSEL_DAILY_DISTANCE_SQL = f"""WITH {ANALYSIS_CTES}, {_DENOISED_STEPS}
SELECT mmsi, CAST(timezone('UTC', timestamp) AS DATE) AS day, count(*) AS n_pings,
       coalesce(sum(step_nm), 0.0) AS distance_nm
FROM dsteps GROUP BY ALL"""

STATIONARY_PERIODS_SQL = f"""WITH {ANALYSIS_CTES},
flagged AS (
  SELECT *, coalesce(sog < 0.5, false) AS slow FROM geofenced
),
runs AS (
  SELECT *, sum(CASE WHEN slow AND NOT coalesce(prev_slow, false) THEN 1 ELSE 0 END)
            OVER (PARTITION BY mmsi ORDER BY {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM (SELECT *, lag(slow) OVER (PARTITION BY mmsi ORDER BY {_ORDER}) AS prev_slow FROM flagged)
)
SELECT mmsi, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS n_pings,
       avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude
FROM runs WHERE slow GROUP BY mmsi, run
HAVING epoch(max(timestamp)) - epoch(min(timestamp)) >= 600"""

PING_RATE_PER_VESSEL_SQL = f"""WITH {ANALYSIS_CTES},
times AS (SELECT DISTINCT mmsi, timestamp FROM geofenced),
iv AS (SELECT mmsi, CAST(epoch(timestamp) - epoch(lag(timestamp) OVER (PARTITION BY mmsi ORDER BY timestamp)) AS BIGINT) AS v FROM times)
SELECT t.mmsi, t.n_pings, i.n_times, i.median_interval_s, i.max_interval_s
FROM (SELECT mmsi, count(*) AS n_pings FROM geofenced GROUP BY mmsi) t
JOIN (SELECT mmsi, count(*) AS n_times, quantile_disc(v, 0.5) AS median_interval_s, max(v) AS max_interval_s
      FROM iv GROUP BY mmsi) i USING (mmsi)"""

SPEED_CONSISTENCY_SQL = f"""WITH {ANALYSIS_CTES}, {_DENOISED_STEPS}
SELECT mmsi, count(*) AS n_steps,
       avg(abs(sog - step_nm / (gap / 3600.0))) AS mean_abs_diff_knots,
       max(abs(sog - step_nm / (gap / 3600.0))) AS max_abs_diff_knots
FROM dsteps WHERE gap > 0 AND sog IS NOT NULL GROUP BY mmsi"""

VESSEL_TRACK_SUMMARY_SQL = f"""WITH {ANALYSIS_CTES}
SELECT mmsi, min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(*) AS n_pings,
       (list(name ORDER BY timestamp DESC, name ASC) FILTER (WHERE name IS NOT NULL))[1] AS latest_name,
       (list(ship_type ORDER BY timestamp DESC, ship_type ASC) FILTER (WHERE ship_type IS NOT NULL))[1] AS latest_ship_type,
       count(DISTINCT name) AS n_names,
       quantile_disc(sog, 0.5) FILTER (WHERE sog IS NOT NULL) AS median_sog
FROM geofenced GROUP BY mmsi"""

SPEED_PROFILE_BY_SHIP_TYPE_SQL = f"""WITH {ANALYSIS_CTES}
SELECT ship_type, count(*) AS n_pings, count(DISTINCT mmsi) AS n_vessels, avg(sog) AS mean_sog,
       quantile_disc(sog, 0.5) AS median_sog, count(*) FILTER (WHERE sog < 0.5) / count(*) AS share_below_half
FROM geofenced WHERE sog IS NOT NULL GROUP BY ship_type"""

APPROX_TOP_BUSY_CELLS_SQL = f"""WITH {ANALYSIS_CTES}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, lat_cell, lon_cell) AS INTEGER) AS rank, lat_cell, lon_cell,
       count(*) AS approx_pings
FROM (SELECT CAST(floor(latitude / 0.004e0) AS BIGINT) AS lat_cell, CAST(floor(longitude / 0.004e0) AS BIGINT) AS lon_cell FROM geofenced)
GROUP BY lat_cell, lon_cell ORDER BY approx_pings DESC, lat_cell, lon_cell LIMIT 20"""
