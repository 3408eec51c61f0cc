"""Reference SQL (DuckDB dialect) stating what the encounter jobs return.

Each constant is a complete query over views named like the input tables
(``positions``); tests run it on DuckDB and compare with the Spark job. The
shared common table expressions below spell out the analysis chain step by
step in plain SQL.
"""

# Great-circle distance in NM between (la1, lo1) and (la2, lo2), haversine
# term capped at 1; radius = 6371.0088 km * 0.539956803 NM/km.
_HAVERSINE = (
    "(2.0 * atan2(sqrt(least_a), sqrt(1.0 - least_a)) * (6371.0088e0 * 0.539956803e0))"
)


def _hav(la1: str, lo1: str, la2: str, lo2: str) -> str:
    a = (
        f"(pow(sin((radians({la2}) - radians({la1})) / 2.0), 2)"
        f" + cos(radians({la1})) * cos(radians({la2})) * pow(sin((radians({lo2}) - radians({lo1})) / 2.0), 2))"
    )
    capped = f"(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)"
    return _HAVERSINE.replace("least_a", capped)


PING_COLS = "timestamp, mmsi, latitude, longitude, sog, navigational_status, name, ship_type"

# Chain of CTEs from positions to encounter summary, default parameters.
ANALYSIS_CTES = f"""
geofenced AS (
  SELECT *, {_hav('55.225e0', '14.245e0', 'latitude', 'longitude')} AS distance_from_center_nm
  FROM positions
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND {_hav('55.225e0', '14.245e0', 'latitude', 'longitude')} <= 50.0e0
),
filtered AS (
  SELECT {PING_COLS} FROM geofenced
  WHERE NOT (coalesce(lower(ship_type), '') LIKE '%tug%' OR coalesce(lower(ship_type), '') LIKE '%towing%'
         OR coalesce(lower(ship_type), '') LIKE '%sar%' OR coalesce(lower(ship_type), '') LIKE '%port tender%'
         OR coalesce(lower(ship_type), '') LIKE '%law enforcement%')
),
medians AS (
  SELECT mmsi, quantile_disc(sog, 0.5) AS median_sog FROM filtered WHERE sog IS NOT NULL GROUP BY mmsi
),
moving AS (
  SELECT f.* FROM filtered f JOIN medians m USING (mmsi)
  WHERE m.median_sog >= 0.5e0 AND f.navigational_status IS NOT NULL
    AND f.navigational_status NOT IN ('At anchor', 'Moored', 'Aground')
),
stepped AS (
  SELECT *,
    lag(latitude) OVER w AS prev_latitude, lag(longitude) OVER w AS prev_longitude,
    lag(timestamp) OVER w AS prev_timestamp,
    count(*) OVER (PARTITION BY mmsi) AS n_points
  FROM moving
  WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp ASC NULLS LAST, latitude ASC NULLS LAST,
               longitude ASC NULLS LAST, sog ASC NULLS LAST, name ASC NULLS LAST,
               navigational_status ASC NULLS LAST, ship_type ASC NULLS LAST)
),
denoised AS (
  SELECT {PING_COLS} FROM stepped
  WHERE n_points >= 3 AND (prev_timestamp IS NULL OR (
    epoch(timestamp) - epoch(prev_timestamp) > 0 AND
    {_hav('prev_latitude', 'prev_longitude', 'latitude', 'longitude')}
      / ((epoch(timestamp) - epoch(prev_timestamp)) / 3600.0) <= 40.0e0))
),
snapshots AS (
  SELECT mmsi, time_bucket, timestamp, latitude, longitude, name, sog,
         CAST(floor(latitude / 0.004e0) AS BIGINT) AS lat_cell,
         CAST(floor(longitude / 0.004e0) AS BIGINT) AS lon_cell
  FROM (
    SELECT *, CAST(floor(epoch(timestamp) / 60) * 60 AS BIGINT) AS time_bucket,
           row_number() OVER (PARTITION BY mmsi, CAST(floor(epoch(timestamp) / 60) * 60 AS BIGINT)
                              ORDER BY timestamp) AS rn
    FROM denoised
  ) WHERE rn = 1
),
candidates AS (
  SELECT a.mmsi AS mmsi_1, a.name AS name_1, a.timestamp AS timestamp_1,
         a.latitude AS latitude_1, a.longitude AS longitude_1,
         b.mmsi AS mmsi_2, b.name AS name_2, b.timestamp AS timestamp_2,
         b.latitude AS latitude_2, b.longitude AS longitude_2,
         {_hav('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS pair_distance_nm,
         to_timestamp(floor((epoch(a.timestamp) + epoch(b.timestamp)) / 2.0)) AS event_timestamp,
         (a.latitude + b.latitude) / 2.0 AS event_latitude,
         (a.longitude + b.longitude) / 2.0 AS event_longitude
  FROM snapshots a JOIN snapshots b
    ON a.time_bucket = b.time_bucket AND a.lat_cell = b.lat_cell AND a.lon_cell = b.lon_cell
   AND a.mmsi < b.mmsi
  WHERE abs(a.latitude - b.latitude) <= 0.002e0 AND abs(a.longitude - b.longitude) <= 0.002e0
    AND {_hav('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} BETWEEN 0.01e0 AND 0.1e0
),
encounters AS (
  SELECT mmsi_1, mmsi_2, name_1, name_2, count(*) AS n_events, min(pair_distance_nm) AS min_distance
  FROM candidates GROUP BY mmsi_1, mmsi_2, name_1, name_2
),
best_pair AS (
  SELECT mmsi_1, mmsi_2 FROM encounters
  ORDER BY min_distance, n_events DESC, mmsi_1, mmsi_2, name_1 NULLS FIRST, name_2 NULLS FIRST
  LIMIT 1
),
event AS (
  SELECT c.mmsi_1, c.name_1, c.mmsi_2, c.name_2, c.event_timestamp, c.event_latitude,
         c.event_longitude, c.pair_distance_nm
  FROM candidates c JOIN best_pair USING (mmsi_1, mmsi_2)
  ORDER BY c.pair_distance_nm, c.timestamp_1 LIMIT 1
)
"""

GEOFENCE_POSITIONS_SQL = f"WITH {ANALYSIS_CTES} SELECT timestamp, mmsi, latitude, longitude, sog, navigational_status, name, ship_type, received_at, source_file, distance_from_center_nm FROM geofenced"
EXCLUDE_SERVICE_VESSELS_SQL = f"WITH {ANALYSIS_CTES} SELECT * FROM filtered"
VESSEL_MEDIAN_SPEED_SQL = f"""WITH {ANALYSIS_CTES}
SELECT mmsi, quantile_disc(sog, 0.5) FILTER (WHERE sog IS NOT NULL) AS median_sog, count(sog) AS n_speeds
FROM geofenced GROUP BY mmsi"""
MOVING_VESSELS_SQL = f"WITH {ANALYSIS_CTES} SELECT {PING_COLS} FROM moving"
STEP_KINEMATICS_SQL = f"""WITH {ANALYSIS_CTES}
SELECT {PING_COLS}, prev_latitude, prev_longitude, prev_timestamp,
       CAST(epoch(timestamp) - epoch(prev_timestamp) AS DOUBLE) AS delta_seconds,
       CASE WHEN prev_latitude IS NOT NULL THEN {_hav('prev_latitude', 'prev_longitude', 'latitude', 'longitude')} END AS step_distance_nm,
       CASE WHEN epoch(timestamp) - epoch(prev_timestamp) > 0 THEN
         {_hav('prev_latitude', 'prev_longitude', 'latitude', 'longitude')} / ((epoch(timestamp) - epoch(prev_timestamp)) / 3600.0) END AS implied_speed_knots
FROM (
  SELECT *, lag(latitude) OVER w AS prev_latitude, lag(longitude) OVER w AS prev_longitude,
         lag(timestamp) OVER w AS prev_timestamp
  FROM (SELECT {PING_COLS} FROM geofenced)
  WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp ASC NULLS LAST, latitude ASC NULLS LAST,
               longitude ASC NULLS LAST, sog ASC NULLS LAST, name ASC NULLS LAST,
               navigational_status ASC NULLS LAST, ship_type ASC NULLS LAST)
)"""
DENOISE_TRACKS_SQL = f"WITH {ANALYSIS_CTES} SELECT * FROM denoised"
MINUTE_SNAPSHOTS_SQL = f"WITH {ANALYSIS_CTES} SELECT * FROM snapshots"
PROXIMITY_CANDIDATES_SQL = f"WITH {ANALYSIS_CTES} SELECT * FROM candidates"
ENCOUNTER_SUMMARY_SQL = f"WITH {ANALYSIS_CTES} SELECT * FROM encounters"
TOP_ENCOUNTERS_SQL = f"""WITH {ANALYSIS_CTES}
SELECT CAST(row_number() OVER (ORDER BY min_distance, n_events, mmsi_1, mmsi_2, name_1 NULLS FIRST, name_2 NULLS FIRST) AS INTEGER) AS rank,
       mmsi_1, mmsi_2, name_1, name_2, n_events, min_distance
FROM encounters
ORDER BY min_distance, n_events, mmsi_1, mmsi_2, name_1 NULLS FIRST, name_2 NULLS FIRST
LIMIT 20"""
CLOSEST_ENCOUNTER_SQL = f"WITH {ANALYSIS_CTES} SELECT * FROM event"
EVENT_TRAJECTORY_SQL = f"""WITH {ANALYSIS_CTES}
SELECT d.timestamp, d.mmsi, d.name, d.latitude, d.longitude, d.sog
FROM denoised d JOIN event e ON d.mmsi IN (e.mmsi_1, e.mmsi_2)
WHERE abs(epoch(d.timestamp) - epoch(e.event_timestamp)) <= 600
ORDER BY d.timestamp, d.mmsi"""
ANALYSIS_STAGE_FUNNEL_SQL = f"""WITH {ANALYSIS_CTES}
SELECT 'loaded' AS stage, count(*) AS n_rows FROM geofenced
UNION ALL SELECT 'ship_type_filtered', count(*) FROM filtered
UNION ALL SELECT 'moving', count(*) FROM moving
UNION ALL SELECT 'denoised', count(*) FROM denoised
UNION ALL SELECT 'snapshots', count(*) FROM snapshots
UNION ALL SELECT 'candidates', count(*) FROM candidates
UNION ALL SELECT 'encounters', count(*) FROM encounters"""
CLOSEST_ENCOUNTER_PER_DAY_SQL = f"""WITH {ANALYSIS_CTES}
SELECT day, mmsi_1, name_1, mmsi_2, name_2, event_timestamp, event_latitude, event_longitude,
       pair_distance_nm, n_candidates
FROM (
  SELECT *, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
         count(*) OVER (PARTITION BY CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE)) AS n_candidates,
         row_number() OVER (PARTITION BY CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE)
                            ORDER BY pair_distance_nm, timestamp_1, mmsi_1, mmsi_2) AS rn
  FROM candidates
) WHERE rn = 1"""
CLOSEST_ENCOUNTER_PER_VESSEL_SQL = f"""WITH {ANALYSIS_CTES},
sides AS (
  SELECT mmsi_1 AS mmsi, mmsi_2 AS other_mmsi, name_2 AS other_name, event_timestamp, pair_distance_nm FROM candidates
  UNION ALL
  SELECT mmsi_2, mmsi_1, name_1, event_timestamp, pair_distance_nm FROM candidates
)
SELECT mmsi, other_mmsi, other_name, event_timestamp, pair_distance_nm, n_candidates FROM (
  SELECT *, count(*) OVER (PARTITION BY mmsi) AS n_candidates,
         row_number() OVER (PARTITION BY mmsi ORDER BY pair_distance_nm, event_timestamp, other_mmsi) AS rn
  FROM sides
) WHERE rn = 1"""
ALL_ENCOUNTER_TRAJECTORIES_SQL = f"""WITH {ANALYSIS_CTES},
moments AS (
  SELECT mmsi_1, mmsi_2, event_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY mmsi_1, mmsi_2 ORDER BY pair_distance_nm, timestamp_1) AS rn
    FROM candidates) WHERE rn = 1
)
SELECT m.mmsi_1, m.mmsi_2, m.event_timestamp, d.mmsi, d.timestamp, d.name, d.latitude, d.longitude, d.sog
FROM moments m JOIN denoised d ON d.mmsi IN (m.mmsi_1, m.mmsi_2)
WHERE abs(epoch(d.timestamp) - epoch(m.event_timestamp)) <= 600"""

_ORDER = (
    "timestamp ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST, sog ASC NULLS LAST, "
    "name ASC NULLS LAST, navigational_status ASC NULLS LAST, ship_type ASC NULLS LAST"
)

_EPISODES = """
episodes AS (
  SELECT mmsi_1, mmsi_2, CAST(episode_no AS INTEGER) AS episode_no, min(event_timestamp) AS episode_start,
         max(event_timestamp) AS episode_end, count(*) AS n_buckets, min(pair_distance_nm) AS min_distance,
         arg_min(event_latitude, (pair_distance_nm, event_timestamp)) AS closest_latitude,
         arg_min(event_longitude, (pair_distance_nm, event_timestamp)) AS closest_longitude
  FROM (
    SELECT *, sum(CASE WHEN prev IS NULL OR epoch(event_timestamp) - epoch(prev) > 300 THEN 1 ELSE 0 END)
              OVER (PARTITION BY mmsi_1, mmsi_2 ORDER BY event_timestamp, timestamp_1
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_no
    FROM (SELECT *, lag(event_timestamp) OVER (PARTITION BY mmsi_1, mmsi_2 ORDER BY event_timestamp, timestamp_1) AS prev
          FROM candidates)
  ) GROUP BY mmsi_1, mmsi_2, episode_no
)"""

ENCOUNTER_EPISODES_SQL = f"WITH {ANALYSIS_CTES}, {_EPISODES} SELECT * FROM episodes"
LOITERING_PAIRS_SQL = f"""WITH {ANALYSIS_CTES}, {_EPISODES}
SELECT mmsi_1, mmsi_2, count(*) FILTER (WHERE n_buckets >= 15) AS n_long_episodes, max(n_buckets) AS longest_buckets,
       sum(n_buckets) AS total_buckets, min(episode_start) FILTER (WHERE n_buckets >= 15) AS first_start
FROM episodes GROUP BY mmsi_1, mmsi_2 HAVING count(*) FILTER (WHERE n_buckets >= 15) > 0"""

_MOMENTS = """
moments AS (
  SELECT mmsi_1, mmsi_2, event_timestamp, pair_distance_nm FROM (
    SELECT *, row_number() OVER (PARTITION BY mmsi_1, mmsi_2 ORDER BY pair_distance_nm, timestamp_1) AS rn
    FROM candidates) WHERE rn = 1
)"""

BLACKOUT_AFTER_ENCOUNTER_SQL = f"""WITH {ANALYSIS_CTES}, {_MOMENTS},
s AS (
  SELECT m.*,
    CAST((SELECT epoch(min(d.timestamp)) FROM denoised d WHERE d.mmsi = m.mmsi_1 AND d.timestamp > m.event_timestamp)
         - epoch(m.event_timestamp) AS BIGINT) AS silence_1_s,
    CAST((SELECT epoch(min(d.timestamp)) FROM denoised d WHERE d.mmsi = m.mmsi_2 AND d.timestamp > m.event_timestamp)
         - epoch(m.event_timestamp) AS BIGINT) AS silence_2_s
  FROM moments m
)
SELECT mmsi_1, mmsi_2, event_timestamp, pair_distance_nm, silence_1_s, silence_2_s,
       (silence_1_s IS NULL OR silence_1_s > 600 OR silence_2_s IS NULL OR silence_2_s > 600) AS suspect
FROM s"""

ENCOUNTERS_WITH_VESSEL_TYPES_SQL = f"""WITH {ANALYSIS_CTES},
types AS (
  SELECT mmsi, arg_min(ship_type, (-n, ship_type)) AS ship_type FROM (
    SELECT mmsi, ship_type, count(*) AS n FROM denoised WHERE ship_type IS NOT NULL GROUP BY ALL) GROUP BY mmsi
)
SELECT e.mmsi_1, e.mmsi_2, e.name_1, e.name_2, e.n_events, e.min_distance, t1.ship_type AS ship_type_1,
       t2.ship_type AS ship_type_2
FROM encounters e LEFT JOIN types t1 ON t1.mmsi = e.mmsi_1 LEFT JOIN types t2 ON t2.mmsi = e.mmsi_2"""

ENCOUNTER_NETWORK_COMPONENTS_SQL = f"""WITH RECURSIVE {ANALYSIS_CTES},
links AS (
  SELECT DISTINCT mmsi_1 AS src, mmsi_2 AS dst FROM encounters
  UNION SELECT DISTINCT mmsi_2, mmsi_1 FROM encounters
),
reach(mmsi, other) AS (
  SELECT src, src FROM links
  UNION SELECT r.mmsi, l.dst FROM reach r JOIN links l ON l.src = r.other
),
comp AS (SELECT mmsi, min(other) AS component_id FROM reach GROUP BY mmsi)
SELECT c.mmsi, c.component_id, s.component_size, d.n_links
FROM comp c
JOIN (SELECT component_id, count(*) AS component_size FROM comp GROUP BY component_id) s USING (component_id)
JOIN (SELECT src AS mmsi, count(DISTINCT dst) AS n_links FROM links GROUP BY src) d USING (mmsi)"""

_COMPLETE = f"""
complete AS (
  SELECT a.mmsi AS mmsi_1, a.name AS name_1, a.timestamp AS timestamp_1, a.latitude AS latitude_1,
         a.longitude AS longitude_1, b.mmsi AS mmsi_2, b.name AS name_2, b.timestamp AS timestamp_2,
         b.latitude AS latitude_2, b.longitude AS longitude_2,
         {_hav('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS pair_distance_nm,
         to_timestamp(floor((epoch(a.timestamp) + epoch(b.timestamp)) / 2.0)) AS event_timestamp,
         (a.latitude + b.latitude) / 2.0 AS event_latitude,
         CASE WHEN abs(a.longitude - b.longitude) > 180 AND (a.longitude + b.longitude) / 2.0 + 180.0 >= 180.0
                THEN (a.longitude + b.longitude) / 2.0 + 180.0 - 360.0
              WHEN abs(a.longitude - b.longitude) > 180 THEN (a.longitude + b.longitude) / 2.0 + 180.0
              WHEN (a.longitude + b.longitude) / 2.0 >= 180.0 THEN (a.longitude + b.longitude) / 2.0 - 360.0
              ELSE (a.longitude + b.longitude) / 2.0 END AS event_longitude
  FROM snapshots a JOIN snapshots b ON a.time_bucket = b.time_bucket AND a.mmsi < b.mmsi
  WHERE {_hav('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} BETWEEN 0.01e0 AND 0.1e0
)"""

COMPLETE_PROXIMITY_SEARCH_SQL = f"WITH {ANALYSIS_CTES}, {_COMPLETE} SELECT * FROM complete"

DISTANCE_BAND_HISTOGRAM_SQL = f"""WITH {ANALYSIS_CTES},
pairs AS (
  SELECT a.mmsi AS m1, b.mmsi AS m2, {_hav('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS d
  FROM snapshots a JOIN snapshots b ON a.time_bucket = b.time_bucket AND a.mmsi < b.mmsi
)
SELECT CAST(floor(d / 0.01e0) AS INTEGER) AS bin, count(*) AS n_pairs, count(DISTINCT (m1, m2)) AS n_vessel_pairs
FROM pairs WHERE d < 0.3e0 GROUP BY ALL"""

PROXIMITY_SEARCH_RECALL_SQL = f"""WITH {ANALYSIS_CTES}, {_COMPLETE},
c AS (SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS day, count(*) AS n_complete FROM complete GROUP BY ALL),
f AS (SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS day, count(*) AS n_found FROM candidates GROUP BY ALL)
SELECT day, n_complete, coalesce(n_found, 0) AS n_found, n_complete - coalesce(n_found, 0) AS n_missed,
       coalesce(n_found, 0) / n_complete AS recall
FROM c LEFT JOIN f USING (day)"""

_TRAJ = """
traj AS (
  SELECT d.timestamp, d.mmsi, d.name, d.latitude, d.longitude, d.sog,
         CASE WHEN d.mmsi = e.mmsi_1 THEN e.name_1 ELSE e.name_2 END AS event_name
  FROM denoised d JOIN event e ON d.mmsi IN (e.mmsi_1, e.mmsi_2)
  WHERE abs(epoch(d.timestamp) - epoch(e.event_timestamp)) <= 600
)"""

TRACK_POLYLINES_SQL = f"""WITH {ANALYSIS_CTES}, {_TRAJ}
SELECT mmsi, event_name AS name, coalesce(event_name, 'unknown') || ' (' || mmsi || ')' AS label,
       arg_min(latitude, timestamp) AS start_latitude, arg_min(longitude, timestamp) AS start_longitude,
       list({{'latitude': latitude, 'longitude': longitude}} ORDER BY timestamp) AS points
FROM traj GROUP BY mmsi, event_name"""

PING_FEATURES_SQL = f"""WITH {ANALYSIS_CTES}, {_TRAJ}
SELECT mmsi, timestamp, latitude, longitude, sog,
       coalesce(event_name, 'unknown') || ' (' || mmsi || ') | ' || strftime(timezone('UTC', timestamp), '%Y-%m-%d %H:%M:%S')
       || ' | (' || printf('%.6f', latitude) || ', ' || printf('%.6f', longitude) || ') | '
       || coalesce(printf('%.2f', sog), 'unknown') || ' kn' AS label
FROM traj"""

EVENT_FEATURE_SQL = f"""WITH {ANALYSIS_CTES}
SELECT event_timestamp, event_latitude, event_longitude,
       strftime(timezone('UTC', event_timestamp), '%Y-%m-%d %H:%M:%S') || ' | '
       || coalesce(name_1, 'unknown') || ' (' || mmsi_1 || ') | ' || coalesce(name_2, 'unknown') || ' (' || mmsi_2 || ') | '
       || printf('%.4f', floor(pair_distance_nm * 10000 + 0.5) / 10000) || ' nm' AS label
FROM event"""

BBOX_PREFILTER_SQL = """
SELECT * FROM positions
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND latitude BETWEEN 55.225e0 - 50.0e0 / 60.0e0 AND 55.225e0 + 50.0e0 / 60.0e0
  AND longitude BETWEEN 14.245e0 - 50.0e0 / (60.0e0 * cos(radians(55.225e0)))
                    AND 14.245e0 + 50.0e0 / (60.0e0 * cos(radians(55.225e0)))"""
