"""Reference SQL (DuckDB dialect) for the area jobs."""

from wakeline.plans.encounters_oracle import ANALYSIS_CTES, _hav

_ORDER = (
    "timestamp ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST, sog ASC NULLS LAST, "
    "name ASC NULLS LAST, navigational_status ASC NULLS LAST, ship_type ASC NULLS LAST"
)

_VALID = """valid AS (
  SELECT * FROM positions WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)"""

_MEMBERS = f"""{_VALID},
members AS (
  SELECT a.area_id, p.*, {_hav('a.center_lat', 'a.center_lon', 'p.latitude', 'p.longitude')} AS distance_nm
  FROM valid p JOIN areas a ON {_hav('a.center_lat', 'a.center_lon', 'p.latitude', 'p.longitude')} <= a.radius_nm
)"""

_STEPS = f"""{_VALID},
steps AS (
  SELECT *, lag(latitude) OVER w AS pla, lag(longitude) OVER w AS plo, lag(timestamp) OVER w AS pt
  FROM valid WINDOW w AS (PARTITION BY mmsi ORDER BY {_ORDER})
),
flags AS (
  SELECT s.*, a.area_id,
    {_hav('a.center_lat', 'a.center_lon', 's.latitude', 's.longitude')} <= a.radius_nm AS inside,
    CASE WHEN s.pla IS NULL THEN NULL ELSE {_hav('a.center_lat', 'a.center_lon', 's.pla', 's.plo')} <= a.radius_nm END AS prev_inside
  FROM steps s CROSS JOIN areas a
)"""

AREA_MEMBERSHIP_SQL = f"""WITH {_MEMBERS}
SELECT area_id, timestamp, mmsi, latitude, longitude, sog, distance_nm FROM members"""

AREA_ENTRIES_EXITS_SQL = f"""WITH {_STEPS}
SELECT mmsi, area_id, timestamp, 'enter' AS event, latitude, longitude FROM flags
WHERE inside AND (pla IS NULL OR NOT prev_inside)
UNION ALL
SELECT mmsi, area_id, timestamp, 'exit', latitude, longitude FROM flags WHERE prev_inside AND NOT inside"""

AREA_DWELL_TIME_SQL = f"""WITH {_STEPS}
SELECT area_id, mmsi, count(*) AS n_pings_inside,
       CAST(coalesce(sum(epoch(timestamp) - epoch(pt)) FILTER (WHERE prev_inside AND epoch(timestamp) - epoch(pt) <= 1800), 0) AS BIGINT) AS dwell_seconds
FROM flags WHERE inside GROUP BY area_id, mmsi"""

AREA_TRAFFIC_DAILY_SQL = f"""WITH {_MEMBERS}
SELECT area_id, CAST(timezone('UTC', timestamp) AS DATE) AS day, count(*) AS n_pings, count(DISTINCT mmsi) AS n_vessels,
       avg(sog) AS mean_sog
FROM members GROUP BY ALL"""
