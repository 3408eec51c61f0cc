"""Reference SQL (DuckDB dialect) for the vessel state table."""

from wakeline.plans.encounters_oracle import ANALYSIS_CTES

DAILY_VESSEL_STATE_MERGE_SQL = f"""WITH {ANALYSIS_CTES}
SELECT l.mmsi, l.timestamp, l.latitude, l.longitude, l.sog, l.navigational_status, l.name, l.ship_type,
       a.first_seen, a.n_files
FROM (
  SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY timestamp DESC, received_at DESC, latitude, longitude) AS rn
  FROM geofenced) l
JOIN (SELECT mmsi, min(timestamp) AS first_seen, count(DISTINCT source_file) AS n_files FROM geofenced GROUP BY mmsi) a
  USING (mmsi)
WHERE l.rn = 1"""
