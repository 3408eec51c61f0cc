"""Reference SQL (DuckDB dialect) of the encounter ranking: the analysis of each day by itself, summed up."""

from wakeline.plans.encounters_oracle import ANALYSIS_CTES
from wakeline.plans.ingest_oracle import INGEST_NEW_FILES_SQL

_DAILY_CTES = ANALYSIS_CTES
for _whole, _by_day in {
    "FROM positions": "FROM daily_pings",
    "SELECT timestamp, mmsi,": "SELECT day, timestamp, mmsi,",
    "SELECT mmsi,": "SELECT day, mmsi,",
    "GROUP BY mmsi": "GROUP BY day, mmsi",
    "USING (mmsi)": "USING (day, mmsi)",
    "PARTITION BY mmsi": "PARTITION BY day, mmsi",
    "SELECT a.mmsi": "SELECT a.day, a.mmsi",
    "ON a.time_bucket = b.time_bucket": "ON a.day = b.day AND a.time_bucket = b.time_bucket",
}.items():
    assert _whole in _DAILY_CTES, _whole
    _DAILY_CTES = _DAILY_CTES.replace(_whole, _by_day)

ENCOUNTER_RANKING_UPKEEP_SQL = f"""
WITH stored AS ({INGEST_NEW_FILES_SQL}),
days AS (SELECT file_name, max_by(file_day, arrived_at) AS day FROM report_files GROUP BY file_name),
daily_pings AS (
  SELECT s.* EXCLUDE (distance_from_center_nm), d.day
  FROM stored s JOIN days d ON s.source_file = regexp_replace(d.file_name, '\\.csv$', '')
),
{_DAILY_CTES}
SELECT mmsi_1, mmsi_2, name_1, name_2, count(*) AS n_events, min(pair_distance_nm) AS min_distance, max(day) AS last_day
FROM candidates GROUP BY mmsi_1, mmsi_2, name_1, name_2
"""
