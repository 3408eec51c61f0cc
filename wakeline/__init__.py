"""wakeline: vessel-movement analytics on Apache Spark.

The library turns AIS position reports (raw daily CSV exports or typed
Parquet tables) into cleaned vessel tracks, finds vessels that came close to
one another with a space-time join, ranks those encounters and derives the
trajectories and map layers around them. Every operator is a
``DataFrame -> DataFrame`` transformation built from native Spark
expressions, so Catalyst plans, prunes and pushes down the whole chain.

Sub-packages:

* ``functions`` -- column expressions (great-circle distance, time buckets,
  grid cells, header and name normalisation, label formatting).
* ``sources`` -- readers for typed tables and raw CSV exports, and sinks for
  per-file Parquet datasets, quarantine tables and GeoJSON layers.
* ``operators`` -- the building blocks: geofencing, track cleaning,
  snapshots, proximity search, encounter ranking, density, data quality,
  areas of interest and learned classifiers.
* ``plans`` -- the end-to-end jobs composed from the operators.
* ``streaming`` -- Structured Streaming versions of the ingest and the
  live-feed monitors.
"""

__version__ = "0.1.0"
