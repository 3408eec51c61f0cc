"""Readers and writers: typed tables, raw CSV exports, Parquet and GeoJSON sinks."""
