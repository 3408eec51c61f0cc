"""Command line: ``python -m wakeline ingest|report ...``.

``ingest`` turns raw CSV exports (files on disk, or a Parquet line table)
into the per-file ping store; ``report`` runs the encounter analysis on a
ping store or a folder of typed tables, logs the stage counts and the top
encounters, and writes the map of the closest encounter as GeoJSON lines.
Spark settings come from ``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import logging
import os

from pyspark.sql import SparkSession

from wakeline.functions.geo import DEFAULT_CENTER_LAT, DEFAULT_CENTER_LON, DEFAULT_RADIUS_NM


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("wakeline").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wakeline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    ing = sub.add_parser("ingest", help="raw CSV exports -> per-file geofenced ping store")
    ing.add_argument("--csv", help="glob of CSV export files, e.g. /data/raw/aisdk-2021-12-*.csv")
    ing.add_argument("--lines", help="Parquet table of export lines (file_name, line_no, line)")
    ing.add_argument("--store", required=True, help="output folder of the ping store")
    ing.add_argument("--quarantine", help="output folder for rejected lines")
    ing.add_argument("--pattern", default="aisdk-2021-12-*.csv", help="file-name glob to ingest")
    ing.add_argument("--center-lat", type=float, default=DEFAULT_CENTER_LAT, help="latitude of the area's centre")
    ing.add_argument("--center-lon", type=float, default=DEFAULT_CENTER_LON, help="longitude of the area's centre")
    ing.add_argument("--radius", type=float, default=DEFAULT_RADIUS_NM, help="radius of the area in nautical miles")
    ing.add_argument("--strict", action="store_true", help="fail on files lacking required columns")
    rep = sub.add_parser("report", help="closest encounter, stage counts, top encounters and map")
    rep.add_argument("--store", help="ping store written by ingest")
    rep.add_argument("--days", default="*", help="glob of the stored datasets to analyse, e.g. aisdk-2021-12-1*")
    rep.add_argument("--tables", help="folder with a typed positions table")
    rep.add_argument("--map", help="output folder for the GeoJSON map")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(message)s")
    spark = _session()

    if args.command == "ingest":
        from wakeline.plans.ingest import ingest_reports
        from wakeline.sources.csv_files import read_csv_exports

        if bool(args.csv) == bool(args.lines):
            parser.error("give exactly one of --csv and --lines")
        lines = read_csv_exports(spark, args.csv) if args.csv else spark.read.parquet(args.lines)
        ingest_reports(
            lines, args.store, pattern=args.pattern, quarantine_dir=args.quarantine, strict=args.strict,
            center_lat=args.center_lat, center_lon=args.center_lon, radius_nm=args.radius,
        )
        return

    from wakeline.plans.encounters import EncounterAnalysis, analyse_positions, run_encounter_report, write_encounter_map
    from wakeline.sources import reports
    from wakeline.sources.sinks import read_ping_store

    if bool(args.store) == bool(args.tables):
        parser.error("give exactly one of --store and --tables")
    if args.store:
        analysis = EncounterAnalysis(read_ping_store(spark, args.store, reports.STORED_COLUMNS, args.days))
    else:
        analysis = analyse_positions(spark.read.parquet(os.path.join(args.tables, "positions.parquet")))
    event, _ = run_encounter_report(analysis, report=logging.getLogger("wakeline").info)
    for row in event.collect():
        logging.getLogger("wakeline").info("closest encounter: %s", row.asDict())
    if args.map:
        write_encounter_map(analysis, args.map)


if __name__ == "__main__":
    main()
