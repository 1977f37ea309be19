"""Command line: rebuild the star schema from JSON folders or Parquet tables.

    spark-submit --py-files starmart.zip starmart/cli.py --catalog s3://bucket/song_data --log s3://bucket/log_data \
        --out s3://bucket/star [--rules title|artist] [--format json|parquet]

With ``--format json`` (the default) the catalog folder holds one JSON file per song at any
depth and the log folder holds JSON-lines files; with ``parquet`` both are typed tables.  The
session is stopped after the last table is written.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from starmart.plans import refresh
from starmart.schemas import LISTEN_LOG, SONG_CATALOG
from starmart.session import use_utc
from starmart.sources.rawjson import catalog_records, log_records, read_catalog_dir, read_log_dir


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--catalog", required=True)
    ap.add_argument("--log", required=True)
    ap.add_argument("--out", required=True)
    ap.add_argument("--rules", choices=["title", "artist"], default="title")
    ap.add_argument("--format", choices=["json", "parquet"], default="json")
    return ap.parse_args(argv)


def run(spark: SparkSession, argv: list[str] | None = None) -> list[tuple[str, int]]:
    """Rebuild the five tables on ``spark``; returns (table, rows) per written table."""
    args = parse_args(argv)
    use_utc(spark)
    if args.format == "json":
        catalog, _ = catalog_records(read_catalog_dir(spark, args.catalog))
        log, _ = log_records(read_log_dir(spark, args.log))
    else:
        catalog = spark.read.schema(SONG_CATALOG).parquet(args.catalog)
        log = spark.read.schema(LISTEN_LOG).parquet(args.log)
    rules = refresh.ARTIST_RULES if args.rules == "artist" else refresh.TITLE_RULES
    return refresh.refresh_all(spark, catalog, log, args.out, rules)


def main(argv: list[str] | None = None) -> None:
    parse_args(argv)
    spark = SparkSession.builder.appName("starmart-refresh").getOrCreate()
    for table, rows in run(spark, argv):
        print(f"{table}\t{rows}")
    spark.stop()


if __name__ == "__main__":
    main()
