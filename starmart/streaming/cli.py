"""Command line: run one streaming job over a folder that raw JSON-lines log files arrive in.

    spark-submit --py-files starmart.zip starmart/streaming/cli.py ingest --landing s3a://bucket/log_data \
        --out s3a://bucket/lake/stream --checkpoint s3a://bucket/checkpoints/ingest

Jobs: ``ingest`` (typed records and quarantine), ``dedupe`` (first delivery per event),
``hourly`` (plays and listeners per hour), ``active-hourly`` (distinct and paid users per
hour), ``top-sliding`` (top three songs per sliding hour), ``sessions`` (inactivity sessions),
``users`` (latest play per user; ``--base-log`` names the typed log the users table starts
from) and ``fact-append`` (matched plays appended to the songplays fact; needs ``--base-log``
and ``--catalog``, the typed song catalog).  Without ``--every`` the job takes every file that
has arrived and stops, which suits a scheduler; with ``--every "1 minute"`` it keeps running.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.star import plays
from starmart.schemas import LISTEN_LOG, SONG_CATALOG
from starmart.session import use_utc
from starmart.sources.rawjson import log_records
from starmart.streaming import pipelines as sp
from starmart.streaming.sources import log_text_files

JOBS = ["ingest", "dedupe", "hourly", "active-hourly", "top-sliding", "sessions", "users", "fact-append", "advert-upgrades"]


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("job", choices=JOBS)
    ap.add_argument("--landing", required=True)
    ap.add_argument("--out", required=True)
    ap.add_argument("--checkpoint", required=True)
    ap.add_argument("--files-per-batch", type=int, default=8)
    ap.add_argument("--every", default=None, help="processing-time trigger, e.g. '1 minute'")
    ap.add_argument("--base-log", default=None)
    ap.add_argument("--catalog", default=None)
    return ap.parse_args(argv)


def start(spark: SparkSession, argv: list[str] | None = None) -> StreamingQuery:
    """Start the chosen job on ``spark``; returns its query (finished unless ``--every``)."""
    args = parse_args(argv)
    use_utc(spark)
    lines = log_text_files(spark, args.landing, args.files_per_batch)
    trigger = {"processingTime": args.every} if args.every else None
    if args.job == "ingest":
        return sp.run_log_ingest(lines, args.out, args.checkpoint, trigger)
    if args.job == "dedupe":
        return sp.run_dedupe_events(lines, args.out, args.checkpoint, trigger)
    if args.job == "hourly":
        return sp.run_plays_hourly(log_records(lines)[0], args.out, args.checkpoint, trigger=trigger)
    if args.job == "top-sliding":
        return sp.run_top_songs_sliding(log_records(lines)[0], args.out, args.checkpoint, trigger=trigger)
    if args.job == "active-hourly":
        return sp.run_active_users_hourly(lines, args.out, args.checkpoint, trigger=trigger)
    if args.job == "sessions":
        return sp.run_session_windows(lines, args.out, args.checkpoint, trigger=trigger)
    if args.job == "advert-upgrades":
        return sp.run_advert_upgrades(lines, args.out, args.checkpoint, trigger=trigger)
    if not args.base_log:
        raise SystemExit(f"{args.job} needs --base-log")
    base_log = spark.read.schema(LISTEN_LOG).parquet(args.base_log)
    if args.job == "users":
        return sp.run_users_latest(lines, plays(base_log), args.out, args.checkpoint, trigger)
    if not args.catalog:
        raise SystemExit("fact-append needs --catalog")
    catalog = spark.read.schema(SONG_CATALOG).parquet(args.catalog)
    known = base_log.select("sessionId", "itemInSession")
    return sp.run_fact_append(lines, known, catalog, args.out, args.checkpoint, trigger)


def main(argv: list[str] | None = None) -> None:
    parse_args(argv)
    spark = SparkSession.builder.appName("starmart-stream").getOrCreate()
    query = start(spark, argv)
    query.awaitTermination()
    spark.stop()


if __name__ == "__main__":
    main()
