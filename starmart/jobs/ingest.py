"""Jobs that parse the raw log lines and catalog files under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.jobs.common import load
from starmart.plans import ingest
from starmart.schemas import CATALOG_FIELDS, LOG_FIELDS
from starmart.session import output_root
from starmart.sources.lake import read_table, write_table
from starmart.sources.rawjson import catalog_records, infer_schema, log_records

LOG_RECORD = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(n, t) for n, t in LOG_FIELDS]
)
CATALOG_RECORD = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("track_id", T.StringType()),
    ]
    + [T.StructField(n, t) for n, t in CATALOG_FIELDS]
)


def log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Write typed log records and the quarantine of rejected lines; return the records."""
    records, quarantine = log_records(load(spark, root, "log_lines"))
    out = output_root(spark, "log_ingest")
    write_table(records, f"{out}/log_records.parquet")
    write_table(quarantine, f"{out}/log_quarantine.parquet")
    return read_table(spark, f"{out}/log_records.parquet", LOG_RECORD)


def catalog_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Write typed catalog records and the quarantine of rejected files; return the records."""
    records, quarantine = catalog_records(load(spark, root, "catalog_files"))
    out = output_root(spark, "catalog_ingest")
    write_table(records, f"{out}/catalog_records.parquet")
    write_table(quarantine, f"{out}/catalog_quarantine.parquet")
    return read_table(spark, f"{out}/catalog_records.parquet", CATALOG_RECORD)


def infer_log_schema(spark: SparkSession, root: str) -> DataFrame:
    return infer_schema(load(spark, root, "log_lines"))


def epoch_from_string(spark: SparkSession, root: str) -> DataFrame:
    return ingest.epoch_from_string(load(spark, root, "log_lines"))


def late_log_lines(spark: SparkSession, root: str) -> DataFrame:
    return ingest.late_log_lines(load(spark, root, "log_lines"))
