"""Raw JSON inputs: log files (one event per line) and catalog files (one song per file).

Every record is read with a declared schema: the text is parsed once into a
``map<string, variant>`` and each declared field is taken by its exact key when its JSON type
fits (see :mod:`starmart.functions.jsonvalues`).  Text that is not one JSON object goes to a
quarantine with its provenance instead of becoming an all-null row.  Everything runs as
built-in expressions in the scan's tasks; no schema inference pass reads the data twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.jsonvalues import json_kind, parse_object, read_field, read_long
from starmart.schemas import CATALOG_FIELDS, LOG_FIELDS

REASON_NOT_OBJECT = "not one JSON object"
REASON_NOT_JSON_FILE = "not a .json file"


def _parsed(df: DataFrame, text: str, fields: list[str] | None = None) -> DataFrame:
    return df.withColumn("_obj", parse_object(F.col(text), fields))


def _parsed_rows(p: DataFrame, keep: list[Column]) -> DataFrame:
    """The rows of ``p`` whose text parsed, as the ``keep`` columns.

    Written as a zero-or-one-row generator rather than a filter: a filter would be pushed
    below the parse and run the JSON parser a second time for every text.
    """
    return p.select(F.inline(F.when(F.col("_obj").isNotNull(), F.array(F.struct(*keep)))))


def log_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed log events and rejected lines from (file_name, line_no, line) rows.

    ``ts`` may be a JSON integer or a quoted digit string; every other field must have its
    declared JSON type or it is null.  Keys are case-sensitive ('userid' is not userId).
    Returns ``(records, quarantine)``; together they hold every input line once.
    """
    p = _parsed(lines, "line", [name for name, _ in LOG_FIELDS])
    obj = F.col("_obj")
    fields = [
        (read_long(obj, "ts", quoted_ok=True) if name == "ts" else read_field(obj, name, dtype)).alias(name)
        for name, dtype in LOG_FIELDS
    ]
    records = _parsed_rows(p, [F.col("file_name"), F.col("line_no"), *fields])
    quarantine = p.where(obj.isNull()).select(
        "file_name", "line_no", F.col("line").alias("text"), F.lit(REASON_NOT_OBJECT).alias("reason")
    )
    return records, quarantine


def catalog_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed catalog records and rejected files from (path, body, modified_at) rows.

    A record is a ``.json`` file whose whole body is one JSON object (any layout).  Numbers
    written as quoted strings are read as numbers.  ``track_id`` is the file name without its
    folders and extension.
    """
    is_json = F.col("path").endswith(".json")
    p = files.withColumn("_obj", F.when(is_json, parse_object(F.col("body"), [n for n, _ in CATALOG_FIELDS])))
    obj = F.col("_obj")
    fields = [read_field(obj, name, dtype, quoted_numbers=True).alias(name) for name, dtype in CATALOG_FIELDS]
    records = _parsed_rows(
        p,
        [
            F.col("path"),
            F.col("modified_at"),
            F.regexp_extract("path", r"([^/]+)\.json$", 1).alias("track_id"),
            *fields,
        ],
    )
    quarantine = p.where(obj.isNull()).select(
        "path",
        F.when(is_json, F.lit(REASON_NOT_OBJECT)).otherwise(F.lit(REASON_NOT_JSON_FILE)).alias("reason"),
    )
    return records, quarantine


def event_times(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, ts) of every record; ts as epoch ms, null when unreadable."""
    p = _parsed(lines, "line", ["ts"])
    return _parsed_rows(
        p, [F.col("file_name"), F.col("line_no"), read_long(F.col("_obj"), "ts", quoted_ok=True).alias("ts")]
    )


def infer_schema(lines: DataFrame, text: str = "line") -> DataFrame:
    """The schema implied by all JSON-object lines: one row per top-level key.

    bigint when every non-null value is an integer, double when all are numbers and some are
    not integers, boolean when all are booleans, string otherwise (strings, mixed types, or
    only nulls).  Keys are case-sensitive; fields are numbered in code-point order.
    """
    p = _parsed(lines.select(text), text).where(F.col("_obj").isNotNull())
    kv = p.select(F.explode("_obj").alias("field", "value")).select("field", json_kind(F.col("value")).alias("kind"))
    per = kv.groupBy("field").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in ["integer", "number", "boolean", "string", "other"]]
    )
    numbers = F.col("integer") + F.col("number")
    data_type = (
        F.when((F.col("string") > 0) | (F.col("other") > 0), "string")
        .when((F.col("boolean") > 0) & (numbers > 0), "string")
        .when(F.col("boolean") > 0, "boolean")
        .when(F.col("number") > 0, "double")
        .when(F.col("integer") > 0, "bigint")
        .otherwise("string")
    )
    return per.select(
        F.row_number().over(Window.orderBy("field")).cast("int").alias("position"),
        "field",
        data_type.alias("data_type"),
        F.lit(True).alias("nullable"),
    )


def read_catalog_dir(spark: SparkSession, path: str) -> DataFrame:
    """Catalog files under ``path`` at any depth (``song_data/A/B/C/``,
    ``song-data/datafile/A/B/C/``, ...) as (path, body, modified_at) rows; only ``*.json``."""
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .text(path, wholetext=True)
    )
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def read_log_dir(spark: SparkSession, path: str) -> DataFrame:
    """Log files under ``path`` at any depth (``log-data/``, ``log_data/yyyy/mm/``) as
    (file_name, line_no, line) rows; only ``*.json``.

    Large files are read in splits by several tasks.  Rows of a split have consecutive ids, so a
    line's number is its place in the split plus the lines of the splits before it; that takes
    one row per split, not the lines themselves.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .option("lineSep", "\n")
        .text(path)
    )
    lines = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        F.regexp_replace("value", r"\r$", "").alias("line"),
    )
    splits = lines.groupBy("file_name", "_split").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines"))
    before = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(
        "file_name", "_split", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift")
    )
    return lines.join(starts, ["file_name", "_split"]).select("file_name", (F.col("_id") + F.col("_shift")).alias("line_no"), "line")
