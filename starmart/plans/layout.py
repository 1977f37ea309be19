"""Songplays written so that one day or one artist is found in a small part of the files.

Parquet readers skip files whose smallest and largest values exclude the one they look for.  Rows are
laid out as a grid: periods with about equal numbers of plays, each in artist order.  A day lies in one
row of the grid and an artist in one column.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILES = 64
#: Rows below which a file is not worth opening on its own.
ROWS_PER_FILE = 10


def write_clustered(fact: DataFrame, path: str, files: int = FILES) -> None:
    """Replace the table at ``path`` by ``fact`` in about ``files`` files, near each other in day and artist."""
    day = F.unix_date(F.to_date("start_time"))
    periods = isqrt(files)
    cuts = fact.agg(F.percentile_approx(day, [k / periods for k in range(1, periods)], 1000).alias("cuts"), F.count("*").alias("rows")).first()
    files = max(1, min(files, cuts["rows"] // ROWS_PER_FILE))
    period = sum((F.coalesce(day > cut, F.lit(False)).cast("int") for cut in sorted(set(cuts["cuts"] or []))), F.lit(0))
    grid = fact.withColumn("_period", period).repartitionByRange(files, "_period", "artist_id", "start_time")
    grid.sortWithinPartitions("_period", "artist_id", "start_time").drop("_period").write.mode("overwrite").parquet(path)


def lookups(spark: SparkSession, path: str) -> DataFrame:
    """For each day and artist of the table: its rows, and how many files may hold it by their value ranges."""
    fact = spark.read.parquet(path)
    name = F.col("_metadata.file_path").alias("file")
    values = {"day": F.to_date("start_time").cast("string"), "artist": F.col("artist_id")}
    held = fact.select(name, *[v.alias(k) for k, v in values.items()])
    ranges = held.groupBy("file").agg(*[f(k).alias(f"{k}_{f.__name__}") for k in values for f in (F.min, F.max)])
    total = ranges.agg(F.count("*").alias("files_total"))
    found = []
    for k in values:
        rows = held.where(F.col(k).isNotNull()).groupBy(F.col(k).alias("value")).agg(F.count("*").alias("fact_rows"))
        # as many rows as there are files, a number that the writer sets
        hits = rows.join(F.broadcast(ranges), F.col("value").between(F.col(f"{k}_min"), F.col(f"{k}_max")))
        found.append(hits.groupBy("value", "fact_rows").agg(F.count("*").alias("files")).select(F.lit(k).alias("lookup"), "*"))
    return found[0].union(found[1]).crossJoin(F.broadcast(total))  # one row
