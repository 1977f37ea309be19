"""Distinct listeners per artist over any range of days, from stored daily summaries.

A summary is a mergeable sketch of one artist's listeners on one day, at most a few kilobytes.  Days
are partitions of their own, so a new day is added without reading any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans.listening import utc_day
from starmart.plans.star import plays as only_plays

#: Power of two of the sketch's registers; estimates are off by about 1.3 percent.
REGISTERS = 12
SUMMARIES = T.StructType(
    [T.StructField("artist", T.StringType()), T.StructField("listeners", T.BinaryType()), T.StructField("day", T.DateType())]
)


def write_daily_listeners(log: DataFrame, path: str) -> None:
    """Write one summary per artist and day; days that ``log`` does not touch stay as they are."""
    plays = only_plays(log).where("userId != '' and ts is not null and artist is not null")
    daily = plays.groupBy("artist", utc_day().alias("day")).agg(F.hll_sketch_agg("userId", REGISTERS).alias("listeners"))
    daily.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def artist_reach(spark: SparkSession, path: str, ranges: tuple[int, ...] = (7, 28), first: str | None = None, last: str | None = None) -> DataFrame:
    """Estimated distinct listeners per artist over the ``ranges`` of days that end on each day.

    Last days run from ``first`` to ``last``, dates as text, by default over all stored days.
    """
    summaries = spark.read.schema(SUMMARIES).parquet(path)
    stored = summaries.agg(F.min("day").alias("low"), F.max("day").alias("high"))
    low, high = F.to_date(F.lit(first)), F.to_date(F.lit(last))
    bounds = F.broadcast(stored.select(F.coalesce(low, "low").alias("low"), F.coalesce(high, "high").alias("high")))  # one row
    length = F.explode(F.array(*[F.lit(n) for n in ranges])).alias("days")
    spread = summaries.crossJoin(bounds).select("*", length).where(F.col("day") <= F.col("high")).where(F.expr("date_add(day, days - 1) >= low"))
    ends = F.explode(F.sequence(F.greatest("day", "low"), F.least(F.expr("date_add(day, days - 1)"), F.col("high")))).alias("last_day")
    merged = spread.select("artist", "days", "listeners", ends).groupBy("artist", "last_day", "days").agg(F.hll_union_agg("listeners").alias("all"))
    return merged.select("artist", "last_day", "days", F.hll_sketch_estimate("all").alias("listeners"))
