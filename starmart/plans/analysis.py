"""Questions answered from the written star tables, the way analysts use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.timeparts import epoch_ms_to_timestamp
from starmart.plans import star
from starmart.plans.matching import catalog_keys
from starmart.plans.refresh import table_location
from starmart.sources.lake import write_table

Month = tuple[int, int]


def write_monthly_tables(log: DataFrame, catalog: DataFrame, out: str) -> None:
    """Write songplays in folders by year and month, and the artists and songs it refers to.

    The fact has one row per play and distinct matching song and artist; ``play_id`` tells which
    rows are the same play.
    """
    start = epoch_ms_to_timestamp("ts")
    plays = star.plays(log).select(
        F.monotonically_increasing_id().alias("play_id"), start.alias("start_time"), "userId", "level", "sessionId", "song", "artist"
    )
    keys = catalog_keys(catalog, "song_id", "artist_id")
    fact = plays.join(keys, (F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name"))).select(
        "play_id", "start_time", "userId", "level", "sessionId", "song_id", "artist_id",
        F.year("start_time").alias("year"), F.month("start_time").alias("month"),
    )
    write_table(fact, table_location(out, "songplays"), ["year", "month"])
    write_table(star.artists(catalog, dedupe="key"), table_location(out, "artists"))
    write_table(star.songs(catalog), table_location(out, "songs"))


def artist_monthly_plays(spark: SparkSession, out: str, first: Month | None = None, last: Month | None = None) -> DataFrame:
    """Plays and listeners per artist and month, from the tables under ``out``.

    With ``first`` or ``last``, each a (year, month), only the folders of those months are read.
    A play counts once per artist, however many of the artist's songs it matches.
    """
    fact = spark.read.parquet(table_location(out, "songplays"))
    if first:
        fact = fact.where((F.col("year") > first[0]) | ((F.col("year") == first[0]) & (F.col("month") >= first[1])))
    if last:
        fact = fact.where((F.col("year") < last[0]) | ((F.col("year") == last[0]) & (F.col("month") <= last[1])))
    once = fact.select("year", "month", "artist_id", "play_id", "userId").distinct()
    counts = once.groupBy("year", "month", "artist_id").agg(F.count("*").alias("plays"), F.count_distinct("userId").alias("listeners"))
    names = spark.read.parquet(table_location(out, "artists")).select(F.col("artist_id").alias("_id"), "artist_name")
    return counts.join(names, F.col("artist_id").eqNullSafe(F.col("_id"))).select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), "artist_id", "artist_name", "plays", "listeners"
    )


ARTIST_MONTHLY_PLAYS_SQL = """
WITH plays AS (SELECT *, row_number() OVER () AS play, make_timestamp((ts - ts % 1000) * 1000) AS start_time FROM listen_log WHERE page = 'NextSong'),
keys AS (SELECT DISTINCT title, artist_name, artist_id FROM song_catalog)
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month, artist_id, count(*) AS plays, count(DISTINCT userId) AS listeners
FROM plays JOIN keys ON song = title AND artist = artist_name GROUP BY ALL
"""
