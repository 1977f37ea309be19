"""Who listens to what: regional favourites, payouts by listener, and the weekly chart.

All three first reduce plays to one row per listener, song or artist.  That step combines rows
inside each task, so neither a very active listener nor a hit burdens a single task, and
everything after it works on these small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.listening import event_time
from starmart.plans.matching import catalog_keys, played_text_counts
from starmart.plans.star import plays as only_plays

WHOLE = "decimal(38,0)"


def regional_favourites(log: DataFrame, n: int = 10) -> DataFrame:
    """Per region, the ``n`` songs whose listeners there most exceed what region and song lead to expect.

    A region is what follows the last comma of a location.  Without any preference, a song would have
    (listeners of the region) * (listeners of the song) / (all listeners) there, where every
    (song, listener) pair counts.  Differences are compared as whole numbers, multiplied by the
    total, so no rounding decides a rank.
    """
    plays = only_plays(log).where("userId != '' and song is not null and artist is not null and location is not null")
    region = F.trim(F.substring_index("location", ",", -1)).alias("region")
    heard = plays.select(region, "song", "artist", "userId").distinct()
    cells = heard.groupBy("region", "song", "artist").agg(F.count("*").alias("listeners"))
    regions = cells.groupBy("region").agg(F.sum("listeners").alias("_in_region"))
    songs = cells.groupBy("song", "artist").agg(F.sum("listeners").alias("_of_song"))
    total = cells.agg(F.sum("listeners").alias("_all"))
    joined = cells.join(regions, "region").join(songs, ["song", "artist"]).crossJoin(F.broadcast(total))  # one row
    above = F.col("listeners").cast("decimal(19,0)") * F.col("_all").cast("decimal(18,0)")
    above = above - F.col("_in_region").cast("decimal(19,0)") * F.col("_of_song").cast("decimal(18,0)")
    ranked = joined.withColumn("_above", above.cast(WHOLE)).where("_above > 0")
    place = F.row_number().over(Window.partitionBy("region").orderBy(F.desc("_above"), "song", "artist"))
    expected = F.col("_in_region").cast("double") * F.col("_of_song") / F.col("_all")
    return ranked.withColumn("rank", place).where(F.col("rank") <= n).select(
        "region", F.col("rank").cast("int").alias("rank"), "song", "artist", "listeners", expected.alias("expected")
    )


def artist_payout_shares(log: DataFrame) -> DataFrame:
    """Each artist's part of a month's subscription money.

    Every paying listener of the month has the same amount, divided among the artists they played
    in proportion to the seconds played.  Repeated deliveries of an event count once.
    """
    seconds = F.col("length")
    valid = (F.col("level") == "paid") & (F.col("userId") != "") & F.col("ts").isNotNull() & (seconds > 0) & (seconds < float("inf"))
    plays = only_plays(log).where(valid).dropDuplicates(["sessionId", "itemInSession"])
    month = [F.year(event_time()).alias("year"), F.month(event_time()).alias("month")]
    heard = plays.groupBy(*month, "userId", "artist").agg(F.sum("length").alias("seconds"))
    own = F.sum("seconds").over(Window.partitionBy("year", "month", "userId"))
    parts = heard.withColumn("part", F.col("seconds") / own).groupBy("year", "month", "artist").agg(
        F.count("*").alias("listeners"), F.sum("seconds").alias("seconds"), F.sum("part").alias("parts")
    )
    payers = F.sum("parts").over(Window.partitionBy("year", "month"))  # one row for each artist
    return parts.select("year", "month", "artist", "listeners", "seconds", (F.col("parts") / payers).alias("payout_share"))


def weekly_song_chart(log: DataFrame, catalog: DataFrame, size: int = 100) -> DataFrame:
    """The most played songs of each week, with their rank a week before, best rank and weeks on the chart.

    History is read from the charts, which have ``size`` rows a week, not from the plays.
    """
    week = F.to_date(F.date_trunc("week", event_time()))
    counts = played_text_counts(only_plays(log).where("ts is not null").withColumn("week", week), "week")
    keys = catalog_keys(catalog, "song_id")
    matched = counts.join(keys, (counts["song"] == keys["title"]) & (counts["artist"] == keys["artist_name"]))
    songs = matched.where("song_id is not null").groupBy("week", "song_id").agg(F.sum("n").alias("plays"))
    place = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("plays"), "song_id"))
    chart = songs.withColumn("rank", place.cast("int")).where(F.col("rank") <= size)
    weeks = Window.partitionBy("song_id").orderBy("week")
    last = F.when(F.lag("week").over(weeks) == F.date_sub("week", 7), F.lag("rank").over(weeks))
    return chart.select(
        "week", "rank", "song_id", "plays", last.alias("previous_rank"), F.min("rank").over(weeks).alias("peak_rank"),
        F.count("*").over(weeks).alias("weeks_on_chart"),
    )


# Reference SQL (DuckDB) over the input tables.

REGIONAL_FAVOURITES_SQL = """
WITH p AS (SELECT DISTINCT trim(string_split(location, ',')[-1], ' ') AS region, song, artist, userId FROM listen_log
  WHERE page = 'NextSong' AND userId <> '' AND song IS NOT NULL AND artist IS NOT NULL AND location IS NOT NULL),
c AS (SELECT region, song, artist, count(*) AS listeners FROM p GROUP BY ALL),
m AS (SELECT *, CAST(sum(listeners) OVER (PARTITION BY region) AS HUGEINT) AS r,
  CAST(sum(listeners) OVER (PARTITION BY song, artist) AS HUGEINT) AS s, CAST(sum(listeners) OVER () AS HUGEINT) AS t FROM c),
k AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY listeners * t - r * s DESC, song, artist) AS rank
  FROM m WHERE listeners * t > r * s)
SELECT region, CAST(rank AS INTEGER) AS rank, song, artist, listeners, CAST(r * s AS DOUBLE) / CAST(t AS DOUBLE) AS expected
FROM k WHERE rank <= 10
"""

ARTIST_PAYOUT_SHARES_SQL = """
WITH e AS (SELECT * FROM listen_log WHERE page = 'NextSong' AND level = 'paid' AND userId <> '' AND ts IS NOT NULL
  AND length > 0 AND isfinite(length) QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession) = 1),
u AS (SELECT CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year, CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month,
  userId, artist, sum(length) AS seconds FROM e GROUP BY ALL),
s AS (SELECT *, seconds / sum(seconds) OVER (PARTITION BY year, month, userId) AS part FROM u),
n AS (SELECT year, month, count(DISTINCT userId) AS users FROM u GROUP BY ALL)
SELECT year, month, artist, count(*) AS listeners, sum(seconds) AS seconds, sum(part) / any_value(users) AS payout_share
FROM s JOIN n USING (year, month) GROUP BY year, month, artist
"""

WEEKLY_SONG_CHART_SQL = """
WITH k AS (SELECT DISTINCT title, artist_name, song_id FROM song_catalog),
p AS (SELECT CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week, song_id, count(*) AS plays
  FROM listen_log JOIN k ON song = title AND artist = artist_name WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY ALL),
c AS (SELECT *, CAST(row_number() OVER (PARTITION BY week ORDER BY plays DESC, song_id) AS INTEGER) AS rank FROM p QUALIFY rank <= 100)
SELECT c.week, c.rank, c.song_id, c.plays, any_value(b.rank) AS previous_rank, min(h.rank) AS peak_rank, count(h.week) AS weeks_on_chart
FROM c JOIN c h ON h.song_id = c.song_id AND h.week <= c.week
LEFT JOIN c b ON b.song_id = c.song_id AND b.week = c.week - 7 GROUP BY ALL
"""
