"""Data-quality reports on the catalog and the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_RECORD = [
    "title", "artist_id", "artist_name", "artist_location", "artist_latitude",
    "artist_longitude", "duration", "year", "num_songs",
]


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """song_ids with more than one distinct record (nulls equal), with rows and tracks."""
    versions = catalog.select("song_id", *CATALOG_RECORD).distinct().groupBy("song_id").agg(
        F.count(F.lit(1)).alias("versions")
    )
    totals = catalog.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("track_id").alias("tracks")
    )
    return versions.where(F.col("versions") > 1).join(totals, "song_id").select(
        "song_id", "versions", "rows", "tracks"
    )


def _distinct_with_null(c: str) -> F.Column:
    """Distinct values of ``c`` counting null as one more value."""
    return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))


def artist_location_conflicts(catalog: DataFrame) -> DataFrame:
    """Artists with more than one location or name (null and '' each count as a value)."""
    per = catalog.groupBy("artist_id").agg(
        _distinct_with_null("artist_location").cast("bigint").alias("locations"),
        _distinct_with_null("artist_name").cast("bigint").alias("names"),
    )
    return per.where((F.col("locations") > 1) | (F.col("names") > 1))


def duplicate_events(log: DataFrame) -> DataFrame:
    """Events (sessionId, itemInSession) logged more than once, and whether all copies agree.

    Copies agree when the smallest and largest whole row are equal (null-safe), which
    partial aggregation computes without moving every copy to one place.
    """
    row = F.struct(*[F.col(c) for c in log.columns])
    per = log.groupBy("sessionId", "itemInSession").agg(
        F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi")
    )
    return per.where(F.col("copies") > 1).select(
        "sessionId", "itemInSession", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )


CATALOG_CONFLICTS_SQL = """
WITH v AS (SELECT song_id, count(*) AS versions FROM (SELECT DISTINCT song_id, title, artist_id,
    artist_name, artist_location, artist_latitude, artist_longitude, duration, year, num_songs
    FROM song_catalog) GROUP BY song_id),
t AS (SELECT song_id, count(*) AS rows, count(DISTINCT track_id) AS tracks FROM song_catalog
      GROUP BY song_id)
SELECT v.song_id, v.versions, t.rows, t.tracks FROM v JOIN t USING (song_id) WHERE v.versions > 1
"""

ARTIST_LOCATION_CONFLICTS_SQL = """
WITH a AS (SELECT artist_id,
  CAST(count(DISTINCT artist_location) + max(CASE WHEN artist_location IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS locations,
  CAST(count(DISTINCT artist_name) + max(CASE WHEN artist_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS names
  FROM song_catalog GROUP BY artist_id)
SELECT * FROM a WHERE locations > 1 OR names > 1
"""

DUPLICATE_EVENTS_SQL = """
WITH c AS (SELECT sessionId, itemInSession, count(*) AS copies FROM listen_log GROUP BY 1, 2),
d AS (SELECT sessionId, itemInSession, count(*) AS versions FROM (SELECT DISTINCT * FROM listen_log)
      GROUP BY 1, 2)
SELECT c.sessionId, c.itemInSession, c.copies, d.versions = 1 AS identical
FROM c JOIN d USING (sessionId, itemInSession) WHERE c.copies > 1
"""
