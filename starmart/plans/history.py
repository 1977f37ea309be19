"""Every version of each user's attributes, and songplays linked to the version in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ordered import with_previous, with_running_max
from starmart.plans.incremental import match_keys, staged
from starmart.plans.listening import hour_slice
from starmart.schemas import PLAY_PAGE

ATTRIBUTES = ["firstName", "lastName", "gender", "level"]
ORDER = ["ts", "sessionId", "itemInSession"]


def user_events(log: DataFrame) -> DataFrame:
    """Each user's events once, with ``start``, the order values of the first event of their version.

    A version is a run of events with equal attributes.  Starts are handed on between hours, so a
    very active user is read by many tasks.  Events without their repeats are stored first, since
    several steps read them.
    """
    events = log.where("userId != '' and ts is not null").select("userId", *ORDER, *ATTRIBUTES, "page", "song", "artist")
    events = staged(events.dropDuplicates(["sessionId", "itemInSession"]), "user-events")
    known = with_previous(events, ["userId"], ORDER, ["ts", *ATTRIBUTES], hour_slice())
    same = F.col("prev_ts").isNotNull()
    for c in ATTRIBUTES:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    known = known.select(*events.columns, F.when(~same, F.struct(*ORDER)).alias("begins"))
    return with_running_max(known, ["userId"], ORDER, "begins", hour_slice(), "start")


def user_versions(events: DataFrame) -> DataFrame:
    """One row per userId and version, numbered from 1, with the times between which it held."""
    versions = Window.partitionBy("userId").orderBy("start")
    return events.where("begins is not null").select(
        "userId", F.row_number().over(versions).cast("long").alias("version"), *ATTRIBUTES,
        F.col("ts").alias("valid_from"), F.lead("ts").over(versions).alias("valid_to"), "start",
    )


def songplays_with_versions(log: DataFrame, events: DataFrame, versions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Matched plays with their own attributes and the number and times of the user's version.

    Plays of visitors, and plays without a time, have no version.
    """
    own = ["sessionId", "itemInSession", "userId", *ATTRIBUTES, "song", "artist"]
    dated = events.where(F.col("page") == PLAY_PAGE).join(versions.select("userId", "start", "version", "valid_from", "valid_to"), ["userId", "start"])
    none = [F.lit(None).cast("long").alias(c) for c in ("version", "valid_from", "valid_to")]
    others = log.where((F.col("page") == PLAY_PAGE) & ~F.coalesce((F.col("userId") != "") & F.col("ts").isNotNull(), F.lit(False)))
    plays = dated.select(*own, "version", "valid_from", "valid_to").union(others.dropDuplicates(["sessionId", "itemInSession"]).select(*own, *none))
    keys = match_keys(catalog)
    matched = plays.join(keys, (F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name")))
    return matched.select("sessionId", "itemInSession", "song_id", "userId", "version", *ATTRIBUTES, "valid_from", "valid_to")


# Reference SQL (DuckDB) over the input tables.
USER_HISTORY_SQL = """
WITH d AS (SELECT * FROM listen_log QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession) = 1),
a AS (SELECT *, struct_pack(f := firstName, l := lastName, g := gender, v := level) AS attrs FROM d WHERE userId <> '' AND ts IS NOT NULL),
c AS (SELECT *, CASE WHEN lag(attrs) OVER w IS DISTINCT FROM attrs THEN 1 ELSE 0 END AS new FROM a
  WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession)),
v AS (SELECT *, CAST(sum(new) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS BIGINT) AS version FROM c),
h AS (SELECT userId, version, min(ts) AS valid_from FROM v GROUP BY ALL),
t AS (SELECT *, lead(valid_from) OVER (PARTITION BY userId ORDER BY version) AS valid_to FROM h),
k AS (SELECT DISTINCT title, artist_name, song_id FROM song_catalog WHERE song_id IS NOT NULL)
SELECT d.sessionId, d.itemInSession, k.song_id, d.userId, v.version, d.firstName, d.lastName, d.gender, d.level, t.valid_from, t.valid_to
FROM d JOIN k ON d.song = k.title AND d.artist = k.artist_name
LEFT JOIN v ON v.sessionId = d.sessionId AND v.itemInSession = d.itemInSession
LEFT JOIN t ON t.userId = v.userId AND t.version = v.version WHERE d.page = 'NextSong'
"""
