"""The star schema: songs, artists, users and time dimensions around a fact of song plays.

Plays are log events whose page is exactly ``NextSong``.  The fact matches each play to song
catalog records, by title alone or by title and artist (the default).  Every build is a declarative DataFrame plan, so filters and column
pruning reach the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.timeparts import calendar_columns, calendar_string_columns, epoch_ms_to_timestamp
from starmart.operators.keys import first_per_key, last_per_key, with_monotonic_ids, with_stable_ids
from starmart.schemas import (
    ARTISTS_COLUMNS,
    PLAY_PAGE,
    SONGPLAYS_COLUMNS,
    SONGS_COLUMNS,
    USERS_COLUMNS,
)

MATCH_TITLE = "title"
MATCH_TITLE_ARTIST = "title_artist"


def plays(log: DataFrame) -> DataFrame:
    """Song plays: events whose page is exactly 'NextSong' (case-sensitive, untrimmed)."""
    return log.where(F.col("page") == PLAY_PAGE)


def songs(catalog: DataFrame) -> DataFrame:
    """One row per song_id; conflicting records resolve to one whole record.

    The kept record is the first by title, artist_id, year, duration, artist_name (ascending,
    nulls last), so the choice is the same on every run.
    """
    order = ["title", "artist_id", "year", "duration", "artist_name"]
    picked = first_per_key(catalog.select(*SONGS_COLUMNS), ["song_id"], order, payload=order)
    return picked.select(*SONGS_COLUMNS)


def artists(catalog: DataFrame, dedupe: str | None = None) -> DataFrame:
    """Artist columns of the catalog.

    ``dedupe=None`` keeps one row per catalog record (repeats kept), ``"row"`` drops exact
    repeats, ``"key"`` keeps one whole record per artist_id (first by name, location,
    latitude, longitude, ascending, nulls last).
    """
    a = catalog.select(*ARTISTS_COLUMNS)
    if dedupe is None:
        return a
    if dedupe == "row":
        return a.distinct()
    if dedupe == "key":
        rest = ARTISTS_COLUMNS[1:]
        return first_per_key(a, ["artist_id"], rest, payload=rest).select(*ARTISTS_COLUMNS)
    raise ValueError(f"unknown artist dedupe mode {dedupe!r}")


def users(play_rows: DataFrame) -> DataFrame:
    """One row per userId among plays, with the attributes of the user's latest play.

    Latest is the greatest ``ts`` (null lowest); ties on ``ts`` go to the greatest level,
    firstName, lastName, gender (nulls last).  Later non-play events are not considered.
    """
    order = ["ts", "level", "firstName", "lastName", "gender"]
    return last_per_key(
        play_rows.select("userId", *order), ["userId"], order, payload=USERS_COLUMNS[1:]
    ).select(*USERS_COLUMNS)


def times(play_rows: DataFrame, distinct: bool = True, as_strings: bool = False) -> DataFrame:
    """Time dimension: calendar fields of each play second (non-null only).

    ``distinct=True`` keeps one row per second; ``False`` one per play.  Seconds are deduplicated before the fields are derived.
    """
    t = play_rows.select(epoch_ms_to_timestamp("ts").alias("start_time")).where(
        F.col("start_time").isNotNull()
    )
    if distinct:
        t = t.distinct()
    fields = calendar_string_columns("start_time") if as_strings else calendar_columns("start_time")
    return t.select("start_time", *[v.alias(k) for k, v in fields.items()])


def _play_side(play_rows: DataFrame) -> DataFrame:
    return play_rows.select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        "userId", "level", "sessionId", "location", "userAgent", "song", "artist",
    )


def songplays(
    play_rows: DataFrame,
    catalog: DataFrame,
    match: str = MATCH_TITLE_ARTIST,
    ids: str | None = None,
) -> DataFrame:
    """Songplays fact: one row per (play, matching catalog record).

    ``match="title"`` pairs a play with every record of the same title, whoever the artist;
    ``"title_artist"`` also requires the artist name.  Both compare text exactly and never match
    nulls; catalog repeats multiply rows.  Pass the songs dimension as ``catalog`` to count each
    song once.  ``ids`` adds ``songplay_id``: ``"monotonic"`` (bigint, unique per run) or
    ``"stable"`` (string, the same on every run).

    The catalog is narrowed to the four columns the match needs before the join; Spark picks
    a broadcast join only when that side is under its size threshold, and adaptive execution
    splits skewed title partitions otherwise.
    """
    p = _play_side(play_rows)
    c = catalog.select("title", "artist_name", "song_id", "artist_id")
    cond = p["song"] == c["title"]
    if match == MATCH_TITLE_ARTIST:
        cond = cond & (p["artist"] == c["artist_name"])
    elif match != MATCH_TITLE:
        raise ValueError(f"unknown match rule {match!r}")
    fact = p.join(c, cond, "inner").select(*SONGPLAYS_COLUMNS)
    if ids == "monotonic":
        return with_monotonic_ids(fact, "songplay_id")
    if ids == "stable":
        return with_stable_ids(fact, SONGPLAYS_COLUMNS, "songplay_id")
    if ids is not None:
        raise ValueError(f"unknown id method {ids!r}")
    return fact


def songplays_partitioned(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Title-and-artist fact with the UTC year and month of ``start_time`` appended."""
    fact = songplays(play_rows, catalog, MATCH_TITLE_ARTIST)
    return fact.select(
        "*", F.year("start_time").cast("int").alias("year"), F.month("start_time").cast("int").alias("month")
    )


# Reference SQL (DuckDB dialect) for the builds above, over tables named after the inputs.
_PLAYS = "plays AS (SELECT * FROM listen_log WHERE page = 'NextSong')"
_START = "make_timestamp((ts - ts % 1000) * 1000)"
_CAL = (
    "CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day, "
    "CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month, "
    "CAST(year(start_time) AS INTEGER) AS year, CAST(isodow(start_time) - 1 AS INTEGER) AS week_day"
)
_CAL_STR = (
    "CAST(hour(start_time) AS VARCHAR) AS hour, CAST(day(start_time) AS VARCHAR) AS day, "
    "CAST(week(start_time) AS VARCHAR) AS week, CAST(month(start_time) AS VARCHAR) AS month, "
    "CAST(year(start_time) AS VARCHAR) AS year, CAST(isodow(start_time) - 1 AS VARCHAR) AS week_day"
)

DIM_SONGS_SQL = """
SELECT song_id, title, artist_id, year, duration, artist_name FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title ASC NULLS LAST,
    artist_id ASC NULLS LAST, year ASC NULLS LAST, duration ASC NULLS LAST,
    artist_name ASC NULLS LAST) AS rn
  FROM song_catalog) WHERE rn = 1
"""

DIM_ARTISTS_SQL = """
SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog
"""

DIM_ARTISTS_DISTINCT_SQL = """
SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
FROM song_catalog
"""

DIM_ARTISTS_BY_KEY_SQL = """
SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY artist_name ASC NULLS LAST,
    artist_location ASC NULLS LAST, artist_latitude ASC NULLS LAST,
    artist_longitude ASC NULLS LAST) AS rn
  FROM song_catalog) WHERE rn = 1
"""

DIM_USERS_SQL = f"""
WITH {_PLAYS}
SELECT userId, firstName, lastName, gender, level FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST,
    level DESC NULLS LAST, firstName DESC NULLS LAST, lastName DESC NULLS LAST,
    gender DESC NULLS LAST) AS rn
  FROM plays) WHERE rn = 1
"""

DIM_TIME_SQL = f"""
WITH {_PLAYS}, t AS (SELECT DISTINCT {_START} AS start_time FROM plays WHERE ts IS NOT NULL)
SELECT start_time, {_CAL} FROM t
"""

DIM_TIME_PER_PLAY_SQL = f"""
WITH {_PLAYS}, t AS (SELECT {_START} AS start_time FROM plays WHERE ts IS NOT NULL)
SELECT start_time, {_CAL} FROM t
"""

CALENDAR_FIELDS_SQL = f"""
WITH t AS (SELECT DISTINCT {_START} AS start_time FROM listen_log WHERE ts IS NOT NULL)
SELECT start_time, {_CAL} FROM t
"""

CALENDAR_AS_STRINGS_SQL = f"""
WITH {_PLAYS}, t AS (SELECT DISTINCT {_START} AS start_time FROM plays WHERE ts IS NOT NULL)
SELECT start_time, {_CAL_STR} FROM t
"""

EPOCH_TO_TIMESTAMP_SQL = f"""
SELECT DISTINCT ts, {_START} AS start_time FROM listen_log
"""

_FACT_COLS = (
    f"{_START} AS start_time, p.userId, p.level, c.song_id, c.artist_id, p.sessionId, "
    "p.location, p.userAgent"
)

FACT_PLAYS_BY_TITLE_SQL = f"""
WITH {_PLAYS}
SELECT {_FACT_COLS} FROM plays p JOIN song_catalog c ON p.song = c.title
"""

FACT_PLAYS_BY_TITLE_ARTIST_SQL = f"""
WITH {_PLAYS}
SELECT {_FACT_COLS} FROM plays p
JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
"""

FACT_PLAYS_DEDUP_CATALOG_SQL = f"""
WITH {_PLAYS}, songs AS ({DIM_SONGS_SQL})
SELECT {_FACT_COLS} FROM plays p
JOIN songs c ON p.song = c.title AND p.artist = c.artist_name
"""

FACT_PLAYS_PARTITIONED_SQL = f"""
WITH f AS ({FACT_PLAYS_BY_TITLE_ARTIST_SQL})
SELECT *, CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month
FROM f
"""
