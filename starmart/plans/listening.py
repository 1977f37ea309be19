"""Reports on listening activity: volumes over time, users, sessions and levels.

Grouped counts rely on partial aggregation, so a very active user or a busy day is combined
inside each map task before the shuffle.  Per-user ordered logic (periods of a level, gaps
between events) goes through :mod:`starmart.operators.ordered`, which spreads one user's
events over time slices instead of sorting them all in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ordered import with_previous, with_running_max
from starmart.plans.star import plays as only_plays
from starmart.schemas import PLAY_PAGE

HOUR_MS = 3_600_000
SESSION_GAP_MS = 1_800_000


def event_time(ts: str = "ts") -> Column:
    """The exact instant of an epoch-millisecond ``ts`` (sub-second part kept)."""
    return F.timestamp_millis(F.col(ts))


def utc_day(ts: str = "ts") -> Column:
    return F.to_date(event_time(ts))


def hour_slice(ts: str = "ts") -> Column:
    """Hour bucket of an epoch-millisecond time, a non-decreasing slice key along ``ts``."""
    return F.floor(F.col(ts) / HOUR_MS)


def count_plays(log: DataFrame) -> DataFrame:
    """One row: the number of play rows, repeats included."""
    return only_plays(log).agg(F.count(F.lit(1)).alias("plays"))


def sort_recent(log: DataFrame) -> DataFrame:
    """Every play, most recent first; null ``ts`` last."""
    return only_plays(log).select("ts", "userId", "sessionId", "itemInSession", "song", "artist").orderBy(
        F.col("ts").desc_nulls_last()
    )


def preview_rows(log: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` plays for a quick look; which ones is unspecified."""
    return only_plays(log).select("ts", "userId", "page", "song", "artist", "level").limit(n)


def plays_by_hour(log: DataFrame) -> DataFrame:
    p = only_plays(log).where(F.col("ts").isNotNull())
    return p.groupBy(F.hour(event_time()).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("userId").alias("listeners")
    )


def plays_by_weekday_level(log: DataFrame) -> DataFrame:
    p = only_plays(log).where(F.col("ts").isNotNull())
    return p.groupBy(F.weekday(event_time()).cast("int").alias("week_day"), "level").agg(
        F.count(F.lit(1)).alias("plays")
    )


def daily_active_users(log: DataFrame) -> DataFrame:
    p = only_plays(log).where(F.col("ts").isNotNull())
    return p.groupBy(utc_day().alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("active_users"),
    )


def paid_share_daily(log: DataFrame) -> DataFrame:
    p = only_plays(log).where(F.col("ts").isNotNull())
    per_day = p.groupBy(utc_day().alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(F.col("level") == "paid", F.lit(1))).alias("paid_plays"),
    )
    return per_day.select("day", "plays", "paid_plays", (F.col("paid_plays") / F.col("plays")).alias("paid_share"))


def session_summary(log: DataFrame) -> DataFrame:
    """One row per sessionId; events are distinct itemInSession values."""
    is_play = F.col("page") == PLAY_PAGE
    return log.groupBy("sessionId").agg(
        F.min("userId").alias("userId"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct("itemInSession").alias("events"),
        F.count_distinct(F.when(is_play, F.col("itemInSession"))).alias("plays"),
        F.count_distinct(F.when(is_play, F.col("song"))).alias("distinct_songs"),
    )


def user_play_span(log: DataFrame) -> DataFrame:
    p = only_plays(log).where(F.col("userId") != "")
    pair = F.when(F.col("song").isNotNull() & F.col("artist").isNotNull(), F.struct("song", "artist"))
    return p.groupBy("userId").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(pair).alias("distinct_songs"),
        F.count_distinct("sessionId").alias("sessions"),
    )


def artist_rolling_plays(log: DataFrame, days: int = 7) -> DataFrame:
    """Plays per (artist, day) and the artist's total over that day and the ``days - 1`` before."""
    p = only_plays(log).where(F.col("ts").isNotNull() & F.col("artist").isNotNull())
    daily = p.groupBy("artist", utc_day().alias("day")).agg(F.count(F.lit(1)).alias("plays"))
    w = (
        Window.partitionBy("artist")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select("artist", "day", "plays", F.sum("plays").over(w).alias("plays_7d"))


def user_top_songs(log: DataFrame, n: int = 3) -> DataFrame:
    """Each user's ``n`` most played (song, artist) pairs, ties by song then artist."""
    p = only_plays(log).where((F.col("userId") != "") & F.col("song").isNotNull())
    counts = p.groupBy("userId", "song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("userId").orderBy(
        F.col("plays").desc(), F.col("song").asc(), F.col("artist").asc_nulls_first()
    )
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("userId", "rank", "song", "artist", "plays")


def _user_events(log: DataFrame, *cols: str) -> DataFrame:
    """Distinct events of identified users with a known time."""
    return (
        log.where((F.col("userId") != "") & F.col("ts").isNotNull())
        .select("userId", "ts", "sessionId", "itemInSession", *cols)
        .dropDuplicates(["sessionId", "itemInSession"])
    )


def inactivity_sessions(log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions rebuilt from event times: a new one starts after more than ``gap_ms`` idle."""
    ev = _user_events(log, "page")
    order = ["ts", "sessionId", "itemInSession"]
    prev = with_previous(ev, ["userId"], order, ["ts"], hour_slice())
    starts = prev.withColumn(
        "_start",
        F.when(F.col("prev_ts").isNull() | (F.col("ts") - F.col("prev_ts") > gap_ms), F.col("ts")),
    )
    tagged = with_running_max(starts, ["userId"], order, "_start", hour_slice(), "start_ts")
    return tagged.groupBy("userId", "start_ts").agg(
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("page") == PLAY_PAGE, F.lit(1))).alias("plays"),
    ).select("userId", "start_ts", "end_ts", "events", "plays")


def user_level_history(log: DataFrame) -> DataFrame:
    """Periods of an unchanged level per user, from event order (ts, sessionId, itemInSession)."""
    ev = _user_events(log, "level").where(F.col("level").isNotNull())
    order = ["ts", "sessionId", "itemInSession"]
    prev = with_previous(ev, ["userId"], order, ["level", "ts"], hour_slice())
    starts = prev.where(F.col("prev_ts").isNull() | (F.col("prev_level") != F.col("level")))
    w = Window.partitionBy("userId").orderBy(*order)
    return starts.select(
        "userId",
        "level",
        F.col("ts").alias("valid_from"),
        F.lead("ts").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def new_users_daily(log: DataFrame) -> DataFrame:
    """New users per day of first play, with the running total of users.

    The running total is a window over the per-day rows (one per calendar day, a small table).
    """
    p = only_plays(log).where((F.col("userId") != "") & F.col("ts").isNotNull())
    first = p.groupBy("userId").agg(F.min("ts").alias("first_ts"))
    per_day = first.groupBy(utc_day("first_ts").alias("day")).agg(F.count(F.lit(1)).alias("new_users"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("day", "new_users", F.sum("new_users").over(w).alias("total_users"))


def first_upgrade(log: DataFrame) -> DataFrame:
    """First paid event preceded by a free one, per user, and the last free event before it.

    The time of the last free event is carried along each user's events in (user, hour) slices,
    so a user with a large share of all events is spread over many tasks.  At equal times paid
    events come first: only strictly earlier free events count.
    """
    ev = log.where((F.col("userId") != "") & F.col("ts").isNotNull() & F.col("level").isin("free", "paid"))
    is_free = F.col("level") == "free"
    marked = ev.select("userId", "ts", is_free.alias("is_free"), F.when(is_free, F.col("ts")).alias("free_ts")).distinct()
    hour = F.floor(F.col("ts") / 3_600_000)
    carried = with_running_max(marked, ["userId"], ["ts", "is_free"], "free_ts", hour, "last_free_ts")
    upgrades = carried.where(~F.col("is_free") & F.col("last_free_ts").isNotNull())
    first = upgrades.groupBy("userId").agg(F.min(F.struct("ts", "last_free_ts")).alias("u"))
    return first.select("userId", F.col("u.last_free_ts").alias("last_free_ts"), F.col("u.ts").alias("upgrade_ts"))


def weekly_retention(log: DataFrame) -> DataFrame:
    """Users of each first-play week still playing ``week_offset`` weeks later."""
    p = only_plays(log).where((F.col("userId") != "") & F.col("ts").isNotNull())
    active = p.select("userId", F.to_date(F.date_trunc("week", event_time())).alias("week")).distinct()
    cohort = active.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    joined = active.join(cohort, "userId")
    return joined.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("users"))


def page_transitions(log: DataFrame, block: int = 256) -> DataFrame:
    """Moves from one page to the next event's page within a session (null is a page)."""
    ev = log.select("sessionId", "itemInSession", "page").dropDuplicates(["sessionId", "itemInSession"])
    prev = with_previous(
        ev, ["sessionId"], ["itemInSession"], ["page", "itemInSession"], F.floor(F.col("itemInSession") / block)
    )
    moves = prev.where(F.col("prev_itemInSession").isNotNull())
    return moves.groupBy(F.col("prev_page").alias("from_page"), F.col("page").alias("to_page")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


_PLAYS = "plays AS (SELECT * FROM listen_log WHERE page = 'NextSong')"
_T = "make_timestamp(ts * 1000)"

COUNT_PLAYS_SQL = "SELECT count(*) AS plays FROM listen_log WHERE page = 'NextSong'"

PLAYS_BY_HOUR_SQL = f"""
WITH {_PLAYS}
SELECT CAST(hour({_T}) AS INTEGER) AS hour, count(*) AS plays, count(DISTINCT userId) AS listeners
FROM plays WHERE ts IS NOT NULL GROUP BY 1
"""

PLAYS_BY_WEEKDAY_LEVEL_SQL = f"""
WITH {_PLAYS}
SELECT CAST(isodow({_T}) - 1 AS INTEGER) AS week_day, level, count(*) AS plays
FROM plays WHERE ts IS NOT NULL GROUP BY 1, 2
"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH {_PLAYS}
SELECT CAST({_T} AS DATE) AS day, count(*) AS plays,
  count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS active_users
FROM plays WHERE ts IS NOT NULL GROUP BY 1
"""

PAID_SHARE_DAILY_SQL = f"""
WITH {_PLAYS}
SELECT CAST({_T} AS DATE) AS day, count(*) AS plays,
  count(*) FILTER (WHERE level = 'paid') AS paid_plays,
  CAST(count(*) FILTER (WHERE level = 'paid') AS DOUBLE) / count(*) AS paid_share
FROM plays WHERE ts IS NOT NULL GROUP BY 1
"""

SESSION_SUMMARY_SQL = """
SELECT sessionId, min(userId) AS userId, min(ts) AS first_ts, max(ts) AS last_ts,
  count(DISTINCT itemInSession) AS events,
  count(DISTINCT CASE WHEN page = 'NextSong' THEN itemInSession END) AS plays,
  count(DISTINCT CASE WHEN page = 'NextSong' THEN song END) AS distinct_songs
FROM listen_log GROUP BY sessionId
"""

USER_PLAY_SPAN_SQL = f"""
WITH {_PLAYS}
SELECT userId, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS plays,
  count(DISTINCT CASE WHEN song IS NOT NULL AND artist IS NOT NULL THEN (song, artist) END) AS distinct_songs,
  count(DISTINCT sessionId) AS sessions
FROM plays WHERE userId <> '' GROUP BY userId
"""

ARTIST_ROLLING_PLAYS_SQL = f"""
WITH {_PLAYS},
d AS (SELECT artist, CAST({_T} AS DATE) AS day, count(*) AS plays FROM plays
      WHERE ts IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2)
SELECT a.artist, a.day, a.plays, CAST(sum(b.plays) AS BIGINT) AS plays_7d
FROM d a JOIN d b ON a.artist = b.artist AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.artist, a.day, a.plays
"""

USER_TOP_SONGS_SQL = f"""
WITH {_PLAYS},
c AS (SELECT userId, song, artist, count(*) AS plays FROM plays
      WHERE userId <> '' AND song IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY userId ORDER BY plays DESC, song ASC,
      artist ASC NULLS FIRST) AS INTEGER) AS rank FROM c)
SELECT userId, rank, song, artist, plays FROM r WHERE rank <= 3
"""

_EVENTS = """ev AS (SELECT DISTINCT ON (sessionId, itemInSession) userId, ts, sessionId, itemInSession, page, level
  FROM listen_log WHERE userId <> '' AND ts IS NOT NULL)"""

INACTIVITY_SESSIONS_SQL = f"""
WITH {_EVENTS},
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS s
      FROM ev WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession)),
n AS (SELECT *, sum(s) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession
      ROWS UNBOUNDED PRECEDING) AS k FROM g)
SELECT userId, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
  count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM n GROUP BY userId, k
"""

USER_LEVEL_HISTORY_SQL = f"""
WITH {_EVENTS},
l AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS pl,
      row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS rn
      FROM ev WHERE level IS NOT NULL),
s AS (SELECT * FROM l WHERE rn = 1 OR pl <> level)
SELECT userId, level, ts AS valid_from,
  lead(ts) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS valid_to,
  lead(ts) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) IS NULL AS is_current
FROM s
"""

NEW_USERS_DAILY_SQL = f"""
WITH {_PLAYS},
f AS (SELECT userId, CAST(make_timestamp(min(ts) * 1000) AS DATE) AS day FROM plays
      WHERE userId <> '' AND ts IS NOT NULL GROUP BY userId),
d AS (SELECT day, count(*) AS new_users FROM f GROUP BY day)
SELECT day, new_users, CAST(sum(new_users) OVER (ORDER BY day) AS BIGINT) AS total_users FROM d
"""

FIRST_UPGRADE_SQL = """
WITH ev AS (SELECT userId, ts, level FROM listen_log WHERE userId <> '' AND ts IS NOT NULL),
u AS (SELECT p.userId, min(p.ts) AS upgrade_ts FROM ev p
      WHERE p.level = 'paid' AND EXISTS (SELECT 1 FROM ev f WHERE f.userId = p.userId
        AND f.level = 'free' AND f.ts < p.ts) GROUP BY p.userId)
SELECT u.userId, max(f.ts) AS last_free_ts, u.upgrade_ts FROM u
JOIN ev f ON f.userId = u.userId AND f.level = 'free' AND f.ts < u.upgrade_ts
GROUP BY u.userId, u.upgrade_ts
"""

WEEKLY_RETENTION_SQL = f"""
WITH {_PLAYS},
a AS (SELECT DISTINCT userId, CAST(date_trunc('week', {_T}) AS DATE) AS week FROM plays
      WHERE userId <> '' AND ts IS NOT NULL),
c AS (SELECT userId, min(week) AS cohort_week FROM a GROUP BY userId)
SELECT c.cohort_week, CAST(datediff('day', c.cohort_week, a.week) / 7 AS INTEGER) AS week_offset,
  count(*) AS users
FROM a JOIN c USING (userId) GROUP BY 1, 2
"""

PAGE_TRANSITIONS_SQL = """
WITH ev AS (SELECT DISTINCT ON (sessionId, itemInSession) sessionId, itemInSession, page FROM listen_log),
t AS (SELECT lag(page) OVER w AS from_page, page AS to_page, lag(itemInSession) OVER w AS pi
      FROM ev WINDOW w AS (PARTITION BY sessionId ORDER BY itemInSession))
SELECT from_page, to_page, count(*) AS transitions FROM t WHERE pi IS NOT NULL GROUP BY 1, 2
"""


def artist_transitions(log: DataFrame, block: int = 256) -> DataFrame:
    """Weighted edges (src, dst, w): consecutive plays in a session moving between artists."""
    p = (
        only_plays(log)
        .where(F.col("artist").isNotNull())
        .select("sessionId", "itemInSession", "artist")
        .dropDuplicates(["sessionId", "itemInSession"])
    )
    prev = with_previous(p, ["sessionId"], ["itemInSession"], ["artist"], F.floor(F.col("itemInSession") / block))
    moves = prev.where(F.col("prev_artist").isNotNull() & (F.col("prev_artist") != F.col("artist")))
    return moves.groupBy(F.col("prev_artist").alias("src"), F.col("artist").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )


def artist_transition_rank(log: DataFrame) -> DataFrame:
    """Artists scored by the damped random walk over their transition graph."""
    from starmart.operators.graph import damped_walk_scores

    scores = damped_walk_scores(artist_transitions(log))
    return scores.select(F.col("node").alias("artist"), "score")
