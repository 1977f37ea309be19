"""Reports on what happens close together in time: songs at once, reactions to a song, steps to an upgrade.

Repeated deliveries of an event, equal in (sessionId, itemInSession), count once.  No session, user
or day is ever sorted whole in one task: running values are carried over slices of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ordered import with_running_max
from starmart.schemas import PLAY_PAGE

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
EVENT = ["sessionId", "itemInSession"]
#: Events of a session that are ordered together.
SLICE_ITEMS = 512

THUMBS_UP, THUMBS_DOWN, PLAYLIST_ADD = "Thumbs Up", "Thumbs Down", "Add to Playlist"
UPGRADE_STEPS = ("Home", "Upgrade", "Submit Upgrade")
ADVERT_PAGE, UPGRADE_PAGE = "Roll Advert", "Submit Upgrade"


def song_reactions(log: DataFrame) -> DataFrame:
    """Plays of each (song, artist), and the thumbs and playlist additions given while it played.

    A reaction belongs to the last play before it in the session; without one it counts nowhere.
    """
    events = log.where(F.col("page").isin(PLAY_PAGE, THUMBS_UP, THUMBS_DOWN, PLAYLIST_ADD))
    events = events.select(*EVENT, "page", "song", "artist").dropDuplicates(EVENT)
    # compared by its first field, so the greatest value is the latest play
    played = events.withColumn("_play", F.when(F.col("page") == PLAY_PAGE, F.struct("itemInSession", "song", "artist")))
    slices = F.floor(F.col("itemInSession") / SLICE_ITEMS)
    latest = with_running_max(played, ["sessionId"], ["itemInSession"], "_play", slices, "_latest").where("_latest is not null")
    number = lambda page: F.count(F.when(F.col("page") == page, 1))
    return latest.groupBy(F.col("_latest.song").alias("song"), F.col("_latest.artist").alias("artist")).agg(
        number(PLAY_PAGE).alias("plays"), number(THUMBS_UP).alias("thumbs_up"),
        number(THUMBS_DOWN).alias("thumbs_down"), number(PLAYLIST_ADD).alias("playlist_adds"),
    )


def peak_concurrent_plays(log: DataFrame) -> DataFrame:
    """The most plays running at one moment of each UTC day, and the first such moment.

    A play of at most a day touches two calendar days.  It is cut at midnight, so each day is
    counted on its own, and hour by hour inside the day.
    """
    plays = log.where((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull() & F.col("length").between(1, DAY_MS // 1000))
    plays = plays.select(*EVENT, "ts", (F.col("ts") + 1000 * F.floor("length")).alias("end")).dropDuplicates(EVENT)
    day_of = lambda moment: F.floor(moment / DAY_MS)
    days = plays.select("ts", "end", F.explode(F.sequence(day_of(F.col("ts")), day_of(F.col("end") - 1))).alias("day"))
    begin, midnight = F.greatest("ts", F.col("day") * DAY_MS), (F.col("day") + 1) * DAY_MS
    change = lambda moment, by: F.struct(moment.alias("moment"), F.lit(by).cast("long").alias("by"))
    changes = days.select("day", F.inline(F.array(change(begin, 1), change(F.col("end"), -1)))).where(F.col("moment") < midnight)
    changes = changes.groupBy("day", "moment").agg(F.sum("by").alias("by")).withColumn("hour", F.floor(F.col("moment") / HOUR_MS))
    hours = changes.groupBy("day", "hour").agg(F.sum("by").alias("by"))
    earlier = Window.partitionBy("day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("day", "hour", F.coalesce(F.sum("by").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("day", "hour").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.withColumn("within", F.sum("by").over(so_far)).join(hours, ["day", "hour"])
    peak = F.max(F.struct((F.col("before") + F.col("within")).alias("plays"), (-F.col("moment")).alias("at")))
    return running.groupBy("day").agg(peak.alias("peak")).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("peak.plays").alias("peak_plays"), (-F.col("peak.at")).alias("peak_ts")
    )


def chain_ends(spans: DataFrame, pages: Sequence[str], limit_ms: int) -> DataFrame:
    """Add ``ends_1``, ``ends_2`` and so on: the events of ``events`` that end a chain of so many steps.

    Each remembers the latest start it can have, which leaves the most time for the pages still to
    come.  Every step is a column of its own, so it is worked out once and not for each later event.
    """
    for step, page in enumerate(pages, 1):

        def reached(e: Column, step: int = step) -> Column:
            earlier = F.filter(f"ends_{step - 1}", lambda b: (b["item"] < e["item"]) & (b["ts"] <= e["ts"]))
            start = e["ts"] if step == 1 else F.array_max(F.transform(earlier, lambda b: b["start"]))
            return F.struct(e["item"].alias("item"), e["ts"].alias("ts"), start.alias("start"))

        visits = F.filter("events", lambda e: e["page"] == page)
        found = F.transform(visits, lambda e: reached(e))
        spans = spans.withColumn(f"ends_{step}", F.filter(found, lambda e: e["ts"] - e["start"] <= limit_ms))
    return spans


def upgrade_paths(log: DataFrame, pages: Sequence[str] = UPGRADE_STEPS, limit_ms: int = HOUR_MS) -> DataFrame:
    """How many of ``pages`` each session visited in this order within ``limit_ms``, and when it first got that far.

    Other events may lie between, and times never fall along the way.  A session is cut into spans of
    twice the limit that overlap by half, so each chain lies whole in one of them.
    """
    events = log.where(F.col("page").isin(*pages) & F.col("ts").isNotNull()).select(*EVENT, "ts", "page").dropDuplicates(EVENT)
    span = F.floor(F.col("ts") / limit_ms)
    spans = events.select("sessionId", F.explode(F.array(span - 1, span)).alias("span"), F.struct(F.col("itemInSession").alias("item"), "ts", "page").alias("event"))
    grouped = spans.groupBy("sessionId", "span").agg(F.collect_list("event").alias("events"))
    first = lambda step: F.array_min(F.transform(f"ends_{step}", lambda e: e["ts"]))
    lengths = [F.when(F.size(f"ends_{n}") > 0, F.struct(F.lit(n).alias("steps"), (-first(n)).alias("at"))) for n in range(1, len(pages) + 1)]
    chains = chain_ends(grouped, pages, limit_ms).select("sessionId", F.array_max(F.array(*lengths)).alias("chain")).where("chain is not null")
    return chains.groupBy("sessionId").agg(F.max("chain").alias("chain")).select(
        "sessionId", F.col("chain.steps").alias("steps"), (-F.col("chain.at")).alias("reached_ts")
    )


def advert_upgrades(events: DataFrame, limit_ms: int = HOUR_MS) -> DataFrame:
    """Every advert in ``events`` with its viewer's next upgrade, if one follows within ``limit_ms``.

    ``events`` holds each event once.  Seen backwards in time, the next upgrade is the latest one met
    so far, so one very active viewer is spread over hours like any other.
    """
    is_upgrade = F.col("page") == UPGRADE_PAGE
    back = events.where(F.col("page").isin(ADVERT_PAGE, UPGRADE_PAGE)).select(
        *EVENT, "userId", "ts", "page", (-F.col("ts")).alias("_back"), is_upgrade.alias("_upgrade"), F.when(is_upgrade, -F.col("ts")).alias("_at")
    )
    # adverts come first among equal times: an upgrade at the same moment does not follow them
    met = with_running_max(back, ["userId"], ["_back", "_upgrade", *EVENT], "_at", F.floor(F.col("_back") / HOUR_MS), "_next")
    next_ts = F.when(-F.col("_next") - F.col("ts") <= limit_ms, -F.col("_next"))
    return met.where(~F.col("_upgrade")).select(*EVENT, "userId", F.col("ts").alias("advert_ts"), next_ts.alias("upgrade_ts"))


_EVENTS = "SELECT DISTINCT ON (sessionId, itemInSession) * FROM listen_log"

SONG_REACTIONS_SQL = f"""
WITH ev AS ({_EVENTS}),
w AS (SELECT *, max(itemInSession) FILTER (WHERE page = 'NextSong') OVER (PARTITION BY sessionId ORDER BY itemInSession) AS play FROM ev)
SELECT p.song, p.artist, count(*) FILTER (WHERE w.page = 'NextSong') AS plays,
  count(*) FILTER (WHERE w.page = 'Thumbs Up') AS thumbs_up, count(*) FILTER (WHERE w.page = 'Thumbs Down') AS thumbs_down,
  count(*) FILTER (WHERE w.page = 'Add to Playlist') AS playlist_adds
FROM w JOIN ev p ON p.sessionId = w.sessionId AND p.itemInSession = w.play GROUP BY ALL
"""

PEAK_CONCURRENT_PLAYS_SQL = f"""
WITH p AS (SELECT ts AS a, ts + 1000 * CAST(floor(length) AS BIGINT) AS b FROM ({_EVENTS})
           WHERE page = 'NextSong' AND ts IS NOT NULL AND length BETWEEN 1 AND 86400),
m AS (SELECT a AS t FROM p UNION SELECT b // 86400000 * 86400000 FROM p WHERE b // 86400000 * 86400000 BETWEEN a AND b - 1),
n AS (SELECT t, count(*) AS plays FROM m JOIN p ON p.a <= t AND t < p.b GROUP BY t)
SELECT CAST(make_timestamp(t // 86400000 * 86400000 * 1000) AS DATE) AS day, plays AS peak_plays, t AS peak_ts FROM n
QUALIFY row_number() OVER (PARTITION BY t // 86400000 ORDER BY plays DESC, t) = 1
"""

UPGRADE_PATHS_SQL = f"""
WITH ev AS (SELECT * FROM ({_EVENTS}) WHERE ts IS NOT NULL),
a AS (SELECT * FROM ev WHERE page = 'Home'),
b AS (SELECT a.ts AS start, ev.* FROM a JOIN ev USING (sessionId)
      WHERE ev.page = 'Upgrade' AND ev.itemInSession > a.itemInSession AND ev.ts BETWEEN a.ts AND a.ts + 3600000),
c AS (SELECT b.start, ev.* FROM b JOIN ev USING (sessionId)
      WHERE ev.page = 'Submit Upgrade' AND ev.itemInSession > b.itemInSession AND ev.ts BETWEEN b.ts AND b.start + 3600000),
s AS (SELECT sessionId, 1 AS steps, ts FROM a UNION ALL SELECT sessionId, 2, ts FROM b UNION ALL SELECT sessionId, 3, ts FROM c)
SELECT sessionId, steps, min(ts) AS reached_ts FROM s GROUP BY sessionId, steps
QUALIFY steps = max(steps) OVER (PARTITION BY sessionId)
"""
