"""Hand-written catalog and log rows with the awkward cases, calendar vectors, and properties
that must hold whatever the row order or partitioning."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions.timeparts import calendar_columns, epoch_ms_to_timestamp
from starmart.operators.keys import with_stable_ids
from starmart.plans import approx, star
from starmart.plans.listening import inactivity_sessions
from starmart.schemas import LISTEN_LOG, SONG_CATALOG, SONGPLAYS_COLUMNS

# Made-up catalog records for the test: an exact duplicate (SO1), a title shared by two
# artists, an artist with two locations (AR1), conflicting records (SO4), a null title, year 0.
CATALOG = [
    ("TR1", "SO1", "Intro", "AR1", "Alpha", "Lyon", 45.75, 4.85, 100.5, 2001, 1),
    ("TR1", "SO1", "Intro", "AR1", "Alpha", "Lyon", 45.75, 4.85, 100.5, 2001, 1),
    ("TR2", "SO2", "Intro", "AR2", "Beta", "", None, None, 200.0, 0, 1),
    ("TR3", "SO3", "Café", "AR1", "Alpha", "Paris", None, None, 150.25, 2001, 1),
    ("TR4", "SO4", "Quiet (live)", "AR3", "Gamma", None, None, None, 95.0, 1999, 1),
    ("TR5", "SO4", "Quiet", "AR3", "Gamma", None, None, None, 90.0, 1999, 1),
    ("TR6", "SO5", None, "AR3", "Gamma", None, None, None, 60.0, 0, 1),
]


def _event(ts, page, user, level, song, artist, session):
    return (ts, user, session, None, page, None, None, None, level, None, None, None, None, None,
            None, song, artist, None)


# Made-up log events for the test: two plays in one second, a level change, a later non-play
# event, a tie on ts, a wrong artist, a wrong-case title, a null song, a wrong-case page and a
# null page.
LOG = [
    _event(1542241826001, "NextSong", "1", "free", "Intro", "Alpha", 10),
    _event(1542241826796, "NextSong", "2", "free", "Intro", "Beta", 20),
    _event(1542585599999, "NextSong", "1", "paid", "Café", "Alpha", 11),
    _event(1542585600000, "Home", "1", "free", None, None, 11),
    _event(1546214400000, "NextSong", "2", "free", "Café", "Cover Band", 21),
    _event(1546214400000, "NextSong", "2", "paid", "intro", "Beta", 21),
    _event(1609459200000, "NextSong", "3", "free", None, "Gamma", 30),
    _event(1582977600000, "nextsong", "4", "free", "Quiet", "Gamma", 40),
    _event(1582977600000, None, "", "free", None, None, 50),
]


@pytest.fixture
def catalog(spark):
    return spark.createDataFrame(CATALOG, SONG_CATALOG)


@pytest.fixture
def log(spark):
    return spark.createDataFrame(LOG, LISTEN_LOG)


def test_plays_are_exact_next_song_events(log):
    assert star.plays(log).count() == 6


def test_songs_keep_one_whole_record(catalog):
    songs = {r.song_id: r for r in star.songs(catalog).collect()}
    assert sorted(songs) == ["SO1", "SO2", "SO3", "SO4", "SO5"]
    assert (songs["SO4"].title, songs["SO4"].duration) == ("Quiet", 90.0)
    assert songs["SO5"].title is None and songs["SO2"].year == 0


def test_artists_by_record_row_and_key(catalog):
    assert star.artists(catalog).count() == 7
    assert star.artists(catalog, dedupe="row").count() == 4
    by_key = {r.artist_id: r for r in star.artists(catalog, dedupe="key").collect()}
    assert sorted(by_key) == ["AR1", "AR2", "AR3"]
    assert (by_key["AR1"].artist_location, by_key["AR1"].artist_latitude) == ("Lyon", 45.75)


def test_users_take_their_latest_play(log):
    users = {r.userId: r.level for r in star.users(star.plays(log)).collect()}
    assert users == {"1": "paid", "2": "paid", "3": "free"}


def test_time_tables(log):
    times = star.times(star.plays(log)).collect()
    assert len(times) == 4
    assert len({(r.year, r.month) for r in times}) == 3
    assert star.times(star.plays(log), distinct=False).count() == 6


def test_fact_fan_out(log, catalog):
    p = star.plays(log)
    by_title = star.songplays(p, catalog, star.MATCH_TITLE).groupBy("song_id").count().collect()
    assert dict((r.song_id, r["count"]) for r in by_title) == {"SO1": 4, "SO2": 2, "SO3": 2}
    both = star.songplays(p, catalog, ids="stable").collect()
    assert sorted(r.song_id for r in both) == ["SO1", "SO1", "SO2", "SO3"]
    assert len({r.songplay_id for r in both}) == 4
    assert star.songplays(p, star.songs(catalog)).count() == 3


def test_empty_inputs_give_empty_tables(spark):
    log = spark.createDataFrame([], LISTEN_LOG)
    catalog = spark.createDataFrame([], SONG_CATALOG)
    assert star.songs(catalog).count() == 0
    assert star.users(star.plays(log)).count() == 0
    assert star.songplays(star.plays(log), catalog, ids="stable").count() == 0


CALENDAR = [
    (1542241826796, dt.datetime(2018, 11, 15, 0, 30, 26), 0, 15, 46, 11, 2018, 3),
    (1542585599999, dt.datetime(2018, 11, 18, 23, 59, 59), 23, 18, 46, 11, 2018, 6),
    (1542585600000, dt.datetime(2018, 11, 19, 0, 0, 0), 0, 19, 47, 11, 2018, 0),
    (1546214400000, dt.datetime(2018, 12, 31, 0, 0, 0), 0, 31, 1, 12, 2018, 0),
    (1609459200000, dt.datetime(2021, 1, 1, 0, 0, 0), 0, 1, 53, 1, 2021, 4),
    (1582977600000, dt.datetime(2020, 2, 29, 12, 0, 0), 12, 29, 9, 2, 2020, 5),
    (-1, dt.datetime(1970, 1, 1, 0, 0, 0), 0, 1, 1, 1, 1970, 3),
    (-1500, dt.datetime(1969, 12, 31, 23, 59, 59), 23, 31, 1, 12, 1969, 2),
    (None, None, None, None, None, None, None, None),
]


def test_calendar_vectors(spark):
    df = spark.createDataFrame([(r[0],) for r in CALENDAR], "ts bigint")
    t = df.select("ts", epoch_ms_to_timestamp("ts").alias("start_time"))
    got = t.select("ts", F.to_timestamp_ntz("start_time").alias("t"), *[
        c.alias(k) for k, c in calendar_columns("start_time").items()
    ]).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted(CALENDAR, key=str)


def _shuffled(df, parts=7):
    return df.repartition(parts, F.xxhash64(*df.columns)).sortWithinPartitions(F.rand(3))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("build", [
    lambda c, p: star.songs(c),
    lambda c, p: star.artists(c, dedupe="key"),
    lambda c, p: star.users(p),
    lambda c, p: star.times(p),
    lambda c, p: with_stable_ids(star.songplays(p, c), SONGPLAYS_COLUMNS, "songplay_id"),
    lambda c, p: approx.level_stratified_sample(p, fraction=0.5),
    lambda c, p: inactivity_sessions(p),
], ids=["songs", "artists_by_key", "users", "times", "stable_ids", "sample", "sessions"])
def test_results_do_not_depend_on_row_order_or_partitioning(spark, catalog, log, build):
    big_log = log.unionByName(log).unionByName(log)
    plays = star.plays(big_log)
    first = _rows(build(catalog.coalesce(1), plays.coalesce(1)))
    again = _rows(build(_shuffled(catalog), star.plays(_shuffled(big_log))))
    assert first == again
