"""Approximate, sampled and iterative reports against exact brute-force answers."""

import math

import numpy as np
import pytest

from starmart.jobs import reports
from tests.conftest import duck_rows, scale_dir

PLAYS = "WITH plays AS (SELECT * FROM listen_log WHERE page = 'NextSong') "


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return scale_dir(request.param)


def test_approx_daily_users_within_two_percent(spark, root):
    got = reports.approx_daily_users(spark, root).toPandas().set_index("day")
    exact = duck_rows(root, """
        SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS events,
               count(DISTINCT userId) AS users FROM listen_log
        WHERE userId <> '' AND ts IS NOT NULL GROUP BY 1""").set_index("day")
    assert sorted(got.index) == sorted(exact.index)
    for day, row in exact.iterrows():
        assert got.loc[day, "events"] == row["events"]
        assert abs(got.loc[day, "users_approx"] - row["users"]) <= 0.02 * row["users"]


def test_approx_song_listeners_error_bounds(spark, root):
    got = reports.approx_song_listeners(spark, root).toPandas().set_index("song_id")
    exact = reports.song_listeners(spark, root).toPandas().set_index("song_id")
    assert sorted(got.index) == sorted(exact.index)
    err = (got["listeners_approx"] - exact.loc[got.index, "listeners"]).abs() / exact.loc[got.index, "listeners"]
    assert (got["plays"] == exact.loc[got.index, "plays"]).all()
    assert (err <= 0.15).all() and (err <= 0.05).mean() >= 0.95
    ones = exact[exact["listeners"] == 1].index
    assert (got.loc[ones, "listeners_approx"] == 1).all()


def test_session_quantiles_rank_condition(spark, root):
    got = reports.approx_session_quantiles(spark, root).first()
    x = np.sort(duck_rows(root, "SELECT count(DISTINCT itemInSession) AS x FROM listen_log GROUP BY sessionId")["x"].to_numpy())
    n = len(x)
    assert got["sessions"] == n
    for q, v in [(0.5, got["p50"]), (0.9, got["p90"]), (0.99, got["p99"])]:
        ranks = np.nonzero(x == v)[0] + 1
        assert len(ranks) and np.min(np.abs(ranks / n - q)) <= 0.01


def test_heavy_hitters_bounds(spark, root):
    got = reports.heavy_hitter_songs(spark, root).toPandas()
    exact = duck_rows(root, PLAYS + "SELECT song, artist, count(*) AS c FROM plays WHERE song IS NOT NULL GROUP BY 1, 2")
    total = exact["c"].sum()
    exact["k"] = list(zip(exact["song"], exact["artist"].where(exact["artist"].notna(), None)))
    counts = dict(zip(exact["k"], exact["c"]))
    reported = {(s, a if isinstance(a, str) else None): p for s, a, p in got.itertuples(index=False)}
    for k, c in counts.items():
        if c >= 0.01 * total:
            assert k in reported
    for k, p in reported.items():
        assert counts[k] >= 0.009 * total
        assert abs(p - counts[k]) <= 0.001 * total


def test_stratified_sample_bounds_and_repeatable(spark, root):
    first = reports.level_stratified_sample(spark, root).toPandas()
    second = reports.level_stratified_sample(spark.newSession(), root).toPandas()
    key = list(first.columns)
    assert first.sort_values(key, na_position="first").reset_index(drop=True).equals(
        second.sort_values(key, na_position="first").reset_index(drop=True)
    )
    per_level = duck_rows(root, PLAYS + "SELECT level, count(*) AS n FROM plays GROUP BY level")
    for level, n in per_level.itertuples(index=False):
        kept = int((first["level"] == level).sum())
        assert abs(kept - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_artist_rank_solves_the_walk(spark, root):
    got = reports.artist_transition_rank(spark, root).toPandas().set_index("artist")["score"]
    edges = duck_rows(root, PLAYS + """,
        ev AS (SELECT DISTINCT ON (sessionId, itemInSession) sessionId, itemInSession, artist
               FROM plays WHERE artist IS NOT NULL),
        t AS (SELECT lag(artist) OVER (PARTITION BY sessionId ORDER BY itemInSession) AS a, artist AS b FROM ev)
        SELECT a, b, count(*) AS w FROM t WHERE a IS NOT NULL AND a <> b GROUP BY 1, 2""")
    names = sorted(set(edges["a"]) | set(edges["b"]))
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for a, b, w in edges.itertuples(index=False):
        m[idx[a], idx[b]] += w
    out = m.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = (s[out > 0] / out[out > 0]) @ m[out > 0]
        s = 0.15 / n + 0.85 * (flow + s[out == 0].sum() / n)
    assert sorted(got.index) == names
    assert abs(got.sum() - 1.0) < 1e-9
    assert np.max(np.abs(got.loc[names].to_numpy() - s)) < 1e-9
