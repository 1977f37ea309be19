"""Typing errors, stored listener summaries and user versions against plain loops (all rows are made up)."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starmart.jobs import reports
from starmart.jobs.common import log
from starmart.plans import nearmatch, reach
from tests.conftest import scale_dir


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def edited(rng, text):
    for _ in range(rng.randrange(4)):
        i = rng.randrange(len(text) + 1)
        text = text[:i] + rng.choice(["", "b", "é", "🎵"]) + text[i + rng.randrange(2) :]
    return text


def test_near_matches_equal_all_pairs(spark):
    rng = random.Random(9)
    word = lambda longest: "".join(rng.choices("abé ", k=rng.randrange(longest)))
    catalog = [(word(12), word(7)) for _ in range(150)] + [("x" * 400, "long"), (None, "a"), ("a", None), ("", "")]
    played = [(edited(rng, t), edited(rng, a)) for t, a in rng.choices([c for c in catalog if None not in c], k=250)] + [("x" * 398 + "y", "long"), (None, "a")]
    texts = {c for c in catalog if None not in c}
    want = set()
    for (song, artist), n in Counter(played).items():
        if song is not None and (song, artist) not in texts:
            for title, name in texts:
                away = distance(song, title) + distance(artist, name) if abs(len(song) - len(title)) < 3 else 9
                if away <= 2:
                    want.add((song, artist, title, name, away, n))
    log_rows = spark.createDataFrame([(s, a, "NextSong") for s, a in played], "song string, artist string, page string")
    got = nearmatch.near_catalog_match(log_rows, spark.createDataFrame(catalog * 2, "title string, artist_name string")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_reach_is_close_to_the_exact_numbers(spark):
    plays = log(spark, scale_dir("sf0.01")).where("page = 'NextSong' and userId != '' and ts is not null and artist is not null")
    heard = defaultdict(set)
    for r in plays.select("artist", F.unix_date(F.to_date(F.timestamp_millis("ts"))).alias("day"), "userId").distinct().collect():
        heard[r.artist, r.day].add(r.userId)
    days = [d for _, d in heard]
    exact = defaultdict(set)
    for (artist, day), users in heard.items():
        for length in (7, 28):
            for last in range(day, min(day + length, max(days) + 1)):
                exact[artist, last, length] |= users
    got = reports.artist_reach(spark, scale_dir("sf0.01")).select("artist", F.unix_date("last_day"), "days", "listeners").collect()
    assert {tuple(r)[:3] for r in got} == set(exact)
    assert all(abs(r.listeners - len(exact[tuple(r)[:3]])) <= max(2, 0.1 * len(exact[tuple(r)[:3]])) for r in got)


def test_a_new_day_leaves_the_others_alone(spark, tmp_path):
    rows = lambda day, *users: spark.createDataFrame([("NextSong", u, day * 86_400_000, "a") for u in users], "page string, userId string, ts long, artist string")
    path = str(tmp_path / "daily")
    reach.write_daily_listeners(rows(20_000, "u", "v"), path)
    old = {f.name for f in (tmp_path / "daily").rglob("*.parquet")}
    reach.write_daily_listeners(rows(20_001, "v", "w", "v"), path)
    assert old < {f.name for f in (tmp_path / "daily").rglob("*.parquet")}
    got = reach.artist_reach(spark, path, ranges=(1, 2), first="2024-10-05", last="2024-10-05").collect()
    assert {(r.days, r.listeners) for r in got} == {(1, 2), (2, 3)}
