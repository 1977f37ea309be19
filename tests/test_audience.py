"""Regional favourites, payouts, the weekly chart and line outcomes against plain loops (all rows are made up)."""

import datetime as dt
import random
from collections import Counter, defaultdict
from fractions import Fraction

from starmart.plans import audience

DAY = 86_400_000
MONDAY = 1_795_996_800_000 // DAY * DAY  # some midnight; weeks are taken from the date
LOG = "sessionId long, itemInSession long, page string, level string, userId string, location string, song string, artist string, length double, ts long"


def play(session, item, song, user="u", location="Town, R", length=1.0, ts=MONDAY, level="paid", page="NextSong", artist="a"):
    return session, item, page, level, user, location, song, artist, length, ts


def test_favourites_are_ranked_by_exact_differences(spark):
    rng = random.Random(1)
    rows = [play(i, 0, f"s{rng.randrange(12)}", f"u{i % 300}", rng.choice(["A, X", "B,  Y ", "Z", "x,"])) for i in range(3000)]
    rows += [play(1, 1, "s1", "", "A, X"), play(1, 2, None, "u1", "A, X"), play(1, 3, "s1", "u1", None)]
    heard = {(r[5].split(",")[-1].strip(" "), r[6], r[4]) for r in rows if r[4] and r[5] and r[6]}
    cells, regions, songs = (Counter(map(f, heard)) for f in (lambda h: h[:2], lambda h: h[0], lambda h: h[1]))
    want = set()
    for region in regions:
        above = sorted((Fraction(regions[region] * songs[s], len(heard)) - n, s) for (r, s), n in cells.items() if r == region)
        want |= {(region, i, s) for i, (d, s) in enumerate(above[:4], 1) if d < 0}
    got = audience.regional_favourites(spark.createDataFrame(rows, LOG), 4).collect()
    assert {(r.region, r["rank"], r.song) for r in got} == want


def test_every_payer_moves_the_same_money(spark):
    rows = [play(1, i, "s", "busy", artist="big", length=100.0) for i in range(50)]
    rows += [play(2, 0, "s", "calm", artist="small", length=1.0), play(2, 0, "s", "calm", artist="small", length=1.0), play(2, 1, "s", "calm", artist=None, length=3.0)]
    rows += [play(3, 0, "s", "free", level="free"), play(3, 1, "s", "x", length=float("nan")), play(3, 2, "s", "x", length=float("inf")), play(3, 3, "s", "x", length=0.0)]
    got = {r.artist: (r.listeners, r.seconds, round(r.payout_share, 9)) for r in audience.artist_payout_shares(spark.createDataFrame(rows, LOG)).collect()}
    assert got == {"big": (1, 5000.0, 0.5), "small": (1, 1.0, 0.125), None: (1, 3.0, 0.375)}


def test_chart_history_over_a_missing_week(spark):
    rng = random.Random(6)
    weeks = [0, 1, 3, 4]  # nothing is played in the third week
    rows = [play(0, 0, f"s{int(rng.paretovariate(0.7)) % 9}", ts=MONDAY + (7 * w + rng.randrange(7)) * DAY) for w in weeks for _ in range(60)]
    catalog = spark.createDataFrame([(f"s{i}", "a", f"id{i}") for i in range(8)] + [("s1", "a", "id1"), ("s2", "a", "other")], "title string, artist_name string, song_id string")
    ids = {f"s{i}": [f"id{i}"] for i in range(8)} | {"s2": ["id2", "other"]}
    counts = defaultdict(Counter)
    for r in rows:
        day = dt.date(1970, 1, 1) + dt.timedelta(days=r[9] // DAY)
        for song_id in ids.get(r[6], []):
            counts[day - dt.timedelta(days=day.weekday())][song_id] += 1
    charts, want = {}, []
    for week in sorted(counts):
        charts[week] = {s: i for i, (s, _) in enumerate(sorted(counts[week].items(), key=lambda c: (-c[1], c[0]))[:5], 1)}
        for s, rank in charts[week].items():
            past = [c[s] for c in charts.values() if s in c]
            want.append((week, rank, s, counts[week][s], charts.get(week - dt.timedelta(days=7), {}).get(s), min(past), len(past)))
    got = audience.weekly_song_chart(spark.createDataFrame(rows, LOG), catalog, 5).collect()
    assert sorted(map(tuple, got)) == sorted(want)
