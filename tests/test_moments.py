"""Paths, peaks and adverts against plain loops (all rows are made up)."""

import itertools
import random

from starmart.plans import moments

HOUR = 3_600_000


def test_paths_allow_detours_and_later_starts(spark):
    rng = random.Random(4)
    pages = ["Home", "Upgrade", "Submit Upgrade", "Help"]
    rows = []
    for session in range(60):
        ts = rng.randrange(HOUR)
        for item in range(rng.randrange(1, 12)):
            ts += rng.randrange(-HOUR // 8, HOUR // 2)  # now and then the clock goes back
            rows.append((session, item, rng.choice(pages), ts if rng.random() < 0.95 else None))
    want = {}
    for session, events in itertools.groupby(rows, lambda r: r[0]):
        events = [e for e in events if e[3] is not None]
        for n in (1, 2, 3):
            for chain in itertools.combinations(events, n):
                times = [e[3] for e in chain]
                if [e[2] for e in chain] == pages[:n] and times == sorted(times) and times[-1] - times[0] <= HOUR:
                    want[session] = max(want.get(session, (0, 0)), (n, -times[-1]))
    log = spark.createDataFrame(rows + rows[:50], "sessionId long, itemInSession long, page string, ts long")
    got = {r.sessionId: (r.steps, -r.reached_ts) for r in moments.upgrade_paths(log).collect()}
    assert got == want and {n for n, _ in want.values()} == {1, 2, 3}


def test_plays_over_midnight_count_on_both_days(spark):
    day = 86_400_000
    rows = [
        (1, 0, "NextSong", day - 2000, 4.9), (2, 0, "NextSong", day - 1000, 1.0), (3, 0, "NextSong", day + 1000, 2.0),
        (3, 0, "NextSong", day + 1000, 2.0), (4, 0, "NextSong", 4 * day - 1000, 86400.0), (5, 0, "NextSong", 9 * day, 0.5),
        (6, 0, "NextSong", None, 9.0), (7, 0, "NextSong", 9 * day, float("nan")), (8, 0, "Home", 9 * day, 5.0),
    ]
    log = spark.createDataFrame(rows, "sessionId long, itemInSession long, page string, ts long, length double")
    got = {((r.day.day - 1), r.peak_plays, r.peak_ts) for r in moments.peak_concurrent_plays(log).collect()}
    assert got == {(0, 2, day - 1000), (1, 2, day + 1000), (3, 1, 4 * day - 1000), (4, 1, 4 * day)}


def test_adverts_meet_the_next_upgrade_in_any_session(spark):
    rng = random.Random(8)
    rows = [(i % 7, i, f"u{i % 3}", rng.choice(["Roll Advert", "Submit Upgrade", "Home"]), rng.randrange(40) * HOUR // 4) for i in range(150)]
    events = spark.createDataFrame(rows, "sessionId long, itemInSession long, userId string, page string, ts long")
    ups = [(r[2], r[4]) for r in rows if r[3] == "Submit Upgrade"]
    want = {(r[1], min((t for u, t in ups if u == r[2] and r[4] < t <= r[4] + HOUR), default=None)) for r in rows if r[3] == "Roll Advert"}
    got = {(r.itemInSession, r.upgrade_ts) for r in moments.advert_upgrades(events).collect()}
    assert got == want and None in {t for _, t in want}
