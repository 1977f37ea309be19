"""The user history removes repeated events once, and later steps read what that left."""

from starmart.plans.history import user_events
from starmart.schemas import LISTEN_LOG


def test_repeated_events_are_removed_once(spark, tmp_path):
    # events made up for the test: two by one user, the second delivered twice
    events = [dict(ts=1000 * i, userId="5", sessionId=1, itemInSession=i, page="Home", level=level) for i, level in ((1, "free"), (2, "paid"), (2, "paid"))]
    path = str(tmp_path / "log")
    spark.createDataFrame([tuple(e.get(c) for c in LISTEN_LOG.names) for e in events], LISTEN_LOG).write.parquet(path)
    found = user_events(spark.read.parquet(path))
    assert sorted((r.ts, r.level, r.start.ts) for r in found.collect()) == [(1000, "free", 1000), (2000, "paid", 2000)]
    assert not [f for f in found.inputFiles() if path in f]
