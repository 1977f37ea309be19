"""Approximate and sampled reports: distinct counts, quantiles, heavy hitters and samples.

Sketches are built per task and merged, so memory stays bounded however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import number_copies
from starmart.operators.sketches import frequent_pairs
from starmart.plans.listening import utc_day
from starmart.plans.star import plays as only_plays


def approx_daily_users(log: DataFrame, lg_k: int = 16) -> DataFrame:
    """Events and an HLL estimate of distinct users per UTC day (about 0.4% standard error)."""
    ev = log.where((F.col("userId") != "") & F.col("ts").isNotNull())
    return ev.groupBy(utc_day().alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_k)).alias("users_approx"),
    )


def approx_session_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sessions, and the approximate 50th, 90th and 99th percentile of events per session."""
    per_session = log.groupBy("sessionId").agg(F.count_distinct("itemInSession").alias("x"))
    q = F.percentile_approx("x", [0.5, 0.9, 0.99], accuracy)
    return per_session.agg(F.count(F.lit(1)).alias("sessions"), q.alias("q")).select(
        "sessions",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def heavy_hitter_songs(log: DataFrame, share: float = 0.01) -> DataFrame:
    """(song, artist) pairs with at least ``share`` of the plays that name a song."""
    p = only_plays(log).where(F.col("song").isNotNull())
    return frequent_pairs(p, "song", "artist", share)


SAMPLE_COLUMNS = ["ts", "userId", "sessionId", "itemInSession", "level", "song", "artist"]


def level_stratified_sample(log: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each play kept independently with probability ``fraction``, within its level.

    The draw is a hash of the row's values, its copy number among identical rows and the seed,
    so the same input and seed give the same sample on any partitioning, and repeated rows are
    drawn separately.
    """
    p = only_plays(log).select(*SAMPLE_COLUMNS)
    numbered = number_copies(p, SAMPLE_COLUMNS)
    h = F.xxhash64(*[F.col(c) for c in SAMPLE_COLUMNS], F.col("copy_no"), F.lit(seed))
    u = F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)
    return numbered.where(u < fraction).select(*SAMPLE_COLUMNS)
