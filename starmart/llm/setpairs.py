"""Exact checks of candidate pairs of sets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import saved


def with_sets(pairs: DataFrame, sets_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``pairs`` of digests ``a``, ``b`` with the elements of both sets as ``of_a`` and ``of_b``.

    ``sets_of`` gets the digests in question as ``set_id`` and gives ``set_id`` and ``elements`` for
    them, and perhaps for some others.
    """
    pairs = saved(pairs, "candidates")
    ids = saved(pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct(), "candidate-sets")
    found = sets_of(ids).join(ids, "set_id", "left_semi")
    sets = saved(found.groupBy("set_id").agg(F.first("elements").alias("elements")), "sets")
    left = sets.select(F.col("set_id").alias("a"), F.col("elements").alias("of_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("elements").alias("of_b"))
    return pairs.join(left, "a").join(right, "b")


def similar_pairs(pairs: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """The pairs whose sets have a Jaccard similarity of ``percent`` or more; see :func:`with_sets`."""
    shared = F.size(F.array_intersect("of_a", "of_b"))
    enough = 100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)
    return saved(with_sets(pairs, sets_of).where(enough).select("a", "b"), "similar")
