"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that links lead to, for every linked id.

    In each step every group joins its smallest neighbour, and the links between the groups that
    result are what is left.  At least half of the groups with links vanish each time.  Steps are
    written to the shared folder, so a lost executor costs one step.
    """
    links = links.select("a", "b").where("a != b")
    left = saved(links.union(links.select("b", "a")).distinct(), "links")
    labels = left.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
    while not left.isEmpty():
        joins = left.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        further = joins.select(F.col("a").alias("to"), F.col("to").alias("next"))
        joins = saved(joins.join(further, "to").select("a", F.col("next").alias("to")), "joined-groups")
        moved = joins.select(F.col("a").alias("component"), "to")
        labels = saved(labels.join(moved, "component", "left").select("id", F.coalesce("to", "component").alias("component")), "labels")
        ends = left.join(joins, "a").select(F.col("to").alias("_a"), F.col("b").alias("a")).join(joins, "a")
        left = saved(ends.select(F.col("_a").alias("a"), F.col("to").alias("b")).where("a != b").distinct(), "links")
    return labels
