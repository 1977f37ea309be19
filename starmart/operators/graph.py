"""Stationary score of a damped random walk (PageRank) over a weighted edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir


def damped_walk_scores(
    edges: DataFrame,
    damping: float = 0.85,
    max_iter: int = 500,
    tol: float = 1e-11,
    check_every: int = 5,
) -> DataFrame:
    """Scores summing to 1 with score(v) = (1-d)/N + d * (sum of score(u) w(u,v)/W(u) over
    in-edges + mass of nodes without out-edges / N), by power iteration.

    ``edges`` has columns src, dst, w.  A step joins the transition table with the current
    scores and sums the inflow per destination; the mass of nodes without out-edges is a
    one-row aggregate joined back on a constant key.  Every step's scores are checkpointed to
    the shared checkpoint folder, so a step's plan never grows with the steps before it and a
    lost executor recomputes one step at most.  Every ``check_every`` steps the L1 change is
    measured; iteration stops once it is below ``tol`` (the remaining error is then below
    ``tol * d / (1 - d)``).  Scores that have not settled after ``max_iter`` steps are an error.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()  # built once, then read by the node, weight and transition tables
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    nodes = (
        edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    )
    flagged = nodes.join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("sink")), "node", "left").select(
        "node", F.coalesce("sink", F.lit(True)).alias("sink")
    ).checkpoint()
    n = flagged.count()
    if n == 0:
        return flagged.select("node", F.lit(0.0).alias("score"))
    trans = (
        edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))
    ).checkpoint()
    score = flagged.select("node", "sink", F.lit(1.0 / n).alias("score")).checkpoint()
    base = (1.0 - damping) / n
    for step in range(1, max_iter + 1):
        flow = trans.join(score.select(F.col("node").alias("src"), "score"), "src").groupBy("dst").agg(
            F.sum(F.col("p") * F.col("score")).alias("inflow")
        )
        # one row: the walk mass sitting on nodes without out-edges, spread evenly next step
        sink_mass = score.where("sink").agg(F.sum("score").alias("m")).select(
            F.coalesce(F.col("m"), F.lit(0.0)).alias("m"), F.lit(1).alias("_j")
        )
        nxt = (
            score.select("node", "sink", F.lit(1).alias("_j"))
            .join(flow.withColumnRenamed("dst", "node"), "node", "left")
            .join(F.broadcast(sink_mass), "_j")
            .select(
                "node",
                "sink",
                (F.lit(base) + F.lit(damping) * (F.coalesce(F.col("inflow"), F.lit(0.0)) + F.col("m") / n)).alias("score"),
            )
        ).checkpoint()
        done = False
        if step % check_every == 0 or step == max_iter:
            change = (
                nxt.join(score.select("node", F.col("score").alias("old")), "node")
                .agg(F.sum(F.abs(F.col("score") - F.col("old"))))
                .first()[0]
            )
            done = change is not None and change < tol
        score = nxt
        if done:
            return score.select("node", "score")
    raise RuntimeError(f"scores did not settle in {max_iter} steps")
