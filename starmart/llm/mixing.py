"""Mixing sources to target weights by balanced sampling with the cube method.

Every document of a source has the same expected number of copies, the source's target divided by
its size.  The whole part is taken for sure.  The fractional part is decided by the cube method:
inclusion probabilities move along directions that change neither the expected number of words
nor of documents, until all but a few are 0 or 1.  Blocks of documents move on their own in
parallel; what each block leaves undecided meets in fewer blocks, and the last few documents of a
source are rounded so that its words come closest to the target.

Defined cases: a null text has no words, null sources form a source of their own (last in order),
and rows that agree in id, source and size are decided together.  An empty table gives an empty
result, and other columns are never looked at.
"""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3.0
BLOCK = 4_000
#: Documents of each source that the last step rounds together.
LANDING = 10
UNIT = ["source", "doc_id", "size"]


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0) -> DataFrame:
    """Target words for each source, given one row per source with ``source`` and ``source_size``.

    Weights repeat over the sources in code point order, null last.  No target exceeds
    ``MAX_REPEATS`` times the source's size; the rest is shared again by weight.  Sources reach
    that limit in the order of size over weight, so running totals in this order give the final
    level for all others.
    """
    everywhere = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(rank, F.lit(len(weights))) + 1)
    weighed = sizes.withColumn("weight", weight).withColumn("most", MAX_REPEATS * F.col("source_size"))
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = share * F.sum("source_size").over(everywhere) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    leveled = weighed.withColumn("_level", left / weights_left)
    level = F.max("_level").over(everywhere)
    return leveled.withColumn("target", F.least(level * F.col("weight"), F.col("most"))).drop("_level", "most", "weight")


def flight(sizes: list[float], chances: list[float], rng: random.Random, leave: int = 0) -> list[float]:
    """Move ``chances`` until at most two lie between 0 and 1, keeping their sum and expected size.

    ``leave`` more, spread evenly over the order given, are not touched.
    """
    chances = list(chances)
    open_ = [i for i, p in enumerate(chances) if 0 < p < 1]
    left = set(open_[:: max(1, len(open_) // leave)][:leave]) if leave else set()
    waiting = iter([i for i in open_ if i not in left])
    held = list(itertools.islice(waiting, 3))
    while len(held) == 3:
        a, b, c = (sizes[i] for i in held)
        step = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
        scale = max(map(abs, step))
        step = [s / scale for s in step]
        up = min((1 - chances[i]) / s if s > 0 else chances[i] / -s for i, s in zip(held, step) if s)
        down = min(chances[i] / s if s > 0 else (1 - chances[i]) / -s for i, s in zip(held, step) if s)
        move = up if rng.random() * (up + down) < down else -down
        for i, s in zip(held, step):
            moved = chances[i] + move * s
            chances[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        held = [i for i in held if 0 < chances[i] < 1]
        held += itertools.islice(waiting, 3 - len(held))
    return chances


def settle_large(sizes: list[float], chances: list[float], rng: random.Random) -> list[float]:
    """Decide documents with over 2% of all words first, against all the others at once.

    Three documents at a time cannot make up for a very large one.  Here every other open chance
    moves a little, again keeping the expected words and documents.
    """
    size, chance = np.array(sizes, dtype=float), np.array(chances, dtype=float)
    for large in np.flatnonzero(size > size.sum() / 50):
        for _ in range(50):
            others = np.flatnonzero((chance > 0) & (chance < 1))
            others = others[others != large]
            if not 0 < chance[large] < 1 or len(np.unique(size[others])) < 2:
                break
            rows = np.stack([np.ones(len(others)), size[others]])
            room = chance[others] * (1 - chance[others])
            step = np.zeros(len(size))
            step[others] = -room * (rows.T @ np.linalg.solve((rows * room) @ rows.T, [1.0, size[large]]))
            step[large] = 1.0
            moving = step != 0
            rise = np.where(step > 0, 1 - chance, chance)[moving] / np.abs(step[moving])
            fall = np.where(step > 0, chance, 1 - chance)[moving] / np.abs(step[moving])
            up, down = rise.min(), fall.min()
            chance = np.clip(chance + (up if rng.random() * (up + down) < down else -down) * step, 0, 1)
            chance[chance < 1e-9] = 0
            chance[chance > 1 - 1e-9] = 1
    return chance.tolist()


def landing(sizes: list[float], chances: list[float]) -> list[float]:
    """Round the last few chances so that the words taken stay closest to those expected."""
    open_ = np.array([i for i, p in enumerate(chances) if 0 < p < 1], dtype=int)
    landed = np.array(chances, dtype=float)
    if len(open_):
        ways = np.array(list(itertools.product((0.0, 1.0), repeat=len(open_))))
        size = np.array(sizes, dtype=float)[open_]
        words = np.abs(ways @ size - landed[open_] @ size)
        rows = np.abs(ways.sum(axis=1) - landed[open_].sum())
        landed[open_] = ways[np.lexsort((rows, words))[0]]
    return landed.tolist()


def move_blocks(units: DataFrame, per_block: int, last: bool, seed: int) -> DataFrame:
    """One round of flights, in blocks of about ``per_block`` units of one source; the last one lands."""
    block = F.lit(0) if last else F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.ceil(F.col("_open") / per_block))
    columns = units.columns

    def decide(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["weight", "doc_id", "size"], ascending=[False, True, True], kind="stable")
        sizes = rows["weight"].astype(float).tolist()
        rng = random.Random(f"{seed} {key}")
        chances = flight(sizes, settle_large(sizes, rows["chance"].tolist(), rng), rng, LANDING if last else 0)
        return rows.assign(chance=landing(sizes, chances) if last else chances)[columns]

    return units.withColumn("_block", block).groupBy("source", "_block").applyInPandas(decide, units.schema)


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0, seed: int = 1) -> DataFrame:
    """Every document's ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` to take."""
    sized = saved(
        docs.select("source", "doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_open"))
    targets = saved(source_targets(sources, weights, share), "targets")
    most = targets.agg(F.max("_open")).first()[0] or 0

    def with_targets(rows: DataFrame) -> DataFrame:
        t = targets.withColumnRenamed("source", "_of")
        return rows.join(t, F.col("source").eqNullSafe(F.col("_of"))).drop("_of")

    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = with_targets(sized.groupBy(*UNIT).agg(F.count("*").alias("_rows"))).select(
        *UNIT, (F.col("size") * F.col("_rows")).alias("weight"), "_open",
        F.floor(copies + 1e-9).alias("whole"), F.greatest(F.lit(0.0), copies - F.floor(copies + 1e-9)).alias("chance"),
    )
    decided = []
    for turn in range(99):
        last = most <= BLOCK
        moved = saved(move_blocks(units, BLOCK, last, seed + turn), "moved")
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided.append(moved.where(~is_open))
        if last:
            break
        blocks = math.ceil(most / BLOCK)
        units = moved.where(is_open).withColumn("_open", 2 * F.ceil(F.col("_open") / BLOCK))
        most = 2 * blocks
    taken = decided[0]
    for more in decided[1:]:
        taken = taken.unionByName(more)
    taken = taken.select(*[F.col(c).alias(f"_{c}") for c in UNIT], (F.col("whole") + F.col("chance").cast("long")).alias("copies"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in UNIT]
    return with_targets(sized.join(taken, same)).select("doc_id", "source", "size", "source_size", "target", "copies")


def take_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0, seed: int = 1) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    plan = mix(docs, weights, share, seed).groupBy("doc_id", "source", "size").agg(F.max("copies").alias("copies"))
    plan = plan.select(*[F.col(c).alias(f"_mix_{c}") for c in (*UNIT, "copies")])
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    same = [F.col(c).eqNullSafe(F.col(f"_mix_{c}")) for c in ("source", "doc_id")]
    joined = docs.join(plan.where("_mix_copies > 0"), [*same, size == F.col("_mix_size")])
    copies = F.explode(F.array_repeat(F.lit(0), F.col("_mix_copies").cast("int")))
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], copies.alias("_mix_copy")).drop("_mix_copy")
