"""Picking one row per key, and numbering and identifying repeated rows.

Picks are aggregates over a struct (``min``/``max`` compare structs field by field), not
ranking windows: Spark then combines rows inside each map task before the shuffle, so a key
that holds a large share of all rows is reduced to one row per task and never lands whole in
one task.  Null-safe orderings are spelled out with ``isNull`` flags so ties and nulls break
the same way on every engine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str], nulls_last_desc: bool) -> list[Column]:
    fields: list[Column] = []
    for i, c in enumerate(order):
        flag = F.col(c).isNotNull() if nulls_last_desc else F.col(c).isNull()
        fields += [flag.alias(f"_n{i}"), F.col(c).alias(f"_o{i}")]
    return fields


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order`` ascending, nulls last.

    ``payload`` columns are returned together from that same row (never mixed across rows).
    """
    payload = list(payload if payload is not None else [c for c in df.columns if c not in keys])
    pick = F.min(F.struct(*_order_struct(order, nulls_last_desc=False), *[F.col(c) for c in payload]))
    return df.groupBy(*keys).agg(pick.alias("_pick")).select(
        *keys, *[F.col(f"_pick.{c}").alias(c) for c in payload]
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order`` descending, nulls last.

    This is "the latest row": with ``order=["ts", ...]`` a null ``ts`` ranks below every value,
    and the remaining ``order`` columns break ties on ``ts``.
    """
    payload = list(payload if payload is not None else [c for c in df.columns if c not in keys])
    pick = F.max(F.struct(*_order_struct(order, nulls_last_desc=True), *[F.col(c) for c in payload]))
    return df.groupBy(*keys).agg(pick.alias("_pick")).select(
        *keys, *[F.col(f"_pick.{c}").alias(c) for c in payload]
    )


def number_copies(df: DataFrame, cols: Sequence[str], chunk: int = 100_000) -> DataFrame:
    """Number identical rows 1..k, the same way on every run, as column ``copy_no``.

    Identical rows are first counted with a partially aggregated ``groupBy``; each distinct row
    and its count are then expanded back into k numbered rows, in place.  Only rows with more than
    ``chunk`` copies move again: their expansion goes in ``chunk``-sized ranges that are spread over
    tasks by a round-robin repartition, so even a row repeated billions of times is rebuilt in
    parallel.  The output is the same multiset of rows as the input.
    """
    cols = list(cols)
    counted = df.groupBy(*[F.col(c) for c in cols]).agg(F.count(F.lit(1)).alias("_k"))
    few = counted.where(F.col("_k") <= chunk).select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_k"))).alias("copy_no"))
    ranges = counted.where(F.col("_k") > chunk).select(
        *cols,
        "_k",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_k") - 1) / chunk).cast("long"))).alias("_r"),
    )
    spread = ranges.hint("rebalance")  # round robin, sized by adaptive execution
    lo = F.col("_r") * chunk + 1
    hi = F.least(F.col("_k"), (F.col("_r") + 1) * chunk)
    return few.unionByName(spread.select(*cols, F.explode(F.sequence(lo, hi)).alias("copy_no")))


def encode_values(cols: Sequence[Column]) -> Column:
    """Unambiguous text of a list of values: ``length:value`` per value, ``~`` for null."""
    parts = [
        F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c.cast("string")), F.lit("~"))
        for c in cols
    ]
    return F.concat_ws("|", *parts)


def with_stable_ids(df: DataFrame, cols: Sequence[str], name: str, chunk: int = 100_000) -> DataFrame:
    """Add a string id that depends only on the row's values and on how often it repeats.

    k identical rows get k distinct ids; reruns, row orders and partitionings give the same
    (row, id) pairs.  The id is the MD5 of the encoded values and the copy number.
    Timestamps are encoded as epoch seconds so the id does not depend on the time zone.
    """
    numbered = number_copies(df, cols, chunk)
    values = []
    for c in cols:
        dtype = dict(df.dtypes)[c]
        values.append(F.unix_seconds(F.col(c)) if dtype == "timestamp" else F.col(c))
    return numbered.select(
        *cols, F.md5(encode_values([*values, F.col("copy_no")])).alias(name)
    )


def with_monotonic_ids(df: DataFrame, name: str) -> DataFrame:
    """Add a bigint id unique within this evaluation (values depend on the partitioning)."""
    return df.withColumn(name, F.monotonically_increasing_id())
