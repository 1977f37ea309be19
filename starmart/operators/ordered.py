"""Per-key ordered scans that stay parallel when one key holds a large share of the rows.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to one task.  Here
rows are ranked inside (key, slice) groups instead, where ``slice`` is a coarse, ordered
bucket of the sort column (an hour of event time, a block of positions).  Only one summary row
per (key, slice) then travels through a per-key window to hand the last value of each slice to
the next non-empty one.  A hot key is therefore spread over as many tasks as it has slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    slice_of: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row of the key.

    ``order`` must be a total order within a key (ties are the caller's to break), its
    columns must be non-null, and ``slice_of`` must never decrease along it.  The first row of a
    key gets nulls.  Key columns must be non-null.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    sliced = df.withColumn("_slice", slice_of)
    w = Window.partitionBy(*keys, "_slice").orderBy(*order)
    local = sliced.select(
        "*",
        F.lag(F.lit(1)).over(w).isNull().alias("_first"),
        *[F.lag(c).over(w).alias(f"_lp_{c}") for c in carry],
    )
    last = sliced.groupBy(*keys, "_slice").agg(
        F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_c_{c}") for c in carry])).alias("_last")
    )
    ws = Window.partitionBy(*keys).orderBy("_slice")
    handed = last.select(*keys, "_slice", F.lag("_last").over(ws).alias("_prev_last"))
    out = local.join(handed, on=[*keys, "_slice"], how="left")
    return out.select(
        *[F.col(c) for c in df.columns],
        *[
            F.when(F.col("_first"), F.col(f"_prev_last._c_{c}")).otherwise(F.col(f"_lp_{c}")).alias(prefix + c)
            for c in carry
        ],
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    slice_of: Column,
    name: str,
    exclusive: bool = False,
) -> DataFrame:
    """Add ``name``: the greatest non-null ``value`` on this or any earlier row of the key
    (only earlier rows with ``exclusive``).

    Used to carry the start of the current session forward to every event of the session.
    Same requirements on ``order`` and ``slice_of`` as :func:`with_previous`.
    """
    keys, order = list(keys), list(order)
    sliced = df.withColumn("_slice", slice_of)
    last = -1 if exclusive else 0
    w = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    local = sliced.withColumn("_lmax", F.max(value).over(w))
    per_slice = sliced.groupBy(*keys, "_slice").agg(F.max(value).alias("_smax"))
    ws = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = per_slice.select(*keys, "_slice", F.max("_smax").over(ws).alias("_bmax"))
    out = local.join(before, on=[*keys, "_slice"], how="left")
    return out.select(
        *[F.col(c) for c in df.columns],
        F.greatest(F.col("_lmax"), F.col("_bmax")).alias(name),
    )
