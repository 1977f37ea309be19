"""A bit map of bounded size that tells tasks which values cannot be in a table.

Values that pass may still be absent, so a join decides; but most absent values never reach the
shuffle.  The map has the same size however long the table is: a very long one lets more through,
and results do not change.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def bit_map(df: DataFrame, column: str) -> np.ndarray:
    """The map of a column of hashes, 8 MB."""
    place = F.col(column).bitwiseAND(BITS - 1)
    words = df.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))")).alias("bits")
    )
    found = words.toArrow()  # at most BITS / 64 rows
    bits = np.zeros(BITS // 64, dtype=np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def may_hold(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the unsigned hashes may be in the column."""
    place = values & np.uint64(BITS - 1)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1
