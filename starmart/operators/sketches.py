"""Bounded-memory summaries that merge across tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import encode_values
from starmart.session import ensure_checkpoint_dir


def _misra_gries_summary(k: int):
    """A per-task Misra-Gries summary with at most ``k`` counters, for ``mapInPandas``.

    Built inside a function so that Spark ships the code itself to the Python workers, which
    then need nothing but pandas.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        names = pd.DataFrame(columns=["song", "artist"], index=pd.Index([], name="key"))
        seen = 0
        for pdf in batches:
            seen += len(pdf)
            counts = counts.add(pdf["key"].value_counts(), fill_value=0).astype("int64")
            new = pdf.drop_duplicates("key").set_index("key")[["song", "artist"]]
            names = pd.concat([names, new[~new.index.isin(names.index)]])
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
            names = names[names.index.isin(counts.index)]
        rows = names.reindex(counts.index).reset_index()
        rows["key"] = counts.index
        rows["n"] = counts.values
        total = pd.DataFrame({"key": [None], "song": [None], "artist": [None], "n": [seen]})
        yield pd.concat([rows[["key", "song", "artist", "n"]], total], ignore_index=True)

    return summarize


def frequent_pairs(rows: DataFrame, a: str, b: str, share: float, counters: int = 1000) -> DataFrame:
    """(a, b) value pairs holding at least ``share`` of all rows, from one pass over the data.

    Each task keeps a Misra-Gries summary of at most ``counters`` pairs over its Arrow
    batches (memory bounded by the counters and one batch); the summaries are then added up.
    An estimate undercounts a pair by at most total/(counters + 1), so with the default 1000
    counters every pair at or above ``share`` is reported, none below ``share - 0.001`` is,
    and each estimate is within 0.001 of the total.  Null values are values.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    keyed = rows.select(
        encode_values([F.col(a), F.col(b)]).alias("key"), F.col(a).alias("song"), F.col(b).alias("artist")
    )
    summaries = keyed.mapInPandas(
        _misra_gries_summary(counters), "key string, song string, artist string, n long"
    ).checkpoint()  # read twice below, computed once
    total = summaries.where(F.col("key").isNull()).agg(F.sum("n").alias("total")).withColumn("_j", F.lit(1))
    merged = (
        summaries.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.first("song").alias(a), F.first("artist").alias(b), F.sum("n").alias("est"))
        .withColumn("_j", F.lit(1))
    )
    threshold = share - 1.0 / (counters + 1)
    return (
        merged.join(F.broadcast(total), "_j")
        .where(F.col("est") >= F.lit(threshold) * F.col("total"))
        .select(a, b, F.col("est").cast("long").alias("plays_approx"))
    )
