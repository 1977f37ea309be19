"""Groups whose members are compared with each other, cut into blocks of bounded size.

Rows are dealt by key into buckets of about ``MEMBERS`` rows, so small groups share a bucket and
fill the machine words of a comparison.  A bucket with far more rows, because of one very common
key, is cut into several blocks; comparing every pair of its blocks then covers all its pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import saved

MEMBERS = 2048


def in_blocks(
    rows: DataFrame, key: Sequence[str], member: Sequence[str], weight: Column | None = None, apart: Sequence[str] = ()
) -> DataFrame:
    """``bucket``, ``block``, ``blocks`` (of that bucket) and ``members``, an array of structs.

    Rows with equal ``key`` share a bucket.  ``weight``, 1 by default, is what a row counts
    towards ``MEMBERS``.  Rows that differ in the columns ``apart`` are dealt on their own.
    """
    weight = F.lit(1.0) if weight is None else weight
    total = rows.agg(F.sum(weight)).first()[0] or 0
    spread = max(1, int(total // MEMBERS))
    rows = rows.select(F.pmod(F.xxhash64(*key), F.lit(spread)).alias("bucket"), *apart, F.struct(*member).alias("member"), weight.alias("weight"))
    sums = rows.groupBy("bucket", *apart).agg(F.ceil(F.sum("weight") / MEMBERS).alias("blocks"))
    large = saved(sums.where("blocks > 2"), "large-buckets")
    blocks = F.coalesce("blocks", F.lit(1))
    # the bucket takes part in the hash, so that two rows are not parted in every bucket they share
    block = F.pmod(F.xxhash64("bucket", "member"), blocks).alias("block")
    dealt = rows.join(large, ["bucket", *apart], "left").select("bucket", *apart, block, blocks.alias("blocks"), "member")
    return dealt.groupBy("bucket", *apart, "block", "blocks").agg(F.collect_list("member").alias("members"))
