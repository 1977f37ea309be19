"""Sharding through fixed virtual slots.

Each record hashes into one of a few thousand slots.  Slots, not records, belong to shards: the
slot-to-shard map is a small versioned table, balanced by the bytes in each slot and edited when
shards are added, so only the records of moved slots change place.

Defined cases: a null text has no bytes, a null id hashes like a value, and records that agree in
id and text share a slot.  An empty table gives an empty result.  All work is built from DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLOTS = 4096


def slot_of(*keys: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slot: str, size: str) -> DataFrame:
    """Bytes and rows of each slot that holds any."""
    return records.groupBy(F.col(slot).alias("slot")).agg(F.sum(size).alias("bytes"), F.count("*").alias("rows"))


def balanced_map(sizes: DataFrame, shards: int) -> DataFrame:
    """Version 1 of the map: slots go, largest first, to the shard with the fewest bytes so far.

    The fold runs over one row per slot, so its work is bounded by the number of slots.
    """
    slots = F.reverse(F.array_sort(F.collect_list(F.struct("bytes", "slot", "rows"))))

    def place(state: Column, slot: Column) -> Column:
        shard = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        loads = F.transform(state["loads"], lambda load, i: load + F.when(i == shard, slot["bytes"]).otherwise(0))
        return F.struct(loads.alias("loads"), F.concat(state["shards"], F.array(shard)).alias("shards"))

    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast("array<int>").alias("shards")
    )
    placed = sizes.agg(slots.alias("slots")).select(
        "slots", F.aggregate("slots", start, place, lambda state: state["shards"]).alias("shards")
    )
    return placed.select(F.explode(F.arrays_zip("slots", "shards")).alias("z")).select(
        F.lit(1).alias("version"), "z.slots.slot", F.col("z.shards").alias("shard"), "z.slots.bytes", "z.slots.rows"
    )


def add_shard(slot_map: DataFrame) -> DataFrame:
    """The next version of the map with one more shard, which takes slots from all the others.

    Every other slot stays where it is.  Each old shard keeps slots up to the new mean size.
    """
    everywhere = Window.partitionBy()
    in_order = Window.partitionBy("shard").orderBy("bytes", "slot")
    shards = F.max("shard").over(everywhere) + 1
    mean = F.sum("bytes").over(everywhere) / (shards + 1)
    moved = F.sum("bytes").over(in_order) > mean
    return slot_map.select(
        (F.col("version") + 1).alias("version"), "slot", F.when(moved, shards).otherwise(F.col("shard")).alias("shard"),
        "bytes", "rows",
    )


def place_records(records: DataFrame, slot: str, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``position``, the record's place in its shard, counted from 0 without gaps.

    Positions are numbered within each slot and moved on by the rows of the slots before it in
    the shard, so no task sees more than one slot's records in order.
    """
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.select(
        F.col("slot").alias(slot), "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_start")
    )
    numbered = records.withColumn("_n", F.row_number().over(Window.partitionBy(slot).orderBy(*order)))
    joined = numbered.join(F.broadcast(starts), slot)  # one row per slot
    return joined.withColumn("position", F.col("_start") + F.col("_n") - 1).drop("_start", "_n")
