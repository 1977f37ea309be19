"""The tree of all beginnings that conversations share.

A node is one beginning: the first turns of one or more conversations.  Training on the tree
instead of on every conversation reads a shared beginning once.

Identical conversations collapse into one weighted sequence, named after its smallest
conversation, with the list of those that end there.  Sequences that are a proper beginning of
another one are told from the leaves by an anti-join, and the beginnings of the sequences that are
left are added up by weight.  Whatever belongs to a subtree is counted once, on the sequence that
names the node, and then summed from the end of each sequence.

Beginnings are told apart by 128-bit digests that combine the digests of their turns.  So texts
are read once and never shuffled, and many tasks share a long conversation in slices.

Defined cases: a null role or text is empty; null turns come first, equal ones have a fixed
order whatever the order of rows; a conversation without turns belongs to the root alone; repeated rows are turns of their own;
no conversations give no rows, and other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import saved

#: Turns of one conversation that one task orders and adds up.
SLICE = 1024
#: Range of ids whose list is joined before it is hashed.
IDS = 4096
NODE = ["depth", "d1", "d2"]


def running(rows: DataFrame, key: str, place: Column, totals: dict[str, tuple[str, str, Column]]) -> DataFrame:
    """Add totals over this and all earlier places of the key.

    ``totals`` holds, by name, an aggregate, the operator that joins two of its results, and its column.
    A key is read in slices of places, so it spreads over tasks.
    """
    rows = rows.withColumns({"_place": place, "_slice": F.floor(place / SLICE)})
    rows = rows.withColumns({f"_{name}": column for name, (_, _, column) in totals.items()})
    within = Window.partitionBy(key, "_slice").orderBy("_place")
    sums = {name: F.expr(f"{function}(_{name})") for name, (function, _, _) in totals.items()}
    slices = rows.groupBy(key, "_slice").agg(*[total.alias(f"_{name}") for name, total in sums.items()])
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(key, "_slice", *[F.coalesce(total.over(before), F.lit(0)).alias(f"_{name}_before") for name, total in sums.items()])
    rows = rows.withColumns({name: total.over(within) for name, total in sums.items()}).join(slices, [key, "_slice"])
    whole = {name: F.expr(f"{name} {joined} _{name}_before") for name, (_, joined, _) in totals.items()}
    return rows.withColumns(whole).drop(*[c for name in totals for c in (f"_{name}", f"_{name}_before")], "_place", "_slice")


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``depth``, the place from 1 within ``conv_id`` by ``turn``, null first.

    Equal turns follow the other columns.
    """
    others = [c for c in turns.columns if c not in ("conv_id", "turn")]
    rows = turns.withColumn("_slice", F.coalesce(F.floor(F.col("turn") / SLICE), F.lit(-(2**62))))
    sizes = rows.groupBy("conv_id", "_slice").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("conv_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("conv_id", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("conv_id", "_slice").orderBy("turn", *others))
    rows = rows.withColumn("_place", place).join(sizes, ["conv_id", "_slice"])
    return rows.select(*turns.columns, (F.col("_place") + F.col("_before")).alias("depth"))


def hashed_ends(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` for every node in ``ends``, which has one row for each conversation that ends there.

    Ids are joined in ascending ranges first.  Only these texts are read in a row, a few at a time.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*NODE, "ends_sha256"]
        node, state = None, hashlib.sha256()
        for batch in batches:
            found = []
            for *key, text in zip(*(c.to_pylist() for c in batch.columns)):
                if key == node:
                    state.update(b",")
                elif node:
                    found.append([*node, state.hexdigest()])
                if key != node:
                    node, state = key, hashlib.sha256()
                state.update(text.encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=names)
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in [*node, state.hexdigest()]], names=names)

    ranges = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS).alias("_range")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    texts = ranges.select(*NODE, "_range", F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("ids"))
    ordered = texts.repartition(*NODE).sortWithinPartitions(*NODE, "_range").select(*NODE, "ids")
    return ordered.mapInArrow(digests, "depth long, d1 long, d2 long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  ``conversations`` lists every
    ``conv_id``; without it, those in ``turns`` are all.

    ``conv_id`` is the node's smallest conversation and names it together with ``depth``;
    ``parent_conv_id`` is its parent's.  ``n_convs`` conversations begin like this, ``n_children``
    nodes come next, ``n_leaves`` nodes of the subtree have none.  ``saved_tokens`` are the bytes that
    the subtree's turns would repeat.  ``ends_sha256`` is a hash of the conversations that end here.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("h1"), F.xxhash64(text, role).alias("h2"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    placed = [F.xxhash64("depth", h).alias(h) for h in ("h1", "h2")]
    turns = saved(numbered_turns(turns).select("conv_id", "depth", *placed, "bytes"), "turns")
    zero = lambda column: F.coalesce(column, F.lit(0).cast("long")).alias(column)
    whole = turns.groupBy("conv_id").agg(F.count("*").alias("depth"), F.bit_xor("h1").alias("d1"), F.bit_xor("h2").alias("d2"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        whole = ids.join(whole, "conv_id", "left").select("conv_id", *map(zero, NODE))
    whole = saved(whole, "conversations")
    sequences = saved(whole.groupBy(*NODE).agg(F.min("conv_id").alias("sequence"), F.count("*").alias("weight")), "sequences")

    kept = turns.join(sequences.select(F.col("sequence").alias("conv_id"), "weight"), "conv_id").withColumnRenamed("conv_id", "sequence")
    kept = running(kept, "sequence", F.col("depth"), {"d1": ("bit_xor", "^", F.col("h1")), "d2": ("bit_xor", "^", F.col("h2"))})
    parent = [F.expr("d1 ^ h1").alias("p1"), F.expr("d2 ^ h2").alias("p2")]
    none = F.lit(0).cast("long")
    root = sequences.select("sequence", none.alias("depth"), none.alias("d1"), none.alias("d2"), none.alias("p1"), none.alias("p2"), none.alias("bytes"), "weight")
    prefixes = saved(kept.select("sequence", *NODE, *parent, "bytes", "weight").union(root), "beginnings")

    longer = prefixes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("p1").alias("d1"), F.col("p2").alias("d2"))
    leaves = sequences.join(longer.distinct(), NODE, "left_anti").select("sequence", F.lit(1).alias("leaf"))
    nodes = prefixes.join(leaves, "sequence", "left").groupBy(*NODE).agg(
        F.min("sequence").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.min("p1").alias("p1"), F.min("p2").alias("p2"), F.min("bytes").alias("bytes"),
    )
    nodes = saved(nodes, "nodes")

    # a node's own savings lie on the sequence that names it, so a subtree's sequences hold each of them once
    own = nodes.select(F.col("conv_id").alias("sequence"), "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("own"))
    from_end = prefixes.select("sequence", *NODE).join(own, ["sequence", "depth"], "left")
    from_end = running(from_end, "sequence", -F.col("depth"), {"saved": ("sum", "+", F.coalesce("own", none))})
    subtrees = from_end.groupBy(*NODE).agg(F.sum("saved").alias("saved_tokens"))

    above = [(F.col("depth") - 1).alias("depth"), F.col("p1").alias("d1"), F.col("p2").alias("d2")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("d1").alias("p1"), F.col("d2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    ends = hashed_ends(whole)
    found = nodes.join(parents, ["depth", "p1", "p2"], "left").join(subtrees, NODE).join(children, NODE, "left").join(ends, NODE, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", zero("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
