"""Near copies by SimHash fingerprints, compared many at a time on vertical bit planes.

A fingerprint has a bit set if more than half of the hashes of the text's word n-grams have it.
Two documents link when their fingerprints differ in few bits, and groups follow links.

Two fingerprints that differ in at most ``r`` of ``r + 2`` bands of bits agree in two bands, so
they meet in a bucket for that pair of bands.  A bucket stores its fingerprints vertically: one
row of machine words for each bit position.  One operation then compares that bit for 64
fingerprints, carry-save counters add up the differences, and a query leaves the comparison as
soon as all its counters have passed the radius.

Equal fingerprints are one node.  A bucket that one dense group fills is compared block by block.
Most of it is then one component, and only members of other components are compared with all of
its blocks, which misses no link between components.

Defined cases: null texts and texts without words have fingerprint zero and link like any other; a
text with fewer words than an n-gram has its whole sequence as one.  Repeated rows and ids are
kept, an empty table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.blocks import MEMBERS, in_blocks
from starmart.llm.components import components
from starmart.llm.storage import saved
from starmart.llm.words import TO_LOWER

WORDS, RADIUS = 3, 3
SEED = 42
ALL = np.uint64(2**64 - 1)
#: Planes between two looks at which comparisons are settled.
PLANES = 8


def fingerprint(text: bytes | None, n: int) -> int:
    """Bits that more than half of the n-grams' hashes have; words are parted by ASCII white space, A-Z in lower case."""
    words = (text or b"").translate(TO_LOWER).split()
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts, ends = np.concatenate([[0], ends[:-1]]), ends - 1
    width = min(n, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[s:e], SEED) for s, e in spans), np.uint64, len(words) - width + 1)
    counts = sum(
        np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        for i in range(0, len(hashes), 65536)
    )
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, n: int = WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint``, a signed 64-bit number, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), n) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


def planes(values: np.ndarray) -> np.ndarray:
    """Row ``p`` holds bit ``p`` of all values, 64 of them in each machine word."""
    full = np.zeros(-(-len(values) // 64) * 64, dtype=np.uint64)
    full[: len(values)] = values
    bits = np.unpackbits(full.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def close_pairs(queries: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of every query and value that differ in at most ``radius`` bits, by query."""
    columns = planes(values)
    differs = int(np.bitwise_or.reduce(values ^ values[0]) | np.bitwise_or.reduce(queries ^ values[0]))
    left = np.arange(len(queries))
    shape = len(queries), columns.shape[1]
    over = np.zeros(shape, dtype=np.uint64)
    if len(values) % 64:
        over[:, -1] = ALL << np.uint64(len(values) % 64)
    # the counters start so high that the first difference beyond the radius overflows them
    width = radius.bit_length()
    start = (1 << width) - 1 - radius
    counters = [np.full(shape, ALL if start >> k & 1 else 0, dtype=np.uint64) for k in range(width)]
    compared = [p for p in range(64) if differs >> p & 1]
    for done, p in enumerate(compared, 1):
        carry = columns[p] ^ (np.uint64(0) - (queries[left] >> np.uint64(p) & np.uint64(1)))[:, None]
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        over |= carry
        if done % PLANES == 0:
            open_ = (over != ALL).any(axis=1)
            if not open_.all():
                left, over, counters = left[open_], over[open_], [c[open_] for c in counters]
            if not len(left):
                break
    near = np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little") if len(left) else np.zeros((0, 64), np.uint8)
    query, value = np.nonzero(near)
    return left[query], value


def forest(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever close pairs among the values connect, at most one for each value."""
    query, value = close_pairs(values, values, radius)
    starts = np.searchsorted(query, np.arange(len(values)))  # every value is close to itself
    label = np.arange(len(values))
    while True:
        lower = np.minimum.reduceat(label[value], starts)
        lower = lower[lower]
        if (lower == label).all():
            moved = label != np.arange(len(values))
            return values[moved], values[label[moved]]
        label = lower


def members(column: pa.ListArray, row: int, field: int) -> np.ndarray:
    return column[row].values.field(field).to_numpy(zero_copy_only=False)


def links_of(found: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], names=["a", "b"])


def close_links(values: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``fingerprint`` values closer than the radius allows."""

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield links_of(forest(members(batch.column(0), row, 0).view(np.uint64), radius))

    edges = [64 * k // (radius + 2) for k in range(radius + 3)]
    bands = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(bands, 2)]
    keys = F.explode(F.array(*[
        F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(m - (m >> 63 << 64)).alias("bits")) for i, m in enumerate(masks)
    ]))
    blocks = saved(in_blocks(values.select("fingerprint", keys.alias("key")), ["key"], ["fingerprint"]), "blocks")
    first = saved(blocks.select("members").mapInArrow(within, "a long, b long").distinct(), "links")
    large = blocks.where("blocks > 1")
    if large.isEmpty():
        return first
    return first.union(across_blocks(large, components(first), radius))


def across_blocks(blocks: DataFrame, groups: DataFrame, radius: int) -> DataFrame:
    """Links between different ``groups`` whose ends are in different blocks of one bucket."""

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                (a, in_a), (b, in_b) = ([members(batch.column(c), row, f) for f in (0, 1)] for c in (0, 1))
                query, value = close_pairs(a.view(np.uint64), b.view(np.uint64), radius)
                new = in_a[query] != in_b[value]
                ends = np.unique(np.stack([in_a[query[new]], in_b[value[new]]]), axis=1)
                yield links_of((ends[0], ends[1]))

    rows = blocks.select("bucket", "block", F.explode("members.fingerprint").alias("fingerprint"))
    rows = rows.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
    rows = saved(rows.withColumn("component", F.coalesce("component", "fingerprint")), "grouped-members")
    sizes = rows.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"), (F.sum("n") - F.max("n")).alias("others"))
    sizes = saved(sizes.where("others > 0"), "mixed-buckets")
    member = F.collect_list(F.struct("fingerprint", "component"))
    rows = rows.join(sizes, "bucket")
    part = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("others") / MEMBERS)).alias("part")
    others = rows.where("component != main").groupBy("bucket", part).agg(member.alias("of_a"))
    everyone = rows.groupBy("bucket", "block").agg(member.alias("of_b"))
    pairs = others.join(everyone, "bucket").select("of_a", "of_b")
    return saved(pairs.mapInArrow(between, "a long, b long").distinct(), "links-across")


def near_copies(docs: DataFrame, n: int = WORDS, radius: int = RADIUS) -> DataFrame:
    """Every document's ``doc_id``, ``fingerprint`` in hexadecimal, and ``component_id``, the smallest id its links lead to."""
    docs = saved(fingerprints(docs, n), "fingerprints")
    values = saved(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = components(close_links(values.select("fingerprint"), radius)).withColumnRenamed("id", "fingerprint")
    linked = values.join(groups, "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    names = values.join(linked.join(smallest, "component").select("fingerprint", "smallest"), "fingerprint", "left")
    names = saved(names.select("fingerprint", F.coalesce("smallest", "first").alias("component_id")), "components")
    return docs.join(names, "fingerprint", "left").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
