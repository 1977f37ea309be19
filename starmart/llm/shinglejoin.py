"""Exact similarity join of documents on their word n-grams, by partitions of the universe.

Two documents link when the Jaccard similarity of their n-gram sets reaches a threshold.  Then the
sets differ in few elements, at most ``H`` for sets of their sizes.  All possible n-grams are dealt
by hash into more than ``H`` segments, so in some segments the two sets agree exactly.  Each set is
indexed by what it holds in each segment, and linked sets meet under several of these keys.

- Sizes fall into bands, each with its own number of segments; a set is also indexed for the band
  below if it can have partners there.
- A segment may also be indexed with every set that one deletion gives.  It then counts double, so
  fewer and larger segments do.  ``allocate`` weighs the keys this costs against the chance
  encounters it saves, for each band.
- Larger bands have spare segments, so linked sets share several keys, and pairs that share too few
  are passed over without a look at the sets.

Candidates are verified on the whole sets.  Documents with equal sets are one node.  Nodes are
first compared with one pivot under each key, which joins large groups of near copies in linear
work; after that only pairs from different components are compared.  So no link between components
is lost.

Under a key that very many sets have, pairs are not listed even then, since the members of a group
may all resemble each other just less than the threshold asks.  There, each set is described by how
it differs from the group's usual elements (``crowded_links``).  Most differences are a set's own, and
two sets that differ much from the rest can only link if they share many of them.

Defined cases: texts without words, and null texts, have an empty set and link with nothing; a text
with fewer words than an n-gram has its whole sequence as one element.  Repeated rows and repeated
ids are kept, an empty table gives an empty result, and other columns are ignored.  Sets are told
apart by 64-bit digests.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.bitfilter import bit_map, may_hold
from starmart.llm.components import components
from starmart.llm.setpairs import similar_pairs, with_sets
from starmart.llm.storage import free_names, saved
from starmart.llm.words import hashed_words, mixed

WORDS, PERCENT = 5, 80
#: Each band reaches to this many times its smallest size.
BAND = 1.3
#: Price of a segment with at most one element, in keys.
WEAK_PRICE = 15
#: Share of segments that are spare from this size on.
SPARE, SPARE_FROM = 0.15, 64
#: A key is common when more sets than this have it.
COMMON = 30
#: Keys that a set shares with a pivot before the two are compared in the first round.
PIVOT_KEYS = 3
#: About how many members of a crowded group tell its usual elements.
ASKED = 32
#: Elements of a block of sets that are compared together, what each set counts beside its own, and columns of one product.
BLOCK_WEIGHT, SET_WEIGHT, ELEMENTS_AT_ONCE = 1 << 17, 64, 1024
#: Bits for the spare keys of a set beside its band.
ROOM = (1 << 20) - 1

GOLD = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, n: int) -> np.ndarray:
    """The distinct n-grams of a text as sorted 64-bit numbers."""
    words = hashed_words((text or "").encode())
    if not len(words):
        return words
    width = min(n, len(words))
    grams = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        grams = grams * GOLD + words[k : k + len(grams)]
    return np.unique(mixed(grams))


def digest(elements: np.ndarray) -> np.uint64:
    return mixed(mixed(elements ^ GOLD).sum(dtype=np.uint64)[None] + np.uint64(len(elements)))[0]


def allocate(top: int, percent: int) -> tuple[int, int, int]:
    """Segments of a band up to size ``top``: all, those with deletions, and spare ones.

    A set of at most ``top`` elements and a larger partner differ in at most ``top * (1 - t) / t``.
    """
    differ = top * (100 - percent) // percent
    if top >= SPARE_FROM:
        spare = math.ceil(SPARE * (differ + 1))
        return differ + 1 + spare, 0, spare
    choices = []
    for double in range((differ + 1) // 2 + 1):
        segments = differ + 1 - double
        held = top / segments
        weak = segments * math.exp(-held) * (1 + held)
        choices.append((segments - double + double * (1 + held) + WEAK_PRICE * weak, segments, double))
    return (*min(choices)[1:], 0)


class SegmentIndex:
    """Index keys of sets, for one threshold."""

    def __init__(self, percent: int):
        self.percent = percent
        self.tops = [1]
        self.plans: dict[int, tuple[int, int, int]] = {}

    def band_of(self, size: int) -> int:
        """The band of a size; each band reaches to ``BAND`` times the end of the one before."""
        while self.tops[-1] < size:
            self.tops.append(max(self.tops[-1] + 1, int(self.tops[-1] * BAND)))
        return bisect_left(self.tops, size)

    def keys(self, elements: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """For each band that holds sizes of possible smaller partners: its number, spare keys, and the keys.

        Empty segments have no key, so they use up spare ones.  Only sets with more empty segments
        than spare ones index them too; two such sets could have nothing else in common.
        """
        size = len(elements)
        values = mixed(elements ^ GOLD)
        totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        for band in range(self.band_of(-(-size * self.percent // 100)), self.band_of(size) + 1):
            if band not in self.plans:
                self.plans[band] = allocate(self.tops[band], self.percent)
            segments, double, spare = self.plans[band]
            if segments == 1 and not double:
                continue  # only equal sets link, and these are one node already
            place = ((elements >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
            edges = np.searchsorted(place, np.arange(segments + 1, dtype=np.uint64))
            sums = totals[edges[1:]] - totals[edges[:-1]]
            names = mixed(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32))
            full = np.diff(edges) > 0
            room = spare - int(segments - full.sum())
            keys = [mixed(sums + names)[full] if room >= 0 and not double else mixed(sums + names)]
            for k in range(double):
                keys.append(mixed(sums[k] - values[edges[k] : edges[k + 1]] + names[k]))
            yield band, max(room, 0), np.concatenate(keys)


def for_texts(docs: DataFrame, n: int, schema: str, rows_of, among: np.ndarray | None = None) -> DataFrame:
    """Run ``rows_of(doc_id, set, seen)``, which gives columns of arrays or None, over all documents.

    ``among`` is a bit map of hashed ids of the documents to read, if not all.
    """
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            if among is not None:
                batch = batch.filter(pa.array(may_hold(among, batch.column(2).to_numpy().view(np.uint64))))
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [rows_of(i.as_py(), shingles(t.as_py(), n), seen) for i, t in zip(*part.columns[:2])]
                found = [f for f in found if f is not None]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*found)], names=names)

    doc_id = F.col("doc_id").cast("long")
    return docs.select(doc_id.alias("doc_id"), F.col("text").cast("string").alias("text"), F.xxhash64(doc_id)).mapInArrow(run, schema)


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def membership(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and the digest of each document's set, null for an empty one."""

    def row(doc_id: int | None, elements: np.ndarray, _: set) -> tuple:
        own = signed(np.array([digest(elements)])) if len(elements) else pa.array([None], pa.int64())
        return pa.array([doc_id], pa.int64()), pa.array([len(elements)]), own

    return for_texts(docs, n, "doc_id long, n_shingles long, set_id long", row)


def keys_of(docs: DataFrame, n: int, percent: int, among: np.ndarray | None = None) -> DataFrame:
    """Index keys of all sets, once per task for equal sets; ``among`` is a bit map of keys to keep."""

    index = SegmentIndex(percent)

    def rows(_: int | None, elements: np.ndarray, seen: set) -> tuple | None:
        own = int(digest(elements))
        if not len(elements) or own in seen:
            return None
        seen.add(own)
        found = []
        for band, room, keys in index.keys(elements):
            if among is not None:
                keys = keys[may_hold(among, keys)]
            found.append((keys, np.full(len(keys), band << 20 | room, dtype=np.int64)))
        if not found:
            return None
        keys, meta = (np.concatenate(c) for c in zip(*found))
        owner = np.full(len(keys), own, dtype=np.uint64)
        return signed(keys), signed(owner), pa.array(np.full(len(keys), len(elements))), pa.array(meta)

    if among is None:
        def only_keys(doc_id: int | None, elements: np.ndarray, seen: set) -> tuple | None:
            found = rows(doc_id, elements, seen)
            return found and found[:2]

        return for_texts(docs, n, "key long, set_id long", only_keys)
    return for_texts(docs, n, "key long, set_id long, size long, meta long", rows)


def set_reader(docs: DataFrame, members: DataFrame, n: int) -> Callable[[DataFrame], DataFrame]:
    """A function that gives the whole sets of digests, each read from one document only."""

    def sets_of(ids: DataFrame) -> DataFrame:
        wanted = bit_map(ids, "set_id")
        holders = members.join(ids, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
        holders = bit_map(holders.select(F.xxhash64("doc_id").alias("holder")), "holder")

        def row(_: int | None, elements: np.ndarray, seen: set) -> tuple | None:
            own = digest(elements)
            if not len(elements) or int(own) in seen or not may_hold(wanted, np.array([own]))[0]:
                return None
            seen.add(int(own))
            offsets = pa.array([0, len(elements)], pa.int32())
            return signed(np.array([own])), pa.ListArray.from_arrays(offsets, signed(elements))

        return for_texts(docs, n, "set_id long, elements array<long>", row, holders)

    return sets_of


def differences(a: str, b: str) -> Column:
    return F.concat(F.array_except(a, b), F.array_except(b, a))


def shared_counts(a: pa.ListArray, b: pa.ListArray) -> np.ndarray:
    """How many elements each list of ``a`` shares with each of ``b``."""
    rows = [np.repeat(np.arange(len(x)), x.value_lengths().to_numpy()) for x in (a, b)]
    values = [x.flatten().to_numpy() for x in (a, b)]
    both = np.intersect1d(*values)
    shared = np.zeros((len(a), len(b)), dtype=np.float32)
    for start in range(0, len(both), ELEMENTS_AT_ONCE):
        part = both[start : start + ELEMENTS_AT_ONCE]
        sides = []
        for x, row, value in zip((a, b), rows, values):
            at = np.minimum(np.searchsorted(part, value), len(part) - 1)
            held = part[at] == value
            side = np.zeros((len(x), len(part)), dtype=np.float32)
            side[row[held], at[held]] = 1
            sides.append(side)
        shared += sides[0] @ sides[1].T
    return shared


def linked_groups(batches: Iterator[pa.RecordBatch], price: int) -> Iterator[pa.RecordBatch]:
    """Pairs of components with a link between two members, where each shared difference makes up for ``price`` of missing slack."""
    for batch in batches:
        for row in range(batch.num_rows):
            (in_a, slack_a, a), (in_b, slack_b, b) = ([column[row].values.field(f) for f in range(3)] for column in batch.columns)
            room = slack_a.to_numpy()[:, None] + slack_b.to_numpy()[None, :] + price * shared_counts(a, b).astype(np.int64)
            i, j = np.nonzero((room >= 0) & (in_a.to_numpy()[:, None] != in_b.to_numpy()[None, :]))
            ends = np.unique(np.stack([in_a.to_numpy()[i], in_b.to_numpy()[j]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], names=["a", "b"])


def crowded_links(apart: DataFrame, percent: int) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Links within groups around a pivot, without listing their pairs.

    ``apart`` has a ``pivot``, a ``set_id``, its ``size``, and in ``differs`` the elements that only one of
    the two has.  Elements by which most of a group differs from its pivot are the pivot's own fault,
    so they are turned round: ``differs`` then tells a set from the group's usual elements.

    Two sets link if they differ in no more than ``(100 - percent) / (100 + percent)`` of their sizes
    together.  ``slack`` is what a set leaves of its part.  If two sets have enough of it together, each
    also has with the set that has most, so links with that one, which are returned first, connect
    them all.  Any other two sets that link share differences, the more the less slack they have.  The
    function returned next finds these, for given components: members outside the group's largest
    component are compared with all members, block by block.
    """

    def usual_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lists in batch.column(1):
                elements, counts = np.unique(lists.values.flatten().to_numpy(), return_counts=True)
                found.append(elements[2 * counts > len(lists)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["pivot", "usual"])

    # which elements are turned round changes the work, never the links, so some members of each group tell enough
    members = saved(apart.groupBy("pivot").agg(F.count("*").alias("members")), "crowded-groups")
    asked = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("members") / ASKED)) == 0
    lists = apart.join(members, "pivot").where(asked).groupBy("pivot").agg(F.collect_list("differs").alias("lists"))
    usual = saved(lists.mapInArrow(usual_elements, "pivot long, usual array<long>"), "usual-differences")
    apart = apart.join(usual, "pivot", "left").withColumn("usual", F.coalesce("usual", F.expr("array()").cast("array<long>")))
    apart = apart.withColumn("differs", differences("differs", "usual"))
    slack = (100 - percent) * F.col("size") - (100 + percent) * F.size("differs")
    apart = saved(apart.select("pivot", "set_id", "differs", slack.cast("long").alias("slack")), "differences")
    best = saved(apart.groupBy("pivot").agg(F.max(F.struct("slack", "set_id")).alias("best")), "most-slack")
    near = apart.join(best, "pivot").where(F.col("slack") + F.col("best.slack") >= 0)
    near = saved(near.select(F.col("set_id").alias("a"), F.col("best.set_id").alias("b")).where("a != b"), "links-by-slack")

    def others(groups: DataFrame) -> DataFrame:
        sets = apart.join(groups, "set_id", "left").withColumn("group", F.coalesce("component", "set_id"))
        weights = sets.withColumn("weight", F.size("differs") + SET_WEIGHT).groupBy("pivot", "group").agg(F.sum("weight").alias("weight"))
        weights = weights.groupBy("pivot").agg(F.max_by("group", F.struct("weight", "group")).alias("main"), F.max("weight").alias("of_main"), F.sum("weight").alias("of_all"))
        sets = saved(sets.join(weights.where("of_all > of_main"), "pivot"), "open-differences")
        block = lambda weight: F.pmod(F.xxhash64("set_id"), F.ceil(weight / BLOCK_WEIGHT)).alias("block")
        member = F.collect_list(F.struct("group", "slack", "differs"))
        queries = sets.where("group != main").groupBy("pivot", block(F.col("of_all") - F.col("of_main"))).agg(member.alias("some"))
        everyone = sets.groupBy("pivot", block(F.col("of_all"))).agg(member.alias("all"))
        pairs = queries.join(everyone, "pivot").select("some", "all")
        return saved(pairs.mapInArrow(lambda batches: linked_groups(batches, 2 * (100 + percent)), "a long, b long").distinct(), "links-by-differences")

    return near, others


def link_sets(docs: DataFrame, members: DataFrame, n: int, percent: int) -> DataFrame:
    """Links between digests of similar sets, enough to connect every component."""
    counted = keys_of(docs, n, percent).groupBy("key").agg(
        F.count("*").alias("sets"), F.min("set_id").alias("pivot"), F.max("set_id").alias("_last")
    )
    repeated = saved(counted.where("pivot != _last").drop("_last"), "repeated-keys")
    held = keys_of(docs, n, percent, bit_map(repeated, "key")).distinct()
    meeting = saved(held.join(repeated, "key").withColumn("crowded", F.col("sets") > COMMON), "meeting-sets")
    sets_of = set_reader(docs, members, n)

    # every set is compared with the pivots of its keys; under crowded keys, without exception
    alike = lambda a, b: F.least(a, b) * 100 >= F.greatest(a, b) * percent
    room = F.col("meta").bitwiseAND(ROOM)
    to_pivot = meeting.where("set_id != pivot").groupBy("pivot", "set_id", "meta").agg(F.count("*").alias("shared"), F.max("crowded").alias("crowded"))
    to_pivot = to_pivot.where(F.col("crowded") | (F.col("shared") >= F.least(F.lit(PIVOT_KEYS), room + 1)))
    to_pivot = to_pivot.groupBy(F.col("pivot").alias("a"), F.col("set_id").alias("b")).agg(F.max("crowded").alias("crowded"))
    compared = with_sets(to_pivot, sets_of).select("a", "b", "crowded", F.size("of_a").alias("size_a"), F.size("of_b").alias("size_b"), differences("of_a", "of_b").alias("differs"))
    enough = (100 - percent) * (F.col("size_a") + F.col("size_b")) >= (100 + percent) * F.size("differs")
    compared = saved(compared.select("*", enough.alias("linked")).where("crowded or linked"), "compared-with-pivots")
    links = compared.where("linked").select("a", "b")
    apart = compared.where("crowded").select(F.col("a").alias("pivot"), F.col("b").alias("set_id"), F.col("size_b").alias("size"), "differs")
    pivots = compared.where("crowded").select(F.col("a").alias("pivot"), F.col("a").alias("set_id"), F.col("size_a").alias("size"), F.expr("array()").cast("array<long>")).dropDuplicates(["pivot"])
    near, others = crowded_links(apart.union(pivots), percent)
    links = links.union(near)
    groups = components(links).withColumnRenamed("id", "set_id")
    links = saved(links.union(others(groups)), "links-under-crowded-keys")

    # pairs that meet under no crowded key
    groups = components(links).withColumnRenamed("id", "set_id")
    open_ = meeting.where("not crowded").join(groups, "set_id", "left").select(
        "key", "set_id", "size", F.shiftright("meta", 20).alias("band"), F.coalesce("component", "set_id").alias("group"), (1 + room).alias("needed")
    )
    open_ = saved(open_, "open-keys")
    across = open_.groupBy("key").agg(F.min("group").alias("_low"), F.max("group").alias("_high")).where("_low != _high")
    open_ = saved(open_.join(across.select("key"), "key"), "keys-across-groups")
    a, b = (open_.select("key", "band", *[F.col(c).alias(f"{c}_{x}") for c in ("set_id", "size", "group", "needed")]) for x in "ab")
    pairs = a.join(b, ["key", "band"]).where((F.col("set_id_a") < F.col("set_id_b")) & (F.col("group_a") != F.col("group_b")) & alike(F.col("size_a"), F.col("size_b")))
    pairs = pairs.groupBy(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b"), "band").agg(
        F.count("*").alias("shared"), F.min(F.least("needed_a", "needed_b")).alias("needed")
    )
    return links.union(similar_pairs(pairs.where("shared >= needed").select("a", "b").distinct(), sets_of, percent))


def grouped(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The members with ``_group``, equal for all sets that links connect and null for empty sets."""
    members = saved(membership(docs, n), "members")
    groups = components(link_sets(docs, members, n, percent)).withColumnRenamed("id", "set_id")
    return saved(members.join(groups, "set_id", "left").withColumn("_group", F.coalesce("component", "set_id")), "grouped")


def near_copies(docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Every document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id its links lead to."""
    joined = grouped(docs, n, percent)
    smallest = joined.where("_group is not null").groupBy("_group").agg(F.min("doc_id").alias("_smallest"))
    return joined.join(smallest, "_group", "left").select(
        "doc_id", "n_shingles", F.coalesce("_smallest", "doc_id").alias("component_id")
    )


def with_set_id(docs: DataFrame, n: int, name: str) -> DataFrame:
    """``docs`` with the digest of each document's set as ``name``, null for an empty one."""
    names = [*docs.columns, name]
    at = names.index("text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingles(text.as_py(), n) for text in batch.column(at))
            own = pa.array([int(digest(e).view(np.int64)) if len(e) else None for e in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, own], names=names)

    return docs.mapInArrow(rows, T.StructType([*docs.schema.fields, T.StructField(name, T.LongType())]))


def keep_first(docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row of ``docs`` for every component, with its smallest id.

    Rows are told apart by id and set together, so different texts stay even if their ids are null
    or repeated.  Of texts without words, only rows that repeat both id and text are dropped.
    """
    sets = grouped(docs, n, percent).groupBy("_group", "doc_id", "set_id").agg(F.count("*").alias("_rows"))
    row = F.struct(F.col("doc_id").isNull().alias("_no_id"), F.col("doc_id").alias("_first"), F.col("set_id").alias("_own"), "_rows")
    first = sets.where("_group is not null").groupBy("_group").agg(F.min(row).alias("row"))
    first = saved(first.select("row").union(sets.where("_group is null").select(row)).select("row.*"), "first-rows")
    own, wordless = free_names(docs, "_set", "_wordless")
    marked = with_set_id(docs, n, own)
    same = marked["doc_id"].cast("long").eqNullSafe(first["_first"]) & marked[own].eqNullSafe(first["_own"])
    kept = marked.join(first, same, "left_semi")
    if first.where("_rows > 1").isEmpty():
        return kept.drop(own)
    kept = kept.withColumn(wordless, F.when(F.col(own).isNull(), F.xxhash64("text")))
    return kept.dropDuplicates(["doc_id", own, wordless]).drop(own, wordless)
