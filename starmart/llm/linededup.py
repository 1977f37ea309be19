"""Removing lines that nearly repeat an earlier line of the corpus.

A line is the set of its words.  It goes when any earlier line, by document id and then by place in
the text, has a Jaccard similarity of at least the threshold.  The join that finds such lines is
exact.  Words are put in order of rarity; two similar lines must share one of their first, rarest
words, so only those are indexed.  Where the shared words stand, and how long the lines are, bounds
what they can still have in common, which settles most pairs without a look at the whole lines.

Each indexed word also carries a signature of its line: 64 bits, each telling whether an odd number of
the line's words fall on it.  Signatures of similar lines differ in few bits.  Long lines carry 256
bits, since 64 would tell little about them.

Equal lines are handled once.  Every line is first compared with the earliest one under each word;
large groups of near copies end there, and only lines still without a match meet all others.

Defined cases: lines without words are always kept, a null text stays null, rows that agree in id
and text are one document, an empty table gives an empty result, and other columns pass through.
Lines are told apart by 64-bit digests of their word sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.bitfilter import bit_map, may_hold
from starmart.llm.setpairs import similar_pairs
from starmart.llm.storage import free_names, saved
from starmart.llm.words import GOLD, TO_LOWER, mixed, placed_words

PERCENT = 80
#: Word counts are kept by hash in so many places; they only decide the order of words.
PLACES = 1 << 20
#: Texts are worked on together up to this size; a longer one on its own.
CHUNK_BYTES = 1 << 20
#: Lines with more words than this have a long signature too.
LONG_LINE = 96
#: The 64-bit signature is the long one's four parts laid over each other; the last three are kept.
SIGNATURES = ("signature", "long_1", "long_2", "long_3")


def row_key() -> Column:
    """Tells documents apart, also those that share an id."""
    return F.xxhash64("doc_id", "text")


def as_bytes() -> Column:
    return F.col("text").cast("string").cast("binary").alias("text")


@dataclass
class Lines:
    """The lines with words of some texts: their text and number in it, digest, and distinct words line after line."""

    texts: np.ndarray
    numbers: np.ndarray
    digests: np.ndarray
    sizes: np.ndarray
    words: np.ndarray

    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes


def chunks(texts: list[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Neighbouring texts of about ``CHUNK_BYTES`` together, with the place of the first."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= CHUNK_BYTES or i == len(texts) - 1:
            yield start, [t or b"" for t in texts[start : i + 1]]
            start, size = i + 1, 0


def lines_of(texts: list[bytes]) -> Lines | None:
    joined = b"\n".join(texts).translate(TO_LOWER)
    words, places = placed_words(joined)
    if not len(words):
        return None
    line = np.searchsorted(np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 10), places)
    order = np.lexsort((words, line))
    words, line = words[order], line[order]
    new_line = np.append(True, line[1:] != line[:-1])
    kept = new_line | np.append(True, words[1:] != words[:-1])
    words, line, starts = words[kept], line[kept], np.flatnonzero(new_line[kept])
    sizes = np.diff(np.append(starts, len(words)))
    sums = np.add.reduceat(mixed(words ^ GOLD), starts)
    ends = np.cumsum([text.count(b"\n") + 1 for text in texts])
    owner = np.searchsorted(ends, line[starts], side="right")
    return Lines(owner, line[starts] - np.append(0, ends)[owner], mixed(mixed(sums) + sizes.astype(np.uint64)), sizes, words)


def word_counts(docs: DataFrame) -> np.ndarray:
    """How often words of each place occur, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(PLACES, dtype=np.int64)
        for batch in batches:
            for _, texts in chunks(batch.column(0).to_pylist()):
                words, _ = placed_words(b"\n".join(texts).translate(TO_LOWER))
                found += np.bincount((words % PLACES).astype(np.int64), minlength=PLACES)
        places = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(found[places])], names=["place", "n"])

    rows = docs.select(as_bytes()).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(PLACES, dtype=np.int64)
    counts[rows["place"].to_numpy()] = rows["n"].to_numpy()
    return np.minimum(counts, 2**31 - 1).astype(np.int32)


def prefix_length(size: np.ndarray, percent: int) -> np.ndarray:
    """How many of its rarest words a line must share one of with any similar line; 0 if only equal lines are similar."""
    least = -(-size * percent // 100)
    return np.where((least == size) & (size * 100 // percent == size), 0, size - least + 1)


def over_lines(docs: DataFrame, schema: str, columns_of, rows: np.ndarray | None = None) -> DataFrame:
    """Run ``columns_of(lines, new, ages)`` over all texts; ``new`` marks lines that the task has not met before.

    ``ages`` are the documents' ids.  ``rows`` is a bit map of the keys of documents to read, if not all.
    """
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            if rows is not None:
                keys = batch.column(1).to_numpy().view(np.uint64)
                batch = batch.filter(pa.array(may_hold(rows, keys)))
            ages = batch.column(2).to_numpy()
            for start, texts in chunks(batch.column(0).to_pylist()):
                if lines := lines_of(texts):
                    new = np.zeros(len(lines.digests), dtype=bool)
                    for i, own in enumerate(lines.digests.tolist()):
                        if own not in seen:
                            new[i] = True
                            seen.add(own)
                    yield pa.RecordBatch.from_arrays(columns_of(lines, new, ages[start:][lines.texts]), names=names)

    age = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    return docs.select(as_bytes(), row_key(), age).mapInArrow(run, schema)


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def rarest_words(docs: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """The indexed words of each line, by half their hash, with what :func:`may_be_similar` asks for.

    Words that occur only once are left out.
    """

    def columns(lines: Lines, new: np.ndarray, ages: np.ndarray) -> list:
        line = np.repeat(np.arange(len(lines.sizes)), lines.sizes)
        often = counts[(lines.words % PLACES).astype(np.int64)]
        order = np.lexsort((often, line))  # equally rare words stay in the order of their hashes
        words, place = lines.words[order], np.arange(len(order)) - lines.starts()[line]
        kept = new[line] & (often[order] > 1) & (place < prefix_length(lines.sizes, percent)[line])
        part, bit = lines.words >> np.uint64(62), np.uint64(1) << ((lines.words >> np.uint64(56)) & np.uint64(63))
        parity = lambda bits: np.bitwise_xor.reduceat(bits, lines.starts())
        line = line[kept]
        short = lines.sizes[line] <= LONG_LINE
        parts = [pa.array(parity(np.where(part == i, bit, np.uint64(0)))[line].view(np.int64), mask=short) for i in (1, 2, 3)]
        return [
            pa.array(words[kept].astype(np.uint32).view(np.int32)), signed(lines.digests[line]), signed(parity(bit)[line]), *parts,
            pa.array(lines.sizes[line].astype(np.int32)), pa.array(place[kept].astype(np.int32)), pa.array(ages[line]),
        ]

    signatures = ", ".join(f"{name} long" for name in SIGNATURES)
    return over_lines(docs, f"word int, set_id long, {signatures}, size int, place int, age long", columns)


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether two lines that share a word can be similar; ``a`` and ``b`` stand before their columns' names.

    Their sizes must be close enough, what lies before and after the shared word must leave enough
    words in common, and their signatures must not differ in more bits than the lines in words.
    """
    of = lambda name: (F.col(a + name), F.col(b + name))
    (size_a, size_b), (place_a, place_b) = of("size"), of("place")
    both = size_a + size_b
    most = F.least(place_a, place_b) + F.least(size_a - place_a, size_b - place_b)
    all_parts, *parts = [x.bitwiseXOR(y) for x, y in map(of, SIGNATURES)]
    first_part = all_parts.bitwiseXOR(parts[0]).bitwiseXOR(parts[1]).bitwiseXOR(parts[2])
    in_long = sum(map(F.bit_count, parts), F.bit_count(first_part))  # null if either line is short
    differ = F.coalesce(in_long, F.bit_count(all_parts))
    return (
        (F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent)
        & (most * (100 + percent) >= both * percent)
        & (differ * (100 + percent) <= both * (100 - percent))
    )


def later_matches(docs: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """Digests of lines that a similar line comes before; ``firsts`` has each digest's ``first`` occurrence."""
    held = rarest_words(docs, word_counts(docs), percent).repartition("word")
    held = held.groupBy("word", "set_id", "place").agg(*[F.first(c).alias(c) for c in (*SIGNATURES, "size")], F.min("age").alias("age"))
    under = Window.partitionBy("word")
    held = held.select(
        "*", F.min(F.struct("age", "set_id", *SIGNATURES, "size", "place")).over(under).alias("p"), F.count("*").over(under).alias("n")
    ).where("n > 1")
    earliest = F.when((F.col("p.set_id") != F.col("set_id")) & may_be_similar("", "p.", percent), F.col("p.set_id"))
    held = saved(held.select("word", "set_id", *SIGNATURES, "size", "place", earliest.alias("earliest")), "indexed-words")

    def sets_of(ids: DataFrame) -> DataFrame:
        """Whole lines, read only from documents where a wanted line occurs first."""
        wanted = bit_map(ids, "set_id")
        rows = bit_map(firsts.join(ids, "set_id").select("first.row"), "row")

        def columns(lines: Lines, new: np.ndarray, ages: np.ndarray) -> list:
            kept = new & may_hold(wanted, lines.digests)
            words = lines.words[np.repeat(kept, lines.sizes)]
            offsets = np.append(0, np.cumsum(lines.sizes[kept])).astype(np.int32)
            return [signed(lines.digests[kept]), pa.ListArray.from_arrays(pa.array(offsets), signed(words))]

        return over_lines(docs, "set_id long, elements array<long>", columns, rows)

    def later_of(pairs: DataFrame) -> DataFrame:
        """The later line of each similar pair."""
        similar = similar_pairs(pairs.distinct(), sets_of, percent)
        when = lambda x: firsts.select(F.col("set_id").alias(x), F.col("first").alias(f"first_{x}"))
        placed = similar.join(when("a"), "a").join(when("b"), "b")
        return placed.select(F.when(F.col("first_a") < F.col("first_b"), F.col("b")).otherwise(F.col("a")).alias("set_id")).distinct()

    a, b = F.least("set_id", "earliest"), F.greatest("set_id", "earliest")
    gone = saved(later_of(held.where("earliest is not null").select(a.alias("a"), b.alias("b"))), "matched-first")
    # joined after the words are dealt, so that both sides of the next join are dealt once
    marked = held.drop("earliest").repartition("word").join(gone.withColumn("gone", F.lit(True)), "set_id", "left")
    a, b = (marked.select("word", *[F.col(c).alias(f"{x}_{c}") for c in ("set_id", *SIGNATURES, "size", "place", "gone")]) for x in "ab")
    open_pair = F.col("b_gone").isNull() & (F.col("a_gone").isNotNull() | (F.col("a_set_id") < F.col("b_set_id")))
    met = a.join(b, "word").where(open_pair & (F.col("a_set_id") != F.col("b_set_id")) & may_be_similar("a_", "b_", percent))
    return gone.union(later_of(met.select(F.least("a_set_id", "b_set_id").alias("a"), F.greatest("a_set_id", "b_set_id").alias("b")))).distinct()


def line_table(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row`` (see ``row_key``), ``line`` and ``set_id`` of every line that has a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in chunks(batch.column(2).to_pylist()):
                if lines := lines_of(texts):
                    owned = [batch.column(c).take(pa.array(start + lines.texts)) for c in (0, 1)]
                    yield pa.RecordBatch.from_arrays([*owned, pa.array(lines.numbers.astype(np.int32)), signed(lines.digests)], names=["doc_id", "row", "line", "set_id"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row"), as_bytes())
    return rows.mapInArrow(run, "doc_id long, row long, line int, set_id long")


def drop_repeated_lines(docs: DataFrame, percent: int = PERCENT, removed: str | None = None) -> DataFrame:
    """``docs`` without lines that nearly repeat an earlier one; ``removed`` names a column for their numbers."""
    lines = saved(line_table(docs), "lines")
    place = F.struct("doc_id", "row", "line")
    firsts = saved(lines.groupBy("set_id").agg(F.min(place).alias("first")), "first-lines")
    later = saved(later_matches(docs, firsts, percent).withColumn("_gone", F.lit(True)), "later-matches")
    decided = firsts.join(later, "set_id", "left")
    drops = lines.withColumn("_place", place).join(decided, "set_id").where(F.col("_gone").isNotNull() | (F.col("_place") != F.col("first")))
    own, row, gone = free_names(docs, "_own", "_row", "_lines")
    drops = saved(drops.groupBy(F.col("row").alias(row)).agg(F.array_sort(F.collect_set("line")).alias(gone)), "dropped-lines")
    joined = docs.withColumn(own, row_key()).join(drops, F.col(own) == F.col(row), "left")
    places = lambda parts: F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col(gone))
    kept = F.transform(F.array(F.split("text", "\n", -1)), lambda parts: F.transform(places(parts), lambda i: F.get(parts, i)))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(F.get(kept, F.lit(0)), "\n"))
    extra = [F.coalesce(gone, F.array().cast("array<int>")).alias(removed)] if removed else []
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns], *extra)
