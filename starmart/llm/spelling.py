"""Groups spelling variants: rare words whose only difference from a frequent one is a single letter.

Two words are near if one inserted, deleted or replaced letter turns one into the other.  Then the
first half or the last half of the shorter one is in both, so near words meet under such a half.
Words under one half are compared through a bit-sliced index of positions: for each position and
letter, a row of bits says which words have that letter there.  A query walks over its letters
and keeps, for all words at once, those that agree so far and those with one error so far, where
an inserted or deleted letter shifts the position that is looked up next.

The form of a word is its most frequent near word, if that is frequent enough beside it; forms
lead on to a root.

Defined cases: null and empty texts have no words; ties go to the first word in code point order;
repeated rows count again, an empty table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.blocks import in_blocks
from starmart.llm.storage import saved
from starmart.llm.words import TO_LOWER

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS, MIN_COUNT = 7, 2
#: How many times as often as a word its form has to occur.
TIMES = 10
#: Letters that weigh as much as one short word in a block.
LETTERS_AT_ONCE = 16


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts: unbroken runs of letters, with A-Z in lower case."""
    run_of_letters = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column(0):
                found.update(run_of_letters.findall((text.as_py() or b"").translate(TO_LOWER).decode()))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    texts = docs.select(F.col("text").cast("string").cast("binary"))
    counted = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= min_count)


class PositionIndex:
    """Which words have a letter at a position, as rows of bits over all words.

    Words end in empty places, which match each other.
    """

    def __init__(self, letters: np.ndarray):
        self.alphabet, codes = np.unique(letters, return_inverse=True)
        codes = codes.reshape(letters.shape)
        self.places = []
        room = np.zeros((len(self.alphabet), -(-len(letters) // 64) * 64), dtype=bool)
        for column in codes.T:
            room[:, : len(letters)] = np.arange(len(self.alphabet))[:, None] == column
            self.places.append(np.packbits(room, axis=1, bitorder="little").view(np.uint64))

    def having(self, letters: np.ndarray, place: int) -> np.ndarray:
        """For each query letter, the bits of the words that have it at this place."""
        at = np.searchsorted(self.alphabet, letters)
        known = at < len(self.alphabet)
        known[known] = self.alphabet[at[known]] == letters[known]
        return np.where(known[:, None], self.places[place][np.where(known, at, 0)], np.uint64(0))


def one_apart(queries: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of every query and word, given as strings, that differ by exactly one edit."""
    width = max(queries.dtype.itemsize, words.dtype.itemsize) // 4 + 2
    queries, words = (x.astype(f"<U{width}").view(np.uint32).reshape(len(x), width) for x in (queries, words))
    index = PositionIndex(words)
    equal = np.full((len(queries), -(-len(words) // 64)), 2**64 - 1, dtype=np.uint64)
    replaced, longer, shorter = (np.zeros_like(equal) for _ in range(3))
    for place in range(width - 1):
        letter = queries[:, place]
        here, ahead = index.having(letter, place), index.having(letter, place + 1)
        behind = index.having(letter, place - 1) if place else np.zeros_like(equal)
        replaced = (replaced & here) | (equal & ~here)
        longer = (longer | equal) & ahead  # the word has a letter more
        shorter = (shorter & behind) | equal  # the word lacks this letter
        equal = equal & here
    near = (replaced | longer | shorter) & ~equal
    return np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, count=len(words), bitorder="little"))


def best_neighbours(query: pa.StructArray, other: pa.StructArray) -> pa.RecordBatch | None:
    """For each query word with near words under the same half: how many, and the most frequent of them."""
    (words, _, *own), (others, counts, *theirs) = ([q.field(i).to_numpy(zero_copy_only=False) for i in range(6)] for q in (query, other))
    i, j = one_apart(words.astype(str), others.astype(str))
    (half, last, head, tail), (half_j, last_j, head_j, tail_j) = [a[i] for a in own], [a[j] for a in theirs]
    lengths = (np.char.str_len(w.astype(str)) for w in (words, others))
    shorter = np.minimum(*(n[at] for n, at in zip(lengths, (i, j))))
    # each pair counts once: under its first half if that is in both, else under its last one
    once = (half == half_j) & (last == last_j) & (shorter == half) & np.where(last, (tail == tail_j) & (head != head_j), head == head_j)
    i, j = i[once], j[once]
    if not len(i):
        return None
    rank = np.empty(len(others), dtype=np.int64)
    rank[np.argsort(others.astype(str))] = np.arange(len(others))
    order = np.lexsort((rank[j], -counts[j], i))
    i, j = i[order], j[order]
    found, first, near = np.unique(i, return_index=True, return_counts=True)
    columns = [pa.array(words[found], pa.string()), pa.array(near), pa.array(others[j[first]], pa.string()), pa.array(counts[j[first]])]
    return pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "near", "near_n"])


def near_words(counted: DataFrame) -> DataFrame:
    """``word``, ``n_near``, and the most frequent near word ``near`` with its count ``near_n``, for words that have any."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = best_neighbours(batch.column(0)[row].values, batch.column(batch.num_columns - 1)[row].values)
                if found:
                    yield found

    shape = "word string, n_near long, near string, near_n long"
    length = F.char_length("word")
    # a word is the shorter or equally long one of a pair, or the one with a letter more
    halves = F.explode(F.expr("array(char_length(word), char_length(word) - 1)")).alias("half")
    rows = counted.select("word", "n", halves).where("half > 0").select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("last"))
    rows = rows.select(
        "*", F.expr("xxhash64(left(word, half div 2))").alias("head"), F.expr("xxhash64(right(word, half - half div 2))").alias("tail")
    )
    rows = rows.withColumn("key", F.when(F.col("last"), F.col("tail")).otherwise(F.col("head")))
    # words of very different length do not share a block, whose width follows its longest word
    rows = rows.withColumn("range", F.floor(F.log2("half")))
    weight = F.greatest(F.lit(1.0), length / LETTERS_AT_ONCE)
    blocks = saved(in_blocks(rows, ["key", "half", "last"], ["word", "n", "half", "last", "head", "tail"], weight, ["range"]), "words-by-half")
    found = blocks.select("members").mapInArrow(compare, shape)
    large = blocks.where("blocks > 1").select("bucket", "range", "block", "members")
    if not large.isEmpty():
        other = large.select("bucket", "range", F.col("block").alias("other"), F.col("members").alias("others"))
        found = found.union(large.join(other, ["bucket", "range"]).where("block != other").select("members", "others").mapInArrow(compare, shape))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return best.select("word", "n_near", "best.near", (-F.col("best.n")).alias("near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its forms lead to, for ``word`` and ``form``.

    Each step doubles the distance covered.  Forms never lead in a circle, because counts grow.
    """
    ahead = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ahead.join(further, "root", "left_semi").isEmpty():
            return ahead
        ahead = saved(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def variants(counted: DataFrame, times: int = TIMES) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every row of ``word`` and ``n``."""
    counted = saved(counted, "words")
    near = counted.join(near_words(counted), "word", "left")
    is_form = F.col("near_n") >= times * F.col("n")
    found = saved(
        near.select("word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n")),
        "variants",
    )
    found = found.join(roots(found.where("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
