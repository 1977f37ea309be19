"""Quality rules for documents: how well a text compresses tells repetitive and noisy text apart.

Prose compresses within a narrow band that depends on its length.  Text below the band repeats
itself or is drawn from few symbols; text above it is close to random.  Both the whole text and
its fixed-size chunks are compressed with zstandard, so a noisy or repeated stretch also shows
when the rest of the document is ordinary.  Ratios keep falling with length, so a text longer than
all labelled ones is judged by consecutive pieces of equal size, of a length many of those have.

Defined cases: a null text has no words and fails the base rules, like an empty one.  Every row
is judged on its own, so repeated rows and ties agree, an empty table gives an empty result, and
other columns of the table, whatever their names, are passed through or left out untouched.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1024
LEVEL = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"

#: Plausible ratios (compressed / plain bytes) where no labelled text says more.
WIDE = (0.15, 0.95)
#: Good labelled documents that limits are fitted on, at most and at least.
FIT_ROWS = 8_000
FIT_LEAST = 100
#: Limits lie this many standard deviations from what good documents of the same length have.
FIT_WIDTH = 4.0
LEAST_SPREAD = 0.004

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_bytes long, whole_ratio double, chunk_ratio double"
)


@dataclass(frozen=True)
class Band:
    """Ratios that good texts have: a curve over log2 of the length, and how far they stray from it."""

    shortest: float
    longest: float
    #: Only one in twenty texts is longer.
    usual: float
    middle: tuple[float, ...]
    log_spread: tuple[float, ...]

    def holds(self, n_bytes: int, ratio: float) -> bool:
        length = min(max(math.log2(max(n_bytes, 1)), self.shortest), self.longest)
        return abs(ratio - value_at(self.middle, length)) <= FIT_WIDTH * max(math.exp(value_at(self.log_spread, length)), LEAST_SPREAD)


Limits = tuple[Band, Band]


def value_at(curve: tuple[float, ...], x: float) -> float:
    total = 0.0
    for coefficient in curve:
        total = total * x + coefficient
    return total


def fit_band(n_bytes: np.ndarray, ratio: np.ndarray, degree: int) -> Band:
    length = np.log2(n_bytes)
    middle = np.polyfit(length, ratio, degree)
    away = np.maximum(np.abs(ratio - np.polyval(middle, length)), 1e-5)
    # the mean log of a normal variable's distance from its middle is log(standard deviation) - 0.635
    log_spread = np.polyfit(length, np.log(away) + 0.635, 1)
    return Band(float(length.min()), float(length.max()), float(np.quantile(length, 0.95)), tuple(map(float, middle)), tuple(map(float, log_spread)))


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(end, i)
            end = i + 3
    return covered


def repeated_lines(text: bytes) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def ratios(text: bytes, compress) -> tuple[float, float]:
    """Compressed share of the whole text, and the mean over its full chunks."""
    if not text:
        return 1.0, 1.0
    whole = len(compress(text)) / len(text)
    full = range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES)
    if not full:
        return whole, whole
    return whole, sum(len(compress(text[i : i + CHUNK_BYTES])) for i in full) / (CHUNK_BYTES * len(full))


def measure_text(text: str | None, compress) -> tuple:
    data = (text or "").encode()
    words = data.split()
    return (
        len(words),
        len(text or "") - (len(data) - len(data.translate(None, WHITE_SPACE))),
        len(data) - len(data.translate(None, SYMBOLS)),
        repeated_lines(data),
        repeated_words(words),
        len(data),
        *ratios(data, compress),
    )


def base_failed(n_words: int, n_repeat_words: int) -> bool:
    return n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words


def piece_ratio(text: bytes, longest: int, compress) -> tuple[int, float]:
    """Size of the equal pieces, of at most ``longest`` bytes, that cover the text, and their compressed share."""
    size = -(-len(text) // -(-len(text) // longest))
    return size, sum(len(compress(text[i : i + size])) for i in range(0, len(text), size)) / len(text)


def in_band(text: str | None, n_bytes: int, whole: float, chunk: float, limits: Limits | None, compress) -> bool:
    """Whether both ratios are plausible for a text of this length; chunks count from one full chunk on."""
    if limits is None:
        return WIDE[0] <= whole <= WIDE[1] and WIDE[0] <= chunk <= WIDE[1]
    if n_bytes >= CHUNK_BYTES and not limits[1].holds(n_bytes, chunk):
        return False
    if n_bytes > round(2 ** limits[0].longest):
        n_bytes, whole = piece_ratio(text.encode(), round(2 ** limits[0].usual), compress)
    return limits[0].holds(n_bytes, whole)


def measure(docs: DataFrame, keys: list[str], limits: Limits | None = None) -> DataFrame:
    """The ``keys`` of every row with its measures, ``base_failed`` and ``kept``."""
    n = len(keys)
    source = docs.select(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)], F.col("text").cast("string").alias("text"))
    names = [f"k{i}" for i in range(n)]
    schema = ", ".join(f"{name} {source.schema[name].dataType.simpleString()}" for name in names)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=LEVEL).compress
        for batch in batches:
            texts = batch.column(n).to_pylist()
            found = [measure_text(text, compress) for text in texts]
            columns = list(zip(*found)) if found else [[]] * 8
            failed = [base_failed(m[0], m[4]) for m in found]
            kept = [not f and in_band(text, *m[5:], limits, compress) for f, text, m in zip(failed, texts, found)]
            types = [pa.int64()] * 6 + [pa.float64()] * 2
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:n], *map(pa.array, columns, types), pa.array(failed, pa.bool_()), pa.array(kept, pa.bool_())],
                names=[*names, *[c.split()[0] for c in MEASURES.split(", ")], "base_failed", "kept"],
            )

    measured = source.mapInArrow(rows, f"{schema}, {MEASURES}, base_failed boolean, kept boolean")
    return measured.withColumnsRenamed(dict(zip(names, keys)))


def fit_limits(docs: DataFrame, labels: DataFrame) -> Limits | None:
    """Limits by length, fitted on at most ``FIT_ROWS`` documents labelled as good.

    The sample is chosen by a hash of the ids, so reruns agree.  With fewer than ``FIT_LEAST``
    good documents there are no fitted limits, and ``WIDE`` holds for all lengths.
    """
    chosen = (
        labels.where("quality = 1").select("doc_id").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
    )
    sample = measure(docs.join(F.broadcast(chosen), "doc_id", "left_semi"), ["doc_id"]).where("not base_failed")
    good = sample.select("n_bytes", "whole_ratio", "chunk_ratio").limit(2 * FIT_ROWS).toPandas()
    chunked = good[good["n_bytes"] >= CHUNK_BYTES]
    if len(chunked) < FIT_LEAST:
        return None
    return (
        fit_band(good["n_bytes"].to_numpy(), good["whole_ratio"].to_numpy(), 3),
        fit_band(chunked["n_bytes"].to_numpy(), chunked["chunk_ratio"].to_numpy(), 1),
    )


def keep_good(docs: DataFrame, limits: Limits | None = None) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and the compression bands, all columns as they are."""
    at = docs.columns.index("text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=LEVEL).compress
        for batch in batches:
            texts = batch.column(at).to_pylist()
            found = [measure_text(text, compress) for text in texts]
            kept = [not base_failed(m[0], m[4]) and in_band(text, *m[5:], limits, compress) for text, m in zip(texts, found)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(rows, docs.schema)
