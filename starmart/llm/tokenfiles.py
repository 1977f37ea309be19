"""Token ids in binary files of independent zstandard frames, with a seek table at the end.

Documents are written in the order of their ids.  Each frame holds whole documents and can be
decompressed on its own.  A file ends with two skippable frames, which plain zstandard readers
pass over: the first id of each frame, and the seek table of the public seekable zstandard format
with sizes and a checksum per frame.  A reader that wants one document reads these two, then one
frame.

Decompressed, a frame is: documents (uint32), bytes per token id (uint32), the documents' ids
(int64), their lengths in tokens (uint32), and all token ids, everything little-endian.

Every task writes under a temporary name and renames the file when it is complete; the returned
manifest lists the files that count.  A task that runs twice leaves an unlisted file, never a
wrong result.

Defined cases: a null text is an empty one and gives only the end id.  Null ids come first and
read back as null.  Repeated rows are all written.  An empty table gives an empty manifest.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from starmart.llm.storage import saved

FRAME_BYTES = 1 << 20
LEVEL = 3
#: Bytes of text that are tokenized together, and words whose ids a task remembers.
BLOCK_CHARS = 1 << 21
REMEMBERED = 800_000

SKIPPABLE_INDEX, SKIPPABLE_SEEK, SEEK_MAGIC, HAS_CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
NO_ID = -(1 << 63)
MANIFEST = "file string, first_id long, documents long, tokens long, bytes long"


class Encoder:
    """Encodes texts word by word, each word once and from memory when it comes again.

    Byte-level vocabularies never join characters across a space that a visible character
    follows, so encoding the pieces between such spaces gives the ids of the whole text.  New
    words are encoded many at a time in one text; the bytes that tokens stand for tell where
    each word's ids end.  Texts that hold one of the vocabulary's special tokens, which may take in
    the space beside them, are encoded whole.
    """

    split = re.compile(r" (?=\S)").split

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.holds_special = re.compile("|".join(map(re.escape, added)) or r"(?!)").search
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self.n_bytes[i] = len(token)
        self.known: dict[str, bytes] = {}
        self.marks = {mark: self.ids([mark])[0].tobytes() for mark in ",."}

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(coded.ids, dtype="<u4") for coded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: set[str]) -> None:
        """Remember the ids of words that follow a space.

        A comma or full stop after a letter is a token of its own, so such words take the ids of
        the word without it.
        """
        marked = [word for word in words if word[-1] in self.marks and word[-2:-1].isalpha()]
        self.learn_plain(list((words.difference(marked) | {word[:-1] for word in marked}) - self.known.keys()))
        for word in marked:
            self.known[word] = self.known[word[:-1]] + self.marks[word[-1]]

    def learn_plain(self, words: list[str]) -> None:
        for start in range(0, len(words), 2_000):
            some = words[start : start + 2_000]
            ids = self.ids([" " + " ".join(some)])[0]
            ends = np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum([len(w.encode()) + 1 for w in some])) + 1
            coded, at = ids.tobytes(), 0
            for word, end in zip(some, (4 * ends).tolist()):
                self.known[word] = coded[at:end]
                at = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian uint32, as the tokenizer gives them by default."""
        whole = [i for i, text in enumerate(texts) if self.holds_special(text)]
        apart = set(whole)
        coded = self.encode_words(["" if i in apart else text for i, text in enumerate(texts)])
        for i, ids in zip(whole, self.ids([texts[i] for i in whole])):
            coded[i] = ids.tobytes()
        return coded

    def encode_words(self, texts: list[str]) -> list[bytes]:
        pieces = [self.split(text) for text in texts]
        firsts = self.ids([words[0] for words in pieces])
        rest = [words[1:] for words in pieces]
        new = set(chain.from_iterable(rest))
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
        self.learn(new - self.known.keys())
        return [first.tobytes() + b"".join(map(self.known.__getitem__, words)) for first, words in zip(firsts, rest)]


def blocks_of(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of bounded length, with the position of each run."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK_CHARS:
            yield start, texts[start : i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


class TokenFile:
    """Writes one file, frame by frame."""

    def __init__(self, folder: str, width: int):
        self.fs, self.folder = pyarrow.fs.FileSystem.from_uri(folder)
        self.name = f"tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.zst"
        self.out = self.fs.open_output_stream(f"{self.folder}/.{self.name}.partial")
        self.width = width
        self.compress = zstandard.ZstdCompressor(level=LEVEL).compress
        self.ids: list[int] = []
        self.tokens: list[bytes] = []
        self.frames: list[tuple[int, int, int, int]] = []
        self.held = self.documents = self.total = 0

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        self.ids.append(NO_ID if doc_id is None else doc_id)
        self.tokens.append(tokens)
        self.held += len(tokens)
        if self.held >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        lengths = np.array([len(t) // 4 for t in self.tokens], dtype="<u4")
        ids = np.frombuffer(b"".join(self.tokens), dtype="<u4").astype(f"<u{self.width}")
        head = struct.pack("<II", len(self.ids), self.width) + np.array(self.ids, dtype="<i8").tobytes()
        plain = head + lengths.tobytes() + ids.tobytes()
        packed = self.compress(plain)
        self.out.write(packed)
        self.frames.append((self.ids[0], len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        self.documents += len(self.ids)
        self.total += int(lengths.sum())
        self.ids, self.tokens, self.held = [], [], 0

    def close(self) -> dict:
        if self.ids:
            self.end_frame()
        firsts = np.array([f[0] for f in self.frames], dtype="<i8").tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE_INDEX, len(firsts)) + firsts)
        entries = b"".join(struct.pack("<III", *f[1:]) for f in self.frames)
        footer = struct.pack("<IBI", len(self.frames), HAS_CHECKSUMS, SEEK_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_SEEK, len(entries) + len(footer)) + entries + footer)
        size = self.out.tell()
        self.out.close()
        self.fs.move(f"{self.folder}/.{self.name}.partial", f"{self.folder}/{self.name}")
        first = self.frames[0][0]
        return {"file": self.name, "first_id": None if first == NO_ID else first, "documents": self.documents, "tokens": self.total, "bytes": size}


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Write ``doc_id`` and ``text`` of all rows under ``folder``, and return the manifest of its files."""
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    width = 2 if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else 4
    end = struct.pack("<I", end_id)
    fs, path = pyarrow.fs.FileSystem.from_uri(folder)
    fs.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out = Encoder(tokenizer_json), None
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for start, block in blocks_of(texts):
                for doc_id, tokens in zip(ids[start:], encoder.encode(block)):
                    out = out or TokenFile(folder, width)
                    out.add(doc_id, tokens + end)
        if out:
            yield pa.RecordBatch.from_pylist([out.close()])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return saved(ordered.mapInArrow(write, MANIFEST), "token-manifest")


class TokenReader:
    """Reads the frames of one file."""

    def __init__(self, folder: str, name: str):
        fs, path = pyarrow.fs.FileSystem.from_uri(folder)
        self.file = fs.open_input_file(f"{path}/{name}")
        end = self.file.size()
        self.file.seek(end - 9)
        count, flags, magic = struct.unpack("<IBI", self.file.read(9))
        if magic != SEEK_MAGIC or not flags & HAS_CHECKSUMS:
            raise ValueError(f"{name} has no seek table")
        table_at = end - 9 - 12 * count
        self.file.seek(table_at - 8 - 8 * count)
        self.firsts = np.frombuffer(self.file.read(8 * count), dtype="<i8")
        self.file.seek(table_at)
        self.table = np.frombuffer(self.file.read(12 * count), dtype="<u4").reshape(count, 3)
        self.starts = np.concatenate([[0], np.cumsum(self.table[:, 0], dtype=np.int64)])

    def frame(self, k: int) -> Iterator[tuple[int | None, np.ndarray]]:
        """The documents of one frame: id and token ids."""
        packed, plain, checksum = map(int, self.table[k])
        self.file.seek(int(self.starts[k]))
        data = zstandard.ZstdDecompressor().decompress(self.file.read(packed), max_output_size=plain)
        if len(data) != plain or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {k} is damaged")
        count, width = struct.unpack_from("<II", data)
        ids = np.frombuffer(data, "<i8", count, 8)
        ends = np.cumsum(np.frombuffer(data, "<u4", count, 8 + 8 * count), dtype=np.int64)
        tokens = np.frombuffer(data, f"<u{width}", offset=8 + 12 * count)
        for doc_id, start, end in zip(ids.tolist(), [0, *ends.tolist()], ends.tolist()):
            yield None if doc_id == NO_ID else doc_id, tokens[start:end]

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        for k in range(len(self.table)):
            yield from self.frame(k)

    def find(self, doc_id: int) -> list[np.ndarray]:
        """The token ids of every document with this id; only frames that can hold it are read."""
        first = max(int(np.searchsorted(self.firsts, doc_id, "left")) - 1, 0)
        last = int(np.searchsorted(self.firsts, doc_id, "right"))
        return [tokens for k in range(first, last) for found, tokens in self.frame(k) if found == doc_id]


def read_digests(manifest: DataFrame, folder: str) -> DataFrame:
    """Read all files back: each document's ``start`` in the whole sequence, its tokens and their checksum.

    One row per file is put in order to find where each file starts; tasks then read files on their own.
    """
    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, found = row["start"], []
                for doc_id, tokens in TokenReader(folder, row["file"]).documents():
                    found.append((doc_id, start, len(tokens), zlib.crc32(tokens.astype("<u4").tobytes())))
                    start += len(tokens)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*found)], names=["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    spread = files.repartitionByRange(max(1, manifest.count()), "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
