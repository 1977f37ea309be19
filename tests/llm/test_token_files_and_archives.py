"""Files that operators write: every document or page must come back as it went in (rows are made up)."""

import base64
import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from starmart.llm import tokenfiles, warc

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["a", "été", "x1", " ", "  ", "\n", "\t", "'s", ",", " ", " ", "\x1c", "\x85", "日本", "🙂", "<|endoftext|>", "don't", "\r\n", "12"]


def odd_texts(n):
    rng = random.Random(11)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randrange(0, 40))) for _ in range(n)]


def test_pieces_encode_like_whole_texts():
    with open(VOCABULARY, encoding="utf-8") as f:
        encoder = tokenfiles.Encoder(f.read())
    whole = Tokenizer.from_file(VOCABULARY)
    texts = odd_texts(3000) + ["one <|endoftext|> two", "no special token"]
    for text, got in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(got, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    rows = [(i * 3, text, 1) for i, text in enumerate(odd_texts(500))]
    rows += [(6, "again", 1), (6, "again", 1), (None, "no id", 1), (5000, None, 1), (5001, "long words " * 300_000, 1)]
    folder = str(tmp_path_factory.mktemp("tokens"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int")
    return rows, folder, tokenfiles.write_tokens(docs, folder, VOCABULARY)


def test_files_hold_all_documents_in_order(written):
    rows, folder, manifest = written
    tokenizer = Tokenizer.from_file(VOCABULARY)
    found = sorted(map(tuple, tokenfiles.read_digests(manifest, folder).collect()), key=lambda r: r[1])
    assert [r[0] for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    start, texts = 0, {}
    for i, text, _ in rows:
        texts.setdefault(i, []).append(text)
    for doc_id, at, n, crc in found:
        sums = []
        for text in texts[doc_id]:
            ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
            sums.append((len(ids), zlib.crc32(ids.tobytes())))
        assert at == start and (n, crc) in sums
        start += n


def test_one_document_needs_one_frame(written):
    rows, folder, manifest = written
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for row in manifest.collect():
        reader = tokenfiles.TokenReader(folder, row["file"])
        for doc_id, tokens in reader.documents():
            if doc_id in (30, 5001):
                assert any(np.array_equal(tokens, t) for t in reader.find(doc_id))
        with open(os.path.join(folder, row["file"]), "rb") as f:  # other zstandard readers take the file as it is
            assert zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read(1 << 20)
    assert sum(r["documents"] for r in manifest.collect()) == len(rows)


def test_a_damaged_frame_is_noticed(written):
    _, folder, manifest = written
    name = manifest.first()["file"]
    with open(os.path.join(folder, name), "rb") as f:
        data = bytearray(f.read())
    data[40] ^= 255
    with open(os.path.join(folder, "damaged.zst"), "wb") as f:
        f.write(data)
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(tokenfiles.TokenReader(folder, "damaged.zst").documents())


PAGES = (
    [(i, f"http://a.example/{i}", f"<p>{i % 50}</p>" * (i % 7)) for i in range(400)]
    + [(500, None, None), (501, "http://b.example/ a\nb", ""), (502, "http://c.example/é", "x\r\n\r\nWARC/1.1\r\n" * 9_000)]
    + [(7, "http://a.example/7", ""), (503, "u", "same"), (503, "u", "same"), (None, "v", "same"), (None, "v", "alone")]
)


def test_archives_return_every_page(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, range string")
    manifest = warc.write_archives(pages, str(tmp_path), 5, file_bytes=3_000)
    found = warc.read_archives(manifest, str(tmp_path)).collect()
    first = {}
    for i, _, html in PAGES:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    want = []
    seen = set()
    for i, _, html in sorted(PAGES, key=lambda p: (p[0] is not None, p[0] or 0)):
        data = (html or "").encode()
        answer = first.get(html or "")
        response = answer is None or (i == answer and (i, html or "") not in seen)
        seen.add((i, html or ""))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((i, len(data), digest, "response" if response else "revisit", None if response else answer))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_archives_depend_only_on_the_pages(spark, tmp_path):
    def contents(folder, df):
        rows = warc.write_archives(df, str(folder), 4, file_bytes=3_000).orderBy("range", "part").collect()
        assert all(r["bytes"] <= 3_000 or r["records"] == 1 for r in rows)
        return [gzip.open(os.path.join(folder, r["file"])).read() for r in rows]

    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    assert contents(tmp_path / "a", pages) == contents(tmp_path / "b", pages.repartition(7))


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    manifest = tokenfiles.write_tokens(docs, str(tmp_path), VOCABULARY)
    assert manifest.count() == 0 and tokenfiles.read_digests(manifest, str(tmp_path)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    manifest = warc.write_archives(pages, str(tmp_path), 3)
    assert manifest.count() == 0 and warc.read_archives(manifest, str(tmp_path)).count() == 0
