"""Fingerprints and their groups against plain loops (all texts are made up)."""

import random
import re

import numpy as np
import pytest
import xxhash

from starmart.llm import simhash
from tests.llm.plain import components_of


def plain_fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values, radius):
    """The lowest position that links lead to from each one, over all pairs."""
    return components_of(len(values), ((i, j) for i, a in enumerate(values) for j in range(i) if (a ^ values[j]).bit_count() <= radius))


def scattered(rng, count):
    """Fingerprints alone, in chains of small steps, and many around one centre."""
    values = [rng.getrandbits(64) for _ in range(count)] + [0, 2**64 - 1]
    for _ in range(count):
        values.append(rng.choice(values) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6))))
    centre = rng.getrandbits(64)
    return values + [centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))) for _ in range(count)]


@pytest.mark.parametrize("radius", [1, 2, 3, 4, 6])
def test_close_pairs_are_all_pairs_within_the_radius(radius):
    values = scattered(random.Random(radius), 90)
    found = simhash.close_pairs(np.array(values[50:], np.uint64), np.array(values, np.uint64), radius)
    want = {(i, j) for i, a in enumerate(values[50:]) for j, b in enumerate(values) if (a ^ b).bit_count() <= radius}
    assert set(zip(*(f.tolist() for f in found))) == want


@pytest.mark.parametrize("members", [2048, 16])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, members):
    """Also when buckets are far larger than a block, so that most pairs are in different blocks."""
    monkeypatch.setattr("starmart.llm.blocks.MEMBERS", members)
    monkeypatch.setattr(simhash, "MEMBERS", members)
    values = sorted(set(scattered(random.Random(7), 250)))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    at = {v: i for i, v in enumerate(signed)}
    links = simhash.close_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3).collect()
    assert components_of(len(values), [(at[r.a], at[r.b]) for r in links]) == groups_of(values, 3)


def test_documents_get_fingerprint_and_smallest_id(spark):
    rng = random.Random(3)
    base = [" ".join(f"Wort{rng.randrange(900)}" for _ in range(rng.randrange(1, 80))) for _ in range(60)]
    texts = base + [t + " more" for t in base] + [None, "", " \n ", "one", "ONE", "É one", "a b", "é x " * 70_000]
    rows = [(1000 - i, t, "x", 5) for i, t in enumerate(texts)] + [(1000, texts[0], "y", 5)]
    got = simhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component int")).collect()
    values = [plain_fingerprint(r[1], 3) for r in rows]
    groups = groups_of(values, 3)
    smallest = {g: min(r[0] for r, h in zip(rows, groups) if h == g) for g in groups}
    assert sorted(map(tuple, got)) == sorted((r[0], f"{v:016x}", smallest[g]) for r, v, g in zip(rows, values, groups))


def test_an_empty_table_gives_an_empty_result(spark):
    assert simhash.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
