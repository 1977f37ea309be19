"""Quality rules, source mixing and sharding on small tables built here (all texts are made up)."""

import random
import zlib

import pandas as pd
import pytest
import zstandard

from starmart.llm import mixing, quality, sharding
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, size long, whole string"


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, s, 7, "x") for i, t, s in rows], SCHEMA)


def prose(rng, words):
    return " ".join(rng.choice(["river", "stone", "walks", "under", "a", "the", "of", "light", "sings"]) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [(i, prose(rng, rng.randrange(60, 400)), f"s{i % 4}" if i % 9 else None) for i in range(300)]
    odd = [(900, None, "s1"), (901, "", None), (902, "one two\n\none two\n one two", "s2"), (902, "one two\n\none two\n one two", "s2"),
           (903, "ab " * 20_000, "long"), (None, "no id here", "s0"), (904, "é#ü $x y\x0bz", "s0")]
    return texts + odd


def test_counts_match_plain_loops(spark, rows):
    found = quality.measure(docs_of(spark, rows), ["doc_id", "source"]).toPandas()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found.itertuples() if r.doc_id == r.doc_id}
    for i, text, _ in rows:
        if i is None:
            continue
        words = (text or "").encode().split()
        marked = set()
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        if len(words) < 2_000:
            for k, w in enumerate(windows):
                if windows.count(w) > 1:
                    marked |= {k, k + 1, k + 2}
        else:
            marked = set(range(len(words)))
        r = by_id[i]
        assert (r.n_words, r.n_repeat_words) == (len(words), len(marked))
        assert r.word_chars == sum(len(w.decode()) for w in words)
        assert r.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
    assert by_id[902].n_dup_lines == 1 and by_id[900].base_failed and not by_id[903].kept


def test_bands_keep_prose_and_reject_noise_and_repetition(spark):
    rng = random.Random(7)
    good = [(i, prose(rng, rng.randrange(150, 600)), "a") for i in range(400)]
    noise = [(1000 + i, " ".join(f"{rng.getrandbits(64):x}" for _ in range(200)), "a") for i in range(20)]
    dull = [(2000 + i, " ".join(f"item {k} of {i}" for k in range(200)), "a") for i in range(20)]
    docs = docs_of(spark, good + noise + dull)
    labels = spark.createDataFrame([(i, 1, 0) for i, *_ in good[:300]], "doc_id long, quality int, toxic int")
    limits = quality.fit_limits(docs, labels)
    kept = quality.keep_good(docs, limits)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids & {i for i, *_ in good}) >= 396 and max(ids) < 1000
    judged = quality.measure(docs, ["doc_id"], limits).where("kept")
    assert {r.doc_id for r in judged.collect()} == ids


def test_texts_longer_than_all_labelled_ones_are_judged_by_pieces(spark):
    rng = random.Random(11)
    good = [(i, prose(rng, rng.randrange(150, 600)), "a") for i in range(300)]
    noise = " ".join(f"{rng.getrandbits(64):x}" for _ in range(3_000))
    long = [(1000, prose(rng, 20_000), "a"), (1001, prose(rng, 60_000), "a"), (1002, prose(rng, 10_000) + noise, "a")]
    docs = docs_of(spark, good + long)
    limits = quality.fit_limits(docs, spark.createDataFrame([(i, 1) for i, *_ in good], "doc_id long, quality int"))
    # the words here are few, so three of them in a row recur in long texts; only the bands are tested
    compress = zstandard.ZstdCompressor(level=quality.LEVEL).compress
    kept = [quality.in_band(t, *quality.measure_text(t, compress)[5:], limits, compress) for _, t, _ in long]
    assert kept == [True, True, False]


def test_ratios_are_those_of_zstandard():
    text = bytes(range(256)) * 10
    compress = zstandard.ZstdCompressor(level=quality.LEVEL).compress
    assert quality.ratios(text, compress)[0] == len(compress(text)) / len(text)


def test_mix_meets_targets_and_reruns_agree(spark, rows):
    docs = docs_of(spark, rows)
    mixed = mixing.mix(docs).toPandas()
    again = mixing.mix(docs.repartition(5)).toPandas()
    key = lambda d: sorted(map(str, d.itertuples(index=False, name=None)))
    assert key(mixed) == key(again) and len(mixed) == len(rows)
    mixed["taken"] = mixed["size"] * mixed["copies"]
    assert (mixed["copies"] <= 3).all()
    groups = mixed.groupby(mixed["source"].fillna("~"))
    sizes, targets = groups["size"].sum(), groups["target"].first()
    assert (groups["source_size"].first() == sizes).all()
    assert targets.sum() == pytest.approx(sizes.sum()) and (targets <= 3 * sizes + 1e-6).all()
    near = (groups["taken"].sum() - targets).abs() <= 0.02 * targets + 3
    assert near.drop("long").all()  # one document is all of that source


def test_targets_share_the_excess_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1), (None, 500)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    want, full = {}, {}
    weight, size = {"a": 1, "b": 2, "c": 3, None: 1}, {"a": 10, "b": 1000, "c": 1, None: 500}
    while True:  # hand out by weight, fix whatever is above its limit, and start again
        left = sum(size.values()) - sum(full.values())
        open_ = {s: w for s, w in weight.items() if s not in full}
        want = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        over = {s: 3 * size[s] for s, t in want.items() if t > 3 * size[s]}
        if not over:
            break
        full |= over
    assert got == pytest.approx({**want, **full})


def test_flight_keeps_words_and_documents():
    rng = random.Random(3)
    sizes = [rng.randrange(1, 500) for _ in range(400)]
    chances = mixing.flight(sizes, [0.3] * 400, rng)
    assert sum(0 < p < 1 for p in chances) <= 2
    assert sum(chances) == pytest.approx(120) and sum(s * p for s, p in zip(sizes, chances)) == pytest.approx(0.3 * sum(sizes))


def test_taking_the_mix_repeats_rows(spark, rows):
    docs = docs_of(spark, rows)
    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns
    mixed = mixing.mix(docs)
    assert taken.count() == mixed.agg(F.sum("copies")).first()[0]


def test_shards_are_balanced_and_gapless(spark, rows):
    records = docs_of(spark, rows).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes_"), sharding.slot_of(F.col("doc_id"), F.col("text")).alias("v"), "text")
    slot_map = sharding.balanced_map(sharding.slot_sizes(records, "v", "bytes_"), 4)
    placed = sharding.place_records(records, "v", slot_map, ["doc_id", "text"]).toPandas()
    assert len(placed) == len(rows)
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["position"]) == list(range(len(shard)))
    rest = placed[placed["bytes_"] < 10_000].groupby("shard")["bytes_"].sum()
    assert rest.sort_values().iloc[-1] - rest.sort_values().iloc[1] < 6_000
    grown = sharding.add_shard(slot_map).toPandas().merge(slot_map.toPandas(), on="slot", suffixes=("", "_old"))
    moved = grown[grown["shard"] != grown["shard_old"]]
    assert set(moved["shard"]) == {4} and set(grown["version"]) == {2}
    assert moved["bytes"].sum() > 0


def test_empty_tables(spark):
    docs = docs_of(spark, [])
    assert quality.measure(docs, ["doc_id"]).count() == 0 and quality.keep_good(docs).count() == 0
    assert mixing.mix(docs).count() == 0 and mixing.take_mix(docs).count() == 0
    sizes = spark.createDataFrame([], "v int, size long")
    assert sharding.balanced_map(sharding.slot_sizes(sizes, "v", "size"), 8).count() == 0
