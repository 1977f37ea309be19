"""Near words, forms and roots against plain loops (all words are made up)."""

import random
from collections import Counter

import numpy as np
import pytest

from starmart.llm import spelling

ALPHABET = "abcé"


def distance_is_one(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def edited(rng, word):
    i = rng.randrange(len(word))
    return rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice(ALPHABET) + word[i:], word[:i] + rng.choice(ALPHABET) + word[i + 1 :]])


def vocabulary(rng, count, shortest):
    words = {"".join(rng.choices(ALPHABET, k=rng.randrange(shortest, shortest + 6))) for _ in range(count)}
    words |= {"".join(rng.choices(ALPHABET, k=k)) for k in (63, 64, 65, 700)}
    for _ in range(2 * count):
        words |= {edited(rng, rng.choice(sorted(words)))} - {""}
    return sorted(w for w in words if len(w) >= shortest)


def plain_variants(counts, times):
    near = {w: [v for v in counts if distance_is_one(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}
    rows = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return sorted(rows, key=str)


def test_one_apart_finds_all_pairs_with_one_edit():
    rng = random.Random(5)
    words = vocabulary(rng, 60, 1)
    queries = words[::3] + ["zzz", "x"]
    got = set(zip(*(x.tolist() for x in spelling.one_apart(np.array(queries), np.array(words)))))
    assert got == {(i, j) for i, a in enumerate(queries) for j, b in enumerate(words) if distance_is_one(a, b)}


@pytest.mark.parametrize("members,shortest", [(2048, 7), (2048, 1), (40, 7)])
def test_variants_equal_all_pairs(spark, monkeypatch, members, shortest):
    """Also with short words, and with blocks so small that most near words are in different ones."""
    monkeypatch.setattr("starmart.llm.blocks.MEMBERS", members)
    rng = random.Random(members + shortest)
    counts = {w: rng.choice([2, 3, 20, 21, 250, 4000]) for w in vocabulary(rng, 120, shortest)}
    got = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert sorted(map(tuple, got), key=str) == plain_variants(counts, 10)


def test_words_are_unbroken_runs_of_letters(spark):
    texts = ["Straßen-Bahnhof BAHNHOFS bahnhofs ÀBCDEFG àbcdefg", None, "", "kurz ab1cdefgh", "bahnhofs\n" + "x" * 300_000, "x" * 300_000]
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    got = {r.word: r.n for r in spelling.word_counts(docs, 7, 1).collect()}
    assert got == Counter(["straßen", "bahnhof", "bahnhofs", "bahnhofs", "bahnhofs", "Àbcdefg", "àbcdefg", "x" * 300_000, "x" * 300_000])


def test_an_empty_table_gives_an_empty_result(spark):
    assert spelling.variants(spelling.word_counts(spark.createDataFrame([], "text string"))).count() == 0
