"""The tree of shared beginnings against a tree of nested dictionaries (all turns are made up)."""

import hashlib
import random

import pytest

from starmart.llm import conversationtree

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def plain_tree(turns, ids):
    talks = {i: [] for i in ids}
    for conv_id, turn, role, text, _ in turns:
        talks.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {i: [t[2:] for t in sorted(talk)] for i, talk in talks.items()}
    members = {}
    for i, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(tuple(talk[:d]), []).append(i)
    rows = []
    for node, of in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) > len(n) and m[: len(n)] == n for m in below)]
        ends = ",".join(str(i) for i in sorted(of) if len(talks[i]) == len(node))
        rows.append((
            min(of), len(node), min(members[node[:-1]]) if node else None, len(of), sum(len(n) == len(node) + 1 for n in below),
            len(leaves), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


@pytest.fixture(params=[1024, 3])
def slices(request, monkeypatch):
    """Also with slices shorter than most conversations."""
    monkeypatch.setattr(conversationtree, "SLICE", request.param)
    monkeypatch.setattr(conversationtree, "IDS", 7)


def test_tree_equals_nested_dictionaries(spark, slices):
    rng = random.Random(2)
    turns, texts = [], [None, "", "Hallo", "é", "and then?", "Hal"]
    for i in range(90):
        for turn in range(rng.choice([1, 2, 3, 5, 9])):
            turns.append((i * 3 - 20, turn * rng.choice([1, 1, 5]), rng.choice(["user", None]), texts[min(5, int(rng.expovariate(0.9)))], 0))
    turns += [(500, t, "user", "x" * t, 0) for t in range(40)] + [(i, t, "user", "x" * t, 0) for i in range(600, 640) for t in range(4)]
    turns += [(700, None, "b", "first", 0), (700, 1, "a", "twice", 0), (700, 1, "a", "twice", 0), (700, -5, "b", "early", 0)]
    rng.shuffle(turns)
    ids = sorted({t[0] for t in turns} | {-1, 999})
    got = conversationtree.prefix_tree(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=str) == plain_tree(turns, ids)


def test_equal_turns_keep_their_order_whatever_the_order_of_rows(spark):
    turns = [(i, 1, "user", text, 0) for i in (1, 2) for text in "abcdef"]
    trees = [conversationtree.prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(n)) for n, rows in ((1, turns), (3, turns[::-1]))]
    first, second = (sorted(map(tuple, t.collect()), key=str) for t in trees)
    assert first == second and len(first) == 7


def test_no_conversations_give_no_rows(spark):
    assert conversationtree.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
