import hashlib
import random

import numpy as np

from logloom.llm.conversation_tree import _numbered, conversation_tree, pack, walk


def by_hand(talks):
    """Every prefix of every conversation, with its members."""
    members = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    expected = []
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = lambda m: sum(len(c) == len(m) + 1 and c[: len(m)] == m for c in members)
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(children(m) == 0 for m in below)
        expected.append((min(convs), len(node), parent, len(convs), children(node), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(expected, key=str)


def table(spark, talks):
    rows = [(c, k, role, text, "x") for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string")


def made_up(rng, conversations, turns):
    """Made-up turns of few kinds, so that many conversations begin alike."""
    talk = lambda: [(rng.choice("ua"), "t" * rng.randrange(3)) for _ in range(rng.randrange(turns))]
    return {c: talk() for c in rng.sample(range(-5, 10 * conversations), conversations)}


def test_tree_matches_brute_force(spark):
    rng = random.Random(11)
    talks = made_up(rng, 120, 6) | {5000 + k: [("u", "hot"), ("a", "hot")] for k in range(80)} | {9999: [("u", "deep")] * 60}
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    for merged in ("true", "false"):  # one range, and several that share nodes
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
        found = conversation_tree(table(spark, talks), ids).collect()
        assert sorted((tuple(r) for r in found), key=str) == by_hand(talks)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, None, None), (1, 3, "u", "b"), (1, 3, "u", "b"), (2, 0, "", ""), (None, 0, "u", "lost")]
    found = conversation_tree(spark.createDataFrame(rows, schema)).collect()
    talks = {1: [("", ""), ("u", "b"), ("u", "b")], 2: [("", "")]}
    assert sorted((tuple(r) for r in found), key=str) == by_hand(talks)
    assert conversation_tree(spark.createDataFrame([], schema)).count() == 0


def test_arrays_lead_to_every_node_and_nowhere_else():
    rng = np.random.default_rng(4)
    lengths = rng.integers(0, 6, 500)
    ids, starts = rng.integers(0, 9, lengths.sum()), np.cumsum(lengths) - lengths
    parent, label = _numbered(ids, starts, lengths)
    base, check, slot = pack(parent, label)
    assert len(set(slot.tolist())) == len(slot)
    assert sum(len(at) for at, _ in walk(base, check, ids, starts, lengths)) == (lengths + 1).sum()
    known = {(p, t) for p, t in zip(parent[1:].tolist(), label[1:].tolist())}
    for node in range(len(parent)):
        for turn in range(10):
            place = base[slot[node]] + turn
            real = 0 < place < len(check) and check[place] == slot[node]
            assert real == ((node, turn) in known)
