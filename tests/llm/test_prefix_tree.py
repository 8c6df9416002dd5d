"""Trees of beginnings against a plain version. All chat turns are made up."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from ampgrid.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string"


def plain(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def total(node):
        below = [total(c) for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    return sorted(
        (m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(children[node]), *total(node),
         sha256(",".join(map(str, ends[node])).encode()).hexdigest())
        for node, m in members.items()
    )


def rows_of(tree):
    return sorted(map(tuple, tree.collect()), key=lambda r: r[:2])


def conversations(n):
    rng = random.Random(n)
    said = [("user", "hello there"), ("assistant", "a b  c"), ("", ""), ("user", "x\ny"), ("user:", "z"), ("use", "r:z")]
    found = {i * 7 - 30: tuple(rng.choice(said[: rng.choice([2, 6])]) for _ in range(rng.randrange(0, 7))) for i in range(n)}
    for i in range(n):  # common and unique ones
        found[10_000 + i] = tuple(said[:3]) if i % 2 else (("user", f"only {i}"), *said[:2])
    return found


@pytest.mark.parametrize("counters", [1 << 16, 1 << 26])
def test_equals_plain_version(spark, monkeypatch, counters):
    monkeypatch.setattr(prefix_tree, "MOST_COUNTERS", counters)
    monkeypatch.setattr(prefix_tree, "_JOINED_IDS", 7)
    found = conversations(150)
    rows = [(c, t, role or None, text or None) for c, turns in found.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in found], "conv_id long")
    tree = prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), ids)
    assert rows_of(tree) == plain(found)


def test_crowded_sketch_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "MOST_COUNTERS", 64)
    monkeypatch.setattr(prefix_tree, "_CHUNK", 64)
    found = {c: turns for c, turns in conversations(60).items() if turns}
    rows = [(c, t, *turn) for c, turns in found.items() for t, turn in enumerate(turns)]
    assert rows_of(prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA))) == plain(found)


def test_odd_turns(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (1, 2, "user", "b"), (2, 0, "", "a"), (None, 1, "user", "c")]
    found = {1: (("", "a"), ("user", "b"), ("user", "b")), 2: (("", "a"),)}
    assert rows_of(prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA))) == plain(found)
    assert prefix_tree.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
