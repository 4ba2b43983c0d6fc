from __future__ import annotations

import hashlib
import random

import pytest

from mktlens.llm.prefix_trie import prefix_trie, trie_of

SCHEMA = "conv_id long, turn int, role string, text string, node string"


def by_hand(rows, empty=()):
    """Lists the members of every beginning."""
    convs = {c: [] for c in empty}
    for conv, turn, role, text in rows:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in convs.items()}
    members, children = {}, {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
            if d:
                children.setdefault(turns[: d - 1], set()).add(turns[:d])
    figures = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below = [figures[x] for x in children.get(node, ())]
        ends = ",".join(str(c) for c in sorted(members[node]) if convs[c] == node)
        figures[node] = (len(below), sum(b[1] for b in below) or 1, own + sum(b[2] for b in below), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), *figures[n]) for n, m in members.items()), key=str)


@pytest.mark.parametrize("limit", [2, 10, 2000])
def test_same_as_listing_all_beginnings(spark, limit):
    """A small limit splits the tree into many shards under shared nodes."""
    rng = random.Random(limit)
    said = ["hi", "no", "ä b", "", None]
    rows = []
    for conv in range(150):
        rows += [(conv, d, "user" if d % 2 == 0 else rng.choice(["assistant", None]), "hello" if d == 0 and conv % 3 else rng.choice(said)) for d in range(rng.randrange(1, 7))]
    rows += [(conv, d, "user", "again") for conv in range(200, 230) for d in range(12)]  # copies of one conversation
    rows += [(300, None, "user", "x"), (300, 0, "user", "y"), (300, 0, "user", "a"), (301, 5, None, None), (None, 1, "user", "z"), rows[0], rows[0]]
    rows += [(302, d, "user", "long " * 2000) for d in range(300)]
    turns = spark.createDataFrame([(*r, "") for r in rows], SCHEMA).repartition(4)
    empty = [400, 401]
    got = prefix_trie(turns, spark.createDataFrame([(c,) for c in empty], "conv_id long"), limit)
    assert sorted(map(tuple, got.collect()), key=str) == by_hand(rows, empty)


def test_without_turns_or_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(turns).collect() == []
    only = spark.createDataFrame([(3,), (12,)], "conv_id long")
    assert list(map(tuple, prefix_trie(turns, only).collect())) == by_hand([], (3, 12))


def test_trie_holds_exactly_its_sequences():
    rng = random.Random(1)
    paths = [[rng.randrange(30) for _ in range(rng.randrange(1, 6))] for _ in range(500)]
    trie = trie_of(paths)
    known = {tuple(p[:d]) for p in paths for d in range(1, len(p) + 1)}
    places = {(): 0}
    for node in sorted(known, key=len):
        places[node] = trie.step(places[node[:-1]], node[-1])
    assert min(places.values()) == 0 and len(set(places.values())) == len(places)
    for node, at in places.items():
        assert all((trie.step(at, c) >= 0) == ((*node, c) in known) for c in range(31))
