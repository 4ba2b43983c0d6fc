from __future__ import annotations

import random
import re

import pytest

from mktlens.llm.components import connected_components
from mktlens.llm.near_duplicates import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _lowest_reachable(n, links):
    low = list(range(n))
    for _ in range(n):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def by_hand(rows, size, percent):
    """Compares all pairs of shingle sets."""
    sets = []
    for _, t in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    links = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    low = _lowest_reachable(len(rows), links)
    groups: dict[int, list] = {}
    for (doc, _), g in zip(rows, low):
        groups.setdefault(g, []).append(doc)
    name = {g: min((d for d in ids if d is not None), default=None) for g, ids in groups.items()}
    return sorted(((doc, len(s), name[g], doc == name[g]) for (doc, _), s, g in zip(rows, sets, low)), key=str)


def _rows():
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(3000)}"
    rows = []
    for family in range(8):
        base = [word() for _ in range(rng.choice([30, 120, 400]))]
        for _ in range(25):
            copy = [word() if rng.random() < family * 0.004 else w for w in base]
            rows.append((len(rows) * 7 % 1000 + 1, rng.choice([" ", "\n"]).join(copy)))
    odd = [(2001, None), (2002, ""), (2003, " \t"), (2004, "One two"), (2005, "one TWO"), (2006, "one"), (None, rows[3][1]), (None, "alone here"), (2004, "another text with this id"), rows[9], rows[9]]
    return rows + odd


@pytest.mark.parametrize("block", [4_000_000, 1500])
def test_same_as_comparing_all_pairs(spark, block):
    """A small block size cuts the families as very large ones are cut."""
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = near_duplicates(docs, shingle=4, block_shingles=block).drop("row_hash").collect()
    assert sorted(map(tuple, got), key=str) == by_hand(rows, 4, 80)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string, node int")).collect() == []


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    chain = list(range(60))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), *((100, i) for i in range(70, 99)), (5, 5)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(60)} | {i: 70 for i in [*range(70, 99), 100]}
