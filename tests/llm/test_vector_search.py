from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from mktlens.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, score string"


def by_hand(rows, asked, k):
    """Scores all pairs."""
    usable = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v, _ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in usable if asked(i)):
        scores = sorted((-sum(a * b for a, b in zip(v, usable[q])), i) for i, v in usable.items() if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


def check(spark, rows, k=5, every=7):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = vector_search.nearest(vectors, vectors.where(F.col("vec_id") % every == 0), k)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == by_hand(rows, lambda i: i % every == 0, k)


def test_same_as_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 300)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 40)
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(12)], "") for i in range(900)]
    rows += [(i, rows[7][1], "") for i in range(1000, 1300)]  # many copies of one vector
    rows += [(2002, [0.0] * 12, ""), (2009, [0.5, 0.5], ""), (2016, [], ""), (2023, None, ""), (2030, [None, 1.0], ""), (2037, [float("nan")], ""), (2044, [float("-inf")], ""), (None, [1.0], "")]
    check(spark, rows + [rows[14], rows[14]])


def test_few_and_no_rows(spark):
    check(spark, [(7, [1.0, 2.0], ""), (8, [1.0, 1.0], ""), (14, [-1.0, 0.0], "")])
    check(spark, [(7, [1.0], "")])
    check(spark, [])


def test_lists_are_not_read_to_their_ends():
    """With a few strong components, most vectors drop out early, and none of the best do."""
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(4000, 16)) * (1000 * 0.5 ** np.arange(16))).astype(np.int64)
    lists = vector_search.SortedLists(vectors)
    for query in vectors[:20]:
        left = lists.candidates(query, 5)
        assert len(left) <= 4000 // 64
        assert set(np.argsort(-(vectors @ query), kind="stable")[:5]) <= set(left)
