from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from mktlens.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(rows, window):
    """Counts every window of every text in one table."""
    words = [WORD.findall(t or "") for _, t in rows]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (doc, _), w in zip(rows, words):
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        left = " ".join(x for j, x in enumerate(w) if j not in gone)
        out.append((doc, len(w), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    return sorted(out, key=str)


def _rows(rng, window):
    vocabulary = [f"w{i}é" for i in range(40)] + ["a b", "日本", "x"]
    text = lambda n: rng.choice([" ", "\n", "  ", "\t\r\n"]).join(rng.choice(vocabulary) for _ in range(n))
    shared = [text(window + k) for k in range(3)]
    rows = [(i, f"{text(rng.randrange(60))} {rng.choice([*shared, ''])} {text(rng.randrange(60))}") for i in range(60)]
    period = " ".join(["tick", "tock"] * window)
    return [*rows, (100, period), (101, None), (102, ""), (103, " \n "), (None, text(90)), (None, None), (7, "x"), rows[5], rows[5], (104, text(window)), (105, text(5000))]


@pytest.mark.parametrize("window", [5, 35])
def test_same_as_counting_every_window(spark, window):
    rows = _rows(random.Random(window), window)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = remove_repeated_passages(docs, window=window)
    assert sorted([tuple(r)[:4] for r in got.collect()], key=str) == by_hand(rows, window)
    assert all(hashlib.sha256((r.kept_text or "").encode()).hexdigest() == r.kept_sha256 for r in got.collect())


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, n_words string, row_id long, body int")
    assert remove_repeated_passages(empty).collect() == []
    one = spark.createDataFrame([(1, "a b", "x", 9, 9)], empty.schema)
    assert tuple(remove_repeated_passages(one).first())[:3] == (1, 2, 0)
