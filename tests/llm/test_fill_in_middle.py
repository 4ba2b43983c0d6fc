from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from mktlens.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_hand(doc, text):
    """Cuts one text with a regular expression."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc, len(units), "plain", None, None, text
    a, z = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, z), (z, None)))
    spm = h[3] % 100 < 80
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc, len(units), "spm" if spm else "psm", len(prefix), len(middle), out


@pytest.mark.parametrize("block", [4, 4096])
def test_same_as_cutting_by_regular_expression(spark, monkeypatch, block):
    monkeypatch.setattr(fim, "BLOCK", block)
    rng = random.Random(2)
    word = lambda: rng.choice(["a", "<P", "S>", "né", "日本語", "😀", " x", "<"])
    rows = [(i, "".join(rng.choice(["", " ", "\n\t "]) + word() for _ in range(rng.randrange(40))) + rng.choice(["", " \n"])) for i in range(400)]
    rows += [(None, "one two three"), (900, None), (901, ""), (902, "  "), (903, "holds <M> itself"), rows[5], rows[5]]
    rows += [(i, "lang wörd\n" * 30_000) for i in range(1000, 1006)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, form string").repartition(3)
    got = fim.fill_in_middle(docs)
    assert sorted(map(tuple, got.collect()), key=str) == sorted((by_hand(*r) for r in rows), key=str)
    back = got.select("doc_id", fim.restored(F.col("example"), F.col("form")).alias("text"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(((i, t or "") for i, t in rows), key=str)
    assert fim.fill_in_middle(docs.where("false")).collect() == []


def test_every_unit_end_is_found(monkeypatch):
    import numpy as np

    monkeypatch.setattr(fim, "BLOCK", 3)
    rng = np.random.default_rng(1)
    for size in (1, 3, 4, 50, 97):
        ends, points = rng.random(size) < 0.3, rng.random(size) < 0.8
        tree = fim.UnitTree(ends, points)
        places = np.flatnonzero(ends) + 1
        assert [tree.end_of(u + 1) for u in range(tree.units)] == [(p, points[:p].sum()) for p in places]
