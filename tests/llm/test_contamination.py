from __future__ import annotations

import random

import pytest

from mktlens.llm import contamination
from mktlens.llm.contamination import Index, find_leaks


def _items(rng, n=150):
    vocabulary = ["the", "of", "and", *(f"b{i}" for i in range(800))]
    word = lambda: rng.choice(vocabulary)
    return [(i, " ".join(word() for _ in range(rng.randrange(8, 50))) + ". " + " ".join(word() for _ in range(6)) + ".") for i in range(n)]


def test_search_finds_all_that_scoring_every_item_finds():
    rng = random.Random(1)
    index = Index(_items(rng))
    for _ in range(300):
        terms = sorted(rng.sample(range(len(index.terms)), rng.randrange(1, 300)))
        scores: dict[int, float] = {}
        for t in terms:
            for item, weight in zip(*index.postings[t][:2]):
                scores[item] = scores.get(item, 0) + weight
        for threshold in (0.1003, 0.3003, 0.5003):  # no sum of few equal weights falls on these
            assert {i for i, _ in index.search(terms, threshold)} == {i for i, s in scores.items() if s >= threshold}


@pytest.mark.parametrize("size", [16 << 20, 4000])
def test_planted_items_are_found(spark, monkeypatch, size):
    """With the small size the benchmark is searched in several parts."""
    monkeypatch.setattr(contamination, "INDEX_BYTES", size)
    rng = random.Random(2)
    items = _items(rng)
    vocabulary = ["the", "of", "and", *(f"f{i}" for i in range(3000))]
    filler = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    rows, want = [], set()
    for i in range(200):
        item, text = rng.choice(items)
        shown = rng.choice([text, text.upper(), text.replace(" ", "\n")])
        rows.append((i, f"{filler(rng.randrange(400))} {shown} {filler(rng.randrange(400))}" if i % 2 else filler(300) + text[: len(text) // 3]))
        if i % 2:
            want.add((i, item))
    rows += [(900, None), (901, ""), (902, "?!"), (None, items[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame([*items, (None, "nobody's item"), (1000, None), (1001, " ")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == want | {(None, 0)}
    assert find_leaks(docs, benchmark.where("false")).collect() == [] == find_leaks(docs.where("false"), benchmark).collect()


def test_copies_with_changed_words_are_found(spark):
    """The copies are made up: one or two words are replaced, dropped or added."""
    rng = random.Random(3)
    items = _items(rng)
    filler = lambda n: [f"f{rng.randrange(3000)}" for _ in range(n)]
    rows, want = [], set()
    for i in range(300):
        item, text = rng.choice(items)
        words = text.split()
        for at in sorted(rng.sample(range(len(words)), 1 + i % 2), reverse=True):
            words[at : at + 1] = rng.choice([["other"], [], [words[at], "more"]])
        rows.append((i, " ".join([*filler(rng.randrange(300)), *words, *filler(rng.randrange(300))])))
        want.add((i, item))
    # the question alone, or with another answer, is no copy
    rows += [(1000 + i, " ".join([*filler(50), *text.split()[:-6], *filler(50)])) for i, text in items]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
