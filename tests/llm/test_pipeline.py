from __future__ import annotations

import random

import pytest

import corpus_pipeline
from mktlens.llm.contamination import drop_leaks
from mktlens.llm.near_duplicates import drop_near_duplicates
from mktlens.llm.quality import keep_good

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _page(rng, lines=20, words=30):
    return [" ".join(f"w{rng.randrange(10**6)}" for _ in range(words)) for _ in range(lines)]


def _documents(rng):
    """Five pages with near copies, one that holds a benchmark item, a repeated row, and rows that say nothing."""
    pages = [_page(rng) for _ in range(6)]
    item = " ".join(f"q{i}" for i in range(30))
    rows = [(i, "\n".join(p)) for i, p in enumerate(pages)]
    for i, page in enumerate(pages[:5]):
        at = rng.randrange(20)
        rows.append((100 + i, "\n".join(line if k != at else line.rsplit(" ", 1)[0] + " other" for k, line in enumerate(page))))
    rows += [(200, "\n".join([*_page(rng), item])), rows[5], (300, None), (301, "")]
    return [(i, t, "en", "web", len(t or "")) for i, t in rows], item


@pytest.fixture
def folder(spark, tmp_path):
    rows, item = _documents(random.Random(9))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_one_of_each_near_copy_is_left_whole(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    whole = {r.doc_id: r.text for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.dtypes == spark.read.parquet(f"{folder}/documents.parquet").dtypes
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == [(i, whole[i]) for i in range(6)]
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(range(6))


def test_stages_keep_columns_of_any_name(spark):
    rows, item = _documents(random.Random(4))
    extra = ("kept", "measures", "limits", "of_lang", "of_id", "of_hash", "doc", "body", "verdict")
    docs = spark.createDataFrame([(*r, *[f"{r[0]} {c}" for c in extra]) for r in rows], SCHEMA + "".join(f", {c} string" for c in extra))
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    want = {r.doc_id: r for r in docs.collect()}
    for left in (keep_good(docs), drop_near_duplicates(docs), drop_leaks(docs, items)):
        assert left.dtypes == docs.dtypes
        got = left.collect()
        assert got and all(r == want[r.doc_id] for r in got)
    empty = docs.where("false")
    assert [f.collect() for f in (keep_good(empty), drop_near_duplicates(empty), drop_leaks(empty, items))] == [[], [], []]
