from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from mktlens.llm.packing import pack, plan_sequences
from mktlens.llm.tokens import load_tokenizer, tokenizer_path, word_ids


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_all_and_fills_well(seed):
    rng = np.random.default_rng(seed)
    lengths = np.clip((rng.lognormal(5 + seed / 2, 1, 20_000)).astype(int), 1, 2048)
    histogram = np.bincount(lengths, minlength=2049)
    places = plan_sequences(histogram)
    assert np.array_equal(np.bincount(places[:, 0], places[:, 3], minlength=2049), histogram)
    filled: dict[int, list] = {}
    for length, offset, first, n in places.tolist():
        for s in range(first, first + n):
            filled.setdefault(s, []).append((offset, length))
    for own in filled.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 2048
    bound = max(-(-int(lengths.sum()) // 2048), int((lengths > 1024).sum()))
    assert len(filled) <= 1.01 * bound + 2


def test_pieces_hold_every_id(spark):
    path, rng = tokenizer_path("word_bpe_49k.json"), random.Random(1)
    rows = [(i, " ".join(rng.choice(["Word", "élan", "x1", "the", "<|endoftext|>"]) for _ in range(rng.choice([0, 3, 40, 500, 5000])))) for i in range(80)]
    rows += [(200, None), (None, "no id"), rows[0], rows[0]]
    got = pack(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), path).collect()
    want = []
    for i, t in rows:
        ids = np.array([*load_tokenizer(path).encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(i, k, a, len(ids[a : a + 2048]), zlib.crc32(ids[a : a + 2048])) for k, a in enumerate(range(0, len(ids), 2048))]
    assert sorted([tuple(r)[:5] for r in got], key=str) == sorted(want, key=str)
    ends: dict[int, int] = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
    assert pack(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []


def test_word_ids_equal_the_tokenizer_on_odd_words():
    path, rng = tokenizer_path("word_bpe_49k.json"), random.Random(3)
    pool = ["\u0130stanbul", "\u00e9a", "e\u0301a", "\u0301x", "a\u00a0b", "\u2003", "x\x1cy", "<|endoftext|>z", "Don't", "\u0391\u03a3", "\ufb01", "\x00", "a\u00adb", "3\u00bd", "\u65e5\u672c", "\U0001f44f\U0001f3fd", "a\x85b", "!?..", "\u00d1and\u00fa"]
    texts = [" ".join(rng.choice(pool) for _ in range(rng.randrange(9))) for _ in range(2000)] + [None]
    for part in (texts[:5], texts):
        ids, bounds = word_ids(path).encode(pa.array(part))
        for text, a, z in zip(part, bounds, bounds[1:]):
            assert ids[a:z].tolist() == load_tokenizer(path).encode(text or "", add_special_tokens=False).ids
