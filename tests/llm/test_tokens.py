from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from mktlens.llm.tokens import PRE_TOKEN, WordIds, count_tokens, load_tokenizer, tokenizer_path

TEXTS = [None, "", " ", "\n\n  a b  c\t\r\n d", "it's we'll THEY'RE", "x" * 3000, "日本語 テキスト 12345 ½ Ⅷ", "a<|endoftext|>b <|endoftext|>", "<|startoftext|>é é ́x", "🙂🙂 ###!!! y", "İstanbul ΣΑΣ ǅ", "word " * 2500]


def test_counts_equal_the_tokenizers(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    rows = [*enumerate(TEXTS), (None, "no id"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    own = load_tokenizer(path)
    want = [(i, len((t or "").encode()), n := len(own.encode(t or "", add_special_tokens=False).ids), n > 1024) for i, t in rows]
    assert sorted(map(tuple, count_tokens(docs, path).collect()), key=str) == sorted(want, key=str)
    assert count_tokens(docs.where("false"), path).collect() == []


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=30))
def test_split_pattern_is_the_tokenizers(text):
    own = load_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    assert sum(len(own.encode(p, add_special_tokens=False).ids) for p in PRE_TOKEN.findall(text)) == len(own.encode(text, add_special_tokens=False).ids)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=30), st.sampled_from(TEXTS)), max_size=6))
def test_word_ids_equal_whole_texts(texts):
    path = tokenizer_path("word_bpe_49k.json")
    ids, bounds = WordIds(path).encode(pa.array(texts, pa.string()))
    for t, a, z in zip(texts, bounds, bounds[1:]):
        assert np.array_equal(ids[a:z], load_tokenizer(path).encode(t or "", add_special_tokens=False).ids)
