"""All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from mktlens.llm.chat import format_conversations, format_turn, parse, read_back

BITS = ["<", "[", "\\", "/", "s>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<<ROLE:", ">>", "<</ROLE>>", "INST]", " ", "é", "x", "\n"]
TEXT = st.lists(st.sampled_from(BITS), max_size=12).map("".join)


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "system", "tool", ""]), TEXT), TEXT), max_size=4))
def test_every_chat_is_read_back(turns):
    chat, at, found = "".join(format_turn(r, t)[0] for r, t in turns), 0, []
    while at < len(chat):
        role, text, at = parse(chat, at)
        found.append((role, text))
    assert found == turns


def test_digests_of_whole_conversations(spark):
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "tool"]), rng.choice([None, "", "".join(rng.choices(BITS, k=9))])) for c in (1, 2, 3, None) for t in range(30)]
    shuffled = rng.sample(rows, len(rows))
    turns = spark.createDataFrame(shuffled, "conv_id long, turn long, role string, text string").repartition(3)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {}
    for conv in (1, 2, 3, None):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        want[conv] = (30, sha("".join(f"{r}\n{t}\n" for r, t in own)), len(loss), sha(loss))
    got = {r.conv_id: tuple(r)[1:5] for r in read_back(format_conversations(turns)).collect()}
    assert got == want
    assert read_back(format_conversations(turns.where("false"))).collect() == []
