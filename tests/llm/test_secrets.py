"""All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from mktlens.llm.automaton import BLOCK, Automaton
from mktlens.llm.secrets import find_secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
BY_HAND = {"assign": ASSIGN, "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}
LEAST = {"access": 20, "hex": 24}


def by_hand(text):
    found = []
    for k, (kind, rule) in enumerate(BY_HAND.items()):
        for m in rule.finditer(text or ""):
            if len(m[2]) >= 6 if kind == "assign" else len(m[0]) >= LEAST[kind]:
                found.append((m.start(), k, f"{kind}:{m.start()}:{m.end()}"))
    found.sort()
    kinds = [k for _, k, _ in found]
    return kinds.count(0), kinds.count(1), kinds.count(2), hashlib.sha256(",".join(x for *_, x in found).encode()).hexdigest()


def _texts():
    rng = random.Random(5)
    bits = ["password", "Passwd", "SECRET", "token", "api_key", "apikey", "api", ":", "=", " ", "'", '"', "AKIA", "AKIAAKIA", "é", "日", "\n", "abc", "0123456789abcdef", "X9" * 9, "deadbeef", "ab", "token=", "==", ".", "k"]
    yield from ("".join(rng.choice(bits) for _ in range(rng.randrange(40))) for _ in range(600))
    yield from (None, "", "a" * (3 * BLOCK), "token=" + "a1" * 4000, "é" * 5000 + "secret: 'abcdef'", "token=token:abcdefgh", "password=ab token = 'abcdef'")


def test_same_as_separate_expressions(spark):
    rows = [*enumerate(_texts()), (None, "secret=abcdefg"), (3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    want = [(i, *by_hand(t)) for i, t in rows]
    assert sorted([tuple(r)[:5] for r in find_secrets(docs).collect()], key=str) == sorted(want, key=str)
    assert find_secrets(docs.where("false")).collect() == []


def test_further_kinds(spark):
    text = f"see ghp_{'aB3' * 12} and\n-----BEGIN RSA PRIVATE KEY-----"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert find_secrets(docs).first().spans == f"github:4:44,private_key:{text.index('-----B')}:{len(text)}"


@pytest.mark.parametrize("rule", ["ab|a(bc)*d?", "[^a-c]{2,3}x", "a{3}b?", "(a|b)+c", r"\[x\]"])
def test_automaton_agrees_with_re(rule):
    rng, own = random.Random(rule), Automaton([rule])
    for _ in range(300):
        text = "".join(rng.choice("abcdx[]") for _ in range(12))
        ends = {e for s in range(13) for e in range(s, 13) if re.compile(rule).fullmatch(text, s, e)}
        states = own.scan(np.frombuffer(text.encode(), np.uint8))
        assert {i + 1 for i in np.flatnonzero(own.accepts[states])} == ends - {0}
