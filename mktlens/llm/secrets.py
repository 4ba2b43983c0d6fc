"""Finds credentials in texts with one automaton for all rules."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mktlens.llm.automaton import BREAK, Automaton
from mktlens.llm.words import slices, text_bytes

_KEYWORDS = "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key"))

# Each kind of secret, its expression and its least length, in the order in which spans at one place are listed.
# Lengths are checked on the matches, since counting inside the expressions multiplies the automaton's states.
# Only hexadecimal runs are counted there, because the short ones are part of most words.
RULES = {
    "assign": (f"({_KEYWORDS})[\"']? *[:=] *[\"']?[A-Za-z0-9+/_.=-]+", 0),
    "access": ("AKIA[A-Z0-9]+", 20),
    "hex": ("[0-9a-f]{24,}", 24),
    "github": ("gh[pousr]_[A-Za-z0-9]+", 40),
    "private_key": ("-----BEGIN [A-Z ]*PRIVATE KEY-----", 0),
}
BASE = ("assign", "access", "hex")
SHORTEST_VALUE = 6
_VALUE = re.compile(rb"[^:=]*[:=] *[\"']?(.*)", re.DOTALL)


@lru_cache(maxsize=1)
def rules() -> Automaton:
    return Automaton([expression for expression, _ in RULES.values()])


def _spans(found: Automaton, data: bytes, states: np.ndarray, kind: int) -> list[tuple[int, int]]:
    """Leftmost longest matches of one rule that do not overlap, in bytes."""
    ends = np.flatnonzero(found.accepts[states] >> kind & 1) + 1
    idle = np.flatnonzero(states == found.search) + 1
    out, free, k = [], 0, 0
    while k < len(ends):
        # no match that ends here can begin before the automaton was last idle
        before = np.searchsorted(idle, ends[k]) - 1
        begin = max(free, int(idle[before]) if before >= 0 else 0)
        match = next(((s, e) for s in range(begin, int(ends[k])) if (e := found.longest(data, s, kind)) > 0), None)
        if match:
            out.append(match)
            free = match[1]
        k = max(k + 1, int(np.searchsorted(ends, free, side="right")))
    return out


def secrets_in(data: bytes, states: np.ndarray) -> list[tuple[int, int, str]]:
    """(start, rule, end) of every secret of one text in characters, by start and then in the rules' order."""
    found = rules()
    kinds = np.bitwise_or.reduce(found.accepts[np.unique(states)]) if len(states) else 0
    characters = None
    out = []
    for kind, (name, (_, least)) in enumerate(RULES.items()):
        if kinds >> kind & 1:
            if characters is None:
                characters = np.concatenate(([0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)))
            for start, end in _spans(found, data, states, kind):
                if end - start >= least and (name != "assign" or len(_VALUE.fullmatch(data, start, end)[1]) >= SHORTEST_VALUE):
                    out.append((int(characters[start]), kind, int(characters[end])))
    return sorted(out)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the secrets found in its whole text.

    Returns ``id_col``; n_assign, n_access and n_hex, the spans of the three
    base kinds; base_sha256, the SHA-256 of these spans; and spans, those of all
    kinds, as ``kind:start:end`` in characters joined by commas. A null text
    counts as empty.
    """
    names = list(RULES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = rules()
        secret = found.accepts > 0
        for b in batches:
            for part in slices(b, "body"):
                data, offsets = text_bytes(part.column("body"))
                marked = np.insert(data, offsets[1:], BREAK)
                states = found.scan(marked)
                at = offsets + np.arange(len(offsets))
                hits = set((np.searchsorted(at, np.flatnonzero(secret[states]), side="right") - 1).tolist())
                rows = [secrets_in(marked[at[i] : at[i + 1] - 1].tobytes(), states[at[i] : at[i + 1] - 1]) if i in hits else [] for i in range(part.num_rows)]
                text = lambda spans: ",".join(f"{names[k]}:{s}:{e}" for s, k, e in spans)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("row_id"),
                        *(pa.array([sum(k == names.index(kind) for _, k, _ in r) for r in rows], pa.int64()) for kind in BASE),
                        pa.array([hashlib.sha256(text([x for x in r if x[1] < len(BASE)]).encode()).hexdigest() for r in rows]),
                        pa.array([text(r) for r in rows]),
                    ],
                    names=["row_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("row_id"), F.col(text_col).alias("body"))
    return rows.mapInArrow(run, f"row_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string").withColumnRenamed("row_id", id_col)
