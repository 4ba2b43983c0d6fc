"""Turns documents into fill-in-the-middle examples: prefix, suffix, then the middle to be written.

A text is cut at two random places between its units, which are words with the
white space before them. Counts of units and code points per block of text stand
in a Fenwick tree. A binary descent finds the block that holds a cut's unit and
how many code points lie before it, so only that block is looked at byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mktlens.llm.words import SPACE, slices, text_bytes

BLOCK = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class UnitTree:
    """Where the units of one text end, from per-byte flags of unit ends and of first bytes of code points."""

    def __init__(self, ends: np.ndarray, points: np.ndarray) -> None:
        self.flags = ends, points
        starts = np.arange(0, len(ends), BLOCK)
        self.tree = np.zeros((len(starts) + 1, 2), np.int64)
        if len(starts):
            self.tree[1:] = np.column_stack([np.add.reduceat(f, starts, dtype=np.int64) for f in self.flags])
        self.units = int(self.tree[:, 0].sum())
        self.top = step = 1
        while step < len(self.tree):
            # every second node of a level takes in the one before it
            self.tree[2 * step :: 2 * step] += self.tree[step :: 2 * step][: len(self.tree[2 * step :: 2 * step])]
            self.top, step = step, 2 * step

    def end_of(self, unit: int) -> tuple[int, int]:
        """Bytes and code points up to the end of the ``unit``-th unit; 0 is the start of the text."""
        if not unit:
            return 0, 0
        block, step, before = 0, self.top, np.zeros(2, np.int64)
        while step:
            if block + step < len(self.tree) and before[0] + self.tree[block + step, 0] < unit:
                block += step
                before = before + self.tree[block]
            step //= 2
        start = block * BLOCK
        ends, points = (f[start : start + BLOCK] for f in self.flags)
        size = int(np.flatnonzero(ends)[unit - before[0] - 1]) + 1
        return start + size, int(before[1] + np.count_nonzero(points[:size]))


def draws(key: str, seed: int) -> list[int]:
    """Four random numbers below 2**32 that depend on the document's id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def _examples(seed: int, rate: int, suffix_first: int):
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def example(key: str, text: bytes, tree: UnitTree) -> tuple[int, str, int | None, int | None, bytes]:
        one, two, chance, order = draws(key, seed)
        n = tree.units
        if not text or chance % 100 >= rate or any(m in text for m in markers):
            return n, "plain", None, None, text
        (a, first), (z, second) = (tree.end_of(u) for u in sorted((one % (n + 1), two % (n + 1))))
        prefix, suffix, middle = markers[0] + text[:a], markers[1] + text[z:], markers[2] + text[a:z]
        spm = order % 100 < suffix_first
        return n, "spm" if spm else "psm", first, second - first, (suffix + prefix if spm else prefix + suffix) + middle

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in slices(b, "body"):
                data, offsets = text_bytes(part.column("body"))
                word = ~SPACE[data]
                last = np.zeros(len(data), bool)
                last[offsets[1:][np.diff(offsets) > 0] - 1] = True
                # a unit ends with its word; white space at the end of a text is a unit of its own
                ends = last | (word & ~np.append(word[1:], False))
                points = (data & 0xC0) != 0x80
                raw, done = memoryview(data), []
                for key, a, z in zip(part.column("key").to_pylist(), offsets, offsets[1:]):
                    done.append(example(key, bytes(raw[a:z]), UnitTree(ends[a:z], points[a:z])))
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
                n, form, prefix, middle, text = (pa.array(c, t) for c, t in zip(zip(*done), kinds))
                yield pa.RecordBatch.from_arrays(
                    [part.column("own"), n, form, prefix, middle, text.cast(pa.string())],
                    names=["own", "n_units", "form", "prefix_chars", "middle_chars", "example"],
                )

    return run


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """One row per document: ``id_col``, n_units, form, prefix_chars, middle_chars and example.

    ``rate`` per cent of the documents are cut, and ``suffix_first`` per cent of
    those put the suffix first (form ``spm``, else ``psm``). The others stay as
    they are (``plain``, with null lengths), and so do empty and null texts and
    those that hold a marker. Cuts depend on the id and the seed alone, so rows
    with one id are cut by the same numbers; a missing id counts as empty text.
    """
    rows = docs.select(
        F.struct(F.col(id_col)).alias("own"),
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key"),
        F.col(text_col).alias("body"),
    )
    kind = docs.schema[id_col].dataType.simpleString()
    made = rows.mapInArrow(
        _examples(seed, rate, suffix_first),
        f"own struct<`{id_col}`:{kind}>, n_units long, form string, prefix_chars long, middle_chars long, example string",
    )
    return made.select("own.*", "n_units", "form", "prefix_chars", "middle_chars", "example")


def restored(example: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(example, "<[PSM]>")
    order = F.when(form == "psm", F.array(parts[1], parts[3], parts[2])).when(form == "spm", F.array(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", example).otherwise(F.array_join(order, ""))
