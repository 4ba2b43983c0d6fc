"""Finds passages of benchmark items in training texts.

The benchmark items form an inverted index with BM25 weights. Its terms are pairs
of neighbouring words, since single words are too common to tell a passage from
the rest, and each item's weights are scaled so that a passage with all of them
scores 1. Every text is cut into
overlapping passages, and each passage is a query: block-max WAND returns all
items with a score of ``threshold`` or more. An item counts as leaked if the text
then holds ``overlap`` of the shingles both of its question and of its answer,
which is its last sentence, or if the two stand there one after the other with few
words changed, added or missing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mktlens.llm.joins import documents_in
from mktlens.llm.words import find_words, slices
from mktlens.session import ensure_checkpoint_dir

K1, B = 1.2, 0.75
BLOCK = 32
SHINGLE = 5
CHANGED = 2  # words that may differ in a short question or answer, but no more than half of it
SHORTEST_PASSAGE = 128
INDEX_BYTES = 16 << 20

_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LAST_SENTENCE = re.compile(r"[.!?:]\s+(?=[^.!?:]*\w[^.!?:]*[.!?:]*\s*$)")


def _words(texts: pa.Array):
    return find_words(pc.utf8_lower(pc.fill_null(texts, "")), separators=_SEPARATORS)


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Order-dependent hashes of all runs of ``size`` words."""
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(out)]
    return out


def _edits(words: np.ndarray, text: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Fewest changed, added or missing words if ``words`` end at each place of the text.

    ``before`` has what it costs to begin at each place; places lie between the text's words.
    """
    place = np.arange(len(before))
    row = np.minimum.accumulate(before - place) + place
    for word in words:
        new = row + 1
        new[1:] = np.minimum(new[1:], row[:-1] + (text != word))
        row = np.minimum.accumulate(new - place) + place
    return row


class Index:
    """Postings of each term by item, in blocks that know their largest weight."""

    def __init__(self, items: list[tuple[object, str]]) -> None:
        self.ids = [i for i, _ in items]
        words = _words(pa.array([t for _, t in items], pa.string()))
        self.texts = [words.hashes[a:z] for a, z in zip(words.bounds, words.bounds[1:])]
        heads = [m.end() if (m := _LAST_SENTENCE.search(t)) else len(t) for _, t in items]
        self.heads = _words(pa.array([t[:n] for (_, t), n in zip(items, heads)], pa.string())).counts
        self.passage = max(SHORTEST_PASSAGE, 2 * int(words.counts.max(initial=0)))

        first, pairs = words.windows(2)
        item = np.searchsorted(words.bounds, first, side="right") - 1
        self.terms, term = np.unique(pairs, return_inverse=True)
        pair, times = np.unique(term * max(1, len(items)) + item, return_counts=True)
        term, item = pair // max(1, len(items)), pair % max(1, len(items))
        having = np.bincount(term, minlength=len(self.terms))
        rarity = np.log1p((len(items) - having + 0.5) / (having + 0.5))
        length = words.counts / max(1.0, words.counts.mean()) if len(items) else words.counts
        weight = rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * length[item]))
        weight /= np.bincount(item, weight, minlength=len(items))[item]
        bounds = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.best = np.array([weight[a:z].max() for a, z in zip(bounds, bounds[1:])])
        self.postings = [(item[a:z].tolist(), weight[a:z].tolist(), [float(weight[k : min(k + BLOCK, z)].max()) for k in range(a, z, BLOCK)]) for a, z in zip(bounds, bounds[1:])]

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """All items that the terms give a score of at least ``threshold``."""
        end, out = len(self.ids), []
        # each cursor: current item, place in the list, term
        cursors = [[self.postings[t][0][0], 0, t] for t in terms]

        def advance(cursor: list, to: int) -> None:
            own, at = self.postings[cursor[2]][0], cursor[1]
            while at < len(own) and own[at] < to:
                at += 1
            cursor[0], cursor[1] = own[at] if at < len(own) else end, at

        while True:
            cursors.sort()
            bound, pivot = 0.0, None
            for k, (item, _, term) in enumerate(cursors):
                if item == end:
                    break
                bound += self.best[term]
                if bound >= threshold:
                    pivot = k
                    break
            if pivot is None:
                return out
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            blocks, skip = 0.0, end
            for cursor in cursors[: pivot + 1]:
                if cursor[0] < item:
                    advance(cursor, item)
                own, _, tops = self.postings[cursor[2]]
                if cursor[0] < end:
                    block = cursor[1] // BLOCK
                    blocks += tops[block]
                    skip = min(skip, own[min((block + 1) * BLOCK, len(own)) - 1] + 1)
            if blocks < threshold:
                # nothing can score enough before a block ends or a further term begins
                following = cursors[pivot + 1][0] if pivot + 1 < len(cursors) else end
                skip = max(item + 1, min(skip, following))
                for cursor in cursors[: pivot + 1]:
                    advance(cursor, skip)
                continue
            score = sum(self.postings[t][1][at] for i, at, t in cursors[: pivot + 1] if i == item)
            if score >= threshold:
                out.append((item, score))
            for cursor in cursors[: pivot + 1]:
                advance(cursor, item + 1)

    def overlaps(self, item: int, text: np.ndarray) -> tuple[float, float]:
        """Shares of the question's and the answer's shingles that the text holds."""
        words, head = self.texts[item], int(self.heads[item])
        size = min(SHINGLE, len(words))
        found = np.isin(_shingles(words, size), _shingles(text, size))
        # shingles that reach into the answer belong to it
        cut = max(0, head - size + 1)
        question, answer = found[:cut], found[cut:]
        return tuple(float(x.mean()) if len(x) else float(found.mean()) for x in (question, answer))

    def aligned(self, item: int, text: np.ndarray, overlap: float) -> tuple[float, float] | None:
        """Shares of the question's and the answer's words that stand in the text in their order, or None if too few do."""
        words, head = self.texts[item], int(self.heads[item])
        before, shares = np.zeros(len(text) + 1, np.int64), []
        for part in (words[:head], words[head:]):
            most = max(int((1 - overlap) * len(part) + 1e-9), min(CHANGED, len(part) // 2))
            edits = _edits(part, text, before)
            if edits.min() > most:
                return None
            shares.append(1 - float(edits.min()) / max(1, len(part)))
            before = np.where(edits <= most, 0, len(text) + len(words))
        return shares[0], shares[1]


def _search(shared, threshold: float, overlap: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: Index = shared.value
        half, n_terms = index.passage // 2, len(index.terms)
        for b in batches:
            for part in slices(b, "body"):
                words = _words(part.column("body"))
                first, own = words.windows(2)
                term = np.minimum(np.searchsorted(index.terms, own), n_terms - 1)
                known = index.terms[term] == own
                first, term = first[known], term[known]
                # half passages are numbered through, and one is left free between texts
                text = np.searchsorted(words.bounds, first, side="right") - 1
                halves = words.counts // half + 2
                base = np.cumsum(halves) - halves
                at = base[text] + (first - words.bounds[text]) // half
                pairs = np.unique(at * n_terms + term)
                bound = np.bincount(pairs // n_terms, index.best[pairs % n_terms], minlength=int(halves.sum()) + 1)
                rows: dict[tuple[int, int], float] = {}
                for k in np.flatnonzero(bound[:-1] + bound[1:] >= threshold):
                    a, z = np.searchsorted(pairs, [k * n_terms, (k + 2) * n_terms])
                    terms = np.unique(pairs[a:z] % n_terms)
                    if index.best[terms].sum() >= threshold:
                        doc = int(np.searchsorted(base, k, side="right")) - 1
                        for item, score in index.search(terms.tolist(), threshold):
                            rows[doc, item] = max(score, rows.get((doc, item), 0.0))
                found = []
                for (doc, item), score in rows.items():
                    own = words.hashes[words.bounds[doc] : words.bounds[doc + 1]]
                    shares = index.overlaps(item, own)
                    if min(shares) < overlap:
                        shares = index.aligned(item, own, overlap)
                    if shares:
                        found.append((doc, index.ids[item], score, *shares))
                if found:
                    doc, item, *figures = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("row_id").take(pa.array(doc)), part.column("row_hash").take(pa.array(doc)), pa.array(item), *(pa.array(x, pa.float64()) for x in figures)],
                        names=["row_id", "row_hash", "item_id", "score", "question_overlap", "answer_overlap"],
                    )

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5, overlap: float = 0.8) -> DataFrame:
    """One row per document and benchmark item (item_id, text) that it holds.

    Returns ``id_col``, row_hash (of the text), item_id, score, question_overlap and
    answer_overlap: shares of shingles, or of words where a copy differs in some. Items of fewer than two words or without an id, and null texts, match nothing.
    A benchmark of more than ``INDEX_BYTES`` is searched in parts of about that size.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("row_id"), F.xxhash64(text_col).alias("row_hash"), F.col(text_col).alias("body"))
    items = benchmark.select("item_id", "text").where(F.col("item_id").isNotNull() & F.col("text").rlike("[\\p{L}\\p{N}]")).distinct()
    parts = 1 + int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // INDEX_BYTES
    kinds = {"row_id": docs.schema[id_col], "item_id": benchmark.schema["item_id"]}
    schema = f"row_id {kinds['row_id'].dataType.simpleString()}, row_hash long, item_id {kinds['item_id'].dataType.simpleString()}, score double, question_overlap double, answer_overlap double"
    found = []
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        index = Index(sorted(map(tuple, own)))
        if len(index.terms):
            found.append(rows.mapInArrow(_search(spark.sparkContext.broadcast(index), threshold, overlap), schema))
    return reduce(DataFrame.union, found or [spark.createDataFrame([], schema)]).withColumnRenamed("row_id", id_col)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item, in all their own columns.

    Null and empty texts hold none, and repeated rows go or stay together.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    leaked = find_leaks(docs, benchmark, id_col, text_col).select(F.col(id_col).alias("of_id"), F.col("row_hash").alias("of_hash")).distinct().checkpoint()
    return documents_in(docs, leaked, id_col, text_col, "left_anti")
