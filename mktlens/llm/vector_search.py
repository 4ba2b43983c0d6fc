"""Exact top-k search by inner product that reads sorted lists and no more of them than it needs.

Vectors are dealt into blocks. In a block, each component has a list of the
vectors sorted by it. For a query, every list is read from its best end, so a
vector's score lies between two bounds: what was read of it, plus the least or the
most that the unread part of each other list can add. Reading stops when few vectors
can still be among the best; the scores of those are then resolved exactly. A
query's best vectors of all blocks are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 2048
BLOCK_QUERIES = 4096
LEVELS = 256
FIRST_ROOM, NARROWER = 0.15, 0.4  # how much of the widest list's range may stay unread at first, and what is left of it each round


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, shorter ones filled up with zeros. Of rows with one id, the smallest vector counts."""
    table = table.combine_chunks()
    ids = table.column("id").to_numpy()
    if len(np.unique(ids)) < len(ids):
        smallest = {}
        for i, v in zip(ids.tolist(), table.column("vector").to_pylist()):
            smallest[i] = min(v, smallest.get(i, v))
        ids, rows = np.array(list(smallest)), pa.chunked_array([pa.array(list(smallest.values()), pa.list_(pa.int64()))])
    else:
        rows = table.column("vector")
    rows = rows.combine_chunks()
    rows = rows.chunk(0) if isinstance(rows, pa.ChunkedArray) else rows
    sizes = np.diff(rows.offsets.to_numpy())
    out = np.zeros((len(ids), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = rows.flatten().to_numpy()
    return ids, out


class SortedLists:
    """The vectors of one block, in one list per component, with marks at ``LEVELS`` even steps of its range."""

    def __init__(self, vectors: np.ndarray) -> None:
        order = np.argsort(vectors, axis=0, kind="stable")
        self.order, self.values = order.T.ravel(), np.take_along_axis(vectors, order, axis=0).T.astype(float)
        self.low, self.range = self.values[:, 0], self.values[:, -1] - self.values[:, 0]
        steps = np.arange(LEVELS + 1) / LEVELS
        # how many values lie within each step of the list's lower and of its upper end
        self.near_low = np.array([np.searchsorted(v, v[0] + steps * (v[-1] - v[0]), "right") for v in self.values])
        self.near_high = np.array([len(v) - np.searchsorted(v, v[-1] - steps * (v[-1] - v[0]), "left") for v in self.values])

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that may be among the ``k`` best, ties with the last included."""
        n = self.values.shape[1]
        used = np.flatnonzero(query)
        if n <= 4 * k or not len(used):
            return np.arange(n)
        weight = query[used].astype(float)
        spread = np.abs(weight) * self.range[used]
        worst = np.minimum(weight * self.low[used], weight * (self.low + self.range)[used])
        unread, known, seen = np.full(len(used), n), np.zeros(n), np.zeros((len(used), n))
        left, room = np.arange(n), FIRST_ROOM * spread.max()
        step = np.full(len(used), LEVELS)
        while len(left) > max(4 * k, n // 64) and step.any():
            # read each list until what follows adds at most about ``room`` more than its worst value
            step = np.minimum(LEVELS, room / np.maximum(spread, 1) * LEVELS).astype(int)
            rest = np.minimum(unread, np.where(weight > 0, self.near_low[used, step], self.near_high[used, step]))
            count = unread - rest
            start = used * n + np.where(weight > 0, rest, n - unread)
            places = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
            ids = self.order[places]
            known += np.bincount(ids, self.values.ravel()[places] * np.repeat(weight, count), n)
            seen.ravel()[np.repeat(np.arange(len(used)) * n, count) + ids] = 1
            unread, room = rest, room * NARROWER
            # a list where a vector was not met yet adds its worst value at least
            lower = known + worst.sum() - worst @ seen
            most = spread * step / LEVELS
            upper = lower + most.sum() - most @ seen
            bar = np.partition(lower, n - k)[n - k]
            left = np.flatnonzero(upper >= bar - 1e-9 * np.abs(worst).sum())
        return left


def _best_of_block(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(vectors) and len(queries):
            ids, rows = _matrix(vectors)
            own, asked = _matrix(queries)
            width = max(rows.shape[1], asked.shape[1])
            rows, asked = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (rows, asked))
            lists = SortedLists(rows)
            for query_id, query in zip(own, asked):
                # one more, since the query itself may be among them
                near = lists.candidates(query, k + 1)
                near = near[ids[near] != query_id]
                scores = rows[near] @ query
                top = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(top), query_id), ids[near][top], scores[top]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    return run


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; NULL for a vector that is null or holds a null or non-finite one."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Components are first multiplied by ``scale`` and rounded down. Returns
    query_id, rank (from 1), ``id_col`` and score; equal scores are ranked by id. A
    row is never its own neighbour. Rows take no part if their id or vector is null
    or a component is null or not finite. Shorter vectors count as followed by
    zeros. Ids are whole numbers, and rows with one id count as one.

    Every block of queries meets every block of vectors in a task of its own. The
    blocks are dealt by id, so equal vectors spread over them.
    """

    def blocks(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
        n = max(1, -(-rows.count() // size))
        usable = rows.select(F.col(id_col).cast("long").alias("id"), whole_numbers(F.col(vector_col), scale).alias("vector")).where("id IS NOT NULL AND vector IS NOT NULL")
        return usable.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")), n

    rows, n_blocks = blocks(vectors, BLOCK_VECTORS)
    asked, n_asked = blocks(queries, BLOCK_QUERIES)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.select("id", "vector", F.col("block").alias("of"), every(n_asked).alias("for"))
    right = asked.select("id", "vector", every(n_blocks).alias("of"), F.col("block").alias("for"))
    found = left.groupBy("of", "for").cogroup(right.groupBy("of", "for")).applyInArrow(_best_of_block(k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
