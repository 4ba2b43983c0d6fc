"""The tree of shared beginnings of conversations, with the tokens that sharing them saves.

A node is a distinct sequence of first turns, known by a chained hash.

1. Nodes of one conversation have nothing below them but the rest of it, so their
   figures follow from the node alone.
2. Conversations that share nodes are dealt to shards by their longest beginnings
   that not too many share. A shard packs its turns into a double-array trie over
   dense turn ids, counts along each conversation, and sums up from the leaves.
3. Nodes above all shards, which very many conversations share, are few. Every
   subtree below them hands its sums to one conversation's path, and adding up these
   paths merges the shards' figures.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mktlens.llm.joins import small_side
from mktlens.session import ensure_checkpoint_dir

SHARD_CONVERSATIONS = 2_000
SHARD_TURNS = 100_000
FIGURES = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
NO_ENDS = hashlib.sha256(b"").hexdigest()
_PATH = "conv_id long, depth long, node binary, up binary, label long, size long, last boolean"
_SHARD = "node binary, up binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node that each turn leads to; a conversation's turns follow each other."""
    now, held, names = None, None, ["conv_id", "depth", "node", "up", "label", "size", "last"]

    def out(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    for b in batches:
        rows = []
        for conv, role, text in zip(*(b.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if held:
                rows.append((*held, conv != now))
            if not held or conv != now:
                now, depth, up = conv, 0, b""
            said, name = text.encode(), role.encode()
            turn = hashlib.blake2b(len(name).to_bytes(8, "big") + name + said, digest_size=16).digest()
            node, depth = hashlib.blake2b(up + turn, digest_size=16).digest(), depth + 1
            held = (conv, depth, node, up, int.from_bytes(turn[:8], "big", signed=True), len(said))
            up = node
        if rows:
            yield out(rows)
    if held:
        yield out([(*held, True)])


class DoubleArrayTrie:
    """A trie whose node ``s`` has its child for turn id ``c`` at ``base[s] + c``, where ``check`` names ``s``."""

    def __init__(self, children: dict[int, list[int]]) -> None:
        """``children`` maps provisional nodes to their (turn id, child) pairs; node 0 is the root."""
        self.base, self.check = [0], [0]
        free, waiting = 1, [(0, 0)]
        while waiting:
            given, at = waiting.pop()
            below = children.get(given)
            if not below:
                continue
            ids = sorted(c for c, _ in below)
            while free < len(self.check) and self.check[free] >= 0:
                free += 1
            slot = free
            while not all(slot + c - ids[0] >= len(self.check) or self.check[slot + c - ids[0]] < 0 for c in ids):
                slot += 1
            self.base[at] = slot - ids[0]
            more = slot + ids[-1] - ids[0] + 1 - len(self.check)
            self.base += [0] * more
            self.check += [-1] * more
            for c, child in below:
                self.check[self.base[at] + c] = at
                waiting.append((child, self.base[at] + c))

    def step(self, node: int, turn: int) -> int:
        """The child for a turn id, or -1."""
        to = self.base[node] + turn
        return to if 0 < to < len(self.check) and self.check[to] == node else -1


def trie_of(paths: list[list[int]]) -> DoubleArrayTrie:
    """The double-array trie of sequences of turn ids."""
    children, known = {}, {}
    for path in paths:
        at = 0
        for c in path:
            to = known.get((at, c))
            if to is None:
                to = known[at, c] = len(known) + 1
                children.setdefault(at, []).append((c, to))
            at = to
    return DoubleArrayTrie(children)


def _ends(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def _shard(rows: list[tuple]) -> list[tuple]:
    """The figures of one shard's nodes, from its conversations' shared turns in order."""
    _, dense = np.unique([r[4] for r in rows], return_inverse=True)
    starts = [i for i, r in enumerate(rows) if not i or r[0] != rows[i - 1][0]] + [len(rows)]
    spans = list(zip(starts, starts[1:]))
    dense = dense.tolist()
    trie = trie_of([dense[a:z] for a, z in spans])
    size = len(trie.check)
    convs, lowest, children, leaves, saved, seen, ends = [0] * size, [None] * size, [0] * size, [0] * size, [0] * size, [None] * size, {}
    order = []
    for a, z in spans:
        at, conv = 0, rows[a][0]
        for i in range(a, z):
            at = trie.step(at, dense[i])
            if not convs[at]:
                order.append(at)
                seen[at] = rows[i]
            convs[at] += 1
            lowest[at] = conv if lowest[at] is None else min(lowest[at], conv)
        if rows[z - 1][6]:
            ends.setdefault(at, []).append(conv)
        else:  # the rest of the conversation is its own, and is one more child and leaf
            children[at] += 1
            leaves[at] += 1
    for at in reversed(order):  # children come after their parents
        leaves[at] = leaves[at] or 1
        saved[at] += (convs[at] - 1) * seen[at][5]
        up = trie.check[at]
        if up:
            children[up] += 1
            leaves[up] += leaves[at]
            saved[up] += saved[at]
    return [
        (seen[at][2], seen[at][3], lowest[at], seen[at][1], lowest[trie.check[at]], convs[at], children[at], leaves[at], saved[at], _ends(ends.get(at, [])))
        for at in order
    ]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = ["node", "up", *FIGURES]
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string()]

    def out(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*_shard(rows)), kinds)], names=fields)

    now, rows = None, []
    for b in batches:
        for shard, *row in zip(*(c.to_pylist() for c in b.columns)):
            if rows and shard != now:
                yield out(rows)
                rows = []
            now = shard
            rows.append(tuple(row))
    if rows:
        yield out(rows)


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's conversation ids, read in order."""
    done = lambda: pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])
    now, digest = None, None
    for b in batches:
        for node, conv in zip(b.column("node").to_pylist(), b.column("conv_id").to_pylist()):
            if digest and node == now:
                digest.update(f",{conv}".encode())
                continue
            if digest:
                yield done()
            now, digest = node, hashlib.sha256(str(conv).encode())
    if digest:
        yield done()


def _digests(ends: DataFrame) -> DataFrame:
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").select("node", "conv_id").mapInArrow(_end_digests, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, empty: DataFrame | None = None, shard_conversations: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``turns`` has conv_id (a whole number), turn, role and text; ``empty`` lists the
    conv_id of conversations without turns. Turns are ordered by number, null first,
    and equal numbers by role and text; null roles and texts are empty. Rows
    without a conv_id are left out.

    Returns conv_id (the node's smallest conversation), depth (its turns),
    parent_conv_id, n_convs, n_children, n_leaves and saved_tokens (summed over all
    nodes from here down: the last text's UTF-8 bytes times all its conversations but
    one), and ends_sha256 (of the ids of the conversations that end here).
    Without any conversation there is no node.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    said = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ordered = said.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    paths = ordered.select("conv_id", "role", "text").mapInArrow(_paths, _PATH).checkpoint()
    nodes = (
        paths.groupBy("node")
        .agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("up").alias("up"), F.first("size").alias("size"), F.bool_or("last").alias("ends"))
        .checkpoint()
    )
    shared = nodes.where("n_convs > 1")
    # fewer than one in ``shard_conversations`` turns
    top = nodes.where(F.col("n_convs") > shard_conversations).select(F.col("node").alias("top_node"))
    in_top = F.col("node") == F.col("top_node")

    alone = _alone(nodes.where("n_convs = 1"), shared)
    below = paths.join(small_side(top, 48), in_top, "left_anti").join(shared.select("node"), "node", "left_semi")
    sharded = _in_shards(below.select(*paths.columns)).checkpoint()
    above = _above(paths, nodes, nodes.join(small_side(top, 48), in_top, "left_semi"), sharded, alone).checkpoint()
    # a shard's first nodes hang under nodes above it
    parents = above.select(F.col("node").alias("of"), F.col("conv_id").alias("parent"))
    named = sharded.join(small_side(parents), F.col("up") == F.col("of"), "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent"))
    rows = reduce(DataFrame.unionByName, [t.select(*FIGURES) for t in (alone, named, above)])
    return _with_root(rows, paths.where("depth = 1").select("conv_id"), empty)


def _alone(single: DataFrame, shared: DataFrame) -> DataFrame:
    """The figures of nodes with one conversation; parent_conv_id is that conversation unless others share the parent."""
    parents = shared.select(F.col("node").alias("of"), F.col("conv_id").alias("parent"))
    return single.join(parents, F.col("up") == F.col("of"), "left").select(
        "up",
        "conv_id",
        "depth",
        F.coalesce("parent", F.when(F.col("depth") > 1, F.col("conv_id"))).alias("parent_conv_id"),
        F.lit(1).cast("long").alias("n_convs"),
        F.when(F.col("ends"), 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NO_ENDS).alias("ends_sha256"),
    )


def _in_shards(below: DataFrame) -> DataFrame:
    """The figures of shared nodes under the topmost ones, each subtree within one shard."""
    shards = max(1, -(-below.count() // SHARD_TURNS))
    first = F.first("node").over(Window.partitionBy("conv_id").orderBy("depth"))
    own = below.withColumn("first", first).withColumn("shard", F.pmod(F.xxhash64("first"), F.lit(shards)))
    # equal turns under different parents start different subtrees
    own = own.withColumn("label", F.when(F.col("node") == F.col("first"), F.xxhash64("first")).otherwise(F.col("label")))
    dealt = own.repartition("shard").sortWithinPartitions("shard", "conv_id", "depth")
    return dealt.select("shard", *below.columns).mapInArrow(_shards, _SHARD)


def _above(paths: DataFrame, nodes: DataFrame, top: DataFrame, sharded: DataFrame, alone: DataFrame) -> DataFrame:
    """The figures of the topmost nodes, merged from all subtrees below them."""
    own = top.select(F.col("node").alias("top_node"))
    is_top = lambda table, column: table.join(small_side(own, 48), F.col(column) == F.col("top_node"), "left_semi")
    children = is_top(nodes, "up").groupBy(F.col("up").alias("of")).agg(F.count("*").alias("n_children"))
    known = top.join(children, F.col("node") == F.col("of"), "left").drop("of").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")).checkpoint()
    sums = [
        known.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved")),
        *[is_top(t, "up").select("conv_id", F.col("depth") - 1, "n_leaves", "saved_tokens") for t in (sharded, alone)],
    ]
    handed = reduce(DataFrame.union, sums).groupBy(F.col("conv_id").alias("by"), F.col("depth").alias("at")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    path = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    merged = (
        is_top(paths, "node")
        .join(handed, (F.col("conv_id") == F.col("by")) & (F.col("depth") == F.col("at")), "left")
        .select("node", F.sum("leaves").over(path).alias("leaves"), F.sum("saved").over(path).alias("saved"))
        .groupBy(F.col("node").alias("of"))
        .agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    )
    ends = _digests(is_top(paths.where("last"), "node")).withColumnRenamed("node", "ended")
    parents = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        known.join(merged, F.col("node") == F.col("of"))
        .join(ends, F.col("node") == F.col("ended"), "left")
        .join(parents, F.col("up") == F.col("parent"), "left")
        .select("node", *FIGURES[:-1], F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
    )


def _with_root(rows: DataFrame, started: DataFrame, empty: DataFrame | None) -> DataFrame:
    """All nodes with the root, which every conversation shares."""
    none = started.where("false") if empty is None else empty.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
    every = started.union(none).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    first = rows.where("depth = 1").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    ends = _digests(none.withColumn("node", F.lit(b""))).agg(F.coalesce(F.max("ends_sha256"), F.lit(NO_ENDS)).alias("ends_sha256"))
    root = every.crossJoin(first).crossJoin(ends).where("n_convs > 0").select(
        "conv_id",
        F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
        "ends_sha256",
    )
    # the first turns hang under the root
    top = every.select(F.col("conv_id").alias("root"))
    named = rows.crossJoin(F.broadcast(top)).withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.col("root")).otherwise(F.col("parent_conv_id")))
    return named.select(*FIGURES).unionByName(root)
