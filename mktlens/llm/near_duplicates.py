"""Near-duplicate documents by SetSketch registers, with every link confirmed on full shingle sets.

A document is the set of its distinct word shingles, and two documents are
linked if their sets have a Jaccard similarity of ``percent`` / 100 or more.

1. Each set gives ``BANDS`` x ``BAND_SIZE`` SetSketch registers: smallest hash
   values on an exponentially spaced scale, so that equal registers are as
   likely as the similarity. Equal sets fall into one class first.
2. Classes that agree on all registers of a band are candidates. At a similarity
   of 0.8 a link misses every band with a probability below 1 in 10 million. The
   joint likelihood of two sketches rules out most pairs, and what it connects forms
   families. Documents that only share a template are told apart here.
3. Inside a family, the full sets decide. Members that are already connected are
   not compared, so a family of near copies costs about one comparison each.
   Large bands and families are cut into blocks, so that no task holds a whole one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mktlens.llm.components import connected_components
from mktlens.llm.joins import documents_in, small_side
from mktlens.llm.words import find_words, mix, slices
from mktlens.session import ensure_checkpoint_dir

BANDS = 32
BAND_SIZE = 4
REGISTERS = BANDS * BAND_SIZE
SPACING = 1.001
TOP_REGISTER = 2**16 - 1
BLOCK_SHINGLES = 4_000_000
BLOCK_SKETCHES = 20_000
UNLIKELY = 30.0

_XOR = (mix(np.arange(REGISTERS), 11) >> np.uint64(32)).astype(np.uint32)[:, None]
_ODD = (mix(np.arange(REGISTERS), 12) >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words has none."""
    words = find_words(column, lower=True)
    first, hashes = words.windows(size)
    cuts = np.searchsorted(first, words.bounds)
    sets = [np.unique(hashes[a:z]) for a, z in zip(cuts, cuts[1:])]
    for short in range(1, size):
        texts = np.flatnonzero(words.counts == short)
        if len(texts):
            start, own = words.windows(short)
            for i, h in zip(texts, own[np.searchsorted(start, words.bounds[texts])]):
                sets[i] = mix(np.array([h]), short)
    return sets


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of one set, as 16-bit numbers."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 4096):
        np.minimum(low, ((short[i : i + 4096] ^ _XOR) * _ODD).min(axis=1), out=low)
    rate = -np.log1p(-(low + 0.5) / 2**32)
    return np.clip(np.floor(1 - np.log(rate) / np.log(SPACING)), 0, TOP_REGISTER).astype(np.uint16)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in slices(b, "body"):
                sets = shingle_sets(part.column("body"), size)
                keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                packed = np.array([registers(s) if len(s) else np.zeros(REGISTERS, np.uint16) for s in sets])
                bands = mix(packed.view(np.uint64)) + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                bounds = pa.array(np.arange(len(sets) + 1) * BANDS, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("row_id"), part.column("row_hash"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()), pa.ListArray.from_arrays(bounds, pa.array(bands.ravel().view(np.int64))), pa.array([r.tobytes() for r in packed], pa.binary())],
                    names=["row_id", "row_hash", "n_shingles", "set_key", "bands", "sketch"],
                )

    return run


def _members(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in slices(b, "body"):
                sets = shingle_sets(part.column("body"), size)
                own = [c for c in part.schema.names if c != "body"]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in own), pa.array([registers(s).tobytes() for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=[*own, "registers", "shingles"],
                )

    return run


def _plausible(mine: np.ndarray, others: np.ndarray, n: int | np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Whether two sketches' registers can come from sets at least so similar, by the joint likelihood.

    Of all registers, those above, below and equal follow a multinomial
    distribution given by both set sizes and the similarity.
    """
    above, below = (mine > others).sum(axis=1), (mine < others).sum(axis=1)
    u, v = n / (n + sizes), sizes / (n + sizes)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (SPACING - 1) / SPACING) / np.log(SPACING)
    up, down = chance(u - v * similarity), chance(v - u * similarity)
    seen = np.stack([above, below, REGISTERS - above - below])
    expected = np.stack([up, down, np.clip(1 - up - down, 1e-9, 1)]) * REGISTERS
    ratio = 2 * (seen * np.log(np.maximum(seen, 1e-300) / expected)).sum(axis=0)
    return (ratio <= UNLIKELY) | (seen[2] >= expected[2])


def _sketches(column: pa.Array) -> np.ndarray:
    return np.array([np.frombuffer(x, np.uint16) for x in column.to_pylist()], np.uint16).reshape(-1, REGISTERS)


def _alike(percent: int, mine: np.ndarray, others: np.ndarray, n: int | np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets with these sketches and sizes may be linked."""
    return (100 * np.minimum(sizes, n) >= percent * np.maximum(sizes, n)) & _plausible(mine, others, n, sizes, percent / 100)


def _likely_pairs(percent: int):
    """Pairs of a class and its band's first class that may be linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n, m = (b.column(c).to_numpy() for c in ("n_a", "n_b"))
            good = pa.array(_alike(percent, _sketches(b.column("sketch_a")), _sketches(b.column("sketch_b")), n, m))
            yield pa.RecordBatch.from_arrays([b.column(c).filter(good) for c in ("a", "b")], names=["a", "b"])

    return run


def _strays(percent: int):
    """Compares the strays of one part of a band with one block of all its classes, and connects their labels."""

    def run(table: pa.Table) -> pa.Table:
        node, label, n, stray = (table.column(c).to_numpy() for c in ("node", "label", "n_shingles", "stray"))
        sketch, found = _sketches(table.column("sketch")), []
        # a class may be here both as a stray and as a member
        inside = np.flatnonzero(~stray)
        _, label = np.unique(label, return_inverse=True)
        for i in np.flatnonzero(stray):
            others = inside[label[inside] != label[i]]
            # far too few equal registers for a link, whatever the likelihood
            others = others[np.count_nonzero(sketch[others] == sketch[i], axis=1) >= (percent / 100 - 0.35) * REGISTERS]
            others = others[_alike(percent, sketch[i], sketch[others], n[i], n[others])] if len(others) else others
            for own in np.unique(label[others]):
                found.append((node[i], node[others[label[others] == own][0]]))
                label[label == own] = label[i]
        return pa.table({c: pa.array([pair[k] for pair in found], pa.int64()) for k, c in enumerate("ab")})

    return run


def _families(classes: DataFrame, percent: int) -> DataFrame:
    """node and component of all classes that chains of likely links connect.

    Every class is first compared with the first one of each of its bands, which
    connects nearly all copies. In bands where that leaves several components, the
    classes outside the largest one are compared with all.
    """
    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1").select(F.col("band").alias("shared"), "b")
    held = banded.join(shared, F.col("band") == F.col("shared")).select("node", "band", "b").checkpoint()
    side = lambda c: classes.select(F.col("node").alias(f"of_{c}"), F.col("n_shingles").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}"))
    pairs = held.where("node <> b").select(F.col("node").alias("a"), "b").distinct()
    pairs = pairs.join(side("a"), F.col("a") == F.col("of_a")).join(side("b"), F.col("b") == F.col("of_b"))
    near = connected_components(pairs.select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(_likely_pairs(percent), "a long, b long")).checkpoint()

    known = near.withColumnRenamed("node", "member")
    labelled = held.join(known, F.col("node") == F.col("member"), "left").select("node", "band", F.coalesce("component", "node").alias("label"))
    parts = labelled.groupBy("band", "label").count().groupBy(F.col("band").alias("of")).agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.sum("count").alias("all"), F.max("count").alias("most")).where("all > most")
    blocks = lambda n: F.ceil(n / BLOCK_SKETCHES).cast("int")
    open_ = labelled.join(parts, F.col("band") == F.col("of")).select("node", "band", "label", (F.col("label") != F.col("main")).alias("outside"), blocks(F.col("all")).alias("blocks"), blocks(F.col("all") - F.col("most")).alias("parts"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    deal = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    members = open_.select("band", "node", "label", F.lit(False).alias("stray"), deal("blocks").alias("block"), every("parts").alias("part"))
    strays = open_.where("outside").select("band", "node", "label", F.lit(True).alias("stray"), every("blocks").alias("block"), deal("parts").alias("part"))
    sketched = members.union(strays).join(classes.select(F.col("node").alias("known"), "n_shingles", "sketch"), F.col("node") == F.col("known")).drop("known")
    more = sketched.groupBy("band", "block", "part").applyInArrow(_strays(percent), "a long, b long").checkpoint()
    if not more.limit(1).count():
        return near
    return connected_components(near.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))


def link_family(nodes: np.ndarray, labels: np.ndarray, sketches: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all members which any chain of links connects.

    Members with equal ``labels`` count as connected. Each member outside the
    largest component is compared with all that it is not connected to.
    """
    sizes, links = np.array([len(s) for s in sets]), []
    _, labels = np.unique(labels, return_inverse=True)
    open_ = np.ones(len(nodes), bool)
    while True:
        largest = np.argmax(np.bincount(labels)) if len(links) or len(np.unique(labels)) < len(labels) else -1
        todo = np.flatnonzero(open_ & (labels != largest))
        if not len(todo):
            return links
        i = todo[0]
        open_[i] = False
        others = np.flatnonzero((labels != labels[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])))
        if len(others):
            others = others[_plausible(sketches[i], sketches[others], sizes[i], sizes[others], percent / 100)]
            others = others[np.argsort(-(sketches[others] == sketches[i]).sum(axis=1), kind="stable")]
        for j in others:
            if labels[j] != labels[i]:
                at = np.searchsorted(sets[i], sets[j])
                common = np.count_nonzero(sets[i][np.minimum(at, sizes[i] - 1)] == sets[j])
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    links.append((int(nodes[i]), int(nodes[j])))
                    labels[labels == labels[j]] = labels[i]


def _links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(group: dict[int, tuple]) -> Iterator[pa.RecordBatch]:
            if len(group) > 1:
                labels, sketches, sets = zip(*group.values())
                found = link_family(np.array(list(group)), np.array(labels), np.array([np.frombuffer(x, np.uint16) for x in sketches]), [np.frombuffer(x, np.uint64) for x in sets], percent)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["a", "b"])

        now, group = None, {}
        for b in batches:
            for *key, node, label, sketch, shingles in zip(*(c.to_pylist() for c in b.columns)):
                if key != now:
                    yield from out(group)
                    now, group = key, {}
                group[node] = (label, sketch, shingles)
        yield from out(group)

    return run


def _compare(members: DataFrame, percent: int) -> DataFrame:
    """Links inside each group of (family, left, right)."""
    keys = ["family", "left", "right"]
    return members.select(*keys, "node", "label", "registers", "shingles").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_links(percent), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per document with the near-duplicate group that it belongs to.

    Words are compared without regard to the case of A to Z. Returns ``id_col``,
    n_shingles, component_id (the smallest id reachable over links, its own
    included), kept (the id is the component's) and row_hash (of the text). Texts
    that are null or without words are linked with nothing. Rows without an id
    link others, but name a group only if no member has an id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("row_id"), F.xxhash64(text_col).alias("row_hash"), F.col(text_col).alias("body"))
    kind = docs.schema[id_col].dataType.simpleString()
    signed = rows.mapInArrow(_signatures(shingle), f"row_id {kind}, row_hash long, n_shingles long, set_key binary, bands array<long>, sketch binary").checkpoint()
    classes = (
        signed.where("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("row_id").alias("lowest"), F.min(F.struct("row_hash", "row_id")).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    families = _families(classes, percent)

    sized = classes.select(F.col("node").alias("member"), "first", "n_shingles").join(families, F.col("member") == F.col("node"))
    blocks = sized.groupBy(F.col("component").alias("family")).agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    chosen = (
        sized.join(blocks, F.col("component") == F.col("family"))
        .select("node", "family", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"), F.col("first.row_hash").alias("text_hash"), F.col("first.row_id").alias("text_id"))
        .checkpoint()
    )
    members = (
        rows.join(small_side(chosen), (F.col("row_hash") == F.col("text_hash")) & F.col("row_id").eqNullSafe(F.col("text_id")))
        .select("node", "family", "blocks", "block", "body")
        .mapInArrow(_members(shingle), "node long, family long, blocks int, block int, registers binary, shingles binary")
    )
    # the first block of a family meets every other block, which connects most of a large family
    met = F.when(F.col("block") > 0, F.array("block")).when(F.col("blocks") > 1, F.sequence(F.lit(1), F.col("blocks") - 1)).otherwise(F.array(F.lit(0)))
    links = _compare(members.select("*", F.lit(0).alias("left"), F.explode(met).alias("right"), F.col("node").alias("label")), percent).checkpoint()
    if chosen.where("blocks > 1").limit(1).count():
        links = links.union(_link_rest(members.where("blocks > 1"), chosen.where("blocks > 1"), links, percent)).checkpoint()

    groups = connected_components(links)
    lowest = classes.select("node", "set_key", "lowest").join(groups.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left").select("set_key", "lowest", F.coalesce("component", "node").alias("component"))
    named = lowest.groupBy(F.col("component").alias("group")).agg(F.min("lowest").alias("component_id"))
    named = lowest.join(named, F.col("component") == F.col("group")).select(F.col("set_key").alias("class_key"), "component_id")
    return (
        signed.join(named, F.col("set_key") == F.col("class_key"), "left")
        .withColumn("component_id", F.when(F.col("set_key").isNull(), F.col("row_id")).otherwise(F.col("component_id")))
        .select(F.col("row_id").alias(id_col), "n_shingles", "component_id", F.col("row_id").eqNullSafe(F.col("component_id")).alias("kept"), "row_hash")
    )


def _link_rest(members: DataFrame, chosen: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links of what the first comparison left outside a large family's main component, against the whole family."""
    found = connected_components(links).select(F.col("node").alias("linked"), "component")
    labelled = chosen.join(found, F.col("node") == F.col("linked"), "left").select("node", "family", "blocks", F.coalesce("component", "node").alias("label"))
    main = labelled.groupBy("family", "label").count().groupBy(F.col("family").alias("of")).agg(F.max_by("label", "count").alias("main"))
    labelled = labelled.join(main, F.col("family") == F.col("of")).withColumn("outside", F.col("label") != F.col("main"))
    few = labelled.groupBy(F.col("family").alias("in")).agg(F.ceil(F.count_if("outside") * F.max("blocks") / F.count("*")).cast("int").alias("parts")).where("parts > 0")
    labelled = labelled.join(few, F.col("family") == F.col("in")).select(F.col("node").alias("known"), "label", "outside", "parts")
    every = members.join(labelled, F.col("node") == F.col("known"))
    part = F.pmod(F.xxhash64("node", F.lit(1)), "parts").cast("int")
    all_ = every.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("left"), F.col("block").alias("right"))
    rest = every.where("outside").select("*", part.alias("left"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("right"))
    return _compare(all_.union(rest), percent)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, and one of repeated rows.

    Different texts under one id stay or go together. Null texts and texts without
    words have no duplicates but repeated rows. All columns keep their values.
    """
    kept = near_duplicates(docs, id_col, text_col, shingle, percent).where("kept").groupBy(F.col(id_col).alias("of_id"), F.col("row_hash").alias("of_hash")).agg(F.count("*").alias("copies")).checkpoint()
    found = lambda table: documents_in(docs, table, id_col, text_col)
    repeated = kept.where("copies > 1")
    if not repeated.limit(1).count():
        return found(kept)
    return found(kept.where("copies = 1")).union(found(repeated).dropDuplicates([id_col, text_col]))
