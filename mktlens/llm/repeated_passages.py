"""Removal of word passages that occur more than once in a corpus.

Every window of ``window`` consecutive words whose word sequence also starts
anywhere else, in the same text or another, is repeated, and every word inside
a repeated window is removed.

Two passes find these windows without shuffling them all. The first counts, in
count-min sketches that the partitions fill and Spark merges, an anchor of each
window: its smallest hash of ``ANCHOR`` consecutive words. Equal windows have
equal anchors at different places, so an estimate of one proves a window unique.
The second pass groups only the other windows exactly. What it finds unique
after all is few, and is taken off again when the texts are rewritten.

The merged sketch has a fixed size whatever the corpus. A corpus that fills it
has more windows grouped exactly, with the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mktlens.llm.joins import small_side
from mktlens.llm.words import Words, find_words, mix, slices
from mktlens.session import ensure_checkpoint_dir

ANCHOR = 20
CELL_BITS = 27
SKETCH_ROWS = 2
SHARD_BITS = 20


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``size`` neighbours."""
    width, out = 1, values
    while width * 2 <= size:
        out = pick(out[:-width], out[width:])
        width *= 2
    rest = size - width
    return pick(out[: len(out) - rest], out[rest:]) if rest else out


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all windows, the anchor hash of each, and the anchor hashes of all anchor places."""
    short = min(ANCHOR, window)
    _, grams = words.windows(short)
    first, _ = words.windows(window)
    if not len(first):
        return first, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    # ``grams`` skips the ends of texts: place of each window's first gram in it
    ends = np.maximum(words.counts - short + 1, 0)
    text = np.searchsorted(words.bounds, first, side="right") - 1
    place = first - words.bounds[text] + np.concatenate(([0], np.cumsum(ends)))[text]
    span = window - short + 1
    lowest = _slide(grams, span, np.minimum)[place]
    reach = np.zeros(len(grams) + span - 1, np.uint64)
    reach[place + span - 1] = lowest
    # a gram is an anchor if it is the smallest of any window that holds it
    return first, lowest, grams[_slide(reach, span, np.maximum) == grams]


def _cells(anchors: np.ndarray, row: int) -> np.ndarray:
    return (mix(anchors, row + 1) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _sketch(text: str, window: int):
    """One partition's sketch: per shard, the cells met once and those met more often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = [_anchors(find_words(part.column(text)), window)[2] for b in batches for part in slices(b, text)]
        met = np.concatenate(met) if met else np.zeros(0, np.uint64)
        for row in range(SKETCH_ROWS):
            cells, counts = np.unique(_cells(met, row), return_counts=True)
            shards = cells >> SHARD_BITS
            cuts = np.searchsorted(shards, np.arange((1 << CELL_BITS - SHARD_BITS) + 1))
            local = (cells & ((1 << SHARD_BITS) - 1)).astype(np.uint32)
            found = [(s, local[a:b], counts[a:b]) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            if found:
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([(row << 32) + s for s, _, _ in found], pa.int64()),
                    "once": pa.array([c[n == 1].tobytes() for _, c, n in found], pa.binary()),
                    "more": pa.array([c[n > 1].tobytes() for _, c, n in found], pa.binary()),
                })

    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the partitions' sketches, which come sorted by shard; a bit says that a cell was met twice or more."""

    def done(shard: int, counts: np.ndarray) -> pa.RecordBatch:
        bits = np.packbits(counts > 1).tobytes()
        return pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int64()), "bits": pa.array([bits], pa.binary())})

    now, counts = None, np.zeros(0, np.uint8)
    for b in batches:
        for shard, once, more in zip(*(b.column(c).to_pylist() for c in ("shard", "once", "more"))):
            if shard != now:
                if now is not None:
                    yield done(now, counts)
                now, counts = shard, np.zeros(1 << SHARD_BITS, np.uint8)
            cells = np.frombuffer(once, np.uint32)
            counts[cells] = np.minimum(counts[cells] + 1, 2)
            counts[np.frombuffer(more, np.uint32)] = 2
    if now is not None:
        yield done(now, counts)


def _suspects(words: Words, window: int, sketch: np.ndarray) -> np.ndarray:
    """First words of the windows that the sketch cannot prove unique."""
    first, lowest, _ = _anchors(words, window)
    for row in range(SKETCH_ROWS):
        cells = _cells(lowest, row)
        keep = (sketch[row, cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1
        first, lowest = first[keep], lowest[keep]
    return first


def _candidates(text: str, window: int, sketch):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in slices(b, text):
                words = find_words(part.column(text))
                start = _suspects(words, window, sketch.value)
                every, hashes = words.windows(window)
                hashes = hashes[np.searchsorted(every, start)]
                row = np.searchsorted(words.bounds, start, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes.view(np.int64)),
                        part.column("row_id").take(pa.array(row)),
                        part.column("row_hash").take(pa.array(row)),
                        pa.array((start - words.bounds[row]).astype(np.int32)),
                    ],
                    names=["window_hash", "row_id", "row_hash", "place"],
                )

    return run


def _rewrite(text: str, window: int, sketch, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in slices(b, text):
                words = find_words(part.column(text))
                repeated = np.zeros(len(words.hashes) + 1, np.int32)
                repeated[_suspects(words, window, sketch.value)] = 1
                for i, places in enumerate(part.column("unique_places").to_pylist()):
                    if places:
                        repeated[words.bounds[i] + np.array(places)] = 0
                ends = np.concatenate((np.zeros(window, np.int32), repeated))[: len(repeated)]
                kept = np.cumsum(repeated - ends)[:-1] == 0
                texts, digests, removed = [], [], []
                for t, a, z in zip(part.column(text).to_pylist(), words.bounds, words.bounds[1:]):
                    mask = kept[a:z]
                    left = b" ".join(compress((t or "").encode().split(), mask.tolist()))
                    digests.append(hashlib.sha256(left).hexdigest())
                    removed.append(int(z - a - np.count_nonzero(mask)))
                    texts.append(left.decode() if keep_text and t is not None else None)
                own = [c for c in part.schema.names if c not in (text, "row_id", "row_hash", "unique_places")]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in own), pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())]
                    + ([pa.array(texts, pa.string())] if keep_text else []),
                    names=[*own, "n_words", "n_removed", "kept_sha256", *(["kept_text"] if keep_text else [])],
                )

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35, keep_text: bool = True) -> DataFrame:
    """One row per document without the words of repeated ``window``-word passages.

    Returns ``id_col``, n_words, n_removed, kept_sha256 (SHA-256 of the words
    left, joined by one space) and, with ``keep_text``, kept_text. A null text
    has no words and a null kept_text. Repeated rows repeat each other's
    passages, so all their windows go. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(F.col(id_col).alias("row_id"), F.col(text_col).alias("body"))
    shards = (
        rows.select("body")
        .mapInArrow(_sketch("body", window), "shard long, once binary, more binary")
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_merge, "shard long, bits binary")
    )
    bits = np.zeros((SKETCH_ROWS, 1 << CELL_BITS - 3), np.uint8)
    width = 1 << SHARD_BITS - 3
    for r in shards.collect():
        at = (r.shard & 0xFFFFFFFF) * width
        bits[r.shard >> 32, at : at + width] = np.frombuffer(r.bits, np.uint8)
    sketch = spark.sparkContext.broadcast(bits)

    rows = rows.withColumn("row_hash", F.xxhash64("body"))
    kind = docs.schema[id_col].dataType.simpleString()
    unique = (
        rows.mapInArrow(_candidates("body", window, sketch), f"window_hash long, row_id {kind}, row_hash long, place int")
        .groupBy("window_hash")
        .agg(F.count("*").alias("n"), *(F.max(c).alias(c) for c in ("row_id", "row_hash", "place")))
        .where("n = 1")
        .groupBy("row_id", "row_hash")
        .agg(F.collect_list("place").alias("unique_places"))
        .checkpoint()
    )
    unique = unique.select(F.col("row_id").alias("u_id"), F.col("row_hash").alias("u_hash"), "unique_places")
    joined = rows.join(
        small_side(unique, F.size("unique_places") * 4 + 64),
        F.col("row_id").eqNullSafe(F.col("u_id")) & (F.col("row_hash") == F.col("u_hash")),
        "left",
    )
    return joined.select(F.col("row_id").alias(id_col), "body", "row_hash", "unique_places").mapInArrow(
        _rewrite("body", window, sketch, keep_text),
        f"`{id_col}` {kind}, n_words long, n_removed long, kept_sha256 string" + (", kept_text string" if keep_text else ""),
    )
