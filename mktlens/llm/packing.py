"""Packs token sequences of many lengths into training sequences of one size.

The histogram of all lengths decides which lengths share a sequence. Patterns of
one to three lengths that fill a sequence exactly are enumerated, and a
non-negative least squares fit says how often to repeat each. The counts are
rounded down, and the lengths left over are packed best fit first, still as
counts of equal lengths. So the plan depends on the histogram alone, whose size
is fixed, and each task looks up the places of its own pieces in it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mktlens.llm.tokens import word_ids
from mktlens.llm.words import slices
from mktlens.session import ensure_checkpoint_dir

STEPS = 100


def _patterns(histogram: np.ndarray) -> np.ndarray:
    """Rows of up to three lengths with documents that add up to the capacity, padded with 0."""
    size = len(histogram) - 1
    have = np.flatnonzero(histogram)
    one = [[size, 0, 0]] if histogram[size] else []
    pairs = have[(have * 2 <= size) & (have > 0)]
    pairs = pairs[histogram[size - pairs] > 0]
    pairs = pairs[pairs < size]
    a, b = np.meshgrid(have, have, indexing="ij")
    c = size - a - b
    good = (a <= b) & (b <= c) & (c > 0)
    a, b, c = a[good], b[good], c[good]
    good = histogram[c] > 0
    return np.concatenate([np.array(one, int).reshape(-1, 3), np.column_stack([size - pairs, pairs, 0 * pairs]), np.column_stack([c, b, a])[good]])


def fit_patterns(histogram: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """How often to use each pattern: non-negative least squares by accelerated projected gradients."""
    target = histogram.astype(float)
    target[0] = 0
    used = patterns > 0
    scale = np.bincount(patterns.ravel(), minlength=len(histogram)).astype(float)
    scale[0] = 0
    # each pattern's own step: the sum over its lengths of how many patterns use them bounds the curvature
    step = 1 / (used * scale[patterns]).sum(axis=1)
    x = y = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(STEPS):
        made = np.bincount(patterns.ravel(), np.repeat(y, 3), minlength=len(histogram))
        gap = made - target
        gap[0] = 0
        new = np.maximum(0, y - step * gap[patterns].sum(axis=1))
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        y, x, momentum = new + (momentum - 1) / following * (new - x), new, following
    return x


def plan_sequences(histogram: np.ndarray) -> np.ndarray:
    """Places for all pieces: rows of length, offset, first sequence and number of consecutive sequences.

    ``histogram[n]`` is the number of pieces of length n, up to the capacity.
    """
    left, size, sequences = histogram.astype(np.int64), len(histogram) - 1, 0
    places: list[tuple[int, int, int, int]] = []
    patterns = _patterns(histogram)
    if len(patterns):
        counts = np.floor(fit_patterns(histogram, patterns) + 1e-6).astype(np.int64)
        for k in np.argsort(-counts, kind="stable"):
            own = patterns[k][patterns[k] > 0]
            lengths, times = np.unique(own, return_counts=True)
            n = int(min(counts[k], (left[lengths] // times).min()))
            if n > 0:
                left[lengths] -= n * times
                places += [(int(length), int(offset), sequences, n) for length, offset in zip(own, np.cumsum(own) - own)]
                sequences += n
    # groups of sequences that are filled alike, by the room they have left
    room: dict[int, list[tuple[int, int]]] = {}
    for length in range(size, 0, -1):
        while left[length]:
            fit = min((r for r in room if r >= length), default=None)
            if fit is None:
                # as many new sequences as hold all that is left of this length
                n = -(-int(left[length]) // (size // length))
                start, fit = sequences, size
                sequences += n
            else:
                start, n = room[fit].pop()
                if not room[fit]:
                    del room[fit]
            used = min(n, int(left[length]))
            places.append((length, size - fit, start, used))
            left[length] -= used
            for r, s, m in ((fit - length, start, used), (fit, start + used, n - used)):
                if r and m:
                    room.setdefault(r, []).append((s, m))
    return np.array(places, np.int64).reshape(-1, 4)


def _pieces(tokenizer: str, size: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in slices(b, "body"):
                ids, bounds = word_ids(tokenizer).encode(part.column("body"))
                rows = []
                for i, (a, z) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
                    own = np.append(ids[a:z], end_id).astype("<u4")
                    for k, start in enumerate(range(0, len(own), size)):
                        piece = own[start : start + size]
                        rows.append((i, k, start, len(piece), zlib.crc32(piece)))
                row, *rest = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row_id").take(pa.array(row)), *(pa.array(v, t) for v, t in zip(rest, (pa.int32(), pa.int64(), pa.int64(), pa.int64())))],
                    names=["row_id", "piece", "start", "length", "ids_crc32"],
                )

    return run


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", size: int = 2048, end_id: int = 0) -> DataFrame:
    """Places every document's token ids, closed by ``end_id``, in sequences of at most ``size`` ids.

    Only longer documents are cut, into pieces of ``size``. Returns per piece:
    ``id_col``, piece, start (ids of the document before it), length, ids_crc32
    (of its ids as little-endian 32-bit numbers), sequence_id and offset in the
    sequence. A null text counts as empty and gives a piece of one id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("row_id"), F.col(text_col).alias("body"))
    pieces = (
        rows.mapInArrow(_pieces(tokenizer, size, end_id), f"row_id {kind}, piece int, start long, length long, ids_crc32 long")
        .withColumns({"task": F.spark_partition_id(), "row": F.monotonically_increasing_id()})
        .checkpoint()
    )
    # the pieces of one length are numbered task by task, so a common length needs no single sort
    tasks = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = tasks.select(F.col("length").alias("of"), F.col("task").alias("by"), (F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"))
    histogram = np.zeros(size + 1, np.int64)
    for r in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[r.length] = r.n
    places = plan_sequences(histogram)
    places = places[np.argsort(places[:, 0], kind="stable")]
    shared = docs.sparkSession.sparkContext.broadcast(places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, offset, first, n = shared.value.T
        # numbers of pieces in all places before each, over all lengths
        reach = np.cumsum(n)
        base = np.concatenate(([0], reach))[np.searchsorted(length, np.arange(size + 2))]
        for b in batches:
            at = base[b.column("length").to_numpy()] + b.column("number").to_numpy()
            place = np.searchsorted(reach, at, side="right")
            sequence = first[place] + at - (reach - n)[place]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(sequence), pa.array(offset[place])], names=[*b.schema.names[:-1], "sequence_id", "offset"])

    own = ["row_id", "piece", "start", "length", "ids_crc32"]
    return (
        pieces.withColumn("number", F.row_number().over(Window.partitionBy("length", "task").orderBy("row")) - 1)
        .join(before, (F.col("length") == F.col("of")) & (F.col("task") == F.col("by")))
        .select(*own, (F.col("number") + F.col("before")).cast("long").alias("number"))
        .mapInArrow(run, f"row_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
        .withColumnRenamed("row_id", id_col)
    )
