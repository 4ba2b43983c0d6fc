"""Token counts of texts and the token ids of words, through caches that spare most of the tokenizer's work."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of byte-level BPE vocabularies.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
FREQUENT = 50_000
FREQUENT_PER_TASK = 4_000
COUNTER_LIMIT = 400_000
CACHE_LIMIT = 300_000
CACHED_LENGTH = 64


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceLengths(dict):
    """Token counts of the pre-tokens that a worker has met and the broadcast table lacks."""

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> int:
        n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHE_LIMIT:
                self.clear()
            self[piece] = n
        return n


@lru_cache(maxsize=4)
def _piece_lengths(path: str) -> PieceLengths:
    return PieceLengths(load_tokenizer(path))


def _frequent(column: str):
    """The pre-tokens that one task meets most often, rare ones being forgotten whenever there are too many."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for b in batches:
            for text in b.column(column):
                counts.update(PRE_TOKEN.findall(text.as_py() or ""))
                if len(counts) > COUNTER_LIMIT:
                    counts = Counter({k: n for k, n in counts.items() if n > 1} if len(counts) < 2 * COUNTER_LIMIT else dict(counts.most_common(COUNTER_LIMIT // 2)))
        top = [(k, n) for k, n in counts.most_common(FREQUENT_PER_TASK) if len(k) <= CACHED_LENGTH]
        if top:
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], names=["piece", "n"])

    return run


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024) -> DataFrame:
    """The number of tokens of every text, as a byte-level BPE tokenizer file gives them.

    Tasks look pre-tokens up in a broadcast table of the ``FREQUENT`` commonest
    ones, then in their worker's cache, and encode only what neither has, so no
    pre-token is shuffled. Texts that hold a special token's string go to the
    tokenizer whole. Returns ``id_col``, n_bytes, n_tokens and over_limit (more
    than ``limit`` tokens); a null text counts as empty.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("row_id"), F.col(text_col).alias("body"))
    top = (
        rows.select("body").mapInArrow(_frequent("body"), "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(FREQUENT).collect()
    )
    own = load_tokenizer(tokenizer)
    lengths = [len(e.ids) for e in own.encode_batch([r.piece for r in top], add_special_tokens=False)]
    known = spark.sparkContext.broadcast(dict(zip([r.piece for r in top], lengths)))
    special = [t.content for t in own.get_added_tokens_decoder().values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, rare, whole = known.value, _piece_lengths(tokenizer), load_tokenizer(tokenizer)
        find = PRE_TOKEN.findall

        def count(text: str) -> int:
            if any(s in text for s in special):
                return len(whole.encode(text, add_special_tokens=False).ids)
            return sum([table[p] if p in table else rare[p] for p in find(text)])

        for b in batches:
            body = pc.fill_null(b.column("body"), "")
            n = np.array([count(t.as_py()) for t in body], np.int64)
            yield pa.RecordBatch.from_arrays([b.column("row_id"), pc.binary_length(body).cast(pa.int64()), pa.array(n), pa.array(n > limit)], names=["row_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"row_id {kind}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("row_id", id_col)


def _byte_characters() -> dict[int, str]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the others from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


BYTE_CHARACTERS = _byte_characters()


def _lower_case_pattern(tokenizer) -> str | None:
    """The word pattern of a tokenizer that lower-cases text, splits it by a pattern and encodes bytes; None for others."""
    spec = json.loads(tokenizer.to_str())
    normal = (spec["normalizer"] or {}).get("normalizers", [])
    split = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    usual = [x["type"] for x in normal] == ["NFC", "Replace", "Lowercase"] and [x["type"] for x in split] == ["Split", "ByteLevel"]
    return split[0]["pattern"]["Regex"] if usual and split[0]["invert"] else None


def _gather(values: np.ndarray, begins: np.ndarray, lengths: np.ndarray, index: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that ``index`` names, end to end."""
    length = lengths[index]
    shift = begins[index] - np.cumsum(length) + length
    return values[np.repeat(shift, length) + np.arange(length.sum())]


class WordIds:
    """Token ids of words separated by white space, for tokenizers that drop white space."""

    def __init__(self, path: str) -> None:
        self.tokenizer = load_tokenizer(path)
        pattern = _lower_case_pattern(self.tokenizer)
        special = "|".join(regex.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.find = regex.compile(f"{pattern}| ").findall if pattern else None
        # Latin letters, on which all versions of Unicode agree, and neither special tokens nor further white space
        self.plain = regex.compile(rf"(?!.*(?:{special or '(?!)'}))[!-~\u00a1-\u024f]+").fullmatch
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(0, np.int64)

    def _keep(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.place.update(zip(words, range(len(self.ends), len(self.ends) + len(words))))
        self.ends = np.concatenate((self.ends, len(self.ids) + np.cumsum(lengths)))
        self.ids = np.concatenate((self.ids, ids))

    def _add(self, words: list[str]) -> None:
        """Split all plain words in one call and give each different piece to the model once; others take the tokenizer's own way."""
        plain = [w for w in words if self.plain(w)] if self.find else []
        if plain:
            pieces = pa.array(self.find(" ".join(plain).lower())).dictionary_encode()
            tokenize = self.tokenizer.model.tokenize
            lists = [[] if p == " " else [t.id for t in tokenize(p if p.isascii() else p.encode().decode("latin-1").translate(BYTE_CHARACTERS))] for p in pieces.dictionary.to_pylist()]
            index = pieces.indices.to_numpy()
            sizes = np.fromiter(map(len, lists), np.int64, len(lists))
            word = np.cumsum(index == pieces.dictionary.index(" ").as_py())
            self._keep(plain, _gather(np.fromiter(chain.from_iterable(lists), np.uint32), np.cumsum(sizes) - sizes, sizes, index), np.bincount(word, sizes[index], len(plain)).astype(np.int64))
        kept = self.place
        others = [w for w in words if w not in kept]
        lists = [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        self._keep(others, np.fromiter(chain.from_iterable(lists), np.uint32), np.fromiter(map(len, lists), np.int64, len(lists)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids begin (one more entry than texts)."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        flat = words.flatten().dictionary_encode()
        unique = flat.dictionary.to_pylist()
        if len(self.place) > 2 * CACHE_LIMIT:
            self.clear()
        new = [w for w in unique if w not in self.place]
        if new:
            self._add(new)
        at = np.array([self.place[w] for w in unique], np.int64)
        begins = np.where(at > 0, self.ends[at - 1], 0)
        index = flat.indices.to_numpy(zero_copy_only=False)
        length = self.ends[at] - begins
        ids = _gather(self.ids, begins, length, index)
        ends = np.cumsum(length[index])
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        return ids, np.concatenate(([0], ends))[offsets]


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One cache for each worker process."""
    return WordIds(path)
