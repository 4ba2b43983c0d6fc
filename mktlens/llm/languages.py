"""Language identification by word frequencies that back off to character n-grams.

A word known from training scores by its logarithmic relative frequency in each
language. A word that no language has is scored by its longest character
n-grams that any language has, tried from ``LONGEST`` characters down to one.
A text scores the mean over its words, and the highest mean wins.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mktlens.llm.words import slices

WORD = r"\p{L}[\p{L}\p{M}]*"
LONGEST = 5
UNSEEN = -16.0
CACHE_LIMIT = 300_000
_WORDS = regex.compile(WORD)


def _grams(text: Column, size: int) -> Column:
    """All character n-grams of one size, marked with it."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.lit(f"{size}:"), F.substring(text, i, F.lit(size))))


# Logarithmic frequencies of a word (``w:``) or an n-gram (``5:`` to ``1:``) in the languages that have it.
Model = dict[str, dict[int, float]]


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", rows_per_language: int = 300, seed: int = 7) -> tuple[list[str], Model]:
    """The languages, most frequent first, and the frequencies of all words and n-grams of the sample.

    Learns from a random sample of about ``rows_per_language`` rows of each
    language, whose texts never leave the tasks that read them. Rows without a text
    or a language teach nothing.
    """
    rows = labelled.select(F.col(lang_col).alias("tongue"), F.col(text_col).alias("body")).where("tongue IS NOT NULL AND body IS NOT NULL")
    sizes = [(r.tongue, r.rows) for r in rows.groupBy("tongue").agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "tongue").collect()]
    if not sizes:
        return [], {}
    column = {lang: i for i, (lang, _) in enumerate(sizes)}
    sample = rows.sampleBy("tongue", {lang: min(1.0, rows_per_language / n) for lang, n in sizes}, seed)
    words = sample.select("tongue", F.explode(F.regexp_extract_all(F.lower("body"), F.lit(WORD), 0)).alias("word")).groupBy("tongue", "word").agg(F.count("*").alias("n"))
    grams = F.flatten(F.array(*(_grams(F.concat(F.lit(" "), "word", F.lit(" ")), size) for size in range(1, LONGEST + 1))))
    features = words.select("tongue", "n", F.explode(F.concat(F.array(F.concat(F.lit("w:"), "word")), grams)).alias("feature")).groupBy("tongue", "feature").agg(F.sum("n").alias("n"))
    model: Model = {}
    totals: Counter = Counter()
    for r in features.toLocalIterator():
        model.setdefault(r.feature, {})[column[r.tongue]] = r.n
        totals[r.feature[0], column[r.tongue]] += r.n
    for feature, counts in model.items():
        for lang, n in counts.items():
            counts[lang] = math.log(n / totals[feature[0], lang])
    return [lang for lang, _ in sizes], model


class Scorer:
    """Adds up the scores of the words inside a run of non-white characters, and keeps what it has met."""

    def __init__(self, languages: int, model: Model) -> None:
        self.languages, self.model, self.met = languages, model, {}

    def mean(self, features: list[dict[int, float]]) -> list[float]:
        """Mean score of features per language; a language without a feature scores it ``UNSEEN``."""
        above = [0.0] * self.languages
        for feature in features:
            for lang, score in feature.items():
                above[lang] += score - UNSEEN
        return [UNSEEN + x / len(features) for x in above]

    def word(self, word: str) -> list[float]:
        known = self.model.get("w:" + word)
        if known:
            return self.mean([known])
        padded = f" {word} "
        for size in range(LONGEST, 0, -1):
            kind = f"{size}:"
            grams = (self.model.get(kind + padded[i : i + size]) for i in range(len(padded) - size + 1))
            found = [g for g in grams if g]
            if found:
                return self.mean(found)
        return [UNSEEN] * self.languages

    def run(self, run: str) -> np.ndarray:
        """Score per language, and last the number of words."""
        total = self.met.get(run)
        if total is None:
            words = [self.word(w) for w in _WORDS.findall(run.lower())]
            total = np.append(np.sum(words, axis=0) if words else np.zeros(self.languages), len(words))
            if len(run) <= 64:
                if len(self.met) >= CACHE_LIMIT:
                    self.met.clear()
                self.met[run] = total
        return total


def identify_languages(docs: DataFrame, languages: list[str], model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with lang_pred and score.

    lang_pred is one of ``languages``, or ``und`` for a text that is null, has no
    letter, or meets an empty model. score is the share of the winner in the
    normalised mean word likelihoods, from 0 to 1; it is 0 for ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((languages, model))
    own = [c for c in docs.columns if c not in (text_col, "lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = shared.value
        scorer = Scorer(len(names), table)
        for b in batches:
            for part in slices(b, text_col):
                runs = pc.ascii_split_whitespace(pc.fill_null(part.column(text_col), ""))
                flat = runs.flatten().dictionary_encode()
                unique = np.array([scorer.run(r) for r in flat.dictionary.to_pylist()]).reshape(-1, len(names) + 1)
                each = unique[flat.indices.to_numpy(zero_copy_only=False)]
                bounds = runs.offsets.to_numpy() - runs.offsets[0].as_py()
                sums = np.array([each[a:z].sum(axis=0) for a, z in zip(bounds, bounds[1:])]).reshape(-1, len(names) + 1)
                known = (sums[:, -1] > 0) & (len(names) > 0)
                mean = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
                share = np.exp(mean - mean.max(axis=1, keepdims=True)) if names else np.ones((len(sums), 1))
                share /= share.sum(axis=1, keepdims=True)
                best = share.argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in own), pa.array([names[i] if k else "und" for i, k in zip(best, known)], pa.string()), pa.array(np.where(known, share.max(axis=1), 0.0))],
                    names=[*own, "lang_pred", "score"],
                )

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in own)
    return docs.select(*own, text_col).mapInArrow(run, fields + "lang_pred string, score double")
