"""Quality rules whose limits follow the corpus: quantiles per language and source.

Each document is measured once with Spark's own functions. The measures of all
documents go into mergeable quantile sketches per language and source, and a
document is rejected if a measure lies far beyond what is usual in its group: above
the ``UPPER`` quantile by more than ``SPREAD`` times that quantile's distance from
the median, and by more than the rule's tolerance. Groups of under ``SMALL_GROUP``
documents use the merged sketches of their language, or of the whole corpus. If a
group's median is usual in its language or the corpus but its ``UPPER`` quantile lies
far beyond, over a quarter of the group is bad, and the wider limit holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mktlens.llm.joins import small_side
from mktlens.llm.native import lines, once, trimmed, words
from mktlens.session import ensure_checkpoint_dir

UPPER, SPREAD, SMALL_GROUP = 0.75, 3.0, 200
FEWEST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words

# Each rule's measure, what it is a share of, and the least excess over the usual share that counts.
RULES = {
    "symbols": ("n_symbols", "word_chars", 0.02),
    "repeats": ("n_repeat_words", "n_words", 0.4),
    "lines": ("n_dup_lines", "n_lines", 0.5),
    "shouting": ("n_capitals", "word_chars", 0.25),
}


def _repeated_words(w: Column) -> Column:
    """Words inside three-word windows that the text has twice or more."""
    windows = F.transform(F.sequence(F.lit(2), F.size(w) - 1), lambda i: F.struct(F.xxhash64(w[i - 2], w[i - 1], w[i]).alias("h"), i.alias("i")))
    same = lambda s, k, x: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
    repeated = once(F.sort_array(windows), lambda s: F.filter(s, lambda x, k: same(s, k - 1, x) | same(s, k + 1, x)))
    places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    # each window covers three words, less what the next one covers as well
    news = once(places, lambda p: F.transform(p, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - i, F.lit(3)))))
    return F.when(F.size(w) > 3, F.aggregate(news, F.lit(0), lambda a, b: a + b)).otherwise(0)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``measures`` of whole numbers; those of a null text are 0."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    of_words = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
    )
    of_lines = lambda own: F.struct(F.size(own).cast("long").alias("n_lines"), (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"))
    without = lambda pattern: (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")
    return docs.withColumn("measures", once(words(text), of_words)).withColumn(
        "measures",
        F.struct(
            "measures.*",
            without("[#*$%&|<>]+").alias("n_symbols"),
            without("\\p{Lu}+").alias("n_capitals"),
            once(F.filter(lines(text), lambda x: F.length(trimmed(x)) > 0), of_lines).alias("l"),
        ),
    ).withColumn("measures", F.struct("measures.*", "measures.l.*"))


def _share(rule: str) -> Column:
    part, whole = RULES[rule][:2]
    return F.col(f"measures.{part}") / F.greatest(F.col(f"measures.{whole}"), F.lit(1))


def quality_limits(measured: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One row per language and source: of_lang, of_source and the highest share that each rule lets pass.

    ``measured`` comes from :func:`measure`. Null languages and sources are groups of their own.
    """
    sketches = [F.kll_sketch_agg_double(_share(rule)).alias(rule) for rule in RULES]
    groups = measured.groupBy(F.col(lang_col).alias("of_lang"), F.col(source_col).alias("of_source")).agg(F.count("*").alias("n"), *sketches).checkpoint()
    merged = lambda *keys: groups.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(rule).alias(rule) for rule in RULES))
    wider = merged("of_lang").select(F.col("of_lang").alias("in_lang"), F.struct("n", *RULES).alias("wide"))
    widest = merged().select(F.struct("n", *RULES).alias("all"))
    tables = groups.select("of_lang", "of_source", F.struct("n", *RULES).alias("own")).join(wider, F.col("of_lang").eqNullSafe(F.col("in_lang"))).crossJoin(F.broadcast(widest))
    chosen = F.when(F.col("own.n") >= SMALL_GROUP, F.col("own")).when(F.col("wide.n") >= SMALL_GROUP, F.col("wide")).otherwise(F.col("all"))
    at = lambda side, rule, rank: F.kll_sketch_get_quantile_double(F.col(f"{side}.{rule}"), F.lit(rank))
    excess = lambda side, rule: F.greatest(SPREAD * (at(side, rule, UPPER) - at(side, rule, 0.5)), F.lit(RULES[rule][2]))
    limit = lambda side, rule: at(side, rule, UPPER) + excess(side, rule)

    def wider_limit(side: str, rule: str) -> Column:
        """The limit by a wider table if the group's upper quantile is itself beyond it, else null."""
        usual, middle = limit(side, rule), at("sketches", rule, 0.5)
        bound = usual + F.greatest(middle - at(side, rule, 0.5), F.lit(0.0))
        return F.when((F.col(f"{side}.n") >= SMALL_GROUP) & (middle <= usual) & (at("sketches", rule, UPPER) > bound), bound)

    bounded = lambda rule: F.least(limit("sketches", rule), wider_limit("wide", rule), wider_limit("all", rule))
    return tables.withColumn("sketches", chosen).select("of_lang", "of_source", F.struct(*(bounded(rule).alias(rule) for rule in RULES)).alias("limits")).checkpoint()


def judge(measured: DataFrame, limits: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``measured`` with a struct ``verdict`` of base_failed (too short or mostly repetition) and kept."""
    m = F.col("measures")
    failed = (m["n_words"] < FEWEST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED * m["n_words"])
    passed = F.lit(True)
    for rule in RULES:
        passed = passed & (_share(rule) <= F.col(f"limits.{rule}"))
    joined = measured.join(small_side(limits, 256), F.col(lang_col).eqNullSafe(F.col("of_lang")) & F.col(source_col).eqNullSafe(F.col("of_source")))
    return joined.select(*measured.columns, F.struct(failed.alias("base_failed"), (~failed & passed).alias("kept")).alias("verdict"))


def rate_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One row per document: ``id_col``, its measures, base_failed and kept.

    A null text is an empty one, which fails. Repeated rows are rated alike, and null
    languages and sources are groups of their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("row_id"), F.col(text_col).alias("body"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"))
    measured = measure(rows, "body").drop("body").checkpoint()
    rated = judge(measured, quality_limits(measured))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rated.select(F.col("row_id").alias(id_col), *(F.col(f"measures.{c}").alias(c) for c in names), "verdict.*")


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The documents that :func:`rate_documents` keeps, with all their own columns unchanged.

    They are measured once for the limits and once to decide, and their texts are
    not shuffled.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(text_col).alias("body"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"))
    measured = measure(rows, "body")
    return judge(measured, quality_limits(measured)).where("verdict.kept").select("doc.*")
