"""Removes runs of lines that already occurred earlier in the corpus, found by winnowing.

A run is any number of consecutive lines, one or more, with ``least_chars``
characters together; lines without a word are passed over. A window is the shortest
such run that begins, or ends, at a line. Of each window, the line with the smallest
hash is its fingerprint. Both copies of a repeated run have the same windows and so
the same fingerprints, and only these are counted over the corpus. Where one occurs
again, the match is extended to both sides by the windows around it, up to where the
copies part. Each run's first occurrence, by document id and line, stays, and the
later ones are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mktlens.llm.joins import same_document, small_side
from mktlens.llm.native import lines, once, trimmed
from mktlens.session import ensure_checkpoint_dir


def _runs(text: Column, least_chars: int) -> Column:
    """The windows from and up to each line: numbers of the first and last line, hash, and fingerprint."""
    numbered = F.transform(F.transform(lines(text), trimmed), lambda x, i: F.struct(F.xxhash64(x).alias("h"), i.alias("i"), x.alias("x")))
    # from each line's start to the end of the line that holds the last character needed
    pattern = F.lit(f"(?dm)^(?=([^\\n]{{{least_chars},}}+|(?:\\n?+[^\\n]){{{least_chars}}}+[^\\n]*+))[^\\n]*+")
    shortest = lambda joined: F.regexp_extract_all(joined, pattern, F.lit(1))
    chars = lambda x: F.length(F.replace(x, F.lit("\n"), F.lit("")))
    breaks = lambda x: F.length(x) - chars(x)
    smallest = lambda own, a, z: once(F.array_min(F.slice(own, a + 1, z - a + 1)), lambda e: F.struct(e["h"].alias("hash"), e["i"].alias("line")))
    run = lambda own, a, z, x: F.struct(own[a]["i"].alias("first_line"), own[z]["i"].alias("last_line"), F.xxhash64(x).alias("run_hash"), smallest(own, a, z).alias("mark"))

    def of(own: Column) -> Column:
        joined, last = F.array_join(F.transform(own, lambda e: e["x"]), "\n"), F.size(own) - 1
        onward = F.transform(shortest(joined), lambda x, k: run(own, k, k + breaks(x), x))
        # read from the end; a run that is long enough without its last line is not among those above
        more = lambda x: (breaks(x) > 0) & (chars(x) - F.length(F.substring_index(x, "\n", 1)) >= least_chars)
        back = F.transform(shortest(F.reverse(joined)), lambda x, k: F.when(more(x), run(own, last - k - breaks(x), last - k, F.reverse(x))))
        return F.concat(onward, F.filter(back, lambda r: r.isNotNull()))

    return once(F.filter(numbered, lambda e: F.length(e["x"]) > 0), of)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 50) -> DataFrame:
    """``docs`` with later repeated runs deleted from the text, and a column lines_removed.

    Null texts stay null, and texts keep their other lines as they are. Rows with
    equal ids and texts count as one document and are treated alike. A missing id
    sorts before all others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    windows = docs.select(F.col(id_col).alias("row_id"), F.xxhash64(text_col).alias("row_hash"), _runs(F.col(text_col), least_chars).alias("runs")).checkpoint()
    marks = windows.select(F.explode(F.array_distinct(F.transform("runs", lambda r: r["mark"]))["hash"]).alias("shared"))
    shared = marks.groupBy("shared").count().where("count > 1").select("shared").checkpoint()
    rows = windows.select("row_id", "row_hash", F.explode("runs").alias("r")).select("row_id", "row_hash", "r.*")
    found = rows.join(small_side(shared), F.col("mark.hash") == F.col("shared"), "left_semi").drop("mark").checkpoint()
    place = F.struct("row_id", "row_hash", "first_line")
    first = found.groupBy(F.col("run_hash").alias("of")).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("of", "first").checkpoint()
    # runs sorted by their first lines are sorted by their last ones too, so each adds the lines before the next
    own_lines = lambda s: F.transform(s, lambda r, k: F.sequence(r["first_line"], F.least(r["last_line"], F.greatest(r["first_line"], F.coalesce(F.get(s, k + 1)["first_line"] - 1, r["last_line"])))))
    later = (
        found.join(small_side(first, 128), F.col("run_hash") == F.col("of"))
        .where(~place.eqNullSafe(F.col("first")))
        .groupBy(F.col("row_id").alias("in_id"), F.col("row_hash").alias("in_hash"))
        .agg(F.sort_array(F.collect_set(F.struct("first_line", "last_line"))).alias("runs"))
        .select("in_id", "in_hash", F.array_distinct(F.flatten(once(F.col("runs"), own_lines))).alias("gone"))
        .checkpoint()
    )
    joined = docs.select(F.struct(*docs.columns).alias("doc")).join(
        small_side(later, F.size("gone") * 4 + 64),
        same_document(f"doc.{id_col}", f"doc.{text_col}", "in_id", "in_hash"),
        "left",
    )
    # a line with a word goes if the deleted place with its number sorts right before it
    text = F.col(f"doc.{text_col}")
    kept = F.transform(lines(text), lambda x, i: F.struct(i.alias("i"), F.lit(1).alias("kind"), x.alias("x")))
    gone = F.transform("gone", lambda i: F.struct(i.alias("i"), F.lit(0).alias("kind"), F.lit("").alias("x")))
    goes = lambda s, e, k: F.coalesce((F.get(s, k - 1)["kind"] == 0) & (F.get(s, k - 1)["i"] == e["i"]), F.lit(False)) & (F.length(trimmed(e["x"])) > 0)
    left = once(F.sort_array(F.concat(gone, kept)), lambda s: F.filter(s, lambda e, k: (e["kind"] == 1) & ~goes(s, e, k)))
    edited = once(left, lambda own: F.struct(F.array_join(F.transform(own, lambda e: e["x"]), "\n").alias("text"), (F.size(lines(text)) - F.size(own)).alias("removed")))
    joined = joined.select("doc", F.when(F.col("gone").isNotNull(), edited).alias("edited"))
    new = F.when(F.col("edited").isNull(), text).otherwise(F.col("edited.text"))
    own = [(new if c == text_col else F.col(f"doc.{c}")).alias(c) for c in docs.columns if c != "lines_removed"]
    return joined.select(*own, F.coalesce("edited.removed", F.lit(0)).cast("long").alias("lines_removed"))
