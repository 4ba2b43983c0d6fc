from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from mktlens.llm.line_dedup import remove_repeated_lines
from mktlens.llm.quality import keep_good, rate_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept int"


def measures_by_hand(text):
    w = WORD.findall(text or "")
    grams = Counter(zip(w, w[1:], w[2:]))
    covered = {j for i in range(len(w) - 2) if grams[tuple(w[i : i + 3])] > 1 for j in range(i, i + 3)}
    own = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(own) - len(set(own)), len(covered), len(w) < 50 or 100 * len(covered) > 50 * len(w)


def test_measures_and_verdicts(spark):
    rng = random.Random(4)
    text = lambda n, k: rng.choice([" ", "\n", "\t \n"]).join(rng.choice(["a", "Bé", "c#", "日本", "|", "d.", *map(str, range(k))]) for _ in range(n))
    rows = [(i, text(rng.choice([0, 1, 2, 3, 4, 60, 300]), rng.choice([2, 400])), rng.choice(["en", None]), "s", 0) for i in range(300)]
    rows += [(900, None, None, None, 0), (None, " \n ", "en", None, 0), rows[7], (901, "a b c " * 5000, "de", "t", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = rate_documents(docs).collect()
    assert sorted([tuple(r)[:7] for r in got], key=str) == sorted([(r[0], *measures_by_hand(r[1])) for r in rows], key=str)
    assert not any(r.kept and r.base_failed for r in got)
    assert keep_good(docs).count() == sum(r.kept for r in got) and keep_good(docs).columns == docs.columns
    assert rate_documents(docs.where("false")).collect() == [] == keep_good(docs.where("false")).collect()


def test_limits_follow_each_source(spark):
    """A share of symbols that is usual in one source is rejected in another."""
    body = lambda i, extra: " ".join(f"w{i}x{k}{extra if k % 4 == 0 else ''}" for k in range(100))
    rows = [(i, body(i, "|" if i % 2 else ""), "en", f"s{i % 2}", 0) for i in range(600)] + [(1000, body(1000, "|||"), "en", "s0", 0)]
    got = {r.doc_id: r.kept for r in rate_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not got.pop(1000) and all(got.values())


def test_a_source_with_much_junk_keeps_its_limits(spark):
    """Over a third of two sources, one of them alone in its language, is full of symbols."""
    body = lambda i, extra: " ".join(f"w{i}x{k}{extra}" for k in range(100))
    junk = lambda i: i >= 1000 and i % 20 < 7
    rows = [(i, body(i, "||||" if junk(i) else ""), "de" if i >= 1300 else "en", f"s{max(0, i - 700) // 300}", 0) for i in range(1600)]
    got = {r.doc_id: r.kept for r in rate_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: not junk(i) for i in range(1600)}


def lines_by_hand(rows, least):
    """Compares all runs of lines, whatever their number."""
    first, gone = {}, {}
    key = lambda r: (r[0] is not None, r[0] or 0)
    for doc, text in sorted({r[:2] for r in rows if r[1]}, key=key):
        own = [(i, x.strip(" \t\n\x0b\x0c\r")) for i, x in enumerate(text.split("\n")) if WORD.search(x)]
        for k in range(len(own)):
            for end in range(k + 1, len(own) + 1):
                part = own[k:end]
                if sum(len(x) for _, x in part) >= least and first.setdefault(tuple(x for _, x in part), (doc, text, k)) != (doc, text, k):
                    gone.setdefault((doc, text), set()).update(i for i, _ in part)
    out = []
    for doc, text, *_ in rows:
        lost = gone.get((doc, text), set())
        out.append((doc, text and "\n".join(x for i, x in enumerate(text.split("\n")) if i not in lost), len(lost)))
    return out


def test_lines_same_as_comparing_all_runs(spark):
    rng = random.Random(6)
    pool = [f"line {i} " + "wörd " * (i % 9) for i in range(40)] + ["", "  ", "x", "y\rz", "😀", "-" * 30]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(25))), "en", "s", 0) for i in range(80)]
    rows += [(None, rows[3][1], "en", "s", 0), (500, None, None, None, None), rows[9], rows[9]]
    many = (501, "same line here\n" * 4000, "", "", 0)
    docs = spark.createDataFrame([*rows, many], SCHEMA).repartition(3)
    for least in (20, 45, 90):
        got = remove_repeated_lines(docs, least_chars=least)
        assert got.columns == [*docs.columns, "lines_removed"]
        want = [*lines_by_hand(rows, least), (501, "same line here\n", 3999)]
        assert sorted(map(tuple, got.select("doc_id", "text", "lines_removed").collect()), key=str) == sorted(want, key=str)
    assert remove_repeated_lines(docs.where("false")).collect() == []
    assert remove_repeated_lines(docs.withColumn("lines_removed", F.lit("x"))).columns == [*docs.columns, "lines_removed"]


def test_one_long_line_is_a_run(spark):
    long = "a single line that is long enough to count as a run by itself"
    texts = [f"one\n{long}\ntwo", f"three\n{long}\nfour", long]
    docs = spark.createDataFrame([(i, x, "en", "s", 0) for i, x in enumerate(texts)], SCHEMA)
    assert [r.text for r in remove_repeated_lines(docs).orderBy("doc_id").collect()] == [texts[0], "three\nfour", ""]


def test_many_short_lines_are_a_run(spark):
    menu = "\n".join(f"item {i}" for i in range(12))
    texts = [f"five\n{menu}\nsix", f"seven\n{menu}\neight", "item 1\nitem 2"]
    docs = spark.createDataFrame([(i, x, "en", "s", 0) for i, x in enumerate(texts)], SCHEMA)
    assert [r.text for r in remove_repeated_lines(docs).orderBy("doc_id").collect()] == [texts[0], "seven\neight", texts[2]]
    verse = spark.createDataFrame([(i, "ab\n" * 9000, "en", "s", 0) for i in range(2)], SCHEMA)
    assert {r.lines_removed for r in remove_repeated_lines(verse, least_chars=8000).collect()} == {8999, 9000}
