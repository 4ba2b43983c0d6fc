"""Column expressions over words and lines, for jobs that run on Spark's own functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once per row, however often ``then`` uses it."""
    return F.transform(F.array(value), lambda v: then(v))[0]


def trimmed(text: Column) -> Column:
    """The text without ASCII white space at its ends."""
    return F.btrim(text, F.lit(SPACE))


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for a null text."""
    bare = trimmed(F.coalesce(text, F.lit("")))
    return F.when(F.length(bare) > 0, F.split(bare, "[\\x20\\x09-\\x0D]+")).otherwise(F.array().cast("array<string>"))


def lines(text: Column) -> Column:
    """The lines between newlines; none for a null text."""
    return F.coalesce(F.split(text, "\n"), F.array().cast("array<string>"))
