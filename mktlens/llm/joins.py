"""Joins of texts with small tables about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 << 20


def small_side(table: DataFrame, row_bytes: int | Column = 64) -> DataFrame:
    """``table`` marked for broadcast if it is small, else as it is, to be joined by shuffling.

    ``table`` should be checkpointed or cheap, since its rows are read once to sum up ``row_bytes``.
    """
    size = table.agg(F.sum(F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes)).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def same_document(id_col: str, text_col: str, other_id: str, other_hash: str) -> Column:
    """Whether a row has the id, which may be null, and the text hash of another table's columns."""
    return F.col(id_col).eqNullSafe(F.col(other_id)) & (F.xxhash64(text_col) == F.col(other_hash))


def documents_in(docs: DataFrame, table: DataFrame, id_col: str, text_col: str, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` that ``table`` names by of_id and of_hash; with ``left_anti``, the others.

    Columns of ``docs`` keep their values, whatever their names.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    return rows.join(small_side(table), same_document(f"doc.{id_col}", f"doc.{text_col}", "of_id", "of_hash"), how).select("doc.*")
