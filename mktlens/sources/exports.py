"""Loading tables that were exported as plain text and numbers.

The inverse of :func:`mktlens.sources.encoding.export_encoding`: dates arrive as
'yyyy-MM-dd' text ('' for a missing date) and booleans as 1 and 0. A row with
text that names no real day, or with another boolean code, is set aside.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructType

from mktlens.session import fresh_subdir
from mktlens.sources.tables import name_rows, parse_dates, stored_rows

REJECTED = "RejectedText"


def _is_day(text: Column) -> Column:
    return text.rlike(r"^\d{4}-\d{2}-\d{2}$") & text.try_cast("date").isNotNull()


def restore_types(df: DataFrame, schema: StructType, year_month: str | None = None) -> DataFrame:
    """``df`` with the dates and booleans of ``schema`` restored, and what could not be read.

    RejectedText maps each unreadable column to the text it held; it is NULL on
    good rows. Empty and NULL text become NULL. ``year_month`` names a date
    column that Year and Month are taken from. Other columns stay as they are.
    """
    dates = [f.name for f in schema.fields if isinstance(f.dataType, DateType)]
    flags = [f.name for f in schema.fields if isinstance(f.dataType, BooleanType)]
    bad = {c: (F.col(c) != "") & ~_is_day(F.col(c)) for c in dates}
    bad |= {c: ~F.col(c).cast("string").isin("0", "1") for c in flags}
    unread = F.map_filter(
        F.create_map(*[x for c, b in bad.items() for x in (F.lit(c), F.when(b, F.col(c).cast("string")))]),
        lambda _, text: text.isNotNull(),
    ) if bad else F.create_map().cast("map<string,string>")
    kept = df.select(
        *[
            F.when(~bad[c] & (F.col(c) != ""), F.col(c)).alias(c) if c in dates
            else F.when(~bad[c], F.col(c).cast("string") == "1").alias(c) if c in flags
            else F.col(c)
            for c in df.columns
        ],
        F.when(F.size(unread) > 0, unread).alias(REJECTED),
    )
    return parse_dates(kept, dates, year_month)


def load_exports(
    exports: dict[str, DataFrame], schemas: dict[str, StructType], root: str, year_month: dict[str, str], prefix: str = ""
) -> DataFrame:
    """Load exported tables, up to four at once, and report each date column.

    Each table is read and written once. The table ``<prefix><name>`` then holds
    the good rows, and ``<prefix><name>_quarantine`` the rows set aside, with the
    text that could not be read in RejectedText. ``schemas`` gives each table's
    types, ``year_month`` the date columns that Year and Month are taken from.

    One row per table and date column: rows received, missing dates, rejected
    dates, and the earliest and latest date among the good rows.
    """

    def load(name: str) -> list[DataFrame]:
        schema = schemas[name]
        rows = _store(restore_types(exports[name], schema, year_month.get(name)), root, prefix + name)
        return _date_report(name, rows, [f.name for f in schema.fields if isinstance(f.dataType, DateType)])

    with ThreadPoolExecutor(max_workers=4) as pool:
        reports = [r for found in pool.map(load, exports) for r in found]
    return reduce(DataFrame.unionByName, reports)


def _store(rows: DataFrame, root: str, name: str) -> DataFrame:
    """Write restored rows to one folder, with one name for the good ones and one for the others."""
    spark = rows.sparkSession
    path = fresh_subdir(f"{root.rstrip('/')}/{name}", "load")
    rows.write.parquet(path)
    source = stored_rows(path)
    good = ", ".join(f"`{c}`" for c in rows.columns if c != REJECTED)
    name_rows(spark, root, name, f"SELECT {good} FROM ({source}) WHERE {REJECTED} IS NULL")
    name_rows(spark, root, f"{name}_quarantine", f"SELECT * FROM ({source}) WHERE {REJECTED} IS NOT NULL")
    return spark.read.parquet(path)


def _date_report(name: str, rows: DataFrame, dates: list[str]) -> list[DataFrame]:
    """The report rows of one loaded table, from one aggregation over all its date columns."""
    if not dates:
        return []
    good = F.col(REJECTED).isNull()
    stats = []
    for c in dates:
        rejected = F.coalesce(F.map_contains_key(REJECTED, F.lit(c)), F.lit(False))
        stats.append(F.struct(
            F.lit(c).alias("ColumnName"),
            F.count(F.lit(1)).alias("Received"),
            F.count_if(F.col(c).isNull() & ~rejected).alias("Missing"),
            F.count_if(rejected).alias("Rejected"),
            F.min(F.when(good, F.col(c))).alias("FirstDate"),
            F.max(F.when(good, F.col(c))).alias("LastDate"),
        ))
    return [rows.agg(F.array(*stats).alias("s")).select(F.lit(name).alias("TableName"), F.explode("s").alias("s")).select("TableName", "s.*")]
