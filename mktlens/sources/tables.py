"""Reading raw tables and writing analysis tables.

Raw tables are read with their declared schemas; the default layout is one
Parquet file or folder per table, ``<root>/<name>.parquet``. Any other Spark
file format can be named with ``fmt`` (``orc``, ``json``, ``csv``...) and any
layout with ``pattern``.
"""

from __future__ import annotations

import hashlib
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mktlens.schemas import RAW_SCHEMAS, RAW_TABLES
from mktlens.session import fresh_subdir

DEFAULT_PATTERN = "{root}/{name}.{fmt}"


def table_path(root: str, name: str, fmt: str = "parquet", pattern: str = DEFAULT_PATTERN) -> str:
    """Path of table ``name`` under ``root`` following ``pattern``."""
    return pattern.format(root=root.rstrip("/"), name=name, fmt=fmt)


def read_raw(spark: SparkSession, root: str, name: str, fmt: str = "parquet", pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Read one raw table with its declared schema."""
    reader = spark.read.schema(RAW_SCHEMAS[name]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(table_path(root, name, fmt, pattern))


def load_tables(spark: SparkSession, root: str, names=RAW_TABLES, fmt: str = "parquet", pattern: str = DEFAULT_PATTERN) -> dict[str, DataFrame]:
    """Read the named raw tables (all by default) into a dict of DataFrames."""
    return {name: read_raw(spark, root, name, fmt, pattern) for name in names}


MARK = "mktlens.published"


def _own_name(spark: SparkSession, name: str) -> str:
    """The qualified, quoted name ``name`` in the current database, if this library may set it.

    Raises ValueError when the name belongs to a table or view that
    :func:`publish_table` did not make.
    """
    quoted = f"`{spark.catalog.currentDatabase()}`.`{name}`"
    if spark.catalog.tableExists(quoted):
        marks = {r.key for r in spark.sql(f"SHOW TBLPROPERTIES {quoted}").collect()}
        if MARK not in marks:
            raise ValueError(f"{quoted} exists and was not published by mktlens; rename it or use another database")
    return quoted


def set_name(spark: SparkSession, name: str, query: str) -> None:
    """Let ``name`` stand for ``query`` in SQL, in one step that readers never see half done.

    The name is a view, so replacing it touches no files. A table or view of
    that name made by others is left alone and raises ValueError.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {_own_name(spark, name)} TBLPROPERTIES ('{MARK}' = 'true') AS {query}")


def stored_rows(path: str) -> str:
    """SQL that reads all rows of the Parquet folder ``path``."""
    return "SELECT * FROM parquet.`" + path.replace("`", "``") + "`"


def publish_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``root``/``name`` and let the table ``name`` stand for it.

    Returns the new folder's rows. Readers of earlier runs keep their files, and
    a failed write leaves the table as it was. Names of tables that others made
    are refused before anything is written. The catalog holds the name, so with
    a shared metastore other sessions can query it at once; elsewhere they call
    :func:`restore_names` first.
    """
    spark = df.sparkSession
    _own_name(spark, name)
    path = fresh_subdir(f"{root.rstrip('/')}/{name}", "run")
    df.write.parquet(path)
    name_rows(spark, root, name, stored_rows(path))
    return spark.read.parquet(path)


def name_rows(spark: SparkSession, root: str, name: str, query: str) -> None:
    """:func:`set_name`, noted under ``root`` so that :func:`restore_names` can repeat it."""
    set_name(spark, name, query)
    add_record(spark, root, "names", name, query)


def restore_names(spark: SparkSession, root: str) -> list[str]:
    """Set every name published under ``root`` again and return them.

    For sessions whose catalog forgot them, or never had them.
    """
    names = newest_records(spark, root, "names")
    for name, query in names.items():
        set_name(spark, name, query)
    return sorted(names)


def add_record(spark: SparkSession, root: str, kind: str, name: str, value: str) -> None:
    """Note ``value`` as the newest one of ``name`` under ``root``/records/``kind``."""
    folder = f"{root.rstrip('/')}/records/{kind}/{hashlib.sha256(name.encode()).hexdigest()[:16]}"
    row = spark.range(1).select(
        F.lit(name).alias("name"), F.lit(value).alias("value"), F.lit(time.time_ns()).alias("at")
    )
    row.coalesce(1).write.mode("append").json(folder)


def newest_records(spark: SparkSession, root: str, kind: str) -> dict[str, str]:
    """The newest value of every name noted with :func:`add_record`; empty if there are none."""
    schema = "name string, value string, at long"
    try:
        notes = spark.read.schema(schema).json(f"{root.rstrip('/')}/records/{kind}/*")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    newest = notes.groupBy("name").agg(F.max_by("value", "at").alias("value"))
    return {r.name: r.value for r in newest.collect()}


def write_tables(tables: dict[str, DataFrame], root: str, parallel: int = 4) -> dict[str, DataFrame]:
    """Publish each table under its name and return the new rows of each.

    The tables are independent, so up to ``parallel`` writes are submitted at
    once; small writes then fill executors left idle by large ones.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(publish_table, df, root, name) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def parse_dates(df: DataFrame, cols, add_year_month: str | None = None) -> DataFrame:
    """Turn text columns holding ISO dates into dates (unparseable text becomes NULL).

    Columns that already are dates are kept. With ``add_year_month``, integer
    Year and Month columns are added from that date column.
    :func:`mktlens.sources.exports.load_exports` sets rows with unparseable text aside.
    """
    out = df
    for c in cols:
        if dict(out.dtypes)[c] == "string":
            out = out.withColumn(c, F.try_to_date(F.col(c)))
    if add_year_month:
        out = out.withColumn("Year", F.year(add_year_month).cast("long")).withColumn("Month", F.month(add_year_month).cast("long"))
    return out
