"""Tables kept current by appending the rows that each micro-batch changed.

Such a table is a folder: ``changes/_batch=N`` holds the changed rows of batch N,
and each folder under ``compacted`` the newest row of every key up to some batch.
Readers take the newest row per key. Nothing is overwritten, so a crash loses no
rows, and a replayed batch only adds equal rows under its own number. Batch
numbers come from the stream's checkpoint: use one checkpoint per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mktlens.session import fresh_subdir

BATCH = "_batch"


def _storage(spark: SparkSession, path: str):
    """The Hadoop file system and path object of ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _folders(spark: SparkSession, path: str, holding: str = "") -> list[str]:
    """Names of the folders in ``path``; with ``holding``, only those that hold such a file."""
    fs, hpath = _storage(spark, path)
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return [n for n in names if not holding or fs.exists(_storage(spark, f"{path}/{n}/{holding}")[1])]


def create(spark: SparkSession, table: str) -> None:
    """Make an empty table at ``table``, unless there is one."""
    fs, hpath = _storage(spark, f"{table}/changes")
    fs.mkdirs(hpath)


def append(changed: DataFrame, table: str, batch_id: int) -> None:
    """Add the rows that batch ``batch_id`` changed, at most one per key."""
    changed.write.mode("append").parquet(f"{table}/changes/{BATCH}={batch_id}")


def _newest(spark: SparkSession, table: str, key: str, schema: StructType) -> DataFrame:
    """The newest row of each key and the batch that it is from."""
    fields = StructType([*schema]).add(BATCH, "long")
    rows = spark.read.schema(fields).parquet(f"{table}/changes")
    compacted = max(_folders(spark, f"{table}/compacted", holding="_SUCCESS"), default=None)
    if compacted:
        # the last batch may have been incomplete then, so it is read again
        later = rows.where(F.col(BATCH) >= int(compacted.split("-")[0]))
        rows = later.unionByName(spark.read.schema(fields).parquet(f"{table}/compacted/{compacted}"))
    others = [c for c in schema.names if c != key]
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*others), BATCH).alias("newest"), F.max(BATCH).alias(BATCH))
    return newest.select(*[key if c == key else F.col(f"newest.{c}").alias(c) for c in schema.names], BATCH)


def read(spark: SparkSession, table: str, key: str, schema: StructType) -> DataFrame:
    """The table's current rows, one per key."""
    return _newest(spark, table, key, schema).drop(BATCH)


def compact(spark: SparkSession, table: str, key: str, schema: StructType) -> None:
    """Write the current rows to a new folder, so that later reads skip the batches before.

    Folders that are no longer read stay for readers that hold them.
    """
    batches = [int(name.split("=")[1]) for name in _folders(spark, f"{table}/changes")]
    if batches:
        _newest(spark, table, key, schema).write.parquet(fresh_subdir(f"{table}/compacted", f"{max(batches):012d}"))
