"""Session settings and shared storage locations.

Jobs read their output and checkpoint locations from the session, so the same
code writes to a cluster's shared storage in production and to a scratch folder
in tests:

* ``spark.mktlens.output.dir`` — where analysis tables are written; defaults to
  ``<spark.sql.warehouse.dir>/mktlens``.
* the SparkContext checkpoint directory (``spark.checkpoint.dir``) — where
  streaming checkpoints and lineage cuts go.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_KEY = "spark.mktlens.output.dir"

# Settings suited to these jobs at any size: adaptive execution merges small
# shuffle partitions and splits skewed ones at run time, and streaming state
# lives on disk through RocksDB.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder(app: str = "mktlens", master: str | None = None, shuffle_partitions: int | None = None):
    """A SparkSession builder with the settings these jobs are tuned for.

    ``shuffle_partitions`` overrides the partition count of streams, and of
    batch jobs without adaptive execution.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for k, v in conf.items():
        b = b.config(k, v)
    return b


def output_root(spark: SparkSession) -> str:
    """Folder for published tables: ``spark.mktlens.output.dir`` or ``<warehouse>/mktlens``."""
    configured = spark.conf.get(OUTPUT_KEY, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/mktlens"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    Without one, checkpoints go under the output folder, which is shared
    storage wherever the warehouse is.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        return output_root(spark) + "/_checkpoints"
    return d.rstrip("/")


def fresh_subdir(root: str, name: str) -> str:
    """A new, unused folder name under ``root`` for one run of a job."""
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The SparkContext checkpoint folder, set to :func:`checkpoint_root` only when none is set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir()
