"""Incremental loads with Structured Streaming.

Three jobs keep analysis tables current as raw rows arrive:

* :func:`run_engagement_upsert` keeps the latest counter snapshot per post.
  The per-post maximum lives in the streaming state store (checkpointed), so
  late, older snapshots and repeated rows change nothing; each micro-batch
  adds the posts it changed to the target table, whose readers take the newest
  row per PostID.
* :func:`run_orders_ingest` appends each OrderID once to the orders table. The
  set of seen OrderIDs is state with no watermark, so a repeat is dropped however
  late it arrives and late orders are never cut off. The file sink's commit log
  makes the append exactly-once across restarts.
* :func:`run_campaign_spend` keeps running totals per campaign, counting each
  PerfID once, and adds the campaigns a micro-batch changed to the totals table
  in the same way.

All three resume from their checkpoint after a stop or a lost executor: the
source offsets, the state and the sink commits are in the checkpoint folder.
The registered jobs start afresh unless ``target`` and ``checkpoint`` are given;
with the same two folders, a rerun takes up where the last run stopped.
State grows with the number of distinct keys; on large inputs configure the
RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so state lives on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mktlens.functions import sqltext as S
from mktlens.functions.measures import round_div, units
from mktlens.operators import derive as D
from mktlens.schemas import CAMPAIGN_DAILY, ENGAGEMENT, PURCHASES
from mktlens.session import checkpoint_root, fresh_subdir, output_root
from mktlens.sources.tables import read_raw, table_path
from mktlens.streaming import changes


def stream_files(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder of Parquet files, or one Parquet file.

    A single file is streamed by watching its folder with a file-name filter.
    Files are taken oldest first, so arrival order is kept.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if fs.getFileStatus(hpath).isDirectory():
        return reader.load(path)
    return reader.option("pathGlobFilter", hpath.getName()).load(hpath.getParent().toString())


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------------------
# Engagement upsert

def _run_upsert(spark: SparkSession, state: DataFrame, finish, key: str, target: str, checkpoint: str, compact: bool) -> DataFrame:
    """Add ``finish`` of the rows that each micro-batch changes in ``state`` to ``target`` and return its current rows."""
    schema = finish(state).schema
    changes.create(spark, target)
    q = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: changes.append(finish(batch), target, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    _await(q)
    if compact:
        changes.compact(spark, target, key, schema)
    return changes.read(spark, target, key, schema)


def run_engagement_upsert(
    spark: SparkSession, source: str, posts: DataFrame, target: str, checkpoint: str, max_files: int | None = None, compact: bool = False
) -> DataFrame:
    """Process every available engagement file into ``target`` and return the table.

    The state store emits only the posts whose latest snapshot changed in a
    micro-batch (update mode); only those are joined to their post. Rerunning
    with the same checkpoint continues where the last run stopped. ``compact``
    folds all batches so far into one at the end.
    """
    state = D.latest_snapshots(stream_files(spark, source, ENGAGEMENT, max_files))
    known = D.unique_rows(posts, D.POST_METRIC_COLUMNS)
    return _run_upsert(spark, state, lambda rows: D.engagement_metrics(rows, known), "PostID", target, checkpoint, compact)


def engagement_snapshot_upsert(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream the engagement table of ``root`` into the current-engagement table."""
    posts = read_raw(spark, root, "posts")
    checkpoint = checkpoint or fresh_subdir(checkpoint_root(spark), "engagement_upsert")
    target = target or fresh_subdir(output_root(spark), "engagement_current")
    return run_engagement_upsert(spark, table_path(root, "engagement"), posts, target, checkpoint)


# ---------------------------------------------------------------------------
# Orders ingest

def orders_stream(stream: DataFrame, products: DataFrame) -> DataFrame:
    """Each OrderID once (state without a watermark), priced against the catalogue."""
    return D.order_economics(stream.dropDuplicates(["OrderID"]), products)


def run_orders_ingest(spark: SparkSession, source: str, products: DataFrame, target: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Append every new order from the files under ``source`` to ``target`` exactly once."""
    stream = stream_files(spark, source, PURCHASES, max_files)
    q = (
        orders_stream(stream, products)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _await(q)
    return spark.read.parquet(target)


def orders_stream_ingest(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream the purchases of ``root`` into the orders table, each order exactly once."""
    products = read_raw(spark, root, "products")
    checkpoint = checkpoint or fresh_subdir(checkpoint_root(spark), "orders_ingest")
    target = target or fresh_subdir(output_root(spark), "orders_stream")
    return run_orders_ingest(spark, table_path(root, "purchases"), products, target, checkpoint)


# ---------------------------------------------------------------------------
# Campaign spend totals

def spend_state(stream: DataFrame) -> DataFrame:
    """Per campaign running totals, each PerfID counted once."""
    return stream.dropDuplicates(["PerfID"]).groupBy("CampaignID").agg(
        F.sum("Spend").alias("TotalSpend"),
        F.sum("Revenue").alias("TotalRevenue"),
        F.sum("Impressions").alias("TotalImpressions"),
        F.sum("Clicks").alias("TotalClicks"),
        F.sum("Conversions").alias("TotalConversions"),
    )


def _spend_table(state: DataFrame) -> DataFrame:
    return state.select(
        "CampaignID",
        F.col("TotalSpend").cast("decimal(18,2)").alias("TotalSpend"),
        F.col("TotalRevenue").cast("decimal(18,2)").alias("TotalRevenue"),
        "TotalImpressions",
        "TotalClicks",
        "TotalConversions",
        round_div(units("TotalRevenue", 2), units("TotalSpend", 2), 2).alias("ROAS"),
    )


def run_campaign_spend(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None, compact: bool = False) -> DataFrame:
    """Fold every available delivery file under ``source`` into the per-campaign totals at ``target``."""
    state = spend_state(stream_files(spark, source, CAMPAIGN_DAILY, max_files))
    return _run_upsert(spark, state, _spend_table, "CampaignID", target, checkpoint, compact)


def campaign_spend_stream(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream the delivery rows of ``root`` into the running totals per campaign."""
    checkpoint = checkpoint or fresh_subdir(checkpoint_root(spark), "campaign_spend")
    target = target or fresh_subdir(output_root(spark), "campaign_spend")
    return run_campaign_spend(spark, table_path(root, "campaign_daily"), target, checkpoint)


# ---------------------------------------------------------------------------
# What each stream converges to, in plain SQL over the raw tables.

ENGAGEMENT_UPSERT_SQL = D.BUILD_ENGAGEMENT_SQL

ORDERS_INGEST_SQL = D.BUILD_ORDERS_SQL

CAMPAIGN_SPEND_SQL = """
WITH d AS (SELECT DISTINCT * FROM campaign_daily),
t AS (
  SELECT CampaignID, CAST(sum(Spend) AS DECIMAL(18,2)) AS TotalSpend, CAST(sum(Revenue) AS DECIMAL(18,2)) AS TotalRevenue,
         CAST(sum(Impressions) AS BIGINT) AS TotalImpressions, CAST(sum(Clicks) AS BIGINT) AS TotalClicks,
         CAST(sum(Conversions) AS BIGINT) AS TotalConversions
  FROM d GROUP BY CampaignID
)
SELECT *, """ + S.rdiv(S.units("TotalRevenue", 2), S.units("TotalSpend", 2), 2) + """ AS ROAS FROM t
"""
