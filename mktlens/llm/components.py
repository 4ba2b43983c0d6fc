"""Connected components of graphs held as DataFrames of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mktlens.session import ensure_checkpoint_dir


def _lowest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, or the node itself if that is smaller."""
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link, named by the component's smallest node.

    ``links`` has integer columns a and b. Alternating star operations hang
    each node under smaller and smaller neighbours until every component is a
    star; the number of steps grows with the logarithm of the longest path.
    Returns node and component.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest(both), F.col("a") == F.col("node")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        joined = large.join(_lowest(large), F.col("a") == F.col("node"))
        links = (
            joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
