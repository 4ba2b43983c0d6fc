"""What posts and campaigns bring in: claimed against received sales, sales around posts, and how fast engagement builds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mktlens.functions import sqltext as S
from mktlens.functions.measures import pct_of, round_div, units
from mktlens.operators.derive import DEFAULT_AS_OF, as_date

MONEY = "decimal(28,2)"


def claimed_revenue_check(campaigns: DataFrame, delivery: DataFrame, creators: DataFrame, purchases: DataFrame) -> DataFrame:
    """Sales that ad platforms and creators claim per campaign and month, next to the orders received.

    The three sources are added up per campaign and day, each in its own columns,
    so that no join multiplies amounts. EarlyOrders came before the campaign began.
    """
    orders = purchases.where("CampaignID IS NOT NULL").select("OrderID", "CampaignID", "OrderDate", "Quantity", "UnitPrice").distinct()
    sources = [
        delivery.dropDuplicates(["PerfID"]).select("CampaignID", F.col("Date").alias("day"), F.col("Conversions").alias("AdConversions"), F.col("Revenue").alias("AdRevenue")),
        creators.dropDuplicates(["InfluencerID"]).select("CampaignID", F.col("PostDate").alias("day"), F.col("Conversions").alias("CreatorConversions"), F.col("Revenue").alias("CreatorRevenue")),
        orders.select("CampaignID", F.col("OrderDate").alias("day"), F.lit(1).alias("Orders"), (F.col("Quantity") * F.col("UnitPrice")).alias("OrderRevenue")),
    ]
    amounts = {"AdConversions": "bigint", "AdRevenue": MONEY, "CreatorConversions": "bigint", "CreatorRevenue": MONEY, "Orders": "bigint", "OrderRevenue": MONEY}

    def total(name):
        return F.coalesce(F.sum(name), F.lit(0)).cast(amounts[name]).alias(name)

    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources).groupBy("CampaignID", "day").agg(*map(total, amounts))
    early = F.when(F.col("day") < F.col("StartDate"), F.col("Orders")).otherwise(0)
    return (
        days.join(campaigns.select("CampaignID", "StartDate"), "CampaignID", "left")
        .groupBy("CampaignID", F.date_format("day", "yyyy-MM").alias("YearMonth"))
        .agg(*map(total, amounts), F.sum(early).alias("EarlyOrders"))
        .withColumn("ClaimRatio", round_div(units(F.col("AdRevenue") + F.col("CreatorRevenue"), 2), units("OrderRevenue", 2), 2))
    )


def product_post_effect(posts: DataFrame, purchases: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Orders of a shown product in the ``days`` before and from each post, by platform and content type.

    Only posts whose two periods lie within the known orders count. Orders are
    added up per product and day first and then looked up for each of a post's
    days, so a popular product costs no more than its days.
    """
    orders = purchases.select("OrderID", "ProductID", "OrderDate", "Quantity", "UnitPrice").distinct()
    daily = orders.groupBy("ProductID", F.col("OrderDate").alias("day")).agg(
        F.count(F.lit(1)).alias("Orders"), F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("Revenue")
    )
    first = purchases.agg(F.min("OrderDate").alias("first"))
    shown = (
        posts.where("ProductID IS NOT NULL").select("PostID", "ProductID", "PostDate", "Platform", "ContentType").distinct()
        .crossJoin(F.broadcast(first))
        .where(F.col("PostDate").between(F.date_add("first", days), F.date_sub(as_date(as_of), days - 1)))
        .groupBy("ProductID", "PostDate", "Platform", "ContentType")
        .agg(F.count(F.lit(1)).alias("posts"))
        .select("*", F.explode(F.sequence(F.lit(-days), F.lit(days - 1))).alias("shift"))
        .withColumn("day", F.date_add("PostDate", F.col("shift")))
    )

    def total(value, when, dtype):
        return F.coalesce(F.sum(F.when(when, F.col("posts") * F.col(value))), F.lit(0)).cast(dtype)

    before, after = F.col("shift") < 0, F.col("shift") >= 0
    return (
        shown.join(daily, ["ProductID", "day"], "left")
        .groupBy("Platform", "ContentType")
        .agg(
            F.sum(F.when(F.col("shift") == 0, F.col("posts"))).alias("Posts"),
            total("Orders", before, "bigint").alias("OrdersBefore"),
            total("Orders", after, "bigint").alias("OrdersAfter"),
            total("Revenue", before, MONEY).alias("RevenueBefore"),
            total("Revenue", after, MONEY).alias("RevenueAfter"),
        )
        .withColumn("OrderChangePct", pct_of(F.col("OrdersAfter") - F.col("OrdersBefore"), "OrdersBefore", 1))
    )


def engagement_build_up(posts: DataFrame, engagement: DataFrame, hours=(6, 12, 24, 48, 72)) -> DataFrame:
    """Share of its final engagement that a platform's posts have some hours after publication.

    Posts need a valid time of day, read as UTC, and a snapshot. Posts are published
    on whole minutes, so the latest snapshot of each minute says all; keeping only
    that bounds what a post with very many snapshots sends to one task.
    """
    published = F.unix_date("PostDate") * 1440 + F.substring("PostTime", 1, 2).cast("int") * 60 + F.substring("PostTime", 4, 2).cast("int")
    timed = posts.where(F.col("PostTime").rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z")).select("PostID", "Platform", published.alias("published")).distinct()
    total = F.col("Likes") + F.col("Comments") + F.col("Shares") + F.col("Saves")
    minutes = engagement.groupBy("PostID", F.ceil(F.unix_micros("SnapshotAt") / F.lit(60_000_000)).alias("minute")).agg(
        F.max(F.struct("SnapshotAt", "EngagementID", total.alias("total"))).alias("latest")
    )
    age = F.col("minute") - F.col("published")
    per_post = minutes.join(timed, "PostID").groupBy("PostID", "Platform").agg(
        F.max("latest")["total"].alias("final"), *[F.max(F.when(age <= h * 60, F.col("latest")))["total"].alias(f"at{h}") for h in hours]
    )
    points = [F.struct(F.lit(h).cast("long").alias("Hours"), F.coalesce(f"sum{h}", F.lit(0)).alias("EngagementSoFar")) for h in hours]
    return (
        per_post.groupBy("Platform")
        .agg(F.count(F.lit(1)).alias("Posts"), F.sum("final").alias("FinalEngagement"), *[F.sum(f"at{h}").alias(f"sum{h}") for h in hours])
        .select("Platform", "Posts", "FinalEngagement", F.inline(F.array(*points)))
        .select("Platform", "Hours", "Posts", "EngagementSoFar", "FinalEngagement", pct_of("EngagementSoFar", "FinalEngagement", 1).alias("SharePct"))
    )


# ---------------------------------------------------------------------------
# The same reports in plain SQL over the raw tables.

CLAIMED_REVENUE_CHECK_SQL = S.with_ctes(S.ORDERS_CTE) + """,
u AS (
  SELECT CampaignID, Date AS day, Conversions AS ac, Revenue AS ar, 0 AS cc, 0 AS cr, 0 AS n, 0 AS r FROM (SELECT DISTINCT * FROM campaign_daily)
  UNION ALL SELECT CampaignID, PostDate, 0, 0, Conversions, Revenue, 0, 0 FROM (SELECT DISTINCT * FROM influencers)
  UNION ALL SELECT CampaignID, OrderDate, 0, 0, 0, 0, 1, Revenue FROM orders_c WHERE CampaignID IS NOT NULL
),
m AS (
  SELECT u.CampaignID, strftime(day, '%Y-%m') AS YearMonth,
         CAST(sum(ac) AS BIGINT) AS AdConversions, CAST(sum(ar) AS DECIMAL(28,2)) AS AdRevenue,
         CAST(sum(cc) AS BIGINT) AS CreatorConversions, CAST(sum(cr) AS DECIMAL(28,2)) AS CreatorRevenue,
         CAST(sum(n) AS BIGINT) AS Orders, CAST(sum(r) AS DECIMAL(28,2)) AS OrderRevenue,
         CAST(coalesce(sum(n) FILTER (WHERE day < StartDate), 0) AS BIGINT) AS EarlyOrders
  FROM u LEFT JOIN campaigns c ON u.CampaignID = c.CampaignID GROUP BY 1, 2
)
SELECT *, """ + S.rdiv(S.units("AdRevenue + CreatorRevenue", 2), S.units("OrderRevenue", 2), 2) + """ AS ClaimRatio FROM m
"""

PRODUCT_POST_EFFECT_SQL = S.with_ctes(S.ORDERS_CTE, S.POSTS_CTE) + """,
p AS (
  SELECT * FROM posts_c WHERE ProductID IS NOT NULL AND PostDate >= (SELECT min(OrderDate) FROM purchases) + 7 AND PostDate <= DATE '2026-06-24'
),
e AS (
  SELECT p.Platform, p.ContentType, count(DISTINCT p.PostID) AS Posts,
         count(o.OrderID) FILTER (WHERE o.OrderDate < p.PostDate) AS OrdersBefore,
         count(o.OrderID) FILTER (WHERE o.OrderDate >= p.PostDate) AS OrdersAfter,
         CAST(coalesce(sum(o.Revenue) FILTER (WHERE o.OrderDate < p.PostDate), 0) AS DECIMAL(28,2)) AS RevenueBefore,
         CAST(coalesce(sum(o.Revenue) FILTER (WHERE o.OrderDate >= p.PostDate), 0) AS DECIMAL(28,2)) AS RevenueAfter
  FROM p LEFT JOIN orders_c o ON o.ProductID = p.ProductID AND o.OrderDate BETWEEN p.PostDate - 7 AND p.PostDate + 6
  GROUP BY 1, 2
)
SELECT *, """ + S.pct("OrdersAfter - OrdersBefore", "OrdersBefore", 1) + """ AS OrderChangePct FROM e
"""

ENGAGEMENT_BUILD_UP_SQL = S.with_ctes(S.POSTS_CTE) + """,
s AS (
  SELECT p.PostID, p.Platform, e.EngagementID, e.SnapshotAt AT TIME ZONE 'UTC' AS taken, p.PostDate + CAST(p.PostTime || ':00' AS TIME) AS published,
         e.Likes + e.Comments + e.Shares + e.Saves AS total
  FROM (SELECT * FROM posts_c WHERE regexp_full_match(PostTime, '([01][0-9]|2[0-3]):[0-5][0-9]')) p JOIN engagement e ON e.PostID = p.PostID
),
h AS (
  SELECT s.PostID, s.Platform, h.Hours, arg_max(total, row(taken, EngagementID)) FILTER (WHERE taken <= published + to_hours(h.Hours)) AS sofar,
         arg_max(total, row(taken, EngagementID)) AS final
  FROM s, (SELECT unnest([6, 12, 24, 48, 72]) AS Hours) h GROUP BY 1, 2, 3
),
t AS (
  SELECT Platform, CAST(Hours AS BIGINT) AS Hours, count(*) AS Posts, CAST(coalesce(sum(sofar), 0) AS BIGINT) AS EngagementSoFar,
         CAST(sum(final) AS BIGINT) AS FinalEngagement
  FROM h GROUP BY 1, 2
)
SELECT *, """ + S.pct("EngagementSoFar", "FinalEngagement", 1) + """ AS SharePct FROM t
"""
