"""Headline figures: shares of total, blended and attributed return on spend, year-on-year
growth, budget scenarios, KPI scorecard and the executive summary.

These formulas are this library's own statements of figures that marketing
reports quote: facts are totalled to the grain of the comparison (campaign,
customer, platform) before they are combined, so orders, delivery rows and
posts are never multiplied against each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mktlens.functions import sqltext as S
from mktlens.functions.measures import mean_rounded, pct_of, round_div, units
from mktlens.operators.customers import customer_rollup
from mktlens.operators.markets import latest_followers


def _exact(x, scale=2):
    return F.col(x).cast(f"decimal(38,{scale})") if isinstance(x, str) else x.cast(f"decimal(38,{scale})")


def share_of_total(content_rows: DataFrame, audience: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each group's share of its measure's total: reach and latest followers by platform,
    revenue by segment and by country."""
    reach = content_rows.groupBy("Platform").agg(F.sum("Reach").alias("v")).select(
        F.lit("reach_by_platform").alias("Measure"), F.col("Platform").alias("GroupValue"), _exact("v")
    )
    followers = latest_followers(audience).select(
        F.lit("followers_by_platform").alias("Measure"), F.col("Platform").alias("GroupValue"), _exact("LatestFollowers").alias("v")
    )
    per_customer = customers.select("CustomerID", "Segment", "Country").join(
        customer_rollup(orders).select("CustomerID", "RevenueSum"), "CustomerID", "inner"
    )
    seg = per_customer.groupBy("Segment").agg(F.sum("RevenueSum").alias("v")).select(
        F.lit("revenue_by_segment").alias("Measure"), F.col("Segment").alias("GroupValue"), _exact("v")
    )
    ctry = per_customer.groupBy("Country").agg(F.sum("RevenueSum").alias("v")).select(
        F.lit("revenue_by_country").alias("Measure"), F.col("Country").alias("GroupValue"), _exact("v")
    )
    allv = reach.unionByName(followers).unionByName(seg).unionByName(ctry)
    # one window partition per measure, holding one row per group of that measure
    withtotal = allv.withColumn("t", F.sum("v").over(Window.partitionBy("Measure")))
    return withtotal.select(
        "Measure",
        "GroupValue",
        F.col("v").cast("double").alias("Value"),
        round_div(units("v", 2) * 100, units("t", 2), 2).alias("SharePct"),
    )


def blended_roas(orders: DataFrame, perf: DataFrame) -> DataFrame:
    """All order revenue over all campaign spend."""
    rev = orders.agg(F.sum("Revenue").cast("decimal(28,2)").alias("OrderRevenue"))
    spend = perf.agg(F.sum("Spend").cast("decimal(28,2)").alias("CampaignSpend"))
    return rev.crossJoin(spend).select(
        "OrderRevenue", "CampaignSpend", round_div(units("OrderRevenue", 2), units("CampaignSpend", 2), 2).alias("BlendedROAS")
    )


def attributed_roas(orders: DataFrame, campaigns: DataFrame, perf: DataFrame, by=("Platform", "Objective")) -> DataFrame:
    """Order revenue credited through each order's CampaignID over that campaign's spend.

    Orders and delivery rows are each totalled per CampaignID first; the two
    campaign-grain tables are then joined to each other and to the campaigns.
    """
    credited = orders.where(F.col("CampaignID").isNotNull()).groupBy("CampaignID").agg(F.sum("Revenue").alias("rev"))
    spent = perf.groupBy("CampaignID").agg(F.sum("Spend").alias("spend"))
    per = credited.join(spent, "CampaignID", "full_outer").join(campaigns.select("CampaignID", *by), "CampaignID", "inner")
    agg = per.groupBy(*by).agg(
        F.count(F.lit(1)).alias("Campaigns"),
        F.coalesce(F.sum("rev"), F.lit(0)).cast("decimal(28,2)").alias("AttributedRevenue"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(28,2)").alias("Spend"),
    )
    return agg.select(
        *by, "Campaigns", "AttributedRevenue", "Spend",
        round_div(units("AttributedRevenue", 2), units("Spend", 2), 2).alias("AttributedROAS"),
    )


def yoy_growth(content_rows: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Change on the previous calendar year: revenue by country and reach by platform."""
    per_cust_year = orders.groupBy("CustomerID", F.year("OrderDate").alias("Year")).agg(F.sum("Revenue").alias("rev"))
    revenue = (
        per_cust_year.join(customers.select("CustomerID", "Country"), "CustomerID", "inner")
        .groupBy("Country", "Year")
        .agg(F.sum("rev").alias("v"))
        .select(F.lit("revenue_by_country").alias("Measure"), F.col("Country").alias("GroupValue"), "Year", _exact("v"))
    )
    reach = content_rows.groupBy("Platform", F.year("PostDate").alias("Year")).agg(F.sum("Reach").alias("v")).select(
        F.lit("reach_by_platform").alias("Measure"), F.col("Platform").alias("GroupValue"), "Year", _exact("v")
    )
    allv = revenue.unionByName(reach)
    # one window partition per (measure, group) holds one row per year
    prev = F.sum("v").over(Window.partitionBy("Measure", "GroupValue").orderBy("Year").rangeBetween(-1, -1))
    withp = allv.withColumn("p", prev)
    return withp.select(
        "Measure",
        "GroupValue",
        F.col("Year").cast("long").alias("Year"),
        F.col("v").cast("double").alias("Value"),
        F.col("p").cast("double").alias("PrevValue"),
        round_div((units("v", 2) - units("p", 2)) * 100, units("p", 2), 1).alias("GrowthPct"),
    )


# KPI targets: (metric, target, higher is better)
KPI_TARGETS = (
    ("engagement_rate", 5.0, True),
    ("roas", 2.0, True),
    ("followers", 250000.0, True),
    ("order_value", 780.0, True),
    ("margin_rate", 35.0, True),
    ("high_risk", 200.0, False),
)


def kpi_scorecard(engagement: DataFrame, perf: DataFrame, audience: DataFrame, orders: DataFrame, scored: DataFrame, high_risk: float = 0.6) -> DataFrame:
    """Headline KPIs against their targets with 'Met' or 'Missed'."""
    eng = engagement.agg(mean_rounded("EngagementRate", 4, 2).alias("engagement_rate"))
    roas = perf.agg(round_div(F.sum(units("Revenue", 2)), F.sum(units("Spend", 2)), 2).alias("roas"))
    fol = latest_followers(audience).agg(F.sum("LatestFollowers").cast("double").alias("followers"))
    ords = orders.agg(
        mean_rounded("Revenue", 2, 2).alias("order_value"),
        round_div(
            F.sum(units("Margin", 2)) * 100,
            F.sum(F.when(F.col("Margin").isNotNull(), units("Revenue", 2))),
            2,
        ).alias("margin_rate"),
    )
    risk = scored.agg(F.count_if(F.col("ChurnProbability") > high_risk).cast("double").alias("high_risk"))
    wide = eng.crossJoin(roas).crossJoin(fol).crossJoin(ords).crossJoin(risk)
    cells = []
    for metric, target, higher in KPI_TARGETS:
        v = F.col(metric)
        met = (v >= target) if higher else (v < target)
        status = F.when(v.isNotNull() & met, "Met").otherwise("Missed")
        cells.append(F.struct(F.lit(metric).alias("Metric"), v.alias("Value"), F.lit(target).alias("Target"), status.alias("Status")))
    return wide.select(F.explode(F.array(*cells)).alias("k")).select("k.*")


def _top1(report: DataFrame, key: str, measure: str, name: str) -> DataFrame:
    """The key with the greatest measure (ties to the smaller key) as a one-row frame."""
    return report.orderBy(F.desc(measure), key).limit(1).select(F.col(key).alias(name))


def key_findings(
    platform_perf: DataFrame,
    content_types: DataFrame,
    channels: DataFrame,
    tiers: DataFrame,
    content_summary: DataFrame,
    campaign_summary: DataFrame,
    break_even: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    influencers: DataFrame,
    labels: DataFrame,
    scored: DataFrame,
    auc: DataFrame,
    high_risk: float = 0.6,
) -> DataFrame:
    """One-row executive summary of winners and totals.

    Winners are the top row of each report (ties to the smaller key): platform
    by reach and by mean engagement rate, content type by mean engagement rate,
    acquisition channel by lifetime value, influencer tier by mean ROAS. Parts
    without rows leave their columns empty.
    """
    parts = [
        _top1(platform_perf, "Platform", "TotalReach", "TopPlatformByReach"),
        _top1(platform_perf, "Platform", "AvgEngagementRate_Pct", "TopPlatformByEngagement"),
        _top1(content_types, "ContentType", "AvgEngRate", "TopContentType"),
        _top1(channels, "AcqChannel", "CLV", "TopChannelByCLV"),
        _top1(tiers, "Tier", "AvgROAS", "TopTierByROAS"),
        content_summary.select("TotalPosts", "TotalReach"),
        campaign_summary.select("TotalCampaigns", F.col("OverallROAS").alias("CampaignROAS")),
        break_even.select(
            F.col("AtOrAboveBreakEven").alias("CampaignsAtOrAboveBreakEven"), F.col("BelowBreakEven").alias("CampaignsBelowBreakEven")
        ),
        orders.agg(
            F.sum("Revenue").cast("double").alias("TotalOrderRevenue"),
            F.sum("Margin").cast("double").alias("TotalMargin"),
            round_div(F.sum(units("Margin", 2)) * 100, F.sum(F.when(F.col("Margin").isNotNull(), units("Revenue", 2))), 1).alias("MarginRatePct"),
        ),
        customers.agg(F.count(F.lit(1)).alias("TotalCustomers")),
        influencers.agg(F.count(F.lit(1)).alias("TotalInfluencers")),
        labels.agg(pct_of(F.count_if(F.col("IsChurned") == 1), F.count(F.lit(1)), 1).alias("ChurnRatePct")),
        scored.agg(F.count_if(F.col("ChurnProbability") > high_risk).alias("HighRiskCustomers")),
        auc.select(F.col("AUC")),
    ]
    # an aggregate has one row even where its part has none
    one = [p.agg(*[F.first(c).alias(c) for c in p.columns]) for p in parts]
    out = one[0]
    for p in one[1:]:
        out = out.crossJoin(p)
    return out


# ---------------------------------------------------------------------------
# The same reports in plain SQL over the raw tables.

BLENDED_ROAS_SQL = S.with_ctes(S.ORDERS_CTE, S.PERF_CTE) + f""",
r AS (SELECT CAST(sum(Revenue) AS DECIMAL(28,2)) AS OrderRevenue FROM orders_c),
s AS (SELECT CAST(sum(Spend) AS DECIMAL(28,2)) AS CampaignSpend FROM perf_c)
SELECT OrderRevenue, CampaignSpend, {S.rdiv(S.units('OrderRevenue', 2), S.units('CampaignSpend', 2), 2)} AS BlendedROAS
FROM r, s
"""

ATTRIBUTED_ROAS_SQL = S.with_ctes(S.ORDERS_CTE, S.PERF_CTE) + f""",
cr AS (SELECT CampaignID, sum(Revenue) AS rev FROM orders_c WHERE CampaignID IS NOT NULL GROUP BY CampaignID),
cs AS (SELECT CampaignID, sum(Spend) AS spend FROM perf_c GROUP BY CampaignID),
per AS (
  SELECT c.Platform, c.Objective, cr.rev, cs.spend
  FROM campaigns c LEFT JOIN cr ON c.CampaignID = cr.CampaignID LEFT JOIN cs ON c.CampaignID = cs.CampaignID
  WHERE cr.CampaignID IS NOT NULL OR cs.CampaignID IS NOT NULL
),
agg AS (
  SELECT Platform, Objective, count(*) AS Campaigns, CAST(coalesce(sum(rev), 0) AS DECIMAL(28,2)) AS AttributedRevenue,
         CAST(coalesce(sum(spend), 0) AS DECIMAL(28,2)) AS Spend
  FROM per GROUP BY Platform, Objective
)
SELECT *, {S.rdiv(S.units('AttributedRevenue', 2), S.units('Spend', 2), 2)} AS AttributedROAS FROM agg
"""

SHARE_OF_TOTAL_SQL = S.with_ctes(*S.CONTENT_CTES, S.AUDIENCE_CTE, S.ORDERS_CTE) + f""",
v AS (
  SELECT 'reach_by_platform' AS Measure, Platform AS GroupValue, CAST(sum(Reach) AS DECIMAL(38,2)) AS v FROM content GROUP BY Platform
  UNION ALL
  SELECT 'followers_by_platform', Platform, CAST(arg_max(TotalFollowers, Date) AS DECIMAL(38,2)) FROM aud_b GROUP BY Platform
  UNION ALL
  SELECT 'revenue_by_segment', c.Segment, CAST(sum(o.Revenue) AS DECIMAL(38,2)) FROM orders_c o JOIN customers c ON o.CustomerID = c.CustomerID GROUP BY c.Segment
  UNION ALL
  SELECT 'revenue_by_country', c.Country, CAST(sum(o.Revenue) AS DECIMAL(38,2)) FROM orders_c o JOIN customers c ON o.CustomerID = c.CustomerID GROUP BY c.Country
),
t AS (SELECT Measure, sum(v) AS t FROM v GROUP BY Measure)
SELECT v.Measure, v.GroupValue, CAST(v.v AS DOUBLE) AS Value, {S.rdiv(S.units('v.v', 2) + ' * 100', S.units('t.t', 2), 2)} AS SharePct
FROM v JOIN t ON v.Measure = t.Measure
"""

YOY_GROWTH_SQL = S.with_ctes(*S.CONTENT_CTES, S.ORDERS_CTE) + f""",
v AS (
  SELECT 'revenue_by_country' AS Measure, c.Country AS GroupValue, CAST(year(o.OrderDate) AS BIGINT) AS Year,
         CAST(sum(o.Revenue) AS DECIMAL(38,2)) AS v
  FROM orders_c o JOIN customers c ON o.CustomerID = c.CustomerID GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'reach_by_platform', Platform, CAST(year(PostDate) AS BIGINT), CAST(sum(Reach) AS DECIMAL(38,2)) FROM content GROUP BY 1, 2, 3
)
SELECT a.Measure, a.GroupValue, a.Year, CAST(a.v AS DOUBLE) AS Value, CAST(b.v AS DOUBLE) AS PrevValue,
       {S.rdiv('(' + S.units('a.v', 2) + ' - ' + S.units('b.v', 2) + ') * 100', S.units('b.v', 2), 1)} AS GrowthPct
FROM v a LEFT JOIN v b ON a.Measure = b.Measure AND a.GroupValue IS NOT DISTINCT FROM b.GroupValue AND b.Year = a.Year - 1
"""
