"""Products, categories, influencers and audience growth.

Product reports total orders per product before joining the catalogue, so the
join pairs one row per product on each side. Audience reports read the
follower ledger, which has one row per platform and week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mktlens.functions import sqltext as S
from mktlens.functions.measures import exact_mean, mean_rounded, pct_of, round_div, round_half_up, units
from mktlens.operators.derive import TIER_ORDER


def product_rollup(orders: DataFrame) -> DataFrame:
    """One row per ProductID: orders, units, exact revenue and margin, and summed unit price."""
    return orders.groupBy("ProductID").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("Quantity").alias("units"),
        F.sum("Revenue").alias("rev"),
        F.sum("Margin").alias("margin"),
        F.sum("UnitPrice").alias("price_sum"),
    )


def product_performance(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product, including products never sold (their totals are NULL, TotalOrders 0)."""
    j = products.join(product_rollup(orders), "ProductID", "left")
    return j.select(
        "ProductID",
        "ProductName",
        "Category",
        F.col("Price").cast("double").alias("Price"),
        round_half_up(F.col("MarginPct") * 100, 1).alias("MarginPct"),
        F.coalesce(F.col("n"), F.lit(0)).alias("TotalOrders"),
        F.col("units").alias("UnitsSold"),
        round_half_up("rev", 2).alias("TotalRevenue"),
        round_half_up("margin", 2).alias("TotalMargin"),
        round_div(units("rev", 2), F.col("n") * 100, 2).alias("AvgOrderValue"),
    ).orderBy(F.desc("TotalRevenue"), "ProductID")


def category_performance(products: DataFrame, orders: DataFrame) -> DataFrame:
    """By category over the whole catalogue (left join to per-product order totals)."""
    agg = (
        products.join(product_rollup(orders), "ProductID", "left")
        .groupBy("Category")
        .agg(
            F.count(F.lit(1)).alias("Products"),
            F.sum(F.coalesce(F.col("n"), F.lit(0))).alias("Orders"),
            F.sum("units").alias("UnitsSold"),
            F.sum("rev").alias("_rev"),
            F.sum("margin").alias("_margin"),
        )
    )
    return agg.select(
        "Category",
        "Products",
        "Orders",
        "UnitsSold",
        round_half_up("_rev", 2).alias("TotalRevenue"),
        round_half_up("_margin", 2).alias("TotalMargin"),
        round_div(units("_margin", 2) * 100, units("_rev", 2), 1).alias("MarginPct"),
        round_div(units("_rev", 2), F.col("Orders") * 100, 2).alias("AvgOrderValue"),
    ).orderBy(F.desc("TotalRevenue"), "Category")


def category_profile(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sold products by category (inner join; NULL category left out)."""
    agg = (
        product_rollup(orders)
        .join(products.select("ProductID", "Category"), "ProductID", "inner")
        .where(F.col("Category").isNotNull())
        .groupBy("Category")
        .agg(
            F.sum("n").alias("Orders"),
            F.sum("units").alias("UnitsSold"),
            F.sum("rev").alias("_rev"),
            F.sum("margin").alias("_margin"),
            F.sum("price_sum").alias("_price"),
        )
    )
    return agg.select(
        "Category",
        "Orders",
        "UnitsSold",
        round_half_up("_rev", 2).alias("Revenue"),
        round_half_up("_margin", 2).alias("Margin"),
        round_div(units("_price", 2), F.col("Orders") * 100, 2).alias("AvgPrice"),
        round_div(units("_margin", 2) * 100, units("_rev", 2), 1).alias("MarginPct"),
    ).orderBy(F.desc("Revenue"), "Category")


def margin_bands(report: DataFrame, high: float = 40, medium: float = 30, key: str = "Category") -> DataFrame:
    """'High' at MarginPct >= high, 'Medium' at >= medium, else 'Low'; NULL stays unbanded."""
    m = F.col("MarginPct")
    band = F.when(m.isNull(), None).when(m >= high, "High").when(m >= medium, "Medium").otherwise("Low")
    return report.select(key, "MarginPct", band.alias("MarginBand"))


def influencer_roi(influencers: DataFrame) -> DataFrame:
    """Every partnership with rounded fee, revenue, ROAS and cost per engagement, best ROAS first."""
    return influencers.select(
        "InfluencerID",
        "Handle",
        "Platform",
        "Tier",
        "Followers",
        round_half_up("EngagementRate", 2).alias("EngagementRate_Pct"),
        round_half_up("Fee", 2).alias("Fee"),
        "Impressions",
        "Clicks",
        "Conversions",
        round_half_up("Revenue", 2).alias("Revenue"),
        round_half_up("ROAS", 2).alias("ROAS"),
        round_half_up("CostPerEng", 4).alias("CostPerEngagement"),
    ).orderBy(F.desc("ROAS"), "InfluencerID")


def influencer_tier_performance(influencers: DataFrame) -> DataFrame:
    """Influencer counts and means by tier, best mean ROAS first."""
    return (
        influencers.groupBy("Tier")
        .agg(
            F.count(F.lit(1)).alias("Count"),
            mean_rounded("Followers", 0, 0).alias("AvgFollowers"),
            mean_rounded("EngagementRate", 4, 2).alias("AvgEngRate_Pct"),
            mean_rounded("Fee", 2, 2).alias("AvgFee"),
            F.sum("Revenue").cast("double").alias("TotalRevenue"),
            mean_rounded("ROAS", 4, 2).alias("AvgROAS"),
            mean_rounded("CostPerEng", 4, 4).alias("AvgCostPerEng"),
        )
        .orderBy(F.desc("AvgROAS"), "Tier")
    )


def influencer_tier_profile(influencers: DataFrame, tiers=TIER_ORDER) -> DataFrame:
    """Every tier in order; a tier without influencers has all measures NULL, Count included."""
    spark = influencers.sparkSession
    order = spark.createDataFrame([(t, i + 1) for i, t in enumerate(tiers)], "Tier string, TierOrder long")
    agg = influencers.groupBy("Tier").agg(
        F.count(F.lit(1)).alias("Count"),
        mean_rounded("Followers", 0, 2).alias("AvgFollowers"),
        mean_rounded("EngagementRate", 4, 2).alias("AvgEngRate"),
        F.sum("Fee").cast("double").alias("TotalFees"),
        F.sum("Revenue").cast("double").alias("TotalRevenue"),
        mean_rounded("ROAS", 4, 2).alias("AvgROAS"),
        mean_rounded("CostPerEng", 4, 4).alias("AvgCostPerEng"),
    )
    return (
        order.join(agg, "Tier", "left")
        .select(
            "Tier", "TierOrder", "Count", "AvgFollowers", "AvgEngRate", "TotalFees", "TotalRevenue", "AvgROAS", "AvgCostPerEng"
        )
        .orderBy("TierOrder")
    )


def influencer_reach_points(influencers: DataFrame) -> DataFrame:
    """Followers in thousands, engagement rate and tier per influencer."""
    return influencers.select(
        "InfluencerID",
        (F.col("Followers").cast("double") / 1000).alias("FollowersK"),
        F.col("EngagementRate").cast("double").alias("EngagementRate"),
        "Tier",
    )


def _growth(audience: DataFrame) -> DataFrame:
    return audience.groupBy("Platform").agg(
        F.min("TotalFollowers").alias("StartFollowers"),
        F.max("TotalFollowers").alias("EndFollowers"),
        mean_rounded("GrowthRatePct", 4, 2).alias("_avg_growth"),
        F.sum("NewFollowers").alias("TotalNew"),
        F.sum("LostFollowers").alias("TotalLost"),
    )


def audience_growth(audience: DataFrame, chronological: bool = False) -> DataFrame:
    """Start and end followers (smallest and largest total, or first and last by date), growth and flows."""
    if chronological:
        g = audience.groupBy("Platform").agg(
            F.min_by("TotalFollowers", "Date").alias("StartFollowers"),
            F.max_by("TotalFollowers", "Date").alias("EndFollowers"),
            mean_rounded("GrowthRatePct", 4, 2).alias("_avg_growth"),
            F.sum("NewFollowers").alias("TotalNew"),
            F.sum("LostFollowers").alias("TotalLost"),
        )
    else:
        g = _growth(audience)
    net = F.col("EndFollowers") - F.col("StartFollowers")
    return g.select(
        "Platform",
        "StartFollowers",
        "EndFollowers",
        net.alias("NetGrowth"),
        pct_of(net, "StartFollowers", 1).alias("GrowthPct"),
        F.col("_avg_growth").alias("AvgMonthlyGrowthPct"),
        F.col("TotalNew").alias("TotalNewFollowers"),
        F.col("TotalLost").alias("TotalLostFollowers"),
    ).orderBy(F.desc("GrowthPct"), "Platform")


def audience_profile(audience: DataFrame) -> DataFrame:
    """Start and end followers, flows and growth per platform, largest audience first."""
    net = F.col("EndFollowers") - F.col("StartFollowers")
    return _growth(audience).select(
        "Platform",
        "StartFollowers",
        "EndFollowers",
        "TotalNew",
        "TotalLost",
        F.col("_avg_growth").alias("AvgGrowthRate"),
        net.alias("NetGrowth"),
        pct_of(net, "StartFollowers", 1).alias("GrowthPct"),
    ).orderBy(F.desc("EndFollowers"), "Platform")


def follower_series(audience: DataFrame) -> DataFrame:
    """Total followers in thousands per platform and date."""
    return audience.select(
        "Platform", "Date", (F.col("TotalFollowers").cast("double") / 1000).alias("FollowersK")
    ).orderBy("Platform", "Date")


def follower_flow_trend(audience: DataFrame) -> DataFrame:
    """New, lost and net followers per month and platform."""
    return (
        audience.groupBy("YearMonth", "Platform")
        .agg(
            F.sum("NewFollowers").alias("NewFollowers"),
            F.sum("LostFollowers").alias("LostFollowers"),
            F.sum("NetGrowth").alias("NetGrowth"),
        )
        .orderBy("YearMonth", "Platform")
    )


def latest_followers(audience: DataFrame) -> DataFrame:
    """TotalFollowers on each platform's latest date."""
    return audience.groupBy("Platform").agg(F.max_by("TotalFollowers", "Date").alias("LatestFollowers"))


def follower_churn(audience: DataFrame, improvement: float = 0.1) -> DataFrame:
    """Latest followers, net growth, losses as a share of gains and the gain from cutting losses."""
    latest = latest_followers(audience).agg(F.sum("LatestFollowers").alias("LatestFollowers"))
    flows = audience.agg(
        F.sum("NetGrowth").alias("NetGrowth"),
        F.sum("NewFollowers").alias("TotalNew"),
        F.sum("LostFollowers").alias("TotalLost"),
    )
    return latest.crossJoin(flows).select(
        F.col("LatestFollowers").cast("long").alias("LatestFollowers"),
        "NetGrowth",
        "TotalNew",
        "TotalLost",
        pct_of("TotalLost", "TotalNew", 2).alias("FollowerChurnPct"),
        (F.lit(improvement) * F.col("TotalNew")).alias("PotentialGain"),
    )


# Audience age bands and the columns holding their reach shares.
AGE_BANDS = (("18-24", "Reach18_24"), ("25-34", "Reach25_34"), ("35-44", "Reach35_44"), ("45+", "Reach45Plus"))


def audience_demographics(audience: DataFrame) -> DataFrame:
    """Mean reach share per age band over distinct audience rows, raw and normalised to sum to 1."""
    rows = audience.dropDuplicates(["AudienceID"])
    means = rows.agg(*[exact_mean(c).alias(band) for band, c in AGE_BANDS])
    long = means.unpivot([], [band for band, _ in AGE_BANDS], "AgeBand", "MeanShare")
    total = means.select(sum((F.col(f"`{band}`") for band, _ in AGE_BANDS), F.lit(0.0)).alias("_t"))
    return long.crossJoin(total).select(
        "AgeBand", "MeanShare", F.try_divide(F.col("MeanShare"), F.col("_t")).alias("NormalisedShare")
    )


# ---------------------------------------------------------------------------
# The same reports in plain SQL over the raw tables.

_O = S.with_ctes(S.ORDERS_CTE)

PRODUCT_PERFORMANCE_SQL = _O + f""",
per AS (SELECT ProductID, count(*) AS n, sum(Quantity) AS u, sum(Revenue) AS rev, sum(Margin) AS margin
        FROM orders_c GROUP BY ProductID)
SELECT p.ProductID, p.ProductName, p.Category, CAST(p.Price AS DOUBLE) AS Price,
       CAST(round(p.MarginPct * 100, 1) AS DOUBLE) AS MarginPct, coalesce(r.n, 0) AS TotalOrders,
       CAST(r.u AS BIGINT) AS UnitsSold, CAST(r.rev AS DOUBLE) AS TotalRevenue, CAST(r.margin AS DOUBLE) AS TotalMargin,
       {S.rdiv(S.units('r.rev', 2), 'r.n * 100', 2)} AS AvgOrderValue
FROM products p LEFT JOIN per r ON p.ProductID = r.ProductID
ORDER BY TotalRevenue DESC
"""

CATEGORY_PERFORMANCE_SQL = _O + f""",
j AS (SELECT p.ProductID, p.Category, o.OrderID, o.Quantity, o.Revenue, o.Margin
      FROM products p LEFT JOIN orders_c o ON p.ProductID = o.ProductID)
SELECT Category, count(DISTINCT ProductID) AS Products, count(OrderID) AS Orders, CAST(sum(Quantity) AS BIGINT) AS UnitsSold,
       CAST(sum(Revenue) AS DOUBLE) AS TotalRevenue, CAST(sum(Margin) AS DOUBLE) AS TotalMargin,
       {S.rdiv(f"sum({S.units('Margin', 2)}) * 100", f"sum({S.units('Revenue', 2)})", 1)} AS MarginPct,
       {S.mean('Revenue', 2, 2)} AS AvgOrderValue
FROM j GROUP BY Category ORDER BY TotalRevenue DESC
"""

_CATEGORY_PROFILE = _O + f""",
cp AS (
  SELECT p.Category, count(*) AS Orders, CAST(sum(o.Quantity) AS BIGINT) AS UnitsSold,
         CAST(sum(o.Revenue) AS DOUBLE) AS Revenue, CAST(sum(o.Margin) AS DOUBLE) AS Margin,
         {S.mean('o.UnitPrice', 2, 2)} AS AvgPrice,
         {S.rdiv(f"sum({S.units('o.Margin', 2)}) * 100", f"sum({S.units('o.Revenue', 2)})", 1)} AS MarginPct
  FROM orders_c o JOIN products p ON o.ProductID = p.ProductID
  WHERE p.Category IS NOT NULL GROUP BY p.Category
)"""

CATEGORY_PROFILE_SQL = _CATEGORY_PROFILE + "\nSELECT * FROM cp ORDER BY Revenue DESC\n"

MARGIN_BANDS_SQL = _CATEGORY_PROFILE + """
SELECT Category, MarginPct,
       CASE WHEN MarginPct IS NULL THEN NULL WHEN MarginPct >= 40 THEN 'High' WHEN MarginPct >= 30 THEN 'Medium' ELSE 'Low' END AS MarginBand
FROM cp
"""

_I = S.with_ctes(S.INFLUENCERS_CTE)

INFLUENCER_ROI_SQL = _I + """
SELECT InfluencerID, Handle, Platform, Tier, Followers, CAST(round(EngagementRate, 2) AS DOUBLE) AS EngagementRate_Pct,
       CAST(Fee AS DOUBLE) AS Fee, Impressions, Clicks, Conversions, CAST(Revenue AS DOUBLE) AS Revenue,
       CAST(round(ROAS, 2) AS DOUBLE) AS ROAS, CAST(CostPerEng AS DOUBLE) AS CostPerEngagement
FROM infl_c ORDER BY ROAS DESC
"""

INFLUENCER_TIER_PERFORMANCE_SQL = _I + f"""
SELECT Tier, count(*) AS Count, {S.mean('Followers', 0, 0)} AS AvgFollowers, {S.mean('EngagementRate', 4, 2)} AS AvgEngRate_Pct,
       {S.mean('Fee', 2, 2)} AS AvgFee, CAST(sum(Revenue) AS DOUBLE) AS TotalRevenue, {S.mean('ROAS', 4, 2)} AS AvgROAS,
       {S.mean('CostPerEng', 4, 4)} AS AvgCostPerEng
FROM infl_c GROUP BY Tier ORDER BY AvgROAS DESC
"""

INFLUENCER_TIER_PROFILE_SQL = _I + f""",
agg AS (
  SELECT Tier, count(*) AS Count, {S.mean('Followers', 0, 2)} AS AvgFollowers, {S.mean('EngagementRate', 4, 2)} AS AvgEngRate,
         CAST(sum(Fee) AS DOUBLE) AS TotalFees, CAST(sum(Revenue) AS DOUBLE) AS TotalRevenue,
         {S.mean('ROAS', 4, 2)} AS AvgROAS, {S.mean('CostPerEng', 4, 4)} AS AvgCostPerEng
  FROM infl_c GROUP BY Tier
),
tiers AS (SELECT * FROM (VALUES ('Nano', 1), ('Micro', 2), ('Mid-tier', 3), ('Macro', 4), ('Mega', 5)) t(Tier, TierOrder))
SELECT t.Tier, CAST(t.TierOrder AS BIGINT) AS TierOrder, a.Count, a.AvgFollowers, a.AvgEngRate, a.TotalFees, a.TotalRevenue,
       a.AvgROAS, a.AvgCostPerEng
FROM tiers t LEFT JOIN agg a ON t.Tier = a.Tier ORDER BY t.TierOrder
"""

INFLUENCER_REACH_POINTS_SQL = _I + """
SELECT InfluencerID, CAST(Followers AS DOUBLE) / 1000 AS FollowersK, CAST(EngagementRate AS DOUBLE) AS EngagementRate, Tier
FROM infl_c
"""

_A = S.with_ctes(S.AUDIENCE_CTE)

_GROWTH = _A + f""",
g AS (
  SELECT Platform, min(TotalFollowers) AS StartFollowers, max(TotalFollowers) AS EndFollowers,
         {S.mean('GrowthRatePct', 4, 2)} AS AvgGrowth,
         CAST(sum(NewFollowers) AS BIGINT) AS TotalNew, CAST(sum(LostFollowers) AS BIGINT) AS TotalLost
  FROM aud_b GROUP BY Platform
)"""

AUDIENCE_GROWTH_SQL = _GROWTH + f"""
SELECT Platform, StartFollowers, EndFollowers, EndFollowers - StartFollowers AS NetGrowth,
       {S.pct('EndFollowers - StartFollowers', 'StartFollowers', 1)} AS GrowthPct, AvgGrowth AS AvgMonthlyGrowthPct,
       TotalNew AS TotalNewFollowers, TotalLost AS TotalLostFollowers
FROM g ORDER BY GrowthPct DESC
"""

AUDIENCE_PROFILE_SQL = _GROWTH + f"""
SELECT Platform, StartFollowers, EndFollowers, TotalNew, TotalLost, AvgGrowth AS AvgGrowthRate,
       EndFollowers - StartFollowers AS NetGrowth, {S.pct('EndFollowers - StartFollowers', 'StartFollowers', 1)} AS GrowthPct
FROM g ORDER BY EndFollowers DESC
"""

FOLLOWER_SERIES_SQL = _A + """
SELECT Platform, Date, CAST(TotalFollowers AS DOUBLE) / 1000 AS FollowersK FROM aud_b ORDER BY Platform, Date
"""

FOLLOWER_FLOW_TREND_SQL = _A + """
SELECT YearMonth, Platform, CAST(sum(NewFollowers) AS BIGINT) AS NewFollowers, CAST(sum(LostFollowers) AS BIGINT) AS LostFollowers,
       CAST(sum(NetGrowth) AS BIGINT) AS NetGrowth
FROM aud_b GROUP BY YearMonth, Platform ORDER BY YearMonth, Platform
"""

FOLLOWER_CHURN_SQL = _A + f"""
SELECT (SELECT CAST(sum(t) AS BIGINT) FROM (SELECT arg_max(TotalFollowers, Date) AS t FROM aud_b GROUP BY Platform)) AS LatestFollowers,
       CAST(sum(NetGrowth) AS BIGINT) AS NetGrowth, CAST(sum(NewFollowers) AS BIGINT) AS TotalNew,
       CAST(sum(LostFollowers) AS BIGINT) AS TotalLost, {S.pct('sum(LostFollowers)', 'sum(NewFollowers)', 2)} AS FollowerChurnPct,
       0.1 * CAST(sum(NewFollowers) AS DOUBLE) AS PotentialGain
FROM aud_b
"""

AUDIENCE_DEMOGRAPHICS_SQL = """
WITH a AS (SELECT DISTINCT * FROM audience),
m AS (
  SELECT CAST(sum(Reach18_24) AS DOUBLE) / count(Reach18_24) AS b1, CAST(sum(Reach25_34) AS DOUBLE) / count(Reach25_34) AS b2,
         CAST(sum(Reach35_44) AS DOUBLE) / count(Reach35_44) AS b3, CAST(sum(Reach45Plus) AS DOUBLE) / count(Reach45Plus) AS b4
  FROM a
)
SELECT AgeBand, MeanShare, MeanShare / (b1 + b2 + b3 + b4) AS NormalisedShare
FROM m, (VALUES ('18-24'), ('25-34'), ('35-44'), ('45+')) v(AgeBand),
     LATERAL (SELECT CASE AgeBand WHEN '18-24' THEN b1 WHEN '25-34' THEN b2 WHEN '35-44' THEN b3 ELSE b4 END AS MeanShare)
"""
