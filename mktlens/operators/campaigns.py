"""Campaign return-on-spend reports.

Input rows are daily delivery rows (each PerfID once) joined to their campaign,
so campaigns without delivery drop out. Per-campaign reports aggregate the
delivery rows to campaign grain before joining the campaign dimension, so the
join moves one row per campaign instead of one per day.

ROAS and CPA are ratios of sums; AvgCTR, AvgConvRate and AvgROAS are means of
the stored per-day rates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mktlens.functions import sqltext as S
from mktlens.functions.measures import mean_rounded, round_div, round_half_up, units

CAMPAIGN_ATTRS = ("CampaignName", "Objective", "Budget", "Status")


def campaign_rows(perf: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Delivery rows with campaign attributes (inner join: campaigns without delivery drop out).

    ``perf`` holds delivery rows with per-day ratios; a Platform column there
    is replaced by the campaign's.
    """
    attrs = campaigns.select("CampaignID", "Platform", *CAMPAIGN_ATTRS)
    return perf.drop("Platform").withColumnRenamed("ROAS", "DayROAS").join(attrs, "CampaignID", "inner")


def _money(c: str):
    return F.sum(c).cast("double")


def _roas():
    return round_div(F.sum(units("Revenue", 2)), F.sum(units("Spend", 2)), 2)


def _cpa():
    return round_div(F.sum(units("Spend", 2)), F.sum("Conversions") * 100, 2)


def campaign_summary(rows: DataFrame) -> DataFrame:
    """One row: campaigns, spend, delivery, conversions, revenue, ROAS, CPA and mean rates."""
    return rows.agg(
        F.count_distinct("CampaignID").alias("TotalCampaigns"),
        _money("Spend").alias("TotalSpend"),
        F.sum("Impressions").alias("TotalImpressions"),
        F.sum("Clicks").alias("TotalClicks"),
        F.sum("Conversions").alias("TotalConversions"),
        _money("Revenue").alias("TotalRevenue"),
        _roas().alias("OverallROAS"),
        _cpa().alias("AvgCPA"),
        mean_rounded("CTR", 4, 2).alias("AvgCTR_Pct"),
        mean_rounded("ConvRate", 4, 2).alias("AvgConvRate_Pct"),
    )


def roas_by_platform(rows: DataFrame) -> DataFrame:
    """ROAS, CPA and mean click-through by the campaign's platform, best ROAS first."""
    return (
        rows.groupBy("Platform")
        .agg(
            F.count_distinct("CampaignID").alias("Campaigns"),
            _money("Spend").alias("TotalSpend"),
            _money("Revenue").alias("TotalRevenue"),
            _roas().alias("ROAS"),
            F.sum("Conversions").alias("TotalConversions"),
            _cpa().alias("CPA"),
            mean_rounded("CTR", 4, 2).alias("AvgCTR_Pct"),
        )
        .orderBy(F.desc("ROAS"), "Platform")
    )


def roas_by_objective(rows: DataFrame) -> DataFrame:
    """ROAS, CPA and mean conversion rate by campaign objective, best ROAS first."""
    return (
        rows.groupBy("Objective")
        .agg(
            F.count_distinct("CampaignID").alias("Campaigns"),
            _money("Spend").alias("TotalSpend"),
            _money("Revenue").alias("TotalRevenue"),
            _roas().alias("ROAS"),
            _cpa().alias("CPA"),
            F.sum("Conversions").alias("TotalConversions"),
            mean_rounded("ConvRate", 4, 2).alias("AvgConvRate_Pct"),
        )
        .orderBy(F.desc("ROAS"), "Objective")
    )


def campaign_totals(perf: DataFrame) -> DataFrame:
    """Delivery totalled per CampaignID (exact decimal sums)."""
    return perf.groupBy("CampaignID").agg(
        F.sum("Spend").alias("SumSpend"),
        F.sum("Revenue").alias("SumRevenue"),
        F.sum("Conversions").alias("SumConversions"),
        F.sum("Impressions").alias("SumImpressions"),
        F.sum("Clicks").alias("SumClicks"),
    )


def _per_campaign(perf: DataFrame, campaigns: DataFrame) -> DataFrame:
    return campaign_totals(perf).join(
        campaigns.select("CampaignID", "CampaignName", "Platform", "Objective", "Budget", "Status"), "CampaignID", "inner"
    )


def top_campaigns(perf: DataFrame, campaigns: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` campaigns with the most delivery revenue, with budget use, ROAS and CPA."""
    t = _per_campaign(perf, campaigns)
    spend = units("SumSpend", 2)
    return (
        t.orderBy(F.desc("SumRevenue"), "CampaignID")
        .limit(n)
        .select(
            "CampaignID",
            "CampaignName",
            "Platform",
            "Objective",
            round_half_up("Budget", 2).alias("Budget"),
            round_half_up("SumSpend", 2).alias("TotalSpend"),
            round_half_up(F.col("Budget") - F.col("SumSpend"), 2).alias("BudgetRemaining"),
            round_div(spend * 100, units("Budget", 2), 1).alias("BudgetUtilPct"),
            F.col("SumConversions").alias("TotalConversions"),
            round_half_up("SumRevenue", 2).alias("TotalRevenue"),
            round_div(units("SumRevenue", 2), spend, 2).alias("ROAS"),
            round_div(spend, F.col("SumConversions") * 100, 2).alias("CPA"),
        )
    )


def budget_utilisation(rows: DataFrame, per_campaign: bool = False) -> DataFrame:
    """Budget, spend and utilisation by Status.

    By default measures are taken over joined delivery rows, so a campaign's
    budget counts once per delivery row. ``per_campaign=True`` counts each
    campaign and its budget once.
    """
    if per_campaign:
        per = rows.groupBy("CampaignID", "Status", "Budget").agg(
            F.sum("Spend").alias("Spend"),
            F.sum(units("DayROAS", 4)).alias("roas_units"),
            F.count("DayROAS").alias("days"),
        )
        return per.groupBy("Status").agg(
            F.count(F.lit(1)).alias("TotalCampaigns"),
            _money("Budget").alias("TotalBudget"),
            _money("Spend").alias("TotalSpend"),
            round_div(F.sum(units("Spend", 2)) * 100, F.sum(units("Budget", 2)), 1).alias("UtilisationPct"),
            round_div(F.sum("roas_units"), F.sum("days") * 10000, 2).alias("AvgROAS"),
        )
    return rows.groupBy("Status").agg(
        F.count(F.lit(1)).alias("TotalCampaigns"),
        _money("Budget").alias("TotalBudget"),
        _money("Spend").alias("TotalSpend"),
        round_div(F.sum(units("Spend", 2)) * 100, F.sum(units("Budget", 2)), 1).alias("UtilisationPct"),
        mean_rounded("DayROAS", 4, 2).alias("AvgROAS"),
    )


def monthly_campaign_trend(perf: DataFrame) -> DataFrame:
    """Active campaigns, spend, revenue, ROAS and CPA per month of delivery."""
    return (
        perf.groupBy(F.date_format("Date", "yyyy-MM").alias("YearMonth"))
        .agg(
            F.count_distinct("CampaignID").alias("ActiveCampaigns"),
            _money("Spend").alias("TotalSpend"),
            _money("Revenue").alias("TotalRevenue"),
            _roas().alias("ROAS"),
            F.sum("Conversions").alias("TotalConversions"),
            _cpa().alias("CPA"),
        )
        .orderBy("YearMonth")
    )


def worst_campaigns(perf: DataFrame, campaigns: DataFrame, max_roas: float = 1.0, n: int | None = 10) -> DataFrame:
    """Campaigns whose rounded ROAS is below ``max_roas``, worst first; ``n=None`` lists all."""
    t = _per_campaign(perf, campaigns).withColumn(
        "ROAS", round_div(units("SumRevenue", 2), units("SumSpend", 2), 2)
    )
    out = t.where(F.col("ROAS") < max_roas).orderBy("ROAS", "CampaignID")
    if n is not None:
        out = out.limit(n)
    return out.select(
        "CampaignID",
        "Platform",
        "Objective",
        round_half_up("Budget", 2).alias("Budget"),
        round_half_up("SumSpend", 2).alias("TotalSpend"),
        round_half_up("SumRevenue", 2).alias("TotalRevenue"),
        "ROAS",
        F.col("SumConversions").alias("Conversions"),
    )


def campaign_platform_profile(rows: DataFrame) -> DataFrame:
    """Exploratory profile by platform; ROAS and CPA come from the rounded totals."""
    return (
        rows.groupBy("Platform")
        .agg(
            F.count_distinct("CampaignID").alias("Campaigns"),
            F.sum("Spend").alias("_spend"),
            F.sum("Revenue").alias("_revenue"),
            F.sum("Conversions").alias("TotalConversions"),
            mean_rounded("CTR", 4, 2).alias("AvgCTR"),
            mean_rounded("ConvRate", 4, 2).alias("AvgConvRate"),
        )
        .select(
            "Platform",
            "Campaigns",
            round_half_up("_spend", 2).alias("TotalSpend"),
            round_half_up("_revenue", 2).alias("TotalRevenue"),
            "TotalConversions",
            "AvgCTR",
            "AvgConvRate",
            round_div(units(F.round("_revenue", 2), 2), units(F.round("_spend", 2), 2), 2).alias("ROAS"),
            round_div(units(F.round("_spend", 2), 2), F.col("TotalConversions") * 100, 2).alias("CPA"),
        )
        .orderBy(F.desc("ROAS"), "Platform")
    )


def campaign_objective_profile(rows: DataFrame) -> DataFrame:
    """Exact spend and revenue by objective with ROAS, least efficient first."""
    return (
        rows.groupBy("Objective")
        .agg(
            F.sum("Spend").cast("decimal(28,2)").alias("TotalSpend"),
            F.sum("Revenue").cast("decimal(28,2)").alias("TotalRevenue"),
            F.sum("Conversions").alias("TotalConversions"),
            _roas().alias("ROAS"),
        )
        .orderBy("ROAS", "Objective")
    )


def campaign_spend_revenue(perf: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign with delivery: exact spend and revenue, platform and unrounded ROAS."""
    t = _per_campaign(perf, campaigns)
    return t.select(
        "CampaignID",
        F.col("SumSpend").cast("decimal(28,2)").alias("TotalSpend"),
        F.col("SumRevenue").cast("decimal(28,2)").alias("TotalRevenue"),
        "Platform",
        F.when(F.col("SumSpend") != 0, F.col("SumRevenue").cast("double") / F.col("SumSpend").cast("double")).alias("ROAS"),
    )


def roas_bands(per_campaign: DataFrame, break_even: float = 1.0, target: float = 2.0) -> DataFrame:
    """'On target' at ROAS >= target, 'Break-even' at >= break_even, else 'Loss'; NULL ROAS stays unbanded."""
    r = F.col("ROAS")
    band = F.when(r.isNull(), None).when(r >= target, "On target").when(r >= break_even, "Break-even").otherwise("Loss")
    return per_campaign.select("CampaignID", "ROAS", band.alias("RoasBand"))


def break_even_summary(per_campaign: DataFrame) -> DataFrame:
    """Campaigns at or above break-even, below it, and the overall ROAS of those campaigns."""
    return per_campaign.agg(
        F.count_if(F.col("ROAS") >= 1).alias("AtOrAboveBreakEven"),
        F.count_if(F.col("ROAS") < 1).alias("BelowBreakEven"),
        round_div(F.sum(units("TotalRevenue", 2)), F.sum(units("TotalSpend", 2)), 2).alias("OverallROAS"),
    )


def budget_reallocation(rows: DataFrame, sources=("Engagement", "Brand Awareness"), targets=("Retargeting", "Conversions"), fraction: float = 0.5) -> DataFrame:
    """Overall ROAS if ``fraction`` of the source objectives' spend moved to the targets.

    Each objective keeps its own ROAS; targets share the moved spend in
    proportion to their current spend. Works on the per-objective aggregate,
    which has one row per objective.
    """
    per = rows.groupBy("Objective").agg(
        F.sum("Spend").cast("double").alias("S"), F.sum("Revenue").cast("double").alias("R")
    )
    is_src = F.col("Objective").isin(*sources)
    is_tgt = F.col("Objective").isin(*targets)
    totals = per.agg(
        F.sum("S").alias("TS"),
        F.sum("R").alias("TR"),
        F.sum(F.when(is_src, F.col("S")).otherwise(0.0)).alias("SrcS"),
        F.sum(F.when(is_tgt & ~is_src, F.col("S")).otherwise(0.0)).alias("TgtS"),
    )
    j = per.crossJoin(F.broadcast(totals))
    moved = F.lit(fraction) * F.col("SrcS")
    roas = F.when(F.col("S") != 0, F.col("R") / F.col("S"))
    new_spend = (
        F.when(is_src, F.col("S") * (1 - fraction))
        .when(is_tgt & (F.col("TgtS") != 0), F.col("S") + moved * F.col("S") / F.col("TgtS"))
        .otherwise(F.col("S"))
    )
    new_rev = F.when(F.col("S") != 0, new_spend * roas).otherwise(F.col("R"))
    return j.agg(
        F.first(F.when(F.col("TS") != 0, F.col("TR") / F.col("TS")), ignorenulls=True).alias("CurrentROAS"),
        F.try_divide(F.sum(new_rev), F.first("TS")).alias("ProjectedROAS"),
        F.first(moved).alias("MovedSpend"),
    )


def campaign_profit(campaigns: DataFrame, posts: DataFrame, content: DataFrame, delivery: DataFrame, influencers: DataFrame, orders: DataFrame) -> DataFrame:
    """What every campaign cost and earned over its posts, advertising, creator fees and orders.

    Each table's rows are brought to the same columns and stacked, and one
    aggregation per campaign sums them. No fact row is joined to another table's,
    so none counts twice, and a campaign with very many orders is summed in every
    task before the shuffle. The campaigns' names are joined to the sums: text in
    the aggregation would make every task sort all its rows first. ``content``
    holds the current engagement of posts.
    """
    money = "decimal(28,2)"
    totals = {"Posts": "bigint", "Reach": "bigint", "Engagements": "bigint", "AdSpend": money, "CreatorFees": money,
              "Orders": "bigint", "OrderRevenue": money, "OrderMargin": money}
    one = F.lit(1)
    stacked = [
        posts.select("CampaignID", one.alias("Posts"), "Reach"),
        content.select("CampaignID", F.col("TotalEngagement").alias("Engagements")),
        delivery.select("CampaignID", F.col("Spend").alias("AdSpend")),
        influencers.select("CampaignID", F.col("Fee").alias("CreatorFees")),
        orders.select("CampaignID", one.alias("Orders"), F.col("Revenue").alias("OrderRevenue"), F.col("Margin").alias("OrderMargin")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), stacked)
    summed = (
        rows.where(F.col("CampaignID").isNotNull())
        .groupBy("CampaignID")
        .agg(*[F.sum(c).alias(c) for c in totals])
    )
    named = campaigns.where(F.col("CampaignID").isNotNull()).groupBy("CampaignID").agg(F.max(F.struct("Platform", "Objective")).alias("Campaign"))
    complete = summed.join(named, "CampaignID", "right").select(
        "CampaignID", "Campaign", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in totals.items()]
    )
    cost = F.col("AdSpend") + F.col("CreatorFees")
    return complete.select(
        "CampaignID",
        "Campaign.*",
        *totals,
        (F.col("OrderMargin") - cost).cast(money).alias("Profit"),
        round_div(units("OrderRevenue", 2), units(cost, 2), 2).alias("ReturnOnCost"),
    )


# ---------------------------------------------------------------------------
# The same reports in plain SQL over the raw tables.

_R = S.with_ctes(*S.CAMPAIGN_ROWS_CTES)
_ROAS = S.ratio("Revenue", "Spend", 2, 2)
_CPA = S.rdiv(f"sum({S.units('Spend', 2)})", "sum(Conversions) * 100", 2)

CAMPAIGN_SUMMARY_SQL = _R + f"""
SELECT count(DISTINCT CampaignID) AS TotalCampaigns, CAST(sum(Spend) AS DOUBLE) AS TotalSpend,
       CAST(sum(Impressions) AS BIGINT) AS TotalImpressions, CAST(sum(Clicks) AS BIGINT) AS TotalClicks,
       CAST(sum(Conversions) AS BIGINT) AS TotalConversions, CAST(sum(Revenue) AS DOUBLE) AS TotalRevenue,
       {_ROAS} AS OverallROAS, {_CPA} AS AvgCPA,
       {S.mean('CTR', 4, 2)} AS AvgCTR_Pct, {S.mean('ConvRate', 4, 2)} AS AvgConvRate_Pct
FROM camp_rows
"""

ROAS_BY_PLATFORM_SQL = _R + f"""
SELECT Platform, count(DISTINCT CampaignID) AS Campaigns, CAST(sum(Spend) AS DOUBLE) AS TotalSpend,
       CAST(sum(Revenue) AS DOUBLE) AS TotalRevenue, {_ROAS} AS ROAS,
       CAST(sum(Conversions) AS BIGINT) AS TotalConversions, {_CPA} AS CPA, {S.mean('CTR', 4, 2)} AS AvgCTR_Pct
FROM camp_rows GROUP BY Platform ORDER BY ROAS DESC
"""

ROAS_BY_OBJECTIVE_SQL = _R + f"""
SELECT Objective, count(DISTINCT CampaignID) AS Campaigns, CAST(sum(Spend) AS DOUBLE) AS TotalSpend,
       CAST(sum(Revenue) AS DOUBLE) AS TotalRevenue, {_ROAS} AS ROAS, {_CPA} AS CPA,
       CAST(sum(Conversions) AS BIGINT) AS TotalConversions, {S.mean('ConvRate', 4, 2)} AS AvgConvRate_Pct
FROM camp_rows GROUP BY Objective ORDER BY ROAS DESC
"""

_PER_CAMPAIGN = """,
per_c AS (
  SELECT CampaignID, any_value(CampaignName) AS CampaignName, any_value(Platform) AS Platform,
         any_value(Objective) AS Objective, any_value(Budget) AS Budget,
         sum(Spend) AS SumSpend, sum(Revenue) AS SumRevenue, CAST(sum(Conversions) AS BIGINT) AS SumConversions
  FROM camp_rows GROUP BY CampaignID
)"""

TOP_CAMPAIGNS_SQL = _R + _PER_CAMPAIGN + f"""
SELECT CampaignID, CampaignName, Platform, Objective, CAST(Budget AS DOUBLE) AS Budget,
       CAST(SumSpend AS DOUBLE) AS TotalSpend, CAST(Budget - SumSpend AS DOUBLE) AS BudgetRemaining,
       {S.rdiv(S.units('SumSpend', 2) + ' * 100', S.units('Budget', 2), 1)} AS BudgetUtilPct,
       SumConversions AS TotalConversions, CAST(SumRevenue AS DOUBLE) AS TotalRevenue,
       {S.rdiv(S.units('SumRevenue', 2), S.units('SumSpend', 2), 2)} AS ROAS,
       {S.rdiv(S.units('SumSpend', 2), 'SumConversions * 100', 2)} AS CPA
FROM per_c ORDER BY SumRevenue DESC, CampaignID LIMIT 15
"""

BUDGET_UTILISATION_SQL = _R + f"""
SELECT Status, count(*) AS TotalCampaigns, CAST(sum(Budget) AS DOUBLE) AS TotalBudget,
       CAST(sum(Spend) AS DOUBLE) AS TotalSpend,
       {S.rdiv(f"sum({S.units('Spend', 2)}) * 100", f"sum({S.units('Budget', 2)})", 1)} AS UtilisationPct,
       {S.mean('DayROAS', 4, 2)} AS AvgROAS
FROM camp_rows GROUP BY Status
"""

MONTHLY_CAMPAIGN_TREND_SQL = S.with_ctes(S.PERF_CTE) + f"""
SELECT strftime(Date, '%Y-%m') AS YearMonth, count(DISTINCT CampaignID) AS ActiveCampaigns,
       CAST(sum(Spend) AS DOUBLE) AS TotalSpend, CAST(sum(Revenue) AS DOUBLE) AS TotalRevenue, {_ROAS} AS ROAS,
       CAST(sum(Conversions) AS BIGINT) AS TotalConversions, {_CPA} AS CPA
FROM perf_c GROUP BY 1 ORDER BY 1
"""

WORST_CAMPAIGNS_SQL = _R + _PER_CAMPAIGN + f""",
r AS (SELECT *, {S.rdiv(S.units('SumRevenue', 2), S.units('SumSpend', 2), 2)} AS ROAS FROM per_c)
SELECT CampaignID, Platform, Objective, CAST(Budget AS DOUBLE) AS Budget, CAST(SumSpend AS DOUBLE) AS TotalSpend,
       CAST(SumRevenue AS DOUBLE) AS TotalRevenue, ROAS, SumConversions AS Conversions
FROM r WHERE ROAS < 1.0 ORDER BY ROAS, CampaignID LIMIT 10
"""

CAMPAIGN_PLATFORM_PROFILE_SQL = _R + f""",
p AS (
  SELECT Platform, count(DISTINCT CampaignID) AS Campaigns, sum(Spend) AS s, sum(Revenue) AS r,
         CAST(sum(Conversions) AS BIGINT) AS TotalConversions,
         {S.mean('CTR', 4, 2)} AS AvgCTR, {S.mean('ConvRate', 4, 2)} AS AvgConvRate
  FROM camp_rows GROUP BY Platform
)
SELECT Platform, Campaigns, CAST(s AS DOUBLE) AS TotalSpend, CAST(r AS DOUBLE) AS TotalRevenue, TotalConversions,
       AvgCTR, AvgConvRate, {S.rdiv(S.units('r', 2), S.units('s', 2), 2)} AS ROAS,
       {S.rdiv(S.units('s', 2), 'TotalConversions * 100', 2)} AS CPA
FROM p ORDER BY ROAS DESC
"""

CAMPAIGN_OBJECTIVE_PROFILE_SQL = _R + f"""
SELECT Objective, CAST(sum(Spend) AS DECIMAL(28,2)) AS TotalSpend, CAST(sum(Revenue) AS DECIMAL(28,2)) AS TotalRevenue,
       CAST(sum(Conversions) AS BIGINT) AS TotalConversions, {_ROAS} AS ROAS
FROM camp_rows GROUP BY Objective ORDER BY ROAS
"""

_SPEND_REVENUE = _R + _PER_CAMPAIGN + """,
sr AS (
  SELECT CampaignID, CAST(SumSpend AS DECIMAL(28,2)) AS TotalSpend, CAST(SumRevenue AS DECIMAL(28,2)) AS TotalRevenue,
         Platform, CASE WHEN SumSpend <> 0 THEN CAST(SumRevenue AS DOUBLE) / CAST(SumSpend AS DOUBLE) END AS ROAS
  FROM per_c
)"""

CAMPAIGN_SPEND_REVENUE_SQL = _SPEND_REVENUE + "\nSELECT * FROM sr\n"

ROAS_BANDS_SQL = _SPEND_REVENUE + """
SELECT CampaignID, ROAS,
       CASE WHEN ROAS IS NULL THEN NULL WHEN ROAS >= 2 THEN 'On target' WHEN ROAS >= 1 THEN 'Break-even' ELSE 'Loss' END AS RoasBand
FROM sr
"""

BREAK_EVEN_SUMMARY_SQL = _SPEND_REVENUE + f"""
SELECT count(*) FILTER (WHERE ROAS >= 1) AS AtOrAboveBreakEven, count(*) FILTER (WHERE ROAS < 1) AS BelowBreakEven,
       {S.ratio('TotalRevenue', 'TotalSpend', 2, 2)} AS OverallROAS
FROM sr
"""

BUDGET_UTILISATION_PER_CAMPAIGN_SQL = _R + f""",
per AS (
  SELECT CampaignID, Status, any_value(Budget) AS Budget, sum(Spend) AS Spend,
         sum({S.units('DayROAS', 4)}) AS roas_units, count(DayROAS) AS days
  FROM camp_rows GROUP BY CampaignID, Status
)
SELECT Status, count(*) AS TotalCampaigns, CAST(sum(Budget) AS DOUBLE) AS TotalBudget, CAST(sum(Spend) AS DOUBLE) AS TotalSpend,
       {S.rdiv(f"sum({S.units('Spend', 2)}) * 100", f"sum({S.units('Budget', 2)})", 1)} AS UtilisationPct,
       {S.rdiv('sum(roas_units)', 'sum(days) * 10000', 2)} AS AvgROAS
FROM per GROUP BY Status
"""

CAMPAIGN_PROFIT_SQL = S.with_ctes(*S.CONTENT_CTES, S.PERF_CTE, S.ORDERS_CTE) + """,
p AS (SELECT CampaignID, count(*) AS Posts, sum(Reach) AS Reach FROM posts_c GROUP BY CampaignID),
e AS (SELECT CampaignID, sum(TotalEngagement) AS Engagements FROM content GROUP BY CampaignID),
d AS (SELECT CampaignID, sum(Spend) AS AdSpend FROM perf_c GROUP BY CampaignID),
i AS (SELECT CampaignID, sum(Fee) AS CreatorFees FROM influencers GROUP BY CampaignID),
o AS (SELECT CampaignID, count(*) AS Orders, sum(Revenue) AS OrderRevenue, sum(Margin) AS OrderMargin FROM orders_c GROUP BY CampaignID),
t AS (
  SELECT c.CampaignID, c.Platform, c.Objective,
         CAST(coalesce(Posts, 0) AS BIGINT) AS Posts, CAST(coalesce(Reach, 0) AS BIGINT) AS Reach, CAST(coalesce(Engagements, 0) AS BIGINT) AS Engagements,
         CAST(coalesce(AdSpend, 0) AS DECIMAL(28,2)) AS AdSpend, CAST(coalesce(CreatorFees, 0) AS DECIMAL(28,2)) AS CreatorFees,
         CAST(coalesce(Orders, 0) AS BIGINT) AS Orders, CAST(coalesce(OrderRevenue, 0) AS DECIMAL(28,2)) AS OrderRevenue,
         CAST(coalesce(OrderMargin, 0) AS DECIMAL(28,2)) AS OrderMargin
  FROM campaigns c LEFT JOIN p USING (CampaignID) LEFT JOIN e USING (CampaignID) LEFT JOIN d USING (CampaignID)
       LEFT JOIN i USING (CampaignID) LEFT JOIN o USING (CampaignID)
)
SELECT *, CAST(OrderMargin - AdSpend - CreatorFees AS DECIMAL(28,2)) AS Profit,
       """ + S.rdiv(S.units("OrderRevenue", 2), S.units("AdSpend + CreatorFees", 2), 2) + """ AS ReturnOnCost
FROM t
"""
