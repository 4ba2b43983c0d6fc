"""Cleaning and derivation of the analysis tables.

Each ``build_*`` function takes raw DataFrames and returns the analysis table:
repeated rows counted once, derived metrics added, and column order fixed.
All are narrow transforms plus at most one shuffle on the table's key; joins to
dimensions are left to the planner, which broadcasts a dimension only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mktlens.functions import sqltext as S
from mktlens.functions.measures import col, floor_at_least

DEFAULT_AS_OF = "2026-06-30"
DEC2 = "decimal(18,2)"
DEC4 = "decimal(18,4)"

# Content types that carry video views.
VIDEO_TYPES = ("Reel", "Video", "Live")

# Follower tiers: (upper bound exclusive, name); at or above the last bound is Mega.
TIER_BOUNDS = ((10_000, "Nano"), (100_000, "Micro"), (500_000, "Mid-tier"), (1_000_000, "Macro"))
TIER_ORDER = ("Nano", "Micro", "Mid-tier", "Macro", "Mega")


def as_date(value) -> Column:
    """A date Column from a date, an ISO string or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.to_date(F.lit(value))


def rate_units(num, den, places: int) -> Column:
    """num / den rounded half away from zero to ``places`` as a whole count of 10^-places.

    For per-row whole-number inputs that fit in 64 bits; a NULL input or zero
    divisor gives NULL. The floor division stays exact while the quotient is
    below 2^53, far above any rate.
    """
    n = col(num).cast("long")
    d = col(den).cast("long")
    x = F.abs(n) * F.lit(2 * 10**places) + d
    y = d * F.lit(2)
    q = ((x - F.pmod(x, y)) / y).cast("long")
    return F.when(d != 0, F.when(n < 0, -q).otherwise(q))


def rate(num, den, places: int, dtype: str = DEC4) -> Column:
    """Per-row exactly rounded ratio as a decimal (exact: q / 10^places has few digits)."""
    return (rate_units(num, den, places).cast("double") / F.lit(float(10**places))).cast(dtype)


def cents(x) -> Column:
    """Money in whole cents as a long."""
    return (col(x) * F.lit(100)).cast("long")


def build_products(products: DataFrame) -> DataFrame:
    """Products with CostPrice = Price * (1 - MarginPct), rounded to cents."""
    return products.select(
        "ProductID",
        "ProductName",
        "Category",
        "Price",
        F.round(F.col("Price") * (F.lit(1) - F.col("MarginPct")), 2).cast(DEC2).alias("CostPrice"),
        "MarginPct",
        "LaunchDate",
        "IsActive",
    )


def campaign_end_date(as_of) -> Column:
    """StartDate + DurationDays, capped at ``as_of``."""
    end = F.date_add(F.col("StartDate"), F.col("DurationDays").cast("int"))
    return F.least(end, as_date(as_of))


def build_campaigns(campaigns: DataFrame, as_of=DEFAULT_AS_OF, active_days: int = 30) -> DataFrame:
    """Campaigns with EndDate (capped at ``as_of``), Status and a display name.

    A campaign is Active when it ends no more than ``active_days`` before ``as_of``.
    """
    end = campaign_end_date(as_of)
    name = F.concat(
        F.col("Objective"),
        F.lit(" — "),
        F.col("Platform"),
        F.lit(" "),
        F.date_format("StartDate", "MMMM"),
        F.lit(" "),
        F.year("StartDate").cast("string"),
    )
    return campaigns.select(
        "CampaignID",
        name.alias("CampaignName"),
        "Platform",
        "Objective",
        "StartDate",
        end.alias("EndDate"),
        "Budget",
        "TargetAudience",
        "Industry",
        F.when(end >= F.date_sub(as_date(as_of), active_days), "Active").otherwise("Completed").alias("Status"),
    )


def build_posts(posts: DataFrame) -> DataFrame:
    """One row per PostID with IsSponsored and IsVideo flags."""
    return posts.dropDuplicates(["PostID"]).select(
        "PostID",
        "Platform",
        "ContentType",
        "PostDate",
        "PostTime",
        "Caption",
        "Hashtags",
        "Reach",
        "Impressions",
        "CampaignID",
        F.col("CampaignID").isNotNull().alias("IsSponsored"),
        "ProductID",
        F.coalesce(F.col("ContentType").isin(*VIDEO_TYPES), F.lit(False)).alias("IsVideo"),
    )


COUNTERS = ("Likes", "Comments", "Shares", "Saves", "Clicks", "VideoViews")


def latest_snapshots(engagement: DataFrame) -> DataFrame:
    """The latest counter snapshot per PostID (latest SnapshotAt, then greatest EngagementID).

    One aggregation on PostID with a partial step in every map task, so a post
    with many snapshots never moves more than one row per map task.
    """
    snap = F.max(F.struct("SnapshotAt", "EngagementID", *COUNTERS)).alias("s")
    return engagement.groupBy("PostID").agg(snap).select(
        F.col("s.EngagementID").alias("EngagementID"), "PostID", *[F.col(f"s.{c}").alias(c) for c in COUNTERS]
    )


POST_METRIC_COLUMNS = ("PostID", "Platform", "PostDate", "Reach", "Impressions")


def unique_rows(df: DataFrame, cols) -> DataFrame:
    """One row per key for tables whose repeated keys are exact copies of whole rows.

    Projecting first and then taking distinct rows keeps only the needed
    columns in the shuffle and uses a hash aggregation on them; it equals
    ``dropDuplicates(key)`` because copies agree on every column.
    """
    return df.select(*cols).distinct()


def engagement_metrics(snapshots: DataFrame, posts: DataFrame, extra=()) -> DataFrame:
    """Join current counters to their post (one row per PostID) and derive totals and rates.

    ``extra`` names further post columns to carry along, so reports that need
    post attributes get them from this single join.
    """
    total = F.col("Likes") + F.col("Comments") + F.col("Shares") + F.col("Saves")
    needed = list(POST_METRIC_COLUMNS)
    joined = snapshots.join(posts.select(*needed, *[c for c in extra if c not in needed]), "PostID", "inner")
    return joined.select(
        "EngagementID",
        "PostID",
        "Platform",
        "PostDate",
        *COUNTERS[:5],
        "VideoViews",
        total.alias("TotalEngagement"),
        rate(total * 100, F.greatest("Reach", F.lit(1)), 4).alias("EngagementRate"),
        rate(F.col("Clicks") * 100, floor_at_least("Impressions", 1), 4).alias("CTR"),
        rate(F.col("Shares") * 100, F.greatest("Reach", F.lit(1)), 4).alias("VirScore"),
        *extra,
    )


def build_engagement(posts: DataFrame, engagement: DataFrame, extra=()) -> DataFrame:
    """Current engagement per known post from the raw posts and snapshots."""
    cols = list(POST_METRIC_COLUMNS) + [c for c in extra if c not in POST_METRIC_COLUMNS]
    return engagement_metrics(latest_snapshots(engagement), unique_rows(posts, cols), extra)


DELIVERY_COLUMNS = ("PerfID", "CampaignID", "Date", "Spend", "Impressions", "Clicks", "Conversions", "Revenue")


def delivery_metrics(campaign_daily: DataFrame) -> DataFrame:
    """Delivery rows, each PerfID once, with per-day ROAS, CPC, CPA, CTR and ConvRate.

    Zero divisors are floored (spend at one cent, clicks, conversions and
    impressions at one), never an error or NULL.
    """
    perf = campaign_daily.dropDuplicates(["PerfID"])
    spend = cents("Spend")
    return perf.select(
        *DELIVERY_COLUMNS,
        rate(cents("Revenue"), F.greatest(spend, F.lit(1)), 2).alias("ROAS"),
        rate(spend, F.greatest("Clicks", F.lit(1)) * 100, 2, DEC2).alias("CPC"),
        rate(spend, F.greatest("Conversions", F.lit(1)) * 100, 2, DEC2).alias("CPA"),
        rate(F.col("Clicks") * 100, F.greatest("Impressions", F.lit(1)), 4).alias("CTR"),
        rate(F.col("Conversions") * 100, F.greatest("Clicks", F.lit(1)), 4).alias("ConvRate"),
    )


def build_campaign_daily(campaign_daily: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Daily delivery table: :func:`delivery_metrics` plus the campaign's platform (NULL if unknown)."""
    # one row per campaign lets Spark drop the join where Platform is not used
    plat = campaigns.groupBy("CampaignID").agg(F.max("Platform").alias("Platform"))
    out = delivery_metrics(campaign_daily).join(plat, "CampaignID", "left")
    return out.select("PerfID", "CampaignID", "Platform", *DELIVERY_COLUMNS[2:], "ROAS", "CPC", "CPA", "CTR", "ConvRate")


ORDER_COLUMNS = (
    "OrderID",
    "CustomerID",
    "ProductID",
    "Platform",
    "OrderDate",
    "Quantity",
    "UnitPrice",
    "Revenue",
    "Margin",
    "IsReturn",
    "CampaignID",
)


def order_economics(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue = Quantity * UnitPrice and Margin = Revenue * MarginPct (NULL for unknown products)."""
    revenue = (F.col("Quantity") * F.col("UnitPrice")).cast(DEC2)
    # one row per product lets Spark drop the join where Margin is not used
    margins = products.groupBy("ProductID").agg(F.max("MarginPct").alias("MarginPct"))
    return (
        orders.join(margins, "ProductID", "left")
        .withColumn("Revenue", revenue)
        .withColumn("Margin", F.round(F.col("Revenue") * F.col("MarginPct"), 2).cast(DEC2))
        .select(*ORDER_COLUMNS)
    )


def build_orders(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """One row per OrderID with exact revenue and margin; late rows are kept."""
    return order_economics(purchases.dropDuplicates(["OrderID"]), products)


def build_audience(audience: DataFrame, accounts: DataFrame) -> DataFrame:
    """Follower ledger: running totals per platform from weekly flows and opening counts.

    The running sum is a window per platform ordered by date; the audience
    table has one row per platform and week, so each window partition is small.
    """
    flows = audience.dropDuplicates(["AudienceID"]).withColumn(
        "NetGrowth", F.col("NewFollowers") - F.col("LostFollowers")
    )
    opening = F.broadcast(accounts.select("Platform", "OpeningFollowers"))
    ledger = Window.partitionBy("Platform").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    total = F.col("OpeningFollowers") + F.sum("NetGrowth").over(ledger)
    out = flows.join(opening, "Platform", "left").withColumn("TotalFollowers", total)
    previous = F.col("TotalFollowers") - F.col("NetGrowth")
    return out.select(
        "AudienceID",
        "Platform",
        "Date",
        F.date_format("Date", "yyyy-MM").alias("YearMonth"),
        F.col("TotalFollowers").cast("long").alias("TotalFollowers"),
        "NewFollowers",
        "LostFollowers",
        "NetGrowth",
        rate(F.col("NewFollowers") * 100, previous, 2).alias("GrowthRatePct"),
        "Reach18_24",
        "Reach25_34",
        "Reach35_44",
        "Reach45Plus",
        "TopCountry",
    )


def follower_tier(followers) -> Column:
    """Tier from a follower count; a boundary value belongs to the higher tier."""
    f = col(followers)
    expr = None
    for bound, name in TIER_BOUNDS:
        expr = F.when(f < bound, name) if expr is None else expr.when(f < bound, name)
    return F.when(f.isNotNull(), expr.otherwise("Mega"))


def build_influencers(influencers: DataFrame) -> DataFrame:
    """Partnerships with Tier, ROAS = Revenue / max(Fee, 1) and cost per engagement."""
    engagements = F.floor(F.col("Followers") * F.col("EngagementRate") / F.lit(100)).cast("long")
    fee = cents("Fee")
    return influencers.select(
        "InfluencerID",
        "Handle",
        "Platform",
        follower_tier("Followers").alias("Tier"),
        "Followers",
        "EngagementRate",
        "Fee",
        "Impressions",
        "Clicks",
        "Conversions",
        "Revenue",
        rate(cents("Revenue"), F.greatest(fee, F.lit(100)), 2).alias("ROAS"),
        rate(fee, F.greatest(engagements, F.lit(1)) * 100, 4).alias("CostPerEng"),
        "CampaignID",
        "PostDate",
        "Industry",
    )


def build_calendar(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with calendar attributes.

    ``start`` and ``end`` may be dates, ISO strings or one-row Columns over a
    DataFrame's bounds (see :func:`calendar_for`). Week is the ISO week; Year is
    the calendar year, so early January can fall in week 52 or 53.
    """
    days = spark.range(1).select(F.explode(F.sequence(as_date(start), as_date(end))).alias("Date"))
    return calendar_columns(days)


def calendar_columns(days: DataFrame) -> DataFrame:
    """Calendar attributes of a DataFrame holding one Date column."""
    d = F.col("Date")
    return days.select(
        d,
        F.year(d).cast("long").alias("Year"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("Quarter"),
        F.month(d).cast("long").alias("Month"),
        F.date_format(d, "MMMM").alias("MonthName"),
        F.weekofyear(d).cast("long").alias("Week"),
        F.date_format(d, "EEEE").alias("DayName"),
        (F.weekday(d) >= 5).alias("IsWeekend"),
        F.date_format(d, "yyyy-MM").alias("YearMonth"),
    )


def calendar_for(facts: list[tuple[DataFrame, str]], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Calendar from the earliest date found in the given (table, date column) pairs to ``as_of``.

    The bounds come from a one-row aggregate; the days are generated from it
    with ``sequence``, so nothing passes through the driver.
    """
    mins = None
    for df, c in facts:
        m = df.agg(F.min(c).alias("d"))
        mins = m if mins is None else mins.unionByName(m)
    bounds = mins.agg(F.min("d").alias("start")).select(
        F.explode(F.sequence(F.col("start"), as_date(as_of))).alias("Date")
    )
    return calendar_columns(bounds)


def business_key(key, prefix: str, width: int) -> Column:
    """Prefix plus the key's digits left-padded with zeros to at least ``width`` (never truncated)."""
    digits = col(key).cast("string")
    padded = F.when(F.length(digits) >= width, digits).otherwise(F.lpad(digits, width, "0"))
    return F.concat(F.lit(prefix), padded)


# Business-key formats per table: (table, key column, prefix, minimum width).
BUSINESS_KEY_FORMATS = (
    ("products", "ProductID", "PRD", 3),
    ("campaigns", "CampaignID", "CAM", 4),
    ("posts", "PostID", "PST", 5),
    ("campaign_daily", "PerfID", "PF", 5),
    ("customers", "CustomerID", "CST", 4),
    ("purchases", "OrderID", "ORD", 5),
    ("audience", "AudienceID", "AUD", 4),
    ("influencers", "InfluencerID", "INF", 3),
)


def business_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """TableName, RawKey and BusinessKey for each distinct key of each table.

    Engagement keys reuse the post's digits with the prefix ENG.
    """
    parts = []
    for table, key, prefix, width in BUSINESS_KEY_FORMATS:
        keys = tables[table].select(F.col(key).alias("RawKey")).where(F.col("RawKey").isNotNull()).distinct()
        parts.append(
            keys.select(F.lit(table).alias("TableName"), "RawKey", business_key("RawKey", prefix, width).alias("BusinessKey"))
        )
    posts = tables["posts"].select(F.col("PostID").alias("RawKey")).where(F.col("RawKey").isNotNull()).distinct()
    parts.append(
        posts.select(F.lit("engagement").alias("TableName"), "RawKey", business_key("RawKey", "ENG", 5).alias("BusinessKey"))
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Expected conversion rate by campaign objective; any other objective gets the default.
OBJECTIVE_CONVERSION_RATES = {
    "Brand Awareness": 0.005,
    "Lead Generation": 0.04,
    "Conversions": 0.06,
    "Engagement": 0.02,
    "Retargeting": 0.08,
}
DEFAULT_CONVERSION_RATE = 0.03


def lookup_enrich(df: DataFrame, key: str, mapping, out: str, default=None) -> DataFrame:
    """Attach reference data from a small fixed mapping, with a default for unlisted keys.

    ``mapping`` is either a dict, inlined as a literal map so no join or
    broadcast is needed, or a DataFrame of (key, value) reference rows,
    left-joined and left to the planner to broadcast when it is small.
    Matching is on exact values.
    """
    if isinstance(mapping, dict):
        m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
        value = F.try_element_at(m, F.col(key))
        return df.withColumn(out, F.coalesce(value, F.lit(default)) if default is not None else value)
    k, v = mapping.columns[:2]
    ref = mapping.select(F.col(k).alias(key), F.col(v).alias(out))
    joined = df.join(ref, key, "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(default))) if default is not None else joined


def objective_conversion_lookup(campaigns: DataFrame, rates=None, default=DEFAULT_CONVERSION_RATE) -> DataFrame:
    """Attach ExpectedConvRate from the objective's expected conversion rate."""
    rates = OBJECTIVE_CONVERSION_RATES if rates is None else rates
    enriched = lookup_enrich(campaigns, "Objective", {k: float(v) for k, v in rates.items()}, "ExpectedConvRate", float(default))
    return enriched.select("CampaignID", "Objective", "ExpectedConvRate")


def campaign_pacing(campaigns_built: DataFrame, max_points: int = 4) -> DataFrame:
    """Even daily budget and up to ``max_points`` evenly spaced check dates per campaign.

    n = max(days from StartDate to EndDate, 1), k = min(n, max_points); one row
    per d in 0..k-1 at StartDate + floor(d * n / k).
    """
    n = F.greatest(F.datediff("EndDate", "StartDate"), F.lit(1)).cast("long")
    k = F.least(n, F.lit(max_points))
    base = campaigns_built.select("CampaignID", "StartDate", "Budget", n.alias("n"), k.alias("k"))
    points = base.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("k") - 1)).alias("PointNo"))
    offset = F.floor(F.col("PointNo") * F.col("n") / F.col("k")).cast("int")
    return points.select(
        "CampaignID",
        "PointNo",
        F.date_add("StartDate", offset).alias("PlanDate"),
        (F.col("Budget").cast("double") / F.col("n")).alias("DailyBudget"),
    )


# ---------------------------------------------------------------------------
# The same tables in plain SQL over the raw tables.

BUILD_PRODUCTS_SQL = """
SELECT ProductID, ProductName, Category, Price, CAST(round(Price * (1 - MarginPct), 2) AS DECIMAL(18,2)) AS CostPrice,
       MarginPct, LaunchDate, IsActive
FROM products
"""

BUILD_CAMPAIGNS_SQL = S.with_ctes(S.campaigns_cte()) + "SELECT * FROM camp_c\n"

BUILD_POSTS_SQL = """
SELECT PostID, Platform, ContentType, PostDate, PostTime, Caption, Hashtags, Reach, Impressions, CampaignID,
       CampaignID IS NOT NULL AS IsSponsored, ProductID, coalesce(ContentType IN ('Reel', 'Video', 'Live'), FALSE) AS IsVideo
FROM (SELECT DISTINCT * FROM posts)
"""

BUILD_ENGAGEMENT_SQL = S.with_ctes(S.POSTS_CTE, S.ENGAGEMENT_CTE) + "SELECT * FROM eng_c\n"

BUILD_CAMPAIGN_DAILY_SQL = S.with_ctes(S.PERF_CTE) + """
SELECT p.PerfID, p.CampaignID, c.Platform, p.Date, p.Spend, p.Impressions, p.Clicks, p.Conversions, p.Revenue,
       p.ROAS, p.CPC, p.CPA, p.CTR, p.ConvRate
FROM perf_c p LEFT JOIN campaigns c ON p.CampaignID = c.CampaignID
"""

BUILD_ORDERS_SQL = S.with_ctes(S.ORDERS_CTE) + "SELECT * FROM orders_c\n"

BUILD_AUDIENCE_SQL = S.with_ctes(S.AUDIENCE_CTE) + "SELECT * FROM aud_b\n"

BUILD_INFLUENCERS_SQL = S.with_ctes(S.INFLUENCERS_CTE) + "SELECT * FROM infl_c\n"

CALENDAR_SQL = """
WITH b AS (SELECT least((SELECT min(PostDate) FROM posts), (SELECT min(OrderDate) FROM purchases),
                        (SELECT min(Date) FROM campaign_daily)) AS s),
d AS (SELECT CAST(unnest(generate_series(s, DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS Date FROM b)
SELECT Date, CAST(year(Date) AS BIGINT) AS Year, 'Q' || CAST(quarter(Date) AS VARCHAR) AS Quarter,
       CAST(month(Date) AS BIGINT) AS Month, strftime(Date, '%B') AS MonthName, CAST(weekofyear(Date) AS BIGINT) AS Week,
       strftime(Date, '%A') AS DayName, isodow(Date) >= 6 AS IsWeekend, strftime(Date, '%Y-%m') AS YearMonth
FROM d
"""

CAMPAIGN_PACING_SQL = S.with_ctes(S.campaigns_cte()) + """,
n AS (SELECT CampaignID, StartDate, Budget, greatest(CAST(EndDate - StartDate AS BIGINT), 1) AS n FROM camp_c),
k AS (SELECT *, least(n, 4) AS k FROM n)
SELECT CampaignID, CAST(d AS BIGINT) AS PointNo, CAST(StartDate + CAST((d * n) // k AS INTEGER) AS DATE) AS PlanDate,
       CAST(Budget AS DOUBLE) / n AS DailyBudget
FROM k, LATERAL (SELECT unnest(range(0, k)) AS d)
"""

OBJECTIVE_CONVERSION_LOOKUP_SQL = """
SELECT CampaignID, Objective,
       CASE Objective WHEN 'Brand Awareness' THEN 0.005 WHEN 'Lead Generation' THEN 0.04 WHEN 'Conversions' THEN 0.06
                      WHEN 'Engagement' THEN 0.02 WHEN 'Retargeting' THEN 0.08 ELSE 0.03 END::DOUBLE AS ExpectedConvRate
FROM campaigns
"""


def _key_sql(table: str, key: str, prefix: str, width: int, name: str | None = None) -> str:
    return (
        f"SELECT DISTINCT '{name or table}' AS TableName, {key} AS RawKey, "
        f"'{prefix}' || CASE WHEN length(CAST({key} AS VARCHAR)) >= {width} THEN CAST({key} AS VARCHAR) "
        f"ELSE lpad(CAST({key} AS VARCHAR), {width}, '0') END AS BusinessKey FROM {table} WHERE {key} IS NOT NULL"
    )


BUSINESS_KEYS_SQL = "\nUNION ALL\n".join(
    [_key_sql(t, k, p, w) for t, k, p, w in BUSINESS_KEY_FORMATS] + [_key_sql("posts", "PostID", "ENG", 5, "engagement")]
) + "\n"
