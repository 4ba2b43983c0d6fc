"""Building blocks for the plain-SQL statements of the reports.

Every report has a DuckDB statement over the raw tables, kept beside its
DataFrame code, which states what the report returns in ordinary SQL. The
statements share the cleaning steps below as common table expressions and the
exact rounding of :mod:`mktlens.functions.measures`, so the two forms round
the same way.
"""

from __future__ import annotations


def rdiv(num: str, den: str, places: int) -> str:
    """SQL for num / den rounded half away from zero; both hold whole numbers."""
    s = 10**places
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE "
        f"CAST(sign({n}) * ((2 * abs({n}) * {s} + {d}) // (2 * {d})) AS DOUBLE) / {float(s)} END)"
    )


def units(expr: str, scale: int) -> str:
    """A decimal expression as whole 10^-scale units."""
    return f"CAST(({expr}) * {10**scale} AS HUGEINT)"


def mean(expr: str, scale: int, places: int) -> str:
    """Exactly rounded mean of a decimal or integer column over non-null rows."""
    return rdiv(f"sum({units(expr, scale)})", f"count({expr}) * {10**scale}", places)


def ratio(num: str, den: str, scale: int, places: int) -> str:
    """sum(num) / sum(den) of two columns of the same scale, exactly rounded."""
    return rdiv(f"sum({units(num, scale)})", f"sum({units(den, scale)})", places)


def pct(part: str, whole: str, places: int) -> str:
    """100 * part / whole for whole-number expressions, exactly rounded."""
    return rdiv(f"({part}) * 100", whole, places)


def rnd(expr: str, places: int) -> str:
    """Half-away-from-zero rounding of an exact decimal, as a double."""
    return f"CAST(round({expr}, {places}) AS DOUBLE)"


def with_ctes(*ctes: str) -> str:
    """A WITH clause joining the given common table expressions."""
    return "WITH " + ",\n".join(ctes) + "\n"


# Cleaning steps shared by the statements. Repeated rows are exact copies.

POSTS_CTE = "posts_c AS (SELECT DISTINCT * FROM posts)"

ENGAGEMENT_CTE = """eng_latest AS (
  SELECT * FROM (
    SELECT e.*, row_number() OVER (PARTITION BY PostID ORDER BY SnapshotAt DESC, EngagementID DESC) AS rn
    FROM (SELECT DISTINCT * FROM engagement) e
  ) WHERE rn = 1
),
eng_c AS (
  SELECT l.EngagementID, p.PostID, p.Platform, p.PostDate,
         l.Likes, l.Comments, l.Shares, l.Saves, l.Clicks, l.VideoViews,
         l.Likes + l.Comments + l.Shares + l.Saves AS TotalEngagement,
         CAST(""" + rdiv("100 * (l.Likes + l.Comments + l.Shares + l.Saves)", "greatest(p.Reach, 1)", 4) + """ AS DECIMAL(18,4)) AS EngagementRate,
         CAST(""" + rdiv("100 * l.Clicks", "CASE WHEN p.Impressions IS NULL THEN NULL ELSE greatest(p.Impressions, 1) END", 4) + """ AS DECIMAL(18,4)) AS CTR,
         CAST(""" + rdiv("100 * l.Shares", "greatest(p.Reach, 1)", 4) + """ AS DECIMAL(18,4)) AS VirScore
  FROM eng_latest l JOIN posts_c p ON l.PostID = p.PostID
)"""

# content rows: engagement joined to posts, as every content report reads them
CONTENT_CTE = """content AS (
  SELECT e.*, p.ContentType, p.PostTime, p.Reach, p.Impressions, p.CampaignID, p.ProductID
  FROM eng_c e JOIN posts_c p ON e.PostID = p.PostID
)"""

CONTENT_CTES = (POSTS_CTE, ENGAGEMENT_CTE, CONTENT_CTE)


def campaigns_cte(as_of: str = "2026-06-30") -> str:
    """The campaigns analysis table as a common table expression for ``as_of``."""
    return f"""camp_c AS (
  SELECT CampaignID,
         Objective || ' — ' || Platform || ' ' || strftime(StartDate, '%B') || ' ' || CAST(year(StartDate) AS VARCHAR) AS CampaignName,
         Platform, Objective, StartDate,
         least(CAST(StartDate + CAST(DurationDays AS INTEGER) AS DATE), DATE '{as_of}') AS EndDate,
         Budget, TargetAudience, Industry,
         CASE WHEN least(CAST(StartDate + CAST(DurationDays AS INTEGER) AS DATE), DATE '{as_of}') >= DATE '{as_of}' - INTERVAL 30 DAY
              THEN 'Active' ELSE 'Completed' END AS Status
  FROM campaigns
)"""


PERF_CTE = """perf_c AS (
  SELECT d.*,
         CAST(""" + rdiv("d.Revenue * 100", "greatest(d.Spend, 0.01) * 100", 2) + """ AS DECIMAL(18,4)) AS ROAS,
         CAST(""" + rdiv("d.Spend * 100", "greatest(d.Clicks, 1) * 100", 2) + """ AS DECIMAL(18,2)) AS CPC,
         CAST(""" + rdiv("d.Spend * 100", "greatest(d.Conversions, 1) * 100", 2) + """ AS DECIMAL(18,2)) AS CPA,
         CAST(""" + rdiv("100 * d.Clicks", "greatest(d.Impressions, 1)", 4) + """ AS DECIMAL(18,4)) AS CTR,
         CAST(""" + rdiv("100 * d.Conversions", "greatest(d.Clicks, 1)", 4) + """ AS DECIMAL(18,4)) AS ConvRate
  FROM (SELECT DISTINCT * FROM campaign_daily) d
)"""

# delivery rows joined to their campaign
CAMPAIGN_ROWS_CTES = (campaigns_cte(), PERF_CTE, """camp_rows AS (
  SELECT p.PerfID, p.CampaignID, p.Date, p.Spend, p.Impressions, p.Clicks, p.Conversions, p.Revenue,
         p.ROAS AS DayROAS, p.CTR, p.ConvRate,
         c.CampaignName, c.Platform, c.Objective, c.Budget, c.Status, c.EndDate
  FROM perf_c p JOIN camp_c c ON p.CampaignID = c.CampaignID
)""")

ORDERS_CTE = """orders_c AS (
  SELECT o.OrderID, o.CustomerID, o.ProductID, o.Platform, o.OrderDate, o.Quantity, o.UnitPrice,
         CAST(o.Quantity * o.UnitPrice AS DECIMAL(18,2)) AS Revenue,
         CAST(round(o.Quantity * o.UnitPrice * p.MarginPct, 2) AS DECIMAL(18,2)) AS Margin,
         o.IsReturn, o.CampaignID
  FROM (SELECT DISTINCT OrderID, CustomerID, ProductID, Platform, OrderDate, Quantity, UnitPrice, IsReturn, CampaignID
        FROM purchases) o
  LEFT JOIN products p ON o.ProductID = p.ProductID
)"""

AUDIENCE_CTE = """aud_d AS (SELECT DISTINCT * FROM audience),
aud_c AS (
  SELECT a.AudienceID, a.Platform, a.Date, strftime(a.Date, '%Y-%m') AS YearMonth,
         CAST(acc.OpeningFollowers + sum(a.NewFollowers - a.LostFollowers) OVER w AS BIGINT) AS TotalFollowers,
         a.NewFollowers, a.LostFollowers, a.NewFollowers - a.LostFollowers AS NetGrowth,
         a.Reach18_24, a.Reach25_34, a.Reach35_44, a.Reach45Plus, a.TopCountry,
         acc.OpeningFollowers + coalesce(sum(a.NewFollowers - a.LostFollowers) OVER wprev, 0) AS PrevTotal
  FROM aud_d a LEFT JOIN accounts acc ON a.Platform = acc.Platform
  WINDOW w AS (PARTITION BY a.Platform ORDER BY a.Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wprev AS (PARTITION BY a.Platform ORDER BY a.Date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
aud_b AS (
  SELECT AudienceID, Platform, Date, YearMonth, TotalFollowers, NewFollowers, LostFollowers, NetGrowth,
         CAST(""" + rdiv("100 * NewFollowers", "PrevTotal", 2) + """ AS DECIMAL(18,4)) AS GrowthRatePct,
         Reach18_24, Reach25_34, Reach35_44, Reach45Plus, TopCountry
  FROM aud_c
)"""

INFLUENCERS_CTE = """infl_c AS (
  SELECT InfluencerID, Handle, Platform,
         CASE WHEN Followers < 10000 THEN 'Nano' WHEN Followers < 100000 THEN 'Micro'
              WHEN Followers < 500000 THEN 'Mid-tier' WHEN Followers < 1000000 THEN 'Macro' ELSE 'Mega' END AS Tier,
         Followers, EngagementRate, Fee, Impressions, Clicks, Conversions, Revenue,
         CAST(""" + rdiv("Revenue * 100", "greatest(Fee, 1) * 100", 2) + """ AS DECIMAL(18,4)) AS ROAS,
         CAST(""" + rdiv("Fee * 100", "greatest((Followers * CAST(EngagementRate * 10000 AS BIGINT)) // 1000000, 1) * 100", 4) + """ AS DECIMAL(18,4)) AS CostPerEng,
         CampaignID, PostDate, Industry
  FROM influencers
)"""
