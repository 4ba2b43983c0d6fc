"""Content performance reports over posts and their current engagement.

Every report reads the same input rows: the engagement table (latest snapshot
per post) joined to the posts table on PostID, so a post without snapshots is
absent. Rates are means of per-post rates unless a name says "ratio of sums".
Grouping keys are low-cardinality (platform, content type, hour, month), so
each aggregation is a partial aggregate per map task plus a tiny final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mktlens.functions import sqltext as S
from mktlens.functions.measures import exact_mean, mean_rounded, round_div, round_half_up

POST_ATTRS = ("ContentType", "PostTime", "Reach", "Impressions", "CampaignID", "IsSponsored")


def content_rows(posts: DataFrame, engagement: DataFrame) -> DataFrame:
    """Engagement rows with the post attributes the reports need (inner join on PostID)."""
    attrs = posts.select("PostID", *POST_ATTRS)
    return engagement.join(attrs, "PostID", "inner")


def _avg_rate(c: str, places: int = 2):
    return mean_rounded(c, 4, places)


def _avg_count(c: str, places: int = 0):
    return mean_rounded(c, 0, places)


def content_summary(rows: DataFrame) -> DataFrame:
    """One row: post count, reach, impressions, engagements, mean rates, clicks and video views."""
    return rows.agg(
        F.count(F.lit(1)).alias("TotalPosts"),
        F.sum("Reach").alias("TotalReach"),
        F.sum("Impressions").alias("TotalImpressions"),
        F.sum("TotalEngagement").alias("TotalEngagements"),
        _avg_rate("EngagementRate").alias("AvgEngagementRate_Pct"),
        _avg_rate("CTR").alias("AvgCTR_Pct"),
        F.sum("Clicks").alias("TotalClicks"),
        F.sum("VideoViews").alias("TotalVideoViews"),
    )


def _virality():
    return round_div(F.sum("Shares").cast("decimal(38,0)") * 100, F.sum("Reach"), 4)


def platform_performance(rows: DataFrame) -> DataFrame:
    """By platform: posts, reach, engagements, mean rates, video views and VirScore_Pct (ratio of sums)."""
    return (
        rows.groupBy("Platform")
        .agg(
            F.count(F.lit(1)).alias("TotalPosts"),
            F.sum("Reach").alias("TotalReach"),
            _avg_count("Reach").alias("AvgReachPerPost"),
            F.sum("TotalEngagement").alias("TotalEngagements"),
            _avg_rate("EngagementRate").alias("AvgEngagementRate_Pct"),
            _avg_rate("CTR").alias("AvgCTR_Pct"),
            F.sum("VideoViews").alias("TotalVideoViews"),
            _virality().alias("VirScore_Pct"),
        )
        .orderBy(F.desc("TotalReach"), "Platform")
    )


def content_type_performance(rows: DataFrame) -> DataFrame:
    """By content type (NULL is a group): mean reach and impressions, mean rates, interaction totals."""
    return (
        rows.groupBy("ContentType")
        .agg(
            F.count(F.lit(1)).alias("TotalPosts"),
            _avg_count("Reach").alias("AvgReach"),
            _avg_count("Impressions").alias("AvgImpressions"),
            _avg_rate("EngagementRate").alias("AvgEngagementRate_Pct"),
            _avg_rate("CTR").alias("AvgCTR_Pct"),
            F.sum("Likes").alias("TotalLikes"),
            F.sum("Comments").alias("TotalComments"),
            F.sum("Shares").alias("TotalShares"),
            F.sum("Saves").alias("TotalSaves"),
            F.sum("VideoViews").alias("TotalVideoViews"),
        )
        .orderBy(F.desc("AvgEngagementRate_Pct"), "ContentType")
    )


def top_posts(rows: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` posts with the highest stored EngagementRate, ties to the smaller PostID.

    ``orderBy().limit()`` plans as a per-partition top-n and one small merge.
    """
    return (
        rows.orderBy(F.desc("EngagementRate"), "PostID")
        .limit(n)
        .select(
            "PostID",
            "Platform",
            "ContentType",
            "PostDate",
            "Reach",
            "TotalEngagement",
            round_half_up("EngagementRate", 2).alias("EngagementRate_Pct"),
            "Likes",
            "Comments",
            "Shares",
            "Saves",
            "Clicks",
            round_half_up("CTR", 2).alias("CTR_Pct"),
        )
    )


def bottom_posts(rows: DataFrame, n: int = 20, min_reach: int = 1000) -> DataFrame:
    """The ``n`` posts with the lowest EngagementRate among those with Reach > ``min_reach``."""
    return (
        rows.where(F.col("Reach") > min_reach)
        .orderBy("EngagementRate", "PostID")
        .limit(n)
        .select(
            "PostID",
            "Platform",
            "ContentType",
            "PostDate",
            "Reach",
            "TotalEngagement",
            round_half_up("EngagementRate", 2).alias("EngagementRate_Pct"),
        )
    )


def monthly_content_trend(rows: DataFrame) -> DataFrame:
    """By month of PostDate and platform: posts, reach, mean engagement rate and clicks."""
    return (
        rows.groupBy(F.date_format("PostDate", "yyyy-MM").alias("YearMonth"), "Platform")
        .agg(
            F.count(F.lit(1)).alias("PostCount"),
            F.sum("Reach").alias("TotalReach"),
            _avg_rate("EngagementRate").alias("AvgEngagementRate_Pct"),
            F.sum("Clicks").alias("TotalClicks"),
        )
        .orderBy("YearMonth", "Platform")
    )


def posting_hour_performance(rows: DataFrame) -> DataFrame:
    """By publishing hour (first two characters of PostTime): posts, mean engagement rate, mean reach."""
    return (
        rows.groupBy(F.substring("PostTime", 1, 2).alias("PostHour"))
        .agg(
            F.count(F.lit(1)).alias("TotalPosts"),
            _avg_rate("EngagementRate").alias("AvgEngagementRate_Pct"),
            _avg_count("Reach").alias("AvgReach"),
        )
        .orderBy(F.desc("AvgEngagementRate_Pct"), "PostHour")
    )


def sponsored_vs_organic(rows: DataFrame) -> DataFrame:
    """Sponsored (CampaignID set) against organic posts on reach, rates and engagements."""
    flag = F.col("CampaignID").isNotNull().cast("long")
    return (
        rows.groupBy(flag.alias("IsSponsored"))
        .agg(
            F.count(F.lit(1)).alias("TotalPosts"),
            _avg_count("Reach").alias("AvgReach"),
            _avg_rate("EngagementRate").alias("AvgEngagementRate_Pct"),
            _avg_rate("CTR").alias("AvgCTR_Pct"),
            F.sum("TotalEngagement").alias("TotalEngagements"),
        )
        .select(
            "IsSponsored",
            F.when(F.col("IsSponsored") == 1, "Sponsored").otherwise("Organic").alias("PostType"),
            "TotalPosts",
            "AvgReach",
            "AvgEngagementRate_Pct",
            "AvgCTR_Pct",
            "TotalEngagements",
        )
    )


def platform_virality(rows: DataFrame) -> DataFrame:
    """Platforms ranked by 100 * sum(Shares) / sum(Reach)."""
    return rows.groupBy("Platform").agg(_virality().alias("VirScore_Pct")).orderBy(F.desc("VirScore_Pct"), "Platform")


def platform_profile(rows: DataFrame) -> DataFrame:
    """Exploratory profile by platform; AvgVirScore is the mean of per-post VirScore."""
    return (
        rows.groupBy("Platform")
        .agg(
            F.count(F.lit(1)).alias("Posts"),
            F.sum("Reach").alias("TotalReach"),
            _avg_count("Reach", 2).alias("AvgReach"),
            _avg_rate("EngagementRate").alias("AvgEngRate"),
            F.sum("Clicks").alias("TotalClicks"),
            F.sum("Shares").alias("TotalShares"),
            _avg_rate("VirScore").alias("AvgVirScore"),
        )
        .orderBy(F.desc("TotalReach"), "Platform")
    )


def content_type_profile(rows: DataFrame) -> DataFrame:
    """Exploratory profile by content type; posts without a content type are left out."""
    return (
        rows.where(F.col("ContentType").isNotNull())
        .groupBy("ContentType")
        .agg(
            F.count(F.lit(1)).alias("Posts"),
            _avg_count("Reach", 2).alias("AvgReach"),
            _avg_rate("EngagementRate").alias("AvgEngRate"),
            _avg_rate("CTR").alias("AvgCTR"),
            F.sum("Shares").alias("TotalShares"),
            F.sum("Saves").alias("TotalSaves"),
            F.sum("VideoViews").alias("TotalVideoViews"),
        )
        .orderBy(F.desc("AvgEngRate"), "ContentType")
    )


def compare_to_mean(report: DataFrame, key: str = "ContentType", measure: str = "AvgEngRate") -> DataFrame:
    """Each group's measure against the unweighted mean of the measure across groups.

    The mean is a one-row aggregate of the (small) report, attached with a
    broadcast join on a constant, so the report is read once more, not collected.
    """
    mean = report.agg(exact_mean(F.col(measure).cast("decimal(38,4)")).alias("MeanOfGroups"))
    return (
        report.select(key, measure)
        .crossJoin(F.broadcast(mean))
        .select(key, measure, "MeanOfGroups", (F.col(measure) > F.col("MeanOfGroups")).alias("AboveMean"))
    )


def sponsored_lift(rows: DataFrame) -> DataFrame:
    """Reach lift of sponsored over organic posts and engagement-rate lift of organic over sponsored."""
    sp = F.col("CampaignID").isNotNull()
    agg = rows.agg(
        exact_mean(F.when(sp, F.col("Reach"))).alias("SponsoredAvgReach"),
        exact_mean(F.when(~sp, F.col("Reach"))).alias("OrganicAvgReach"),
        exact_mean(F.when(sp, F.col("EngagementRate"))).alias("SponsoredAvgEngRate"),
        exact_mean(F.when(~sp, F.col("EngagementRate"))).alias("OrganicAvgEngRate"),
        # exact parts for the lifts
        F.sum(F.when(sp, F.col("Reach"))).cast("decimal(38,0)").alias("_sr"),
        F.count(F.when(sp, F.col("Reach"))).alias("_sn"),
        F.sum(F.when(~sp, F.col("Reach"))).cast("decimal(38,0)").alias("_or"),
        F.count(F.when(~sp, F.col("Reach"))).alias("_on"),
        F.sum(F.when(sp, F.col("EngagementRate"))).alias("_se"),
        F.sum(F.when(~sp, F.col("EngagementRate"))).alias("_oe"),
    )
    # lift = 100 * (a/b - 1) = (100*a_sum*b_n - 100*b_sum*a_n) / (b_sum*a_n)
    reach_lift = round_div(
        (F.col("_sr") * F.col("_on") - F.col("_or") * F.col("_sn")) * 100, F.col("_or") * F.col("_sn"), 1
    )
    se = (F.col("_se") * 10000).cast("decimal(38,0)")
    oe = (F.col("_oe") * 10000).cast("decimal(38,0)")
    eng_lift = round_div((oe * F.col("_sn") - se * F.col("_on")) * 100, se * F.col("_on"), 1)
    both = (F.col("_sn") > 0) & (F.col("_on") > 0)
    return agg.select(
        "SponsoredAvgReach",
        "OrganicAvgReach",
        "SponsoredAvgEngRate",
        "OrganicAvgEngRate",
        F.when(both, reach_lift).alias("ReachLiftPct"),
        F.when(both, eng_lift).alias("EngRateLiftPct"),
    )


# Content types in the order a matrix of them is shown.
CONTENT_TYPES = ("Reel", "Carousel", "Static Image", "Story", "Video", "Article", "Poll", "Live")


def engagement_matrix(rows: DataFrame) -> DataFrame:
    """Mean EngagementRate with platforms as rows and content types as columns (absent cells NULL).

    The known types come first, then any others that the posts have. Posts
    without a type are not shown.
    """
    found = {r.ContentType for r in rows.select("ContentType").where("ContentType IS NOT NULL").distinct().collect()}
    types = [*CONTENT_TYPES, *sorted(found - set(CONTENT_TYPES))]
    return rows.groupBy("Platform").pivot("ContentType", types).agg(exact_mean("EngagementRate"))


def engagement_distribution(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Five-number summary of EngagementRate by platform and content type.

    Min and max are exact; quartiles come from ``percentile_approx``, whose
    rank error is at most ``1/accuracy`` of the group size, merged from
    per-task sketches so no group is gathered in one place.
    """
    er = F.col("EngagementRate").cast("double")
    q = F.percentile_approx(er, [0.25, 0.5, 0.75], accuracy)
    return (
        rows.groupBy("Platform", "ContentType")
        .agg(F.count(F.lit(1)).alias("Posts"), F.min(er).alias("Min"), q.alias("q"), F.max(er).alias("Max"))
        .select(
            "Platform",
            "ContentType",
            "Posts",
            "Min",
            F.col("q")[0].alias("Q1"),
            F.col("q")[1].alias("Median"),
            F.col("q")[2].alias("Q3"),
            "Max",
        )
    )


# ---------------------------------------------------------------------------
# The same reports in plain SQL over the raw tables.

_C = S.with_ctes(*S.CONTENT_CTES)

CONTENT_SUMMARY_SQL = _C + f"""
SELECT count(*) AS TotalPosts, CAST(sum(Reach) AS BIGINT) AS TotalReach,
       CAST(sum(Impressions) AS BIGINT) AS TotalImpressions, CAST(sum(TotalEngagement) AS BIGINT) AS TotalEngagements,
       {S.mean('EngagementRate', 4, 2)} AS AvgEngagementRate_Pct, {S.mean('CTR', 4, 2)} AS AvgCTR_Pct,
       CAST(sum(Clicks) AS BIGINT) AS TotalClicks, CAST(sum(VideoViews) AS BIGINT) AS TotalVideoViews
FROM content
"""

PLATFORM_PERFORMANCE_SQL = _C + f"""
SELECT Platform, count(*) AS TotalPosts, CAST(sum(Reach) AS BIGINT) AS TotalReach,
       {S.mean('Reach', 0, 0)} AS AvgReachPerPost, CAST(sum(TotalEngagement) AS BIGINT) AS TotalEngagements,
       {S.mean('EngagementRate', 4, 2)} AS AvgEngagementRate_Pct, {S.mean('CTR', 4, 2)} AS AvgCTR_Pct,
       CAST(sum(VideoViews) AS BIGINT) AS TotalVideoViews,
       {S.rdiv('100 * sum(Shares)', 'sum(Reach)', 4)} AS VirScore_Pct
FROM content GROUP BY Platform ORDER BY TotalReach DESC
"""

CONTENT_TYPE_PERFORMANCE_SQL = _C + f"""
SELECT ContentType, count(*) AS TotalPosts, {S.mean('Reach', 0, 0)} AS AvgReach,
       {S.mean('Impressions', 0, 0)} AS AvgImpressions,
       {S.mean('EngagementRate', 4, 2)} AS AvgEngagementRate_Pct, {S.mean('CTR', 4, 2)} AS AvgCTR_Pct,
       CAST(sum(Likes) AS BIGINT) AS TotalLikes, CAST(sum(Comments) AS BIGINT) AS TotalComments,
       CAST(sum(Shares) AS BIGINT) AS TotalShares, CAST(sum(Saves) AS BIGINT) AS TotalSaves,
       CAST(sum(VideoViews) AS BIGINT) AS TotalVideoViews
FROM content GROUP BY ContentType ORDER BY AvgEngagementRate_Pct DESC
"""

TOP_POSTS_SQL = _C + f"""
SELECT PostID, Platform, ContentType, PostDate, Reach, TotalEngagement,
       {S.rnd('EngagementRate', 2)} AS EngagementRate_Pct, Likes, Comments, Shares, Saves, Clicks,
       {S.rnd('CTR', 2)} AS CTR_Pct
FROM content ORDER BY EngagementRate DESC, PostID LIMIT 20
"""

BOTTOM_POSTS_SQL = _C + f"""
SELECT PostID, Platform, ContentType, PostDate, Reach, TotalEngagement,
       {S.rnd('EngagementRate', 2)} AS EngagementRate_Pct
FROM content WHERE Reach > 1000 ORDER BY EngagementRate ASC, PostID LIMIT 20
"""

MONTHLY_CONTENT_TREND_SQL = _C + f"""
SELECT strftime(PostDate, '%Y-%m') AS YearMonth, Platform, count(*) AS PostCount,
       CAST(sum(Reach) AS BIGINT) AS TotalReach, {S.mean('EngagementRate', 4, 2)} AS AvgEngagementRate_Pct,
       CAST(sum(Clicks) AS BIGINT) AS TotalClicks
FROM content GROUP BY 1, 2 ORDER BY 1, 2
"""

POSTING_HOUR_PERFORMANCE_SQL = _C + f"""
SELECT substr(PostTime, 1, 2) AS PostHour, count(*) AS TotalPosts,
       {S.mean('EngagementRate', 4, 2)} AS AvgEngagementRate_Pct, {S.mean('Reach', 0, 0)} AS AvgReach
FROM content GROUP BY 1 ORDER BY AvgEngagementRate_Pct DESC
"""

SPONSORED_VS_ORGANIC_SQL = _C + f"""
SELECT CAST(CampaignID IS NOT NULL AS BIGINT) AS IsSponsored,
       CASE WHEN CampaignID IS NOT NULL THEN 'Sponsored' ELSE 'Organic' END AS PostType,
       count(*) AS TotalPosts, {S.mean('Reach', 0, 0)} AS AvgReach,
       {S.mean('EngagementRate', 4, 2)} AS AvgEngagementRate_Pct, {S.mean('CTR', 4, 2)} AS AvgCTR_Pct,
       CAST(sum(TotalEngagement) AS BIGINT) AS TotalEngagements
FROM content GROUP BY 1, 2
"""

PLATFORM_VIRALITY_SQL = _C + f"""
SELECT Platform, {S.rdiv('100 * sum(Shares)', 'sum(Reach)', 4)} AS VirScore_Pct
FROM content GROUP BY Platform ORDER BY VirScore_Pct DESC
"""

PLATFORM_PROFILE_SQL = _C + f"""
SELECT Platform, count(*) AS Posts, CAST(sum(Reach) AS BIGINT) AS TotalReach, {S.mean('Reach', 0, 2)} AS AvgReach,
       {S.mean('EngagementRate', 4, 2)} AS AvgEngRate, CAST(sum(Clicks) AS BIGINT) AS TotalClicks,
       CAST(sum(Shares) AS BIGINT) AS TotalShares, {S.mean('VirScore', 4, 2)} AS AvgVirScore
FROM content GROUP BY Platform ORDER BY TotalReach DESC
"""

CONTENT_TYPE_PROFILE_SQL = _C + f"""
SELECT ContentType, count(*) AS Posts, {S.mean('Reach', 0, 2)} AS AvgReach,
       {S.mean('EngagementRate', 4, 2)} AS AvgEngRate, {S.mean('CTR', 4, 2)} AS AvgCTR,
       CAST(sum(Shares) AS BIGINT) AS TotalShares, CAST(sum(Saves) AS BIGINT) AS TotalSaves,
       CAST(sum(VideoViews) AS BIGINT) AS TotalVideoViews
FROM content WHERE ContentType IS NOT NULL GROUP BY ContentType ORDER BY AvgEngRate DESC
"""

COMPARE_TO_MEAN_SQL = _C + f""",
prof AS (SELECT ContentType, {S.mean('EngagementRate', 4, 2)} AS AvgEngRate
         FROM content WHERE ContentType IS NOT NULL GROUP BY ContentType)
SELECT ContentType, AvgEngRate, m.MeanOfGroups, AvgEngRate > m.MeanOfGroups AS AboveMean
FROM prof, (SELECT CAST(sum(CAST(AvgEngRate AS DECIMAL(38,4))) AS DOUBLE) / count(*) AS MeanOfGroups FROM prof) m
"""

SPONSORED_LIFT_SQL = _C + """,
m AS (
  SELECT CAST(sum(CASE WHEN CampaignID IS NOT NULL THEN Reach END) AS DOUBLE) / count(CASE WHEN CampaignID IS NOT NULL THEN Reach END) AS SponsoredAvgReach,
         CAST(sum(CASE WHEN CampaignID IS NULL THEN Reach END) AS DOUBLE) / count(CASE WHEN CampaignID IS NULL THEN Reach END) AS OrganicAvgReach,
         CAST(sum(CASE WHEN CampaignID IS NOT NULL THEN EngagementRate END) AS DOUBLE) / count(CASE WHEN CampaignID IS NOT NULL THEN EngagementRate END) AS SponsoredAvgEngRate,
         CAST(sum(CASE WHEN CampaignID IS NULL THEN EngagementRate END) AS DOUBLE) / count(CASE WHEN CampaignID IS NULL THEN EngagementRate END) AS OrganicAvgEngRate,
         CAST(sum(CASE WHEN CampaignID IS NOT NULL THEN Reach END) AS HUGEINT) AS sr,
         count(CASE WHEN CampaignID IS NOT NULL THEN Reach END) AS sn,
         CAST(sum(CASE WHEN CampaignID IS NULL THEN Reach END) AS HUGEINT) AS o_r,
         count(CASE WHEN CampaignID IS NULL THEN Reach END) AS o_n,
         CAST(sum(CASE WHEN CampaignID IS NOT NULL THEN EngagementRate END) * 10000 AS HUGEINT) AS se,
         CAST(sum(CASE WHEN CampaignID IS NULL THEN EngagementRate END) * 10000 AS HUGEINT) AS oe
  FROM content
)
SELECT SponsoredAvgReach, OrganicAvgReach, SponsoredAvgEngRate, OrganicAvgEngRate,
       CASE WHEN sn > 0 AND o_n > 0 THEN """ + S.rdiv("(sr * o_n - o_r * sn) * 100", "o_r * sn", 1) + """ END AS ReachLiftPct,
       CASE WHEN sn > 0 AND o_n > 0 THEN """ + S.rdiv("(oe * sn - se * o_n) * 100", "se * o_n", 1) + """ END AS EngRateLiftPct
FROM m
"""

ENGAGEMENT_MATRIX_SQL = _C + "SELECT Platform, " + ", ".join(
    f"CAST(sum(EngagementRate) FILTER (WHERE ContentType = '{t}') AS DOUBLE) / "
    f"nullif(count(EngagementRate) FILTER (WHERE ContentType = '{t}'), 0) AS \"{t}\""
    for t in CONTENT_TYPES
) + " FROM content GROUP BY Platform\n"
