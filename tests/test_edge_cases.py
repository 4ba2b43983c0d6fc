"""Hand-computed cases for the semantics that are easy to get wrong."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import d, raw, ts
from mktlens.operators import campaigns as C
from mktlens.operators import churn as M
from mktlens.operators import content as T
from mktlens.operators import customers as U
from mktlens.operators import derive as D
from mktlens.operators import markets as K


def _content(spark, posts, snaps):
    p = D.build_posts(raw(spark, "posts", posts))
    e = D.build_engagement(p, raw(spark, "engagement", snaps))
    return T.content_rows(p, e)


def _post(pid, reach, platform="TikTok", ctype="Reel", **kw):
    return {"PostID": pid, "Platform": platform, "ContentType": ctype, "PostDate": d("2025-03-01"), "Reach": reach,
            "Impressions": reach * 2, "PostTime": "09:15", **kw}


def _snap(eid, pid, likes=0, shares=0, at="2025-03-02 10:00:00", clicks=0):
    return {"EngagementID": eid, "PostID": pid, "SnapshotAt": ts(at), "Likes": likes, "Comments": 0, "Shares": shares,
            "Saves": 0, "Clicks": clicks, "VideoViews": 0}


def test_rates_are_means_of_post_rates_and_virality_a_ratio_of_sums(spark):
    rows = _content(spark, [_post(1, 1000), _post(2, 3000)], [_snap(10, 1, likes=90, shares=10), _snap(20, 2, likes=54, shares=6)])
    r = T.platform_performance(rows).collect()[0]
    assert r.AvgEngagementRate_Pct == 6.0
    assert r.VirScore_Pct == 0.4
    assert T.platform_profile(rows).collect()[0].AvgVirScore == 0.6


def test_latest_snapshot_wins_and_unknown_posts_and_repeats_are_ignored(spark):
    snaps = [
        _snap(10, 1, likes=5, at="2025-03-02 10:00:00"),
        _snap(11, 1, likes=9, at="2025-03-03 10:00:00"),
        _snap(11, 1, likes=9, at="2025-03-03 10:00:00"),  # repeated row
        _snap(12, 1, likes=7, at="2025-03-03 10:00:00"),  # same time, greater id wins
        _snap(13, 99, likes=50),  # no such post
    ]
    rows = _content(spark, [_post(1, 100), _post(2, 100)], snaps).collect()
    assert [(r.PostID, r.EngagementID, r.Likes) for r in rows] == [(1, 12, 7)]


def test_null_impressions_give_null_ctr_and_zero_reach_is_floored(spark):
    posts = [_post(1, 0, Impressions=None)]
    posts[0]["Impressions"] = None
    r = _content(spark, posts, [_snap(10, 1, likes=3, clicks=2)]).collect()[0]
    assert r.CTR is None
    assert float(r.EngagementRate) == 300.0


def test_bottom_posts_reach_floor_is_strict(spark):
    rows = _content(spark, [_post(1, 1000), _post(2, 1001)], [_snap(10, 1, likes=1), _snap(20, 2, likes=1)])
    assert [r.PostID for r in T.bottom_posts(rows).collect()] == [2]


def test_top_posts_ties_go_to_smaller_post_ids(spark):
    posts = [_post(i, 100) for i in range(1, 22)]
    snaps = [_snap(100 + i, i, likes=5) for i in range(1, 22)]
    got = [r.PostID for r in T.top_posts(_content(spark, posts, snaps)).collect()]
    assert got == list(range(1, 21))


def test_empty_content_summary_is_one_row_of_nulls(spark):
    rows = _content(spark, [_post(1, 10)], [])
    r = T.content_summary(rows).collect()
    assert len(r) == 1 and r[0].TotalPosts == 0 and r[0].TotalReach is None and r[0].AvgEngagementRate_Pct is None


def test_mean_rounding_is_half_away_from_zero_on_the_exact_value(spark):
    # engagement rates 1.0000 and 1.0100: mean 1.005 rounds to 1.01
    rows = _content(spark, [_post(1, 10000), _post(2, 10000)], [_snap(10, 1, likes=100), _snap(20, 2, likes=101)])
    assert T.content_summary(rows).collect()[0].AvgEngagementRate_Pct == 1.01


def _campaign(cid, budget=1000, start="2025-01-01", days=30, objective="Conversions", platform="TikTok"):
    return {"CampaignID": cid, "Platform": platform, "Objective": objective, "StartDate": d(start), "DurationDays": days,
            "Budget": budget, "TargetAudience": "Loyal", "Industry": "Retail"}


def _perf(pid, cid, spend, revenue, conv=1, clicks=10, date="2025-01-02"):
    return {"PerfID": pid, "CampaignID": cid, "Date": d(date), "Spend": spend, "Impressions": 100, "Clicks": clicks,
            "Conversions": conv, "Revenue": revenue}


def _campaign_tables(spark, camps, perf):
    c = raw(spark, "campaigns", camps)
    p = D.build_campaign_daily(raw(spark, "campaign_daily", perf), c)
    return p, D.build_campaigns(c)


def test_worst_campaigns_filter_on_the_aggregate_roas(spark):
    perf = [_perf(1, 1, 100, 50), _perf(2, 1, 100, 350), _perf(3, 2, 100, 150), _perf(4, 2, 300, 50)]
    p, c = _campaign_tables(spark, [_campaign(1), _campaign(2)], perf)
    got = [(r.CampaignID, r.ROAS) for r in C.worst_campaigns(p, c).collect()]
    assert got == [(2, 0.5)]


def test_roas_rounding_to_one_is_kept_out_but_counts_below_break_even(spark):
    p, c = _campaign_tables(spark, [_campaign(1)], [_perf(1, 1, 1000, 996)])
    assert C.worst_campaigns(p, c).count() == 0
    r = C.break_even_summary(C.campaign_spend_revenue(p, c)).collect()[0]
    assert (r.AtOrAboveBreakEven, r.BelowBreakEven) == (0, 1)


def test_budget_counts_once_per_delivery_row_unless_per_campaign(spark):
    perf = [_perf(i, 1, 100, 100, date=f"2025-01-0{i}") for i in range(1, 5)]
    p, c = _campaign_tables(spark, [_campaign(1, budget=1000, start="2025-01-01", days=10)], perf)
    rows = C.campaign_rows(p, c)
    r = C.budget_utilisation(rows).collect()[0]
    assert (r.TotalCampaigns, r.TotalBudget, r.UtilisationPct) == (4, 4000.0, 10.0)
    r = C.budget_utilisation(rows, per_campaign=True).collect()[0]
    assert (r.TotalCampaigns, r.TotalBudget, r.UtilisationPct) == (1, 1000.0, 40.0)


def test_zero_conversions_floor_the_daily_cpa_but_null_the_report_cpa(spark):
    p, c = _campaign_tables(spark, [_campaign(1)], [_perf(1, 1, 50, 10, conv=0)])
    assert float(p.collect()[0].CPA) == 50.0
    assert C.roas_by_platform(C.campaign_rows(p, c)).collect()[0].CPA is None


def test_pacing_offsets(spark):
    c = D.build_campaigns(raw(spark, "campaigns", [_campaign(1, budget=500, start="2025-01-01", days=10)]))
    got = [(r.PointNo, r.PlanDate, r.DailyBudget) for r in D.campaign_pacing(c).orderBy("PointNo").collect()]
    assert [g[1] for g in got] == [d("2025-01-01"), d("2025-01-03"), d("2025-01-06"), d("2025-01-08")]
    assert all(g[2] == 50.0 for g in got)


def test_campaign_end_is_capped_and_status_uses_thirty_days(spark):
    c = D.build_campaigns(raw(spark, "campaigns", [_campaign(1, start="2026-06-01", days=120), _campaign(2, start="2026-04-01", days=30)]))
    got = {r.CampaignID: (r.EndDate, r.Status, r.CampaignName) for r in c.collect()}
    assert got[1][:2] == (d("2026-06-30"), "Active")
    assert got[2][:2] == (d("2026-05-01"), "Completed")
    assert got[1][2] == "Conversions — TikTok June 2026"


def test_follower_ledger_and_min_max_growth(spark):
    aud = raw(spark, "audience", [
        {"AudienceID": 1, "Platform": "X", "Date": d("2025-01-01"), "NewFollowers": 20, "LostFollowers": 0, "TopCountry": "Spain"},
        {"AudienceID": 2, "Platform": "X", "Date": d("2025-01-08"), "NewFollowers": 0, "LostFollowers": 30, "TopCountry": "Spain"},
        {"AudienceID": 2, "Platform": "X", "Date": d("2025-01-08"), "NewFollowers": 0, "LostFollowers": 30, "TopCountry": "Spain"},
    ])
    acc = raw(spark, "accounts", [{"Platform": "X", "Handle": "@b", "OpeningFollowers": 100, "OpeningDate": d("2024-12-31")}])
    a = D.build_audience(aud, acc)
    rows = a.orderBy("Date").collect()
    assert [r.TotalFollowers for r in rows] == [120, 90]
    assert [float(r.GrowthRatePct) for r in rows] == [20.0, 0.0]
    assert K.audience_growth(a).collect()[0].NetGrowth == 30
    assert K.audience_growth(a, chronological=True).collect()[0].NetGrowth == -30


def _customer(cid, channel="Email", segment="Loyal", **kw):
    return {"CustomerID": cid, "FirstName": "Ana", "LastName": "Ruiz", "AcqChannel": channel, "Segment": segment,
            "JoinDate": d("2025-01-01"), "IsSubscribed": True, **kw}


def _order(oid, cid, date="2025-02-01", qty=1, price=100, ret=False, pid=1):
    return {"OrderID": oid, "CustomerID": cid, "ProductID": pid, "Platform": "Email", "OrderDate": d(date), "Quantity": qty,
            "UnitPrice": price, "IsReturn": ret, "LoadedAt": ts(date + " 12:00:00")}


def _orders(spark, orders):
    prods = raw(spark, "products", [{"ProductID": 1, "ProductName": "Mug", "Category": "Home", "Price": 100, "MarginPct": 0.4,
                                     "LaunchDate": d("2024-01-01"), "IsActive": True}])
    return D.build_orders(raw(spark, "purchases", orders), prods)


def test_channel_without_orders_null_in_report_zero_in_profile(spark):
    cust = raw(spark, "customers", [_customer(1, channel="Referral")])
    o = _orders(spark, [_order(1, 2)])
    r = U.revenue_by_channel(cust, o).collect()[0]
    assert (r.Customers, r.TotalOrders, r.TotalRevenue) == (1, 0, None)
    r = U.channel_profile(cust, o).collect()[0]
    assert (r.Customers, r.Orders, r.TotalRevenue) == (1, 0, 0.0)


def test_first_day_orders_are_new_and_a_customer_can_be_both(spark):
    o = _orders(spark, [_order(1, 1, "2025-02-01"), _order(2, 1, "2025-02-01"), _order(3, 1, "2025-03-01")])
    got = {r.CustomerType: (r.Orders, r.UniqueCustomers) for r in U.new_vs_returning(o).collect()}
    assert got == {"New Customer": (2, 1), "Returning Customer": (1, 1)}


def test_returns_keep_revenue(spark):
    o = _orders(spark, [_order(1, 1), _order(2, 1, ret=True)])
    r = U.monthly_order_trend(o).collect()[0]
    assert (r.Revenue, r.ReturnRate_Pct) == (200.0, 50.0)


def test_repeat_purchase_bands(spark):
    orders, oid = [], 0
    for cid, n in [(1, 1), (2, 2), (3, 3), (4, 4), (5, 6), (6, 7)]:
        for _ in range(n):
            oid += 1
            orders.append(_order(oid, cid))
    orders.append(_order(1, 1))  # a repeated row
    got = [(r.OrderBand, r.Customers, r.SharePct) for r in U.repeat_purchase_bands(raw(spark, "purchases", orders)).collect()]
    assert got == [("1 Order", 1, 16.7), ("2-3 Orders", 2, 33.3), ("4-6 Orders", 2, 33.3), ("7+ Orders", 1, 16.7)]


def test_ninety_days_is_still_active_and_non_buyers_are_at_risk(spark):
    cust = raw(spark, "customers", [_customer(1), _customer(2), _customer(3)])
    p = raw(spark, "purchases", [_order(1, 1, "2024-10-01"), _order(2, 2, "2024-10-02")])
    r = U.churn_indicator(cust, p, "2024-12-31").collect()[0]
    assert (r.TotalCustomers, r.AtRiskCustomers, r.ChurnRate_Pct) == (3, 2, 66.7)
    o = _orders(spark, [_order(1, 1, "2024-10-01"), _order(2, 2, "2024-10-02")])
    labels = M.churn_labels(cust, M.customer_features(o, "2024-12-31"))
    assert sorted((r.CustomerID, r.IsChurned) for r in labels.collect()) == [(1, 1), (2, 0)]


def test_encoding_sorts_distinct_values(spark):
    cust = raw(spark, "customers", [_customer(1, channel="TikTok"), _customer(2, channel="TikTok"), _customer(3, channel="Email")])
    labels = spark.createDataFrame([(1, 10, 0), (2, 10, 0), (3, 10, 0)], "CustomerID long, DaysSinceLastOrder long, IsChurned long")
    got = {r.CustomerID: r.AcqChannel_enc for r in M.encode_categories(cust, labels).collect()}
    assert got == {1: 1, 2: 1, 3: 0}


def test_split_sizes_and_weights(spark):
    rows = [(i, 10, 0) for i in range(80)] + [(100 + i, 200, 1) for i in range(20)]
    labels = spark.createDataFrame(rows, "CustomerID long, DaysSinceLastOrder long, IsChurned long")
    split = M.stratified_split(labels)
    got = {(r.IsChurned, r.IsTest): r["count"] for r in split.groupBy("IsChurned", "IsTest").count().collect()}
    assert got == {(0, True): 16, (0, False): 64, (1, True): 4, (1, False): 16}
    w = {r.IsChurned: r.Weight for r in M.balanced_weights(split).collect()}
    assert w == {0: 0.625, 1: 2.5}
    again = M.stratified_split(labels.repartition(3).orderBy(F.rand(7)))
    assert sorted(split.collect()) == sorted(again.collect())


def test_split_handles_many_rows_in_one_slice(spark):
    rows = [(i, 10, i % 3 == 0) for i in range(5000)]
    labels = spark.createDataFrame(rows, "CustomerID long, DaysSinceLastOrder long, IsChurned boolean").withColumn(
        "IsChurned", F.col("IsChurned").cast("long")
    )
    split = M.stratified_split(labels, buckets=2)
    got = {(r.IsChurned, r.IsTest): r["count"] for r in split.groupBy("IsChurned", "IsTest").count().collect()}
    n1 = sum(1 for i in range(5000) if i % 3 == 0)
    n0 = 5000 - n1
    assert got[(1, True)] == int(0.2 * n1 + 0.5) and got[(0, True)] == int(0.2 * n0 + 0.5)
    assert split.count() == 5000 and split.select("CustomerID").distinct().count() == 5000


@pytest.mark.parametrize("p,band", [(0.0, "Low Risk"), (0.3, "Low Risk"), (0.3001, "Medium Risk"), (0.6, "Medium Risk"),
                                    (0.6001, "High Risk"), (1.0, "High Risk")])
def test_risk_band_edges(spark, p, band):
    df = spark.createDataFrame([(1, p)], "CustomerID long, ChurnProbability double")
    assert M.risk_bands(df).collect()[0].ChurnRisk == band


def test_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)], "IsChurned long, ChurnProbability double")
    assert M.roc_auc(df).collect()[0].AUC == 0.875
    one_class = spark.createDataFrame([(1, 0.9)], "IsChurned long, ChurnProbability double")
    assert M.roc_auc(one_class).collect()[0].AUC is None


def test_tier_boundaries_and_empty_tier_row(spark):
    infl = raw(spark, "influencers", [
        {"InfluencerID": i, "Handle": "@a", "Platform": "X", "Followers": f, "EngagementRate": 2.5, "Fee": 100,
         "Impressions": 1, "Clicks": 1, "Conversions": 1, "Revenue": 300, "CampaignID": 1, "PostDate": d("2025-01-01"),
         "Industry": "Retail"}
        for i, f in enumerate([9999, 10000, 100000, 500000], start=1)
    ])
    b = D.build_influencers(infl)
    assert [r.Tier for r in b.orderBy("InfluencerID").collect()] == ["Nano", "Micro", "Mid-tier", "Macro"]
    prof = {r.Tier: r for r in K.influencer_tier_profile(b).collect()}
    assert prof["Mega"].Count is None and prof["Mega"].TierOrder == 5
    assert prof["Nano"].Count == 1


def test_calendar_uses_iso_weeks(spark):
    cal = D.build_calendar(spark, "2023-01-01", "2024-12-31").orderBy("Date").collect()
    assert len(cal) == 731
    assert (cal[0].DayName, cal[0].Week, cal[0].IsWeekend) == ("Sunday", 52, True)
    assert cal[-1].Week == 1


def test_business_keys_pad_but_never_truncate(spark):
    df = spark.createDataFrame([(7,), (123456,)], "k long")
    got = [r.b for r in df.select(D.business_key("k", "PRD", 3).alias("b")).orderBy("k").collect()]
    assert got == ["PRD007", "PRD123456"]


def test_parse_dates_and_year_month(spark):
    from mktlens.sources.tables import parse_dates

    df = spark.createDataFrame([("2025-02-03",), ("not a date",), (None,)], "OrderDate string")
    got = [tuple(r) for r in parse_dates(df, ["OrderDate"], "OrderDate").collect()]
    assert got == [(d("2025-02-03"), 2025, 2), (None, None, None), (None, None, None)]


def test_lookup_enrich_from_dict_and_table(spark):
    df = spark.createDataFrame([("Conversions",), ("Other",), (None,)], "Objective string")
    got = [r.Rate for r in D.lookup_enrich(df, "Objective", {"Conversions": 0.06}, "Rate", 0.03).collect()]
    assert got == [0.06, 0.03, 0.03]
    ref = spark.createDataFrame([("Conversions", 0.06)], "k string, v double")
    got = sorted((r.Objective or "", r.Rate) for r in D.lookup_enrich(df, "Objective", ref, "Rate", 0.03).collect())
    assert got == [("", 0.03), ("Conversions", 0.06), ("Other", 0.03)]


def test_holdout_labels_use_the_following_period(spark):
    cust = raw(spark, "customers", [_customer(1), _customer(2), _customer(3)])
    o = _orders(spark, [_order(1, 1, "2026-03-01"), _order(2, 1, "2026-05-01"), _order(3, 2, "2026-03-15"), _order(4, 3, "2026-05-01")])
    feats, labels = M.holdout_labels(cust, o, "2026-06-30", 90)
    assert sorted((r.CustomerID, r.IsChurned) for r in labels.collect()) == [(1, 0), (2, 1)]
    assert {r.CustomerID: r.TotalOrders for r in feats.collect()} == {1: 1, 2: 1}


def test_write_tables_replaces_content(spark, tmp_path):
    from mktlens.sources.tables import write_tables

    a = spark.createDataFrame([(1,), (2,)], "x long")
    write_tables({"t": a}, str(tmp_path))
    write_tables({"t": a.where("x = 1")}, str(tmp_path))
    assert [r.x for r in spark.table("t").collect()] == [1]
