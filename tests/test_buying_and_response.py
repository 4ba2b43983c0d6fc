"""Buyer scores, product offers, forecasts and what posts and campaigns bring in, with hand-worked results."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from helpers import d, duck, normalise, raw, ts
from mktlens.operators import response as E
from mktlens.plans import marketing as plans


def _order(oid, cid=1, day="2025-02-01", pid=1, price=100, **more):
    return {"OrderID": oid, "CustomerID": cid, "ProductID": pid, "Platform": "Email", "OrderDate": d(day), "Quantity": 1,
            "UnitPrice": price, "IsReturn": False, "LoadedAt": ts(day + " 12:00:00"), **more}


def _products(spark, *inactive, count=4):
    return raw(spark, "products", [{"ProductID": p, "ProductName": "P", "Price": 1, "MarginPct": 0.5, "LaunchDate": d("2024-01-01"),
                                    "IsActive": p not in inactive} for p in range(1, count + 1)])


def _customers(spark, people, guests=()):
    return raw(spark, "customers", [{"CustomerID": c, "FirstName": "A", "LastName": "B", "Segment": "New", "JoinDate": d("2024-01-01"),
                                     "IsSubscribed": False, "Age": None if c in guests else 30} for c in (*people, *guests)])


def test_forecast_beats_the_mean_of_the_quarter_before(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    test = [r for r in plans.revenue_forecast(spark, folder).collect() if not r.IsFuture]
    with duck(folder) as con:
        plain = dict(con.execute("""
            SELECT Platform, CAST(sum(Quantity * UnitPrice) AS DOUBLE) / 13 FROM (SELECT DISTINCT * FROM purchases)
            WHERE OrderDate BETWEEN DATE '2026-06-30' - 181 AND DATE '2026-06-30' - 91 GROUP BY 1""").fetchall())
    actual = np.array([float(r.Actual) for r in test])
    ours = np.abs(actual - [r.Forecast for r in test]).sum()
    assert ours <= np.abs(actual - [plain[r.Platform] for r in test]).sum()


def test_claims_and_orders_add_up_once(spark):
    campaigns = raw(spark, "campaigns", [{"CampaignID": 1, "Platform": "X", "Objective": "O", "StartDate": d("2025-01-10"), "DurationDays": 9, "Budget": 1}])
    daily = raw(spark, "campaign_daily", [{"PerfID": i, "CampaignID": 1, "Date": d(f"2025-01-1{i}"), "Spend": 1, "Impressions": 1, "Clicks": 1,
                                           "Conversions": 2, "Revenue": 50} for i in (1, 2, 2)])
    creators = raw(spark, "influencers", [{"InfluencerID": 1, "CampaignID": 1, "PostDate": d("2025-02-01"), "Conversions": 3, "Revenue": 70}])
    orders = raw(spark, "purchases", [_order(1, day="2025-01-09", CampaignID=1), _order(2, day="2025-01-10", CampaignID=1),
                                      _order(2, day="2025-01-10", CampaignID=1), _order(3, day="2025-01-10", CampaignID=7), _order(4)])
    assert normalise(E.claimed_revenue_check(campaigns, daily, creators, orders).collect()) == [
        (1, "2025-01", 4, 100.0, 0, 0.0, 2, 200.0, 1, 0.5),
        (1, "2025-02", 0, 0.0, 3, 70.0, 0, 0.0, 0, None),
        (7, "2025-01", 0, 0.0, 0, 0.0, 1, 100.0, 0, 0.0),
    ]


def test_orders_around_posts(spark):
    days = ["2025-01-01", "2025-01-02", "2025-01-03", "2025-01-09", "2025-01-10", "2025-01-16", "2025-01-17"]
    orders = raw(spark, "purchases", [_order(i, day=day) for i, day in enumerate(days)] * 2)
    post = {"Platform": "X", "PostDate": d("2025-01-10"), "Reach": 1, "ProductID": 1}
    posts = raw(spark, "posts", [
        {**post, "PostID": 1}, {**post, "PostID": 1}, {**post, "PostID": 2}, {**post, "PostID": 3, "ProductID": 2, "ContentType": "Reel"},
        {**post, "PostID": 4, "PostDate": d("2025-01-07")}, {**post, "PostID": 5, "PostDate": d("2026-06-25")}, {**post, "PostID": 6, "ProductID": None},
    ])
    # orders of 3 and 9 January come before the post, those of 10 and 16 January after it; two posts count them
    assert normalise(E.product_post_effect(posts, orders).collect()) == normalise([("X", None, 2, 4, 4, 400.0, 400.0, 0.0), ("X", "Reel", 1, 0, 0, 0.0, 0.0, None)])


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland"])
def test_engagement_builds_up_from_publication(spark, zone):
    post = {"Platform": "X", "PostDate": d("2025-01-01"), "Reach": 1}
    posts = raw(spark, "posts", [{**post, "PostID": 1, "PostTime": "10:30"}, {**post, "PostID": 2, "PostTime": "24:00"}, {**post, "PostID": 3, "PostTime": "00:00"}])
    shots = raw(spark, "engagement", [
        {"EngagementID": e, "PostID": p, "SnapshotAt": ts(at), "Likes": n, "Comments": 0, "Shares": 0, "Saves": 0, "Clicks": 0}
        for e, p, at, n in (
            (1, 1, "2025-01-01 16:30:00", 10), (2, 1, "2025-01-01 16:30:00", 12), (3, 1, "2025-01-01 16:30:00.000001", 15),
            (4, 1, "2025-01-09 00:00:00", 40), (5, 2, "2025-01-01 01:00:00", 99),
        )
    ])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = normalise(E.engagement_build_up(posts, shots).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == normalise([("X", 6, 1, 12, 40, 30.0)] + [("X", h, 1, 15, 40, 37.5) for h in (12, 24, 48, 72)])
