"""Reports on buyers' order history and on campaigns' whole cost, with hand-worked results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from helpers import d, normalise, raw, ts
from mktlens.operators import campaigns as C
from mktlens.operators import churn as M
from mktlens.operators import customers as U
from mktlens.operators import derive as D
from mktlens.plans import marketing as plans


def _order(oid, cid, day="2025-02-01", pid=1, qty=1, price=100, loaded=None, **more):
    return {"OrderID": oid, "CustomerID": cid, "ProductID": pid, "Platform": "Email", "OrderDate": d(day), "Quantity": qty,
            "UnitPrice": price, "IsReturn": False, "LoadedAt": ts(loaded or day + " 12:00:00"), **more}


def _products(spark):
    rows = [(1, "Home", 0.5), (2, "Toys", 0.1), (3, None, 0.2)]
    return raw(spark, "products", [{"ProductID": p, "ProductName": "P", "Category": c, "Price": 1, "MarginPct": m,
                                    "LaunchDate": d("2024-01-01"), "IsActive": True} for p, c, m in rows])


def test_every_amount_of_a_campaign_counts_once(spark):
    campaigns = raw(spark, "campaigns", [
        {"CampaignID": c, "Platform": "TikTok", "Objective": "Conversions", "StartDate": d("2025-01-01"), "DurationDays": 9, "Budget": 1} for c in (1, 2)
    ])
    posts = raw(spark, "posts", [{"PostID": p, "Platform": "TikTok", "PostDate": d("2025-01-02"), "Reach": 10 * p, "CampaignID": c}
                                 for p, c in ((1, 1), (2, 1), (3, 1), (3, 1), (4, None))])
    shots = raw(spark, "engagement", [
        {"EngagementID": e, "PostID": p, "SnapshotAt": ts(f"2025-01-0{e} 00:00:00"), "Likes": n, "Comments": 0, "Shares": 0, "Saves": 1, "Clicks": 0}
        for e, p, n in ((3, 1, 5), (4, 1, 7), (5, 2, 1), (6, 4, 99))
    ])
    daily = raw(spark, "campaign_daily", [{"PerfID": i, "CampaignID": 1, "Date": d(f"2025-01-0{i}"), "Spend": 20, "Impressions": 1,
                                           "Clicks": 1, "Conversions": 1, "Revenue": 999} for i in (1, 2, 2, 3)])
    creators = raw(spark, "influencers", [{"InfluencerID": i, "CampaignID": 1, "Fee": 15, "Revenue": 999} for i in (1, 2)])
    orders = raw(spark, "purchases", [_order(i, 5, pid=p, CampaignID=c) for i, p, c in ((1, 1, 1), (2, 2, 1), (3, 9, 1), (4, 1, None), (5, 1, 77))])
    content = D.build_engagement(posts, shots, extra=("CampaignID",))
    got = C.campaign_profit(campaigns, D.build_posts(posts), content, D.delivery_metrics(daily), creators, D.build_orders(orders, _products(spark)))
    assert normalise(got.collect()) == [
        (1, "TikTok", "Conversions", 3, 60, 10, 60.0, 30.0, 3, 300.0, 60.0, -30.0, 3.33),
        (2, "TikTok", "Conversions", 0, 0, 0, 0.0, 0.0, 0, 0.0, 0.0, 0.0, None),
    ]


def test_campaign_sums_need_no_sorted_rows(spark, odd):
    plan = plans.campaign_profit(spark, odd)._jdf.queryExecution().executedPlan().toString()
    sums = plan[: plan.index("Union")].splitlines()[-4:]
    assert any("HashAggregate" in line for line in sums) and not any("SortAggregate" in line for line in sums)


def test_second_orders_with_a_buyer_who_places_a_third_of_all(spark):
    rows = [
        _order(1, 1, "2025-02-01", 1), _order(2, 1, "2025-02-01", 2), _order(3, 1, "2025-01-31", 1),  # Home, then Home a day later
        _order(4, 2, "2025-02-01", 1), _order(4, 2, "2025-02-01", 1),  # one order, repeated
        _order(5, 3, "2025-02-01", 1), _order(6, 3, "2025-02-05", 9),  # Home, then an unknown product
        _order(7, 4, "2025-02-01", 3), _order(8, 4, "2025-02-01", 2),  # no category, then Toys on the same day
    ]
    rows += [_order(100 + i, 9, "2025-03-01" if i else "2025-01-01", 2 if i else 1) for i in range(300)]
    rows += [_order(1000 + i, 1000 + i, "2025-03-01", 1) for i in range(600)]
    purchases = raw(spark, "purchases", rows).repartition(8)
    out = U.second_order_paths(purchases, _products(spark))
    assert normalise(out.collect()) == normalise([("Home", "Home", 1, 0.2, 1.0), ("Home", None, 1, 0.2, 4.0), ("Home", "Toys", 1, 0.2, 59.0), (None, "Toys", 1, 100.0, 0.0)])
    # each task drops all but two orders per buyer before the shuffle
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland", "America/Los_Angeles"])
def test_months_late_do_not_depend_on_the_time_zone(spark, zone):
    rows = [
        _order(1, 1, "2025-01-31", price=60, loaded="2025-01-31 23:59:59"),
        _order(2, 1, "2025-01-31", price=30, loaded="2025-02-01 00:00:01"),
        _order(3, 1, "2025-01-02", price=10, loaded="2026-01-01 00:00:00"),
        _order(3, 1, "2025-01-02", price=10, loaded="2026-01-01 00:00:00"),
    ]
    purchases = raw(spark, "purchases", rows)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = normalise(U.revenue_restatement(purchases).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == normalise([("2025-01", 0, 1, 60.0, 60.0, 60.0), ("2025-01", 1, 1, 30.0, 90.0, 90.0), ("2025-01", 12, 1, 10.0, 100.0, 100.0)])


def test_history_ignores_later_orders(spark, odd):
    data = plans.MarketingData(spark, odd)
    days = ["2025-03-31", "2025-09-30", "2026-03-31"]
    whole = M.history_at(data.orders, days)
    for day in days:
        upto = M.customer_features(data.orders.where(F.col("OrderDate") <= day), day)
        got = whole.where(F.col("AsOf") == day).select(*upto.columns)
        assert normalise(got.collect()) == normalise(upto.collect())
        nxt = data.orders.where(F.col("OrderDate") > day).groupBy("CustomerID").agg(F.min("OrderDate").alias("n"))
        want = upto.join(nxt, "CustomerID", "left").select("CustomerID", "n")
        assert normalise(whole.where(F.col("AsOf") == day).select("CustomerID", "NextOrderDate").collect()) == normalise(want.collect())


def test_quarterly_models_are_kept_and_used_again(spark, odd, monkeypatch):
    refresh = {str(r.QuarterEnd): r for r in plans.churn_quarterly_refresh(spark, odd).collect()}
    assert list(refresh) == list(plans.QUARTER_ENDS[1:])
    assert refresh["2025-09-30"].TrainBuyers == refresh["2025-06-30"].Buyers
    monkeypatch.setattr(M, "train_churn_model", None)  # nothing is trained from here on
    changes = plans.churn_risk_changes(spark, odd)
    last = refresh["2026-03-31"]
    data = plans.MarketingData(spark, odd)
    back = data.orders.where(F.col("OrderDate").between("2026-04-01", "2026-06-29")).select("CustomerID").distinct().withColumn("back", F.lit(1))
    known = changes.where("ProbabilityBefore IS NOT NULL").join(back, "CustomerID", "left").withColumn("IsChurned", F.when(F.col("back") == 1, 0).otherwise(1))
    assert known.count() == last.Buyers and known.agg(F.sum("IsChurned")).first()[0] == last.Churned
    auc = M.roc_auc(known, score="ProbabilityBefore").first().AUC
    assert auc == pytest.approx(last.RocAuc, abs=0.01)
    for r in changes.collect():
        assert r.Alert == (r.Risk == "High Risk" and r.RiskBefore != "High Risk")


def test_the_forest_does_not_depend_on_the_number_of_shuffle_partitions(spark):
    n = F.col("id")
    buyers = spark.range(400).select(
        n.alias("CustomerID"), (n % 3 == 0).cast("long").alias("IsChurned"), *[(n * k % 17).alias(c) for k, c in enumerate(M.FEATURES, 2) if not c.endswith("_enc")],
        *[(n % k).cast("string").alias(c) for k, c in enumerate(M.ENCODED, 2)],
    )
    before, forests = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (3, 40):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            model, _, frame = plans._train(buyers, 3, 3)
            assert frame.rdd.getNumPartitions() == plans.TRAIN_PARTITIONS
            frame.unpersist()
            forests.append(model.stages[-1].toDebugString.split("\n", 1)[1])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert forests[0] == forests[1]


def test_the_scoring_model_is_kept(spark, odd, monkeypatch):
    plans.churn_scores(spark, odd).count()
    monkeypatch.setattr(M, "train_churn_model", None)
    assert plans.model_top_churn_risks(spark, odd).count() == 10
    assert plans.feature_importance(spark, odd).count() == len(M.FEATURES)
