"""A customer, product or post holding a third of all rows must not change results,
and the plans must reduce such a key to one row before any join."""

from __future__ import annotations

import re

import pandas as pd

from helpers import d, normalise, raw, ts
from mktlens.operators import customers as U
from mktlens.operators import derive as D
from mktlens.operators import markets as K


def _hot_orders(spark, n=3000):
    rows = []
    for i in range(n):
        cid = 1 if i % 3 == 0 else 2 + i % 50  # customer 1 places a third of all orders
        pid = 1 if i % 3 == 1 else 2 + i % 7  # product 1 is in a third of all orders
        day = d("2025-01-01") + pd.Timedelta(days=i % 200).to_pytimedelta()
        rows.append({"OrderID": i, "CustomerID": cid, "ProductID": pid, "Platform": "Email", "OrderDate": day,
                     "Quantity": 1 + i % 3, "UnitPrice": 10 + i % 5, "IsReturn": i % 11 == 0, "LoadedAt": ts("2025-07-01 00:00:00")})
    rows += rows[:300]  # and repeated rows on top
    products = [{"ProductID": p, "ProductName": f"P{p}", "Category": "A" if p % 2 else "B", "Price": 10, "MarginPct": 0.25,
                 "LaunchDate": d("2024-01-01"), "IsActive": True} for p in range(1, 9)]
    customers = [{"CustomerID": c, "FirstName": "x", "LastName": "y", "AcqChannel": "Email" if c % 2 else "Referral",
                  "Segment": "Loyal", "JoinDate": d("2024-06-01"), "IsSubscribed": c % 3 == 0} for c in range(1, 60)]
    return raw(spark, "purchases", rows), raw(spark, "products", products), raw(spark, "customers", customers)


def test_hot_customer_and_product_give_exact_results(spark):
    purchases, products, customers = _hot_orders(spark)
    orders = D.build_orders(purchases, products)
    pdf = orders.toPandas()
    pdf["Revenue"] = pdf["Revenue"].astype(float)
    cust = customers.toPandas()
    got = {r.AcqChannel: (r.Customers, r.TotalOrders, r.TotalRevenue) for r in U.revenue_by_channel(customers, orders).collect()}
    j = cust.merge(pdf, on="CustomerID", how="left")
    for ch, g in j.groupby("AcqChannel"):
        assert got[ch][0] == g.CustomerID.nunique()
        assert got[ch][1] == g.OrderID.notna().sum()
        assert round(got[ch][2], 2) == round(g.Revenue.sum(), 2)
    first = pdf.groupby("CustomerID").OrderDate.transform("min")
    nv = {r.CustomerType: (r.Orders, r.UniqueCustomers) for r in U.new_vs_returning(orders).collect()}
    assert nv["New Customer"] == ((pdf.OrderDate == first).sum(), pdf[pdf.OrderDate == first].CustomerID.nunique())
    perf = {r.ProductID: r.TotalOrders for r in K.product_performance(D.build_products(products), orders).collect()}
    assert perf == pdf.groupby("ProductID").size().to_dict()


def test_orders_are_rolled_up_per_customer_before_the_customer_join(spark):
    purchases, products, customers = _hot_orders(spark)
    orders = D.build_orders(purchases, products)
    plan = U.revenue_by_channel(customers, orders)._jdf.queryExecution().executedPlan().toString()
    joins = [m.start() for m in re.finditer(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin) \[CustomerID#\d+L?\]", plan)]
    assert joins
    below = plan[joins[0]:]
    assert re.search(r"HashAggregate\(keys=\[CustomerID#\d+L?\]", below)


def test_latest_snapshot_with_a_hot_post(spark):
    posts = raw(spark, "posts", [{"PostID": p, "Platform": "X", "PostDate": d("2025-01-01"), "Reach": 100} for p in (1, 2)])
    snaps = [{"EngagementID": i, "PostID": 1 if i % 3 else 2, "SnapshotAt": ts("2025-01-02 00:00:00") + pd.Timedelta(minutes=i).to_pytimedelta(),
              "Likes": i, "Comments": 0, "Shares": 0, "Saves": 0, "Clicks": 0} for i in range(3000)]
    got = normalise(D.build_engagement(posts, raw(spark, "engagement", snaps)).select("PostID", "EngagementID", "Likes").collect())
    assert got == [(1, 2999, 2999), (2, 2997, 2997)]
