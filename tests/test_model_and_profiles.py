"""Checks without a SQL statement: the churn forest, distribution profiles,
exact percentiles and the approximate distinct count, each against a
brute-force computation on the collected rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mktlens.operators import churn as M
from mktlens.operators import profiling as P
from mktlens.operators import customers as U
from mktlens.plans import marketing as plans
from mktlens.sources.tables import read_raw


@pytest.fixture(scope="module")
def scores(spark, odd):
    return plans.churn_scores(spark, odd).persist()


def test_one_prediction_per_buyer_with_valid_probabilities(spark, odd, scores):
    rows = scores.collect()
    buyers = plans.MarketingData(spark, odd).labels.count()
    assert len(rows) == buyers == len({r.CustomerID for r in rows})
    assert all(0.0 <= r.ChurnProbability <= 1.0 for r in rows)
    assert {r.ChurnRisk for r in rows} <= set(M.RISK_BANDS)


def test_evaluation_laws(spark, odd):
    ev = {(r.Metric, r.Class): r.Value for r in plans.churn_evaluation(spark, odd).collect()}
    split = M.stratified_split(plans.MarketingData(spark, odd).labels)
    test_counts = {r.IsChurned: r["count"] for r in split.where("IsTest").groupBy("IsChurned").count().collect()}
    assert ev[("support", "Active")] == test_counts[0] and ev[("support", "Churned")] == test_counts[1]
    assert sum(ev[(k, "all")] for k in ("tn", "fp", "fn", "tp")) == sum(test_counts.values())
    imps = [v for (m, c), v in ev.items() if c == "feature"]
    assert len(imps) == 9 and all(v >= 0 for v in imps) and abs(sum(imps) - 1) < 1e-9
    assert ev[("roc_auc", "all")] >= 0.9
    assert all(0 <= v <= 1 for (m, c), v in ev.items() if m in ("precision", "recall", "f1", "accuracy", "roc_auc"))


def test_forest_recovers_a_planted_signal(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(400):
        days = float(rng.integers(0, 300))
        rows.append((i, int(days > 90), days, *[float(x) for x in rng.normal(size=8)]))
    cols = ["CustomerID", "IsChurned", *M.FEATURES]
    frame = spark.createDataFrame(rows, cols).withColumn("Weight", F.lit(1.0))
    model = M.train_churn_model(frame, trees=20, depth=4)
    imp = dict(M.feature_importance(model))
    assert max(imp, key=imp.get) == "DaysSinceLastOrder"
    auc = M.roc_auc(M.score_churn(model, frame), score="RawProbability").collect()[0].AUC
    assert auc >= 0.95


def test_numeric_distributions_against_numpy(spark, odd):
    out = {r.Column: r for r in plans.numeric_distributions(spark, odd).collect()}
    d = plans.MarketingData(spark, odd)
    pdf = d.features.join(d.customers.select("CustomerID", "Age"), "CustomerID").toPandas()
    for c, r in out.items():
        v = pdf[c].dropna().astype(float).to_numpy()
        assert r.Count == len(v)
        assert r.Mean == pytest.approx(v.mean(), rel=1e-9)
        assert r.StdDev == pytest.approx(v.std(ddof=1), rel=1e-9)
        assert (r.Min, r.Max) == (v.min(), v.max())
        assert sum(r.Histogram) == len(v) and len(r.Histogram) == 10
        edges = np.linspace(v.min(), v.max(), 11)
        want, _ = np.histogram(v, bins=edges)
        assert list(r.Histogram) == list(want)
        s = np.sort(v)
        for q, got in ((0.25, r.Q1), (0.5, r.Median), (0.75, r.Q3)):
            lo = np.searchsorted(s, got, "left")
            hi = np.searchsorted(s, got, "right")
            exact_rank = q * (len(s) - 1)
            assert lo - 0.01 * len(s) - 1 <= exact_rank <= hi + 0.01 * len(s)


def test_correlations_against_numpy(spark, odd):
    out = {(r.VarA, r.VarB): r.Correlation for r in plans.correlation_matrix(spark, odd).collect()}
    pdf = plans.MarketingData(spark, odd).model_frame.toPandas()
    names = list(M.FEATURES) + ["IsChurned"]
    assert len(out) == 100
    m = np.corrcoef(pdf[names].astype(float).to_numpy().T)
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if out[(a, b)] is not None:
                assert out[(a, b)] == pytest.approx(m[i, j], abs=1e-9)
                assert out[(a, b)] == out[(b, a)]
        if out[(a, a)] is not None:
            assert out[(a, a)] == 1.0


def test_exact_percentiles_match_linear_interpolation(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.integers(0, 50, 3000), np.full(2000, 7), rng.normal(100, 30, 1000).round(2)])
    df = spark.createDataFrame([(float(x),) for x in vals], "v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = P.exact_percentiles(df, "v", probs, buckets=16).collect()[0]
    for i, p in enumerate(probs):
        assert got[f"p{i}"] == pytest.approx(np.quantile(vals, p), abs=1e-9)


def test_engagement_quartiles_are_within_rank_tolerance(spark, odd):
    d = plans.MarketingData(spark, odd)
    pdf = d.content.select("Platform", "ContentType", F.col("EngagementRate").cast("double").alias("er")).toPandas()
    for r in plans.engagement_distribution(spark, odd).collect():
        g = pdf[(pdf.Platform == r.Platform) & ((pdf.ContentType == r.ContentType) if r.ContentType else pdf.ContentType.isna())]
        s = np.sort(g.er.to_numpy())
        assert r.Posts == len(s) and r.Min == s[0] and r.Max == s[-1]
        assert r.Min <= r.Q1 <= r.Median <= r.Q3 <= r.Max
        for q, v in ((0.25, r.Q1), (0.5, r.Median), (0.75, r.Q3)):
            lo, hi = np.searchsorted(s, v, "left"), np.searchsorted(s, v, "right")
            assert lo - 0.01 * len(s) - 1 <= q * (len(s) - 1) <= hi + 0.01 * len(s)


def test_approximate_unique_customers(spark, odd):
    p = read_raw(spark, odd, "purchases")
    got = {r.YearMonth: (r.Orders, r.UniqueCustomers) for r in U.approx_monthly_unique_customers(p).collect()}
    exact = {
        r.m: (r.o, r.c)
        for r in p.groupBy(F.date_format("OrderDate", "yyyy-MM").alias("m"))
        .agg(F.count_distinct("OrderID").alias("o"), F.count_distinct("CustomerID").alias("c"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for m, (o, c) in exact.items():
        assert got[m][0] == o
        assert abs(got[m][1] - c) <= 0.05 * c
        if c <= 100:
            assert got[m][1] == c


def test_budget_reallocation_against_direct_arithmetic(spark, odd):
    r = plans.budget_reallocation(spark, odd).collect()[0]
    pdf = plans.MarketingData(spark, odd).campaign_rows.select("Objective", "Spend", "Revenue").toPandas()
    g = pdf.groupby("Objective").agg(S=("Spend", lambda x: float(sum(x))), R=("Revenue", lambda x: float(sum(x))))
    src = ["Engagement", "Brand Awareness"]
    tgt = ["Retargeting", "Conversions"]
    moved = 0.5 * g.loc[g.index.isin(src), "S"].sum()
    tgt_s = g.loc[g.index.isin(tgt), "S"].sum()
    new_rev = 0.0
    for obj, row in g.iterrows():
        roas = row.R / row.S if row.S else None
        s = row.S * 0.5 if obj in src else (row.S + moved * row.S / tgt_s if obj in tgt else row.S)
        new_rev += s * roas if roas is not None else row.R
    assert r.CurrentROAS == pytest.approx(g.R.sum() / g.S.sum(), rel=1e-12)
    assert r.ProjectedROAS == pytest.approx(new_rev / g.S.sum(), rel=1e-12)
    assert r.MovedSpend == pytest.approx(moved, rel=1e-12)


def test_feature_matrix_against_pandas(spark, odd):
    d = plans.MarketingData(spark, odd)
    got = {r.CustomerID: (list(r.Features), r.IsChurned) for r in plans.feature_matrix(spark, odd).collect()}
    o = d.orders.toPandas()
    c = d.customers.toPandas().set_index("CustomerID")
    as_of = np.datetime64("2026-06-30")
    per = o.groupby("CustomerID").agg(
        n=("OrderID", "size"), rev=("Revenue", lambda x: float(sum(x))), last=("OrderDate", "max"),
        first=("OrderDate", "min"), ret=("IsReturn", "sum"),
    )
    per = per[per.index.isin(c.index)]
    assert set(got) == set(per.index)
    codes = {col: {v: i for i, v in enumerate(sorted(c.loc[per.index, col].dropna().unique()))} for col in ("AcqChannel", "Segment")}
    for cid, row in per.iterrows():
        days = float((as_of - np.datetime64(row["last"])).astype(int))
        tenure = float((as_of - np.datetime64(row["first"])).astype(int))
        age = c.loc[cid, "Age"]
        ch, seg = c.loc[cid, "AcqChannel"], c.loc[cid, "Segment"]
        want = [days, float(row.n), row.rev, row.rev / row.n, tenure, 0.0 if age is None or age != age else float(age),
                float(codes["AcqChannel"][ch]) if isinstance(ch, str) else 0.0,
                float(codes["Segment"][seg]) if isinstance(seg, str) else 0.0, float(row.ret)]
        feats, label = got[cid]
        assert feats == pytest.approx(want, rel=1e-12)
        assert label == int(days > 90)


def test_key_findings_agree_with_their_reports(spark, odd):
    k = plans.key_findings(spark, odd).collect()
    assert len(k) == 1
    k = k[0]
    plat = plans.platform_performance(spark, odd).collect()
    assert k.TopPlatformByReach == plat[0].Platform
    best_eng = sorted(plat, key=lambda r: (-r.AvgEngagementRate_Pct, r.Platform))[0].Platform
    assert k.TopPlatformByEngagement == best_eng
    summary = plans.content_summary(spark, odd).collect()[0]
    assert (k.TotalPosts, k.TotalReach) == (summary.TotalPosts, summary.TotalReach)
    camp = plans.campaign_summary(spark, odd).collect()[0]
    assert (k.TotalCampaigns, k.CampaignROAS) == (camp.TotalCampaigns, camp.OverallROAS)
    be = plans.break_even_summary(spark, odd).collect()[0]
    assert (k.CampaignsAtOrAboveBreakEven, k.CampaignsBelowBreakEven) == (be.AtOrAboveBreakEven, be.BelowBreakEven)
    assert k.TotalCustomers == plans.MarketingData(spark, odd).customers.count()
    assert 0.9 <= k.AUC <= 1.0


def test_holdout_evaluation_has_the_same_shape(spark, odd):
    ev = {(r.Metric, r.Class): r.Value for r in plans.churn_holdout_evaluation(spark, odd, trees=20, depth=4).collect()}
    assert len(ev) == 29
    imps = [v for (m, c), v in ev.items() if c == "feature"]
    assert abs(sum(imps) - 1) < 1e-9
    assert 0.0 <= ev[("roc_auc", "all")] <= 1.0


def test_feature_importance_table(spark, odd):
    rows = plans.feature_importance(spark, odd).collect()
    assert [r.Feature for r in rows] and sorted(r.Feature for r in rows) == sorted(M.FEATURES)
    assert abs(sum(r.Importance for r in rows) - 1) < 1e-9
    assert [r.Importance for r in rows] == sorted(r.Importance for r in rows)


def test_model_scored_reports_are_consistent(spark, odd):
    dist = {r.ChurnRisk: r.Customers for r in plans.model_risk_distribution(spark, odd).collect()}
    buyers = plans.MarketingData(spark, odd).labels.count()
    assert set(dist) == set(M.RISK_BANDS) and sum(dist.values()) == buyers
    risk = {r.ChurnRisk: r for r in plans.model_revenue_at_risk(spark, odd).collect()}
    assert {k: v.Customers for k, v in risk.items()} == dist
    wb = plans.model_win_back_list(spark, odd).collect()
    assert len(wb) == dist["High Risk"] and all(r.ChurnProbability > 0.6 for r in wb)
    top = plans.model_top_churn_risks(spark, odd).collect()
    assert len(top) == min(10, buyers)
    assert [r.ChurnProbability for r in top] == sorted((r.ChurnProbability for r in top), reverse=True)
