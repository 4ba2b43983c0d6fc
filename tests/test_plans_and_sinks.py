"""Plan shape and table round trips.

Plans must stay on the JVM (no Python UDF), never pair fact rows in a
Cartesian product, and read only the columns a report needs. Written tables
must read back as exactly the rows that were written.
"""

from __future__ import annotations

import re

import pytest

from helpers import normalise
from mktlens.plans import marketing as plans
from mktlens.sources.encoding import export_encoding
from mktlens.sources.tables import publish_table

REPORTS = [
    plans.platform_performance, plans.top_posts, plans.campaign_summary, plans.top_campaigns, plans.revenue_by_channel,
    plans.new_vs_returning, plans.churn_indicator, plans.product_performance, plans.share_of_total, plans.yoy_growth,
    plans.attributed_roas, plans.cohort_activity, plans.revenue_outliers, plans.stratified_split, plans.null_profile,
    plans.correlation_matrix, plans.numeric_distributions, plans.customer_kpis, plans.category_segment_revenue,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_plans_stay_on_the_jvm_without_cartesian_products(spark, small, job):
    plan = _plan(job(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(plans.platform_performance(spark, small))
    schemas = re.findall(r"ReadSchema: (struct<\S*)", plan)
    assert any("Reach" in s for s in schemas) and all("Caption" not in s for s in schemas)


def test_filters_reach_the_scan(spark, small):
    plan = _plan(plans.channel_profile(spark, small))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(AcqChannel\)", plan)


def test_written_tables_read_back_unchanged(spark, small, tmp_path):
    d = plans.MarketingData(spark, small)
    for name, df in d.analysis_tables().items():
        back = publish_table(df, str(tmp_path), name)
        assert normalise(back.collect()) == normalise(df.collect())


def test_clustered_tables_read_back_unchanged(spark, small, tmp_path):
    out = {r.TableName: (r.ClusterColumns, r.Rows) for r in plans.write_clustered_tables(spark, small, str(tmp_path)).collect()}
    d = plans.MarketingData(spark, small).analysis_tables()
    for name, cols in plans.CLUSTERING:
        (run,) = (tmp_path / "clustered" / name).iterdir()
        back = spark.read.parquet(str(run))
        assert out[name] == (", ".join(cols), d[name].count())
        assert normalise(back.select(*d[name].columns).collect()) == normalise(d[name].collect())


def test_export_encoding(spark):
    df = spark.createDataFrame(
        [(1, True, "2025-01-02"), (2, False, None), (3, None, "2025-03-04")], "id long, flag boolean, day string"
    ).selectExpr("id", "flag", "to_date(day) AS day")
    got = sorted(export_encoding(df).collect())
    assert [tuple(r) for r in got] == [(1, 1, "2025-01-02"), (2, 0, ""), (3, None, "2025-03-04")]
    assert [f.dataType.simpleString() for f in export_encoding(df).schema.fields] == ["bigint", "bigint", "string"]


def test_dashboard_views_are_queryable_and_fresh(spark, small, tmp_path):
    res = {r.ViewName: r.Rows for r in plans.dashboard_refresh(spark, small, str(tmp_path)).collect()}
    assert len(res) == 11
    assert spark.sql("SELECT count(*) FROM churn_predictions").collect()[0][0] == res["churn_predictions"]
    loads = {r.TableName: r.Rows for r in plans.load_marketing_tables(spark, small, str(tmp_path / "again")).collect()}
    assert {k: v for k, v in res.items() if k != "churn_predictions"} == loads


def test_clustered_write_with_folder_partitions(spark, small, tmp_path):
    df = plans.MarketingData(spark, small).orders
    plans.write_clustered(df, str(tmp_path / "o"), ["CustomerID", "OrderDate"], partition_by=["Platform"])
    back = spark.read.parquet(str(tmp_path / "o")).select(*df.columns)
    assert normalise(back.collect()) == normalise(df.collect())
    assert any(p.name.startswith("Platform=") for p in (tmp_path / "o").iterdir())


def test_published_tables_outlive_later_runs(spark, small, tmp_path):
    first = plans._publish(spark, "trial", spark.range(5), str(tmp_path))
    second = plans._publish(spark, "trial", spark.range(7), str(tmp_path))
    assert (first.count(), second.count(), spark.table("trial").count()) == (5, 7, 7)
    broken = spark.range(3).selectExpr("raise_error('stop') AS id")
    with pytest.raises(Exception, match="stop"):
        plans._publish(spark, "trial", broken, str(tmp_path))
    assert spark.table("trial").count() == 7


def test_revenue_reports_do_not_read_products(spark, small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (plans.revenue_by_channel, plans.top_customers, plans.new_vs_returning, plans.customer_features):
            assert "MarginPct" not in _plan(job(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
