"""The command line runs a job over a data folder and saves its result."""

from __future__ import annotations

from mktlens import cli


def test_every_job_is_listed():
    names = cli.jobs()
    assert {"platform_performance", "load_marketing_tables", "orders_stream_ingest", "churn_scoring"} <= set(names)
    assert all(fn.__doc__ for fn in names.values())


def test_runs_and_saves(spark, small, tmp_path):
    out = tmp_path / "report"
    assert cli.main(["platform_virality", small, "--save", str(out), "--show", "0"]) == 0
    back = spark.read.parquet(str(out)).collect()
    assert len(back) == spark.read.parquet(f"{small}/posts.parquet").select("Platform").distinct().count()
