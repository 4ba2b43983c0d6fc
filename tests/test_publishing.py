"""Published names, nightly reports, and loads of exported text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import d, normalise
from mktlens.plans import marketing as plans
from mktlens.sources.encoding import export_encoding
from mktlens.sources.tables import publish_table, restore_names


@pytest.fixture
def database(spark):
    spark.sql("CREATE DATABASE shop")
    spark.catalog.setCurrentDatabase("shop")
    yield "shop"
    spark.catalog.setCurrentDatabase("default")
    spark.sql("DROP DATABASE shop CASCADE")


def test_tables_of_others_are_never_replaced(spark, small, database):
    spark.range(3).write.saveAsTable("products")
    spark.sql("CREATE VIEW campaigns AS SELECT 1 AS id")
    for job in (plans.build_products_table, plans.build_campaigns_table):
        with pytest.raises(ValueError, match="not published by mktlens"):
            job(spark, small)
    assert [r.id for r in spark.table("products").orderBy("id").collect()] == [0, 1, 2]
    assert spark.table("campaigns").collect()[0].id == 1


def test_published_tables_may_change_their_columns(spark, tmp_path, database):
    publish_table(spark.range(3), str(tmp_path), "numbers")
    publish_table(spark.range(2).selectExpr("id AS n", "'x' AS label"), str(tmp_path), "numbers")
    assert [tuple(r) for r in spark.table("numbers").orderBy("n").collect()] == [(0, "x"), (1, "x")]


def test_names_can_be_restored_where_the_catalog_forgot_them(spark, tmp_path, database):
    publish_table(spark.range(3), str(tmp_path), "older")
    publish_table(spark.range(5), str(tmp_path), "older")
    spark.sql("DROP VIEW older")
    assert restore_names(spark, str(tmp_path)) == ["older"]
    assert spark.table("older").count() == 5
    assert restore_names(spark, str(tmp_path / "nothing")) == []


def test_nightly_reports_are_tables_that_a_new_session_finds(spark, small, tmp_path, database):
    summary = {r.ReportName: r for r in plans.publish_reports(spark, small, str(tmp_path)).collect()}
    assert len(summary) == 31
    later = spark.newSession()
    later.catalog.setCurrentDatabase(database)
    for job, key in plans.NIGHTLY_REPORTS.items():
        stored = later.table(job.__name__)
        rows = stored.collect()
        fresh = job(spark, small)
        assert stored.dtypes == fresh.dtypes
        assert normalise(rows) == normalise(fresh.collect()), job.__name__
        numbers = [c for c, t in stored.dtypes if c not in key and t.startswith(("bigint", "int", "double", "decimal"))]
        total = sum(float(r[c]) for r in rows for c in numbers if r[c] is not None)
        assert summary[job.__name__].Rows == len(rows)
        assert summary[job.__name__].ControlTotal == pytest.approx(total)


def test_reports_on_loaded_tables_do_not_read_the_raw_ones(spark, small, tmp_path):
    tables = {n: publish_table(df, str(tmp_path), f"copy_{n}") for n, df in plans.MarketingData(spark, small).analysis_tables().items()}
    loaded = plans.LoadedData(spark, tables)
    for job in plans.NIGHTLY_REPORTS:
        assert all(small not in f for f in job(spark, loaded).inputFiles()), job.__name__


def test_exports_load_back_and_impossible_dates_are_set_aside(spark, tmp_path, database):
    orders = spark.createDataFrame(
        [(1, "2025-01-02", True, ""), (2, None, False, None), (3, "2025-03-04", None, "x"), (4, "2025-03-05", True, "y")],
        "OrderID long, OrderDate string, IsReturn boolean, Note string",
    ).withColumn("OrderDate", F.to_date("OrderDate"))
    # deliberately corrupted text, made up for the test
    export = export_encoding(orders).unionByName(
        spark.createDataFrame(
            [(5, "2026-02-30", 1, "a"), (6, "2026-02", 1, "b"), (7, "02/03/2026", 0, "c"), (8, "2026-02-03", 7, "d")],
            "OrderID long, OrderDate string, IsReturn long, Note string",
        )
    )
    report = plans.load_exported_tables(spark, {"orders": export}, {"orders": orders.schema}, str(tmp_path)).collect()
    assert [tuple(r) for r in report] == [("orders", "OrderDate", 8, 1, 3, d("2025-01-02"), d("2025-03-05"))]
    loaded = spark.table("orders")
    assert loaded.drop("Year", "Month").schema.simpleString() == orders.schema.simpleString()
    assert normalise(loaded.drop("Year", "Month").collect()) == normalise(orders.collect())
    assert {(r.OrderID, r.Year, r.Month) for r in loaded.collect()} == {(1, 2025, 1), (2, None, None), (3, 2025, 3), (4, 2025, 3)}
    aside = {r.OrderID: (r.OrderDate, r.RejectedText) for r in spark.table("orders_quarantine").collect()}
    assert aside == {
        5: (None, {"OrderDate": "2026-02-30"}),
        6: (None, {"OrderDate": "2026-02"}),
        7: (None, {"OrderDate": "02/03/2026"}),
        8: (d("2026-02-03"), {"IsReturn": "7"}),
    }


def test_orphaned_rows_are_kept_once_per_broken_reference(spark, odd, tmp_path, database):
    report = {(r.TableName, r.ColumnName): r.Orphans for r in plans.orphan_audit(spark, odd, str(tmp_path)).collect()}
    aside = spark.table("orphaned_rows").groupBy("TableName", "ColumnName").count().collect()
    assert {(r.TableName, r.ColumnName): r["count"] for r in aside} == {k: n for k, n in report.items() if n}
    row = spark.table("orphaned_rows").where("TableName = 'engagement'").selectExpr("Value", "get_json_object(Row, '$.PostID') AS p").first()
    assert row.Value == row.p
