"""The stored sales table, verified workbooks, saved models and run ids."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import golden
from salescope.operators import cleaning, models, spellings
from salescope.plans import jobs
from salescope.sources import run_table, sales_table, storage, tables


def as_set(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_merge_keeps_one_row_per_sale(spark, tmp_path):
    path, lines = str(tmp_path / "sales"), golden.invoice_lines(spark)
    late, early = lines.where("line_id > 5"), lines.where("line_id <= 5")
    assert sales_table.read_sales(spark, path).isEmpty()
    assert [sales_table.merge_sales(part, path) for part in (late, early, early, lines)] == [1, 2, 2, 2]
    clean = cleaning.clean_lines(lines)
    assert as_set(sales_table.read_sales(spark, path).select(*clean.columns)) == as_set(clean)
    # A sale of one month leaves the folders of all others alone.
    before = sales_table._latest(spark, path)[1]
    sales_table.merge_sales(lines.limit(1).withColumns({"ym": F.lit(203001), "line_id": F.lit(99).cast("long")}), path)
    after = sales_table._latest(spark, path)[1]
    assert {part for part in after if after[part] != before.get(part)} == {"203001"}


def test_new_sales_leave_stored_ones_where_they_are(spark, tmp_path):
    path, schema = str(tmp_path / "sales"), tables.INVOICE_LINES_SCHEMA
    day = lambda n: dt.datetime(2024, 2, n, tzinfo=dt.timezone.utc)
    sale = lambda line, loaded, volume, ym=202401: (line, "a.xlsx", line, day(loaded), None, ym, "Alta Pils", None, volume, 2.0, float("nan"))
    merge = lambda *rows: sales_table.merge_sales(spark.createDataFrame(rows, schema), path)
    folders = lambda: sales_table._latest(spark, path)[1]
    stored = lambda: sorted((r["line_id"], r["ym"], r["volume"]) for r in sales_table.read_sales(spark, path).collect())
    assert merge(sale(1, 2, 0.0), sale(2, 2, 5.0), sale(3, 2, 5.0, 202402)) == 1
    first = folders()
    # One sale comes again, later and with another zero; one is new.
    assert merge(sale(4, 3, -0.0), sale(5, 3, 7.0)) == 2
    assert folders()["202401"][:-1] == first["202401"] and folders()["202402"] == first["202402"]
    assert stored() == [(1, 202401, 0.0), (2, 202401, 5.0), (3, 202402, 5.0), (5, 202401, 7.0)]
    # An earlier arrival takes the place of the stored one.
    assert merge(sale(6, 1, 5.0), sale(5, 3, 7.0)) == 3
    assert stored() == [(1, 202401, 0.0), (3, 202402, 5.0), (5, 202401, 7.0), (6, 202401, 5.0)]


def test_many_small_merges_are_brought_together(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sales_table, "MOST_FOLDERS", 2)
    path, lines = str(tmp_path / "sales"), golden.invoice_lines(spark).limit(1)
    for n in range(3):
        sales_table.merge_sales(lines.withColumns({"ym": F.lit(202401), "volume": F.lit(float(n))}), path)
    assert len(sales_table._latest(spark, path)[1]["202401"]) == 1
    assert sales_table.read_sales(spark, path).count() == 3


def test_two_jobs_cannot_publish_the_same_version(spark, tmp_path):
    storage.publish(spark, f"{tmp_path}/versions/1", "first")
    with pytest.raises(FileExistsError):
        storage.publish(spark, f"{tmp_path}/versions/1", "second")
    assert storage.published(spark, f"{tmp_path}/versions") == ["1"]
    assert storage.read_published(spark, f"{tmp_path}/versions/1") == "first"


def test_a_used_run_id_is_rejected(spark, tmp_path):
    run_table.claim_run(spark, f"{tmp_path}/runs", "monthly run/1")
    run_table.claim_run(spark, f"{tmp_path}/runs", "monthly run/2")
    with pytest.raises(ValueError, match="has been used"):
        run_table.claim_run(spark, f"{tmp_path}/runs", "monthly run/1")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_verified_workbooks_are_loaded_once(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    first = jobs.load_verified_workbooks(spark, data_dir)
    table = storage.work_path(spark, "verified", storage.stable_key(data_dir), "clean_sales")
    version, stored = sales_table.version(spark, table), sales_table.read_sales(spark, table).count()
    lines = cleaning.distinct_lines(tables.invoice_lines(spark, data_dir)).count()
    assert version == 1 and stored == lines + first.count() and not first.isEmpty()
    assert as_set(jobs.load_verified_workbooks(spark, data_dir)) == as_set(first)
    assert (sales_table.version(spark, table), sales_table.read_sales(spark, table).count()) == (version, stored)
    statuses = {r["path"]: r["status"] for r in jobs.audit_landed_files(spark, data_dir).collect()}
    assert {statuses[r["source_file"]] for r in first.collect()} == {"ok"}
    held = {r["path"] for r in spark.read.parquet(table.replace("clean_sales", "quarantine")).collect()}
    assert held >= {path for path, status in statuses.items() if status in ("mismatch", "unpinned")}


def test_next_month_is_scored_with_the_saved_model(spark, sf0001, monkeypatch):
    past = jobs.customer_month_propensity(spark, sf0001)
    monkeypatch.setattr(models, "fit_logistic", lambda *_: pytest.fail("a model was fitted"))
    coming = jobs.next_month_propensity(spark, sf0001).cache()
    customers = tables.customer_master(spark, sf0001).where("territory is not null and channel is not null")
    assert coming.count() == customers.select("customer_id", "territory", "channel").distinct().count()
    assert [str(r["month"]) for r in coming.select("month").distinct().collect()] == ["2025-01-01"]
    inputs = ["territory", "channel", "prior_discount", "prior_volume"]
    both = past.select(*inputs, F.col("probability").alias("p")).join(coming, inputs)
    assert not both.isEmpty() and both.where("abs(p - probability) > 1e-12").isEmpty()
    assert coming.where("probability is null or probability < 0 or probability > 1").isEmpty()


def test_empty_tables_give_no_scores(spark, tmp_path):
    golden.invoice_lines(spark).limit(0).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    golden.customer_master(spark).limit(0).write.parquet(f"{tmp_path}/customer_master.parquet")
    for job in (jobs.customer_month_propensity, jobs.next_month_propensity, jobs.propensity_backtest):
        assert job(spark, str(tmp_path)).isEmpty()


def test_standard_spellings(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    found = jobs.standard_spellings(spark, data_dir).cache()
    assert found.where("value = standard").count() == found.select("column_name", "standard").distinct().count()
    rows = spark.createDataFrame([(" alta pils", 1), (None, 2), ("never seen", 3)], "brand string, n int")
    best = found.where("column_name = 'brand' and value = 'Alta Pils'").first()["standard"]
    known = found.unionByName(spark.createDataFrame([("brand", " alta pils", best, 0)], found.schema)).dropDuplicates(["column_name", "value"])
    assert {tuple(r) for r in spellings.standardise(rows, known, ["brand"]).collect()} == {(best, 1), (None, 2), ("never seen", 3)}


def test_base_table_reads_no_landing_columns(spark, sf0001):
    plan = jobs.base_table(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "loaded_at" not in plan and "source_file" not in plan and "net_revenue" in plan
