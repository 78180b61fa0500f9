"""Physical-plan checks: no Python in the relational jobs, filters reach the
scan, and no line-level window runs in a single partition."""

from __future__ import annotations

import pytest

from salescope.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "name",
    [
        "dedupe_sales_lines",
        "territory_channel_kpis",
        "brand_share",
        "prior_discount",
        "model_table",
        "model_table_point_in_time",
        "base_table",
        "dimension_values",
        "threshold_sweep",
        "roc_curve",
        "audit_landed_files",
    ],
)
def test_no_python_evaluation(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", ["prior_volume", "prior_discount", "model_table", "base_table", "roc_curve", "roc_auc"])
def test_single_partition_only_for_global_aggregates(spark, sf0001, name):
    """A single-partition exchange may only carry partial results of a global
    aggregate (one row per task) or the range totals of a running sum (at most
    one row per value range), never line-level rows."""
    lines = plan_text(getattr(jobs, name)(spark, sf0001)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            bounded = "Aggregate(keys=[]" in child or "Aggregate(key=[]" in child or "Aggregate(keys=[_range" in child
            assert bounded, (name, child)


def _full_plan(spark, df) -> str:
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_slice_filters_reach_the_scans(spark, sf0001):
    df = jobs.slice_history_points(spark, sf0001, "Capital", "Supermercado", "Alta Pils")
    scans = [line for line in _full_plan(spark, df).splitlines() if "FileScan" in line]
    customer = [s for s in scans if "customer_master" in s]
    lines = [s for s in scans if "invoice_lines" in s]
    assert customer and all("EqualTo(territory,Capital)" in s and "EqualTo(channel,Supermercado)" in s for s in customer)
    assert any("EqualTo(brand,Alta Pils)" in s for s in lines)


def test_scans_read_only_needed_columns(spark, sf0001):
    text = jobs.threshold_sweep(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    scans = [line for line in text.splitlines() if "customer_master.parquet" in line]
    assert scans
    for line in scans:
        read_schema = line[line.index("ReadSchema"):]
        assert "customer_name" not in read_schema and "city" not in read_schema


def test_command_line_lists_every_job():
    from salescope.__main__ import job_names

    names = set(job_names())
    for expected in ("territory_channel_kpis", "roc_curve", "ingest_sales_workbooks", "boosted_model_training"):
        assert expected in names
    assert not any(name.startswith("_") for name in names)


@pytest.mark.parametrize("name", ["territory_channel_kpis", "brand_share", "model_table_point_in_time", "customer_month_lines"])
def test_business_jobs_read_no_landing_columns(spark, sf0001, name):
    scans = [line for line in _full_plan(spark, getattr(jobs, name)(spark, sf0001)).splitlines() if "invoice_lines.parquet" in line]
    assert scans and not any("source_file" in line[line.index("ReadSchema"):] for line in scans)


def test_no_task_holds_all_subtotals_of_the_cube(spark, sf0001):
    text = plan_text(jobs.sales_cube(spark, sf0001))
    assert "HashAggregate" in text and "Expand" not in text
