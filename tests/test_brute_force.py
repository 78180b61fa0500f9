"""Jobs without expected SQL, checked against brute-force computations on
the collected rows of the small tables, or against their stated bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from salescope.plans import jobs


@pytest.fixture(scope="module")
def profiled(spark, sf0001):
    return jobs.profiled_lines(spark, sf0001)


def _entropy(counts: pd.Series) -> float:
    p = counts / counts.sum()
    return float(-(p * np.log(p)).sum())


def test_approx_distinct_customers_within_bounds(spark, sf0001):
    approx = {(r["territory"], r["channel"]): r for r in jobs.approx_distinct_customers(spark, sf0001).collect()}
    exact = {(r["territory"], r["channel"]): r for r in jobs.territory_channel_kpis(spark, sf0001).collect()}
    assert set(approx) == set(exact)
    for key, row in approx.items():
        n = exact[key]["customers"]
        allowed = 1 if n < 20 else 0.05 * n
        assert abs(row["customers_approx"] - n) <= allowed


def test_run_table_appends_and_never_overwrites(spark, sf0001):
    first = jobs.run_metrics_table(spark, sf0001, run_id="run-a").collect()
    second = jobs.run_metrics_table(spark, sf0001, run_id="run-b").collect()
    assert {r["name"] for r in first} == {"accuracy", "f1", "recall", "precision", "auc"}
    assert all(r["kind"] == "metric" and r["experiment"] == "propensity" for r in first + second)
    again = {r["name"]: r["value"] for r in jobs.run_metrics_table(spark, sf0001, run_id="run-c").collect()}
    assert again == {r["name"]: r["value"] for r in first}
    metrics = jobs.binary_metrics(spark, sf0001).first()
    assert again["accuracy"] == pytest.approx(metrics["accuracy"])


def test_tracked_run_rows(spark, sf0001):
    rows = jobs.tracked_boosted_run(spark, sf0001).collect()
    params = {r["name"]: r["value"] for r in rows if r["kind"] == "param"}
    metrics = {r["name"]: r["value"] for r in rows if r["kind"] == "metric"}
    assert set(params) == {"iterations", "depth", "learning_rate", "early_stopping_rounds"}
    assert params["early_stopping_rounds"] is None
    assert set(metrics) == {"accuracy", "f1", "recall", "precision", "auc"}
    assert all(0.0 <= v <= 1.0 for v in metrics.values())
    assert len({r["run_id"] for r in rows}) == 1


def test_boosted_outputs_agree(spark, sf0001):
    prob = jobs.predict_probability(spark, sf0001)
    cls = jobs.predict_class(spark, sf0001)
    keys = ["customer_id", "month", "territory", "channel"]
    both = prob.join(cls, keys)
    assert both.count() == jobs.model_table(spark, sf0001).count()
    assert both.where((F.col("probability") > 0.5).cast("int") != F.col("prediction")).count() == 0
    trip = jobs.model_round_trip(spark, sf0001).first()
    assert trip["differing_rows"] == 0 and trip["max_abs_diff"] == 0.0
    importance = jobs.feature_importance(spark, sf0001).toPandas()
    assert sorted(importance.feature) == ["channel", "prior_discount", "prior_volume", "territory"]
    assert importance.importance.sum() == pytest.approx(100.0, abs=1e-6)
    held_out = jobs.boosted_model_training(spark, sf0001).first()
    assert held_out["tn"] + held_out["fp"] + held_out["fn"] + held_out["tp"] == held_out["test_rows"]
    trees = jobs.train_boosted_trees(spark, sf0001).collect()
    assert [r["tree"] for r in trees] == list(range(len(trees))) and trees
    assert all(r["depth"] <= 5 and r["nodes"] >= 1 for r in trees)
    reports = jobs.boosted_threshold_reports(spark, sf0001).collect()
    recall = {r["threshold"]: r["recall"] for r in reports if r["row"] == "1"}
    assert recall[0.7] >= recall[0.8] >= recall[0.9]


def test_slice_monthly_prediction_rates(spark, sf0001):
    rows = jobs.slice_monthly_prediction(spark, sf0001).collect()
    assert rows and all(0.0 <= r["predicted_rate"] <= 1.0 and r["rows"] > 0 for r in rows)
    base = jobs.base_table(spark, sf0001).where(
        F.col("territory").isNotNull() & F.col("channel").isNotNull() & F.col("brand").isNotNull()
    )
    assert sum(r["rows"] for r in rows) == base.count()
