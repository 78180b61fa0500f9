"""Properties that must hold for any input (small generated tables)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salescope.functions.scores import apply_threshold
from salescope.operators import cleaning, enrich, evaluate, history, reports
from salescope.sources.tables import CUSTOMER_MASTER_SCHEMA, INVOICE_LINES_SCHEMA

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

line = st.tuples(
    st.sampled_from([1, 2, 3, None]),
    st.sampled_from([202301, 202302, 202303, 202313, None]),
    st.sampled_from(["T", "U", " t", None]),
    st.sampled_from(["core", None]),
    st.sampled_from([1.0, 2.5, -1.0, 0.0, float("nan"), None]),
    st.sampled_from([10.0, 0.0, -5.0, None]),
    st.sampled_from([-1.0, 0.0, -0.0, 3.0, None]),
)


def lines_df(spark, rows):
    base = dt.datetime(2023, 5, 1)
    data = [
        (i, f"f{i % 3}", i, base + dt.timedelta(hours=i % 4), *r) for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(data, INVOICE_LINES_SCHEMA)


def customers_df(spark):
    rows = [
        (1, "A", "North", "Bar", None, None),
        (1, "A", "NORTH", "Bar", None, None),
        (2, "B", "South", "Shop", None, None),
    ]
    return spark.createDataFrame(rows, CUSTOMER_MASTER_SCHEMA)


def as_set(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


@SETTINGS
@given(st.lists(line, min_size=1, max_size=25))
def test_dedupe_is_idempotent_and_counts_every_row(spark, rows):
    df = lines_df(spark, rows)
    once = cleaning.dedupe_sales_lines(df)
    assert once.agg(F.sum("copies")).first()[0] == len(rows)
    twice = cleaning.dedupe_sales_lines(once.drop("copies"))
    assert as_set(twice.drop("copies")) == as_set(once.drop("copies"))
    assert {r[0] for r in twice.select("copies").collect()} == {1}


@SETTINGS
@given(st.lists(line, min_size=1, max_size=25))
def test_kpis_survive_repartitioning(spark, rows):
    df = lines_df(spark, rows)
    a = reports.territory_channel_kpis(cleaning.distinct_lines(df), customers_df(spark))
    b = reports.territory_channel_kpis(cleaning.distinct_lines(df.repartition(5)), customers_df(spark).repartition(3))
    assert as_set(a) == as_set(b)


@SETTINGS
@given(st.lists(line, min_size=1, max_size=25))
def test_same_month_features_imply_label_and_history_is_point_in_time(spark, rows):
    df = lines_df(spark, rows)
    clean = cleaning.clean_lines(df)
    same = history.model_table(clean, customers_df(spark), "T")
    assert same.where(((F.col("prior_volume") != 0) | (F.col("prior_discount") != 0)) & (F.col("label") == 0)).count() == 0
    # Changing lines of the last month leaves earlier months' features unchanged.
    pit = history.model_table(clean, customers_df(spark), "T", history="point_in_time")
    changed = df.withColumn("volume", F.when(F.col("ym") == 202303, F.lit(99.0)).otherwise(F.col("volume")))
    pit2 = history.model_table(cleaning.clean_lines(changed), customers_df(spark), "T", history="point_in_time")
    early = F.col("month") <= F.lit(dt.date(2023, 3, 1))
    assert as_set(pit.where(early)) == as_set(pit2.where(early))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 1), st.floats(0, 1)), min_size=2, max_size=40))
def test_recall_never_rises_with_threshold(spark, pairs):
    scored = spark.createDataFrame(pairs, "label int, score double")
    sweep = sorted(evaluate.threshold_sweep(scored).collect(), key=lambda r: r["threshold"])
    recalls = [r["recall"] for r in sweep]
    assert all(a >= b for a, b in zip(recalls, recalls[1:]))
    for r in sweep:
        assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == len(pairs)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 1), st.sampled_from([0.1, 0.2, 0.5, 0.9])), min_size=2, max_size=40))
def test_auc_equals_pair_count(spark, pairs):
    scored = spark.createDataFrame(pairs, "label int, score double")
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    got = evaluate.roc_auc(scored).first()["auc"]
    if not pos or not neg:
        assert got is None
        return
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert abs(got - wins / (len(pos) * len(neg))) < 1e-12
    predicted = scored.withColumn("prediction", apply_threshold("score", 0.5))
    hard = evaluate.hard_label_auc(predicted).first()["auc"]
    assert 0 <= hard <= 1
