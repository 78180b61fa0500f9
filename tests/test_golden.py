"""Hand-derived results on the small golden tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import golden
from salescope.functions.scores import apply_threshold
from salescope.operators import cleaning, enrich, evaluate, history, reports


@pytest.fixture(scope="module")
def tables(spark):
    lines = golden.invoice_lines(spark)
    customers = golden.customer_master(spark)
    clean = cleaning.clean_lines(lines)
    return lines, customers, clean, enrich.enrich_lines(clean, customers)


def by_line(df, col):
    return {r["line_id"]: r[col] for r in df.collect()}


def test_dedupe_keeps_first_landing(tables):
    lines, customers, clean, _ = tables
    assert clean.count() == 9
    assert 7 not in by_line(clean, "customer_id")
    copies = {r["line_id"]: r["copies"] for r in cleaning.dedupe_sales_lines(lines).collect()}
    assert copies[1] == 2 and sum(copies.values()) == 10
    assert cleaning.dedupe_customers(customers).count() == 3


def test_enrich_keeps_unmatched(tables):
    _, _, _, enriched = tables
    rows = enriched.collect()
    assert len(rows) == 9
    assert {r["line_id"] for r in rows if not r["matched"]} == {10}


def test_ratio_and_bands(tables):
    _, _, clean, _ = tables
    out = {r["line_id"]: r for r in reports.line_discount_bands(clean).collect()}
    expected = {
        1: (0.2, "(1.5-2.5]", "(0-2.6M]", "(0%-20%]"),
        2: (0.0, "(1-1.5]", "(0-2.6M]", "0%"),
        3: (0.4, ">9.5", "(0-2.6M]", "(20%-40%]"),
        4: (0.1, "(2.5-9.5]", "(0-2.6M]", "(0%-20%]"),
        5: (0.3, "(2.5-9.5]", "(0-2.6M]", "(20%-40%]"),
        6: (1.0, ">9.5", "0", "(80%-100%]"),
        8: (None, "(1.5-2.5]", "0", "No_Aplica"),
        9: (0.0, "(2.5-9.5]", "(0-2.6M]", "0%"),
        10: (-0.25, "(2.5-9.5]", ">34M", "No_Aplica"),
    }
    for line, (ratio, vb, rb, db) in expected.items():
        r = out[line]
        assert (r["ratio"] is None) == (ratio is None)
        if ratio is not None:
            assert r["ratio"] == pytest.approx(ratio)
        assert (r["volume_band"], r["revenue_band"], r["discount_band"]) == (vb, rb, db)
    assert out[2]["ratio_nonzero"] is None and out[1]["ratio_nonzero"] == pytest.approx(0.2)


def test_territory_channel_kpis(tables):
    lines, customers, _, _ = tables
    rows = {(r["territory"], r["channel"]): r for r in reports.territory_channel_kpis(cleaning.distinct_lines(lines), customers).collect()}
    assert set(rows) == {("North", "Shop"), ("South", "Bar")}
    north = rows[("North", "Shop")]
    assert north["customers"] == 1
    assert (north["ratio_min"], north["ratio_max"]) == (0.0, 1.0)
    assert north["ratio_mean"] == pytest.approx(1 / 3)
    assert (north["revenue_sum"], north["revenue_mean"]) == (400.0, pytest.approx(400 / 6))
    assert (north["volume_sum"], north["volume_mean"]) == (22.5, 3.75)
    south = rows[("South", "Bar")]
    assert (south["revenue_sum"], south["volume_sum"], south["volume_mean"]) == (2600000.0, 12.0, 6.0)


def test_brand_share(tables):
    _, _, _, enriched = tables
    rows = {r["brand"]: r for r in reports.brand_share(enriched).collect()}
    assert rows["B2"]["share_pct"] == pytest.approx(44.4444444)
    assert rows["B1"]["share_pct"] == pytest.approx(55.5555556)
    assert (rows["B2"]["line_count"], rows["B1"]["line_count"]) == (4, 5)
    assert rows["B1"]["unit_revenue"] == pytest.approx(2600190 / 23.5)
    assert (rows["B2"]["position"], rows["B1"]["position"]) == (1, 2)


def test_history_and_model_tables(tables):
    _, customers, clean, _ = tables
    lines = {r["line_id"]: r for r in history.target_line_history(clean, golden.TARGET).collect()}
    assert lines[4]["prior_volume"] == 2.0 and lines[5]["prior_volume"] == 5.0
    assert lines[4]["prior_discount"] == 30.0 and lines[5]["prior_discount"] == 70.0
    same = {
        (r["customer_id"], r["month"].month): (r["label"], r["prior_volume"], r["prior_discount"])
        for r in history.model_table(clean, customers, golden.TARGET).collect()
    }
    pit = {
        (r["customer_id"], r["month"].month): (r["label"], r["prior_volume"], r["prior_discount"])
        for r in history.model_table(clean, customers, golden.TARGET, history="point_in_time").collect()
    }
    assert same == {(1, 1): (1, 0, 0), (1, 2): (0, 0, 0), (1, 3): (1, 5, 70), (2, 1): (0, 0, 0), (2, 2): (1, 0, 0)}
    assert pit == {(1, 1): (1, 0, 0), (1, 2): (0, 2, 20), (1, 3): (1, 2, 20), (2, 1): (0, 0, 0), (2, 2): (1, 0, 0)}


def test_join_fanout(tables):
    _, _, clean, _ = tables
    rows = {(r["customer_id"], r["month"].month): r for r in history.history_join_fanout(clean, golden.TARGET).collect()}
    march = rows[(1, 3)]
    assert (march["n"], march["k"], march["first_join_rows"], march["second_join_rows"]) == (3, 2, 6, 24)
    assert sum(r["second_join_rows"] for r in rows.values()) == 30


def test_join_fanout_of_a_key_account_too_large_for_a_bigint(spark):
    lines = spark.range(60_000).select(F.lit(1).alias("customer_id"), F.lit(202301).alias("ym"), F.lit(golden.TARGET).alias("brand"))
    row = history.history_join_fanout(lines, golden.TARGET).first()
    assert (row["n"], row["k"], row["first_join_rows"], row["second_join_rows"]) == (60_000, 60_000, 60_000**2, None)


@pytest.mark.parametrize(
    "threshold, counts",
    [
        (0.0, (0, 4, 0, 4)),
        (0.5, (3, 1, 1, 3)),
        (0.7, (3, 1, 1, 3)),
        (7 * 0.1, (3, 1, 2, 2)),
        (0.8, (4, 0, 2, 2)),
        (0.9, (4, 0, 3, 1)),
        (1.0, (4, 0, 4, 0)),
    ],
)
def test_confusion_counts(spark, threshold, counts):
    scored = golden.scores(spark).withColumn("prediction", apply_threshold("score", threshold))
    row = evaluate.confusion_counts(scored).first()
    assert (row["tn"], row["fp"], row["fn"], row["tp"]) == counts


def test_sweep_and_reports(spark):
    scored = golden.scores(spark)
    sweep = {r["threshold"]: r for r in evaluate.threshold_sweep(scored).collect()}
    assert 0.7000000000000001 in sweep and 0.7 not in sweep
    g = sweep[0.7000000000000001]
    assert (g["precision"], g["recall"]) == (pytest.approx(2 / 3), 0.5)
    assert g["f1"] == pytest.approx(4 / 7)
    assert sweep[1.0]["precision"] == 0.0 and sweep[1.0]["f1"] == 0.0
    recalls = [sweep[t]["recall"] for t in sorted(sweep)]
    assert recalls == sorted(recalls, reverse=True)
    reports_ = {(r["threshold"], r["row"]): r for r in evaluate.threshold_reports(scored).collect()}
    assert reports_[(0.7, "1")]["recall"] == 0.75
    assert reports_[(0.9, "accuracy")]["f1"] == pytest.approx(5 / 8)
    assert reports_[(0.9, "accuracy")]["precision"] is None


def test_auc_and_metrics(spark):
    scored = golden.scores(spark)
    assert evaluate.roc_auc(scored).first()["auc"] == pytest.approx(0.84375)
    curve = evaluate.roc_curve(scored).orderBy("position").collect()
    assert curve[0]["threshold"] is None and (curve[0]["fpr"], curve[0]["tpr"]) == (0.0, 0.0)
    assert (curve[-1]["fpr"], curve[-1]["tpr"]) == (1.0, 1.0)
    assert [r["threshold"] for r in curve[1:]] == [0.95, 0.85, 0.75, 0.7, 0.45, 0.25, 0.05]
    predicted = scored.withColumn("prediction", apply_threshold("score", 0.5))
    m = evaluate.binary_metrics(predicted).first()
    assert m["accuracy"] == 0.75 and m["f1"] == 0.75
    assert evaluate.hard_label_auc(predicted).first()["auc"] == 0.75
    report = {r["row"]: r for r in evaluate.classification_report(predicted).collect()}
    assert report["macro avg"]["precision"] == 0.75 and report["weighted avg"]["support"] == 8


def test_single_class_counts_keep_four_cells(spark):
    only_pos = spark.createDataFrame([(1, 0.9), (1, 0.2)], "label int, score double")
    predicted = only_pos.withColumn("prediction", apply_threshold("score", 0.5))
    row = evaluate.confusion_counts(predicted).first()
    assert (row["tn"], row["fp"], row["fn"], row["tp"]) == (0, 0, 1, 1)
    assert evaluate.hard_label_auc(predicted).first()["auc"] is None
    assert evaluate.roc_auc(only_pos).first()["auc"] is None


def test_dimension_values_and_slices(tables):
    _, _, clean, enriched = tables
    base = history.base_table(enriched, clean, golden.TARGET, keep_order=True)
    dims = {(r["dimension"], r["value"]): r["position"] for r in history.dimension_values(base).collect()}
    assert dims[("territory", "North")] == 1 and dims[("territory", "South")] == 2
    assert dims[("brand", "B1")] == 1 and dims[("brand", "B2")] == 2
    assert history.slice_is_empty(base, "North", "Shop", "B1").first()["rows"] == 3
    assert history.slice_is_empty(base, "North", None, "B1").first()["is_empty"] is True
    assert base.where(F.col("customer_id") == 9).first()["territory"] is None
