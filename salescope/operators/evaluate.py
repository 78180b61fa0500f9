"""Evaluation of binary scores and predictions.

Each function takes any DataFrame with a 0/1 label and a score or a
prediction column and returns a small DataFrame.  Counting is one aggregation
with map-side partial results; sweeps and curves first collapse rows to one
per (score, label), so the work after the first shuffle depends on the number
of distinct scores, not rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.operators.ordered import ranged_running_sums

# The sweep grid i * 0.1 for i = 0..10, computed in doubles, so it holds
# 0.30000000000000004 and 0.7000000000000001 rather than 0.3 and 0.7.
SWEEP_THRESHOLDS = tuple(i * 0.1 for i in range(11))
REPORT_THRESHOLDS = (0.7, 0.8, 0.9)

COUNT_COLUMNS = ("tn", "fp", "fn", "tp")
REPORT_COLUMNS = ("row", "precision", "recall", "f1", "support")


def _safe_div(num: Column, den: Column) -> Column:
    """num / den, and 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tn, fp, fn, tp.  All four are always present."""
    y, p = F.col(label), F.col(prediction)
    return df.agg(
        F.count_if((y == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn"),
        F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"),
    )


def positive_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy and positive-class F1, recall and precision from counts."""
    tn, fp, fn, tp = (F.col(c) for c in COUNT_COLUMNS)
    total = tn + fp + fn + tp
    return counts.select(
        "*",
        _safe_div(tp + tn, total).alias("accuracy"),
        _safe_div(2 * tp, 2 * tp + fp + fn).alias("f1"),
        _safe_div(tp, tp + fn).alias("recall"),
        _safe_div(tp, tp + fp).alias("precision"),
    )


def binary_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return positive_metrics(confusion_counts(df, label, prediction)).select("accuracy", "f1", "recall", "precision")


def hard_label_auc_from_counts(counts: DataFrame) -> DataFrame:
    """Area under the three-point ROC curve of 0/1 predictions, which is the
    balanced accuracy; null when a class is absent from the labels."""
    tn, fp, fn, tp = (F.col(c) for c in COUNT_COLUMNS)
    auc = F.when((tp + fn == 0) | (tn + fp == 0), F.lit(None).cast("double")).otherwise(
        (tp.cast("double") / (tp + fn) + tn.cast("double") / (tn + fp)) / 2
    )
    return counts.select("*", auc.alias("auc"))


def hard_label_auc(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return hard_label_auc_from_counts(confusion_counts(df, label, prediction)).select("auc")


def _report_structs() -> Column:
    tn, fp, fn, tp = (F.col(c) for c in COUNT_COLUMNS)
    s0, s1 = tn + fp, fn + tp
    s = s0 + s1
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)

    def f1(p: Column, r: Column) -> Column:
        return F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))

    f0, f1_ = f1(p0, r0), f1(p1, r1)

    def row(name: str, precision, recall, f1v, support) -> Column:
        return F.struct(
            F.lit(name).alias("row"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1v.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
        )

    return F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1_, s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1_) / 2, s),
        row("weighted avg", _safe_div(p0 * s0 + p1 * s1, s), _safe_div(r0 * s0 + r1 * s1, s), _safe_div(f0 * s0 + f1_ * s1, s), s),
        row("accuracy", F.lit(None), F.lit(None), _safe_div(tn + tp, s), s),
    )


def report_from_counts(counts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Classification report rows (per class, macro, weighted, accuracy) from
    a table of confusion counts, one set of five rows per input row."""
    return counts.select(*keep, *COUNT_COLUMNS, F.inline(_report_structs()))


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return report_from_counts(confusion_counts(df, label, prediction)).select(*REPORT_COLUMNS)


def _score_groups(df: DataFrame, label: str, score: str) -> DataFrame:
    y = F.col(label)
    return df.groupBy(F.col(score).alias("score")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )


def threshold_counts(
    df: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS, label: str = "label", score: str = "score"
) -> DataFrame:
    """Confusion counts at each threshold (class 1 when score >= threshold),
    in one pass over the rows collapsed to (score, label) counts."""
    groups = _score_groups(df, label, score)
    grid = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    expanded = groups.select("*", grid)
    hit = F.coalesce(F.col("score") >= F.col("threshold"), F.lit(False))
    return expanded.groupBy("threshold").agg(
        F.coalesce(F.sum(F.when(~hit, F.col("neg"))), F.lit(0)).cast("bigint").alias("tn"),
        F.coalesce(F.sum(F.when(hit, F.col("neg"))), F.lit(0)).cast("bigint").alias("fp"),
        F.coalesce(F.sum(F.when(~hit, F.col("pos"))), F.lit(0)).cast("bigint").alias("fn"),
        F.coalesce(F.sum(F.when(hit, F.col("pos"))), F.lit(0)).cast("bigint").alias("tp"),
    )


def threshold_sweep(
    df: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS, label: str = "label", score: str = "score"
) -> DataFrame:
    """Positive-class precision, recall and F1 at each threshold."""
    counts = threshold_counts(df, thresholds, label, score)
    m = positive_metrics(counts)
    return m.select("threshold", *COUNT_COLUMNS, "precision", "recall", "f1")


def threshold_reports(
    df: DataFrame, thresholds: Sequence[float] = REPORT_THRESHOLDS, label: str = "label", score: str = "score"
) -> DataFrame:
    """Classification reports with confusion counts at each threshold."""
    counts = threshold_counts(df, thresholds, label, score)
    return report_from_counts(counts, keep=["threshold"]).select(
        "threshold", *REPORT_COLUMNS, *COUNT_COLUMNS
    )


def _cumulative_by_score(groups: DataFrame, with_position: bool = False) -> DataFrame:
    """Per distinct non-null score, descending: positives and negatives at or
    above it and, optionally, the score's 1-based position in that order."""
    groups = groups.where(F.col("score").isNotNull())
    values = {"cum_pos": "pos", "cum_neg": "neg"}
    if with_position:
        groups = groups.withColumn("_one", F.lit(1))
        values["position"] = "_one"
    return ranged_running_sums(groups, "score", values, descending=True, inclusive=True)


def _class_totals(groups: DataFrame) -> DataFrame:
    """P and N from the per-score counts, so the scored rows are read once."""
    return groups.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))


def _rate(num: Column, den: Column) -> Column:
    """num / den, null when the denominator is 0."""
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num.cast("double") / den)


def roc_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """False- and true-positive rate at each distinct score, descending, after
    an origin row at position 0.  Collinear points are kept.

    Positions come from the cumulative count of distinct scores, computed with
    the same range-split running sum, so no step gathers all scores in one
    task."""
    groups = _score_groups(df, label, score)
    cum = _cumulative_by_score(groups, with_position=True)
    totals = _class_totals(groups)
    P, N = F.col("P"), F.col("N")
    # The one-row class totals meet every curve point through a constant key,
    # a broadcast hash join of a single row.
    points = cum.withColumn("_one", F.lit(1)).join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one")
    curve = points.select(
        F.col("position").cast("int").alias("position"),
        F.col("score").cast("double").alias("threshold"),
        _rate(F.col("cum_neg"), N).alias("fpr"),
        _rate(F.col("cum_pos"), P).alias("tpr"),
    )
    origin = totals.select(
        F.lit(0).cast("int").alias("position"),
        F.lit(None).cast("double").alias("threshold"),
        _rate(F.lit(0), N).alias("fpr"),
        _rate(F.lit(0), P).alias("tpr"),
    )
    return origin.unionByName(curve)


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Trapezoidal area under the ROC curve: the share of (positive, negative)
    pairs where the positive scores higher, ties counting one half."""
    cum = _cumulative_by_score(_score_groups(df, label, score))
    # Each distinct score adds neg * (positives strictly above + pos / 2).
    area = cum.agg(
        F.sum(F.col("neg") * ((F.col("cum_pos") - F.col("pos")) + F.col("pos") / 2.0)).alias("_area"),
        F.sum("pos").alias("_P"),
        F.sum("neg").alias("_N"),
    )
    return area.select(
        F.when((F.col("_P") == 0) | (F.col("_N") == 0) | F.col("_P").isNull(), F.lit(None).cast("double"))
        .otherwise(F.col("_area") / (F.col("_P").cast("double") * F.col("_N")))
        .alias("auc")
    )
