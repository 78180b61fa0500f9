"""End-to-end jobs: each reads a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the Parquet
tables ``invoice_lines``, ``customer_master``, ``landed_files`` and
``file_manifest``; optional keyword parameters carry the job's settings.  Jobs
that must write (exports, models, run tables, quarantines) write below the
session's shared checkpoint folder (``salescope.sources.storage``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.cleaning import nan_to_null
from salescope.functions.scores import apply_threshold as apply_threshold_col
from salescope.functions.scores import prior_volume_score
from salescope.operators import backtest, cleaning, drift, enrich, evaluate, features, forecast, history, level_rates, loads, models, prices, profile, recommendations, reports, search, spellings
from salescope.operators import customer_groups as grouping
from salescope.sources import models as model_io
from salescope.sources import csv_files, manifest, run_table, sales_table, storage, tables, workbooks


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_lines(tables.invoice_lines(spark, data_dir))


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.distinct_lines(tables.invoice_lines(spark, data_dir))


def _enriched_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enrich_lines(_values(spark, data_dir), tables.customer_master(spark, data_dir))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enrich_lines(_clean(spark, data_dir), tables.customer_master(spark, data_dir))


# --- cleaning -----------------------------------------------------------------


def dedupe_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct set of business values with its earliest landing and copy count."""
    return cleaning.dedupe_sales_lines(tables.invoice_lines(spark, data_dir))


def dedupe_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer sheet without exact duplicate rows; differing rows of one customer stay."""
    return cleaning.dedupe_customers(tables.customer_master(spark, data_dir))


def distinct_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts before and after deduplication, and the compared column count, per table."""
    return cleaning.distinct_shape(tables.invoice_lines(spark, data_dir), tables.customer_master(spark, data_dir))


def line_discount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean line: discount ratio, ratio with zeros nulled, and volume, revenue and discount bands."""
    return reports.line_discount_bands(_clean(spark, data_dir))


def standard_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a brand, segment, territory or channel with the standard
    one of its name and the rows that hold it, written as a table."""
    customers = cleaning.dedupe_customers(tables.customer_master(spark, data_dir))
    counts = spellings.spelling_counts(_values(spark, data_dir), ["brand", "segment"]).unionByName(spellings.spelling_counts(customers, ["territory", "channel"]))
    path = storage.run_path(spark, "spellings")
    spellings.standard_spellings(counts).write.parquet(path)
    return spark.read.parquet(path)


def _written(table: DataFrame, *name: str) -> DataFrame:
    """Write a result below the shared folder and read it back."""
    path = storage.run_path(table.sparkSession, *name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _standardised(rows: DataFrame, values: DataFrame, *columns: str) -> DataFrame:
    """Rows with some names in the standard spelling, as ``standard_spellings`` has it."""
    return spellings.standardise(rows, spellings.standard_spellings(spellings.spelling_counts(values, columns)), columns)


def brand_recommendations(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Per customer the brands not yet bought that go best with those bought, written as a table."""
    bought = tables.invoice_lines(spark, data_dir).select("customer_id", "brand").distinct()
    lines = _standardised(bought, _values(spark, data_dir), "brand")
    baskets = _written(recommendations.customer_baskets(lines), "recommendations", "baskets")
    return _written(recommendations.recommend_brands(baskets, top), "recommendations", "brands")


def customer_groups(spark: SparkSession, data_dir: str, groups: int = 5) -> DataFrame:
    """Every customer's buying habits and group, from the best customers down.

    Saves the fitted grouping as the latest for this data, with the groups'
    numbers and means beside it, so that new customers can be assigned."""
    habits = _written(grouping.buying_habits(_values(spark, data_dir)), "customer_groups", "habits")
    if habits.isEmpty():
        return habits.withColumn("customer_group", F.lit(None).cast("int"))
    model = grouping.fit_groups(habits, groups)
    path = model_io.save_named(spark, model, f"customer-groups-{storage.stable_key(data_dir, groups)}")
    assigned = model.transform(habits)
    grouping.group_means(assigned).write.parquet(f"{path}-means")
    means = spark.read.parquet(f"{path}-means").select("cluster", "customer_group")
    return assigned.join(F.broadcast(means), "cluster").select(*habits.columns, "customer_group")


def suspect_prices(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    """Sales lines whose unit price is far from the brand's median, written as a table for review."""
    lines = _standardised(prices.unit_prices(_clean(spark, data_dir)), _values(spark, data_dir), "brand")
    return _written(prices.far_from_usual(_written(lines, "prices", "units"), factor), "prices", "suspects")


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment, how a customer's volume of a brand changes with the discount."""
    values = _values(spark, data_dir)
    return prices.discount_response(_standardised(values, values, "brand", "segment"))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume of every segment and territory in the latest year with its
    forecast, and forecasts for the year after it, written as a table."""
    values, customers = _values(spark, data_dir), cleaning.dedupe_customers(tables.customer_master(spark, data_dir))
    bought = _standardised(forecast.customer_months(values), values, "segment")
    listed = customers.where("territory is not null").select("customer_id", "territory")
    volumes = forecast.monthly_volumes(bought, _standardised(listed, customers, "territory").distinct())
    return _written(forecast.volume_forecast(_written(volumes, "forecast", "volumes")), "forecast", "next_year")


# --- joins --------------------------------------------------------------------


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean line with its customer attributes; unmatched lines kept with matched = false."""
    return enrich.enrich_sales(_enriched(spark, data_dir))


def customer_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers listed with differing rows, and how many clean lines the join would repeat."""
    return enrich.customer_key_conflicts(_values(spark, data_dir), tables.customer_master(spark, data_dir))


def unmatched_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines without a customer: null keys and codes missing from the sheet."""
    return enrich.unmatched_sales_lines(_values(spark, data_dir), tables.customer_master(spark, data_dir))


# --- reports ------------------------------------------------------------------


def territory_channel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers and discount-ratio, revenue and volume statistics per territory and channel."""
    return reports.territory_channel_kpis(_values(spark, data_dir), tables.customer_master(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct customers per territory and channel, with exact line counts."""
    return reports.approx_distinct_customers(_enriched_values(spark, data_dir))


def brand_unit_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, volume and revenue per unit of volume per brand as stored."""
    return reports.brand_unit_revenue(_enriched_values(spark, data_dir))


def brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per brand as a percent of all enriched lines, with unit revenue, ranked by ascending share."""
    return reports.brand_share(_enriched_values(spark, data_dir))


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per product segment as a percent of all enriched lines, ranked by ascending share."""
    return reports.segment_share(_enriched_values(spark, data_dir))


def customer_month_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand-bearing enriched lines per customer and stored month (grain check)."""
    return reports.customer_month_lines(_values(spark, data_dir), tables.customer_master(spark, data_dir))


def revenue_volume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, net revenue and discount band per enriched line (scatter data)."""
    return reports.revenue_volume_points(_enriched(spark, data_dir))


def revenue_volume_grid(spark: SparkSession, data_dir: str, volume_width: float = 1, revenue_width: float = 100_000) -> DataFrame:
    """Number of scatter points per discount band and cell of volume and net revenue."""
    lines, customers = _values(spark, data_dir), tables.customer_master(spark, data_dir)
    return reports.revenue_volume_grid(lines, customers, volume_width, revenue_width)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by month, segment and territory with all subtotals, for the management report."""
    sales = reports.customer_sales(_values(spark, data_dir), tables.customer_master(spark, data_dir))
    return reports.sales_cube(_written(sales, "sales_cube", "customers"))


def brand_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, volume, revenue and buying customers per brand and valid month."""
    return reports.brand_month_trend(_enriched_values(spark, data_dir))


# --- feed monitoring --------------------------------------------------------------


def late_loaded_lines(spark: SparkSession, data_dir: str, late_after_months: int = 2) -> DataFrame:
    """Per load month: lines arriving late, the largest delay and the files carrying late lines."""
    return loads.late_loaded_lines(_clean(spark, data_dir), late_after_months)


def resent_lines_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: distinct lines, repeated rows and lines re-sent from an earlier file."""
    return loads.resent_lines_by_file(tables.invoice_lines(spark, data_dir), _clean(spark, data_dir))


# --- history ------------------------------------------------------------------


def prior_volume(spark: SparkSession, data_dir: str, target_brand: str = history.DEFAULT_TARGET) -> DataFrame:
    """Per target-brand line: volume of the customer's earlier target-brand lines."""
    return history.target_line_history(_clean(spark, data_dir), target_brand).select(
        "line_id", "customer_id", "month", "prior_volume"
    )


def prior_discount(spark: SparkSession, data_dir: str, target_brand: str = history.DEFAULT_TARGET) -> DataFrame:
    """Per target-brand line: the same-month history discount value in closed form."""
    return history.target_line_history(_clean(spark, data_dir), target_brand).select(
        "line_id", "customer_id", "month", "prior_discount"
    )


def history_join_fanout(spark: SparkSession, data_dir: str, target_brand: str = history.DEFAULT_TARGET) -> DataFrame:
    """Per customer-month: rows the two same-month history join-backs would produce."""
    return history.history_join_fanout(_clean(spark, data_dir), target_brand)


def model_table(spark: SparkSession, data_dir: str, target_brand: str = history.DEFAULT_TARGET) -> DataFrame:
    """One row per active customer-month and customer attributes, with same-month history and the label."""
    return history.model_table(_clean(spark, data_dir), tables.customer_master(spark, data_dir), target_brand)


def model_table_point_in_time(
    spark: SparkSession, data_dir: str, target_brand: str = history.DEFAULT_TARGET
) -> DataFrame:
    """The model table with history from strictly earlier months only."""
    return history.model_table(
        _values(spark, data_dir), tables.customer_master(spark, data_dir), target_brand, history="point_in_time"
    )


def history_leak_check(spark: SparkSession, data_dir: str, target_brand: str = history.DEFAULT_TARGET) -> DataFrame:
    """Rows and non-zero history counts per history definition and label, showing the same-month leak."""
    return history.history_leak_check(
        model_table(spark, data_dir, target_brand), model_table_point_in_time(spark, data_dir, target_brand)
    )


def base_table(
    spark: SparkSession, data_dir: str, target_brand: str = history.DEFAULT_TARGET, keep_order: bool = False
) -> DataFrame:
    """The line-level analytical base table with point-in-time history.  Only
    ``keep_order`` needs to read when and where each line landed."""
    clean = _clean(spark, data_dir) if keep_order else _values(spark, data_dir)
    enriched = enrich.enrich_lines(clean, tables.customer_master(spark, data_dir))
    return history.base_table(enriched, clean, target_brand, keep_order=keep_order)


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct territories, channels and brands of the base table in order of first appearance."""
    return history.dimension_values(base_table(spark, data_dir, keep_order=True))


def slice_history_points(
    spark: SparkSession,
    data_dir: str,
    territory: str = "Capital",
    channel: str = "Supermercado",
    brand: str = history.DEFAULT_TARGET,
) -> DataFrame:
    """History features and label of the base-table rows of one territory, channel and brand."""
    return history.slice_history_points(base_table(spark, data_dir), territory, channel, brand)


def slice_is_empty(
    spark: SparkSession,
    data_dir: str,
    territory: str | None = "Capital",
    channel: str | None = "Supermercado",
    brand: str | None = history.DEFAULT_TARGET,
) -> DataFrame:
    """Whether a territory, channel and brand slice of the base table has rows."""
    return history.slice_is_empty(base_table(spark, data_dir), territory, channel, brand)


# --- scores and evaluation -----------------------------------------------------


def scored_model_rows(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, target_brand: str = history.DEFAULT_TARGET
) -> DataFrame:
    """Point-in-time model rows scored with the model-free prior-volume score."""
    rows = model_table_point_in_time(spark, data_dir, target_brand)
    score = prior_volume_score("prior_volume")
    return rows.withColumn("score", score).withColumn("prediction", apply_threshold_col("score", threshold))


def apply_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Point-in-time model rows with the prior-volume score and the class it gives at a threshold."""
    return scored_model_rows(spark, data_dir, threshold).select(
        "customer_id", "month", "territory", "channel", "score", "prediction"
    )


def monthly_predicted_rate(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Mean predicted class per month over base-table rows, scored with the
    model-free prior-volume score."""
    base = base_table(spark, data_dir)
    predicted = base.withColumn("prediction", apply_threshold_col(prior_volume_score("prior_volume"), threshold))
    return predicted.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg("prediction").cast("double").alias("predicted_rate")
    )


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts of the thresholded prior-volume score."""
    return evaluate.confusion_counts(scored_model_rows(spark, data_dir, threshold))


def classification_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy and averages of the thresholded score."""
    return evaluate.classification_report(scored_model_rows(spark, data_dir, threshold))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class precision, recall and F1 of the score at eleven thresholds from 0 to 1."""
    return evaluate.threshold_sweep(scored_model_rows(spark, data_dir))


def threshold_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and classification reports of the score at 0.7, 0.8 and 0.9."""
    return evaluate.threshold_reports(scored_model_rows(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """False- and true-positive rates of the score at every distinct score, from the origin."""
    return evaluate.roc_curve(scored_model_rows(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the score."""
    return evaluate.roc_auc(scored_model_rows(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy and positive-class F1, recall and precision of the thresholded score."""
    return evaluate.binary_metrics(scored_model_rows(spark, data_dir, threshold))


def hard_label_auc(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Area under the ROC curve of the predicted classes (balanced accuracy)."""
    return evaluate.hard_label_auc(scored_model_rows(spark, data_dir, threshold))


def run_metrics_table(
    spark: SparkSession, data_dir: str, run_id: str | None = None, experiment: str = "propensity"
) -> DataFrame:
    """Append the five evaluation metrics of one run to the run table and
    return the appended rows.  A run id is generated when none is given; one that
    an earlier run has is rejected."""
    run_id = run_id or uuid.uuid4().hex
    path = storage.work_path(spark, "runs", "table")
    run_table.claim_run(spark, path, run_id)
    counts = evaluate.confusion_counts(scored_model_rows(spark, data_dir))
    metrics = evaluate.hard_label_auc_from_counts(evaluate.positive_metrics(counts))
    rows = run_table.metric_rows(metrics, experiment, run_id, RUN_METRICS)
    run_table.append_run(rows, path)
    return run_table.read_run(spark, path, run_id)


RUN_METRICS = ("accuracy", "f1", "recall", "precision", "auc")


# --- features -------------------------------------------------------------------


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 0, test_pct: int = 20) -> DataFrame:
    """Hash-based train/test assignment of every model-table row."""
    return features.with_split(model_table(spark, data_dir), seed, test_pct).select(
        "customer_id", "month", "territory", "channel", "is_test"
    )


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both history features of the model table scaled to [0, 1] over all rows."""
    rows = model_table(spark, data_dir)
    return features.fit_min_max(rows).transform(rows).select(
        *features.KEY_COLUMNS, "scaled_prior_discount", "scaled_prior_volume"
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territory and channel of each model-table row as indicator arrays over sorted levels."""
    rows = _checkpointed_model_table(spark, data_dir)
    pipeline = features.fit_feature_pipeline(rows)
    return features.one_hot_arrays(pipeline.transform(rows))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's feature vector per model-table row, slot names in the column metadata."""
    rows = _checkpointed_model_table(spark, data_dir)
    pipeline = features.fit_feature_pipeline(rows)
    return features.feature_arrays(pipeline.transform(rows), features.slot_names(pipeline))


def _checkpointed_model_table(
    spark: SparkSession, data_dir: str, target_brand: str = history.DEFAULT_TARGET, history_kind: str = "same_month"
) -> DataFrame:
    """The model table written once to the shared checkpoint folder, so that
    fitting and scoring passes read it instead of recomputing history."""
    lines = _clean(spark, data_dir) if history_kind == "same_month" else _values(spark, data_dir)
    rows = history.model_table(lines, tables.customer_master(spark, data_dir), target_brand, history=history_kind)
    storage.ensure_checkpoint_dir(spark)
    kept = rows.checkpoint(eager=True)
    dealt = features.spread(kept)
    return kept if dealt is kept else dealt.checkpoint(eager=True)


# --- logistic model -------------------------------------------------------------


def _logistic(spark: SparkSession, data_dir: str, seed: int = 0, test_pct: int = 20):
    rows = features.with_split(_checkpointed_model_table(spark, data_dir), seed, test_pct)
    pipeline = features.fit_feature_pipeline(rows)
    train = rows.where(~F.col("is_test"))
    return rows, models.fit_logistic(train, pipeline)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model on the training customer-months, save it with its
    preprocessing and return its named coefficients."""
    _, fit = _logistic(spark, data_dir)
    model_io.save_model(fit.model, storage.work_path(spark, "models", "logistic", storage.stable_key(data_dir)))
    return models.logistic_coefficients(spark, fit)


def coefficient_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named logistic coefficients ranked from largest to smallest."""
    _, fit = _logistic(spark, data_dir)
    return models.coefficient_ranking(models.logistic_coefficients(spark, fit))


def _logistic_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, fit = _logistic(spark, data_dir)
    return models.score(fit.model, rows.where(F.col("is_test"))).withColumn("score", F.col("probability"))


def logistic_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model on the training split and report held-out
    confusion counts, accuracy, class-1 precision, recall and F1, and AUC."""
    scored = _logistic_test_scores(spark, data_dir).withColumn("prediction", apply_threshold_col("score", 0.5))
    storage.ensure_checkpoint_dir(spark)
    scored = scored.checkpoint(eager=True)
    counts = evaluate.positive_metrics(evaluate.confusion_counts(scored))
    auc = evaluate.roc_auc(scored).withColumn("_one", F.lit(1))
    out = counts.withColumn("_one", F.lit(1)).join(auc, "_one")
    return out.select(
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).cast("bigint").alias("test_rows"),
        "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "auc",
    )


def logistic_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out precision, recall and F1 of the logistic model at eleven thresholds."""
    return evaluate.threshold_sweep(_logistic_test_scores(spark, data_dir))


# --- boosted model --------------------------------------------------------------


def _boosted_model_path(spark: SparkSession, data_dir: str, settings: models.BoostedSettings) -> str:
    data = storage.data_key(spark, f"{data_dir}/invoice_lines.parquet", f"{data_dir}/customer_master.parquet")
    return storage.work_path(spark, "models", "boosted", storage.stable_key(data_dir, data, settings))


def _boosted(
    spark: SparkSession, data_dir: str, settings: models.BoostedSettings = models.BoostedSettings(), refit: bool = False
):
    """The model table with its split, and the saved boosted pipeline.  With
    ``refit`` the model is fitted and saved again; otherwise the model saved
    for these very files is reloaded (fitted and saved on first use)."""
    rows = features.with_split(_checkpointed_model_table(spark, data_dir))

    def fit():
        return models.fit_boosted(rows.where(~F.col("is_test")), features.fit_min_max(rows), settings)

    path = _boosted_model_path(spark, data_dir, settings)
    if refit:
        model_io.save_model(fit(), path)
        return rows, model_io.load_model(path)
    return rows, model_io.load_or_fit(path, fit)


def _held_out_metrics(scored_test: DataFrame) -> DataFrame:
    counts = evaluate.positive_metrics(evaluate.confusion_counts(scored_test))
    return counts.select(
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).cast("bigint").alias("test_rows"),
        "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1",
    )


def boosted_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted model on the training split, save it with its
    preprocessing, write its feature importances and report held-out metrics
    of the saved model's classes."""
    rows, model = _boosted(spark, data_dir, refit=True)
    importance_path = storage.work_path(spark, "models", "boosted_importance", storage.stable_key(data_dir))
    models.feature_importance(spark, model).write.mode("overwrite").parquet(importance_path)
    return _held_out_metrics(models.score(model, rows.where(F.col("is_test"))))


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per boosting round of the saved boosted model: tree weight, depth and node count."""
    _, model = _boosted(spark, data_dir)
    return models.tree_summary(spark, model)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of the four inputs in the saved boosted model, scaled to 100 and ranked."""
    _, model = _boosted(spark, data_dir)
    return models.feature_importance(spark, model)


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability of every model-table row from the saved boosted model."""
    rows, model = _boosted(spark, data_dir)
    return models.score(model, rows).select(*features.KEY_COLUMNS, "probability")


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class of every model-table row from the saved boosted model."""
    rows, model = _boosted(spark, data_dir)
    return models.score(model, rows).select(*features.KEY_COLUMNS, "prediction")


def boosted_threshold_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out confusion counts and reports of the boosted model at 0.7, 0.8 and 0.9."""
    rows, model = _boosted(spark, data_dir)
    scored = models.score(model, rows.where(F.col("is_test"))).withColumn("score", F.col("probability"))
    return evaluate.threshold_reports(scored)


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all model-table rows with the model in memory, save it to a fresh
    folder, reload it, score again and count differences."""
    rows = features.with_split(_checkpointed_model_table(spark, data_dir))
    model = models.fit_boosted(rows.where(~F.col("is_test")), features.fit_min_max(rows), models.BoostedSettings())
    path = storage.run_path(spark, "models", "round_trip")
    model_io.save_model(model, path)
    reloaded = model_io.load_model(path)
    keys = list(features.KEY_COLUMNS)
    first = models.score(model, rows).select(*keys, F.col("probability").alias("p1"), F.col("prediction").alias("c1"))
    second = models.score(reloaded, rows).select(*keys, F.col("probability").alias("p2"), F.col("prediction").alias("c2"))
    both = first.join(second, keys, "full")
    differs = ~(F.col("p1").eqNullSafe(F.col("p2")) & F.col("c1").eqNullSafe(F.col("c2")))
    return both.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(differs).cast("bigint").alias("differing_rows"),
        F.coalesce(F.max(F.abs(F.col("p1") - F.col("p2"))), F.lit(0.0)).cast("double").alias("max_abs_diff"),
    )


def tracked_boosted_run(
    spark: SparkSession, data_dir: str, experiment: str = "propensity", settings: models.BoostedSettings = models.BoostedSettings()
) -> DataFrame:
    """One tracked training run: fit boosted trees on the training split, save
    the model under the run, append the run's parameters and held-out metrics
    to the run table, and return the appended rows."""
    run_id = uuid.uuid4().hex
    rows = features.with_split(_checkpointed_model_table(spark, data_dir))
    fitted = models.fit_boosted(rows.where(~F.col("is_test")), features.fit_min_max(rows), settings)
    model_path = storage.work_path(spark, "runs", "models", run_id)
    model_io.save_model(fitted, model_path)
    saved = model_io.load_model(model_path)
    counts = evaluate.positive_metrics(evaluate.confusion_counts(models.score(saved, rows.where(F.col("is_test")))))
    metrics = evaluate.hard_label_auc_from_counts(counts).withColumn("auc", F.coalesce(F.col("auc"), F.lit(0.0)))
    appended = run_table.param_rows(spark, settings.as_params(), experiment, run_id).unionByName(
        run_table.metric_rows(metrics, experiment, run_id, RUN_METRICS)
    )
    path = storage.work_path(spark, "runs", "table")
    run_table.append_run(appended, path)
    return run_table.read_run(spark, path, run_id)


def boosted_early_stopping(
    spark: SparkSession,
    data_dir: str,
    experiment: str = "early_stopping",
    settings: models.BoostedSettings = models.BoostedSettings(iterations=50, early_stopping_rounds=5),
) -> DataFrame:
    """Fit boosted trees on point-in-time history until validation rows show no
    more gain, save the model and its settings under a new run, and report the
    losses of every round."""
    run_id = uuid.uuid4().hex
    rows = features.with_split(_checkpointed_model_table(spark, data_dir, history_kind="point_in_time"))
    train = rows.where(~F.col("is_test"))
    fit = models.fit_stopping_early(train, features.fit_min_max(train), settings)
    model_io.save_model(fit.model, storage.work_path(spark, "runs", "models", run_id))
    params = run_table.param_rows(spark, settings.as_params(), experiment, run_id)
    run_table.append_run(params, storage.work_path(spark, "runs", "table"))
    return models.boosting_rounds(spark, fit)


PROPENSITY_SCHEMA = (
    "customer_id bigint, month date, territory string, channel string, prior_discount double, prior_volume double, label int, is_test boolean, probability double"
)


def _propensity_name(data_dir: str, target_brand: str) -> str:
    return f"customer-month-propensity-{storage.stable_key(data_dir, target_brand)}"


def _stored_scores(spark: SparkSession, scores: DataFrame) -> DataFrame:
    path = storage.run_path(spark, "propensity", "scores")
    scores.write.parquet(path)
    return spark.read.schema(scores.schema).parquet(path)


def customer_month_propensity(spark: SparkSession, data_dir: str, target_brand: str = history.DEFAULT_TARGET) -> DataFrame:
    """Chance that each customer buys the target brand in each month, judged by
    earlier months only, with territory and channel.

    Fits the logistic model on the training customer-months, saves it as the
    latest one for this data and brand, and writes the scores of all
    customer-months as a table.  Without customer-months there is no model and
    no score."""
    rows = features.with_split(_checkpointed_model_table(spark, data_dir, target_brand, "point_in_time"))
    train = rows.where(~F.col("is_test"))
    if train.isEmpty():
        return spark.createDataFrame([], PROPENSITY_SCHEMA)
    fit = models.fit_logistic(train, features.fit_feature_pipeline(train))
    model_io.save_named(spark, fit.model, _propensity_name(data_dir, target_brand))
    scores = models.score(fit.model, rows).select(
        *features.KEY_COLUMNS, *features.HISTORY_FEATURES, "label", "is_test", "probability"
    )
    return _stored_scores(spark, scores)


def next_month_propensity(spark: SparkSession, data_dir: str, target_brand: str = history.DEFAULT_TARGET) -> DataFrame:
    """Chance that each listed customer buys the target brand in the month after
    the latest sales, for planning ahead, written as a table.

    Scores with the model that ``customer_month_propensity`` saved last; only if
    it never ran for this data, it runs first."""
    name = _propensity_name(data_dir, target_brand)
    model = model_io.load_latest(spark, name)
    if model is None:
        customer_month_propensity(spark, data_dir, target_brand)
        model = model_io.load_latest(spark, name)
    inputs = history.next_month_inputs(_values(spark, data_dir), tables.customer_master(spark, data_dir), target_brand)
    if model is None:
        return inputs.withColumn("probability", F.lit(None).cast("double")).where("false")
    return _stored_scores(spark, models.score(model, inputs).select(*inputs.columns, "probability"))


def propensity_backtest(spark: SparkSession, data_dir: str, target_brand: str = history.DEFAULT_TARGET) -> DataFrame:
    """Year by year, how well the propensity model fitted on all earlier years
    predicts who buys the target brand."""
    return backtest.yearly_backtest(_checkpointed_model_table(spark, data_dir, target_brand, "point_in_time"))


def propensity_drift(spark: SparkSession, data_dir: str, target_brand: str = history.DEFAULT_TARGET) -> DataFrame:
    """Month by month over the latest year, how far the model's inputs and label
    have moved from earlier years, written as a table.  Above about 0.25 it is
    time to train again."""
    return _written(drift.monthly_drift(_checkpointed_model_table(spark, data_dir, target_brand, "point_in_time")), "propensity", "drift")


def propensity_search(
    spark: SparkSession,
    data_dir: str,
    experiment: str = "propensity_search",
    trials: int = 8,
    folds: int = 3,
    seed: int = 0,
    target_brand: str = history.DEFAULT_TARGET,
) -> DataFrame:
    """Try random settings of boosted trees by cross-validation and save the
    model of the best, fitted on all folds.

    Test rows take no part.  Every trial is a run of its own in the run table,
    and the model is saved under the run of the best one.  Without training
    rows nothing is tried."""
    rows = features.with_split(_checkpointed_model_table(spark, data_dir, target_brand, "point_in_time"))
    train = search.with_fold(rows.where(~F.col("is_test")), folds, seed)
    if train.isEmpty():
        return search.trial_rows(spark, [])
    tried = search.cross_validate(train, search.draw_settings(trials, seed))
    result, search_id = search.trial_rows(spark, tried), uuid.uuid4().hex
    best = search.best_trial(tried)
    cells = models.count_cells(train, features.fit_min_max(train))
    model = cells.whole(cells.fit(F.lit(True), tried[best].settings))
    model_io.save_model(model, storage.work_path(spark, "runs", "models", f"{search_id}-{best + 1}"))
    values = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(name).alias("name"), F.col(name).cast("double").alias("value")) for name, kind in SEARCH_VALUES.items()])
    runs = result.select(F.lit(experiment).alias("experiment"), F.concat(F.lit(f"{search_id}-"), "trial").alias("run_id"), F.explode(values).alias("v"))
    run_table.append_run(runs.select("experiment", "run_id", "v.*"), storage.work_path(spark, "runs", "table"))
    return result


SEARCH_VALUES = {"iterations": "param", "depth": "param", "learning_rate": "param", "validation_loss": "metric"}


def many_level_propensity(spark: SparkSession, data_dir: str, target_brand: str = history.DEFAULT_TARGET) -> DataFrame:
    """Chance that each customer buys the target brand in each month, learnt also
    from who the customer is, whatever the number of customers.

    Customer, territory and channel enter as their rates of purchase in earlier
    months.  The model is saved as the latest one for this data and brand, with
    the counts behind the rates beside it.  Without training rows there is no
    model and no score."""
    rows = features.with_split(_checkpointed_model_table(spark, data_dir, target_brand, "point_in_time"))
    rated = level_rates.with_earlier_rates(rows).checkpoint(eager=True)
    columns = [*features.KEY_COLUMNS, *features.HISTORY_FEATURES, "label", "is_test", *level_rates.RATES.values()]
    train = rated.where(~F.col("is_test"))
    if train.isEmpty():
        return train.select(*columns, F.lit(None).cast("double").alias("probability"))
    model = level_rates.fit_on_rates(train)
    path = model_io.save_named(spark, model, f"many-level-propensity-{storage.stable_key(data_dir, target_brand)}")
    level_rates.level_counts(rows).write.parquet(f"{path}-levels")
    return _stored_scores(spark, models.score(model, rated).select(*columns, "probability"))


def slice_monthly_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every (territory, channel, brand) slice of the base table: scale the
    history features over the slice, score with the saved boosted model and
    average the predicted class per month.  All slices are scored in one job."""
    _, model = _boosted(spark, data_dir)
    base = base_table(spark, data_dir).where(
        F.col("territory").isNotNull() & F.col("channel").isNotNull() & F.col("brand").isNotNull()
    )
    slices = ["territory", "channel", "brand"]
    scaled = features.scale_within_groups(base, slices)
    scored = models.score(model, scaled, models.scoring_stages(model))
    return scored.groupBy(*slices, "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg("prediction").cast("double").alias("predicted_rate")
    )


# --- profiling ------------------------------------------------------------------

INVOICE_NUMERIC = ("customer_id", "ym", "volume", "net_revenue", "discount")


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type, non-null count and row count of every column of the raw tables."""
    return profile.column_info(tables.invoice_lines(spark, data_dir), "invoice_lines").unionByName(
        profile.column_info(tables.customer_master(spark, data_dir), "customer_master")
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of the raw numeric columns."""
    return profile.describe_numeric(tables.invoice_lines(spark, data_dir), INVOICE_NUMERIC, "invoice_lines").unionByName(
        profile.describe_numeric(tables.customer_master(spark, data_dir), ["customer_id"], "customer_master")
    )


def describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and top values of text columns, moments and quartiles of numeric ones, of the model table."""
    rows = _checkpointed_model_table(spark, data_dir)
    return profile.describe_all(rows, ["territory", "channel"], ["prior_discount", "prior_volume", "label"])


def _profiled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = reports.with_ratio_and_bands(_values(spark, data_dir))
    return profile.profiled_table(enrich.enrich_lines(clean, tables.customer_master(spark, data_dir)))


def profiled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched clean lines with ratio and bands, written once below the shared
    checkpoint folder, by column, because profiles read them several times and
    only some columns at a time."""
    lines = _profiled_values(spark, data_dir)
    path = storage.run_path(spark, "profiled_lines")
    lines.write.parquet(path)
    return spark.read.schema(lines.schema).parquet(path)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, distinct, zero, negative, range, percentile and shape statistics per profiled column."""
    return profile.column_profile(profiled_lines(spark, data_dir))


def value_frequencies(spark: SparkSession, data_dir: str, top: int = 10, extremes: int = 5) -> DataFrame:
    """Most frequent values of every profiled column, and extreme values of numeric ones."""
    return profile.value_frequencies(profiled_lines(spark, data_dir), top=top, extremes=extremes)


def histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of every numeric profiled column."""
    return profile.histograms(profiled_lines(spark, data_dir), bins=bins)


def associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise association of the profiled columns (Pearson, Theil's U, correlation ratio)."""
    return profile.associations(profiled_lines(spark, data_dir))


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiled columns that are constant, unique, high-cardinality, missing, zero-heavy or skewed."""
    return profile.quality_alerts(profile.column_profile(profiled_lines(spark, data_dir)))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles and distinct counts of the numeric profiled columns."""
    return profile.approx_column_profile(_profiled_values(spark, data_dir))


# --- files --------------------------------------------------------------------


def ingest_sales_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every landed workbook once, write the sales rows and the
    quarantine of unreadable files as tables, and return the sales rows."""
    root = storage.work_path(spark, "ingest", storage.stable_key(data_dir))
    parsed = workbooks.parse_landed_files(tables.landed_files(spark, data_dir)).checkpoint(eager=True)
    workbooks.sales_rows(parsed).write.mode("overwrite").parquet(f"{root}/sales_rows")
    workbooks.quarantined_files(parsed).write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/sales_rows")


def load_verified_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales of landed workbooks that match their manifest pin into the
    stored clean sales table, and return those that ``invoice_lines`` lacks.

    Files that do not match, have no pin or cannot be read go to the quarantine
    table with their reason.  The clean table starts from ``invoice_lines`` and
    takes every sale once, so running the job again changes nothing."""
    root = storage.work_path(spark, "verified", storage.stable_key(data_dir))
    landed, lines = tables.landed_files(spark, data_dir), tables.invoice_lines(spark, data_dir)
    status = manifest.audit_landed_files(landed, tables.file_manifest(spark, data_dir)).select("path", "status")
    verified = landed.join(status.where("status = 'ok'"), "path", "left_semi")
    storage.ensure_checkpoint_dir(spark)
    parsed = workbooks.parse_landed_files(verified).checkpoint(eager=True)
    unverified = status.where("status in ('mismatch', 'unpinned')").select("path", F.col("status").alias("reason"))
    workbooks.quarantined_files(parsed).unionByName(unverified).write.mode("overwrite").parquet(f"{root}/quarantine")
    sales = workbooks.landed_sales(workbooks.sales_rows(parsed), landed)
    new = cleaning.unknown_sales(cleaning.clean_lines(sales), nan_to_null(lines))
    path = storage.run_path(spark, "verified", "new_sales")
    new.write.parquet(path)
    new = spark.read.schema(new.schema).parquet(path)
    clean_sales = f"{root}/clean_sales"
    started = sales_table.version(spark, clean_sales) > 0
    sales_table.merge_sales(new if started else lines.unionByName(new), clean_sales)
    return new.drop("line_id")


def audit_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every landed or pinned path against the manifest, written as a table."""
    audit = manifest.audit_landed_files(tables.landed_files(spark, data_dir), tables.file_manifest(spark, data_dir))
    path = storage.work_path(spark, "audit", storage.stable_key(data_dir))
    audit.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def validate_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every landed line, write valid lines to the clean table and
    failing ones with their reason to the quarantine, and return the verdicts."""
    root = storage.work_path(spark, "validated", storage.stable_key(data_dir))
    validated = cleaning.validate_sales_lines(tables.invoice_lines(spark, data_dir)).checkpoint(eager=True)
    validated.where(F.col("valid")).drop("valid", "reason").write.mode("overwrite").parquet(f"{root}/clean")
    validated.where(~F.col("valid")).drop("valid").write.mode("overwrite").parquet(f"{root}/quarantine")
    return cleaning.validation_verdicts(validated)


def base_table_export(spark: SparkSession, data_dir: str, target_brand: str = history.DEFAULT_TARGET) -> DataFrame:
    """Write the base table as a folder of CSV files with a header and return
    the exported rows as read back from that folder."""
    path = _base_table_csv_path(spark, data_dir, target_brand)
    csv_files.write_csv(base_table(spark, data_dir, target_brand), path)
    return csv_files.read_base_table_csv(spark, path)


def _base_table_csv_path(spark: SparkSession, data_dir: str, target_brand: str = history.DEFAULT_TARGET) -> str:
    return storage.work_path(spark, "exports", "base_table", storage.stable_key(data_dir, target_brand))


def read_abt_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the base table built from ``data_dir`` and load it back with the
    declared schema."""
    path = _base_table_csv_path(spark, data_dir)
    csv_files.write_csv(base_table(spark, data_dir), path)
    return csv_files.read_base_table_csv(spark, path)
