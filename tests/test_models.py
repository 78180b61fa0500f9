"""Model fitting: exact logistic minimiser, boosted trees on a planted
signal, saved pipelines scoring identically."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from salescope.operators import cleaning, features, history, models
from salescope.plans import jobs
from salescope.sources import models as model_io
from salescope.sources import storage, tables


@pytest.fixture(scope="module")
def model_rows(spark, sf0001):
    clean = cleaning.clean_lines(tables.invoice_lines(spark, sf0001))
    rows = history.model_table(clean, tables.customer_master(spark, sf0001))
    return features.with_split(rows).checkpoint(eager=True)


def newton_logistic(X: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact minimiser of sum log-loss + |w|^2 / 2 (intercept unpenalised)."""
    n, d = X.shape
    Xa = np.hstack([X, np.ones((n, 1))])
    w = np.zeros(d + 1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-(Xa @ w)))
        g = Xa.T @ (p - y)
        g[:d] += w[:d]
        H = (Xa * (p * (1 - p))[:, None]).T @ Xa
        H[np.arange(d), np.arange(d)] += 1
        step = np.linalg.solve(H, g)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_logistic_matches_exact_minimiser(spark, model_rows):
    pipeline = features.fit_feature_pipeline(model_rows)
    train = model_rows.where(~F.col("is_test"))
    fit = models.fit_logistic(train, pipeline)
    data = pipeline.transform(train).select(vector_to_array("features").alias("f"), "label").toPandas()
    exact = newton_logistic(np.array(data.f.tolist()), data.label.to_numpy(dtype=float))
    coef = models.logistic_coefficients(spark, fit).toPandas()
    fitted = np.append(coef.coefficient.to_numpy()[:-1], coef.coefficient.to_numpy()[-1])
    err = np.abs(fitted - exact)
    assert np.all((err <= 1e-6) | (err <= 1e-4 * np.abs(exact)))
    assert list(coef.feature[:2]) == ["prior_discount", "prior_volume"]
    assert coef.feature.iloc[-1] == "intercept"
    assert len(coef) == len(features.slot_names(pipeline)) + 1
    # The saved scoring stage reproduces sigmoid(b + w.x) from the raw rows.
    scored = models.score(fit.model, train).select("probability", vector_to_array("features").alias("f")).toPandas()
    X = np.array(scored.f.tolist())
    direct = 1 / (1 + np.exp(-(X @ np.array(fit.weights) + fit.intercept)))
    assert np.allclose(scored.probability.to_numpy(), direct, rtol=1e-12, atol=1e-15)


def planted(spark, n: int = 600):
    """Made-up customer-months whose label is decided by prior volume."""
    rng = random.Random(7)
    territories = ["Norte", "Sur", "Centro"]
    channels = ["Bar", "Tienda"]
    rows = []
    for i in range(n):
        volume = rng.uniform(0, 100)
        rows.append((i, territories[i % 3], channels[i % 2], rng.uniform(0, 50), volume, int(volume > 40)))
    return spark.createDataFrame(
        rows, "customer_id bigint, territory string, channel string, prior_discount double, prior_volume double, label int"
    ).withColumn("month", F.to_date(F.lit("2023-01-01")))


def test_boosted_learns_planted_signal_and_round_trips(spark):
    rows = planted(spark)
    settings = models.BoostedSettings(iterations=8, depth=3)
    model = models.fit_boosted(rows, features.fit_min_max(rows), settings)
    scored = models.score(model, rows)
    accuracy = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert accuracy > 0.95
    agree = scored.where((F.col("probability") > 0.5).cast("int") != F.col("prediction")).count()
    assert agree == 0
    importance = models.feature_importance(spark, model).toPandas()
    assert importance.importance.sum() == pytest.approx(100.0, abs=1e-6)
    assert importance.sort_values("position").feature.iloc[0] == "prior_volume"
    path = storage.run_path(spark, "test_models")
    model_io.save_model(model, path)
    again = models.score(model_io.load_model(path), rows)
    diff = scored.alias("a").join(again.alias("b"), ["customer_id"]).where(
        (F.col("a.probability") != F.col("b.probability")) | (F.col("a.prediction") != F.col("b.prediction"))
    )
    assert diff.count() == 0


def test_best_round_is_the_first_lowest_and_fitting_ends_after_patience():
    assert models.best_round([0.5, 0.4, 0.4, 0.6, 0.1], 2) == (2, 4)
    assert models.best_round([0.5, 0.4, 0.3], 2) == (3, 3)
    assert models.best_round([0.5], 3) == (1, 1)


def test_early_stopping_keeps_the_best_rounds_only(spark):
    """Labels made up at random hold nothing to learn, so few rounds help."""
    rng = random.Random(3)
    labels = spark.createDataFrame([(i, rng.randint(0, 1)) for i in range(600)], "customer_id bigint, label int")
    rows = planted(spark).drop("label").join(labels, "customer_id").checkpoint(eager=True)
    settings = models.BoostedSettings(iterations=12, depth=3, early_stopping_rounds=3)
    fit = models.fit_stopping_early(rows, features.fit_min_max(rows), settings)
    assert len(fit.validation_losses) == fit.best + 3 < 12
    assert len(fit.model.stages[-1].trees) == fit.best
    held = features.with_split(rows, seed=1).where("is_test")
    truth = F.when(F.col("label") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    loss = models.score(fit.model, held).agg(F.avg(-F.log(truth))).first()[0]
    assert loss == pytest.approx(fit.validation_losses[fit.best - 1], rel=1e-9)
    assert len(models.fit_boosted(rows, features.fit_min_max(rows), settings).stages[-1].trees) == fit.best


def test_propensity_ranks_buyers_first(spark, sf001):
    scores = jobs.customer_month_propensity(spark, sf001)
    held = scores.where("is_test").select("label", "probability").toPandas()
    ranks = held.probability.rank()
    buyers = held.label == 1
    pairs = buyers.sum() * (~buyers).sum()
    assert (ranks[buyers].sum() - buyers.sum() * (buyers.sum() + 1) / 2) / pairs > 0.6
    inputs = ["prior_discount", "prior_volume", "territory", "channel"]
    assert scores.groupBy(*inputs).agg(F.count_distinct("probability").alias("n")).where("n > 1").isEmpty()


def test_unseen_levels_encode_as_zeros(spark):
    rows = planted(spark, 60)
    pipeline = features.fit_feature_pipeline(rows)
    unseen = rows.limit(1).withColumn("territory", F.lit("Nowhere"))
    vec = features.one_hot_arrays(pipeline.transform(unseen)).first()["territory_onehot"]
    assert vec == [0, 0, 0]


def test_min_max_scaler_constant_column_is_zero(spark):
    rows = planted(spark, 20).withColumn("prior_discount", F.lit(5.0))
    scaled = features.fit_min_max(rows).transform(rows)
    assert {r[0] for r in scaled.select("scaled_prior_discount").collect()} == {0.0}
    values = [r[0] for r in scaled.select("scaled_prior_volume").collect()]
    assert min(values) == 0.0 and max(values) == 1.0


def test_scale_within_groups(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 3.0), ("a", 3.0, 3.0), ("b", 10.0, 0.0), ("b", 20.0, 1.0)],
        "g string, prior_discount double, prior_volume double",
    )
    out = {(r["g"], r["prior_discount"]): r for r in features.scale_within_groups(df, ["g"]).collect()}
    assert out[("a", 1.0)]["scaled_prior_discount"] == 0.0 and out[("a", 3.0)]["scaled_prior_discount"] == 1.0
    assert out[("a", 1.0)]["scaled_prior_volume"] == 0.0
    assert out[("b", 20.0)]["scaled_prior_volume"] == 1.0


def test_split_is_stable_and_near_twenty_percent(spark, model_rows):
    share = model_rows.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert 0.15 < share < 0.25
    again = features.with_split(model_rows.drop("is_test").repartition(3))
    a = {(r[0], r[1]): r[2] for r in model_rows.select("customer_id", "month", "is_test").collect()}
    b = {(r[0], r[1]): r[2] for r in again.select("customer_id", "month", "is_test").collect()}
    assert a == b


def test_split_hash_matches_definition(spark):
    import hashlib

    df = spark.createDataFrame([(100000012, "2021-03-01")], "customer_id bigint, d string").withColumn(
        "month", F.to_date("d")
    )
    got = df.select(features.split_hash(0)).first()[0]
    assert got == int(hashlib.md5(b"0|100000012|2021-03-01").hexdigest()[:8], 16)


def test_large_stored_tables_keep_their_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    partitions = [features.spread(spark.range(1000, numPartitions=n)).rdd.getNumPartitions() for n in (1, cores, 5 * cores)]
    assert partitions == [cores, cores, 5 * cores]
