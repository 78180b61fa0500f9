"""How well a propensity model fitted on earlier years foresees the next one.

One logistic model per year is fitted, all of them in the same passes over the
rows: a row takes part in the models of all later years, and a pass sums up the
gradient and Hessian of every model by level pair.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.operators import features as feat
from salescope.operators.models import Point, assemble, minimise, newton_terms
from salescope.operators.ordered import ranged_running_sums

BACKTEST_SCHEMA = "year int, train_rows bigint, test_rows bigint, buyers bigint, predicted_rate double, auc double"


def _constants(values: np.ndarray) -> Column:
    """A vector or matrix as a constant (nested) array."""
    return F.array(*[F.lit(float(v)) if np.ndim(v) == 0 else _constants(v) for v in values])


def _of_model(values: np.ndarray, *index: str) -> Column:
    """The row's entry of a table by model and, if given, by level; 0 for an unknown level."""
    found = F.get(_constants(values), F.col("m"))
    for column in index:
        found = F.get(found, F.col(column))
    return F.coalesce(found, F.lit(0.0))


def _scored(rows: DataFrame, weights: np.ndarray, n_t: int, n_c: int) -> DataFrame:
    """Add the score z and the probability p under the row's model ``m``."""
    z = F.col("x0") * _of_model(weights[:, 0]) + F.col("x1") * _of_model(weights[:, 1]) + _of_model(weights[:, -1])
    if n_t:
        z = z + _of_model(weights[:, 2 : 2 + n_t], "ti")
    if n_c:
        z = z + _of_model(weights[:, 2 + n_t : -1], "ci")
    return rows.withColumn("z", z).withColumn("p", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("z"))))


def yearly_backtest(rows: DataFrame, l2: float = 1.0) -> DataFrame:
    """For every calendar year of a point-in-time model table but the first: how
    the model fitted on all earlier years scores that year's rows.

    History is scaled by the extremes of the training rows.  A territory or
    channel that they lack has weight 0, as nothing but the penalty acts on it.
    Where all training labels are equal there is no model, and rate and AUC are
    null.  ``rows`` is read several times, so it should be stored."""
    spark = rows.sparkSession
    dated = rows.withColumn("year", F.year("month"))
    first, second = feat.HISTORY_FEATURES
    # One row per calendar year, and the few territories and channels.
    totals = dated.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("buyers"), *[f(c).alias(f"{name}_{c}") for c in (first, second) for name, f in (("lo", F.min), ("hi", F.max))]
    )
    years = totals.orderBy("year").collect()
    territories, channels = ([r[0] for r in rows.select(c).distinct().orderBy(c).collect()] for c in feat.CATEGORY_FEATURES)
    if len(years) < 2:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    n_t, n_c, count = len(territories), len(channels), len(years)
    # Model m is fitted on the years before the m-th and judged by that one; model 0 stays empty.
    low, span = np.zeros((count, 2)), np.ones((count, 2))
    for m in range(1, count):
        for k, c in enumerate((first, second)):
            low[m, k] = min(r[f"lo_{c}"] for r in years[:m])
            span[m, k] = max(r[f"hi_{c}"] for r in years[:m]) - low[m, k]
    train_rows = [sum(r["n"] for r in years[:m]) for m in range(count)]
    train_buyers = [sum(r["buyers"] for r in years[:m]) for m in range(count)]
    fitted = [m for m in range(1, count) if 0 < train_buyers[m] < train_rows[m]]

    def index(values: list[str], column: str) -> Column:
        return (F.array_position(F.array(*map(F.lit, values)), F.col(column)) - 1).cast("int")

    # Equal inputs are counted once: most customers have no history yet.
    inputs = dated.groupBy(
        (F.array_position(F.array(*[F.lit(r["year"]) for r in years]), F.col("year")) - 1).cast("int").alias("y_index"),
        index(territories, "territory").alias("ti"),
        index(channels, "channel").alias("ci"),
        F.col(first).alias("raw0"),
        F.col(second).alias("raw1"),
        F.col("label").cast("double").alias("y"),
    ).agg(F.count(F.lit(1)).cast("double").alias("n"))
    inputs = inputs.repartition(spark.sparkContext.defaultParallelism).checkpoint(eager=True)

    def scaled(cases: DataFrame) -> DataFrame:
        for k in (0, 1):
            width = _of_model(span[:, k])
            cases = cases.withColumn(f"x{k}", F.when(width > 0, (F.col(f"raw{k}") - _of_model(low[:, k])) / width).otherwise(0.0))
        return cases

    def evaluate(weights: dict[int, np.ndarray]) -> dict[int, Point]:
        table = np.zeros((count, 3 + n_t + n_c))
        for m, w in weights.items():
            table[m] = w
        later = F.filter(F.array(*map(F.lit, weights)), lambda m: m > F.col("y_index"))
        cases = scaled(inputs.withColumn("m", F.explode(later)))
        sums = [F.sum(term * F.col("n")).alias(f"m{i}") for i, term in enumerate(newton_terms())]
        found = _scored(cases, table, n_t, n_c).groupBy("m", "ti", "ci").agg(*sums).collect()
        return {m: assemble([r for r in found if r["m"] == m], w, n_t, n_c, l2) for m, w in weights.items()}

    table = np.zeros((count, 3 + n_t + n_c))
    for m, (w, _) in minimise(evaluate, fitted, 3 + n_t + n_c).items():
        table[m] = w
    tested = _scored(scaled(inputs.withColumn("m", F.col("y_index")).where(F.col("m").isin(fitted))), table, n_t, n_c)
    scores = tested.groupBy("m", "p").agg(F.sum(F.col("n") * F.col("y")).alias("pos"), F.sum(F.col("n") * (1 - F.col("y"))).alias("neg"))
    running = ranged_running_sums(scores, "p", {"above": "pos"}, descending=True, inclusive=True, partition_cols=["m"])
    pairs = F.sum(F.col("neg") * (F.col("above") - F.col("pos") / 2))
    rates = running.groupBy("m").agg(
        (F.sum(F.col("p") * (F.col("pos") + F.col("neg"))) / F.sum(F.col("pos") + F.col("neg"))).alias("predicted_rate"),
        F.try_divide(pairs, F.sum("pos") * F.sum("neg")).alias("auc"),
    )
    known = [(m, r["year"], train_rows[m], r["n"], r["buyers"]) for m, r in enumerate(years) if m]
    known = spark.createDataFrame(known, "m int, year int, train_rows bigint, test_rows bigint, buyers bigint")
    return known.join(rates, "m", "left").select("year", "train_rows", "test_rows", "buyers", "predicted_rate", "auc")
