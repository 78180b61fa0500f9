"""Categories with any number of levels as model inputs.

A level, such as one customer, enters the model as the share of its earlier
rows that carry label 1.  Only training rows of strictly earlier months count, so
neither a row's own label nor a test label ever reaches an input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.operators.features import HISTORY_FEATURES

RATES = {"customer_id": "customer_rate", "territory": "territory_rate", "channel": "channel_rate"}


def training_counts() -> list[Column]:
    """Training rows, and those of them with label 1."""
    return [F.count_if(~F.col("is_test")).alias("rows"), F.count_if(~F.col("is_test") & (F.col("label") == 1)).alias("buyers")]


def with_earlier_rates(rows: DataFrame, rates: dict[str, str] = RATES) -> DataFrame:
    """Add the rate of each category in ``rates``: (buyers + 0.5) / (rows + 1)
    over the training rows of strictly earlier months with the same value.
    Null is a value of its own; a value without earlier rows has rate 0.5.

    Rows are first counted per value and month, so a value that most rows share
    costs no more than the number of its months."""
    for category, rate in rates.items():
        earlier = Window.partitionBy("value").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
        counts = rows.groupBy(F.col(category).alias("value"), F.col("month").alias("at")).agg(*training_counts())
        before, bought = (F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("rows", "buyers"))
        by_month = counts.select("value", "at", ((bought + 0.5) / (before + 1)).alias(rate))
        same = F.col(category).eqNullSafe(F.col("value")) & F.col("month").eqNullSafe(F.col("at"))
        rows = rows.join(by_month, same).drop("value", "at")
    return rows


def level_counts(rows: DataFrame, rates: dict[str, str] = RATES) -> DataFrame:
    """Training rows and buyers per category and value: what the rates of rows
    after the last month are made of."""
    parts = [
        rows.groupBy(F.lit(category).alias("category"), F.col(category).cast("string").alias("value")).agg(*training_counts())
        for category in rates
    ]
    return reduce(DataFrame.unionByName, parts)


def fit_on_rates(train: DataFrame, rates: dict[str, str] = RATES, rounds: int = 10, depth: int = 4) -> PipelineModel:
    """Boosted trees on the rates and the history features."""
    inputs = VectorAssembler(inputCols=[*rates.values(), *HISTORY_FEATURES], outputCol="inputs")
    trees = GBTClassifier(featuresCol="inputs", labelCol="label", maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=0)
    return Pipeline(stages=[inputs, trees]).fit(train)
