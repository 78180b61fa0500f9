"""Rates of categories with many levels, and the model that learns from them."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from salescope.operators import level_rates, models
from salescope.plans import jobs


def plain_rate(rows, row, column):
    earlier = [r for r in rows if r["month"] < row["month"] and r[column] == row[column] and not r["is_test"]]
    return (sum(r["label"] for r in earlier) + 0.5) / (len(earlier) + 1)


def auc(rows):
    ones, zeros = ([r["probability"] for r in rows if r["is_test"] and r["label"] == k] for k in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros))


def test_job_rates_match_their_definition(spark, sf0001):
    rows = jobs.many_level_propensity(spark, sf0001).collect()
    expected = jobs.model_table_point_in_time(spark, sf0001)
    assert len(rows) == expected.count()
    for row in random.Random(1).sample(rows, 300):
        for column, rate in level_rates.RATES.items():
            assert row[rate] == pytest.approx(plain_rate(rows, row, column), abs=1e-12)
    assert all(0 <= r["probability"] <= 1 for r in rows)
    assert auc(rows) > 0.7


def test_ten_thousand_levels_are_learnt_without_their_own_labels(spark):
    """Made-up customers: each buys in nine of ten months or in one of ten."""
    rng = random.Random(2)
    months = [dt.date(2023, m, 1) for m in range(1, 9)]
    rows = []
    for customer in range(10_000):
        chance = rng.choice((0.1, 0.9))
        for month in months:
            rows.append((customer, month, rng.choice(("N", None)), "c", 0.0, 0.0, int(rng.random() < chance), rng.random() < 0.2))
    schema = "customer_id long, month date, territory string, channel string, prior_discount double, prior_volume double, label int, is_test boolean"
    table = spark.createDataFrame(rows, schema).repartition(8)
    rated = level_rates.with_earlier_rates(table).cache()
    assert rated.count() == len(rows)
    model = level_rates.fit_on_rates(rated.where("not is_test"))
    scored = models.score(model, rated.where("is_test and month >= '2023-07-01'")).select("is_test", "label", "probability")
    assert auc(scored.orderBy(F.rand(3)).limit(2000).collect()) > 0.8
    # The last month's labels reach no rate at all.
    flipped = table.withColumn("label", F.when(F.col("month") == months[-1], 1 - F.col("label")).otherwise(F.col("label")))
    keys = ["customer_id", "month", *level_rates.RATES.values()]
    assert rated.select(keys).exceptAll(level_rates.with_earlier_rates(flipped).select(keys)).isEmpty()
    # Labels say nothing where they are drawn without regard to the customer.
    noise = level_rates.with_earlier_rates(table.withColumn("label", (F.rand(4) < 0.5).cast("int"))).cache()
    scored = models.score(level_rates.fit_on_rates(noise.where("not is_test")), noise.where("is_test"))
    assert abs(auc(scored.select("is_test", "label", "probability").limit(3000).collect()) - 0.5) < 0.05
