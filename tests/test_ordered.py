"""Range-split and chunked running sums equal a single window exactly."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salescope.operators.ordered import chunked_exclusive_sums, ranged_running_sums


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(3)
    rows = [(g, float(v), rng.randint(1, 5)) for g in range(3) for v in rng.sample(range(100000), 3000)]
    return spark.createDataFrame(rows, "g int, v double, w int")


@pytest.mark.parametrize("options", [{}, {"ranges": 7}, {"ranges": 180}])
@pytest.mark.parametrize("descending", [False, True])
def test_ranged_running_sums(values, options, descending):
    order = F.col("v").desc() if descending else F.col("v").asc()
    want = values.withColumn(
        "ref", F.sum("w").over(Window.partitionBy("g").orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    )
    got = ranged_running_sums(values, "v", {"cum": "w"}, partition_cols=["g"], descending=descending, **options)
    assert got.count() == values.count()
    assert got.join(want, ["g", "v"]).where(F.col("cum") != F.col("ref")).count() == 0


def test_chunked_exclusive_sums(values):
    df = values.withColumn("chunk", F.floor(F.col("v") / 997))
    want = df.withColumn(
        "ref",
        F.coalesce(F.sum("w").over(Window.partitionBy("g").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    got = chunked_exclusive_sums(df, ["g"], ["chunk"], ["v"], {"before": "w"})
    assert got.join(want, ["g", "v"]).where(F.col("before") != F.col("ref")).count() == 0
