"""Customers grouped by how recently, how often and for how much they buy."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.months import valid_month

INPUTS = ("recency_months", "active_months", "revenue")


def buying_habits(lines: DataFrame) -> DataFrame:
    """Per customer with a valid month: months since the latest purchase, counted
    from the latest month of all, number of months with purchases, and revenue."""
    dated = lines.where(F.col("customer_id").isNotNull() & valid_month("ym").isNotNull())
    number = F.floor(F.col("ym") / 100) * 12 + F.col("ym") % 100
    months = dated.groupBy("customer_id", number.alias("number")).agg(F.sum("net_revenue").alias("revenue"))
    latest = dated.agg(F.max(number)).first()[0]
    return months.groupBy("customer_id").agg(
        (F.lit(latest) - F.max("number")).cast("int").alias("recency_months"),
        F.count("*").alias("active_months"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def fit_groups(habits: DataFrame, groups: int = 5) -> PipelineModel:
    """K-means on the logarithms of the three habits, each scaled to mean 0 and
    deviation 1.  Negative revenue counts as none."""
    logs = ", ".join(f"ln(1 + greatest({c}, 0)) AS log_{c}" for c in INPUTS)
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {logs} FROM __THIS__"),
            VectorAssembler(inputCols=[f"log_{c}" for c in INPUTS], outputCol="logs"),
            StandardScaler(inputCol="logs", outputCol="scaled", withMean=True),
            KMeans(featuresCol="scaled", predictionCol="cluster", k=groups, maxIter=200, tol=1e-6, seed=0),
        ]
    ).fit(habits)


def group_means(assigned: DataFrame) -> DataFrame:
    """One row per cluster: its number by falling mean revenue, size and mean habits."""
    means = assigned.groupBy("cluster").agg(F.count("*").alias("customers"), *[F.avg(c).alias(f"mean_{c}") for c in INPUTS])
    place = F.row_number().over(Window.orderBy(F.desc("mean_revenue"), "cluster"))
    return means.withColumn("customer_group", place.cast("int"))
