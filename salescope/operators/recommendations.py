"""Brands to offer next, from what customers bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_baskets(lines: DataFrame) -> DataFrame:
    """customer_id and basket: the sorted distinct brands a customer ever bought.
    Lines without a customer or brand say nothing."""
    bought = lines.where("customer_id is not null and brand is not null").select("customer_id", "brand").distinct()
    return bought.groupBy("customer_id").agg(F.array_sort(F.collect_set("brand")).alias("basket"))


def brand_similarities(kinds: DataFrame) -> DataFrame:
    """Similarity of every two brands that share customers: their common
    customers, divided by the root of the product of both brands' customers."""
    items = kinds.select("customers", "basket", F.explode("basket").alias("brand"))
    sizes = items.groupBy("brand").agg(F.sum("customers").alias("size"))
    both = items.select("customers", "brand", F.explode("basket").alias("other")).where("brand != other")
    common = both.groupBy("brand", "other").agg(F.sum("customers").alias("common"))
    sized = common.join(sizes, "brand").join(sizes.toDF("other", "other_size"), "other")
    product = F.col("size").cast("double") * F.col("other_size")
    return sized.select("brand", "other", (F.col("common") / F.sqrt(product)).alias("similarity"))


def recommend_brands(baskets: DataFrame, top: int = 3) -> DataFrame:
    """Per customer the ``top`` brands not yet bought with the highest summed
    similarity to those bought: customer_id, rank, brand, score.  Ties go to the
    first brand by code point; a customer whom no brand suits has no row.

    Many customers share a basket, so brands are compared and scored once per
    distinct basket, whose size the list of brands bounds."""
    kinds = baskets.groupBy("basket").agg(F.count("*").alias("customers"))
    near = brand_similarities(kinds)
    pairs = kinds.select("basket", F.explode("basket").alias("brand")).join(near, "brand")
    new = pairs.where(~F.array_contains("basket", F.col("other")))
    scores = new.groupBy("basket", F.col("other").alias("brand")).agg(F.round(F.sum("similarity"), 9).alias("score")).where("score > 0")
    rank = F.row_number().over(Window.partitionBy("basket").orderBy(F.desc("score"), "brand"))
    best = scores.withColumn("rank", rank).where(F.col("rank") <= top)
    return baskets.join(best, "basket").select("customer_id", "rank", "brand", "score")
