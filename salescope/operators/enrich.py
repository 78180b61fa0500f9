"""Joining sales lines to the customer sheet, and what that join reveals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.cleaning import CUSTOMER_COLUMNS, dedupe_customers

CUSTOMER_ATTRIBUTES = tuple(c for c in CUSTOMER_COLUMNS if c != "customer_id")


def enrich_lines(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join of clean lines to the distinct customer rows on customer_id.

    A customer with k differing rows repeats each of its lines k times; a line
    with no customer row (null or unknown key) keeps null attributes and
    ``matched = false``.  The physical join is left to Spark: adaptive
    execution broadcasts the customer side when its measured size is small and
    otherwise sort-merges, splitting the partition of a dominant key account.
    """
    cust = dedupe_customers(customers).select(
        F.col("customer_id").alias("_c_customer_id"), *[F.col(c) for c in CUSTOMER_ATTRIBUTES]
    )
    joined = clean.join(cust, clean["customer_id"] == cust["_c_customer_id"], "left")
    return joined.withColumn("matched", F.col("_c_customer_id").isNotNull()).drop("_c_customer_id")


def enrich_sales(enriched: DataFrame) -> DataFrame:
    return enriched.select("line_id", "customer_id", "matched", *CUSTOMER_ATTRIBUTES)


def customer_key_conflicts(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose sheet holds two or more differing rows, with the number
    of their clean sales lines that the join would repeat."""
    rows = dedupe_customers(customers)
    conflicts = (
        rows.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("territory").alias("territories"),
            F.count_distinct("channel").alias("channels"),
        )
        .where(F.col("distinct_rows") >= 2)
    )
    lines = clean.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return conflicts.join(lines, "customer_id", "left").select(
        "customer_id",
        F.col("distinct_rows").cast("bigint"),
        F.col("territories").cast("bigint"),
        F.col("channels").cast("bigint"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def unmatched_sales_lines(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Two rows summarising clean lines that find no customer: null keys and
    codes missing from the sheet.  Both rows are always present."""
    known = customers.select(F.col("customer_id").alias("_known")).distinct()
    tagged = clean.join(known, clean["customer_id"] == known["_known"], "left")
    null_key = F.col("customer_id").isNull()
    unknown = F.col("customer_id").isNotNull() & F.col("_known").isNull()
    summary = tagged.agg(
        F.count_if(null_key).alias("null_lines"),
        F.coalesce(F.sum(F.when(null_key, F.col("net_revenue"))), F.lit(0.0)).alias("null_revenue"),
        F.count_if(unknown).alias("unknown_lines"),
        F.count_distinct(F.when(unknown, F.col("customer_id"))).alias("unknown_customers"),
        F.coalesce(F.sum(F.when(unknown, F.col("net_revenue"))), F.lit(0.0)).alias("unknown_revenue"),
    )
    return summary.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("null_customer_id").alias("reason"),
                    F.col("null_lines").cast("bigint").alias("lines"),
                    F.lit(0).cast("bigint").alias("customers"),
                    F.col("null_revenue").cast("double").alias("net_revenue_sum"),
                ),
                F.struct(
                    F.lit("unknown_customer_id").alias("reason"),
                    F.col("unknown_lines").cast("bigint").alias("lines"),
                    F.col("unknown_customers").cast("bigint").alias("customers"),
                    F.col("unknown_revenue").cast("double").alias("net_revenue_sum"),
                ),
            )
        )
    )
