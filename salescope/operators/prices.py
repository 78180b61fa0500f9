"""Unusual unit prices, and how volume answers to discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.ratios import discount_ratio
from salescope.operators.ordered import exact_quantiles


def unit_prices(lines: DataFrame) -> DataFrame:
    """Price per unit before discount of every line with a brand, a discount, a
    positive volume and no negative revenue."""
    price = (F.col("net_revenue") + F.abs("discount")) / F.col("volume")
    priced = lines.where("brand is not null and volume > 0 and net_revenue >= 0 and discount is not null")
    return priced.select("line_id", "source_file", "source_row", "customer_id", "brand", price.alias("unit_price"))


def far_from_usual(prices: DataFrame, factor: float = 5.0) -> DataFrame:
    """Lines priced at more than ``factor`` times, or less than one ``factor``-th
    of, the median price of their brand."""
    usual = exact_quantiles(prices, "brand", "unit_price", [0.5], ["usual_price"])
    far = (F.col("unit_price") > factor * F.col("usual_price")) | (F.col("unit_price") < F.col("usual_price") / factor)
    return prices.join(usual, "brand").where(far).select(*prices.columns, "usual_price")


def discount_response(lines: DataFrame) -> DataFrame:
    """Per segment, the slope of ln(volume) on the discount ratio, with its
    standard error, where only lines of the same brand and customer are compared.

    Each such group is one row of sums, which Spark adds up before shuffling, so
    a key account is no burden.  Without two different ratios in any group there
    is no slope."""
    ratio, volume = F.col("r"), F.col("v")
    used = lines.where("customer_id is not null and brand is not null and segment is not null and volume > 0")
    used = used.select("segment", "brand", "customer_id", discount_ratio().alias("r"), F.ln("volume").alias("v")).where("r between 0 and 1")
    # Rounded means give equal ratios a tiny variance, so their extremes decide.
    varies = F.min(ratio) < F.max(ratio)
    groups = used.groupBy("segment", "brand", "customer_id").agg(
        F.count("*").alias("n"),
        F.when(varies, F.var_pop(ratio) * F.count("*")).otherwise(0.0).alias("rr"),
        F.when(varies, F.covar_pop(ratio, volume) * F.count("*")).otherwise(0.0).alias("rv"),
        (F.var_pop(volume) * F.count("*")).alias("vv"),
    )
    sums = groups.groupBy("segment").agg(
        F.sum("n").alias("lines"), F.count("*").alias("groups"), *[F.sum(c).alias(c) for c in ("rr", "rv", "vv")]
    )
    response = F.when(F.col("rr") > 0, F.try_divide("rv", "rr"))
    freedom = F.col("lines") - F.col("groups") - 1
    rest = F.greatest(F.col("vv") - F.col("response") * F.col("rv"), F.lit(0.0))
    error = F.when((freedom >= 1) & F.col("response").isNotNull(), F.sqrt(F.try_divide(F.try_divide(rest, freedom), F.col("rr"))))
    return sums.withColumn("response", response).select("segment", "lines", "groups", "response", error.alias("standard_error"))
