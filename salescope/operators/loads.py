"""Monitoring of the distributor feed: late loads and re-sent lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.cleaning import BUSINESS_COLUMNS, nan_to_null
from salescope.functions.months import valid_month


def late_loaded_lines(clean: DataFrame, late_after_months: int = 2) -> DataFrame:
    """Per load month (in UTC): clean lines with a valid sales month, how many
    arrived ``late_after_months`` or more months after their sales month, the
    largest delay, and how many distinct files carried late lines."""
    month = valid_month("ym")
    load_day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / F.lit(86400)).cast("int"))
    load_month = F.trunc(load_day, "month")
    lag = (F.year(load_month) - F.year(month)) * 12 + F.month(load_month) - F.month(month)
    dated = clean.select(load_month.alias("load_month"), lag.alias("lag_months"), "source_file").where(
        F.col("lag_months").isNotNull()
    )
    late = F.col("lag_months") >= late_after_months
    return dated.groupBy("load_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(late).cast("bigint").alias("late_lines"),
        (F.count_if(late) / F.count(F.lit(1))).cast("double").alias("late_share"),
        F.max("lag_months").cast("int").alias("max_lag_months"),
        F.count_distinct(F.when(late, F.col("source_file"))).cast("bigint").alias("late_files"),
    )


def resent_lines_by_file(invoice_lines: DataFrame, clean: DataFrame) -> DataFrame:
    """Per landed file: its distinct lines, rows loaded more than once, and
    lines whose business values were first landed by another file (re-sent).

    Every landed line meets the kept copy of its business values through a
    null-safe equi-join on the seven columns; adaptive execution splits the
    partitions of very frequent combinations."""
    lines = nan_to_null(invoice_lines)
    per_line = lines.groupBy("line_id", "source_file", *BUSINESS_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    kept = clean.select(*[F.col(c).alias(f"_k_{c}") for c in BUSINESS_COLUMNS], F.col("source_file").alias("_first_file"))
    cond = [per_line[c].eqNullSafe(kept[f"_k_{c}"]) for c in BUSINESS_COLUMNS]
    joined = per_line.join(kept, cond, "inner")
    return joined.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum(F.col("_rows") - 1).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("_first_file") != F.col("source_file")).cast("bigint").alias("resent_lines"),
    )
