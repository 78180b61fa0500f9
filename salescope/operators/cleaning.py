"""Deduplication and validation of landed sales lines and the customer sheet."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.cleaning import BUSINESS_COLUMNS, MEASURE_COLUMNS, nan_to_null
from salescope.functions.months import valid_month

# Landing identity of a row, in the order that decides which copy is "first".
LANDING_ORDER = ("loaded_at", "source_file", "source_row", "line_id")
LANDING_COLUMNS = ("line_id", "source_file", "source_row", "loaded_at")
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "territory", "channel", "city", "registered_on")


def clean_lines(invoice_lines: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per distinct combination of the seven business columns.

    NaN measures become null first.  Grouping treats nulls as equal and
    compares text exactly.  Each row keeps the landing identity of its
    earliest copy by (loaded_at, source_file, source_row), taken with a single
    ``min(struct)`` that Spark aggregates partially on the map side, so a
    line loaded many times costs one partial row per task, not one shuffled
    row per copy.  Key, month and text columns are the grouping keys, so
    filters on them still reach the scan; the measures come from the kept copy
    because grouping equates -0.0 with 0.0.  With ``with_copies`` the number of
    input rows per combination is added as ``copies``.
    """
    lines = nan_to_null(invoice_lines)
    first = F.min(F.struct(*[F.col(c) for c in LANDING_ORDER], *[F.col(c).alias(f"_b_{c}") for c in MEASURE_COLUMNS]))
    aggs = [first.alias("_first")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    grouped = lines.groupBy(*BUSINESS_COLUMNS).agg(*aggs)
    cols = [F.col(f"_first.{c}").alias(c) for c in LANDING_COLUMNS]
    cols += [F.col(f"_first._b_{c}").alias(c) if c in MEASURE_COLUMNS else F.col(c) for c in BUSINESS_COLUMNS]
    if with_copies:
        cols.append(F.col("copies"))
    return grouped.select(*cols)


def distinct_lines(invoice_lines: DataFrame) -> DataFrame:
    """The clean lines without their landing identity.

    For jobs that need business values only: the scan reads no landing column,
    and ``distinct`` is a hash aggregate where keeping the first copy needs a
    sort."""
    return nan_to_null(invoice_lines.select(*BUSINESS_COLUMNS)).distinct()


def same_sale() -> Column:
    """Whether the rows ``_s`` and ``_k`` of a join are one sale: all business
    columns equal, nulls equal, text compared exactly."""
    return reduce(Column.__and__, [F.col(f"_s.{c}").eqNullSafe(F.col(f"_k.{c}")) for c in BUSINESS_COLUMNS])


def unknown_sales(sales: DataFrame, known: DataFrame) -> DataFrame:
    """The sales that ``known`` has no row for."""
    return sales.alias("_s").join(known.select(*BUSINESS_COLUMNS).alias("_k"), same_sale(), "left_anti")


def dedupe_sales_lines(invoice_lines: DataFrame) -> DataFrame:
    """Clean lines with their landing identity and copy count."""
    return clean_lines(invoice_lines, with_copies=True)


def dedupe_customers(customer_master: DataFrame) -> DataFrame:
    """Distinct rows of the customer sheet over all columns; a customer with
    differing rows keeps each of them."""
    return customer_master.select(*CUSTOMER_COLUMNS).distinct()


def distinct_shape(invoice_lines: DataFrame, customer_master: DataFrame) -> DataFrame:
    """Rows before and after deduplication and the number of compared columns."""

    def shape(df: DataFrame, name: str, cols) -> DataFrame:
        per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        return per_row.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            F.lit(len(cols)).cast("int").alias("columns"),
        )

    return shape(nan_to_null(invoice_lines), "invoice_lines", BUSINESS_COLUMNS).unionByName(
        shape(customer_master, "customer_master", CUSTOMER_COLUMNS)
    )


def validate_sales_lines(invoice_lines: DataFrame) -> DataFrame:
    """One row per line_id with its parsed month and a validity verdict.

    ``month_invalid`` when the month is missing or malformed, else
    ``customer_null`` when the customer key is missing.  Copies of a line_id
    are identical in every column, so ``distinct`` (a hash aggregate with
    map-side partial aggregation) leaves one row per line."""
    lines = nan_to_null(invoice_lines).distinct()
    month = valid_month("ym")
    reason = F.when(month.isNull(), F.lit("month_invalid")).when(
        F.col("customer_id").isNull(), F.lit("customer_null")
    )
    return lines.withColumns({"month": month, "reason": reason, "valid": reason.isNull()})


def validation_verdicts(validated: DataFrame) -> DataFrame:
    return validated.select("line_id", "month", "valid", "reason")
