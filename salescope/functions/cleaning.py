"""Ingest-time cleaning of the measure columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The seven business columns that identify a sales line.  Two landed rows equal
# in all of them (nulls equal) are the same sale, loaded or sent more than once.
BUSINESS_COLUMNS = (
    "customer_id",
    "ym",
    "brand",
    "segment",
    "volume",
    "net_revenue",
    "discount",
)

# Fractional measures that may arrive as NaN from spreadsheets.
MEASURE_COLUMNS = ("volume", "net_revenue", "discount")


def nan_to_null_col(c: Column | str) -> Column:
    """NaN becomes null; Spark orders NaN above every number, so it must not
    reach comparisons or aggregates."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def nan_to_null(df: DataFrame, columns=MEASURE_COLUMNS) -> DataFrame:
    """Replace NaN by null in the given double columns, keeping column order."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: nan_to_null_col(c) for c in present})
