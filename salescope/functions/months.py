"""Sales-month parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_month(ym: Column | str = "ym", first_year: int = 2000, last_year: int = 2099) -> Column:
    """First day of the month of a ``YYYYMM`` integer, or null when the value
    is null or not a month (``0``, ``202313``, ``20191``, ``190001``...).

    Pure arithmetic, so it never raises and stays inside generated code."""
    c = F.col(ym) if isinstance(ym, str) else ym
    year = F.floor(c / 100).cast("int")
    month = (c % 100).cast("int")
    ok = (
        c.between(first_year * 100 + 1, last_year * 100 + 12)
        & month.between(1, 12)
    )
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def format_month(month: Column | str = "month") -> Column:
    """Date to ``YYYY-MM`` text."""
    c = F.col(month) if isinstance(month, str) else month
    return F.date_format(c, "yyyy-MM")
