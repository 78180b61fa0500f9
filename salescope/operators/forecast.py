"""Monthly volumes of segments and territories, and what to expect next year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.months import valid_month

SERIES = ("segment", "territory")
YEARS = 3
"""Most years that the yearly pattern is taken from."""


def customer_months(lines: DataFrame) -> DataFrame:
    """Volume per customer, segment as stored and valid month."""
    dated = lines.where("customer_id is not null and segment is not null").withColumn("month", valid_month("ym"))
    return dated.where("month is not null").groupBy("customer_id", "segment", "month").agg(F.sum("volume").alias("volume"))


def monthly_volumes(bought: DataFrame, territories: DataFrame) -> DataFrame:
    """segment, territory, month and volume.  ``territories`` holds each
    customer's distinct territories; sales count once in every one of them."""
    return bought.join(territories, "customer_id").groupBy(*SERIES, "month").agg(F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"))


def _later(month: dt.date, by: int) -> dt.date:
    year, index = divmod(month.year * 12 + month.month - 1 + by, 12)
    return dt.date(year, index + 1, 1)


def yearly_pattern(totals: dict[int, float], years: int) -> list[float]:
    """For each of the next 12 months, its volume relative to the mean month of
    the last year.

    ``totals`` gives the volume of all series by how many months ago it was, 1
    for the latest.  The pattern is that of the last ``years`` whole years; with
    two or more, the growth between the last two is carried on."""
    whole = [sum(totals.get(12 * y + m, 0.0) for m in range(1, 13)) for y in range(years)]
    if not whole or min(whole) <= 0:
        return [1.0] * 12
    growth = whole[0] / whole[1] if years > 1 else 1.0
    return [12 * growth * sum(totals.get(12 * (y + 1) - ahead, 0.0) for y in range(years)) / sum(whole) for ahead in range(12)]


def year_ahead(volumes: DataFrame, start: dt.date, earliest: dt.date) -> DataFrame:
    """Forecast every series for the 12 months from ``start``, by what was sold
    before: its mean month of the last year, times the yearly pattern that all
    series share.  A series without sales in that year is forecast at 0."""
    ago = F.months_between(F.lit(start), "month").cast("int")
    past = volumes.where(F.col("month") < F.lit(start)).withColumn("ago", ago)
    span = 12 * (start.year - earliest.year) + start.month - earliest.month
    totals = past.where(F.col("ago") <= 12 * YEARS).groupBy("ago").agg(F.sum("volume").alias("volume")).collect()
    pattern = yearly_pattern({r["ago"]: r["volume"] for r in totals}, min(YEARS, max(span, 0) // 12))
    levels = past.where("ago <= 12").groupBy(*SERIES).agg((F.sum("volume") / max(1, min(12, span))).alias("level"))
    ahead = F.explode(F.array(*[F.struct(F.lit(_later(start, i)).alias("month"), F.lit(f).alias("factor")) for i, f in enumerate(pattern)])).alias("ahead")
    series = volumes.select(*SERIES).distinct().join(levels, list(SERIES), "left").select(*SERIES, F.coalesce("level", F.lit(0.0)).alias("level"), ahead)
    return series.select(*SERIES, "ahead.month", (F.col("level") * F.col("ahead.factor")).alias("forecast"))


def volume_forecast(volumes: DataFrame) -> DataFrame:
    """The last 12 months of every series beside what would have been forecast
    before them, and the forecasts of the 12 months to come, with a null volume.

    ``volumes`` is read several times.  Months without sales count as 0."""
    earliest, latest = volumes.agg(F.min("month"), F.max("month")).first()
    if latest is None:
        return volumes.withColumn("forecast", F.lit(None).cast("double"))
    forecasts = year_ahead(volumes, _later(latest, -11), earliest).unionByName(year_ahead(volumes, _later(latest, 1), earliest))
    sold = F.when(F.col("month") <= F.lit(latest), F.coalesce("volume", F.lit(0.0)))
    return forecasts.join(volumes, [*SERIES, "month"], "left").select(*SERIES, "month", sold.alias("volume"), "forecast")
