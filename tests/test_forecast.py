"""Volume forecasts against plain sums, a known pattern and last year's volumes."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from compare import duckdb_result
from salescope.operators import forecast
from salescope.plans import expected_sql, jobs


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_volumes_and_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = jobs.volume_forecast(spark, data_dir).collect()
    lines = jobs.dedupe_sales_lines(spark, data_dir).select("customer_id", "segment", "ym", "volume").collect()
    standard = {(r.column_name, r.value): r.standard for r in duckdb_result(data_dir, expected_sql.STANDARD_SPELLINGS).itertuples()}
    territories = defaultdict(set)
    for r in jobs.dedupe_customers(spark, data_dir).collect():
        if r["territory"] is not None:
            territories[r["customer_id"]].add(standard["territory", r["territory"]])
    sold = defaultdict(float)
    for customer, segment, ym, volume in lines:
        if segment is not None and ym and 200001 <= ym <= 209912 and 1 <= ym % 100 <= 12:
            for territory in territories.get(customer, ()):
                sold[standard["segment", segment], territory, dt.date(ym // 100, ym % 100, 1)] += volume or 0.0
    latest = max(month for _, _, month in sold)
    series = {key[:2] for key in sold}
    assert len(rows) == 24 * len(series) and {(r["segment"], r["territory"]) for r in rows} == series
    error = naive = 0.0
    for r in rows:
        key = (r["segment"], r["territory"], r["month"])
        assert r["forecast"] is not None
        if r["month"] > latest:
            assert r["volume"] is None
            continue
        assert r["volume"] == pytest.approx(sold.get(key, 0.0))
        error += abs(r["forecast"] - r["volume"])
        naive += abs(sold.get((*key[:2], r["month"].replace(year=r["month"].year - 1)), 0.0) - r["volume"])
    assert error < naive


def test_a_steady_pattern_is_carried_on(spark):
    """Made-up sales: every December is twice a usual month, and each year sells a tenth more."""
    rows = [("Beer", t, dt.date(y, m, 1), s * 1.1 ** (y - 2020) * (2.0 if m == 12 else 1.0)) for t, s in (("N", 10.0), ("S", 3.0)) for y in range(2020, 2024) for m in range(1, 13)]
    volumes = spark.createDataFrame(rows, "segment string, territory string, month date, volume double")
    found = {(r["territory"], r["month"]): r for r in forecast.volume_forecast(volumes).collect()}
    assert len(found) == 48
    for (territory, month), r in found.items():
        size = 10.0 if territory == "N" else 3.0
        assert r["forecast"] == pytest.approx(size * 1.1 ** (month.year - 2020) * (2.0 if month.month == 12 else 1.0))
        assert (r["volume"] is None) == (month.year == 2024)


def test_short_and_empty_histories(spark):
    schema = "segment string, territory string, month date, volume double"
    assert forecast.volume_forecast(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([("Beer", "N", dt.date(2023, 5, 1), 6.0), ("Beer", "N", dt.date(2023, 6, 1), 2.0)], schema)
    found = forecast.volume_forecast(rows).orderBy("month").collect()
    assert [r["forecast"] for r in found] == [0.0] * 12 + [4.0] * 12
    assert [r["volume"] for r in found] == [0.0] * 10 + [6.0, 2.0] + [None] * 12
