"""Every job with expected SQL returns the same multiset as DuckDB."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from salescope.plans import jobs, expected_sql

NAMES = sorted(expected_sql.QUERIES)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} data")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, data_dir, name):
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, expected_sql.QUERIES[name])


@pytest.mark.parametrize("chunk_micros", [1, 3_600_000_000, 86_400_000_000 * 40])
def test_history_is_exact_for_any_chunk_size(spark, data_root, chunk_micros):
    """Running sums are split into load-time chunks; the split must not change
    any value, whether chunks hold one line or a month of lines."""
    from salescope.operators import cleaning, history
    from salescope.sources import tables

    data_dir = os.path.join(data_root, "sf0.001")
    clean = cleaning.clean_lines(tables.invoice_lines(spark, data_dir))
    lines = history.target_line_history(clean, chunk_micros=chunk_micros)
    assert_same(lines.select("line_id", "customer_id", "month", "prior_volume"), data_dir, expected_sql.PRIOR_VOLUME)
    assert_same(lines.select("line_id", "customer_id", "month", "prior_discount"), data_dir, expected_sql.PRIOR_DISCOUNT)
