"""Customer groups: every customer is nearest to the mean of their own group."""

from __future__ import annotations

import numpy as np

from salescope.plans import jobs


def test_groups_are_tight_and_ordered_by_revenue(spark, sf001):
    rows = jobs.customer_groups(spark, sf001).toPandas()
    assert rows["customer_id"].is_unique and sorted(set(rows["customer_group"])) == [1, 2, 3, 4, 5]
    assert rows["recency_months"].min() == 0 and rows["active_months"].min() >= 1
    logs = np.log1p(rows[["recency_months", "active_months", "revenue"]].clip(lower=0).to_numpy(float))
    x = (logs - logs.mean(axis=0)) / logs.std(axis=0)
    group = rows["customer_group"].to_numpy()
    means = np.array([x[group == g].mean(axis=0) for g in range(1, 6)])
    away = np.linalg.norm(x[:, None] - means[None], axis=2)
    own = away[np.arange(len(x)), group - 1]
    assert (own <= 1.01 * away.min(axis=1) + 1e-9).all()
    assert (own**2).sum() <= 0.35 * (x**2).sum()
    revenue = rows.groupby("customer_group")["revenue"].mean()
    assert revenue.is_monotonic_decreasing
