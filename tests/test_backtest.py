"""The yearly back-test against one plain fit per year."""

from __future__ import annotations

import numpy as np
import pytest

from salescope.operators import models
from salescope.plans import jobs


def plain_fit(x, y):
    """Penalised logistic regression by Newton's method on whole arrays."""
    w = np.zeros(x.shape[1] + 1)
    x1 = np.column_stack([x, np.ones(len(x))])
    penalty = np.append(np.ones(x.shape[1]), 0.0)
    for _ in range(60):
        p = 1 / (1 + np.exp(-x1 @ w))
        w = w - np.linalg.solve((x1 * (p * (1 - p))[:, None]).T @ x1 + np.diag(penalty), x1.T @ (p - y) + penalty * w)
    return w


def test_backtest_equals_a_fit_per_year(spark, sf0001):
    found = {r["year"]: r for r in jobs.propensity_backtest(spark, sf0001).collect()}
    rows = jobs.model_table_point_in_time(spark, sf0001).toPandas()
    year = np.array([m.year for m in rows["month"]])
    assert sorted(found) == sorted(set(year))[1:]
    y = rows["label"].to_numpy(float)
    for test_year, row in found.items():
        train, test = year < test_year, year == test_year
        columns = []
        for c in ("prior_discount", "prior_volume"):
            low, high = rows[c][train].min(), rows[c][train].max()
            columns.append((rows[c] - low) / (high - low) if high > low else 0 * rows[c])
        columns += [(rows[c] == level).astype(float) for c in ("territory", "channel") for level in sorted(set(rows[c][train]))]
        x = np.column_stack(columns)
        w = plain_fit(x[train], y[train])
        p = 1 / (1 + np.exp(-(x[test] @ w[:-1] + w[-1])))
        pairs = p[y[test] == 1][:, None] - p[y[test] == 0][None, :]
        auc = np.mean((pairs > 1e-12) + 0.5 * (abs(pairs) <= 1e-12))
        assert (row["train_rows"], row["test_rows"], row["buyers"]) == (train.sum(), test.sum(), y[test].sum())
        assert row["predicted_rate"] == pytest.approx(p.mean(), rel=1e-6) and row["auc"] == pytest.approx(auc, rel=1e-5)


def test_an_unfinished_fit_is_an_error():
    # The loss falls for ever as the weight grows.
    def evaluate(weights):
        return {n: (np.array([-np.exp(-w[0])]), np.array([[np.exp(-w[0])]]), float(np.exp(-w[0]))) for n, w in weights.items()}

    with pytest.raises(ArithmeticError, match="not settled"):
        models.minimise(evaluate, [0], 1, max_iter=30)
