"""The search for boosted-tree settings."""

from __future__ import annotations

import math

import pytest

from salescope.operators import features, models, search
from salescope.plans import jobs
from salescope.sources import models as model_io
from salescope.sources import run_table, storage


def test_settings_are_seeded_and_differ():
    drawn = search.draw_settings(8, 3)
    assert drawn == search.draw_settings(8, 3) != search.draw_settings(8, 4)
    assert len(set(drawn)) == 8
    assert all(len({getattr(s, name) for s in drawn}) > 1 for name in ("iterations", "depth", "learning_rate"))


def test_search_beats_the_base_rate_and_saves_the_best(spark, sf0001):
    rows = jobs.propensity_search(spark, sf0001, experiment="search-test", trials=3).orderBy("trial").collect()
    losses = [r["validation_loss"] for r in rows]
    assert [r["trial"] for r in rows] == [1, 2, 3]
    assert [r["chosen"] for r in rows] == [i == losses.index(min(losses)) for i in range(3)]
    table = features.with_split(jobs.model_table_point_in_time(spark, sf0001)).where("not is_test")
    share = table.agg({"label": "avg"}).first()[0]
    assert min(losses) < -(share * math.log(share) + (1 - share) * math.log(1 - share))
    runs = spark.read.schema(run_table.RUN_TABLE_SCHEMA).parquet(storage.work_path(spark, "runs", "table")).where("experiment = 'search-test'").collect()
    assert len(runs) == 12 and len({r["run_id"] for r in runs}) == 3
    best = next(r["run_id"] for r in runs if r["name"] == "validation_loss" and r["value"] == min(losses))
    model = model_io.load_model(storage.work_path(spark, "runs", "models", best))
    assert model.stages[-1].getNumTrees == rows[losses.index(min(losses))]["iterations"]


def test_loss_counts_every_row_once(spark):
    scored = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.25)], "label int, probability double")
    total, rows = search.log_loss(scored)
    assert (total, rows) == (pytest.approx(4 * math.log(2)), 3)


def test_one_fold_is_an_error(spark):
    rows = spark.createDataFrame([(0, 1)], "fold int, label int")
    with pytest.raises(ValueError, match="two folds"):
        search.cross_validate(rows, search.draw_settings(1))


def test_trials_do_not_depend_on_how_often_rows_repeat(spark):
    """A table of 40 times as many rows has the same cells, and the same losses."""
    one = spark.range(900).selectExpr(
        "id AS customer_id", "DATE'2024-01-01' AS month", "if(id % 3 = 0, 'A', 'B') AS territory", "'C' AS channel",
        "id % 20 * 1.0D AS prior_volume", "id % 7 * 1.0D AS prior_discount", "int(id % 20 > 8 OR id % 11 = 0) AS label", "int(id % 3) AS fold",
    )
    many = one.crossJoin(spark.range(40)).drop("id")
    scaler = features.fit_min_max(one)
    few, more = (models.count_cells(rows, scaler, "fold").rows for rows in (one, many))
    assert few.count() == more.count() and more.agg({"weight": "sum"}).first()[0] == 36_000
    settings = search.draw_settings(2)
    assert [t.loss for t in search.cross_validate(many, settings)] == pytest.approx([t.loss for t in search.cross_validate(one, settings)])
