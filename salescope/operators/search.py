"""Searching the settings of boosted trees by cross-validation."""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import features as feat
from salescope.operators.models import BoostedSettings, count_cells, score

TRIALS_SCHEMA = "trial int, iterations int, depth int, learning_rate double, validation_loss double, chosen boolean"


@dataclass(frozen=True)
class Trial:
    settings: BoostedSettings
    loss: float


def draw_settings(trials: int, seed: int = 0) -> list[BoostedSettings]:
    """Different random settings, the same for the same seed: 4 to 12
    iterations, depth 2 to 5 and a learning rate of 0.05 to 0.5, even on a
    logarithmic scale."""
    random, drawn = np.random.default_rng(seed), {}
    while len(drawn) < trials:
        rate = round(float(np.exp(random.uniform(np.log(0.05), np.log(0.5)))), 4)
        settings = BoostedSettings(int(random.integers(4, 13)), int(random.integers(2, 6)), rate, seed=seed)
        drawn[settings] = None
    return list(drawn)


def with_fold(rows: DataFrame, folds: int, seed: int = 0) -> DataFrame:
    """Add ``fold``, drawn by customer-month and apart from the test split."""
    return rows.withColumn("fold", (feat.split_hash(f"fold-{seed}") % folds).cast("int"))


def log_loss(scored: DataFrame, weight: str | None = None) -> tuple[float, float]:
    """Sum of -ln(p) over rows with the probability p given to their label, and
    their number.  ``weight`` names a column that tells how many rows each stands for."""
    p = F.when(F.col("label") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    times = F.lit(1.0) if weight is None else F.col(weight)
    total = scored.agg(F.sum(-F.ln(F.greatest(p, F.lit(1e-15))) * times), F.sum(times)).first()
    return total[0] or 0.0, total[1] or 0.0


def cross_validate(rows: DataFrame, settings: list[BoostedSettings], parallelism: int = 4) -> list[Trial]:
    """Mean loss of every setting over all rows, each scored by trees fitted on
    the other folds.

    ``rows`` has a ``fold`` and should be stored.  They are counted once by what
    trees can tell apart; all fits and scores use the counts.  Several fits run
    at a time, as a single one leaves much of a cluster idle between its small
    steps."""
    folds = sorted(r["fold"] for r in rows.select("fold").distinct().collect())
    if len(folds) < 2:
        raise ValueError("cross-validation needs rows in two folds at least")
    cells = count_cells(rows, feat.fit_min_max(rows), "fold")

    def fold_loss(task: tuple[BoostedSettings, int]) -> tuple[float, float]:
        setting, fold = task
        model = cells.fit(F.col("fold") != fold, setting)
        return log_loss(score(model, cells.rows.where(F.col("fold") == fold)), "weight")

    with ThreadPool(parallelism) as pool:
        sums = pool.map(inheritable_thread_target(rows.sparkSession)(fold_loss), [(s, fold) for s in settings for fold in folds], chunksize=1)
    by_setting = [sums[i : i + len(folds)] for i in range(0, len(sums), len(folds))]
    return [Trial(s, sum(loss for loss, _ in part) / sum(n for _, n in part)) for s, part in zip(settings, by_setting)]


def best_trial(trials: list[Trial]) -> int:
    """Place of the smallest loss, the first on ties."""
    return min(range(len(trials)), key=lambda i: trials[i].loss)


def trial_rows(spark: SparkSession, trials: list[Trial]) -> DataFrame:
    best = best_trial(trials) if trials else None
    rows = [(i + 1, t.settings.iterations, t.settings.depth, t.settings.learning_rate, t.loss, i == best) for i, t in enumerate(trials)]
    return spark.createDataFrame(rows, TRIALS_SCHEMA)
