"""Propensity models: penalised logistic regression and boosted trees.

Both are saved as MLlib pipelines that include their preprocessing, so a
saved model scores raw model-table rows.  The logistic model is solved exactly
by a distributed Newton method (one aggregate per iteration) and scored by a
SQL stage; the boosted trees are MLlib's.  Training reads a checkpointed model
table, so the iterations never recompute the history features.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import QuantileDiscretizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.operators import features as feat

FEATURE_GROUPS = ("prior_discount", "prior_volume", "territory", "channel")
BINS = 32
"""Bins of a history feature between which trees can split, MLlib's default."""


@dataclass(frozen=True)
class LogisticFit:
    """A fitted logistic model: the saveable scoring pipeline and its named
    coefficients (slot names in slot order, intercept last)."""

    model: PipelineModel
    names: list[str]
    weights: list[float]
    intercept: float
    iterations: int


def newton_terms() -> list[Column]:
    """What a pass sums up per row, from its columns x0, x1, y, z and p: the parts
    of the gradient, of the Hessian and of the loss."""
    x0, x1, z, p, y = map(F.col, ("x0", "x1", "z", "p", "y"))
    r, sw = p - y, p * (F.lit(1.0) - p)
    loss = F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))
    return [r, r * x0, r * x1, sw, sw * x0, sw * x1, sw * x0 * x0, sw * x0 * x1, sw * x1 * x1, loss]


def _newton_sums(rows: DataFrame, w: np.ndarray, n_t: int, n_c: int) -> list:
    """One pass over the rows at weights ``w``: per (territory, channel) level
    pair, the sums that make up the gradient, the Hessian and the loss.

    The inputs are two numeric features and two one-hot groups, so the Hessian
    is determined by ten sums per level pair; the aggregate is small, fully
    code-generated and partially aggregated on the map side, and at most
    ``n_t * n_c`` rows reach the driver."""
    wt = F.array(*[F.lit(float(v)) for v in w[2 : 2 + n_t]])
    wc = F.array(*[F.lit(float(v)) for v in w[2 + n_t : 2 + n_t + n_c]])
    z = (
        F.lit(float(w[-1]))
        + F.col("x0") * F.lit(float(w[0]))
        + F.col("x1") * F.lit(float(w[1]))
        + F.coalesce(F.element_at(wt, F.col("ti") + 1), F.lit(0.0))
        + F.coalesce(F.element_at(wc, F.col("ci") + 1), F.lit(0.0))
    )
    scored = rows.withColumn("z", z).withColumn("p", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("z"))))
    grouped = scored.groupBy("ti", "ci").agg(*[F.sum(e).alias(f"m{i}") for i, e in enumerate(newton_terms())])
    return grouped.collect()


def assemble(groups: list, w: np.ndarray, n_t: int, n_c: int, l2: float):
    d = 2 + n_t + n_c
    g = np.zeros(d + 1)
    H = np.zeros((d + 1, d + 1))
    loss = 0.0
    b = d
    for row in groups:
        r, rx0, rx1, s, sx0, sx1, sx00, sx01, sx11, lv = (float(row[f"m{i}"] or 0.0) for i in range(10))
        t = 2 + int(row["ti"]) if row["ti"] is not None and int(row["ti"]) < n_t else None
        c = 2 + n_t + int(row["ci"]) if row["ci"] is not None and int(row["ci"]) < n_c else None
        g[0] += rx0
        g[1] += rx1
        g[b] += r
        H[0, 0] += sx00
        H[0, 1] += sx01
        H[1, 1] += sx11
        H[0, b] += sx0
        H[1, b] += sx1
        H[b, b] += s
        for k in (t, c):
            if k is None:
                continue
            g[k] += r
            H[0, k] += sx0
            H[1, k] += sx1
            H[k, k] += s
            H[k, b] += s
        if t is not None and c is not None:
            H[t, c] += s
        loss += lv
    H = np.triu(H) + np.triu(H, 1).T
    g[:d] += l2 * w[:d]
    H[np.arange(d), np.arange(d)] += l2
    return g, H, loss + 0.5 * l2 * float(w[:d] @ w[:d])


Point = tuple[np.ndarray, np.ndarray, float]
"""Gradient, Hessian and value of an objective at some weights."""


def minimise(
    evaluate: Callable[[dict[int, np.ndarray]], dict[int, Point]], names: list[int], size: int, max_iter: int = 200, tol: float = 1e-12
) -> dict[int, tuple[np.ndarray, int]]:
    """Minimise several convex objectives at once by Newton's method.

    ``evaluate`` takes the weights of every objective still open and judges all
    of them in one pass over the data.  A step that raises an objective is
    halved.  Returns the weights and the passes that each took; an objective
    that does not settle raises an ``ArithmeticError``."""
    weights = {name: np.zeros(size) for name in names}
    points, steps, scales, done = evaluate(weights) if names else {}, {}, {}, {}
    for passes in range(1, max_iter + 1):
        for name in [n for n in weights if n not in steps]:
            steps[name], scales[name] = np.linalg.solve(points[name][1], points[name][0]), 1.0
        if not weights:
            return done
        tried = {name: w - scales[name] * steps[name] for name, w in weights.items()}
        for name, point in evaluate(tried).items():
            value, largest = points[name][2], max(1.0, float(np.max(np.abs(tried[name]))))
            moved = float(np.max(np.abs(scales[name] * steps[name])))
            if point[2] > value + 1e-12 * max(1.0, abs(value)) and moved > 1e-9 * largest:
                scales[name] /= 2
                continue
            weights[name], points[name] = tried[name], point
            del steps[name]
            if moved <= tol * largest:
                done[name] = (weights.pop(name), passes)
    if not weights:
        return done
    raise ArithmeticError(f"the fit has not settled after {max_iter} passes; are all labels equal?")


def newton_logistic(rows: DataFrame, n_t: int, n_c: int, l2: float = 1.0, max_iter: int = 200, tol: float = 1e-12):
    """Minimise ``sum log(1 + exp(-s (b + w.x))) + l2 / 2 * |w|^2`` exactly by
    Newton's method; the intercept ``b`` is not penalised.

    ``rows`` holds the scaled numerics ``x0``, ``x1``, the level indices
    ``ti``, ``ci`` and the label ``y``.  Each iteration is one grouped
    aggregate; the driver solves a linear system of ``3 + n_t + n_c``
    unknowns."""

    def evaluate(weights: dict[int, np.ndarray]) -> dict[int, Point]:
        return {name: assemble(_newton_sums(rows, w, n_t, n_c), w, n_t, n_c, l2) for name, w in weights.items()}

    w, iterations = minimise(evaluate, [0], 3 + n_t + n_c, max_iter, tol)[0]
    return w[:-1], float(w[-1]), iterations


def logistic_scoring_stage(names: list[str], weights, intercept: float, levels: dict[str, list[str]]) -> SQLTransformer:
    """A saveable stage that scores rows from the scaled history columns and
    the category indices: ``positive_probability`` and ``prediction``."""
    terms = [f"CAST({float(intercept)!r} AS DOUBLE)"]
    for name, w in zip(names, weights):
        if name in feat.HISTORY_FEATURES:
            terms.append(f"CAST({float(w)!r} AS DOUBLE) * scaled_{name}")
    for col in feat.CATEGORY_FEATURES:
        cases = []
        for i, level in enumerate(levels[col]):
            w = weights[names.index(f"{col}={level}")]
            cases.append(f"WHEN {i} THEN CAST({float(w)!r} AS DOUBLE)")
        if cases:
            terms.append(f"(CASE CAST({col}_index AS INT) {' '.join(cases)} ELSE CAST(0.0 AS DOUBLE) END)")
    z = " + ".join(terms)
    return SQLTransformer(
        statement=(
            f"SELECT *, 1.0 / (1.0 + exp(-({z}))) AS positive_probability, "
            f"CAST(CASE WHEN ({z}) > 0 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS prediction FROM __THIS__"
        )
    )


def fit_logistic(train: DataFrame, feature_pipeline: PipelineModel, l2: float = 1.0) -> LogisticFit:
    """Logistic regression minimising the total log-loss plus ``l2 / 2`` times
    the squared weights, with an unpenalised intercept, solved exactly.

    Returns the feature pipeline extended with a scoring stage, so the saved
    model scores raw model-table rows."""
    names = feat.slot_names(feature_pipeline)
    indexer = next(s for s in feature_pipeline.stages if hasattr(s, "labelsArray"))
    levels = dict(zip(feat.CATEGORY_FEATURES, [list(x) for x in indexer.labelsArray]))
    n_t, n_c = (len(levels[c]) for c in feat.CATEGORY_FEATURES)
    rows = feature_pipeline.transform(train).select(
        F.col("scaled_prior_discount").alias("x0"),
        F.col("scaled_prior_volume").alias("x1"),
        F.col("territory_index").cast("int").alias("ti"),
        F.col("channel_index").cast("int").alias("ci"),
        F.col("label").cast("double").alias("y"),
    )
    # Every iteration reads the same rows.
    rows = feat.spread(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        weights, intercept, iterations = newton_logistic(rows, n_t, n_c, l2)
    finally:
        rows.unpersist()
    stage = logistic_scoring_stage(names, weights, intercept, levels)
    model = PipelineModel(stages=[*feature_pipeline.stages, stage])
    return LogisticFit(model, names, [float(x) for x in weights], intercept, iterations)


def logistic_coefficients(spark: SparkSession, fit: LogisticFit) -> DataFrame:
    """One row per feature slot plus ``intercept``."""
    rows = [(name, w) for name, w in zip(fit.names, fit.weights)]
    rows.append(("intercept", fit.intercept))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def coefficient_ranking(coefficients: DataFrame) -> DataFrame:
    ranked = coefficients.where(F.col("feature") != "intercept")
    order = Window.orderBy(F.col("coefficient").desc(), F.col("feature").asc())
    return ranked.withColumn("position", F.row_number().over(order).cast("int"))


@dataclass(frozen=True)
class BoostedSettings:
    """Boosted-tree settings; ``None`` leaves MLlib's default in place, and
    for ``early_stopping_rounds`` fits all iterations."""

    iterations: int | None = 10
    depth: int | None = 5
    learning_rate: float | None = 0.1
    early_stopping_rounds: int | None = None
    seed: int = 0

    def as_params(self) -> dict[str, float | None]:
        return {
            "iterations": None if self.iterations is None else float(self.iterations),
            "depth": None if self.depth is None else float(self.depth),
            "learning_rate": self.learning_rate,
            "early_stopping_rounds": None if self.early_stopping_rounds is None else float(self.early_stopping_rounds),
        }


def fit_boosted(train: DataFrame, scaler, settings: BoostedSettings = BoostedSettings()) -> PipelineModel:
    """Boosted trees on the scaled history features with territory and channel
    as categorical inputs (indexed levels carry nominal metadata, so the trees
    split on sets of levels rather than on an order).

    With ``early_stopping_rounds`` set, only the rounds that lower the loss on
    validation rows are kept; see ``fit_stopping_early``."""
    if settings.early_stopping_rounds is not None:
        return fit_stopping_early(train, scaler, settings).model
    return PipelineModel(stages=[scaler, *fit_trees(scaler.transform(train), "scaled_", settings).stages])


def fit_trees(rows: DataFrame, prefix: str, settings: BoostedSettings, weight: str | None = None) -> PipelineModel:
    """Index the categories and fit the trees on rows whose history features
    are prepared under ``prefix``; ``weight`` names a column of row weights."""
    indexer = feat.category_indexer()
    assembler = VectorAssembler(
        inputCols=[f"{prefix}{c}" for c in feat.HISTORY_FEATURES] + [f"{c}_index" for c in feat.CATEGORY_FEATURES],
        outputCol="tree_features",
    )
    levels = rows.agg(*[F.count_distinct(c).alias(c) for c in feat.CATEGORY_FEATURES]).first()
    max_bins = max(BINS, max(levels[c] for c in feat.CATEGORY_FEATURES) + 2)
    params = {"featuresCol": "tree_features", "labelCol": "label", "seed": settings.seed, "maxBins": max_bins}
    if weight is not None:
        params["weightCol"] = weight
    if settings.iterations is not None:
        params["maxIter"] = settings.iterations
    if settings.depth is not None:
        params["maxDepth"] = settings.depth
    if settings.learning_rate is not None:
        params["stepSize"] = settings.learning_rate
    return Pipeline(stages=[indexer, assembler, GBTClassifier(**params)]).fit(rows)


@dataclass(frozen=True)
class Cells:
    """Training rows counted by bin of their history features, category levels
    and label.  ``prepare`` scales and bins raw rows the same way."""

    prepare: PipelineModel
    rows: DataFrame

    def fit(self, which: Column, settings: BoostedSettings) -> PipelineModel:
        """Trees fitted on some cells; they score cells as they are."""
        return fit_trees(self.rows.where(which), "binned_", settings, "weight")

    def whole(self, trees: PipelineModel) -> PipelineModel:
        """The model with its preprocessing, for raw rows."""
        return PipelineModel(stages=[*self.prepare.stages, *trees.stages])


def count_cells(train: DataFrame, scaler, *kept: str) -> Cells:
    """Count training rows by what trees can tell apart, apart for each value
    of the ``kept`` columns.

    Trees split numbers between a few quantiles only.  Binned there once, a
    table of any size has no more cells than there are bins and levels, so many
    fits cost two passes over the rows."""
    names = feat.HISTORY_FEATURES
    scaled = scaler.transform(train)
    binning = QuantileDiscretizer(
        inputCols=[f"scaled_{c}" for c in names], outputCols=[f"binned_{c}" for c in names], numBuckets=BINS, relativeError=0.1 / BINS
    ).fit(scaled)
    keys = [*[f"binned_{c}" for c in names], *feat.CATEGORY_FEATURES, "label", *kept]
    rows = binning.transform(scaled).groupBy(*keys).agg(F.count("*").cast("double").alias("weight"))
    return Cells(PipelineModel(stages=[scaler, binning]), rows.checkpoint(eager=True))


@dataclass(frozen=True)
class StoppedFit:
    """Boosted trees cut at their best round, with the mean log-loss over the
    fitting and the validation rows after every round fitted."""

    model: PipelineModel
    train_losses: list[float]
    validation_losses: list[float]
    best: int


def best_round(losses: list[float], patience: int) -> tuple[int, int]:
    """The round with the lowest loss, the earliest on ties, and the round at
    which fitting ends: ``patience`` rounds after the last improvement."""
    best = 1
    for n, loss in enumerate(losses, 1):
        if loss < losses[best - 1]:
            best = n
        if n - best >= patience:
            return best, n
    return best, len(losses)


def fit_stopping_early(train: DataFrame, scaler, settings: BoostedSettings) -> StoppedFit:
    """Fit boosted trees on about 80% of the customer-months in ``train`` and
    keep the rounds up to the lowest loss on the others.

    MLlib stops by the size of an improvement, not by rounds without one, so
    all iterations are fitted, judged in one pass, and the best number of them
    fitted again from the same seed."""
    split = feat.with_split(train, seed=1)
    fitting, validation = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    if validation.isEmpty():
        raise ValueError("early stopping needs validation rows; the training table is too small to spare any")
    every = replace(settings, early_stopping_rounds=None)
    model = fit_boosted(fitting, scaler, every)
    prepare, trees = PipelineModel(stages=model.stages[:-1]), model.stages[-1]
    # MLlib's loss is twice the mean of -ln(p).
    train_losses, validation_losses = (
        [loss / 2 for loss in trees.evaluateEachIteration(prepare.transform(rows))] for rows in (fitting, validation)
    )
    best, last = best_round(validation_losses, settings.early_stopping_rounds)
    if best < len(validation_losses):
        model = fit_boosted(fitting, scaler, replace(every, iterations=best))
    return StoppedFit(model, train_losses[:last], validation_losses[:last], best)


def boosting_rounds(spark: SparkSession, fit: StoppedFit) -> DataFrame:
    """One row per round fitted: its losses, and whether the model keeps it."""
    losses = zip(fit.train_losses, fit.validation_losses)
    rows = [(n, a, b, n <= fit.best) for n, (a, b) in enumerate(losses, 1)]
    return spark.createDataFrame(rows, "round int, train_loss double, validation_loss double, kept boolean")


def scoring_stages(model: PipelineModel) -> PipelineModel:
    """The model without its scaler, for rows scaled some other way."""
    return PipelineModel(stages=model.stages[1:])


def score(model: PipelineModel, rows: DataFrame, stages: PipelineModel | None = None) -> DataFrame:
    """Add ``probability`` (class 1) and ``prediction`` (the model's class)."""
    out = (stages or model).transform(rows)
    if "positive_probability" in out.columns:
        probability = F.col("positive_probability").cast("double")
    else:
        probability = vector_to_array("probability")[1].cast("double")
    return out.withColumns({"probability": probability, "prediction": F.col("prediction").cast("int")})


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Importance of the four inputs, scaled to sum to 100 and ranked."""
    trees = model.stages[-1]
    values = [float(v) for v in trees.featureImportances.toArray()]
    total = sum(values)
    shares = [100.0 * v / total for v in values] if total > 0 else [100.0 / len(values)] * len(values)
    df = spark.createDataFrame(list(zip(FEATURE_GROUPS, shares)), "feature string, importance double")
    order = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("position", F.row_number().over(order).cast("int"))


def tree_summary(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per boosting round: tree weight, depth and node count."""
    trees = model.stages[-1]
    rows = [
        (i, float(w), int(t.depth), int(t.numNodes))
        for i, (t, w) in enumerate(zip(trees.trees, trees.treeWeights))
    ]
    return spark.createDataFrame(rows, "tree int, weight double, depth int, nodes int")
