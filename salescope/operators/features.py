"""Feature preparation for the propensity models.

The fitted preprocessing is a list of MLlib stages, so it is saved and
reloaded together with the model:

* a min-max scaler expressed as a ``SQLTransformer`` whose statement carries
  the fitted bounds (a constant column scales to 0, unlike MLlib's
  ``MinMaxScaler``, which gives 0.5);
* ``StringIndexer`` with levels sorted by code point, and ``OneHotEncoder``
  keeping every level; unseen levels encode as all zeros;
* ``VectorAssembler`` for the final vector, whose slot names are published in
  the column metadata.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HISTORY_FEATURES = ("prior_discount", "prior_volume")
CATEGORY_FEATURES = ("territory", "channel")
KEY_COLUMNS = ("customer_id", "month", "territory", "channel")


def spread(stored: DataFrame) -> DataFrame:
    """Deal a stored table to all cores if it has fewer partitions than that.

    Its readers are iterative, CPU-bound fits, and adaptive execution packs a
    small table into very few partitions.  A large one keeps its partitions,
    whose number grows with the table, so that no task reads more for it."""
    cores = stored.sparkSession.sparkContext.defaultParallelism
    return stored if stored.rdd.getNumPartitions() >= cores else stored.repartition(cores)


def split_hash(seed: int | str = 0) -> Column:
    """First 8 hex digits of ``md5('seed|customer_id|yyyy-MM-dd')`` as an
    unsigned number: a split key that does not depend on row order or
    partitioning, and keeps all rows of a customer-month together."""
    text = F.concat_ws(
        "|", F.lit(str(seed)), F.col("customer_id").cast("string"), F.date_format("month", "yyyy-MM-dd")
    )
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def with_split(df: DataFrame, seed: int = 0, test_pct: int = 20) -> DataFrame:
    """Add ``is_test``: about ``test_pct`` percent of customer-months."""
    return df.withColumn("is_test", (split_hash(seed) % 100) < F.lit(test_pct))


def _sql_double(value: float | None) -> str:
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def fit_min_max(df: DataFrame, columns: Sequence[str] = HISTORY_FEATURES, prefix: str = "scaled_") -> SQLTransformer:
    """Fit min-max bounds over all rows of ``df`` (one aggregate, two numbers
    per column reach the driver) and return the scaling stage."""
    bounds = df.agg(*[F.min(c).alias(f"lo_{c}") for c in columns], *[F.max(c).alias(f"hi_{c}") for c in columns]).first()
    return min_max_stage({c: (bounds[f"lo_{c}"], bounds[f"hi_{c}"]) for c in columns}, prefix)


def min_max_stage(bounds: dict[str, tuple[float | None, float | None]], prefix: str = "scaled_") -> SQLTransformer:
    """A saveable scaling stage for fixed bounds; constant columns give 0."""
    exprs = []
    for col, (lo, hi) in bounds.items():
        lo_s, hi_s = _sql_double(lo), _sql_double(hi)
        exprs.append(
            f"CASE WHEN {hi_s} > {lo_s} THEN (CAST({col} AS DOUBLE) - {lo_s}) / ({hi_s} - {lo_s}) "
            f"ELSE CAST(0.0 AS DOUBLE) END AS {prefix}{col}"
        )
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def scale_within_groups(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str] = HISTORY_FEATURES, prefix: str = "scaled_"
) -> DataFrame:
    """Min-max scale each column within each group of rows (constant -> 0).
    Bounds are a grouped aggregate joined back on the group keys."""
    bounds = df.groupBy(*group_cols).agg(
        *[F.min(c).alias(f"_lo_{c}") for c in columns], *[F.max(c).alias(f"_hi_{c}") for c in columns]
    )
    joined = df.join(bounds, list(group_cols), "inner")
    scaled = {}
    for c in columns:
        lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        scaled[f"{prefix}{c}"] = F.when(hi > lo, (F.col(c).cast("double") - lo) / (hi - lo)).otherwise(F.lit(0.0))
    return joined.withColumns(scaled).drop(*[f"_lo_{c}" for c in columns], *[f"_hi_{c}" for c in columns])


def category_indexer(columns: Sequence[str] = CATEGORY_FEATURES) -> StringIndexer:
    """Levels sorted ascending by code point; unseen levels get an extra index."""
    return StringIndexer(
        inputCols=list(columns),
        outputCols=[f"{c}_index" for c in columns],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )


def one_hot_stages(columns: Sequence[str] = CATEGORY_FEATURES) -> list:
    """Indexer and encoder: one slot per known level, none dropped.  The
    indexer reserves a last index for unseen levels; that category is the one
    the encoder drops, so unseen levels encode as all zeros."""
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in columns],
        outputCols=[f"{c}_onehot" for c in columns],
        dropLast=True,
    )
    return [category_indexer(columns), encoder]


def fit_feature_pipeline(df: DataFrame, scaler: SQLTransformer | None = None) -> PipelineModel:
    """Scaler, one-hot encoding and assembly into ``features``:
    scaled prior_discount, scaled prior_volume, territory slots, channel slots."""
    scaler = scaler or fit_min_max(df)
    assembler = VectorAssembler(
        inputCols=[f"scaled_{c}" for c in HISTORY_FEATURES] + [f"{c}_onehot" for c in CATEGORY_FEATURES],
        outputCol="features",
    )
    return Pipeline(stages=[scaler, *one_hot_stages(), assembler]).fit(df)


def slot_names(pipeline: PipelineModel) -> list[str]:
    """Names of the feature slots in slot order."""
    indexer = next(s for s in pipeline.stages if hasattr(s, "labelsArray"))
    names = list(HISTORY_FEATURES)
    for col, labels in zip(CATEGORY_FEATURES, indexer.labelsArray):
        names += [f"{col}={level}" for level in labels]
    return names


def one_hot_arrays(transformed: DataFrame) -> DataFrame:
    return transformed.select(
        *KEY_COLUMNS,
        *[vector_to_array(f"{c}_onehot").cast("array<int>").alias(f"{c}_onehot") for c in CATEGORY_FEATURES],
    )


def feature_arrays(transformed: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keys and the feature vector as ``array<double>``, slot names in the
    column metadata under ``slot_names``."""
    return transformed.select(
        *KEY_COLUMNS,
        vector_to_array("features").alias("features", metadata={"slot_names": list(names)}),
    )
