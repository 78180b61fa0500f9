"""Score helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prior_volume_score(prior_volume: Column | str = "prior_volume", half_point: float = 50.0) -> Column:
    """A fixed, model-free propensity score ``v / (v + half_point)``.

    It rises with the volume a customer bought before and reaches 0.5 at
    ``half_point``; it is the baseline against which fitted models are read and
    a deterministic input for evaluation jobs."""
    v = F.col(prior_volume) if isinstance(prior_volume, str) else prior_volume
    v = v.cast("double")
    return F.try_divide(v, v + F.lit(float(half_point)))


def apply_threshold(score: Column | str = "score", threshold: float = 0.5) -> Column:
    """Class 1 when the score is at least the threshold (equality counts as 1)."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s >= F.lit(float(threshold)), 1).otherwise(0).cast("int")
