"""Column expressions used across the operators."""

from salescope.functions.bands import (
    DISCOUNT_BANDS,
    REVENUE_BANDS,
    VOLUME_BANDS,
    band,
    discount_band,
    revenue_band,
    volume_band,
)
from salescope.functions.cleaning import BUSINESS_COLUMNS, MEASURE_COLUMNS, nan_to_null
from salescope.functions.months import format_month, valid_month
from salescope.functions.scores import apply_threshold, prior_volume_score

__all__ = [
    "BUSINESS_COLUMNS",
    "DISCOUNT_BANDS",
    "MEASURE_COLUMNS",
    "REVENUE_BANDS",
    "VOLUME_BANDS",
    "apply_threshold",
    "band",
    "discount_band",
    "format_month",
    "nan_to_null",
    "prior_volume_score",
    "revenue_band",
    "valid_month",
    "volume_band",
]
