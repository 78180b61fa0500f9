"""Left-open, right-closed bands with a catch-all label.

Each band is ``(label, lower, upper)`` meaning ``lower < x <= upper``; a band
with ``lower == upper`` matches exactly that value.  Values matching no band
(including null) get the fallback label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Volume bands in cases; volume <= 1 or missing falls to the catch-all.
VOLUME_BANDS = (
    ("(1-1.5]", 1.0, 1.5),
    ("(1.5-2.5]", 1.5, 2.5),
    ("(2.5-9.5]", 2.5, 9.5),
)
VOLUME_FALLBACK = ">9.5"

# Net revenue bands in currency units; negative or missing revenue falls to the catch-all.
REVENUE_BANDS = (
    ("0", 0.0, 0.0),
    ("(0-2.6M]", 0.0, 2_600_000.0),
    ("(2.6M-3.5M]", 2_600_000.0, 3_500_000.0),
    ("(3.5M-34M]", 3_500_000.0, 34_000_000.0),
)
REVENUE_FALLBACK = ">34M"

# Discount-ratio bands; a ratio missing or outside [0, 1] is "not applicable".
DISCOUNT_BANDS = (
    ("0%", 0.0, 0.0),
    ("(0%-20%]", 0.0, 0.2),
    ("(20%-40%]", 0.2, 0.4),
    ("(40%-60%]", 0.4, 0.6),
    ("(60%-80%]", 0.6, 0.8),
    ("(80%-100%]", 0.8, 1.0),
)
DISCOUNT_FALLBACK = "No_Aplica"


def band(value: Column | str, bands: Sequence[tuple[str, float, float]], fallback: str) -> Column:
    """A ``CASE WHEN`` chain over the bands, first match wins."""
    x = F.col(value) if isinstance(value, str) else value
    expr = None
    for label, lower, upper in bands:
        cond = (x == F.lit(lower)) if lower == upper else ((x > F.lit(lower)) & (x <= F.lit(upper)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(fallback))


def volume_band(volume: Column | str = "volume", bands=VOLUME_BANDS, fallback: str = VOLUME_FALLBACK) -> Column:
    return band(volume, bands, fallback)


def revenue_band(net_revenue: Column | str = "net_revenue", bands=REVENUE_BANDS, fallback: str = REVENUE_FALLBACK) -> Column:
    return band(net_revenue, bands, fallback)


def discount_band(ratio: Column | str = "ratio", bands=DISCOUNT_BANDS, fallback: str = DISCOUNT_FALLBACK) -> Column:
    return band(ratio, bands, fallback)
