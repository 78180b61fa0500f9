"""Audit of landed files against the manifest that pins them.

The manifest pins each expected file by path, size and MD5 checksum.  Sizes
and checksums of the landed bytes are computed on the executors (``md5`` is a
built-in), and one full outer join on path finds files that landed without a
pin and pins whose file never landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_landed_files(landed: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per path found in either table with its status:
    ``ok`` (some pin matches size and MD5, hex case ignored), ``mismatch``,
    ``missing`` (pinned, never landed) or ``unpinned`` (landed, no pin)."""
    actual = landed.select(
        F.col("path").alias("_l_path"),
        F.col("length").alias("actual_size"),
        F.lower(F.md5(F.col("content"))).alias("actual_md5"),
    )
    pins = manifest.select(F.col("path").alias("_m_path"), F.col("size"), F.lower(F.col("md5")).alias("_pin_md5"))
    joined = actual.join(pins, actual["_l_path"] == pins["_m_path"], "full")
    matches = (F.col("size") == F.col("actual_size")) & (F.col("_pin_md5") == F.col("actual_md5"))
    per_path = joined.groupBy(F.coalesce(F.col("_l_path"), F.col("_m_path")).alias("path")).agg(
        F.max("actual_size").alias("actual_size"),
        F.max("actual_md5").alias("actual_md5"),
        F.count("_m_path").cast("bigint").alias("pins"),
        F.max(F.coalesce(matches, F.lit(False))).alias("_ok"),
        F.max(F.col("_l_path").isNotNull()).alias("_landed"),
    )
    status = (
        F.when(~F.col("_landed"), F.lit("missing"))
        .when(F.col("pins") == 0, F.lit("unpinned"))
        .when(F.col("_ok"), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return per_path.select("path", "actual_size", "actual_md5", "pins", status.alias("status"))
