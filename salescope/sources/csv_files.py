"""CSV export and re-import of the analytical base table.

Writes a folder of part files with a header row and no index column.  Quotes
are doubled, surrounding spaces are kept and quoted fields may span lines, so
text with commas, quotes, line breaks, padding or non-ASCII letters reads back
unchanged with the declared schema.  Nulls are empty fields; empty text is
written as a quoted empty field and reads back as empty text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.months import format_month

BASE_TABLE_SCHEMA = (
    "territory string, channel string, discount double, brand string, month date, customer_id bigint, "
    "volume double, label int, prior_volume double, prior_discount double, month_label string"
)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def read_base_table_csv(spark: SparkSession, path: str, schema: str = BASE_TABLE_SCHEMA) -> DataFrame:
    """Read an exported base table with its declared schema; the month is
    parsed from its ISO date text and its label rebuilt as ``YYYY-MM``.

    Only unquoted empty fields are null.  Spark also takes any text that equals
    its null marker as null, so each read draws a marker that no file can hold."""
    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("nullValue", uuid.uuid4().hex)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.withColumn("month_label", F.coalesce(format_month("month"), F.col("month_label")))
