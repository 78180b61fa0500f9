"""One standard spelling for every name that distributors write in several ways."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def name_key(value: Column) -> Column:
    """What all spellings of a name share: letters in lower case, no spaces around."""
    return F.lower(F.trim(value))


def spelling_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, value and rows: how many rows hold each text as stored."""
    texts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return rows.select(F.explode(texts).alias("text")).select("text.*").where("value is not null").groupBy("column_name", "value").agg(F.count("*").alias("rows"))


def standard_spellings(counts: DataFrame) -> DataFrame:
    """Map every spelling to the one of its name that most rows use; on ties, to
    the first by code point."""
    named = counts.withColumn("_name", name_key(F.col("value")))
    best = named.groupBy("column_name", "_name").agg(F.min(F.struct((-F.col("rows")).alias("order"), "value"))["value"].alias("standard"))
    return named.join(best, ["column_name", "_name"]).select("column_name", "value", "standard", "rows")


def standardise(rows: DataFrame, spellings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with the texts of some columns in their standard spelling; a text
    that the map does not know, and null, stays as it is."""
    names = rows.columns
    for column in columns:
        known = spellings.where(F.col("column_name") == column).select(F.col("value").alias("_stored"), F.col("standard").alias("_standard"))
        rows = rows.join(known, F.col(column) == F.col("_stored"), "left").withColumn(column, F.coalesce("_standard", column)).drop("_stored", "_standard")
    return rows.select(*names)
