"""How far the inputs and the label of the propensity model have moved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.ordered import ranged_running_sums

NUMBERS = ("prior_discount", "prior_volume")
NAMES = ("territory", "channel", "label")
DRIFT_SCHEMA = "month date, column_name string, rows bigint, drift double"


def tenth_edges(baseline: DataFrame) -> dict[str, list[float]]:
    """Per numeric column, the distinct values at which another tenth of the
    rows is reached; at most nine of each come back to the driver."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in NUMBERS])
    counts = baseline.groupBy(*NUMBERS).agg(F.count("*").alias("n")).select(F.explode(values).alias("v"), "n")
    counts = counts.select("v.*", "n").groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    sums = ranged_running_sums(counts, "value", {"upto": "n"}, partition_cols=["column_name"])
    total = F.lit(baseline.count())
    tenths, before = (F.floor(10 * rows / total) for rows in (F.col("upto"), F.col("upto") - F.col("n")))
    edges = sums.where(F.least(tenths, F.lit(9)) > before).select("column_name", "value").collect()
    return {c: sorted(e["value"] for e in edges if e["column_name"] == c) for c in NUMBERS}


def monthly_drift(rows: DataFrame, months: int = 12) -> DataFrame:
    """Population stability index of every model column in each of the last
    ``months`` calendar months, against all rows before them.

    Numbers fall into bins that hold a tenth of the earlier rows each; every
    territory, channel and label is a bin of its own, a missing one as well.
    Half a row is added to each bin, so that empty ones have a share.  Without
    earlier rows there is nothing to compare with and no output.

    ``rows`` is read several times.  Its rows are counted by month and bins
    before they are taken apart by column."""
    spark = rows.sparkSession
    first = F.add_months(F.lit(rows.agg(F.max("month")).first()[0]).cast("date"), 1 - months)
    rows = rows.withColumn("checked", F.when(F.col("month") >= first, F.col("month")))
    sizes = {r["checked"]: r["count"] for r in rows.groupBy("checked").count().collect()}
    before = sizes.pop(None, 0)
    if not before:
        return spark.createDataFrame([], DRIFT_SCHEMA)
    edges = tenth_edges(rows.where("checked is null"))

    def bin_of(column: str):
        if column in NAMES:
            return F.col(column).cast("string")
        return sum((F.when(F.col(column) > e, 1).otherwise(0) for e in edges[column]), F.lit(0)).cast("string")

    columns = [*NUMBERS, *NAMES]
    counts = rows.select("checked", *[bin_of(c).alias(c) for c in columns]).groupBy("checked", *columns).agg(F.count("*").alias("n"))
    parts = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bin")) for c in columns])).alias("part")
    # The bins of numbers count even where no row falls into them.
    empty = spark.createDataFrame([(None, c, str(i), 0) for c in NUMBERS for i in range(len(edges[c]) + 1)], "checked date, column_name string, bin string, n long")
    counts = counts.select("checked", parts, "n").select("checked", "part.*", "n").unionByName(empty)
    counts = counts.groupBy("column_name", "bin", "checked").agg(F.sum("n").alias("n"))
    bins = counts.groupBy("column_name", "bin").agg(
        F.coalesce(F.sum(F.when(F.col("checked").isNull(), F.col("n"))), F.lit(0)).alias("earlier"),
        F.map_from_entries(F.collect_list(F.when(F.col("checked").isNotNull(), F.struct("checked", "n")))).alias("later"),
    )
    numbers = bins.groupBy("column_name").agg(F.count("*").alias("bins"))
    month = F.explode(F.array(*[F.struct(F.lit(m).alias("month"), F.lit(n).cast("long").alias("rows")) for m, n in sizes.items()])).alias("m")
    compared = bins.join(numbers, "column_name").select("*", month).select("*", "m.*")
    p = (F.coalesce(F.try_element_at("later", F.col("month")), F.lit(0)) + 0.5) / (F.col("rows") + F.col("bins") / 2)
    q = (F.col("earlier") + 0.5) / (F.lit(before) + F.col("bins") / 2)
    return compared.groupBy("month", "column_name", "rows").agg(F.sum((p - q) * F.ln(p / q)).alias("drift")).select("month", "column_name", "rows", "drift")
