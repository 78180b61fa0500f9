"""Purchase history of the target brand, the model tables and the base table.

Two history definitions are offered:

* ``same_month`` is the historical definition.  History rows exist only
  for target-brand lines and are joined back on the exact month, so a month
  without a target purchase has history 0 and a non-zero feature implies the
  label: the features leak it.  That definition also joined history back twice
  on a non-unique key, multiplying rows; ``prior_discount`` here is the
  closed form of the value that repeated join assigns, computed without ever
  materialising the multiplied rows.
* ``point_in_time`` sums the target lines of strictly earlier months, one row
  per customer-month, and is the one to use for any model meant to predict.

Running sums never put a customer's lines in one task: they are computed per
(customer, month) and per load minute within the month (``ordered``), and the
month level works on customer-month totals, whose count per customer is
bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.months import format_month, valid_month
from salescope.operators.ordered import chunked_exclusive_sums

DEFAULT_TARGET = "Alta Pils"

BASE_TABLE_COLUMNS = (
    "territory",
    "channel",
    "discount",
    "brand",
    "month",
    "customer_id",
    "volume",
    "label",
    "prior_volume",
    "prior_discount",
    "month_label",
)

MODEL_TABLE_COLUMNS = ("customer_id", "month", "territory", "channel", "prior_discount", "prior_volume", "label")


def dated_lines(clean: DataFrame) -> DataFrame:
    """Clean lines with a customer and a valid month, with the month added."""
    return clean.withColumn("month", valid_month("ym")).where(
        F.col("month").isNotNull() & F.col("customer_id").isNotNull()
    )


def is_target(target_brand: str) -> F.Column:
    return F.coalesce(F.col("brand") == F.lit(target_brand), F.lit(False))


def target_line_history(
    clean: DataFrame, target_brand: str = DEFAULT_TARGET, chunk_micros: int = 60_000_000
) -> DataFrame:
    """Per target-brand line: ``prior_volume`` and ``prior_discount``.

    Line order per customer is (month, loaded_at, source_file, source_row).
    ``prior_volume`` sums the volume of the customer's earlier target lines.
    ``prior_discount`` is ``sum(k * a)`` over the lines up to and including
    this one minus its own ``a``, with ``a = |discount|`` and ``k`` the number
    of target lines in that line's month.  Splitting each sum into earlier
    months and earlier lines of the same month gives::

        prior_volume   = V_before_month + v_before_line
        prior_discount = KA_before_month + k * a_before_line + (k - 1) * a

    Both are 0 when the line's own measure is null.
    """
    lines = dated_lines(clean).where(is_target(target_brand)).withColumn(
        "_a", F.coalesce(F.abs(F.col("discount")), F.lit(0.0))
    )
    monthly = lines.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("k"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("_vm"),
        F.sum("_a").alias("_am"),
    )
    earlier_months = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    monthly = monthly.select(
        "customer_id",
        "month",
        "k",
        F.coalesce(F.sum("_vm").over(earlier_months), F.lit(0.0)).alias("_v_before_month"),
        F.coalesce(F.sum(F.col("k") * F.col("_am")).over(earlier_months), F.lit(0.0)).alias("_ka_before_month"),
    )
    # Chunks are the load minutes of a customer-month: load time leads the
    # line order, so each chunk is a contiguous run of lines.  A month's chunk
    # count is bounded by its load window and a chunk's size by one minute of
    # loads, however many lines a key account sends.
    chunked = lines.withColumn("_load_chunk", F.floor(F.unix_micros("loaded_at") / F.lit(chunk_micros)))
    within = chunked_exclusive_sums(
        chunked,
        group_cols=["customer_id", "month"],
        chunk_cols=["_load_chunk"],
        order_cols=["loaded_at", "source_file", "source_row", "line_id"],
        values={"_v_before_line": "volume", "_a_before_line": "_a"},
    )
    joined = within.join(monthly, ["customer_id", "month"], "inner")
    prior_volume = F.when(
        F.col("volume").isNotNull(), F.col("_v_before_month") + F.col("_v_before_line")
    ).otherwise(F.lit(0.0))
    prior_discount = F.when(
        F.col("discount").isNotNull(),
        F.col("_ka_before_month") + F.col("k") * F.col("_a_before_line") + (F.col("k") - 1) * F.col("_a"),
    ).otherwise(F.lit(0.0))
    return joined.select(
        "line_id",
        "customer_id",
        "month",
        "loaded_at",
        "source_file",
        "source_row",
        "k",
        prior_volume.cast("double").alias("prior_volume"),
        prior_discount.cast("double").alias("prior_discount"),
    )


def history_join_fanout(clean: DataFrame, target_brand: str = DEFAULT_TARGET) -> DataFrame:
    """Rows the two same-month history join-backs would create per customer-month.

    The second number grows with the fourth power of a month's lines.  It is null
    where it is too large for a bigint, so one key account does not fail the job."""
    per_month = dated_lines(clean).groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_target(target_brand)).alias("k")
    )
    n, k = F.col("n"), F.col("k")
    second = F.try_multiply(F.try_multiply(F.try_multiply(n, k), k), k)
    return per_month.select(
        "customer_id",
        "month",
        n.cast("bigint").alias("n"),
        k.cast("bigint").alias("k"),
        F.when(k == 0, n).otherwise(n * k).cast("bigint").alias("first_join_rows"),
        F.when(k == 0, n).otherwise(second).cast("bigint").alias("second_join_rows"),
    )


def customer_dimensions(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, territory, channel) with both attributes present."""
    return (
        customers.where(F.col("territory").isNotNull() & F.col("channel").isNotNull())
        .select("customer_id", "territory", "channel")
        .distinct()
    )


def customer_months(clean: DataFrame, target_brand: str = DEFAULT_TARGET) -> DataFrame:
    """One row per active (customer_id, month): the label and the month's own
    target-brand volume and discount magnitude."""
    target = is_target(target_brand)
    return dated_lines(clean).groupBy("customer_id", "month").agg(
        F.max(target.cast("int")).alias("label"),
        F.coalesce(F.sum(F.when(target, F.col("volume"))), F.lit(0.0)).alias("_month_volume"),
        F.coalesce(F.sum(F.when(target, F.abs(F.col("discount")))), F.lit(0.0)).alias("_month_discount"),
    )


def point_in_time_history(clean: DataFrame, target_brand: str = DEFAULT_TARGET) -> DataFrame:
    """Per active customer-month: the label and target-brand volume and
    discount of strictly earlier months.  The window runs over a customer's
    months, at most one row per calendar month."""
    earlier = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return customer_months(clean, target_brand).select(
        "customer_id",
        "month",
        F.col("label").cast("int").alias("label"),
        F.coalesce(F.sum("_month_volume").over(earlier), F.lit(0.0)).cast("double").alias("prior_volume"),
        F.coalesce(F.sum("_month_discount").over(earlier), F.lit(0.0)).cast("double").alias("prior_discount"),
    )


def same_month_history(clean: DataFrame, target_brand: str = DEFAULT_TARGET) -> DataFrame:
    """Per active customer-month: the label and the largest same-month history
    values among its target lines (0 without target lines)."""
    history = target_line_history(clean, target_brand).groupBy("customer_id", "month").agg(
        F.max("prior_volume").alias("_hv"), F.max("prior_discount").alias("_hd")
    )
    months = customer_months(clean, target_brand)
    return months.join(history, ["customer_id", "month"], "left").select(
        "customer_id",
        "month",
        F.col("label").cast("int").alias("label"),
        F.coalesce(F.col("_hv"), F.lit(0.0)).cast("double").alias("prior_volume"),
        F.coalesce(F.col("_hd"), F.lit(0.0)).cast("double").alias("prior_discount"),
    )


def model_table(
    clean: DataFrame, customers: DataFrame, target_brand: str = DEFAULT_TARGET, history: str = "same_month"
) -> DataFrame:
    """One row per active (customer_id, month, territory, channel) with the two
    history features and the target-brand label.  A customer listed with two
    territories gets a row in each, with identical values."""
    if history == "same_month":
        months = same_month_history(clean, target_brand)
    elif history == "point_in_time":
        months = point_in_time_history(clean, target_brand)
    else:
        raise ValueError(f"unknown history {history!r}; use 'same_month' or 'point_in_time'")
    return months.join(customer_dimensions(customers), "customer_id", "inner").select(*MODEL_TABLE_COLUMNS)


def next_month_inputs(lines: DataFrame, customers: DataFrame, target_brand: str = DEFAULT_TARGET) -> DataFrame:
    """Model inputs of every listed customer for the month after the latest
    sales: one row per (customer_id, territory, channel), with the history of all
    months so far and 0 where there is none.

    Only the latest month comes back to the driver."""
    latest = lines.agg(F.max(valid_month("ym")).alias("month")).first()["month"]
    target = dated_lines(lines).where(is_target(target_brand))
    history = target.groupBy("customer_id").agg(F.sum("volume").alias("_volume"), F.sum(F.abs("discount")).alias("_discount"))
    return customer_dimensions(customers).join(history, "customer_id", "left").select(
        "customer_id",
        F.add_months(F.lit(latest).cast("date"), 1).alias("month"),
        "territory",
        "channel",
        F.coalesce("_discount", F.lit(0.0)).cast("double").alias("prior_discount"),
        F.coalesce("_volume", F.lit(0.0)).cast("double").alias("prior_volume"),
    )


def history_leak_check(same_month: DataFrame, point_in_time: DataFrame) -> DataFrame:
    """Per history definition and label: rows and rows with non-zero features."""

    def summary(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("label").agg(
            F.lit(name).alias("history"),
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(F.col("prior_volume") > 0).cast("bigint").alias("nonzero_volume"),
            F.count_if(F.col("prior_discount") > 0).cast("bigint").alias("nonzero_discount"),
        )

    return (
        summary(same_month, "same_month")
        .unionByName(summary(point_in_time, "point_in_time"))
        .select("history", F.col("label").cast("int"), "rows", "nonzero_volume", "nonzero_discount")
    )


def base_table(enriched: DataFrame, clean: DataFrame, target_brand: str = DEFAULT_TARGET, keep_order: bool = False) -> DataFrame:
    """The line-level analytical base table with point-in-time history.

    One row per enriched line with a valid month and a customer key (lines of a
    customer listed twice appear twice; lines of unknown customers keep null
    attributes).  History comes from clean lines, each counted once, joined on
    (customer_id, month).  With ``keep_order`` the landing identity columns are
    kept for ordering."""
    history = point_in_time_history(clean, target_brand).select(
        "customer_id", "month", "prior_volume", "prior_discount"
    )
    lines = enriched.withColumn("month", valid_month("ym")).where(
        F.col("month").isNotNull() & F.col("customer_id").isNotNull()
    )
    joined = lines.join(history, ["customer_id", "month"], "inner")
    cols = [
        "territory",
        "channel",
        "discount",
        "brand",
        "month",
        "customer_id",
        "volume",
        is_target(target_brand).cast("int").alias("label"),
        "prior_volume",
        "prior_discount",
        format_month("month").alias("month_label"),
    ]
    if keep_order:
        cols += ["loaded_at", "source_file", "source_row", "line_id"]
    return joined.select(*cols)


def dimension_values(base: DataFrame) -> DataFrame:
    """Distinct territories, channels and brands in order of first appearance.

    Rows are ordered by the landing identity of their line; copies of one line
    by territory, then channel, nulls last.  The first appearance of a value is
    a ``min(struct)`` aggregate, so only one row per distinct value is ranked."""
    order = F.struct(
        F.col("loaded_at"),
        F.col("source_file"),
        F.col("source_row"),
        F.col("line_id"),
        F.col("territory").isNull(),
        F.col("territory"),
        F.col("channel").isNull(),
        F.col("channel"),
    )
    long = base.select(
        order.alias("_order"),
        F.explode(
            F.array(
                F.struct(F.lit("territory").alias("dimension"), F.col("territory").alias("value")),
                F.struct(F.lit("channel").alias("dimension"), F.col("channel").alias("value")),
                F.struct(F.lit("brand").alias("dimension"), F.col("brand").alias("value")),
            )
        ).alias("_d"),
    ).select("_order", "_d.*")
    first = long.where(F.col("value").isNotNull()).groupBy("dimension", "value").agg(F.min("_order").alias("_first"))
    rank = Window.partitionBy("dimension").orderBy("_first")
    ranked = first.withColumn("position", F.row_number().over(rank).cast("int"))
    return ranked.select("dimension", "value", "position", (F.col("position") == 1).alias("is_default"))


def filter_slice(base: DataFrame, territory: str | None, channel: str | None, brand: str | None) -> DataFrame:
    """Rows equal to a territory, a channel and a brand; a null parameter
    matches nothing.  The equalities reach the Parquet scan of a stored table."""
    params = (("territory", territory), ("channel", channel), ("brand", brand))
    if any(value is None for _, value in params):
        return base.where(F.lit(False))
    cond = F.lit(True)
    for name, value in params:
        cond = cond & (F.col(name) == F.lit(value))
    return base.where(cond)


def slice_history_points(base: DataFrame, territory: str, channel: str, brand: str) -> DataFrame:
    return filter_slice(base, territory, channel, brand).select(
        "customer_id", "month", "prior_volume", "prior_discount", "label"
    )


def slice_is_empty(base: DataFrame, territory: str | None, channel: str | None, brand: str | None) -> DataFrame:
    """One row: how many rows the slice has and whether it is empty."""
    counted = filter_slice(base, territory, channel, brand).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return counted.select("rows", (F.col("rows") == 0).alias("is_empty"))
