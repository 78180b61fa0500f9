"""Sales reports over clean and enriched lines."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.bands import discount_band, revenue_band, volume_band
from salescope.functions.months import valid_month
from salescope.functions.ratios import discount_ratio, nonzero_ratio

KPI_COLUMNS = (
    "territory",
    "channel",
    "customers",
    "ratio_min",
    "ratio_max",
    "ratio_mean",
    "revenue_min",
    "revenue_max",
    "revenue_mean",
    "revenue_sum",
    "volume_min",
    "volume_max",
    "volume_mean",
    "volume_sum",
)
from salescope.operators.cleaning import dedupe_customers


def with_ratio_and_bands(lines: DataFrame) -> DataFrame:
    """Add the discount ratio, its non-zero form and the three bands."""
    return lines.withColumn("ratio", discount_ratio("discount", "net_revenue")).withColumns(
        {
            "ratio_nonzero": nonzero_ratio("ratio"),
            "volume_band": volume_band("volume"),
            "revenue_band": revenue_band("net_revenue"),
            "discount_band": discount_band("ratio"),
        }
    )


def line_discount_bands(clean: DataFrame) -> DataFrame:
    return with_ratio_and_bands(clean).select(
        "line_id", "ratio", "ratio_nonzero", "volume_band", "revenue_band", "discount_band"
    )


def revenue_volume_points(enriched: DataFrame) -> DataFrame:
    """The rows behind a revenue-versus-volume scatter coloured by discount band."""
    return enriched.select(
        "line_id", "volume", "net_revenue", discount_band(discount_ratio("discount", "net_revenue")).alias("discount_band")
    )


def grid_bin(value: str, width: float) -> Column:
    """Number of the grid cell of ``width`` that a value falls in.  All values
    below 0 share cell -1, and all from 100 widths on share cell 100."""
    return F.floor(F.greatest(F.least(F.col(value) / F.lit(float(width)), F.lit(100.0)), F.lit(-1.0))).cast("int")


def revenue_volume_grid(lines: DataFrame, customers: DataFrame, volume_width: float = 1, revenue_width: float = 100_000) -> DataFrame:
    """Points of the revenue-versus-volume scatter per grid cell and discount
    band, so that the chart stays drawable for any number of lines.

    Lines are counted before they meet the customer sheet; those of a customer
    with several sheet rows then count once per row, as in the scatter itself."""
    cells = ["discount_band", "volume_bin", "revenue_bin"]
    counted = (
        lines.where(F.col("volume").isNotNull() & F.col("net_revenue").isNotNull())
        .select(
            "customer_id",
            discount_band(discount_ratio("discount", "net_revenue")).alias("discount_band"),
            grid_bin("volume", volume_width).alias("volume_bin"),
            grid_bin("net_revenue", revenue_width).alias("revenue_bin"),
        )
        .groupBy("customer_id", *cells)
        .agg(F.count(F.lit(1)).alias("counted"))
    )
    repeats = dedupe_customers(customers).groupBy("customer_id").agg(F.count(F.lit(1)).alias("repeats"))
    points = F.sum(F.col("counted") * F.coalesce("repeats", F.lit(1)))
    return counted.join(repeats, "customer_id", "left").groupBy(*cells).agg(points.cast("bigint").alias("points"))


CUBE_KEYS = ("month", "segment", "territory")
CUBE_SUMS = ("volume", "revenue", "discount")


def customer_sales(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines, volume, revenue and discount of every customer by month, segment
    and territory, from which ``sales_cube`` is made.

    Lines without a customer on the sheet, valid month, segment or territory
    drop out.  The rest are summed up before the join, so it handles no single
    lines."""
    totals = (
        lines.withColumn("month", valid_month("ym"))
        .where(F.col("customer_id").isNotNull() & F.col("month").isNotNull() & F.col("segment").isNotNull())
        .groupBy("customer_id", "month", "segment")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("volume").alias("volume"),
            F.sum("net_revenue").alias("revenue"),
            F.sum(F.abs("discount")).alias("discount"),
        )
    )
    placed = dedupe_customers(customers).where(F.col("territory").isNotNull()).select("customer_id", "territory")
    return totals.join(placed, "customer_id")


def sales_cube(sales: DataFrame) -> DataFrame:
    """Lines, customers, volume, revenue, price and discount by month, segment
    and territory, with every subtotal; a null key means all of its values.

    ``sales`` is a stored table of ``customer_sales``.  Each kind of subtotal
    reads it by itself, so that a task holds the customers of one kind, not of
    all eight at once."""

    def totals(kept: tuple[str, ...]) -> DataFrame:
        sums = [F.sum(c).alias(c) for c in ("lines", *CUBE_SUMS)]
        by_customer = sales.groupBy("customer_id", *kept).agg(*sums)
        keys = [F.col(c) if c in kept else F.lit(None).cast(sales.schema[c].dataType).alias(c) for c in CUBE_KEYS]
        return by_customer.groupBy(*kept).agg(*sums, F.count(F.lit(1)).alias("customers")).select(*keys, "lines", "customers", *CUBE_SUMS)

    kinds = [kept for size in range(len(CUBE_KEYS) + 1) for kept in combinations(CUBE_KEYS, size)]
    # The total over an empty table has no lines and is left out.
    cube = reduce(DataFrame.unionByName, map(totals, kinds)).where("lines > 0")
    return cube.select(*CUBE_KEYS, "lines", "customers", *[F.coalesce(c, F.lit(0.0)).alias(f"{c}_sum") for c in CUBE_SUMS]).withColumns(
        {
            "unit_revenue": F.try_divide(F.col("revenue_sum"), F.col("volume_sum")),
            "discount_ratio": F.try_divide(F.col("discount_sum"), F.col("discount_sum") + F.col("revenue_sum")),
        }
    )


def kpi_partials(enriched: DataFrame) -> DataFrame:
    """Per (territory, channel, customer_id): mergeable partial statistics.

    The grain keeps distinct customers countable after merging, and a
    dominant customer collapses to one row per map task before any shuffle.
    Unmatched lines and null territory or channel drop out."""
    rows = enriched.where(F.col("matched") & F.col("territory").isNotNull() & F.col("channel").isNotNull())
    return customer_totals(rows, "territory", "channel", "customer_id")


def customer_totals(lines: DataFrame, *keys: str) -> DataFrame:
    """Extremes, sums and counts of ratio, revenue and volume per key."""
    rows = lines.withColumn("ratio", discount_ratio("discount", "net_revenue"))
    aggs = []
    for name, col in (("ratio", "ratio"), ("revenue", "net_revenue"), ("volume", "volume")):
        aggs += [
            F.min(col).alias(f"{name}_min"),
            F.max(col).alias(f"{name}_max"),
            F.sum(col).alias(f"{name}_total"),
            F.count(col).alias(f"{name}_n"),
        ]
    return rows.groupBy(*keys).agg(*aggs)


def kpis_from_partials(partials: DataFrame) -> DataFrame:
    """Merge partial statistics into the territory and channel KPIs."""
    aggs = [F.count_distinct("customer_id").cast("bigint").alias("customers")]
    for name in ("ratio", "revenue", "volume"):
        total = F.sum(f"{name}_total")
        n = F.sum(f"{name}_n")
        aggs += [
            F.min(f"{name}_min").cast("double").alias(f"{name}_min"),
            F.max(f"{name}_max").cast("double").alias(f"{name}_max"),
            F.try_divide(total, n).cast("double").alias(f"{name}_mean"),
        ]
        if name != "ratio":
            aggs.append(F.coalesce(total, F.lit(0.0)).cast("double").alias(f"{name}_sum"))
    return partials.groupBy("territory", "channel").agg(*aggs).select(*KPI_COLUMNS)


def territory_channel_kpis(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct customers and discount, revenue and volume statistics per
    territory and channel.

    Lines are summed up per customer before they meet the customer sheet, so
    the join sees one row per customer however many lines a key account has.
    A customer with several sheet rows counts once for each."""
    totals = customer_totals(lines.where(F.col("customer_id").isNotNull()), "customer_id")
    placed = dedupe_customers(customers).where(F.col("territory").isNotNull() & F.col("channel").isNotNull())
    return kpis_from_partials(totals.join(placed.select("customer_id", "territory", "channel"), "customer_id"))


def approx_distinct_customers(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct customers per territory and channel,
    with the exact joined-row count; one aggregation, no distinct shuffle."""
    rows = enriched.where(F.col("matched") & F.col("territory").isNotNull() & F.col("channel").isNotNull())
    return rows.groupBy("territory", "channel").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_approx"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def brand_unit_revenue(enriched: DataFrame) -> DataFrame:
    """Revenue, volume and revenue per unit of volume per brand as stored."""
    return (
        enriched.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(
            F.coalesce(F.sum("net_revenue"), F.lit(0.0)).alias("revenue_sum"),
            F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume_sum"),
        )
        .withColumn("unit_revenue", F.try_divide(F.col("revenue_sum"), F.col("volume_sum")))
    )


def _share(enriched: DataFrame, key: str, with_unit_revenue: bool) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("_all"),
        F.count("customer_id").alias("line_count"),
    ]
    if with_unit_revenue:
        aggs += [F.sum("net_revenue").alias("_rev"), F.sum("volume").alias("_vol")]
    grouped = enriched.groupBy(key).agg(*aggs)
    # The grouped table has one row per distinct value; the total and the
    # ranking run over it, not over the lines.
    total = F.sum("_all").over(Window.partitionBy())
    shared = grouped.withColumn("_total", total).where(F.col(key).isNotNull())
    shared = shared.withColumn("share_pct", (F.lit(100.0) * F.col("line_count") / F.col("_total")).cast("double"))
    if with_unit_revenue:
        shared = shared.withColumn(
            "unit_revenue",
            F.try_divide(F.coalesce(F.col("_rev"), F.lit(0.0)), F.coalesce(F.col("_vol"), F.lit(0.0))),
        )
    rank = Window.orderBy(F.col("share_pct").asc(), F.col(key).asc())
    return shared.withColumn("position", F.row_number().over(rank).cast("int"))


def brand_share(enriched: DataFrame) -> DataFrame:
    """Lines per brand as a percent of all lines, ranked by ascending share."""
    return _share(enriched, "brand", True).select(
        "brand", "share_pct", F.col("line_count").cast("bigint"), "unit_revenue", "position"
    )


def segment_share(enriched: DataFrame) -> DataFrame:
    """Lines per product segment as a percent of all lines, ranked ascending."""
    return _share(enriched, "segment", False).select(
        "segment", F.col("line_count").cast("bigint"), "share_pct", "position"
    )


def customer_month_lines(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Brand-bearing enriched lines per customer and month as stored (grain check).

    Lines are counted first; a customer with several sheet rows then has each
    of them once per row, as the join to the sheet would repeat them."""
    counted = (
        lines.where(F.col("customer_id").isNotNull() & F.col("ym").isNotNull())
        .groupBy("customer_id", "ym")
        .agg(F.count("brand").alias("counted"))
    )
    repeats = dedupe_customers(customers).groupBy("customer_id").agg(F.count(F.lit(1)).alias("repeats"))
    lines_joined = F.col("counted") * F.coalesce("repeats", F.lit(1))
    return counted.join(repeats, "customer_id", "left").select("customer_id", "ym", lines_joined.cast("bigint").alias("brand_lines"))


def brand_month_trend(enriched: DataFrame) -> DataFrame:
    """Per brand as stored and valid sales month: lines, volume, revenue and
    distinct buying customers over the enriched lines."""
    rows = enriched.withColumn("month", valid_month("ym")).where(F.col("brand").isNotNull() & F.col("month").isNotNull())
    return rows.groupBy("brand", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume_sum"),
        F.coalesce(F.sum("net_revenue"), F.lit(0.0)).alias("revenue_sum"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
    )
