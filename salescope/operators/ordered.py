"""Running sums over ordered rows without funnelling a group into one task.

A window ``partitionBy(k).orderBy(o)`` puts every row of a key in one task.
When one key can hold a third of all rows (a key account, a single score
column), that task becomes the job.  The helpers here split the ordered rows
into chunks, sum each chunk, prefix-sum the (few) chunk totals, and add the
offsets back to running sums computed inside each chunk.  The result equals the
single-window result exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.sources.storage import ensure_checkpoint_dir


def chunked_exclusive_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    chunk_cols: Sequence[str],
    order_cols: Sequence[str],
    values: dict[str, str],
) -> DataFrame:
    """Add, per row, the sum of each value over the rows of its group that come
    strictly before it in the order ``chunk_cols + order_cols``.

    ``chunk_cols`` must be a prefix of the row order whose value ranges are
    contiguous (for example a source file within a month); each chunk is
    summed once, so the window over chunk totals sees one row per chunk and the
    window over lines sees one chunk.  ``values`` maps output name to input
    column.  Sums skip nulls and an empty sum is 0.
    """
    group_cols = list(group_cols)
    chunk_cols = list(chunk_cols)
    key = group_cols + chunk_cols
    totals = df.groupBy(*key).agg(*[F.sum(src).alias(f"_t_{out}") for out, src in values.items()])
    before_chunk = Window.partitionBy(*group_cols).orderBy(*chunk_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *key,
        *[F.coalesce(F.sum(f"_t_{out}").over(before_chunk), F.lit(0.0)).alias(f"_o_{out}") for out in values],
    )
    before_row = Window.partitionBy(*key).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    within = df.withColumns(
        {f"_w_{out}": F.coalesce(F.sum(src).over(before_row), F.lit(0.0)) for out, src in values.items()}
    )
    joined = within.join(offsets, on=key, how="inner")
    return joined.withColumns({out: F.col(f"_o_{out}") + F.col(f"_w_{out}") for out in values}).drop(
        *[f"_o_{out}" for out in values], *[f"_w_{out}" for out in values]
    )


def ranged_running_sums(
    df: DataFrame,
    order_col: str,
    values: dict[str, str],
    partition_cols: Sequence[str] = (),
    descending: bool = False,
    inclusive: bool = True,
    ranges: int | None = None,
) -> DataFrame:
    """Running sums of ``values`` in ``order_col`` order within each partition
    (or over the whole table when ``partition_cols`` is empty).

    Spark deals the rows to ranges of the order, and the dealt rows are
    checkpointed with their range's number.  Each range is summed, the totals
    (one row per range and partition in it) are prefix-summed and joined back,
    and the final window runs inside one range.  There are as many ranges as
    the session has shuffle partitions, fewer for a small table, unless
    ``ranges`` fixes their number.  ``order_col`` values must be distinct
    within a partition for a deterministic ``ROWS`` frame; callers aggregate
    ties first.
    """
    parts = list(partition_cols)
    ensure_checkpoint_dir(df.sparkSession)
    order = [*parts, order_col]
    dealt = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    # Every later step must see a row in the same range, so the numbers are kept.
    dealt = dealt.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    key = [*parts, "_range"]
    direction = F.desc if descending else F.asc
    totals = dealt.groupBy(*key).agg(*[F.sum(src).alias(f"_t_{out}") for out, src in values.items()])
    earlier = Window.partitionBy(*parts).orderBy(direction("_range")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *key, *[F.coalesce(F.sum(f"_t_{out}").over(earlier), F.lit(0)).alias(f"_o_{out}") for out in values]
    )
    upper = 0 if inclusive else -1
    frame = Window.partitionBy(*key).orderBy(direction(order_col)).rowsBetween(Window.unboundedPreceding, upper)
    within = dealt.withColumns({f"_w_{out}": F.coalesce(F.sum(src).over(frame), F.lit(0)) for out, src in values.items()})
    summed = within.join(offsets, on=key, how="inner")
    summed = summed.withColumns({out: F.col(f"_o_{out}") + F.col(f"_w_{out}") for out in values})
    return summed.drop("_range", *[f"_o_{out}" for out in values], *[f"_w_{out}" for out in values])


def exact_quantiles(
    long_df: DataFrame,
    group_col: str,
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str],
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value_col`` per group.

    For ``q`` the result is the value at 0-based position ``q * (n - 1)`` of the
    sorted non-null values, interpolated between neighbours (the definition of
    pandas, DuckDB ``quantile_cont`` and Spark ``percentile``).  Returns one
    row per group with one column per name."""
    vals = long_df.where(F.col(value_col).isNotNull())
    freq = vals.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("count"))
    return quantiles_from_counts(freq, group_col, value_col, "count", probs, names)


def _position(q: float):
    """0-based position ``q * (n - 1)`` of quantile ``q`` among ``_n`` values."""
    return F.lit(float(q)) * (F.col("_n") - 1)


def quantiles_from_counts(
    freq: DataFrame,
    group_col: str,
    value_col: str,
    count_col: str,
    probs: Sequence[float],
    names: Sequence[str],
) -> DataFrame:
    """``exact_quantiles`` from a table of (group, distinct value, count).

    Instead of holding every value of a group in one buffer, cumulative counts
    come from ``ranged_running_sums`` and only the rows holding the wanted
    positions are kept."""
    freq = freq.select(group_col, value_col, F.col(count_col).alias("_cnt"))
    cum = ranged_running_sums(freq, value_col, {"_cum_end": "_cnt"}, partition_cols=[group_col])
    cum = cum.withColumn("_cum_start", F.col("_cum_end") - F.col("_cnt"))
    sizes = freq.groupBy(group_col).agg(F.sum("_cnt").alias("_n"))
    targets = sizes.select(
        group_col,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("_name"),
                        F.floor(_position(q)).alias("_lo"),
                        (_position(q) - F.floor(_position(q))).alias("_frac"),
                    )
                    for q, name in zip(probs, names)
                ]
            )
        ).alias("_t"),
    ).select(group_col, "_t.*")
    lo_hit = (F.col("_cum_start") <= F.col("_lo")) & (F.col("_lo") < F.col("_cum_end"))
    hi_hit = (F.col("_cum_start") <= F.col("_lo") + 1) & (F.col("_lo") + 1 < F.col("_cum_end"))
    hits = cum.join(F.broadcast(targets), on=group_col, how="inner").where(lo_hit | hi_hit)
    picked = hits.groupBy(group_col, "_name").agg(
        F.max(F.when(lo_hit, F.col(value_col))).alias("_v_lo"),
        F.max(F.when(hi_hit, F.col(value_col))).alias("_v_hi"),
        F.max("_frac").alias("_frac"),
    )
    value = F.when(
        (F.col("_frac") == 0) | F.col("_v_hi").isNull(), F.col("_v_lo")
    ).otherwise(F.col("_v_lo") + F.col("_frac") * (F.col("_v_hi") - F.col("_v_lo")))
    return picked.groupBy(group_col).agg(
        *[F.max(F.when(F.col("_name") == name, value)).alias(name) for name in names]
    )
