"""The stored clean sales table: one row per sale, whatever arrives how often.

The table is partitioned by sales month.  Merging new arrivals writes the
sales that are new to a folder of their own and then publishes a new version, a
small file that names the folders of every month.  Readers see the version
before or the one after, never a mixture, and a merge that is stopped or
repeated changes nothing that was not changed already.  Folders of earlier
versions stay until someone removes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescope.functions.cleaning import BUSINESS_COLUMNS, MEASURE_COLUMNS, nan_to_null
from salescope.operators.cleaning import LANDING_COLUMNS, LANDING_ORDER, same_sale, unknown_sales
from salescope.sources.storage import publish, published, read_published
from salescope.sources.tables import INVOICE_LINES_SCHEMA

CLEAN_COLUMNS = (*LANDING_COLUMNS, *BUSINESS_COLUMNS)
STORED_SCHEMA = StructType([INVOICE_LINES_SCHEMA[name] for name in CLEAN_COLUMNS])
TASK_ROWS = 500_000
"""Rows of a month, about, that are grouped and written together."""
MOST_FOLDERS = 20
"""Folders of a month; with more, its next new sales bring them together."""


def _latest(spark: SparkSession, path: str) -> tuple[int, dict[str, list[str]]]:
    """Number of the current version, 0 if there is none, and each month's folders."""
    names = published(spark, f"{path}/versions")
    if not names:
        return 0, {}
    folders = json.loads(read_published(spark, f"{path}/versions/{names[-1]}"))
    # Versions of older tables name a single folder for each month.
    return int(names[-1]), {part: [found] if isinstance(found, str) else found for part, found in folders.items()}


def version(spark: SparkSession, path: str) -> int:
    """Number of the table's current version; it grows with every change."""
    return _latest(spark, path)[0]


def _read(spark: SparkSession, folders: list[list[str]]) -> DataFrame:
    paths = [folder for month in folders for folder in month]
    return spark.read.schema(STORED_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], STORED_SCHEMA)


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the table; empty if nothing was merged yet."""
    return _read(spark, list(_latest(spark, path)[1].values()))


def _month() -> Column:
    return F.coalesce(F.col("ym").cast("string"), F.lit("none"))


def _first_arrivals(lines: DataFrame, month_rows: int) -> DataFrame:
    """The earliest arrival of every sale, with its month as ``part``.

    Lines are dealt to tasks by month, those of a large month to several, so
    that one shuffle and one sort serve both the grouping and the writing by
    month."""
    share = F.pmod(F.xxhash64("customer_id", "brand", "segment"), F.lit(1 + month_rows // TASK_ROWS))
    first = F.min(F.struct(*LANDING_ORDER, *[F.col(c).alias(f"_{c}") for c in MEASURE_COLUMNS])).alias("first")
    dealt = lines.withColumns({"part": _month(), "share": share}).repartition("part", "share")
    return dealt.groupBy("part", "share", *BUSINESS_COLUMNS).agg(first).select(
        "part",
        *[F.col(f"first.{c}").alias(c) for c in LANDING_COLUMNS],
        *[F.col(f"first._{c}").alias(c) if c in MEASURE_COLUMNS else F.col(c) for c in BUSINESS_COLUMNS],
    )


def merge_sales(arrivals: DataFrame, path: str) -> int:
    """Merge arriving sales lines into the table and return its version.

    Rows equal in all business columns (nulls equal, NaN read as null) are one
    sale, which keeps the landing identity of its earliest arrival.  New sales
    are added to their months.  Stored ones are compared by a hash first, and only
    those that may have arrived again are looked at whole; a month is written
    again only if one of its sales has an earlier arrival now.  If nothing is new
    or earlier, the version stays.  If another job changes the table meanwhile, a
    ``FileExistsError`` is raised and the merge can be repeated."""
    spark = arrivals.sparkSession
    number, folders = _latest(spark, path)
    lines = nan_to_null(arrivals.select(*CLEAN_COLUMNS))
    rows = {r["part"]: r["count"] for r in lines.groupBy(_month().alias("part")).count().collect()}
    folder = f"{path}/data/{uuid.uuid4().hex}"
    new, replaced = lines, set()
    if known := [folders[part] for part in rows if part in folders]:
        # Adding 0.0 makes -0.0 and 0.0, which are equal, hash alike.
        mark = F.xxhash64(*[F.col(c) + F.lit(0.0) if c in MEASURE_COLUMNS else F.col(c) for c in BUSINESS_COLUMNS]).alias("mark")
        stored, lines = (table.select("*", mark) for table in (_read(spark, known), lines))
        # Written, so that Spark knows how few they are before it joins them.
        lines.select("mark").join(stored.select("mark"), "mark", "left_semi").distinct().write.parquet(f"{folder}/again")
        again = spark.read.schema("mark long").parquet(f"{folder}/again")
        repeated, held = (table.join(again, "mark", "left_semi").select(*CLEAN_COLUMNS) for table in (lines, stored))
        new = lines.join(again, "mark", "left_anti").select(*CLEAN_COLUMNS).unionByName(unknown_sales(repeated, held))
        earlier = F.struct(*[F.col(f"_s.{c}") for c in LANDING_ORDER]) < F.struct(*[F.col(f"_k.{c}") for c in LANDING_ORDER])
        pairs = repeated.alias("_s").join(held.alias("_k"), same_sale()).where(earlier)
        replaced = {r["part"] for r in pairs.select(F.coalesce(F.col("_k.ym").cast("string"), F.lit("none")).alias("part")).distinct().collect()}
    added = {r["part"] for r in new.select(_month().alias("part")).distinct().collect()}
    if not added | replaced:
        return number
    replaced |= {part for part in added if len(folders.get(part, [])) >= MOST_FOLDERS}
    if replaced:
        whole = _read(spark, [folders[part] for part in replaced]).unionByName(lines.select(*CLEAN_COLUMNS).where(_month().isin(*replaced)))
        new = new.where(~_month().isin(*replaced)).unionByName(whole)
    _first_arrivals(new, max(rows.values())).write.partitionBy("part").parquet(f"{folder}/sales")
    now = {part: [*([] if part in replaced else folders.get(part, [])), f"{folder}/sales/part={part}"] for part in added | replaced}
    publish(spark, f"{path}/versions/{number + 1:012d}", json.dumps(folders | now))
    return number + 1
