"""The run table: one long row per parameter or metric of a training run.

Runs are appended, never overwritten; each run writes its rows in one
append, so a failed run leaves no partial rows visible to readers of the
committed files.  A run claims its id before it starts, so that an id never
names two runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.sources.storage import publish, stable_key

RUN_TABLE_SCHEMA = "experiment string, run_id string, kind string, name string, value double"
RUN_COLUMNS = ("experiment", "run_id", "kind", "name", "value")


def metric_rows(metrics: DataFrame, experiment: str, run_id: str, names) -> DataFrame:
    """Turn a one-row metrics table into long ``kind = 'metric'`` rows."""
    wide = metrics.select(*[F.col(n).cast("double").alias(n) for n in names])
    long = wide.unpivot([], list(names), "name", "value")
    return long.select(
        F.lit(experiment).alias("experiment"),
        F.lit(run_id).alias("run_id"),
        F.lit("metric").alias("kind"),
        "name",
        F.col("value").cast("double"),
    )


def param_rows(spark: SparkSession, params: dict[str, float | None], experiment: str, run_id: str) -> DataFrame:
    rows = [(experiment, run_id, "param", k, None if v is None else float(v)) for k, v in params.items()]
    return spark.createDataFrame(rows, RUN_TABLE_SCHEMA)


def claim_run(spark: SparkSession, table_path: str, run_id: str) -> None:
    """Reserve a run id for one run; a used id raises a ``ValueError``, also
    where two runs ask for it at once."""
    try:
        publish(spark, f"{table_path}-ids/{stable_key(run_id)}", run_id)
    except FileExistsError:
        raise ValueError(f"run id {run_id!r} has been used; every run needs its own") from None


def append_run(rows: DataFrame, table_path: str) -> None:
    rows.select(*RUN_COLUMNS).write.mode("append").parquet(table_path)


def read_run(spark: SparkSession, table_path: str, run_id: str) -> DataFrame:
    return spark.read.schema(RUN_TABLE_SCHEMA).parquet(table_path).where(F.col("run_id") == F.lit(run_id))
