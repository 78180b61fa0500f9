"""Helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from salescope.sources.storage import run_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def tidy_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query when it ends.

    For chains of jobs that write every result: nothing reads those files
    again, and otherwise they stay until the driver collects its garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table below the cluster's shared folder and read it back, so
    that later steps neither compute it again nor depend on any executor."""
    spark = table.sparkSession
    path = run_path(spark, "llm", name)
    with tidy_shuffles(spark):
        table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


class Scratch:
    """Helper tables of one computation, written below the cluster's shared
    folder and deleted when the block ends.

    What the block returns must therefore be ``stored``, not kept here."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root = spark, run_path(spark, "llm", name)
        self.kept: list[tuple[DataFrame, str]] = []

    def keep(self, table: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self.kept)}"
        with tidy_shuffles(self.spark):
            table.write.option("compression", "zstd").parquet(path)
        self.kept.append((self.spark.read.schema(table.schema).parquet(path), path))
        return self.kept[-1][0]

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that are no longer needed before the block ends."""
        for kept, path in self.kept:
            if any(kept is table for table in tables):
                self._delete(path)

    def _delete(self, path: str) -> None:
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        self._delete(self.root)
