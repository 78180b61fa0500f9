"""Saving and reloading fitted pipelines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from salescope.sources.storage import publish, published, read_published, run_path, work_path


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline (preprocessing included) to a folder."""
    model.write().overwrite().save(path)
    mark_saved(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def is_saved(path: str) -> bool:
    """Whether a pipeline was saved at ``path`` to the end.  Storage errors
    other than a missing folder are raised."""
    spark = SparkSession.getActiveSession()
    place = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/stages")
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(place) and files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{path}-saved"))


def mark_saved(path: str) -> None:
    """Leave a mark beside a pipeline that is completely written."""
    spark = SparkSession.getActiveSession()
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}-saved")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark, True).close()


def load_or_fit(path: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
    """Reload the pipeline saved at ``path``; only when none is there (or an
    earlier save did not finish), fit one, save it, and reload it so callers
    always score with the saved artefact."""
    if not is_saved(path):
        save_model(fit(), path)
    return PipelineModel.load(path)


def save_named(spark: SparkSession, model: PipelineModel, name: str) -> str:
    """Save a pipeline as the latest one of a name and return its folder.
    Earlier ones stay; a model counts only once it is completely written."""
    path = save_model(model, run_path(spark, "models", "named"))
    index = work_path(spark, "models", "names", name)
    number = int((published(spark, index) or ["0"])[-1]) + 1
    while True:
        try:
            publish(spark, f"{index}/{number:012d}", path)
            return path
        except FileExistsError:
            number += 1


def load_latest(spark: SparkSession, name: str) -> PipelineModel | None:
    """The model last saved under a name, or None."""
    index = work_path(spark, "models", "names", name)
    numbers = published(spark, index)
    return load_model(read_published(spark, f"{index}/{numbers[-1]}")) if numbers else None
