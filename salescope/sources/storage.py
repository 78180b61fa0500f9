"""Where jobs keep what they write: tables, models, stream progress.

Everything goes below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder, so that
written tables and models survive the loss of any executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints, the same in every
    session that names it.

    A single-machine (``local``) session without one gets a fresh private
    folder; a cluster session must name its shared folder."""
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir() and (named or sc.master.startswith("local")):
        sc.setCheckpointDir(named or tempfile.mkdtemp(prefix="salescope-"))
    # Spark checkpoints to a folder of its own per session, inside the named one.
    session_dir = sc.getCheckpointDir()
    root = named or (session_dir and session_dir.rstrip("/").rpartition("/")[0])
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; salescope writes its tables, models "
            "and stream progress below that shared folder"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to."""
    return shared_root(spark)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below ``<checkpoint dir>/salescope``."""
    return "/".join([shared_root(spark), "salescope", *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path for one run, so concurrent or repeated runs never collide."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def data_key(spark: SparkSession, *paths: str) -> str:
    """A short key of what lies at the paths: it changes with any file's name,
    size or time.  Only the listing is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    marks = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("mark"))
    return stable_key(*marks.agg(F.count("*"), F.sum("mark")).first())


def stable_key(*values: object) -> str:
    """A short deterministic key for naming artefacts derived from inputs."""
    text = "|".join(str(v) for v in values)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def publish(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file whole, in one step.  Of several jobs that publish the
    same path only one succeeds; the others get a ``FileExistsError``."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    place, conf = hadoop.Path(path), spark._jsc.hadoopConfiguration()
    draft = hadoop.Path(place.getParent(), f"_{uuid.uuid4().hex}")
    stream = place.getFileSystem(conf).create(draft, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    without_overwriting = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(place.toUri(), conf).rename(draft, place, without_overwriting)
    except Py4JJavaError as error:
        place.getFileSystem(conf).delete(draft, False)
        if "FileAlreadyExistsException" in str(error.java_exception):
            raise FileExistsError(path) from None
        raise


def published(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files published in a folder, in order; none if it is missing."""
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in files.listStatus(place)] if files.exists(place) else []
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_published(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()["value"]
