"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written there rather than cached on executors, so that they survive
executor loss.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    It may be unset only in local mode, which falls back to a temporary folder deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="rollbook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/rollbook/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read the result back, by default in the same session.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    spark = spark or rows.sparkSession
    scratch_folder = _scratch_folder.get()
    path = (
        f"{scratch_folder}/{uuid4().hex}"
        if scratch_folder
        else new_scratch_path(spark, "table")
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measuring(
    rows: DataFrame, spark: SparkSession | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed in the same job.

    All metrics are ``None`` if Spark determines that the result is empty without running the job.
    """
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    materialized = materialize(rows.observe(observation, *metric_columns), spark)
    return materialized, dict.fromkeys(metrics) | observation.get


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike :func:`materialize`, this preserves partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in the block on exit, to bound a long-running job's storage use."""
    with own_folder(spark, f"{get_shared_folder(spark)}/rollbook/scratch") as folder:
        token = _scratch_folder.set(folder)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary folder in ``parent`` and delete it on exit."""
    folder = f"{parent}/{uuid4().hex}"
    make_folder(spark, folder)
    try:
        yield folder
    finally:
        filesystem, path = _resolve_hadoop_path(spark, folder)
        filesystem.delete(path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of ``location``, as Spark would resolve it."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert ``location`` to a URI that tasks can open with PyArrow."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return (
        filesystem.makeQualified(path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def get_modification_time(spark: SparkSession, location: str) -> int:
    """Return the modification time of a file or folder, in milliseconds since the epoch."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    if not filesystem.exists(path):
        raise FileNotFoundError(f"{location} does not exist")
    return filesystem.getFileStatus(path).getModificationTime()


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    return filesystem.getContentSummary(path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it is not a folder."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    if not filesystem.isDirectory(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def make_folder(spark: SparkSession, folder: str) -> None:
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    filesystem, path = _resolve_hadoop_path(spark, src)
    if not filesystem.rename(path, _resolve_hadoop_path(spark, dst)[1]):
        raise OSError(f"Could not rename {src} to {dst}")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
