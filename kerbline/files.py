"""Helpers for small files and scratch directories on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_HADOOP_PATH = "org.apache.hadoop.fs.Path"
_parent_scratch_dir: ContextVar[str | None] = ContextVar(
    "enclosing_scratch", default=None
)


def join(base_dir: str, *names: str) -> str:
    """Append path components to a directory given as a plain path or a URI."""
    return "/".join([str(base_dir).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, path
    ), _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"{path} could not be moved to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory written by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    return (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
        or join(spark.conf.get("spark.sql.warehouse.dir"), "scratch")
    )


class ScratchDirectory:
    """A temporary directory shared by all executors, deleted on application exit at the latest.

    It is created under the checkpoint directory, or Spark's warehouse directory if none is set.
    """

    def __init__(self, spark: SparkSession):
        parent = _parent_scratch_dir.get() or _get_scratch_root(spark)
        self.path = join(parent, f"kerbline-{uuid.uuid4().hex}")
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared scratch directory that is deleted on application exit and return its path."""
    return ScratchDirectory(spark).path


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so streams don't accumulate them."""
    scratch = ScratchDirectory(spark)
    token = _parent_scratch_dir.set(scratch.path)
    try:
        yield
    finally:
        _parent_scratch_dir.reset(token)
        scratch.remove()
