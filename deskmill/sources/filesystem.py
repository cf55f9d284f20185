"""File and directory helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Directories that this process has published as disposable. `discard` may only delete these.
_temp_dirs: set[str] = set()


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, excluding those Spark treats as hidden; empty if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the listing in the JVM, because fetching a long one entry by entry over Py4J takes seconds.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    names = map(posixpath.basename, listing.splitlines())
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_partition_values(spark: SparkSession, directory: str, key: str) -> list[int]:
    """Return the integer values of the ``key=value`` partition directories in ascending order."""
    prefix = f"{key}="
    return sorted(
        int(name.removeprefix(prefix))
        for name in list_names(spark, directory)
        if name.startswith(prefix)
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a directory, in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Count the row groups in a Parquet file. A row group cannot be split across tasks."""
    _, hadoop_path = _get_fs_and_path(spark, path)
    reader = _get_jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    return (
        reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
        .getBlocks()
        .size()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if ``target`` already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a directory from `make_temporary_folder` and delete it when the context exits."""
    temp_dir = make_temporary_folder(spark, parent, prefix)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def publishing(
    spark: SparkSession, target: str, disposable: bool = False
) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``target`` when the context exits successfully.

    Readers never see a partially written ``target``, provided that the file system renames atomically.
    """
    staging_path = posixpath.join(
        posixpath.dirname(target.rstrip("/")), f"_draft-{uuid4().hex}"
    )
    yield staging_path
    rename(spark, staging_path, target)
    if disposable:
        _temp_dirs.add(target)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a directory only if this process published it as disposable."""
    if path in _temp_dirs:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        _temp_dirs.remove(path)
