"""Path operations on any file system that Spark supports (HDFS, object stores, local disk)."""

import re
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join `folder` and `parts` into a single path."""
    return "/".join([folder.rstrip("/"), *parts])


def glob_escape(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None if `path` is a folder or does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path) and (status := fs.getFileStatus(hadoop_path)).isFile():
        return status.getLen()
    return None


def folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under `folder` that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, join_path(glob_escape(folder), pattern))
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file, failing if `path` already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


class CreatedFolderTracker:
    """Tracks the folders created by this run and restricts cleanup to them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: set[str] = set()

    def claim(self, path: str) -> None:
        """Start tracking `path` before it is written. Existing paths are not tracked."""
        if not exists(self._spark, path):
            self._paths.add(path)

    def remove(self, keep: tuple[str, ...] = ()) -> None:
        """Delete the tracked folders, except those in `keep`."""
        for path in self._paths.difference(keep):
            fs, hadoop_path = _resolve_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)

    def remove_within(self, paths: Iterable[str]) -> None:
        """Delete the fully qualified `paths` that are inside a tracked folder."""
        resolved_folders = [_resolve_path(self._spark, path) for path in self._paths]
        tracked_prefixes = tuple(
            f"{fs.makeQualified(folder).toString()}/" for fs, folder in resolved_folders
        )
        for path in paths:
            if path.startswith(tracked_prefixes):
                fs, hadoop_path = _resolve_path(self._spark, path)
                fs.delete(hadoop_path, True)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
