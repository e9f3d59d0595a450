"""Small-file I/O and directory listing on any Hadoop-compatible filesystem (HDFS, S3, local)."""

import json
import posixpath
import re
import uuid
from contextlib import closing
from typing import Any, Self

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


class ScratchFolder:
    """A uniquely named temporary directory, deleted on `release` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.folder = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._storage, self._location = _resolve_hadoop_path(spark, self.folder)
        self._storage.mkdirs(self._location)
        self._storage.deleteOnExit(self._location)

    def release(self) -> None:
        """Delete the directory recursively."""
        self._storage.delete(self._location, True)
        self._storage.cancelDeleteOnExit(self._location)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the filesystem scheme Spark resolves it to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def escape(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, fetched from the JVM in a single transfer."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(hadoop_path)
    )
    if not paths:
        return []
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")


def list_subfolders(
    spark: SparkSession, directory: str, marker_file: str | None = None
) -> list[str]:
    """Return a directory's sorted entry names, optionally only those containing `marker_file`."""
    suffix = f"/{marker_file}" if marker_file else ""
    paths = glob(spark, f"{escape(directory)}/*{suffix}")
    return sorted(posixpath.basename(path.removesuffix(suffix)) for path in paths)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file, fetched from the JVM as text to avoid a byte-by-byte transfer."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(
            spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        )


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create or overwrite a small JSON file."""
    write_bytes(spark, path, json.dumps(value, indent=2, ensure_ascii=False).encode())


def publish_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a JSON file atomically. Raise `FileExistsError` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    write_json(spark, temp_path, value)
    if not fs.rename(_resolve_hadoop_path(spark, temp_path)[1], hadoop_path):
        raise FileExistsError(path)
