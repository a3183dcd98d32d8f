"""File system helpers that use the session's Hadoop configuration."""

from __future__ import annotations

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. The file must not already exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. ``new_path`` must not already exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes every file once. By default, Spark skips files more than a week old."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_pattern(path: str) -> str:
    """Return a glob matching only ``path``, so a stream accepts a single file or a path that does not exist yet."""
    parent, separator, name = escape_glob(path).rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def matching(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """List the paths under ``parent`` that match a glob pattern, fetching them from the JVM in a single transfer."""
    fs, hadoop_path = get_fs_and_path(spark, f"{escape_glob(parent)}/{pattern}")
    if not (statuses := fs.globStatus(hadoop_path)):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        getattr(spark._jvm, "scala.runtime.ScalaRunTime")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )
