"""Path operations and marker files for any Hadoop-compatible file system."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its percent-encoded URI as returned by ``DataFrame.inputFiles``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def ensure_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def move(spark: SparkSession, source: str, target: str) -> None:
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


class Progress:
    """Track the completed steps of a resumable job, using one empty marker file per step.

    A step is marked only after its output is committed and must be idempotent, so a job that
    stops between the commit and the marker reruns the step with the same result.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def done(self) -> list[str]:
        return list_directory(self._spark, self._path)

    def is_done(self, step: object) -> bool:
        return exists(self._spark, f"{self._path}/{step}")

    def mark_done(self, step: object) -> None:
        fs, marker_path = _resolve_hadoop_path(self._spark, f"{self._path}/{step}")
        fs.create(marker_path, True).close()
