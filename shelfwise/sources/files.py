"""Directory listings and small marker files on any Hadoop-compatible file system."""

import hashlib
import json
import uuid
from collections.abc import Iterable
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


def join(directory: str, *parts: str) -> str:
    """Join path segments onto ``directory``, which may be a local path or a URI."""
    return "/".join([str(directory).rstrip("/"), *parts])


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def filter_existing_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Return the paths that exist, without duplicates."""
    return [path for path in dict.fromkeys(paths) if exists(spark, path)]


def _list_statuses(spark: SparkSession, directory: str) -> list[Any]:
    fs, hadoop_path = _resolve_path(spark, directory)
    return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names directly under ``directory``, or an empty list if it is missing."""
    return [status.getPath().getName() for status in _list_statuses(spark, directory)]


def partition_values(spark: SparkSession, directory: str, column: str) -> list[str]:
    """Return the sorted values of the ``column=value`` partitions directly under ``directory``."""
    names = list_names(spark, directory)
    return sorted(
        name.partition("=")[2] for name in names if name.startswith(f"{column}=")
    )


def listing_digest(spark: SparkSession, directory: str) -> str:
    """Return a digest that changes when a file in ``directory`` is added, deleted or rewritten."""
    listing = sorted(
        (status.getPath().getName(), status.getLen(), status.getModificationTime())
        for status in _list_statuses(spark, directory)
    )
    return hashlib.sha256(json.dumps(listing).encode()).hexdigest()


def _get_file_status(spark: SparkSession, uri: str) -> Any:
    fs, hadoop_path = _resolve_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path)


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from ``DataFrame.inputFiles``."""
    return _get_file_status(spark, uri).getLen()


def count_row_groups(spark: SparkSession, uri: str) -> int:
    """Return the row group count of a Parquet input file, which caps its scan parallelism."""
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    return len(
        reader.readFooter(
            spark._jsc.hadoopConfiguration(), _get_file_status(spark, uri)
        ).getBlocks()
    )


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a small JSON file, returning ``None`` if it is missing or only partially written."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


class TemporaryFolder:
    """A uniquely named temporary directory, deleted when Spark exits unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._system, self._target = _resolve_path(spark, self.path)
        self._system.mkdirs(self._target)
        self._system.deleteOnExit(self._target)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._target, True)
        self._system.cancelDeleteOnExit(self._target)
