"""Utilities for small metadata files on any file system that Spark can write to."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any
from urllib.parse import quote, unquote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Append path components to a local path or a file system URI."""
    return "/".join((str(folder).rstrip("/"), *parts))


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in file_system.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json_atomic(
    spark: SparkSession, folder: str, name: str, content: Any
) -> None:
    """Create a JSON file atomically by writing a temporary file and renaming it."""
    file_system, temp_path = _resolve_hadoop_path(
        spark, join(folder, f"_draft-{uuid.uuid4().hex}")
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if not file_system.rename(
        temp_path, _resolve_hadoop_path(spark, join(folder, name))[1]
    ):
        raise OSError(f"Could not create {join(folder, name)}")


def create_json_if_absent(
    spark: SparkSession, folder: str, name: str, content: Any
) -> None:
    """Create a JSON file with ``create_json_atomic`` unless it already exists."""
    if not exists(spark, join(folder, name)):
        create_json_atomic(spark, folder, name, content)


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Return the pyarrow file system and path for a URI from ``to_absolute_uri``.

    Unlike the Hadoop-based helpers above, this works on executors.
    """
    scheme, host, path = re.fullmatch(r"(\w+):(?://([^/]*))?(.*)", uri).groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}{quote(path)}"
    )


class Journal:
    """An append-only commit log of labelled entries that lets a restarted job identify completed work.

    Assumes a single writer at a time, so the folder is listed only once, when the journal is opened.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._names = list_names(spark, folder)

    def labels(self) -> list[str]:
        """Return the labels of all entries, oldest first."""
        return [unquote(name.partition("-")[2]) for name in self._names]

    def latest(self) -> Any:
        """Return the content of the latest entry, or None if the journal is empty."""
        return (
            read_json(self._spark, join(self._folder, self._names[-1]))
            if self._names
            else None
        )

    def append(self, label: str, content: Any = None) -> None:
        name = f"{len(self._names):010d}-{quote(label, safe='')}"
        create_json_atomic(self._spark, self._folder, name, content)
        self._names.append(name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
