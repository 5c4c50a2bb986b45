"""Directory listing and marker file utilities for any file system Spark is configured to use."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from meterlake.errors import IncompleteDatasetError

# Spark's readers skip names that start with an underscore.
SUCCESS_MARKER = "_SUCCESS"
STREAM_LOG = "_spark_metadata"
COMPACTION_FOLDER = "_compaction"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names in a directory, excluding hidden ones that Spark skips; empty if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_matching(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, relative to the directory ``path``."""
    file_system, hadoop_path = _resolve(spark, f"{path}/{pattern}")
    matches = (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )
    return sorted(
        "/".join(match.split("/")[-len(pattern.split("/")) :]) for match in matches
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` if the target already exists."""
    file_system, destination = _resolve(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(target)
    if not file_system.exists(destination.getParent()):
        file_system.mkdirs(destination.getParent())
    if not file_system.rename(_resolve(spark, source)[1], destination):
        raise OSError(f"could not move {source} to {target}")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a single-line JSON file."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(f"{json.dumps(content)}\n".encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a file written by ``write_json``, or return None if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write the success marker, which Spark omits on dynamic partition overwrite."""
    file_system, hadoop_path = _resolve(spark, f"{path}/{SUCCESS_MARKER}")
    file_system.createNewFile(hadoop_path)


def require_complete(spark: SparkSession, path: str) -> None:
    """Raise unless the dataset has a committed batch or streaming write and no interrupted compaction."""
    if not any(
        exists(spark, f"{path}/{marker}") for marker in (SUCCESS_MARKER, STREAM_LOG)
    ):
        raise IncompleteDatasetError(f"no finished dataset at {path}")
    # A later load recreates the success marker, so also check for one moved by an interrupted compaction.
    if list_matching(spark, path, f"{COMPACTION_FOLDER}/*/{SUCCESS_MARKER}"):
        raise IncompleteDatasetError(
            f"a compaction of {path} stopped halfway; run it again"
        )


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if one path equals or contains the other, since overwriting the target would destroy input."""
    source_prefix, target_prefix = (
        qualify_path(spark, path).rstrip("/") + "/" for path in (source, target)
    )
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"output {target} overlaps input {source}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in file listings."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
