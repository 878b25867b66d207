"""Helpers for small metadata files, such as run records, on any Hadoop-compatible file system."""

import json
import posixpath
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path that matches a glob pattern, or ``None`` if there is no match."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def claim_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Mark a directory as owned by this library and return it. Raise if it is non-empty and not already marked.

    Writes overwrite the directory's contents, so a wrong path could cause data loss. To prevent that, the first use
    creates a marker file next to the directory, and only empty or marked directories are ever written to.
    """
    parent, name = posixpath.split(output_dir.rstrip("/"))
    marker_path = posixpath.join(parent, f".{name}.cohortlift")
    if not exists(spark, marker_path):
        if list_names(spark, output_dir):
            raise FileExistsError(
                f"{output_dir} holds files that cohortlift did not write; choose another output folder"
            )
        write_json(spark, marker_path, {"folder": name})
    return output_dir


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a JSON file, overwriting any existing one. Dates are serialized in ISO format."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2, default=str).encode())
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a JSON file by writing a temp file and renaming it. Raise if the target already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, content)
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another run")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))
