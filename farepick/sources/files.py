"""Small-file I/O and directory listing through the session's Hadoop file system."""

from __future__ import annotations

import json
import re
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if the path is not local."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and directories that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    )


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or [])


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_file_fingerprint(spark: SparkSession, path: str) -> list[int]:
    """Return the size and modification time of a file or directory, used to detect that it was replaced."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return [
        get_size_bytes(spark, path),
        file_system.getFileStatus(hadoop_path).getModificationTime(),
    ]


def read_parquet_footer(spark: SparkSession, path: str) -> bytes:
    """Read a Parquet footer: the file metadata, its length and the trailing magic bytes."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    size = file_system.getFileStatus(hadoop_path).getLen()
    stream = file_system.open(hadoop_path)
    try:
        stream.seek(size - 8)
        stream.seek(max(size - 8 - int.from_bytes(stream.readNBytes(4), "little"), 0))
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(
    spark: SparkSession, path: str, content: bytes, *, replace: bool = True
) -> None:
    """Write a small file, creating parent directories. Fail if the file exists and ``replace`` is false."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, replace)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document."""
    write_bytes(spark, path, json.dumps(content, indent=2).encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    return json.loads(read_bytes(spark, path))
