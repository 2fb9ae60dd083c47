"""Helpers for accessing shared storage from Python code running in Spark tasks."""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from quadrangle.sources.folders import resolve_hadoop_path


def create_task_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified URI, which resolves the same way on every node."""
    file_system, folder = resolve_hadoop_path(spark, path)
    file_system.mkdirs(folder)
    return file_system.makeQualified(folder).toUri().toASCIIString()


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to an Arrow file system and a path within it."""
    return FileSystem.from_uri(
        "s3:" + uri.removeprefix("s3a:") if uri.startswith("s3a:") else uri
    )


def mounted_path(uri: str) -> str | None:
    """Return the local path of a ``file:`` URI, or None for any other scheme."""
    parts = urlsplit(uri)
    return unquote(parts.path) if parts.scheme == "file" else None
