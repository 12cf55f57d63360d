"""File system utilities for any Hadoop-compatible path: HDFS, an object store or local disk."""

import hashlib
import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, including scheme and host, so the path resolves the same outside Spark."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a file."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains Spark's ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    fs, source_path = resolve_path(spark, source)
    if not fs.rename(source_path, resolve_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def to_folder_name(label: str) -> str:
    """Convert a label to a safe folder name. A hash suffix distinguishes labels that differ only in case or spaces."""
    slug = re.sub(r"[^a-z0-9]+", "-", label.lower())[:40].strip("-") or "unnamed"
    return f"{slug}-{hashlib.sha256(label.encode()).hexdigest()[:16]}"
