"""Metadata operations on any file system that Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

import uuid
import zlib

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or ``None`` for a directory or a missing path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) and (status := fs.getFileStatus(hadoop_path)).isFile():
        return status.getLen()
    return None


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str, max_bytes: int = 4096) -> str:
    """Read the first line of a plain or gzipped UTF-8 file, up to ``max_bytes``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        head = bytes(stream.readNBytes(max_bytes))
    finally:
        stream.close()
    if path.endswith(".gz"):
        try:
            head = zlib.decompressobj(_GZIP_WINDOW_BITS).decompress(head, max_bytes)
        except zlib.error:
            return ""
    return next(iter(head.decode("utf-8-sig", errors="replace").splitlines()), "")


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically, so a failure never leaves it partially written."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path) and not fs.exists(hadoop_path):
        raise OSError(f"could not create {path}")
