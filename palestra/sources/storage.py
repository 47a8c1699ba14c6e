"""Small file-system helpers on Spark's Hadoop file system (works for local, HDFS and object stores)."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def plain_path(spark: SparkSession, path: str) -> str:
    """``path`` made absolute, without scheme and host."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toUri().getPath()).rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file (a marker or a manifest); the file appears whole when closed."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_texts(spark: SparkSession, folder: str) -> list[str]:
    """Contents of the small text files directly inside ``folder`` (empty if it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    io = spark._jvm.org.apache.commons.io.IOUtils
    texts = []
    for status in fs.listStatus(p):
        if status.isFile():
            stream = fs.open(status.getPath())
            try:
                texts.append(str(io.toString(stream, "UTF-8")))
            finally:
                stream.close()
    return texts


def new_version(path: str) -> str:
    """The folder for a new version of the table at ``path``; later versions have names that sort after earlier ones."""
    return f"{path.rstrip('/')}/version={datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest version of the table at ``path`` that was written to its end, or None."""
    names = [n for n in list_children(spark, path) if n.startswith("version=")]
    return next((f"{path.rstrip('/')}/{n}" for n in reversed(names) if is_complete(spark, f"{path.rstrip('/')}/{n}")), None)
