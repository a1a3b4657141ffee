"""File-system checks through Hadoop's FileSystem API, so they work on whatever folder the
session names (HDFS, object stores, or a local disk) and not only on the driver's disk."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    fs, hpath = _resolve(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a completion marker), replacing any earlier one."""
    fs, hpath = _resolve(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file (a completion marker)."""
    fs, hpath = _resolve(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def file_listing(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, size, modification time) of every file under ``path``, sorted by path.

    The listing is metadata only (one namenode or object-store listing), never file contents.
    """
    fs, hpath = _resolve(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        st = files.next()
        out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under ``path``; none if it does not exist."""
    fs, hpath = _resolve(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath)) if fs.exists(hpath) else []


def write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file that appears in one step; false if there is one already."""
    aside = f"{path}.{unique()}.tmp"
    write_text(spark, aside, text)
    fs, hpath = _resolve(spark, path)
    if not fs.exists(hpath) and fs.rename(_resolve(spark, aside)[1], hpath):
        return True
    fs.delete(_resolve(spark, aside)[1], False)
    return False


def unique() -> str:
    return uuid.uuid4().hex[:16]


def partition_value(folder: str) -> str:
    """The value in the name of a partition folder, as in ``month=Jun``."""
    return unquote(folder.split("=", 1)[1])
