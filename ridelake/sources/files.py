"""Small file-system helpers that work on any Hadoop-compatible storage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that file system names it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = locate(spark, path)
    return fs.exists(p)


def first_existing(spark: SparkSession, paths: Sequence[str]) -> str:
    """The first of ``paths`` that exists; :class:`FileNotFoundError` when none does."""
    for path in paths:
        if path_exists(spark, path):
            return path
    raise FileNotFoundError(f"none of these paths exists: {', '.join(paths)}")


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small UTF-8 file."""
    fs, p = locate(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file in one step, so readers see all of it or nothing.

    Raises :class:`FileExistsError` when ``path`` is taken.
    """
    fs, target = locate(spark, path)
    _, draft = locate(spark, f"{path}.draft")
    stream = fs.create(draft, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise FileExistsError(path)
