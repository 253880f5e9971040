"""Readers for delivered booking lines and the companion tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.cleaning import standardize_columns
from ridelake.sources.files import first_existing


def read_bookings(spark: SparkSession, path: str) -> DataFrame:
    """Booking lines stored as a Parquet table (every field text, plus delivery columns)."""
    return spark.read.parquet(path)


def read_raw_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read one delivery of booking CSV files (header row, every field as text).

    ``paths`` lists the places where the delivery may lie; only the first that
    exists is read, and :class:`FileNotFoundError` is raised when none does.
    Columns are named by their headers, as the cleaning job expects them; files
    of a delivery whose headers differ from each other fail the read.  Fields may hold
    commas, doubled quotes and line breaks, so each file is read by one task.

    Each line gets its delivery columns: ``received_at`` (one time for the whole
    delivery), ``source_file`` (the file's path) and ``line_no``, which rises with
    the line's position.  "First in file order" thus goes by file name, then
    by position.  Missing tokens stay text; the cleaning steps map them to NULL.
    """
    path = first_existing(spark, [paths] if isinstance(paths, str) else paths)
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("enforceSchema", False)
        .option("inferSchema", False)
        .csv(path)
    )
    return standardize_columns(df).withColumnsRenamed({"date": "booking_date", "time": "booking_time"}).select(
        "*",
        F.col("_metadata.file_path").alias("source_file"),
        (F.monotonically_increasing_id() + 1).alias("line_no"),
        F.localtimestamp().alias("received_at"),
    )
