"""CSV export of the silver table and the reader that falls back to it."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.cleaning import standardize_columns
from ridelake.schemas import SILVER_SCHEMA

log = logging.getLogger(__name__)

# Stand-in NULL marker for reading; no silver text contains this control character.
NULL_MARKER = "\u0000"

# Rows of one part file, about 100 MB.  Fields may hold line breaks, so a file is read by one task.
ROWS_PER_FILE = 500_000

# Error classes that mean "the source is not there" (and nothing else).
_MISSING_SOURCE = {"PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"}


def write_silver_csv(df: DataFrame, path: str) -> None:
    """Overwrite the export folder with ``df`` as CSV with a header row.

    Fields with commas, quotes or line breaks are quoted and inner quotes
    doubled; NULL is an empty field and an empty text is ``""``; spaces around
    a value are kept.  Each task
    writes its own part files of at most :data:`ROWS_PER_FILE` rows, so writing and
    reading the export scale with the cluster.
    """
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        # Spark trims spaces around values on write by default; place names and
        # statuses keep theirs.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_silver_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a silver CSV export: headers normalised, values cast to silver types."""
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("inferSchema", False)
        # An unquoted empty field is NULL and a quoted one ("") an empty text; the
        # reader only tells them apart when the NULL marker differs from "".
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    raw = standardize_columns(raw)
    cols = []
    for f in SILVER_SCHEMA.fields:
        c = F.col(f.name)
        cols.append((c.cast(f.dataType) if f.dataType.typeName() != "string" else c).alias(f.name))
    return raw.select(*cols)


def _is_missing_source(err: AnalysisException) -> bool:
    cls = err.getCondition() if hasattr(err, "getCondition") else err.getErrorClass()
    return cls in _MISSING_SOURCE or (cls is None and "Path does not exist" in str(err))


def read_silver_with_fallback(spark: SparkSession, table_path: str, csv_path: str) -> DataFrame:
    """Read silver from its table; if the table does not exist, from its CSV export.

    Only a missing table triggers the fallback (other errors propagate), and
    the source used is logged.
    """
    try:
        df = spark.read.parquet(table_path)
        log.info("silver read from table %s", table_path)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in SILVER_SCHEMA.fields])
    except AnalysisException as err:
        if not _is_missing_source(err):
            raise
        log.warning("silver table %s not found; reading CSV export %s", table_path, csv_path)
        return read_silver_csv(spark, csv_path)
