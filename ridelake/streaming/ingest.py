"""Stream delivered booking files into a deduplicated bronze table.

Files are read as a file stream (oldest first).  Each micro-batch keeps, per
booking key (the ID with every double quote removed; a missing ID is 'nan'),
its first line in file order (received_at, source_file, line_no), drops keys
the bronze table already holds, and writes what is left into the batch's own
partition of the bronze table.  When the batch's keys fit the broadcast bound,
the stored keys are filtered against them map-side, so a batch costs one scan
of the stored key column rather than a shuffle of the whole history.

The write replaces only that partition, so a batch that is replayed after a
stop (Spark replays a batch with exactly the same files) rewrites the same
rows instead of adding copies, and the anti-join ignores the batch's own
earlier attempt.  Together with the stream checkpoint this gives exactly-once
results across restarts, including a stop in the middle of a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions.parse import clean_id
from ridelake.operators.cleaning import dedup_keep_first
from ridelake.operators.lookups import fits_broadcast
from ridelake.operators.ranking import reliable_checkpoint
from ridelake.schemas import RAW_TEXT_COLUMNS

BATCH_COLUMN = "batch_id"
KEY_COLUMN = "booking_key"
# Size of the files that one batch takes.
BATCH_BYTES = 1 << 30

RAW_LINE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def first_lines(batch: DataFrame) -> DataFrame:
    """Per booking key, the batch's first line in file order (raw text kept)."""
    keyed = batch.withColumn(KEY_COLUMN, clean_id(F.col("booking_id")))
    return dedup_keep_first(keyed, [KEY_COLUMN])


def bronze_writer(bronze_path: str):
    """The ``foreachBatch`` function that appends a batch's new keys to bronze."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = reliable_checkpoint(first_lines(batch))
        if _exists(spark, bronze_path):
            seen = (
                spark.read.parquet(bronze_path)
                .filter(F.col(BATCH_COLUMN) != F.lit(batch_id))
                .select(KEY_COLUMN)
            )
            keys = fresh.select(KEY_COLUMN)
            if fits_broadcast(keys, fresh.count()):
                # The batch's keys are few next to the history: filter the stored
                # key column against them map-side instead of shuffling it.
                seen = seen.join(F.broadcast(keys), KEY_COLUMN, "left_semi")
            fresh = fresh.join(seen, KEY_COLUMN, "left_anti")
        (
            fresh.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(bronze_path)
        )

    return write


def start_bronze_ingest(
    spark: SparkSession,
    landing_path: str,
    bronze_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    schema: T.StructType = RAW_LINE_SCHEMA,
) -> StreamingQuery:
    """Start the stream from ``landing_path`` into ``bronze_path``.

    ``available_now`` processes every file present and then stops (run it on
    a schedule); otherwise the query keeps polling for new files.

    A batch takes files of :data:`BATCH_BYTES` together, or ``max_files_per_trigger`` of
    them.  Every batch is compared with all stored keys, so many small files
    shouldn't make many batches.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    stream = (
        spark.readStream.schema(schema)
        .option(*limit)
        .option("recursiveFileLookup", True)
        .parquet(landing_path)
    )
    writer = stream.writeStream.foreachBatch(bronze_writer(bronze_path)).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The bronze table: one row per booking key with its first line's raw text."""
    return spark.read.parquet(bronze_path).select(
        F.col(KEY_COLUMN).alias("booking_id"),
        "source_file",
        F.col("line_no").cast("long"),
        F.col("received_at").cast("timestamp_ntz"),
        "booking_status",
        F.col("booking_value").alias("booking_value_raw"),
    )
