"""Shared constants and session helpers.

Values here describe the booking feed itself (tokens that mean "missing",
status texts) and where jobs may write intermediate data.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Text values that a delivered booking file uses for "no value".  Matched
# exactly (case-sensitive) after the field is read as text; NULL also counts.
MISSING_TOKENS = (
    "",
    "NA",
    "nan",
    "NaN",
    "NULL",
    "null",
    "None",
    "n/a",
    "N/A",
    "#N/A",
    "<NA>",
    "-nan",
)

COMPLETED = "Completed"
REASON_UNKNOWN = "Reason Unknown"
MISSING_ID = "nan"

# Raw lines are delivered in files; "first" for a booking means first in this order.
FILE_ORDER = ("received_at", "source_file", "line_no")

# Session settings that suit these jobs on a cluster.  Applied by the command
# line entry point; library functions never change a running session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Start wide and let adaptive execution merge small shuffle partitions, so a
    # large input never builds partitions that spill; aim for ~256 MB each.
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that folder
    is used for checkpoints and for the tables jobs write.  Only a local-mode
    session with no such setting gets a fresh private folder, since there the
    local disk is the whole cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridelake-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint folder for one run's tables."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/ridelake/{label}-{uuid.uuid4().hex[:12]}"
