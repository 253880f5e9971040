"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest table, in bytes of its in-memory rows, that is sent whole to every executor.
BROADCAST_BYTES = 64 * 1024 * 1024

_HASH_SPACE = 1 << 60


def broadcast_if_small(table: DataFrame, row_bytes: int) -> DataFrame:
    """Mark ``table`` for broadcast when its counted rows fit the bound.

    ``table`` should be stored, so that counting it is cheap.  Beyond the
    bound it is returned as it is and Spark shuffles the join.
    """
    return F.broadcast(table) if table.count() * row_bytes <= BROADCAST_BYTES else table


def ticket_limit(per_group: int, count: int) -> int:
    """The hash below which about ``per_group`` of ``count`` rows fall."""
    return min(_HASH_SPACE, max(1, _HASH_SPACE * per_group // count))


def bounded_sample(rows: DataFrame, key: str, group: str, per_group: int) -> DataFrame:
    """About ``per_group`` rows of each value of ``group``, chosen by a hash of ``key``.

    The same keys are chosen however the rows are partitioned.  Rows whose
    group is NULL are left out.  ``group`` must have few distinct values.
    """
    counts = rows.where(F.col(group).isNotNull()).groupBy(group).count().collect()
    ticket = F.pmod(F.xxhash64(F.col(key)), F.lit(_HASH_SPACE))
    chosen = [
        (F.col(group) == F.lit(r[group])) & (ticket < F.lit(ticket_limit(per_group, r["count"])))
        for r in counts
    ]
    return rows.where(reduce(Column.__or__, chosen, F.lit(False)))


_PART = 1 << 22  # bytes of a text that are split at a time


def word_parts(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, runs of bytes without ASCII white space, as one list for every few megabytes."""
    at = 0
    while at < len(text):
        end = at + _PART
        while end < len(text) and not text[end : end + 1].isspace():
            end += 1
        yield text[at:end].split()
        at = end
