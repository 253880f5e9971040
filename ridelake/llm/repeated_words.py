"""Removal of word sequences that an earlier document already holds.

Every window of ``length`` words has a Rabin-Karp hash: a polynomial of its words'
hashes that rolls on from one window to the next.  Windows whose hash two documents
share are repeats, and overlapping repeats merge into the longest possible cuts.

Counting the windows of a whole corpus would shuffle many times its size, so a first
round tells which windows can repeat at all.  It hashes groups of half as many words
and files each window under the smallest hash within it, its anchor.  Equal windows
have equal anchors, neighbouring windows mostly share theirs, and a window whose
anchor only one document has is unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ridelake.llm.common import BROADCAST_BYTES, word_parts
from ridelake.operators.ranking import reliable_checkpoint

_BASES = (0x9E3779B97F4A7C1B, 0xC2B2AE3D27D4EB4B)
_ROWS = 1 << 19  # windows that leave a task at a time


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word; words are runs of bytes without ASCII white space."""
    found = [np.zeros(0, np.uint64)]
    for words in word_parts(text):
        found.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
    return np.concatenate(found)


def rolling_hashes(words: np.ndarray, length: int, base: int = _BASES[0]) -> np.ndarray:
    """Rabin-Karp hash, modulo 2**64, of every run of ``length`` words."""
    n = len(words)
    if n < length:
        return np.zeros(0, np.uint64)
    powers, inverse = np.full(n, base, np.uint64), np.full(n, pow(base, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    # Scaled down by its place, each word adds to one running sum that any window can be cut from.
    total = np.r_[np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(inverse))]
    return (total[length:] - total[:-length]) * np.cumprod(powers)[length - 1 :]


def anchored_runs(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of each run of windows that share their anchor."""
    inner = max(1, length // 2)
    low = rolling_hashes(words, inner)
    reach, size = 1, length - inner + 1
    if len(low) < size:
        return (np.zeros(0, np.int64),) * 3
    while reach < size:
        step = min(reach, size - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    start = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
    return low[start].view(np.int64), start, np.diff(np.r_[start, len(low)])


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in batch.column("text"):
        yield text.as_py() or b""


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``anchor``, ``start`` and ``n`` of every run of windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [anchored_runs(word_hashes(text), length) for text in _texts(batch)]
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(r[0]) for r in runs])
            columns = [ids, *(np.concatenate(c) for c in zip(*runs, strict=True))] if runs else [ids] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "anchor", "start", "n"])

    return texts.mapInArrow(cut, "doc_id long, anchor long, start long, n long")


def _windows(texts: DataFrame, length: int) -> DataFrame:
    """Two hashes, ``doc_id`` and place ``at`` of every window in the ``runs`` of each text."""
    names = ["hash", "check", "doc_id", "at"]

    def rows(parts: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], names)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for doc_id, text, runs in zip(batch.column("doc_id").to_pylist(), _texts(batch), batch.column("runs"), strict=True):
                start, n = (runs.values.field(f).to_numpy() for f in ("start", "n"))
                at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
                words = word_hashes(text)
                both = [rolling_hashes(words, length, base)[at].view(np.int64) for base in _BASES]
                parts.append((*both, np.full(len(at), doc_id, np.int64), at))
                size += len(at)
                if size >= _ROWS:
                    yield rows(parts)
                    parts, size = [], 0
        if parts:
            yield rows(parts)

    return texts.mapInArrow(hashed, ", ".join(f"{n} long" for n in names))


def _with_rows_of(texts: DataFrame, rows: DataFrame, column: str, how: str) -> DataFrame:
    """Join the list ``column`` of ``rows`` to the texts by ``doc_id``; the rows are broadcast when they are small."""
    rows = rows.withColumnRenamed("doc_id", "found_id")
    size = rows.agg(F.sum(F.size(column) * 16 + 64)).first()[0] or 0
    rows = F.broadcast(rows) if size <= BROADCAST_BYTES else rows
    return texts.join(rows, F.col("doc_id") == F.col("found_id"), how).drop("found_id")


def repeated_word_spans(documents: DataFrame, length: int = 50) -> DataFrame:
    """Where each document repeats ``length`` or more words of a document with a smaller ``doc_id``.

    Returns ``doc_id`` and ``spans``, an array of disjoint (``start``, ``end``) word
    ranges in rising order; documents without repeats have no row.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    runs = reliable_checkpoint(_runs(texts, length))
    held = runs.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = held.where("first < last").select("anchor")
    listed = runs.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    windows = reliable_checkpoint(_windows(_with_rows_of(texts, reliable_checkpoint(listed), "runs", "inner"), length))
    owners = windows.groupBy("hash", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    repeats = windows.join(owners.where("first < last").drop("last"), ["hash", "check"]).where("first < doc_id")

    @arrow_udf("array<struct<start:long,end:long>>")
    def merged(places: pa.Array) -> pa.Array:
        sizes, starts, ends = [0], [], []
        for row in places:
            at = np.sort(row.values.to_numpy())
            new = np.flatnonzero(np.r_[True, np.diff(at) > length])
            starts.append(at[new])
            ends.append(at[np.r_[new[1:] - 1, len(at) - 1]] + length)
            sizes.append(len(new))
        flat = [pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (starts, ends)]
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.StructArray.from_arrays(flat, ["start", "end"]))

    return repeats.groupBy("doc_id").agg(F.collect_list("at").alias("places")).select("doc_id", merged("places").alias("spans"))


def cut_repeated_words(documents: DataFrame, length: int = 50) -> DataFrame:
    """Every document without the words that repeat a document with a smaller ``doc_id``.

    ``documents`` has ``doc_id`` (unique) and ``text``; other columns are ignored.  Words are
    runs of characters without ASCII white space.  A word goes if any ``length`` words in a
    row around it also stand in an earlier document as delivered.  Returns ``doc_id``,
    ``kept`` (the other words, one space between them), ``n_words`` and ``spans``, the
    removed (``start``, ``end``) word ranges (NULL without any).  A NULL text counts as
    empty, and a text of fewer than ``length`` words loses nothing.
    """
    kind = pa.struct([("kept", pa.string()), ("n_words", pa.int64())])

    @arrow_udf("struct<kept:string,n_words:long>")
    def rest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, sizes = [], []
        for text, row in zip(texts, spans, strict=True):
            words = (text.as_py() or b"").split()
            sizes.append(len(words))
            for span in reversed(row.as_py() or ()):
                del words[span["start"] : span["end"]]
            kept.append(b" ".join(words))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64())], fields=list(kind))

    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    cut = _with_rows_of(texts, reliable_checkpoint(repeated_word_spans(documents, length)), "spans", "left")
    return cut.select("doc_id", rest("text", "spans").alias("r"), "spans").select("doc_id", "r.kept", "r.n_words", "spans")
