"""Removal of byte strings that an earlier document already holds.

Suffix sorting finds every repeat of a given length exactly, but one suffix array
of a whole corpus fits nowhere.  The texts are therefore cut into short pieces
so that equal strings always land in the same group, and only groups that more
than one document reaches are sorted.

* Texts that equal an earlier text as a whole are all repeat and go no further.
* Every string of ``length`` bytes is filed under its anchor, the ``width`` bytes
  in it with the smallest hash.  Equal strings have equal anchors.  Neighbouring
  strings mostly share theirs and travel as one piece, which is shuffled once.
* The pieces of a group are documents of a small collection.  Its suffixes are
  sorted by inserting one symbol of every piece per round, last symbols first: the
  order after a round follows from the order before it and the symbols in front,
  the collection's Burrows-Wheeler transform.
* Neighbours in the final order that share ``length`` bytes are equal strings; the
  smallest document among them keeps its copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ridelake.llm.common import BROADCAST_BYTES, broadcast_if_small
from ridelake.operators.ranking import reliable_checkpoint

_ANCHOR = 16
_SPAN = 1 << 22  # bytes of a text that are searched for anchors at a time
_PLACE_BITS = np.uint64(24)
# Anchors are told apart by so many bits; fewer take less room, and a chance meeting only costs time.
_ANCHOR_MASK = (1 << 40) - 1
_SUM_BITS = 23  # of a piece's checksum, so that it fits one number with its anchor
_SUM_MASK = (1 << _SUM_BITS) - 1
# Pieces under one anchor beyond which they are filed under wider anchors, and beyond which again as single strings.
_CROWDED = 20_000
_WIDER = 33
_BLOCK_BYTES = 1 << 25  # of texts whose equal pieces are found before anything is shuffled
_FILED = ["anchor", "doc_id", "at", "size", "piece"]
# Bytes of pieces sorted together: every round passes over all of them, so they should fit a core's cache.
_SORTED_BYTES = 1 << 17
_MARK_BITS = 1 << 29  # of the largest bitmap of shared anchors


def cut_pieces(text: bytes, length: int, width: int = _ANCHOR) -> tuple[np.ndarray, ...]:
    """Anchor hash, start, end and a short checksum of each piece of a text.

    Together the pieces hold every string of ``length`` bytes.  The checksum covers a piece's
    first and last bytes and tells most different pieces apart.
    """
    anchors, starts, ends, sums = [], [], [], []
    for at in range(0, len(text) - length + 1, _SPAN):
        part = text[at : at + _SPAN + length - 1] + bytes(8)
        n = len(part) - 8 - width + 1
        value = np.zeros(n, np.uint64)
        for i in range(0, width, 8):
            word = np.ndarray(n, "<u8", part, i, (1,))
            if width - i < 8:
                word = word & np.uint64((1 << 8 * (width - i)) - 1)
            value = (value ^ word) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(32)
        # The place in the low bits makes the smallest key the leftmost of equal hashes.
        low = (value >> _PLACE_BITS << _PLACE_BITS) | np.arange(n, dtype=np.uint64)
        reach, window = 1, length - width + 1
        while reach < window:
            step = min(reach, window - reach)
            low = np.minimum(low[:-step], low[step:])
            reach += step
        place = (low & np.uint64((1 << 24) - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, np.diff(place) != 0])
        anchors.append(value[place[first]].view(np.int64) & _ANCHOR_MASK)
        starts.append(at + first)
        last = np.r_[first[1:], len(place)] + length - 1
        ends.append(at + last)
        sums.append((value[first] + np.uint64(3) * value[last - width]).view(np.int64) & _SUM_MASK)
    if not anchors:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(x) for x in (anchors, starts, ends, sums))


def sort_suffixes(pieces: list[bytes]) -> np.ndarray:
    """Starts of all suffixes of the joined pieces in sorted order, one symbol of each piece a round."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    # The symbol in front of every start; pieces that are inserted as a whole sort last and are cut off.
    over = int(text.max()) + 1
    front = np.r_[text[:1], text].astype(np.min_scalar_type(over))
    front[ends - sizes] = over
    whole = np.cumsum(np.bincount(sizes))
    # ``rows`` are starts; a piece's empty suffix starts at its end and sorts before all others.
    rows = np.zeros(0, np.int64)
    for done in range(sizes.max()):
        order = np.argsort(np.concatenate([text[ends - 1], front[rows]]), kind="stable")
        rows = np.concatenate([ends, rows])[order[: len(order) - whole[done]]] - 1
    return rows


def first_owners(pieces: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings of ``length`` bytes that share their first owner.

    Returns four arrays: the piece of each run, in rising order, its first start in
    the piece, the start after its last, and the smallest owner of any piece that holds
    these strings.
    """
    sizes = np.array([len(p) for p in pieces])
    begin = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(pieces), np.uint8)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    rows = sort_suffixes(pieces)
    rows = rows[rows + length <= (begin + sizes)[piece[rows]]]
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    new = np.ones(len(rows), bool)
    for at in range(1, len(rows), 1 << 16):
        part = rows[at - 1 : at + (1 << 16)]
        new[at : at + len(part) - 1] = (windows[part[1:]] != windows[part[:-1]]).any(1)
    smallest = np.minimum.reduceat(owners[piece[rows]], np.flatnonzero(new))
    owner = np.zeros(len(text), np.int64)
    owner[rows] = smallest[np.cumsum(new) - 1]
    starts = np.sort(rows)
    mine, holder = owner[starts], piece[starts]
    low = np.flatnonzero(np.r_[True, (np.diff(mine) != 0) | (np.diff(holder) != 0)])
    last = starts[np.r_[low[1:], len(starts)] - 1]
    holder = holder[low]
    return holder, starts[low] - begin[holder], last + 1 - begin[holder], mine[low]


def _marks(anchors: DataFrame) -> np.ndarray:
    """A bitmap of stored anchor hashes.

    It has 32 to 64 bits for each of them, up to 64 MB.  More anchors fill it up, so that it
    lets more unshared pieces pass; they are found to be alone later.
    """
    bits = min(max(1 << 15, 1 << (32 * anchors.count()).bit_length()), _MARK_BITS)
    place = F.pmod("anchor", F.lit(bits)) + 1
    rows = anchors.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    marks = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for part, found in rows.collect():
        marks[part - 1] = np.frombuffer(found, np.uint8)
    return marks.reshape(-1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of ``doc_id`` and ``bytes``, cut between texts where they hold over ``_BLOCK_BYTES``."""
    for batch in batches:
        filled = np.r_[0, np.cumsum(pc.binary_length(batch.column(1)).to_numpy())]
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(filled, filled[at] + _BLOCK_BYTES, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def _anchors(texts: DataFrame, length: int) -> DataFrame:
    """``anchor`` and ``count``, about the number of different pieces that each block of texts has under it.

    The count is at least 2 for an anchor in several texts.  For one in a single text it is 1, or
    more when dozens of pieces share it.
    """

    def counted(block: pa.RecordBatch) -> pa.RecordBatch:
        cut = [cut_pieces(text.as_py(), length) for text in block.column(1)]
        text = np.repeat(np.arange(len(cut)), [len(c[0]) for c in cut])
        key = np.concatenate([c[0] for c in cut]) << _SUM_BITS | np.concatenate([c[3] for c in cut])
        order = np.argsort(key)
        key, text = key[order], text[order]
        anchor = key >> _SUM_BITS
        first = np.flatnonzero(np.r_[True, np.diff(anchor) != 0])
        kinds = np.add.reduceat(np.r_[True, np.diff(key) != 0].astype(np.int64), first)
        several = np.minimum.reduceat(text, first) < np.maximum.reduceat(text, first)
        count = np.where(several, np.maximum(kinds, 2), 1 + kinds // 16)
        return pa.RecordBatch.from_arrays([pa.array(anchor[first]), pa.array(count)], ["anchor", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(counted, _blocks(batches))

    counts = texts.select("doc_id", "bytes").mapInArrow(count, "anchor long, count long")
    return counts.groupBy("anchor").agg(F.sum("count").alias("count"))


def _united(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint ranges in rising order that cover the same places as the given ones."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.r_[True, start[1:] > end[:-1]])
    return start[new], end[np.r_[new[1:] - 1, len(end) - 1]]


def _filed(texts: DataFrame, length: int, marks: np.ndarray, crowded: list[np.ndarray], refiled: bool = False) -> DataFrame:
    """Rows of ``doc_id`` and ``bytes`` cut into the pieces under the anchors in ``marks``.

    Pieces under anchors in ``crowded[0]`` are cut again with wider anchors, those under
    ``crowded[1]`` into single strings; with ``refiled`` only these are returned.  Texts are
    taken in blocks.  A piece that an earlier document of its block holds is all repeat
    already: such places are united and come with their ``size`` and without a ``piece``.
    """
    widths = (_WIDER, length)

    def cut(text: bytes) -> Iterator[tuple[int, int, int]]:
        anchor, start, end, _ = cut_pieces(text, length)
        place = anchor & (8 * len(marks) - 1)
        met = np.flatnonzero(marks[place >> 3] >> (place & 7) & 1)
        anchor, start, end = anchor[met], start[met], end[met]
        for width, full in zip(widths, crowded, strict=False):
            again = np.isin(anchor, full)
            if not refiled or width != widths[0]:
                yield from zip(anchor[~again].tolist(), start[~again].tolist(), end[~again].tolist(), strict=True)
            parts = [(s, cut_pieces(text[s:e], length, width)) for s, e in zip(start[again].tolist(), end[again].tolist(), strict=True)]
            none = np.zeros(0, np.int64)
            anchor = np.concatenate([none, *[p[0] for _, p in parts]])
            start, end = (np.concatenate([none, *[s + p[i] for s, p in parts]]) for i in (1, 2))
        yield from zip(anchor.tolist(), start.tolist(), end.tolist(), strict=True)

    def filed(block: pa.RecordBatch) -> pa.RecordBatch:
        docs, texts = block.column(0).to_numpy(), block.column(1)
        holder: dict[bytes, int] = {}
        rows, held = [], []
        for i in np.argsort(docs, kind="stable").tolist():
            doc, text, spans = int(docs[i]), texts[i].as_py(), []
            for anchor, start, end in cut(text):
                piece = text[start:end]
                if holder.setdefault(piece, doc) == doc:
                    rows.append((anchor, doc, start, None, piece))
                else:
                    spans.append((start, end))
            if spans:
                start, end = _united(*np.array(spans).T)
                held += [(doc, doc, a, b - a, None) for a, b in zip(start.tolist(), end.tolist(), strict=True)]
        columns = list(zip(*rows, *held, strict=True)) or [()] * len(_FILED)
        types = [pa.int64()] * 4 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], _FILED)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(filed, _blocks(batches))

    return texts.select("doc_id", "bytes").mapInArrow(file, "anchor long, doc_id long, at long, size long, piece binary")


def _crowded(anchors: DataFrame) -> np.ndarray:
    """The anchors with more than ``_CROWDED`` pieces; a few for every million pieces."""
    return np.array([r.anchor for r in anchors.where(F.col("count") > _CROWDED).select("anchor").collect()], np.int64)


def _repeats(filed: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of the places in filed pieces that a smaller ``doc_id`` holds too."""

    def solved(block: pa.RecordBatch) -> pa.RecordBatch:
        known = block.filter(pc.is_null(block.column(4)))
        doc, start, size = (known.column(i).to_numpy() for i in (1, 2, 3))
        found = [(doc, start, start + size)]
        rows = block.filter(pc.is_valid(block.column(4)))
        if len(rows):
            anchor, doc, at = (rows.column(i).to_numpy() for i in range(3))
            coded = rows.column(4).dictionary_encode()
            code, pieces = coded.indices.to_numpy(), coded.dictionary.to_pylist()
            owner = np.full(len(pieces), np.iinfo(np.int64).max)
            np.minimum.at(owner, code, doc)
            group = np.zeros(len(pieces), np.int64)
            group[code] = anchor
            # A piece alone under its anchor shares no string with another and needs no sorting.
            _, of, members = np.unique(group, return_inverse=True, return_counts=True)
            alone, sort = np.flatnonzero(members[of] == 1), np.flatnonzero(members[of] > 1)
            sizes = np.array([len(p) for p in pieces])
            runs = [(alone, np.zeros(len(alone), np.int64), sizes[alone] - length + 1, owner[alone])]
            if len(sort):
                piece, *first = first_owners([pieces[i] for i in sort], owner[sort], length)
                runs.append((sort[piece], *first))
            piece, low, high, first = (np.concatenate(c) for c in zip(*runs, strict=True))
            order = np.argsort(piece, kind="stable")
            low, high, first = low[order], high[order], first[order]
            # Every row takes all runs of its piece.
            count = np.bincount(piece, minlength=len(pieces))
            begin, each = (np.cumsum(count) - count)[code], count[code]
            row = np.repeat(np.arange(len(code)), each)
            run = np.arange(len(row)) + (begin - (np.cumsum(each) - each))[row]
            hit = first[run] < doc[row]
            row, run = row[hit], run[hit]
            found.append((doc[row], at[row] + low[run], at[row] + high[run] + length - 1))
        columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "end"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.concat_batches([rest, batch]) if rest is not None else batch
            # A block ends only between anchors, and the last anchor may go on in the next batch.
            ends = np.flatnonzero(np.diff(rows.column(0).to_numpy())) + 1
            filled = np.r_[0, np.cumsum(pc.fill_null(pc.binary_length(rows.column(4)), 0).to_numpy())]
            at = 0
            while (i := np.searchsorted(filled[ends], filled[at] + _SORTED_BYTES)) < len(ends):
                yield solved(rows.slice(at, ends[i] - at))
                at = int(ends[i])
            rest = rows.slice(at)
        if rest is not None and len(rest):
            yield solved(rest)

    return filed.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(solve, "doc_id long, start long, end long")


def _copies(texts: DataFrame) -> DataFrame:
    """``doc_id``, checksum ``whole`` and size ``end`` of the texts that equal a text with a smaller ``doc_id``."""
    sums = texts.select("doc_id", _whole(), F.octet_length("bytes").cast("long").alias("end"))
    first = sums.groupBy("whole").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return sums.join(first, "whole").where("first < doc_id").select("doc_id", "whole", "end")


def _whole() -> Column:
    return F.unhex(F.sha2("bytes", 256)).alias("whole")


def repeated_spans(documents: DataFrame, length: int = 50) -> DataFrame:
    """Where each document repeats ``length`` or more bytes of a document with a smaller ``doc_id``.

    Returns ``doc_id`` and ``spans``, an array of disjoint (``start``, ``end``)
    byte ranges in rising order; documents without repeats have no row.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("bytes"))
    texts = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("bytes") >= length))
    copies = reliable_checkpoint(_copies(texts))
    known = broadcast_if_small(copies.select("doc_id", "whole"), 64)
    texts = texts.withColumn("whole", _whole()).join(known, ["doc_id", "whole"], "left_anti").drop("whole")
    shared = reliable_checkpoint(_anchors(texts, length).where("count > 1"))
    # Tested where texts are cut, so that only pieces that can repeat leave the task, and each goes to its anchor once.
    marks, crowded = _marks(shared), [full for full in [_crowded(shared)] if len(full)]
    if crowded:
        crowded.append(_crowded(_filed(texts, length, marks, crowded, refiled=True).where("piece IS NOT NULL").groupBy("anchor").count()))
    found = _repeats(_filed(texts, length, marks, crowded), length)
    found = found.union(copies.select("doc_id", F.lit(0).cast("long"), "end"))

    @arrow_udf("array<struct<start:long,end:long>>")
    def merged(spans: pa.Array) -> pa.Array:
        out = []
        for row in spans:
            start, end = _united(*(row.values.field(f).to_numpy() for f in ("start", "end")))
            out.append([{"start": int(a), "end": int(b)} for a, b in zip(start, end, strict=True)])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))

    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("all")).select("doc_id", merged("all").alias("spans"))


def cut_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """Every document without the bytes that repeat a document with a smaller ``doc_id``.

    ``documents`` has ``doc_id`` (unique) and ``text``.  A byte goes if any string
    of ``length`` bytes around it also occurs in an earlier document as
    delivered.  Returns ``doc_id``, ``kept`` (binary), ``n_bytes`` and
    ``spans``, the removed (``start``, ``end``) ranges.  A NULL text counts as empty.
    """

    @arrow_udf("binary")
    def rest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, row in zip(texts, spans, strict=True):
            text, at, kept = text.as_py(), 0, []
            for span in row.as_py() or ():
                kept.append(text[at : span["start"]])
                at = span["end"]
            out.append(b"".join([*kept, text[at:]]))
        return pa.array(out, pa.binary())

    spans = reliable_checkpoint(repeated_spans(documents, length)).withColumnRenamed("doc_id", "found_id")
    size = spans.agg(F.sum(F.size("spans") * 32 + 64)).first()[0] or 0
    spans = F.broadcast(spans) if size <= BROADCAST_BYTES else spans
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("bytes"))
    return texts.join(spans, F.col("doc_id") == F.col("found_id"), "left").select(
        "doc_id", rest("bytes", "spans").alias("kept"), F.octet_length("bytes").cast("long").alias("n_bytes"), "spans"
    )
