"""Reproducible sampled segmentations over a SentencePiece vocabulary, and their decoding.

All ways to cut a text into pieces form a lattice.  A forward pass sums the
probability of every path into each position; a backward pass then draws one path
from the end.  Draws depend only on the row's key and the place in the text, so a
row gets the same segmentation wherever and whenever it is computed.
"""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# (text, log probability) by id; None in place of the probability marks a byte piece.
Pieces = tuple[tuple[str, float | None], ...]

MODEL_FILE = "piece_bpe_32k.model"

# Spaces begin pieces and no piece holds a line break, so no piece crosses from one unit to the next.
_UNIT = re.compile(r"\n| *[^ \n]+| +")
_BETWEEN_UNITS = re.compile(r"\n|(?<=[^ \n]) ")
_SPELT_LOG_PROB = -20.0
_STEP = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_CHARS = 1 << 16
_SLICE_BYTES = 1 << 20  # of texts that are cut and spelt at a time
_CACHED_EDGES = 2_000_000
_SLOT_BITS = 20  # of the hash table of branches


def load_pieces(model_file: str | None = None) -> Pieces:
    """(text, log probability) of every piece of a model, in order of id.

    Spaces are written as spaces.  Byte pieces are ``"<0x41>"`` without a
    probability, and control pieces are empty.  A model of merge ranks has no
    probabilities; its pieces get those of Zipf's law for their rank.
    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    normal = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)) for i in ids]
    scores = [model.get_score(i) for i in ids]
    if all(float(s).is_integer() for s, ok in zip(scores, normal, strict=True) if ok):
        total = math.log(sum(1 / (1 - s) for s, ok in zip(scores, normal, strict=True) if ok))
        scores = [-math.log(1 - s) - total if ok else s for s, ok in zip(scores, normal, strict=True)]
    return tuple(
        (model.id_to_piece(i).replace("▁", " "), scores[i]) if normal[i] else (model.id_to_piece(i), None) if model.is_byte(i) else ("", 0.0)
        for i in ids
    )


def _unit_parts(text: str) -> Iterator[tuple[int, list[str]]]:
    """The units of a text in lists of bounded size, each with the number of units before it."""
    at, before = 0, 0
    while at < len(text):
        cut = _BETWEEN_UNITS.search(text, at + _CHUNK_CHARS)
        end = cut.start() if cut else len(text)
        units = _UNIT.findall(text, at, end)
        yield before, units
        at, before = end, before + len(units)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Column:
    """A numeric column that grows in place."""

    def __init__(self, kind: type):
        self.rows, self.size = np.zeros(1 << 16, kind), 0

    def extend(self, new: np.ndarray) -> None:
        end = self.size + len(new)
        if end > len(self.rows):
            self.rows = np.concatenate([self.rows[: self.size], np.zeros(end, self.rows.dtype)])
        self.rows[self.size : end] = new
        self.size = end


class PieceLattice:
    """Lattices of text units, kept while they are few, and the sampling of paths through them.

    Every character of a unit ends a node.  The edges into a node are stored in a
    row with their cumulated probabilities, the last of which is 1.  Pieces are found by walking a prefix
    tree from all characters at once; its branches are stored as sorted
    (state, character) numbers, and a hash table says where most of them are.
    """

    def __init__(self, pieces: Pieces, sharpness: float):
        self.size = len(pieces)
        self.byte_ids = np.zeros(256, np.int32)
        branches: dict[int, int] = {}
        ends: dict[int, tuple[int, float]] = {}
        for i, (text, log_prob) in enumerate(pieces):
            if log_prob is None:
                self.byte_ids[int(text[3:5], 16)] = i
            elif text:
                state = 0
                for character in text:
                    state = branches.setdefault(state << 21 | ord(character), len(branches) + 1)
                ends[state] = i, log_prob * sharpness
        self.branch = np.array(sorted(branches), np.int64)
        self.target = np.array([branches[b] for b in self.branch.tolist()], np.int64)
        home = self._home(self.branch)
        self.slot = np.zeros(1 << _SLOT_BITS, np.int32)
        self.slot[home] = np.arange(len(home))
        self.crowded = np.bincount(home, minlength=len(self.slot)) > 1
        self.piece_at = np.full(len(branches) + 1, -1, np.int32)
        self.log_prob = np.zeros(len(branches) + 1)
        for state, (i, log_prob) in ends.items():
            self.piece_at[state], self.log_prob[state] = i, log_prob
        whole = (t for t, p in pieces if t and p is not None)
        if any(_UNIT.findall(t) != [t] for t in whole):
            raise ValueError("the vocabulary has pieces that run on over a space or line break")
        self._forget()

    def _forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.ends = _Column(np.int32)  # of each numbered unit: its last node
        self.first = _Column(np.int32)  # of each node: its first edge
        self.chance, self.previous, self.piece = _Column(np.float32), _Column(np.int32), _Column(np.int32)

    @staticmethod
    def _home(steps: np.ndarray) -> np.ndarray:
        """The slot of each (state, character) number."""
        return (steps.view(np.uint64) * _STEP >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def _branches(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each (state, character) number among the branches, and whether it is one."""
        home = self._home(steps)
        place = self.slot[home]
        ok = self.branch[place] == steps
        unsure = np.flatnonzero(self.crowded[home] & ~ok)  # the slot holds one of several branches
        place[unsure] = np.minimum(np.searchsorted(self.branch, steps[unsure]), len(self.branch) - 1)
        ok[unsure] = self.branch[place[unsure]] == steps[unsure]
        return place, ok

    def _edges(self, codes: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, end, piece and log probability of all pieces in the characters; ``limit``: the end of each one's unit.

        A character without a piece of its own gets an edge with the number
        ``size`` + its code point, which is spelt in bytes later.
        """
        start, state, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), []
        at, alone = start, np.zeros(len(codes), bool)
        while len(at):
            branch, ok = self._branches(state << 21 | codes[at])
            start, at, state = start[ok], at[ok] + 1, self.target[branch[ok]]
            whole = self.piece_at[state] >= 0
            found.append((start[whole], at[whole], self.piece_at[state[whole]], self.log_prob[state[whole]]))
            alone[start[whole & (at == start + 1)]] = True
            more = at < limit[start]
            start, at, state = start[more], at[more], state[more]
        spelt = np.flatnonzero(~alone)
        found.append((spelt, spelt + 1, self.size + codes[spelt], np.full(len(spelt), _SPELT_LOG_PROB)))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def add(self, units: list[str]) -> None:
        """Build the lattices of new units; forward pass."""
        codes = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.array([len(u) for u in units])
        limit = np.repeat(np.cumsum(sizes), sizes)
        first = limit - np.repeat(sizes, sizes)
        start, end, piece, log_prob = self._edges(codes, limit)
        # All units advance together, one character a step.
        offset = end - first[start]
        by_end = end << 12 | end - start  # one order for a node's edges, whatever else is in the batch
        order = np.lexsort((by_end, offset))
        start, end, piece, log_prob, by_end = (x[order] for x in (start, end, piece, log_prob, by_end))
        steps = np.r_[0, np.cumsum(np.bincount(offset)[1:])]
        total = np.zeros(len(codes) + 1)  # at e: log probability of all paths that end before character e
        opening = start == first[start]
        for low, high in zip(steps[:-1], steps[1:], strict=True):
            paths = np.where(opening[low:high], 0.0, total[start[low:high]]) + log_prob[low:high]
            new = np.flatnonzero(np.r_[True, np.diff(end[low:high]) > 0])
            top = np.maximum.reduceat(paths, new)
            share = np.exp(paths - np.repeat(top, np.diff(np.r_[new, high - low])))
            total[end[low + new]] = top + np.log(np.add.reduceat(share, new))
            log_prob[low:high] = paths
        order = np.argsort(by_end, kind="stable")
        start, end, opening = start[order], end[order], opening[order]
        share = np.exp(log_prob[order] - total[end])
        last = np.flatnonzero(np.r_[np.diff(end) > 0, True])
        seen = np.cumsum(share)
        begin = np.r_[0, last[:-1] + 1]
        chance = seen - np.repeat(np.r_[0, seen[last[:-1]]], last + 1 - begin)
        chance[last] = 1.0
        nodes = self.first.size
        self.first.extend(self.chance.size + begin)
        self.chance.extend(chance)
        self.previous.extend(np.where(opening, -1, nodes + start - 1))
        self.piece.extend(piece[order])
        self.ends.extend(nodes + np.cumsum(sizes) - 1)

    def _spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by their UTF-8 bytes; also the number of pieces for each id."""
        code = np.maximum(ids - self.size, 0)
        count = np.where(ids < self.size, 1, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))
        out, code, size = (np.repeat(x, count) for x in (ids, code, count))
        place = np.arange(len(out)) - np.repeat(np.cumsum(count) - count, count)
        bits = code >> 6 * (size - 1 - place)
        byte = np.where(size == 1, code, np.where(place == 0, np.array([0, 0, 0xC0, 0xE0, 0xF0])[size] | bits, 0x80 | bits & 0x3F))
        spelt = out >= self.size
        out[spelt] = self.byte_ids[byte[spelt]]
        return out, count

    def sample(self, keys: np.ndarray, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all texts in one array, and the number of pieces of each text."""
        ids, counts = [np.zeros(0, np.int32)], np.zeros(len(keys), np.int64)
        rows, before, parts, chars = [], [], [], 0

        def draw() -> None:
            found, sizes = self._draw(keys[rows], np.array(before, np.int64), parts)
            ids.append(found)
            np.add.at(counts, rows, sizes)

        for row, text in enumerate(texts):
            for first, units in _unit_parts(" " + text if text else ""):
                rows.append(row)
                before.append(first)
                parts.append(units)
                chars += min(len(text), _CHUNK_CHARS)
                if chars >= _CHUNK_CHARS:
                    draw()
                    rows, before, parts, chars = [], [], [], 0
        if rows:
            draw()
        return np.concatenate(ids), counts

    def _draw(self, keys: np.ndarray, before: np.ndarray, parts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """As ``sample`` for parts of texts, which follow ``before`` other units of their text; backward pass."""
        if self.chance.size > _CACHED_EDGES:
            self._forget()
        known, sizes, at = len(self.numbers), [], []
        for units in parts:
            at += map(self.numbers.__getitem__, units)
            sizes.append(len(units))
        if len(self.numbers) > known:
            self.add(list(islice(self.numbers, known, None)))
        node, sizes = self.ends.rows[np.array(at, np.int64)], np.array(sizes, np.int64)
        first = np.cumsum(sizes) - sizes
        place = (np.arange(len(node)) + np.repeat(before - first, sizes)).astype(np.uint64)
        seed = _mixed(_mixed(np.repeat(keys.astype(np.int64).view(np.uint64), sizes) + _STEP) + place * _STEP)
        unit, steps, count = np.arange(len(node)), [], np.zeros(len(node), np.int64)
        first_edge, chance, previous, piece = (x.rows for x in (self.first, self.chance, self.previous, self.piece))
        while len(unit):
            draw = (_mixed(seed[unit] + count[unit].astype(np.uint64) * _STEP) >> np.uint64(11)).astype(float) * 2.0**-53
            edge = first_edge[node]
            behind = np.flatnonzero(chance[edge] < draw)
            while len(behind):
                edge[behind] += 1
                behind = behind[chance[edge[behind]] < draw[behind]]
            steps.append((unit, piece[edge]))
            count[unit] += 1
            node = previous[edge]
            unit, node = unit[node >= 0], node[node >= 0]
        last = np.cumsum(count) - 1
        out = np.zeros(int(count.sum()), np.int32)
        for back, (unit, found) in enumerate(steps):
            out[last[unit] - back] = found
        out, spelt = self._spell(out)
        total = np.r_[0, np.cumsum(spelt)][np.r_[0, np.cumsum(count)]]
        return out, total[first + sizes] - total[first]


@lru_cache(1)
def _lattice(pieces: Pieces, sharpness: float) -> PieceLattice:
    return PieceLattice(pieces, sharpness)


def _sampled(keys: pa.Array, texts: pa.Array, pieces: Pieces, sharpness: float) -> pa.Array:
    seeds = keys.fill_null(0).to_numpy(zero_copy_only=False)
    ids, counts = _lattice(pieces, sharpness).sample(seeds, (t.as_py() for t in texts))
    offsets = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(ids), mask=texts.is_null())


def _decoded(lists: pa.Array, pieces: Pieces) -> pa.Array:
    spelling = pa.array([bytes([int(t[3:5], 16)]) if p is None else t.encode() for t, p in pieces], pa.binary())
    spelt = pa.ListArray.from_arrays(lists.offsets, spelling.take(lists.values), mask=lists.is_null())
    # Without the space that every text was given in front.
    return pc.utf8_slice_codeunits(pc.binary_join(spelt, b"").cast(pa.string()), 1)


def _sampled_and_decoded(keys: pa.Array, texts: pa.Array, pieces: Pieces, sharpness: float) -> pa.Array:
    found = []
    for rows in _slices(texts):
        lists = _sampled(keys[rows], texts[rows], pieces, sharpness)
        found.append(pa.StructArray.from_arrays([lists, _decoded(lists, pieces)], ["pieces", "decoded"]))
    kind = pa.struct([("pieces", pa.list_(pa.int32())), ("decoded", pa.string())])
    return pa.concat_arrays(found) if found else pa.array([], kind)


def _slices(texts: pa.Array) -> Iterator[slice]:
    """The rows of a batch in runs of about a megabyte; a longer text is a run of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + _SLICE_BYTES, "right")))
        yield slice(first, last)
        first = last


def sample_pieces(key: Column, text: Column, pieces: Pieces, sharpness: float = 1.0) -> Column:
    """Piece ids of one segmentation of each text, drawn with the long ``key`` as its seed.

    A segmentation's chance is the product of its pieces' probabilities to the
    power ``sharpness``; larger values stay closer to the likeliest one.  As in
    SentencePiece, the text gets a space in front.  NULL text gives NULL, empty
    text no pieces, and a NULL key counts as 0.
    """

    @arrow_udf("array<int>")
    def sampled(keys: pa.Array, texts: pa.Array) -> pa.Array:
        return _sampled(keys, texts, pieces, sharpness)

    # So marked, Spark draws once for all uses of the column instead of once for each.
    return sampled.asNondeterministic()(key, text)


def decode_pieces(ids: Column, pieces: Pieces) -> Column:
    """The text that a list of piece ids spells; the exact inverse of ``sample_pieces``."""

    @arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return _decoded(lists, pieces)

    return decoded(ids)


def sample_and_decode(key: Column, text: Column, pieces: Pieces, sharpness: float = 1.0) -> Column:
    """A struct of ``sample_pieces`` as ``pieces`` and their decoding as ``decoded``.

    Both come from one Python worker, which takes half the memory of two columns, and
    from a few rows at a time, so what is needed in between doesn't grow with the batch.
    """

    @arrow_udf("struct<pieces:array<int>,decoded:string>")
    def both(keys: pa.Array, texts: pa.Array) -> pa.Array:
        found = _sampled_and_decoded(keys, texts, pieces, sharpness)
        pa.default_memory_pool().release_unused()
        return found

    return both.asNondeterministic()(key, text)
