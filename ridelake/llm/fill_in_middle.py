"""Fill-in-the-middle training examples.

A text is cut at two token boundaries drawn from its row's key, and its three parts
are put in another order behind marks, so that a model learns to write the middle
from both sides.

Tokens are never listed.  A rolling hash cuts the text into chunks where its content
says so, so that copies and shared passages fall into the same chunks wherever they
stand.  A chunk is summarised once: its words, its characters, and whether it begins
and ends within a word.  Summaries add up to the number of tokens before any chunk,
which leads to the one chunk that holds a cut.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_REACH = 16  # bytes that decide whether a chunk ends
_CHUNK_BITS = 10  # chunks have 2**10 bytes on average
_SPAN = 1 << 20  # bytes that are hashed at a time
_CACHED_BYTES = 1 << 24


class Summary(NamedTuple):
    """What a chunk adds to a text: whole or begun words, characters, and its edges."""

    words: int
    chars: int
    begins_in_word: bool
    ends_in_word: bool


def chunk_ends(text: bytes) -> list[int]:
    """Ends of the chunks of a text; equal passages are cut alike from ``_REACH`` bytes on."""
    ends = []
    for at in range(0, len(text) - _REACH, _SPAN):
        part = np.frombuffer(text, np.uint8, min(_SPAN + _REACH - 1, len(text) - at), at).astype(np.uint32)
        reach = 1
        while reach < _REACH:  # the polynomial of 2n bytes from those of n
            part = part[:-reach] * np.uint32(pow(0x01000193, reach, 1 << 32)) + part[reach:]
            reach *= 2
        part *= np.uint32(0x9E3779B1)  # so that the high bits depend on every byte
        ends.append(np.flatnonzero(part >> np.uint32(32 - _CHUNK_BITS) == 0) + at + _REACH)
    found = np.concatenate(ends).tolist() if ends else []
    return found if found and found[-1] == len(text) else [*found, len(text)]


def characters(part: bytes) -> int:
    """Characters that begin in a part of a UTF-8 text."""
    return len(part) if part.isascii() else int((np.frombuffer(part, np.int8) >= -64).sum())


def summarize(chunk: bytes) -> Summary:
    """The summary of a chunk that is not empty."""
    return Summary(len(chunk.split()), characters(chunk), not chunk[:1].isspace(), not chunk[-1:].isspace())


class ChunkCache:
    """Summaries by content.  A chunk's whole text is its key, so equal hashes never confuse two chunks."""

    def __init__(self, limit: int = _CACHED_BYTES):
        self.limit, self.held, self.known = limit, 0, {}

    def __call__(self, chunk: bytes) -> Summary:
        found = self.known.get(chunk)
        if found is None:
            found = summarize(chunk)
            if self.held > self.limit:
                self.known.clear()
                self.held = 0
            self.known[chunk] = found
            self.held += len(chunk) + 200
        return found


@lru_cache(1)
def _cache() -> ChunkCache:
    return ChunkCache()


class TokenCount:
    """Token boundaries of one text, from the summaries of its chunks.

    A token is a word with the white space before it; white space at the end of the
    text is a token of its own.
    """

    def __init__(self, text: bytes, cache: ChunkCache):
        self.text, self.ends = text, chunk_ends(text) if text else []
        self.words, self.chars = [0], [0]  # begun before each chunk
        in_word = False
        self.joined = []  # whether a chunk goes on with the word before it
        for start, end in zip([0, *self.ends], self.ends, strict=False):
            part = cache(text[start:end])
            self.joined.append(in_word and part.begins_in_word)
            self.words.append(self.words[-1] + part.words - self.joined[-1])
            self.chars.append(self.chars[-1] + part.chars)
            in_word = part.ends_in_word
        self.tokens = self.words[-1] + (not in_word and bool(text))

    def place(self, tokens: int) -> tuple[int, int]:
        """Bytes and characters of the first ``tokens`` tokens."""
        if tokens == 0:
            return 0, 0
        if tokens > self.words[-1]:
            return len(self.text), self.chars[-1]
        # The chunk in which the last of these words begins; it may end in a later one.
        chunk = int(np.searchsorted(self.words, tokens)) - 1
        start = self.ends[chunk - 1] if chunk else 0
        nth = tokens - self.words[chunk] - 1 + self.joined[chunk]
        for i, word in enumerate(_WORD.finditer(self.text, start, self.ends[chunk])):
            if i == nth:
                break
        end = word.end()
        while end == self.ends[chunk] and chunk + 1 < len(self.ends) and self.joined[chunk + 1]:
            chunk += 1
            end = _WORD.match(self.text, end, self.ends[chunk]).end()
        start = self.ends[chunk - 1] if chunk else 0
        return end, self.chars[chunk] + characters(self.text[start:end])


def _draws(key: int, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def rearrange(key: int, text: bytes, cache: ChunkCache, rate: int = 50, spm_share: int = 80, seed: int = 42) -> tuple:
    """Tokens, form, characters of prefix and middle, and the example made of one text."""
    count = TokenCount(text, cache)
    first, second, take, order = _draws(key, seed)
    if not text or take % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return count.tokens, "plain", None, None, text
    cuts = sorted((first % (count.tokens + 1), second % (count.tokens + 1)))
    (a, a_chars), (b, b_chars) = map(count.place, cuts)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < spm_share:
        form, parts = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    else:
        form, parts = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    return count.tokens, form, a_chars, b_chars - a_chars, b"".join(parts)


def fill_in_middle(documents: DataFrame, rate: int = 50, spm_share: int = 80, seed: int = 42) -> DataFrame:
    """One training example of every document (``doc_id``, ``text``; other columns are ignored).

    ``rate`` per cent of the texts are rearranged, ``spm_share`` per cent of them with the
    suffix first (form ``spm``), the others with the prefix first (``psm``).  Empty texts
    and those that hold a mark stay as they are (``plain``); a NULL text counts as
    empty.  Choice and cuts follow from ``doc_id`` and ``seed`` alone.

    Returns ``doc_id``, ``n`` (tokens), ``form``, ``prefix_chars`` and ``middle_chars``
    (NULL for ``plain``) and ``output``.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
         ("middle_chars", pa.int64()), ("output", pa.string())]
    )

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [rearrange(k, t.as_py() or b"", _cache(), rate, spm_share, seed)
                    for k, t in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            output = pa.array(columns.pop(), pa.binary()).cast(pa.string())
            arrays = [batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:], strict=False)), output]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(made, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(form: Column, output: Column) -> Column:
    """The exact text that an example was made of."""

    @arrow_udf("string")
    def joined(forms: pa.Array, outputs: pa.Array) -> pa.Array:
        texts = []
        for form, output in zip(forms.to_pylist(), outputs, strict=True):
            text = output.as_py()
            if form == "psm":
                prefix, _, rest = text[len(PREFIX) :].partition(SUFFIX)
                suffix, _, middle = rest.partition(MIDDLE)
                text = prefix + middle + suffix
            elif form == "spm":
                suffix, _, rest = text[len(SUFFIX) :].partition(PREFIX)
                prefix, _, middle = rest.partition(MIDDLE)
                text = prefix + middle + suffix
            texts.append(text)
        return pa.array(texts, pa.binary()).cast(pa.string())

    return joined(form, output.cast("binary"))
