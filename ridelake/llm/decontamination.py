"""Benchmark decontamination with spaced seeds.

A seed is a window of words of which a mask keeps some and ignores the rest, so
one changed word does not hide a copied passage.  Seeds of the benchmark are
matched with those of the documents; around each match the passages are laid
side by side and compared word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

_WORD = re.compile(r"\w+")
# Masks by the least and most words that are compared.  1: the word counts, 0: any word.
# With four words in five to agree, no choice of changed words escapes all masks of its size up to 13 words.
MASKS = {
    (1, 1): ("1",),
    (2, 2): ("11",),
    (3, 3): ("111",),
    (4, 10): ("1111", "11101", "11011", "10111"),
    (11, np.inf): ("11111", "1101011", "10110101", "110010011"),
}
# Characters of benchmark text whose seeds are sent to the executors at a time.
_BLOCK_CHARS = 4_000_000


class SeedIndex:
    """Seeds of a set of benchmark items, and the comparison with a document."""

    def __init__(self, items: list[tuple[int, str]], window: int = 13, min_match: float = 0.8):
        self.window, self.min_match = window, min_match
        self.ids = [i for i, _ in items]
        self.vocabulary: dict[str, int] = {}
        self.words = [
            np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in _WORD.findall(text.lower())], np.int64)
            for _, text in items
        ]
        sizes = np.array([min(window, len(words)) for words in self.words])
        self.seeds = []
        for (least, most), masks in MASKS.items():
            chosen = np.flatnonzero((sizes >= least) & (sizes <= most))
            for mask in masks if len(chosen) else ():
                found = [self._hashes(self.words[i], mask) for i in chosen]
                seeds = np.concatenate([h for h, _ in found])
                item = np.repeat(chosen, [len(h) for h, _ in found])
                place = np.concatenate([p for _, p in found])
                order = np.argsort(seeds, kind="stable")
                self.seeds.append((mask, seeds[order], item[order], place[order]))

    @staticmethod
    def _hashes(words: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
        """Hash and place of each window whose kept words are all benchmark words."""
        n = len(words) - len(mask) + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        kept = [i for i, c in enumerate(mask) if c == "1"]
        place = np.flatnonzero(words[kept[0] : kept[0] + n])
        for i in kept[1:]:
            place = place[words[place + i] > 0]
        value = np.zeros(len(place), np.uint64)
        for i in kept:
            value = (value ^ words[place + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        return value, place

    def overlaps(self, text: str | None) -> list[dict]:
        """Benchmark items that the text repeats, each with its best overlap.

        An item counts when ``window`` words in a row (all, if it has fewer) agree
        with the text in at least ``min_match`` of their places.  So an item of one
        word is repeated by every text that has the word.
        """
        known = self.vocabulary.get
        words = np.array([known(w, 0) for w in _WORD.findall((text or "").lower())], np.int64)
        aligned = set()
        for mask, seeds, item, item_place in self.seeds:
            value, place = self._hashes(words, mask)
            first, last = np.searchsorted(seeds, value), np.searchsorted(seeds, value, "right")
            for i in np.flatnonzero(last > first):
                hits = slice(first[i], last[i])
                aligned.update(zip(item[hits].tolist(), (place[i] - item_place[hits]).tolist()))
        best: dict[int, dict] = {}
        for item, offset in aligned:
            found = self._compare(words, self.words[item], offset)
            if found and found["match"] > best.get(item, {"match": 0})["match"]:
                best[item] = {"item_id": self.ids[item], **found}
        return list(best.values())

    def _compare(self, words: np.ndarray, item: np.ndarray, offset: int) -> dict | None:
        size = min(self.window, len(item))
        low, high = max(0, -offset), min(len(item), len(words) - offset)
        same = np.zeros(len(item) + 1, np.int64)
        same[1 + low : 1 + high] = item[low:high] == words[offset + low : offset + high]
        total = np.cumsum(same)
        agreeing = total[size:] - total[:-size]
        good = np.flatnonzero(agreeing >= self.min_match * size)
        if not len(good):
            return None
        start, end = int(good[0]), int(good[-1]) + size
        return {
            "match": float(agreeing.max() / size),
            "first_word": max(0, start + offset),
            "n_words": min(end + offset, len(words)) - max(0, start + offset),
        }


def seed_indexes(
    benchmark: DataFrame, window: int = 13, min_match: float = 0.8, min_words: int = 1
) -> Iterator[SeedIndex]:
    """Indexes that together cover ``benchmark`` (``item_id``, ``text``), each of bounded size.

    NULL texts and items with fewer than ``min_words`` words are left out.
    """
    items = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select("item_id", "text").distinct()
    if min_words > 1:
        items = items.where(F.regexp_count("text", F.lit(r"(?U)\w+")) >= min_words)
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // _BLOCK_CHARS + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield SeedIndex([(r["item_id"], r["text"]) for r in rows], window, min_match)


def benchmark_overlaps(text: Column | str, index: SeedIndex) -> Column:
    """Array of the index's items that each text repeats: ``item_id``, ``match``, ``first_word``, ``n_words``."""
    kind = pa.struct([("item_id", pa.int64()), ("match", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())])

    @arrow_udf("array<struct<item_id:long,match:double,first_word:long,n_words:long>>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([index.overlaps(t.as_py()) for t in texts], pa.list_(kind))

    return found(text)


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 13, min_match: float = 0.8) -> DataFrame:
    """Every pair of a document and a benchmark item that it repeats.

    Returns ``doc_id``, ``item_id``, ``match`` (the share of equal words in the
    best window), ``first_word`` and ``n_words`` (where the overlap lies in the
    document).  NULL and empty texts repeat nothing.
    """
    leaks = None
    for index in seed_indexes(benchmark, window, min_match):
        part = documents.select("doc_id", F.explode(benchmark_overlaps("text", index)).alias("leak")).select("doc_id", "leak.*")
        leaks = part if leaks is None else leaks.union(part)
    return leaks


def drop_leaking_documents(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, min_match: float = 0.8, min_words: int = 5
) -> DataFrame:
    """``documents`` without those that repeat a benchmark item; columns stay as they are.

    Items with fewer than ``min_words`` words drop nothing: an answer such as "yes" is no
    sign of a leak, and would empty a corpus.  :func:`find_leaks` lists their matches too.
    """
    for index in seed_indexes(benchmark, window, min_match, min_words):
        documents = documents.where(F.size(benchmark_overlaps("text", index)) == 0)
    return documents
