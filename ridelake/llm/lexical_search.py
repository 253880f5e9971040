"""Ranked lexical search: the best documents for each of a set of queries.

A first pass keeps, of every document, only its length and how often it holds each
term of any query.  The search then works on blocks of these short rows.  A block has
one bitmap for each term; those of a query's terms, laid on top of each other, give
every document a mask of the terms it holds.  Documents with equal masks form a group,
and a group's score cannot exceed the sum of its terms' best contributions in the
block.  Groups are scored from the highest such bound down, until no further one can
reach the k-th best score found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.common import word_parts
from ridelake.operators.ranking import reliable_checkpoint

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z is lower-cased.
_FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
_BLOCK_CHARS = 400_000  # of queries that are searched together
_BLOCK_ROWS = 4096  # documents whose masks are compared at a time


def term_parts(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size."""
    return word_parts(text.translate(_FOLDED))


class Query(NamedTuple):
    """A query's distinct terms by number, and how often it has each."""

    item_id: int
    terms: np.ndarray
    times: np.ndarray


class Corpus(NamedTuple):
    """Documents that have terms, terms of all documents, and for each query term its weight."""

    documents: int
    length: int
    weights: np.ndarray


def _numbered(items: list[tuple[int, str]]) -> tuple[dict[bytes, int], list[Query]]:
    vocabulary: dict[bytes, int] = {}
    queries = []
    for item_id, text in items:
        terms = [vocabulary.setdefault(t, len(vocabulary)) for part in term_parts(text.encode()) for t in part]
        queries.append(Query(item_id, *np.unique(np.array(terms, np.int64), return_counts=True)))
    return vocabulary, queries


def _held_terms(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (terms, repeats included) and the ``terms`` of the vocabulary with their ``counts``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, sizes, terms, counts = [], [0], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for text in batch.column(1):
                length, found = 0, [np.zeros(0, np.int64)]
                for part in term_parts(text.as_py() or b""):
                    length += len(part)
                    numbers = np.fromiter(map(vocabulary.get, part, repeat(-1)), np.int64, len(part))
                    found.append(numbers[numbers >= 0])
                held, times = np.unique(np.concatenate(found), return_counts=True)
                n.append(length)
                sizes.append(sizes[-1] + len(held))
                terms.append(held)
                counts.append(times)
            lists = [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate(x).astype(np.int32))) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(counted, "doc_id long, n long, terms array<int>, counts array<int>")


class MaskSearch:
    """The best documents of each query among all blocks seen so far."""

    def __init__(self, queries: list[Query], corpus: Corpus, k: int):
        self.queries, self.corpus, self.k = queries, corpus, k
        none = np.zeros(0, np.int64)
        self.best = [(none, none)] * len(queries)  # scores and documents, best first

    def add(self, doc_ids: np.ndarray, n: np.ndarray, offsets: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """Search a block of documents; the terms of document i lie from ``offsets[i]`` to ``offsets[i + 1]``."""
        size, sizes = len(doc_ids), np.diff(offsets)
        document = np.repeat(np.arange(size), sizes)
        length = 25 + 75 * n * self.corpus.documents // max(1, self.corpus.length)
        part = 10**9 * counts // (1000 * counts + 8 * length[document])
        top = np.zeros(len(self.corpus.weights), np.int64)
        np.maximum.at(top, terms, part)
        bitmaps = np.zeros((len(top), -(-size // 8)), np.uint8)
        np.bitwise_or.at(bitmaps, (terms, document >> 3), (1 << (document & 7)).astype(np.uint8))
        weight = np.zeros(len(top), np.int64)
        for i, query in enumerate(self.queries):
            weight[query.terms] = self.corpus.weights[query.terms] * query.times
            held = np.unpackbits(bitmaps[query.terms], axis=1, count=size, bitorder="little")
            group, first = self._groups(held)
            bound = (weight[query.terms] * top[query.terms]) @ held[:, first].astype(np.int64)
            order = np.argsort(-bound, kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            by_bound = np.argsort(place[group], kind="stable")
            ends, bound = np.cumsum(np.bincount(place[group])), bound[order]
            done, step = 0, self.k
            while done < size:
                scores, found = self.best[i]
                # A group at the bound may still win a tie by its smaller ids.
                least = max(1, scores[-1]) if len(scores) == self.k else 1
                reach = np.searchsorted(-bound, -least, "right")
                stop = ends[min(reach, np.searchsorted(ends, done + step) + 1) - 1] if reach else 0
                if stop <= done:
                    break
                chosen = by_bound[done:stop]
                self._keep(i, self._scores(chosen, offsets, weight, terms, part), doc_ids[chosen])
                done, step = stop, step * 2
            weight[query.terms] = 0

    @staticmethod
    def _groups(held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each document's mask, and one document of each mask; ``held`` has a row for each term."""
        packed = np.packbits(held, axis=0)
        words = np.zeros((held.shape[1], max(1, -(-len(packed) // 8)) * 8), np.uint8)
        words[:, : len(packed)] = packed.T
        words = words.view(np.uint64)
        _, first, group = np.unique(words[:, 0], return_index=True, return_inverse=True)
        for word in words.T[1:]:
            _, more = np.unique(word, return_inverse=True)
            _, first, group = np.unique(group * (more.max(initial=0) + 1) + more, return_index=True, return_inverse=True)
        return group, first

    @staticmethod
    def _scores(chosen: np.ndarray, offsets: np.ndarray, weight: np.ndarray, terms: np.ndarray, part: np.ndarray) -> np.ndarray:
        sizes = offsets[chosen + 1] - offsets[chosen]
        ends = np.cumsum(sizes)
        at = np.repeat(offsets[chosen] - ends + sizes, sizes) + np.arange(ends[-1])
        total = np.r_[0, np.cumsum(weight[terms[at]] * part[at])]
        return total[ends] - total[ends - sizes]

    def _keep(self, i: int, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        scores, doc_ids = np.r_[self.best[i][0], scores], np.r_[self.best[i][1], doc_ids]
        order = np.lexsort((doc_ids, -scores))[: self.k]
        order = order[scores[order] > 0]
        self.best[i] = scores[order], doc_ids[order]


def _searched(held: DataFrame, queries: list[Query], corpus: Corpus, k: int) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score`` of the k best documents of each partition."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = MaskSearch(queries, corpus, k)
        for batch in batches:
            for at in range(0, len(batch), _BLOCK_ROWS):
                rows = batch.slice(at, _BLOCK_ROWS)
                terms, counts = (rows.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                offsets = rows.column("terms").offsets.to_numpy().astype(np.int64)
                found.add(rows.column("doc_id").to_numpy(), rows.column("n").to_numpy(), offsets - offsets[0], terms, counts)
        none = np.zeros(0, np.int64)
        scores, doc_ids = (np.concatenate([none, *(best[i] for best in found.best)]) for i in (0, 1))
        item_ids = np.concatenate([none, *(np.full(len(s), q.item_id) for q, (s, _) in zip(queries, found.best, strict=True))])
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (item_ids, doc_ids, scores)], ["item_id", "doc_id", "score"])

    return held.mapInArrow(search, "item_id long, doc_id long, score long")


def _weights(held: DataFrame, size: int) -> Corpus:
    """Counts over all documents, and the weight of each of ``size`` query terms by its rarity."""
    documents, length = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row for each term of the queries at most.
    rows = held.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding = np.zeros(size, np.int64)
    holding[rows["term"].to_numpy()] = rows["count"].to_numpy()
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()]
    return Corpus(documents, length, np.array(weights, np.int64))


def best_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for every query.

    ``documents`` has ``doc_id`` (unique) and ``text``, ``queries`` has ``item_id`` and
    ``text``; other columns are ignored.  A term counts for more the rarer it is among the
    documents, the more often a document has it, and the shorter the document is.
    Scores are whole numbers, so they do not depend on the order of the sums.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.  Equal scores are ranked by
    ``doc_id``.  Documents without any term of the query are never returned; texts that are
    NULL or have no terms find nothing and are not found.  Repeated queries count once, and queries
    that share an id are ranked together.
    """
    items = queries.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select("item_id", "text").distinct()
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // _BLOCK_CHARS + 1
    hits = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        vocabulary, numbered = _numbered([(r["item_id"], r["text"]) for r in rows])
        held = reliable_checkpoint(_held_terms(documents, vocabulary))
        part = _searched(held, numbered, _weights(held, len(vocabulary)), k)
        hits = part if hits is None else hits.union(part)
    # A document may answer several queries of one id.
    best = hits.groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
