"""Exact top-k search by inner product with Fagin's threshold algorithm.

Each block of vectors keeps one list per dimension, sorted by component.  A
query reads all lists from their best end, scores every vector it meets in full,
and stops when no unseen vector can reach its k-th best score: the bound is the
score of a vector that has the last value read from every list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

_BLOCK = 8192
_QUERY_BLOCK = 1024
_FIRST_DEPTH = 16


class SortedLists:
    """A block of vectors (rows of ``vectors``, ids in rising order) with its sorted lists."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # Sums of products below 2**53 are exact in floating point, which is much faster.
        largest = float(np.abs(vectors.astype(float)).max(initial=0))
        self.exact = float if largest * largest * max(1, vectors.shape[1]) < 2**53 else np.int64
        self.ids, self.vectors = ids, vectors.astype(self.exact)
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, self.order, 0)

    def top(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """(score, id) of the k best vectors other than the query's own; ties go to smaller ids."""
        n, query = len(self.ids), query.astype(self.exact)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        seen = self.ids == query_id
        found_ids, found_scores = np.zeros(0, np.int64), np.zeros(0, self.exact)
        depth, step = 0, _FIRST_DEPTH
        while depth < n:
            end = min(n, depth + step)
            met = np.zeros(n, bool)
            met[self.order[n - end : n - depth, up].ravel()] = True
            met[self.order[depth:end, down].ravel()] = True
            new = np.flatnonzero(met & ~seen) if len(up) + len(down) else np.flatnonzero(~seen)
            seen[new] = True
            found_ids = np.r_[found_ids, self.ids[new]]
            found_scores = np.r_[found_scores, self.vectors[new] @ query]
            best = np.lexsort((found_ids, -found_scores))[:k]
            found_ids, found_scores = found_ids[best], found_scores[best]
            bound = self.sorted[n - end, up] @ query[up] + self.sorted[end - 1, down] @ query[down]
            # An unseen vector at the bound could still win a tie by its id.
            if seen.all() or len(found_ids) == k and bound < found_scores[-1]:
                break
            depth, step = end, step * 2
        return [(int(s), int(i)) for s, i in zip(found_scores, found_ids, strict=True)]


def quantized(embedding: Column) -> Column:
    """floor(256 * x) of every component, as long; NULL if any component is missing or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * 256).cast("long")))


def top_k_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the largest inner product for every query, itself excluded.

    Both tables have ``vec_id`` (unique) and ``vector`` (array<long>).  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``, and a query with fewer than k partners returns them all.
    Rows with a NULL vector take no part; vectors of different lengths do not meet.
    Every block of queries visits every block of vectors, so no task holds more
    than one of each.
    """
    rows = vectors.where(F.col("vector").isNotNull()).select("vec_id", "vector", F.size("vector").alias("dims"))
    asked = queries.where(F.col("vector").isNotNull()).select("vec_id", "vector", F.size("vector").alias("dims"))
    blocks, query_blocks = rows.count() // _BLOCK + 1, asked.count() // _QUERY_BLOCK + 1
    member = F.struct("vec_id", "vector")
    stored = (
        rows.groupBy("dims", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(member).alias("members"))
    )
    searching = (
        asked.groupBy("dims", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).alias("query_block"))
        .agg(F.collect_list(member).alias("queries"))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    )
    kind = pa.list_(pa.struct([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]))

    def matrix(rows: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        ids = rows.values.field("vec_id").to_numpy()
        return ids, rows.values.field("vector").flatten().to_numpy().reshape(len(ids), -1)

    @arrow_udf("array<struct<query_id:long,vec_id:long,score:long>>")
    def searched(members: pa.Array, asked: pa.Array) -> pa.Array:
        out = []
        for block, questions in zip(members, asked, strict=True):
            ids, values = matrix(block)
            order = np.argsort(ids)
            lists = SortedLists(ids[order], values[order])
            found = []
            for query_id, query in zip(*matrix(questions), strict=True):
                found += [{"query_id": int(query_id), "vec_id": i, "score": s} for s, i in lists.top(query_id, query, k)]
            out.append(found)
        return pa.array(out, kind)

    # Both sides are shuffled: the queries, copied for every block, look small to the optimizer, and a
    # broadcast would gather all copies in one process.  One block is held while the queries pass it.
    met = searching.join(stored.hint("merge"), ["dims", "block"]).select(F.explode(searched("members", "queries")).alias("hit"))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        met.select("hit.*")
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
