"""Near-duplicate detection on 64-bit SimHash fingerprints with pigeonring filtering.

Two fingerprints that differ in at most t bits, cut into m segments on a ring,
have a segment from which every chain of l segments differs in at most l*t/m
bits.  That rules out far more pairs than asking for one equal segment: with
t = 3 and eight segments, two segments in a row must be equal and the next three
may hold one difference.  Fingerprints meet in buckets that encode the start of
such a chain; the rest of the chain is tested before the full distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ridelake.llm.graph import connected_components
from ridelake.operators.ranking import reliable_checkpoint

_SEGMENTS = 8
_WIDTH = 64 // _SEGMENTS
_SEED = 42
_ROWS = 255  # so many bits add up in one byte
# Fingerprints of one bucket that are compared at a time; larger buckets are split.
_CELL = 1024


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of the text's word shingles as an unsigned 64-bit number.

    Words are runs of bytes without ASCII white space, with A-Z in lower case.
    A bit is set if over half of the shingles' XXH64 values have it.  A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    size = min(shingle, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    digest, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), 64 * _ROWS):
        part = slice(at, at + 64 * _ROWS)
        hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(starts[part], ends[part])], ">u8")
        bits = np.zeros((-(-len(hashes) // _ROWS) * _ROWS, 64), np.uint8)
        bits[: len(hashes)] = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        total += bits.reshape(-1, _ROWS, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > len(starts)).tobytes(), "big")


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of each text, as the signed long with the same bits."""

    @arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return hashed(text.cast("binary"))


def _chain(max_bits: int) -> list[tuple[int, int]]:
    """(bits from the chain's start, differences allowed in them), one entry for each allowance."""
    last = {}
    for length in range(1, _SEGMENTS + 1):
        last[length * max_bits // _SEGMENTS] = length * _WIDTH
    return [(bits, allowed) for allowed, bits in last.items()]


def _bucket_keys(fingerprint: Column, max_bits: int) -> Column:
    """The buckets of a fingerprint: two for each segment that can start a chain.

    A key holds the segments that must be equal and one half of those that may
    hold a single difference, since such a difference leaves one half equal.
    """
    chain = _chain(max_bits)
    equal = chain[0][0]
    half = (chain[1][0] - equal) // 2
    keys = []
    for start in range(_SEGMENTS):
        turn = start * _WIDTH
        ring = fingerprint if not turn else F.shiftleft(fingerprint, turn).bitwiseOR(F.shiftrightunsigned(fingerprint, 64 - turn))
        head = F.shiftleft(F.shiftrightunsigned(ring, 64 - equal), half)
        for side in range(2):
            tail = F.shiftrightunsigned(F.shiftleft(ring, equal + side * half), 64 - half)
            keys.append(F.shiftleft(head.bitwiseOR(tail), 4).bitwiseOR(F.lit(start * 2 + side).cast("long")))
    return F.array(*keys)


def link_bucket(fingerprints: np.ndarray, start: int, max_bits: int) -> list[tuple[int, int]]:
    """Links (pairs of positions) that connect all fingerprints of a bucket within reach of each other.

    ``start`` is the segment at which the bucket's chains begin.  Rather than
    every close pair, a spanning tree of each group is returned.
    """
    turn = np.uint64(start * _WIDTH)
    ring = (fingerprints << turn) | (fingerprints >> np.uint64(64 - turn)) if turn else fingerprints
    chain, links, left = _chain(max_bits), [], np.arange(len(ring))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            close = left
            for bits, allowed in chain:
                differing = np.bitwise_count((ring[close] ^ ring[one]) >> np.uint64(64 - bits))
                close = close[differing <= allowed]
            links += [(int(one), int(x)) for x in close]
            reached += close.tolist()
            left = np.setdiff1d(left, close, assume_unique=True)
    return links


def near_duplicate_links(nodes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links between ``nodes`` (``fingerprint``, distinct, and ``id``) that join all pairs within ``max_bits``.

    Returns ``a`` and ``b``, ids of fingerprints at that distance.  Chains of
    these links connect whatever a chain of all close pairs connects.
    """
    if not 1 <= max_bits < _SEGMENTS:
        raise ValueError(f"max_bits must be from 1 to {_SEGMENTS - 1}")

    @arrow_udf("array<struct<a:long,b:long>>")
    def linked(keys: pa.Array, members: pa.Array) -> pa.Array:
        out = []
        for key, rows in zip(keys, members, strict=True):
            values = rows.values
            ids = values.field("id").to_numpy()
            prints = values.field("fingerprint").to_numpy().view(np.uint64)
            pairs = link_bucket(prints, (key.as_py() & 15) // 2, max_bits)
            out.append([{"a": int(ids[a]), "b": int(ids[b])} for a, b in pairs])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    keyed = nodes.select("fingerprint", "id", F.explode(_bucket_keys(F.col("fingerprint"), max_bits)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # A crowded bucket is dealt into parts, and every pair of parts meets in a cell of its own.
    parts = F.ceil(F.col("n") / _CELL)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    cells = (
        keyed.join(shared, "key")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("cell", F.least("own", "other") * F.col("parts") + F.greatest("own", "other"))
        .repartition("key", "cell")
    )
    groups = cells.groupBy("key", "cell").agg(F.collect_list(F.struct("fingerprint", "id")).alias("members"))
    return groups.select(F.explode(linked("key", "members")).alias("link")).select("link.a", "link.b").distinct()


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Group the documents (``doc_id``, ``text``) whose fingerprints chains of close pairs connect.

    Returns one row per document: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest ``doc_id`` of its group.  NULL and empty
    texts have fingerprint 0 and are grouped like any other.
    """
    prints = reliable_checkpoint(documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")))
    nodes = reliable_checkpoint(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    roots = connected_components(near_duplicate_links(nodes, max_bits))
    groups = reliable_checkpoint(
        nodes.join(roots, nodes["id"] == roots["node"], "left").select(
            "fingerprint", F.coalesce("root", "id").alias("component_id")
        )
    )
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
