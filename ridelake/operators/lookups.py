"""Joins that resolve natural values to surrogate keys, and small helper joins.

A lookup side is broadcast only when its exact row count (known because the
dimension was just materialised) is under a fixed bound.  Above the bound, keys that
follow from the natural value are worked out where the row is, and only values with
another key are joined.  If those are many the join shuffles; rows of keys that hold a large share of the input are spread over
many buckets, with a copy of those few dimension rows in each, so no single
task receives a hot key's rows and the input is read once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.ranking import reliable_checkpoint

# Largest lookup table (natural key + surrogate key) that is broadcast, in bytes.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
# Bytes assumed per value when sizing a lookup: text gets a generous average.
_WIDTH = {"string": 48, "date": 4, "int": 4}


def row_width(df: DataFrame) -> int:
    """Estimated bytes per row of ``df`` (fixed widths; text at an assumed average)."""
    return 16 + sum(_WIDTH.get(f.dataType.typeName(), 8) for f in df.schema.fields)


def fits_broadcast(df: DataFrame, rows: int | None) -> bool:
    """True when ``rows`` rows of ``df`` stay under the broadcast byte limit."""
    return rows is not None and rows * row_width(df) <= BROADCAST_BYTE_LIMIT

# Derived keys are at most this; other keys of the same dimension lie above it.
DERIVED_KEYS_UPTO = 1 << 62


def derived_key(on: Sequence[str]) -> Column:
    """A positive long that follows from the values of the columns ``on``, NULL being a value of its own.

    Two values share a key very rarely, but they may; whoever stores such keys tells them apart.
    """
    # A hash passes over NULLs, so where they stand is hashed too.
    values = [v for c in on for v in (F.col(c), F.col(c).isNull())]
    return F.xxhash64(*values).bitwiseAND(F.lit(DERIVED_KEYS_UPTO - 1)) + 1


# A probe key is "hot" when it holds more than this share of the probe rows.
HOT_KEY_SHARE = 0.001
# Buckets over which the facts of a hot key are spread.
_SPREAD = 64


def _same(on: Sequence[str], prefix: str, null_safe: bool) -> Column:
    """The columns ``on`` equal those with ``prefix``."""
    pairs = [(F.col(c), F.col(f"{prefix}{c}")) for c in on]
    return reduce(and_, [a.eqNullSafe(b) if null_safe else a == b for a, b in pairs])


def _spread_join(rows: DataFrame, dim: DataFrame, on: Sequence[str], hot: DataFrame, how: str, null_safe: bool = False) -> DataFrame:
    """Join by the columns ``on``, with the rows of ``hot`` keys, and rows without a key, spread over buckets."""
    heavy = F.broadcast(hot.select(*[F.col(c).alias(f"_hot_{c}") for c in on], F.lit(True).alias("_hot")))

    def marked(df: DataFrame) -> DataFrame:
        return df.join(heavy, _same(on, "_hot_", True), "left").drop(*[f"_hot_{c}" for c in on])

    bucket = F.pmod(F.xxhash64(*rows.columns), F.lit(_SPREAD)).cast("int")
    apart = F.col("_hot") if null_safe else reduce(or_, [F.col(c).isNull() for c in on], F.col("_hot"))
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(_SPREAD - 1))).otherwise(F.array(F.lit(0)))
    left = marked(rows).withColumn("_bucket", F.when(apart, bucket).otherwise(0)).drop("_hot")
    right = marked(dim).withColumn("_copy", F.explode(copies)).drop("_hot").withColumnsRenamed({c: f"_lk_{c}" for c in on})
    joined = left.join(right, _same(on, "_lk_", null_safe) & (F.col("_bucket") == F.col("_copy")), how)
    return joined.drop("_bucket", "_copy", *[f"_lk_{c}" for c in on])


def hot_keys(probe: DataFrame, on: Sequence[str], share: float | None = None) -> DataFrame:
    """Keys holding more than ``share`` of ``probe``'s rows (at most ``1/share`` of them)."""
    share = HOT_KEY_SHARE if share is None else share
    total = probe.agg(F.count(F.lit(1))).scalar()
    counts = probe.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.filter(F.col("_rows") > total * F.lit(share)).select(*on)


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    sk: str,
    dim_rows: int | None = None,
    null_safe: bool = False,
    probe: DataFrame | None = None,
    complete: bool = False,
) -> DataFrame:
    """Attach ``sk`` from ``dim`` by natural value; a miss (or NULL key) gives NULL.

    ``dim_rows`` is the dimension's exact size; a dimension whose estimated
    bytes stay under :data:`BROADCAST_BYTE_LIMIT` is broadcast.  Otherwise the
    join shuffles, with the rows of hot keys spread.  Hot keys are counted in ``probe``
    (default: ``df``); when ``df`` is itself a chain of joins, give its
    stored input here, so that counting does not run the chain again.
    ``null_safe`` makes NULL match NULL, for keys made of several attributes.

    ``complete`` says that ``dim`` holds every value of ``df``.  Then a large dimension is joined
    only for the values whose key isn't their :func:`derived_key`; the others need no join.
    """
    lookup = dim.select(*on, sk)
    if fits_broadcast(lookup, dim_rows):
        small = F.broadcast(lookup.withColumnsRenamed({c: f"_lk_{c}" for c in on}))
        return df.join(small, _same(on, "_lk_", null_safe), "left").drop(*[f"_lk_{c}" for c in on])
    if complete:
        others = lookup.where(F.col(sk) != derived_key(on))
        count = others.count()
        known = derived_key(on) if null_safe else F.when(reduce(and_, [F.col(c).isNotNull() for c in on]), derived_key(on))
        if not count:
            return df.withColumn(sk, known)
        return lookup_key(df, others, on, sk, count, null_safe, probe).withColumn(sk, F.coalesce(sk, known))
    # At most 1 / HOT_KEY_SHARE keys, stored once so both sides of the join read the same list.
    hot = reliable_checkpoint(hot_keys(df if probe is None else probe, on))
    return _spread_join(df, lookup, on, hot, "left", null_safe)


def lookup_role_keys(
    df: DataFrame,
    dim: DataFrame,
    name_col: str,
    sk: str,
    roles: dict[str, str],
    dim_rows: int | None = None,
    probe: DataFrame | None = None,
    complete: bool = False,
) -> DataFrame:
    """Resolve one dimension in several roles, e.g. pickup and drop places.

    ``roles`` maps a column of ``df`` to the output key column.
    """
    for col, out in roles.items():
        lookup = dim.select(F.col(name_col).alias(col), F.col(sk).alias(out))
        df = lookup_key(df, lookup, [col], out, dim_rows, probe=probe, complete=complete)
    return df


def star_join(fact: DataFrame, dim: DataFrame, sk: str, how: str = "inner") -> DataFrame:
    """Join facts to one stored dimension through its surrogate key (``inner`` or ``left``).

    The dimension is broadcast when its row count times its row width in memory
    stays under :data:`BROADCAST_BYTE_LIMIT`; Parquet keeps the count in its
    file footers.  Otherwise both sides shuffle; facts of hot keys, and facts without a
    key, are spread over many buckets, with a copy of the hot keys' few dimension
    rows in each, so no reducer receives all facts of one key.
    """
    if fits_broadcast(dim, dim.count()):
        return fact.join(F.broadcast(dim), sk, how)
    joined = _spread_join(fact, dim, [sk], reliable_checkpoint(hot_keys(fact, [sk])), how)
    return joined.select(sk, *[c for c in joined.columns if c != sk])


def keep_top_keys(df: DataFrame, top: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``top`` (a top-k list, so small)."""
    return df.join(F.broadcast(top.select(key)), key, "left_semi")


def lookup_composite_key(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    sk: str,
    dim_rows: int | None = None,
    probe: DataFrame | None = None,
    complete: bool = False,
) -> DataFrame:
    """Attach ``sk`` by several attributes at once, NULL matching NULL (see :func:`lookup_key`)."""
    return lookup_key(df, dim, on, sk, dim_rows, null_safe=True, probe=probe, complete=complete)
