"""Connected components of a graph whose edges do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.ranking import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of the component of every node that has an edge.

    ``edges`` has long columns ``a`` and ``b``; direction, repeats and loops
    do not matter.  Returns ``node`` and ``root``; a component's smallest node
    has no row, since it is its own root.

    Each round points every node's larger neighbours, then its smaller ones, at
    the smallest node around it, until every component is a star.  The number
    of rounds grows with the logarithm of the longest path.  Minima are combined
    before the shuffle, so a node with very many neighbours is no burden.
    """
    links = reliable_checkpoint(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    state = None
    while True:
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("low"))
        large = (
            both.join(nearest, "node")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .distinct()
        )
        large = reliable_checkpoint(large)
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").where(F.col("root") > F.col("low")).select(
            F.col("root").alias("node"), F.col("low").alias("root")
        )
        links = reliable_checkpoint(small.union(lowest).distinct())
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == state:
            return links
        state = now
