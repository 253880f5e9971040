"""Removal of boilerplate lines, judged by how common a line is on its own site.

A menu entry or licence notice sits on a large share of one site's pages and
may be rare elsewhere, so each line is measured against its site: the pages
that hold the line divided by all pages of the site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import BROADCAST_BYTES
from ridelake.operators.ranking import reliable_checkpoint

_SPACE = " \t\r"


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_SPACE)))


def boilerplate_lines(
    pages: DataFrame, site: str = "source", text: str = "text", max_ratio: float = 0.1, min_pages: int = 5
) -> DataFrame:
    """Lines found on more than ``max_ratio`` of their site's pages.

    Returns one row per site with such lines: ``site`` and ``line_keys``, the
    64-bit hashes of the lines without surrounding blanks.  A site's list holds
    at most (lines of its average page / ``max_ratio``) entries.  A page that was
    delivered several times with the same text counts as one page.  A line on
    fewer than ``min_pages`` pages is never boilerplate, which protects small
    sites.
    """
    written = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != "")
    distinct_pages = (
        pages.where(F.col(site).isNotNull() & F.col(text).isNotNull())
        .select(
            F.col(site).alias("site"),
            F.xxhash64(text).alias("page"),
            F.array_distinct(F.transform(written, _line_key)).alias("lines"),
        )
        .dropDuplicates(["site", "page"])
    )
    # The NULL line that every page gets counts the pages of the site in the same pass.
    per_line = (
        distinct_pages.select("site", F.explode(F.array_append("lines", F.lit(None).cast("long"))).alias("line"))
        .groupBy("site", "line")
        .agg(F.count(F.lit(1)).alias("pages"))
        .where(F.col("line").isNull() | (F.col("pages") >= min_pages))
    )
    counted = reliable_checkpoint(per_line)
    totals = counted.where(F.col("line").isNull()).select("site", F.col("pages").alias("site_pages"))
    return (
        counted.where(F.col("line").isNotNull())
        .join(totals, "site")
        .where(F.col("pages") > F.col("site_pages") * max_ratio)
        .groupBy("site")
        .agg(F.collect_list("line").alias("line_keys"))
    )


def drop_boilerplate_lines(
    pages: DataFrame,
    site: str = "source",
    text: str = "text",
    max_ratio: float = 0.1,
    min_pages: int = 5,
    dropped: str | None = None,
) -> DataFrame:
    """``pages`` with the boilerplate lines of each site cut out of ``text``.

    Every input row is returned with its columns in place.  ``dropped`` names
    an extra column for the number of lines that were cut.  Blank lines stay;
    NULL texts stay NULL; pages without a site stay as they are; a page that
    holds only boilerplate keeps an empty text.
    """
    found = reliable_checkpoint(boilerplate_lines(pages, site, text, max_ratio, min_pages)).select(
        F.col("site").alias("_bp_site"), F.col("line_keys").alias("_bp_keys")
    )
    size = found.agg(F.sum(F.size("_bp_keys") * 8 + 64)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        found = F.broadcast(found)
    marked = pages.join(found, F.col(site) == F.col("_bp_site"), "left").withColumn(
        "_bp_lines", F.when(F.col("_bp_keys").isNotNull(), F.split(text, "\n"))
    )
    kept = F.filter("_bp_lines", lambda x: ~F.array_contains(F.col("_bp_keys"), _line_key(x)))
    marked = marked.withColumn("_bp_kept", kept)
    columns = [
        F.coalesce(F.array_join("_bp_kept", "\n"), F.col(text)).alias(c) if c == text else F.col(f"`{c}`")
        for c in pages.columns
    ]
    if dropped:
        cut = F.coalesce(F.size("_bp_lines") - F.size("_bp_kept"), F.lit(0))
        columns.append(F.greatest(cut, F.lit(0)).cast("long").alias(dropped))
    return marked.select(columns)
