"""URL filter: fixed rules first, then the reputation of the page's host.

A host's reputation is the share of its labelled pages that were bad.  Few
labels say little, so each host is shrunk towards its registered domain, the
domain towards its public suffix, and the suffix towards all pages.  A host
without labels is judged by the closest of these that has some.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import broadcast_if_small
from ridelake.operators.ranking import reliable_checkpoint

# (verdict, host, start of the path)
Rule = tuple[str, str, str]

# Countries that sell names under a general second level: com.tr, co.uk.
_COUNTRY_SUFFIX = r"\A(ac|co|com|edu|gov|net|org)\.[a-z]{2}\z"

# Hosts that are numeric addresses have no parent domains.
_ADDRESS = r"\A[0-9.]+\z"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """Text between ``://`` and the first ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0)
    return F.coalesce(F.translate(host, _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty when there is none."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1), F.lit(""))


def without_port(host: Column) -> Column:
    """The host's name alone; all ports of a name share its reputation."""
    return F.regexp_replace(host, r":[0-9]*\z", "")


def public_suffix(host: Column, suffixes: Sequence[str] = ()) -> Column:
    """The part of a host's name under which anyone can register; a numeric address stays whole.

    That is the longest of ``suffixes`` (names of two or three labels, such as
    ``github.io``) that ends the host, else a country's ``com``, ``co`` and the like with
    its country, else the last label.
    """
    two, three = F.substring_index(host, ".", -2), F.substring_index(host, ".", -3)
    return (
        F.when(host.rlike(_ADDRESS), host)
        .when(three.isin(*suffixes), three)
        .when(two.isin(*suffixes) | two.rlike(_COUNTRY_SUFFIX), two)
        .otherwise(F.substring_index(host, ".", -1))
    )


def registered_domain(host: Column, suffixes: Sequence[str] = ()) -> Column:
    """The public suffix with the label before it; a numeric address stays whole."""
    suffix = public_suffix(host, suffixes)
    before = F.substring(host, F.lit(1), F.length(host) - F.length(suffix) - 1)
    return F.when(before == "", host).otherwise(F.concat_ws(".", F.substring_index(before, ".", -1), suffix))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule for the host or a parent domain whose path starts the url's; else NULL.

    Returns a struct of ``rule`` (host and path as one text) and ``verdict``.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _shrunk(level: DataFrame, parent: DataFrame, on: str) -> tuple[DataFrame, float]:
    """Posterior of each row of ``level`` under the Beta prior that its parent's rows imply, and the prior's strength.

    The prior's mean is the parent's posterior mean.  Its strength comes from
    the spread of all the level's bad shares around their parents' means by the
    method of moments, held between 2 and 1,000 pages.
    """
    known = level.join(parent.select(on, F.col("mean").alias("prior")), on)
    expected = F.col("prior") * (1 - F.col("prior"))
    spread = known.where("n > 1").agg(
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("prior"), 2)).alias("seen"),
        F.sum(expected).alias("binomial"),
        F.sum(expected * (F.col("n") - 1)).alias("extra"),
    )
    # E[seen] = binomial + extra * rho, with rho = 1 / (strength + 1).
    rho = F.col("seen") - F.col("binomial")
    strength = spread.select(
        F.greatest(F.lit(2.0), F.least(F.lit(1000.0), F.when(rho > 0, F.col("extra") / rho - 1).otherwise(1000.0)))
    ).first()[0]
    strength = 1000.0 if strength is None else strength
    a, b = F.col("bad") + F.col("prior") * strength, F.col("n") - F.col("bad") + (1 - F.col("prior")) * strength
    return known.withColumn("mean", a / (a + b)).withColumn("weight", a + b).drop("prior"), strength


def host_reputation(outcomes: DataFrame, suffixes: Sequence[str] = ()) -> DataFrame:
    """Bad share to expect of hosts with and without labelled pages in ``outcomes`` (``host``, ``bad`` as 0 or 1).

    Returns ``level``, ``name``, ``n``, ``bad``, ``mean`` and ``weight`` (the
    parameters' sum) of Beta distributions.  Level ``host`` has the posterior of
    each labelled host.  Levels ``domain``, ``suffix`` and ``all`` (one row, its
    name empty) hold for a host without labels below them: the mean is their
    posterior's, and the weight falls with the spread of every level between
    them and the host.  Rows with a NULL in either column are left out; without
    any others nothing is returned.
    """
    hosts = reliable_checkpoint(
        outcomes.where(F.col("host").isNotNull() & F.col("bad").isNotNull())
        .groupBy(without_port(F.col("host")).alias("host"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("bad").cast("long")).alias("bad"))
        .withColumns({"domain": registered_domain(F.col("host"), suffixes), "suffix": public_suffix(F.col("host"), suffixes)})
    )
    total = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("domain", "suffix").agg(*total)
    suffixes = domains.groupBy("suffix").agg(*total)
    # One page of each kind keeps the overall share away from 0 and 1.
    everything = (
        suffixes.agg(*total)
        .where("n > 0")
        .withColumns({"root": F.lit(""), "mean": (F.col("bad") + 1) / (F.col("n") + 2), "weight": F.col("n") + 2.0})
    )
    suffixes, suffix_strength = _shrunk(suffixes.withColumn("root", F.lit("")), everything, "root")
    domains, domain_strength = _shrunk(domains, suffixes, "suffix")
    hosts, host_strength = _shrunk(hosts, domains, "domain")

    def rows(level: str, table: DataFrame, name: str, *strengths: float) -> DataFrame:
        # A draw around a share that is itself uncertain: the variances add up to that of this weight.
        weight = reduce(lambda w, s: w * s / (w + s + 1), strengths, F.col("weight"))
        return table.select(F.lit(level).alias("level"), F.col(name).alias("name"), "n", "bad", "mean", weight.alias("weight"))

    return (
        rows("host", hosts, "host")
        .union(rows("domain", domains, "domain", host_strength))
        .union(rows("suffix", suffixes, "suffix", domain_strength, host_strength))
        .union(rows("all", everything, "root", suffix_strength, domain_strength, host_strength))
    )


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.2,
    z: float = 1.645,
    suffixes: Sequence[str] = (),
) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and
    ``bad_share_bound``.  A rule decides where one fits.  Elsewhere a page is
    blocked when the lower bound of its host's posterior bad share, ``z``
    standard deviations under the mean, exceeds ``max_bad_share``.  A host
    without labelled pages gets the bound of its registered domain, else of its
    public suffix, else of all pages.  Rows without a usable url have no bound
    and are allowed.  ``suffixes`` names further public suffixes, such as the
    domains of hosting services, whose customers are then judged apart.
    """
    reputation = reliable_checkpoint(host_reputation(outcomes, suffixes)).select(
        "level",
        "name",
        (F.col("mean") - z * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))).alias("bound"),
    )
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    name = without_port(F.col("host"))
    names = {"host": name, "domain": registered_domain(name, suffixes), "suffix": public_suffix(name, suffixes)}
    for level, name in names.items():
        known = reputation.where(F.col("level") == level).select(
            F.col("name").alias(f"{level}_name"), F.col("bound").alias(f"{level}_bound")
        )
        judged = judged.join(broadcast_if_small(known, 128), name == F.col(f"{level}_name"), "left")
    overall = reputation.where("level = 'all'").first()
    bounds = [F.col(f"{level}_bound") for level in names] + [F.lit(overall and overall["bound"]).cast("double")]
    judged = judged.withColumn("bad_share_bound", F.when(F.col("host") != "", F.coalesce(*bounds)))
    blocked = F.coalesce(F.col("bad_share_bound") > max_bad_share, F.lit(False))
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("match.rule").alias("rule"),
        F.coalesce(F.col("match.verdict"), F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        "bad_share_bound",
    )
