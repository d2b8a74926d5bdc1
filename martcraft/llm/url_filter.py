"""Judging web addresses by rules, and other hosts by the links between them.

Rules name a host, with its subdomains, and the start of a path.  Hosts that the rules
say little about are judged by their links: trust spreads from hosts that the rules
mostly allow to the hosts they link to, and distrust from hosts that they mostly block
back to the hosts that link to them.  Both are personalised PageRanks over the host
graph.  A host is blocked if distrust makes up more than a given share of the two.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcraft.llm.text import ascii_lower, filled
from martcraft.session import checkpoint_root

DAMPING = 0.85
# Ranks have settled when none grows by a larger share in a turn.
SETTLED = 0.01
DISTRUST_LIMIT = 0.5
# After so many turns the ranks are written and compared, which bounds what a lost executor costs.
_TURNS = 4
# Tasks that the pages of one host are spread over when they meet its verdict.
_HOST_PARTS = 16


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of an address; both empty for NULL or without ``://``."""
    host = ascii_lower(F.regexp_extract(filled(url), r"(?s)^.*?://([^/?#]*)", 1))
    path = F.regexp_extract(filled(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return host, path


def _longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The text of the longest fitting rule, and its verdict."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(fits, found).otherwise(chosen)
    return chosen


def host_links(pages: DataFrame, host: Column, html_col: str = "html") -> DataFrame:
    """``(source, target, links)``: how often pages of one host link to another host."""
    found = F.regexp_extract_all(filled(F.col(html_col)), F.lit(r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""), F.lit(1))
    links = pages.select(host.alias("source"), F.explode(found).alias("found"))
    return (
        links.select("source", ascii_lower(F.col("found")).alias("target"))
        .where("source <> target AND source <> ''")
        .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))
    )


def spread(links: DataFrame, seeds: DataFrame, settled: float = SETTLED, damping: float = DAMPING) -> DataFrame:
    """``(host, rank)``: personalised PageRank from ``seeds(host, weight)`` along ``links``.

    In each turn a host passes on the ``damping`` part of its rank, split by its
    numbers of links, and the seeds receive the rest.  Rank that reaches a host
    without links ends there.  Turns go on until no further host is reached and no
    rank grows by more than the share ``settled``, so the length of a chain of links
    doesn't matter.
    """
    checkpoint_root(links.sparkSession)
    out = links.groupBy(F.col("source").alias("host")).agg(F.sum("links").alias("out"))
    shares = links.join(out, F.col("source") == F.col("host")).select(
        "source", "target", (F.col("links") / F.col("out") * damping).alias("share")
    ).checkpoint()
    total = seeds.agg(F.sum("weight")).first()[0] or 1
    first = seeds.select("host", (F.col("weight") / total * (1 - damping)).alias("rank")).checkpoint()
    ranks = first.withColumn("before", F.lit(0.0))
    if shares.isEmpty():
        return first
    # Ranks only ever grow, from nothing where a host hasn't been reached.
    while not ranks.where(F.col("rank") > F.col("before") * (1 + settled)).isEmpty():
        for _ in range(_TURNS):
            passed = ranks.join(shares, F.col("host") == F.col("source")).select(
                F.col("target").alias("host"), (F.col("rank") * F.col("share")).alias("rank"), F.lit(0.0).alias("before")
            )
            # In the sum, "before" is the host's rank in the turn before.
            known = ranks.select("host", F.lit(0.0).alias("rank"), F.col("rank").alias("before"))
            ranks = passed.unionByName(known).unionByName(first.withColumn("before", F.lit(0.0))).groupBy("host").agg(
                F.sum("rank").alias("rank"), F.sum("before").alias("before")
            )
        ranks = ranks.checkpoint()
    return ranks.drop("before")


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    distrust_limit: float = DISTRUST_LIMIT,
) -> DataFrame:
    """``(id, host, path, rule, verdict)`` per row of ``pages``.

    The longest rule that fits decides, and ``rule`` names it.  Where none fits, the
    host is blocked if its share of distrust is above ``distrust_limit``, and allowed
    otherwise, also when no link says anything about it.  A host seeds trust or
    distrust if rules allow or block over half of its pages.  An address that is NULL
    or has no ``://`` has an empty host and path and is allowed.  Other columns are
    not read.
    """
    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).withColumn(
        "found", _longest_rule(F.col("host"), F.col("path"), rules)
    )
    links = host_links(pages, host, html_col).checkpoint()
    hosts = judged.where("host <> ''").groupBy("host").agg(
        F.count(F.lit(1)).alias("weight"),
        *[F.avg(F.when(F.col("found.verdict") == v, 1).otherwise(0)).alias(v) for v in ("allow", "block")],
    ).checkpoint()
    trust = spread(links, hosts.where("allow > 0.5").select("host", "weight"))
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    distrust = spread(back, hosts.where("block > 0.5").select("host", "weight"))
    known = trust.select("host", F.col("rank").alias("good"), F.lit(0.0).alias("bad")).union(
        distrust.select("host", F.lit(0.0).alias("good"), F.col("rank").alias("bad"))
    ).groupBy("host").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    blocked = known.where(F.col("bad") > distrust_limit * (F.col("good") + F.col("bad"))).select(
        F.col("host").alias("__host"), F.lit("block").alias("by_links"),
        F.explode(F.sequence(F.lit(0), F.lit(_HOST_PARTS - 1))).alias("__part"),
    )
    part = F.pmod(F.xxhash64("id", "path"), F.lit(_HOST_PARTS)).cast("int")
    return judged.withColumn("part", part).join(
        blocked, (F.col("host") == F.col("__host")) & (F.col("part") == F.col("__part")), "left"
    ).select(
        "id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "by_links", F.lit("allow")).alias("verdict"),
    )
