"""URL filtering by rules and, where none applies, by trust that spreads over links between hosts.

Trust starts at hosts with allowed pages and follows links (personalised
PageRank); distrust starts at hosts with blocked pages and follows links
backwards, to the hosts that point at them. A host is blocked when its distrust
outweighs its trust.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.frames import WorkTables, column

ALLOW, BLOCK = "allow", "block"
DAMPING = 0.85
TOLERANCE = 1e-5
ROUND_STEPS = 8
LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """Applies to a host and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    authority = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(authority, upper, lower), path


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame, html: str = "html") -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and their number.

    Hosts of one domain are not tied to each other: strangers share a domain
    such as ``co.uk`` or that of a hosting service.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    linked = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all(column(html), F.lit(LINK), F.lit(1))).alias("target"))
    linked = linked.select("source", F.translate("target", upper, lower).alias("target"))
    return linked.where("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.count("*").alias("links"))


def spread(links: DataFrame, seeds: DataFrame, tables: WorkTables, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank: ``walk``, ``host`` and ``rank`` of walks that restart at their seeds.

    Every row of ``links`` (``walk``, ``source``, ``target``, ``links``) and ``seeds``
    (``walk``, ``host``, ``weight``, which sums to 1 in a walk) belongs to one of
    several walks that are taken together. Steps go on until ``ROUND_STEPS`` of
    them change all ranks by less than ``TOLERANCE`` in sum. Each round is
    saved, so a lost executor never costs more than one.
    """
    out = links.groupBy("walk", "source").agg(F.sum("links").alias("out"))
    moves = tables.save(links.join(out, ["walk", "source"]).select("walk", F.col("source").alias("host"), "target", (F.col("links") / F.col("out") * damping).alias("share")))
    start = seeds.select("walk", "host", (F.col("weight") * (1 - damping)).alias("rank"))
    rank, change = seeds.select("walk", "host", F.col("weight").alias("rank")), 1.0
    while change >= TOLERANCE:
        before = rank
        for _ in range(ROUND_STEPS):
            moved = rank.join(moves, ["walk", "host"]).select("walk", F.col("target").alias("host"), (F.col("rank") * F.col("share")).alias("rank"))
            rank = moved.unionByName(start).groupBy("walk", "host").agg(F.sum("rank").alias("rank"))
        rank = tables.save(rank)
        both = rank.unionByName(before.withColumn("rank", -F.col("rank"))).groupBy("walk", "host").agg(F.sum("rank").alias("change"))
        change = both.agg(F.sum(F.abs("change"))).first()[0] or 0.0
    return rank


def filter_urls(pages: DataFrame, rules: list[Rule], url: str = "url", html: str = "html", threshold: float = 0.0) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    A rule that fits decides; of several, the longest. Other pages follow their
    host: it is blocked if its share of all distrust exceeds its share of all
    trust by more than ``threshold``, so a host that neither reaches is
    allowed. Pages whose URL is null or has no ``://`` have an empty host and
    are allowed. ``rules`` are settings, a few hundred at most; columns of
    ``pages`` with the names above are replaced.
    """
    names = [c for c in pages.columns if c.lower() not in {"host", "path", "rule", "verdict"}]
    host, path = host_and_path(column(url))
    judged = pages.select(F.struct(*[column(c) for c in names]).alias("row"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    tables = WorkTables(pages.sparkSession, "urls")
    links = tables.save(host_links(judged.select("host", F.col("row").getField(html).alias(html)), html))
    seeds = tables.save(judged.where("host <> ''").groupBy("host").agg(
        F.count_if(F.col("fit.verdict") == ALLOW).alias(ALLOW), F.count_if(F.col("fit.verdict") == BLOCK).alias(BLOCK)))
    total = seeds.agg(F.sum(ALLOW).alias(ALLOW), F.sum(BLOCK).alias(BLOCK)).first()
    weighted = lambda kind: seeds.where(F.col(kind) > 0).select(F.lit(kind).alias("walk"), "host", (F.col(kind) / F.lit(float(total[kind] or 1))).alias("weight"))
    back = links.select(F.lit(BLOCK).alias("walk"), F.col("target").alias("source"), F.col("source").alias("target"), "links")
    ranks = spread(links.withColumn("walk", F.lit(ALLOW)).unionByName(back), weighted(ALLOW).unionByName(weighted(BLOCK)), tables)
    balance = F.sum(F.when(F.col("walk") == ALLOW, F.col("rank")).otherwise(-F.col("rank"))).alias("balance")
    blocked = ranks.groupBy("host").agg(balance).where(F.col("balance") < -threshold).select("host", F.lit(BLOCK).alias("by_links"))
    return judged.join(blocked, "host", "left").select(
        "row.*", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", "by_links", F.lit(ALLOW)).alias("verdict"))
