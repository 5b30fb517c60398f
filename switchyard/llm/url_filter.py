"""Address filters: rules for hosts and paths, and trust spread over links for the rest."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.llm.state import stored

# Hosts that a page's links lead to.
LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
ALLOW, BLOCK = "allow", "block"


def address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is null or has no ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (address, verdict) that fits, as a struct, or null.

    A rule's address is a host and the start of a path; it fits the host and its subdomains.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def spread_rank(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Personalised PageRank: (host, rank) of the hosts reached from ``seeds`` (host, seed).

    ``edges`` is (source, target, share), the shares of a source adding up to 1. Each round
    passes the rank on along the edges and returns 1 - damping of it to the seeds, until a
    round moves less than ``tolerance``.
    """
    base = seeds.select("host", ((1 - damping) * F.col("seed")).alias("rank"))
    ranks, moved = stored(base), 1.0
    while moved > tolerance:
        passed = ranks.join(edges, F.col("host") == F.col("source")).select(
            F.col("target").alias("host"), (damping * F.col("rank") * F.col("share")).alias("rank")
        )
        new = stored(base.union(passed).groupBy("host").agg(F.sum("rank").alias("rank")))
        change = new.union(ranks.select("host", -F.col("rank"))).groupBy("host").agg(F.sum("rank").alias("d"))
        moved = change.agg(F.sum(F.abs("d"))).first()[0] or 0.0
        ranks = new
    return ranks


def _shares(links: DataFrame, source: str, target: str) -> DataFrame:
    total = links.groupBy(source).agg(F.sum("n").alias("all"))
    return links.join(total, source).select(
        F.col(source).alias("source"), F.col(target).alias("target"), (F.col("n") / F.col("all")).alias("share")
    )


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Allow or block every page of ``pages`` (page_id, url, html).

    The longest rule that fits decides. Hosts of allowed pages are trusted, hosts of blocked
    pages distrusted, each by its pages' share of all such pages. Trust spreads along the links
    between hosts, distrust against them, as a page that links to bad hosts is suspect. A page
    that no rule fits is blocked if its host has more distrust than trust, so hosts that
    neither reaches are allowed.

    Returns page_id, host, path, rule (null if none fits), verdict, trust and distrust of the
    host (0 if not reached), one row per input row, repeated ones and those without url
    included. A page without html has no links. Other columns are ignored. An empty table
    gives an empty result.
    """
    host, path = address(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "found", matching_rule(F.col("host"), F.col("path"), rules)
    )
    # One row for each pair of linked hosts, and for each host with its pages by verdict.
    links = stored(
        pages.select(host.alias("from_host"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINKED_HOST), 1))).alias("to"))
        .select("from_host", F.translate("to", ascii_uppercase, ascii_lowercase).alias("to_host"))
        .filter("from_host != '' and from_host != to_host")
        .groupBy("from_host", "to_host")
        .agg(F.count("*").alias("n"))
    )
    hosts = stored(
        judged.filter("host != ''").groupBy("host").agg(
            F.count_if(F.col("found.verdict") == ALLOW).alias(ALLOW),
            F.count_if(F.col("found.verdict") == BLOCK).alias(BLOCK),
        )
    )
    ranks = {}
    for verdict, source, target in ((ALLOW, "from_host", "to_host"), (BLOCK, "to_host", "from_host")):
        total = hosts.agg(F.sum(verdict)).first()[0] or 1
        seeds = hosts.filter(F.col(verdict) > 0).select("host", (F.col(verdict) / total).alias("seed"))
        ranks[verdict] = spread_rank(_shares(links, source, target), seeds)
    scores = (
        ranks[ALLOW].withColumnRenamed("rank", "trust")
        .join(ranks[BLOCK].withColumnRenamed("rank", "distrust"), "host", "full")
        .na.fill(0.0)
    )
    return judged.join(scores, "host", "left").select(
        "page_id",
        "host",
        "path",
        "found.rule",
        F.coalesce("found.verdict", F.when(F.col("distrust") > F.col("trust"), BLOCK).otherwise(ALLOW)).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
