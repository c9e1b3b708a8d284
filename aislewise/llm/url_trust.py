"""Allow or block URLs by rules, and by the trust that links spread.

Rules judge the URLs they fit.  For all others the host decides: trust flows
from hosts whose pages are allowed to those they link to, distrust flows back
from hosts whose pages are blocked to those that link to them.  Both are
personalised PageRanks over host links, computed as joins, and are given as
shares of the PageRank that starts from all hosts alike.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.saved import saved

#: The share of a rank that comes from a host's neighbours, and the rounds:
#: what is missing then is below one part in two hundred.
DAMPING, ROUNDS = 0.5, 8
#: A host is blocked from this distrust on, if it exceeds its trust: at least
#: half of what reaches the host against its links stems from blocked pages.
LEAST_DISTRUST = 0.5
#: The tasks that the pages of one host are dealt to when they get its trust.
HOST_PARTS = 8


class UrlRule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (UrlRule("com", "/", "allow"), UrlRule("example.com", "/en/", "block"), UrlRule("www.example.com", "/en/", "allow"),
         UrlRule("net", "/es/", "block"), UrlRule("net", "/fr/", "block"))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule for this host or a domain above it whose path begins
    the URL's, as (rule, verdict); null if none fits."""
    tried = sorted(rules, key=lambda r: -len(r.host + r.path))
    return F.coalesce(*[F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
                        for r in tried])


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts (``source``, ``target``, ``n``) in the
    pages' markup, with a scheme or beginning with ``//``.  Sharing a domain
    is no link: neighbours under ``co.uk`` say nothing about each other."""
    targets = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""), F.lit(1))
    written = pages.select(F.col("host").alias("source"), F.explode(targets).alias("target")).withColumn("target", lower_ascii(F.col("target")))
    return written.where("source <> '' and source <> target").groupBy("source", "target").agg(F.count("*").alias("n"))


def spread(links: DataFrame, hosts: DataFrame, seed: str, damping: float = DAMPING, rounds: int = ROUNDS) -> DataFrame:
    """Personalised PageRank along ``links``, as a share (``host``, ``rank``).

    Each host deals its rank out over its links by their weight.  ``hosts``
    has every ``host`` once, the part of its start that counts (``seed``, 0 to
    1) and whether it is ``judged``.  ``rank`` is the part of a host's PageRank
    that stems from seeds, so it does not shrink as the web grows.  The start
    of a host that is not judged says nothing about it and is left out.
    """
    total = links.groupBy("source").agg(F.sum("n").alias("total"))
    shares = saved(links.join(total, "source").select("source", "target", (F.col("n") / F.col("total")).alias("share")))
    start = hosts.select("host", F.col(seed).alias("seed"), "judged")
    rank = start.select("host", F.col("seed").alias("part"), F.lit(1.0).alias("whole"))
    for step in range(rounds):
        got = shares.join(rank, shares.source == rank.host).groupBy(F.col("target").alias("host")).agg(
            *[F.sum(F.col("share") * F.col(c)).alias(f"got_{c}") for c in ("part", "whole")])
        part, whole = (damping * F.coalesce(f"got_{c}", F.lit(0.0)) for c in ("part", "whole"))
        own = F.when(F.col("judged"), 1 - damping).otherwise(0.0)
        rank = start.join(got, "host", "left").select(
            "host", ((1 - damping) * F.col("seed") + part).alias("part"), (1 - damping + whole).alias("whole"),
            (own + whole).alias("heard"))
        if step % 4 == 3:
            rank = saved(rank)
    return rank.select("host", F.when(F.col("heard") > 0, F.col("part") / F.col("heard")).otherwise(0.0).alias("rank"))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (``allow``
    or ``block``), and the host's ``trust`` and ``distrust``.  A URL that is
    null or has no ``://`` has an empty host, no rule, and is allowed, like any
    host that no trust or distrust reaches.  Other columns are ignored.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), fitting_rule(host, path, rules).alias("own"))
    links = saved(host_links(pages.select(host.alias("host"), "html")))
    # A rule for some paths of a host leaves its other pages in good standing.
    seen = judged.groupBy("host").agg(F.avg(F.when(F.col("own.verdict") == "block", 1.0).otherwise(0.0)).alias("blocked"),
                                      (F.count("own") > 0).alias("judged"))
    linked = links.select(F.explode(F.array("source", "target")).alias("host")).distinct()
    hosts = saved(seen.join(linked, "host", "full").select(
        "host", F.coalesce("judged", F.lit(False)).alias("judged"), F.coalesce("blocked", F.lit(0.0)).alias("blocked"),
        F.when(F.col("judged"), 1 - F.col("blocked")).otherwise(0.0).alias("allowed")))
    trust = spread(links, hosts, "allowed")
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "n")
    distrust = spread(back, hosts, "blocked")
    hosts = trust.withColumnRenamed("rank", "trust").join(distrust.withColumnRenamed("rank", "distrust"), "host")
    blocked = (F.col("distrust") >= LEAST_DISTRUST) & (F.col("distrust") > F.col("trust"))
    # One host may hold a third of all pages, so each host's figures go to several parts.
    parted = hosts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    judged = judged.withColumn("part", F.pmod(F.hash("page_id", "path"), F.lit(HOST_PARTS)))
    return judged.join(parted, ["host", "part"], "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A verdict on the URL of every row of ``pages``."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
