"""Judging pages by url rules, and hosts without a rule by their place in the link graph.

Rules name a host, with all its subdomains, and the start of a path; the longest that fits decides.
Rules also make seeds: hosts with allowed pages are trusted, hosts with blocked pages distrusted.
Trust flows along links, since good sites link to good sites, and distrust flows against them,
since a site that links to a bad one is suspect.  Both are personalised PageRank scores over host
edges.  A host whose distrust outweighs its trust is blocked.

Defined cases: a null url, or one without ``://``, has an empty host and path, fits no rule and is
allowed.  Hosts that no seed reaches are allowed.  Repeated pages are judged alike, and an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)\shref\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""
DAMPING = 0.85
#: Scores settle when a step moves less than this share of all rank.
SETTLED = 1e-4
MAX_STEPS = 100
#: A host is blocked when its distrust exceeds this many times its trust.
BLOCKED_ABOVE = 2.0


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def best_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null.

    A rule is written as host and path, such as ``example.org/news``.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts, with the share of the source's links that each edge has."""
    links = pages.select(
        host_of(F.col("url")).alias("src"), F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("link")
    )
    # a link that starts with // takes the scheme of its page
    pairs = links.select("src", host_of(F.regexp_replace("link", "^//", "http://")).alias("dst")).where("src != '' and dst != '' and src != dst")
    return pairs.groupBy("src", "dst").agg(F.count("*").alias("links"))


def spread(edges: DataFrame, seeds: DataFrame, src: str, dst: str) -> DataFrame:
    """Personalised PageRank of each host that rank reaches: ``host`` and ``rank``, which sums to all weight.

    ``seeds`` holds ``host`` and ``weight``.  Rank that meets a host without edges returns to the
    seeds.  Every step is written to the shared folder, so a lost executor costs one step.
    """
    total = seeds.agg(F.sum("weight")).first()[0]
    if not total:
        return seeds.select("host", F.lit(0.0).alias("rank"))
    start = saved(seeds.where("weight > 0").select("host", F.col("weight").cast("double").alias("start")), "seeds")
    out = edges.groupBy(src).agg(F.sum("links").alias("all"))
    shares = saved(edges.join(out, src).select(F.col(src).alias("host"), F.col(dst).alias("to"), (F.col("links") / F.col("all")).alias("share")), "edge-shares")
    rank = start.select("host", F.col("start").alias("rank"))
    if shares.isEmpty():
        return rank
    for _ in range(MAX_STEPS):
        sent = rank.join(shares, "host").groupBy(F.col("to").alias("host")).agg(F.sum(DAMPING * F.col("rank") * F.col("share")).alias("got"))
        sent = saved(sent, "sent")
        back = 1.0 - (sent.agg(F.sum("got")).first()[0] or 0.0) / total
        new = saved(
            sent.join(start, "host", "full").select(
                "host", (F.coalesce("got", F.lit(0.0)) + back * F.coalesce("start", F.lit(0.0))).alias("rank")
            ),
            "rank",
        )
        moved = new.join(rank.withColumnRenamed("rank", "old"), "host", "full").agg(
            F.sum(F.abs(F.coalesce("rank", F.lit(0.0)) - F.coalesce("old", F.lit(0.0))))
        )
        rank = new
        if moved.first()[0] < SETTLED * total:
            return rank
    raise RuntimeError(f"ranks did not settle in {MAX_STEPS} steps")


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], blocked_above: float = BLOCKED_ABOVE) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page, with its host's ``trust`` and ``distrust``."""
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    ruled = saved(
        pages.select("page_id", host.alias("host"), path.alias("path")).select(
            "*", best_rule(F.col("host"), F.col("path"), rules).alias("found")
        ).select("page_id", "host", "path", "found.*"),
        "ruled-pages",
    )
    edges = saved(host_edges(pages), "host-edges")
    seeds = saved(
        ruled.where("host != ''").groupBy("host").agg(F.count_if(F.col("verdict") == "allow").alias("allowed"), F.count_if(F.col("verdict") == "block").alias("blocked")),
        "host-seeds",
    )
    trust = spread(edges, seeds.select("host", F.col("allowed").alias("weight")), "src", "dst")
    distrust = spread(edges, seeds.select("host", F.col("blocked").alias("weight")), "dst", "src")
    hosts = saved(
        trust.withColumnRenamed("rank", "trust").join(distrust.withColumnRenamed("rank", "distrust"), "host", "full")
        .na.fill(0.0, ["trust", "distrust"]),
        "host-ranks",
    )
    verdict = F.when(F.col("distrust") > blocked_above * F.col("trust"), "block").otherwise("allow")
    return ruled.join(hosts, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", verdict).alias("verdict"), "trust", "distrust"
    )
