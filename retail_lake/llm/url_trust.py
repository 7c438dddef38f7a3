"""Allow or block web pages by rules on their addresses and by the company their hosts keep.

A rule covers a host with all its subdomains and the paths that start with the
rule's path; the longest fitting rule decides.  All other pages are judged by
host.  Trust starts at hosts that rules allow and flows along links, distrust
starts at hosts that rules mostly block and flows backwards to whoever links to them; both are personalised
PageRanks.  Subdomains and the hosts above them count as linked to each other.
A host is blocked where trust makes up less than ``threshold`` of its two scores, and allowed without either.

A missing address, or one without ``://``, has an empty host and path, fits no
rule and is allowed.  Missing HTML has no links.  Repeated rows are judged alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lake.operators.joins import most_frequent, spread_join

#: (host, path, verdict)
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, or null."""
    def choice(rule_host: str, rule_path: str, verdict: str) -> tuple[Column, Column]:
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        return fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))

    ordered = [choice(*r) for r in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))]
    return F.coalesce(*[F.when(fits, found) for fits, found in ordered]) if ordered else F.lit(None).cast("struct<rule:string,verdict:string>")


def host_links(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Links between different hosts as ``src, dst, n``: those in the pages and those between a host and the one above it."""
    linked = (pages.select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("dst"))
              .select("src", F.translate("dst", UPPER, LOWER).alias("dst")))
    above = hosts.select(F.col("host").alias("src"), F.regexp_replace("host", r"\A[^.]*\.?", "").alias("dst"))
    owned = above.join(hosts.select(F.col("host").alias("dst")), "dst")
    both = owned.select("src", "dst").union(owned.select("dst", "src"))
    return linked.union(both).where("src <> dst AND src <> '' AND dst <> ''").groupBy("src", "dst").agg(F.count("*").alias("n"))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20) -> DataFrame:
    """Personalised PageRank as ``kind, host, score`` from ``seeds`` (kind, host, seed); distrust runs against the links."""
    ways = links.select(F.lit("trust").alias("kind"), "src", "dst", "n").union(links.select(F.lit("distrust"), "dst", "src", "n"))
    out = ways.groupBy("kind", "src").agg(F.sum("n").alias("total"))
    flow = ways.join(out, ["kind", "src"]).select("kind", F.col("src").alias("host"), "dst", (damping * F.col("n") / F.col("total")).alias("share")).checkpoint()
    start = seeds.join(seeds.groupBy("kind").agg(F.sum("seed").alias("all")), "kind").select("kind", "host", (F.col("seed") / F.col("all")).alias("score")).checkpoint()
    again = start.withColumn("score", (1 - damping) * F.col("score"))
    scores = start
    for step in range(1, steps + 1):
        moved = flow.join(scores, ["kind", "host"]).select("kind", F.col("dst").alias("host"), (F.col("share") * F.col("score")).alias("score"))
        scores = moved.union(again).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if step % 4 == 0:
            scores = scores.checkpoint()
    return scores


def judge(pages: DataFrame, rules=RULES, threshold: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and ``trust`` (null where a host has neither score) of each page."""
    split = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = split.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    allowed, blocked = F.avg((F.col("found.verdict") == "allow").cast("int")), F.avg((F.col("found.verdict") == "block").cast("int"))
    n = F.count("*")
    every = (ruled.withColumn("found", F.coalesce("found", F.struct(F.lit("").alias("rule"), F.lit("").alias("verdict"))))
             .groupBy("host").agg(allowed.alias("allowed"), blocked.alias("blocked"), n.alias("n")).checkpoint())
    hosts = every.where("host <> ''")
    seeds = hosts.select(F.when(F.col("blocked") >= 0.5, "distrust").when(F.col("allowed") > 0, "trust").alias("kind"), "host",
                         F.col("n").cast("double").alias("seed")).where("kind IS NOT NULL")
    scores = (propagate(host_links(split, hosts), seeds).groupBy("host")
              .agg(*[F.sum(F.when(F.col("kind") == k, F.col("score"))).alias(k) for k in ("trust", "distrust")]))
    share = F.coalesce("trust", F.lit(0.0)) / (F.coalesce("trust", F.lit(0.0)) + F.coalesce("distrust", F.lit(0.0)))
    trust = scores.select("host", share.alias("trust"))
    by_host = F.when(F.col("trust") < threshold, "block").otherwise("allow")
    judged = spread_join(ruled.drop("html"), trust, ["host"], most_frequent(every, ["host"], "n"), ["page_id", "path"], "left")
    return judged.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_host).alias("verdict"), "trust")
