"""Judging web pages by URL rules and by trust that spreads over links between hosts.

Rules name hosts (with all their subdomains) and path prefixes; the longest that fits decides.
Pages no rule fits are judged by their host. Trust starts at hosts whose pages rules allow and
follows links (personalised PageRank): who is linked by trusted hosts is likely sound. Distrust
starts at hosts whose pages rules block and follows links backwards: who links to bad hosts is
likely bad. A host is blocked when distrust makes up more than a set share of both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermaudit.llm.tables import corpus_table, pinned

#: Rules for the standard crawl: a host or domain, then a path prefix.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
DAMPING = 0.85
#: Trust spreads until no score changes by more than this share of itself; a host reached for the
#: first time counts as changed.
TOLERANCE = 1e-4
#: Rounds between two looks at the changes.
ROUNDS = 5
#: Share of distrust from which a host is blocked.
BLOCKED_FROM = 0.5

_ADDRESS = r"""(?i)href\s*=\s*["']?(https?://[^"'\s>]+)"""


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + F.lit(3))).otherwise(F.lit(""))


def url_host(url: Column) -> Column:
    """What lies between the first :// and the next / ? or #, with A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), upper, upper.lower())


def url_path(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits a page, else NULL."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + prefix)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, weight) between different hosts, from `host` and `html` of the pages:
    every absolute address counts once per page, and a host and the site it is a subdomain of
    (www.site and site) support each other like one link."""
    found = pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_ADDRESS), 1))).alias("url"))
    links = found.select("source", url_host(F.col("url")).alias("target"))
    hosts = pages.select("host").distinct()
    parents = hosts.select("host", F.regexp_extract("host", r"^[^.]+\.(.+)$", 1).alias("site"))
    family = parents.join(hosts.select(F.col("host").alias("site")), "site")
    links = (
        links.unionByName(family.selectExpr("host source", "site target"))
        .unionByName(family.selectExpr("site source", "host target"))
        .where("source <> target and source <> '' and target <> ''")
    )
    return links.groupBy("source", "target").agg(F.count("*").cast("double").alias("weight"))


def _shares(links: DataFrame, kind: str, source: str, target: str) -> DataFrame:
    """Links as shares of their source's weight."""
    links = links.select(F.lit(kind).alias("kind"), F.col(source).alias("host"), F.col(target).alias("next"), "weight")
    total = links.groupBy("host").agg(F.sum("weight").alias("total"))
    return links.join(total, "host").select("kind", "host", "next", (F.col("weight") / F.col("total")).alias("share"))


def host_trust(seeds: DataFrame, links: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(host, trust, distrust) of every host reached from `seeds` (host, trust, distrust), each a
    starting share from 0 to 1. What flows into hosts without links is dropped, which lowers all
    scores alike. Scores only grow from round to round, so they are settled once they stop changing,
    however long the paths. Both directions run in one pass; only hosts and links are shuffled."""
    edges = pinned(_shares(links, "trust", "source", "target").unionByName(_shares(links, "distrust", "target", "source")))
    start = pinned(
        seeds.select("host", F.expr("stack(2, 'trust', trust, 'distrust', distrust) as (kind, seed)")).where("seed > 0")
    )
    base = start.select("kind", "host", (F.col("seed") * (1 - DAMPING)).alias("score"))
    scores, settled = base, False
    while not settled:
        before = scores.withColumnRenamed("score", "before")
        for _ in range(ROUNDS):
            moved = edges.join(scores, ["kind", "host"]).select("kind", F.col("next").alias("host"), (F.col("share") * F.col("score") * DAMPING).alias("score"))
            scores = moved.unionByName(base).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        compared = pinned(scores.join(before, ["kind", "host"], "left"))
        settled = compared.where(F.col("before").isNull() | (F.abs(F.col("score") - F.col("before")) > tolerance * F.col("score"))).isEmpty()
        scores = compared.drop("before")
    part = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(part("trust"), part("distrust"))


def judge_pages(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) of every row of `pages` (reads
    page_id, url, html). A URL that is NULL or without :// has an empty host and path. Hosts that
    neither trust nor distrust reaches are allowed."""
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    parsed = pages.select("page_id", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"), F.coalesce(url_path(F.col("url")), F.lit("")).alias("path"), "html")
    ruled = parsed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(decided)
    ruled = ruled.withColumn("ruled", decided)
    share = lambda verdict: F.avg(F.when(F.col("ruled") == verdict, 1.0).otherwise(0.0))
    seeds = ruled.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    trust = host_trust(seeds, host_links(parsed))
    out = ruled.drop("html").join(trust, "host", "left").na.fill(0.0, ["trust", "distrust"])
    bad = F.col("distrust") > BLOCKED_FROM * (F.col("trust") + F.col("distrust"))
    return out.select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", F.when(bad, "block").otherwise("allow")).alias("verdict"), "trust", "distrust"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page of the crawl."""
    return judge_pages(corpus_table(spark, folder, "pages"))
