"""Allow or block page urls by rules and by trust carried over links between hosts.

A rule names a host and the start of a path, and fits that host and all its
subdomains; the longest fitting rule decides.  Where none fits, the url's host
does: trust flows from hosts with allowed pages along links, distrust flows from
hosts with blocked pages against them (who links to a blocked host is suspect),
both as a personalised PageRank over host edges, and the host is allowed when
trust makes up at least a threshold of the two.

A null url, or one without ``://``, has an empty host and path.  A host that
neither flow reaches is allowed.  Without links or without seeds the rules and
that default decide.  Repeated rows are judged alike; a hot host is one row of the
graph, since links are counted per pair of hosts first.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: Rules of the stored web pages: (verdict, host, start of path).
PAGE_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """Host of a url with A-Z in lower case; empty when there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Path of a url, without query and fragment; empty when there is none."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def page_links(pages: DataFrame) -> DataFrame:
    """Links (``from_url``, ``to_url``) to absolute urls in the pages' HTML."""
    links = F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))
    return pages.select(F.col("url").alias("from_url"), links.alias("to_url")).filter("to_url like '%://%'")


def host_edges(links: DataFrame) -> DataFrame:
    """Number of links between each two different hosts."""
    hosts = links.select(url_host(F.col("from_url")).alias("src"), url_host(F.col("to_url")).alias("dst"))
    return hosts.filter("src <> dst and src <> '' and dst <> ''").groupBy("src", "dst").agg(F.count("*").alias("links"))


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Personalised PageRank of trust and of distrust.

    ``seeds`` holds ``host``, ``trust`` and ``distrust``, each summing to one.
    Returns the same columns for every host that a flow reaches.  Goes on until four
    rounds reach no new host and change no score by more than its ``tolerance``-th part.
    """
    flows = edges.select(F.lit(True).alias("trusting"), "src", "dst", "links").union(
        edges.select(F.lit(False), "dst", "src", "links")
    )
    sent = flows.groupBy("trusting", "src").agg(F.sum("links").alias("sent"))
    flows = flows.join(sent, ["trusting", "src"])
    flows = flows.select("trusting", F.col("src").alias("host"), "dst", (F.col("links") / F.col("sent")).alias("part"))
    flows = flows.checkpoint()
    start = seeds.select(F.lit(True).alias("trusting"), "host", F.col("trust").alias("score")).union(
        seeds.select(F.lit(False), "host", "distrust")
    )
    start = start.filter("score > 0").checkpoint()
    kept = start.select("trusting", "host", ((1 - damping) * F.col("score")).alias("score"))
    change = F.abs(F.col("score") - F.col("earlier"))
    moving = F.col("earlier").isNull() | (change > tolerance * F.col("score") + 1e-300)  # the smallest doubles are inexact
    scores, settled = start, False
    while not settled:
        earlier = scores.withColumnRenamed("score", "earlier")
        for _ in range(4):
            moved = flows.join(scores, ["trusting", "host"])
            moved = moved.select("trusting", F.col("dst").alias("host"), (damping * F.col("part") * F.col("score")).alias("score"))
            scores = moved.union(kept).groupBy("trusting", "host").agg(F.sum("score").alias("score"))
        scores = scores.checkpoint()
        settled = scores.join(earlier, ["trusting", "host"], "left").filter(moving).isEmpty()
    of = lambda trusting: F.sum(F.when(F.col("trusting") == trusting, F.col("score")).otherwise(0.0))
    return scores.groupBy("host").agg(of(True).alias("trust"), of(False).alias("distrust"))


def judge_urls(
    pages: DataFrame, links: DataFrame, rules: Iterable[tuple[str, str, str]], min_trust: float = 0.5
) -> DataFrame:
    """``page_id``, ``host``, ``path``, fitting ``rule``, ``verdict``, and the host's share of trust (null: unknown)."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = (F.col("host") == host) | F.col("host").endswith("." + host)
        fits &= F.col("path").startswith(path)
        rule = F.when(fits, host + path).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumns({"rule": rule, "ruled": verdict})

    counts = urls.filter("ruled is not null and host <> ''").groupBy("host")
    seeds = counts.agg(F.count_if(F.col("ruled") == ALLOW).alias("good"), F.count_if(F.col("ruled") == BLOCK).alias("bad"))
    totals = seeds.agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    seeds = seeds.join(F.broadcast(totals)).select(
        "host", share("good", "all_good").alias("trust"), share("bad", "all_bad").alias("distrust")
    )
    hosts = propagate(host_edges(links), seeds)
    trust_share = F.round(F.try_divide("trust", F.col("trust") + F.col("distrust")), 9)  # sums differ in their last digits
    hosts = hosts.select("host", trust_share.alias("trust_share"))
    trusted = F.when(F.col("trust_share") < min_trust, BLOCK).otherwise(ALLOW)
    return urls.join(hosts, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", trusted).alias("verdict"), "trust_share"
    )


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every stored page's url, from the links in the pages."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return judge_urls(pages, page_links(pages), PAGE_RULES)
