"""URL rules whose decisions also reach a page's aliases.

A rule names a host (and all its subdomains) and the beginning of a path; the longest one that fits a URL
decides. URLs that no rule fits follow their aliases: addresses connected by redirects or canonical links,
over any number of steps. An address has its query string, which often tells pages apart, but no
fragment; rules look at host and path only. Such a group is blocked if a rule blocks one of its addresses and no rule
explicitly allows one; otherwise its pages are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.llm.components import connected_components
from basingrid.llm.scratch import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Verdict, host and path of the rules used for the crawl.
CRAWL_RULES = [
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"),
]


def host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """Host, path and query string, which identify a page; empty for URLs without ``://``."""
    query = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]+)", 1), F.lit(""))
    return F.concat(host(url), path(url), query)


def linked_urls(url: Column, html: Column) -> Column:
    """The absolute URLs that a page names as its canonical address or redirects to."""
    tags = F.when(F.lower(html).rlike("canonical|refresh"), F.array(
        F.regexp_extract(F.regexp_extract(html, r"(?i)<link\b[^>]*\brel=[\"']?canonical\b[^>]*>", 0), r"(?i)\bhref=[\"']?([^\"'\s>]+)", 1),
        F.regexp_extract(F.regexp_extract(html, r"(?i)<meta\b[^>]*\bhttp-equiv=[\"']?refresh\b[^>]*>", 0), r"(?i)\burl=[\"']?([^\"'\s>]+)", 1)))
    scheme, site = F.regexp_extract(url, r"^(.*?:)//", 1), F.regexp_extract(url, r"^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(url, r"^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    return F.transform(F.filter(tags, lambda link: link != ""), lambda link:
                       F.when(link.contains("://"), link).when(link.startswith("//"), F.concat(scheme, link))
                       .when(link.startswith("/"), F.concat(site, link)).otherwise(F.concat(folder, link)))


def usual_address(address: Column) -> Column:
    """Where servers usually redirect an address: without ``www.`` or ``m.``, ``index.html``, ``.html`` and end slash."""
    return F.regexp_replace(F.regexp_replace(address, r"^(?:www|m)\.", ""), r"^([^?]*?)(?:/index)?(?:\.html?)?/?(\?|$)", "$1$2")


def rule_for(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each address: columns ``address``, ``rule`` and ``rule_verdict``."""
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = addresses.select("address", "path", F.explode(parents).alias("rule_host")).join(rules, "rule_host").where(
        F.col("path").startswith(F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    best = fitting.groupBy("address").agg(F.max(F.struct(F.length(rule).alias("length"), rule.alias("rule"), "rule_verdict")).alias("best"))
    return best.select("address", "best.rule", "best.rule_verdict")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """Columns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` for every page.

    ``rules`` are (verdict, host, path); of equal ones that allow and block, block holds. ``redirects``
    (from_url, to_url) come from the crawler and are joined with the links found in ``html``. Null URLs and
    those without ``://`` have an empty host and path, no rule and no aliases, and are allowed.
    """
    spark = pages.sparkSession
    scratch = Scratch(spark, "url-filter")
    rules = spark.createDataFrame(rules, "rule_verdict string, rule_host string, rule_path string")
    pages = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), address_of(F.col("url")).alias("address"))
    urls = pages.select("url", F.explode(linked_urls(F.col("url"), F.col("html"))).alias("to_url"))
    if redirects is not None:
        urls = urls.union(redirects.select("from_url", "to_url"))
    ends = urls.select(*(address_of(F.col(c)).alias(n) for c, n in (("url", "a"), ("to_url", "b"))))
    known = pages.select("address").distinct()
    links = ends.union(known.select("address", usual_address(F.col("address")))).where("a <> '' and b <> ''")
    links = scratch.store("links", links.distinct())
    groups = connected_components(links, scratch).distinct()
    addresses = known.union(groups.select("node")).distinct().where("address <> ''")
    addresses = addresses.select("address", F.regexp_extract("address", "^[^/?]*", 0).alias("host"), F.regexp_extract("address", "(?s)^[^/?]*([^?]*)", 1).alias("path"))
    ruled = scratch.store("ruled", rule_for(addresses, rules))
    votes = groups.join(ruled, groups.node == ruled.address).groupBy("component").agg(F.min("rule_verdict").alias("group_verdict"))
    spread = scratch.store("spread", groups.join(votes, "component").select(F.col("node").alias("address"), "group_verdict"))
    judged = pages.drop("url", "html").join(ruled, "address", "left").join(spread, "address", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", "group_verdict", F.lit("allow")).alias("verdict"))


def crawl_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every crawled page by the crawl's rules."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), CRAWL_RULES)
