"""URL filter that sees through redirects and canonical links.

Rules block or allow hosts and paths. An address that no rule fits takes the
decision of its aliases: redirects and canonical links are edges between
addresses, and every connected component is one page under several names. An
explicitly allowed name allows the page; otherwise a blocked name blocks it, and
a page without a decision is allowed. A rule that fits an address itself always
stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardfuse.operators.graph import connected_components
from cardfuse.session import staged

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"(?i)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH = r"(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"

ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def links_in(pages: DataFrame) -> DataFrame:
    """``src, dst``: canonical links and page redirects to absolute addresses that the HTML of ``pages`` declares."""
    targets = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))
    return (pages.select(F.col("url").alias("src"), F.explode(targets).alias("dst"))
            .where(F.col("src").isNotNull() & F.contains("dst", F.lit("://"))))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, host, path, rule, action`` for distinct ``urls``.

    ``rules`` has ``host, path, action``. A rule fits its host and all subdomains where the address's
    path starts with the rule's; the longest rule wins, and of equally long ones an allowing one.
    """
    parts = urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = F.concat("rule_host", "rule_path")
    known = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "action")
    fits = (parts.where("host <> ''").select("url", "path", F.explode(suffixes).alias("rule_host")).join(known, "rule_host")
            .where(F.startswith("path", F.col("rule_path")))
            .groupBy("url").agg(F.max(F.struct(F.length(rule).alias("size"), (F.col("action") == ALLOW).alias("allows"), rule.alias("rule"))).alias("best")))
    return parts.join(fits, "url", "left").select(
        "url", "host", "path", "best.rule", F.when(F.col("best.allows"), ALLOW).when(F.col("best").isNotNull(), BLOCK).alias("action"))


def judge_pages(pages: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``links`` has ``src, dst`` addresses, in either direction; addresses that are not pages count too.
    A NULL address has no host, no path and no aliases, and is allowed.
    """
    ends = staged(links.select("src", "dst").where("src <> dst").distinct(), "aliases")
    urls = (pages.select("url").unionByName(ends.select(F.explode(F.array("src", "dst")).alias("url")))
            .where("url IS NOT NULL").distinct())
    judged = staged(fitting_rules(urls, rules), "judged")
    named = connected_components(ends).withColumnRenamed("node", "url")
    decided = (named.join(judged.where("action IS NOT NULL").select("url", "action"), "url").groupBy("component")
               # "allow" sorts before "block".
               .agg(F.min("action").alias("inherited")))
    inherited = named.join(decided, "component").select("url", "inherited")
    verdicts = judged.join(inherited, "url", "left").select(
        "url", "host", "path", "rule", F.coalesce("action", "inherited", F.lit(ALLOW)).alias("verdict"))
    return pages.select("page_id", "url").join(verdicts, "url", "left").select(
        "page_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "rule",
        F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"))
