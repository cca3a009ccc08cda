"""URL filter that follows redirects and canonical links.

A rule blocks or allows a host with its subdomains, below a path.  Pages also name other
addresses of their own: the target of a redirect and the canonical link.  These links
join addresses into groups of aliases, and what a rule says of one address holds for its
aliases that no rule fits.  An allowed alias outweighs blocked ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgpulse.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_VALUE = r"""\s*=\s*["']?\s*([^"'\s>]+)"""
#: <link rel="canonical" href="...">, attributes in any order.
CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref""" + _VALUE
#: <meta http-equiv="refresh" content="0; url=...">, attributes in any order.
REDIRECT = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl""" + _VALUE


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """Host, path and query: the same page whatever the scheme, fragment and ``utm_`` marks."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: ~p.startswith("utm_") & (p != "")), "&")
    return F.concat(host_of(url), path_of(url), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def with_rule(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and its ``rule_verdict`` to rows with ``host`` and ``path``; null if none fits.

    ``rules`` has (host, path, verdict).  A rule fits its host and all subdomains if the
    path starts with the rule's; the longest host and path win, and allow wins a tie.
    Rules are looked up once per distinct host, so a host with very many pages costs one.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    rule = F.concat("rule_host", "rule_path")
    named = rules.select(
        F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"), "verdict"
    )
    fitting = (
        places.select("host").distinct().withColumn("rule_host", F.explode(parents))
        .join(named, "rule_host")
        .groupBy("host")
        .agg(
            F.collect_list(
                F.struct(
                    F.length(rule).alias("length"), (F.col("verdict") == "allow").alias("allows"),
                    rule.alias("rule"), F.col("rule_path").alias("path"), "verdict",
                )
            ).alias("__rules")
        )
    )
    best = F.array_max(F.filter("__rules", lambda r: F.startswith(F.col("path"), r["path"])))
    return (
        places.join(fitting, "host", "left")
        .withColumn("__best", best)
        .withColumn("rule", F.col("__best.rule"))
        .withColumn("rule_verdict", F.col("__best.verdict"))
        .drop("__rules", "__best")
    )


def alias_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(a, b) pairs of addresses that a page's redirect or canonical link makes one.

    Relative targets are read from the page's own address.  A null page or URL gives none.
    """
    own = F.col(url)
    found = F.array(F.regexp_extract(html, CANONICAL, 1), F.regexp_extract(html, REDIRECT, 1))
    target = F.regexp_replace(F.col("target"), "&amp;", "&")
    folder = F.regexp_replace(path_of(own), "[^/]*$", "")
    full = (
        F.when(target.contains("://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(F.lit("http://"), host_of(own), target))
        .otherwise(F.concat(F.lit("http://"), host_of(own), folder, target))
    )
    return (
        pages.select(own, F.explode(found).alias("target"))
        .where((F.col("target") != "") & (host_of(own) != ""))
        .select(address_of(own).alias("a"), address_of(full).alias("b"))
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, links: DataFrame | None = None, key: str = "page_id", url: str = "url",
    html: str = "html",
) -> DataFrame:
    """(key, host, path, rule, verdict) for every page.

    ``links`` may add (from_url, to_url) redirects seen by a crawler.  The verdict is the
    fitting rule's; else that of the page's aliases; else allow.  A null URL or one
    without ``://`` has an empty host and path and is allowed.  Repeated rows and null
    keys each give a row.
    """
    edges = alias_links(pages, url, html)
    if links is not None:
        edges = edges.unionAll(links.select(address_of(F.col("from_url")), address_of(F.col("to_url"))))
    aliases = connected_components(edges)
    parts = aliases.withColumn("__url", F.concat(F.lit("http://"), "node"))
    judged = with_rule(
        parts.select("node", "component", host_of(F.col("__url")).alias("host"), path_of(F.col("__url")).alias("path")),
        rules,
    )
    # "allow" sorts before "block", so the least verdict of a group puts allow first.
    groups = judged.groupBy("component").agg(F.min("rule_verdict").alias("alias_verdict"))
    spread = (
        aliases.join(groups.where("alias_verdict is not null"), "component")
        .select(F.col("node").alias("address"), "alias_verdict")
    )
    places = pages.select(
        F.col(key).alias("key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"),
        address_of(F.col(url)).alias("address"),
    )
    return (
        with_rule(places, rules)
        .join(spread, "address", "left")
        .select(
            F.col("key").alias(key), "host", "path", "rule",
            F.coalesce("rule_verdict", "alias_verdict", F.lit("allow")).alias("verdict"),
        )
    )
