"""Judging URLs by host and path rules, with decisions that reach a page's aliases.

A page that redirects to another or names it as canonical is the same page under another URL. Such links
form groups (connected components), and what a rule says of one URL of a group holds for those that
no rule fits: a block reaches all aliases, unless a rule allows one of them.

Rules are a table and may be many: URLs meet them by equal hosts and equal starts of paths.
"""

from __future__ import annotations

import html
import string
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargewise.llm.common import written
from chargewise.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
ORIGIN = r"(?s)^(.*?://[^/?#]*)([^#]*)"
CANONICAL = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
HREF = r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH_URL = r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """The host with A-Z in lower case; empty for a null or relative URL."""
    return _lower(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def page_name(url: Column) -> Column:
    """One spelling for URLs that differ in the case of the host, a fragment or the slash after the host only.

    Null for a null or relative URL.
    """
    origin, rest = F.regexp_extract(url, ORIGIN, 1), F.regexp_extract(url, ORIGIN, 2)
    return F.when(origin != "", F.concat(_lower(origin), F.when(rest.startswith("/"), "").otherwise("/"), rest))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """For each URL that a rule fits: ``url``, and the longest such ``rule`` with its ``verdict``.

    A rule is a host and a path, written ``example.org/news/``. It fits its host and all subdomains if the
    path starts with the rule's. Of rules of one length, that with the longer host counts, and of
    equal rules one that allows. Null rules are ignored. ``urls`` has a column ``url`` and may repeat.
    """
    slash = F.instr("rule", "/")
    host = _lower(F.when(slash > 0, F.expr("left(rule, instr(rule, '/') - 1)")).otherwise(F.col("rule")))
    path = F.when(slash > 0, F.expr("substring(rule, instr(rule, '/'))")).otherwise("")
    rules = written(rules.where("rule IS NOT NULL AND verdict IS NOT NULL")
                    .select("rule", "verdict", host.alias("rule_host"), path.alias("rule_path")), "url-rules")
    # Which lengths of paths the rules of a host have; only starts of these lengths are looked up.
    lengths = written(rules.groupBy("rule_host").agg(F.collect_set(F.length("rule_path")).alias("lengths")), "rule-hosts")
    parts = lambda name: F.size(F.split(name, r"\."))
    most = lengths.agg(F.max(parts("rule_host"))).first()[0] or 1
    hosts = (urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
             .withColumn("part", F.explode(F.sequence(F.lit(1), F.least(F.lit(most), parts("host")))))
             .withColumn("rule_host", F.expr("substring_index(host, '.', -part)")))
    starts = (hosts.join(lengths, "rule_host").withColumn("length", F.explode("lengths"))
              .where(F.length("path") >= F.col("length"))
              .select("url", "rule_host", F.expr("left(path, length)").alias("rule_path")))
    best = F.max(F.struct(F.length("rule"), F.length("rule_host"), F.col("verdict") == ALLOW, "rule", "verdict"))
    return (starts.join(rules, ["rule_host", "rule_path"]).groupBy("url").agg(best.alias("best"))
            .select("url", "best.rule", "best.verdict"))


@F.pandas_udf(T.StringType())
def _resolved(urls: pd.Series, targets: pd.Series) -> pd.Series:
    """What a link means on its page; null if it is no valid URL."""
    def resolve(url: str, target: str) -> str | None:
        try:
            return urljoin(url, html.unescape(target))
        except ValueError:
            return None

    return pd.Series([resolve(*link) for link in zip(urls, targets)], dtype=object)


def alias_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Pages (``url``, ``alias``, as ``page_name`` spells them) that a canonical link or a redirect makes equal."""
    source, url = F.col(html_column), F.col(url_column)
    targets = F.array(F.regexp_extract(F.regexp_extract(source, CANONICAL, 0), HREF, 1),
                      F.regexp_extract(F.regexp_extract(source, REFRESH, 0), REFRESH_URL, 1))
    return (pages.where(url.isNotNull() & source.isNotNull())
            .select(url.alias("url"), F.explode(targets).alias("target")).where("target <> ''")
            .withColumn("target", _resolved("url", "target"))
            .select(page_name(F.col("url")).alias("url"), page_name(F.col("target")).alias("alias"))
            .where("url IS NOT NULL AND alias IS NOT NULL").distinct())


def judge_urls(pages: DataFrame, links: DataFrame, rules: DataFrame, id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``links`` come from ``alias_links``; ``rules`` has the columns ``rule`` and ``verdict`` (see ``fitting_rules``). A page's
    own rule decides. Where none fits, an allowed alias decides before a blocked one, and without either the
    page is allowed. Null URLs and those without ``://`` have an empty host and path and no alias; repeated rows are
    judged each; without rules every page is allowed; an empty table gives an empty result. URLs of any length are
    judged whole.
    """
    links = written(links.select("url", "alias"), "alias-links")
    names = links.select("url").union(links.select("alias")).distinct()
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    own = written(fitting_rules(pages.select("url").unionAll(names), rules), "ruled-urls")

    node = lambda c: F.xxhash64(F.col(c))
    groups = connected_components(links.select(node("url").alias("a"), node("alias").alias("b")))
    members = written(names.join(own, "url", "left").select(F.col("url").alias("name"), node("url").alias("node"), "verdict")
                      .join(groups, "node"), "aliases")
    # "allow" comes before "block".
    decided = written(members.groupBy("component").agg(F.min("verdict").alias("inherited"))
                      .where("inherited IS NOT NULL"), "decisions")
    inherited = written(members.join(decided, "component").select("name", "inherited"), "inherited")
    return (pages.withColumn("name", page_name(F.col("url")))
            .join(own, "url", "left").join(inherited, "name", "left")
            .select(F.col("id").alias(id_column), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                    "rule", F.coalesce("verdict", "inherited", F.lit(ALLOW)).alias("verdict")))
