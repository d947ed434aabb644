"""Judge URLs by allow and block rules, and carry blocks over to redirect aliases.

A rule names a host and the start of a path; it fits the host and all its subdomains. URLs
without a rule of their own take the decision of their aliases: pages that are joined, directly
or through others, by redirects or canonical links. An explicit allow among the aliases comes
before any block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import keep, table
from tessera.operators.graphs import connected_components

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"),
         ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
CANONICAL_LINK = (r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?"""
                  r"""\bhref\s*=\s*["']?([^"'\s>]+)""")
REFRESH = (r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?"""
           r"""\burl\s*=\s*["']?([^"'\s>]+)""")
#: Query parameters that only track where a visitor came from.
TRACKING = r"(?i)(?<=[?&])(utm_[a-z]+|ref|gclid|fbclid)=[^&]*(&|$)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _rest(url: Column) -> Column:
    """What follows the first ``://``; empty for NULL or without one."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host(url: Column) -> Column:
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def path(url: Column) -> Column:
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def plain_url(url: Column) -> Column:
    """The address a URL normally redirects to: https, no fragment, tracking or final slash."""
    address = F.concat(F.lit("https://"), host(url), F.regexp_replace(path(url), r"/+$", ""))
    query = F.regexp_replace(F.regexp_extract(_rest(url), r"^[^?#]*(\?[^#]*)", 1), TRACKING, "")
    return F.concat(address, F.regexp_replace(query, r"[?&]$", ""))


def page_links(pages: DataFrame) -> DataFrame:
    """Edges ``url`` to ``target`` that make two addresses one page.

    They come from canonical links and refresh redirects in ``html`` and from the redirect of an
    address to its plain form. Relative targets are completed with the page's host and path.
    """
    def resolved(target: Column) -> Column:
        """The path of ``target`` seen from the page's folder, without dot segments."""
        steps = F.split(F.concat(F.regexp_replace(path(F.col("url")), "[^/]*$", ""),
                                 F.regexp_extract(target, "^[^?#]*", 0)), "/")
        walked = F.aggregate(
            F.filter(steps, lambda step: step != "."), F.array().cast("array<string>"),
            lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(
                F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(step))))
        joined = F.regexp_replace(F.array_join(walked, "/"), "^/*", "/")
        return F.concat(F.when(target.startswith("?"), path(F.col("url"))).otherwise(joined),
                        F.regexp_extract(target, "[?#].*$", 0))

    def absolute(target: Column) -> Column:
        scheme = F.regexp_extract("url", r"^[^:]*:", 0)
        return (F.when(target.contains("://"), target)
                .when(target.startswith("//"), F.concat(scheme, target))
                .when(target.startswith("/"), F.concat(scheme, F.lit("//"), host(F.col("url")),
                                                       target))
                .when((target != "") & ~target.rlike("^(#|[A-Za-z][A-Za-z0-9+.-]*:)"),
                      F.concat(scheme, F.lit("//"), host(F.col("url")), resolved(target))))

    targets = F.array(absolute(F.regexp_extract("html", CANONICAL_LINK, 1)),
                      absolute(F.regexp_extract("html", REFRESH, 1)), plain_url(F.col("url")))
    return (pages.where(F.instr("url", "://") > 0)
            .select("url", F.explode(F.array_distinct(targets)).alias("target"))
            .where("target is not null and target <> url").distinct())


def rule_decisions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``url``; ``rule`` and ``action`` are NULL if none.

    Takes rules in columns ``host``, ``path`` and ``action``. Each URL is looked up by its host
    and every parent domain, so any number of rules costs one equality join. Of rules of equal
    length, an allow wins.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda at: F.array_join(
        F.slice(labels, at, F.size(labels)), "."))
    named = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"),
                         "action", F.concat("host", "path").alias("rule"))
    fitting = (urls.select("url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
               .withColumn("parent", F.explode(parents))
               .join(named, (F.col("parent") == F.col("rule_host"))
                     & F.col("path").startswith(F.col("rule_path")))
               .groupBy("url").agg(F.max(F.struct(F.length("rule").alias("long"),
                                                  (F.col("action") == "allow").alias("allow"),
                                                  "rule", "action")).alias("best")))
    return urls.join(fitting, "url", "left").select("url", "best.rule", "best.action")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Decide for every page whether its address is allowed or blocked.

    Takes ``url`` and ``html`` and returns the input columns (without ``html``) with ``host``,
    ``path``, ``rule`` and ``verdict``; columns of these names in the input are replaced.
    ``links`` adds further redirects (``url``, ``target``). A URL's own rule decides. Without one,
    it is allowed if an alias is explicitly allowed, else blocked if an alias is blocked, else
    allowed. NULL URLs and those without ``://`` have an empty host and path, no aliases and no
    rule, and are allowed. Repeated pages are kept; an empty table stays empty.
    """
    edges = page_links(pages)
    if links is not None:
        edges = edges.unionByName(links.select("url", "target"))
    # A target redirects to its plain form like any other address.
    plain = edges.where(F.instr("target", "://") > 0).select(
        F.col("target").alias("url"), plain_url(F.col("target")).alias("target"))
    edges = keep(edges.unionByName(plain.where("url <> target")).distinct())
    urls = pages.select("url").where("url is not null").union(edges.select("target")).distinct()
    decided = keep(rule_decisions(urls, rules).withColumn("node", F.xxhash64("url")))
    groups = connected_components(edges.select(F.xxhash64("url").alias("a"),
                                               F.xxhash64("target").alias("b")))
    grouped = decided.join(groups, "node", "left")
    spread = grouped.where("action is not null and component is not null") \
        .groupBy("component").agg(F.min("action").alias("alias_action"))  # allow before block
    verdicts = grouped.join(spread, "component", "left").select(
        "url", "rule", F.coalesce("action", "alias_action", F.lit("allow")).alias("verdict"))
    return (pages.drop("html", "host", "path", "rule", "verdict").join(verdicts, "url", "left")
            .withColumns({"host": F.coalesce(host(F.col("url")), F.lit("")),
                          "path": F.coalesce(path(F.col("url")), F.lit("")),
                          "verdict": F.coalesce("verdict", F.lit("allow"))}))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its address and its aliases."""
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    return judge_urls(table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict")
