"""URL filtering by host and path rules, carried over to aliases.

Pages that redirect to each other or name each other as canonical are one
resource under several addresses.  Connected components over these links carry
a block from one address to all its aliases.  A URL's own rule always decides
first; among aliases an explicit allow outranks a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.llm.components import connected_components
from lensfold.sources.tables import read_table

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow")]
RULE_SCHEMA = "rule_host string, rule_path string, action string"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """Host, path and query: the same for ``http`` and ``https`` and any fragment."""
    return F.concat(F.lit("://"), host_of(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``(a, b)`` addresses joined by a canonical link or a refresh redirect in a page."""
    tags = F.filter(F.regexp_extract_all(html, F.lit(r"(?i)<(?:link|meta)\s[^>]*>"), F.lit(0)), lambda t: t.rlike(
        r"(?i)\srel\s*=\s*[\"']?canonical\b|\shttp-equiv\s*=\s*[\"']?refresh\b"))
    target = F.regexp_extract("tag", r"(?i)(?:\shref\s*=\s*[\"']?|\burl\s*=\s*[\"']?)([^\"'\s>]+)", 1)
    source = F.col("source")
    folder = F.concat(F.lit("://"), host_of(source), F.regexp_extract(path_of(source), r"(?s)^(.*/)", 1))
    absolute = (F.when(F.col("target").contains("://"), F.col("target"))
                .when(F.col("target").startswith("//"), F.concat(F.lit(":"), "target"))
                .when(F.col("target").startswith("/"), F.concat(F.lit("://"), host_of(source), "target"))
                .otherwise(F.concat(folder, "target")))
    return (pages.where(F.col(url).contains("://"))
            .select(F.col(url).alias("source"), F.explode(tags).alias("tag"))
            .select("source", F.regexp_replace(target, "&amp;", "&").alias("target")).where("target <> ''")
            .select(address_of(source).alias("a"), address_of(absolute).alias("b")))


def with_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds ``rule`` and ``action`` of the longest rule that fits ``host`` and ``path``.

    A rule fits its host and all subdomains when the path starts with the
    rule's path.  Each different host is looked up once, by its suffixes.  Of
    equally long rules the allowing one wins.  Both columns are null where no
    rule fits.
    """
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)),
                           lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    fitting = (urls.select("host").distinct().select("host", F.explode(suffixes).alias("rule_host"))
               .join(rules.where("rule_host <> ''"), "rule_host")
               .groupBy("host").agg(F.collect_set(F.struct("rule_host", "rule_path", "action")).alias("rules")))
    best = F.array_max(F.transform(
        F.filter("rules", lambda r: F.col("path").startswith(r.rule_path)),
        lambda r: F.struct(F.length(F.concat(r.rule_host, r.rule_path)).alias("size"), (r.action == "allow").alias("allow"),
                           F.concat(r.rule_host, r.rule_path).alias("rule"))))
    return (urls.join(fitting, "host", "left").withColumn("best", best)
            .withColumn("rule", F.col("best.rule"))
            .withColumn("action", F.when(F.col("best.allow"), "allow").when(~F.col("best.allow"), "block"))
            .drop("rules", "best"))


def judge_urls(urls: DataFrame, links: DataFrame, rules: DataFrame, url: str = "url", key: str = "page_id") -> DataFrame:
    """``key``, host, path, rule and verdict (allow or block) of every row.

    A URL without a rule is blocked if an alias is blocked by a rule and none
    is allowed by one; otherwise it is allowed.  Null URLs and those without
    ``://`` have an empty host and path and are allowed.  Repeated rows each
    get their verdict; an empty table gives an empty result.
    """
    groups = connected_components(links)
    members = groups.select("node", "component", host_of(F.col("node")).alias("host"), path_of(F.col("node")).alias("path"))
    spread = with_rule(members, rules).groupBy("component").agg(
        F.max(F.col("action") == "allow").alias("allowed"), F.max(F.col("action") == "block").alias("blocked"))
    aliases = groups.join(spread.where("blocked and not coalesce(allowed, false)"), "component").select(
        F.col("node").alias("address"), F.lit("block").alias("passed"))
    judged = with_rule(urls.select(
        F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"),
        address_of(F.col(url)).alias("address")), rules)
    return judged.join(aliases, "address", "left").select(
        key, "host", "path", "rule", F.coalesce("action", "passed", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by the standing rules and its aliases."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages, page_links(pages), spark.createDataFrame(RULES, RULE_SCHEMA))
