"""Judging urls by nested host and path rules, with one sorted sweep.

A host's labels are reversed, so that a rule for a host and its subdomains covers one
interval of sorted keys. Rule borders and urls are sorted together; the rules that
are open at a place form a stack, and the longest one whose path fits decides.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contractlens.llm.groups import partitions


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: str) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("."))


def open_rules(rules: DataFrame) -> DataFrame:
    """For each border of a rule's interval, the rules open from there on: rows (key, stack), longest rule first.

    ``rules`` has (host, path, verdict). Of equal rules the greatest verdict holds; rules with a null are left out.
    """
    rules = rules.select("host", "path", "verdict").dropna().groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    each = rules.groupBy("host").agg(F.collect_list(F.struct((F.length("host") + F.length("path")).alias("size"), "host", "path", "verdict")).alias("own"))
    labels = each.select("host", _labels("host").alias("labels"))
    # An interval ends where its last "." turns into the next character, "/"; there only the outer rules stay open.
    borders = labels.select(_key(F.col("labels")).alias("key"), "labels").unionByName(
        labels.select(F.concat(F.array_join("labels", "."), F.lit("/")).alias("key"), F.slice("labels", 1, F.size("labels") - 1).alias("labels"))
    )
    outer = borders.select("key", F.explode_outer(F.transform(F.sequence(F.lit(0), F.size("labels")), lambda n: F.array_join(F.reverse(F.slice("labels", 1, n)), "."))).alias("host"))
    stacks = outer.join(each, "host", "left").groupBy("key").agg(F.flatten(F.collect_list("own")).alias("stack"))
    return stacks.select("key", F.sort_array("stack", asc=False).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge the url of every row (page_id, url): rows (page_id, host, path, rule, verdict).

    A rule fits its host and all subdomains where the url's path starts with the
    rule's; the longest fitting rule decides, and ``default`` where none fits. Null
    urls and those without ``://`` have an empty host and path. Repeated rows are
    judged each.

    Urls are dealt out evenly whatever their hosts, and each share is swept with all
    rule borders, so one popular host does not fill a task. The rules are a policy
    list that is small against the urls.
    """
    shares = 4 * partitions(pages)
    urls = pages.select(
        "page_id", host_of("url").alias("host"), path_of("url").alias("path"), F.pmod(F.xxhash64("page_id", "url"), F.lit(shares)).cast("int").alias("share")
    ).withColumn("key", _key(_labels("host")))
    borders = open_rules(rules).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    both = urls.withColumn("is_url", F.lit(True)).unionByName(borders.withColumn("is_url", F.lit(False)), allowMissingColumns=True)
    sweep = Window.partitionBy("share").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = both.withColumn("open", F.last("stack", ignorenulls=True).over(sweep)).where("is_url")
    hit = F.get(F.filter("open", lambda rule: F.startswith(F.col("path"), rule["path"])), F.lit(0))
    return swept.withColumn("hit", hit).select(
        "page_id", "host", "path", F.concat("hit.host", "hit.path").alias("rule"), F.coalesce("hit.verdict", F.lit(default)).alias("verdict")
    )
