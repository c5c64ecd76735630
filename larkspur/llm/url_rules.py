"""Allowing and blocking urls by rules on hosts and path beginnings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Urls below a host are swept in so many parts, each with all rules of the host, so a
# host that most urls belong to does not land in one task.
_PARTS = 64
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Host of a url: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path of a url: after the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    return F.when(F.contains(url, F.lit("://")), F.substr(url, F.locate("://", url) + 3)).otherwise("")


def _enclosing(rules: DataFrame) -> DataFrame:
    """(zone, path, stack): for each rule of a zone all rules whose intervals hold it, itself last."""
    beginnings = rules.select(
        "zone", "path", F.explode(F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.substr("path", F.lit(1), n))).alias("beginning")
    )
    outer = rules.select("zone", F.col("path").alias("beginning"), "verdict", "rule")
    entry = F.struct(F.length("beginning").alias("length"), F.col("beginning").alias("path"), "rule", "verdict")
    return beginnings.join(outer, ["zone", "beginning"]).groupBy("zone", "path").agg(F.sort_array(F.collect_list(entry)).alias("stack"))


def judge_urls(urls: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with the columns host, path, rule and verdict (existing ones are replaced).

    ``rules`` has (host, path, verdict).  A rule fits its host and all hosts
    below it if the url's path starts with the rule's; the rule that is
    longest, host and path together, wins.  Without a fitting rule, ``rule``
    is null and the verdict is ``default``.  Of rules that are written alike,
    the greatest verdict counts (``block`` before ``allow``).  Null urls and
    those without ``://`` have an empty host and path.

    The labels of a host are reversed, so every host above it is a beginning
    of it; a url is looked up once for each.  Within such a zone a rule's path
    is the interval of all paths that start with it, and intervals either
    nest or lie apart.  One sweep in the order of paths keeps the stack of
    the last rule that began; the innermost of its rules that still holds the
    path is the longest that fits.
    """
    urls = urls.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))})
    zone = lambda labels: F.array_join(labels, ".")
    reversed_labels = F.reverse(F.split("host", r"\."))
    zoned_rules = (
        rules.filter("host is not null and path is not null and verdict is not null")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(zone(reversed_labels).alias("zone"), "path", "verdict", F.concat("host", "path").alias("rule"))
    )
    starts = _enclosing(zoned_rules).select(
        "zone", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("part"), "path", F.lit(None).cast("string").alias("host"), "stack"
    )
    places = urls.select("host", "path").distinct()
    looked_up = places.withColumn("labels", reversed_labels).select(
        F.explode(F.transform(F.sequence(F.lit(1), F.size("labels")), lambda n: zone(F.slice("labels", 1, n)))).alias("zone"),
        F.pmod(F.xxhash64("host", "path"), F.lit(_PARTS)).cast("int").alias("part"),
        "path", "host", F.lit(None).cast(starts.schema["stack"].dataType).alias("stack"),
    )
    sweep = Window.partitionBy("zone", "part").orderBy("path", F.col("host").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    fitting = F.filter("active", lambda rule: F.startswith(F.col("path"), rule["path"]))
    best = (
        starts.unionByName(looked_up)
        .withColumn("active", F.last("stack", ignorenulls=True).over(sweep))
        .filter("host is not null")
        .withColumn("found", F.element_at(F.when(F.size(fitting) > 0, fitting), -1))
        .groupBy("host", "path")
        .agg(F.max(F.when(F.col("found").isNotNull(), F.struct(F.length("found.rule"), "found.rule", "found.verdict"))).alias("best"))
    )
    return urls.join(best, ["host", "path"], "left").select(
        *urls.columns, F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
