"""Allow and block rules for URLs, matched by hashed host and path expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rules_frame(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (host, path, verdict) tuples, as a DataFrame of literals."""
    rows = F.array(*(F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules))
    return spark.range(1).select(F.inline(rows))


def _host_suffixes(host: Column, most: int) -> Column:
    """``a.b.c``: ``a.b.c``, ``b.c`` and ``c``, of those with at most ``most`` labels."""
    labels = F.split(host, r"\.")
    count = F.size(labels)
    return F.transform(F.sequence(F.lit(1), F.least(count, F.lit(most))), lambda n: F.array_join(F.slice(labels, count - n + 1, n), "."))


def _path_folders(path: Column, most: int) -> Column:
    """``/x/y/z``: empty, ``/``, ``/x/`` and ``/x/y/``, of those with at most ``most`` slashes."""
    parts = F.split(path, "/")
    slashes = F.size(parts) - 1
    return F.transform(
        F.sequence(F.lit(0), F.least(slashes, F.lit(most))),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))),
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """Return id, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains where the URL's path starts with the rule's path.  The longest fitting
    rule (host and path together, then the longer host) decides; ``rule`` is its host
    and path joined.  URLs that no rule fits get ``default`` and a null rule.

    Each distinct URL is expanded into every (host suffix, path folder) expression that
    is no deeper than the deepest rule.  The expressions meet the rules in an equi-join
    on the first hexadecimal digits of their SHA-256; the full digest and the rest of
    the rule's path are then confirmed.  Because copies of a URL are judged once and
    both sides of each join are planned by Spark, a hot host or URL is pre-aggregated
    or split, and rules are broadcast only if Spark finds them small.

    A null URL, or one without ``://``, has an empty host and path and the default
    verdict.  Repeated rows and null ids are kept, rules with a null field are ignored, of
    equal rules ``block`` wins over ``allow``, empty tables give no rows, and other
    columns of ``pages`` are ignored.
    """
    keyed = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isNotNull()).select(
        F.translate("host", UPPER, LOWER).alias("rule_host"),
        F.col("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict"),
        F.regexp_extract("path", r"(?s)^(.*/)?", 0).alias("folder"),
    )
    depth = keyed.agg(
        F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("folder", "/")) - 1)
    ).first()
    labels, slashes = depth[0] or 1, depth[1] or 0

    def digest(host: Column, folder: Column) -> Column:
        return F.sha2(F.concat(host, F.lit("\n"), folder), 256)

    keyed = keyed.select("*", digest(F.col("rule_host"), F.col("folder")).alias("rule_digest"))
    keyed = keyed.withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))

    given = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    urls = given.where(F.col("url").contains("://")).select("url").distinct()
    urls = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    expressions = (
        urls.select("url", "path", F.explode(_host_suffixes(F.col("host"), labels)).alias("suffix"))
        .select("url", "path", "suffix", F.explode(_path_folders(F.col("path"), slashes)).alias("folder"))
        .select("url", "path", digest(F.col("suffix"), F.col("folder")).alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    )
    fitting = expressions.join(keyed.drop("folder"), "prefix").where(
        (F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path"))
    )
    rank = F.struct(
        F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), F.col("rule_verdict"),
        F.concat("rule_host", "rule_path").alias("rule"),
    )
    decided = fitting.groupBy("url").agg(F.max(rank).alias("best")).select(
        "url", F.col("best.rule").alias("rule"), F.col("best.rule_verdict").alias("verdict")
    )
    return given.join(decided, "url", "left").select(
        F.col("id").alias(id_column),
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )
