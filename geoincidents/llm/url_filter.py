"""Allow and block rules for URLs, matched by hashed host and path expressions.

A URL matches a rule if its host is the rule's host or a subdomain of it and
its path starts with the rule's path. Every URL is expanded into the
expressions (host suffix, path prefix) that some rule could equal; these meet
the rules in an equi-join on a short hash prefix, and the full digests
confirm the match. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoincidents.sources.tables import read_table

RULES_SQL = """
SELECT * FROM VALUES
  ('net', '/', 'block'),
  ('example.net', '/en/', 'allow'),
  ('example.com', '/de/', 'block'),
  ('org', '/fr/', 'allow')
AS rules(host, path, verdict)
"""
HASH_PREFIX_HEX = 8
"""Hex digits of the digest on which URLs and rules are joined: 32 bits."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def url_host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _UPPER.lower()), path


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id",
               url_column: str = "url", default: str = "allow") -> DataFrame:
    """Give each row's URL the verdict of its longest matching rule.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. The longest
    rule (host and path together, then host) wins; of repeated rules with
    different verdicts ``block`` does. Returns one row per input row: the id
    column, ``host``, ``path``, ``rule`` (host and path, or null) and
    ``verdict`` (``default`` where no rule matches).

    A null URL, or one without ``://``, has an empty host and path. Rules with
    a null host, path or verdict are ignored. Repeated rows stay repeated, ids
    may be null, and other columns are not read.
    """
    rules = rules.select("host", "path", "verdict").dropna().withColumn("digest", _digest(F.col("host"), F.col("path")))
    # One row: the label counts and path lengths that rules have. Both are bounded by the longest rule.
    shape = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"),
                      F.collect_set(F.length("path")).alias("lengths")).first()
    host, path = url_host_and_path(F.col(url_column).cast("string"))
    urls = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(shape["labels"] or 1))),
                           lambda n: F.array_join(F.slice(labels, -n, n), "."))
    lengths = F.array(*[F.lit(n) for n in sorted(shape["lengths"])]).cast("array<int>")
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length("path")),
                           lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = (urls.select("host", "path").distinct()
                   .select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
                   .select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))
                   .withColumn("digest", _digest(F.col("suffix"), F.col("prefix"))))
    short = lambda digest: F.substring(digest, 1, HASH_PREFIX_HEX)
    found = (expressions.withColumn("short", short(F.col("digest"))).alias("u")
             .join(rules.withColumn("short", short(F.col("digest"))).alias("r"),
                   (F.col("u.short") == F.col("r.short")) & (F.col("u.digest") == F.col("r.digest")))
             .groupBy("u.host", "u.path")
             .agg(F.max(F.struct((F.length("r.host") + F.length("r.path")).alias("size"),
                                 F.length("r.host").alias("host_size"), F.col("r.verdict").alias("verdict"),
                                 F.concat("r.host", "r.path").alias("rule"))).alias("best")))
    return (urls.join(found, ["host", "path"], "left")
            .select(id_column, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of the standing rules for every page."""
    return judge_urls(read_table(spark, data_dir, "pages"), spark.sql(RULES_SQL))
