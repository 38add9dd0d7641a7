"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

A URL is expanded into the expressions a rule could have: each suffix of its host joined
with each prefix of its path. The expressions meet the rules in an equi-join on the first
bytes of a digest, so the join key is short whatever the length of the rules; the full
digest then confirms a match, and the longest matching rule wins.

Only expressions that some rule could equal are made: host suffixes of at most as many
labels as the longest rule host, and path prefixes of the lengths that rule paths have.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_SCHEMA = "host string, path string, verdict string"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Hexadecimal digits of the SHA-256 digest that form the join key: 4 bytes.
KEY_DIGITS = 8


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules from (host, path, verdict); a path is empty or starts with a slash."""
    return spark.createDataFrame(list(rules), RULE_SCHEMA)


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """The verdict on each page's URL: ``key``, host, path, rule and verdict, one row per page row.

    A rule fits its host and all subdomains when the URL's path starts with the rule's
    path. The longest rule (host and path together) wins; of equally long ones the longer
    host, then ``block``. Rules with a null part are ignored, a URL without a fitting rule
    gets a null rule and the ``default`` verdict, and a null URL or one without ``://``
    has an empty host and path. Repeated rows and null keys are kept; other columns of
    ``pages`` are not read.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null").select(
        F.translate("host", UPPER, UPPER.lower()).alias("rule_host"), F.col("path").alias("rule_path"), "verdict"
    )
    shape = rules.agg(
        F.coalesce(F.max(F.size(F.split("rule_host", r"\."))), F.lit(0)).alias("labels"),
        F.sort_array(F.collect_set(F.length("rule_path"))).alias("lengths"),
    ).first()
    named = rules.withColumn("rule", F.concat("rule_host", "rule_path")).withColumn("rule_digest", F.sha2("rule", 256))
    keyed = named.select(
        F.substring("rule_digest", 1, KEY_DIGITS).alias("rule_key"),
        "rule_digest",
        F.struct(F.length("rule").alias("n"), F.length("rule_host").alias("m"), "verdict", "rule").alias("found"),
    )

    urls = pages.select(F.col(f"`{key}`").alias("key"), url_host(F.col(f"`{url}`")).alias("host"), url_path(F.col(f"`{url}`")).alias("path"))
    labels = F.split("host", r"\.")
    fewest = F.least(F.size(labels), F.lit(max(1, shape["labels"])))
    suffixes = F.transform(F.sequence(F.lit(1), fewest), lambda n: F.concat_ws(".", F.slice(labels, -n, n)))
    lengths = F.array(*[F.lit(n) for n in shape["lengths"]]).cast("array<int>")
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: F.sha2(F.concat(h, p), 256))))

    expanded = urls.withColumn("row", F.monotonically_increasing_id()).select("*", F.explode_outer(expressions).alias("digest"))
    met = expanded.join(keyed, F.substring("digest", 1, KEY_DIGITS) == F.col("rule_key"), "left")
    confirmed = F.when(F.col("digest") == F.col("rule_digest"), F.col("found"))
    best = met.groupBy("row", "key", "host", "path").agg(F.max(confirmed).alias("best"))
    return best.select(
        F.col("key").alias(key),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
