"""Allow and block rules for URLs, looked up by hashed host suffixes and path prefixes.

Every URL is expanded into the combinations of its host's suffixes with its path's prefixes
that end in a slash. A rule is stored under its own host and its path up to the last slash.
Both sides are joined on a short prefix of the expression's SHA-256, so the rule index stays
small; full digests, the rest of the rule's path and precedence are then confirmed. The
longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.text import read

# host, path, verdict
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
PREFIX_DIGITS = 8  # hexadecimal digits of the digest that are joined on


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z lowered."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(host: str, path: str, labels: int, slashes: int) -> Column:
    """Host suffix plus path prefix, for every suffix at a dot and every prefix at a slash.

    Only suffixes of at most ``labels`` labels and prefixes of at most ``slashes`` slashes are
    built, since no rule is longer; a path of thousands of parts then costs no more than others.
    """
    names, parts = F.split(host, r"\."), F.split(path, "/")
    ends = F.slice(names, F.greatest(F.size(names) - labels, F.lit(0)) + 1, F.lit(labels))
    suffixes = F.transform(ends, lambda _, i: F.array_join(F.slice(ends, i + 1, F.size(ends)), "."))
    starts = F.slice(parts, F.lit(1), F.least(F.size(parts) - 1, F.lit(slashes)))
    prefixes = F.transform(starts, lambda _, i: F.concat(F.array_join(F.slice(starts, F.lit(1), i + 1), "/"), F.lit("/")))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def rule_index(rules: DataFrame) -> DataFrame:
    """Rules (``host``, ``path``, ``verdict``) with the digest they are found by."""
    cut = F.regexp_extract("path", r"(?s)^(.*/)", 1)
    digest = F.sha2(F.concat("host", cut), 256)
    return rules.select(
        F.concat("host", "path").alias("_rule"), F.col("verdict").alias("_verdict"), F.col("path").alias("_rule_path"),
        F.length("host").alias("_host_length"), digest.alias("_digest"), F.substring(digest, 1, PREFIX_DIGITS).alias("_prefix"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the ``rule`` that decided and the ``verdict``.

    A rule fits its host and all subdomains when the URL's path starts with the rule's path.
    The longest rule wins, then the one with the longer host. A URL that no rule fits has a
    NULL rule and the ``default`` verdict; so has a NULL URL or one without ``://``, whose
    host and path are empty. Repeated rows each keep their own result.
    """
    longest = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1)).first()
    labels, slashes = longest[0] or 0, longest[1] or 0
    urls = pages.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias(id_col),
                        host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    expanded = urls.select("*", F.explode_outer(F.array_distinct(_expressions("host", "path", labels, slashes))).alias("_expression"))
    hashed = expanded.withColumn("_sha", F.sha2("_expression", 256)).drop("_expression")
    found = hashed.join(rule_index(rules), F.substring("_sha", 1, PREFIX_DIGITS) == F.col("_prefix"), "left")
    fits = (F.col("_sha") == F.col("_digest")) & F.startswith(F.col("path"), F.col("_rule_path"))
    best = F.max(F.when(fits, F.struct(F.length("_rule").alias("length"), "_host_length", "_rule", "_verdict")))
    # A page's expressions stand together, so each task sends one row per page to the shuffle.
    judged = found.groupBy("_row", id_col, "host", "path").agg(best.alias("_best"))
    return judged.select(id_col, "host", "path", F.col("_best._rule").alias("rule"),
                         F.coalesce("_best._verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL."""
    rules = spark.createDataFrame(list(RULES), "host string, path string, verdict string")
    return judge_urls(read(spark, folder, "pages"), rules)
