"""Judging URLs by rules for hosts and paths.

A rule names a host and the beginning of a path, and holds for the host and
all its subdomains.  Each URL is expanded into the combinations of host
suffix and path prefix that some rule could name; these meet the rules in a
join on a short prefix of their digest, and the full digest confirms a match.
The longest rule that fits decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty for null or a text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"\A[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """A table of rules from pairs like ``("block", "example.com/de/")``."""
    rows = [F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")) for verdict, rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _digest(expression: Column) -> Column:
    return F.sha2(expression.cast("binary"), 256)


def judge(pages: DataFrame, rules: DataFrame, url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """All rows and columns with ``host``, ``path``, the deciding ``rule`` and its ``verdict``.

    ``rules`` has a ``verdict`` and a ``rule``: a host in lower case and, from
    the first slash on, the beginning of a path.  Of rules of equal length the
    one with the longer host wins, then the later in alphabetical order.  No
    rule: null, and the verdict is ``otherwise``.  Columns already named like
    the added ones are replaced.
    """
    slash = F.instr("rule", "/")
    rules = rules.dropDuplicates(["rule"]).select(
        "verdict", "rule", (slash - 1).alias("host_length"), _digest(F.col("rule")).alias("full"),
        F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("labels"),
        (F.length("rule") - slash + 1).alias("reach"))
    # A few small numbers, whatever the number of rules.
    shapes = rules.agg(F.sort_array(F.collect_set("labels")).alias("labels"),
                       F.sort_array(F.collect_set("reach")).alias("reach")).first()
    host, path = host_and_path(F.col(url_column))
    pages = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    if not shapes.labels:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})

    start = F.substring("path", 1, max(shapes.reach))
    labels = F.split("host", r"\.")
    suffixes = F.array_compact(F.array(*(
        F.when(F.size(labels) >= n, F.substring_index("host", ".", -n)) for n in shapes.labels)))
    prefixes = F.array_compact(F.array(*(
        F.when(F.length("start") >= n, F.substring("start", 1, n)) for n in shapes.reach)))
    sites = pages.select("host", start.alias("start")).distinct()
    expressions = (sites.select("host", "start", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
                   .select("host", "start", "suffix", F.explode("prefixes").alias("prefix"))
                   .select("host", "start", _digest(F.concat("suffix", "prefix")).alias("digest"))
                   .withColumn("short", F.substring("digest", 1, 8)))
    order = F.struct(F.length("rule"), F.col("host_length"), F.col("rule"))
    decided = (expressions.join(rules.withColumn("short", F.substring("full", 1, 8)), "short").where("digest = full")
               .groupBy("host", "start").agg(F.max_by(F.struct("rule", "verdict"), order).alias("found")))
    return (pages.withColumn("start", start).join(decided, ["host", "start"], "left")
            .select(*pages.columns, F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict")))
