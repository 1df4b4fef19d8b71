"""URL filtering against a table of host and path rules.

Each URL is expanded into expressions, one per host suffix and path prefix that a
rule can have.  Expressions meet rules on a short hash prefix, which keeps the
join key small; the full digest then confirms the match, and the longest rule
decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Hex digits of the digest that expressions and rules are joined on.
PREFIX_DIGITS = 8
# Rules up to this number travel to every task (about 200 bytes each).
BROADCAST_RULES = 100_000
NO_SHAPE = {"labels": 0, "path_length": 0}


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    text = F.coalesce(url, F.lit(""))
    # Position 0, where there is no "://", leaves nothing after it.
    sign = F.instr(text, "://")
    rest = F.when(sign > 0, F.substring(text, sign + 3, F.length(text))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*+", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*+", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules given as (verdict, host and path), such as ``("block", "example.org/ads/")``."""
    rows = [(verdict, *rule.partition("/")[::2]) for verdict, rule in rules]
    return spark.createDataFrame([(v, h, f"/{p}") for v, h, p in rows], "verdict string, host string, path string")


def digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def judge_urls(urls: DataFrame, rules: DataFrame, otherwise: str = "allow", keys: tuple[str, ...] = ("page_id",), url: str = "url") -> DataFrame:
    """``keys``, host, path, rule and verdict of every URL.

    ``rules`` has verdict (``allow`` or ``block``), host and path.  A rule fits its
    host and all subdomains if the URL's path starts with the rule's path.  The
    longest rule wins, then the one with the longer host, then a block.  Without a
    rule (a null URL too) ``rule`` is null and the verdict is ``otherwise``.
    Rules with a null in them fit nothing.
    """
    known = (
        rules.select("verdict", "host", "path")
        .dropna()
        .select(
            F.col("verdict").alias("rule_verdict"),
            F.concat("host", "path").alias("rule"),
            F.length("host").alias("host_length"),
            digest(F.col("host"), F.col("path")).alias("rule_digest"),
            F.size(F.split("host", r"\.")).alias("labels"),
            F.length("path").alias("path_length"),
        )
    )
    # Only shapes that some rule has can match, so long hosts and paths cost no more.
    shapes, n_rules = known.agg(F.collect_set(F.struct("labels", "path_length")), F.count("*")).first()
    host, path = url_parts(F.col(url))
    rows = urls.select(*[F.col(k).alias(f"key_{i}") for i, k in enumerate(keys)], host.alias("host"), path.alias("path"))
    # Ids part rows that repeat; each row's expressions are reduced to one verdict.
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    # The shape without labels gives every URL one row that meets no rule.
    each = F.explode(F.array(*[F.struct(F.lit(s["labels"]).alias("labels"), F.lit(s["path_length"]).alias("path_length")) for s in [*shapes, NO_SHAPE]]))
    has_shape = (F.size(F.split("host", r"\.")) >= F.col("shape.labels")) & (F.length("path") >= F.col("shape.path_length"))
    suffix, prefix = F.expr("substring_index(host, '.', -shape.labels)"), F.expr("substring(path, 1, shape.path_length)")
    tried = (
        rows.withColumn("shape", each)
        .where(has_shape)
        .withColumn("url_digest", F.when(F.col("shape.labels") > 0, digest(suffix, prefix)))
        .withColumn("prefix", F.substring("url_digest", 1, PREFIX_DIGITS))
    )
    known = known.drop("labels", "path_length").withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    if n_rules <= BROADCAST_RULES:
        known = F.broadcast(known)
    met = tried.join(known, "prefix", "left")
    fits = F.when(
        F.col("url_digest") == F.col("rule_digest"),
        F.struct(F.length("rule").alias("length"), "host_length", (F.col("rule_verdict") == "block").alias("blocks"), "rule", "rule_verdict"),
    )
    own = [*(f"key_{i}" for i in range(len(keys))), "host", "path"]
    best = met.groupBy("row").agg(*[F.first(c).alias(c) for c in own], F.max(fits).alias("best"))
    return best.select(
        *[F.col(f"key_{i}").alias(k) for i, k in enumerate(keys)],
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(otherwise)).alias("verdict"),
    )
