"""Allow and block rules for URLs, looked up by hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.tables import small

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule that decides each URL: page_id, host, path, rule, verdict.

    ``rules`` has host, path and verdict (allow or block).  A rule fits URLs on
    its host or any subdomain whose path starts with the rule's path.  The rule
    with the longest host and path together wins; of equally long ones a block
    wins.  URLs that no rule fits get ``default`` and a NULL rule.

    Each URL is expanded into its host suffixes and path folders, as deep as
    any rule goes.  They meet the rules on the first 32 bits of a SHA-256
    digest; the whole digest and the rest of the path then confirm.

    A NULL URL, or one without ``://``, has an empty host and path.  Rows equal
    in page_id and url are judged once.  Rules with a NULL field are ignored.
    """
    rules = rules.select(F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")).dropna()
    folder = F.regexp_extract("rule_path", r"(?s)^(.*/)?", 0)
    rules = rules.withColumn("rule_digest", _digest(F.col("rule_host"), folder)).withColumn("prefix", F.substring("rule_digest", 1, 8))
    depth = rules.agg(
        F.coalesce(F.max(F.size(F.split("rule_host", r"\."))), F.lit(1)).alias("labels"),
        F.coalesce(F.max(F.size(F.split("rule_path", "/")) - 1), F.lit(0)).alias("folders"),
    ).first()

    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth["labels"]))),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    parts = F.split("path", "/")
    folders = F.transform(
        F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(depth["folders"]))),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))),
    )
    parsed = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    expanded = (
        parsed.withColumn("suffix", F.explode(suffixes))
        .withColumn("digest", F.explode(F.transform(folders, lambda f: _digest(F.col("suffix"), f))))
        .drop("suffix")
        .withColumn("prefix", F.substring("digest", 1, 8))
    )
    fits = (
        (expanded["prefix"] == rules["prefix"])
        & (F.col("digest") == F.col("rule_digest"))
        & F.col("path").startswith(F.col("rule_path"))
    )
    found = expanded.join(small(rules), fits, "left")
    rule = F.concat("rule_host", "rule_path")
    best = F.max(
        F.when(
            F.col("rule_digest").isNotNull(),
            F.struct(F.length(rule).alias("length"), (F.col("rule_verdict") == "block").alias("blocks"), rule.alias("rule"), F.col("rule_verdict").alias("verdict")),
        )
    )
    return (
        found.groupBy("page_id", "url", "host", "path")
        .agg(best.alias("best"))
        .select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )
