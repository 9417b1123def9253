"""Allow and block rules for URLs, looked up by hash prefix.

A URL is expanded into every pair of a host suffix and a path prefix that a rule could
name. These expressions meet the rules in an equi-join on a short hash prefix, as with a
published block list that shows only prefixes; the full digest then confirms the match, and
the most specific rule decides. Each distinct URL is judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.shared import ascii_lower, bring_back, set_aside, stored

PREFIX_DIGITS = 8


def host_and_path(url: Column) -> dict[str, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return {"host": F.coalesce(ascii_lower(host), F.lit("")), "path": F.coalesce(path, F.lit(""))}


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its host and
    all subdomains, if the URL's path starts with the rule's. The longest rule wins; of equally
    long ones that with the longer host, then block. URLs that no rule fits, null and malformed
    ones included, get a null rule and ``default``.
    """
    digest = F.sha2(F.concat_ws("\n", "rule_host", "rule_path"), 256)
    rules = rules.select(ascii_lower(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    rules = rules.dropna().distinct().withColumn("digest", digest).withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    lengths = rules.agg(F.collect_set(F.length("rule_path")).alias("lengths"))

    urls = pages.select(F.col(url_col).alias("judged")).distinct().withColumns(host_and_path(F.col("judged")))
    urls = urls.withColumn("lengths", lengths.scalar())
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(F.filter("lengths", lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = urls.select("judged", F.explode(suffixes).alias("rule_host"), prefixes.alias("prefixes")).select("judged", "rule_host", F.explode("prefixes").alias("rule_path"))
    expressions = expressions.select("judged", digest.alias("own")).withColumn("prefix", F.substring("own", 1, PREFIX_DIGITS))

    found = expressions.join(rules, "prefix").filter("own = digest")
    rank = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), F.col("rule_verdict") == "block")
    best = found.groupBy("judged").agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict")), rank).alias("best"))
    best = stored(best)  # read back, so that Spark can split a URL that very many pages have
    out, names = set_aside(pages, url_col)
    out = out.withColumns(host_and_path(F.col(url_col)))
    out = out.join(best, F.col(url_col) == F.col("judged"), "left")
    out = out.withColumns({"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(default))}).drop("judged", "best")
    return bring_back(out, pages, names)
