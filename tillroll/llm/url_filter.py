"""URL filtering by host and path rules, found through hashed expressions.

A rule names a host and the start of a path; it fits the host, all subdomains,
and every path that starts so. Each distinct URL is expanded into the host
suffixes and path prefixes that any rule could name, expressions meet rules in
an equi-join on a short hash prefix, and the full digest confirms each meeting.
Only as many labels and characters as some rule has are expanded, so the
number of expressions follows the rules and not the length of a URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import Scratch, small_table

#: Hex digits of the digest that the join compares first.
PREFIX_DIGITS = 8
#: Verdict on URLs that no rule fits.
DEFAULT_VERDICT = "allow"

RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows (host, path, digest): what a rule that fits the URL could be."""
    shapes = rules.agg(
        F.coalesce(F.collect_set(F.size(F.split("rule_host", r"\."))), F.array()).alias("labels"),
        F.coalesce(F.collect_set(F.length("rule_path")), F.array()).alias("lengths"),
    )
    host, path = F.col("host"), F.col("path")
    n_labels = F.length(host) - F.length(F.replace(host, F.lit("."))) + 1
    return (
        urls.crossJoin(F.broadcast(shapes))  # one row: the label counts and path lengths that rules have
        .select("host", "path", F.explode(F.filter("labels", lambda k: k <= n_labels)).alias("k"), "lengths")
        .select("host", "path", "k", F.explode(F.filter("lengths", lambda n: n <= F.length(path))).alias("n"))
        .select("host", "path", _digest(F.expr("substring_index(host, '.', -k)"), F.expr("left(path, n)")).alias("digest"))
    )


def match_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The winning rule of each distinct (host, path) in `urls` that some rule fits.

    `rules` has `rule_host`, `rule_path` and `verdict`. The longest rule wins;
    among equally long ones that with the longer host, then `block`.
    """
    known = rules.select("rule_host", "rule_path", "verdict", _digest(F.col("rule_host"), F.col("rule_path")).alias("rule_digest"))
    known = known.withColumn("prefix", F.left("rule_digest", F.lit(PREFIX_DIGITS)))
    found = (
        _expressions(urls, rules).withColumn("start", F.left("digest", F.lit(PREFIX_DIGITS)))
        .join(known, F.col("start") == F.col("prefix"))
        # Digests are equally long, so this is equality, in a form that stays a check after the join instead of becoming a join key.
        .where(F.col("digest").startswith(F.col("rule_digest")))
    )
    rank = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"),
        F.length("rule_host").alias("host_length"),
        (F.col("verdict") == "block").alias("blocks"),
        F.concat("rule_host", "rule_path").alias("rule"),
        F.col("verdict"),
    )
    return found.groupBy("host", "path").agg(F.max(rank).alias("best")).select("host", "path", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame | None = None, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Verdict on every row's `url`.

    Returns `page_id`, `host`, `path`, `rule` (host and path of the winning
    rule, null without one) and `verdict`, one row per input row. A null URL
    and one without `://` have an empty host and path, which no rule fits.
    Other columns are ignored; an empty table gives an empty result.
    """
    if rules is None:
        rules = small_table(pages.sparkSession, ("rule_host", "rule_path", "verdict"), RULES)
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    with Scratch(pages.sparkSession, "url-verdicts") as tmp:
        # Stored, so that Spark can split a URL that is on very many pages when it joins them.
        verdicts = tmp.result(match_urls(parsed.select("host", "path").distinct(), rules))
    return parsed.join(verdicts, ["host", "path"], "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
