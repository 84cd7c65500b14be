"""URL filtering with pattern rules indexed by their rarest literal token.

A rule is a regular expression plus the literal tokens that every address it
matches must contain.  Each rule is filed under the one of its tokens that
the fewest addresses hold.  An address looks up its own tokens in that index,
and only the rules found there run their regular expression on it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.common import free_name

TOKEN = "[a-z0-9]+"
RULE_SCHEMA = "rule string, kind string, verdict string, priority int, pattern string, tokens array<string>"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` runs on lower-cased host plus path as written; ``priority`` decides among matches."""

    rule: str
    kind: str
    verdict: str
    priority: int
    pattern: str
    tokens: tuple[str, ...]


def site_rule(verdict: str, rule: str) -> UrlRule:
    """A rule for a host with all its subdomains and a path prefix, like ``example.net/en/``.

    The longest rule that fits wins, and every site rule outranks every word rule.
    """
    host, slash, rest = rule.partition("/")
    return UrlRule(rule, "site", verdict, 1_000_000 + len(rule), rf"^([^/]*\.)?{re.escape(host)}{re.escape(slash + rest)}",
                   tuple(dict.fromkeys(re.findall(TOKEN, host.lower()))))


def word_rule(verdict: str, words: str) -> UrlRule:
    """A rule for addresses that hold these words, joined by ``-``, ``_``, ``.`` or ``/``, as whole tokens."""
    parts = re.findall(TOKEN, words.lower())
    return UrlRule(words, "word", verdict, len(words), "(?i)(^|[^a-z0-9])" + "[-_./]".join(parts) + "($|[^a-z0-9])", tuple(parts))


# Names that gambling, pharmacy, spam and tracking sites put into their addresses.
UNWANTED_WORDS = ("casino", "poker", "free bets", "cheap pills", "viagra", "porn", "xxx", "spam farm", "ads track",
                  "doubleclick", "payday loans")


def split_url(url):
    """Host and path columns of an address; both empty for null and for text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), "#", 1))
    before_query = F.substring_index(F.coalesce(rest, F.lit("")), "?", 1)
    host = F.translate(F.substring_index(before_query, "/", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(before_query, r"(?s)^[^/]*(/.*)$", 1)


def filter_urls(pages: DataFrame, rules: list[UrlRule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """The input columns plus host, path, rule, kind and verdict of each row's address.

    Columns of those names in the input are replaced.  Equal addresses are
    judged once.  Where several rules match, the highest priority wins, then
    the smaller rule text.  An address without a match, null or malformed gets
    ``default``.
    """
    spark = pages.sparkSession
    taken = {"host", "path", "rule", "kind", "verdict"} - {url_col}
    host, path = split_url(F.col("_url"))
    urls = (pages.select(F.col(url_col).alias("_url")).where("_url is not null").distinct()
            .withColumn("_host", host).withColumn("_path", path)
            .withColumn("_tokens", F.array_distinct(F.regexp_extract_all(
                F.lower(F.concat("_host", "_path")), F.lit(TOKEN), F.lit(0)))))
    table = spark.createDataFrame([(r.rule, r.kind, r.verdict, r.priority, r.pattern, list(r.tokens)) for r in rules], RULE_SCHEMA)
    literals = table.select("*", F.explode("tokens").alias("_token"))
    found = urls.select("_url", F.concat("_host", "_path").alias("_address"), F.explode("_tokens").alias("_token"))
    seen = (found.join(literals.select("_token").distinct(), "_token", "left_semi")
            .groupBy("_token").agg(F.count(F.lit(1)).alias("_seen")))
    index = (literals.join(seen, "_token", "left").groupBy("rule", "kind", "verdict", "priority", "pattern")
             .agg(F.min(F.struct(F.coalesce("_seen", F.lit(0)).alias("n"), F.col("_token").alias("token"))).alias("_rarest"))
             .select(F.col("_rarest.token").alias("_token"), "rule", "kind", "verdict", "priority", "pattern"))
    best = F.min_by(F.struct("rule", "kind", "verdict"), F.struct(-F.col("priority"), F.col("rule")))
    address, rule = free_name(pages, "address"), free_name(pages, "best_rule")
    judged = found.join(index, "_token").where(F.expr("_address rlike pattern")).groupBy(F.col("_url").alias(address)).agg(best.alias(rule))
    host, path = split_url(F.col(url_col))
    out = pages.drop(*taken).join(judged, F.col(url_col) == F.col(address), "left")
    return out.select(*[F.col(c) for c in pages.columns if c not in taken], host.alias("host"), path.alias("path"),
                      F.col(f"{rule}.rule").alias("rule"), F.col(f"{rule}.kind").alias("kind"),
                      F.coalesce(f"{rule}.verdict", F.lit(default)).alias("verdict"))
