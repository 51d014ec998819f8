"""Allow and block rules for URLs, looked up by each rule's rarest literal word."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm.tables import read_pages

# (verdict, host and path): fits the host and its subdomains, for paths that start so.
PREFIX_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]

# (verdict, pattern): fits anywhere in "." + host + path; * stands for any characters but a slash.
# Host names that sell pills and bets, farm links or serve advertising and tracking.
PATTERN_RULES = [
    ("block", "-pills."),
    ("block", ".pills-"),
    ("block", "-bets."),
    ("block", ".casino-"),
    ("block", "-casino."),
    ("block", ".spam-"),
    ("block", "-spam."),
    ("block", ".ads-"),
    ("block", "-ads."),
    ("block", ".ads."),
    ("block", ".track-*."),
    ("block", "/wp-login.php"),
]

_TOKEN = "[A-Za-z0-9]+"
_INDEX_TYPE = "array<array<struct<token:string,rule:string,verdict:string,regex:string,prefix:boolean,length:int>>>"


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): the host stands between the first :// and the next / ? # and has A-Z lower-cased; the path
    runs up to ? or #.  Both are empty for a null URL or one without ://."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), path


def _compiled(prefix_rules: Sequence[tuple[str, str]], pattern_rules: Sequence[tuple[str, str]]) -> list[dict]:
    """Each rule with its regular expression and the words every URL that it fits must hold whole."""
    rules = []
    for prefix, given in ((True, prefix_rules), (False, pattern_rules)):
        for verdict, rule in given:
            literal = f".{rule}" if prefix else rule
            body = "[^/]*".join(re.escape(part) for part in literal.split("*"))
            # A word that touches the rule's edge or a * may go on in the URL, so it can't be looked up.
            found = re.findall(rf"(?<=[^A-Za-z0-9*]){_TOKEN}(?=[^A-Za-z0-9*])", literal)
            rules.append({"rule": rule, "verdict": verdict, "regex": f"^[^/]*{body}" if prefix else body,
                          "prefix": prefix, "length": len(rule), "words": sorted(set(found))})
    return rules


def judge_urls(
    pages: DataFrame,
    prefix_rules: Sequence[tuple[str, str]] = tuple(PREFIX_RULES),
    pattern_rules: Sequence[tuple[str, str]] = tuple(PATTERN_RULES),
) -> DataFrame:
    """Add host, path, rule, verdict and pattern to ``pages`` by its ``url``.

    Every rule is filed under the one of its literal words that the fewest URLs
    hold.  The words of a URL fetch candidate rules from that index, and only
    those run their regular expression.  The longest fitting prefix rule decides
    and is named in ``rule``; without one, the longest fitting pattern decides
    and is named in ``pattern``; a URL that nothing fits is allowed.

    A null URL or one without :// has an empty host and path and is allowed.
    Rows and other columns are kept as they are; columns of the five names are
    replaced.
    """
    host, path = url_parts(F.col("url"))
    target = F.concat(F.lit("."), host, path)
    rules = _compiled(prefix_rules, pattern_rules)
    known = sorted({w for r in rules for w in r["words"]})
    counted = (  # at most one row for each word of the rules
        pages.select(F.explode(F.array_intersect(F.regexp_extract_all(target, F.lit(_TOKEN), 0), F.lit(known))).alias("word"))
        .groupBy("word").count().collect()
        if known else []
    )
    urls_with = {r["word"]: r["count"] for r in counted}

    size = max(1, 2 * len(rules))
    index: list[list[dict]] = [[] for _ in range(size)]
    always: list[dict] = []  # rules without a whole word
    for r in rules:
        entry = {k: r[k] for k in ("rule", "verdict", "regex", "prefix", "length")}
        if r["words"]:
            token = min(r["words"], key=lambda w: (urls_with.get(w, 0), w))
            index[zlib.crc32(token.encode()) % size].append({"token": token, **entry})
        else:
            always.append({"token": "", **entry})
    table = F.from_json(F.lit(json.dumps([*index, always])), _INDEX_TYPE)

    def candidates(token: Column) -> Column:
        return F.filter(F.get(table, (F.crc32(token.cast("binary")) % size).cast("int")), lambda r: r["token"] == token)

    tokens = F.array_distinct(F.regexp_extract_all(F.col("_target"), F.lit(_TOKEN), 0))
    fetched = F.concat(F.flatten(F.transform(tokens, candidates)), F.get(table, F.lit(size)))
    fitting = F.filter(fetched, lambda r: F.rlike(F.col("_target"), r["regex"]))

    def longest(prefix: bool) -> Column:
        kept = F.filter(F.col("_fitting"), lambda r: r["prefix"] == F.lit(prefix))
        return F.array_max(F.transform(kept, lambda r: F.struct(r["length"], r["rule"], r["verdict"])))

    return (
        pages.withColumns({"host": host, "path": path})
        .withColumn("_target", F.concat(F.lit("."), "host", "path"))
        .withColumn("_fitting", fitting)
        .withColumns({"_rule": longest(True), "_pattern": longest(False)})
        .withColumns({
            "rule": F.col("_rule.rule"),
            "verdict": F.coalesce(F.col("_rule.verdict"), F.col("_pattern.verdict"), F.lit("allow")),
            "pattern": F.when(F.col("_rule").isNull(), F.col("_pattern.rule")),
        })
        .drop("_target", "_fitting", "_rule", "_pattern")
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every stored page."""
    pages = read_pages(spark, folder).select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "pattern")
