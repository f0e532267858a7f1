"""URL filter: pattern rules found through their rarest literal token.

A rule is a regular expression with the literal tokens that every match must
contain. Each rule is indexed by the one of them that the fewest URLs hold.
The tokens of a URL fetch the candidate rules, and only those are run.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = r"[a-z0-9]+"


class Rule(NamedTuple):
    """A pattern over host + path, the name it is reported by (or None) and its weight.

    Of the rules that fit a URL the heaviest decides; `block` tells how.
    """

    pattern: str
    tokens: tuple[str, ...]
    block: bool
    name: str | None
    weight: int


def site_rule(block: bool, site: str) -> Rule:
    """A rule for a host with its subdomains and a start of the path, written `host/path`."""
    host, slash, path = site.partition("/")
    start = re.escape(host) + slash + re.escape(path)
    # The last token of the path may go on in a longer word, so it is no literal token of the URL.
    tokens = re.findall(TOKEN, (host + slash + path[: path.rfind("/") + 1]).lower())
    return Rule(rf"^(?:[^/]*\.)?{start}", tuple(tokens), block, site, len(site))


def word_rule(word: str) -> Rule:
    """Block URLs that hold a word (or words joined by hyphens), below every site rule."""
    return Rule(rf"(?i)(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", tuple(re.findall(TOKEN, word)), True, None, 0)


#: Words that name spam, gambling and adult sites.
UNWANTED_WORDS = ("cheap-pills", "spam-farm", "viagra", "casino", "porn", "xxx", "payday-loan", "free-money")


def judge_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Allow or block each page's URL.

    Returns one row per input row: the id, host (A-Z lower-cased), path, rule
    (the name of the deciding rule) and verdict. A URL that no rule fits is
    allowed. Null URLs and URLs without `://` have an empty host and path.
    Other columns of the input are ignored. Rules of equal weight are decided
    for blocking, then by name.
    """
    spark = pages.sparkSession
    rest = F.regexp_extract(F.col("url"), r"(?s)^.*?://(.*)$", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = (
        pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url")).withColumn("rest", F.coalesce(rest, F.lit("")))
        .select("id", F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), upper, lower).alias("host"),
                F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))
    )
    distinct = split.select("host", "path").distinct()
    tokens = distinct.withColumn("token", F.explode(F.array_append(F.array_distinct(F.regexp_extract_all(
        F.translate(F.concat("host", "path"), upper, lower), F.lit(f"({TOKEN})"), F.lit(1))), F.lit(""))))
    table = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rules)],
        "rule_id int, pattern string, tokens array<string>, block boolean, name string, weight int")
    literals = table.select("rule_id", F.explode_outer("tokens").alias("token"))
    held = tokens.join(literals.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("urls"))
    index = (literals.join(held, "token", "left")
             .groupBy("rule_id").agg(F.min_by(F.coalesce("token", F.lit("")), F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token"))
             .join(table.drop("tokens"), "rule_id"))
    fitting = (tokens.join(F.broadcast(index) if len(rules) <= 10_000 else index, "token")
               .where(F.expr("concat(host, path) rlike pattern"))
               .groupBy("host", "path").agg(F.max(F.struct("weight", "block", "name")).alias("best")))
    return split.join(fitting, ["host", "path"], "left").select(
        F.col("id").alias(id_column), "host", "path", F.col("best.name").alias("rule"),
        F.when(F.col("best.block"), "block").otherwise("allow").alias("verdict"))
