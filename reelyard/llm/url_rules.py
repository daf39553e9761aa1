"""URL allow and block rules, indexed by their rarest literal token.

A rule has a `host`, a `path` and a `verdict`. It matches URLs on that host or its subdomains whose
path starts with the rule's path. In both fields, `*` matches any characters within that component.

Each rule is indexed under one token that every matching URL must contain. URLs are joined to rules
on their tokens, so each URL is tested against only a few regexes regardless of the rule count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
)

from reelyard.llm.columns import ascii_lower
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import Saved, save

RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Skip rule tokens next to a wildcard or at the end of the rule: they may be partial URL tokens.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"
# Added to every URL, so it serves as the fallback join key for rules with no other token.
_MATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the best matching `rule` and its `verdict` for each page.

    The host follows the first `://` of `url` and is lower-cased; the path ends before `?` or `#`.
    Both are empty if the URL is null or has no `://`. The longest matching rule wins; ties prefer
    `block`, then the lexicographically last rule. If no rule matches, `rule` is null and the
    verdict is `default`. Rules with a null host or verdict are ignored, and a null path is treated
    as empty. URLs are never truncated. Empty `pages` returns an empty DataFrame, and with empty
    `rules` every page gets the default.
    """
    parsed_pages = pages.select(
        "page_id",
        ascii_lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    ).withColumn("address", concat("host", "path"))
    url_tokens = (
        parsed_pages.select("address")
        .distinct()
        .withColumn("token", explode(_extract_tokens("address", _TOKEN_PATTERN)))
    )
    precedence = struct(length("rule"), col("verdict") == "block", "rule", "verdict")
    best_matches = (
        skew_join(url_tokens, index_rules(rules, url_tokens).lookup, "token")
        .where(regexp_like("address", "expression"))
        .groupBy("address")
        .agg(F.max(precedence).alias("best"))
    )
    return skew_join(parsed_pages, best_matches, "address", "left").select(
        "page_id",
        "host",
        "path",
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> Saved:
    """Index each distinct rule and its regex `expression` by its rarest `token` in `url_tokens`."""
    host = ascii_lower(col("host"))
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    regex = concat(
        lit(r"(?s)^(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        lit("(?![^/])"),
        _wildcard_to_regex(path, ".*"),
    )
    rule_tokens = (
        rules.where("host IS NOT NULL AND verdict IS NOT NULL")
        .select(concat(host, path).alias("rule"), "verdict", regex.alias("expression"))
        .withColumn("token", explode(_extract_tokens("rule", _WHOLE_TOKEN_PATTERN)))
    )
    token_counts = url_tokens.groupBy("token").agg(count("*").alias("uses"))
    sort_key = struct(coalesce("uses", lit(0)), -length("token"), "token")
    return save(
        skew_join(rule_tokens, token_counts, "token", "left")
        .groupBy("rule", "verdict", "expression")
        .agg(F.min(sort_key)["token"].alias("token"))
    )


def _extract_url_part(group: int) -> Column:
    return coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))


def _extract_tokens(column: str, pattern: str) -> Column:
    return array_union(
        regexp_extract_all(column, lit(pattern), 0), array(lit(_MATCH_ALL_TOKEN))
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    """Escape `pattern` as a regex literal, replacing each `*` with `wildcard_regex`."""
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return replace(escaped, lit("*"), lit(wildcard_regex))
