"""An n-gram index for wildcard title search without a full table scan.

Sorting titles only helps patterns with a literal prefix. The index therefore stores every trigram
of every title, together with the characters that follow it, as a `fragment`, in sorted order. A
pattern's `anchor` is a literal substring around its rarest trigram. Fragments that start with the
anchor identify the candidates, and only those titles are tested against the full pattern. A long
anchor is selective even if all of its trigrams are common.

In a pattern, `%` matches any sequence of characters and `_` matches exactly one. Every other
character is literal, including backslashes and line breaks.
"""

from collections.abc import Iterable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_union,
    col,
    concat,
    explode,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    translate,
)

from reelyard.concurrency import map_concurrently
from reelyard.layout.skipping import get_bloom_filter_options
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import Saved, save
from reelyard.operators.matching import keep_matching, lookup_by_keys
from reelyard.sources.store import Draft, WriteLayout, Tables

FRAGMENTS = "title_fragments"
GRAMS = "title_grams"
TITLES = "titles_by_movie"
SEARCH_DATA = (FRAGMENTS, GRAMS, TITLES)

_GRAM = 3

# Allowed anchor lengths. A large batch of patterns costs one probe per fragment and length in use.
# A pattern with no literal text has an empty anchor, which matches each title's one empty fragment.
_WIDTHS = (0, 1, 2, 3, 6, 12)

# Up to this many anchors are pushed down as a filter, so the reader can skip the other fragments.
_FEW_ANCHORS = 64


def store_search_data(draft: Draft, movies: DataFrame) -> None:
    """Write the search index: fragments, their counts per 1- to 3-character prefix, and titles."""
    titles = movies.select("movie_id", "title").where("title IS NOT NULL")
    fragments = titles.select(
        explode(_extract_fragments("title")).alias("fragment"), "movie_id"
    )
    trigrams = fragments.groupBy(
        substring("fragment", 1, _GRAM).alias("trigram")
    ).count()
    ngram_counts = (
        trigrams.withColumn(
            "gram", explode(_extract_prefixes("trigram", range(1, _GRAM + 1)))
        )
        .groupBy("gram")
        .agg(F.sum("count").alias("fragments"))
    )
    index_tables = {
        FRAGMENTS: fragments.orderBy("fragment", "movie_id"),
        GRAMS: ngram_counts.orderBy("gram"),
        TITLES: titles.orderBy("movie_id"),
    }
    write = partial(
        draft.replace,
        filing=WriteLayout(options=get_bloom_filter_options()),
        copy_of="movies",
    )
    map_concurrently(
        draft.spark, lambda name: write(name, index_tables[name]), index_tables
    )


def match_fragments(tables: Tables, terms: DataFrame) -> DataFrame:
    """Join each distinct `search_term` to the movies whose title it matches at any position."""
    patterns = terms.selectExpr("'%' || search_term || '%' AS title_pattern")
    term_expr = "substring(title_pattern, 2, length(title_pattern) - 2) AS search_term"
    return match_patterns(tables, patterns).selectExpr(term_expr, "movie_id", "title")


def match_patterns(tables: Tables, patterns: DataFrame) -> DataFrame:
    """Join each distinct `title_pattern` to the movies whose entire title it matches.

    Null patterns and null titles match nothing. Patterns are paired with their candidates only in
    the final join, so non-matching pairs are never shuffled.
    """
    anchored = save(
        _with_anchors(tables, patterns.select("title_pattern").dropna().distinct())
    )
    hits = save(_match_anchors(tables[FRAGMENTS], anchored.only("anchor")))
    titles = lookup_by_keys(tables[TITLES], hits.only("movie_id"))
    candidates = skew_join(
        hits.rows.join(titles, "movie_id"), anchored.lookup, "anchor"
    )
    matches = candidates.where(
        "IF(inside IS NULL, title RLIKE regex, contains(title, inside))"
    )
    return matches.select("title_pattern", "movie_id", "title")


def _extract_fragments(text: str) -> Column:
    """Return the substring at each position, up to the max anchor length, plus the empty string."""
    substrings = regexp_extract_all(text, lit(f"(?s)(?=(.{{1,{_WIDTHS[-1]}}}))."), 1)
    return array_union(substrings, array(lit("")))


def _extract_prefixes(text: str, lengths: Iterable[int]) -> Column:
    return array_distinct(array(*(substring(text, 1, length) for length in lengths)))


def _with_anchors(tables: Tables, patterns: DataFrame) -> DataFrame:
    """Add the `anchor`, `inside` and `regex` columns. Drop patterns with an n-gram in no title."""
    literals = split("title_pattern", "[%_]")
    max_length = array_max(transform(literals, lambda literal: F.length(literal)))
    candidates = save(
        patterns.withColumn("longest", max_length)
        .withColumn(
            "width", expr(f"array_max(filter(array{_WIDTHS}, w -> w <= longest))")
        )
        .withColumn("run", explode(array_distinct(literals)))
        .where("length(run) >= width")
        .withColumn("fragment", explode(_extract_fragments("run")))
        .where(f"length(fragment) >= least(width, {_GRAM})")
        .selectExpr(
            "title_pattern",
            f"left(fragment, least(width, {_GRAM})) AS gram",
            "IF(length(fragment) >= width, left(fragment, width), right(run, width)) AS anchor",
        )
    )
    with_counts = skew_join(
        candidates.rows,
        lookup_by_keys(tables[GRAMS], candidates.only("gram")),
        "gram",
        "left",
    )
    return (
        with_counts.groupBy("title_pattern")
        .agg(expr("min(struct(coalesce(fragments, 0) AS fragments, anchor)) AS rarest"))
        .where("rarest.fragments > 0")
        .select("title_pattern", "rarest.anchor", *_compile_pattern("title_pattern"))
    )


def _compile_pattern(pattern: str) -> tuple[Column, Column]:
    """Return `inside`, the literal of a `%text%` pattern, and the `regex` for any pattern.

    Atomic groups bind the text between two `%` to its first occurrence, which prevents backtracking
    without losing any match.
    """
    literal = nullif(regexp_extract(pattern, r"\A%+([^%_]+)%+\z", 1), lit(""))
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0")
    body = replace(translate(escaped, "_", "."), lit("%"), lit(")(?>.*?"))
    regex = concat(lit(r"(?s)\A(?>"), body, lit(r"\z)"))
    return literal.alias("inside"), regex.alias("regex")


def _match_anchors(fragments: DataFrame, anchors: Saved) -> DataFrame:
    """Return the distinct (`anchor`, `movie_id`) pairs where the title contains the anchor."""
    if anchors.count <= _FEW_ANCHORS:
        values = {anchor for (anchor,) in anchors.rows.collect()}
        fragment = col("fragment")
        predicates = (
            fragment.startswith(value) if value else fragment == "" for value in values
        )
        fragments = fragments.where(reduce(or_, predicates, lit(False)))
        widths = set(map(len, values))
    else:
        widths = {
            n for (n,) in anchors.rows.select(F.length("anchor")).distinct().collect()
        }
    prefix = explode(_extract_prefixes("fragment", sorted(widths - {0}) or [1]))
    candidates = fragments.select(prefix.alias("anchor"), "movie_id")
    return keep_matching(candidates, anchors).distinct()
