"""Detect license notices anywhere in a text, using only built-in Spark functions.

Each text is split into two-word shingles and scanned with small overlapping windows. A window's
MinHash LSH bands retrieve similar template windows, each of which votes for a start position of the
full template. Only these votes are shuffled. Texts with at least one vote are then read again, and
each candidate position is verified once with an exact count of the template's shingles.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    broadcast,
    coalesce,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    exists,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reelyard.functions.evaluation import evaluate_once
from reelyard.llm.columns import let
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import Saved, save
from reelyard.operators.matching import prefiltered_join

WINDOW = 4
STRIDE = 2
ROWS_PER_BAND = 2

# Any three consecutive template shingles (or all of a shorter template) fit in one text window,
# include its second shingle, and give it at least this Jaccard similarity to a template window.
WINDOW_SIMILARITY = 0.5

# Always broadcast an index up to this size, because the windows are expensive to shuffle.
SMALL_INDEX_BYTES = 16 << 20

# Allowance for inserted words, as a fraction of the template length.
SLACK = 0.25

_WORD = r"[\p{L}\p{N}]+"
_ESSENTIAL = r"\{([^{}]*)\}"
_SEEN = [f"seen_{n}" for n in range(WINDOW)]
_KNOWN = [f"known_{n}" for n in range(WINDOW)]


def get_required_bands(miss_rate: float) -> int:
    """Return the band count that limits false negatives to `miss_rate` at `WINDOW_SIMILARITY`."""
    return math.ceil(
        math.log(miss_rate) / math.log(1 - WINDOW_SIMILARITY**ROWS_PER_BAND)
    )


def find_notices(
    docs: DataFrame,
    templates: DataFrame,
    min_containment: float = 0.8,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Return one row per template match: `doc_id`, `license`, `word` and `containment`.

    Rows of `templates` need a `license` and a `text` of at least three words; others are ignored.
    Phrases in braces, such as a name and version, must match exactly. Case, punctuation and line
    breaks are ignored. `word` is the zero-based word position at which the template would start,
    and `containment` is the fraction of the template's distinct shingles found there. Among
    overlapping matches, the highest score (matched minus missing shingles) wins and ties are all
    kept. This avoids confusing a license with a subset of itself or a variant with an extra clause.

    Texts are never truncated. Rows with the same `doc_id` are treated as one document.
    """
    num_bands = get_required_bands(miss_rate)
    patterns = save(_build_template_patterns(templates, min_containment))
    texts = docs.select("doc_id", "text", xxhash64("text").alias("digest"))
    candidates = save(_find_candidate_positions(texts, patterns.rows, num_bands))
    regions = (
        prefiltered_join(texts, candidates, "digest")
        .select(
            "doc_id",
            "places",
            evaluate_once(_hash_shingles(F.col("text"))).alias("all"),
        )
        .selectExpr("doc_id", "all", "inline(places)")
        .withColumn("first", expr("greatest(word - slack, 0)"))
        .withColumn("region", expr("slice(all, first + 1, length + 2 * slack)"))
        .select("doc_id", "template", "word", "votes", "region")
    )
    verified = (
        skew_join(regions, _broadcast_if_small(patterns), "template")
        .withColumn("found", evaluate_once(array_intersect("pattern", "region")))
        .withColumn("containment", size("found") / F.col("shingles"))
        .where(F.col("containment") >= min_containment)
        .where(size(array_except("essential", "found")) == 0)
    )
    match_cols = (
        "doc_id license template shingles word length containment votes".split()
    )
    return _resolve_overlapping_matches(verified.select(*match_cols).distinct())


def scan_licenses(
    docs: DataFrame, templates: DataFrame, min_containment: float = 0.8
) -> DataFrame:
    """Return `doc_id`, sorted `licenses` and the maximum `containment` for each row of `docs`.

    Texts without a notice, including null or empty ones, get an empty list and a null containment.
    So does every text if there are no templates. Empty input returns an empty result.
    """
    licenses_by_doc = (
        find_notices(docs, templates, min_containment)
        .groupBy(struct("doc_id").alias("key"))
        .agg(
            sort_array(collect_set("license")).alias("licenses"),
            F.max("containment").alias("containment"),
        )
    )
    # Wrap the join key in a struct to make the join null-safe.
    return skew_join(
        docs.select(struct("doc_id").alias("key")), licenses_by_doc, "key", "left"
    ).selectExpr("key.doc_id", "coalesce(licenses, array()) AS licenses", "containment")


def _broadcast_if_small(index: Saved) -> DataFrame:
    return broadcast(index.rows) if index.bytes <= SMALL_INDEX_BYTES else index.lookup


def _extract_words(text: Column) -> Column:
    lowered = lower(coalesce(text.cast("string"), lit("")))
    return regexp_extract_all(lowered, lit(_WORD), 0)


def _hash_shingles(text: Column) -> Column:
    """Return the 64-bit hash of each word bigram, in order."""

    def hash_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return transform(next_words, lambda word, i: xxhash64(words[i], word))

    return let(_extract_words(text), hash_bigrams)


def _build_template_patterns(templates: DataFrame, min_containment: float) -> DataFrame:
    """Build each template's shingle `pattern` and the lower bounds that any match must satisfy.

    With up to `missing` shingles absent, a match still has `run` consecutive shingles and `intact`
    complete non-overlapping windows.
    """
    required_phrases = regexp_extract_all("text", lit(_ESSENTIAL), 1)
    return (
        templates.select(
            "license",
            flatten(transform(required_phrases, lambda x: _hash_shingles(x))).alias(
                "essential"
            ),
            evaluate_once(_hash_shingles(F.col("text"))).alias("pattern"),
        )
        .where("license IS NOT NULL AND size(pattern) >= 2")
        .distinct()
        .selectExpr(
            "*",
            "xxhash64(license, pattern, essential) AS template",
            "size(array_distinct(pattern)) AS shingles",
            "size(pattern) AS length",
            f"int(ceil(length * {SLACK})) + {STRIDE} AS slack",
            f"length - int(ceil(length * {min_containment})) AS missing",
            f"greatest(least(length DIV (missing + 1), {WINDOW - 1}), 2) AS run",
            f"length DIV {WINDOW} - missing AS intact",
        )
    )


def _explode_lsh_bands(
    windows: DataFrame, shingle_cols: list[str], num_bands_expr: str
) -> DataFrame:
    """Explode each window into one row per `band`, a hash of `ROWS_PER_BAND` MinHash values."""
    minhashes = (
        least(
            *(
                xxhash64(F.col("band_no") * ROWS_PER_BAND + row, col)
                for col in shingle_cols
            )
        )
        for row in range(ROWS_PER_BAND)
    )
    exploded = windows.withColumn(
        "band_no", expr(f"explode(sequence(1, {num_bands_expr}))")
    )
    return exploded.withColumn("band", xxhash64(*minhashes)).drop("band_no")


def _build_lsh_index(patterns: DataFrame, num_bands: int) -> Saved:
    """Index template windows by LSH band, padding short windows with their last shingle.

    A template with several intact windows has that many chances to match, so it needs only its
    non-overlapping windows, and fewer bands for the same miss rate.
    """
    offsets = (
        f"sequence(0, greatest(length - {WINDOW}, 0), IF(intact > 1, {WINDOW}, 1))"
    )
    windows = patterns.withColumn("offset", expr(f"explode({offsets})")).selectExpr(
        *("template", "offset", "length", "slack", "run", "intact"),
        *(
            f"pattern[least(offset + {n}, length - 1)] AS {name}"
            for n, name in enumerate(_KNOWN)
        ),
    )
    num_bands_expr = f"int(ceil({num_bands} / greatest(intact, 1)))"
    return save(_explode_lsh_bands(windows, _KNOWN, num_bands_expr).drop("intact"))


def _extract_windows(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the text windows (`start` and `_SEEN`) whose second shingle is in any template."""
    template_shingles = save(
        patterns.select(explode("pattern").alias(_SEEN[1])).distinct()
    )
    positions = (f"least(start + {n}, size(words) - 2)" for n in range(WINDOW))
    windows = (
        texts.select(
            "digest", evaluate_once(_extract_words(F.col("text"))).alias("words")
        )
        .where("size(words) > 2")
        .withColumn("start", expr(f"explode(sequence(0, size(words) - 3, {STRIDE}))"))
        .selectExpr(
            "digest",
            "start",
            *(
                f"xxhash64(words[{p}], words[{p} + 1]) AS {name}"
                for p, name in zip(positions, _SEEN)
            ),
        )
    )
    return skew_join(windows, _broadcast_if_small(template_shingles), _SEEN[1])


def _find_candidate_positions(
    texts: DataFrame, patterns: DataFrame, num_bands: int
) -> DataFrame:
    """Return candidate template `places` per text `digest`, keeping the top-voted of nearby ones."""
    overlap_expr = " + ".join(f"int({col} IN ({', '.join(_SEEN)}))" for col in _KNOWN)
    when_clauses = " ".join(f"WHEN {name} THEN {n}" for n, name in enumerate(_KNOWN))
    windows = _explode_lsh_bands(
        _extract_windows(texts, patterns), _SEEN, str(num_bands)
    )
    return (
        skew_join(
            windows, _broadcast_if_small(_build_lsh_index(patterns, num_bands)), "band"
        )
        .withColumn(
            "word", expr(f"start + 1 - offset - CASE {_SEEN[1]} {when_clauses} END")
        )
        .where(f"word IS NOT NULL AND {overlap_expr} >= run")
        .groupBy("digest", "template", "length", "slack", "word")
        .agg(count("*").alias("votes"))
        .repartition("digest")
        .groupBy("digest", "template", "length", "slack", expr("word DIV slack"))
        .agg(expr("max(struct(votes, word)) AS best"))
        .groupBy("digest")
        .agg(expr("collect_list(struct(template, length, slack, best.*)) AS places"))
    )


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate nearby matches of a template by votes, then resolve overlaps by score.

    Different licenses with tied scores are all kept.
    """

    def is_duplicate(better: Column, match: Column) -> Column:
        is_near = F.abs(better["word"] - match["word"]) <= match["length"]
        return is_near & (better["template"] == match["template"])

    def dominates(better: Column, match: Column) -> Column:
        overlap = least(better["end"], match["end"]) - greatest(
            better["word"], match["word"]
        )
        is_tie = (better["merit"] == match["merit"]) & (
            better["license"] != match["license"]
        )
        return (2 * overlap > least(better["length"], match["length"])) & ~is_tie

    doc_window = Window.partitionBy("doc_id").orderBy("word", "template", "containment")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    score = expr("struct(round(shingles * (2 * containment - 1)) AS net, containment)")
    match = struct("license", "template", "word", "end", "length", "votes", "merit")
    deduplicated = _suppress_dominated_matches(F.col("matches"), "votes", is_duplicate)
    return (
        matches.withColumns({"end": expr("word + length"), "merit": score})
        .withColumn("opens", F.col("word") > prev_max_end)
        .withColumn("passage", count_if("opens").over(doc_window))
        .groupBy("doc_id", "passage")
        .agg(collect_list(match).alias("matches"))
        .select(
            "doc_id",
            inline(_suppress_dominated_matches(deduplicated, "merit", dominates)),
        )
        .selectExpr(
            "doc_id", "license", "greatest(word, 0) AS word", "merit.containment"
        )
    )


def _suppress_dominated_matches(
    matches: Column, rank_field: str, dominates: Callable[[Column, Column], Column]
) -> Column:
    """Apply greedy non-maximum suppression to matches in descending `rank_field` order."""

    def append_if_undominated(acc: Column, x: Column) -> Column:
        is_dominated = exists(acc, lambda better: dominates(better, x["match"]))
        return when(is_dominated, acc).otherwise(concat(acc, array(x["match"])))

    ranked = transform(matches, lambda x: struct(x[rank_field], x.alias("match")))
    return aggregate(
        sort_array(ranked, asc=False), F.slice(matches, 1, 0), append_if_undominated
    )
