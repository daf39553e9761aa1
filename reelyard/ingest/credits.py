"""Build the `people` and `movie_cast` tables from the credits of the selected movies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, substring, when

from reelyard.functions.evaluation import first_failed_check
from reelyard.functions.numbers import parse_int
from reelyard.operators.joins import mark_matches, skew_join
from reelyard.operators.lineage import Saved, checkpoint, save
from reelyard.operators.matching import prefiltered_join, keep_matching
from reelyard.operators.numbering import number_rows
from reelyard.schema import FIRST_BIRTH_YEAR, LAST_BIRTH_YEAR, MOVIE_CAST, PEOPLE
from reelyard.sources.feeds import CREDITS, NAMES, Feeds

# Maps each supported credit category in the feed to its catalogue role.
CATEGORY_TO_ROLE = {
    "actor": "actor",
    "actress": "actor",
    "self": "actor",
    "director": "director",
    "writer": "writer",
}


def _parse_credit_lines(feeds: Feeds) -> DataFrame:
    """Parse every line of the credit feed. `cast_role` is null for unsupported categories."""
    when_clauses = " ".join(
        f"WHEN '{category}' THEN '{role}'"
        for category, role in CATEGORY_TO_ROLE.items()
    )
    return feeds.parsed(CREDITS).selectExpr(
        "line_id",
        "well_formed",
        "tconst AS imdb_id",
        "nconst",
        f"CASE category {when_clauses} END AS cast_role",
    )


def get_distinct_credits(feeds: Feeds, titles: Saved) -> DataFrame:
    """Return the distinct (`movie_id`, `nconst`, `cast_role`) rows for the given titles."""
    credits = _parse_credit_lines(feeds).where("well_formed AND cast_role IS NOT NULL")
    matched_credits = prefiltered_join(
        credits, titles.only("imdb_id", "movie_id"), "imdb_id"
    )
    return matched_credits.select("movie_id", "nconst", "cast_role").distinct()


def build_people(feeds: Feeds, credits: DataFrame) -> DataFrame:
    """Build the `people` table, numbered in feed order. Invalid birth years are set to null."""
    credited_names = keep_matching(
        feeds.rows(NAMES), save(credits.select("nconst").distinct())
    )
    latest_names = (
        credited_names.groupBy("nconst")
        .agg(expr("max_by(struct(line_id, primary_name, birth_year), line_id) AS last"))
        .select("nconst", "last.*")
    )
    year = parse_int("birth_year")
    return number_rows(latest_names, ["line_id"], "person_id").rows.select(
        "person_id",
        col("nconst").alias("imdb_id"),
        substring("primary_name", 1, PEOPLE["full_name"].max_size).alias("full_name"),
        when(year.between(FIRST_BIRTH_YEAR, LAST_BIRTH_YEAR), year).alias("birth_year"),
    )


def build_people_tables(feeds: Feeds, titles: Saved) -> tuple[DataFrame, DataFrame]:
    """Build `people` and `movie_cast`. Credits with no match in the name feed are dropped."""
    credits = checkpoint(get_distinct_credits(feeds, titles))
    people = build_people(feeds, credits)
    cast = skew_join(
        credits, people.selectExpr("imdb_id AS nconst", "person_id"), "nconst"
    )
    return people, cast.select(*MOVIE_CAST.columns)


def get_drop_reasons(feeds: Feeds, titles: Saved) -> DataFrame:
    """Return the `outcome` of every credit feed line. Among duplicates, the first is `kept`."""
    credit_key = ["imdb_id", "nconst", "cast_role"]
    lines = mark_matches(
        _parse_credit_lines(feeds), titles.only("imdb_id").lookup, "has_title"
    )
    lines = checkpoint(
        mark_matches(lines, feeds.rows(NAMES)[["nconst"]].distinct(), "has_name")
    )
    valid_lines = lines.where("well_formed AND has_title AND has_name")
    first_occurrences = valid_lines.groupBy(*credit_key).agg(
        expr("min(line_id) AS first_line")
    )
    checks = {
        "malformed": "well_formed",
        "title_not_kept": "has_title",
        "other_category": "cast_role IS NOT NULL",
        "unknown_person": "has_name",
        "repeated": "line_id = first_line",
    }
    outcome = first_failed_check(checks, otherwise="kept").alias("outcome")
    return skew_join(lines, first_occurrences, credit_key, "left").select(
        "line_id", outcome
    )
