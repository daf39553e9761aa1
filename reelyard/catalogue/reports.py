"""Reports by genre and by person. Duplicate genre links and credits are counted once."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from reelyard.catalogue.views import get_available_movies
from reelyard.facts import current_scores, get_genre_links
from reelyard.functions.numbers import exact_ratio
from reelyard.operators.joins import join_aggregates, skew_join
from reelyard.operators.lineage import checkpoint
from reelyard.operators.pairs import count_cooccurrences_between
from reelyard.operators.windows import top_per_group
from reelyard.schema import CAST_ROLES


def _aggregate_scores(ratings: DataFrame) -> DataFrame:
    return (
        current_scores(ratings)
        .groupBy("movie_id")
        .agg(F.expr("count(*) AS score_count"), F.expr("sum(score) AS score_sum"))
    )


def summarise_genre_decades(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate movies and current scores by genre and decade, with genre totals labelled `all`."""
    decade_expr = "CAST(release_year - pmod(release_year, 10L) AS STRING)"
    movies = join_aggregates(
        tables["movies"].selectExpr(
            "movie_id", f"coalesce({decade_expr}, 'unknown') AS decade"
        ),
        "movie_id",
        _aggregate_scores(tables["ratings"]),
        zero=["score_count", "score_sum"],
    )
    sum_aggs = [
        F.sum(column).alias(column)
        for column in ("movie_count", "score_count", "score_sum")
    ]
    # Derive totals from the decade aggregates; a rollup would double the rows before aggregating.
    return (
        get_genre_links(tables)
        .join(movies, "movie_id")
        .withColumn("movie_count", lit(1))
        .groupBy("genre_id", "decade")
        .agg(*sum_aggs)
        .withColumn("decade_label", F.expr("explode(array(decade, 'all'))"))
        .groupBy("genre_id", "decade_label")
        .agg(*sum_aggs)
        .join(tables["genres"], "genre_id")
        .selectExpr(
            "genre_id",
            "name AS genre_name",
            "decade_label",
            "movie_count",
            "score_count",
            "try_divide(score_sum, score_count) AS avg_score",
        )
    )


def rank_top_movies_per_genre(
    tables: Mapping[str, DataFrame], top_n: int, min_scores: int
) -> DataFrame:
    """Return the `top_n` available movies per genre by mean current score, then score count."""
    movie_scores = _aggregate_scores(tables["ratings"]).where(
        f"score_count >= {min_scores}"
    )
    candidates = (
        get_available_movies(tables)
        .join(movie_scores, "movie_id")
        .withColumn("exact_mean", exact_ratio("score_sum", "score_count"))
        .join(get_genre_links(tables), "movie_id")
    )
    order_by = [desc("exact_mean"), desc("score_count"), "movie_id"]
    return top_per_group(candidates, ["genre_id"], order_by, top_n).selectExpr(
        "genre_id",
        "rank_no",
        "movie_id",
        "title",
        "score_count",
        "score_sum / score_count AS avg_score",
    )


def build_filmographies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each person's total and per-role movie counts, and first and last release years."""
    role_flags = (
        tables["movie_cast"]
        .where(f"cast_role IN {CAST_ROLES}")
        .groupBy("person_id", "movie_id")
        .agg(
            *(
                F.expr(f"max(CAST(cast_role = '{role}' AS INT)) AS {role}")
                for role in CAST_ROLES
            )
        )
    )
    count_exprs = {
        "movie_count": "count(*)",
        "acted": "sum(actor)",
        "directed": "sum(director)",
        "written": "sum(writer)",
        "multi_role_movies": "count_if(actor + director + writer > 1)",
    }
    year_exprs = {"first_year": "min(release_year)", "last_year": "max(release_year)"}
    career_stats = (
        skew_join(role_flags, tables["movies"], "movie_id")
        .groupBy("person_id")
        .agg(
            *(
                F.expr(f"{expr} AS {alias}")
                for alias, expr in (count_exprs | year_exprs).items()
            )
        )
    )
    people = tables["people"].select("person_id", "full_name")
    return join_aggregates(people, "person_id", career_stats, zero=list(count_exprs))


def find_director_actor_pairs(
    tables: Mapping[str, DataFrame], min_movies: int
) -> DataFrame:
    """Find director-actor pairs with at least `min_movies` movies in common."""
    people = tables["people"].select("person_id", "full_name")
    credits = tables["movie_cast"].where("cast_role IN ('director', 'actor')")
    credits = skew_join(credits, tables["movies"], "movie_id", "left_semi")
    credits = checkpoint(
        skew_join(credits, people, "person_id", "left_semi").distinct()
    )
    directors, actors = (
        credits.where(f"cast_role = '{role}'").selectExpr(
            "person_id AS item", "movie_id AS group"
        )
        for role in ("director", "actor")
    )
    pairs = count_cooccurrences_between(directors, actors, min_movies)
    pairs = pairs.toDF("director_id", "actor_id", "movie_count")
    for role in ("director", "actor"):
        pairs = skew_join(
            pairs, people.toDF(f"{role}_id", f"{role}_name"), f"{role}_id"
        )
    return pairs.select(
        "director_id", "actor_id", "director_name", "actor_name", "movie_count"
    )
