"""Jaccard similarity between movies (by fans) and between users (by watch history)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelyard.facts import IS_LIKED
from reelyard.operators.closest import rank_similar_pairs
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import checkpoint, save
from reelyard.operators.neighbours import generate_neighbour_candidates
from reelyard.operators.pairs import HOT_GROUP_SIZE
from reelyard.operators.similarity import find_similar_sets


def find_similar_movies(
    ratings: DataFrame,
    movies: DataFrame,
    keep: int,
    min_fans: int,
    crowd: int = HOT_GROUP_SIZE,
) -> DataFrame:
    """Return each movie's `keep` nearest neighbours among those sharing at least `min_fans` fans.

    Similarity is the exact Jaccard index of the two movies' sets of fans.
    """
    likes = skew_join(ratings.where(IS_LIKED), movies, "movie_id", "left_semi")
    fans = checkpoint(
        likes.selectExpr("movie_id AS item", "user_id AS group").distinct()
    )
    fan_counts = save(
        fans.groupBy("item").agg(expr("count(*) AS size")).where(f"size >= {min_fans}")
    )
    fans = skew_join(fans, fan_counts.lookup, "item", "left_semi")
    candidates = generate_neighbour_candidates(fans, fan_counts, min_fans, keep, crowd)
    return rank_similar_pairs(candidates, fan_counts, keep).selectExpr(
        "item_a AS movie_id",
        "rank_no",
        "item_b AS similar_movie_id",
        "shared AS shared_fans",
        "shared / either AS similarity",
    )


def find_similar_viewers(
    watch_history: DataFrame,
    min_similarity: float,
    min_movies: int,
    crowd: int = HOT_GROUP_SIZE,
) -> DataFrame:
    """Return user pairs whose watched movies have a Jaccard index of at least `min_similarity`.

    There are no false positives. False negatives are possible, but never for identical histories.
    """
    watched = watch_history.selectExpr("user_id AS item", "movie_id AS group")
    return find_similar_sets(watched, min_similarity, min_movies, crowd).selectExpr(
        "item_a AS user_a",
        "item_b AS user_b",
        "shared AS shared_movies",
        "shared / either AS similarity",
    )
