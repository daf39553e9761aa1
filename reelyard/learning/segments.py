"""Segments of viewers with a like mix of genres. Profiles are sparse, so genres may be many."""

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, lit, map_from_arrays, to_json
from pyspark.sql.types import StructType

from reelyard.facts import get_genre_links
from reelyard.operators.joins import skew_join
from reelyard.operators.numbering import number_rows


def build_genre_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each viewer's `top_genre_id`, and the genres' shares of their distinct movies.

    The shares are given as `profile`, a map from genre id, and as the vector `features`.
    """
    axes = number_rows(
        tables["genres"].select("genre_id"), ["genre_id"], "axis", start=0
    )
    watched = tables["watch_history"].select("user_id", "movie_id").distinct()
    return (
        skew_join(
            watched,
            skew_join(get_genre_links(tables), axes.lookup, "genre_id"),
            "movie_id",
        )
        .groupBy("user_id", "genre_id", "axis")
        .agg(expr("count(*) AS movies"))
        .groupBy("user_id")
        .agg(
            expr("sort_array(collect_list(struct(axis, genre_id, movies))) AS entries"),
            expr("sum(movies) AS total"),
            expr("min(struct(-movies, genre_id)).genre_id AS top_genre_id"),
        )
        .withColumn("shares", expr("transform(entries, each -> each.movies / total)"))
        .select(
            "user_id",
            "top_genre_id",
            map_from_arrays("entries.genre_id", "shares").alias("profile"),
            _sparse_vector(axes.count, "entries.axis", "shares").alias("features"),
        )
    )


def assign_segments(profiles: DataFrame, segments: int, seed: int) -> DataFrame:
    """Add each saved profile's `segment_no` from 1, by k-means."""
    if profiles.isEmpty():
        return profiles.withColumn("segment_no", lit(1))
    # The block solver fails when there are fewer distinct profiles than segments.
    model = KMeans(k=segments, seed=seed, initSteps=5, tol=1e-3, solver="row").fit(
        profiles
    )
    return model.transform(profiles).selectExpr(
        *profiles.columns, "prediction + 1 AS segment_no"
    )


def describe_segments(assigned: DataFrame) -> DataFrame:
    """Each segment's size and its `mean_profile`, a map from genre id to a share above 0."""
    sizes = assigned.groupBy("segment_no").agg(expr("count(*) AS segment_size"))
    means = "map_from_entries(sort_array(collect_list(struct(genre_id, total / segment_size))))"
    return (
        assigned.selectExpr("segment_no", "explode(profile) AS (genre_id, share)")
        .groupBy("segment_no", "genre_id")
        .agg(expr("sum(share) AS total"))
        .join(sizes, "segment_no")
        .groupBy("segment_no", "segment_size")
        .agg(expr(f"{means} AS mean_profile"))
    )


def _sparse_vector(size: int, indices: str, values: str) -> Column:
    """No built-in function makes a sparse vector, but the JSON reader takes its stored form."""
    stored = (
        f"struct(0 AS type, {size} AS size, {indices} AS indices, {values} AS values)"
    )
    text = to_json(expr(f"struct({stored} AS vector)"))
    return from_json(text, StructType().add("vector", VectorUDT()))["vector"]
