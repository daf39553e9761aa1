"""Movie recommendations based on community detection.

Users are clustered into communities that watch the same movies by optimizing bipartite modularity
(Barber, Physical Review E 2007), then recommended their community's most popular movies. No user is
scored against the whole catalogue, so the cost scales only with the number of views.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, desc, expr, lit

from reelyard.facts import AVAILABLE
from reelyard.functions.times import timestamp_ntz_literal
from reelyard.operators.frames import literal_frame, union_all
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import Saved, checkpoint, save
from reelyard.operators.numbering import add_group_row_numbers
from reelyard.operators.shortlists import join_top_entries
from reelyard.operators.windows import top_per_group

NUM_COMMUNITIES = 16
REASSIGNMENT_ITERATIONS = 2

# Smoothing prior: each community is scored as if it had this many additional average members.
AVERAGE_MEMBERS = 10

# Id of the global popularity ranking, used as a fallback when a community's ranking is too short.
_GLOBAL_COMMUNITY_ID = -1


def split_views_by_cutoff(
    tables: Mapping[str, DataFrame], cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct (user, movie) pairs watched before `cutoff`, and those at or after it.

    Views of unknown users or movies are dropped.
    """
    is_train = col("watched_at") < timestamp_ntz_literal(cutoff)
    pairs = (
        tables["watch_history"]
        .groupBy("user_id", "movie_id")
        .agg(bool_or(is_train).alias("early"), bool_or(~is_train).alias("late"))
    )
    pairs = skew_join(pairs, tables["users"], "user_id", "left_semi")
    pairs = checkpoint(skew_join(pairs, tables["movies"], "movie_id", "left_semi"))
    before, after = (
        pairs.where(flag).select("user_id", "movie_id") for flag in ("early", "late")
    )
    return before, after


@dataclass(frozen=True)
class Recommender:
    """A model of training views (`seen`), user communities (`members`) and rankings (`lists`)."""

    seen: DataFrame
    members: DataFrame
    lists: Saved

    @classmethod
    def fit(cls, seen: DataFrame, movies: DataFrame) -> "Recommender":
        """Fit the model on materialized, distinct (`user_id`, `movie_id`) pairs."""
        members = _init_communities(seen)
        for _ in range(REASSIGNMENT_ITERATIONS):
            members = _reassign_communities(seen, members)
        return cls(
            seen,
            members.rows,
            _rank_movies_by_community(seen, members, movies.where(AVAILABLE)),
        )

    def recommend(self, k: int) -> DataFrame:
        """Return each user's top `k` unseen movies, with `rank_no` and `strength`."""
        lengths = self.lists.lookup.where("place = 1").select("community", "length")
        has_enough = f"watched + {k} <= length"
        communities = expr(
            f"explode(IF({has_enough}, array(community), array(community, {_GLOBAL_COMMUNITY_ID})))"
        )
        users = self.members.join(lengths, "community", "left")
        return self._best_unseen(users.withColumn("community", communities), k)

    def most_watched(self, k: int) -> DataFrame:
        """Return the baseline: each user's top `k` unseen movies by global popularity."""
        return self._best_unseen(
            self.members.withColumn("community", lit(_GLOBAL_COMMUNITY_ID)), k
        )

    def _best_unseen(self, users: DataFrame, k: int) -> DataFrame:
        users = users.selectExpr("user_id", "community", f"watched + {k} AS depth")
        candidates = (
            union_all(
                [join_top_entries(users, self.lists.lookup, "community"), self.seen]
            )
            .groupBy("user_id", "movie_id")
            .agg(
                expr("max(strength) AS strength"),
                expr("bool_or(strength IS NULL) AS seen"),
            )
            .where("NOT seen")
        )
        top_k = top_per_group(
            candidates, ["user_id"], [desc("strength"), "movie_id"], k
        )
        return top_k.select("user_id", "rank_no", "movie_id", "strength")


def count_hits(recommended: DataFrame, watched_later: DataFrame) -> int:
    """Count the recommendations that users later watched."""
    return recommended.join(watched_later, ["user_id", "movie_id"], "left_semi").count()


def _init_communities(seen: DataFrame) -> Saved:
    """Seed communities with the top movies. Assign each user to the least popular seed they saw."""
    top_movies = (
        seen.groupBy("movie_id")
        .count()
        .orderBy(desc("count"), "movie_id")
        .take(NUM_COMMUNITIES)
    )
    seeds = [
        (row["movie_id"], community_id) for community_id, row in enumerate(top_movies)
    ]
    seeds = literal_frame(seen.sparkSession, seeds, "movie_id bigint, community int")
    return save(
        seen.join(seeds, "movie_id", "left")
        .groupBy("user_id")
        .agg(
            expr("coalesce(max(community), 0) AS community"),
            expr("count(*) AS watched"),
        )
    )


def _reassign_communities(seen: DataFrame, members: Saved) -> Saved:
    """Move each user to the community most overrepresented among the viewers of their movies."""
    community_ids = range(NUM_COMMUNITIES)
    member_views = skew_join(seen, members.lookup, "user_id")
    viewer_counts = save(
        member_views.groupBy("movie_id").agg(
            expr("count(*) AS viewers"),
            *(expr(f"count_if(community = {n}) AS from_{n}") for n in community_ids),
        ),
        **{
            f"size_{n}": f"coalesce(sum(from_{n}) / sum(viewers), 0)"
            for n in community_ids
        },
    )
    # Exclude the user's own view, or no user would ever change community. Summing integer
    # millionths makes the result independent of row order.
    gain_exprs = ", ".join(
        f"struct(sum((from_{n} - IF(community = {n}, 1, 0)) * 1000000 DIV viewers) / 1000000"
        f" - count(*) * {viewer_counts.metrics[f'size_{n}']}D AS pull, {n} AS community)"
        for n in community_ids
    )
    return save(
        skew_join(member_views, viewer_counts.lookup, "movie_id")
        .groupBy("user_id")
        .agg(
            expr(f"greatest({gain_exprs}).community AS community"),
            expr("count(*) AS watched"),
        )
    )


def _rank_movies_by_community(
    seen: DataFrame, members: Saved, available: DataFrame
) -> Saved:
    """Rank available movies by descending `strength` as `place`, per community and globally."""
    counts = (
        skew_join(seen, members.lookup, "user_id")
        .groupBy("movie_id", "community")
        .count()
    )
    prior_expr = f"count(*) * {AVERAGE_MEMBERS} / {max(members.count, 1)} AS prior"
    priors = (
        seen.groupBy("movie_id")
        .agg(expr(prior_expr))
        .join(available, "movie_id", "left_semi")
    )
    scores = union_all(
        [
            counts.join(priors, "movie_id"),
            priors.withColumn("community", lit(_GLOBAL_COMMUNITY_ID)),
        ]
    ).selectExpr("community", "movie_id", "coalesce(count, 0) + prior AS strength")
    return add_group_row_numbers(scores, "community", [desc("strength"), "movie_id"])
