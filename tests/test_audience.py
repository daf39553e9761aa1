"""Test skew handling in audience jobs and compare approximate results with exact ones."""

from bisect import bisect_left, bisect_right
from random import Random

import pytest

from reelyard import open_tables
from reelyard.audience import friends, jobs, similarity, sql
from reelyard.operators.lineage import save
from reelyard.operators.neighbours import generate_neighbour_candidates
from tests.support import (
    NOON,
    assert_matches_sql,
    bag,
    movie,
    run_sql,
    traffic,
    user,
    write_tables,
)


def test_recommendations_are_exact_when_friends_like_many_movies(spark, tmp_path):
    rng = Random(5)
    likes = [
        (u, m) for u in range(25) for m in rng.sample(range(90), 80 if u < 3 else 4)
    ]
    watched = [(u, m) for u in range(25) for m in rng.sample(range(90), 3 * u)]
    friend_pairs = {(u, rng.randrange(3)) for u in range(25)} | {
        (u, u - 7) for u in range(7, 16)
    }
    source = write_tables(
        tmp_path,
        users=map(user, range(25)),
        movies=map(movie, range(90)),
        friendships=[(a, b, "accepted", NOON) for a, b in friend_pairs],
        ratings=[(u, m, rng.randint(7, 10), NOON) for u, m in likes],
        watch_history=[(n, u, m, NOON, 1) for n, (u, m) in enumerate(watched)],
    )
    recommendations_df = friends.recommend_movies(
        open_tables(spark, source), keep=5, long_list=10
    )
    assert_matches_sql(recommendations_df, source, sql.FRIENDS_MOVIE_PICKS_SQL)


@pytest.fixture(scope="module")
def households(tmp_path_factory):
    """Write watch histories for pairs of users who share 9 to 16 of their 16 movies.

    Two of those movies are common to all users. One history has two extra duplicates, and two
    histories are too short to be compared.
    """
    rng, histories = Random(7), []
    for pair_index in range(64):
        movie_pool = [0, 1, *rng.sample(range(2, 400), 30)]
        overlap = 9 + pair_index % 8
        histories += [
            movie_pool[:16],
            movie_pool[:overlap] + movie_pool[16 : 32 - overlap],
        ]
    histories += [[0, 1, 2]] * 2 + [histories[12]] * 2
    rows = [(u, m) for u, movie_ids in enumerate(histories) for m in movie_ids * 2]
    viewings = [(n, u, m, NOON, None) for n, (u, m) in enumerate(rows)]
    return write_tables(tmp_path_factory.mktemp("households"), watch_history=viewings)


def test_similar_viewers_have_full_recall_with_rare_movies(spark, households):
    result_df = jobs.approx_similar_viewers(spark, households)
    assert_matches_sql(result_df, households, sql.EXACT_SIMILAR_VIEWERS_SQL)


def test_similar_viewers_have_high_recall_with_only_popular_movies(spark, households):
    viewings_df = open_tables(spark, households)["watch_history"]
    actual = bag(similarity.find_similar_viewers(viewings_df, 0.6, 10, crowd=1))
    exact = bag(run_sql(households, sql.EXACT_SIMILAR_VIEWERS_SQL).fetchall())
    assert len(exact) == 40 + 5
    assert not actual - exact
    assert len(exact - actual) <= 4
    assert all(pair[-1] < 1 for pair in exact - actual)


def test_similar_viewers_are_independent_of_hot_key_threshold(spark, households):
    viewings_df = open_tables(spark, households)["watch_history"]
    low_df, high_df = (
        similarity.find_similar_viewers(viewings_df, 0.4, 10, threshold)
        for threshold in (2, 256)
    )
    assert bag(low_df) == bag(high_df)


def test_viewers_sharing_only_popular_movies_are_not_paired(spark, tmp_path):
    histories = [[*range(7), *range(10 * u, 10 * u + 3)] for u in range(1, 1501)]
    histories.append([*histories[0], 7])
    rows = [(u, m) for u, movie_ids in enumerate(histories) for m in movie_ids]
    viewings = [(n, u, m, NOON, None) for n, (u, m) in enumerate(rows)]
    source = write_tables(tmp_path, watch_history=viewings)
    with traffic(spark) as metrics:
        assert bag(jobs.approx_similar_viewers(spark, source)) == bag(
            [(0, 1500, 10, 10 / 11)]
        )
    assert metrics["shuffled_rows"] < 10 * len(rows)


@pytest.mark.parametrize("partners", [0, 2])
def test_similar_viewers_fall_back_to_signatures_for_common_movies(
    spark, households, monkeypatch, partners
):
    monkeypatch.setattr("reelyard.operators.similarity.MOST_PARTNERS", partners)
    actual = bag(jobs.approx_similar_viewers(spark, households))
    exact = bag(run_sql(households, sql.EXACT_SIMILAR_VIEWERS_SQL).fetchall())
    assert not actual - exact
    assert len(exact - actual) <= 4
    assert all(pair[-1] < 1 for pair in exact - actual)


def test_similar_movies_are_exact_with_many_heavy_users(spark, tmp_path):
    rng = Random(9)
    likes = [
        (u, m) for u in range(60) for m in rng.sample(range(120), 95 if u < 5 else 12)
    ]
    ratings = [(u, m, 9, NOON) for u, m in likes]
    source = write_tables(tmp_path, movies=map(movie, range(120)), ratings=ratings)
    tables = open_tables(spark, source)
    result_df = similarity.find_similar_movies(
        tables["ratings"], tables["movies"], 10, 3, crowd=20
    )
    assert_matches_sql(result_df, source, sql.SIMILAR_MOVIES_SQL)


def test_candidates_per_movie_are_bounded_when_three_users_like_every_movie(spark):
    members_df = spark.range(50_000).selectExpr(
        "id AS item", "explode(array(1, 2, 3)) AS group"
    )
    sizes = save(spark.range(50_000).selectExpr("id AS item", "3L AS size"))
    candidates_df = generate_neighbour_candidates(
        members_df, sizes, at_least=3, keep=10
    )
    assert bag(candidates_df.groupBy("item_b", "shared").count()) == bag(
        (n, 3, 49_999) for n in range(11)
    )


def test_quantiles_preserve_durations_beyond_double_precision(spark, tmp_path):
    large = 2**53 + 1
    durations = [
        (1, large),
        (2, 5),
        (2, 6),
        *((2, large + 2 * n) for n in range(7)),
        (2, 2**63 - 1),
    ]
    viewings = [
        (n, 1, movie_id, NOON, value) for n, (movie_id, value) in enumerate(durations)
    ]
    result_df = jobs.approx_watch_time_quantiles(
        spark, write_tables(tmp_path, watch_history=viewings)
    )
    assert bag(result_df) == bag(
        [(1, 1, large, large, large), (2, 10, 5, large + 4, large + 12)]
    )


def test_genre_viewers_are_estimated_within_five_percent(spark, sample_data):
    source = str(sample_data / "sf0.01")
    exact = {
        row[:2]: row[2:]
        for row in run_sql(source, sql.EXACT_GENRE_VIEWERS_SQL).fetchall()
    }
    estimated = {
        row[:2]: row[2:] for row in jobs.approx_genre_viewers(spark, source).collect()
    }
    assert estimated.keys() == exact.keys()
    for key, (viewing_count, viewer_count) in exact.items():
        assert estimated[key] == (
            viewing_count,
            pytest.approx(viewer_count, rel=0.05, abs=2),
        )


def test_quantiles_are_observed_values_within_rank_error(spark, sample_data):
    source = str(sample_data / "sf0.01")
    exact = dict(run_sql(source, sql.EXACT_WATCH_TIMES_SQL).fetchall())
    estimated = jobs.approx_watch_time_quantiles(spark, source).collect()
    assert {row.movie_id: row.viewing_count for row in estimated} == {
        movie_id: len(durations) for movie_id, durations in exact.items()
    }
    for movie_id, count, *estimates in estimated:
        for quantile, value in zip((0.1, 0.5, 0.9), estimates):
            low_rank = bisect_left(exact[movie_id], value)
            high_rank = bisect_right(exact[movie_id], value)
            assert low_rank < high_rank
            assert (
                low_rank / count <= quantile + 0.01
                and high_rank / count >= quantile - 0.01
            )
