"""Test that models beat their baselines on held-out data and handle cold-start users."""

from collections import defaultdict
from datetime import datetime
from math import dist, sqrt
from statistics import fmean

import pytest

from reelyard import Store
from reelyard.audience.sql import CURRENT_SCORES_CTE
from reelyard.learning import jobs
from tests.support import NOON, bag, movie, run_sql, user, write_tables

LATER = datetime(2025, 11, 1)


@pytest.fixture
def source(sample_data):
    return str(sample_data / "sf0.01")


def test_predicted_scores_beat_training_mean_baseline(spark, source, target):
    scores = run_sql(
        source, f"WITH {CURRENT_SCORES_CTE} FROM current_scores"
    ).fetchall()
    train_mean = fmean(row[2] for row in scores if row[3] < jobs.DEFAULT_CUTOFF)
    predictions = jobs.predict_scores(spark, source, target).collect()
    held_out = bag(row[:3] for row in scores if row[3] >= jobs.DEFAULT_CUTOFF)
    assert bag(row[:3] for row in predictions) == held_out
    errors = {
        "model_rmse": sqrt(
            fmean((row.score - row.predicted_score) ** 2 for row in predictions)
        ),
        "baseline_rmse": sqrt(
            fmean((row.score - train_mean) ** 2 for row in predictions)
        ),
    }
    assert errors["model_rmse"] < 0.8 * errors["baseline_rmse"]
    assert Store(spark, target).latest().state["score_errors"] == pytest.approx(errors)


def test_held_out_scores_do_not_leak_into_training(spark, tmp_path):
    ratings = [(1, 1, 4, NOON), (2, 2, 4, NOON), (1, 2, 10, LATER), (3, 3, 1, LATER)]
    predictions_df = jobs.predict_scores(spark, write_tables(tmp_path, ratings=ratings))
    assert bag(predictions_df) == bag([(1, 2, 10, 4.0), (3, 3, 1, 4.0)])


def test_recommendations_are_unwatched_and_beat_popularity_baseline(
    spark, source, target
):
    watched = defaultdict(set)
    held_out = set()
    viewer_counts = defaultdict(int)
    viewings_sql = """SELECT DISTINCT user_id, movie_id, watched_at < '2025-10-01', upper(status)
                  FROM watch_history JOIN movies USING (movie_id) JOIN users USING (user_id)"""
    for user_id, movie_id, is_train, status in run_sql(source, viewings_sql).fetchall():
        if not is_train:
            held_out.add((user_id, movie_id))
            continue
        watched[user_id].add(movie_id)
        if status == "AVAILABLE":
            viewer_counts[movie_id] += 1
    popular = sorted(viewer_counts, key=lambda m: (-viewer_counts[m], m))
    baseline = {
        (u, m)
        for u in watched
        for m in [m for m in popular if m not in watched[u]][:10]
    }

    recs_by_user = defaultdict(list)
    for row in sorted(jobs.recommend_movies(spark, source, target).collect()):
        recs_by_user[row.user_id].append(row)
    assert recs_by_user.keys() == watched.keys()
    for user_id, rows in recs_by_user.items():
        assert [row.rank_no for row in rows] == list(range(1, 11))
        assert (
            len(
                {row.movie_id for row in rows}
                & (viewer_counts.keys() - watched[user_id])
            )
            == 10
        )
        assert rows == sorted(rows, key=lambda row: -row.strength)
    recommended = {
        (row.user_id, row.movie_id) for rows in recs_by_user.values() for row in rows
    }
    hits = {"model": len(recommended & held_out), "baseline": len(baseline & held_out)}
    assert hits["model"] > 1.3 * hits["baseline"]
    assert Store(spark, target).latest().state["recommendation_hits"] == hits


def test_recommends_remaining_movies_when_few_are_unwatched(spark, tmp_path):
    user_movie_pairs = [(1, m) for m in range(38)] + [(2, m) for m in range(41)]
    source = write_tables(
        tmp_path,
        users=map(user, (1, 2, 3)),
        movies=[*map(movie, range(40)), movie(40, status="archived"), movie(41)],
        watch_history=[
            (n, u, m, NOON, None) for n, (u, m) in enumerate(user_movie_pairs)
        ],
    )
    recommendations_df = jobs.recommend_movies(spark, source).drop("strength")
    assert bag(recommendations_df) == bag([(1, 1, 38), (1, 2, 39)])


def test_segments_reduce_within_cluster_variance(spark, source, target):
    counts_by_user = defaultdict(dict)
    genre_counts_sql = """SELECT user_id, genre_id, count(DISTINCT movie_id) FROM watch_history
                   JOIN movie_genres USING (movie_id) JOIN genres USING (genre_id) GROUP BY 1, 2"""
    for user_id, genre_id, count in run_sql(source, genre_counts_sql).fetchall():
        counts_by_user[user_id][genre_id] = count
    genres = sorted({genre for counts in counts_by_user.values() for genre in counts})

    def compute_inertia(profiles):
        centroid = [fmean(axis) for axis in zip(*profiles)]
        return sum(dist(profile, centroid) ** 2 for profile in profiles)

    segments = defaultdict(list)
    for user_id, top_genre, segment in jobs.taste_segments(
        spark, source, target
    ).collect():
        counts = counts_by_user.pop(user_id)
        assert top_genre == max(sorted(counts), key=counts.get)
        segments[segment].append(
            [counts.get(genre, 0) / sum(counts.values()) for genre in genres]
        )
    assert not counts_by_user and segments.keys() == set(range(1, 9))
    assert sum(map(compute_inertia, segments.values())) < 0.55 * compute_inertia(
        sum(segments.values(), [])
    )
    sizes_df = (
        Store(spark, target)
        .latest()["taste_segments"]
        .select("segment_no", "segment_size")
    )
    assert dict(sizes_df.collect()) == {
        segment_no: len(profiles) for segment_no, profiles in segments.items()
    }


def test_segmentation_handles_fewer_profiles_than_segments_and_many_genres(
    spark, tmp_path
):
    source = write_tables(
        tmp_path,
        genres=[(1, "a"), (2**40, "b"), *((n, f"g{n}") for n in range(100, 5100))],
        movie_genres=[(1, 1), (2, 2**40), (3, 77), *((2, n) for n in range(100, 5100))],
        watch_history=[(u, u, m, NOON, 1) for u, m in [(1, 1), (2, 1), (3, 2), (4, 3)]],
    )
    segments = {
        row.user_id: row.segment_no
        for row in jobs.taste_segments(spark, source).collect()
    }
    assert segments.keys() == {1, 2, 3} and segments[1] == segments[2] != segments[3]
