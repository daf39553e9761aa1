"""Tests for synthetic data integrity, distributions and determinism across partitionings."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from math import sqrt

import pytest

from reelyard import open_tables
from reelyard.functions.times import DEFAULT_NOW
from reelyard.quality.report import require_integrity
from reelyard.synthetic import generator, jobs
from tests.support import (
    NO_COALESCE_OR_BROADCAST_CONF,
    bag,
    movie,
    settings,
    user,
    write_tables,
)

NUM_ROWS = 6000
USER_IDS = [7 * n - 50 for n in range(200)]
MOVIE_IDS = [2**35 + 3 * n for n in range(2000)]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    movies = [
        movie(movie_id, runtime_min=[1, 90, None][movie_id % 7 % 3])
        for movie_id in MOVIE_IDS
    ]
    return write_tables(
        tmp_path_factory.mktemp("given"), users=map(user, USER_IDS), movies=movies
    )


def assert_proportions(values, expected_proportions):
    counts = Counter(values)
    assert counts.keys() == expected_proportions.keys()
    for value, proportion in expected_proportions.items():
        std_error = sqrt(proportion * (1 - proportion) / counts.total())
        assert counts[value] / counts.total() == pytest.approx(
            proportion, abs=5 * std_error
        )


def assert_uniform(fractions):
    assert_proportions(
        (int(10 * fraction) for fraction in fractions), dict.fromkeys(range(10), 0.1)
    )


def assert_sampled_uniformly(values, population):
    relative_positions = {
        value: index / len(population) for index, value in enumerate(population)
    }
    assert_uniform(relative_positions[value] for value in values)


def assert_uniform_timestamps(timestamps, start):
    assert all(ts.microsecond == 0 for ts in timestamps)
    assert_uniform((ts - start) / (DEFAULT_NOW - start) for ts in timestamps)


def generate_columns(spark, source, job, name):
    df = job(spark, source, rows=NUM_ROWS)
    require_integrity({**open_tables(spark, source), name: df}, [name])
    columns = df.orderBy(df.columns[0]).toArrow().to_pydict()
    assert all(len(values) == NUM_ROWS for values in columns.values())
    return columns


def test_movie_attributes(spark, source):
    rows = jobs.generate_movie_attributes(spark, source).collect()
    assert_proportions(
        (row.quality for row in rows), {"SD": 0.2, "HD": 0.65, "4K": 0.15}
    )
    statuses = (row.status for row in rows if row.quality == "SD")
    assert_proportions(statuses, {"available": 0.9, "archived": 0.1})
    ages = ((DEFAULT_NOW - row.added_at) / timedelta(days=1) for row in rows)
    assert_sampled_uniformly(ages, range(731))


def test_users(spark, source):
    users = generate_columns(spark, source, jobs.generate_users, "users")
    assert users["user_id"] == list(range(1, NUM_ROWS + 1))
    assert all(email.count("@") == 1 for email in users["email"])
    assert_proportions(users["is_active"], {"Y": 0.95, "N": 0.05})
    assert_uniform_timestamps(users["created_at"], datetime(2023, 1, 1))


def test_friendships(spark, source):
    friendships = generate_columns(
        spark, source, jobs.generate_friendships, "friendships"
    )
    assert_sampled_uniformly(friendships["user_id"], USER_IDS)
    assert_sampled_uniformly(friendships["friend_id"], USER_IDS)
    assert_proportions(
        friendships["status"], {"pending": 0.2, "accepted": 0.7, "blocked": 0.1}
    )
    assert_uniform_timestamps(friendships["requested_at"], datetime(2024, 1, 1))


def test_ratings(spark, source):
    ratings = generate_columns(spark, source, jobs.generate_ratings, "ratings")
    assert_sampled_uniformly(ratings["user_id"], USER_IDS)
    assert_sampled_uniformly(ratings["movie_id"], MOVIE_IDS)
    assert_proportions(ratings["score"], dict.fromkeys(range(1, 11), 0.1))


def test_comments(spark, source):
    comments = generate_columns(spark, source, jobs.generate_comments, "movie_comments")
    prior_ids_by_movie = defaultdict(list)
    is_reply = []
    is_reply_to_first = []
    for comment_id, movie_id, _, parent_id, *_ in zip(*comments.values()):
        assert parent_id in [None, *prior_ids_by_movie[movie_id]]
        if prior_ids_by_movie[movie_id]:
            is_reply.append(parent_id is not None)
        if parent_id and len(prior_ids_by_movie[movie_id]) == 2:
            is_reply_to_first.append(parent_id == prior_ids_by_movie[movie_id][0])
        prior_ids_by_movie[movie_id].append(comment_id)
    assert_proportions(is_reply, {True: 0.3, False: 0.7})
    assert_proportions(is_reply_to_first, {True: 0.5, False: 0.5})
    assert {len(body.split()) for body in comments["body"]} == set(range(6, 21))


def test_viewings(spark, source):
    viewings = generate_columns(
        spark, source, jobs.generate_watch_history, "watch_history"
    )
    seconds_by_runtime_group = defaultdict(list)
    for movie_id, seconds_watched in zip(
        viewings["movie_id"], viewings["seconds_watched"]
    ):
        seconds_by_runtime_group[movie_id % 7 % 3].append(seconds_watched)
    assert seconds_by_runtime_group.keys() == {0, 1}
    assert set(seconds_by_runtime_group[0]) == set(range(61))
    assert_sampled_uniformly(seconds_by_runtime_group[1], range(5401))


@pytest.mark.parametrize("job", [jobs.generate_comments, jobs.generate_ratings])
def test_output_depends_on_seed_not_partitioning(spark, source, monkeypatch, job):
    baseline_rows = bag(job(spark, source, rows=500))
    assert baseline_rows != bag(job(spark, source, rows=500, seed=43))
    monkeypatch.setattr(generator, "_ROWS_PER_TASK", (10, 70))
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        assert baseline_rows == bag(job(spark, source, rows=500))


def test_replies_are_unchanged_when_skewed_movie_is_ranked_in_chunks(
    spark, tmp_path, monkeypatch
):
    source = write_tables(tmp_path, users=[user(1)], movies=[movie(1), movie(2)])
    baseline_rows = bag(jobs.generate_comments(spark, source, rows=200))
    monkeypatch.setattr(generator, "STRETCH_ROWS", 7)
    assert bag(jobs.generate_comments(spark, source, rows=200)) == baseline_rows
