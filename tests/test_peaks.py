"""Test peak concurrent viewings at interval and day boundaries."""

from datetime import date, datetime, timedelta

from reelyard.audience.jobs import peak_concurrent_viewings
from tests.support import bag, movie, write_tables


def test_end_time_is_exclusive_and_peak_can_occur_at_midnight(spark, tmp_path):
    base_time = datetime(1969, 12, 31, 23)
    sessions = [
        (timedelta(0), 1, 60),
        (timedelta(seconds=60), 1, 60),
        (timedelta(seconds=120, microseconds=-1), 1, 9000),
        (timedelta(minutes=30), 1, 3600),
        (timedelta(hours=5), 1, 60),
        (timedelta(days=2), 2, 60),
        (timedelta(days=3), 1, 0),
    ]
    viewings = [
        (n, 1, movie_id, base_time + offset, seconds)
        for n, (offset, movie_id, seconds) in enumerate(sessions)
    ]
    movies = [movie(1), movie(2, runtime_min=None)]
    source = write_tables(tmp_path, movies=movies, watch_history=viewings * 2)
    assert bag(peak_concurrent_viewings(spark, source)) == bag(
        [
            (base_time.date(), 4, 2, viewings[2][3]),
            (date(1970, 1, 1), 1, 2, datetime(1970, 1, 1)),
        ]
    )
