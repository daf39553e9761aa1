"""Test jobs with no SQL equivalent against slower, exact implementations on the sample data."""

import pyarrow.parquet as pq
import pytest

from reelyard import open_tables
from reelyard.audience.jobs import approx_similar_viewers
from reelyard.audience.sql import EXACT_SIMILAR_VIEWERS_SQL
from reelyard.edits.jobs import run_edit_script
from reelyard.plans.jobs import rebuild_database, replay_change_log
from reelyard.plans.sql import VALIDATION_CTES
from reelyard.schema import TABLES
from tests import stepwise
from tests.support import NOON, as_dicts, assert_matches_sql, bag, run_sql

pytestmark = pytest.mark.slow


@pytest.fixture
def source(sample_data):
    return str(sample_data / "sf0.01")


def _read_source_rows(source, name):
    return pq.read_table(f"{source}/{name}.parquet").to_pylist()


def _load_valid_rows(source, name):
    result = run_sql(source, f"WITH RECURSIVE {VALIDATION_CTES} FROM loaded_{name}")
    return as_dicts(name, result.fetchall())


@pytest.mark.parametrize(
    ("job", "start", "run"),
    [
        (run_edit_script, _read_source_rows, stepwise.Database.run_script),
        (rebuild_database, _load_valid_rows, stepwise.Database.run_script),
        (replay_change_log, _load_valid_rows, stepwise.Database.replay),
    ],
)
def test_stored_tables_match_sequential_execution(
    spark, source, target, job, start, run
):
    expected = stepwise.Database({name: start(source, name) for name in TABLES})
    run(expected, _read_source_rows(source, "change_log"))
    job(spark, source, target, now=NOON)
    stored = open_tables(spark, target)
    for name in TABLES:
        assert bag(stored[name]) == bag(expected.tables[name])


def test_approx_similar_viewers_matches_exact_result(spark, sample_data):
    source = str(sample_data / "sf0.1")
    assert_matches_sql(
        approx_similar_viewers(spark, source), source, EXACT_SIMILAR_VIEWERS_SQL
    )
