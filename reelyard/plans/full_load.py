"""Full database load from the feeds: a real catalogue plus synthetic audience data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelyard.concurrency import map_concurrently, run_concurrently
from reelyard.ingest.credits import build_people_tables
from reelyard.ingest.titles import build_genre_tables
from reelyard.operators.frames import literal_frame
from reelyard.operators.lineage import Saved, save
from reelyard.plans.loading import drop_all_tables
from reelyard.quality.report import (
    IntegrityError,
    count_violations_by_rule,
    find_violating_rows,
)
from reelyard.quality.rules import rule_names
from reelyard.schema import TABLES
from reelyard.sources.feeds import Feeds
from reelyard.sources.store import Store
from reelyard.synthetic.generator import AudienceGenerator

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "table_name string, load_order int, row_count bigint, next_id bigint, bad_rows bigint"


@dataclass(frozen=True)
class AudienceSize:
    """Number of synthetic rows to generate for each audience table."""

    users: int = 300
    friendships: int = 1_000
    comments: int = 5_000
    ratings: int = 100_000
    viewings: int = 200_000


def build_tables(
    feeds: Feeds, titles: Saved, generator: AudienceGenerator, size: AudienceSize
) -> dict[str, DataFrame]:
    """Build all ten tables for the `titles` selected from the feeds."""
    users = generator.users(size.users)
    (genres, movie_genres), (people, movie_cast), user_population, movie_population = (
        run_concurrently(
            generator.spark,
            lambda: build_genre_tables(titles.rows),
            lambda: build_people_tables(feeds, titles),
            lambda: generator.population(users.select("user_id")),
            lambda: generator.population(titles.rows.select("movie_id", "runtime_min")),
        )
    )
    return {
        "genres": genres,
        "people": people,
        "users": users,
        "movies": generator.with_movie_attributes(titles.rows),
        "movie_genres": movie_genres,
        "movie_cast": movie_cast,
        "friendships": generator.friendships(user_population, size.friendships),
        "movie_comments": generator.comments(
            user_population, movie_population, size.comments
        ),
        "ratings": generator.ratings(user_population, movie_population, size.ratings),
        "watch_history": generator.watch_history(
            user_population, movie_population, size.viewings
        ),
    }


def load_if_valid(
    store: Store, new_tables: dict[str, DataFrame], strict: bool
) -> DataFrame:
    """Overwrite all ten tables if no row violates a constraint, and return a per-table report.

    On any violation no table is overwritten. The failure is logged, or raised as an
    `IntegrityError` if `strict` is set.
    """

    def materialize_table(name: str) -> Saved:
        table = TABLES[name]
        metrics = {"next_id": table.next_id} if table.sequence else {}
        return save(new_tables[name].select(*table.columns), **metrics)

    def count_invalid_rows(name: str) -> int:
        violated_rules = violation_counts.keys() & set(rule_names(TABLES[name]))
        return (
            find_violating_rows(tables, name, violated_rules).count()
            if violated_rules
            else 0
        )

    materialized = map_concurrently(store.spark, materialize_table, TABLES)
    tables = {name: saved.rows for name, saved in materialized.items()}
    violation_counts = count_violations_by_rule(tables)
    if not violation_counts:
        draft = store.draft()
        drop_all_tables(draft)
        draft.replace_all(tables)
        draft.commit()
    elif strict:
        raise IntegrityError(violation_counts)
    else:
        log.error(
            "The stored tables were not replaced. %s", IntegrityError(violation_counts)
        )

    invalid_counts = map_concurrently(store.spark, count_invalid_rows, TABLES)
    report_rows = [
        (
            name,
            load_order,
            saved.count,
            saved.metrics.get("next_id"),
            invalid_counts[name],
        )
        for load_order, (name, saved) in enumerate(materialized.items(), start=1)
    ]
    return literal_frame(store.spark, report_rows, _REPORT_SCHEMA)
