"""Run the five batch edits as a single job."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelyard.concurrency import run_concurrently
from reelyard.edits import deletes, inserts, updates
from reelyard.edits.counters import init_counters
from reelyard.edits.result import EditResult
from reelyard.edits.statements import EDIT_KINDS, consume_unapplied_edits
from reelyard.operators.frames import union_all
from reelyard.operators.lineage import Saved
from reelyard.sources.store import Draft

EDITED_TABLES = (
    "movies",
    "people",
    "genres",
    "movie_genres",
    "movie_cast",
    "movie_comments",
)

_COUNT_COLUMNS = (
    "rows_before",
    "rows_deleted",
    "rows_inserted",
    "rows_updated",
    "rows_after",
)


def apply_edit_script(change_log: DataFrame, draft: Draft, now: datetime) -> DataFrame:
    """Apply the change log's unapplied edits to `draft` and return change counts per table.

    The order is: purge titles, insert movies, set statuses, delete comments, add genres. A purged
    title can therefore be reinserted under a new id, and a new movie's status can be updated. The
    last two steps read nothing that the first three change, so they run concurrently with them.
    """
    edits, next_ids = run_concurrently(
        draft.spark,
        lambda: consume_unapplied_edits(change_log, draft, EDIT_KINDS),
        lambda: init_counters(draft, ["movies", "people", "genres", "movie_comments"]),
    )
    tables_before = {name: draft[name] for name in EDITED_TABLES}
    (title_purge, movie_insert, status_update), comment_delete, genre_insert = (
        run_concurrently(
            draft.spark,
            lambda: _edit_movies(draft, edits, next_ids, now),
            lambda: deletes.delete_comments(draft["movie_comments"], edits.rows),
            lambda: inserts.insert_genres(
                draft["genres"], edits.rows, next_ids["genres"]
            ),
        )
    )
    steps, tables = (
        title_purge,
        movie_insert,
        status_update,
        comment_delete,
        genre_insert,
    ), tables_before
    for step in steps:
        tables = step.applied_to(tables)
    change_metrics = _collect_change_metrics(
        title_purge, movie_insert, status_update, comment_delete, genre_insert
    )
    EditResult(
        report=change_metrics,
        refused=union_all(step.refused for step in steps),
        rewritten={
            name: tables[name]
            for name in EDITED_TABLES
            if name not in comment_delete.removed
        },
        removed=comment_delete.removed,
        next_ids={**next_ids, **movie_insert.next_ids, **genre_insert.next_ids},
    ).write_to(draft)
    size_metrics = [
        _build_metric_rows(tables_before[name], name, "rows_before")
        for name in EDITED_TABLES
    ]
    size_metrics += [
        _build_metric_rows(draft[name], name, "rows_after") for name in EDITED_TABLES
    ]
    totals = (
        expr(f"sum(IF(measure = '{metric}', n, 0)) AS {metric}")
        for metric in _COUNT_COLUMNS
    )
    return union_all([change_metrics, *size_metrics]).groupBy("table_name").agg(*totals)


def _edit_movies(
    tables: Mapping[str, DataFrame],
    edits: Saved,
    next_ids: Mapping[str, int],
    now: datetime,
) -> tuple[EditResult, EditResult, EditResult]:
    title_purge = deletes.purge_titles(tables, edits.rows)
    tables = title_purge.applied_to(tables)
    movie_insert = inserts.insert_linked_movies(tables, edits, next_ids, now)
    tables = movie_insert.applied_to(tables)
    return title_purge, movie_insert, updates.set_statuses(tables["movies"], edits.rows)


def _build_metric_rows(
    df: DataFrame, table: str, metric: str, count_expr: str = "1L"
) -> DataFrame:
    return df.selectExpr(
        f"'{table}' AS table_name", f"'{metric}' AS measure", f"{count_expr} AS n"
    )


def _collect_change_metrics(
    title_purge: EditResult,
    movie_insert: EditResult,
    status_update: EditResult,
    comment_delete: EditResult,
    genre_insert: EditResult,
) -> DataFrame:
    purge_columns = deletes.PURGE_COUNT_COLUMNS.items()
    inserted_rows = {**movie_insert.appended, **genre_insert.appended}.items()
    return union_all(
        [
            *(
                _build_metric_rows(title_purge.report, name, "rows_deleted", column)
                for name, column in purge_columns
            ),
            *(
                _build_metric_rows(df, name, "rows_inserted")
                for name, df in inserted_rows
            ),
            _build_metric_rows(
                status_update.report.where("NOT status <=> old_status"),
                "movies",
                "rows_updated",
            ),
            _build_metric_rows(
                comment_delete.report.where("outcome = 'deleted'"),
                "movie_comments",
                "rows_deleted",
            ),
        ]
    )
