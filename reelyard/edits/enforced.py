"""Replay the full change log, enforcing every constraint at the time each statement runs.

Transactions are applied in commit order. The result matches sequential execution, but is computed
per key: when each genre is created, when each comment and title can first be deleted, and which
insert comes first after each deletion.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from reelyard.concurrency import run_concurrently
from reelyard.edits import deletes, inserts
from reelyard.edits.removals import resolve_comment_removals, resolve_title_removals
from reelyard.edits.replay import COMMIT_ORDER, with_latest_status
from reelyard.edits.result import EditResult, format_rejections
from reelyard.edits.updates import INVALID_STATUS
from reelyard.operators.frames import union_all
from reelyard.operators.joins import mark_matches, skew_join
from reelyard.operators.lineage import Saved, checkpoint, save
from reelyard.operators.numbering import number_rows
from reelyard.operators.windows import id_chunk_sql, add_running_aggregate


def replay_with_constraints(
    tables: Mapping[str, DataFrame],
    edits: DataFrame,
    next_ids: Mapping[str, int],
    now: datetime,
) -> EditResult:
    """Apply committed edits while preserving all constraints, which `tables` must already satisfy.

    The report gives each statement's `outcome`: `applied`, or the reason it was rejected.
    """
    # From here on, `change_id` is the statement's position in execution order.
    logged_edits = edits.withColumn("logged_id", col("change_id"))
    numbered = number_rows(logged_edits, COMMIT_ORDER, "change_id")
    statements = numbered.rows
    genre_result, comment_removals = run_concurrently(
        statements.sparkSession,
        lambda: inserts.insert_genres(tables["genres"], statements, next_ids["genres"]),
        lambda: resolve_comment_removals(tables["movie_comments"], statements),
    )
    title_removals = resolve_title_removals(tables, statements, comment_removals)
    history = _resolve_title_outcomes(
        _build_title_events(tables, numbered, genre_result.report, title_removals),
        title_removals,
    )
    history, updated_next_ids = inserts.with_new_ids(history, numbered.count, next_ids)

    rejections = union_all(
        [
            genre_result.refused,
            _find_failed_deletes(tables["movie_comments"], numbered, comment_removals),
            format_rejections(
                history.where("outcome NOT IN ('inserted', 'purged')"), "outcome"
            ),
            format_rejections(
                statements.where(f"kind = 'set_status' AND {INVALID_STATUS}"),
                "'invalid'",
            ),
        ]
    )
    report = checkpoint(
        statements.join(rejections.drop("kind"), "change_id", "left").selectExpr(
            "logged_id AS change_id", "kind", "coalesce(reason, 'applied') AS outcome"
        )
    )
    return EditResult(
        report=report,
        refused=format_rejections(report.where("outcome <> 'applied'"), "outcome"),
        rewritten=_build_final_tables(
            tables, statements, comment_removals, history, now
        ),
        appended=genre_result.appended,
        next_ids={**next_ids, **updated_next_ids, **genre_result.next_ids},
    )


def _find_failed_deletes(
    comments: DataFrame, statements: Saved, comment_removals: DataFrame
) -> DataFrame:
    """Return the deletes whose comment still had replies, was already deleted or never existed."""
    existing_ids = statements.narrow_down(comments.select("comment_id"), "comment_id")
    requests = mark_matches(
        statements.rows.where("kind = 'delete_comment'"), existing_ids, "is_stored"
    )
    with_removed_at = skew_join(requests, comment_removals, "comment_id", "left")
    reason_expr = "IF(change_id > removed_at OR NOT is_stored, 'not_found', 'blocked')"
    return format_rejections(
        with_removed_at.where("NOT change_id <=> removed_at"), reason_expr
    )


def _build_title_events(
    tables: Mapping[str, DataFrame],
    statements: Saved,
    genres: DataFrame,
    title_removals: DataFrame,
) -> DataFrame:
    """Return the inserts and purges, with `fault` set to any error independent of the others."""
    genre_creations = genres.selectExpr("genre_id", "coalesce(change_id, 0) AS since")
    movie_inserts = (
        skew_join(
            inserts.get_movie_requests(statements.rows),
            genre_creations,
            "genre_id",
            "left",
        )
        .withColumn("genre_exists", expr("(since < change_id) IS TRUE"))
        .withColumn("fault", expr(inserts.MOVIE_ERROR_EXPR))
    )
    purge_error_expr = """CASE WHEN imdb_id IS NULL THEN 'not_found'
                          WHEN (change_id >= removed_at) IS NOT TRUE THEN 'blocked' END"""
    purges = skew_join(
        statements.rows.where("kind = 'purge_title'"), title_removals, "imdb_id", "left"
    )
    events = union_all(
        [movie_inserts, purges.withColumn("fault", expr(purge_error_expr))]
    )
    existing_ids = inserts.get_existing_external_ids(tables, statements).distinct()
    return checkpoint(mark_matches(events, existing_ids, "is_stored"))


def _resolve_title_outcomes(events: DataFrame, title_removals: DataFrame) -> DataFrame:
    """Add each event's `outcome`, and `lasts`, which is true if no later purge deletes its movie.

    Unblocked purges split an external id's history into intervals (`era`), each ending with its
    purge. An interval contains at most one movie: either the existing one, which marks the first
    interval as `occupied`, or the interval's first valid insert.
    """
    valid_events = add_running_aggregate(
        events.where("fault IS NULL"),
        "era_end",
        "min",
        "IF(kind = 'purge_title', change_id, NULL)",
        by=["imdb_id"],
        order_by=["change_id"],
        stretch=id_chunk_sql("change_id"),
        backwards=True,
    )
    valid_events = checkpoint(
        skew_join(valid_events.drop("removed_at"), title_removals, "imdb_id", "left")
    ).selectExpr(
        "*",
        "coalesce(era_end, 0) AS era",
        "era_end IS NULL AS lasts",
        "is_stored AND era_end <=> removed_at AS occupied",
    )
    first_inserts = (
        valid_events.where("kind = 'add_movie'")
        .groupBy("imdb_id", "era")
        .min("change_id")
    )
    outcome_expr = """CASE WHEN kind = 'add_movie'
                      THEN IF(change_id = first_add AND NOT occupied, 'inserted', 'duplicate')
                      ELSE IF(occupied OR first_add IS NOT NULL, 'purged', 'not_found') END"""
    intervals = first_inserts.toDF("imdb_id", "era", "first_add")
    resolved = skew_join(valid_events, intervals, ["imdb_id", "era"], "left")
    resolved = resolved.withColumn("outcome", expr(outcome_expr))
    invalid_events = events.where("fault IS NOT NULL").withColumn(
        "outcome", col("fault")
    )
    return checkpoint(union_all([resolved, invalid_events]))


def _build_final_tables(
    tables: Mapping[str, DataFrame],
    statements: DataFrame,
    comment_removals: DataFrame,
    history: DataFrame,
    now: datetime,
) -> dict[str, DataFrame]:
    """Build the final tables from the existing and inserted rows that were never deleted."""
    purged_ids = save(
        history.where("outcome = 'purged' AND occupied").select("imdb_id")
    )
    retained_inserts = history.where("outcome = 'inserted' AND lasts")
    new_rows = inserts.build_linked_rows(retained_inserts, now)
    final_tables = {
        name: df.unionByName(new_rows[name])
        for name, df in deletes.exclude_titles(tables, purged_ids).items()
    }
    insert_steps = retained_inserts.selectExpr("movie_id", "change_id AS step")
    final_tables["movies"] = with_latest_status(
        final_tables["movies"].join(insert_steps, "movie_id", "left"),
        statements.withColumnRenamed("change_id", "step"),
    )
    final_tables["movie_comments"] = tables["movie_comments"].join(
        comment_removals, "comment_id", "left_anti"
    )
    return final_tables
