"""Delete user accounts and every row that references them."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from reelyard.concurrency import run_concurrently
from reelyard.layout.pieces import change_rows
from reelyard.operators.frames import union_all
from reelyard.operators.lineage import Saved, save
from reelyard.operators.matching import drop_matching, keep_matching
from reelyard.sources.store import Draft

IS_INACTIVE = "upper(is_active) = 'N'"

# The users table and the tables that reference it.
AUDIENCE_TABLES = ("users", "friendships", "movie_comments", "ratings", "watch_history")


def erase_users(draft: Draft, condition: str) -> None:
    """Delete the users matching a SQL condition from all five audience tables.

    Other users' replies to an erased comment are kept and become top-level comments. For bucketed
    tables, only the pieces containing affected rows are rewritten.
    """
    user_ids = save(draft["users"].where(condition).select("user_id"))
    sent_by_others = drop_matching(draft["friendships"], user_ids)
    friendships = drop_matching(
        sent_by_others, _rename_id_column(user_ids, "friend_id")
    )
    user_keyed_tables = ("watch_history", "ratings", "users")
    run_concurrently(
        draft.spark,
        *(
            partial(change_rows, draft, name, removed=user_ids)
            for name in user_keyed_tables
        ),
        partial(draft.replace, "friendships", friendships),
        partial(_erase_comments, draft, user_ids),
    )


def _erase_comments(draft: Draft, authors: Saved) -> None:
    comments = draft["movie_comments"]
    deleted_ids = save(keep_matching(comments, authors).select("comment_id"))
    replies = drop_matching(
        keep_matching(comments, _rename_id_column(deleted_ids, "parent_comment_id")),
        authors,
    )
    orphans = save(replies.withColumn("parent_comment_id", lit(None).cast("bigint")))
    stale_ids = save(deleted_ids.rows.union(orphans.rows.select("comment_id")))
    change_rows(draft, "movie_comments", orphans.rows, stale_ids)


def _rename_id_column(ids: Saved, column: str) -> Saved:
    return replace(ids, rows=ids.rows.toDF(column))


def build_erasure_report(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the deleted and updated rows per table, based on the data actually written."""
    link_columns = ("comment_id", "parent_comment_id")
    replies = (
        before["movie_comments"]
        .select(*link_columns)
        .where("parent_comment_id IS NOT NULL")
    )
    top_level_ids = (
        after["movie_comments"].where("parent_comment_id IS NULL").select("comment_id")
    )
    count_specs = [
        ("movie_comments", "rows_updated", replies.join(top_level_ids, "comment_id"))
    ]
    for name in AUDIENCE_TABLES:
        count_specs += [
            (name, "rows_before", before[name]),
            (name, "rows_after", after[name]),
        ]
    row_counts = union_all(
        df.selectExpr(f"'{name}' AS table_name", f"count(*) AS {metric}")
        for name, metric, df in count_specs
    )
    return row_counts.groupBy("table_name").agg(
        expr("sum(rows_before) AS rows_before"),
        expr("sum(rows_before) - sum(rows_after) AS rows_deleted"),
        expr("coalesce(sum(rows_updated), 0) AS rows_updated"),
        expr("sum(rows_after) AS rows_after"),
    )
