"""Find the earliest point in a statement sequence at which each comment and title can be deleted.

`statements` are committed edits whose `change_id` is their position in execution order. The input
tables must satisfy all constraints.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from reelyard.operators.forests import resolve_roots
from reelyard.operators.frames import union_all
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import save, materialize_to_parquet
from reelyard.operators.windows import id_chunk_sql, add_running_aggregate

# Sentinel position that sorts after all statements.
_END = 2**63 - 1


def resolve_comment_removals(comments: DataFrame, statements: DataFrame) -> DataFrame:
    """Return `removed_at` per `comment_id`: its first delete after all its replies are deleted."""
    deletes = skew_join(
        statements.where("kind = 'delete_comment'"), comments, "comment_id", "left_semi"
    )
    return _resolve_first_removals(
        deletes.selectExpr("comment_id AS node", "change_id"),
        comments.selectExpr("comment_id AS holder", "parent_comment_id AS node"),
    ).withColumnRenamed("node", "comment_id")


def resolve_title_removals(
    tables: Mapping[str, DataFrame], statements: DataFrame, deleted_comments: DataFrame
) -> DataFrame:
    """Return `removed_at` per `imdb_id`: its first purge that no existing row blocks.

    A movie is blocked permanently by ratings and watch history, and by comments until they are
    deleted. A person is blocked by every other movie that credits them, until that movie is purged.
    """
    movies = tables["movies"].selectExpr("movie_id", "imdb_id AS node")
    comments = tables["movie_comments"].join(deleted_comments, "comment_id", "left")
    activity = union_all([comments, tables["ratings"], tables["watch_history"]])
    purges = statements.where("kind = 'purge_title'").selectExpr(
        "imdb_id AS node", "change_id"
    )
    attempts = _filter_unblocked_attempts(
        purges, _summarise_blockers(activity, "movie_id").join(movies, "movie_id")
    )

    credits = skew_join(
        tables["movie_cast"], movies.toDF("movie_id", "holder"), "movie_id"
    )
    people = tables["people"].selectExpr("person_id", "imdb_id AS node")
    holds = (
        skew_join(credits, people, "person_id")
        .where("holder <> node")
        .select("holder", "node")
    )
    return _resolve_first_removals(attempts, holds).withColumnRenamed("node", "imdb_id")


def _summarise_blockers(blockers: DataFrame, key: str) -> DataFrame:
    """Return, per key, whether any blocker is never deleted and when the last one is deleted."""
    return blockers.groupBy(key).agg(
        expr("bool_or(removed_at IS NULL) AS held"), expr("max(removed_at) AS free_at")
    )


def _filter_unblocked_attempts(
    attempts: DataFrame, blocker_summary: DataFrame
) -> DataFrame:
    """Keep the delete attempts that run after all of the node's blockers have been deleted."""
    is_unblocked = "held IS NULL OR (NOT held AND change_id > free_at)"
    return (
        skew_join(attempts, blocker_summary, "node", "left")
        .where(is_unblocked)
        .select(*attempts.columns)
    )


def _resolve_first_removals(attempts: DataFrame, holds: DataFrame) -> DataFrame:
    """Return the first unblocked delete attempt for each `node`.

    `holds` is an edge list in which each `holder`, itself a node, blocks the deletion of `node`.
    Each iteration resolves the nodes with no pending blockers and the linear chains above them, and
    carries over only unresolved nodes. Any reply forest therefore takes O(log n) iterations.
    """
    attempts = materialize_to_parquet(attempts.where("node IS NOT NULL"))
    attempted_nodes = attempts.select("node").distinct()
    holds = (
        skew_join(holds, attempted_nodes, "node").select("holder", "node").distinct()
    )
    permanently_blocked = skew_join(
        holds, attempted_nodes.toDF("holder"), "holder", "left_anti"
    ).select("node")
    attempts = materialize_to_parquet(
        skew_join(attempts, permanently_blocked.distinct(), "node", "left_anti")
    )
    removals = []
    while True:
        holds = materialize_to_parquet(
            skew_join(holds, attempts.select("node").distinct(), "node")
        )
        resolved = save(
            _settle_chains(attempts, holds), as_table=True, freed="count(removed_at)"
        )
        removals.append(resolved.rows.where("removed_at IS NOT NULL"))
        if not resolved.metrics["freed"]:
            return union_all(removals)
        resolved_blockers = resolved.lookup.toDF("holder", "removed_at")
        blocker_summary = _summarise_blockers(
            skew_join(holds, resolved_blockers, "holder"), "node"
        )
        unresolved = skew_join(attempts, resolved.lookup, "node", "left_anti")
        pending = save(
            _filter_unblocked_attempts(unresolved, blocker_summary), as_table=True
        )
        if not pending.count:
            return union_all(removals)
        attempts = pending.rows
        holds = skew_join(holds, resolved_blockers, "holder", "left_anti")


def _settle_chains(attempts: DataFrame, holds: DataFrame) -> DataFrame:
    """Return `removed_at` (null if never deleted) for each `node` whose blockers form a linear chain.

    An attempt on a node with one blocker is unblocked if and only if the last preceding attempt on
    that blocker was. These links form a forest. A sentinel attempt at `_END` identifies the nodes
    that are resolved.
    """
    sentinels = attempts.select("node").distinct().withColumn("change_id", lit(_END))
    all_attempts = union_all([attempts, sentinels])
    blocker_counts = holds.groupBy("node").agg(
        expr("min(holder) AS holder"), expr("count(*) AS holders")
    )
    node_attempts = skew_join(all_attempts, blocker_counts, "node", "left").where(
        "holders IS NULL OR holders = 1"
    )
    blocker_attempts = skew_join(
        attempts.selectExpr("node AS holder", "change_id", "change_id AS on_holder"),
        blocker_counts.where("holders = 1"),
        "holder",
    )
    timeline = add_running_aggregate(
        union_all([node_attempts, blocker_attempts]),
        "last_on_holder",
        "max",
        "on_holder",
        by=["node"],
        order_by=["change_id"],
        stretch=id_chunk_sql("change_id"),
    )
    parent_position_expr = (
        f"IF(change_id = {_END}, change_id, coalesce(last_on_holder, -{_END}))"
    )
    links = timeline.where("on_holder IS NULL").selectExpr(
        "struct(node AS id, change_id AS place) AS node",
        f"IF(holder IS NULL, NULL, struct(holder AS id, {parent_position_expr} AS place)) AS parent",
    )
    unblocked = resolve_roots(materialize_to_parquet(links)).where("state = 'rooted'")
    first_removal = expr(f"nullif(min(node.place), {_END}) AS removed_at")
    return unblocked.groupBy("node.id").agg(first_removal).toDF("node", "removed_at")
