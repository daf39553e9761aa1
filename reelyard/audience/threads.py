"""Reconstruct comment threads from parent-child reply links."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelyard.facts import get_reply_links
from reelyard.operators.forests import resolve_roots
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import checkpoint


def resolve_comment_threads(comments: DataFrame) -> DataFrame:
    """Return each comment's root comment, depth and thread size, or nulls if it has no root."""
    resolved = checkpoint(resolve_roots(get_reply_links(comments)))
    thread_sizes = resolved.groupBy("root").agg(expr("count(*) AS thread_size"))
    return skew_join(resolved, thread_sizes, "root", "left").selectExpr(
        "node AS comment_id",
        "state AS thread_state",
        "root AS root_id",
        "CAST(depth AS INT) AS reply_depth",
        "thread_size",
    )


def sort_parents_first(comments: DataFrame, num_partitions: int) -> DataFrame:
    """Partition comments by thread and sort each partition so parents precede their replies.

    This allows parallel inserts into a database that enforces the parent comment foreign key.
    """
    return (
        comments.join(
            resolve_roots(get_reply_links(comments)), expr("comment_id = node")
        )
        .repartition(num_partitions, expr("coalesce(root, node)"))
        .sortWithinPartitions("depth")
        .select(*comments.columns)
    )
