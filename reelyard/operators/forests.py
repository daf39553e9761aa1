"""Traverse parent links by pointer jumping, in a number of iterations logarithmic in the depth.

Both public functions take `links` with a unique `node` and its `parent`. The input may contain
dangling references and cycles.
"""

from pyspark.sql import DataFrame

from reelyard.operators.frames import union_all
from reelyard.operators.joins import (
    REPEATED_BROADCAST_MAX_ROWS,
    mark_matches,
    skew_join,
)
from reelyard.operators.lineage import save

# Each iteration multiplies the distance covered by this value plus one.
_JUMPS_PER_ITERATION = 3


def resolve_roots(links: DataFrame, link_length: str = "1") -> DataFrame:
    """Resolve each node's root, returning `node`, `state`, `root` and `depth`.

    The state is `rooted` if the parent chain ends at a node without a parent, `orphaned` if it
    references a missing node, and `cyclic` if it never ends. Only rooted nodes have a root and a
    depth, which is the sum of the SQL expression `link_length` over the links traversed.
    """
    pointers = links.selectExpr(
        "node",
        "coalesce(parent, node) AS reached",
        f"IF(parent IS NULL, 0L, {link_length}) AS depth",
        "IF(parent IS NULL, 'rooted', 'climbing') AS state",
    )
    resolved_dfs = [pointers.where("state = 'rooted'")]
    unresolved = pointers.where("state = 'climbing'")
    is_large = links.count() > REPEATED_BROADCAST_MAX_ROWS
    while True:
        for _ in range(_JUMPS_PER_ITERATION):
            unresolved = _pointer_jump(
                unresolved, pointers.hint("merge") if is_large else pointers
            )
        saved = save(unresolved, as_table=True, climbing="count_if(state = 'climbing')")
        resolved_dfs.append(saved.rows.where("state <> 'climbing'"))
        unresolved = saved.rows.where("state = 'climbing'")
        pointers = union_all([*resolved_dfs, unresolved])
        # The unresolved node closest to the end of a chain always resolves, so an iteration with no
        # progress means that only cyclic nodes remain.
        if saved.metrics["climbing"] in (0, saved.count):
            return pointers.selectExpr(
                "node",
                "IF(state = 'climbing', 'cyclic', state) AS state",
                "IF(state = 'rooted', reached, NULL) AS root",
                "IF(state = 'rooted', depth, NULL) AS depth",
            )


def _pointer_jump(unresolved: DataFrame, pointers: DataFrame) -> DataFrame:
    """Advance each node's ancestor pointer to the node that this ancestor points to."""
    next_pointers = pointers.selectExpr(
        "node AS reached", "reached AS further", "depth AS more", "state AS found"
    )
    return skew_join(unresolved, next_pointers, "reached", "left").selectExpr(
        "node",
        "coalesce(further, reached) AS reached",
        "depth + coalesce(more, 0) AS depth",
        "coalesce(found, 'orphaned') AS state",
    )


def mark_ancestors(links: DataFrame) -> DataFrame:
    """Propagate the boolean column `marked` to all ancestors, returning `node` and `marked`."""
    saved = save(links.select("node", "parent", "marked"), spread="count_if(marked)")
    while saved.metrics["spread"]:
        nodes = saved.rows
        parents_to_mark = nodes.where("marked").selectExpr("parent AS node").distinct()
        next_pointers = nodes.selectExpr("node AS parent", "parent AS further")
        propagated = skew_join(
            mark_matches(nodes, parents_to_mark, "hit"), next_pointers, "parent", "left"
        ).selectExpr(
            "node",
            "further AS parent",
            "marked OR hit AS marked",
            "hit AND NOT marked AS fresh",
        )
        saved = save(propagated, as_table=True, spread="count_if(fresh)")
    return saved.rows.select("node", "marked")
