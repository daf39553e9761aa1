"""Resolve role and account privileges from grant and revoke statements."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_intersect, expr, lit

from reelyard.catalogue.views import VIEWS
from reelyard.operators.frames import union_all
from reelyard.operators.graphs import hop_distances
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import checkpoint
from reelyard.schema import AUTO_INCREMENT_TABLES, TABLES

OWNER = "OWNER"
ROLE_PREFIX = "ROLE_"
OBJECTS = tuple(
    name.upper()
    for name in (*TABLES, *VIEWS, *(t.sequence for t in AUTO_INCREMENT_TABLES))
)


def _is_role(column: str) -> str:
    return f"startswith({column}, '{ROLE_PREFIX}')"


def expand_grants(change_log: DataFrame, objects: Sequence[str] = OBJECTS) -> DataFrame:
    """Explode grant and revoke statements into one row per listed object found in `objects`.

    Statements with a null grantor, grantee or privilege are dropped. Only accounts can delegate a
    privilege, so a grant to a role is never grantable.
    """
    statements = change_log.where("kind IN ('grant', 'revoke')")
    return (
        statements.dropna(subset=["grantor", "grantee", "privilege"])
        .withColumn("known", array_intersect("object_names", lit(list(objects))))
        .selectExpr(
            "change_id",
            "explode(known) AS object_name",
            "kind",
            "grantor",
            "grantee",
            "privilege",
            f"kind = 'grant' AND grantable IS TRUE AND NOT {_is_role('grantee')} AS grantable",
        )
    )


def get_active_grants(statements: DataFrame) -> DataFrame:
    """Keep the latest statement per grantor, grantee, object and privilege, if it is a grant."""
    return (
        statements.groupBy("grantor", "grantee", "object_name", "privilege")
        .agg(
            expr("max_by(kind = 'grant', change_id) AS stands"),
            expr("max_by(grantable, change_id) AS grantable"),
        )
        .where("stands")
        .drop("stands")
    )


def get_direct_privileges(active_grants: DataFrame) -> DataFrame:
    """Return the privileges granted directly to each role or account, with grantor counts."""
    return active_grants.groupBy("grantee", "object_name", "privilege").agg(
        expr("count(*) AS grantor_count"), expr("bool_or(grantable) AS grantable")
    )


def get_role_members(change_log: DataFrame) -> DataFrame:
    """Return distinct (`account_name`, `role`) memberships. Nested roles are not supported."""
    return (
        change_log.where(f"kind = 'grant_role' AND NOT {_is_role('grantee')}")
        .selectExpr("grantee AS account_name", "explode(object_names) AS role")
        .where(_is_role("role"))
        .distinct()
    )


def get_effective_privileges(
    direct_privileges: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each account's direct and role-inherited privileges, with a `grantable` flag."""
    account_privileges = direct_privileges.where(
        f"NOT {_is_role('grantee')}"
    ).withColumnRenamed("grantee", "account_name")
    role_privileges = direct_privileges.where(_is_role("grantee")).selectExpr(
        "grantee AS role", "object_name", "privilege"
    )
    return (
        union_all([account_privileges, skew_join(members, role_privileges, "role")])
        .groupBy("account_name", "object_name", "privilege")
        .agg(
            expr("bool_or(role IS NULL) AS is_direct"),
            expr("count(role) AS role_count"),
            expr("bool_or(grantable IS TRUE) AS grantable"),
        )
    )


def resolve_grant_chains(active_grants: DataFrame) -> DataFrame:
    """Annotate each grant with the length of its shortest grant chain from the owner, if any.

    Each node is an (account, object, privilege) triple, so a single graph traversal covers all
    objects and privileges.
    """

    def node_expr(account_col: str) -> str:
        return f"struct({account_col} AS account, object_name, privilege)"

    grants = checkpoint(active_grants).selectExpr(
        "*", f"{node_expr('grantor')} AS node"
    )
    grantors = grants.select("node").distinct()
    delegations = grants.where("grantable").selectExpr(
        "node AS source", f"{node_expr('grantee')} AS target"
    )
    # Prune edges to leaf nodes: most grantees grant nothing, so no chain passes through them.
    edges = checkpoint(
        skew_join(delegations, grantors.toDF("target"), "target", "left_semi")
    )
    reachable = hop_distances(edges, grantors.where(f"node.account = '{OWNER}'"))
    return skew_join(grants, reachable, "node", "left").selectExpr(
        "grantor",
        "grantee",
        "object_name",
        "privilege",
        "grantable",
        "hops IS NOT NULL AS is_supported",
        "CAST(hops + 1 AS INT) AS chain_length",
    )


def build_contribution_audit(
    tables: Mapping[str, DataFrame], privileges: DataFrame
) -> DataFrame:
    """Count each contributor's ratings and comments, and how many of those are unauthorized.

    `privileges` lists the privileges of each `account_name`, which is the upper-cased username.
    Inserting a comment also requires SELECT on the comment id sequence.
    """

    def has_privilege(privilege: str, object_name: str) -> Column:
        return expr(
            f"bool_or(privilege = '{privilege}' AND object_name = '{object_name}')"
        )

    permissions = privileges.groupBy("account_name").agg(
        has_privilege("INSERT", "RATINGS").alias("rate"),
        (
            has_privilege("INSERT", "MOVIE_COMMENTS")
            & has_privilege("SELECT", "SEQ_COMMENT_ID")
        ).alias("reply"),
    )
    ratings = tables["ratings"].selectExpr("user_id", "true AS is_rating")
    comments = tables["movie_comments"].selectExpr("user_id", "false AS is_rating")
    contributors = (
        union_all([ratings, comments])
        .groupBy("user_id")
        .agg(
            expr("count_if(is_rating) rating_rows"),
            expr("count_if(!is_rating) comment_rows"),
        )
        .join(
            tables["users"].selectExpr("user_id", "upper(username) AS account_name"),
            "user_id",
        )
    )
    return skew_join(contributors, permissions, "account_name", "left").selectExpr(
        "user_id",
        "account_name",
        f"(account_name = '{OWNER}' OR rate) IS TRUE AS may_rate",
        f"(account_name = '{OWNER}' OR reply) IS TRUE AS may_comment",
        "rating_rows",
        "comment_rows",
        "IF(may_rate, 0, rating_rows) + IF(may_comment, 0, comment_rows) AS unentitled_rows",
    )
