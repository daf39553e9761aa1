"""Privilege audit jobs for the change log at `source`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelyard.access import privileges
from reelyard.sources.store import open_tables


def expand_grants(spark: SparkSession, source: str) -> DataFrame:
    """Explode grant and revoke statements into one row per existing object."""
    return privileges.expand_grants(open_tables(spark, source)["change_log"])


def _load_active_grants(spark: SparkSession, source: str) -> DataFrame:
    return privileges.get_active_grants(expand_grants(spark, source))


def direct_privileges(
    spark: SparkSession, source: str, grantee: str | None = None
) -> DataFrame:
    """List active direct privileges for all roles and accounts, or only for `grantee`."""
    direct = privileges.get_direct_privileges(_load_active_grants(spark, source))
    return direct if grantee is None else direct.where(col("grantee") == grantee)


def effective_privileges(spark: SparkSession, source: str) -> DataFrame:
    """List each account's direct and role-inherited privileges, and whether they are grantable."""
    members = privileges.get_role_members(open_tables(spark, source)["change_log"])
    return privileges.get_effective_privileges(
        direct_privileges(spark, source), members
    )


def cascading_revoke(spark: SparkSession, source: str) -> DataFrame:
    """Flag active grants as unsupported when no grant chain connects them to the owner."""
    return privileges.resolve_grant_chains(_load_active_grants(spark, source)).drop(
        "grantable"
    )


def supported_privileges(spark: SparkSession, source: str) -> DataFrame:
    """List each account's effective privileges after applying cascading revokes."""
    supported = privileges.resolve_grant_chains(
        _load_active_grants(spark, source)
    ).where("is_supported")
    members = privileges.get_role_members(open_tables(spark, source)["change_log"])
    return privileges.get_effective_privileges(
        privileges.get_direct_privileges(supported), members
    )


def audit_contributions(spark: SparkSession, source: str) -> DataFrame:
    """Count ratings and comments whose authors lack a supported privilege to insert them."""
    account_privileges = supported_privileges(spark, source)
    return privileges.build_contribution_audit(
        open_tables(spark, source), account_privileges
    )
