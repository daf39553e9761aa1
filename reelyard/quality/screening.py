"""Split a table's rows into accepted rows to load and rejected rows to quarantine.

Violations are rare, so the offending keys and values are found first, reading only those columns.
The full table is then just scanned and matched against these small lookups: once to extract the
candidates for rejection, and once for the rest. Rejected rows are derived from the candidates only.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from reelyard.operators.forests import resolve_roots
from reelyard.operators.joins import mark_matches, skew_join
from reelyard.operators.lineage import Saved, checkpoint, save, materialize_to_parquet
from reelyard.operators.matching import drop_matching, keep_matching, mark_candidates
from reelyard.quality import rules
from reelyard.quality.parents import mark_orphans
from reelyard.schema import MOMENT, ForeignKey, Table

REJECTION_REASONS = ("invalid", "duplicate", "orphan")


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. `rejected` adds a `verdict` and a count of identical `copies`."""

    accepted: DataFrame
    rejected: DataFrame


def validate_rows(
    table: Table,
    df: DataFrame,
    parents: Mapping[str, Saved],
    existing_keys: Saved | None = None,
    annotate: Callable[
        [DataFrame, DataFrame], DataFrame
    ] = lambda rejected_df, candidates_df: rejected_df,
) -> ValidationResult:
    """Reject each row with the first reason that applies, and accept rows that satisfy every rule.

    A row is `invalid` if it violates a row-level rule, a `duplicate` if a valid row with higher
    precedence has the same primary key or unique value, and an `orphan` if it references an id that
    is missing from the loaded `parents`.

    When appending to a table, `existing_keys` holds the distinct primary keys of the stored rows
    that the new rows duplicate or reference. Stored rows take precedence and count as loaded.

    `annotate` can enrich the rejected rows. It also receives the candidates for rejection: a small
    subset of the input, with all its columns, that includes every copy of each rejected row.
    """
    is_invalid = " OR ".join(
        [*rules.row_rules(table).values(), rules.null_key_condition(table)]
    )
    checked_df = df.withColumn("verdict", expr(f"IF({is_invalid}, 'invalid', NULL)"))
    duplicate_keys = save(
        checked_df.groupBy(*table.key).count().where("count > 1").select(*table.key)
    )
    classified_df = checked_df
    if existing_keys and existing_keys.count:
        classified_df = _mark_rejected(
            mark_matches(classified_df, existing_keys.lookup, "taken"),
            "duplicate",
            "taken",
        )
    for column in table.unique.values():
        classified_df = _reject_conflicting_rows(
            classified_df, checked_df, [column], "min", table.id_column
        )
    for fk in sorted(table.foreign_keys, key=lambda fk: fk.parent == table.name):
        if fk.parent == table.name:
            classified_df = _reject_unrooted_rows(
                table, classified_df, duplicate_keys, fk, existing_keys
            )
        else:
            classified_df = _mark_rejected(
                mark_orphans(classified_df, fk, parents, df), "orphan", fk.rule
            )

    flagged_df = mark_candidates(classified_df, duplicate_keys, "may_repeat")
    is_candidate = expr("verdict IS NOT NULL OR may_repeat")
    candidates = save(flagged_df.where(is_candidate).select(*df.columns, "verdict"))

    # When the candidate key set is small, filtering on it avoids recomputing the lookups above.
    valid_df = checked_df.where("verdict IS NULL")
    candidate_keys = candidates.only(*table.key)
    clean_df = (
        drop_matching(valid_df, candidate_keys)
        if candidate_keys.is_small
        else flagged_df.where(~is_candidate)
    )
    accepted_df = clean_df.select(*table.columns)
    resolved_df = _reject_duplicate_keys(table, candidates.rows, duplicate_keys)
    if duplicate_keys.count:
        resolved_df = checkpoint(resolved_df)
        accepted_df = accepted_df.union(
            resolved_df.where("verdict IS NULL").select(*table.columns)
        )

    # Among identical valid rows, only one keeps the verdict; the rest are rejected as duplicates.
    rejected_df = resolved_df.where("verdict IS NOT NULL OR copies > 1").selectExpr(
        *table.columns,
        """stack(2, verdict, IF(verdict = 'invalid', copies, 1L),
                    'duplicate', IF(verdict = 'invalid', 0L, copies - 1)) AS (reason, n)""",
    )
    rejected_df = rejected_df.where("reason IS NOT NULL AND n > 0")
    rejected_df = rejected_df.toDF(*table.columns, "verdict", "copies")
    return ValidationResult(
        accepted_df, annotate(rejected_df, candidates.rows.drop("verdict"))
    )


def _mark_rejected(df: DataFrame, reason: str, condition: str) -> DataFrame:
    return df.withColumn(
        "verdict", expr(f"coalesce(verdict, IF({condition}, '{reason}', NULL))")
    )


def _reject_duplicate_keys(
    table: Table, classified_df: DataFrame, duplicate_keys: Saved
) -> DataFrame:
    """Deduplicate identical rows, counting their `copies`, and reject all but the latest per key.

    A superseded row is marked as a duplicate regardless of its prior verdict, unless it is invalid.
    """
    key_columns = list(table.key)
    df = classified_df.select(*table.columns, "verdict")
    single_copy_df = df.withColumn("copies", expr("1L"))
    if not duplicate_keys.count:
        return single_copy_df
    deduplicated_df = checkpoint(
        keep_matching(df, duplicate_keys)
        .groupBy(*df.columns)
        .agg(expr("count(*) AS copies"))
    )
    non_key_fields = [field for field in table.fields if field.name not in key_columns]
    if non_key_fields:
        order_fields = sorted(non_key_fields, key=lambda field: field.type != MOMENT)
        order_expr = f"struct({', '.join(field.name for field in order_fields)})"
        candidates_df = deduplicated_df.withColumns(
            {
                "found": col("verdict"),
                "verdict": expr("IF(verdict = 'invalid', verdict, NULL)"),
            }
        )
        ranked_df = _reject_conflicting_rows(
            candidates_df, candidates_df, key_columns, "max", order_expr
        )
        deduplicated_df = ranked_df.withColumn(
            "verdict", coalesce("verdict", "found")
        ).drop("found")
    return drop_matching(single_copy_df, duplicate_keys).unionByName(deduplicated_df)


def _reject_conflicting_rows(
    df: DataFrame,
    candidates_df: DataFrame,
    key_columns: list[str],
    agg_func: str,
    order_expr: str,
) -> DataFrame:
    """Where valid candidates share a key, reject rows whose `order_expr` is not the min or max."""
    winners = save(
        candidates_df.where("verdict IS NULL")
        .groupBy(*key_columns)
        .agg(expr(f"{agg_func}({order_expr}) AS winner"), expr("count(*) AS rivals"))
        .where("rivals > 1")
        .drop("rivals")
    )
    if not winners.count:
        return df
    joined_df = skew_join(df, winners.lookup, key_columns, "left")
    return _mark_rejected(joined_df, "duplicate", f"{order_expr} <> winner").drop(
        "winner"
    )


def _reject_unrooted_rows(
    table: Table,
    classified_df: DataFrame,
    duplicate_keys: Saved,
    fk: ForeignKey,
    existing_keys: Saved | None,
) -> DataFrame:
    """Reject rows of a self-referencing table with no accepted path to a root or stored row."""
    resolved_df = _reject_duplicate_keys(table, classified_df, duplicate_keys)
    edges_df = resolved_df.where("verdict IS NULL").select(table.id_column, fk.column)
    if existing_keys and existing_keys.count:
        flagged_df = mark_matches(
            edges_df, existing_keys.lookup.toDF(fk.column), "is_stored"
        )
        edges_df = flagged_df.selectExpr(
            table.id_column, f"IF(is_stored, NULL, {fk.column})"
        )
    roots_df = resolve_roots(materialize_to_parquet(edges_df.toDF("node", "parent")))
    unrooted_ids = save(
        roots_df.where("state <> 'rooted'").select("node").toDF(table.id_column)
    )
    return _mark_rejected(
        mark_matches(classified_df, unrooted_ids.lookup, "rootless"),
        "orphan",
        "rootless",
    )
