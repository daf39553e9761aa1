"""Deduplicate movies and people that share an external id.

The lowest id in each group is kept, and all references to the others are remapped to it. Few rows
reference a duplicate group, so only those are joined and regrouped; the rest are not shuffled.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from reelyard.catalogue.views import get_table_or_summary
from reelyard.concurrency import map_concurrently, run_concurrently
from reelyard.edits.counters import init_counters
from reelyard.layout.pieces import change_rows
from reelyard.operators.frames import union_all
from reelyard.operators.joins import join_aggregates
from reelyard.operators.lineage import Saved, save
from reelyard.operators.matching import prefiltered_join, keep_matching
from reelyard.schema import MOMENT, TABLES, Table
from reelyard.sources.store import Draft

# Maps every id ever removed by a merge to the id that replaced it.
MERGED_ENTRIES_TABLE = "merged_entries"

_ENTITY_TABLES = ("movies", "people")

# Child tables of each entity table. Each foreign key has the same name as the id it references.
_REFERENCING_TABLES = {
    name: [
        t.name
        for t in TABLES.values()
        if any(fk.parent == name for fk in t.foreign_keys)
    ]
    for name in _ENTITY_TABLES
}


class Duplicates(NamedTuple):
    """A table's duplicate `groups` by `imdb_id`, and all their `members` with their `kept_id`."""

    table: Table
    groups: Saved
    members: Saved

    @property
    def removed(self) -> Saved:
        """The members that the merge removes."""
        return self.members.where(f"{self.table.id_column} <> kept_id")


def find_duplicates(table: Table, df: DataFrame) -> Duplicates:
    """Find the entries that share an external id. Matching is exact, and nulls never match."""
    entries = df.select("imdb_id", table.id_column).dropna()
    groups = save(
        entries.groupBy("imdb_id")
        .agg(
            F.min(table.id_column).alias("kept_id"),
            expr("count(*) - 1 AS entries_removed"),
        )
        .where("entries_removed > 0")
    )
    members = prefiltered_join(entries, groups.only("imdb_id", "kept_id"), "imdb_id")
    return Duplicates(table, groups, save(members.drop("imdb_id")))


def merge_duplicates(draft: Draft) -> DataFrame:
    """Write the merged tables and `MERGED_ENTRIES_TABLE`, and report per group from the output.

    A kept entry's links and ratings are deduplicated by primary key. For ratings the latest is
    kept, with ties broken by the higher score. The merge is idempotent.
    """
    init_counters(draft, _ENTITY_TABLES)
    duplicates_by_table = map_concurrently(
        draft.spark,
        lambda name: find_duplicates(TABLES[name], draft[name]),
        _ENTITY_TABLES,
    )
    before = {
        name: draft[name] for names in _REFERENCING_TABLES.values() for name in names
    }

    def remap_foreign_keys(name: str) -> None:
        for table, _, members in (
            duplicates_by_table[parent]
            for parent in _ENTITY_TABLES
            if name in _REFERENCING_TABLES[parent]
        ):
            referencing_rows = prefiltered_join(draft[name], members, table.id_column)
            remapped = referencing_rows.withColumn(
                table.id_column, col("kept_id")
            ).drop("kept_id")
            remapped = _deduplicate_by_primary_key(
                TABLES[name], remapped, table.id_column
            )
            change_rows(draft, name, remapped, removed=members.only(table.id_column))

    def delete_duplicates(duplicates: Duplicates) -> None:
        change_rows(
            draft,
            duplicates.table.name,
            removed=duplicates.removed.only(duplicates.table.id_column),
        )

    id_mapping = union_all(
        duplicates.removed.rows.selectExpr(
            f"'{name}' AS table_name",
            f"{duplicates.table.id_column} AS removed_id",
            "kept_id",
        )
        for name, duplicates in duplicates_by_table.items()
    )
    run_concurrently(
        draft.spark,
        *(partial(remap_foreign_keys, name) for name in before),
        *(
            partial(delete_duplicates, duplicates)
            for duplicates in duplicates_by_table.values()
        ),
        partial(draft.append, MERGED_ENTRIES_TABLE, id_mapping),
    )
    return union_all(
        _build_merge_report(duplicates, before, draft)
        for duplicates in duplicates_by_table.values()
    )


def _deduplicate_by_primary_key(
    table: Table, remapped: DataFrame, column: str
) -> DataFrame:
    """Deduplicate remapped rows, which can only collide if `column` is part of the primary key."""
    if column not in table.key:
        return remapped
    non_key_fields = [field for field in table.fields if field.name not in table.key]
    if not non_key_fields:
        return remapped.distinct()
    sort_key = struct(
        *(
            field.name
            for field in sorted(non_key_fields, key=lambda f: f.type != MOMENT)
        )
    )
    return (
        remapped.groupBy(*table.key)
        .agg(F.max(sort_key).alias("last"))
        .select(*table.key, "last.*")
    )


def _build_merge_report(
    duplicates: Duplicates,
    before: Mapping[str, DataFrame],
    after: Mapping[str, DataFrame],
) -> DataFrame:
    name = duplicates.table.name
    column = duplicates.table.id_column

    def count_references(
        tables: Mapping[str, DataFrame], members: Saved, alias: str
    ) -> DataFrame:
        ids = union_all(
            tables[child].select(column) for child in _REFERENCING_TABLES[name]
        )
        return (
            prefiltered_join(ids, members, column)
            .groupBy("kept_id")
            .agg(count("*").alias(alias))
        )

    summaries = [
        count_references(before, duplicates.removed, "references_moved"),
        count_references(after, duplicates.members, "references_after"),
    ]
    if name == "movies":
        ratings = keep_matching(after["ratings"], duplicates.members.only(column))
        scores = get_table_or_summary("average_scores", {"ratings": ratings})
        summaries.append(scores.withColumnRenamed(column, "kept_id"))
    groups = duplicates.groups.rows.selectExpr(
        f"'{name}' AS table_name", "kept_id", "imdb_id", "entries_removed"
    )
    count_columns = ["references_moved", "references_after"]
    report = join_aggregates(groups, "kept_id", *summaries, zero=count_columns)
    return report.select(*dict.fromkeys(groups.columns + report.columns))
