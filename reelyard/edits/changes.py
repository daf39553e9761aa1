"""Ad hoc inserts, updates and deletes on any of the ten tables, with constraint validation.

    changes = Changes.begin(Store(spark, target), seed=open_tables(spark, source))
    savepoint = changes.insert("genres", new_genres)
    discarded = savepoint.delete("movie_comments", "parent_comment_id IS NOT NULL")
    savepoint.commit()  # commits the insert but not the delete

Every operation returns a new `Changes`, so any instance is a savepoint: reuse it to roll back. A
grouped table keeps its layout, and only the pieces containing changed rows are rewritten.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from reelyard.edits.counters import collect_next_ids, init_counters
from reelyard.edits.defaults import prepare_new_rows
from reelyard.edits.result import apply_table_changes
from reelyard.functions.times import resolve_load_time, timestamp_ntz_literal
from reelyard.layout.grouped import get_grouping
from reelyard.layout.pieces import change_rows, pieces_matching, pieces_where
from reelyard.operators.lineage import save
from reelyard.operators.matching import drop_matching
from reelyard.operators.numbering import number_rows
from reelyard.quality.report import IntegrityError, require_integrity
from reelyard.schema import TABLES
from reelyard.sources.store import Draft, Store, Tables


@dataclass(frozen=True)
class Changes:
    """An immutable set of uncommitted changes on top of the base tables.

    Conditions are SQL strings or columns; a row matches if the condition is true, not if it is
    null. `view` is the predicate of a view to write through, such as `facts.AVAILABLE`. As with
    SQL's WITH CHECK OPTION, the write sees only the view's rows and its output must stay in it.
    """

    store: Store
    base: Tables
    rewritten: Mapping[str, DataFrame] = field(default_factory=dict)
    appended: Mapping[str, DataFrame] = field(default_factory=dict)
    next_ids: Mapping[str, int] = field(default_factory=dict)
    losing_keys: frozenset[str] = frozenset()

    @classmethod
    def begin(cls, store: Store, seed: Tables | None = None) -> "Changes":
        """Start from the store's latest version, taking any missing tables from `seed`."""
        return cls(store, _as_base_tables(store.draft(seed)))

    @property
    def tables(self) -> Mapping[str, DataFrame]:
        """All tables with the pending changes applied."""
        return apply_table_changes(self.base, self.rewritten, self.appended)

    def insert(
        self,
        name: str,
        rows: DataFrame,
        *,
        order_by: Sequence[str] = (),
        view: str | Column | None = None,
        now: datetime | None = None,
    ) -> "Changes":
        """Insert rows. Missing columns get defaults; missing ids are assigned by `order_by`."""
        table = TABLES[name]
        next_ids = dict(self.next_ids)
        if table.sequence and table.id_column not in rows.columns:
            counter = next_ids.get(name, init_counters(self.base, [name])[name])
            start_id = max(counter, collect_next_ids(self.tables, [name])[name])
            numbered = number_rows(
                rows, [*order_by, *rows.columns], table.id_column, start_id
            )
            rows, next_ids[name] = numbered.rows, start_id + numbered.count
        rows = prepare_new_rows(rows, table, resolve_load_time(now))
        _enforce_view_condition(view, rows)
        if name in self.appended:
            rows = self.appended[name].unionByName(rows)
        return replace(self, appended={**self.appended, name: rows}, next_ids=next_ids)

    def update(
        self,
        name: str,
        where: str | Column,
        values: Mapping[str, object],
        *,
        view: str | Column | None = None,
    ) -> "Changes":
        """Update matching rows with literals or expressions over their pre-update values."""
        rows = self.tables[name]
        predicate = (
            _is_true(where) if view is None else _is_true(where) & _is_true(view)
        )
        assignments = {
            c: _as_column(value).cast(TABLES[name][c].type)
            for c, value in values.items()
        }
        _enforce_view_condition(view, rows.where(predicate).withColumns(assignments))
        update_exprs = {
            c: when(predicate, value).otherwise(col(c))
            for c, value in assignments.items()
        }
        return self._edited(
            name,
            lambda df: df.withColumns(update_exprs),
            partial(pieces_where, condition=predicate),
            loses_keys=not values.keys().isdisjoint(TABLES[name].key),
        )

    def delete(self, name: str, where: str | Column) -> "Changes":
        """Delete the rows for which `where` is true."""
        predicate = _is_true(where)
        find_pieces = partial(pieces_where, condition=predicate)
        return self._edited(
            name, lambda rows: rows.where(~predicate), find_pieces, loses_keys=True
        )

    def delete_matching(self, name: str, keys: DataFrame) -> "Changes":
        """Delete the rows that match a row of `keys` on all of its columns."""
        delete_keys = save(keys.distinct())
        find_pieces = partial(pieces_matching, keys=delete_keys)
        return self._edited(
            name, partial(drop_matching, keys=delete_keys), find_pieces, loses_keys=True
        )

    def commit(self) -> Tables:
        """Commit all changes atomically as one version, or raise `IntegrityError` and commit none.

        Constraints are validated on the changed tables and on tables with a foreign key to one
        whose keys may have been removed. Tables that only had inserts are not rewritten.
        """
        changed_tables = {*self.rewritten, *self.appended}
        tables_to_validate = [
            name
            for name, table in TABLES.items()
            if name in changed_tables
            or any(fk.parent in self.losing_keys for fk in table.foreign_keys)
        ]
        init_counters(
            self.base, [name for name in changed_tables if TABLES[name].sequence]
        )
        draft = Draft(self.store, self.base)
        draft.next_ids.update(self.next_ids)
        draft.replace_all(self.rewritten)
        for name, rows in self.appended.items():
            change_rows(draft, name, added=rows)
        if tables_to_validate:
            require_integrity(draft, tables_to_validate)
        return draft.commit()

    def _edited(
        self,
        name: str,
        edit: Callable[[DataFrame], DataFrame],
        find_pieces: Callable[[Tables, str], set[str]],
        loses_keys: bool,
    ) -> "Changes":
        """Apply an edit that transforms each row independently.

        For a grouped table, the affected pieces are removed from `base` and their edited rows are
        staged as appends.
        """
        changes = (
            replace(self, losing_keys=self.losing_keys | {name}) if loses_keys else self
        )
        appended = {
            other: rows for other, rows in self.appended.items() if other != name
        }
        if not (grouping := get_grouping(self.base, name)):
            rewritten = {**self.rewritten, name: edit(self.tables[name])}
            return replace(changes, rewritten=rewritten, appended=appended)

        init_counters(self.base, [name] if TABLES[name].sequence else [])
        affected_pieces = find_pieces(self.base, name)
        draft = Draft(self.store, self.base)
        if affected_pieces:
            grouping.attach(
                draft,
                [p for p in draft.locations[name].folders if p not in affected_pieces],
            )
        rows = self.base.read(name, tuple(sorted(affected_pieces)))
        if name in self.appended:
            rows = rows.unionByName(self.appended[name])
        return replace(
            changes,
            base=_as_base_tables(draft),
            appended={**appended, name: edit(rows)},
        )


def _as_base_tables(draft: Draft) -> Tables:
    return Tables(draft.spark, draft.locations, draft.state, draft.version - 1)


def _as_column(value: object) -> Column:
    return timestamp_ntz_literal(value) if isinstance(value, datetime) else lit(value)


def _is_true(condition: str | Column) -> Column:
    return (expr(condition) if isinstance(condition, str) else condition).eqNullSafe(
        True
    )


def _enforce_view_condition(view: str | Column | None, rows: DataFrame) -> None:
    if view is not None and (violation_count := rows.where(~_is_true(view)).count()):
        raise IntegrityError({"view_condition": violation_count})
