"""The result of applying a batch of edit statements to the tables."""

from collections import ChainMap
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from reelyard.concurrency import run_concurrently
from reelyard.layout.pieces import change_rows
from reelyard.operators.lineage import Saved
from reelyard.operators.matching import drop_matching
from reelyard.sources.store import Draft

REJECTED_STATEMENTS_TABLE = "refused_statements"


def format_rejections(statements: DataFrame, reason_expr: str) -> DataFrame:
    """Project statements to the rejected-statements schema. `reason_expr` is a SQL expression."""
    return statements.selectExpr("change_id", "kind", f"{reason_expr} AS reason")


def apply_table_changes(
    tables: Mapping[str, DataFrame],
    rewritten: Mapping[str, DataFrame],
    appended: Mapping[str, DataFrame],
) -> Mapping[str, DataFrame]:
    """Return the tables with the overwrites applied first, then the appends."""
    replaced = ChainMap(dict(rewritten), tables)
    return replaced.new_child(
        {name: replaced[name].unionByName(df) for name, df in appended.items()}
    )


@dataclass(frozen=True)
class EditResult:
    """A `report` for the caller, the rejected statements (`refused`), and the table changes.

    A table is either overwritten (`rewritten`) or has the rows matching the `removed` keys
    deleted. The `appended` rows are added afterwards.
    """

    report: DataFrame
    refused: DataFrame
    rewritten: Mapping[str, DataFrame] = field(default_factory=dict)
    removed: Mapping[str, Saved] = field(default_factory=dict)
    appended: Mapping[str, DataFrame] = field(default_factory=dict)
    next_ids: Mapping[str, int] = field(default_factory=dict)

    def applied_to(self, tables: Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
        """Return the tables with these changes applied, for the next edit. Nothing is written."""
        after_deletes = {
            name: drop_matching(tables[name], keys)
            for name, keys in self.removed.items()
        }
        return apply_table_changes(
            tables, {**self.rewritten, **after_deletes}, self.appended
        )

    def write_to(self, draft: Draft) -> None:
        """Write the changes and the rejected statements to the next version of a store."""
        appended = {**self.appended, REJECTED_STATEMENTS_TABLE: self.refused}
        run_concurrently(
            draft.spark,
            *(partial(draft.replace, name, df) for name, df in self.rewritten.items()),
            *(
                partial(
                    change_rows, draft, name, appended.get(name), self.removed.get(name)
                )
                for name in {*appended, *self.removed}
            ),
        )
        draft.next_ids.update(self.next_ids)
