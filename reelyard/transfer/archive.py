"""Read and write a SQL dump as bzip2 files, with a manifest for integrity checks.

Each table has its own folder, and `bzcat ARCHIVE/*/*.bz2` reproduces the plain-text dump. bzip2 is
the only common codec that is splittable, so several tasks can read one large file in parallel.

Files end on statement boundaries and are read with a statement's last line as the record separator.
Each task therefore gets complete statements, and validates and parses them while decompressing,
with no staging or shuffle. A statement is only fragmented if a string value contains the separator.
The manifest lists such files under `tangled`, and their fragments are reassembled by quote parity.
"""

import json
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    crc32,
    explode,
    expr,
    instr,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from reelyard.concurrency import map_concurrently
from reelyard.edits.counters import collect_next_ids
from reelyard.functions.evaluation import evaluate_once
from reelyard.functions.times import truncate_to_second
from reelyard.operators.frames import empty_frame, row_surplus, literal_frame, union_all
from reelyard.operators.windows import add_running_aggregate
from reelyard.schema import MOMENT, TABLES, TEXT, Table
from reelyard.sources import bzip2, files
from reelyard.sources.store import Draft
from reelyard.transfer import dump_format as text
from reelyard.transfer import export
from reelyard.transfer.restore import DumpError, parse_rows

_BLOCK_SEPARATOR = "\n" + text.BLOCK_END
_HEADER = "00-header"
_RESTARTS = f"{len(TABLES) + 1}-sequences"
_TABLE_FOLDERS = {
    name: f"{number:02d}-{name}" for number, name in enumerate(TABLES, start=1)
}

# Matches one logical line of a statement, which may contain newlines inside string literals.
_LINE_PATTERN = "(?:[^'\n]++|'[^']*+')++"

_MANIFEST_SCHEMA = (
    "table_name string, statement_count bigint, text_bytes bigint, checksum bigint,"
    " row_count bigint, compressed_bytes bigint"
)


@dataclass(frozen=True)
class TableManifest:
    """The manifest entry for one archived table.

    `figures` holds aggregate metrics over its statements, `files` maps file names to sizes, and
    `tangled` lists the files in which a string value contains the record separator.
    """

    rows: int = 0
    figures: Mapping[str, int] = field(default_factory=dict)
    files: Mapping[str, int] = field(default_factory=dict)
    tangled: list[str] = field(default_factory=list)


def _manifest_aggregates() -> list[Column]:
    """Return aggregates of `sql_text` and `commit_after` that do not depend on file boundaries."""
    return [
        count("sql_text").alias("statement_count"),
        F.sum(octet_length("sql_text")).alias("text_bytes"),
        F.sum(crc32(col("sql_text").cast("binary"))).alias("checksum"),
        count_if("commit_after").alias("commits"),
    ]


def write_archive(
    tables: Mapping[str, DataFrame],
    folder: str,
    names: Mapping[str, str],
    rows_per_file: int | None = None,
) -> None:
    """Write the ten tables to a new folder, followed by the manifest. `names` renames tables.

    Without `rows_per_file`, files are sized to spread the slow compression across all cores.
    """
    spark = tables["genres"].sparkSession

    def write_table(name: str) -> TableManifest:
        table = TABLES[name]
        statements, row_count = export.statements_by_part(
            table, tables[name], names, rows_per_file
        )
        if not row_count:
            return TableManifest()
        embeds_separator = instr("sql_text", _BLOCK_SEPARATOR) <= length(
            "sql_text"
        ) - len(_BLOCK_SEPARATOR)
        ambiguous_parts = collect_set(
            when(lit(_has_text_column(table)) & embeds_separator, col("part"))
        )
        observation = Observation()
        table_dir = f"{folder}/{_TABLE_FOLDERS[name]}"
        lines = concat_ws("\n", "sql_text", when(col("commit_after"), text.COMMIT))
        observed = statements.observe(
            observation, ambiguous_parts.alias("tangled"), *_manifest_aggregates()
        )
        bzip2.write_lines(observed.select(lines), table_dir)
        metrics = dict(observation.get)
        sizes = files.sizes(spark, f"{table_dir}/*.bz2")
        parts = metrics.pop("tangled")
        return TableManifest(
            row_count,
            metrics,
            sizes,
            [file for file in sizes if _parse_part_number(file) in parts],
        )

    entries = map_concurrently(spark, write_table, TABLES)
    next_ids = collect_next_ids(tables)
    for name, lines in _header_and_footer_files(next_ids).items():
        lines_df = literal_frame(spark, [(lines,)], "value string").coalesce(1)
        bzip2.write_lines(lines_df, f"{folder}/{name}")
    serialized_entries = {name: asdict(entry) for name, entry in entries.items()}
    manifest = {
        "tables": serialized_entries,
        "next_ids": next_ids,
        "names": dict(names),
    }
    files.create_text_atomically(
        spark, f"{folder}/{text.MANIFEST}", json.dumps(manifest, indent=1)
    )


class Archive:
    """An archive reader that checks file names and sizes against the manifest when opened.

    Missing, truncated or modified data raises `DumpError`, on opening or when its table is read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        if not files.exists(spark, f"{folder}/{text.MANIFEST}"):
            raise DumpError(f"There is no finished archive at {folder}")
        manifest = json.loads(files.read_text(spark, f"{folder}/{text.MANIFEST}"))
        self.contents = {
            name: TableManifest(**manifest["tables"][name]) for name in TABLES
        }
        self.next_ids = manifest["next_ids"]
        self._names = manifest["names"]
        for name, entry in self.contents.items():
            actual = files.sizes(spark, f"{folder}/{_TABLE_FOLDERS[name]}/*.bz2")
            if mismatched := sorted(dict(actual.items() ^ entry.files.items())):
                raise DumpError(
                    f"Files of {name} are missing, added or resized: {mismatched}"
                )
        for name, lines in _header_and_footer_files(self.next_ids).items():
            with _wrap_read_errors(name):
                actual = spark.read.text(f"{folder}/{name}", wholetext=True).take(2)
            _require_manifest_match(name, [row.value for row in actual], [lines + "\n"])

    def listing(self) -> DataFrame:
        """Return each table's statement count, text size, checksum, row count and size on disk."""
        rows = (
            (
                name,
                *(
                    entry.figures.get(metric, 0)
                    for metric in ("statement_count", "text_bytes", "checksum")
                ),
                entry.rows,
                sum(entry.files.values()),
            )
            for name, entry in self.contents.items()
        )
        return literal_frame(self._spark, rows, _MANIFEST_SCHEMA)

    def verify(self) -> None:
        """Decompress all statements and check their metrics against the manifest. Read-only."""

        def verify_table(name: str) -> None:
            with _wrap_read_errors(name):
                actual = (
                    self.statements(name).agg(*_manifest_aggregates()).first().asDict()
                )
            _require_manifest_match(name, actual, self.contents[name].figures)

        map_concurrently(
            self._spark,
            verify_table,
            [name for name in TABLES if self.contents[name].files],
        )

    def restore(self, draft: Draft) -> None:
        """Overwrite the ten tables and the id counters, verifying each table in the same pass."""

        def restore_table(name: str) -> None:
            table = TABLES[name]
            entry = self.contents[name]
            observation = Observation()
            if not entry.files:
                actual = draft.replace(name, empty_frame(self._spark, table.struct)), {}
            else:
                with _wrap_read_errors(name):
                    statements = self.statements(name).observe(
                        observation, *_manifest_aggregates()
                    )
                    actual = (
                        draft.replace(name, self._rows(table, statements)),
                        observation.get,
                    )
            _require_manifest_match(name, actual, (entry.rows, entry.figures))

        map_concurrently(self._spark, restore_table, TABLES)
        draft.next_ids.update(self.next_ids)

    def statements(self, name: str) -> DataFrame:
        """Read a non-empty table's statements. `sql_text` is null for each file's trailing record.

        `commit_after` is true once for every commit, on the row that follows it.
        """
        entry, record_dfs = self.contents[name], []
        if regular_files := sorted(entry.files.keys() - set(entry.tangled)):
            record_dfs.append(self._records(name, regular_files))
        if entry.tangled:
            record_dfs.append(_rejoined(self._records(name, entry.tangled)))
        value = col("value")
        commit_prefix = f"\n{text.COMMIT}\n"
        commit_after = value.startswith(commit_prefix)
        prefix_length = (
            when(commit_after, len(commit_prefix))
            .when(value.startswith("\n"), 1)
            .otherwise(0)
        )
        body = nullif(
            substr(value.cast("binary"), prefix_length + 1).cast("string"), lit("")
        )
        return union_all(record_dfs).select(
            commit_after.alias("commit_after"),
            evaluate_once(concat(body, lit(_BLOCK_SEPARATOR))).alias("sql_text"),
        )

    def _records(self, name: str, file_names: list[str]) -> DataFrame:
        paths = [
            f"{self._folder}/{_TABLE_FOLDERS[name]}/{file_name}"
            for file_name in file_names
        ]
        return self._spark.read.text(paths, lineSep=_BLOCK_SEPARATOR)

    def _rows(self, table: Table, statements: DataFrame) -> DataFrame:
        if _has_text_column(table):
            lines = regexp_extract_all("sql_text", lit(_LINE_PATTERN), 0)
        else:
            lines = split("sql_text", "\n")
        rows = statements.select(explode(lines).alias("statement"))
        rows = rows.where(~col("statement").isin(text.BLOCK_START, text.BLOCK_END))
        return parse_rows(table, rows, self._names)


def diff_restored_tables(
    original: Mapping[str, DataFrame], restored: Mapping[str, DataFrame]
) -> DataFrame:
    """Count differing rows per table, truncating original timestamps to seconds as a dump does."""

    def diff_table(table: Table) -> DataFrame:
        truncated = {
            c.name: expr(truncate_to_second(c.name))
            for c in table.fields
            if c.type == MOMENT
        }
        return row_surplus(
            original[table.name].withColumns(truncated), restored[table.name]
        ).selectExpr(
            f"'{table.name}' AS table_name",
            "coalesce(sum(abs(surplus)), 0) AS rows_differing",
        )

    return union_all(map(diff_table, TABLES.values()))


def _rejoined(records: DataFrame) -> DataFrame:
    """Reassemble records that were split on a separator inside a string literal.

    A record with an odd number of quotes opens or closes a literal. A running count of such records
    groups the fragments of a statement, regardless of their content or which task read them.
    """
    quote_count = octet_length("value") - octet_length(replace("value", lit("'")))
    indexed = records.select(
        "value",
        col("_metadata.file_name").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("record"),
        (quote_count % 2).alias("odd"),
    )
    running_counts = add_running_aggregate(
        indexed, "n", "sum", "odd", by=["file"], order_by=["record"], stretch="split"
    )
    statement_key = expr("IF(odd = 1 OR n % 2 = 1, -((n + 1) DIV 2), record)")
    sorted_fragments = expr(
        "sort_array(collect_list(struct(split, record, value))).value"
    )
    reassembled = array_join(sorted_fragments, _BLOCK_SEPARATOR).alias("value")
    return (
        running_counts.groupBy("file", statement_key).agg(reassembled).select("value")
    )


def _header_and_footer_files(next_ids: Mapping[str, int]) -> dict[str, str]:
    return {_HEADER: text.PREAMBLE, _RESTARTS: text.restarts(next_ids)}


def _has_text_column(table: Table) -> bool:
    return any(column.type == TEXT for column in table.fields)


def _parse_part_number(file_name: str) -> int:
    return int(re.match(r"part-(\d+)", file_name)[1])


def _require_manifest_match(name: str, actual: object, expected: object) -> None:
    if actual != expected:
        raise DumpError(
            f"The files of {name} hold {actual}, but the manifest lists {expected}"
        )


@contextmanager
def _wrap_read_errors(name: str) -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        raise DumpError(f"The files of {name} could not be read") from error
