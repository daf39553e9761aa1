"""Parse a SQL dump back into tables, in parallel even if it is a single large file.

Nearly every line is a complete data row. The lines are therefore aggregated once and the few
irregular ones are extracted. Statements are reassembled, validated and numbered from those two
small tables.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    split,
    substring,
    when,
)

from reelyard.functions.evaluation import evaluate_once
from reelyard.functions.literals import from_literal, literal_pattern
from reelyard.operators.frames import union_all
from reelyard.operators.joins import mark_matches
from reelyard.operators.lineage import Saved, checkpoint, save, materialize_to_parquet
from reelyard.operators.matching import drop_matching, mark_candidates
from reelyard.operators.windows import STRETCH_ROWS, add_running_aggregate
from reelyard.schema import AUTO_INCREMENT_TABLES, TABLES, TEXT, Table
from reelyard.sources import files
from reelyard.sources.store import Draft
from reelyard.transfer import dump_format as text

# Blank lines, comments and SQL client directives contain no data.
_IGNORED_LINE_PATTERN = r"\A(\z|--|SET |PROMPT|ALTER SESSION )[^\n]*\z"

_LINES_PER_PAGE = 256
_PAGE_KEY = ["file", "split", "page"]
_EXCERPT_LENGTH = 200

# Lines are aggregated in chunks of 64 (the `strip` column), as a bitmask with one bit per line.
_LINE_CHUNK_SQL = "line DIV 64 AS strip"
_LINE_BIT_SQL = "shiftleft(1L, int(line % 64))"


class DumpError(ValueError):
    """Raised when a dump is incomplete or contains a statement that cannot be parsed."""


class DumpReader:
    """A reader for a single- or multi-file dump. `names` maps tables to their names in the dump.

    Everything except data rows is validated eagerly. With `numbered`, rows also get a `line` column
    that maps to the `statement_no` of their INSERT, counted from 1 across the files in name order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        names: Mapping[str, str],
        numbered: bool = False,
    ):
        self._spark = spark
        self._path = path
        self._names = names
        self._lines = _stage_dump_lines(spark, path, names)
        lines = _ignore_quotes_in_comments(self._lines)
        paged_lines = lines.withColumn("page", expr(f"line DIV {_LINES_PER_PAGE}"))
        chunks = checkpoint(
            paged_lines.groupBy(*_PAGE_KEY, expr(_LINE_CHUNK_SQL)).agg(
                expr(f"bit_or({_LINE_BIT_SQL}) AS lines"), expr("sum(odd) AS odd")
            )
        )
        multiline_pages = _find_multiline_pages(chunks)
        irregular_lines = _filter_irregular_lines(paged_lines, multiline_pages)
        self._pieces = _find_row_fragments(irregular_lines, multiline_pages)
        self._rejoined = _rejoined(self._pieces)
        control_statements = checkpoint(self._whole_statements(irregular_lines, None))
        self.next_ids = _parse_next_ids(control_statements)
        self._strips = (
            _count_inserts_by_chunk(chunks, control_statements) if numbered else None
        )
        self._extra = ["line"] if numbered else []

    def rows(self, name: str) -> DataFrame:
        """Parse a table's rows. A malformed row or a value invalid for its type fails the job."""
        statements = self._whole_statements(self._lines, name)
        return parse_rows(TABLES[name], statements, self._names, self._extra)

    def with_statement_no(self, df: DataFrame) -> DataFrame:
        """Replace the `line` column with each row's `statement_no`."""
        joined = df.selectExpr("*", _LINE_CHUNK_SQL, f"{_LINE_BIT_SQL} AS bit").join(
            self._strips, "strip"
        )
        return _numbered(joined).select(*df.drop("line").columns, "statement_no")

    def statement_nos(self, df: DataFrame) -> DataFrame:
        """Return only the `statement_no` of each row, shuffling just one row per chunk."""
        bitmasks = df.groupBy(expr(_LINE_CHUNK_SQL)).agg(
            expr(f"bit_or({_LINE_BIT_SQL}) AS held")
        )
        return _numbered(
            bitmasks.join(self._strips, "strip")
            .selectExpr("*", "explode(sequence(0, 63)) AS line")
            .withColumn("bit", expr(_LINE_BIT_SQL))
            .where("(held & bit) <> 0")
        ).select("statement_no")

    def check_manifest(self, row_counts: Mapping[str, int]) -> None:
        """Raise `DumpError` if the dump has a manifest and its row counts do not match."""
        manifest_path = f"{self._path}/{text.MANIFEST}"
        if files.exists(self._spark, manifest_path):
            expected = json.loads(files.read_text(self._spark, manifest_path))["rows"]
            if row_counts != expected:
                raise DumpError(
                    f"The manifest lists {expected}, but the files hold {row_counts}"
                )

    def _whole_statements(self, lines: DataFrame, name: str | None) -> DataFrame:
        """Return the complete `statement` of each table row, or non-row statements for None."""
        table_filter = _table_filter_sql(name)
        statements = lines.where(table_filter).select(*self._rejoined.columns)
        if count := self._pieces.metrics[name or "others"]:
            fragments = replace(
                self._pieces.where(table_filter).only("line"), count=count
            )
            statements = union_all(
                [
                    drop_matching(statements, fragments),
                    self._rejoined.where(table_filter),
                ]
            )
        # A complete statement ends outside quotes, so a trailing CR is part of the line ending.
        strip_cr_sql = r"IF(endswith(statement, '\r'), left(statement, length(statement) - 1), statement)"
        return statements.withColumn("statement", expr(strip_cr_sql))


def restore_tables(draft: Draft, path: str, names: Mapping[str, str]) -> dict[str, int]:
    """Overwrite the ten tables and the id counters from the dump, and return the row counts."""
    dump = DumpReader(draft.spark, path, names)
    row_counts = draft.replace_all({name: dump.rows(name) for name in TABLES})
    dump.check_manifest(row_counts)
    draft.next_ids.update(dump.next_ids)
    return row_counts


def _table_filter_sql(name: str | None) -> str:
    return f"table_name = '{name}'" if name else "table_name IS NULL"


def _stage_dump_lines(
    spark: SparkSession, path: str, names: Mapping[str, str]
) -> DataFrame:
    """Stage each line as a `statement`, with a `table_name` if it has a data row's prefix."""
    value = col("value")
    table_name = coalesce(
        *(
            when(value.startswith(text.row_start(t, names)), t.name)
            for t in TABLES.values()
        )
    )
    quote_count = octet_length(value) - octet_length(F.replace(value, lit("'")))
    return materialize_to_parquet(
        spark.read.text(path, lineSep="\n").select(
            value.alias("statement"),
            table_name.alias("table_name"),
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("line"),
            (quote_count % 2).alias("odd"),
        ),
        compression="zstd",
    )


def _rejoined(fragments: Saved) -> DataFrame:
    """Reassemble each multiline statement, keeping the position of its first line."""
    sorted_fragments = expr(
        "sort_array(collect_list(struct(split, line, statement, table_name))) AS parts"
    )
    return checkpoint(
        fragments.rows.groupBy("file", "row_no")
        .agg(sorted_fragments)
        .select(
            array_join("parts.statement", "\n").alias("statement"),
            "file",
            *(
                col("parts")[0][column].alias(column)
                for column in ("table_name", "split", "line")
            ),
        )
    )


def _ignore_quotes_in_comments(lines: DataFrame) -> DataFrame:
    """Clear the `odd` quote flag on comments and client directives outside string literals.

    No literal is open after an odd-quote line that looks like a comment: either it is a comment, or
    it closed a literal. So it is a real comment if an even number of other odd-quote lines lie
    between it and the previous such line.
    """
    is_comment = (
        col("statement").rlike(_IGNORED_LINE_PATTERN).cast("int").alias("comment")
    )
    odd_quote_lines = save(
        lines.where("odd = 1").select("file", "split", "line", is_comment),
        n="sum(comment)",
    )
    if not odd_quote_lines.metrics["n"]:
        return lines
    running_counts = add_running_aggregate(
        odd_quote_lines.rows,
        "so_far",
        "sum",
        "comment",
        by=["file"],
        order_by=["line"],
        stretch="split",
    )
    comments = save(
        running_counts.groupBy("file", expr("so_far - comment"))
        .agg(
            expr("max(IF(comment = 1, line, NULL)) AS line"),
            expr("sum(1 - comment) others"),
        )
        .where("line IS NOT NULL AND others % 2 = 0")
        .select("line")
    )
    flagged = mark_matches(lines, comments.lookup, "is_comment")
    return flagged.withColumn("odd", expr("IF(is_comment, 0, odd)")).drop("is_comment")


def _count_inserts_by_chunk(
    chunks: DataFrame, control_statements: DataFrame
) -> DataFrame:
    """Return each chunk's bitmasks of `lines` and INSERT `starts`, and the INSERTs `before` it.

    A chunk that spans several files or input splits has one row for each.
    """
    insert_starts = control_statements.where(f"statement = '{text.BLOCK_START}'")
    combined = union_all(
        [
            chunks,
            insert_starts.selectExpr(
                "file", "split", _LINE_CHUNK_SQL, f"{_LINE_BIT_SQL} AS starts"
            ),
        ]
    )
    bitmasks = combined.groupBy("file", "split", "strip").agg(
        expr("bit_or(lines) AS lines"), expr("coalesce(bit_or(starts), 0L) AS starts")
    )
    running_counts = add_running_aggregate(
        materialize_to_parquet(bitmasks),
        "through",
        "sum",
        "bit_count(starts)",
        by=[],
        order_by=["strip"],
        stretch=f"struct(file, split, strip DIV {STRETCH_ROWS})",
    )
    prior_inserts_sql = "through - bit_count(starts) AS before"
    return materialize_to_parquet(
        running_counts.selectExpr("strip", "lines", "starts", prior_inserts_sql)
    )


def _numbered(df: DataFrame) -> DataFrame:
    """Add `statement_no` to rows that have a `bit` column and are already joined to their chunk."""
    statement_no_sql = (
        "before + bit_count(starts & shiftrightunsigned(-1L, 63 - int(line % 64)))"
    )
    return df.where("(lines & bit) <> 0").withColumn(
        "statement_no", expr(statement_no_sql)
    )


def _find_multiline_pages(chunks: DataFrame) -> Saved:
    """Find pages that overlap a multiline literal, with per-page and running odd-quote line counts.

    Quotes inside a literal are escaped by doubling, so a line with an odd number of quotes opens or
    closes one. A running count of such lines groups the fragments of a row, regardless of content.
    It is computed per page first, so only the few pages with a multiline literal are shuffled.
    """
    pages = add_running_aggregate(
        chunks.groupBy(*_PAGE_KEY).agg(expr("sum(odd) AS on_page")),
        "through_page",
        "sum",
        "on_page",
        by=["file"],
        order_by=["page"],
        stretch="split",
    )
    multiline_pages = save(pages.where("on_page > 0 OR through_page % 2 = 1"))
    parity_by_file = multiline_pages.rows.groupBy("file").agg(
        expr("sum(on_page) % 2 = 1 AS is_open")
    )
    if unterminated := parity_by_file.where("is_open").first():
        raise DumpError(f"A quoted text is never closed in {unterminated.file}")
    return multiline_pages


def _filter_irregular_lines(lines: DataFrame, multiline_pages: Saved) -> DataFrame:
    """Keep non-row lines and lines `near` a multiline literal. All others are complete rows."""
    pages = multiline_pages.only("page")
    flagged = mark_candidates(lines, replace(pages, rows=pages.rows.distinct()), "near")
    return checkpoint(flagged.where("near OR table_name IS NULL"))


def _find_row_fragments(irregular_lines: DataFrame, multiline_pages: Saved) -> Saved:
    """Find lines that start or end inside a string literal. Fragments of a row share a `row_no`.

    The metrics count the fragments that have each table's row prefix, and the rest as `others`.
    """
    candidates = irregular_lines.where("near").join(multiline_pages.lookup, _PAGE_KEY)
    count_exprs = {
        name or "others": f"count_if({_table_filter_sql(name)})"
        for name in (*TABLES, None)
    }
    return save(
        add_running_aggregate(
            candidates,
            "so_far",
            "sum",
            "odd",
            by=_PAGE_KEY,
            order_by=["line"],
            stretch=None,
        )
        .withColumn("so_far", expr("through_page - on_page + so_far"))
        .where("odd = 1 OR so_far % 2 = 1")
        .withColumn("row_no", expr("(so_far + 1) DIV 2"))
        .select("statement", "table_name", "file", "split", "line", "row_no"),
        **count_exprs,
    )


def _parse_next_ids(control_statements: DataFrame) -> dict[str, int]:
    """Validate the non-row statements, and return the next id of each auto-increment table."""
    statement = col("statement")
    restart_values = {
        table.name: regexp_extract(
            statement,
            rf"\A{text.RESTART.format(sequence=table.sequence, next_id='(.+)')}\z",
            1,
        ).try_cast("bigint")
        for table in AUTO_INCREMENT_TABLES
    }
    is_valid = (
        statement.isin(text.BLOCK_START, text.BLOCK_END, text.COMMIT)
        | statement.rlike(_IGNORED_LINE_PATTERN)
        | coalesce(*restart_values.values()).isNotNull()
    )
    invalid_excerpt, unclosed_blocks, *next_ids = control_statements.agg(
        F.min(when(~is_valid, substring(statement, 1, _EXCERPT_LENGTH))),
        count_if(statement == text.BLOCK_START) - count_if(statement == text.BLOCK_END),
        *map(F.max, restart_values.values()),
    ).first()
    if invalid_excerpt is not None:
        raise DumpError(f"Cannot read statement: {invalid_excerpt!r}")
    if unclosed_blocks:
        raise DumpError(
            f"Not every {text.BLOCK_START} is closed by one {text.BLOCK_END}"
        )
    if None in next_ids:
        raise DumpError("The dump is cut short: it does not restart all six sequences")
    return dict(zip(restart_values, next_ids, strict=True))


def parse_rows(
    table: Table,
    df: DataFrame,
    names: Mapping[str, str],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse each `statement` into a typed row of the table, passing `extra_columns` through."""
    prefix_length = len(text.row_start(table, names).encode())
    # Slice as binary: byte offsets are constant-time, while string offsets need a character scan.
    slice_sql = f"substr(binary(statement), {prefix_length + 1}, octet_length(statement) - {prefix_length + 1})"
    values = expr(f"string({slice_sql})")
    values_pattern = ", ".join(literal_pattern(field.type) for field in table.fields)
    is_valid = values.rlike(rf"\A{values_pattern}\z") & col("statement").endswith(")")
    error_sql = (
        f"raise_error('Cannot read statement: ' || left(statement, {_EXCERPT_LENGTH}))"
    )
    literals = when(is_valid, _split_literals(table, values)).otherwise(expr(error_sql))
    columns = []
    for position, column in enumerate(table.fields):
        literal = f"literals[{position}]"
        value = f"coalesce({from_literal(literal, column.type)}, {error_sql})"
        columns.append(f"IF({literal} = 'NULL', NULL, {value}) AS {column.name}")
    return df.withColumn("literals", evaluate_once(literals)).selectExpr(
        *columns, *extra_columns
    )


def _split_literals(table: Table, values: Column) -> Column:
    types = {field.type for field in table.fields}
    if TEXT not in types:
        return split(values, ", ")
    return regexp_extract_all(
        values, lit("|".join(sorted(map(literal_pattern, types)))), 0
    )
