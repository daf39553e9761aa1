"""Test helpers for writing input tables, comparing results and inspecting Spark execution."""

import gzip
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reelyard.schema import RAW_INPUTS, TABLES

SCHEMAS = {name: table.struct for name, table in TABLES.items()} | RAW_INPUTS
NOON = datetime(2025, 1, 15, 12)


def as_dicts(name: str, rows: Iterable[tuple | dict]) -> list[dict]:
    """Convert rows to dicts using the table schema. Columns omitted from a dict default to null."""
    columns = SCHEMAS[name].names
    return [
        (
            dict.fromkeys(columns) | row
            if isinstance(row, dict)
            else dict(zip(columns, row))
        )
        for row in rows
    ]


def write_file(path: Path, name: str, rows: Iterable[tuple | dict]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(as_dicts(name, rows), to_arrow_schema(SCHEMAS[name])), path
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all input tables and return their directory. Unspecified tables are written empty."""
    for name in SCHEMAS:
        write_file(
            data_dir / f"{name}.parquet" / "initial.parquet", name, tables.get(name, ())
        )
    return str(data_dir)


def write_feeds(
    feed_dir: Path, overrides: dict[str, list[str] | None] | None = None
) -> str:
    """Write the four gzipped feeds for two sample movies and return their directory.

    `overrides` maps a feed name to replacement lines, or to None to omit that file.
    """
    feeds = {
        "title.ratings": ["tconst\tnumVotes", "tt1\t1000", "tt2\t2000"],
        "title.basics": [
            "tconst\ttitleType\tprimaryTitle\tstartYear\truntimeMinutes\tgenres",
            "tt1\tmovie\tOne\t1999\t90\tHeist,Fable",
            "tt2\tmovie\tTwo\t2001\t1\t\\N",
        ],
        "title.principals": [
            "tconst\tnconst\tcategory",
            "tt1\tnm1\tself",
            "tt1\tnm1\tactor",
        ],
        "name.basics": ["nconst\tprimaryName\tbirthYear", "nm1\tAnn\t1980"],
    }
    for feed, lines in (feeds | (overrides or {})).items():
        if lines is not None:
            text = "".join(f"{line}\n" for line in lines)
            (feed_dir / f"{feed}.tsv.gz").write_bytes(gzip.compress(text.encode()))
    return str(feed_dir)


def movie(movie_id: int, **values) -> dict:
    """Build a movie row from valid defaults, overriding any columns given in `values`."""
    (defaults,) = as_dicts(
        "movies",
        [
            (
                movie_id,
                f"tt{movie_id}",
                f"M{movie_id}",
                2000,
                90,
                "HD",
                "available",
                NOON,
            )
        ],
    )
    return defaults | values


def user(user_id: int) -> tuple:
    """Build a valid user row with a synthetic email address and password hash."""
    return (
        user_id,
        f"u{user_id}",
        f"u{user_id}@test.example",
        "made-up",
        None,
        "Y",
        NOON,
    )


def statements(
    *entries: tuple[int | None, str, dict] | tuple[int | None, str]
) -> list[dict]:
    """Build change log rows from `(txn_id, kind[, values])` tuples, with change IDs from 1."""
    return [
        {
            "change_id": change_id,
            "txn_id": txn_id,
            "logged_at": NOON,
            "kind": kind,
            **dict(*values),
        }
        for change_id, (txn_id, kind, *values) in enumerate(entries, start=1)
    ]


def get_reference_sql(job: Callable) -> str | None:
    """Return a job's reference SQL from its sibling `sql` module, or None if it has none."""
    module_name = job.__module__.replace(".jobs", ".sql")
    constant_name = f"{job.__name__.upper()}_SQL"
    return find_spec(module_name) and getattr(
        import_module(module_name), constant_name, None
    )


def run_sql(data_dir: str | Path, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the Parquet tables in a directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection.sql(sql)


def bag(rows: DataFrame | Iterable[tuple | dict]) -> Counter:
    """Return rows as an unordered multiset, with floats rounded to nine significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value * (1 + 1e-12):.9g}") if isinstance(value, float) else value
            for value in (row.values() if isinstance(row, dict) else row)
        )
        for row in rows
    )


def assert_matches_sql(actual_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the query, ignoring row order."""
    expected = run_sql(data_dir, sql)
    assert actual_df.columns == expected.columns
    assert bag(actual_df) == bag(expected.fetchall())


def local_path(uri: str) -> Path:
    """Convert a store's `file:` URI to a local path."""
    return Path(uri.removeprefix("file:"))


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def plan_metrics(df: DataFrame, node_prefix: str, metric: str) -> list[int]:
    """Execute a DataFrame and return a metric for each matching plan node, e.g. `Scan parquet`.

    The DataFrame must not have been executed before.
    """
    df.collect()
    metric_values = []
    queue = [df._jdf.queryExecution().executedPlan()]
    for plan in queue:
        name = plan.nodeName()
        if name.startswith(node_prefix):
            metric_values.append(plan.metrics().apply(metric).value())
        if name == "AdaptiveSparkPlan":
            queue.append(plan.executedPlan())
        elif name.endswith("QueryStage"):
            queue.append(plan.plan())
        queue += [plan.children().apply(n) for n in range(plan.children().size())]
    return metric_values


def rows_read(df: DataFrame) -> int:
    """Execute a fresh DataFrame and return the number of Parquet rows read after data skipping."""
    return sum(plan_metrics(df, "Scan parquet", "numOutputRows"))


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Track input, shuffle, output and result-size metrics for the Spark jobs run in the block.

    The yielded counter is only populated after the block exits.
    """
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    totals = Counter()
    sc.addJobTag(job_tag)
    try:
        yield totals
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(
        jvm_sc.statusStore().lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    ):
        totals.update(
            read_rows=stage.inputRecords(),
            shuffled_rows=stage.shuffleWriteRecords(),
            written_bytes=stage.outputBytes(),
            collected_bytes=stage.resultSize(),
        )
    assert totals, "no job was seen"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Make Spark plan small inputs like large ones, with multiple partitions and shuffle joins.
NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
