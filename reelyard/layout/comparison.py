"""Benchmark the same queries against plain and optimised table layouts."""

import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from reelyard.audience.activity import viewings_per_user, watch_counts
from reelyard.catalogue.lookups import first_by_title
from reelyard.concurrency import run_concurrently
from reelyard.layout import grouped, movies
from reelyard.operators.frames import row_surplus, union_all
from reelyard.operators.lineage import save
from reelyard.sources.store import Store, Tables

_PAGE_SIZE = 20

# Implementations of each query for the baseline (`plain`) and optimised (`arranged`) layouts.
QUERIES: dict[str, dict[str, Callable[[Tables], DataFrame]]] = {
    "watch_counts": {
        "plain": lambda t: watch_counts(
            t["users"], viewings_per_user(t["plain_watch_history"])
        ),
        "arranged": lambda t: watch_counts(
            t["users"], grouped.summarise(t, "watch_history", viewings_per_user)
        ),
    },
    "first_by_title": {
        "plain": lambda t: first_by_title(t["movies"], _PAGE_SIZE),
        "arranged": lambda t: movies.get_title_page(t, 1, _PAGE_SIZE),
    },
    "archived_movies": {
        "plain": lambda t: t["movies"].where("status = 'archived'"),
        "arranged": lambda t: movies.filter_movies_by_code(t, status="archived"),
    },
}


def write_both_layouts(store: Store, source_tables: Mapping[str, DataFrame]) -> Tables:
    """Write plain and optimised copies of the tables, so both use the same writer and storage."""
    draft = store.draft()
    run_concurrently(
        store.spark,
        lambda: grouped.store_grouped(draft, source_tables, ["watch_history"]),
        lambda: movies.store_by_title(draft, source_tables["movies"]),
        lambda: movies.store_by_codes(draft, source_tables["movies"]),
        lambda: draft.replace("plain_watch_history", source_tables["watch_history"]),
        lambda: draft.replace("movies", source_tables["movies"]),
        lambda: draft.replace("users", source_tables["users"]),
    )
    return draft.commit()


def benchmark_layouts(tables: Tables) -> DataFrame:
    """Return the row count, rows missing from the other layout, and runtime per query and layout.

    Queries run sequentially, and each timing includes materialising the full result.
    """
    return union_all(_benchmark_query(tables, name) for name in QUERIES)


def _benchmark_query(tables: Tables, name: str) -> DataFrame:
    result_dfs, metric_exprs = [], []
    for sign, (layout, query) in zip((1, -1), QUERIES[name].items(), strict=True):
        start_time = time.perf_counter()
        result = save(query(tables))
        elapsed = time.perf_counter() - start_time
        result_dfs.append(result.rows)
        metric_exprs.append(
            f"""struct('{name}' AS query_name, '{layout}' AS layout_name,
                       {result.count}L AS result_rows,
                       coalesce(sum(greatest({sign} * surplus, 0)), 0) AS rows_differing,
                       {elapsed}D AS elapsed_seconds)"""
        )
    diff_df = row_surplus(*result_dfs)
    return diff_df.selectExpr(f"array({', '.join(metric_exprs)}) AS lines").selectExpr(
        "inline(lines)"
    )
