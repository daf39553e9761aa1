"""Join rows to the top entries of a shared ranked list without expanding the whole list."""

from pyspark.sql import DataFrame

from reelyard.operators.joins import skew_join

_PAGE_SIZE = 16


def join_top_entries(
    requests: DataFrame, ranked_entries: DataFrame, join_key: str
) -> DataFrame:
    """Join each request on `join_key` to the entries whose 1-based `place` is within its `depth`.

    Joining on the key alone would compare every request with every entry of its list. Adding a
    page number to the join key keeps the work proportional to the output size.
    """
    requested_pages = requests.selectExpr(
        "*", f"explode(sequence(0L, (depth - 1) DIV {_PAGE_SIZE})) AS _page"
    )
    paged_entries = ranked_entries.selectExpr(
        "*", f"(place - 1) DIV {_PAGE_SIZE} AS _page"
    )
    return (
        skew_join(requested_pages, paged_entries, [join_key, "_page"])
        .where("place <= depth")
        .drop("_page", "depth")
    )
