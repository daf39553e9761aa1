"""Parquet write options that enable data skipping for point lookups."""

# A row group is the smallest unit that a reader can skip without opening it.
ROWS_PER_GROUP = 32_768


def get_bloom_filter_options(*columns: str) -> dict[str, str]:
    """Return write options for small row groups with a Bloom filter on each given column.

    Min/max statistics prune row groups only on the file's sort column. A Bloom filter works on any
    column and costs about two bytes per row.
    """
    options = {"parquet.block.row.count.limit": str(ROWS_PER_GROUP)}
    for column in columns:
        options |= {
            f"parquet.bloom.filter.enabled#{column}": "true",
            f"parquet.bloom.filter.expected.ndv#{column}": str(ROWS_PER_GROUP),
            f"parquet.bloom.filter.fpp#{column}": "0.001",
        }
    return options
