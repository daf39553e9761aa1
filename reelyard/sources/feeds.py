"""Readers for the four TSV feeds, stored as gzip files or as a table of raw lines.

The feeds use no quoting or escaping, so lines are simply split on tabs. With a CSV reader, one
unbalanced quote would merge the following lines into a single field.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, split

from reelyard.functions.evaluation import evaluate_once
from reelyard.operators.frames import literal_frame, union_all
from reelyard.operators.lineage import materialize_to_parquet
from reelyard.sources import files
from reelyard.sources.store import open_tables

VOTES = "title.ratings"
TITLES = "title.basics"
CREDITS = "title.principals"
NAMES = "name.basics"

# How the feeds represent a null value.
NULL_MARKER = r"\N"

# The header fields required by the load, mapped to their output column names.
FEED_FIELDS = {
    VOTES: {"tconst": "tconst", "numVotes": "num_votes"},
    TITLES: {
        "tconst": "tconst",
        "titleType": "title_type",
        "primaryTitle": "primary_title",
        "startYear": "start_year",
        "runtimeMinutes": "runtime_minutes",
        "genres": "genres",
    },
    CREDITS: {"tconst": "tconst", "nconst": "nconst", "category": "category"},
    NAMES: {
        "nconst": "nconst",
        "primaryName": "primary_name",
        "birthYear": "birth_year",
    },
}

# Headers for the `feed_lines` table, which stores only data lines.
FEED_LINES_HEADERS = {
    VOTES: "tconst averageRating numVotes".split(),
    TITLES: "tconst titleType primaryTitle startYear endYear runtimeMinutes genres".split(),
    CREDITS: "tconst ordering nconst category characters".split(),
    NAMES: "nconst primaryName birthYear deathYear".split(),
}

# Size of the line id range reserved for each file.
_LINES_PER_FILE = 2**40


class FeedError(ValueError):
    """Raised when a feed is missing or lacks required fields."""


@dataclass(frozen=True)
class Feeds:
    """Data lines (`line_id` in file order, `feed`, `raw_line`) and the header of each feed."""

    lines: DataFrame
    headers: Mapping[str, Sequence[str]]

    def __post_init__(self) -> None:
        for feed, fields in FEED_FIELDS.items():
            if missing := [
                name for name in fields if name not in self.headers.get(feed, ())
            ]:
                raise FeedError(f"The header of {feed} lacks {', '.join(missing)}")

    def parsed(self, feed: str) -> DataFrame:
        """Add a `well_formed` flag and the required fields (null if empty) to a feed's lines.

        The fields are left as strings.
        """
        header = list(self.headers[feed])
        no_line_breaks_sql = (
            "NOT contains(raw_line, char(10)) AND NOT contains(raw_line, char(13))"
        )
        return (
            self.lines.where(f"feed = '{feed}'")
            .withColumn("fields", evaluate_once(split("raw_line", "\t")))
            .selectExpr(
                *self.lines.columns,
                f"size(fields) = {len(header)} AND {no_line_breaks_sql} AS well_formed",
                *(
                    f"nullif(get(fields, {header.index(name)}), '') AS {column}"
                    for name, column in FEED_FIELDS[feed].items()
                ),
            )
        )

    def rows(self, feed: str) -> DataFrame:
        """Return the `line_id` and required fields of a feed's well-formed lines."""
        return (
            self.parsed(feed)
            .where("well_formed")
            .select("line_id", *FEED_FIELDS[feed].values())
        )

    def malformed(self) -> DataFrame:
        """Return the lines of all feeds that have the wrong field count or contain a line break."""
        return union_all(
            self.parsed(feed).where("NOT well_formed").select(*self.lines.columns)
            for feed in FEED_FIELDS
        )


def open_feeds(spark: SparkSession, source: str) -> Feeds:
    """Read the feeds from the `feed_lines` table in `source`, falling back to its feed files."""
    if files.exists(spark, f"{source}/feed_lines.parquet"):
        return Feeds(open_tables(spark, source)["feed_lines"], FEED_LINES_HEADERS)
    return read_feed_files(spark, source)


def read_feed_files(spark: SparkSession, directory: str) -> Feeds:
    """Read each feed's `<feed>.tsv.gz`: a gzip file or a directory of them, each with a header.

    Gzip is not splittable, so the files are materialized to Parquet once to let downstream stages
    run in parallel. A very large feed should be delivered as multiple part files.
    """
    raw_df = materialize_to_parquet(
        union_all(_read_numbered_lines(spark, directory, feed) for feed in FEED_FIELDS)
    )
    headers_df = raw_df.groupBy("feed", "file").agg(
        F.min("position"), min_by("raw_line", "position")
    )
    headers, offsets = {}, []
    for file_index, (feed, file, header_position, header) in enumerate(
        sorted(headers_df.collect())
    ):
        if headers.setdefault(feed, header.split("\t")) != header.split("\t"):
            raise FeedError(
                f"The header of {file} differs from the other parts of {feed}"
            )
        offsets.append((file, header_position, file_index * _LINES_PER_FILE))
    lines_df = (
        raw_df.join(
            literal_frame(spark, offsets, "file string, header_at bigint, base bigint"),
            "file",
        )
        .where("position > header_at")
        .selectExpr("base + position - header_at AS line_id", "feed", "raw_line")
    )
    return Feeds(lines_df, headers)


def _read_numbered_lines(spark: SparkSession, directory: str, feed: str) -> DataFrame:
    path = f"{directory}/{feed}.tsv.gz"
    if not files.exists(spark, path):
        raise FeedError(f"Feed file not found: {path}")
    return spark.read.text(path, lineSep="\n").selectExpr(
        f"'{feed}' AS feed",
        "_metadata.file_path AS file",
        "monotonically_increasing_id() AS position",
        "value AS raw_line",
    )
