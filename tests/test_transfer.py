"""Tests that dumps and database copies round-trip data without loss."""

import gzip
import json

import pytest

from reelyard import Store
from reelyard.sources.database import Database
from reelyard.transfer.restore import DumpReader
from tests.support import (
    NO_COALESCE_OR_BROADCAST_CONF,
    bag,
    local_path,
    settings,
    traffic,
)

RESTART_SEQUENCES_SQL = "".join(
    f"ALTER SEQUENCE seq_{name}_id RESTART START WITH 5;\n"
    for name in ("genre", "person", "movie", "user", "comment", "watch")
)


def _get_dump_folder(spark, target):
    return local_path(Store(spark, target).latest().locations["dump"].folders[0])


def _read_part_files(folder):
    return b"".join(
        part.read_bytes() for part in sorted(folder.glob("[!._]*"))
    ).decode()


def _truncate_to_seconds(row):
    return [
        v.replace(microsecond=0) if hasattr(v, "microsecond") else v
        for v in row.values()
    ]


def test_numbers_statements_across_files_and_splits_without_full_shuffle(
    spark, tmp_path
):
    # Synthetic dump script in which each genre_id equals its statement number.
    row_counts = dict(enumerate([1, 62, 63, 64, 65, 700, 2, 3000] * 3, start=1))
    for statement_no, row_count in row_counts.items():
        into_clauses = (
            f"  INTO genres (genre_id, name) VALUES ({statement_no}, 'g')\n" * row_count
        )
        with (tmp_path / f"{statement_no // 5}.sql").open("a") as file:
            file.write(f"INSERT ALL\n{into_clauses}SELECT * FROM dual;\n")
    (tmp_path / "sequences.sql").write_text(RESTART_SEQUENCES_SQL)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "70001",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, split_conf), traffic(spark) as metrics:
        reader = DumpReader(spark, str(tmp_path), {}, numbered=True)
        counts_df = (
            reader.statement_nos(reader.rows("genres")).groupBy("statement_no").count()
        )
        assert dict(counts_df.collect()) == row_counts
    assert metrics["shuffled_rows"] < sum(row_counts.values()) / 5
    numbered_df = reader.with_statement_no(reader.rows("genres"))
    assert bag(numbered_df) == {
        (statement_no, "g", statement_no): row_count
        for statement_no, row_count in row_counts.items()
    }


@pytest.mark.parametrize(
    "limits", [{}, NO_COALESCE_OR_BROADCAST_CONF], ids=["broadcast", "spread out"]
)
def test_validates_and_numbers_dump_in_few_scans(spark, tmp_path, limits):
    # Synthetic dump script in which one string literal contains lines that look like statements.
    format_movie_genre = (
        "  INTO movie_genres (movie_id, genre_id) VALUES ({}, NULL)\n".format
    )
    format_genre = "  INTO genres (genre_id, name) VALUES ({})\n".format
    format_insert = "INSERT ALL\n{}SELECT * FROM dual;\n".format
    embedded_sql = (
        f"a\n{format_insert(format_movie_genre(-1) * 600)}DROP TABLE genres;\n"
    )
    genre_clauses = (
        format_genre(f"1, '{embedded_sql}'")
        + format_genre("NULL, NULL") * 2
        + format_genre("2, ''")
    )
    script = (
        "-- It's made up\n"
        + format_insert(genre_clauses)
        + format_insert(format_movie_genre(7) * 200) * 200
        + RESTART_SEQUENCES_SQL
    )
    dump_path = tmp_path / "dump.sql"
    dump_path.write_text(script)
    with settings(spark, limits | {"spark.sql.files.maxPartitionBytes": "20011"}):
        with traffic(spark) as metrics:
            reader = DumpReader(spark, str(dump_path), {}, numbered=True)
        genre_rows = bag(reader.with_statement_no(reader.rows("genres")))
        movie_genre_rows = bag(reader.with_statement_no(reader.rows("movie_genres")))
    assert genre_rows == {(1, embedded_sql, 1): 1, (None, None, 1): 2, (2, "", 1): 1}
    assert movie_genre_rows == {
        (7, None, statement_no): 200 for statement_no in range(2, 202)
    }
    assert metrics["read_rows"] < 4.5 * script.count("\n")
