"""Helpers for building small test corpora. All texts, including the insults, are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelyard.operators.frames import literal_frame

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "x",
    "ÀÉ İstanbul ß 日本語 🎬\u00a0end\u2003 \u3000",
    "nul\0byte, it's <|endoftext|>  2024\n\nNext.\nLine \x1c\x85 ",
)

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "row score key node label digest token words rule host ids rank number a.b".split()
)
_SYLLABLES = "ba ke lo mi nu ra se ti vo za der lin pos tur".split()


def words(seed: int, count: int) -> list[str]:
    """Generate random words, deterministic for a given seed."""
    rng = Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(seed: int, count: int = 60) -> str:
    """Generate `count` random words grouped into sentences."""
    word_list = words(seed, count)
    return " ".join(
        " ".join(word_list[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns({name: lit("extra") for name in _CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of `doc_id` and `text`, plus the conflicting columns."""
    return add_conflicting_columns(
        literal_frame(spark, rows, "doc_id bigint, text string")
    ).coalesce(3)


def write(source_dir: Path, **tables: DataFrame) -> str:
    """Write each table as Parquet under the source directory and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(str(source_dir / f"{name}.parquet"))
    return str(source_dir)
