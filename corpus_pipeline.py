"""Corpus pipeline: quality and toxicity filtering, deduplication, decontamination, tokenization.

Every stage takes the Spark session, the previous stage's output, and the source directory with
the `labels` and `benchmark` tables. The four filters return rows unchanged, including any extra
columns. Models are fitted on each stage's own input. All stages accept an empty table. Only the
first stage filters out null and blank texts. No stage truncates a text.
"""

from pyspark.sql import DataFrame, SparkSession

from reelyard.llm import byte_bpe
from reelyard.llm.decontamination import drop_contaminated
from reelyard.llm.near_duplicates import drop_near_duplicates
from reelyard.llm.quality import drop_low_quality, fit_quality
from reelyard.llm.tables import read_table, get_vocabulary_path
from reelyard.llm.toxicity import drop_toxic, fit_toxicity
from reelyard.operators.lineage import materialize_to_parquet

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank documents, and those a nearest-neighbour vote classes as low quality."""
    return drop_low_quality(
        docs, fit_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic after normalizing obfuscated words."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster and remove exact duplicate rows."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token `ids`, token count, and digests of the ids and decoded text per `doc_id`."""
    return byte_bpe.round_trip(
        docs, byte_bpe.read_ranks(get_vocabulary_path(RANK_FILE))
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
