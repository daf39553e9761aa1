"""Test the corpus jobs on sample and empty tables, and the end-to-end pipeline."""

import re

import pytest

import corpus_pipeline
from reelyard.llm import jobs, sql
from reelyard.llm.tables import read_table
from reelyard.operators.frames import literal_frame
from reelyard.operators.lineage import materialize_to_parquet
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_prose, words, write
from tests.support import bag, final_plan


@pytest.fixture(scope="module")
def nothing(spark, sample_data, tmp_path_factory):
    table_names = ("documents", "labels", "benchmark", "pages", "embeddings")
    source = str(sample_data / "sf0.001")
    empty_tables = {
        name: read_table(spark, source, name).limit(0) for name in table_names
    }
    return write(tmp_path_factory.mktemp("no_corpus"), **empty_tables)


@pytest.mark.parametrize(
    "job", [jobs.url_verdicts, jobs.shard_placement, jobs.declared_licenses]
)
def test_native_jobs_avoid_python_udfs_and_cross_joins(spark, sample_data, job):
    plan = final_plan(job(spark, str(sample_data / "sf0.001")))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_empty_rules_and_empty_benchmark_keep_all_rows(spark, sample_data, nothing):
    verdicts = jobs.url_verdicts(
        spark, str(sample_data / "sf0.001"), allow=(), block=()
    )
    assert set(bag(verdicts["rule", "verdict"])) == {(None, "allow")}
    docs = documents(spark, enumerate([*EDGE_CASE_TEXTS, random_prose(1, 50_000)]))
    assert bag(corpus_pipeline.keep_uncontaminated(spark, docs, nothing)) == bag(docs)


def test_deduplication_keeps_blank_texts_and_drops_long_near_duplicates(spark):
    long_text = random_prose(1, 50_000)
    docs = documents(
        spark, enumerate([None, None, "", "", " ", long_text, f"{long_text} More."])
    )
    assert bag(corpus_pipeline.keep_one_of_each(spark, docs, "")) == bag(
        docs.where("doc_id < 6")
    )


@pytest.mark.slow
def test_pipeline_end_to_end_on_sample_data(spark, sample_data):
    source = str(sample_data / "sf0.01")
    result_df = corpus_pipeline.run(spark, source).join(
        read_table(spark, source, "documents"), "doc_id"
    )
    assert (
        400 < result_df.count() == result_df.select("decoded_sha256").distinct().count()
    )
    assert result_df.where("decoded_sha256 <> sha2(text, 256)").isEmpty()


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path):
    clean = {n: random_prose(n) for n in range(80)}
    low_quality = {n: " | ".join(words(n, 40)) for n in range(100, 125)} | {
        125: None,
        126: "",
    }
    toxic = {
        n: f"{random_prose(n)} Dimwit {random_prose(-n, 5)}" for n in range(200, 220)
    }
    duplicates = {300: clean[1], 301: clean[2] + " Again."}
    contaminated = {400: random_prose(400) + " " + random_prose(999, 12)}
    texts = clean | low_quality | toxic | duplicates | contaminated
    label_rows = [(n, int(n not in low_quality), int(n in toxic)) for n in texts]
    source = write(
        tmp_path,
        labels=literal_frame(
            spark, label_rows, "doc_id bigint, quality int, toxic int"
        ),
        benchmark=literal_frame(
            spark, [(1, random_prose(999, 12))], "item_id bigint, text string"
        ),
    )
    docs = input_df = documents(
        spark, [*texts.items(), (3, clean[3]), (None, random_prose(500))]
    )
    remaining_ids = {*texts, None}
    *filters, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), dropped in zip(
        filters, (low_quality, toxic, duplicates, contaminated), strict=True
    ):
        docs, remaining_ids = (
            materialize_to_parquet(stage(spark, docs, source)),
            remaining_ids - dropped.keys(),
        )
        assert docs.dtypes == input_df.dtypes
        assert {row.doc_id for row in docs.collect()} == remaining_ids
    encoded = encode(spark, docs, source).collect()
    assert len(encoded) == len(clean) + 1
    assert all(row.n_tokens == len(row.ids) > 0 for row in encoded)
