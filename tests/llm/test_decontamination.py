"""Test exact benchmark n-gram matching, with one or more broadcasts, and removal of the matches."""

import pytest

from reelyard.llm import decontamination, jobs
from reelyard.llm.sql import BENCHMARK_OVERLAP_SQL
from reelyard.operators.frames import literal_frame
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_prose, words, write
from tests.support import assert_matches_sql, bag

BENCHMARK_ITEM = words(1, 25)


@pytest.fixture(scope="module")
def tables(spark):
    items = [
        (2, " ".join(BENCHMARK_ITEM)),
        (10, " ".join(BENCHMARK_ITEM[:12])),
        (3, "Éa, b"),
        (3, "yes " * 12),
    ]
    items += [(4, None), (5, "?!"), (None, "no id")]
    texts = [
        "Über " + "--".join(BENCHMARK_ITEM[3:15]).upper() + " after",
        " ".join(BENCHMARK_ITEM[:9]),
        " ".join(BENCHMARK_ITEM[9:18]),
        f"{random_prose(2, 3000)} {' '.join(BENCHMARK_ITEM)}",
        "éa b Éa B Éa b",
        "yes " * 40,
        "No id.",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, [*enumerate(texts), (0, texts[0])])
    return docs, literal_frame(spark, items, "item_id bigint, text string")


def test_overlap_matches_sql_on_edge_cases(spark, tables, tmp_path):
    source = write(tmp_path, documents=tables[0], benchmark=tables[1])
    assert_matches_sql(
        jobs.benchmark_overlap(spark, source), tmp_path, BENCHMARK_OVERLAP_SQL
    )


def test_chunked_broadcast_matches_single_broadcast(tables):
    single_df = decontamination.scan_for_benchmark(*tables)
    chunked_df = decontamination.scan_for_benchmark(*tables, max_broadcast_text=100)
    assert sorted(map(str, chunked_df.collect())) == sorted(
        map(str, single_df.collect())
    )


def test_removes_contaminated_spans_or_documents(tables):
    docs = tables[0]
    cleaned_df = decontamination.remove_contaminated_spans(*tables)
    assert {row.text for row in cleaned_df.where("doc_id IN (0, 4)").collect()} == {
        "Über  after",
        "éa b ",
    }
    is_clean = "doc_id NOT IN (0, 3, 4, 5, 6)"
    assert bag(decontamination.drop_contaminated(*tables)) == bag(docs.where(is_clean))
    assert bag(cleaned_df.where(is_clean)) == bag(docs.where(is_clean))


def test_finds_match_at_end_of_text_larger_than_batch(spark, tables):
    docs = documents(
        spark, [(None, "filler " * 700_000 + " ".join(BENCHMARK_ITEM[-10:]))]
    )
    (row,) = (
        decontamination.scan_for_benchmark(docs, tables[1]).drop("clean_text").collect()
    )
    assert row[:4] == (None, 700_010, 10, ["2"]) and row.spans[0].start == 4_900_000
