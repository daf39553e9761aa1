"""Test that k-NN quality scores match a brute-force vote and classify held-out text correctly."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from reelyard.llm import jobs, quality
from reelyard.llm.labels import is_held_out, sample_training_data
from reelyard.llm.tables import read_table
from reelyard.operators.frames import literal_frame
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_prose, words
from tests.support import bag


def _make_text(n):
    word_list = words(n, 30)
    low_quality_texts = (
        " | ".join(word_list),
        "%%% ".join(word_list),
        " ".join(sorted(word_list[:5] * 6)),
    )
    return low_quality_texts[n // 3 % 3] if n % 3 == 0 else random_prose(n)


@pytest.fixture(scope="module")
def corpus(spark):
    labels = [(n, int(n % 3 > 0 and n % 31 > 0)) for n in range(200)] + [
        (1, None),
        (None, 0),
    ]
    docs = documents(
        spark, [(n, _make_text(n)) for n in range(200)] + [(2, _make_text(2))] * 50
    )
    return docs, literal_frame(spark, labels, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(corpus):
    return quality.fit_quality(*corpus)


def test_scores_match_weighted_knn_vote(spark, model):
    texts = [_make_text(n) for n in range(1002, 1302)]
    scores = dict(
        quality.score_quality(documents(spark, enumerate(texts)), model).collect()
    )
    latent = quality._project_to_latent(
        quality.compute_term_weights(pa.array(texts)), model.centre, model.basis
    )
    for n, vector in enumerate(latent.astype(int)):
        cosines = model.vectors.astype(int) @ vector
        is_neighbour = cosines >= sorted(cosines)[-model.neighbours]
        assert scores[n] == pytest.approx(
            np.average(model.labels[is_neighbour], weights=cosines[is_neighbour])
        )
        assert (scores[n] >= quality.DEFAULT_THRESHOLD) == (n % 3 > 0)


def test_vote_includes_all_ties_for_kth_neighbour(model):
    texts = pa.array([random_prose(1)])
    latent = quality._project_to_latent(
        quality.compute_term_weights(texts), model.centre, model.basis
    )
    labels = np.array([False, False, False, True])
    tied_model = replace(
        model, vectors=np.repeat(latent, 4, axis=0), labels=labels, neighbours=2
    )
    assert tied_model.score(texts).tolist() == [0.25]


def test_score_depends_only_on_text_for_edge_cases_and_duplicates(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        random_prose(1, 100_000),
        random_prose(2) + " | junk" * 5000,
    ]
    rows = [*enumerate(texts), *((None, text) for text in texts)]
    scores = [
        row.score
        for row in quality.score_quality(documents(spark, rows), model).collect()
    ]
    assert scores[: len(texts)] == scores[len(texts) :] and all(
        0 <= score <= 1 for score in scores
    )
    assert (
        scores[:3] == [0, 0, 0] and scores[-2] >= quality.DEFAULT_THRESHOLD > scores[-1]
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(corpus):
    docs, labels = corpus
    sample = bag(sample_training_data(docs, labels, "quality", 20))
    assert len(sample) == sample.total() == 20
    assert sample == bag(
        sample_training_data(docs.repartition(5), labels, "quality", 20)
    )


def test_training_excludes_held_out_labels(corpus):
    docs, labels = corpus
    untrained_model = quality.fit_quality(docs, labels.where(is_held_out()))
    assert {
        row.score for row in quality.score_quality(docs, untrained_model).collect()
    } == {0.5}


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    source = str(sample_data / "sf0.01")
    scored_df = jobs.quality_scores(spark, source).join(
        read_table(spark, source, "labels"), "doc_id"
    )
    assert (
        np.mean(
            [r.quality == r.predicted for r in scored_df.where("held_out").collect()]
        )
        >= 0.97
    )
