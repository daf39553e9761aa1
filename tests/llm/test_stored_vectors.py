"""Test that vector codes and clusters are persisted and that new vectors can reuse their models."""

import json

import numpy as np
import pytest

from reelyard.llm import clustering, jobs, vector_codes
from reelyard.operators.frames import literal_frame
from tests.llm import plain_lloyd
from tests.llm.corpus import write
from tests.support import bag


def _random_vectors(seed, count):
    return (np.random.default_rng(seed).integers(-900, 900, (count, 8)) / 1024).tolist()


def _write_source(spark, source_dir, vectors):
    rows = [(n, vector, n % 2 or None) for n, vector in enumerate(vectors)]
    schema = "vec_id bigint, embedding array<float>, label int"
    return write(source_dir, embeddings=literal_frame(spark, rows, schema).coalesce(2))


@pytest.fixture(scope="module")
def first(spark, tmp_path_factory):
    return _write_source(
        spark, tmp_path_factory.mktemp("first"), [*_random_vectors(1, 400), None]
    )


@pytest.fixture(scope="module")
def later(spark, tmp_path_factory):
    return _write_source(
        spark, tmp_path_factory.mktemp("later"), _random_vectors(2, 30)
    )


def test_stored_codes_decode_with_reported_error_and_new_vectors_reuse_codebooks(
    spark, first, later, tmp_path
):
    old_dir = str(tmp_path / "old")
    new_dir = str(tmp_path / "new")
    initial_rows = jobs.compressed_vectors(
        spark, first, iterations=1, target=old_dir
    ).collect()
    incremental_rows = jobs.compressed_vectors(
        spark, later, target=new_dir, codebooks_from=old_dir
    ).collect()
    assert len({row.codebooks_sha256 for row in initial_rows + incremental_rows}) == 1
    runs = (
        (old_dir, initial_rows, _random_vectors(1, 400)),
        (new_dir, incremental_rows, _random_vectors(2, 30)),
    )
    for output_dir, rows, vectors in runs:
        decoded = dict(jobs.decompressed_vectors(spark, output_dir).collect())
        errors = [
            np.square(np.subtract(decoded[n], v) * 1024).sum()
            for n, v in enumerate(vectors)
        ]
        assert any(errors) and bag(enumerate(errors)) == bag(
            (r.vec_id, r.error) for r in rows
        )


def test_assigns_new_vectors_to_nearest_stored_centroid(spark, first, later, target):
    initial_df = jobs.vector_clusters(spark, first, 5, 8, iterations=1, target=target)
    assert bag(spark.read.parquet(target)) == bag(
        initial_df["vec_id", "cluster", "distance"]
    )
    centroids = clustering.read_centroids(spark, target).values[0].tolist()
    incremental_df = jobs.vector_clusters(spark, later, centroids_from=target)
    points = (plain_lloyd.integers(vector, 256) for vector in _random_vectors(2, 30))
    expected = (
        (n, *plain_lloyd.nearest(point, centroids)) for n, point in enumerate(points)
    )
    assert bag(incremental_df["vec_id", "cluster", "distance"]) == bag(expected)
    key_columns = ["cluster", "centroid_sha256"]
    assert (
        bag(incremental_df[key_columns]).keys() <= bag(initial_df[key_columns]).keys()
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        jobs.vector_clusters(spark, later, target=target, centroids_from=target)


@pytest.mark.parametrize("vectors", [[], [[2.0**100, -(2.0**70), 0.5, 0.0]]])
def test_empty_input_and_large_values_round_trip_exactly(
    spark, tmp_path, target, vectors
):
    jobs.compressed_vectors(
        spark, _write_source(spark, tmp_path, vectors), target=target
    )
    assert dict(jobs.decompressed_vectors(spark, target).collect()) == dict(
        enumerate(vectors)
    )


def test_rejects_missing_and_corrupt_codebooks(spark, tmp_path):
    with pytest.raises(ValueError, match="unfinished"):
        jobs.decompressed_vectors(spark, str(tmp_path))
    # Synthetic codebooks with a deliberately wrong checksum.
    corrupt_codebooks = {
        "scale": 1,
        "shape": [1, 1, 1],
        "sha256": "0" * 64,
        "values": [7],
    }
    (tmp_path / vector_codes.CODEBOOK_FILE).write_text(json.dumps(corrupt_codebooks))
    with pytest.raises(ValueError, match="digest"):
        jobs.decompressed_vectors(spark, str(tmp_path))
