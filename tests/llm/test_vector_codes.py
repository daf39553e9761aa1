"""Tests that lookup-table product quantisation matches brute force for any values and partitioning."""

import math
from collections import Counter

import numpy as np
import pytest

from reelyard.llm import lloyd, vector_codes
from reelyard.operators.frames import literal_frame
from tests.llm import plain_lloyd
from tests.llm.corpus import add_conflicting_columns
from tests.support import NO_COALESCE_OR_BROADCAST_CONF, bag, settings

INVALID_VECTORS = [None, [None] * 8, [1.0, math.nan], [-math.inf] * 8]


def _make_embeddings(spark, rows):
    df = literal_frame(spark, rows, "vec_id bigint, embedding array<float>, tag int")
    extra_columns = {
        name: df.tag for name in ("label", "code", "error", "nearest", "distance")
    }
    return add_conflicting_columns(df).withColumns(extra_columns).repartition(3)


@pytest.mark.parametrize("size", [1, 1000, 2**20, 2**70])
@pytest.mark.parametrize("cells", [vector_codes.TABLE_CELLS, 500])
def test_lookup_tables_find_nearest_centroid_with_ties_and_large_values(
    monkeypatch, size, cells
):
    monkeypatch.setattr(vector_codes, "TABLE_CELLS", cells)
    points = np.random.default_rng(1).integers(-3, 4, (600, 5)).astype(object) * size
    centroids = points[[*range(20), 0, 1]]
    actual = zip(
        *(array.tolist() for array in vector_codes.nearest_entries(points, centroids))
    )
    assert list(actual) == [
        plain_lloyd.nearest(point, centroids.tolist()) for point in points.tolist()
    ]


def test_training_matches_reference_on_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(lloyd, "BLOCK_VALUES", 200)
    vectors = np.random.default_rng(2).uniform(-0.01, 0.01, (150, 7)).tolist()
    vectors[::3] = [vectors[0]] * 50
    vectors[1], vectors[2], vectors[4] = [1e30, -3e38], [], [-1e-30]
    valid_rows = [(n, vector, n % 4 or None) for n, vector in enumerate(vectors)]
    valid_rows += [valid_rows[-1], (None, vectors[5], 1)]
    embeddings_df = _make_embeddings(
        spark, valid_rows + [(-1, vector, 1) for vector in INVALID_VECTORS]
    )

    points = [
        plain_lloyd.integers(v + [0] * (8 - len(v)), 1024) for _, v, _ in valid_rows
    ]
    subspaces = [[point[n : n + 2] for point in points] for n in range(0, 8, 2)]
    expected_codebooks = [
        plain_lloyd.run_lloyd_iterations(subspace, subspace[:9], 4)
        for subspace in subspaces
    ]
    assignments = zip(
        *(
            [plain_lloyd.nearest(p, codebook) for p in subspace]
            for subspace, codebook in zip(subspaces, expected_codebooks)
        )
    )
    expected_codes = [
        (bytes(n for n, _ in assignment), sum(error for _, error in assignment))
        for assignment in assignments
    ]
    error_by_label = Counter()
    for (_, _, label), (_, error) in zip(valid_rows, expected_codes, strict=True):
        error_by_label[label] += error

    codebooks = vector_codes.fit_codebooks(embeddings_df, entries=9)
    assert codebooks.values.tolist() == expected_codebooks
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        codes_df = vector_codes.encode(embeddings_df, codebooks, ["vec_id", "label"])
        assert bag(vector_codes.with_label_errors(codes_df)) == bag(
            (n, label, *code, error_by_label[label])
            for (n, _, label), code in zip(valid_rows, expected_codes)
        )


def test_round_trip_is_lossless_with_fewer_vectors_than_centroids(spark):
    vectors = {1: [0.5, -0.25, 3.0, 70_000.0], 2: [0.0, 1.0, 3.0, -2.0]}
    embeddings_df = _make_embeddings(
        spark, [(n, vector, 0) for n, vector in vectors.items()]
    )
    codebooks = vector_codes.fit_codebooks(embeddings_df)
    codes_df = vector_codes.encode(embeddings_df, codebooks)
    assert bag(codes_df) == bag([(1, b"\0\0\0\0", 0), (2, b"\1\1\0\1", 0)])
    assert dict(vector_codes.decode(codes_df, codebooks).collect()) == vectors


@pytest.mark.parametrize(
    ("vector", "expected"), [(None, []), ([], [(1, b"\0\0\0\0", 0)])]
)
def test_encode_handles_null_and_empty_vectors(spark, vector, expected):
    embeddings_df = _make_embeddings(spark, [(1, vector, 0), (2, [math.nan], 0)])
    codes_df = vector_codes.encode(
        embeddings_df, vector_codes.fit_codebooks(embeddings_df)
    )
    assert bag(codes_df) == bag(expected)


def test_raises_when_quantisation_error_overflows_int64(spark):
    embeddings_df = _make_embeddings(spark, [(1, [0.0] * 4, 0), (2, [1e30] * 4, 0)])
    with pytest.raises(Exception, match="OverflowError"):
        vector_codes.encode(
            embeddings_df, vector_codes.fit_codebooks(embeddings_df, entries=1)
        ).collect()
