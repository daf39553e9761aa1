"""Text quality scoring with a weighted k-nearest-neighbours classifier.

Each text is represented by term frequencies over four feature groups: words, word shapes such as
`Aa,`, word lengths, and repeats of a recent word. Latent semantic analysis (LSA), fitted on the
labelled texts, reduces these to a low-dimensional vector. The labelled vectors are broadcast, and
documents are compared against all of them, one block at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from reelyard.llm.arrays import to_list_array, offsets_to_row_indices
from reelyard.llm.labels import sample_training_data
from reelyard.llm.memory import release_driver_memory
from reelyard.llm.tasks import (
    PACKED_ROW_COLUMNS,
    map_batches,
    pack_rows,
    share,
    select_texts,
    unpack_rows,
)
from reelyard.llm.words import (
    NOT_WHITESPACE,
    bytes_to_texts,
    hash_texts,
    split_words,
    text_bytes,
    translate,
)

DEFAULT_THRESHOLD = 0.3
NUM_NEIGHBOURS = 9
LATENT_DIMENSIONS = 48

# Maximum number of training examples. Limits the model to 2 MB and fitting to 100 MB of memory.
MAX_EXAMPLES = 6000

_WORD_TERMS = 512
_SHAPE_TERMS = 251
_LENGTH_TERMS = 16
_REPEAT_TERMS = 4
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _LENGTH_TERMS + _REPEAT_TERMS
_BLOCK_SIZE = 128

# Unit vectors are scaled by this factor and rounded to integers. Their dot products are then exact
# in float32, so a score does not depend on which other documents are in the same block.
_QUANTIZATION_SCALE = 2048


def _get_byte_shape(byte: int) -> int:
    character = chr(byte)
    if byte > 0x7F or character.islower():
        return ord("a")
    return ord(
        "A" if character.isupper() else "0" if character.isdigit() else character
    )


_SHAPE_TABLE = bytes(map(_get_byte_shape, range(256)))


@dataclass(frozen=True)
class QualityModel:
    """An LSA projection (`centre` and `basis`) and the labelled vectors in its latent space."""

    centre: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the cosine-weighted fraction of each text's neighbours that are labelled good.

        All neighbours tied for the k-th position are included.
        """
        term_weights = compute_term_weights(texts)
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        k = min(self.neighbours, len(self.labels))
        latent = _project_to_latent(term_weights, self.centre, self.basis)
        for start in range(0, len(texts) if k else 0, _BLOCK_SIZE):
            similarities = latent[start : start + _BLOCK_SIZE] @ self.vectors.T
            kth_similarity = np.partition(similarities, -k, axis=1)[:, -k]
            neighbour_indices = np.flatnonzero(
                similarities >= np.maximum(kth_similarity, 1)[:, None]
            )
            rows, columns = np.divmod(neighbour_indices, len(self.labels))
            weights = similarities.ravel()[neighbour_indices].astype(np.float64)
            total_weight = np.bincount(rows, weights, len(similarities))
            positive_weight = np.bincount(
                rows, weights * self.labels[columns], len(similarities)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + _BLOCK_SIZE],
                where=total_weight > 0,
            )
        return np.where(term_weights.any(axis=1), scores, 0.0)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = NUM_NEIGHBOURS,
    dimensions: int = LATENT_DIMENSIONS,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit a model on up to `max_examples` texts with a `quality` in `labels`, none held out."""

    def extract_features(batch: pa.RecordBatch) -> list:
        term_weights = compute_term_weights(batch["text"])
        return [
            to_list_array(
                term_weights.ravel(), np.arange(len(term_weights) + 1) * _NUM_TERMS
            )
        ]

    sample_df = sample_training_data(docs, labels, "quality", max_examples)
    features_df = map_batches(
        sample_df.withColumn("order", xxhash64("text")),
        extract_features,
        "terms array<float>",
        keep=["order", "label"],
    )
    term_weights, train_labels = _get_sorted_examples(features_df.toArrow())
    release_driver_memory()
    centre = term_weights.sum(axis=0, dtype=np.float64) / max(len(term_weights), 1)
    blocks = np.array_split(term_weights, len(term_weights) // _BLOCK_SIZE + 1)
    scatter_matrix = sum((block - centre).T @ (block - centre) for block in blocks)
    basis = np.linalg.eigh(scatter_matrix).eigenvectors[:, -dimensions:].copy()
    vectors = np.vstack([_project_to_latent(block, centre, basis) for block in blocks])
    return QualityModel(centre, basis, vectors, train_labels, neighbours)


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and a `score` from 0 (junk) to 1 (good) for each row of `docs`.

    The score depends only on the text, which is never truncated. Null texts and texts without
    words score 0. A text that is not similar to any labelled text gets the fraction of good labels,
    or 0.5 if there are no labels.
    """
    broadcast_model = share(docs.sparkSession, model)
    texts = select_texts(docs, keep)
    return map_batches(
        texts,
        lambda batch: [broadcast_model.value.score(batch["text"])],
        "score double",
        keep,
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`, unchanged."""
    scored_df = score_quality(pack_rows(docs), model, PACKED_ROW_COLUMNS)
    return unpack_rows(scored_df.where(col("score") >= threshold))


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return a text-by-term matrix with the square root of each term's relative frequency."""
    words = split_words(texts, NOT_WHITESPACE)
    vocabulary = words.vocabulary
    codes = words.codes
    rows = offsets_to_row_indices(words.offsets)
    lengths = np.minimum(pc.utf8_length(vocabulary).to_numpy(), _LENGTH_TERMS) - 1
    repeat_lags = np.zeros(len(codes), np.int64)
    for lag in reversed(range(1, _REPEAT_TERMS)):
        repeat_lags[lag:][
            (codes[lag:] == codes[:-lag]) & (rows[lag:] == rows[:-lag])
        ] = lag
    feature_groups = (
        (_hash_features(pc.ascii_lower(vocabulary), _WORD_TERMS)[codes], _WORD_TERMS),
        (_hash_word_shapes(vocabulary)[codes], _SHAPE_TERMS),
        (lengths[codes], _LENGTH_TERMS),
        (repeat_lags, _REPEAT_TERMS),
    )
    counts = [
        np.bincount(
            rows * num_terms + term_ids, minlength=len(texts) * num_terms
        ).reshape(-1, num_terms)
        for term_ids, num_terms in feature_groups
    ]
    return np.sqrt(np.hstack(counts) / np.maximum(words.counts, 1)[:, None]).astype(
        np.float32
    )


def _get_sorted_examples(examples: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the term weights and labels sorted by `order`.

    Sorting the Arrow table itself would make two extra copies of the data.
    """
    order = np.argsort(examples["order"].to_numpy())
    term_weights = np.empty((len(order), _NUM_TERMS), np.float32)
    for position, row in zip(np.argsort(order), examples["terms"], strict=True):
        term_weights[position] = row.values.to_numpy()
    return term_weights, examples["label"].to_numpy().astype(np.float64)[order]


def _hash_features(texts: pa.Array, num_buckets: int) -> np.ndarray:
    return (hash_texts(texts) % np.uint64(num_buckets)).astype(np.int64)


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash the shape of each word to a term index.

    A shape collapses each run of lowercase letters, uppercase letters or digits to `a`, `A` or `0`,
    and each run of a repeated symbol to a single occurrence.
    """
    data, offsets = text_bytes(vocabulary)
    char_classes = translate(data, _SHAPE_TABLE, np.uint8)
    is_run_start = np.ones(len(data), bool)
    is_run_start[1:] = char_classes[1:] != char_classes[:-1]
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    shapes = bytes_to_texts(
        char_classes[run_starts], np.searchsorted(run_starts, offsets)
    ).dictionary_encode()
    return _hash_features(shapes.dictionary, _SHAPE_TERMS)[shapes.indices.to_numpy()]


def _project_to_latent(
    term_weights: np.ndarray, centre: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    vectors = (term_weights - centre) @ basis
    norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
    return np.rint(_QUANTIZATION_SCALE * vectors / norms).astype(np.float32)
