"""Toxicity scoring of deobfuscated text.

A single insult makes a text toxic regardless of its length, so scores are not averaged. The
classifier is a regularised noisy-OR over terms: whole words, character n-gram prefixes (`stem*`)
and suffixes (`*ending`). A text's score is the probability that at least one of its terms makes it
toxic. All weights are fitted jointly, and near-duplicate texts count as one example.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, log, sqrt

from reelyard.llm.arrays import (
    to_list_array,
    distinct,
    gather_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from reelyard.llm.char_model import DistributedCharModel, fit_char_model
from reelyard.llm.deobfuscation import Deobfuscator
from reelyard.llm.labels import sample_training_data
from reelyard.llm.memory import release_driver_memory
from reelyard.llm.noisy_or import fit_weights
from reelyard.llm.shingles import compute_fast_sketches, build_hashed_shingles
from reelyard.llm.table_decoding import map_decoded
from reelyard.llm.tasks import (
    PACKED_ROW_COLUMNS,
    map_batches,
    pack_rows,
    share,
    select_texts,
    unpack_rows,
)
from reelyard.llm.words import split_unicode_words
from reelyard.operators.lineage import Saved, checkpoint, save

THRESHOLD = 0.5
NGRAM_LENGTHS = (4, 5, 6)

# Maximum number of labelled texts used to fit the classifier.
MAX_EXAMPLES = 20_000

# Insults tend to co-occur, so the data says little about each one in isolation. Each word is
# therefore shrunk towards the lower confidence bound of its precision, with this pseudo-count.
WORD_PRIOR = 2.0

# L1 penalty on n-gram weights, so an n-gram only gets weight for what whole words do not explain.
NGRAM_PENALTY = 1.0

# Minimum log-likelihood ratio of a candidate term against the base rate of toxic texts.
MIN_EVIDENCE = 6.0

# Near-duplicate detection: MinHash values per sketch, and words per shingle.
_SKETCH_VALUES, _SHINGLE_WORDS = 9, 4


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscator, the weighted `terms` with their probabilities, and the base probability.

    If the character model does not fit in memory, `restorer` is a `DistributedCharModel` instead.
    """

    restorer: Deobfuscator | DistributedCharModel
    terms: pa.Array
    chances: np.ndarray
    base_chance: float

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's score and the terms it matches after deobfuscation."""
        if isinstance(self.restorer, DistributedCharModel):
            raise TypeError("The character model lies in a table: use score_toxicity")
        return _score_texts(
            self.restorer.restore(texts), self.terms, self.chances, self.base_chance
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit the character model on all texts, and the classifier on the labelled ones.

    Uses at most `max_examples` texts that have a `toxic` value in `labels`, with no holdout set.
    """
    char_model = fit_char_model(docs)
    deobfuscator = (
        char_model
        if isinstance(char_model, DistributedCharModel)
        else Deobfuscator(char_model)
    )
    sample = checkpoint(sample_training_data(docs, labels, "toxic", max_examples))
    classifier = _fit_classifier(
        _with_sample_weights(
            checkpoint(deobfuscate_texts(sample, deobfuscator, ["label"]))
        )
    )
    release_driver_memory()
    return ToxicityModel(deobfuscator, *classifier)


def deobfuscate_texts(
    docs: DataFrame,
    deobfuscator: Deobfuscator | DistributedCharModel,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and the deobfuscated, lower-cased `text` for each row of `docs`."""
    return _map_deobfuscated(
        docs, deobfuscator, lambda texts: [texts], "text string", keep
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns, a `score` from 0 to 1 and the matched `terms` for each input row.

    The score depends only on the text, which is never truncated. Texts with no matching terms,
    including null and empty ones, get the model's base probability, which is 0 if there were no
    toxic training examples. Empty input returns an empty DataFrame.
    """
    classifier_bc = share(
        docs.sparkSession, (model.terms, model.chances, model.base_chance)
    )
    schema = "score double, terms array<string>"
    return _map_deobfuscated(
        docs,
        model.restorer,
        lambda texts: _score_texts(texts, *classifier_bc.value),
        schema,
        keep,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, unchanged."""
    scored = score_toxicity(pack_rows(docs), model, PACKED_ROW_COLUMNS)
    return unpack_rows(scored.where(col("score") < threshold))


def _map_deobfuscated(
    docs: DataFrame,
    deobfuscator: Deobfuscator | DistributedCharModel,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply `func` to batches of deobfuscated texts. It must return the columns in `schema`."""
    texts = select_texts(docs, keep)
    if isinstance(deobfuscator, DistributedCharModel):
        return map_decoded(texts, deobfuscator, func, schema, keep)
    deobfuscator_bc = share(docs.sparkSession, deobfuscator)
    return map_batches(
        texts,
        lambda batch: func(deobfuscator_bc.value.restore(batch["text"])),
        schema,
        keep,
    )


def _score_texts(
    texts: pa.Array, terms: pa.Array, term_probs: np.ndarray, base_prob: float
) -> tuple[np.ndarray, pa.ListArray]:
    matches = _extract_terms(texts, terms)[1]
    term_ids = matches.values.to_numpy()
    offsets = matches.offsets.to_numpy()
    log_prob_clean = np.bincount(
        offsets_to_row_indices(offsets), np.log1p(-term_probs)[term_ids], len(texts)
    )
    scores = 1 - (1 - base_prob) * np.exp(log_prob_clean)
    return scores, to_list_array(terms.take(term_ids), offsets)


def _extract_terms(
    texts: pa.Array, known_terms: pa.Array | None = None
) -> tuple[pa.Array, pa.ListArray]:
    """Return the term vocabulary and the indices of the distinct terms in each text.

    The vocabulary is `known_terms` if given, otherwise every term that occurs in `texts`.
    """
    words = split_unicode_words(texts)
    lengths = [*NGRAM_LENGTHS, *(-n for n in NGRAM_LENGTHS)]
    lengths = (
        lengths if known_terms is None else _get_affix_lengths(known_terms.to_pylist())
    )
    candidates = pa.concat_arrays(
        [words.vocabulary, *(_extract_affixes(words.vocabulary, n) for n in lengths)]
    )
    terms = pc.unique(candidates.drop_null()) if known_terms is None else known_terms
    term_ids = (
        pc.index_in(candidates, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(lengths) + 1, -1)
        .T
    )
    word_terms = to_list_array(
        term_ids[term_ids >= 0], lengths_to_offsets((term_ids >= 0).sum(axis=1))
    )
    text_terms = gather_lists(word_terms, words.codes, words.offsets)
    pairs = distinct(
        offsets_to_row_indices(text_terms.offsets.to_numpy()) * len(terms)
        + text_terms.values.to_numpy()
    )
    offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(terms))
    return terms, to_list_array(pairs % max(len(terms), 1), offsets)


def _extract_affixes(vocabulary: pa.Array, length: int) -> pa.Array:
    """Return each word's prefix, or suffix if `length` is negative; null if the word is shorter."""
    wildcard_span = (length, 2**31 - 1) if length > 0 else (0, length)
    affixes = pc.utf8_replace_slice(vocabulary, *wildcard_span, "*")
    return pc.if_else(
        pc.greater_equal(pc.utf8_length(vocabulary), abs(length)), affixes, None
    )


def _get_affix_lengths(terms: Iterable[str]) -> list[int]:
    return sorted(
        {(len(t) - 1) * (-1 if t.startswith("*") else 1) for t in terms if "*" in t}
    )


def _compute_sketches(texts: pa.Array) -> np.ndarray:
    return compute_fast_sketches(
        build_hashed_shingles(texts, _SHINGLE_WORDS), _SKETCH_VALUES
    )


def _with_sample_weights(examples: DataFrame) -> Saved:
    """Add the sample weight `importance`: 1 over the estimated near-duplicate group size."""
    minhashes = map_batches(
        examples, lambda batch: [_compute_sketches(batch["text"]).ravel()], "value int"
    )
    minhash_counts = np.unique(
        minhashes.toArrow()["value"].to_numpy(), return_counts=True
    )
    counts_bc = share(examples.sparkSession, minhash_counts)

    def compute_weights(batch: pa.RecordBatch) -> list:
        hashes, counts = counts_bc.value
        return [
            1
            / np.median(
                counts[np.searchsorted(hashes, _compute_sketches(batch["text"]))],
                axis=1,
            )
        ]

    return save(
        map_batches(examples, compute_weights, "importance double", ["label", "text"]),
        toxic="coalesce(sum(IF(label, importance, 0)), 0)",
        clean="coalesce(sum(IF(label, 0, importance)), 0)",
    )


def _count_terms(batch: pa.RecordBatch) -> list:
    terms, text_terms = _extract_terms(batch["text"])
    row_indices = text_terms.value_parent_indices().to_numpy()
    term_ids = text_terms.flatten().to_numpy()
    sample_weights = batch["importance"].to_numpy()
    toxic_weights = sample_weights * batch["label"].to_numpy(zero_copy_only=False)
    sums = (
        np.bincount(term_ids, weights[row_indices], len(terms))
        for weights in (sample_weights, toxic_weights)
    )
    return [terms, *sums]


def _select_candidate_terms(examples: Saved) -> pa.Table:
    """Select each `term` that is significantly associated with toxic examples.

    `clean` is the weighted count of non-toxic examples that contain the term. `precision` is the
    lower bound of the Wilson score interval with z = 2.
    """
    base_rate = (examples.metrics["toxic"] + 1) / (sum(examples.metrics.values()) + 2)
    total, toxic = col("texts"), col("toxic")
    clean = greatest(total - toxic, lit(0))
    log_likelihood_ratio = toxic * log(toxic / total / base_rate) + coalesce(
        clean * log(clean / total / (1 - base_rate)), lit(0)
    )
    precision = (toxic + 2 - 2 * sqrt(toxic * clean / total + 1)) / (total + 4)
    return (
        map_batches(
            examples.rows, _count_terms, "term string, texts double, toxic double"
        )
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .where(
            (toxic > clean)
            & (toxic / total > base_rate)
            & (log_likelihood_ratio >= MIN_EVIDENCE)
        )
        .select("term", clean.alias("clean"), precision.alias("precision"))
        .withColumn("is_gram", col("term").contains("*"))
        .toArrow()
        .sort_by([("is_gram", "ascending"), ("term", "ascending")])
    )


def _fit_classifier(examples: Saved) -> tuple[pa.Array, np.ndarray, float]:
    """Return the terms with non-zero weight, their probabilities, and the base probability.

    The bias is fitted as feature 0, which is present in every example. Each word's prior is a
    pseudo-example that contains only that word, with its weight split between toxic and clean.
    """
    candidates = _select_candidate_terms(examples)
    terms = candidates["term"].combine_chunks().cast(pa.large_string())
    terms_bc = share(examples.rows.sparkSession, terms)
    positives = map_batches(
        examples.rows.where("label"),
        lambda batch: [_extract_terms(batch["text"], terms_bc.value)[1]],
        "terms array<int>",
        ["importance"],
    ).toArrow()
    text_terms = positives["terms"].combine_chunks()
    clean_counts, precision, is_ngram = (
        column.to_numpy() for column in candidates.drop("term").columns
    )
    example_indices = [
        np.arange(len(positives)),
        text_terms.value_parent_indices().to_numpy(),
    ]
    feature_indices = [
        np.zeros(len(positives), np.int64),
        text_terms.flatten().to_numpy() + 1,
    ]
    word_indices = np.flatnonzero(is_ngram == 0)
    penalties = np.where(is_ngram, NGRAM_PENALTY, WORD_PRIOR * (1 - precision))
    weights = fit_weights(
        np.concatenate(
            [*example_indices, len(positives) + np.arange(len(word_indices))]
        ),
        np.concatenate([*feature_indices, word_indices + 1]),
        np.append(
            positives["importance"].to_numpy(), WORD_PRIOR * precision[word_indices]
        ),
        np.append(examples.metrics["clean"] + 1, clean_counts + penalties),
    )
    probs = -np.expm1(-weights)
    nonzero_indices = np.flatnonzero(probs[1:])
    return terms.take(nonzero_indices), probs[1:][nonzero_indices], float(probs[0])
