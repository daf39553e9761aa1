"""A character n-gram language model of the words in a corpus."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, decode, explode, substring

from reelyard.llm.tasks import map_batches, select_texts
from reelyard.llm.words import decode_code_points, split_unicode_words, text_bytes
from reelyard.operators.lineage import save, materialize_to_parquet

ORDER = 4
BOUNDARY = " "
WORD_START = BOUNDARY * (ORDER - 1)

# Models with up to this many n-grams are held in memory. Larger ones stay in a DataFrame.
GRAMS_IN_MEMORY = 200_000

_ALPHABET_GUESS = 100


class CharModel:
    """The probability of a character given the previous three, with Witten-Bell interpolation.

    Built from n-gram counts. Words are prefixed with `WORD_START` and terminated by `BOUNDARY`.
    """

    def __init__(self, ngram_counts: Mapping[str, int]):
        self._counts = Counter()
        self._totals = Counter()
        self._kinds = Counter()
        for ngram, count in ngram_counts.items():
            for start in range(ORDER):
                self._counts[ngram[start:]] += count
        for ngram, count in self._counts.items():
            self._totals[ngram[:-1]] += count
            self._kinds[ngram[:-1]] += 1

    @classmethod
    def from_entries(cls, entries: pa.Table) -> "CharModel":
        """Build a model from a subset of the entries of a `DistributedCharModel`.

        An n-gram's cost is exact if the subset includes everything `get_required_entries` lists.
        """
        model = cls({})
        ngrams = entries["gram"].to_pylist()
        model._counts, model._totals, model._kinds = (
            dict(zip(ngrams, entries[name].to_numpy().tolist(), strict=True))
            for name in ("count", "total", "kinds")
        )
        return model

    def cost(self, context: str, character: str) -> float:
        """Return the negative log probability (base e) of `character` given `context`."""
        probability = 1 / _ALPHABET_GUESS
        for start in reversed(range(ORDER)):
            suffix = context[start:]
            if num_distinct := self._kinds.get(suffix):
                count = self._counts.get(suffix + character, 0)
                probability = (count + num_distinct * probability) / (
                    self._totals[suffix] + num_distinct
                )
        return -math.log(probability)


@dataclass(frozen=True)
class DistributedCharModel:
    """A character model that is too large to fit in a single process.

    `entries` has one row per `gram` of up to `ORDER` characters, with its `count` and the total
    (`total`) and distinct (`kinds`) counts of the characters that follow it.
    """

    entries: DataFrame


def get_required_entries(ngrams: Iterable[str]) -> set[str]:
    """Return the keys a model looks up to score the last character of each n-gram."""
    suffixes = {ngram[start:] for ngram in ngrams for start in range(ORDER)}
    return suffixes | {suffix[:-1] for suffix in suffixes}


def fit_char_model(docs: DataFrame) -> CharModel | DistributedCharModel:
    """Fit a model on the n-grams of all lowercased words. With no words, the model is uniform."""
    partial_counts = map_batches(
        select_texts(docs, []), _count_ngrams, "gram binary, count long"
    )
    totals = save(partial_counts.groupBy("gram").agg(F.sum("count").alias("count")))
    ngram_counts = totals.rows.select(decode("gram", "UTF-32").alias("gram"), "count")
    if totals.count > GRAMS_IN_MEMORY:
        return DistributedCharModel(
            materialize_to_parquet(_aggregate_ngram_counts(ngram_counts))
        )
    return CharModel(
        dict(zip(*ngram_counts.toArrow().to_pydict().values(), strict=True))
    )


def _aggregate_ngram_counts(ngram_counts: DataFrame) -> DataFrame:
    """Aggregate the lower-order n-gram and context counts, as `CharModel` does in memory."""
    suffixes = array(*(substring("gram", start + 1, ORDER) for start in range(ORDER)))
    stack_expr = """stack(2, gram, count, 0L, 0L, left(gram, length(gram) - 1), 0L, count, 1L)
               AS (gram, count, total, kinds)"""
    return (
        ngram_counts.select(explode(suffixes).alias("gram"), "count")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .selectExpr(stack_expr)
        .groupBy("gram")
        .agg(*(F.sum(name).alias(name) for name in ("count", "total", "kinds")))
    )


def _count_ngrams(batch: pa.RecordBatch) -> list[pa.Array]:
    """Count a batch's n-grams, expanding each distinct word once and weighting it by frequency.

    Characters are dictionary-encoded during counting, which is more compact than code points.
    """
    words = split_unicode_words(batch["text"])
    padding = [pa.scalar(value, pa.large_string()) for value in (WORD_START, "")]
    padded = pc.binary_join_element_wise(pc.utf8_lower(words.vocabulary), *padding)
    utf8_bytes = np.append(
        np.frombuffer(WORD_START.encode(), np.uint8), text_bytes(padded)[0]
    )
    alphabet = pa.array(decode_code_points(utf8_bytes)).dictionary_encode()
    char_codes = alphabet.indices.to_numpy().astype(
        np.min_scalar_type(len(alphabet.dictionary))
    )
    byte_width = ORDER * char_codes.itemsize
    ngrams = np.ndarray(
        len(char_codes) - ORDER + 1, f"V{byte_width}", char_codes, 0, char_codes.strides
    )
    weights = np.repeat(np.bincount(words.codes), pc.utf8_length(padded).to_numpy())
    is_letter = char_codes != char_codes[0]
    in_word = is_letter[ORDER - 1 :] | is_letter[ORDER - 2 : -1]
    buffers = [None, pa.py_buffer(ngrams[in_word].view(np.uint8))]
    encoded = pa.Array.from_buffers(
        pa.binary(byte_width), in_word.sum(), buffers
    ).dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), weights[in_word]).astype(np.int64)
    ngram_chars = np.frombuffer(
        encoded.dictionary.buffers()[1] or b"", char_codes.dtype
    )
    code_points = alphabet.dictionary.to_numpy().astype(">u4")[
        ngram_chars[: ORDER * len(totals)]
    ]
    buffers = [None, pa.py_buffer(code_points.view(np.uint8))]
    return [
        pa.Array.from_buffers(
            pa.binary(ORDER * code_points.itemsize), len(totals), buffers
        ),
        totals,
    ]
