"""Restore words obfuscated by leetspeak, spacing or repeated letters.

Obfuscation is modelled as a noisy channel. Each observed character can map to itself, to a similar
letter, or to nothing, each at a cost. These candidates form a lattice, and the Viterbi algorithm
finds the path with the lowest combined channel and language model cost.
"""

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelyard.llm.arrays import (
    distinct,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from reelyard.llm.char_model import BOUNDARY, WORD_START, CharModel
from reelyard.llm.words import (
    NOT_WHITESPACE,
    TokenizedTexts,
    bytes_to_texts,
    decode_code_points,
    is_word_character,
    split_words,
    text_bytes,
)

# Maps each digit or symbol to the letters it commonly replaces.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}

# Characters inserted between the letters of a word: symbols, spaces and zero-width characters.
SEPARATORS = " ._-*\u00a0\u00ad\u2009\u200b\u200c\u200d\u2060\ufeff"

# Channel costs, as negative log probabilities (natural log).
HOMOGLYPH_COST = 2.5
SEPARATOR_COST = 2.0
DOUBLING_COST = 7.0
ELONGATION_COST = 0.5

# The model treats any symbol as a space, but a literal homoglyph symbol inside a word is far rarer.
INNER_SYMBOL_COST = 5.0

_HOMOGLYPH_PATTERN = f"[{re.escape(''.join(HOMOGLYPHS))}]"
_SEPARATOR_PATTERN = f"[{re.escape(SEPARATORS.strip(' '))}]"
# A word that does not match this pattern and has no doubled letter is not obfuscated.
_AMBIGUOUS_PATTERN = (
    rf"\pL{_HOMOGLYPH_PATTERN}|{_HOMOGLYPH_PATTERN}\pL|[\pL\pN]{_SEPARATOR_PATTERN}+\pL"
)
_MIN_SPACED_WORD_LENGTH = 3
_MAX_CACHE_ENTRIES = 300_000
_MAX_CACHE_KEY_LENGTH = 64


class Deobfuscator:
    """Decodes texts with a character language model, keeping a bounded cache of decoded words."""

    def __init__(self, model: CharModel):
        self._model = model
        self._decoded: dict[str, str] = {}
        self._steps: dict[str, tuple[str, float]] = {}

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and replace each obfuscated word with its most likely decoding."""
        return replace_ambiguous_spans(texts, self.decode)

    def decode(self, span: str) -> str:
        """Return the most likely decoding of a lowercase word or space-separated characters."""
        restored = self._decoded.get(span)
        if restored is None:
            restored = self._viterbi(span)
            _cache_put(self._decoded, span, span if restored == span else restored)
        return restored

    def _viterbi(self, span: str) -> str:
        """Return the lowest-cost decoding of the span.

        Each state is a model context and stores its best path as a linked list of candidates.
        """
        paths = {WORD_START: (0.0, None)}
        step_cache = self._steps
        for candidates in _build_lattice(span):
            next_paths: dict[str, tuple] = {}
            for context, (path_cost, path) in paths.items():
                for candidate, channel_cost in candidates:
                    state, cost = step_cache.get(context + candidate) or self._step(
                        context, candidate
                    )
                    cost += path_cost + channel_cost
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = (cost, (candidate, path))
            paths = next_paths
        path, backtrace = paths[WORD_START][1], []
        while path:
            candidate, path = path
            backtrace.append(candidate)
        return "".join(reversed(backtrace[1:]))

    def _step(self, context: str, candidate: str) -> tuple[str, float]:
        """Compute and cache the next context and the language model cost for a candidate."""
        state, ngrams = _walk(context, candidate)
        cost = sum(self._model.cost(ngram[:-1], ngram[-1]) for ngram in ngrams)
        _cache_put(self._steps, context + candidate, (state, cost))
        return state, cost


def replace_ambiguous_spans(texts: pa.Array, decode: Callable[[str], str]) -> pa.Array:
    """Lowercase the texts and apply `decode` to each ambiguous span (see `find_ambiguous_spans`)."""
    texts = pc.utf8_lower(texts)
    words = split_words(texts, NOT_WHITESPACE)
    data = text_bytes(texts)[0].tobytes()
    chunks = []
    cursor = 0
    ends = []
    size_deltas = []
    for start, end in _find_obfuscated_ranges(words, decode):
        restored = decode(data[start:end].decode()).encode()
        chunks += [data[cursor:start], restored]
        cursor = end
        ends.append(end)
        size_deltas.append(len(restored) - (end - start))
    bounds = (
        words.bounds
        + lengths_to_offsets(size_deltas)[np.searchsorted(ends, words.bounds, "right")]
    )
    return bytes_to_texts(
        np.frombuffer(b"".join([*chunks, data[cursor:]]), np.uint8), bounds
    )


def find_ambiguous_spans(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return (row indices, spans) for the words and single-character runs that need decoding."""
    texts = pc.utf8_lower(texts)
    words = split_words(texts, NOT_WHITESPACE)
    word_rows = offsets_to_row_indices(words.offsets)
    vocab_size = max(len(words.vocabulary), 1)
    positions = np.flatnonzero(_is_ambiguous(words.vocabulary)[words.codes])
    rows, codes = np.divmod(
        distinct(word_rows[positions] * vocab_size + words.codes[positions]), vocab_size
    )
    first_words, last_words = _find_spaced_runs(words)
    starts = words.starts[first_words]
    lengths = words.ends[last_words] - words.starts[first_words]
    runs = bytes_to_texts(
        text_bytes(texts)[0][concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths),
    )
    spans = pa.concat_arrays([words.vocabulary.take(codes), runs])
    return np.append(rows, word_rows[first_words]), spans


def get_lattice_ngrams(spans: Iterable[str]) -> set[str]:
    """Return the n-grams on all paths through the spans' lattices."""
    ngrams, next_states = set(), {}
    for span in spans:
        contexts = {WORD_START}
        for candidates in _build_lattice(span):
            steps = [
                (context, candidate)
                for context in contexts
                for candidate, _ in candidates
            ]
            for step in steps:
                if step not in next_states:
                    next_states[step], step_ngrams = _walk(*step)
                    ngrams.update(step_ngrams)
            contexts = {next_states[step] for step in steps}
    return ngrams


def _is_ambiguous(vocabulary: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words that may be obfuscated.

    Combining marks count as letters, since many of them are vowels.
    """
    ambiguous = pc.match_substring_regex(vocabulary, _AMBIGUOUS_PATTERN).to_numpy(
        zero_copy_only=False
    )
    code_points = decode_code_points(text_bytes(vocabulary)[0])
    word_ids = offsets_to_row_indices(
        lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy())
    )
    doubled = np.flatnonzero(
        (code_points[1:] == code_points[:-1]) & (word_ids[1:] == word_ids[:-1])
    )
    repeated = distinct(code_points[doubled])
    letters = [
        code_point
        for code_point in repeated
        if unicodedata.category(chr(code_point))[0] in "LM"
    ]
    ambiguous[word_ids[doubled[np.isin(code_points[doubled], letters)]]] = True
    return ambiguous


def _find_obfuscated_ranges(
    words: TokenizedTexts, decode: Callable[[str], str]
) -> list[tuple[int, int]]:
    """Return sorted byte ranges of single-character runs and other words that `decode` changes."""
    ambiguous = np.flatnonzero(_is_ambiguous(words.vocabulary))
    is_changed = np.zeros(len(words.vocabulary), bool)
    ambiguous_words = words.vocabulary.take(ambiguous).to_numpy(zero_copy_only=False)
    is_changed[ambiguous] = [decode(word) != word for word in ambiguous_words]
    first_words, last_words = _find_spaced_runs(words)
    is_standalone = is_changed[words.codes]
    is_standalone[concat_ranges(first_words, last_words - first_words + 1)] = False
    first_words, last_words = (
        np.append(x, np.flatnonzero(is_standalone)) for x in (first_words, last_words)
    )
    return sorted(
        zip(
            words.starts[first_words].tolist(),
            words.ends[last_words].tolist(),
            strict=True,
        )
    )


def _walk(context: str, candidate: str) -> tuple[str, list[str]]:
    """Advance the context over a candidate and return the new context and the n-grams visited.

    The model treats every non-word character as a word boundary.
    """
    ngrams = []
    for character in candidate:
        if is_word_character(character):
            ngrams.append(context + character)
            context = context[1:] + character
        elif context != WORD_START:
            ngrams.append(context + BOUNDARY)
            context = WORD_START
    return context, ngrams


def _build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the (candidate, channel cost) pairs for each character and for the final boundary.

    In a run of repeated characters, everything after the first three is kept or dropped as a
    unit, so long runs add few paths.
    """
    has_letter, end = any(map(str.isalpha, span)), 0
    for character, run in groupby(span):
        start, end = end, end + len(list(run))
        is_symbol = character in HOMOGLYPHS and not character.isalnum()
        is_inner_symbol = (
            is_symbol
            and span[start - 1 : start].isalnum()
            and span[end : end + 1].isalnum()
        )
        candidates = [(character, INNER_SYMBOL_COST if is_inner_symbol else 0.0)]
        if has_letter and character in HOMOGLYPHS:
            candidates += [(letter, HOMOGLYPH_COST) for letter in HOMOGLYPHS[character]]
        if has_letter and character in SEPARATORS:
            candidates.append(("", SEPARATOR_COST))
        yield candidates
        if repeats := end - start - 1:
            deletion = (
                "",
                DOUBLING_COST if repeats == 1 else ELONGATION_COST / repeats,
            )
            yield from [[*candidates, deletion]] * min(repeats, 2)
        if (remaining := repeats - 2) > 0:
            yield [
                (character * remaining, 0.0),
                ("", ELONGATION_COST * remaining / repeats),
            ]
    yield [(BOUNDARY, 0.0)]


def _find_spaced_runs(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last word index of each single-character run, such as `(s p a m),`."""
    patterns = (r"^(.|[^\pL\pN]+[\pL\pN@$])$", r"^.[^\pL\pN]*$")
    matches = (
        pc.match_substring_regex(words.vocabulary, pattern) for pattern in patterns
    )
    can_continue, can_end = (
        mask.to_numpy(zero_copy_only=False)[words.codes] for mask in matches
    )
    joins_previous = np.zeros(len(words.codes) + 1, bool)
    joins_previous[1:-1] = can_continue[:-1] & can_end[1:]
    joins_previous[words.offsets] = False
    first_words = np.flatnonzero(~joins_previous[:-1] & joins_previous[1:])
    last_words = np.flatnonzero(joins_previous[:-1] & ~joins_previous[1:])
    long_enough = last_words - first_words + 1 >= _MIN_SPACED_WORD_LENGTH
    return first_words[long_enough], last_words[long_enough]


def _cache_put(cache: dict, key: str, value) -> None:
    if len(cache) >= _MAX_CACHE_ENTRIES:
        cache.clear()
    if len(key) <= _MAX_CACHE_KEY_LENGTH:
        cache[key] = value
