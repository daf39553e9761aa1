"""Vectorised word splitting for batches of texts, without creating a Python object per word."""

import string
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from reelyard.llm.arrays import distinct, lengths_to_offsets

_SPACE, _LINE_FEED = b" \n"
_ASCII_WHITESPACE = b" \t\n\v\f\r"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# Lookup tables that flag, for each byte value, whether it belongs to a word.
NOT_WHITESPACE = bytes(byte not in _ASCII_WHITESPACE for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
_IS_WORD_START = bytes(
    byte > _SPACE and byte not in _UNICODE_WHITESPACE_LEAD_BYTES for byte in range(256)
)

_OTHER_CLASS = 0
_ASCII_CLASSES = (
    string.ascii_letters + string.digits,
    string.punctuation,
    string.whitespace,
)
_BYTE_CLASSES = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_ASCII_CLASSES, 1)
            if chr(byte) in chars
        ),
        _OTHER_CLASS,
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, dictionary-encoded as `codes` into `vocabulary`.

    Text i contains the words from `offsets[i]` to `offsets[i + 1]`. `starts` and `ends` are byte
    offsets into the concatenated texts, where text i begins at `bounds[i]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and byte offsets of `texts`, which must have no nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def bytes_to_texts(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets; the inverse of `text_bytes`."""
    buffers = pa.py_buffer(bounds), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, *buffers)


def translate(data: np.ndarray, table: bytes, dtype: type = bool) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), dtype)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is stable across processes."""
    values = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def split_words(texts: pa.Array, word_byte_table: bytes) -> TokenizedTexts:
    """Split each text into maximal runs of the bytes flagged in `word_byte_table`."""
    data, bounds = text_bytes(texts)
    in_word = translate(data, word_byte_table)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return _dictionary_encode_words(
        bytes_to_texts(data[in_word], lengths_to_offsets(ends - starts)),
        starts,
        ends,
        bounds,
    )


def is_word_character(character: str) -> bool:
    """Return whether a character is a Unicode letter, number or mark."""
    return unicodedata.category(character)[0] in "LNM"


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def split_unicode_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text into runs of word characters; any Unicode quote, dash or space ends a word."""
    data, bounds = text_bytes(texts)
    is_non_ascii = data > 0x7F
    non_ascii = data[is_non_ascii]
    code_points = decode_code_points(non_ascii)
    if delimiters := [
        code_point
        for code_point in distinct(code_points)
        if not is_word_character(chr(code_point))
    ]:
        non_ascii[
            np.isin(code_points, delimiters)[np.cumsum(non_ascii >= 0xC0) - 1]
        ] = _SPACE
        data = data.copy()
        data[is_non_ascii] = non_ascii
    return split_words(bytes_to_texts(data, bounds), ALPHANUMERIC)


def split_for_tokenizing(texts: pa.Array) -> TokenizedTexts:
    """Split texts losslessly at positions where a byte-level tokenizer always starts a new word.

    The pieces can be encoded independently, so a repeated piece only needs encoding once. Splits
    occur before a space that precedes a word, where an ASCII letter or digit is followed by
    punctuation, where either is followed by whitespace, and after a single line break.
    """
    data, bounds = text_bytes(texts)
    byte_classes = translate(data, _BYTE_CLASSES, np.uint8)
    is_word_start = translate(data, _IS_WORD_START)
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (prev_class != _OTHER_CLASS) & (prev_class < next_class)
    is_split[2:-1] |= is_split[1:-2] & (data[1:-1] == _LINE_FEED) & is_word_start[2:]
    is_split[:-2] |= (data[:-1] == _SPACE) & is_word_start[1:]
    # Discard splits next to a text boundary, since they depend on bytes from the adjacent text.
    is_split[np.clip([bounds - 1, bounds + 1], 0, len(data))] = False
    is_split[bounds] = True
    splits = np.flatnonzero(is_split)
    return _dictionary_encode_words(
        bytes_to_texts(data, splits), splits[:-1], splits[1:], bounds
    )


def _dictionary_encode_words(
    words: pa.Array, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> TokenizedTexts:
    encoded = words.dictionary_encode()
    offsets = np.searchsorted(starts, bounds)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), offsets, starts, ends, bounds
    )
