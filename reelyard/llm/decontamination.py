"""Detect and remove corpus passages that also occur in benchmark items.

Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. A window
is `window` consecutive words of an item, or the whole item if it is shorter. The hashes of all
windows are broadcast. Tasks hash the windows of their documents and verify each hash match by
comparing the words.
"""

import math
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    xxhash64,
)

from reelyard.llm.arrays import splitmix64, lengths_to_offsets, concat_ranges
from reelyard.llm.tasks import (
    PACKED_ROW_COLUMNS,
    map_batches,
    pack_rows,
    share,
    select_texts,
    unpack_rows,
)
from reelyard.llm.words import ALPHANUMERIC, TokenizedTexts, split_words
from reelyard.operators.frames import union_all
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import checkpoint

WINDOW = 10

# Maximum bytes of benchmark text per broadcast. The resulting index is about ten times as large.
MAX_BROADCAST_TEXT = 8 << 20

_FILTER_BITS = 24
_RESULT_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "spans array<struct<start:long,end:long>>, clean_text string"
)


def scan_for_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    keep: Sequence[str] = ("doc_id",),
    max_broadcast_text: int = MAX_BROADCAST_TEXT,
) -> DataFrame:
    """Return the `keep` columns of each row of `docs`, along with its overlap with `benchmark`.

    `n_hit` counts how many of the document's `n_words` fall in a matching window. `item_ids` lists
    the distinct matching items, sorted as strings; items with a null id match but are not listed.
    `spans` are the runs of matched words as 0-based, end-exclusive character offsets. `clean_text`
    is the text with those spans removed, or null if there are none. Null and empty texts have no
    words, in either input. Texts are never truncated. Empty `docs` produces empty output, and an
    empty benchmark matches nothing.

    A benchmark too large for one broadcast is sharded, and each extra shard adds a corpus scan.
    """
    items = select_texts(benchmark, ["item_id"]).selectExpr(
        "string(item_id) AS item_id", "text"
    )
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / max_broadcast_text)
    shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
    main_shard, *extra_shards = [items.where(shard_id == i) for i in range(num_shards)]
    texts = _with_benchmark_hits(extra_shards, select_texts(docs, keep), window)
    index = share(docs.sparkSession, BenchmarkIndex(main_shard.toArrow(), window))

    def scan_batch(batch: pa.RecordBatch) -> list:
        words = _split_normalized_words(batch["text"])
        hits = index.value.hits(words)
        for row in np.flatnonzero(batch["stretches"].is_valid()):
            intervals, item_ids = hits.setdefault(row, ([], []))
            intervals += batch["stretches"][row].as_py()
            item_ids += batch["items"][row].as_py()
        rows = [(0, [], [], None)] * len(batch)
        for row, row_hits in hits.items():
            rows[row] = _summarize_hits(
                batch["text"][row].as_py(), words, row, *row_hits
            )
        return [words.counts, *zip(*rows, strict=True)]

    return map_batches(texts, scan_batch, _RESULT_SCHEMA, keep)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return the rows of `docs` whose text contains no benchmark window, unchanged."""
    scanned = scan_for_benchmark(pack_rows(docs), benchmark, window, PACKED_ROW_COLUMNS)
    return unpack_rows(scanned.where("n_hit = 0"))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return all rows of `docs`, with the spans that match the benchmark removed from `text`."""
    scanned = scan_for_benchmark(pack_rows(docs), benchmark, window, PACKED_ROW_COLUMNS)
    return unpack_rows(scanned, new_text="clean_text")


class BenchmarkIndex:
    """An index of the windows in a set of benchmark items, with one hash set per window length."""

    def __init__(self, items: pa.Table, window: int):
        words = _split_normalized_words(items["text"].combine_chunks())
        self.vocabulary = words.vocabulary
        self.item_ids = items["item_id"].combine_chunks()
        self.sets = []
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length)
            windows_per_item = words.counts[item_indices] - length + 1
            starts = concat_ranges(words.offsets[item_indices], windows_per_item)
            windows = np.lib.stride_tricks.sliding_window_view(words.codes, length)[
                starts
            ]
            self.sets.append(
                _WindowSet(windows, np.repeat(item_indices, windows_per_item))
            )

    def hits(self, words: TokenizedTexts) -> dict[int, tuple[list, list]]:
        """Map the row index of each matching text to its matched word intervals and item ids."""
        code_mapping = (
            pc.index_in(words.vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        )
        codes, hits_by_row = code_mapping[words.codes], {}
        for window_set in self.sets:
            positions, window_ids = window_set.find(codes)
            rows = np.searchsorted(words.offsets, positions, "right") - 1
            within_text = positions + window_set.length <= words.offsets[rows + 1]
            positions = positions[within_text]
            window_ids = window_ids[within_text]
            rows = rows[within_text]
            for row in np.unique(rows):
                row_slice = slice(*np.searchsorted(rows, [row, row + 1]))
                starts = (positions[row_slice] - words.offsets[row]).tolist()
                matched_ids = self.item_ids.take(
                    window_set.items_of(window_ids[row_slice])
                )
                intervals, item_ids = hits_by_row.setdefault(row, ([], []))
                intervals += _merge_intervals(
                    [start, start + window_set.length] for start in starts
                )
                item_ids += matched_ids.drop_null().to_pylist()
        return hits_by_row


class _WindowSet:
    """Distinct windows of a single length, sorted by hash, with the items that contain each."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        self.length = windows.shape[1]
        for attempt in count(1):
            self.factors = splitmix64(
                np.arange(self.length, dtype=np.uint64) + np.uint64(attempt << 32)
            )
            hashes = self._hashes(windows)
            self.hashes, first_indices, window_ids = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            self.windows = windows[first_indices]
            if np.array_equal(self.windows[window_ids], windows):
                break
        self.items = items[np.argsort(window_ids)]
        self.item_offsets = lengths_to_offsets(np.bincount(window_ids))
        bits = min(len(self.hashes).bit_length() + 6, _FILTER_BITS)
        self.shift = np.uint64(64 - bits)
        self.occupied = np.zeros(1 << bits, bool)
        self.occupied[self.hashes >> self.shift] = True

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position in `codes` and the window id of each match."""
        if len(codes) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        windows = np.lib.stride_tricks.sliding_window_view(codes, self.length)
        hashes = self._hashes(windows)
        positions = np.flatnonzero(self.occupied[hashes >> self.shift])
        window_ids = np.searchsorted(self.hashes, hashes[positions]) % len(self.hashes)
        is_match = (self.windows[window_ids] == windows[positions]).all(axis=1)
        return positions[is_match], window_ids[is_match]

    def items_of(self, window_ids: np.ndarray) -> np.ndarray:
        """Return the distinct items that contain any of the given windows."""
        window_ids = np.unique(window_ids)
        starts = self.item_offsets[window_ids]
        return np.unique(
            self.items[
                concat_ranges(starts, self.item_offsets[window_ids + 1] - starts)
            ]
        )

    def _hashes(self, windows: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(windows), np.uint64)
        for position, factor in enumerate(self.factors):
            hashes += windows[:, position].astype(np.uint64) * factor
        return hashes


def _split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


def _merge_intervals(intervals) -> list[list[int]]:
    """Sort the intervals and merge those that are adjacent or overlapping."""
    merged: list[list[int]] = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _summarize_hits(
    text: str, words: TokenizedTexts, row: int, intervals: list, item_ids: list
) -> tuple:
    """Compute `n_hit`, `item_ids`, `spans` and `clean_text` for a text with hits."""
    data = text.encode()
    word_offset = words.offsets[row]
    byte_offset = words.bounds[row]
    n_hit = 0
    spans = []
    clean_parts = []
    byte_pos = 0
    char_pos = 0
    for word_start, word_end in _merge_intervals(intervals):
        byte_start = words.starts[word_offset + word_start] - byte_offset
        byte_end = words.ends[word_offset + word_end - 1] - byte_offset
        clean_parts.append(data[byte_pos:byte_start].decode())
        char_start = char_pos + len(clean_parts[-1])
        byte_pos = byte_end
        char_pos = char_start + len(data[byte_start:byte_end].decode())
        spans.append({"start": char_start, "end": char_pos})
        n_hit += word_end - word_start
    return n_hit, sorted(set(item_ids)), spans, "".join(clean_parts) + text[char_pos:]


def _with_benchmark_hits(
    shards: Sequence[DataFrame], texts: DataFrame, window: int
) -> DataFrame:
    """Add the word intervals (`stretches`) and `items` matched by the shards, or nulls if none."""
    if not shards:
        return texts.selectExpr(
            "*", "string(NULL) AS stretches", "string(NULL) AS items"
        )
    keyed_texts = texts.withColumn("digest", sha2("text", 256))
    hits_df = (
        union_all(
            _find_hits_by_digest(keyed_texts.select("digest", "text"), shard, window)
            for shard in shards
        )
        .groupBy("digest")
        .agg(
            *(
                flatten(collect_list(name)).alias(name)
                for name in ("stretches", "items")
            )
        )
    )
    return skew_join(keyed_texts, hits_df, "digest", "left")


def _find_hits_by_digest(
    keyed_texts: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    index = share(keyed_texts.sparkSession, BenchmarkIndex(items.toArrow(), window))

    def find_hits(batch: pa.RecordBatch) -> list:
        hits = index.value.hits(_split_normalized_words(batch["text"]))
        digests = batch["digest"].take(pa.array(list(hits), pa.int64()))
        return [
            digests,
            [hit[0] for hit in hits.values()],
            [hit[1] for hit in hits.values()],
        ]

    schema = "digest string, stretches array<array<long>>, items array<string>"
    hits_df = checkpoint(map_batches(keyed_texts, find_hits, schema).distinct())
    index.unpersist()
    return hits_df
