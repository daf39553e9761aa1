"""Distributed word deobfuscation for character models that are too large for one process.

The distinct ambiguous spans of all texts are hash-partitioned into groups. Each group is joined to
the model entries that its lattices need and then decoded. The resulting replacements are applied
to the original texts.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, pmod, struct, xxhash64

from reelyard.llm.char_model import (
    CharModel,
    DistributedCharModel,
    get_required_entries,
)
from reelyard.llm.deobfuscation import (
    Deobfuscator,
    find_ambiguous_spans,
    get_lattice_ngrams,
    replace_ambiguous_spans,
)
from reelyard.llm.tasks import map_batches, share
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import Saved, save

# Target size of a group of spans decoded together. Limits how much of the model a task loads.
GROUP_BYTES = 32 << 10

# Broadcast threshold for the replacements. Above it, they are joined to the texts instead.
SHARED_BYTES = 8 << 20


def map_decoded(
    texts: DataFrame,
    model: DistributedCharModel,
    batch_fn: Callable[[pa.Array], Sequence],
    output_schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Like `map_batches`, but call `batch_fn` with the deobfuscated texts of each batch."""

    def process_batch(
        batch: pa.RecordBatch, replacement_map: dict[str, str]
    ) -> Sequence:
        return batch_fn(
            replace_ambiguous_spans(
                batch["text"], lambda span: replacement_map.get(span, span)
            )
        )

    def process_joined_batch(batch: pa.RecordBatch) -> Sequence:
        return process_batch(batch, _as_dict(*batch["_changes"].flatten().flatten()))

    replacements = _changes(texts, model)
    if replacements.bytes > SHARED_BYTES:
        return map_batches(
            _with_replacements(texts, replacements),
            process_joined_batch,
            output_schema,
            keep,
        )
    broadcast_map = share(
        texts.sparkSession, _as_dict(*replacements.rows.toArrow().columns)
    )
    return map_batches(
        texts,
        lambda batch: process_batch(batch, broadcast_map.value),
        output_schema,
        keep,
    )


def _changes(texts: DataFrame, model: DistributedCharModel) -> Saved:
    """Return a (`seen`, `restored`) row for each distinct span that decoding changes."""
    spans_df = map_batches(texts.select("text"), _extract_distinct_spans, "seen string")
    spans = save(spans_df.distinct(), as_table=True)
    num_groups = spans.bytes // GROUP_BYTES + 1
    # Spans are small but expensive to decode, so Spark would otherwise use too few partitions.
    num_partitions = min(
        num_groups, 4 * texts.sparkSession.sparkContext.defaultParallelism
    )

    def group_spans():
        bucketed_df = spans.rows.toDF("seen").withColumn(
            "part", pmod(xxhash64("seen"), num_groups)
        )
        return bucketed_df.repartition(num_partitions, "part").groupBy("part")

    ngrams_df = group_spans().applyInArrow(
        _list_required_ngrams, "part long, gram string"
    )
    entries = (
        skew_join(ngrams_df, model.entries, "gram")
        .repartition(num_partitions, "part")
        .groupBy("part")
    )
    decoded_df = (
        group_spans()
        .cogroup(entries)
        .applyInArrow(_decode_spans, "seen string, restored string")
    )
    return save(decoded_df, as_table=True)


def _with_replacements(texts: DataFrame, replacements: Saved) -> DataFrame:
    """Add a `_changes` column with the replacements that each text needs.

    Hash collisions on the join key are harmless: they only add unused replacements.
    """
    keyed_df = texts.withColumn("_digest", xxhash64("text"))
    spans_df = map_batches(
        keyed_df.select("_digest", "text"),
        _extract_spans_with_digest,
        "_digest long, seen string",
    )
    replacements_by_digest = (
        skew_join(spans_df, replacements.lookup, "seen")
        .groupBy("_digest")
        .agg(collect_set(struct("seen", "restored")).alias("_changes"))
    )
    return skew_join(
        keyed_df, save(replacements_by_digest, as_table=True).lookup, "_digest", "left"
    )


def _extract_distinct_spans(batch: pa.RecordBatch) -> list[pa.Array]:
    return [pc.unique(find_ambiguous_spans(batch["text"])[1])]


def _extract_spans_with_digest(batch: pa.RecordBatch) -> list[pa.Array]:
    row_indices, spans = find_ambiguous_spans(batch["text"])
    return [batch["_digest"].take(row_indices), spans]


def _list_required_ngrams(spans: pa.Table) -> pa.Table:
    ngrams = pa.array(
        list(get_required_entries(get_lattice_ngrams(spans["seen"].to_pylist()))),
        pa.string(),
    )
    return pa.table({"part": pa.repeat(spans["part"][0], len(ngrams)), "gram": ngrams})


def _decode_spans(spans: pa.Table, entries: pa.Table) -> pa.Table:
    deobfuscator = Deobfuscator(CharModel.from_entries(entries))
    original = spans["seen"]
    restored = pa.array(map(deobfuscator.decode, original.to_pylist()), original.type)
    return pa.table({"seen": original, "restored": restored}).filter(
        pc.not_equal(original, restored)
    )


def _as_dict(keys: pa.Array, values: pa.Array) -> dict:
    return dict(zip(keys.to_pylist(), values.to_pylist(), strict=True))
