"""Group near-duplicate documents using fast similarity sketches, LSH and exact verification.

No step materializes all pairs in a bucket, since one duplicate group may be a third of the corpus:

1. Deduplicate documents with identical shingle sets into one node.
2. Bucket nodes that share an LSH band, and pick each bucket's most central node as its hub.
3. Verify each node against one hub and label it with that hub if they match. This resolves most
   groups with one comparison per document.
4. In buckets that still have multiple labels, compare sketches in tiles of bounded size. Large
   buckets are first pruned of nodes with too many exclusive shingles to have a match there.
5. Verify nodes that are similar to a node with another label on their full shingle sets, again in
   tiles. Each tile emits only the edges needed to connect its nodes (a spanning forest).
6. Compute the connected components of all edges to get the groups.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    to_json,
    transform,
    xxhash64,
)

from reelyard.llm import shingles
from reelyard.llm.arrays import to_list_array, offsets_to_row_indices
from reelyard.llm.memory import release_driver_memory
from reelyard.llm.tasks import map_batches, select_texts
from reelyard.llm.tiles import compare_in_tiles, plan_tiles
from reelyard.operators.graphs import connected_components
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import checkpoint, save, materialize_to_parquet

# Broadcast lists of up to this many ids (64 MB) to avoid shuffling the corpus.
MAX_BROADCAST_IDS = 8_000_000

_CROWDED_BUCKET = 64
_ROWS_AT_ONCE = 32
_SHINGLES_PER_ROW = 400


@dataclass(frozen=True)
class DedupConfig:
    """Documents match if their `shingle_words`-gram sets reach a Jaccard similarity of `percent`%.

    For a pair exactly at the threshold, LSH banding and the sketch comparison each have a false
    negative rate of at most `miss_rate`. Each side of a tile holds about `tile_rows` documents, or
    fewer if they are long.
    """

    shingle_words: int = 5
    percent: int = 75
    band_rows: int = 4
    miss_rate: float = 6e-6
    tile_rows: int = 1024
    max_broadcast_ids: int = MAX_BROADCAST_IDS

    @property
    def bands(self) -> int:
        """The number of LSH bands required to stay within `miss_rate`."""
        collision_prob = min((self.percent / 100) ** self.band_rows, 0.99)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))

    @property
    def bins(self) -> int:
        """The length of a sketch."""
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> int:
        """The minimum number of equal sketch bins for a candidate pair, given `miss_rate`."""
        n, p = self.bins, self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(k for k, prob in enumerate(cdf) if prob > self.miss_rate)

    def links(
        self, overlaps: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether sets with these overlaps and sizes meet the Jaccard threshold."""
        return (overlaps > 0) & (
            100 * overlaps >= self.percent * (sizes + other_sizes - overlaps)
        )


def find_near_duplicate_groups(
    docs: DataFrame, settings: DedupConfig = DedupConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the lowest id in the connected component, and only that document is `kept`.
    Null and blank texts have no shingles and never match. Rows with a null id never match either;
    they are kept and have a null component. Rows with the same id should be exact duplicates, and
    all get the same result. Texts are never truncated. Empty input returns an empty result.
    """
    texts = select_texts(docs).withColumn("doc_id", col("doc_id").cast("long"))
    schema = "n_shingles long, fingerprint binary, sketch array<int>"
    sketched = materialize_to_parquet(
        map_batches(texts, partial(_sketch_batch, settings), schema, ["doc_id"])
    )
    nodes = materialize_to_parquet(_deduplicate_by_fingerprint(sketched, settings))

    buckets = _find_shared_buckets(nodes)
    node_texts = materialize_to_parquet(
        _fetch_node_column(texts, "text", buckets, settings)
    )
    hub_edges = checkpoint(_find_hub_edges(buckets, node_texts, settings))
    labelled = skew_join(
        buckets, hub_edges.toDF("node", "label"), "node", "left"
    ).withColumn("label", coalesce("label", "node"))
    candidates = _find_candidates(
        checkpoint(labelled), sketched, nodes, node_texts, settings
    )
    edges = materialize_to_parquet(
        hub_edges.union(_find_candidate_edges(candidates, nodes, node_texts, settings))
    )
    release_driver_memory()
    return _assign_component_ids(sketched, nodes, edges)


def drop_near_duplicates(
    docs: DataFrame, settings: DedupConfig = DedupConfig()
) -> DataFrame:
    """Return the unmodified rows that `find_near_duplicate_groups` keeps, one per non-null id."""
    doc_status = (
        find_near_duplicate_groups(docs, settings)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    )
    duplicates = save(
        doc_status.where("NOT kept OR rows > 1"), repeated="count_if(kept)"
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    ids = _broadcast_if_small(
        duplicates.rows.select("doc_id"), duplicates.count, settings
    )
    deduplicated = skew_join(rows, ids, "doc_id", "left_anti")
    if duplicates.metrics["repeated"]:
        repeated_rows = skew_join(
            rows, duplicates.rows.where("kept"), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(
            repeated_rows.groupBy("doc_id").agg(min_by("row", to_json("row")))
        )
    return deduplicated.select("row.*")


def _sketch_batch(settings: DedupConfig, batch: pa.RecordBatch) -> list:
    sets = shingles.build_hashed_shingles(batch["text"], settings.shingle_words)
    sketches = shingles.compute_fast_sketches(sets, settings.bins)
    sketch_array = to_list_array(
        sketches.ravel(), np.arange(len(sketches) + 1) * settings.bins
    )
    return [sets.sizes, shingles.compute_fingerprints(sets), sketch_array]


def _deduplicate_by_fingerprint(
    sketched: DataFrame, settings: DedupConfig
) -> DataFrame:
    """Return one `node` (the lowest id) per `fingerprint`, with its `n_shingles` and `bands`."""
    rows = settings.band_rows
    bands = transform(
        sequence(lit(0), lit(settings.bins - rows), lit(rows)),
        lambda start: xxhash64(
            start, *(col("sketch")[start + row] for row in range(rows))
        ),
    )
    return (
        sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .withColumn("bands", bands)
        .groupBy("fingerprint", "n_shingles", "bands")
        .agg(F.min("doc_id").alias("node"))
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return a row per `node` and multi-node `bucket`, with the bucket's `size` and `hub`.

    The hub is the node with the largest total size across its buckets, which is typically the
    original that the other documents were copied from.
    """
    bucketed = nodes.select("node", explode("bands").alias("bucket"))
    sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    centrality = F.sum("size").over(Window.partitionBy("node"))
    members = checkpoint(
        skew_join(bucketed, sizes, "bucket").withColumn("company", centrality)
    )
    hubs = members.groupBy("bucket").agg(
        F.max(struct("company", "node"))["node"].alias("hub")
    )
    return materialize_to_parquet(skew_join(members.drop("company"), hubs, "bucket"))


def _broadcast_if_small(ids: DataFrame, count: int, settings: DedupConfig) -> DataFrame:
    return broadcast(ids) if count <= settings.max_broadcast_ids else ids


def _fetch_node_column(
    rows: DataFrame, column: str, nodes: DataFrame, settings: DedupConfig
) -> DataFrame:
    """Look up one value of `column` in `rows` for each distinct `node` in `nodes`."""
    ids = save(nodes.select("node").distinct())
    join_keys = _broadcast_if_small(ids.rows, ids.count, settings)
    matched = skew_join(
        rows.selectExpr("doc_id AS node", column), join_keys, "node", "left_semi"
    )
    return matched.groupBy("node").agg(F.min(column).alias(column))


def _find_hub_edges(
    buckets: DataFrame, node_texts: DataFrame, settings: DedupConfig
) -> DataFrame:
    """Return an edge from each node to the hub it shares the most buckets with, if they match."""

    def verify_pairs(batch: pa.RecordBatch) -> list:
        texts = pa.concat_arrays([batch["text"], batch["hub_text"]])
        sets = shingles.build_exact_shingles(texts, settings.shingle_words)
        is_match = settings.links(
            shingles.count_paired_overlaps(sets), *np.split(sets.sizes, 2)
        )
        return [batch["node"].filter(is_match), batch["hub"].filter(is_match)]

    best_hubs = (
        buckets.where("node <> hub")
        .repartition("node")
        .groupBy("node", "hub")
        .agg(F.count("*").alias("buckets"), F.sum("size").alias("size"))
        .groupBy("node")
        .agg(F.max(struct("buckets", "size", "hub"))["hub"].alias("hub"))
    )
    pairs = skew_join(
        best_hubs.join(node_texts, "node"), node_texts.toDF("hub", "hub_text"), "hub"
    )
    return map_batches(pairs, verify_pairs, "source long, target long")


def _find_candidates(
    labelled: DataFrame,
    sketched: DataFrame,
    nodes: DataFrame,
    node_texts: DataFrame,
    settings: DedupConfig,
) -> DataFrame:
    """Return `hub`, `node` and `label` for nodes similar to another label's node in a bucket."""
    min_agreement = settings.min_agreement

    def compare_sketches(
        tile: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> pa.Table:
        sketches = pc.list_flatten(tile["sketch"]).to_numpy().reshape(len(tile), -1)
        sketches = sketches.astype(np.uint16)
        labels = tile["label"].to_numpy()
        right_sketches = sketches[right]
        is_candidate = np.zeros(len(tile), bool)
        for start in range(0, len(left), _ROWS_AT_ONCE):
            chunk = left[start : start + _ROWS_AT_ONCE]
            agreement = (
                (sketches[chunk, None] == right_sketches)
                .view(np.uint8)
                .sum(axis=2, dtype=np.uint16)
            )
            is_similar = (agreement >= min_agreement) & (
                labels[chunk, None] != labels[right]
            )
            is_candidate[chunk[is_similar.any(axis=1)]] = is_candidate[
                right[is_similar.any(axis=0)]
            ] = True
        return tile.select(["hub", "node", "label"]).filter(is_candidate)

    bucket_flags = labelled.groupBy("bucket").agg(
        (F.min("label") < F.max("label")).alias("is_mixed")
    )
    unresolved = checkpoint(
        skew_join(labelled, bucket_flags.where("is_mixed"), "bucket", "left_semi")
    )
    sketches = checkpoint(_fetch_node_column(sketched, "sketch", unresolved, settings))
    remaining = save(
        _prune_by_sketch_overlap(unresolved, sketches, min_agreement),
        crowded="count_if(crowded)",
    )
    members = remaining.rows
    if remaining.metrics["crowded"]:
        members = checkpoint(
            _prune_by_exact_bounds(members, nodes, node_texts, settings)
        )
    members = members.selectExpr(
        "bucket AS group", "node", "label", "hub", "1 AS weight"
    )
    tiles = plan_tiles(members, settings.tile_rows).join(sketches, "node")
    return compare_in_tiles(
        tiles, compare_sketches, "hub long, node long, label long"
    ).distinct()


def _prune_by_sketch_overlap(
    members: DataFrame, sketches: DataFrame, min_agreement: int
) -> DataFrame:
    """Prune labels from large buckets if they share too few sketch values with all other labels.

    Common boilerplate fills buckets with otherwise unrelated documents. Counting sketch values
    rules out most of them in linear time, without pairwise comparisons.
    """
    is_large = col("size") > _CROWDED_BUCKET
    large_bucket_nodes = (
        members.where(is_large)
        .select("node", "label")
        .distinct()
        .join(sketches, "node")
    )
    values = large_bucket_nodes.select(
        "label", posexplode("sketch").alias("bin", "value")
    ).distinct()
    value_counts = values.groupBy("bin", "value").agg(
        F.count("*").alias("n"), F.min("label")
    )
    prunable_labels = (
        values.select("label", lit(1).alias("shared"))
        .union(value_counts.where("n = 1").select("min(label)", lit(-1)))
        .groupBy("label")
        .agg(F.sum("shared").alias("shared"))
        .where(col("shared") < min_agreement)
        .select("label", lit(True).alias("crowded"))
    )
    flagged = members.withColumn("crowded", is_large)
    return skew_join(flagged, prunable_labels, ["label", "crowded"], "left_anti")


def _count_exclusive_shingles(texts: DataFrame, settings: DedupConfig) -> DataFrame:
    """Return `own`, a lower bound on each `node`'s shingles that occur in no other label.

    Each shingle is pre-aggregated within a batch to its min and max label and node, so a shingle
    shared by a million texts costs one row per batch. Only those two nodes count it, which is exact
    for labels with one or two nodes and conservative otherwise. Zero counts are omitted.
    """
    aggregations = [
        (column, agg) for column in ("label", "node") for agg in ("min", "max")
    ]
    agg_cols = [f"{column}_{agg}" for column, agg in aggregations]

    def aggregate_batch(batch: pa.RecordBatch) -> list:
        sets = shingles.build_hashed_shingles(batch["text"], settings.shingle_words)
        exploded = pa.table(
            batch.select(["label", "node"]).take(offsets_to_row_indices(sets.offsets))
        )
        postings = exploded.append_column(
            "shingle", pa.array(sets.members.view(np.int64))
        )
        aggregated = postings.group_by("shingle", use_threads=False).aggregate(
            aggregations
        )
        return [aggregated[name].combine_chunks() for name in ("shingle", *agg_cols)]

    return (
        map_batches(
            texts,
            aggregate_batch,
            ", ".join(f"{name} long" for name in ("shingle", *agg_cols)),
        )
        .groupBy("shingle")
        .agg(
            *(
                expr(f"{agg}({column}_{agg}) AS {column}_{agg}")
                for column, agg in aggregations
            )
        )
        .where("label_min = label_max")
        .selectExpr("explode(array_distinct(array(node_min, node_max))) AS node")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )


def _prune_by_exact_bounds(
    members: DataFrame, nodes: DataFrame, node_texts: DataFrame, settings: DedupConfig
) -> DataFrame:
    """Prune nodes from large (`crowded`) buckets if exact overlap bounds rule out a match there.

    Pages generated from the same template are too similar for sketches to separate. However, a
    node's overlap with another label is bounded by its count of non-exclusive shingles. The smaller
    node of a matching pair must meet the threshold with that bound against its own size, so every
    node must meet it against the smallest such node in the bucket.
    """

    def meets_threshold(size_col: str) -> str:
        threshold_expr = f"{settings.percent} * (n_shingles + {size_col})"
        return f"{100 + settings.percent} * shared >= {threshold_expr}"

    large_bucket_nodes = members.where("crowded").select("node", "label").distinct()
    exclusive_counts = _count_exclusive_shingles(
        large_bucket_nodes.join(node_texts, "node"), settings
    )
    bounds = save(
        large_bucket_nodes.join(nodes, "node")
        .join(exclusive_counts, "node", "left")
        .selectExpr("node", "n_shingles", "n_shingles - coalesce(own, 0) AS shared")
        .where(f"100 * shared >= {settings.percent} * n_shingles")
    )
    candidates = members.where("crowded").join(bounds.lookup, "node")
    min_sizes = (
        candidates.where(meets_threshold("n_shingles"))
        .groupBy("bucket")
        .min("n_shingles")
    )
    remaining = skew_join(candidates, min_sizes.toDF("bucket", "smallest"), "bucket")
    remaining = remaining.where(meets_threshold("smallest")).select(*members.columns)
    return members.where("NOT crowded").union(remaining)


def _find_candidate_edges(
    candidates: DataFrame,
    nodes: DataFrame,
    node_texts: DataFrame,
    settings: DedupConfig,
) -> DataFrame:
    """Return verified edges between labels, grouping buckets by hub to avoid reshuffling texts."""

    def verify_tile(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
        sets = shingles.build_exact_shingles(
            tile["text"].combine_chunks(), settings.shingle_words
        )
        labels, label_codes = np.unique(tile["label"].to_numpy(), return_inverse=True)
        overlaps = shingles.count_cross_overlaps(sets, label_codes, left, right)
        left_idx, right_idx = np.nonzero(
            settings.links(overlaps, sets.sizes[left, None], sets.sizes[right])
        )
        roots = _find_component_roots(
            label_codes[left[left_idx]], label_codes[right[right_idx]], len(labels)
        )
        is_non_root = roots != np.arange(len(labels))
        return pa.table(
            {"source": labels[is_non_root], "target": labels[roots[is_non_root]]}
        )

    members = candidates.join(nodes, "node").selectExpr(
        "hub AS group",
        "node",
        "label",
        f"greatest(n_shingles, {_SHINGLES_PER_ROW}) AS weight",
    )
    tiles = plan_tiles(checkpoint(members), settings.tile_rows * _SHINGLES_PER_ROW)
    return compare_in_tiles(
        tiles.join(node_texts, "node"), verify_tile, "source long, target long"
    )


def _find_component_roots(
    sources: np.ndarray, targets: np.ndarray, count: int
) -> np.ndarray:
    """Map each node in `range(count)` to the lowest node in its component, using union-find."""
    roots = np.arange(count)
    while (unmerged := roots[sources] != roots[targets]).any():
        sources = roots[sources[unmerged]]
        targets = roots[targets[unmerged]]
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _assign_component_ids(
    sketched: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    components = checkpoint(connected_components(edges))
    min_ids = components.groupBy("component").agg(F.min("node").alias("lowest"))
    groups = nodes.join(
        skew_join(components, min_ids, "component"), "node", "left"
    ).select("fingerprint", coalesce("lowest", "node").alias("lowest"))
    return skew_join(sketched, groups, "fingerprint", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "IF(doc_id IS NULL, NULL, coalesce(lowest, doc_id)) AS component_id",
        "doc_id <=> component_id AS kept",
    )
