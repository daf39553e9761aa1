"""Jobs that each apply one corpus operator to a full table in a source directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, broadcast, col, crc32, lit, lower

from reelyard.llm import (
    byte_bpe,
    clustering,
    lloyd,
    packing,
    quality,
    sharding,
    toxicity,
    vector_codes,
    vector_search,
)
from reelyard.llm.decontamination import WINDOW, scan_for_benchmark
from reelyard.llm.labels import with_predictions
from reelyard.llm.license_templates import TEMPLATE_SCHEMA, TEMPLATES
from reelyard.llm.licenses import scan_licenses
from reelyard.llm.near_duplicates import DedupConfig, find_near_duplicate_groups
from reelyard.llm.tables import read_table, get_vocabulary_path
from reelyard.llm.token_files import read_token_files, write_token_files
from reelyard.llm.url_rules import RULE_SCHEMA, apply_url_rules
from reelyard.operators.frames import literal_frame
from reelyard.operators.lineage import materialize_to_parquet
from reelyard.sources import files
from reelyard.sources.scratch import new_scratch_path


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity, accounting for leetspeak, spacing and repeated letters."""
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    formatted_scores = scores.withColumn("terms", array_join("terms", ","))
    return with_predictions(formatted_scores, toxicity.THRESHOLD)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for quality by a vote of its nearest labelled neighbours."""
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    scores = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return with_predictions(scores, quality.DEFAULT_THRESHOLD)


def duplicate_groups(
    spark: SparkSession, source: str, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Group near-duplicates whose word shingles overlap by `percent`, keeping the first per group."""
    docs = read_table(spark, source, "documents")
    return find_near_duplicate_groups(docs, DedupConfig(shingle_words, percent))


def url_verdicts(
    spark: SparkSession,
    source: str,
    allow: Sequence[str] = ("com/", "www.example.com/en/"),
    block: Sequence[str] = ("example.com/en/", "net/es/", "net/fr/"),
) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL.

    A rule is a host followed by a path prefix. Pages that match no rule are allowed.
    """
    rules = [
        (host, slash + path, verdict)
        for verdict, patterns in (("allow", allow), ("block", block))
        for host, slash, path in (pattern.partition("/") for pattern in patterns)
    ]
    return apply_url_rules(
        read_table(spark, source, "pages"), literal_frame(spark, rules, RULE_SCHEMA)
    )


def benchmark_overlap(
    spark: SparkSession, source: str, window: int = WINDOW
) -> DataFrame:
    """Count the words in each document that belong to passages matching benchmark items."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return scan_for_benchmark(docs, benchmark, window).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def shard_placement(spark: SparkSession, source: str, regions: int = 2) -> DataFrame:
    """Assign each document to a shard by id, with four shards per region, and plan for scale-out.

    `grown_shard` is the document's shard after one more shard is added in a new region.
    """
    num_shards = 4 * regions
    docs = read_table(spark, source, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'key' AS law",
    )
    grown_shard = sharding.get_shard_id(
        col("doc_id"), sharding.build_uniform_tree(num_shards + 1)
    )
    return sharding.assign_shards(
        docs, sharding.build_uniform_tree(num_shards)
    ).withColumn("grown_shard", grown_shard)


def packed_token_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as packed token ids, then read back each one's location and checksum.

    Without a `target`, the files are temporary and are removed when the application exits.
    """
    output_dir = target or new_scratch_path(spark, "tokens")
    tokenizer_file = tokenizer_file or get_vocabulary_path("byte_bpe_50k.json")
    write_token_files(
        read_table(spark, source, "documents"), tokenizer_file, output_dir
    )
    if not target:
        files.remove_at_exit(spark, output_dir)
    return read_token_files(spark, output_dir, with_ids=False)


def bpe_round_trip(
    spark: SparkSession, source: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of both results."""
    ranks = byte_bpe.read_ranks(
        rank_file or get_vocabulary_path("byte_bpe_multi_50k.tiktoken")
    )
    return byte_bpe.round_trip(read_table(spark, source, "documents"), ranks).drop(
        "ids"
    )


def declared_licenses(
    spark: SparkSession,
    source: str,
    min_containment: float = 0.8,
    template_table: str | None = None,
) -> DataFrame:
    """Detect the licenses in each document by matching standard license text.

    `template_table` is a Parquet table of additional templates, with `license` and `text` columns.
    """
    templates = literal_frame(spark, TEMPLATES, TEMPLATE_SCHEMA)
    if template_table:
        templates = templates.union(
            spark.read.parquet(template_table).select(*templates.columns)
        )
    scanned = scan_licenses(
        read_table(spark, source, "documents"), templates, min_containment
    )
    return scanned.selectExpr(
        "doc_id",
        "size(licenses) AS n_licenses",
        "array_join(licenses, ',') AS licenses",
        "containment",
    )


def nearest_vectors(
    spark: SparkSession, source: str, k: int = 10, every: int = 100
) -> DataFrame:
    """Run an exact top-`k` inner product search for each vector whose id is a multiple of `every`."""
    vectors = vector_search.quantise(read_table(spark, source, "embeddings"))
    return vector_search.top_k(vectors, vectors.where(col("vec_id") % every == 0), k)


def packed_sequences(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    capacity: int = packing.DEFAULT_CAPACITY,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Bin-pack all documents into training sequences and return the location of each chunk.

    With a `target`, the sequences are written to that new directory and the locations are read
    back from it.
    """
    tokenizer_file = tokenizer_file or get_vocabulary_path("byte_bpe_50k.json")
    chunks = packing.chunk_documents(
        read_table(spark, source, "documents"), tokenizer_file, capacity
    )
    output_cols = [
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
    ]
    if not target:
        return packing.assign_to_sequences(chunks.select(*output_cols), capacity)
    packing.pack_sequences(chunks, capacity).write.parquet(target)
    stored_chunks = packing.unpack_sequences(spark.read.parquet(target))
    return stored_chunks.select(*output_cols, "sequence_id", "offset")


def compressed_vectors(
    spark: SparkSession,
    source: str,
    parts: int = vector_codes.PARTS,
    iterations: int = vector_codes.ITERATIONS,
    target: str | None = None,
    codebooks_from: str | None = None,
) -> DataFrame:
    """Product-quantize embeddings to one byte per subvector and report error by vector and label.

    With a `target`, the codes and their codebooks are written to that new directory. Set
    `codebooks_from` to the target of a previous run to reuse its codebooks without refitting.
    """
    embeddings = read_table(spark, source, "embeddings")
    if codebooks_from:
        codebooks = vector_codes.read_codebooks(spark, codebooks_from)
    else:
        codebooks = vector_codes.fit_codebooks(embeddings, parts, iterations=iterations)
    codes = vector_codes.encode(embeddings, codebooks, keep=["vec_id", "label"])
    if target:
        codes = vector_codes.write_codes(codes, codebooks, target)
    return vector_codes.with_label_errors(codes).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(lloyd.digest(codebooks.values)).alias("codebooks_sha256"),
    )


def decompressed_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Reconstruct the `embedding` for each code in a directory written by `compressed_vectors`."""
    codebooks = vector_codes.read_codebooks(spark, source)
    return vector_codes.decode(spark.read.parquet(source), codebooks)


def vector_clusters(
    spark: SparkSession,
    source: str,
    clusters: int = clustering.CLUSTERS,
    dimensions: int = clustering.DIMENSIONS,
    iterations: int = clustering.ITERATIONS,
    target: str | None = None,
    centroids_from: str | None = None,
) -> DataFrame:
    """Cluster the embeddings and return each one's distance to its centroid, plus the inertia.

    With a `target`, the assignments and the centroids are written to that new directory. Set
    `centroids_from` to the target of a previous run to reuse its centroids without refitting.
    """
    embeddings = read_table(spark, source, "embeddings")
    if centroids_from:
        centroids = clustering.read_centroids(spark, centroids_from)
    else:
        centroids = clustering.fit_centroids(
            embeddings, clusters, dimensions, iterations
        )
    assignments = clustering.assign_clusters(embeddings, centroids)
    if target:
        assignments = clustering.write_clusters(assignments, centroids, target)
    else:
        assignments = materialize_to_parquet(assignments)
    summary = broadcast(clustering.summarise_clusters(assignments, centroids))
    return assignments.join(summary, "cluster").select(
        *assignments.columns, "cluster_inertia", "inertia", "centroid_sha256"
    )
