"""Cluster near-duplicate documents using DartMinHash signatures and LSH banding.

1. Exact duplicates are collapsed into one node. The scan emits digests and band keys, not text.
2. Nodes that match in a band share a bucket. Buckets with the same members are deduplicated.
3. Each bucket's texts are compared exactly, in blocks of bounded size. A block emits at most
   one edge per member, and the connected components form the clusters. A text is sent to only
   two of its multi-block buckets, which is enough to merge a large group of near duplicates.
4. A multi-block bucket is resolved if its members are now in one cluster. Otherwise, members
   outside its largest cluster are compared with all other members, so that no edge is missed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    salt_hashes,
    to_struct_array,
    sum_segments,
)
from tillwise.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    split_by_bloom_filter,
    text_digest,
    exclude_documents,
)
from tillwise.llm.darts import compute_dart_signatures
from tillwise.llm.shingles import (
    SIMILARITY_TOLERANCE,
    similarity_adjacency_matrix,
    find_component_roots,
    shingle_counts,
    shingle_occurrence_hashes,
)
from tillwise.operators.components import connected_components
from tillwise.operators.joins import lookup_join, get_shuffle_partitions
from tillwise.sources.scratch import materialize

# Target number of shingles per block. Each text counts as at least 1 / block_rows of a block.
BLOCK_SHINGLES = 1 << 19


class SimilarityConfig(NamedTuple):
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Similarity is the weighted Jaccard index of the counts of ``width``-word shingles. Two
    texts of similarity ``s`` are compared with probability ``1 - (1 - s ** rows) ** bands``. By
    default that is 0.99994 at the threshold, and above 0.9999997 from 0.85 on. ``block_rows``
    bounds the work per task and never changes the result.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 32
    rows: int = 6
    block_rows: int = 256


def _sketch(config: SimilarityConfig) -> Column:
    """Return the text's shingle count as ``size``, and its LSH ``buckets`` (empty if no words)."""
    signature_length = config.bands * config.rows

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, counts, offsets = shingle_counts(texts, config.width)
        size = sum_segments(counts, offsets)
        signatures = compute_dart_signatures(
            shingles, counts, offsets, signature_length
        )[size > 0]
        band_keys = (
            salt_hashes(signatures, np.arange(signature_length))
            .reshape(-1, config.rows)
            .sum(axis=1)
        )
        buckets = to_list_array(
            band_keys.view(np.int64), lengths_to_offsets((size > 0) * config.bands)
        )
        return to_struct_array(size=size, buckets=buckets)

    # Even the shortest text needs a full signature, which costs as much as several KB of text.
    return_type = "struct<size: bigint, buckets: array<bigint>>"
    return map_texts(
        sketch_batch,
        F.make_valid_utf8("text"),
        return_type,
        row_cost=64 * signature_length,
    )


def _assign_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each ``bucket``, its ``blocks`` and ``leader``, and each ``node`` with its ``load``."""
    load = F.greatest("size", F.lit(BLOCK_SHINGLES // config.block_rows)).alias("load")
    entries = nodes.select(F.explode("buckets").alias("bucket"), "node", load)
    shared_buckets = (
        entries.groupBy("bucket").count().where("count > 1").select("bucket")
    )
    entries = materialize(
        split_by_bloom_filter(entries, shared_buckets, "bucket")[0], "band-entries"
    )
    buckets = (
        entries.groupBy("bucket")
        .agg(
            F.count("*").alias("members"),
            F.bit_xor(F.xxhash64("node")).alias("roster"),
            F.min("node").alias("leader"),
            F.ceil(F.sum("load") / BLOCK_SHINGLES).alias("blocks"),
        )
        .where("members > 1")
        .groupBy("members", "roster", "leader", "blocks")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "blocks", "leader")
    )
    return materialize(
        lookup_join(entries, buckets, "bucket", ["node"]), "bucket-members"
    )


def _find_similarity_edges(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare texts within each tile of a bucket, and return edges between matching clusters.

    ``assignments`` has each ``node``, its current cluster ``root``, and its assigned buckets
    and tiles as ``seats``.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.take(pc.sort_indices(pc.struct_field(tile["root"], "doc_id")))
        adjacency = similarity_adjacency_matrix(
            tile["text"].combine_chunks(), config.width, config.threshold
        )
        root_indices = find_component_roots(adjacency)
        edges = pa.table(
            {"one": tile["root"], "other": tile["root"].take(root_indices)}
        )
        return edges.filter(root_indices != np.arange(len(tile)))

    return (
        texts.join(assignments, "node")
        .select("root", "text", F.inline("seats"))
        .select("bucket", F.explode("tiles").alias("tile"), "root", "text")
        .repartition(get_shuffle_partitions(assignments.sparkSession), "bucket", "tile")
        .groupBy("bucket", "tile")
        .applyInArrow(
            compare_tile, f"one {DOCUMENT_KEY_TYPE}, other {DOCUMENT_KEY_TYPE}"
        )
    )


def _assign_initial_blocks(members: DataFrame) -> DataFrame:
    """Assign each node to its single-block buckets, and to a block of its largest and one other.

    A bucket's leader is replicated to all of its blocks.
    """
    is_leader = F.col("node") == F.col("leader")
    member_hash = F.xxhash64("node", "bucket")
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    tiles = F.when(is_leader, all_blocks).otherwise(
        F.array(F.pmod(member_hash, "blocks"))
    )
    assignment = F.struct("bucket", tiles.alias("tiles"))
    is_optional = (F.col("blocks") > 1) & ~is_leader
    sort_keys = (F.struct("blocks", "bucket"), member_hash)
    selected = (
        F.max_by(assignment, F.when(is_optional, sort_key)) for sort_key in sort_keys
    )
    assignments = F.array_union(
        F.collect_list(F.when(~is_optional, assignment)), F.array(*selected)
    )
    assigned_nodes = members.groupBy("node").agg(
        F.array_compact(assignments).alias("seats")
    )
    return assigned_nodes.withColumn("root", F.col("node"))


def _find_isolated_nodes(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return nodes that share too few shingles with all other texts combined to match any.

    These texts land in a large bucket only because of a common header or footer.
    """

    def hash_shingles(chunk: pa.Array) -> pa.Array:
        hashes, offsets = shingle_occurrence_hashes(chunk, config.width)
        return to_list_array(hashes.view(np.int64), offsets)

    node_shingles = texts.select(
        "node", map_texts(hash_shingles, "text", "array<bigint>").alias("units")
    )
    return (
        node_shingles.select(
            "node.*", F.size("units").alias("size"), F.explode("units").alias("unit")
        )
        .groupBy("unit")
        .agg(
            *[F.max(c).alias(c) for c in ("doc_id", "variant", "size")],
            F.count("*").alias("n"),
        )
        .where("n = 1")
        .groupBy("doc_id", "variant", "size")
        .count()
        .where(
            F.col("size") - F.col("count")
            < config.threshold * F.col("size") - SIMILARITY_TOLERANCE
        )
        .select(F.struct("doc_id", "variant").alias("node"))
    )


def _assign_second_pass_blocks(members: DataFrame) -> DataFrame:
    """Assign tiles that cover every pair in a bucket, except pairs within its largest cluster.

    The members outside that core cluster, the outliers, fill the first blocks. Each of those
    blocks forms a tile with every later block.
    """
    cluster_loads = members.groupBy("bucket", "root").agg(F.sum("load").alias("load"))
    outlier_load = F.sum("load") - F.max("load")
    bucket_plans = (
        cluster_loads.groupBy("bucket")
        .agg(
            F.max(F.struct("load", "root"))["root"].alias("core"),
            F.ceil(outlier_load / BLOCK_SHINGLES).alias("stray_blocks"),
            F.ceil(F.max("load") / BLOCK_SHINGLES).alias("core_blocks"),
        )
        .where("stray_blocks > 0")
    )
    outlier_blocks = F.col("stray_blocks")
    core_blocks = F.col("core_blocks")
    node_hash = F.xxhash64("node")
    is_outlier = F.col("root") != F.col("core")
    block = F.when(is_outlier, F.pmod(node_hash, outlier_blocks)).otherwise(
        outlier_blocks + F.pmod(node_hash, core_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_outlier, outlier_blocks + core_blocks).otherwise(outlier_blocks) - 1,
    )
    tiles = F.transform(
        F.array_remove(paired_blocks, block),
        lambda other: F.least(block, other) * (outlier_blocks + core_blocks)
        + F.greatest(block, other),
    )
    assignments = F.collect_list(F.struct("bucket", tiles.alias("tiles"))).alias(
        "seats"
    )
    return (
        lookup_join(members, bucket_plans, "bucket", ["node"])
        .groupBy("node", "root")
        .agg(assignments)
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _find_cluster_roots(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the lowest node in its cluster."""
    members = _assign_buckets(nodes, config)
    all_texts = docs.select(
        document_key().alias("node"), F.make_valid_utf8("text").alias("text")
    )

    def get_texts(target_nodes: DataFrame) -> DataFrame:
        return split_by_bloom_filter(all_texts, target_nodes, "node")[0].dropDuplicates(
            ["node"]
        )

    roots = connected_components(
        _find_similarity_edges(
            _assign_initial_blocks(members), get_texts(members), config
        )
    )
    multi_block = members.where("blocks > 1")
    clustered = _with_roots(multi_block, roots)
    root_hash = F.xxhash64("root")
    bucket_status = clustered.groupBy("bucket").agg(
        (F.min(root_hash) < F.max(root_hash)).alias("is_divided")
    )
    unresolved = lookup_join(
        clustered,
        bucket_status.where("is_divided"),
        "bucket",
        ["node"],
        census=multi_block,
    )
    unresolved = materialize(unresolved, "unsettled")
    if unresolved.isEmpty():
        return roots

    texts = get_texts(unresolved)
    candidates = materialize(
        unresolved.join(_find_isolated_nodes(texts, config), "node", "left_anti"),
        "hopeful",
    )
    merged = connected_components(
        _find_similarity_edges(_assign_second_pass_blocks(candidates), texts, config)
    )
    remapped = lookup_join(
        roots, merged.toDF("root", "new_root"), "root", ["node"], "left"
    )
    return merged.union(remapped.select("node", F.coalesce("new_root", "root")))


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's document ``key``, and its cluster's first document key as ``root``."""
    key = document_key().alias("key")
    digest = text_digest().alias("digest")
    sketches = materialize(
        docs.select(key, digest, _sketch(config).alias("sketch")), "sketches"
    )
    deduplicated = sketches.groupBy("digest").agg(F.min("key"), F.first("sketch"))
    nodes = materialize(deduplicated.toDF("digest", "node", "sketch"), "nodes")
    roots = _find_cluster_roots(docs, nodes.select("node", "sketch.*"), config)
    roots_by_digest = _with_roots(nodes.select("digest", "node"), roots)
    doc_digests = sketches.select("key", "digest")
    return lookup_join(doc_digests, roots_by_digest, "digest", ["key"]).select(
        "key", "root"
    )


def near_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` and ``keep`` (true for a cluster's first document).

    A cluster is a connected component of near duplicates, and ``class_id`` is its lowest
    document id. Null ids sort first. Texts without words are clustered only with their exact
    duplicates, where null equals empty. Duplicate rows get the same result.
    """
    return _assign_clusters(docs, config).select(
        "key.doc_id",
        F.col("root.doc_id").alias("class_id"),
        (F.col("key") == F.col("root")).alias("keep"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first document of each of the :func:`near_duplicate_clusters`, with all columns.

    Rows with the same id and text are deduplicated to one.
    """
    key_counts = _assign_clusters(docs, config).groupBy("key", "root").count()
    duplicates = materialize(key_counts.where("key != root OR count > 1"), "surplus")
    repeated_roots = duplicates.where("key = root")
    unique_docs = exclude_documents(docs, duplicates)
    if repeated_roots.isEmpty():
        return unique_docs
    keyed_docs = docs.select(F.struct("*").alias("doc"), document_key().alias("key"))
    deduplicated = (
        split_by_bloom_filter(keyed_docs, repeated_roots, "key")[0]
        .groupBy("key")
        .agg(F.first("doc").alias("doc"))
    )
    return unique_docs.union(
        deduplicated.join(repeated_roots, "key", "left_semi").select("doc.*")
    )
