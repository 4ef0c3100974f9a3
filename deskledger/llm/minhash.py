"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding computes k minhashes per hash table. Here each text gets two collections of m
half keys, with k / 2 minhashes each, and every pair of a left and a right half key is the key of
one table. As a result, m * k minhashes cover m * m tables (Christiani, "Fast Locality-Sensitive
Hashing Frameworks for Approximate Near Neighbor Search", 2019). Texts that collide in any table
are candidates, and are verified against their full shingle sets.

Bucket sizes are not capped, and candidate pairs are never materialized as rows. Pairs are verified
within tiles of bounded size, and only if they could still merge two clusters:

1. Exact duplicates are collapsed, and table keys are built only from shared half keys.
2. Texts with the same anchor (the minimum node id across their buckets) are hash-partitioned into
   blocks, with a second salt if they span several. Linking within each block connects most of a
   large cluster at a cost linear in its size.
3. Texts that share too few shingles with all other clusters combined are pruned. This clears the
   buckets caused by a common passage.
4. Any two blocks that share a bucket still containing multiple clusters are compared in a tile.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskledger.llm.batches import list_array, apply_arrow_udf
from deskledger.llm.frames import (
    split_by_bloom_filter,
    sparse_lookup,
    stage_to_storage,
    text_digest,
    sanitize_text,
)
from deskledger.llm.jaccard import shingle_sets
from deskledger.llm.words import mix64
from deskledger.operators.components import connected_components
from deskledger.operators.joins import lookup

# Block size settings. These affect performance only, not results.
SHINGLES_PER_BLOCK = 1 << 17
TEXTS_PER_BLOCK = 256


@dataclass(frozen=True)
class BandingConfig:
    """LSH parameters: two collections of ``half_keys`` keys, with ``minhashes`` minhashes per key.

    The default builds 400 tables from 120 minhashes, where standard banding would need 2,400. Its
    false negative rate is about one in a million at similarity 0.8, and far lower above that.
    """

    half_keys: int = 20
    minhashes: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.half_keys < 1 or self.minhashes < 1:
            raise ValueError("half_keys and minhashes must be positive")

    def miss_chance(self, similarity: float) -> float:
        """Return the false negative probability, i.e. that all keys of either collection differ."""
        return 1 - (1 - (1 - similarity**self.minhashes) ** self.half_keys) ** 2

    def halves(self, sets: pa.ListArray) -> pa.ListArray:
        """Return each set's left half keys followed by its right ones. Empty sets have no keys."""
        sizes = sets.value_lengths().to_numpy()
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        # Shingles are already hashed, so multiplying by an odd number is enough to permute them.
        shingles = sets.flatten().to_numpy().astype(np.uint32) | 1
        hash_indexes = np.arange(2 * self.half_keys * self.minhashes, dtype=np.uint64)
        factors = (
            mix64(mix64(hash_indexes + 1) + np.uint64(self.seed)).astype(np.uint32) | 1
        )
        signatures = np.array(
            [np.minimum.reduceat(shingles * factor, starts) for factor in factors]
        )
        keys = np.arange(1, 2 * self.half_keys + 1, dtype=np.uint64)[:, None]
        for minhash in signatures.reshape(
            self.minhashes, 2 * self.half_keys, len(starts)
        ):
            keys = mix64(keys) + minhash
        return list_array(
            (sizes > 0) * 2 * self.half_keys, keys.T.ravel().view(np.int64)
        )


DEFAULT_BANDING_CONFIG = BandingConfig()


def _compute_signature(text: Column, width: int, banding: BandingConfig) -> Column:
    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        columns = [sets.value_lengths().cast(pa.int64()), banding.halves(sets)]
        return pa.StructArray.from_arrays(columns, ["size", "halves"])

    return apply_arrow_udf(
        compute_batch_signatures, "size long, halves array<long>", text
    )


def _find_shared_keys(postings: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return each ``key`` with multiple distinct ``id_col`` values, and the minimum as ``lowest``."""
    id_ranges = postings.groupBy(key).agg(
        F.min(id_col).alias("lowest"), F.max(id_col).alias("top")
    )
    return id_ranges.filter("lowest < top").drop("top")


def _find_shared_half_keys(distinct_texts: DataFrame) -> DataFrame:
    """Collect the half keys that each node shares with other nodes as ``lefts`` and ``rights``.

    Nodes without a shared key on both sides cannot collide and are dropped.
    """
    node_cols = ["node", "digest", "size"]
    half_keys = distinct_texts.selectExpr(
        *node_cols, "size(halves) as n", "posexplode(halves) as (place, half)"
    )
    shared_keys = stage_to_storage(
        _find_shared_keys(half_keys, "half", "node").select("half"), "contested-halves"
    )
    keys_by_node = (
        sparse_lookup(half_keys, shared_keys, "half")
        .groupBy(node_cols)
        .agg(
            F.expr("collect_list(if(2 * place < n, half, null)) as lefts"),
            F.expr("collect_list(if(2 * place < n, null, half)) as rights"),
        )
    )
    return stage_to_storage(
        keys_by_node.filter("size(lefts) > 0 and size(rights) > 0"), "shared-halves"
    )


def _assign_lsh_buckets(nodes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Emit one row per pair of left and right half keys, identifying a table and a ``bucket``."""
    return (
        nodes.select(*passthrough_cols, "rights", F.explode("lefts").alias("left"))
        .select(*passthrough_cols, "left", F.explode("rights").alias("right"))
        .select(*passthrough_cols, F.xxhash64("left", "right").alias("bucket"))
    )


def _candidates(texts: DataFrame, keys_by_node: DataFrame) -> DataFrame:
    """Return colliding nodes with their text and ``anchor``, the minimum node id in their buckets."""
    buckets = _assign_lsh_buckets(keys_by_node, "node")
    collisions = lookup(
        buckets, _find_shared_keys(buckets, "bucket", "node"), ["bucket"]
    )
    anchored_nodes = keys_by_node.join(
        collisions.groupBy("node").agg(F.min("lowest").alias("anchor")), "node"
    )
    filtered_texts, _ = split_by_bloom_filter(
        texts.select("digest", "text"), keys_by_node, "digest"
    )
    return stage_to_storage(
        filtered_texts.dropDuplicates(["digest"]).join(anchored_nodes, "digest"),
        "candidates",
    )


def _with_block_count(nodes: DataFrame, key: str) -> DataFrame:
    """Add ``parts``, the number of blocks needed for the nodes with the same ``key``."""
    effective_size = F.greatest("size", F.lit(SHINGLES_PER_BLOCK // TEXTS_PER_BLOCK))
    block_counts = nodes.groupBy(key).agg(
        F.ceil(F.sum(effective_size) / SHINGLES_PER_BLOCK).alias("parts")
    )
    return lookup(nodes, block_counts.filter("parts > 1"), [key], "left").fillna(
        {"parts": 1}
    )


def _block_id(salt: Column) -> Column:
    return F.xxhash64("anchor", salt, F.pmod(F.xxhash64("node", salt), F.col("parts")))


def _build_same_anchor_tiles(nodes: DataFrame) -> DataFrame:
    """Hash-partition nodes with the same anchor into blocks, one per tile.

    Anchors that need multiple blocks are partitioned again with a second salt to connect them.
    """
    salts = F.explode(F.sequence(F.lit(1), F.least("parts", F.lit(2))))
    salted_nodes = _with_block_count(nodes, "anchor").withColumn("deal", salts)
    return salted_nodes.withColumn("tile", _block_id(F.col("deal")))


def _build_cross_cluster_tiles(nodes: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks that share a bucket.

    Pairs from the same multi-block cluster, identified by ``clan``, are skipped.
    """
    large_cluster_id = F.when(F.col("parts") > 1, F.col("group"))
    nodes = (
        _with_block_count(nodes, "group")
        .withColumn("clan", large_cluster_id)
        .drop("parts")
    )
    nodes = nodes.withColumn("anchor", F.expr("coalesce(~clan, anchor)"))
    blocks = stage_to_storage(
        _with_block_count(nodes, "anchor").withColumn("block", _block_id(F.lit(0))),
        "blocks",
    )

    min_max_aggs = F.min("lowest").alias("lowest"), F.max("top").alias("top")
    buckets = _assign_lsh_buckets(blocks, "block", "clan", "group").selectExpr(
        "*", "group lowest", "group top"
    )
    bucket_blocks = stage_to_storage(
        buckets.groupBy("bucket", "block", "clan").agg(*min_max_aggs), "bucket-blocks"
    )
    # Exclude one large cluster per bucket from the left side of the self-join, so pairs of its
    # own blocks are never generated.
    bucket_stats = bucket_blocks.groupBy("bucket").agg(
        F.min("clan").alias("host"), *min_max_aggs
    )
    candidate_blocks = lookup(
        bucket_blocks,
        bucket_stats.filter("lowest < top").select("bucket", "host"),
        ["bucket"],
    )
    tile_assignments = (
        candidate_blocks.filter("(clan = host) is not true")
        .join(
            bucket_blocks.selectExpr("bucket", "block as other", "clan as other_clan"),
            "bucket",
        )
        .filter("(clan = other_clan) is not true")
        .selectExpr("least(block, other) as low", "greatest(block, other) as high")
        .distinct()
        .withColumn("block", F.explode(F.array_distinct(F.array("low", "high"))))
        .select("block", F.xxhash64("low", "high").alias("tile"))
    )
    return blocks.join(tile_assignments, "block")


def _build_membership_matrix(sets: pa.ListArray) -> np.ndarray:
    """Build one bitset per set, with a bit for each value that occurs in multiple sets."""
    _, value_ids, counts = np.unique(
        sets.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    shared_mask = is_shared[value_ids]
    rows = np.arange(len(sets)).repeat(sets.value_lengths())[shared_mask]
    positions = (np.cumsum(is_shared) - 1)[value_ids[shared_mask]]
    bits = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bits, (rows, positions >> 6), np.uint64(1) << (positions & 63).astype(np.uint64)
    )
    return bits


def _link_tile(tile: pa.Table, threshold: Fraction, width: int) -> pa.Table:
    """Verify a tile's candidate pairs and map each merged cluster to its minimum connected id."""
    sets = shingle_sets(tile["text"].combine_chunks(), width)
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    bits = _build_membership_matrix(sets)
    lefts, rights = (
        _build_membership_matrix(tile[side].combine_chunks())
        for side in ("lefts", "rights")
    )
    cluster_ids = tile["group"].to_numpy()
    roots = cluster_ids.copy()
    for i in range(1, len(sets)):
        shares_bucket = (lefts[:i] & lefts[i]).any(1) & (rights[:i] & rights[i]).any(1)
        candidates = np.flatnonzero(shares_bucket & (roots[:i] != roots[i]))
        intersection = np.bitwise_count(bits[candidates] & bits[i]).sum(
            axis=1, dtype=np.int64
        )
        union = sizes[candidates] + sizes[i] - intersection
        matches = candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        if len(matches):
            merged_roots = np.append(roots[matches], roots[i])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return pa.table({"group": cluster_ids, "root": roots}).filter(cluster_ids != roots)


def _links(tiles: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, threshold, width)

    by_tile = tiles.select("tile", "group", "lefts", "rights", "text").groupBy("tile")
    return stage_to_storage(
        by_tile.applyInArrow(link_tile, "group long, root long"), "links"
    )


def _prune_candidates(nodes: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Keep nodes that share enough shingles with all other clusters combined to possibly match."""
    shingles = apply_arrow_udf(
        lambda texts: shingle_sets(texts, width), "array<long>", F.col("text")
    )
    postings = nodes.withColumn("shingles", shingles).select(
        "node", "group", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = stage_to_storage(
        _find_shared_keys(postings, "shingle", "group").select("shingle"), "shingles"
    )
    overlap_counts = (
        sparse_lookup(postings, shared_shingles, "shingle")
        .groupBy("node", "size")
        .count()
    )
    meets_threshold = (
        F.col("count") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    return stage_to_storage(
        nodes.join(overlap_counts.filter(meets_threshold), "node", "left_semi"),
        "unsettled-texts",
    )


def _find_component_roots(
    nodes: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return ``node`` and its component ``root`` for each candidate connected to a lower node id."""
    tiles = _build_same_anchor_tiles(nodes.withColumn("group", F.col("node")))
    roots = connected_components(_links(tiles, threshold, width))
    clustered_nodes = nodes.join(roots, "node", "left").withColumn(
        "group", F.coalesce("root", "node")
    )
    remaining_nodes = _prune_candidates(clustered_nodes, threshold, width)
    if remaining_nodes.isEmpty():
        return roots
    new_edges = _links(_build_cross_cluster_tiles(remaining_nodes), threshold, width)
    return (
        roots if new_edges.isEmpty() else connected_components(roots.union(new_edges))
    )


def minhash_components(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    banding: BandingConfig = DEFAULT_BANDING_CONFIG,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A document's shingles are its
    distinct n-grams of ``shingle_words`` words, or a single shingle if it has fewer words, each
    identified by a 64-bit hash. Candidates are linked when the Jaccard similarity of their full
    shingle sets is at least ``threshold``. There are therefore no false positives, and
    ``banding.miss_chance`` gives the false negative probability. ``component_id`` is the minimum
    id in the component, and that document is marked as ``kept``.

    Texts that are null or have no words have no shingles and match nothing. Texts are never
    truncated. Repeated rows are treated as exact duplicates and get the same result. Ids do not
    affect matching: a null id is never chosen for a component that has a non-null one, and
    sharing an id does not link rows. No other columns are read.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must lie in (0, 1], and shingle_words be positive")
    texts = docs.select(
        "doc_id", text_digest(sanitize_text()), sanitize_text().alias("text")
    )
    texts_with_signatures = texts.withColumn(
        "sketch", _compute_signature(F.col("text"), shingle_words, banding)
    )
    signatures = stage_to_storage(
        texts_with_signatures.select("doc_id", "digest", "sketch.*"), "sketches"
    )
    distinct_texts = (
        signatures.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            *map(
                F.expr,
                ("min(doc_id) doc_id", "count(*) copies", "first(halves) halves"),
            )
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    distinct_texts = stage_to_storage(distinct_texts, "distinct-texts")

    nodes = _candidates(texts, _find_shared_half_keys(distinct_texts))
    roots = _find_component_roots(
        nodes, Fraction(threshold).limit_denominator(10**6), shingle_words
    )
    clustered_texts = distinct_texts.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_stats = clustered_texts.groupBy("root").agg(
        F.min("doc_id").alias("lowest"), F.sum("copies").alias("n")
    )
    component_ids = lookup(
        clustered_texts, component_stats.filter("n > 1"), ["root"]
    ).select("digest", "lowest")
    return lookup(signatures, component_ids, ["digest"], "left").selectExpr(
        "doc_id",
        "size as n_shingles",
        "coalesce(lowest, doc_id) as component_id",
        "doc_id <=> component_id as kept",
    )
