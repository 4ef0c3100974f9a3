"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Under any token ordering, two sufficiently similar sets share a token within a short prefix of each.
False positives under one ordering rarely pass under another, so the filters of several orderings
are intersected before a pair is verified (Rong et al., "Efficient and Scalable Processing of String
Similarity Join", 2013). The steps are:

1. Deduplicate identical texts.
2. Prune candidates. Every ordering starts with the shingles exclusive to one text. A text whose
   prefix has only exclusive shingles cannot match another, which eliminates most of a corpus.
3. Merge shingles that occur in exactly the same texts into one weighted token. Texts with the same
   tokens and size, such as instances of one template, collapse to a single representative.
4. Group texts into blocks of bounded size. Two blocks form a tile if they share a prefix token
   under the rarest-first ordering, and the tile includes only the texts with such a token.
5. Filter and verify the pairs in each tile, returning link counts and a spanning forest. This
   spreads a large group of near duplicates over many tasks without materializing its pairs as rows.

When link counts are not needed, blocks that share a hot token are first compared only with adjacent
blocks. Each large component found becomes a cluster (``clan``), whose internal pairs are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskledger.llm.batches import list_array, apply_arrow_udf, iter_slices
from deskledger.llm.frames import (
    split_by_bloom_filter,
    sparse_lookup,
    stage_to_storage,
    sanitize_text,
    unpack_row,
    pack_row,
)
from deskledger.llm.words import WHITESPACE_DELIMITED, TokenizedTexts, mix64
from deskledger.operators.components import connected_components
from deskledger.operators.joins import lookup
from deskledger.runtime import core_count

# Performance tuning only: these four settings do not affect results.
SHINGLES_PER_BUCKET = 1_000_000
TOKENS_PER_BLOCK = 1 << 16
TEXTS_PER_BLOCK = 256
CROWDED_BLOCKS = 32

_MULTIPLE_OWNERS = 0
_NO_CLUSTER = -1


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return each text's distinct shingle hashes. A text under ``width`` words is one shingle."""
    words = TokenizedTexts(texts, WHITESPACE_DELIMITED)
    hashes = words.shingles(width)[(words.remaining >= width) | (words.position == 0)]
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    distinct_indices = np.flatnonzero(is_first)
    return list_array(
        np.diff(np.searchsorted(distinct_indices, offsets)), hashes[distinct_indices]
    )


@dataclass(frozen=True)
class _SimilarityRule:
    """Criteria for linking two texts. The threshold is a fraction so that comparisons are exact."""

    threshold: Fraction
    width: int

    def shingles(self, text: Column) -> Column:
        return apply_arrow_udf(
            lambda texts: shingle_sets(texts, self.width), "array<long>", text
        )

    def set_size(self, text: Column) -> Column:
        def count_shingles(texts: pa.Array) -> pa.Array:
            return shingle_sets(texts, self.width).value_lengths().cast(pa.int64())

        return apply_arrow_udf(count_shingles, "long", text)

    def reaches(
        self, part: Column | np.ndarray, total: Column | np.ndarray
    ) -> Column | np.ndarray:
        return part * self.threshold.denominator >= total * self.threshold.numerator

    def in_prefix(self, weights: np.ndarray, size: int) -> np.ndarray:
        """Return a mask of the ordered tokens that could be the first shared with a linked text."""
        return self.reaches(np.cumsum(weights[::-1])[::-1], size)


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate shingles in input order, pairing each with its owner or ``_MULTIPLE_OWNERS``."""
    if not len(shingles):
        return shingles, owners
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    sorted_owners = owners[order]
    starts = np.flatnonzero(
        np.concatenate([[True], sorted_shingles[1:] != sorted_shingles[:-1]])
    )
    conflicts = np.flatnonzero(
        (sorted_shingles[1:] == sorted_shingles[:-1])
        & (sorted_owners[1:] != sorted_owners[:-1])
    )
    owners = owners.copy()
    keep_mask = np.zeros(len(shingles), bool)
    owners[order[starts[np.searchsorted(starts, conflicts, "right") - 1]]] = (
        _MULTIPLE_OWNERS
    )
    keep_mask[order[starts]] = True
    return shingles[keep_mask], owners[keep_mask]


def _count_exclusive_shingles(
    texts: DataFrame, rule: _SimilarityRule, n_shingles: int
) -> DataFrame:
    """Return a lower bound per ``owner`` on the number of shingles found in no other text.

    A bound is enough because any text it fails to prune goes on to the exact join. So only a
    fraction of the hash range, about twice the prefix fraction, is shuffled, as packed arrays of 32
    bits per shingle. Shingles are also deduplicated within each slice of texts before the shuffle.
    """
    sample_fraction = min(2 * (1 - rule.threshold) + Fraction(1, 64), 1)
    hash_limit = int(sample_fraction * (1 << 32))
    n_cores = core_count(texts.sparkSession)
    n_buckets = max(
        math.ceil(n_shingles * sample_fraction / SHINGLES_PER_BUCKET), n_cores
    )

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in iter_slices(batch)):
            sets = shingle_sets(chunk["text"], rule.width)
            hashes = sets.values.to_numpy().view(np.uint64)
            owners = chunk["owner"].to_numpy().repeat(sets.value_lengths())
            is_sampled = hashes >> 32 < hash_limit
            hashes, owners = _resolve_shingle_owners(
                hashes[is_sampled], owners[is_sampled]
            )
            bucket = ((hashes >> 32) % n_buckets).astype(np.min_scalar_type(n_buckets))
            order = np.argsort(bucket, kind="stable")
            bucket_ids, lengths = np.unique(bucket[order], return_counts=True)
            yield pa.record_batch(
                {
                    "bucket": bucket_ids.astype(np.int64),
                    "shingles": list_array(lengths, hashes[order].astype(np.int32)),
                    "owners": list_array(lengths, owners[order]),
                }
            )

    def find_exclusive_owners(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shingles = np.zeros(0, np.int32)
        owners = np.zeros(0, np.int64)
        for batch in batches:
            shingles, owners = _resolve_shingle_owners(
                np.concatenate([shingles, batch["shingles"].flatten()]),
                np.concatenate([owners, batch["owners"].flatten()]),
            )
        yield pa.record_batch({"owner": owners[owners != _MULTIPLE_OWNERS]})

    return (
        texts.select("text", "owner")
        .mapInArrow(
            bucket_shingles, "bucket long, shingles array<int>, owners array<long>"
        )
        .groupBy("bucket")
        .applyInArrow(find_exclusive_owners, "owner long")
        .groupBy("owner")
        .agg(F.count("*").alias("private"))
    )


def _select_candidates(
    texts: DataFrame, distinct_texts: DataFrame, rule: _SimilarityRule
) -> DataFrame:
    """Return one row, with a ``node`` id, per distinct text that may share enough shingles to link."""
    (n_shingles,) = distinct_texts.agg(F.coalesce(F.sum("size"), F.lit(0))).first()
    # The owner is a 64-bit hash. Texts whose hashes collide share one combined overlap bound.
    max_overlap = F.sum("size").over(Window.partitionBy("owner")) - F.coalesce(
        "private", F.lit(0)
    )
    candidates = (
        distinct_texts.filter("size > 0")
        .join(_count_exclusive_shingles(texts, rule, n_shingles), "owner", "left")
        .withColumn("is_hopeful", rule.reaches(max_overlap, F.col("size")))
        .filter("is_hopeful")
        .select("owner", "digest", "size", "copies", "first")
    )
    candidates = stage_to_storage(candidates, "hopeful-texts")
    bloom_hits, _ = split_by_bloom_filter(texts, candidates, "owner")
    deduplicated = bloom_hits.select("digest", "text").dropDuplicates(["digest"])
    nodes = deduplicated.join(candidates, "digest").withColumn(
        "node", F.monotonically_increasing_id()
    )
    return stage_to_storage(nodes, "contenders")


def _build_weighted_sets(candidates: DataFrame, rule: _SimilarityRule) -> DataFrame:
    """Build each text's shared ``tokens`` (rarest first), their ``weights`` and its ``prefix``."""
    shingled = candidates.withColumn("set", rule.shingles(F.col("text")))
    postings = shingled.select(
        "node", "size", "copies", F.explode("set").alias("token")
    )
    tokens = (
        postings.groupBy("token")
        .agg(
            F.count("*").alias("holders"),
            F.min("node").alias("lowest"),
            F.bit_xor(F.xxhash64("node")).alias("signature"),
        )
        .filter("holders > 1")
        .groupBy("holders", "lowest", "signature")
        .agg(F.min("token").alias("token"), F.count("*").alias("weight"))
    )
    tokens = stage_to_storage(
        tokens.select("token", "holders", "weight"), "weighted-tokens"
    )
    sets = (
        sparse_lookup(postings, tokens, "token")
        .groupBy("node", "size", "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "token", "weight"))).alias(
                "held"
            ),
            F.sum("weight").alias("shared"),
        )
        .filter(rule.reaches(F.col("shared"), F.col("size")))
    )

    def accumulate_prefix_length(acc: Column, weight: Column) -> Column:
        in_prefix = rule.reaches(acc["rest"], F.col("size")).cast("int")
        return F.struct(
            (acc["rest"] - weight).alias("rest"), (acc["n"] + in_prefix).alias("n")
        )

    initial = F.struct(F.col("shared").alias("rest"), F.lit(0).alias("n"))
    prefix = F.slice(
        "held.token",
        1,
        F.aggregate("held.weight", initial, accumulate_prefix_length)["n"],
    )
    sets = sets.withColumns(
        {"tokens": F.col("held.token"), "weights": F.col("held.weight")}
    )
    return stage_to_storage(
        sets.withColumn("prefix", prefix).drop("held"), "weighted-sets"
    )


def _collapse_equivalent_sets(
    sets: DataFrame, rule: _SimilarityRule
) -> tuple[DataFrame, DataFrame]:
    """Collapse texts with the same tokens and size to one representative (``leader``).

    Returns each text's ``leader`` and within-group ``links``, and the representatives' sets.
    """
    set_key = F.concat_ws(" ", "size", F.col("tokens").cast("array<string>"))
    members_match = rule.reaches(F.col("shared"), 2 * F.col("size") - F.col("shared"))
    texts = sets.select(
        "node", "copies", _digest(set_key), members_match.alias("is_mutual")
    )
    groups = texts.groupBy("digest").agg(
        F.min("node").alias("leader"), F.sum("copies").alias("n")
    )
    members = lookup(texts, groups, ["digest"]).selectExpr(
        "node", "leader", "n", "if(is_mutual, n - copies, 0) as links"
    )
    members = stage_to_storage(members, "twins")
    representatives = members.filter("node = leader").selectExpr("node", "n as copies")
    return members.drop("n"), stage_to_storage(
        sets.drop("copies", "shared").join(representatives, "node"), "leaders"
    )


def _assign_anchors(sets: DataFrame) -> DataFrame:
    """Compute each text's block capacity cost (``room``) and ``anchor``.

    The anchor is the lowest node that shares a prefix token with the text.
    """
    capacity_cost = F.greatest(
        F.size("tokens"), F.lit(TOKENS_PER_BLOCK // TEXTS_PER_BLOCK)
    )
    index = sets.select(
        "node", capacity_cost.alias("room"), F.explode("prefix").alias("token")
    )
    token_anchors = index.groupBy("token").agg(F.min("node").alias("anchor"))
    anchors = (
        lookup(index, token_anchors, ["token"])
        .groupBy("node", "room")
        .agg(F.min("anchor"))
    )
    return stage_to_storage(anchors.toDF("node", "room", "anchor"), "anchors")


def _assign_blocks(sets: DataFrame, anchors: DataFrame) -> DataFrame:
    """Assign each text a ``block`` by anchor and cluster (if any), salting to split large groups."""
    keys = anchors.drop("node", "room").columns
    block_counts = anchors.groupBy(keys).agg(
        F.ceil(F.sum("room") / TOKENS_PER_BLOCK).alias("parts")
    )
    block = F.xxhash64(*keys, F.pmod(F.xxhash64("node"), F.col("parts")))
    assignments = lookup(anchors, block_counts, keys).withColumn("block", block)
    return stage_to_storage(
        sets.join(assignments.drop("room", "anchor", "parts"), "node"), "blocks"
    )


def _build_block_postings(sets: DataFrame, block: Column | str = "block") -> DataFrame:
    """Map each prefix token shared by multiple texts to the ``blocks`` containing those texts."""
    by_token = sets.withColumn("token", F.explode("prefix")).groupBy("token")
    postings = by_token.agg(
        F.collect_set(block).alias("blocks"), F.count("*").alias("holders")
    )
    return postings.filter("holders > 1").drop("holders")


def _build_adjacent_block_postings(sets: DataFrame) -> DataFrame:
    """For each hot token and ``block`` containing it, list that block and its two neighbours."""
    hot_postings = _build_block_postings(sets).filter(F.size("blocks") > CROWDED_BLOCKS)
    adjacent_expr = (
        "array_compact(array(get(crowd, at - 1), block, get(crowd, at + 1))) as blocks"
    )
    return hot_postings.select(
        "token", F.sort_array("blocks").alias("crowd")
    ).selectExpr(
        "token",
        f"inline(transform(crowd, (block, at) -> struct(block, {adjacent_expr})))",
    )


def _build_cross_cluster_postings(sets: DataFrame) -> DataFrame:
    """For each token and cluster containing it, list the token's ``blocks`` outside that cluster."""
    cross_cluster_expr = f"filter(blocks, other -> other.clan != clan or clan = {_NO_CLUSTER}).block as blocks"
    return (
        _build_block_postings(sets, F.struct("clan", "block"))
        .withColumn("clan", F.explode(F.array_distinct("blocks.clan")))
        .selectExpr("token", "clan", cross_cluster_expr)
        .filter("size(blocks) > 0")
    )


def _tiles(sets: DataFrame, meetings: DataFrame) -> DataFrame:
    """Replicate each text once per block in the postings (``meetings``) of its prefix tokens."""
    index = sets.withColumn("token", F.explode("prefix"))
    partners = F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("partners")
    node_partners = (
        lookup(index, meetings, meetings.drop("blocks").columns)
        .groupBy("node")
        .agg(partners)
    )
    return (
        sets.join(node_partners, "node")
        .withColumn("partner", F.explode("partners"))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("partner", "partners", "prefix")
    )


def _get_token_orderings(tokens: np.ndarray) -> list[np.ndarray]:
    """Return indices for the input (rarest-first), ascending hash and descending hash orderings."""
    hash_order = np.argsort(mix64(tokens.view(np.uint64)))
    return [np.arange(len(tokens)), hash_order, hash_order[::-1]]


def _join_tile(tile: pa.Table, rule: _SimilarityRule) -> pa.Table:
    """Return the link count and lowest connected node for each text that links within a tile."""
    nodes, sizes, copies, blocks = (
        tile[c].to_numpy() for c in ("node", "size", "copies", "block")
    )
    tokens = tile["tokens"].to_numpy()
    weights = tile["weights"].to_numpy()
    vocabulary = np.unique(np.concatenate(tokens))
    token_ids_by_row = [
        np.searchsorted(vocabulary, row_tokens) for row_tokens in tokens
    ]

    # Bit 0 is set if the text contains the token, and bit k if it is in the prefix of ordering k.
    flags = np.zeros((len(nodes), len(vocabulary)), np.uint8)
    for row, token_ids in enumerate(token_ids_by_row):
        flags[row, token_ids] = 1
        for bit, order in enumerate(_get_token_orderings(tokens[row]), 1):
            flags[
                row, token_ids[order[rule.in_prefix(weights[row][order], sizes[row])]]
            ] |= (1 << bit)
    all_orderings_mask = np.bitwise_or.reduce(flags[0])

    is_diagonal = tile["low"][0] == tile["high"][0]
    roots = nodes.copy()
    links = np.zeros(len(nodes), np.int64)
    for row, (token_ids, size) in enumerate(zip(token_ids_by_row, sizes, strict=True)):
        passes_size_filter = rule.reaches(
            np.minimum(sizes[:row], size), np.maximum(sizes[:row], size)
        )
        other_rows = np.flatnonzero(
            passes_size_filter & (is_diagonal | (blocks[:row] != blocks[row]))
        )
        common_flags = flags[other_rows[:, None], token_ids] & flags[row, token_ids]
        is_candidate = np.bitwise_or.reduce(common_flags, axis=1) == all_orderings_mask
        candidates = other_rows[is_candidate]
        overlaps = (common_flags[is_candidate] & 1) @ weights[row]
        matches = candidates[
            rule.reaches(overlaps, sizes[candidates] + size - overlaps)
        ]
        if len(matches):
            links[matches] += copies[row]
            links[row] += copies[matches].sum()
            merged_roots = np.append(roots[matches], roots[row])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return pa.table({"node": nodes, "root": roots, "links": links}).filter(links > 0)


def _build_link_forest(
    sets: DataFrame, meetings: DataFrame, rule: _SimilarityRule
) -> DataFrame:
    """Join the tiles of ``meetings``, returning ``node``, ``root`` and ``links`` per text and tile."""

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, rule)

    tiles = _tiles(sets, meetings).groupBy("low", "high")
    return stage_to_storage(
        tiles.applyInArrow(join_tile, "node long, root long, links long"), "forest"
    )


def _assign_clusters(anchors: DataFrame, roots: DataFrame) -> DataFrame:
    """Assign a cluster id (``clan``) and a dedicated anchor to each component that fills a block."""
    with_roots = anchors.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    components = with_roots.groupBy("root").agg(F.sum("room").alias("room"))
    clusters = components.filter(F.col("room") >= TOKENS_PER_BLOCK).selectExpr(
        "root", "root as clan"
    )
    return lookup(with_roots, clusters, ["root"], "left").selectExpr(
        "node",
        "room",
        "coalesce(clan, anchor) as anchor",
        f"coalesce(clan, {_NO_CLUSTER}) as clan",
    )


def _find_connected_components(forest: DataFrame) -> DataFrame:
    """Return one row per node, with its component's ``root`` and its total link count."""
    return (
        forest.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(forest.select("node", "root")), "node", "left")
        .selectExpr("node", "coalesce(root, node) as root", "links")
    )


def _similarity_join(
    sets: DataFrame, rule: _SimilarityRule, count_links: bool
) -> DataFrame:
    """Return each linked text's ``root`` and ``links`` (a lower bound unless ``count_links``)."""
    anchors = _assign_anchors(sets)
    blocks = _assign_blocks(sets, anchors)
    if (
        count_links
        or (
            neighbours := stage_to_storage(
                _build_adjacent_block_postings(blocks), "crowds"
            )
        ).isEmpty()
    ):
        return _find_connected_components(
            _build_link_forest(blocks, _build_block_postings(blocks), rule)
        )
    components = stage_to_storage(
        _find_connected_components(_build_link_forest(blocks, neighbours, rule)),
        "known-groups",
    )
    blocks = _assign_blocks(
        sets,
        stage_to_storage(_assign_clusters(anchors, components.drop("links")), "clans"),
    )
    return _find_connected_components(
        components.union(
            _build_link_forest(blocks, _build_cross_cluster_postings(blocks), rule)
        )
    )


def _find_linked_texts(
    candidates: DataFrame, rule: _SimilarityRule, count_links: bool
) -> DataFrame:
    """Return each linked text's ``digest``, ``links`` and canonical document (``keeper``)."""
    members, representatives = _collapse_equivalent_sets(
        _build_weighted_sets(candidates, rule), rule
    )
    components = _similarity_join(representatives, rule, count_links).toDF(
        "leader", "root", "others"
    )
    linked = (
        lookup(members, components, ["leader"], "left")
        .withColumn("root", F.coalesce("root", "leader"))
        .withColumn("links", F.expr("links + coalesce(others, 0)"))
        .filter("links > 0")
        .join(candidates.select("node", "digest", "first"), "node")
    )
    linked = stage_to_storage(
        linked.select("digest", "first", "root", "links"), "linked-texts"
    )
    canonical_docs = linked.groupBy("root").agg(F.min("first").alias("keeper"))
    return lookup(linked, canonical_docs, ["root"]).select("digest", "links", "keeper")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256)).substr(1, 16).alias("digest")


def _find_duplicate_groups(
    docs: DataFrame, threshold: float, shingle_words: int, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Find groups of exact and near duplicates.

    Returns each document's digest and set size, and for each digest in a duplicate group its
    canonical document (``keeper``) and, if ``count_links`` is set, ``n_links``.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must lie in (0, 1], and shingle_words be positive")
    rule = _SimilarityRule(Fraction(threshold).limit_denominator(10**6), shingle_words)
    text_hash = F.xxhash64(sanitize_text()).alias("owner")
    texts = docs.select(
        "doc_id", _digest(sanitize_text()), text_hash, sanitize_text().alias("text")
    )
    doc_sizes = stage_to_storage(
        texts.withColumn("size", rule.set_size(F.col("text"))).drop("text"), "sizes"
    )
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "digest")
    distinct_texts = doc_sizes.groupBy("digest", "owner", "size").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("doc_id")
    )
    distinct_texts = stage_to_storage(distinct_texts, "distinct-texts").withColumn(
        "first", sort_key
    )
    duplicate_groups = (
        distinct_texts.filter("size > 0 and copies > 1")
        .join(
            _find_linked_texts(
                _select_candidates(texts, distinct_texts, rule), rule, count_links
            ),
            "digest",
            "full",
        )
        .selectExpr(
            "digest",
            "coalesce(keeper, first) as keeper",
            "coalesce(links, 0) + coalesce(copies, 1) - 1 as n_links",
        )
    )
    return doc_sizes, (
        duplicate_groups if count_links else duplicate_groups.drop("n_links")
    )


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set is its distinct shingles
    of ``shingle_words`` words, or a single shingle if it has fewer words, each identified by a
    64-bit hash. Two documents are linked when the Jaccard similarity of their sets is at least
    ``threshold``. There are no false negatives: ``n_links`` counts every link, including exact
    duplicates, and ``component_id`` is the lowest id in the document's connected component.

    Counting compares every pair in a near-duplicate group, except texts with equivalent sets.
    Disabling ``count_links`` omits ``n_links`` and finds the same components without that cost.

    Null texts and texts without words have empty sets and never link. Repeated rows are exact
    duplicates. Ids do not affect matching: sharing an id does not link rows, and a null id is never
    the ``component_id`` of a component that has a non-null one.
    """
    doc_sizes, duplicate_groups = _find_duplicate_groups(
        docs, threshold, shingle_words, count_links
    )
    return lookup(doc_sizes, duplicate_groups, ["digest"], "left").selectExpr(
        "doc_id",
        "size as n_shingles",
        "coalesce(keeper.doc_id, doc_id) as component_id",
        *(["coalesce(n_links, 0) as n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the lowest id in each component found by :func:`jaccard_components`.

    Null ids sort last, and ties are broken by text digest. Documents without words are singleton
    components and are always kept. Only documents in a duplicate group are shuffled.
    """
    _, duplicate_groups = _find_duplicate_groups(
        docs, threshold, shingle_words, count_links=False
    )
    duplicate_groups = stage_to_storage(duplicate_groups, "groups")
    bloom_hits, bloom_misses = split_by_bloom_filter(
        docs.select(pack_row(), _digest(sanitize_text())), duplicate_groups, "digest"
    )
    bloom_hits = lookup(bloom_hits, duplicate_groups, ["digest"], "left")
    canonical_docs = bloom_hits.filter(
        "keeper.digest = digest and keeper.doc_id <=> row.doc_id"
    )
    unique_docs = bloom_misses.select("row").union(
        bloom_hits.filter("keeper is null").select("row")
    )
    return unpack_row(
        unique_docs.union(canonical_docs.dropDuplicates(["digest"]).select("row"))
    )
