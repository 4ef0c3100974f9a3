"""Shuffle rows uniformly at random into shards of exact sizes, using only DataFrame operations.

Follows Gustedt, "Efficient Sampling of Random Permutations" (2008). First, the number of rows each
source partition sends to each target is sampled from the distribution a uniform permutation would
produce. Each source then permutes its rows and routes them according to those counts, and each
target permutes the rows it receives.
"""

from __future__ import annotations

import json
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskledger.llm.frames import (
    split_by_bloom_filter,
    stage_to_storage,
    unpack_row,
    pack_row,
)
from deskledger.operators.joins import lookup
from deskledger.runtime import materialize

# Caps the size of the communication matrix, which is sampled on the driver and broadcast.
MAX_MATRIX_CELLS = 1 << 22


def _even_split(total: int, num_parts: int) -> list[int]:
    return [total // num_parts + (i < total % num_parts) for i in range(num_parts)]


def _sample_hypergeometric(
    rng: np.random.Generator, group_sizes: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count from each group.

    Bernoulli sampling gives a uniform subset of about the right size, and adding or removing items
    the same way keeps it uniform. Unlike NumPy's built-in sampler, this supports more than a
    billion items.
    """
    sampled = np.zeros_like(group_sizes)
    while remaining := sample_size - sampled.sum():
        pool = group_sizes - sampled if remaining > 0 else sampled
        sampled += np.sign(remaining) * rng.binomial(pool, abs(remaining) / pool.sum())
    return sampled


def sample_communication_matrix(
    source_sizes: list[int], target_sizes: list[int], seed: int
) -> np.ndarray:
    """Sample the number of rows sent from each source to each target, given their sizes."""
    rng = np.random.default_rng(seed)
    remaining_capacity = np.array(target_sizes, np.int64)
    matrix = np.zeros((len(source_sizes), len(target_sizes)), np.int64)
    for source, size in enumerate(source_sizes):
        matrix[source] = _sample_hypergeometric(rng, remaining_capacity, size)
        remaining_capacity -= matrix[source]
    return matrix


def _build_routing_table(
    spark: SparkSession, matrix: np.ndarray, band_width: int
) -> DataFrame:
    """Return the rank range each source sends to each target, with one row per band it overlaps.

    Banding the ranks turns a range join into an equi-join with a few candidates per row.
    """
    matrix_col = F.from_json(F.lit(json.dumps(matrix.tolist())), "array<array<long>>")
    rank_ranges = (
        spark.range(1)
        .select(F.posexplode(matrix_col).alias("source", "counts"))
        .select("source", F.posexplode("counts").alias("target", "count"))
        .filter("count > 0")
        .withColumn(
            "end", F.sum("count").over(Window.partitionBy("source").orderBy("target"))
        )
        .selectExpr("source", "target", "end - count as first", "end - 1 as last")
    )
    bands = F.expr(f"sequence(first div {band_width}, last div {band_width})")
    return rank_ranges.withColumn("band", F.explode(bands))


def _hashable_row(df: DataFrame) -> Column:
    """Return ``row``, cast to string if it has maps or variants, which Spark can't hash or sort."""
    schema = df.schema.simpleString()
    return (
        F.col("row").cast("string")
        if "map<" in schema or "variant" in schema
        else F.col("row")
    )


def _rehash_duplicates(hashed: DataFrame) -> DataFrame:
    """Number duplicate rows and rehash ``draw`` for all but the first, salted with that number.

    Numbering uses cumulative per-partition offsets to avoid sending all duplicates to one task.
    Which duplicate gets which number depends on the partitioning, but does not affect the result.
    """
    duplicate_hashes = stage_to_storage(
        hashed.groupBy("draw").count().filter("count > 1"), "repeated-draws"
    )
    candidates, unique_rows = split_by_bloom_filter(hashed, duplicate_hashes, "draw")
    # Hashing skips nulls, so rows that differ only in the position of their nulls collide on draw.
    row_key = F.xxhash64("draw", F.col("row").cast("string"))
    duplicates = materialize(
        candidates.withColumns({"kind": row_key, "part": F.spark_partition_id()})
    )
    offset = F.sum("count").over(Window.partitionBy("kind").orderBy("part")) - F.col(
        "count"
    )
    offsets = duplicates.groupBy("kind", "part").count().withColumn("earlier", offset)
    local_index = (
        F.row_number().over(Window.partitionBy("kind", "part").orderBy("draw")) - 1
    )
    numbered = lookup(duplicates, offsets, ["kind", "part"])
    numbered = numbered.withColumn("copy", F.col("earlier") + local_index)
    return unique_rows.union(
        numbered.selectExpr("row", "if(copy = 0, draw, xxhash64(kind, copy))")
    )


def _assign_source_partitions(
    hashed: DataFrame, partitions: int
) -> tuple[DataFrame, list[int]]:
    """Assign each row a ``source`` partition by hash, and return the rows and partition sizes."""
    source = F.pmod("draw", F.lit(partitions)).cast("int").alias("source")
    counts = (
        hashed.groupBy(source).agg(F.count("*"), F.count_distinct("draw")).collect()
    )
    if any(num_distinct < size for _, size, num_distinct in counts):
        hashed = _rehash_duplicates(hashed)
        counts = hashed.groupBy(source).count().collect()
    sizes = dict(row[:2] for row in counts)
    return hashed.select("*", source), [
        sizes.get(source_id, 0) for source_id in range(partitions)
    ]


def shuffle_into_shards(
    df: DataFrame, shards: int, seed: int = 0, partitions: int = 256
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's contiguous zero-based index in its shard.

    Shard sizes differ by at most one row, with extra rows going to the lowest-numbered shards, and
    every such arrangement is equally likely. ``partitions`` is the number of sources and roughly
    the number of targets: each shard is split into several targets to maintain parallelism when
    there are few shards.

    A row's source and its rank there are derived from a hash of all its columns. The result
    therefore depends only on the rows and arguments, task retries are deterministic, and documents
    with identical text are distributed like any others. Nulls and long texts get no special
    handling. Exact duplicate rows are numbered first, so they are also spread across all sources
    and placed independently.
    """
    if shards < 1 or partitions < 1:
        raise ValueError("shards and partitions must be positive")
    targets_per_shard = -(-partitions // shards)
    if partitions * targets_per_shard * shards > MAX_MATRIX_CELLS:
        raise ValueError(f"sources times targets must not exceed {MAX_MATRIX_CELLS}")

    row_value = _hashable_row(df)
    hashed = df.select(pack_row()).withColumn(
        "draw", F.xxhash64(F.lit(seed), row_value)
    )
    packed, source_sizes = _assign_source_partitions(hashed, partitions)
    target_sizes = [
        _even_split(size, targets_per_shard)
        for size in _even_split(sum(source_sizes), shards)
    ]
    matrix = sample_communication_matrix(
        source_sizes, [size for shard in target_sizes for size in shard], seed
    )
    slot_offsets = [
        slot for shard in target_sizes for slot in accumulate(shard[:-1], initial=0)
    ]

    band_width = max(sum(source_sizes) // matrix.size, 1)
    source_window = Window.partitionBy("source").orderBy("draw", row_value)
    routed = (
        packed.withColumn("rank", F.row_number().over(source_window) - 1)
        .withColumn("band", F.expr(f"rank div {band_width}"))
        .join(
            F.broadcast(_build_routing_table(df.sparkSession, matrix, band_width)),
            ["source", "band"],
        )
        .filter("rank between first and last")
    )
    target_sort_key = F.xxhash64("draw", "rank")
    target_window = Window.partitionBy("target").orderBy(
        target_sort_key, "source", "rank"
    )
    slot_offset = F.from_json(F.lit(json.dumps(slot_offsets)), "array<long>")[
        F.col("target")
    ]
    return unpack_row(
        routed,
        shard=F.expr(f"int(target div {targets_per_shard})"),
        slot=slot_offset + F.row_number().over(target_window) - 1,
    )
