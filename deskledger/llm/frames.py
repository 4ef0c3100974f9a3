"""Shared DataFrame helpers for the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskledger.operators.joins import lookup
from deskledger.runtime import scratch_dir

# Maximum number of 64-bit rows in a key bitmap, regardless of key cardinality.
BITMAP_CELLS = 1 << 20


def stage_to_storage(df: DataFrame, stage_name: str) -> DataFrame:
    """Write ``df`` to shared storage and reload it to truncate lineage and get true size stats."""
    path = scratch_dir(df.sparkSession, stage_name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def text_digest(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, aliased as ``digest``."""
    return F.unhex(F.sha2(text, 256)).substr(1, 16).alias("digest")


def document_key() -> Column:
    """Build a composite key that distinguishes documents even with duplicate or null ids.

    The key sorts by id, with nulls last.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even when ``body`` uses it inside an array function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Reverse :func:`pack_row` and add columns, overwriting input columns with the same names."""
    columns = {
        name: F.col("row")[name]
        for name in df.schema["row"].dataType.names
        if name in new_columns or name.lower() not in new_columns
    }
    return df.select(
        *(column.alias(name) for name, column in (columns | new_columns).items())
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    packed = df.select(pack_row(), struct_col.alias("result"))
    field_names = packed.schema["result"].dataType.names
    return unpack_row(packed, **{name: F.col("result")[name] for name in field_names})


def _cell(key_hash: Column) -> Column:
    return F.shiftright(key_hash, 6).bitwiseAND(BITMAP_CELLS - 1)


def _bit_mask(key_hash: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )


def build_key_bitmap(df: DataFrame, key_hash: Column) -> DataFrame:
    """Build a single-hash Bloom filter of keys, as rows of ``bitmap_cell`` and ``bitmap_bits``."""
    cells = df.groupBy(_cell(key_hash).alias("bitmap_cell"))
    return cells.agg(F.bit_or(_bit_mask(key_hash)).alias("bitmap_bits"))


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``lookup_df`` and the rest.

    Only a size-bounded bitmap is broadcast. The false positive rate grows with the number of keys,
    which affects performance but not correctness.
    """
    key_hash = F.xxhash64(key)
    bitmap = F.broadcast(build_key_bitmap(lookup_df, key_hash))
    is_set = (F.col("bitmap_cell") == _cell(key_hash)) & (
        F.col("bitmap_bits").bitwiseAND(_bit_mask(key_hash)) != 0
    )
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def sparse_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup table with unique keys, shuffling only rows that may match."""
    candidates, unmatched = split_by_bloom_filter(df, lookup_df, key)
    joined = lookup(candidates, lookup_df, [key], how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )
