"""Helpers for embedding small lists of settings or results in a query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal_struct_array(rows: Iterable[Sequence], schema: str) -> Column:
    """Build a literal array of structs. Use ``inline`` to cross join it with the input rows."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return F.from_json(F.lit(json.dumps(records, default=str)), ArrayType(struct_type))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame, avoiding the Python worker ``createDataFrame`` needs."""
    return spark.range(0, 1, 1, 1).select(F.inline(literal_struct_array(rows, schema)))
