"""Helpers for running Python UDFs on size-bounded slices of Arrow text batches."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20

# Serialize this package's code with each task so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


@dataclass
class _PickleByValue:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package with its code, deserialized once per Python worker."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def iter_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices of about ``SLICE_BYTES`` of text. Rows are never split, even if oversized."""
    row_bytes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(row_bytes) - row_bytes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def apply_arrow_udf(
    kernel: Callable[..., pa.Array | list], return_type: str, *columns: Column
) -> Column:
    """Apply ``kernel`` to each batch slice as an Arrow UDF.

    The kernel takes one Arrow array per column and returns one ``return_type`` value per row.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(pa.RecordBatch.from_struct_array(batch)):
                values = kernel(*batch_slice.columns)
                yield (
                    values
                    if isinstance(values, pa.Array)
                    else pa.array(values, arrow_type)
                )

    arguments = F.struct(*(column.alias(f"c{i}") for i, column in enumerate(columns)))
    # Mark the UDF nondeterministic so a filter on its result does not evaluate it twice.
    return F.arrow_udf(process_batches, spark_type).asNondeterministic()(arguments)


def apply_row_udf(function: Callable, return_type: str, *columns: Column) -> Column:
    """Like :func:`apply_arrow_udf`, but call ``function`` once per row with Python values."""

    def kernel(*arrays: pa.Array) -> list:
        return list(map(function, *(array.to_pylist() for array in arrays)))

    return apply_arrow_udf(kernel, return_type, *columns)


def list_array(
    lengths: np.ndarray | list[int], values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
