"""A Bloom filter built from a DataFrame of keys, for vectorized lookups in Python tasks."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS_PER_CELL = 4
# 64 MiB. The false positive rate is 1% at 34 million keys and 50% at 300 million.
MAX_CELLS = 1 << 23

# A key's low bits select three bits within a 64-bit cell, and the bits above them select the cell.
_BIT_SHIFTS = (0, 6, 12)
_CELL_SHIFT = 18


def broadcast_bloom_filter(keys: DataFrame, column: str) -> Broadcast:
    """Build and broadcast a filter of 64-bit hashes, sized by row count up to ``MAX_CELLS``."""
    n_cells = min(1 << (keys.count() // KEYS_PER_CELL).bit_length(), MAX_CELLS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    nonzero_cells = (
        keys.groupBy(
            F.expr(f"int(shiftright({column}, {_CELL_SHIFT}) & {n_cells - 1}) as cell")
        )
        .agg(F.expr(f"bit_or({mask_expr}) as bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(cells)


def might_contain(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key for membership. False positives are possible, but false negatives are not."""
    cell = cells[keys >> _CELL_SHIFT & len(cells) - 1]
    all_bits_set = np.ones(len(keys), np.int64)
    for shift in _BIT_SHIFTS:
        all_bits_set &= cell >> (keys >> shift & 63)
    return all_bits_set.astype(bool)
