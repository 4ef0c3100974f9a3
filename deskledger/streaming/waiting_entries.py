"""Keyed state for entry taps with no matching exit yet. This code runs on the executors."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState

COLUMN_DTYPES = {
    "emp_id": object,
    "workplace_code": object,
    "floor": "int64",
    "micros": "int64",
}
ENTRY_SCHEMA = "emp_id string, workplace_code string, floor bigint, micros bigint"
STATE_SCHEMA = f"waiting array<struct<{ENTRY_SCHEMA}>>"


def _find_unmatched_entries(
    entries: pd.DataFrame, exits: pd.DataFrame, allowed: int
) -> pd.DataFrame:
    """Return entries with no exit for their badge and workplace within ``allowed`` microseconds."""
    joined = pd.merge_asof(
        entries.sort_values("micros"),
        exits.drop(columns="floor").assign(closed=1).sort_values("micros"),
        on="micros",
        by=["emp_id", "workplace_code"],
        direction="forward",
        tolerance=allowed,
    )
    return joined.loc[joined["closed"].isna(), list(COLUMN_DTYPES)]


def watch(
    allowed: int, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Process a key's new taps and emit entries still unmatched after ``allowed`` microseconds.

    Taps are processed chunk by chunk and exits are not stored, so memory is bounded by the pending
    entries. An entry that arrives after its exit is also emitted; the caller must filter it out.
    """
    stored_entries = state.get[0] if state.exists else []
    pending = pd.DataFrame(
        list(map(tuple, stored_entries)), columns=list(COLUMN_DTYPES)
    ).astype(COLUMN_DTYPES)
    for chunk in () if state.hasTimedOut else chunks:
        taps = chunk[list(COLUMN_DTYPES)].astype(COLUMN_DTYPES)
        is_entry = chunk["is_entry"]
        pending = _find_unmatched_entries(
            pd.concat([pending, taps[is_entry]]), taps[~is_entry], allowed
        )

    expiry_millis = (pending["micros"] + allowed) // 1000
    is_expired = expiry_millis <= state.getCurrentWatermarkMs()
    if is_expired.all():
        state.remove()
    else:
        state.update((list(pending[~is_expired].itertuples(index=False, name=None)),))
        # A timeout fires only after the watermark passes its timestamp, which must be positive.
        state.setTimeoutTimestamp(max(int(expiry_millis[~is_expired].min()) - 1, 1))
    if is_expired.any():
        yield pending[is_expired]
