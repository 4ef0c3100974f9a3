"""Freshness checks that trigger a rebuild when the published labels lag the tap feed."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import functions as F

from deskledger.functions.literals import create_literal_df
from deskledger.jobs.warehouse import LABELS, Warehouse
from deskledger.period import Period

logger = logging.getLogger(__name__)

ALERTS = "audit/alerts"
REBUILDS = "audit/rebuilds"
FRESHNESS_SCHEMA = (
    "as_of date, latest_date date, lag_days int, status string, run_key string"
)


class Freshness(NamedTuple):
    """Result of a freshness check. ``run_key`` identifies the required rebuild, if any."""

    as_of: date | None
    latest_date: date | None
    lag_days: int | None
    status: str
    run_key: str | None


def check_freshness(warehouse: Warehouse, as_of: date) -> Freshness | None:
    """Return the published labels' freshness on ``as_of``, or ``None`` if no warehouse exists."""
    if not warehouse.exists(LABELS):
        return None
    latest_date = Period.spanning(warehouse.read(LABELS), "local_date").last
    if latest_date is None:
        return Freshness(as_of, None, None, "empty", "bootstrap")
    lag_days = (as_of - latest_date).days
    if lag_days <= 0:
        return Freshness(as_of, latest_date, lag_days, "current", None)
    return Freshness(
        as_of, latest_date, lag_days, "stale", f"stale-{latest_date.isoformat()}"
    )


def refresh_if_stale(
    warehouse: Warehouse, as_of: date, rebuild: Callable[[], object]
) -> Freshness | None:
    """Record an alert if the labels are stale, and call ``rebuild`` if they are stale or empty.

    Completed rebuilds are recorded by run key, so a stalled feed does not trigger the same
    rebuild on every poll. Returns the freshness observed before any rebuild.
    """
    freshness = check_freshness(warehouse, as_of)
    if freshness is None or freshness.run_key is None:
        return freshness
    store = warehouse.store
    entry_df = create_literal_df(store.spark, [freshness], FRESHNESS_SCHEMA)
    entry_df = entry_df.withColumn("recorded_at", F.current_timestamp())
    if freshness.status == "stale":
        logger.warning(
            "labels end on %s, %d days behind",
            freshness.latest_date,
            freshness.lag_days,
        )
        store.append(ALERTS, entry_df)
    rebuilds = store.read_or_empty(REBUILDS, FRESHNESS_SCHEMA)
    if rebuilds.filter(F.col("run_key") == freshness.run_key).isEmpty():
        rebuild()
        store.append(REBUILDS, entry_df)
    return freshness
