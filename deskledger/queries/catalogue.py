"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deskledger.queries import (
    attendance,
    capacity,
    grading,
    live,
    models,
    publishing,
    quality,
    roles,
    taps,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        taps,
        attendance,
        capacity,
        grading,
        roles,
        quality,
        publishing,
        live,
        models,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
