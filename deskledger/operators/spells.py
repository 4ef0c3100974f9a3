"""Identify long absences and the desks they leave available.

A three-week absence often spans several short records, such as a trip followed by leave and more
leave after a weekend. Records are therefore merged into spells before their length is measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskledger.operators.coverage import merge_spans, span_depths
from deskledger.operators.intervals import overlap_join
from deskledger.operators.joins import lookup
from deskledger.runtime import materialize
from deskledger.sources.schemas import UNIT_KEY

# A weekend between two records does not end a spell.
MAX_GAP_DAYS = 2
MIN_LENDING_DAYS = 14

_COUNTED_KINDS = {"leave": "leaves", "travel": "trips", "assignment": "postings"}


def _merge_absence_spans(absences: DataFrame, max_gap_days: int) -> DataFrame:
    bounds = F.unix_date("absence.first"), F.unix_date("absence.last")
    return merge_spans(absences, ["emp_id"], bounds, max_gap_days)


def absence_spells(absences: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Merge ``clashes.collect_absences`` records into spells per employee and count them by kind.

    A spell ends after more than ``max_gap_days`` consecutive days without an absence.
    ``spell_days`` is its total length, including any shorter gaps.
    """
    spells = materialize(_merge_absence_spans(absences, max_gap_days))
    # Each record belongs to exactly one spell, so joining on its start date is sufficient.
    start = F.unix_date("absence.first")
    valid_absences = absences.filter("absence.first <= absence.last")
    join_bounds = (F.col("first"), F.col("last")), (start, start)
    kind_counts = (
        F.count_if(F.col("absence.kind") == kind).alias(name)
        for kind, name in _COUNTED_KINDS.items()
    )
    return (
        overlap_join(spells, valid_absences, ["emp_id"], *join_bounds)
        .groupBy(spells.columns)
        .agg(*kind_counts)
        .selectExpr(
            "emp_id",
            "date_from_unix_date(int(first)) as spell_start",
            "date_from_unix_date(int(last)) as spell_end",
            "last - first + 1 as spell_days",
            *_COUNTED_KINDS.values(),
        )
    )


def lendable_desks(
    absences: DataFrame,
    roster: DataFrame,
    allocations: DataFrame,
    min_days: int = MIN_LENDING_DAYS,
    max_gap_days: int = MAX_GAP_DAYS,
) -> DataFrame:
    """Return each unit's date ranges with a constant number of desk holders on long absences.

    A holder is a member who does not share desks. Spells are clipped to employment dates and must
    then last at least ``min_days``. ``lendable_workstations`` is ``holders_away`` capped at the
    unit's allocation, or 0 if it has none.
    """
    holders = roster.filter("not is_free_sharing").select(
        "emp_id", *UNIT_KEY, "hire_date", "term_date"
    )
    start = F.greatest("first", F.unix_date("hire_date"))
    end = F.least("last", F.unix_date("term_date"))
    spells = lookup(_merge_absence_spans(absences, max_gap_days), holders, ["emp_id"])
    vacant_ranges = span_depths(
        spells.filter(end - start + 1 >= min_days), UNIT_KEY, (start, end)
    )
    unit_allocations = allocations.select(*UNIT_KEY, "allocated_workstations")
    return lookup(vacant_ranges, unit_allocations, UNIT_KEY, "left").selectExpr(
        *UNIT_KEY,
        "date_from_unix_date(int(first)) as free_from",
        "date_from_unix_date(int(last)) as free_until",
        "last - first + 1 as free_days",
        "depth as holders_away",
        "least(depth, greatest(allocated_workstations, 0)) as lendable_workstations",
    )
