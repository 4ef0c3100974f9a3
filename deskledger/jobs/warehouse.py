"""Build and publish the staging, intermediate and mart layers."""

from __future__ import annotations

import zlib
from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskledger import taxonomy
from deskledger.operators import grading, label_book, labels, marts, revisions, sizing
from deskledger.operators.joins import lookup
from deskledger.operators.presence import TAP_COLUMNS
from deskledger.operators.spans import (
    IS_EFFECTIVE,
    assignment_days,
    leave_days,
    travel_days,
)
from deskledger.operators.timelines import roster_office_weekdays
from deskledger.period import Period
from deskledger.plans.estate import Estate, PrecomputedVisits
from deskledger.plans.tap_history import TapHistory
from deskledger.quality.checks import Check, record_checks
from deskledger.quality.values import check_source_keys, rule_violations, union_findings
from deskledger.runtime import scans_split, sort_task_count
from deskledger.settings import Settings
from deskledger.sources.readers import Sources
from deskledger.sources.schemas import (
    DEPARTMENT_COLUMNS,
    EMPLOYEE_DAY_KEY,
    FLOOR_KEY,
    SOURCES,
    UNIT_KEY,
)
from deskledger.sources.snapshots import Snapshot
from deskledger.sources.store import Store

FOLDER = "warehouse"
LABELS = "label_employee_days"
# State tables outside the layers. Incremental loads use them to find affected visits and labels.
BADGE_CALENDARS = "badge_calendars"
LABEL_BOOK = "label_book"
# Team rates change with every new date, so they are joined to the labels at read time.
TEAM_RATES = "team_rates"
_STAGED_SOURCES = [
    name for name in SOURCES if name not in ("badge_taps", "team_seating")
]
LAYERS = {
    "staging": [*_STAGED_SOURCES, "roster_office_weekdays", "tap_business_dates"],
    "intermediate": [
        "reporting_calendar",
        "leave_days",
        "travel_days",
        "assignment_days",
        "daily_presence",
        "first_pass_labels",
        "weekday_patterns",
        LABELS,
    ],
    "marts": [
        "workplace_dimension",
        "employee_dimension",
        "segmentation_daily",
        "unit_daily_demand",
    ],
}

# Key columns, date first, for the datasets that incremental loads update at row level.
KEYS = {
    "leave_days": ["leave_date", "emp_id"],
    "daily_presence": ["local_date", "emp_id"],
    "first_pass_labels": ["local_date", "emp_id"],
    LABELS: ["local_date", "emp_id"],
    "segmentation_daily": [
        "local_date",
        *FLOOR_KEY,
        *DEPARTMENT_COLUMNS,
        "city",
        "region",
        "label",
    ],
    "unit_daily_demand": ["local_date", *UNIT_KEY],
}
# Columns summed into control totals, used alongside row counts to detect lost or duplicated data.
_CONTROL_COLUMNS = {
    "daily_presence": "tap_count",
    "segmentation_daily": "employee_days",
    "unit_daily_demand": "desks_consumed",
}
# Backing tables for datasets that don't map directly to a single stored table.
_BACKING_TABLES = {
    "roster_office_weekdays": ["hr_roster"],
    "tap_business_dates": ["badge_taps", "estate_floor"],
    LABELS: [LABELS, TEAM_RATES],
}

# Denormalised into the labels table so that no mart has to join every employee-day back to the
# roster. These columns compress to almost nothing.
_LABEL_CONTEXT = [
    "dept_l1",
    "dept_l2",
    "dept_l3",
    "workplace_code",
    "city",
    "region",
    "floor",
    "is_employed",
    "is_team_office_day",
    "is_public_holiday",
]
_LABEL_COLUMNS = labels.LABEL_COLUMNS + _LABEL_CONTEXT
STORED_LABEL_COLUMNS = [name for name in _LABEL_COLUMNS if name != "team_no_show_rate"]


def read_snapshot_sources(snapshot: Snapshot) -> Sources:
    """Return the source tables that a warehouse snapshot was built from."""
    return Sources(snapshot.store.spark, snapshot.read)


def _sort_by_date(df: DataFrame) -> DataFrame:
    """Sort each partition by date so that date-filtered reads can skip most of each file."""
    return df.sortWithinPartitions("local_date")


def _build_label_tables(estate: Estate) -> dict[str, DataFrame]:
    rates_df = labels.team_no_show_rates(estate.attendance_records)
    return {
        LABELS: _sort_by_date(estate.labelled_days.select(STORED_LABEL_COLUMNS)),
        TEAM_RATES: rates_df.select("dept_l4", "team_no_show_rate"),
    }


def build_daily_tables(labels_df: DataFrame, sources: Sources) -> dict[str, DataFrame]:
    """Derive the daily tables from stored labels, which must be complete for each unit and date."""
    first_pass_label = taxonomy.get_first_pass_label(F.col("label")).alias(
        "label_first_pass"
    )
    return {
        "segmentation_daily": marts.segmentation_daily(labels_df),
        "unit_daily_demand": marts.unit_daily_demand(
            labels_df, sources["desk_allocation"]
        ),
        "first_pass_labels": labels_df.select(*EMPLOYEE_DAY_KEY, first_pass_label),
    }


def _build_staging_view(
    name: str, sources: Sources, history: TapHistory | None = None
) -> DataFrame:
    if name == "tap_business_dates":
        history = history or TapHistory.of(sources, arrivals=False)
        return history.dated_taps.select(*TAP_COLUMNS, "business_date")
    if name == "roster_office_weekdays":
        return roster_office_weekdays(sources["hr_roster"])
    if name in IS_EFFECTIVE:
        return sources[name].withColumn("is_effective", F.expr(IS_EFFECTIVE[name]))
    return sources[name]


def _read_team_rates(snapshot: Snapshot) -> DataFrame:
    stored_df = snapshot.read(TEAM_RATES if TEAM_RATES in snapshot.tables else LABELS)
    # Grouping tells Spark the join key is unique, so it can drop the join when the rate is unused.
    return stored_df.groupBy("dept_l4").agg(
        F.max("team_no_show_rate").alias("team_no_show_rate")
    )


def _read_dataset(snapshot: Snapshot, name: str) -> DataFrame:
    if name in LAYERS["staging"]:
        return _build_staging_view(name, read_snapshot_sources(snapshot))
    df = snapshot.read(name)
    if name != LABELS or TEAM_RATES not in snapshot.tables:
        return df
    enriched_df = lookup(df, _read_team_rates(snapshot), ["dept_l4"], "left")
    return enriched_df.fillna({"team_no_show_rate": 0.0}).select(_LABEL_COLUMNS)


def _write_labels_and_marts(draft: Snapshot, estate: Estate) -> None:
    draft.write(
        {
            **_build_label_tables(estate),
            "weekday_patterns": estate.weekday_patterns,
            "reporting_calendar": marts.reporting_calendar(estate.spark, estate.period),
        }
    )
    roster_df = estate.sources["hr_roster"]
    labels_df = draft.read(LABELS)
    book_df = label_book.open_book(
        roster_df, labels_df, estate.attendance_records, estate.period
    )
    employees_df = marts.employee_dimension(roster_df, draft.read("weekday_patterns"))
    employee_tables = {LABEL_BOOK: book_df, "employee_dimension": employees_df}
    draft.write(employee_tables | build_daily_tables(labels_df, estate.sources))


class Warehouse:
    """The published datasets, updated atomically by full builds and incremental loads.

    Each update publishes a new snapshot. Pass ``state`` to read an earlier snapshot.
    The staging layer consists of views over the warehouse's own copy of the sources, so later
    changes to the input don't affect it. The other layers are stored as Parquet.
    """

    def __init__(self, store: Store, state: int | None = None) -> None:
        self.store = store
        self.spark = store.spark
        self.state = state

    def snapshot(self) -> Snapshot:
        latest = Snapshot.latest(self.store, FOLDER)
        return latest if self.state is None else latest.at(self.state)

    def update(self) -> AbstractContextManager[Snapshot]:
        return Snapshot.update(self.store, FOLDER)

    def exists(self, name: str) -> bool:
        return name in self.snapshot().tables

    def read(self, name: str) -> DataFrame:
        return _read_dataset(self.snapshot(), name)

    def files(self, name: str) -> dict[str, int]:
        """Return a dataset's data files and their sizes."""
        return self.snapshot().files(*_BACKING_TABLES.get(name, [name]))

    def period(self) -> Period:
        return Period.spanning(self.read("reporting_calendar"), "date_day")

    def demand(self) -> DataFrame:
        return sizing.unit_demand(self.read("unit_daily_demand"))

    def graded_days(self, day_truth_df: DataFrame) -> DataFrame:
        """Return the published labels for the audited days. See :func:`grading.graded_days`."""
        snapshot = self.snapshot()
        return grading.graded_days(
            snapshot.read(LABELS), _read_team_rates(snapshot), day_truth_df
        )

    def view_name(self, name: str) -> str:
        """Return the SQL view name of a staging dataset, namespaced by warehouse."""
        return f"staging_{zlib.crc32(self.store.location().encode()):08x}_{name}"

    def register_views(self, history: TapHistory | None = None) -> None:
        """Register the current staging layer as temporary views in this Spark session."""
        sources = read_snapshot_sources(self.snapshot())
        for name in LAYERS["staging"]:
            _build_staging_view(name, sources, history).createOrReplaceTempView(
                self.view_name(name)
            )

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        with self.update() as draft:
            draft.write(tables)

    def publish_labels(self, estate: Estate) -> None:
        """Replace only the labels. Incremental loads cannot run until the next full build."""
        with self.update() as draft:
            draft.tables.pop(LABEL_BOOK, None)
            draft.write(_build_label_tables(estate))

    def build(self, sources: Sources, settings: Settings | None = None) -> None:
        """Rebuild every layer. Source data quality issues are recorded but don't fail the build.

        Sources are copied in, unless they are sealed raw tables in the same store. The taps are
        then scanned three times: for validation, aggregation and early-exit detection.
        """
        with self.update() as draft:
            draft.tags.clear()
            draft.write(
                {
                    name: sources[name]
                    for name, spec in SOURCES.items()
                    if not draft.link(name, sources.location(name), spec.ddl)
                }
            )
            sources = read_snapshot_sources(draft)
            history = self._checked_history(sources)
            draft.write(
                {
                    "daily_presence": _sort_by_date(history.visits),
                    BADGE_CALENDARS: revisions.badge_calendars(history.badge_days.rows),
                    "leave_days": leave_days(sources["leave_requests"]),
                    "travel_days": travel_days(sources["travel_bookings"]),
                    "assignment_days": assignment_days(sources["assignments"]),
                    "workplace_dimension": marts.workplace_dimension(
                        sources["estate_floor"]
                    ),
                }
            )
            visits = PrecomputedVisits(draft.read("daily_presence"), history.period)
            estate = Estate(sources, settings, visits)
            # Employee-days compress to a few bytes each, so default-sized input splits would spill.
            num_tasks = sort_task_count(
                sources["hr_roster"].count() * len(estate.period)
            )
            with scans_split(self.spark, num_tasks // 4):
                _write_labels_and_marts(draft, estate)
            draft.notes = {
                "rules": asdict(estate.settings.rules),
                "labelled": estate.period.to_json(),
                "tapped": history.period.to_json(),
            }
        self.register_views(history)

    def inventory(self) -> DataFrame:
        """Return ``row_count`` and, if defined, ``control_total`` per ``layer`` and ``dataset``."""
        snapshot = self.snapshot()

        def compute_totals(name: str) -> DataFrame:
            count_expr = "count(*)"
            control_col = _CONTROL_COLUMNS.get(name)
            if name == "tap_business_dates":
                # Each tap is in exactly one visit, so this avoids recomputing business dates.
                name = "daily_presence"
                count_expr = "coalesce(sum(tap_count), 0)"
            control_expr = (
                f"coalesce(sum({control_col}), 0)" if control_col else "bigint(null)"
            )
            df = _read_dataset(snapshot, name)
            return df.selectExpr(
                f"{count_expr} as row_count", f"{control_expr} as control_total"
            )

        totals_dfs = (
            compute_totals(name).selectExpr(
                f"'{layer}' as layer", f"'{name}' as dataset", "*"
            )
            for layer, names in LAYERS.items()
            for name in names
        )
        return reduce(DataFrame.union, totals_dfs)

    def row_counts(self) -> DataFrame:
        """Return row counts per published dataset, plus a subtotal per layer named ``total``."""
        return (
            self.inventory()
            .groupingSets([["layer", "dataset"], ["layer"]], "layer", "dataset")
            .agg(F.sum("row_count").alias("row_count"))
            .fillna({"dataset": "total"})
        )

    def _checked_history(self, sources: Sources) -> TapHistory:
        """Run and record data quality checks on the sources, then return their tap history."""
        scans = {
            name: sources[name].select(rule_violations(SOURCES[name]))
            for name in SOURCES
        }
        checks = [
            Check.none_found(f"{column}_{rule}", name, violations)
            for name, findings in union_findings(scans, "source").collect()
            for column, rule, violations in findings
        ]
        duplicate_counts = (
            check_source_keys(sources).select("dataset", "repeated_keys").collect()
        )
        checks += [Check.none_found("repeated_keys", *row) for row in duplicate_counts]
        record_checks(self.store, checks)
        return TapHistory.of(sources)
