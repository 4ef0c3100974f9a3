"""Streaming tables derived from attendance labels: desk usage and a no-show watch list."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskledger.functions.dates import is_on_dates
from deskledger.jobs.labels import LabelLedger
from deskledger.jobs.visits import StoredCalendars
from deskledger.operators import label_book, labels, marts
from deskledger.operators.revisions import calendar_period, visit_dates
from deskledger.operators.timelines import employee_schedules, evidence_on_date
from deskledger.period import Period
from deskledger.plans.estate import PrecomputedVisits
from deskledger.runtime import task_count
from deskledger.sources.incremental import KeyedTable
from deskledger.sources.schemas import UNIT_KEY
from deskledger.streaming.base import TableJob


def _get_known_visits(
    calendars: DataFrame, period: Period, predicate: Column
) -> PrecomputedVisits:
    visits = calendars.filter("emp_id is not null").selectExpr(
        "emp_id", f"explode({visit_dates()}) as local_date", "0D as hours_present"
    )
    return PrecomputedVisits(visits.filter(predicate), period)


class _AttendanceJob(TableJob):
    """Base class for jobs that need attendance per business day, but not visit duration.

    Like a full visit, a short one occupies a desk and is not a no-show. So instead of taps, only
    each badge's calendar is stored, which also shows which employees and dates a batch changed.
    """

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.includes(batch_id):
            self.refresh(batch_id, StoredCalendars(self.store).add(batch_id, batch_df))

    @abstractmethod
    def refresh(self, batch_id: int, calendars: DataFrame) -> None:
        """Update the table from calendars that already include the batch."""


class LiveUnitDemand(_AttendanceJob):
    """Tracks desk usage per unit and day, flagging days on which a unit exceeded its allocation."""

    @property
    def table(self) -> KeyedTable:
        schema = (
            "dept_l4 string, workplace_code string, floor bigint, local_date date, "
            "desks_consumed bigint, allocated_workstations bigint, is_over_allocation boolean"
        )
        return KeyedTable(
            self.store, "unit_demand", schema, [*UNIT_KEY, "local_date"], "local_date"
        )

    def _attended_days(self, calendars: DataFrame, dates: list[date]) -> DataFrame:
        """Return first-pass labels for attendees on ``dates``, as only they can occupy a desk."""
        attended_dates = F.array_intersect(F.expr(visit_dates()), F.lit(dates)).alias(
            "came"
        )
        attendance = calendars.select("emp_id", attended_dates).hint("merge")
        schedules = employee_schedules(self.sources, Period(min(dates), max(dates)))
        num_partitions = task_count(calendars, calendars.count() * len(dates) // 4)
        partitioned = labels.repartition_by_unit(
            schedules.join(attendance, "emp_id"), num_partitions
        )
        attended_days = partitioned.selectExpr(
            "* except (came)", "explode(came) as local_date", "0D as hours_present"
        )
        return labels.first_pass(evidence_on_date(attended_days), self.settings.rules)

    def refresh(self, batch_id: int, calendars: DataFrame) -> None:
        changed_dates = calendars.select(F.explode("flipped_dates")).distinct()
        if not (dates := [day for (day,) in changed_dates.collect()]):
            return
        attended_days = self._attended_days(calendars, dates)
        desk_usage = (
            marts.unit_desk_use(attended_days, self.sources["desk_allocation"])
            .filter("desks_consumed > 0")
            .selectExpr(
                *UNIT_KEY,
                "local_date",
                "desks_consumed",
                "allocated_workstations",
                "desks_idle < 0 as is_over_allocation",
            )
        )
        self.table.revise(batch_id, self.table.read(dates), desk_usage)


class LiveNoShowWatchList(_AttendanceJob):
    """Lists employees with at least one O2 day, and removes them if later data clears those days.

    The list is derived from the label book, which each batch updates with its new dates and the
    days on which it changes an employee's attendance. Other days are relabelled only if an
    attendance pattern or a team's baseline has shifted enough to change their label.
    """

    @property
    def table(self) -> KeyedTable:
        schema = "emp_id string, dept_l4 string, o2_days bigint, first_o2_date date, last_o2_date date"
        return KeyedTable(self.store, "watch_list", schema, ["emp_id"], "first_o2_date")

    def refresh(self, batch_id: int, calendars: DataFrame) -> None:
        period = self.settings.period or calendar_period(calendars)
        changed_days = calendars.select(
            "emp_id", F.explode("flipped_dates").alias("local_date")
        )

        def get_visits(dates: Collection[date]) -> DataFrame:
            return _get_known_visits(
                calendars, period, is_on_dates("local_date", dates)
            ).visits

        ledger = LabelLedger(self.store, self.sources, self.settings.rules)
        label_state = ledger.advance(batch_id, get_visits, changed_days, period)
        self.table.revise(
            batch_id, self.table.read(), label_book.recurring_no_shows(label_state)
        )
