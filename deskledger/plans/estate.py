"""End-to-end pipeline from the source extracts to labelled employee-days and sized units."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from deskledger.operators import labels, marts, sizing
from deskledger.operators.timelines import (
    attach_daily_facts,
    employee_days,
    employee_schedules,
)
from deskledger.period import Period
from deskledger.plans.tap_history import TapHistory
from deskledger.runtime import materialize, task_count
from deskledger.settings import LabelRules, Settings
from deskledger.sources.readers import Sources
from deskledger.sources.schemas import EMPLOYEE_DAY_KEY

# Thresholds that do not affect attendance records.
_DAY_RULES = ("short_visit_hours", "window_days", "min_no_shows", "baseline_multiple")


@dataclass(frozen=True)
class PrecomputedVisits:
    """Previously computed visits that can be labelled without reprocessing the taps."""

    visits: DataFrame
    period: Period


class Estate:
    """The datasets of one estate, each built on first access and reused downstream.

    Three compact intermediate results are checkpointed: badge-days, employee timelines and
    attendance records. All other DataFrames stay lazy, so Spark can prune unused columns.
    """

    def __init__(
        self,
        sources: Sources,
        settings: Settings | None = None,
        history: TapHistory | PrecomputedVisits | None = None,
    ) -> None:
        self.spark = sources.spark
        self.sources = sources
        self.settings = settings or Settings()
        self.history = history or TapHistory.of(sources, arrivals=False)

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings | None = None
    ) -> Estate:
        return cls(Sources.open(spark, data_dir), settings)

    def with_rules(self, rules: LabelRules) -> Estate:
        """Return a copy of this estate with new label rules, without rereading the taps."""
        estate = Estate(self.sources, replace(self.settings, rules=rules), self.history)
        estate.timelines = self.timelines
        day_rules = {name: getattr(rules, name) for name in _DAY_RULES}
        if replace(self.settings.rules, **day_rules) == rules:
            estate.attendance_records = self.attendance_records
        return estate

    @property
    def period(self) -> Period:
        return (
            self.history.period
            if self.settings.period is None
            else self.settings.period
        )

    @cached_property
    def schedules(self) -> DataFrame:
        return employee_schedules(self.sources, self.period)

    @cached_property
    def timelines(self) -> DataFrame:
        hours = self.history.visits.select(*EMPLOYEE_DAY_KEY, "hours_present")
        return materialize(attach_daily_facts(self.schedules, hours))

    @cached_property
    def _tasks(self) -> int:
        """Explicit partition count, as a timeline's size understates the cost of exploding it."""
        return task_count(
            self.timelines, self.sources["hr_roster"].count() * len(self.period)
        )

    @cached_property
    def first_pass_days(self) -> DataFrame:
        timelines = labels.repartition_by_unit(self.timelines, self._tasks)
        return labels.first_pass(employee_days(timelines), self.settings.rules)

    @cached_property
    def weekday_tallies(self) -> DataFrame:
        days = employee_days(self.timelines.repartition(self._tasks, "emp_id"))
        return labels.weekday_tallies(labels.first_pass(days, self.settings.rules))

    @cached_property
    def weekday_habits(self) -> DataFrame:
        return labels.weekday_habits(self.weekday_tallies, self.settings.rules)

    @cached_property
    def weekday_patterns(self) -> DataFrame:
        return labels.weekday_patterns(self.weekday_habits)

    @cached_property
    def attendance_records(self) -> DataFrame:
        return materialize(labels.attendance_records(self.weekday_habits))

    @cached_property
    def labelled_days(self) -> DataFrame:
        """One row per employee and date: label, evidence and roster columns."""
        rules = self.settings.rules
        return labels.label_days(
            self.timelines, self.attendance_records, rules, self._tasks
        )

    @cached_property
    def days_by_employee(self) -> DataFrame:
        """``labelled_days`` range-partitioned by ``emp_id``, for output ordered by employee."""
        timelines = labels.with_attendance_baselines(
            self.timelines, self.attendance_records
        )
        partitioned = timelines.repartitionByRange(self._tasks, "emp_id")
        return labels.label_timelines(
            labels.with_unit_hash(partitioned), self.settings.rules
        )

    def labelled_days_with(self, facts: DataFrame, everyone: bool = True) -> DataFrame:
        """Return ``labelled_days`` left-joined to a table with one row per employee and date.

        The facts are attached to the timelines to avoid shuffling the employee-day rows, and do
        not affect the labels. With ``everyone=False``, employees with no facts are excluded.
        """
        period_facts = facts.filter(self.period.covers("local_date"))
        join_type = "left" if everyone else "inner"
        timelines = labels.with_attendance_baselines(
            self.timelines, self.attendance_records
        )
        # Co-partition by employee so the raw facts are shuffled only once before labelling.
        join_inputs = (
            df.repartition(self._tasks, "emp_id") for df in (timelines, period_facts)
        )
        timelines = labels.with_unit_hash(attach_daily_facts(*join_inputs, join_type))
        return labels.label_timelines(timelines, self.settings.rules)

    @cached_property
    def desk_use(self) -> DataFrame:
        """Desks used per unit and day. Cheaper than ``unit_days``, as it skips habit inference."""
        return marts.unit_desk_use(
            self.first_pass_days, self.sources["desk_allocation"]
        )

    @cached_property
    def unit_days(self) -> DataFrame:
        """``desk_use`` with the counts of planned and avoidable absence."""
        return marts.unit_daily_demand(
            self.labelled_days, self.sources["desk_allocation"]
        )

    @cached_property
    def demand(self) -> DataFrame:
        return sizing.unit_demand(self.desk_use, self._tasks)

    @cached_property
    def units(self) -> DataFrame:
        """One row per unit, sized using the configured policy."""
        return sizing.size_units(self.demand, self.settings.sizing)

    @cached_property
    def unit_profiles(self) -> DataFrame:
        """``units`` with the counts of avoidable absence."""
        demand = sizing.unit_demand(self.unit_days, self._tasks)
        return sizing.size_units(demand, self.settings.sizing)
