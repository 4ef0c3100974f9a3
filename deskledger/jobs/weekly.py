"""Weekly job: run sizing, grading and reporting on a published warehouse without modifying it."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskledger.functions.numbers import sum_money, sum_or_zero
from deskledger.jobs import exports
from deskledger.jobs.load import TRUTH_ZONE
from deskledger.jobs.role_reports import RoleReports
from deskledger.jobs.warehouse import Warehouse
from deskledger.operators import class_mix, grading, roles, scenarios, sizing
from deskledger.runtime import run_concurrently, materialize
from deskledger.settings import PARAMETRIC, Settings
from deskledger.sources.readers import is_delivered, read_truth
from deskledger.sources.schemas import TRUTH
from deskledger.sources.store import Store

logger = logging.getLogger(__name__)


class Reporting:
    """Post-build reporting steps. Each publishes one output and returns its key metrics.

    ``truth_dir`` holds the ground-truth audits and defaults to where the load job writes them.
    """

    def __init__(
        self, store: Store, settings: Settings, truth_dir: str | None = None
    ) -> None:
        self.store = store
        self.settings = settings
        self.warehouse = Warehouse(store)
        self._truth_dir = truth_dir or store.path(TRUTH_ZONE)

    @cached_property
    def reports(self) -> RoleReports:
        return RoleReports(
            self.store, self.settings.report_date or self.warehouse.period().last
        )

    @cached_property
    def _demand(self) -> DataFrame:
        return materialize(self.warehouse.demand())

    @cached_property
    def _audited_days(self) -> DataFrame | None:
        spark = self.store.spark
        if not all(is_delivered(spark, self._truth_dir, name) for name in TRUTH):
            logger.info(
                "no audits have been loaded, so there is nothing to grade against"
            )
            return None
        return self.warehouse.graded_days(
            read_truth(spark, self._truth_dir, "employee_day_truth")
        )

    def _units(self) -> DataFrame:
        return sizing.size_units(self._demand, self.settings.sizing)

    def size(self) -> dict:
        totals_df = exports.export_city_recovery(self.store, self._units()).agg(
            sum_or_zero("recoverable_workstations").alias("recoverable_workstations"),
            sum_money("monthly_saving").alias("monthly_saving"),
        )
        return totals_df.first().asDict()

    def grade(self) -> dict:
        if self._audited_days is None:
            return {}
        audits_df = read_truth(self.store.spark, self._truth_dir, "allocation_truth")
        grade_df = exports.export_grade(
            self.store, self._audited_days, self._demand, audits_df, self.settings
        )
        parametric_df = grade_df.filter(F.col("estimator") == PARAMETRIC)
        return (
            parametric_df.select("label_accuracy", "error", "within_tolerance")
            .first()
            .asDict()
        )

    def report(self) -> dict:
        scopes_df = roles.scope_values(
            self.warehouse.read("workplace_dimension"),
            self.warehouse.read("employee_dimension"),
        )
        self.reports.publish(self._units(), scopes_df)
        return {"reports": self.reports.index().count()}

    def chart(self) -> dict:
        """Publish the small tables behind the charts, as ``charts/report_date=D/NAME``."""
        units_df = self._units()
        read = self.warehouse.read
        charts = {
            "waterfall": scenarios.capacity_waterfall(
                units_df, read("workplace_dimension")
            ),
            "daily_class_mix": class_mix.daily_class_totals(read("segmentation_daily")),
            "sensitivity": scenarios.sensitivity_sweep(
                self._demand, self.settings.sizing
            ),
            "top_cities": sizing.top_cities(units_df),
        }
        if (audited_df := self._audited_days) is not None:
            min_no_shows = self.settings.rules.min_no_shows
            charts["calibration"] = grading.calibrate_recurrence(
                audited_df, min_no_shows
            )
            charts["confusion_matrix"] = grading.confusion_matrix(audited_df)
        folder = self.store.within(
            f"charts/report_date={self.reports.report_date or 'undated'}"
        )
        run_concurrently(
            self.store.spark, lambda name: folder.publish(name, charts[name]), charts
        )
        return {"charts": len(charts)}


def run_weekly(
    spark: SparkSession,
    warehouse_dir: str,
    settings: Settings | None = None,
    truth_dir: str | None = None,
) -> dict:
    """Publish the city CSV, the grade, and one date's reports and charts; return their metrics.

    The report date and sizing policy come from ``settings``. Does not read taps or recompute
    labels. Raises ``MissingSourceError`` if no warehouse has been published.
    """
    reporting = Reporting(
        Store(spark, warehouse_dir), settings or Settings(), truth_dir
    )
    return reporting.size() | reporting.grade() | reporting.report() | reporting.chart()
