"""Entry point for the daily job: load, build, check, size, grade and report."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskledger.functions.literals import create_literal_df
from deskledger.jobs import load
from deskledger.jobs.warehouse import LABELS
from deskledger.jobs.weekly import Reporting
from deskledger.quality import audits
from deskledger.quality.checks import blocking_failures, record_checks
from deskledger.settings import Settings
from deskledger.sources.readers import source_fingerprint
from deskledger.sources.schemas import TableSpec
from deskledger.sources.store import Store

logger = logging.getLogger(__name__)

JOURNAL = "audit/stages"
STAGES = ("load", "build", "check", "size", "grade", "report")
SUMMARY = TableSpec(
    "source_rows bigint, failed_sources bigint, employee_days bigint, unlabelled_days bigint, "
    "orphan_units bigint, blocking_checks_passed boolean, recoverable_workstations bigint, "
    "monthly_saving double, label_accuracy double, within_tolerance boolean, reports bigint"
)
_ENTRY_SCHEMA = (
    f"entry int, run_key string, stage string, outcome string, {SUMMARY.ddl}"
)


class _Stages(Reporting):
    """Pipeline stages. Each reads published upstream output and returns its summary metrics."""

    def __init__(self, input_dir: str, store: Store, settings: Settings) -> None:
        super().__init__(store, settings)
        self.input_dir = input_dir

    def load(self) -> dict:
        report = load.load_sources(
            self.input_dir, self.store, self.settings.strict_load
        )
        metric_exprs = (
            "sum(row_count) as source_rows",
            "count_if(not passed) as failed_sources",
        )
        return report.selectExpr(*metric_exprs).first().asDict()

    def build(self) -> dict:
        self.warehouse.build(load.read_raw_sources(self.store), self.settings)
        return {}

    def check(self) -> dict:
        allocations = load.read_raw_sources(self.store)["desk_allocation"]
        orphans = audits.orphan_allocations(
            allocations, self.warehouse.read("unit_daily_demand")
        )
        checks = audits.check_label_coverage(self.warehouse.read(LABELS))
        checks.append(audits.check_orphans(orphans))
        record_checks(self.store, checks, enforce=self.settings.enforce_checks)
        metrics = {check.name: check.observed for check in checks}
        return {**metrics, "blocking_checks_passed": not blocking_failures(checks)}


class _Journal:
    """Append-only log of the outcome of every stage attempted in an output directory."""

    def __init__(self, store: Store, run_key: str) -> None:
        self._store = store
        self._run_key = run_key
        journal = read_journal(store)
        last_other_run_expr = F.max(
            F.when(F.col("run_key") != run_key, F.col("entry")).otherwise(-1)
        )
        self._entries, last_other_run_entry = journal.agg(
            F.count("*"), last_other_run_expr
        ).first()
        # Ignore stages logged before another run's entry: that run may have overwritten the output.
        completed_df = journal.filter(
            F.col("entry") > F.lit(last_other_run_entry)
        ).filter("outcome = 'completed'")
        self.completed = {
            row.stage: {
                name: row[name] for name in SUMMARY.types if row[name] is not None
            }
            for row in completed_df.collect()
        }

    def record(self, stage: str, outcome: str, metrics: dict | None = None) -> None:
        values = ((metrics or {}).get(name) for name in SUMMARY.types)
        entry = (self._entries, self._run_key, stage, outcome, *values)
        entry_df = create_literal_df(self._store.spark, [entry], _ENTRY_SCHEMA)
        self._store.append(
            JOURNAL, entry_df.withColumn("recorded_at", F.current_timestamp())
        )
        self._entries += 1


def read_journal(store: Store) -> DataFrame:
    return store.read_or_empty(JOURNAL, f"{_ENTRY_SCHEMA}, recorded_at timestamp")


def run_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: Settings | None = None,
    stop_after: str = STAGES[-1],
) -> DataFrame:
    """Run the pipeline on the extracts in ``input_dir`` and return a single-row summary.

    A run is identified by its input files and settings. Rerunning with both unchanged resumes
    after the last completed stage; changing either restarts from the first stage.
    """
    if stop_after not in STAGES:
        raise ValueError(f"unknown stage {stop_after!r}; choose from {STAGES}")
    settings = settings or Settings()
    store = Store(spark, output_dir)
    run_fingerprint = f"{source_fingerprint(spark, input_dir)} {settings!r}"
    journal = _Journal(store, hashlib.sha256(run_fingerprint.encode()).hexdigest()[:16])
    stages = _Stages(input_dir, store, settings)
    if not journal.completed:
        journal.record(STAGES[0], "started")

    summary = {}
    for stage in STAGES[: STAGES.index(stop_after) + 1]:
        metrics = journal.completed.get(stage)
        if metrics is None:
            logger.info("starting stage %s", stage)
            try:
                metrics = getattr(stages, stage)()
            except Exception as error:
                journal.record(stage, f"failed: {type(error).__name__}")
                raise
            journal.record(stage, "completed", metrics)
        summary |= metrics
    return create_literal_df(
        spark, [[summary.get(name) for name in SUMMARY.types]], SUMMARY.ddl
    )
