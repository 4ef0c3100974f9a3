"""End-to-end acceptance checks for accuracy and plausibility against the audit data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from deskledger.operators import grading, scenarios, sizing
from deskledger.quality.checks import Check
from deskledger.runtime import materialize
from deskledger.settings import EMPIRICAL, PARAMETRIC, Settings

# Labels derived directly from a source record, which should therefore have near-perfect recall.
EVIDENCE_BACKED_LABELS = ("P1", "P2", "P3", "P4", "P6", "P7", "O3", "O4")


@dataclass(frozen=True)
class AcceptanceBounds:
    """Thresholds that a run must meet to be accepted.

    The accuracy, recall and error bounds are inclusive. The bounds on audited excess desks,
    monthly saving and saving per desk are exclusive.
    """

    min_class_accuracy: float = 0.98
    min_label_accuracy: float = 0.95
    min_recall: float = 0.99
    max_parametric_error: float = 0.10
    min_planted_workstations: int = 0
    min_monthly_saving: float = 0.0
    min_saving_per_desk: float = 100.0
    max_saving_per_desk: float = 5000.0


def build_acceptance_checks(
    audited_days: DataFrame,
    demand: DataFrame,
    desk_audits: DataFrame,
    settings: Settings,
    bounds: AcceptanceBounds,
) -> list[Check]:
    """Build the 16 blocking checks. A label that was never audited has recall None and fails."""
    audited = materialize(audited_days.select(grading.GRADED_COLUMNS))
    label_accuracy, class_accuracy = grading.accuracy(audited).first()
    scores = grading.label_precision_recall(grading.confusion_matrix(audited))
    recalls = dict(scores.select("label", "recall").collect())
    calibration = grading.calibrate_recurrence(audited, settings.rules.min_no_shows)
    best_multiple = calibration.filter("is_best").first().baseline_multiple

    units = sizing.size_units(
        demand, *scenarios.policies_per_estimator(settings.sizing)
    )
    recovery_errors = grading.recovery_error(
        units, desk_audits, bounds.max_parametric_error
    )
    recovery = {row.estimator: row for row in recovery_errors.collect()}
    parametric_error, empirical_error = (
        abs(recovery[name].error) for name in (PARAMETRIC, EMPIRICAL)
    )
    selected = recovery[settings.sizing.estimator]
    audited_excess = selected.planted_workstations
    saving = selected.recovered_monthly_saving
    saving_per_desk = saving / max(selected.recovered_workstations, 1)

    results = [
        ("class_accuracy", class_accuracy, class_accuracy >= bounds.min_class_accuracy),
        ("label_accuracy", label_accuracy, label_accuracy >= bounds.min_label_accuracy),
        (
            "parametric_error",
            parametric_error,
            parametric_error <= bounds.max_parametric_error,
        ),
        ("empirical_error", empirical_error, empirical_error > parametric_error),
        (
            "planted_workstations",
            audited_excess,
            audited_excess > bounds.min_planted_workstations,
        ),
        (
            "best_multiple",
            best_multiple,
            best_multiple == settings.rules.baseline_multiple,
        ),
        ("monthly_saving", saving, saving > bounds.min_monthly_saving),
        (
            "saving_per_desk",
            saving_per_desk,
            bounds.min_saving_per_desk < saving_per_desk < bounds.max_saving_per_desk,
        ),
    ]
    for label in EVIDENCE_BACKED_LABELS:
        passed = recalls[label] is not None and recalls[label] >= bounds.min_recall
        results.append((f"recall_{label}", recalls[label], passed))
    return [
        Check(name, "acceptance", *outcome, blocking=True) for name, *outcome in results
    ]
