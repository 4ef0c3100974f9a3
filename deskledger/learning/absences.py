"""Model the causes of unexplained absences, either supervised by audits or unsupervised."""

from __future__ import annotations

from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskledger import taxonomy
from deskledger.learning import training
from deskledger.operators.joins import lookup
from deskledger.operators.labels import team_no_show_rates
from deskledger.plans.estate import Estate
from deskledger.runtime import materialize
from deskledger.sources.schemas import EMPLOYEE_DAY_KEY

Counts = TypeVar("Counts", np.ndarray, Column)

CAUSES = (taxonomy.NO_SHOW, taxonomy.RECURRING_NO_SHOW, taxonomy.SHIFTED_WEEK)


def _build_weekday_features(estate: Estate) -> DataFrame:
    """Build same-weekday, other-day and team attendance features per employee and team weekday."""

    def sum_over_team_days(column: str) -> str:
        return f"sum(if(is_team_weekday, {column}, 0)) over (partition by emp_id)"

    habits_df = estate.weekday_habits.selectExpr(
        "*",
        f"{sum_over_team_days('occurrences')} as due",
        f"{sum_over_team_days('weekday_attended_days')} as came",
        "sum(if(is_team_weekday, 0, attend_share)) over (partition by emp_id) as off_days_a_week",
    )
    features = training.feature_array(
        [
            "attend_share",
            "occurrences",
            "due",
            "came / due",
            "came / due - (1 - team_no_show_rate)",
            "try_divide(came - weekday_attended_days, due - occurrences)",
            "off_days_a_week",
            "off_pattern_share",
            "is_inferred_shift_offset and not is_habitual_weekday",
        ]
    )
    team_rates_df = team_no_show_rates(estate.attendance_records)
    weekdays_df = lookup(
        habits_df.filter("unexplained_days > 0"), team_rates_df, ["dept_l4"], "left"
    )
    return weekdays_df.select("emp_id", "weekday_mon0", features.alias("inputs"))


def learn_absence_cause(
    estate: Estate, day_truth_df: DataFrame
) -> training.TrainingResult:
    """Classify absences as one-off, chronic or shifted-week, with rule-based labels as baseline."""
    absences_df = (
        estate.labelled_days_with(day_truth_df)
        .filter(F.col("label_first_pass") == taxonomy.NO_SHOW)
        .withColumns(
            {"is_holdout": training.is_holdout("emp_id"), "rule_label": F.col("label")}
        )
    )
    output_cols = [*EMPLOYEE_DAY_KEY, "is_holdout", "rule_label", "truth_label"]
    examples_df = absences_df.join(
        _build_weekday_features(estate), ["emp_id", "weekday_mon0"]
    )
    examples_df = materialize(examples_df.select(*output_cols, "inputs"))
    predictions_df = training.classify(
        examples_df, "truth_label", CAUSES, EMPLOYEE_DAY_KEY, trees=15
    ).selectExpr(
        *output_cols,
        "coalesce(predicted, rule_label) as predicted_label",
        "coalesce(confidence, 1) as confidence",
    )
    holdout_df = predictions_df.filter(
        F.col("is_holdout") & F.col("truth_label").isin(*CAUSES)
    )
    quality = training.accuracy(
        "absence_cause",
        holdout_df,
        "truth_label",
        "predicted_label",
        F.col("rule_label"),
    )
    return training.TrainingResult(predictions_df, quality)


class BinomialMixture(NamedTuple):
    """Two-component mixture with separate no-show rates for ordinary and chronic absentees."""

    ordinary_rate: float = 0.3
    chronic_rate: float = 0.8
    chronic_weight: float = 0.1

    def log_odds(self, office_days: Counts, no_shows: Counts) -> Counts:
        """Return the posterior log-odds of chronic absence, for NumPy arrays or Spark columns."""
        ordinary_rate, chronic_rate, chronic_weight = self
        prior_log_odds = float(np.log(chronic_weight / (1 - chronic_weight)))
        no_show_llr = float(np.log(chronic_rate / ordinary_rate))
        visit_llr = float(np.log((1 - chronic_rate) / (1 - ordinary_rate)))
        return (
            no_shows * no_show_llr
            + (office_days - no_shows) * visit_llr
            + prior_log_odds
        )


def _fit_mixture(histogram: np.ndarray, iterations: int) -> BinomialMixture:
    """Fit by expectation-maximisation on rows of (office days, no-shows, employee count)."""
    office_days, no_shows, employee_counts = histogram.T

    def estimate_rate(count: float, total: float, fallback: float) -> float:
        return float(np.clip(count / total, 1e-6, 1 - 1e-6)) if total else fallback

    mixture = BinomialMixture()
    for _ in range(iterations):
        chronic = employee_counts * np.exp(
            -np.logaddexp(0, -mixture.log_odds(office_days, no_shows))
        )
        ordinary = employee_counts - chronic
        mixture = BinomialMixture(
            estimate_rate(
                ordinary @ no_shows, ordinary @ office_days, mixture.ordinary_rate
            ),
            estimate_rate(
                chronic @ no_shows, chronic @ office_days, mixture.chronic_rate
            ),
            estimate_rate(chronic.sum(), employee_counts.sum(), mixture.chronic_weight),
        )
    return mixture


def score_chronic_absence(records: DataFrame, iterations: int = 20) -> DataFrame:
    """Score each employee's probability of chronic absence with a two-component binomial mixture.

    The fit needs only the number of employees per (office days, no-shows) pair. One aggregation
    produces that histogram, whose size is bounded by the calendar length rather than by headcount.
    """
    count_cols = ["office_days", "no_show_days"]
    employees_df = records.filter("office_days > 0").select("emp_id", *count_cols)
    histogram = np.array(
        employees_df.groupBy(count_cols).count().sort(count_cols).collect(), dtype=float
    )
    mixture = _fit_mixture(histogram.reshape(-1, 3), iterations)
    return employees_df.select(
        "*",
        (1 / (1 + F.exp(-mixture.log_odds(*map(F.col, count_cols))))).alias(
            "p_chronic"
        ),
        *(F.lit(value).alias(name) for name, value in mixture._asdict().items()),
    )
