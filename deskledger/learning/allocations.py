"""Models trained on desk audits to predict each unit's required desks and excess cause."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskledger.learning import training
from deskledger.plans.estate import Estate
from deskledger.runtime import materialize
from deskledger.sources.schemas import UNIT_KEY

_CAUSE_FEATURES = [
    "allocated_workstations / required_workstations",
    "allocated_workstations - required_workstations",
    "allocated_workstations / greatest(percentile_demand, 1)",
    "allocated_workstations / greatest(headcount, 1)",
    "allocated_workstations / greatest(staff_at_end, 1)",
    "staff_at_end / greatest(staff_at_start, 1)",
    "leaver_share",
    "office_days_per_week",
    "required_workstations",
]
_REQUIREMENT_FEATURES = [
    "required_workstations",
    "weekday_mean",
    "weekday_sd",
    "mean_demand",
    "peak_demand",
    "headcount",
    "staff_at_end",
    "office_days_per_week",
]


def _build_unit_examples(
    estate: Estate, audits: DataFrame, truth: str, features: list[str]
) -> DataFrame:
    """Return each sized unit's features and audit label (`truth`), which is null if unaudited."""

    def headcount_expr(date_col: str) -> str:
        return f"count_if(hire_date <= {date_col} and (term_date < {date_col}) is not true)"

    staffing = estate.timelines.groupBy(UNIT_KEY).agg(
        F.expr(f"{headcount_expr('first_date')} as staff_at_start"),
        F.expr(f"{headcount_expr('last_date')} as staff_at_end"),
        F.expr("count(term_date) / count(*) as leaver_share"),
        F.expr("avg(size(office_weekdays)) as office_days_per_week"),
    )
    units = estate.units.join(staffing, UNIT_KEY).select(
        *UNIT_KEY,
        training.is_holdout("dept_l4").alias("is_holdout"),
        "required_workstations",
        training.feature_array(features).alias("inputs"),
    )
    return materialize(units.join(audits.select(*UNIT_KEY, truth), UNIT_KEY, "left"))


def learn_excess_cause(
    estate: Estate, desk_audits: DataFrame
) -> training.TrainingResult:
    """Classify each unit's excess cause. The baseline is the training set's majority class."""
    label_col = "truth_excess_cause"
    units = _build_unit_examples(estate, desk_audits, label_col, _CAUSE_FEATURES)
    counts = (
        units.filter(f"not is_holdout and {label_col} is not null")
        .groupBy(label_col)
        .count()
    )
    causes = [
        row[label_col] for row in counts.orderBy(F.desc("count"), label_col).collect()
    ]
    predictions = training.classify(
        units, label_col, causes, UNIT_KEY, trees=50
    ).selectExpr(
        *UNIT_KEY, "is_holdout", label_col, "predicted as predicted_cause", "confidence"
    )
    holdout = predictions.filter(f"is_holdout and {label_col} is not null")
    baseline = F.lit(next(iter(causes), None))
    metrics = training.accuracy(
        "excess_cause", holdout, label_col, "predicted_cause", baseline
    )
    return training.TrainingResult(predictions, metrics)


def learn_required_desks(
    estate: Estate, desk_audits: DataFrame
) -> training.TrainingResult:
    """Predict each unit's audited desk requirement. The baseline is the percentile rule.

    A ridge regression is fitted to the rule's residuals, so predictions stay close to the baseline
    when there are few audits. Large units are down-weighted because their errors are larger.
    """
    label_col = "truth_required_workstations"
    baseline_col = "required_workstations"
    units = _build_unit_examples(estate, desk_audits, label_col, _REQUIREMENT_FEATURES)
    training_examples = units.filter(
        f"not is_holdout and {label_col} is not null"
    ).selectExpr(
        "*",
        f"double({label_col} - {baseline_col}) as label",
        f"1 / {baseline_col} as weight",
    )
    ridge = LinearRegression(regParam=0.05, solver="normal", weightCol="weight")
    model = training.fit(ridge, training_examples, UNIT_KEY)
    if model is None:
        scored_units = units.withColumn("prediction", F.lit(0.0))
    else:
        scored_units = training.predict(model, units)
    predictions = scored_units.selectExpr(
        *UNIT_KEY,
        "is_holdout",
        baseline_col,
        label_col,
        f"greatest(round({baseline_col} + prediction, 4), 1) as predicted_workstations",
    )
    holdout = predictions.filter(f"is_holdout and {label_col} is not null")
    metrics = training.evaluate_mae(
        "required_desks", holdout, label_col, "predicted_workstations", baseline_col
    )
    return training.TrainingResult(predictions, metrics)
