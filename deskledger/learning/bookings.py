"""Predict which desk bookings will go unused, so that their desks can be offered again."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskledger.functions.dates import parse_weekdays
from deskledger.learning import training
from deskledger.operators.joins import lookup
from deskledger.operators.spans import IS_EFFECTIVE
from deskledger.period import Period
from deskledger.plans.estate import Estate
from deskledger.runtime import materialize, task_count
from deskledger.sources.schemas import EMPLOYEE_DAY_KEY

# Rates are smoothed towards a prior so that they are defined for an employee's first booking.
_FEATURES = [
    "least(greatest(lead_days, 0), 30)",
    "log1p(greatest(lead_days, 0))",
    "log((unused_before + 1) / (booked_before - unused_before + 4))",
    "(weekday_visits_before + 1) / (floor(days_known / 7) + 2)",
    "(visits_before + 3) / (days_known + 7)",
    "is_office_day",
    "hire_date is null",
    "local_date < hire_date or local_date > term_date",
]


def _build_booking_history(
    bookings_df: DataFrame,
    visits: DataFrame,
    holdout_period: Period,
    num_partitions: int,
) -> DataFrame:
    """Return attendance and prior activity counts per booked employee-day; counts omit the holdout."""
    employee_days_df = (
        bookings_df.selectExpr(*EMPLOYEE_DAY_KEY, "true as booked", "false as came")
        .distinct()
        .union(visits.selectExpr(*EMPLOYEE_DAY_KEY, "false", "true"))
        .repartition(num_partitions, "emp_id")
        .groupBy(EMPLOYEE_DAY_KEY)
        .agg(F.bool_or("booked").alias("booked"), F.bool_or("came").alias("came"))
        .withColumn("is_known", ~holdout_period.covers("local_date"))
    )
    preceding_window = Window.orderBy("local_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    employee_window = preceding_window.partitionBy("emp_id")
    weekday_window = preceding_window.partitionBy("emp_id", F.weekday("local_date"))
    return employee_days_df.withColumns(
        {
            "booked_before": F.expr("count_if(is_known and booked)").over(
                employee_window
            ),
            "unused_before": F.expr("count_if(is_known and booked and not came)").over(
                employee_window
            ),
            "visits_before": F.expr("count_if(is_known and came)").over(
                employee_window
            ),
            "weekday_visits_before": F.expr("count_if(is_known and came)").over(
                weekday_window
            ),
        }
    ).filter("booked")


def _build_examples(estate: Estate, holdout_period: Period) -> DataFrame:
    lead_time = "cast(booking_date as timestamp_ntz) - created_ts"
    bookings_df = (
        estate.sources["desk_bookings"]
        .filter(
            F.expr(IS_EFFECTIVE["desk_bookings"]) & estate.period.covers("booking_date")
        )
        .selectExpr(
            "booking_id",
            "emp_id",
            "booking_date as local_date",
            f"bigint({lead_time}) / 86400 as lead_days",
        )
    )
    period_start = estate.period.bounds()[0]
    holdout_start = holdout_period.bounds()[0]
    office_weekdays = parse_weekdays("team_scheduled_weekdays")
    roster_df = estate.sources["hr_roster"]
    num_partitions = task_count(roster_df, roster_df.count() * len(estate.period) // 2)
    employee_days_df = (
        _build_booking_history(
            bookings_df, estate.history.visits, holdout_period, num_partitions
        )
        .join(roster_df.hint("merge"), "emp_id", "left")
        .withColumns(
            {
                "days_known": F.datediff(
                    F.least("local_date", holdout_start), period_start
                ),
                "is_office_day": F.array_contains(
                    office_weekdays, F.weekday("local_date")
                ),
            }
        )
    )
    return (
        lookup(bookings_df.distinct(), employee_days_df.hint("merge"), EMPLOYEE_DAY_KEY)
        .withColumn("inputs", training.feature_array(_FEATURES))
        .selectExpr(
            *bookings_df.columns, "is_known", "inputs", "double(not came) as label"
        )
    )


def _evaluate_roc_auc(scored_df: DataFrame) -> training.ModelQuality:
    row_count, unused_count = scored_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    auc_scores = (
        (
            BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(
                scored_df
            )
            if 0 < unused_count < row_count
            else None
        )
        for score_col in ("p_unused", "lead_days")
    )
    return training.ModelQuality(
        "unused_bookings", "area_under_roc", row_count, *auc_scores
    )


def predict_unused_bookings(
    estate: Estate, held_out_days: int = 14
) -> training.TrainingResult:
    """Score confirmed bookings in the period's last ``held_out_days``, training on earlier ones.

    The baseline ranks bookings by lead time.
    """
    examples_df = materialize(
        _build_examples(estate, estate.period.tail(held_out_days))
    )
    estimator = LogisticRegression(family="binomial", regParam=0.001, maxIter=20)
    model = training.fit(estimator, examples_df.filter("is_known"), ["booking_id"])
    holdout_df = examples_df.filter("not is_known")
    if model is None:
        holdout_df = holdout_df.withColumn("p_unused", F.lit(0.5))
    else:
        p_unused = F.round(vector_to_array("probability")[1], 6)
        holdout_df = training.predict(model, holdout_df).withColumn(
            "p_unused", p_unused
        )
    predictions_df = holdout_df.selectExpr(
        "booking_id",
        "emp_id",
        "local_date as booking_date",
        "label = 1 as is_unused",
        "p_unused",
    )
    return training.TrainingResult(predictions_df, _evaluate_roc_auc(holdout_df))
