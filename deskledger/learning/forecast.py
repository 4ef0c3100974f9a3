"""Forecast next week's desk demand by aggregating per-employee attendance probabilities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskledger.learning import training
from deskledger.operators.joins import lookup
from deskledger.plans.estate import Estate
from deskledger.runtime import materialize
from deskledger.sources.schemas import UNIT_KEY

# Smoothing pseudo-counts: the number of days at which the observed rate and prior weigh equally.
TEAM_PRIOR_DAYS = 2
PERSON_PRIOR_DAYS = 6
WEEKDAY_PRIOR_DAYS = 6


def _smoothed_rate(
    attended: Column, available: Column, prior: Column, prior_days: int
) -> Column:
    return (attended + prior_days * prior) / (available + prior_days)


def _forecast_desk_demand(days: DataFrame, in_horizon: Column) -> DataFrame:
    """Sum the attendance probabilities of available employees per unit and forecast date.

    Each employee's weekday rate is shrunk toward their overall rate for that day type (office day
    or not), which is in turn shrunk toward the team rate. Attendance in the forecast horizon is
    excluded.
    """
    is_history = F.col("is_available") & ~in_horizon
    is_target = F.col("is_available") & in_horizon
    attendance_counts = materialize(
        days.groupBy(*UNIT_KEY, "emp_id", "is_team_office_day", "weekday_mon0").agg(
            F.count_if(is_history).alias("could_come"),
            F.count_if(is_history & F.col("attended")).alias("came"),
            F.max(F.when(is_target, F.col("local_date"))).alias("local_date"),
        )
    )
    attended = F.sum("came")
    available = F.sum("could_come")
    global_prior = F.expr("if(is_team_office_day, 0.6D, 0.05D)")
    team_rates = attendance_counts.groupBy("dept_l4", "is_team_office_day").agg(
        _smoothed_rate(attended, available, global_prior, TEAM_PRIOR_DAYS).alias(
            "team_rate"
        )
    )
    window = Window.partitionBy("emp_id", "is_team_office_day")
    emp_rate = _smoothed_rate(
        attended.over(window),
        available.over(window),
        F.col("team_rate"),
        PERSON_PRIOR_DAYS,
    )
    probability = _smoothed_rate(
        F.col("came"), F.col("could_come"), emp_rate, WEEKDAY_PRIOR_DAYS
    )
    return (
        lookup(attendance_counts, team_rates, ["dept_l4", "is_team_office_day"])
        .withColumn("millionths", F.rint(probability * 1e6))
        .groupBy(*UNIT_KEY, "local_date")
        .agg((F.sum("millionths") / 1e6).alias("predicted_desks"))
    )


def forecast_unit_demand(estate: Estate) -> training.TrainingResult:
    """Forecast each unit's desk demand for the period's last seven days from the earlier days.

    The baseline is the unit's demand on its latest prior office day with the same weekday. To
    forecast a future week, set the period to end seven days after the last badge event.
    """
    horizon = estate.period.tail(7)
    in_horizon = horizon.covers("local_date")
    date = F.col("local_date")
    desks = F.col("desks_consumed")
    actuals = (
        estate.desk_use.filter("is_demand_eligible_day")
        .groupBy(*UNIT_KEY, F.weekday(date).alias("weekday"))
        .agg(
            F.max(F.when(in_horizon, date)).alias("local_date"),
            F.max(F.when(in_horizon, desks)).alias("desks_consumed"),
            F.max_by(desks, F.when(~in_horizon, date)).alias("baseline_desks"),
        )
        .filter("local_date is not null")
        .drop("weekday")
    )
    if horizon == estate.period:
        forecast = actuals.withColumn("predicted_desks", F.lit(0.0))
    else:
        predictions = _forecast_desk_demand(estate.first_pass_days, in_horizon)
        forecast = actuals.join(predictions, [*UNIT_KEY, "local_date"], "left")
    forecast = materialize(forecast.fillna(0, ["baseline_desks", "predicted_desks"]))
    metrics = training.evaluate_mae(
        "unit_demand", forecast, "desks_consumed", "predicted_desks", "baseline_desks"
    )
    return training.TrainingResult(forecast, metrics)
