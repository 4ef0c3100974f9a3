"""Dimension tables and daily fact tables for reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskledger import taxonomy
from deskledger.functions.dates import SATURDAY, iso_year_week, week_start
from deskledger.period import Period
from deskledger.sources.schemas import DEPARTMENT_COLUMNS, SOURCES, UNIT_KEY


def reporting_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Build the date dimension: one row per date in the period, with its weekday and ISO week."""
    day = F.date_add(period.bounds()[0], F.col("id").cast("int"))
    return spark.range(0, len(period), 1, 1).select(
        day.alias("date_day"),
        F.weekday(day).alias("weekday_mon0"),
        (F.weekday(day) >= SATURDAY).alias("is_weekend"),
        iso_year_week(day).alias("iso_year_week"),
        F.date_format(day, "EEEE").alias("day_name"),
    )


def workplace_dimension(floors: DataFrame) -> DataFrame:
    """Return one row per workplace, taking the minimum where an attribute differs across floors."""
    attribute_cols = ("workplace_name", "city", "country", "region", "timezone")
    return floors.groupBy("workplace_code").agg(
        *(F.min(name).alias(name) for name in attribute_cols),
        F.count("*").alias("floor_count"),
        F.sum("delivered_workstations").alias("delivered_workstations"),
        F.sum("free_sharing_workstations").alias("free_sharing_workstations"),
        F.min("cost_per_workstation_month").alias("cost_per_workstation_month"),
    )


def employee_dimension(roster: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return one row per employee, with the working pattern inferred from their attendance."""
    habit_exprs = (
        f"if(bool_or(is_habitual_weekday and weekday_mon0 = {day}), '{day}', null)"
        for day in range(SATURDAY)
    )
    inferred = patterns.groupBy("emp_id").agg(
        F.bool_or("is_inferred_shift_offset").alias("is_inferred_shift_offset"),
        F.max("total_attended_days").alias("attended_days"),
        F.max("off_pattern_share").alias("off_pattern_share"),
        F.nullif(F.concat_ws(",", *map(F.expr, habit_exprs)), F.lit("")).alias(
            "habitual_weekdays"
        ),
    )
    return (
        roster.select(*SOURCES["hr_roster"].types)
        .drop("team_scheduled_weekdays")
        .join(inferred.hint("merge"), "emp_id", "left")
        .fillna(
            {
                "is_inferred_shift_offset": False,
                "attended_days": 0,
                "off_pattern_share": 0.0,
            }
        )
    )


def segmentation_daily(labelled_days: DataFrame) -> DataFrame:
    """Aggregate employee-days by date, location, department and label.

    The grouping columns are wider than the metrics, so each week is shuffled as a single row.
    """
    dimension_cols = ["workplace_code", "city", "region", *DEPARTMENT_COLUMNS, "floor"]

    def build_day_metrics(weekday: int) -> Column:
        def sum_for_day(value: str) -> str:
            return f"coalesce(sum(if(weekday = {weekday}, {value}, null)), 0)"

        # Dwell time is in whole minutes, so the sum is exact regardless of order.
        mean_hours = f"try_divide({sum_for_day('minutes')}, 60 * {sum_for_day('int(minutes is not null)')})"
        return F.struct(
            F.expr(f"date_add(monday, {weekday}) as local_date"),
            F.expr(f"{sum_for_day('1')} as employee_days"),
            F.expr(f"{sum_for_day('int(consumed_desk)')} as desk_days_consumed"),
            F.expr(f"{mean_hours} as avg_hours_present"),
        )

    days_with_week = labelled_days.withColumns(
        {
            "monday": week_start("local_date"),
            "weekday": F.expr("coalesce(weekday(local_date), 0)"),
            "minutes": F.expr("rint(hours_present * 60)"),
        }
    )
    weekly = days_with_week.groupBy(*dimension_cols, "monday", "label").agg(
        F.array(*map(build_day_metrics, range(7))).alias("days")
    )
    daily = weekly.select(*dimension_cols, "label", F.inline("days")).filter(
        "employee_days > 0"
    )
    return daily.select(
        "local_date",
        iso_year_week("local_date").alias("iso_year_week"),
        *dimension_cols,
        "label",
        taxonomy.classify_label(F.col("label")).alias("label_class"),
        taxonomy.get_label_reason(F.col("label")).alias("label_reason"),
        "employee_days",
        "desk_days_consumed",
        "avg_hours_present",
    )


def unit_desk_use(
    days: DataFrame, allocations: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute allocated and used desks per allocated unit and date, plus any ``extra_aggs``.

    Only first-pass labels are required. Employees count towards their home unit wherever they
    tapped. A day is eligible for sizing when someone was scheduled and the office was open.
    """
    daily_usage = days.groupBy(*UNIT_KEY, "local_date").agg(
        F.count_if("is_employed").alias("headcount"),
        F.count_if("consumed_desk").alias("desks_consumed"),
        F.bool_or("is_team_office_day").alias("is_office_day"),
        F.bool_and("is_public_holiday").alias("all_on_holiday"),
        *extra_aggs,
    )
    return daily_usage.join(allocations, UNIT_KEY).selectExpr(
        "*",
        "is_office_day and not all_on_holiday as is_demand_eligible_day",
        "allocated_workstations - desks_consumed as desks_idle",
    )


def unit_daily_demand(labelled_days: DataFrame, allocations: DataFrame) -> DataFrame:
    """Extend :func:`unit_desk_use` with counts of the reasons desks were unused."""
    count_conditions = {
        "optimizable_days": F.col("label_class") == "optimizable",
        "planned_days": F.col("label_class") == "planned",
        **{
            name: F.col("label") == label
            for name, label in taxonomy.AVOIDABLE_COUNTS.items()
        },
    }
    extra_aggs = (
        F.count_if(condition).alias(name)
        for name, condition in count_conditions.items()
    )
    return unit_desk_use(labelled_days, allocations, *extra_aggs).select(
        "local_date",
        iso_year_week("local_date").alias("iso_year_week"),
        *DEPARTMENT_COLUMNS,
        "workplace_code",
        "city",
        "region",
        "floor",
        "allocated_workstations",
        "cost_per_workstation_month",
        "headcount",
        "desks_consumed",
        *count_conditions,
        "is_office_day",
        "all_on_holiday",
        "is_demand_eligible_day",
        "desks_idle",
    )
