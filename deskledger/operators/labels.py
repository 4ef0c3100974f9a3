"""Rules for labelling employee-days.

Eleven labels depend only on a single day's evidence. The other two refine plain no-shows and need
the whole period: P8 for an employee who habitually works different weekdays from their team, and O2
for an employee whose no-show rate is well above their team's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deskledger import taxonomy
from deskledger.functions.dates import SATURDAY
from deskledger.functions.numbers import coalesce_zero, ratio, sum_or_zero
from deskledger.operators.joins import lookup, estimate_row_bytes
from deskledger.operators.timelines import employee_days
from deskledger.settings import LabelRules
from deskledger.sources.schemas import UNIT_KEY

LABEL_COLUMNS = [
    "emp_id",
    "local_date",
    "dept_l4",
    "label",
    "label_class",
    "label_reason",
    "consumed_desk",
    "hours_present",
    "no_shows_in_window",
    "office_days_in_window",
    "team_no_show_rate",
]


def away_label() -> Column:
    """Return the highest-precedence reason an employee was unavailable, or null if available."""
    return (
        F.when(F.expr("local_date > term_date"), taxonomy.TERMINATED)
        .when(F.expr("local_date < hire_date"), taxonomy.NOT_YET_HIRED)
        .when(F.col("is_public_holiday"), taxonomy.HOLIDAY)
        .when(F.col("is_on_leave"), taxonomy.LEAVE)
        .when(F.col("is_on_travel"), taxonomy.TRAVEL)
        .when(F.col("is_on_assignment"), taxonomy.ON_ASSIGNMENT)
    )


def first_pass(days: DataFrame, rules: LabelRules) -> DataFrame:
    """Add ``label_first_pass`` and the flags that no later rule can change.

    An absence reason takes precedence over a tap. A tap takes precedence over the schedule, because
    an employee who comes in on an unscheduled day still uses a desk.
    """
    attendance_label = (
        F.when(F.col("hours_present") < rules.short_visit_hours, taxonomy.SHORT_VISIT)
        .when(F.col("attended"), taxonomy.ATTENDED)
        .when(F.expr("not is_team_office_day"), taxonomy.NOT_EXPECTED)
        .when(F.col("has_desk_booking"), taxonomy.UNUSED_BOOKING)
        .otherwise(taxonomy.NO_SHOW)
    )
    absence_label = F.col("away_label")
    days = days.withColumns(
        {"away_label": away_label(), "attended": F.expr("hours_present is not null")}
    )
    return days.withColumns(
        {
            "label_first_pass": F.coalesce(absence_label, attendance_label),
            "is_employed": absence_label.isNull()
            | ~absence_label.isin(*taxonomy.NOT_EMPLOYED),
            "is_available": absence_label.isNull(),
            "consumed_desk": absence_label.isNull() & F.col("attended"),
        }
    ).drop("away_label")


def with_unit_hash(timelines: DataFrame) -> DataFrame:
    return timelines.withColumn("unit_hash", F.xxhash64(*UNIT_KEY))


def repartition_by_unit(timelines: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition timelines to co-locate each unit, letting very large units span partitions.

    Totals per unit and day can then be aggregated map-side instead of shuffling every employee-day.
    """
    return with_unit_hash(timelines).repartitionByRange(
        num_partitions, "unit_hash", "emp_id"
    )


def weekday_tallies(first_pass_days: DataFrame) -> DataFrame:
    """Count available, attended and no-show days per employee and weekday."""
    return (
        first_pass_days.filter("is_available")
        .groupBy("emp_id", "dept_l4", "weekday_mon0", "is_team_office_day")
        .agg(
            F.expr("count(*) as occurrences"),
            F.expr("count_if(attended) as weekday_attended_days"),
            F.count_if(F.col("label_first_pass") == taxonomy.NO_SHOW).alias(
                "unexplained_days"
            ),
        )
        .withColumnRenamed("is_team_office_day", "is_team_weekday")
    )


def weekday_habits(weekday_counts: DataFrame, rules: LabelRules) -> DataFrame:
    """Add attendance shares and inferred shift and habit flags to :func:`weekday_tallies` output.

    Weekend rows are kept, since some teams work weekends, but are ignored when inferring a shift.
    """
    employee_window = Window.partitionBy("emp_id")
    attended = F.when(F.col("weekday_mon0") < SATURDAY, F.col("weekday_attended_days"))
    total_attended = F.sum(attended).over(employee_window)
    off_pattern = F.sum(F.when(F.expr("not is_team_weekday"), attended)).over(
        employee_window
    )
    shares = weekday_counts.withColumns(
        {
            "attend_share": ratio("weekday_attended_days", "occurrences"),
            "total_attended_days": total_attended,
            "off_pattern_share": ratio(off_pattern, total_attended),
        }
    )
    is_shifted = (F.col("total_attended_days") >= rules.shift_min_attended_days) & (
        coalesce_zero("off_pattern_share") >= rules.shift_min_off_pattern_share
    )
    is_habit = (F.col("occurrences") >= rules.habit_min_occurrences) & (
        F.col("attend_share") >= rules.habit_min_attend_share
    )
    return shares.withColumns(
        {"is_inferred_shift_offset": is_shifted, "is_habitual_weekday": is_habit}
    )


def weekday_patterns(habits: DataFrame) -> DataFrame:
    """Select the Monday-to-Friday rows and published columns of :func:`weekday_habits`."""
    return habits.filter(F.col("weekday_mon0") < SATURDAY).select(
        "emp_id",
        "weekday_mon0",
        "occurrences",
        "weekday_attended_days",
        "attend_share",
        "is_team_weekday",
        "total_attended_days",
        "off_pattern_share",
        "is_inferred_shift_offset",
        "is_habitual_weekday",
    )


def attendance_records(habits: DataFrame) -> DataFrame:
    """Compute each employee's shift-excused weekdays and the remaining expected and missed days."""
    is_excused = f"weekday_mon0 < {SATURDAY} and is_inferred_shift_offset and not is_habitual_weekday"
    return (
        habits.filter("is_team_weekday")
        .selectExpr("*", f"{is_excused} as is_excused")
        .selectExpr(
            "*", "occurrences - if(is_excused, unexplained_days, 0) as expected_days"
        )
        .groupBy("emp_id", "dept_l4")
        .agg(
            F.expr(
                "bit_or(if(is_excused, shiftleft(1, weekday_mon0), 0)) as excused_weekday_bits"
            ),
            F.expr("sum(expected_days) as office_days"),
            F.expr("sum(expected_days - weekday_attended_days) as no_show_days"),
        )
    )


def team_no_show_rates(records: DataFrame) -> DataFrame:
    """Compute each team's no-show rate as total missed days over total expected office days."""
    return (
        records.filter("office_days > 0")
        .groupBy("dept_l4")
        .agg(
            F.sum("office_days").alias("office_days"),
            F.sum("no_show_days").alias("no_show_days"),
        )
        .withColumn("team_no_show_rate", ratio("no_show_days", "office_days"))
    )


def is_recurring(min_no_shows: int, baseline_multiple: Column | float) -> Column:
    """Check whether a day's window meets both the no-show count and team-relative rate thresholds."""
    window_rate = ratio("no_shows_in_window", "office_days_in_window")
    return (F.col("no_shows_in_window") >= min_no_shows) & (
        window_rate >= baseline_multiple * F.col("team_no_show_rate")
    )


def _excuse_shifted_days(first_pass_days: DataFrame) -> DataFrame:
    """Add ``label``: the first-pass label, with no-shows on an excused weekday relabelled as P8."""
    label = F.col("label_first_pass")
    is_excused = F.expr("bit_get(excused_weekday_bits, weekday_mon0) = 1")
    shifted_label = F.when(
        (label == taxonomy.NO_SHOW) & is_excused, taxonomy.SHIFTED_WEEK
    )
    return first_pass_days.withColumn("label", shifted_label.otherwise(label))


def office_day_order() -> WindowSpec:
    """Return a window partitioned by employee and ``is_expected``, ordered by date."""
    # Neither hash changes the grouping. The first makes the sort compare numbers rather than ids,
    # and keeps a unit's rows adjacent so that they compress well downstream. The second lets the
    # window reuse the partitioning from `repartition_by_unit`.
    group_keys = ["emp_id", "is_expected"]
    sort_key = F.col("unit_hash").bitwiseXOR(
        F.shiftrightunsigned(F.xxhash64(*group_keys), 32)
    )
    return Window.partitionBy(sort_key, "unit_hash", *group_keys).orderBy("local_date")


def _count_recent_no_shows(days: DataFrame, window_days: int) -> DataFrame:
    """Add a rolling no-show count over each employee's expected office days; 0 on other days."""
    label = F.col("label")
    days = days.withColumns(
        {
            "is_expected": F.expr("is_available and is_team_office_day")
            & (label != taxonomy.SHIFTED_WEEK),
            "is_no_show": label.isin(*taxonomy.MISSED),
        }
    )
    day_window = office_day_order()
    rolling_window = day_window.rowsBetween(1 - window_days, Window.currentRow)
    day_seq = F.when(F.col("is_expected"), F.row_number().over(day_window)).otherwise(0)
    return days.withColumns(
        {
            "office_day_seq": day_seq,
            "no_shows_in_window": F.count_if("is_no_show").over(rolling_window),
        }
    ).withColumn(
        "office_days_in_window", F.expr(f"bigint(least(office_day_seq, {window_days}))")
    )


def refine_labels(first_pass_days: DataFrame, rules: LabelRules) -> DataFrame:
    """Add ``label``, its class and the window counts, given excused weekdays and team rates."""
    days = _count_recent_no_shows(
        _excuse_shifted_days(first_pass_days), rules.window_days
    )
    label = F.col("label")
    is_recurring_no_show = (label == taxonomy.NO_SHOW) & is_recurring(
        rules.min_no_shows, rules.baseline_multiple
    )
    # O1 and O2 share a class. Deriving it before O2 lets class-level reports skip the window.
    return days.withColumns(
        {
            "label": F.when(is_recurring_no_show, taxonomy.RECURRING_NO_SHOW).otherwise(
                label
            ),
            "label_class": taxonomy.classify_label(label),
        }
    )


def with_attendance_baselines(timelines: DataFrame, records: DataFrame) -> DataFrame:
    """Add the excused weekdays and team no-show rate required by :func:`label_timelines`."""
    baselines = team_no_show_rates(records).select("dept_l4", "team_no_show_rate")
    shifts = records.filter("excused_weekday_bits != 0").select(
        "emp_id", "excused_weekday_bits"
    )
    for table, key in ((shifts, "emp_id"), (baselines, "dept_l4")):
        (table_bytes,) = table.agg(sum_or_zero(estimate_row_bytes(key) + 8)).first()
        timelines = lookup(timelines, table, [key], "left", table_bytes)
    return timelines.fillna({"team_no_show_rate": 0.0})


def label_timelines(timelines: DataFrame, rules: LabelRules) -> DataFrame:
    """Label timelines that already have baselines and are repartitioned; see :func:`label_days`."""
    days = refine_labels(first_pass(employee_days(timelines), rules), rules)
    days = days.withColumn("label_reason", taxonomy.get_label_reason(F.col("label")))
    return days.drop("excused_weekday_bits", "unit_hash")


def label_days(
    timelines: DataFrame, records: DataFrame, rules: LabelRules, num_partitions: int
) -> DataFrame:
    """Return one fully labelled row per timeline and date, with the roster and evidence columns.

    ``records`` (see :func:`attendance_records`) must cover everyone, even when only some employees'
    timelines are labelled, because it supplies the team baselines.
    """
    return label_timelines(
        repartition_by_unit(
            with_attendance_baselines(timelines, records), num_partitions
        ),
        rules,
    )
