"""Evaluate labels and desk recovery against audited ground truth.

In the results, ``planted`` is the true amount and ``predicted`` or ``recovered`` the computed one.
"Audited days" are labelled days that also have a ``truth_label``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskledger import taxonomy
from deskledger.functions.literals import create_literal_df, literal_struct_array
from deskledger.functions.numbers import sum_money, coalesce_zero, ratio, sum_or_zero
from deskledger.operators.joins import lookup, prefilter_by_keys, estimate_row_bytes
from deskledger.operators.labels import is_recurring
from deskledger.runtime import core_count, materialize, scans_split, sort_task_count
from deskledger.settings import ESTIMATORS

CALIBRATION_MULTIPLES = (1.0, 1.2, 1.4, 1.6, 1.8, 2.0)
# The only audited-day columns needed for accuracy, the confusion matrix and calibration.
GRADED_COLUMNS = [
    "truth_label",
    "label",
    "label_class",
    "no_shows_in_window",
    "office_days_in_window",
    "team_no_show_rate",
]


def _encode_date_bits(days: DataFrame) -> DataFrame:
    """Replace ``local_date`` with a 64-day ``block`` index and the date's ``bit`` in that block."""
    epoch_day = "unix_date(local_date)"
    bit_exprs = (
        f"shiftright({epoch_day}, 6) as block",
        f"shiftleft(1L, {epoch_day} & 63) as bit",
    )
    return days.selectExpr("* except (local_date)", *bit_exprs)


def _aggregate_date_bitmasks(days: DataFrame) -> DataFrame:
    """Collapse rows in a block that differ only by date into one row with a ``bits`` bitmask."""
    encoded = _encode_date_bits(days)
    bitmasks = encoded.groupBy(encoded.drop("bit").columns).agg(
        F.expr("bit_or(bit) as bits"),
        F.expr("count(bit) > bit_count(bit_or(bit)) as repeats"),
    )
    bitmasks = materialize(bitmasks)
    # A bitmask can't represent duplicate days, so fall back to the unaggregated rows.
    if bitmasks.filter("repeats").count():
        return encoded.withColumnRenamed("bit", "bits")
    return bitmasks.drop("repeats")


def graded_days(
    stored_days: DataFrame, team_rates: DataFrame, day_truth: DataFrame
) -> DataFrame:
    """Return checkpointed ``GRADED_COLUMNS`` for audited days without shuffling every labelled day.

    The window counts and team rate are null except on no-shows, where calibration needs them.
    """
    is_no_show = (
        F.col("label")
        .isin(taxonomy.NO_SHOW, taxonomy.RECURRING_NO_SHOW)
        .eqNullSafe(True)
    )
    recurrence_cols = (
        F.when(is_no_show, F.col(name)).alias(name)
        for name in ("dept_l4", "no_shows_in_window", "office_days_in_window")
    )
    days = stored_days.select(
        "emp_id", "local_date", "label", "label_class", *recurrence_cols
    )
    spark = days.sparkSession
    join_keys = ["emp_id", "block"]
    audit_count, id_bytes = day_truth.agg(
        F.count("*"), sum_or_zero(estimate_row_bytes("emp_id"))
    ).first()
    # These rows are narrow, so each task can process several times the usual row count.
    num_partitions = max(
        sort_task_count(days.count() + audit_count) // 4, core_count(spark)
    )
    with scans_split(spark, num_partitions):
        days = _aggregate_date_bitmasks(
            prefilter_by_keys(days, day_truth.select("emp_id"), ["emp_id"], id_bytes)
        )
        no_shows = lookup(days.filter(is_no_show), team_rates, ["dept_l4"], "left")
        no_shows = no_shows.fillna({"team_no_show_rate": 0.0})
        days = no_shows.unionByName(days.filter(~is_no_show), allowMissingColumns=True)
        truth = _encode_date_bits(
            day_truth.select("emp_id", "local_date", "truth_label")
        )
        truth, days = (
            df.repartition(num_partitions, *join_keys) for df in (truth, days)
        )
        audited = truth.join(days.hint("merge"), join_keys).filter("bits & bit != 0")
        return materialize(audited.select(GRADED_COLUMNS))


def confusion_matrix(audited_days: DataFrame) -> DataFrame:
    """Count days by true and predicted label, for all 169 combinations."""
    zero_counts = create_literal_df(
        audited_days.sparkSession,
        product(taxonomy.LABELS, taxonomy.LABELS, [0]),
        "truth_label string, label string, employee_days bigint",
    )
    valid_days = audited_days.filter(F.col("truth_label").isin(*taxonomy.LABELS))
    truth_label_total = F.sum("employee_days").over(Window.partitionBy("truth_label"))
    return (
        zero_counts.union(valid_days.selectExpr("truth_label", "label", "1L"))
        .groupBy("truth_label", "label")
        .agg(F.sum("employee_days").alias("employee_days"))
        .withColumn(
            "share_of_truth", coalesce_zero(ratio("employee_days", truth_label_total))
        )
    )


def label_precision_recall(matrix: DataFrame, min_recall: float = 0.9) -> DataFrame:
    """Compute per-label precision and recall from the confusion matrix."""
    label_counts = matrix.selectExpr("""stack(2,
            truth_label, employee_days, 0L, if(truth_label = label, employee_days, 0L),
            label, 0L, employee_days, 0L
        ) as (label, planted, predicted, correct)""")
    return (
        label_counts.groupBy("label")
        .agg(*(F.sum(name).alias(name) for name in ("planted", "predicted", "correct")))
        .withColumn("recall", ratio("correct", "planted", 3))
        .withColumn("precision", ratio("correct", "predicted", 3))
        .withColumn("is_weak", F.coalesce(F.col("recall") < min_recall, F.lit(False)))
    )


def accuracy(audited_days: DataFrame) -> DataFrame:
    """Return a single row with label-level and class-level accuracy."""
    truth = F.col("truth_label")
    correct_labels = F.count_if(F.col("label") == truth)
    correct_classes = F.count_if(F.col("label_class") == taxonomy.classify_label(truth))
    valid_truth_count = F.count_if(truth.isin(*taxonomy.LABELS))
    return audited_days.agg(
        coalesce_zero(ratio(correct_labels, valid_truth_count, 4)).alias(
            "label_accuracy"
        ),
        coalesce_zero(ratio(correct_classes, F.count("*"), 4)).alias("class_accuracy"),
    )


def calibrate_recurrence(
    audited_days: DataFrame,
    min_no_shows: int,
    multiples: Sequence[float] = CALIBRATION_MULTIPLES,
) -> DataFrame:
    """Compute precision, recall and F1 of the O2 rule for each baseline multiple in one pass."""
    grid = F.inline(
        literal_struct_array(zip(dict.fromkeys(multiples)), "baseline_multiple double")
    )
    candidates = audited_days.filter(
        F.col("label").isin(taxonomy.NO_SHOW, taxonomy.RECURRING_NO_SHOW)
    )
    predictions = candidates.select("*", grid).select(
        "baseline_multiple",
        is_recurring(min_no_shows, F.col("baseline_multiple")).alias("is_flagged"),
        (F.col("truth_label") == taxonomy.RECURRING_NO_SHOW).alias("is_actual"),
    )
    all_multiples = audited_days.sparkSession.range(0, 1, 1, 1).select(grid)
    scores = (
        predictions.unionByName(all_multiples, allowMissingColumns=True)
        .groupBy("baseline_multiple")
        .agg(
            F.expr("count_if(is_flagged) as flagged"),
            F.expr("count_if(is_flagged and is_actual) as true_positive"),
            F.expr("count_if(is_actual) as actual"),
        )
        .withColumns(
            {
                "precision": coalesce_zero(ratio("true_positive", "flagged", 3)),
                "recall": coalesce_zero(ratio("true_positive", "actual", 3)),
                "f1": coalesce_zero(
                    ratio(F.expr("2 * true_positive"), F.expr("flagged + actual"), 3)
                ),
            }
        )
    )
    rank_window = Window.orderBy(F.desc("f1"), "baseline_multiple")
    return scores.drop("actual").withColumn(
        "is_best", F.row_number().over(rank_window) == 1
    )


def shift_recall_by_schedule(audited_days: DataFrame) -> DataFrame:
    """Compute P8 precision and recall by the team's number of office days per week.

    Shifts are harder to detect in teams with more office days.
    """
    is_actual = F.col("truth_label") == taxonomy.SHIFTED_WEEK
    is_predicted = F.col("label") == taxonomy.SHIFTED_WEEK
    return (
        audited_days.groupBy(F.size("office_weekdays").alias("office_days_per_week"))
        .agg(
            F.count_distinct("emp_id").alias("employees"),
            F.count_if(is_actual).alias("planted"),
            F.count_if(is_predicted).alias("predicted"),
            F.count_if(is_actual & is_predicted).alias("correct"),
        )
        .withColumn("recall", ratio("correct", "planted"))
        .withColumn("precision", ratio("correct", "predicted"))
    )


def audited_excess_by_city(desk_audits: DataFrame) -> DataFrame:
    """Sum audited excess desks and their monthly cost by city."""
    cost = (
        "truth_excess_workstations * cast(cost_per_workstation_month as decimal(18, 6))"
    )
    return desk_audits.groupBy("city").agg(
        F.sum("truth_excess_workstations").alias("planted"),
        F.expr(f"double(bround(sum({cost}), 2)) as planted_saving"),
    )


def audited_excess(desk_audits: DataFrame) -> DataFrame:
    """Return the grand total of :func:`audited_excess_by_city` as a single row."""
    return audited_excess_by_city(desk_audits).agg(
        sum_or_zero("planted").alias("planted"),
        sum_money("planted_saving").alias("planted_saving"),
    )


def truth_summary(day_truth: DataFrame, desk_audits: DataFrame) -> DataFrame:
    """Summarise audited days by label, and audited excess desks by cause, by city and in total."""
    labels = day_truth.groupBy(F.col("truth_label").alias("name")).agg(
        F.count("*").alias("amount")
    )
    labels = labels.withColumn(
        "share", ratio("amount", F.expr("sum(amount) over ()"), 5)
    )
    causes = desk_audits.groupBy(F.col("truth_excess_cause").alias("name")).agg(
        F.sum("truth_excess_workstations").alias("amount")
    )
    cities = audited_excess_by_city(desk_audits).toDF(
        "name", "amount", "monthly_saving"
    )
    summary = audited_excess(desk_audits).toDF("amount", "monthly_saving")
    summary = summary.selectExpr("'total' as section", "'all' as name", "*")
    for section, section_df in (("label", labels), ("cause", causes), ("city", cities)):
        section_df = section_df.withColumn("section", F.lit(section))
        summary = summary.unionByName(section_df, allowMissingColumns=True)
    return summary.select("section", "name", "amount", "share", "monthly_saving")


def _union_audited_excess(units: DataFrame, audited: DataFrame) -> DataFrame:
    """Union the sized units with the audited excess, replicated once per estimator."""
    audited = audited.withColumn("estimator", F.explode(F.lit(list(ESTIMATORS))))
    return units.unionByName(audited, allowMissingColumns=True)


def recovery_error_by_city(units: DataFrame, desk_audits: DataFrame) -> DataFrame:
    """Compare recovered and audited excess by city. ``units`` holds both estimators' rows."""
    return (
        _union_audited_excess(units, audited_excess_by_city(desk_audits))
        .groupBy("estimator", "city")
        .agg(
            sum_or_zero("recoverable_workstations").alias("recovered"),
            sum_money("monthly_saving").alias("recovered_saving"),
            sum_or_zero("planted").alias("planted"),
            sum_money("planted_saving").alias("planted_saving"),
        )
        .withColumn("error", ratio(F.expr("recovered - planted"), "planted", 3))
    )


def recovery_error(
    units: DataFrame, desk_audits: DataFrame, tolerance: float
) -> DataFrame:
    """Compare total recovered and audited excess. ``units`` holds both estimators' rows."""
    difference = F.expr("recovered_workstations - planted_workstations")
    rate = ratio(F.sum("recoverable_workstations"), F.sum("allocated_workstations"), 4)
    return (
        _union_audited_excess(units, audited_excess(desk_audits))
        .groupBy("estimator")
        .agg(
            sum_or_zero("planted").alias("planted_workstations"),
            sum_or_zero("recoverable_workstations").alias("recovered_workstations"),
            sum_money("planted_saving").alias("planted_monthly_saving"),
            sum_money("monthly_saving").alias("recovered_monthly_saving"),
            rate.alias("recovery_rate"),
            F.count_if("is_undersized").alias("undersized_units"),
        )
        .withColumn(
            "error", ratio(difference, F.expr("greatest(planted_workstations, 1)"), 4)
        )
        .withColumn("within_tolerance", F.abs("error") <= tolerance)
    )
