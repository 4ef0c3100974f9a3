"""The 13 day labels and the three classes they fall into."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ATTENDED = "ATTENDED"
LEAVE = "P1"
HOLIDAY = "P2"
TRAVEL = "P3"
ON_ASSIGNMENT = "P4"
NOT_EXPECTED = "P5"
NOT_YET_HIRED = "P6"
TERMINATED = "P7"
SHIFTED_WEEK = "P8"
NO_SHOW = "O1"
RECURRING_NO_SHOW = "O2"
SHORT_VISIT = "O3"
UNUSED_BOOKING = "O4"

# The explanation published with each label, in reporting order.
REASONS = {
    ATTENDED: "Attended",
    LEAVE: "P1 approved leave",
    HOLIDAY: "P2 public holiday",
    TRAVEL: "P3 business travel",
    ON_ASSIGNMENT: "P4 on assignment in another city",
    NOT_EXPECTED: "P5 not a scheduled office day",
    NOT_YET_HIRED: "P6 not yet onboarded",
    TERMINATED: "P7 post exit",
    SHIFTED_WEEK: "P8 shift pattern offset (inferred from attendance)",
    NO_SHOW: "O1 no-show on a scheduled day",
    RECURRING_NO_SHOW: "O2 unreported absence: recurring no-shows on scheduled days",
    SHORT_VISIT: "O3 partial day: present under the dwell threshold",
    UNUSED_BOOKING: "O4 desk booked and never used",
}
LABELS = tuple(REASONS)
CLASSES = ("attended", "planned", "optimizable")

NOT_EMPLOYED = (NOT_YET_HIRED, TERMINATED)
PRESENT = (ATTENDED, SHORT_VISIT)
MISSED = (NO_SHOW, RECURRING_NO_SHOW, UNUSED_BOOKING)
UNEXPLAINED = (NO_SHOW, RECURRING_NO_SHOW, SHIFTED_WEEK)

# Maps each count column in the unit-level tables to its optimizable label.
AVOIDABLE_COUNTS = {
    "o1_no_show": NO_SHOW,
    "o2_unreported": RECURRING_NO_SHOW,
    "o3_partial": SHORT_VISIT,
    "o4_booked_not_used": UNUSED_BOOKING,
}


def classify_label(label: Column) -> Column:
    """Classify a label as ``attended``, ``optimizable`` (O labels) or ``planned`` (all others)."""
    return (
        F.when(label == ATTENDED, "attended")
        .when(label.startswith("O"), "optimizable")
        .otherwise("planned")
    )


def get_first_pass_label(label: Column) -> Column:
    """Return the label that a day had before no-show refinement."""
    return F.when(label.isin(*UNEXPLAINED), NO_SHOW).otherwise(label)


def get_label_reason(label: Column) -> Column:
    map_entries = ", ".join(f"'{code}', '{reason}'" for code, reason in REASONS.items())
    return F.expr(f"map({map_entries})")[label]


def derive_label_columns(label: Column) -> dict[str, Column]:
    """Return the output columns that depend only on the label."""
    return {
        "label_class": classify_label(label),
        "label_reason": get_label_reason(label),
        "consumed_desk": label.isin(*PRESENT),
    }
