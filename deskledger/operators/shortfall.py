"""The chance that a unit runs out of desks, from each member's own attendance.

If members come independently, demand has a Poisson binomial distribution. Members with the same
chance are counted together, so a unit of any size is one row with at most an entry per week.

The tails come from the distribution's Fourier transform (Hong, "On computing the distribution
function for the Poisson binomial distribution", 2013), taken over a window around the mean that
leaves out less than 1e-13 of it. Beyond 64 frequencies the transform is smaller still, and each
one's sum over a tail has a closed form. So the work does not grow with the unit, and stays in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskledger.sources.schemas import UNIT_KEY

FREQUENCIES = 64


def _array_sum_sql(over: str, term: str) -> str:
    return f"aggregate({over}, 0D, (so_far, it) -> so_far + {term})"


def _with_fourier_transform(rows: DataFrame) -> DataFrame:
    """Add the window of ``width`` values up to ``top``, and the transform's ``waves`` over it."""
    spread = (
        f"sqrt({_array_sum_sql('chances', 'it.people * it.chance * (1 - it.chance)')})"
    )
    damping = (
        "it.people / 2 * log1p(-4 * it.chance * (1 - it.chance) * pow(sin(t / 2), 2))"
    )
    turn = "it.people * atan2(it.chance * sin(t), 1 - it.chance + it.chance * cos(t))"
    frequencies = f"transform(sequence(1, least(reach, {FREQUENCIES})), j -> 2 * pi() * j / width)"
    wave = f"struct(t as t, exp({_array_sum_sql('chances', damping)}) height, {_array_sum_sql('chances', turn)} phase)"
    return (
        rows.selectExpr(
            "*",
            f"{_array_sum_sql('chances', 'it.people * it.chance')} as expected_demand",
            f"{_array_sum_sql('chances', 'it.people * sign(it.chance)')} as most",
            f"ceil(8 * {spread}) + 25 as reach",
        )
        .selectExpr(
            "*", "2 * reach + 1 as width", "rint(expected_demand) + reach as top"
        )
        .selectExpr("*", f"transform({frequencies}, t -> {wave}) as waves")
    )


def _tail_risk_sql(desks: str) -> tuple[str, str]:
    """SQL for the chance that demand exceeds ``desks``, and for the mean amount by which."""
    edge = f"least(greatest({desks}, top - width), top)"
    above, half = f"(top - {edge})", "sin(it.t / 2)"

    def angle(value: str) -> str:
        return f"(it.t * ({value}) - it.phase)"

    at_top = f"sin{angle('top + 0.5D')}"
    once = _array_sum_sql(
        "waves", f"it.height * ({at_top} - sin{angle(f'{edge} + 0.5D')}) / {half}"
    )
    inner = f"(cos{angle(edge)} - cos{angle('top')}) / (2 * {half})"
    twice = _array_sum_sql(
        "waves", f"it.height * ({above} * {at_top} - {inner}) / {half}"
    )
    chance = f"least(({above} + {once}) / width, 1)"
    amount = f"({above} * ({above} + 1) / 2 + {twice}) / width + greatest({edge} - {desks}, 0)"
    return tuple(
        f"if({desks} >= most, 0D, greatest({one}, 0))" for one in (chance, amount)
    )


def with_shortfalls(rows: DataFrame) -> DataFrame:
    """Replace ``chances``, an array of ``chance`` and ``people``, by the risks that it implies.

    ``risk_now`` and ``risk_after`` are the chances that more people come than there are
    ``allocated_workstations`` and ``kept_workstations``. ``expected_desks_short`` is the mean
    number left without one of the latter.
    """
    risk_after, desks_short = _tail_risk_sql("kept_workstations")
    return _with_fourier_transform(rows).selectExpr(
        *rows.drop("chances").columns,
        "expected_demand",
        f"{_tail_risk_sql('allocated_workstations')[0]} as risk_now",
        f"{risk_after} as risk_after",
        f"{desks_short} as expected_desks_short",
    )


def desk_shortfall_risk(
    units: DataFrame, roster: DataFrame, tallies: DataFrame
) -> DataFrame:
    """:func:`with_shortfalls` for each sized unit on its busiest weekday.

    A member's chance is the share of those days on which they used a desk. A unit's office is shut
    on that weekday only when all its members have a holiday, so the ``weekday_tallies`` tell it.
    """
    people = roster.select("emp_id", *UNIT_KEY)
    alike = (
        tallies.filter("weekday_attended_days > 0")
        .join(people, ["emp_id", "dept_l4"])
        .groupBy(
            *UNIT_KEY,
            F.col("weekday_mon0").alias("peak_weekday"),
            "weekday_attended_days",
        )
        .count()
        .groupBy(*UNIT_KEY, "peak_weekday")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(weekday_attended_days days, count))) as alike"
            )
        )
    )
    chance = "it -> struct(it.days / weekday_n as chance, it.count as people)"
    described = (
        units.join(
            people.groupBy(UNIT_KEY).agg(F.count("*").alias("members")), UNIT_KEY
        )
        .join(alike.hint("merge"), [*UNIT_KEY, "peak_weekday"], "left")
        .selectExpr(
            *UNIT_KEY,
            "members",
            "allocated_workstations",
            "allocated_workstations - recoverable_workstations as kept_workstations",
            f"coalesce(transform(alike, {chance}), array()) as chances",
        )
    )
    return with_shortfalls(described)
