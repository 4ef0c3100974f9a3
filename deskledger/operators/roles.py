"""Role-based access control: the four roles, their row- and column-level policies, and views."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskledger.functions.literals import create_literal_df
from deskledger.functions.numbers import sum_money, ratio, round_half_even, sum_or_zero
from deskledger.operators.ranking import rank_within
from deskledger.operators.sizing import DESK_COUNTS, recovery_by
from deskledger.sources.schemas import UNIT_KEY, TableSpec
from deskledger.taxonomy import AVOIDABLE_COUNTS

WHOLE_ESTATE = "all"
MISSING_SCOPE = "(none)"


class ScopeError(PermissionError):
    """Raised when a request's scope cannot be enforced. No data is returned."""


@dataclass(frozen=True)
class Role:
    """The access policy and report definition for one user role.

    Attributes:
        scope_column: the column used for row-level filtering; ``None`` for access to all rows.
        ddl: the DDL schema of the only columns the role may access, in view order.
        headline: the summary metrics at the top of the role's report.
    """

    name: str
    scope_column: str | None
    ddl: str
    headline: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(TableSpec(self.ddl).types)

    def scope(self) -> Column:
        """Return the expression for a row's scope value in this role's view."""
        return F.col(self.scope_column) if self.scope_column else F.lit(WHOLE_ESTATE)

    def order(self) -> list[Column | str]:
        """Return the report sort keys: view columns, led by recoverable desks for the executive."""
        leading_keys = [] if self.scope_column else [F.desc("recoverable_workstations")]
        return [*leading_keys, *self.columns]

    def authorize(self, df: DataFrame, has_scope_value: bool) -> list[str]:
        """Return the allowed columns of ``df``. Fails closed if the scope cannot be enforced."""
        if self.scope_column and not has_scope_value:
            raise ScopeError(f"{self.name} requests must name one {self.scope_column}")
        if self.scope_column and self.scope_column not in df.columns:
            raise ScopeError(
                f"this dataset has no {self.scope_column} to limit {self.name} by"
            )
        return [name for name in self.columns if name in df.columns]

    def serve(self, df: DataFrame, scope_value: str | None = None) -> DataFrame:
        """Apply this role's row- and column-level filters to ``df``.

        The result still exposes its source via lineage. Give untrusted users written output instead.
        """
        allowed_cols = self.authorize(df, scope_value is not None)
        scoped_df = df.filter(self.scope() == scope_value) if self.scope_column else df
        return scoped_df.select(allowed_cols)


# Access policy: each role's scope column, allowed columns and headline metrics.
EXECUTIVE = Role(
    "executive",
    scope_column=None,
    ddl="city string, region string, allocated_workstations bigint, required_workstations bigint, "
    "recoverable_workstations bigint, monthly_saving double, recovery_rate double",
    headline=(*DESK_COUNTS, "monthly_saving", "recovery_rate"),
)
REGIONAL_LEAD = Role(
    "regional_lead",
    scope_column="region",
    ddl="city string, region string, workplace_code string, allocated_workstations bigint, "
    "required_workstations bigint, recoverable_workstations bigint, monthly_saving double, "
    "recovery_rate double, planned_share double, optimizable_share double",
    headline=(*DESK_COUNTS, "monthly_saving", "recovery_rate"),
)
DEPARTMENT_LEAD = Role(
    "department_lead",
    scope_column="dept_l1",
    ddl="dept_l1 string, dept_l2 string, dept_l3 string, dept_l4 string, workplace_code string, "
    "floor bigint, headcount bigint, allocated_workstations bigint, required_workstations bigint, "
    "recoverable_workstations bigint, o1_no_show bigint, o2_unreported bigint, o3_partial bigint, "
    "o4_booked_not_used bigint, recovery_rate double",
    headline=("units", "o1_no_show", "o2_unreported", "o4_booked_not_used"),
)
SPACE_PLANNER = Role(
    "space_planner",
    scope_column="city",
    ddl="dept_l4 string, workplace_code string, floor bigint, city string, region string, "
    "headcount bigint, allocated_workstations bigint, required_workstations bigint, "
    "recoverable_workstations bigint, percentile_demand double, peak_demand bigint, "
    "mean_demand double, weeks_observed bigint, has_sufficient_evidence boolean, "
    "is_undersized boolean, monthly_saving double, recovery_rate double",
    headline=(
        "units",
        "units_to_resize",
        "undersized_units",
        "recoverable_workstations",
    ),
)
ROLES = (EXECUTIVE, REGIONAL_LEAD, DEPARTMENT_LEAD, SPACE_PLANNER)


def _workplace_totals(profiles_df: DataFrame) -> DataFrame:
    """Aggregate unit profiles per workplace.

    ``optimizable_share`` is avoidable days divided by allocated desks, so it can exceed 1.
    """
    avoidable_days = F.sum(F.expr(" + ".join(AVOIDABLE_COUNTS))).alias("avoidable_days")
    totals_df = recovery_by(
        profiles_df, ["region", "city", "workplace_code"], avoidable_days
    )
    workplace_avoidable_days = F.sum("avoidable_days").over(
        Window.partitionBy("workplace_code")
    )
    optimizable_share = ratio(workplace_avoidable_days, "allocated_workstations", 3)
    shares_df = totals_df.withColumn("optimizable_share", optimizable_share)
    return shares_df.withColumn(
        "planned_share", round_half_even(1 - F.col("optimizable_share"), 3)
    )


def view(role: Role, profiles_df: DataFrame) -> DataFrame:
    """Build a role's view at its reporting grain, across all scope values."""
    if role is EXECUTIVE:
        profiles_df = recovery_by(
            profiles_df, ["city"], F.min("region").alias("region")
        )
    elif role is REGIONAL_LEAD:
        profiles_df = _workplace_totals(profiles_df)
    return profiles_df.select(*role.columns)


def scope_values(workplaces_df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Return the distinct regions, divisions and cities that users can be scoped to."""
    scope_dfs = (
        dimension_df.select(
            F.lit(role.name).alias("role"),
            F.lit(role.scope_column).alias("scope_column"),
            role.scope().alias("scope_value"),
        )
        for role, dimension_df in (
            (REGIONAL_LEAD, workplaces_df),
            (DEPARTMENT_LEAD, roster_df),
            (SPACE_PLANNER, workplaces_df),
        )
    )
    position = F.row_number().over(Window.partitionBy("role").orderBy("scope_value"))
    return (
        reduce(DataFrame.union, scope_dfs).distinct().withColumn("position", position)
    )


def report_scopes(role: Role, scopes_df: DataFrame) -> DataFrame:
    """Return one ``scope_value`` row for each of a role's reports."""
    if role.scope_column is None:
        return create_literal_df(
            scopes_df.sparkSession, [[WHOLE_ESTATE]], "scope_value string"
        )
    return scopes_df.filter(F.col("role") == role.name).select("scope_value")


def summarise_reports(
    role: Role, df: DataFrame, scopes_df: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Aggregate a role's rows per report scope, including scopes that have no rows."""
    report_scopes_df = report_scopes(role, scopes_df).withColumn(
        "is_listed", F.lit(True)
    )
    df = df.withColumns({"scope_value": role.scope(), "is_row": F.lit(True)})
    return (
        df.unionByName(report_scopes_df, allowMissingColumns=True)
        .groupBy(F.lit(role.name).alias("role"), "scope_value")
        .agg(F.bool_or("is_listed").alias("is_listed"), *agg_exprs)
        .filter("is_listed")
        .drop("is_listed")
    )


def row_count() -> Column:
    """Return an aggregate that counts a report's rows, for use in :func:`summarise_reports`."""
    return F.count("is_row")


def headlines(role: Role, view_df: DataFrame, scopes_df: DataFrame) -> DataFrame:
    """Compute the headline metrics for each of a role's reports, one row per metric."""
    custom_aggs = {
        "units": row_count(),
        "units_to_resize": F.expr("count_if(recoverable_workstations > 0)"),
        "undersized_units": F.count_if("is_undersized"),
        "monthly_saving": sum_money("monthly_saving"),
        "recovery_rate": ratio(
            F.sum("recoverable_workstations"), F.sum("allocated_workstations")
        ),
    }
    agg_exprs = (
        custom_aggs.get(metric, sum_or_zero(metric)).cast("double").alias(metric)
        for metric in role.headline
    )
    return summarise_reports(role, view_df, scopes_df, *agg_exprs).unpivot(
        ["role", "scope_value"], list(role.headline), "metric", "value"
    )


def all_headlines(profiles_df: DataFrame, scopes_df: DataFrame) -> DataFrame:
    """Union :func:`headlines` for all four roles. Scans ``profiles_df`` once per role."""
    headline_dfs = (
        headlines(role, view(role, profiles_df), scopes_df) for role in ROLES
    )
    return reduce(DataFrame.union, headline_dfs)


def _granted_columns(
    role: Role, df: DataFrame, has_scope_value: bool
) -> list[str] | None:
    try:
        return role.authorize(df, has_scope_value)
    except ScopeError:
        return None


def access_matrix(datasets: Mapping[str, DataFrame], scopes_df: DataFrame) -> DataFrame:
    """Evaluate access for every role, dataset and scope value, including unscoped requests."""
    decisions, scoped_dfs = [], []
    for role in ROLES:
        for name, df in datasets.items():
            allowed_cols = _granted_columns(role, df, True)
            decisions.append((role.name, True, name, allowed_cols))
            decisions.append(
                (role.name, False, name, _granted_columns(role, df, False))
            )
            if allowed_cols is not None:
                scope = role.scope() if role.scope_column else F.lit(MISSING_SCOPE)
                projected_df = df.select(allowed_cols)
                scoped_dfs.append(
                    projected_df.select(F.lit(role.name), F.lit(name), scope)
                )

    spark = scopes_df.sparkSession
    request_keys = ["role", "dataset", "scope_value"]
    unscoped_df = create_literal_df(
        spark,
        [(role.name, MISSING_SCOPE, False) for role in ROLES],
        "role string, scope_value string, has_value boolean",
    )
    decisions_df = create_literal_df(
        spark,
        decisions,
        "role string, has_value boolean, dataset string, visible array<string>",
    )
    counts_df = (
        reduce(DataFrame.union, scoped_dfs)
        .toDF(*request_keys)
        .groupBy(request_keys)
        .count()
    )
    return (
        unscoped_df.union(scopes_df.selectExpr("role", "scope_value", "true"))
        .join(decisions_df, ["role", "has_value"])
        .join(counts_df, request_keys, "left")
        .selectExpr(
            *request_keys,
            "visible is not null as granted",
            "if(visible is not null, coalesce(count, 0), null) as row_count",
            "array_join(visible, ',') as visible_columns",
        )
    )


def no_show_ranking(profiles_df: DataFrame) -> DataFrame:
    """Rank units within each division by no-show count, highest first."""
    units_df = profiles_df.select(
        "dept_l1",
        *UNIT_KEY,
        "headcount",
        "o1_no_show",
        "o2_unreported",
        "o4_booked_not_used",
    )
    return rank_within(units_df, "dept_l1", [F.desc("o1_no_show"), *UNIT_KEY])
