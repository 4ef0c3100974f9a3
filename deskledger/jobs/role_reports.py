"""Weekly reports, stored as one isolated dataset per role, report date and scope value."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskledger.functions.numbers import sum_or_zero
from deskledger.operators import roles
from deskledger.operators.roles import Role
from deskledger.runtime import run_concurrently, materialize
from deskledger.sources.store import Store, repartition_for_write

_HEADLINE_SCHEMA = (
    "scope_value string, metric string, value double, role string, scope string"
)


def _folder_name(scope_value: Column) -> Column:
    """Build a short ASCII name that stays unique on case- or accent-insensitive file systems."""
    slug = F.substring(
        F.lower(F.regexp_replace(scope_value, "[^A-Za-z0-9]+", "-")), 1, 40
    )
    return F.concat(slug, F.lit("_"), F.substring(F.sha2(scope_value, 256), 1, 16))


def _cluster_by_scope(df: DataFrame, scope_value: Column) -> DataFrame:
    return repartition_for_write(
        df.withColumn("scope", _folder_name(scope_value)), "scope"
    )


def _read_part(folder: Store, part: str, role: Role) -> DataFrame:
    return folder.read(f"{part}/role={role.name}", f"{role.ddl}, scope string")


def _write_role(
    folder: Store, profiles: DataFrame, scopes: DataFrame, preview_rows: int, role: Role
) -> None:
    def write_part(part: str, df: DataFrame, sort_cols: list[Column | str]) -> None:
        sorted_df = df.sortWithinPartitions("scope", *sort_cols)
        folder.replace(f"{part}/role={role.name}", sorted_df, ["scope"])

    view_df = roles.view(role, profiles)
    role_scopes_df = roles.report_scopes(role, scopes)
    report_df = view_df.join(
        role_scopes_df, role.scope() == F.col("scope_value"), "semi"
    )
    write_part("rows", _cluster_by_scope(report_df, role.scope()), role.order())

    # Spark applies the preview row limit within each task before the shuffle.
    row_number = F.row_number().over(Window.partitionBy("scope").orderBy(role.order()))
    ranked_df = _read_part(folder, "rows", role).withColumn("position", row_number)
    previews_df = ranked_df.filter(F.col("position") <= preview_rows).drop("position")
    write_part("previews", previews_df, role.order())

    partitions_df = role_scopes_df.select(
        _folder_name(F.col("scope_value")).alias("scope")
    )
    empty_scopes = partitions_df.subtract(
        _read_part(folder, "rows", role).select("scope")
    )
    empty_scopes = [row.scope for row in empty_scopes.collect()]
    for part in ("rows", "previews"):
        folder.add_empty_partitions(
            f"{part}/role={role.name}", view_df, "scope", empty_scopes
        )

    headlines_df = roles.headlines(role, view_df, scopes).drop("role")
    write_part(
        "headlines", _cluster_by_scope(headlines_df, F.col("scope_value")), ["metric"]
    )


class RoleReports:
    """Reports for one date, partitioned so that each recipient's data can be shared separately:

    ``reports/report_date=D/version=N/{rows,previews,headlines}/role=R/scope=S``
    """

    def __init__(self, store: Store, report_date: date | None) -> None:
        self.store = store
        self.report_date = report_date
        self._folder = f"reports/report_date={report_date or 'undated'}"

    def publish(
        self, profiles: DataFrame, scopes: DataFrame, preview_rows: int = 60
    ) -> None:
        """Atomically replace this date's reports.

        Rows whose scope is not in ``scopes`` are dropped. Scopes without rows get empty files.
        """
        profiles = materialize(profiles)
        scopes = materialize(scopes)
        with self.store.new_version(self._folder) as folder:
            run_concurrently(
                self.store.spark,
                partial(
                    _write_role,
                    self.store.within(folder),
                    profiles,
                    scopes,
                    preview_rows,
                ),
                roles.ROLES,
            )

    def published(self) -> Store:
        """Return the store for the current version of this date's reports."""
        return self.store.within(self.store.current(self._folder))

    def _stored(self, part: str, role: Role) -> DataFrame:
        return _read_part(self.published(), part, role)

    def _served(self, part: str, role: Role, scope_value: str | None) -> DataFrame:
        df = self._stored(part, role)
        if role.scope_column and scope_value is not None:
            df = df.filter(F.col("scope") == _folder_name(F.lit(scope_value)))
        return role.serve(df, scope_value)

    def _headlines(self) -> DataFrame:
        return self.published().read("headlines", _HEADLINE_SCHEMA)

    def read(self, role: Role, scope_value: str | None = None) -> DataFrame:
        """Read the report for a role and scope, scanning only its partition."""
        return self._served("rows", role, scope_value)

    def preview(self, role: Role, scope_value: str | None = None) -> DataFrame:
        """Return the first rows of the report for a role and scope."""
        return self._served("previews", role, scope_value)

    def headlines(self, role: Role, scope_value: str = roles.WHOLE_ESTATE) -> DataFrame:
        in_scope = (F.col("role") == role.name) & (
            F.col("scope") == _folder_name(F.lit(scope_value))
        )
        return self._headlines().filter(in_scope).select("metric", "value")

    def index(self) -> DataFrame:
        """Return one summary row per published report, computed from its files."""
        published_df = self._headlines().select("role", "scope_value")
        agg_exprs = (
            F.lit(self.report_date).cast("date").alias("report_date"),
            roles.row_count().alias("row_count"),
            sum_or_zero("recoverable_workstations").alias("recoverable_workstations"),
        )
        summary_dfs = (
            roles.summarise_reports(
                role, self._stored("rows", role), published_df, *agg_exprs
            )
            for role in roles.ROLES
        )
        return reduce(DataFrame.union, summary_dfs)
