"""Load source extracts into raw tables. No load mode loses a source value."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from deskledger.functions.literals import create_literal_df
from deskledger.quality.checks import Check, record_checks
from deskledger.quality.schema import column_drift, conform_keeping_rejects
from deskledger.quality.values import is_invalid, union_findings
from deskledger.runtime import run_concurrently, materialize
from deskledger.sources.deliveries import read_raw_source
from deskledger.sources.landing import laid_out
from deskledger.sources.readers import Sources, expected_tables
from deskledger.sources.schemas import SOURCES, TRUTH, TableSpec
from deskledger.sources.store import Store, repartition_for_write

RAW_ZONE = "raw"
TRUTH_ZONE = "truth"
LOAD_REPORT = "audit/load_report"
UNCONVERTIBLE_LOG = "audit/unconvertible_values"
_REPORT = TableSpec(
    "source string, row_count bigint, partition_count bigint, invalid_rows bigint, "
    "repeated_keys bigint, passed boolean"
)


def _open(
    landing_dir: str, store: Store, names: Iterable[str]
) -> dict[str, list[DataFrame]]:
    spark, names = store.spark, list(names)
    zone_locations = [store.within(zone).location() for zone in (RAW_ZONE, TRUTH_ZONE)]
    if Store(spark, landing_dir).location() in zone_locations:
        raise ValueError(
            f"loading into {store.root} would overwrite the input in {landing_dir}"
        )
    source_dfs = run_concurrently(
        spark, lambda name: read_raw_source(spark, landing_dir, name), names
    )
    return dict(zip(names, source_dfs, strict=True))


def _conform_layouts(name: str, dfs: list[DataFrame]) -> DataFrame:
    spec = (SOURCES | TRUTH)[name]
    return reduce(DataFrame.union, (conform_keeping_rejects(df, spec) for df in dfs))


def _publish(store: Store, tables: Mapping[str, DataFrame]) -> None:
    def publish_table(name: str) -> None:
        zone = store.within(TRUTH_ZONE if name in TRUTH else RAW_ZONE)
        with laid_out(name, tables[name]) as layout:
            zone.publish(name, *layout)

    run_concurrently(store.spark, publish_table, tables)


def _compute_quality_metrics(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute a source's metrics in one pass. The only keyless source is partitioned by date."""
    group_counts = df.groupBy(*(spec.key or ["local_date"])).agg(
        F.count("*").alias("size"),
        F.count_if(is_invalid(spec) | (F.size("unconverted") > 0)).alias("invalid"),
        F.sum(F.size("unconverted")).alias("unconvertible"),
    )
    return group_counts.selectExpr(
        "coalesce(sum(size), 0) as row_count",
        "1L as partition_count" if spec.key else "count(*) as partition_count",
        "coalesce(sum(invalid), 0) as invalid_rows",
        "coalesce(sum(unconvertible), 0) as unconvertible_values",
        "count_if(size > 1) as repeated_keys" if spec.key else "0L as repeated_keys",
    ).selectExpr("*", "invalid_rows = 0 and repeated_keys = 0 as passed")


def _validate(tables: Mapping[str, DataFrame]) -> list[Row]:
    metrics = {
        name: _compute_quality_metrics(tables[name], spec)
        for name, spec in SOURCES.items()
    }
    return union_findings(metrics, "source").collect()


def _build_checks(
    report: list[Row], source_dfs: Mapping[str, list], blocking: bool
) -> list[Check]:
    checks = []
    for row in report:
        schema_drifts = [
            column_drift(df, SOURCES[row.source]) for df in source_dfs[row.source]
        ]
        violations = {
            "missing_columns": len(
                {name for missing, _ in schema_drifts for name in missing}
            ),
            "extra_columns": len(
                {name for _, extra in schema_drifts for name in extra}
            ),
            "unconvertible_values": row.unconvertible_values,
            "invalid_rows": row.invalid_rows,
            "repeated_keys": row.repeated_keys,
        }
        checks += [
            Check.none_found(name, row.source, n, blocking)
            for name, n in violations.items()
        ]
    return checks


def read_raw_table(store: Store, name: str) -> DataFrame:
    """Read a raw table with its ``unconverted`` column, or an empty DataFrame if never loaded."""
    schema = f"{SOURCES[name].ddl}, unconverted map<string, string>"
    return store.within(RAW_ZONE).read_or_empty(name, schema).drop("dt")


def load_sources(landing_dir: str, store: Store, strict: bool = False) -> DataFrame:
    """Overwrite the raw tables with the extracts in ``landing_dir`` and report on each source.

    Every row is validated. By default, invalid rows are still loaded: a value that can't be cast
    to its declared type marks the row invalid and is kept as a string in ``unconverted``. With
    ``strict``, any violation fails the job before any table is overwritten. Ground truth tables
    are optional and are written to a separate zone that labelling and sizing code never reads.
    """
    source_dfs = _open(landing_dir, store, expected_tables(store.spark, landing_dir))
    tables = {name: _conform_layouts(name, source_dfs[name]) for name in source_dfs}
    if strict:
        record_checks(
            store,
            _build_checks(_validate(tables), source_dfs, blocking=True),
            enforce=True,
        )

    _publish(store, tables)
    report = _validate({name: read_raw_table(store, name) for name in SOURCES})
    if not strict:
        record_checks(store, _build_checks(report, source_dfs, blocking=False))
    rows = [[row[name] for name in _REPORT.types] for row in report]
    store.publish(LOAD_REPORT, create_literal_df(store.spark, rows, _REPORT.ddl))
    return read_load_report(store)


def _record_unconvertible(
    store: Store, tables: Mapping[str, DataFrame], enforce: bool
) -> tuple[DataFrame, set[str]]:
    """Log the raw values that failed to cast. Return the new log rows and the affected sources."""
    values = {
        name: df.selectExpr("explode(unconverted) as (column_name, value)")
        for name, df in tables.items()
    }
    cast_errors = materialize(
        union_findings(values, "source")
        .groupBy("source", "column_name", "value")
        .count()
    )
    store.append(
        UNCONVERTIBLE_LOG, cast_errors.withColumn("checked_at", F.current_timestamp())
    )
    counts = dict(cast_errors.groupBy("source").sum("count").collect())
    checks = [
        Check.none_found("unconvertible_values", name, counts.get(name, 0), True)
        for name in tables
    ]
    record_checks(store, checks, enforce)
    return cast_errors, set(counts)


def load_convertible_sources(landing_dir: str, store: Store) -> DataFrame:
    """Load the ten sources, rejecting an entire source if any of its values fails to cast.

    A rejected source keeps its previous raw table; the others load even if they fail validation.
    Returns one row per source and column, with its cast errors and current row and null counts.
    """
    source_dfs = _open(landing_dir, store, SOURCES)
    tables = {name: _conform_layouts(name, source_dfs[name]) for name in source_dfs}
    cast_errors, rejected_sources = _record_unconvertible(store, tables, enforce=False)
    _publish(
        store, {name: df for name, df in tables.items() if name not in rejected_sources}
    )

    def profile_raw_table(name: str) -> DataFrame:
        columns = SOURCES[name].types
        null_counts_sql = ", ".join(
            f"'{column}', count_if({column} is null)" for column in columns
        )
        counts = read_raw_table(store, name).selectExpr(
            "count(*) as stored_rows", f"map({null_counts_sql}) as n"
        )
        return counts.selectExpr(
            f"{name in rejected_sources} as is_refused",
            "stored_rows",
            "explode(n) as (column_name, stored_nulls)",
        )

    error_summary = cast_errors.groupBy("source", "column_name").agg(
        F.sum("count").alias("unconvertible_values"),
        F.min("value").alias("first_bad_value"),
    )
    table_stats = union_findings(
        {name: profile_raw_table(name) for name in SOURCES}, "source"
    )
    return error_summary.join(table_stats, ["source", "column_name"], "right").fillna(0)


def load_tap_feed(landing_dir: str, store: Store) -> DataFrame:
    """Load a tap feed whose files have different schemas, and return the raw table as read back.

    Each row includes ``dt`` (its source partition date, falling back to ``local_date``) and
    ``delivered_types`` (the column types of its source file). Any cast error fails the load.
    """
    name, spec = "badge_taps", SOURCES["badge_taps"]
    partition_date = F.regexp_extract(
        "_metadata.file_path", r"/dt=(\d{4}-\d\d-\d\d)/[^/]*$", 1
    )

    def conform_with_metadata(df: DataFrame) -> DataFrame:
        types = F.create_map(*(F.lit(item) for field in df.dtypes for item in field))
        metadata_cols = partition_date.try_cast("date").alias("dt"), types.alias(
            "delivered_types"
        )
        return conform_keeping_rejects(df, spec, *metadata_cols)

    taps = reduce(
        DataFrame.union,
        map(conform_with_metadata, _open(landing_dir, store, [name])[name]),
    )
    _record_unconvertible(store, {name: taps}, enforce=True)
    raw_zone = store.within(RAW_ZONE)
    dated_taps = taps.withColumn("dt", F.coalesce("dt", "local_date"))
    raw_zone.publish(name, repartition_for_write(dated_taps, "dt"), ["dt"])
    return raw_zone.read(
        name, f"{spec.ddl}, delivered_types map<string, string>, dt date"
    )


def read_load_report(store: Store) -> DataFrame:
    return store.read(LOAD_REPORT, _REPORT.ddl)


def read_raw_sources(store: Store) -> Sources:
    return Sources.open(store.spark, store.path(RAW_ZONE))
