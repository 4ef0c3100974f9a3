"""Detect schema drift in source data and conform it to the declared schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from deskledger.sources.schemas import TableSpec

_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)
# Source types that can be cast to each target type. Numbers are never cast to dates or
# timestamps, because their time unit is ambiguous.
_CONVERTIBLE_FROM = {
    "string": (AtomicType,),
    "bigint": (StringType, NumericType),
    "double": (StringType, NumericType),
    "boolean": (StringType, IntegralType),
    "date": (StringType, *_TEMPORAL_TYPES),
    "timestamp_ntz": (StringType, *_TEMPORAL_TYPES),
}
# Stricter than Spark's casts, which accept a bare year, truncate to a date and ignore UTC offsets.
_DATE_PATTERN = "^ *[+-]?[0-9]{4,}-[0-9]{1,2}-[0-9]{1,2}"
_LOSSLESS_CAST_PATTERNS = {
    "date": f"{_DATE_PATTERN}([ T][0:.]+)? *$",
    "timestamp_ntz": f"{_DATE_PATTERN}([ T][0-9:.]+( ?(Z|UTC|[+-]00(:?00)?))?)? *$",
}


def _cast_timestamp_sql(timestamp_sql: str, target_type: str) -> str:
    """Build SQL to cast a ``timestamp_ntz``. A cast to date is null unless the time is midnight."""
    cast_sql = f"cast({timestamp_sql} as {target_type})"
    if target_type == "date":
        return (
            f"if(cast({cast_sql} as timestamp_ntz) = {timestamp_sql}, {cast_sql}, null)"
        )
    return cast_sql


def _cast_column_sql(name: str, source_type: DataType, target_type: str) -> str:
    """Build SQL to cast a column to ``target_type``, with null for values that can't be cast."""
    if source_type.simpleString() == target_type:
        return name
    if isinstance(source_type, TimestampType) and target_type in (
        "date",
        "timestamp_ntz",
    ):
        timestamp_sql = (
            f"timestamp_ntz '1970-01-01' + unix_micros({name}) * interval 1 microsecond"
        )
        return _cast_timestamp_sql(f"({timestamp_sql})", target_type)
    if isinstance(source_type, TimestampNTZType) and target_type == "date":
        return _cast_timestamp_sql(name, target_type)
    if isinstance(source_type, StringType) and target_type in _LOSSLESS_CAST_PATTERNS:
        return f"if({name} rlike '{_LOSSLESS_CAST_PATTERNS[target_type]}', try_cast({name} as {target_type}), null)"
    if not isinstance(source_type, _CONVERTIBLE_FROM[target_type]):
        return f"cast(null as {target_type})"
    if target_type == "bigint" and isinstance(source_type, FractionalType):
        return f"if({name} = rint({name}), try_cast({name} as bigint), null)"
    if target_type == "bigint" and isinstance(source_type, StringType):
        # try_cast throws and catches an exception per failure, so skip obviously invalid values.
        return f"if({name} = '' or {name} rlike '[A-Za-z]', null, try_cast({name} as bigint))"
    return f"try_cast({name} as {target_type})"


def _build_cast_expressions(df: DataFrame, spec: TableSpec) -> dict[str, str]:
    return {
        field.name: _cast_column_sql(field.name, field.dataType, spec.types[field.name])
        for field in df.schema
        if field.name in spec.types
    }


def conform(df: DataFrame, spec: TableSpec, *extra_columns: Column) -> DataFrame:
    """Cast ``df`` to the declared schema and append ``extra_columns``.

    Missing columns and values that can't be cast become null.
    """
    cast_exprs = _build_cast_expressions(df, spec)
    declared_columns = (
        F.expr(cast_exprs.get(name, f"cast(null as {target_type})")).alias(name)
        for name, target_type in spec.types.items()
    )
    return df.select(*declared_columns, *extra_columns)


def conform_keeping_rejects(
    df: DataFrame, spec: TableSpec, *extra_columns: Column
) -> DataFrame:
    """Apply :func:`conform`, keeping values that fail to cast as text in the ``unconverted`` map."""
    empty_map = "cast(map() as map<string, string>)"
    reject_exprs = (
        f"if({name} is not null and {cast_sql} is null, map('{name}', string({name})), {empty_map})"
        for name, cast_sql in _build_cast_expressions(df, spec).items()
        if cast_sql != name
    )
    unconverted = F.expr(
        f"map_concat({', '.join([empty_map, *reject_exprs])}) as unconverted"
    )
    return conform(df, spec, unconverted, *extra_columns)


def column_drift(df: DataFrame, spec: TableSpec) -> tuple[list[str], list[str]]:
    """Return the missing and extra columns of ``df`` relative to the declared schema."""
    expected = set(spec.types)
    actual = set(df.columns)
    return sorted(expected - actual), sorted(actual - expected)


def check_schema(
    source_data: DataFrame | Sequence[DataFrame], spec: TableSpec
) -> DataFrame:
    """Return a one-row report of missing columns, extra columns and cast failures over all values.

    Given several DataFrames, a column is reported if it is missing or extra in any of them.
    """
    dfs = [source_data] if isinstance(source_data, DataFrame) else source_data
    drifts = [column_drift(df, spec) for df in dfs]
    missing, extra = (
        sorted({name for drift in drifts for name in drift[i]}) for i in (0, 1)
    )

    def count_cast_failures(df: DataFrame) -> DataFrame:
        cast_exprs = _build_cast_expressions(df, spec).items()
        count_exprs = (
            f"count({name}) - count({cast_sql})" for name, cast_sql in cast_exprs
        )
        return df.selectExpr(f"{' + '.join(count_exprs) or 'count(null)'} as failures")

    failure_counts = reduce(DataFrame.union, map(count_cast_failures, dfs))
    return failure_counts.selectExpr("sum(failures) as uncoercible_values").select(
        F.lit(",".join(missing)).alias("missing_columns"),
        F.lit(",".join(extra)).alias("extra_columns"),
        "uncoercible_values",
        F.expr(f"uncoercible_values = 0 and {not missing and not extra} as passed"),
    )
