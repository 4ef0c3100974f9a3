"""Gap-based sessionization, used to find the periods in which a floor is in use.

``session_window`` sorts all events for a key in one task, and a busy floor's session may never end.
To keep its input small, events are pre-aggregated map-side to the first and last of each time
bucket (``tick``). A tick is no longer than the gap, so its events always share a session. Sessions
are then built within chunks of ticks and merged across chunks using one summary row per chunk.

Joining sessions back to their events takes several shuffles and is only needed for skewed floors.
Other floors' taps are shuffled once, by chunk, and only periods at chunk boundaries are reshuffled.

For incremental processing, periods are also available as runs: sessions limited to one UTC day.
Runs can be merged in any order without rereading the underlying taps.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskledger.functions.dates import MICROSECOND, micros_between, time_slot
from deskledger.functions.numbers import ratio, sum_or_zero
from deskledger.operators.joins import lookup, estimate_row_bytes
from deskledger.runtime import core_count, materialize, scans_split, sort_task_count
from deskledger.sources.schemas import FLOOR_KEY

IDLE_MINUTES = 60
TICKS_PER_CHUNK = 256
# Skew threshold: a chunk with more taps than this is too large for a single task.
CROWDED_CHUNK_TAPS = 200_000
FLOOR_DAY_KEYS = [*FLOOR_KEY, "day"]
RUN_SCHEMA = (
    "workplace_code string, floor bigint, start_ts_utc timestamp_ntz, end_ts_utc timestamp_ntz, "
    "start_ts_local timestamp_ntz, taps bigint"
)

_MICROS_PER_MINUTE = 60_000_000


def validate_gap(gap: timedelta) -> timedelta:
    if gap <= timedelta(0):
        raise ValueError(f"the gap between sessions must be positive, not {gap}")
    return gap


def _session_struct(start: str, previous_end: str) -> Column:
    return F.struct(
        F.col(start).alias("session_start"), F.col(previous_end).alias("previous_end")
    )


def _pieces(
    bucketed_events: DataFrame, keys: Sequence[str], time: str, gap: timedelta
) -> DataFrame:
    """Build partial sessions per chunk. The first in each chunk has a null ``previous_end``."""
    tick_bounds = bucketed_events.groupBy(*keys, "tick").agg(
        F.array(F.min(time), F.max(time)).alias("ends")
    )
    chunk = F.floor(F.col("tick") / TICKS_PER_CHUNK).alias("chunk")
    chunk_window = Window.partitionBy(*keys, "chunk").orderBy("start")
    return (
        tick_bounds.select(*keys, "tick", chunk, F.explode("ends").alias("instant"))
        .groupBy(
            *keys,
            "chunk",
            F.session_window("instant", f"{gap // MICROSECOND} microseconds"),
        )
        .agg(
            F.min("instant").alias("start"),
            F.max("instant").alias("end"),
            F.sequence(F.min("tick"), F.max("tick")).alias("ticks"),
        )
        .drop("session_window")
        .withColumn("previous_end", F.lag("end").over(chunk_window))
    )


def _first_session_per_chunk(
    partial_sessions: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Return the first session of each chunk, which may have started in any earlier chunk."""
    key_window = Window.partitionBy(*keys).orderBy("chunk")
    is_continuation = F.col("start") <= F.col("end_before") + F.lit(gap)
    last_session = F.when(F.isnull("last.previous_end"), F.col("begun")).otherwise(
        _session_struct("last.start", "last.previous_end")
    )
    previous_session = F.last(last_session, True).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.groupBy(*keys, "chunk")
        .agg(
            F.min("start").alias("start"),
            F.expr("max(struct(start, previous_end, end)) as last"),
        )
        .withColumn("end_before", F.lag("last.end").over(key_window))
        .withColumn(
            "begun",
            F.when(
                ~is_continuation.eqNullSafe(True),
                _session_struct("start", "end_before"),
            ),
        )
        .select(*keys, "chunk", F.coalesce("begun", previous_session).alias("opening"))
    )


def _assign_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Label each partial session with the full ``session`` it belongs to."""
    inherited_session = F.when(F.isnull("previous_end"), F.col("opening"))
    joined = partial_sessions.join(
        _first_session_per_chunk(partial_sessions, keys, gap), [*keys, "chunk"]
    )
    return joined.withColumn(
        "session", inherited_session.otherwise(_session_struct("start", "previous_end"))
    )


def with_sessions(
    events: DataFrame, keys: Sequence[str], time: str, gap: timedelta
) -> DataFrame:
    """Add ``session_start`` and ``previous_end``, the end of the key's previous session, if any.

    A session ends when more than ``gap`` passes without an event. ``time`` names a timestamp column
    without a time zone. Events with a null key or time are dropped. The input is scanned twice.
    """
    bucketed_events = events.withColumn("tick", time_slot(time, validate_gap(gap)))
    partial_sessions = materialize(_pieces(bucketed_events, keys, time, gap))
    (lookup_bytes,) = partial_sessions.agg(
        sum_or_zero(F.size("ticks").cast("long") * (estimate_row_bytes(*keys) + 24))
    ).first()
    sessions = _assign_sessions(partial_sessions, keys, gap)
    sessions = sessions.select(*keys, F.explode("ticks").alias("tick"), "session.*")
    return lookup(
        bucketed_events, sessions, [*keys, "tick"], table_bytes=lookup_bytes
    ).drop("tick")


def _with_idle_minutes(periods: DataFrame) -> DataFrame:
    idle_minutes = micros_between("previous_end", "start_ts_utc") / _MICROS_PER_MINUTE
    return periods.withColumn("idle_minutes", idle_minutes).drop("previous_end")


def _sessionize_skewed_floors(taps: DataFrame, gap: timedelta) -> DataFrame:
    """Compute usage periods for floors whose chunks may be too large for a single task."""
    return (
        with_sessions(taps, FLOOR_KEY, "tap_ts_utc", gap)
        .groupBy(
            *FLOOR_KEY, F.col("session_start").alias("start_ts_utc"), "previous_end"
        )
        .agg(
            F.max("tap_ts_utc").alias("end_ts_utc"),
            F.expr(
                "min(if(tap_ts_utc = session_start, tap_ts_local, null)) as start_ts_local"
            ),
            F.count("*").alias("taps"),
            F.count_distinct("emp_id").alias("badges"),
        )
    )


def _chunk_runs(
    chunked_taps: DataFrame, gap: timedelta, num_partitions: int
) -> DataFrame:
    """Sessionize taps per chunk. The first and last runs are ``at_edge`` and keep ``emp_ids``."""
    # The UTC offset compresses far better than a second timestamp.
    utc_offset = micros_between("tap_ts_utc", "tap_ts_local").alias("offset")
    keys = [*FLOOR_KEY, "chunk"]
    tap_ts = F.col("tap_ts_utc")
    # The hashes do not affect grouping. They let the sorts compare integers instead of strings.
    chunk_window = Window.partitionBy("chunk_hash", *keys).orderBy(tap_ts)
    cumulative_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_start = F.when(
        F.isnull("before") | (tap_ts > F.col("before") + F.lit(gap)), tap_ts
    )
    return (
        chunked_taps.select(*keys, utc_offset, tap_ts, "emp_id")
        .repartition(num_partitions, *keys)
        .withColumn("chunk_hash", F.xxhash64(*keys))
        .withColumns(
            {
                "before": F.lag(tap_ts).over(chunk_window),
                "after": F.lead(tap_ts).over(chunk_window),
            }
        )
        .withColumn("start_ts_utc", F.max(run_start).over(cumulative_window))
        .groupBy(
            F.xxhash64(*FLOOR_KEY, "start_ts_utc").alias("run_hash"),
            *keys,
            "start_ts_utc",
        )
        .agg(
            F.expr("min(if(before < start_ts_utc, before, null)) as previous_end"),
            F.max(tap_ts).alias("end_ts_utc"),
            F.expr("min(if(tap_ts_utc = start_ts_utc, offset, null)) as offset"),
            F.count("*").alias("taps"),
            F.collect_set("emp_id").alias("emp_ids"),
            F.expr("bool_or(before is null or after is null) as at_edge"),
        )
        .withColumns(
            {
                "start_ts_local": F.col("start_ts_utc")
                + F.col("offset") * F.lit(MICROSECOND),
                "badges": F.expr("bigint(size(emp_ids))"),
                "emp_ids": F.expr("if(at_edge, emp_ids, null)"),
            }
        )
        .drop("run_hash", "offset")
    )


def _sessionize_chunks(
    chunked_taps: DataFrame, gap: timedelta, tap_count: int
) -> DataFrame:
    """Compute usage periods for floors whose chunks each fit in a single task."""
    spark = chunked_taps.sparkSession
    num_partitions = max(sort_task_count(tap_count), core_count(spark))
    with scans_split(spark, num_partitions // 4):
        runs = materialize(_chunk_runs(chunked_taps, gap, num_partitions))
    boundary_runs = runs.filter("at_edge").selectExpr(
        "*", "start_ts_utc as start", "end_ts_utc as end"
    )
    session_keys = (
        F.col("session.session_start").alias("start_ts_utc"),
        "session.previous_end",
    )
    merged_periods = (
        _assign_sessions(boundary_runs, FLOOR_KEY, gap)
        .select("*", F.posexplode_outer("emp_ids").alias("position", "emp_id"))
        .groupBy(*FLOOR_KEY, *session_keys)
        .agg(
            F.max("end").alias("end_ts_utc"),
            F.min_by("start_ts_local", "start").alias("start_ts_local"),
            F.expr("sum(if(position > 0, 0, taps)) as taps"),
            F.count_distinct("emp_id").alias("badges"),
        )
    )
    return merged_periods.union(
        runs.filter("not at_edge").select(merged_periods.columns)
    )


def floor_use_periods(
    local_taps: DataFrame, gap_minutes: float = IDLE_MINUTES
) -> DataFrame:
    """Sessionize each floor's taps by ``gap_minutes`` and add the idle time before each period."""
    gap = validate_gap(timedelta(minutes=gap_minutes))
    chunk = F.floor(time_slot("tap_ts_utc", gap) / TICKS_PER_CHUNK).alias("chunk")
    taps = local_taps.select(*FLOOR_KEY, "emp_id", "tap_ts_utc", "tap_ts_local", chunk)
    taps = taps.dropna(subset=[*FLOOR_KEY, "tap_ts_utc"])
    floor_counts = taps.groupBy(*FLOOR_KEY, "chunk").count().groupBy(FLOOR_KEY)
    floor_counts = materialize(
        floor_counts.agg(F.sum("count").alias("taps"), F.max("count").alias("most"))
    )
    is_skewed = F.col("most") > CROWDED_CHUNK_TAPS
    tap_count, has_skew = floor_counts.agg(
        sum_or_zero("taps"), F.bool_or(is_skewed)
    ).first()
    if not has_skew:
        return _with_idle_minutes(_sessionize_chunks(taps, gap, tap_count))
    skewed_floors = F.broadcast(floor_counts.filter(is_skewed).select(FLOOR_KEY))
    regular_taps, skewed_taps = (
        taps.join(skewed_floors, FLOOR_KEY, how) for how in ("left_anti", "left_semi")
    )
    periods = _sessionize_chunks(regular_taps, gap, tap_count)
    return _with_idle_minutes(
        periods.unionByName(_sessionize_skewed_floors(skewed_taps.drop("chunk"), gap))
    )


def with_day(runs: DataFrame) -> DataFrame:
    return runs.withColumn("day", F.col("start_ts_utc").cast("date"))


def _merge_runs(runs: DataFrame, *keys: Column | str) -> DataFrame:
    return runs.groupBy(*FLOOR_KEY, *keys).agg(
        F.min("start_ts_utc").alias("start_ts_utc"),
        F.max("end_ts_utc").alias("end_ts_utc"),
        F.min_by("start_ts_local", "start_ts_utc").alias("start_ts_local"),
        F.sum("taps").alias("taps"),
    )


def preaggregate_runs(local_taps: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate taps map-side to one ``RUN_SCHEMA`` row per floor, day and tick."""
    bound_exprs = "tap_ts_utc as start_ts_utc", "tap_ts_utc as end_ts_utc"
    single_tap_runs = local_taps.selectExpr(
        *FLOOR_KEY, *bound_exprs, "tap_ts_local as start_ts_local", "1 as taps"
    )
    tick = time_slot("start_ts_utc", gap).alias("tick")
    return _merge_runs(with_day(single_tap_runs), "day", tick).drop("day", "tick")


def daily_runs(runs: DataFrame, gap: timedelta) -> DataFrame:
    """Merge runs that overlap or are at most ``gap`` apart, per floor and day."""
    day_window = Window.partitionBy(FLOOR_DAY_KEYS).orderBy("start_ts_utc")
    max_previous_end = F.max("end_ts_utc").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_runs = (
        with_day(runs)
        .withColumn(
            "follows_pause", F.col("start_ts_utc") > max_previous_end + F.lit(gap)
        )
        .withColumn("number", F.count_if("follows_pause").over(day_window))
    )
    return _merge_runs(numbered_runs, "day", "number").drop("day", "number")


def merge_runs_into_periods(runs: DataFrame, gap: timedelta) -> DataFrame:
    """Merge :func:`daily_runs` across days into :func:`floor_use_periods` rows without ``badges``."""
    previous_end = F.lag("end_ts_utc").over(
        Window.partitionBy(FLOOR_DAY_KEYS).orderBy("start_ts_utc")
    )
    partial_sessions = (
        with_day(runs)
        .withColumn("previous_end", previous_end)
        .selectExpr("*", "day as chunk", "start_ts_utc as start", "end_ts_utc as end")
    )
    periods = _merge_runs(_assign_sessions(partial_sessions, FLOOR_KEY, gap), "session")
    return _with_idle_minutes(periods.select("*", "session.previous_end")).drop(
        "session"
    )


def floor_idle_time(periods: DataFrame, floors: DataFrame) -> DataFrame:
    """Summarise idle time between the first and last tap for every registered floor."""
    in_use_micros = F.sum(micros_between("start_ts_utc", "end_ts_utc"))
    observed_micros = micros_between(F.min("start_ts_utc"), F.max("end_ts_utc"))
    floor_stats = periods.groupBy(FLOOR_KEY).agg(
        F.count("*").alias("periods"),
        (in_use_micros / (60 * _MICROS_PER_MINUTE)).alias("hours_in_use"),
        ratio(observed_micros - in_use_micros, observed_micros).alias("idle_share"),
        (F.max("idle_minutes") / 60).alias("longest_idle_hours"),
        F.max("badges").alias("most_badges"),
    )
    all_floors = floors.select(*FLOOR_KEY, "delivered_workstations").join(
        floor_stats, FLOOR_KEY, "left"
    )
    return all_floors.fillna(0, ["periods", "hours_in_use", "most_badges"])
