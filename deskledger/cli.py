"""Command-line interface. See ``python -m deskledger --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from deskledger.jobs.extract import DailyExtract, stored_labels
from deskledger.jobs.freshness import refresh_if_stale
from deskledger.jobs.increments import GROWING_SOURCES, apply_increment
from deskledger.jobs.load import load_convertible_sources
from deskledger.jobs.maintenance import TARGET_FILE_BYTES, maintain
from deskledger.jobs.refresh import STAGES, run_refresh
from deskledger.jobs.restate import merge_tap_batch, start_extract
from deskledger.jobs.warehouse import Warehouse
from deskledger.jobs.weekly import run_weekly
from deskledger.operators.conflicts import CONFLICT_MINUTES
from deskledger.operators.exits import EXIT_TIMEOUT_HOURS
from deskledger.operators.sessions import IDLE_MINUTES
from deskledger.plans.estate import Estate
from deskledger.quality.checks import CheckFailedError
from deskledger.queries.catalogue import QUERIES
from deskledger.runtime import build_session
from deskledger.settings import Settings
from deskledger.sources.readers import (
    MissingSourceError,
    Sources,
    is_delivered,
    read_source,
)
from deskledger.sources.store import Store
from deskledger.streaming.attendance import LiveNoShowWatchList, LiveUnitDemand
from deskledger.streaming.base import TableJob
from deskledger.streaming.bookings import LiveUnusedBookings
from deskledger.streaming.conflicts import LiveBadgeConflicts
from deskledger.streaming.doors import LiveFloorTraffic, LiveVisits
from deskledger.streaming.exits import LiveMissingExits
from deskledger.streaming.ingest import TapIngest
from deskledger.streaming.periods import LiveUsePeriods

logger = logging.getLogger(__name__)

STREAM_JOBS = {
    "ingest": TapIngest,
    "visits": LiveVisits,
    "floor-traffic": LiveFloorTraffic,
    "use-periods": LiveUsePeriods,
    "unit-demand": LiveUnitDemand,
    "unused-bookings": LiveUnusedBookings,
    "no-shows": LiveNoShowWatchList,
    "missing-exits": LiveMissingExits,
    "badge-conflicts": LiveBadgeConflicts,
}


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load, build, check, size, grade and report. Resumes a run that was stopped."""
    summary = run_refresh(
        spark, args.input, args.output, args.settings, args.stop_after
    )
    summary.show(vertical=True)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the raw tables, but keep the last good one where a value can't be converted."""
    report = load_convertible_sources(args.input, Store(spark, args.output))
    if cast_errors := report.filter("unconvertible_values > 0").collect():
        details = (
            f"{row.source}.{row.column_name} ({row.first_bad_value!r})"
            for row in cast_errors
        )
        raise SystemExit(f"deskledger: refused because of {', '.join(sorted(details))}")


def _run_weekly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Size, grade and report from the published warehouse, without loading or labelling."""
    settings = args.settings or Settings()
    settings = replace(settings, report_date=args.report_date or settings.report_date)
    for name, value in run_weekly(spark, args.output, settings, args.truth).items():
        print(f"{name}: {value}")


def _run_incremental_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the taps, leave requests and desk bookings in the input folder to the warehouse."""
    available_sources = [
        name for name in GROWING_SOURCES if is_delivered(spark, args.input, name)
    ]
    if not available_sources:
        raise MissingSourceError(
            f"{args.input} holds none of {', '.join(GROWING_SOURCES)}"
        )
    new_rows = {
        name: read_source(spark, args.input, name) for name in available_sources
    }
    was_applied = apply_increment(spark, args.output, new_rows, args.settings)
    print("applied" if was_applied else "skipped: these rows were added before")


def _run_maintenance(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the warehouse, expire its old states, and print the files that are no longer used."""
    result = maintain(spark, args.output, args.keep, args.file_mb << 20)
    logger.info(
        "compacted %s, expired states %s",
        result.compacted_tables,
        result.expired_states,
    )
    for name in result.unneeded_files:
        print(Store(spark, args.output).path(name))


def _run_freshness_check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check how fresh the published labels are, and refresh everything if they lag."""
    warehouse = Warehouse(Store(spark, args.output))
    freshness = refresh_if_stale(
        warehouse, args.as_of, lambda: _run_refresh(spark, args)
    )
    print(freshness or f"skipped: {args.output} holds no warehouse yet")


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the dates of the daily extract that are missing or out of date."""
    estate = Estate.open(spark, args.input, args.settings)
    extract = DailyExtract(Store(spark, args.output))
    written_dates = extract.backfill(stored_labels(estate.labelled_days), args.dates)
    print(f"dates written: {len(written_dates)}")


def _run_merge_taps(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the daily extract current with batches of taps. Batch 0 is the history so far."""
    store = Store(spark, args.output)
    sources = Sources.open(spark, args.input)
    taps = read_source(spark, args.delivery, "badge_taps")
    if args.batch == 0:
        start_extract(store, sources.replacing(badge_taps=taps), args.settings)
    else:
        restated = merge_tap_batch(store, sources, taps, args.batch, args.settings)
        restated.groupBy("change").count().show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job: continuously with --every, else until it has caught up."""
    store = Store(spark, Store(spark, args.output).path(f"live/{args.job}"))
    options_by_job = {
        "missing-exits": {"hours": args.hours},
        "badge-conflicts": {"minutes": args.minutes},
        "use-periods": {"gap_minutes": args.gap_minutes},
    }
    sources = Sources.open(spark, args.input)
    options = options_by_job.get(args.job, {})
    job = STREAM_JOBS[args.job](args.feed, store, sources, args.settings, **options)
    if args.compact and isinstance(job, TableJob):
        job.compact()
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()
        job.current().show(truncate=False)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows of a ready-made query, or write all of them as Parquet."""
    result = QUERIES[args.name](spark, args.input)
    if args.output:
        Store(spark, args.output).replace(args.name, result)
    else:
        result.show(truncate=False)


def _load_settings(path: str) -> Settings:
    try:
        return Settings.from_toml(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "deskledger", description="Attendance and desk capacity."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if handler not in (_run_weekly, _run_maintenance):
            subparser.add_argument(
                "--input", required=True, help="folder of the source extracts"
            )
        subparser.add_argument(
            "--output",
            required=handler is not _run_query,
            help="folder to publish into",
        )
        if handler not in (_run_query, _run_load, _run_maintenance):
            subparser.add_argument(
                "--settings", type=_load_settings, help="TOML file of settings"
            )
        return subparser

    add_command("refresh", _run_refresh).add_argument(
        "--stop-after", choices=STAGES, default=STAGES[-1]
    )
    add_command("load", _run_load)
    add_command("increment", _run_incremental_load)
    maintain_parser = add_command("maintain", _run_maintenance)
    maintain_parser.add_argument(
        "--keep", type=int, default=2, help="how many states stay readable"
    )
    maintain_parser.add_argument("--file-mb", type=int, default=TARGET_FILE_BYTES >> 20)
    weekly_parser = add_command("weekly", _run_weekly)
    weekly_parser.add_argument("--report-date", type=date.fromisoformat)
    weekly_parser.add_argument(
        "--truth", help="folder of the audits, if they were not loaded"
    )
    poll_parser = add_command("poll", _run_freshness_check)
    poll_parser.add_argument("--as-of", type=date.fromisoformat, default=date.today())
    poll_parser.set_defaults(stop_after=STAGES[-1])
    add_command("backfill", _run_backfill).add_argument(
        "--dates", type=date.fromisoformat, nargs="+"
    )
    merge_parser = add_command("merge-taps", _run_merge_taps)
    merge_parser.add_argument(
        "--delivery", required=True, help="folder with this batch's badge_taps"
    )
    merge_parser.add_argument(
        "--batch", required=True, type=int, help="a number no other batch has"
    )
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--feed", required=True, help="folder with a subfolder per streamed source"
    )
    stream_parser.add_argument(
        "--every", help='time between batches, such as "5 minutes"'
    )
    stream_parser.add_argument(
        "--hours", type=float, default=EXIT_TIMEOUT_HOURS, help="for missing-exits"
    )
    stream_parser.add_argument(
        "--minutes", type=float, default=CONFLICT_MINUTES, help="for conflicts"
    )
    stream_parser.add_argument(
        "--gap-minutes", type=float, default=IDLE_MINUTES, help="for use-periods"
    )
    stream_parser.add_argument(
        "--compact", action="store_true", help="first merge the stored batches"
    )
    add_command("query", _run_query).add_argument(
        "name", choices=QUERIES, metavar="NAME"
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:27}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("deskledger").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (MissingSourceError, CheckFailedError) as error:
        raise SystemExit(f"deskledger: {error}") from error
