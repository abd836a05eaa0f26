"""Collect, check, calibrate, archive and publish the readings of an air-quality sensor fleet."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from hazeline.config import DEFAULTS, read_settings
from hazeline.functions.times import to_utc
from hazeline.operators.colocation import pair_with_monitors
from hazeline.operators.payloads import PROCESSED, RAW
from hazeline.operators.spans import to_point_spans
from hazeline.plans.archive import archive_days, refresh_revised_days, restore
from hazeline.plans.ingest import IngestFailed, pull_repair_window
from hazeline.plans.refit import refit_curves
from hazeline.plans.run import RunInputs, run_once
from hazeline.queries.catalogue import discover_snapshot_queries
from hazeline.session import build_session
from hazeline.sources.curve_file import read_curves
from hazeline.sources.files import Location
from hazeline.sources.lease import WriterBusy
from hazeline.sources.registry import read_devices
from hazeline.sources.remote import UrlSource
from hazeline.sources.workspace import Workspace
from hazeline.streaming import alerts, fleet, hours, stores
from hazeline.streaming.inbox import Inbox, wall_clock

log = logging.getLogger(__name__)

AUTHORIZATION_VARIABLE = "HAZELINE_AUTHORIZATION"
STREAMS = {
    "readings": partial(stores.keep_ingesting, feed=PROCESSED),
    "wind": partial(stores.keep_ingesting, feed=RAW),
    "deliveries": stores.keep_merging,
    "archive": stores.keep_archiving,
    "first-copy-hours": hours.keep_first_copy_hours,
    "closed-hours": hours.log_closed_hours,
    "labelled-hours": hours.keep_labelled_hours,
    "history": hours.keep_calibrated_history,
    "latest": fleet.keep_latest_readings,
    "status": fleet.keep_sensor_status,
    "sessions": fleet.keep_reporting_sessions,
    "alerts": alerts.log_status_changes,
}


class UsageError(Exception):
    """Arguments that are valid one by one but don't fit together."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a run collected nothing or met another writer."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hazeline").setLevel(logging.INFO)
    try:
        args.command(args)
    except UsageError as error:
        parser.error(str(error))
    except (IngestFailed, WriterBusy) as error:
        log.error("%s", error)
        return 1
    return 0


def _run(args: argparse.Namespace) -> None:
    """Fetch the repair window, then merge, calibrate, archive and publish."""
    workspace = _build_workspace(args)
    as_of = args.as_of or wall_clock()
    settings = (
        replace(args.settings, repair_days=args.days) if args.days else args.settings
    )
    devices = read_devices(workspace.spark, args.devices)
    pull = partial(
        pull_repair_window, workspace, devices=devices, as_of=as_of, settings=settings
    )
    inputs = RunInputs(
        reading_pulls=partial(pull, PROCESSED, args.readings_url),
        wind_pulls=partial(pull, RAW, args.wind_url),
        curves=read_curves(workspace.spark, args.curves),
        devices=devices,
    )
    print(json.dumps(asdict(run_once(workspace, inputs, as_of, settings))))


def _archive(args: argparse.Namespace) -> None:
    """Archive the finished days that are due."""
    workspace = _build_workspace(args)
    today = (args.as_of or wall_clock()).date()
    store = workspace.readings
    archive = workspace.archive
    store.recover()
    spans = to_point_spans(store.read())
    options = {"include_today": args.include_today, "from_store": True}
    archive_days(archive, spans, store.read, today, args.settings, **options)
    if args.revisions:
        _show_date_report(refresh_revised_days(archive, store.read).filter("rewritten"))


def _restore(args: argparse.Namespace) -> None:
    """Insert the archived readings that the stores lack."""
    workspace = _build_workspace(args)
    as_of = args.as_of or wall_clock()
    restore(workspace.readings, workspace.archive, as_of)
    restore(workspace.wind, workspace.wind_archive, as_of)


def _audit(args: argparse.Namespace) -> None:
    """Read the whole archive and list each date as readable, unreadable or absent."""
    _show_date_report(_build_workspace(args).archive.audit())


def _refit(args: argparse.Namespace) -> None:
    """Fit a new coefficient file from a co-location study."""
    spark = build_session()
    sensors, monitors = map(spark.read.parquet, (args.sensor_hours, args.monitor_hours))
    devices = read_devices(spark, args.devices)
    pairs = pair_with_monitors(sensors, monitors, args.settings)
    curves = refit_curves(pairs, devices, args.output, args.settings)
    log.info("wrote %d curves to %s", curves.count(), args.output)


def _stream(args: argparse.Namespace) -> None:
    """Keep one table current from Parquet files as they land."""
    needs_calibration = args.job == "history"
    if needs_calibration and not (args.curves and args.devices):
        raise UsageError("the history job needs --curves and --devices")
    workspace = _build_workspace(args)
    job = STREAMS[args.job]
    spark = workspace.spark
    if needs_calibration:
        curves = read_curves(spark, args.curves)
        devices = read_devices(spark, args.devices)
        job = partial(job, curves=curves, devices=devices)
    checkpoint = workspace.root / "progress" / args.job
    inbox = Inbox(
        Location(spark, args.inbox), checkpoint, args.every, args.state_partitions
    )
    job(inbox, workspace, settings=args.settings).awaitTermination()


def _query(args: argparse.Namespace) -> None:
    """Run a query over a snapshot folder."""
    query = discover_snapshot_queries()[args.name]
    if args.as_of:
        if "as_of" not in inspect.signature(query).parameters:
            raise UsageError(f"{args.name} doesn't depend on --as-of")
        query = partial(query, as_of=args.as_of)
    result = query(build_session(), args.snapshot)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _list(_: argparse.Namespace) -> None:
    """List the queries and what each returns."""
    for name, query in discover_snapshot_queries().items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _build_workspace(args: argparse.Namespace) -> Workspace:
    return Workspace(build_session(), args.root, args.archive_dir, args.export_dir)


def _show_date_report(by_date: DataFrame) -> None:
    """Print a report that has one row per date."""
    for day in by_date.orderBy(by_date.columns[0]).toArrow().to_pylist():
        print(json.dumps(day, default=str))


def _explained(convert: Callable[[str], object]) -> Callable[[str], object]:
    """An argument type whose own error message reaches the user."""

    def checked(text: str) -> object:
        try:
            return convert(text)
        except (ValueError, TypeError, OSError) as error:
            raise argparse.ArgumentTypeError(error) from error

    return checked


@_explained
def _count(text: str) -> int:
    if int(text) < 1:
        raise ValueError("must be at least 1")
    return int(text)


@_explained
def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


@_explained
def _instant(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))


@_explained
def _source(template: str) -> UrlSource:
    secret = os.environ.get(AUTHORIZATION_VARIABLE)
    return UrlSource(template, {"Authorization": secret} if secret else {})


def _build_parser() -> argparse.ArgumentParser:
    folders, clock, rules = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    folders.add_argument("--root", required=True, help="the workspace folder")
    folders.add_argument("--archive-dir", help="default: ROOT/archive")
    folders.add_argument("--export-dir", help="default: ROOT/export")
    clock.add_argument(
        "--as-of", type=_instant, help="the ISO time to work at; UTC unless it says"
    )
    rules.add_argument(
        "--settings",
        type=_explained(read_settings),
        default=DEFAULTS,
        help="a TOML file",
    )

    parser = argparse.ArgumentParser(prog="hazeline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, *parents: argparse.ArgumentParser) -> Callable:
        name = action.__name__.lstrip("_")
        purpose = action.__doc__
        sub = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        sub.set_defaults(command=action)
        return sub.add_argument

    option = command(_run, folders, clock, rules)
    option("--devices", required=True, help="the registry, as CSV or Parquet")
    option("--curves", required=True, help="the coefficient file")
    option(
        "--readings-url",
        type=_source,
        required=True,
        help="processed feed: {sn} and {date}",
    )
    option("--wind-url", type=_source, required=True, help="raw feed: {sn} and {date}")
    option(
        "--days",
        type=_count,
        help="dates to fetch up to today; default: the repair window",
    )

    option = command(_archive, folders, clock, rules)
    option(
        "--include-today",
        action="store_true",
        help="also a day that is complete but not over",
    )
    option(
        "--revisions",
        action="store_true",
        help="also rewrite days whose values were revised",
    )

    command(_restore, folders, clock)
    command(_audit, folders)

    option = command(_refit, rules)
    option(
        "--sensor-hours", required=True, help="Parquet: hourly means beside a monitor"
    )
    option(
        "--monitor-hours", required=True, help="Parquet: the monitors' hourly values"
    )
    option("--devices", required=True, help="the registry, as CSV or Parquet")
    option("--output", required=True, help="a path that doesn't exist yet")

    option = command(_stream, folders, rules)
    option("job", choices=STREAMS)
    option("--inbox", required=True, help="the folder that files land in")
    option(
        "--every", type=_seconds, help="seconds between polls; default: drain and stop"
    )
    option("--state-partitions", type=_count, help="for the latest job")
    option("--devices", help="for the history job")
    option("--curves", help="for the history job")

    option = command(_query, clock)
    option(
        "name",
        choices=discover_snapshot_queries(),
        metavar="NAME",
        help="see the list command",
    )
    option("snapshot", help="a folder with one Parquet dataset per table")
    option(
        "--output",
        help="write Parquet to this new folder instead of showing the first rows",
    )

    command(_list)
    return parser
