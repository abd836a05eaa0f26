"""The scheduled pipeline, from ingesting pending pulls to publishing the dashboard.

Each step derives its pending work from stored state, so runs are idempotent and an interrupted
run can simply be restarted.
"""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from hazeline.config import DEFAULTS, Settings
from hazeline.functions.times import to_utc
from hazeline.operators.calibration import validate_curve_columns
from hazeline.operators.payloads import PROCESSED, RAW
from hazeline.operators.pulls import filter_to_repair_window
from hazeline.operators.spans import to_point_spans
from hazeline.plans.archive import archive_days, restore_if_missing
from hazeline.plans.hourly import refresh_hourly
from hazeline.plans.ingest import IngestReport, ingest_pulls
from hazeline.plans.ledger import record_run
from hazeline.plans.publish import publish_dashboard, publish_wind
from hazeline.plans.summary import count_stored_rows, summarise_history
from hazeline.session import run_in_parallel
from hazeline.sources.exports import FEED, HISTORY, LATEST, STATUS
from hazeline.sources.workspace import Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunInputs:
    """Loaders for each feed's pulls, plus the calibration curves and the device registry.

    Wind is fetched only after the readings pass the ingest health check.
    """

    reading_pulls: Callable[[], DataFrame]
    wind_pulls: Callable[[], DataFrame]
    curves: DataFrame
    devices: DataFrame


@dataclass(frozen=True)
class RunSummary:
    """Counts for the stores, the archive and the dashboard exports after a run.

    The two wind counts are None if the wind store couldn't be read or published.
    """

    store_rows: int
    wind_store_rows: int | None
    n_hours: int
    pm25_cal_hours: int
    o3_cal_hours: int
    days_written: int
    days_skipped: int
    latest_rows: int
    status_rows: int
    hourly_rows: int
    feed_rows: int
    wind_rows: int | None


def run_once(
    workspace: Workspace,
    inputs: RunInputs,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> RunSummary:
    """Ingest the last `settings.repair_days` dates, then calibrate, archive, publish and log.

    Raises `IngestFailed` before publishing anything if the reading pulls yielded only failures.
    Wind errors are non-fatal; the wind data already stored is still published.
    """
    start_time = time.monotonic()
    validate_curve_columns(inputs.curves.columns)
    ingest_report = collect_readings(workspace, inputs.reading_pulls(), as_of, settings)
    ingest_report.check()
    reading_counts, wind_counts = run_in_parallel(
        workspace.spark,
        lambda: _process_readings(workspace, inputs, to_utc(as_of), settings),
        lambda: _process_wind(workspace, inputs, to_utc(as_of), settings),
    )
    summary = RunSummary(**reading_counts, **wind_counts)
    record_run(workspace.ledger, as_of, ingest_report, summary.hourly_rows, start_time)
    return summary


def collect_readings(
    workspace: Workspace,
    pulls: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> IngestReport:
    """Restore the store from the archive if it is missing, then upsert the repair window."""
    recent_pulls = filter_to_repair_window(pulls, as_of, settings.repair_days)
    return ingest_pulls(workspace, PROCESSED, recent_pulls, as_of, settings)


def _process_readings(
    workspace: Workspace, inputs: RunInputs, now: datetime, settings: Settings
) -> dict[str, int]:
    version = refresh_hourly(
        workspace, inputs.curves, inputs.devices, settings
    ).calibration
    store = workspace.readings
    history = summarise_history(workspace)
    archive_report, manifest = run_in_parallel(
        workspace.spark,
        lambda: archive_days(
            workspace.archive,
            history.days,
            store.read,
            now.date(),
            settings,
            dates=store.dates(),
            from_store=True,
        ),
        lambda: publish_dashboard(
            workspace.exports,
            store.read_from,
            workspace.hourly,
            history,
            now,
            version,
            settings,
        ),
    )
    return {
        "store_rows": manifest["n_records"],
        **{
            name: history.hours[name]
            for name in ("n_hours", "pm25_cal_hours", "o3_cal_hours")
        },
        "days_written": len(archive_report.written),
        "days_skipped": archive_report.skipped,
        "latest_rows": manifest["rows"][LATEST.name],
        "status_rows": manifest["rows"][STATUS.name],
        "hourly_rows": manifest["rows"][HISTORY.name],
        "feed_rows": manifest["rows"][FEED.name],
    }


def _process_wind(
    workspace: Workspace, inputs: RunInputs, now: datetime, settings: Settings
) -> dict[str, int | None]:
    store = workspace.wind
    archive = workspace.wind_archive
    counts = dict.fromkeys(["wind_store_rows", "wind_rows"])
    with _log_and_suppress_errors("collecting wind"):
        restore_if_missing(store, archive, now)
        pulls = filter_to_repair_window(inputs.wind_pulls(), now, settings.repair_days)
        ingest_pulls(workspace, RAW, pulls, now, settings)
    if settings.archive_wind:
        with _log_and_suppress_errors("archiving wind"):
            spans = to_point_spans(store.read())
            today, dates = now.date(), store.dates()
            archive_days(
                archive,
                spans,
                store.read,
                today,
                settings,
                dates=dates,
                from_store=True,
            )
    with _log_and_suppress_errors("publishing wind"):
        recent_wind = store.read_from(now - settings.wind_window)
        counts["wind_rows"] = publish_wind(
            workspace.exports, recent_wind, now, settings
        )
        counts["wind_store_rows"] = count_stored_rows(store)
    return counts


@contextmanager
def _log_and_suppress_errors(step: str) -> Iterator[None]:
    """Log and suppress exceptions raised by a non-critical step."""
    try:
        yield
    except Exception:
        log.exception("%s failed; the run goes on", step)
