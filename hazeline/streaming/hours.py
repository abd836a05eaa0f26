"""Streams that keep sensor-hours current."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from hazeline.config import DEFAULTS, Settings
from hazeline.functions.times import HOUR, timestamp_literal, to_utc
from hazeline.operators.extracts import hourly_history
from hazeline.operators.hourly import hourly_rollup, label_hours
from hazeline.operators.merge import get_first_versions
from hazeline.operators.payloads import clean_records
from hazeline.plans.archive import restore_if_missing
from hazeline.plans.hourly import refresh_hourly, repair_hours
from hazeline.plans.ingest import DELIVERY_ORDER, get_distinct_dates, ingest_deliveries
from hazeline.schemas import DELIVERIES
from hazeline.sources.exports import HISTORY
from hazeline.sources.tables import Transform
from hazeline.sources.workspace import Workspace
from hazeline.streaming.inbox import (
    Clock,
    Inbox,
    update_latest_delivery_time,
    wall_clock,
)


def keep_first_copy_hours(
    inbox: Inbox,
    workspace: Workspace,
    clock: Clock = wall_clock,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Aggregate an append-only feed by hour, keeping the first on-time delivery of each reading.

    Lateness is measured per delivery rather than by a watermark, so a sensor with a fast clock
    can't make other sensors' readings late. Accepted readings are only ever appended to the store.
    """

    def process_batch(deliveries_df: DataFrame) -> None:
        _aggregate_deduplicated_deliveries(workspace, deliveries_df, clock, settings)

    return inbox.start(inbox.read(DELIVERIES), process_batch)


def log_closed_hours(
    inbox: Inbox,
    workspace: Workspace,
    clock: Clock = wall_clock,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Aggregate like `keep_first_copy_hours` and append final hours to `workspace.closed_hours`.

    Use this for consumers that can't handle updates. An hour is final once the latest delivery time
    has passed its end by the repair window. Finalization ignores event time, so a sensor with a
    fast clock neither loses its readings nor closes an hour early.
    """
    closed_table = workspace.closed_hours
    finalization_delay = timedelta(days=settings.repair_days) + HOUR
    progress_file = closed_table.notes / "progress.json"

    def process_batch(deliveries_df: DataFrame) -> None:
        affected_dates = _aggregate_deduplicated_deliveries(
            workspace, deliveries_df, clock, settings
        )
        if latest_delivery_time := update_latest_delivery_time(
            closed_table.notes / "calendar.json", deliveries_df
        ):
            cutoff = latest_delivery_time - finalization_delay
            first_open_date = date.fromisoformat(
                progress_file.read_json().get("open_from", str(date.min))
            )
            pending_dates = {
                day for day in workspace.hourly.dates() if day >= first_open_date
            }.union(affected_dates)
            dates_to_finalize = {day for day in pending_dates if day <= cutoff.date()}
            finalized_df = workspace.hourly.read(dates_to_finalize).filter(
                col("hour_utc") <= timestamp_literal(cutoff)
            )
            closed_table.insert_absent(dates_to_finalize, finalized_df)
            progress_file.write_json({"open_from": str(cutoff.date())})

    return inbox.start(inbox.read(DELIVERIES), process_batch)


def keep_labelled_hours(
    inbox: Inbox,
    workspace: Workspace,
    clock: Clock = wall_clock,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Upsert late and revised readings, and relabel every affected sensor-day."""

    def process_batch(deliveries_df: DataFrame) -> None:
        dates = ingest_deliveries(workspace, deliveries_df, clock(), settings)
        _update_hours(
            workspace, deliveries_df, dates, partial(label_hours, settings=settings)
        )

    return inbox.start(inbox.read(DELIVERIES), process_batch)


def keep_calibrated_history(
    inbox: Inbox,
    workspace: Workspace,
    curves: DataFrame,
    devices: DataFrame,
    clock: Clock = wall_clock,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Maintain labelled, calibrated hourly aggregates and publish the history after every batch."""

    def process_batch(deliveries_df: DataFrame) -> None:
        now = to_utc(clock())
        ingest_deliveries(workspace, deliveries_df, now, settings)
        refresh_hourly(workspace, curves, devices, settings)
        hourly_df = workspace.hourly.read_from(now - settings.history_window)
        workspace.exports.publish(
            HISTORY, hourly_history(hourly_df, now, settings), now
        )

    return inbox.start(inbox.read(DELIVERIES), process_batch)


def _aggregate_deduplicated_deliveries(
    workspace: Workspace, deliveries_df: DataFrame, clock: Clock, settings: Settings
) -> list[date]:
    deadline = col("timestamp") + lit(timedelta(days=settings.repair_days))
    on_time_df = clean_records(deliveries_df, settings).filter(
        col("delivered_at") <= deadline
    )
    deduplicated_df = get_first_versions(on_time_df, DELIVERY_ORDER).withColumnRenamed(
        "delivered_at", "ingested_at"
    )
    dates = get_distinct_dates(on_time_df)
    restore_if_missing(workspace.readings, workspace.archive, clock())
    workspace.readings.insert_absent(dates, deduplicated_df)
    _update_hours(workspace, on_time_df, dates, label=lambda df: df)
    return dates


def _update_hours(
    workspace: Workspace, updates_df: DataFrame, dates: list[date], label: Transform
) -> None:
    """Recompute the affected sensor-days and backfill missing partitions of the hourly table."""
    readings_table = workspace.readings
    hourly_table = workspace.hourly
    with hourly_table.writing():
        existing_dates = hourly_table.dates() if hourly_table.exists() else set()
        if repair_dates := existing_dates.intersection(dates):
            repair_df = updates_df.filter(to_date("timestamp").isin(list(repair_dates)))
            repair_hours(readings_table, hourly_table, repair_df, repair_dates, label)
        if missing_dates := readings_table.dates() - existing_dates:
            hourly_table.replace_days(
                label(hourly_rollup(readings_table.read(missing_dates)))
            )
