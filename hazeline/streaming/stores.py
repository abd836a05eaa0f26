"""Streaming jobs that maintain the stores and the archive. Each restores a missing store first."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazeline.config import DEFAULTS, Settings
from hazeline.operators.payloads import Feed
from hazeline.operators.spans import to_point_spans
from hazeline.plans.archive import archive_days
from hazeline.plans.ingest import ingest_deliveries, ingest_pulls
from hazeline.schemas import DELIVERIES, PULLS
from hazeline.sources.workspace import Workspace
from hazeline.streaming.inbox import (
    Clock,
    Inbox,
    update_latest_delivery_time,
    wall_clock,
)


def keep_ingesting(
    inbox: Inbox,
    workspace: Workspace,
    feed: Feed,
    clock: Clock = wall_clock,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Upsert incoming pulls into their feed's store, regardless of how late they arrive."""

    def process_batch(pulls_df: DataFrame) -> None:
        ingest_pulls(workspace, feed, pulls_df, clock(), settings)

    return inbox.start(inbox.read(PULLS), process_batch, cache=False)


def keep_merging(
    inbox: Inbox,
    workspace: Workspace,
    clock: Clock = wall_clock,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Upsert incoming deliveries into the readings store."""

    def process_batch(deliveries_df: DataFrame) -> None:
        ingest_deliveries(workspace, deliveries_df, clock(), settings)

    return inbox.start(inbox.read(DELIVERIES), process_batch)


def keep_archiving(
    inbox: Inbox,
    workspace: Workspace,
    clock: Clock = wall_clock,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Upsert deliveries, archive completed days, and re-archive days that have gained rows.

    The current date is derived from the latest delivery time seen so far. Each batch checks only
    the dates it affected and those not yet archived.
    """
    store = workspace.readings
    archive = workspace.archive

    def process_batch(deliveries_df: DataFrame) -> None:
        affected_dates = ingest_deliveries(workspace, deliveries_df, clock(), settings)
        latest_delivery_time = update_latest_delivery_time(
            workspace.live / "archive_calendar.json", deliveries_df
        )
        pending_dates = (store.dates() - archive.dates()).union(affected_dates)
        completed_dates = {
            day
            for day in pending_dates
            if latest_delivery_time and day < latest_delivery_time.date()
        }
        if completed_dates:
            spans_df = to_point_spans(store.read(completed_dates))
            today = latest_delivery_time.date()
            archive_days(
                archive,
                spans_df,
                store.read,
                today,
                settings,
                dates=completed_dates,
                from_store=True,
            )

    return inbox.start(inbox.read(DELIVERIES), process_batch)
