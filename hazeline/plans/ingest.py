"""Ingest pulls and deliveries into the stores, rewriting only the affected files.

The first job to find a store missing restores it from the archive before merging.
"""

import logging
import uuid
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    isnotnull,
    lit,
    max_by,
    when,
)

from hazeline.config import DEFAULTS, Settings
from hazeline.functions.times import date_of, to_utc
from hazeline.operators.merge import get_latest_versions, summarize_upsert_changes
from hazeline.operators.payloads import (
    DEGRADED,
    FATAL,
    PROCESSED,
    PULL_ORDER,
    Feed,
    failed_pulls,
    health_aggregates,
    parse_pulls,
    clean_records,
)
from hazeline.operators.pulls import (
    Source,
    fetch,
    filter_to_repair_window,
    assign_request_ids,
    build_pull_plan,
)
from hazeline.plans.archive import restore_if_missing
from hazeline.schemas import POSITION, PULLS
from hazeline.session import cached, freeze, run_in_parallel
from hazeline.sources.files import Location
from hazeline.sources.tables import DatePartitionedTable, land
from hazeline.sources.workspace import Workspace

log = logging.getLogger(__name__)

DELIVERY_ORDER = ["delivery_id"]


class IngestFailed(RuntimeError):
    """Raised when a run attempted pulls but failed to collect any readings."""


@dataclass(frozen=True)
class IngestReport:
    """Metrics for a batch of pulls. `staged_rows` includes records that were already stored."""

    attempted: int
    failures: int
    staged_rows: int
    verdict: str
    dates: list[date]
    last_failure: str | None

    def check(self) -> None:
        """Raise `IngestFailed` on total failure, or log a warning if most pulls failed."""
        details = f"{self.failures} of {self.attempted} pulls failed (the last: {self.last_failure})"
        if self.verdict == FATAL:
            raise IngestFailed(f"no readings were collected: {details}")
        if self.verdict == DEGRADED:
            log.warning("ingest is degraded: %s", details)


def land_pulls(
    requests: DataFrame, source: Source, folder: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write responses to a landing folder and read them back, so they are fetched only once."""
    land(fetch(requests, source, settings), folder)
    return folder.spark.read.schema(PULLS).parquet(folder.path)


def pull_repair_window(
    workspace: Workspace,
    feed: Feed,
    source: Source,
    devices: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fetch the repair window for every registered sensor into a new landing folder."""
    plan = build_pull_plan(devices, as_of, settings.repair_days)
    requests = assign_request_ids(plan, as_of, settings.fetch_connections)
    run_id = f"{to_utc(as_of):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return land_pulls(
        requests, source, workspace.root / "landing" / feed.name / run_id, settings
    )


def ingest_pulls(
    workspace: Workspace,
    feed: Feed,
    pulls: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> IngestReport:
    """Upsert pulled records into the feed's store. Failed pulls are logged and skipped."""
    restore_if_missing(workspace.store_of(feed), workspace.archive_of(feed), as_of)
    with cached(parse_pulls(pulls, feed.fields)) as parsed:
        report = _build_ingest_report(parsed, feed)
        _merge_pulls(workspace, feed, parsed, report, settings)
    return report


def backfill(
    workspace: Workspace,
    pulls: DataFrame,
    as_of: datetime,
    days: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert pulled readings for the last `days` dates and summarise changes per sensor-day."""
    store = workspace.readings
    store.recover()
    restore_if_missing(store, workspace.archive, as_of)
    with cached(
        parse_pulls(filter_to_repair_window(pulls, as_of, days), PROCESSED.fields)
    ) as parsed:
        report = _build_ingest_report(parsed, PROCESSED)
        updates = _prepare_updates(parsed, settings)
        stored = store.read(report.dates)
        changes = freeze(
            summarize_upsert_changes(stored, updates, PULL_ORDER, report.staged_rows)
        )
        _merge_pulls(workspace, PROCESSED, parsed, report, settings)
    return changes


def ingest_deliveries(
    workspace: Workspace,
    deliveries: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> list[date]:
    """Upsert deliveries into the readings store and return the affected dates."""
    restore_if_missing(workspace.readings, workspace.archive, as_of)
    return merge_deliveries(workspace.readings, deliveries, settings)


def merge_deliveries(
    store: DatePartitionedTable, deliveries: DataFrame, settings: Settings = DEFAULTS
) -> list[date]:
    """Upsert flattened readings, which may be late or duplicated, and return the affected dates."""
    updates = clean_records(deliveries, settings).withColumnRenamed(
        "delivered_at", "ingested_at"
    )
    dates = get_distinct_dates(updates)
    _merge(store, dates, updates, DELIVERY_ORDER)
    return dates


def get_distinct_dates(df: DataFrame, time_column: str = "timestamp") -> list[date]:
    """Return the distinct UTC dates in `time_column`."""
    return df.agg(collect_set(date_of(time_column))).first()[0]


def read_failure_log(workspace: Workspace) -> DataFrame:
    """Return failed pulls with their last error, deduplicating any re-ingested after a crash."""
    return workspace.failed_pulls.read().distinct()


def _merge(
    store: DatePartitionedTable,
    dates: list[date],
    updates: DataFrame,
    order_by: list[str],
) -> None:
    latest = get_latest_versions(
        updates.select(*store.schema.names, *order_by), order_by
    )
    store.patch(dates, latest, keep=POSITION)


def _build_ingest_report(parsed: DataFrame, feed: Feed) -> IngestReport:
    failed_id = when(isnotnull("failure"), col("pull_id"))
    totals = parsed.agg(
        *health_aggregates(feed),
        collect_set(date_of()).alias("dates"),
        max_by(concat_ws(", ", "failure", "last_error"), failed_id).alias(
            "last_failure"
        ),
    )
    return IngestReport(**totals.first().asDict())


def _merge_pulls(
    workspace: Workspace,
    feed: Feed,
    parsed: DataFrame,
    report: IngestReport,
    settings: Settings,
) -> None:
    def merge() -> None:
        store = workspace.store_of(feed)
        updates = _prepare_updates(parsed, settings)
        _merge(store, report.dates, updates, PULL_ORDER)
        log.info("%s feed: %d records merged", feed.name, report.staged_rows)

    def log_failures() -> None:
        if report.failures:
            failed = failed_pulls(parsed).withColumn("feed", lit(feed.name))
            workspace.failed_pulls.append(failed.hint("rebalance"))
            log_path = workspace.failed_pulls.folder.path
            log.warning(
                "%s feed: %d pulls failed, see %s", feed.name, report.failures, log_path
            )

    run_in_parallel(workspace.spark, merge, log_failures)


def _prepare_updates(parsed: DataFrame, settings: Settings) -> DataFrame:
    return clean_records(parsed, settings).withColumnRenamed("run_at", "ingested_at")
