"""Queries that parse pulls and upsert pulls or deliveries into a copy of the snapshot's stores."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazeline.config import DEFAULTS
from hazeline.operators.audits import (
    delivery_lags,
    match_provenance,
    extract_source_values,
)
from hazeline.operators.payloads import (
    PROCESSED,
    RAW,
    Feed,
    failed_pulls,
    flatten_records,
    ingest_health,
    parse_pulls,
    extract_rejects,
)
from hazeline.operators.pulls import (
    filter_to_repair_window,
    build_pull_plan,
    compute_pull_progress,
)
from hazeline.plans.ingest import backfill, ingest_deliveries, ingest_pulls
from hazeline.plans.ledger import record_landed_runs
from hazeline.sources.snapshot import DEFAULT_AS_OF, Snapshot
from hazeline.sources.workspace import Workspace

BACKFILL_DAYS = 14


def plan_sensor_day_pulls(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Label each sensor-day in the backfill window as `due`, `unanswered` or `answered`."""
    tables = Snapshot(spark, data_dir)
    pulls = filter_to_repair_window(tables["reading_pulls"], as_of, days)
    return compute_pull_progress(build_pull_plan(tables["devices"], as_of, days), pulls)


def flatten_reading_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the processed feed's nested records into typed rows."""
    return flatten_records(Snapshot(spark, data_dir).pulls(PROCESSED), PROCESSED.fields)


def flatten_wind_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw feed's flat records into typed wind rows."""
    return flatten_records(Snapshot(spark, data_dir).pulls(RAW), RAW.fields)


def ingest_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payloads, records and values that ingestion would reject from either feed."""
    return union_feed_reports(
        Snapshot(spark, data_dir),
        lambda pulls, feed: extract_rejects(parse_pulls(pulls, feed.fields)),
    )


def list_failed_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pulls from either feed with no usable payload, including the reason and last error."""
    return union_feed_reports(
        Snapshot(spark, data_dir), lambda pulls, _: failed_pulls(parse_pulls(pulls, {}))
    )


def ingest_health_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attempt, failure and record counts and the health verdict per run and feed."""
    return union_feed_reports(Snapshot(spark, data_dir), ingest_health)


def ingest_readings(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = DEFAULTS.repair_days,
) -> DataFrame:
    """Upsert the repair window's pulls and return the updated readings store."""
    return _ingest_window(Snapshot(spark, data_dir), PROCESSED, as_of, days)


def ingest_wind(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = DEFAULTS.repair_days,
) -> DataFrame:
    """Upsert the repair window's pulls and return the updated wind store."""
    return _ingest_window(Snapshot(spark, data_dir), RAW, as_of, days)


def backfill_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Run a backfill and report inserted and changed row counts per sensor-day."""
    tables = Snapshot(spark, data_dir)
    return backfill(tables.workspace(PROCESSED), tables.pulls(PROCESSED), as_of, days)


def upsert_reading_deliveries(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Upsert all deliveries and return the updated readings store."""
    tables = Snapshot(spark, data_dir)
    workspace = tables.workspace(PROCESSED)
    ingest_deliveries(workspace, tables["reading_deliveries"], as_of)
    return workspace.readings.read()


def append_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each completed run of reading pulls and return the run ledger."""
    tables = Snapshot(spark, data_dir)
    ledger = Workspace.scratch(spark).ledger
    record_landed_runs(ledger, tables.pulls(PROCESSED), tables["sensor_data"])
    return ledger.read()


def repair_window_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, duplicate and revised readings by delivery lag in calendar days."""
    return delivery_lags(Snapshot(spark, data_dir)["reading_deliveries"])


def match_pm25_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which of the three source PM2.5 fields best matches each sensor's stored values."""
    tables = Snapshot(spark, data_dir)
    processed_values = extract_source_values(tables.pulls(PROCESSED), ["pm25"])
    raw_values = extract_source_values(tables.pulls(RAW), ["opc.pm25", "neph.pm25"])
    return match_provenance(
        tables["sensor_data"], "pm25", processed_values.unionByName(raw_values)
    )


def union_feed_reports(
    tables: Snapshot, build_report: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    """Build a report from each feed's pulls and union them with a leading `feed` column."""
    processed_report, raw_report = (
        build_report(tables.pulls(feed), feed).select(lit(feed.name).alias("feed"), "*")
        for feed in (PROCESSED, RAW)
    )
    return processed_report.unionByName(raw_report)


def _ingest_window(
    tables: Snapshot, feed: Feed, as_of: datetime, days: int
) -> DataFrame:
    workspace = tables.workspace(feed)
    ingest_pulls(
        workspace, feed, filter_to_repair_window(tables.pulls(feed), as_of, days), as_of
    )
    return workspace.store_of(feed).read()
