"""Run the streaming jobs by replaying the snapshot's pulls or deliveries in micro-batches."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.times import timestamp_literal
from hazeline.operators.payloads import PROCESSED, RAW, Feed
from hazeline.plans.archive import summarise_archived_days
from hazeline.plans.ingest import backfill
from hazeline.queries.ingest import BACKFILL_DAYS
from hazeline.queries.quality import ROLLUP_COLUMNS
from hazeline.session import run_in_parallel
from hazeline.sources.exports import HISTORY
from hazeline.sources.snapshot import DEFAULT_AS_OF, Snapshot
from hazeline.sources.workspace import Workspace
from hazeline.streaming import alerts, fleet, hours, stores
from hazeline.streaming.inbox import replay


def stream_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reading pulls and return the resulting readings store."""
    return _run_stream_ingest(Snapshot(spark, data_dir), PROCESSED)


def stream_ingest_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all wind pulls and return the resulting wind store."""
    return _run_stream_ingest(Snapshot(spark, data_dir), RAW)


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by sensor and hour, using each reading's first delivery in the repair window."""
    snapshot = Snapshot(spark, data_dir)
    workspace = _replay_deliveries(
        snapshot, snapshot.workspace(), hours.keep_first_copy_hours
    )
    return workspace.hourly.read().select(ROLLUP_COLUMNS)


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor-hours that no timely reading can change any more, each emitted once."""
    snapshot = Snapshot(spark, data_dir)
    workspace = _replay_deliveries(
        snapshot, snapshot.workspace(), hours.log_closed_hours
    )
    return workspace.closed_hours.read().select(ROLLUP_COLUMNS)


def stream_hourly_qc_with_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled sensor-hours kept current through late and revised deliveries."""
    snapshot = Snapshot(spark, data_dir)
    workspace = _replay_deliveries(
        snapshot, snapshot.workspace(), hours.keep_labelled_hours
    )
    return workspace.hourly.read().select(*ROLLUP_COLUMNS, "pm_status", "hour_complete")


def stream_calibrated_history(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """`hourly_30d.csv` as published after the last batch of deliveries."""
    snapshot = Snapshot(spark, data_dir)
    job_args = snapshot["calibration_curves"], snapshot["devices"], lambda: as_of
    workspace = snapshot.workspace(PROCESSED)
    _replay_deliveries(snapshot, workspace, hours.keep_calibrated_history, *job_args)
    return workspace.exports.read(HISTORY)


def stream_sensor_status(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the status of every sensor that has appeared in the feed."""
    snapshot = Snapshot(spark, data_dir)
    workspace = _replay_deliveries(
        snapshot, snapshot.workspace(), fleet.keep_sensor_status, lambda: as_of
    )
    return workspace.status.read().select("sn", "last_seen", "status")


def stream_status_changes(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return one alert per sensor status change, evaluated hourly on the data delivered so far."""
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace.scratch(spark)

    def get_replay_time() -> datetime:
        """Return the next pending delivery's time, capped at `as_of`, or `as_of` if none remain."""
        max_delivery_id_df = spark.read.parquet((workspace.root / "inbox").path).agg(
            F.max("delivery_id")
        )
        pending_df = snapshot["reading_deliveries"].filter(
            col("delivery_id") > max_delivery_id_df.scalar()
        )
        return (
            pending_df.agg(least(F.min("delivered_at"), timestamp_literal(as_of)))
            .toArrow()[0][0]
            .as_py()
        )

    _replay_deliveries(snapshot, workspace, alerts.log_status_changes, get_replay_time)
    return workspace.status_changes.read()


def stream_latest_readings(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the latest delivered reading for each active sensor."""
    snapshot = Snapshot(spark, data_dir)
    workspace = _replay_deliveries(
        snapshot, snapshot.workspace(), fleet.keep_latest_readings, lambda: as_of
    )
    return workspace.latest.read()


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Group delivered readings into sessions during which each sensor was online."""
    snapshot = Snapshot(spark, data_dir)
    workspace = _replay_deliveries(
        snapshot, snapshot.workspace(), fleet.keep_reporting_sessions, lambda: as_of
    )
    return workspace.sessions.read()


def stream_daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive days as they complete or gain rows, and return a summary of each archived day."""
    snapshot = Snapshot(spark, data_dir)
    workspace = _replay_deliveries(
        snapshot, snapshot.workspace(PROCESSED), stores.keep_archiving
    )
    return summarise_archived_days(workspace.archive)


def restore_before_ingest(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the readings after a backfill and a stream each restore a missing store and ingest."""
    snapshot = Snapshot(spark, data_dir)

    def restore_via_backfill() -> DataFrame:
        workspace = snapshot.workspace(archive=True)
        backfill(workspace, snapshot.pulls(PROCESSED), as_of, BACKFILL_DAYS)
        return workspace.readings.read().select(lit("backfill").alias("route"), "*")

    def restore_via_stream() -> DataFrame:
        workspace = snapshot.workspace(archive=True)
        _replay_deliveries(snapshot, workspace, stores.keep_merging, lambda: as_of)
        return workspace.readings.read().select(lit("stream").alias("route"), "*")

    return DataFrame.union(
        *run_in_parallel(spark, restore_via_backfill, restore_via_stream)
    )


def _run_stream_ingest(snapshot: Snapshot, feed: Feed) -> DataFrame:
    workspace = snapshot.workspace(feed)
    replay(
        snapshot.pulls(feed),
        "pull_id",
        workspace.root,
        lambda inbox: stores.keep_ingesting(inbox, workspace, feed),
    )
    return workspace.store_of(feed).read()


def _replay_deliveries(
    snapshot: Snapshot,
    workspace: Workspace,
    job: Callable[..., StreamingQuery],
    *job_args: object
) -> Workspace:
    """Replay the deliveries through a job that takes an inbox, the workspace and `job_args`."""
    replay(
        snapshot["reading_deliveries"],
        "delivery_id",
        workspace.root,
        lambda inbox: job(inbox, workspace, *job_args),
    )
    return workspace
