"""Queries that publish the dashboard files and read them back as a client would."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline.config import DEFAULTS
from hazeline.functions.times import timestamp_literal
from hazeline.operators.calibration import calibrate, calibration_version
from hazeline.operators.extracts import hourly_history, minute_feed
from hazeline.operators.hourly import hourly_qc, recent_hourly_qc
from hazeline.operators.status import get_latest_readings, compute_sensor_status
from hazeline.plans.publish import publish_dashboard, publish_wind
from hazeline.plans.summary import summarise_history
from hazeline.sources.exports import (
    FEED,
    FEED_CSV,
    HISTORY,
    LATEST,
    STATUS,
    WIND_FEED,
    Artifact,
)
from hazeline.sources.snapshot import DEFAULT_AS_OF, Snapshot
from hazeline.sources.workspace import Workspace


def publish_latest_readings(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Publish `latest.csv`: each sensor's latest reading from the last 12 hours."""
    readings = Snapshot(spark, data_dir)["sensor_data"]
    return _publish_and_read_back(LATEST, get_latest_readings(readings, as_of), as_of)


def publish_sensor_status(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Publish `status.csv`: each sensor's current status and supporting metrics."""
    readings = Snapshot(spark, data_dir)["sensor_data"]
    return _publish_and_read_back(STATUS, compute_sensor_status(readings, as_of), as_of)


def publish_hourly_history(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """`hourly_30d.csv`: raw and calibrated hours, with a reason wherever PM is missing."""
    tables = Snapshot(spark, data_dir)
    hourly_df = recent_hourly_qc(tables["sensor_data"], as_of, DEFAULTS.history_window)
    calibrated_df = calibrate(
        hourly_df, tables["calibration_curves"], tables["devices"]
    )
    return _publish_and_read_back(HISTORY, hourly_history(calibrated_df, as_of), as_of)


def publish_minute_feed(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """`app_feed.parquet`: eight days of readings with typed timestamps."""
    readings = Snapshot(spark, data_dir)["sensor_data"]
    return _publish_and_read_back(FEED, minute_feed(readings, as_of), as_of)


def publish_minute_feed_csv(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """`app_feed.csv.gz`: the same eight days for clients that can't read Parquet."""
    readings = Snapshot(spark, data_dir)["sensor_data"]
    return _publish_and_read_back(FEED_CSV, minute_feed(readings, as_of), as_of)


def publish_wind_feed(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """`wind_30d.parquet`: complete wind readings at full resolution."""
    exports = Workspace.scratch(spark).exports
    publish_wind(exports, Snapshot(spark, data_dir)["sensor_wind"], as_of)
    return exports.read(WIND_FEED)


def publish_dashboard_bundle(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the five air-quality files, then their `manifest.json`, and return the manifest."""
    tables = Snapshot(spark, data_dir)
    workspace = Workspace.scratch(spark)
    publish_from_readings(workspace, tables, tables["sensor_data"], as_of)
    return workspace.exports.read_manifest()


def publish_from_readings(
    workspace: Workspace, tables: Snapshot, readings: DataFrame, as_of: datetime
) -> None:
    """Build the hourly table and publish the air-quality files from readings not in a store."""
    curves = tables["calibration_curves"]
    devices = tables["devices"]
    workspace.hourly.overwrite(calibrate(hourly_qc(readings), curves, devices))
    publish_dashboard(
        workspace.exports,
        lambda start: readings.filter(col("timestamp") >= timestamp_literal(start)),
        workspace.hourly,
        summarise_history(workspace),
        as_of,
        calibration_version(curves, devices),
    )


def _publish_and_read_back(
    artifact: Artifact, rows: DataFrame, as_of: datetime
) -> DataFrame:
    exports = Workspace.scratch(rows.sparkSession).exports
    exports.publish(artifact, rows, as_of)
    return exports.read(artifact)
