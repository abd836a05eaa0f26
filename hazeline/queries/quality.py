"""Queries for hourly QC labels, sensor health and profiling of stored readings."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline.config import DEFAULTS
from hazeline.functions.times import within_last
from hazeline.operators import hourly, profiles, spans, status, thermal
from hazeline.operators.calibration import calibrate
from hazeline.operators.payloads import PROCESSED
from hazeline.plans.hourly import (
    filter_to_affected_sensor_days,
    repair_hours,
    report_pm_status_counts,
)
from hazeline.plans.ingest import merge_deliveries
from hazeline.schemas import HOURLY_MEANS, POSITION
from hazeline.session import freeze
from hazeline.sources.snapshot import DEFAULT_AS_OF, Snapshot
from hazeline.sources.workspace import Workspace

ROLLUP_COLUMNS = ["sn", "hour_utc", "n_obs", "n_pm25", *HOURLY_MEANS, "temp_max"]


def build_hourly_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of sensor-hours, each labelled with why PM is present or missing."""
    hourly_table = Workspace.scratch(spark).hourly
    hourly_table.overwrite(hourly.hourly_qc(Snapshot(spark, data_dir)["sensor_data"]))
    hourly_df = hourly_table.read()
    report_pm_status_counts(hourly_df)
    return hourly_df.select(*ROLLUP_COLUMNS, *POSITION, "pm_status", "hour_complete")


def pm_status_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank PM status labels by their number of sensor-hours."""
    return hourly.status_histogram(
        hourly.hourly_qc(Snapshot(spark, data_dir)["sensor_data"])
    )


def repair_hourly_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute hourly rows for sensor-days affected by deliveries, with new and old PM status."""
    tables = Snapshot(spark, data_dir)
    workspace = tables.workspace(PROCESSED)
    deliveries = tables["reading_deliveries"]
    store = workspace.readings
    hourly_table = workspace.hourly
    hourly_table.overwrite(hourly.hourly_qc(tables["sensor_data"]))

    affected_dates = merge_deliveries(store, deliveries)
    previous_status = col("pm_status").alias("previous_status")
    previous_df = freeze(
        hourly_table.read(affected_dates).select("sn", "hour_utc", previous_status)
    )
    repair_hours(store, hourly_table, deliveries, affected_dates, hourly.label_hours)
    return (
        filter_to_affected_sensor_days(hourly_table.read(affected_dates), deliveries)
        .select("sn", "hour_utc", "n_obs", "n_pm25", "pm25", "temp_max", "pm_status")
        .join(previous_df, ["sn", "hour_utc"], "left")
    )


def fill_offline_hours(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Gap-fill the history window for each registered sensor, marking missing hours offline."""
    tables = Snapshot(spark, data_dir)
    hourly_df = hourly.recent_hourly_qc(
        tables["sensor_data"], as_of, DEFAULTS.history_window
    )
    filled_df = hourly.fill_offline_hours(hourly_df, tables["devices"], as_of)
    return filled_df.select("sn", "hour_utc", "n_obs", "pm25", "pm_status")


def pm_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive hours without PM2.5 into outages, with temperature and recovery status."""
    return hourly.outage_episodes(Snapshot(spark, data_dir)["sensor_data"])


def flag_gas_channel_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly CO, NO and NO2 with a validity flag for each."""
    return hourly.gas_validity(Snapshot(spark, data_dir)["sensor_data"])


def reporting_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find reporting gaps long enough for a sensor to count as offline."""
    readings = Snapshot(spark, data_dir)["sensor_data"]
    return spans.reporting_gaps(spans.build_contiguous_spans(readings), as_of)


def status_history_replay(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Reconstruct the status page at each hour boundary over the last `days` days."""
    readings = Snapshot(spark, data_dir)["sensor_data"]
    return status.build_status_history(readings, as_of, timedelta(days=days))


def service_dispatch_list(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the registered sensors that the field team should visit, service or investigate."""
    tables = Snapshot(spark, data_dir)
    return status.build_dispatch_list(
        tables["sensor_data"], tables["devices"], tables["calibration_curves"], as_of
    )


def calibrated_map_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build a map marker per active sensor: latest reading, status and calibrated hourly values."""
    tables = Snapshot(spark, data_dir)
    readings = tables["sensor_data"]
    hourly_df = hourly.recent_hourly_qc(readings, as_of, DEFAULTS.latest_window)
    lookback = max(status.get_status_lookback(), DEFAULTS.latest_window)
    return status.build_map_snapshot(
        status.get_latest_readings(readings, as_of),
        status.compute_sensor_status(
            readings.filter(within_last(lookback, as_of)), as_of
        ),
        calibrate(hourly_df, tables["calibration_curves"], tables["devices"]),
    )


def channel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null rate per sensor and channel, alongside the fleet-wide rate."""
    return profiles.channel_coverage(Snapshot(spark, data_dir)["sensor_data"])


def daily_completeness_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data completeness per sensor and local date."""
    return profiles.compute_daily_completeness(Snapshot(spark, data_dir)["sensor_data"])


def approx_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of particulates, ozone and temperature per sensor."""
    readings = Snapshot(spark, data_dir)["sensor_data"]
    return profiles.compute_channel_quantiles(
        readings, ["pm1", "pm25", "pm10", "o3", "temp"]
    )


def approx_fleet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated sensors and sensor-hours per day, and sensors per trailing week."""
    return profiles.estimate_fleet_activity(Snapshot(spark, data_dir)["sensor_data"])


def pm_availability_by_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of readings with PM2.5 at each degree of enclosure temperature."""
    return thermal.compute_availability_by_temp(
        Snapshot(spark, data_dir)["sensor_data"]
    )


def fit_thermal_cutoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the temperatures at which 90% and 50% of working particle counters still report."""
    return thermal.fit_cutoff_curve(Snapshot(spark, data_dir)["sensor_data"])
