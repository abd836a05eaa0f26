"""Queries that apply the deployed calibration curves to stored readings."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline.functions.times import date_of
from hazeline.operators import calibration, daily
from hazeline.operators.hourly import hourly_qc, hourly_rollup
from hazeline.operators.merge import find_new_rows
from hazeline.operators.payloads import PROCESSED
from hazeline.plans.hourly import refresh_hourly, report_calibration
from hazeline.plans.run import collect_readings
from hazeline.session import new_scratch_path
from hazeline.sources.curve_file import read_curves, write_curves
from hazeline.sources.snapshot import DEFAULT_AS_OF, Snapshot
from hazeline.sources.workspace import Workspace


def load_calibration_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the curves to a coefficient file, then load and validate them."""
    path = f"{new_scratch_path(spark)}/curves.csv"
    write_curves(Snapshot(spark, data_dir)["calibration_curves"], path)
    return read_curves(spark, path)


def calibrate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly table and return its raw means with calibrated PM2.5 and ozone."""
    tables = Snapshot(spark, data_dir)
    hourly_table = Workspace.scratch(spark).hourly
    curves = tables["calibration_curves"]
    devices = tables["devices"]
    hourly_table.overwrite(
        calibration.calibrate(hourly_qc(tables["sensor_data"]), curves, devices)
    )
    hourly_df = hourly_table.read()
    report_calibration(hourly_df)
    input_columns = ["pm25", "pm1", "pm10", "o3", "rh", "temp"]
    return hourly_df.select("sn", "hour_utc", *input_columns, "pm25_cal", "o3_cal")


def refresh_changed_hours(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return calibration coverage per date after the next run's merge, flagging rebuilt dates."""
    tables = Snapshot(spark, data_dir)
    workspace = tables.workspace(PROCESSED)
    refresh = partial(
        refresh_hourly, workspace, tables["calibration_curves"], tables["devices"]
    )
    refresh()
    collect_readings(workspace, tables.pulls(PROCESSED), as_of)
    is_rebuilt = col("obs_date").isin(list(refresh().dates))
    daily_coverage = calibration.calibration_coverage(
        workspace.hourly.read(), by=[date_of("hour_utc")]
    )
    return daily_coverage.withColumn("rebuilt", is_rebuilt)


def resolve_sensor_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficient file lines assigned to each registered or reporting sensor."""
    tables = Snapshot(spark, data_dir)
    sensors = (
        tables["devices"]
        .select("sn")
        .union(tables["sensor_data"].select("sn"))
        .distinct()
    )
    assignments = calibration.assign_curves(
        sensors, tables["calibration_curves"], tables["devices"]
    )
    return assignments.select(
        "sn",
        "pm_source",
        col("pm_curve.line_no").alias("pm_line_no"),
        col("o3_curve.line_no").alias("o3_line_no"),
    )


def calibration_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sensor-hours get a calibrated PM2.5 and ozone value."""
    tables = Snapshot(spark, data_dir)
    hourly_df = hourly_rollup(tables["sensor_data"])
    calibrated_df = calibration.calibrate(
        hourly_df, tables["calibration_curves"], tables["devices"]
    )
    return calibration.calibration_coverage(calibrated_df)


def recalibrate_after_curve_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's hourly values under the first and latest revision of each curve."""
    tables = Snapshot(spark, data_dir)
    deployed_curves = tables["calibration_curves"]
    revised_curves = calibration.get_latest_revisions(deployed_curves)
    hourly_df = hourly_rollup(tables["sensor_data"])
    return calibration.compare_calibrations(
        hourly_df, deployed_curves, revised_curves, tables["devices"]
    )


def daily_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean PM2.5 and peak eight-hour ozone across the store and the archive."""
    tables = Snapshot(spark, data_dir)
    stored_readings = tables["sensor_data"]
    hourly_df = hourly_rollup(
        stored_readings.unionByName(
            find_new_rows(stored_readings, tables["archive_rows"])
        )
    )
    calibrated_df = calibration.calibrate(
        hourly_df, tables["calibration_curves"], tables["devices"]
    )
    return daily.daily_air_quality(calibrated_df)
