"""Incrementally refresh the stored hourly table.

An hourly row depends only on its sensor's readings for that UTC date, so recomputing the changed
dates gives the same result as a full rebuild.
"""

import hashlib
import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_date

from hazeline.config import DEFAULTS, Settings
from hazeline.functions.times import date_of
from hazeline.operators.calibration import (
    MODELS,
    calibrate,
    calibration_coverage,
    calibration_version,
)
from hazeline.operators.hourly import hourly_qc, hourly_rollup
from hazeline.plans.ingest import get_distinct_dates
from hazeline.session import run_in_parallel
from hazeline.sources.tables import Transform, Dates, DatePartitionedTable
from hazeline.sources.workspace import Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The re-aggregated dates, the dates only recalibrated, and the table's calibration version."""

    dates: set[date]
    recalibrated: set[date]
    calibration: str


def refresh_hourly(
    workspace: Workspace,
    curves: DataFrame,
    devices: DataFrame,
    settings: Settings = DEFAULTS,
) -> RefreshResult:
    """Refresh the labelled, calibrated hourly table.

    Each date partition is tagged with a fingerprint of its source readings and thresholds, and is
    recomputed when the fingerprint changes. Jobs don't need to track their own changes, so this
    also catches up after a crash, a restore or a backfill. New coefficients are applied to the
    stored means without scanning minute-level readings.
    """
    readings = workspace.readings
    hourly = workspace.hourly
    readings.recover()
    with hourly.writing():
        versions, calibration, stored_fingerprints = run_in_parallel(
            workspace.spark,
            readings.value_versions,
            partial(calibration_version, curves, devices),
            hourly.tags,
        )
        thresholds = settings.thermal_limit_c, settings.complete_hour_obs
        fingerprints = {
            day: _fingerprint(files, *thresholds) for day, files in versions.items()
        }
        # Dropping partitions for dates no longer in the store requires a full overwrite.
        orphaned_dates = hourly.dates() - fingerprints.keys()
        stale_dates = {
            day
            for day in fingerprints
            if orphaned_dates or stored_fingerprints.get(day) != fingerprints[day]
        }

        # Clear the version while partitions have mixed calibrations, in case of interruption.
        version_file, recalibrated = hourly.notes / "calibration.json", set()
        if is_new_calibration := version_file.read_json().get("version") != calibration:
            version_file.write_json({})
            recalibrated = _recalibrate(
                hourly, fingerprints.keys() - stale_dates, curves, devices
            )
        if stale_dates or orphaned_dates:
            write = hourly.overwrite if orphaned_dates else hourly.replace_days
            write(
                calibrate(
                    hourly_qc(readings.read(stale_dates), settings), curves, devices
                )
            )
        hourly.tag({day: fingerprints[day] for day in stale_dates | recalibrated})
        if is_new_calibration:
            version_file.write_json({"version": calibration})
    log.info(
        "of %d dates, %d rolled up, %d recalibrated",
        *map(len, (fingerprints, stale_dates, recalibrated)),
    )
    return RefreshResult(stale_dates, recalibrated, calibration)


def repair_hours(
    readings: DatePartitionedTable,
    hourly: DatePartitionedTable,
    updates: DataFrame,
    dates: Dates,
    add_labels: Transform,
) -> None:
    """Recompute the sensor-days in `updates`, which must fall on `dates` and already be merged.

    `add_labels` is applied to the hourly rollup of whole sensor-days. Other rows are unchanged.
    """
    hourly.patch(
        dates,
        add_labels(
            filter_to_affected_sensor_days(hourly_rollup(readings.read(dates)), updates)
        ),
    )


def filter_to_affected_sensor_days(
    hourly_df: DataFrame, updates: DataFrame
) -> DataFrame:
    """Filter hourly rows to the sensor-days in `updates`. Apply directly after the rollup.

    Joining hourly rows rather than readings avoids skew from high-volume sensors. If the affected
    sensors are few enough to broadcast, Spark pushes the first join below the aggregation.
    """
    affected = updates.select(col("sn").alias("touched_sn"), date_of()).distinct()
    same_sensor = col("sn") == col("touched_sn")
    same_day = same_sensor & (to_date("hour_utc") == col("obs_date"))
    return hourly_df.join(affected, same_sensor, "left_semi").join(
        affected, same_day, "left_semi"
    )


def report_pm_status_counts(hourly_df: DataFrame) -> dict[str, int]:
    """Log and return the number of hourly rows per `pm_status`."""
    counts = dict(hourly_df.groupBy("pm_status").count().collect())
    log.info("hours per label: %s", counts)
    return counts


def report_calibration(hourly_df: DataFrame) -> dict[str, float]:
    """Log and return the hourly row count and the coverage of each calibrated column."""
    coverage = calibration_coverage(hourly_df).first().asDict()
    log.info("calibration coverage: %s", coverage)
    return coverage


def _recalibrate(
    hourly: DatePartitionedTable, dates: Dates, curves: DataFrame, devices: DataFrame
) -> set[date]:
    """Rewrite the partitions in `dates` whose calibrated values change, and return their dates."""
    if not dates:
        return set()
    outputs = struct(*[model.output for model in MODELS])
    comparison = calibrate(
        hourly.read(dates).withColumn("before", outputs), curves, devices
    )
    changed_dates = get_distinct_dates(
        comparison.filter(outputs != col("before")), "hour_utc"
    )
    if changed_dates:
        hourly.rewrite_days(
            changed_dates, lambda stored: calibrate(stored, curves, devices)
        )
    return set(changed_dates)


def _fingerprint(*parts: object) -> str:
    return hashlib.blake2b(repr(parts).encode(), digest_size=8).hexdigest()
