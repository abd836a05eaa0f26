"""Current sensor status: the latest reading and the reason for any missing particulate data.

Status uses trailing windows, while hourly labels use the UTC day, so the two can differ: a sensor
stays `ok` for some hours after its particle counter stops.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_trunc,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from hazeline.config import DEFAULTS, Settings
from hazeline.functions.labels import (
    STATUS_TIMESTAMP_COLUMNS,
    reading_status_timestamps,
    field_action,
    status_at,
)
from hazeline.functions.times import (
    HOUR,
    hour_of,
    timestamp_literal,
    ceil_to_hour,
    within_last,
)
from hazeline.schemas import KEY, POSITION


def get_status_lookback(settings: Settings = DEFAULTS) -> timedelta:
    """Return the lookback period in which reading values can affect a sensor's status."""
    return max(settings.recent_window, settings.recovery_window)


def compute_sensor_status(
    readings: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    *,
    sightings: DataFrame | None = None,
) -> DataFrame:
    """Return the status and supporting metrics for each sensor that has ever reported.

    `sightings` holds `(sn, timestamp)` of earlier readings. If provided, `readings` only needs to
    cover `get_status_lookback`, and sensors that stopped reporting earlier are still included.
    """
    if sightings is not None:
        readings = readings.unionByName(sightings.select(KEY), allowMissingColumns=True)
    recent = settings.recent_window
    recovery = settings.recovery_window
    sensor_metrics = readings.groupBy("sn").agg(
        *_last_timestamp_aggs(settings),
        F.max(when(within_last(recent, as_of), col("temp"))).alias("temp_recent"),
        count(when(within_last(recovery, as_of), col("pm25"))).alias("pm_24h"),
    )
    return sensor_metrics.select(
        "sn",
        "last_seen",
        when(within_last(recent, as_of, "last_pm"), col("last_pm")).alias("last_pm25"),
        "temp_recent",
        when(within_last(recovery, as_of, "last_seen"), col("pm_24h")).alias("pm_24h"),
        status_at(timestamp_literal(as_of), settings).alias("status"),
    )


def get_latest_readings(
    readings: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each sensor's latest row within `settings.latest_window`, preserving nulls."""
    value_columns = [name for name in readings.columns if name != "sn"]
    return (
        readings.filter(within_last(settings.latest_window, as_of))
        .groupBy("sn")
        .agg(max_by(struct(*value_columns), "timestamp").alias("newest"))
        .select("sn", "newest.*")
    )


def build_status_history(
    readings: DataFrame,
    as_of: datetime,
    lookback: timedelta,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each sensor's point-in-time status at every hourly tick within `lookback`.

    Each reading is aggregated once, into the first tick at or after it, and the result is
    forward-filled. This limits the window to one row per tick, however long a sensor's history is.
    """
    last_tick = date_trunc("hour", timestamp_literal(as_of))
    first_tick = last_tick - lit(lookback - HOUR)
    tick_updates = (
        readings.filter(col("timestamp") <= last_tick)
        .groupBy(
            "sn", greatest(ceil_to_hour("timestamp"), first_tick).alias("known_from")
        )
        .agg(*_last_timestamp_aggs(settings))
    )
    sensor_window = Window.partitionBy("sn").orderBy("known_from")
    known_until = coalesce(
        lead("known_from").over(sensor_window) - lit(HOUR), last_tick
    )
    intervals = tick_updates.select(
        "sn",
        sequence("known_from", known_until, lit(HOUR)).alias("ticks"),
        *[
            F.max(name).over(sensor_window).alias(name)
            for name in STATUS_TIMESTAMP_COLUMNS
        ],
    )
    return intervals.withColumn("tick", explode("ticks")).select(
        "sn", "tick", "last_seen", status_at(col("tick"), settings).alias("status")
    )


def build_dispatch_list(
    readings: DataFrame,
    devices: DataFrame,
    curves: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return registered sensors that need attention, with their site from the coefficient file.

    A sensor that has never reported is treated as offline.
    """
    sites = curves.groupBy(col("sensor_id").alias("sn")).agg(
        min_by(struct("site", "district"), "line_no").alias("place")
    )
    return (
        devices.join(
            readings.groupBy("sn").agg(*_last_timestamp_aggs(settings)), "sn", "left"
        )
        .withColumn("status", status_at(timestamp_literal(as_of), settings))
        .withColumn("action", field_action(col("status")))
        .filter(isnotnull("action"))
        .join(sites, "sn", "left")
        .select("sn", "place.*", "status", "action", "last_seen", "last_pm")
        .withColumnRenamed("last_pm", "last_pm25_ever")
    )


def build_map_snapshot(
    latest_df: DataFrame, status_df: DataFrame, hourly_df: DataFrame
) -> DataFrame:
    """Join each active sensor's latest reading to its status and that hour's calibrated values."""
    hourly_columns = ["pm25_cal", "o3_cal", "pm_status"]
    return (
        latest_df.select(*KEY, *POSITION, "pm25", hour_of())
        .join(status_df.select("sn", "status"), "sn")
        .join(hourly_df.select("sn", "hour_utc", *hourly_columns), ["sn", "hour_utc"])
        .select(*KEY, *POSITION, "pm25", *hourly_columns, "status")
        .withColumn("labels_agree", col("status") == col("pm_status"))
    )


def _last_timestamp_aggs(settings: Settings) -> list[Column]:
    """Build aggregates for the three status timestamps. `max` allows map-side aggregation."""
    return [
        F.max(ts).alias(name)
        for name, ts in zip(
            STATUS_TIMESTAMP_COLUMNS, reading_status_timestamps(settings)
        )
    ]
