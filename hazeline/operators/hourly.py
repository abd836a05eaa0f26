"""Hourly aggregates per sensor, with a status that explains missing particulate values.

Every function aggregates readings by hour before applying a window or join. This caps each sensor
at 24 rows per day, regardless of its reporting rate.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    date_trunc,
    desc,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    min_by,
    row_number,
    sequence,
    to_date,
    try_divide,
    when,
)

from hazeline.config import DEFAULTS, Settings
from hazeline.functions.labels import OFFLINE, pm_reason
from hazeline.functions.times import HOUR, hour_of, timestamp_literal, to_utc
from hazeline.schemas import HOURLY_MEANS, POSITION

GASES = ["co", "no", "no2"]


def hourly_aggregates() -> list[Column]:
    """Return the aggregate expressions for a sensor-hour, using the earliest non-null position."""
    position_aggs = [
        min_by(name, when(isnotnull(name), col("timestamp"))).alias(name)
        for name in POSITION
    ]
    return [
        count("*").alias("n_obs"),
        count("pm25").alias("n_pm25"),
        *[avg(name).alias(name) for name in HOURLY_MEANS],
        F.max("temp").alias("temp_max"),
        *position_aggs,
        F.min("timestamp").alias("first_obs"),
        F.max("timestamp").alias("last_obs"),
    ]


def hourly_rollup(readings: DataFrame) -> DataFrame:
    """Compute counts and means per sensor and UTC hour. Hours without readings are omitted."""
    return readings.groupBy("sn", hour_of()).agg(*hourly_aggregates())


def label_hours(hours: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the `pm_status` and `hour_complete` columns.

    The input must cover whole UTC days, because each status depends on the rest of its day.
    """
    sensor_day_window = Window.partitionBy("sn", to_date("hour_utc"))
    pm_status = pm_reason(
        has_pm=col("n_pm25") > 0,
        counter_alive=F.sum("n_pm25").over(sensor_day_window) > 0,
        hot=col("temp_max") >= settings.thermal_limit_c,
    )
    is_complete = col("n_obs") >= settings.complete_hour_obs
    return hours.withColumns({"pm_status": pm_status, "hour_complete": is_complete})


def hourly_qc(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate readings by hour and add quality control (QC) labels."""
    return label_hours(hourly_rollup(readings), settings)


def recent_hourly_qc(
    readings: DataFrame,
    as_of: datetime,
    lookback: timedelta,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run hourly QC on whole days from the start of the `lookback` period, pruning earlier ones."""
    start_time = date_trunc("day", timestamp_literal(to_utc(as_of) - lookback))
    return hourly_qc(readings.filter(col("timestamp") >= start_time), settings)


def status_histogram(hours: DataFrame) -> DataFrame:
    """Count hours per `pm_status` and rank the statuses by descending frequency."""
    counts = hours.groupBy("pm_status").agg(count("*").alias("n_hours"))
    # An unpartitioned window is safe here: there is only one row per status.
    rank_window = Window.orderBy(desc("n_hours"), "pm_status")
    return counts.withColumn("place", row_number().over(rank_window))


def fill_offline_hours(
    hours: DataFrame, devices: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Gap-fill each registered sensor's hourly series up to `as_of`, marking missing hours offline.

    Missing hours are generated after the last shuffle, so they add no shuffle volume.
    """
    hour, step = col("hour_utc"), lit(HOUR)
    end_hour = date_trunc("hour", timestamp_literal(as_of))
    cutoff = end_hour - lit(settings.history_window)
    reported = hours.filter((hour > cutoff) & (hour <= end_hour)).join(
        devices, "sn", "left_semi"
    )
    seed_rows = devices.select("sn", cutoff.alias("hour_utc"))
    gap_end = coalesce(
        lead(hour).over(Window.partitionBy("sn").orderBy(hour)) - step, end_hour
    )
    value_cols = [name for name in hours.columns if name not in ("sn", "hour_utc")]
    return (
        reported.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn("slots", sequence(hour, gap_end, step))
        .withColumn("slot", explode("slots"))
        .filter(col("slot") > cutoff)
        .select(
            "sn",
            col("slot").alias("hour_utc"),
            *[when(col("slot") == hour, col(name)).alias(name) for name in value_cols],
        )
        .fillna({"n_obs": 0, "pm_status": OFFLINE})
    )


def outage_episodes(readings: DataFrame) -> DataFrame:
    """Find outages, defined as consecutive hours with readings but no PM2.5.

    `recovered` is true if PM2.5 resumes in the next hour. A short, hot outage that recovers
    indicates a thermal shutdown; a long one that does not indicates a failed particle counter.
    """
    hours = readings.groupBy("sn", hour_of()).agg(
        count("pm25").alias("n_pm25"),
        count("temp").alias("n_temp"),
        F.sum("temp").alias("temp_sum"),
        F.max("temp").alias("temp_max"),
    )
    sensor_window = Window.partitionBy("sn").orderBy("hour_utc")
    hour = col("hour_utc")
    has_pm = col("n_pm25") > 0
    pm_follows = (
        lead(when(has_pm, hour)).over(sensor_window).eqNullSafe(hour + lit(HOUR))
    )
    # Gaps and islands: the hour minus its row number is constant across consecutive outage hours.
    episode_key = hour - row_number().over(sensor_window) * lit(HOUR)
    return (
        hours.withColumn("pm_follows", pm_follows)
        .filter(~has_pm)
        .withColumn("episode", episode_key)
        .groupBy("sn", "episode")
        .agg(
            F.min(hour).alias("start_hour"),
            F.max(hour).alias("end_hour"),
            count("*").alias("n_hours"),
            try_divide(F.sum("temp_sum"), F.sum("n_temp")).alias("temp_mean"),
            F.max("temp_max").alias("temp_max"),
            bool_or("pm_follows").alias("recovered"),
        )
        .drop("episode")
    )


def gas_validity(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute hourly gas means with a validity label. Values are flagged, never removed."""
    means = readings.groupBy("sn", hour_of()).agg(
        *[avg(name).alias(name) for name in (*GASES, "temp")]
    )
    validity = (
        when(col("channel") != "co", "non_quantitative")
        .when(isnull("temp"), "unknown")
        # Round so that floating-point error cannot push a mean equal to the limit above it.
        .when(F.round("temp", 6) > settings.co_usable_max_c, "unusable")
        .otherwise("indicative")
    )
    return (
        means.unpivot(["sn", "hour_utc", "temp"], GASES, "channel", "mean_value")
        .filter(isnotnull("mean_value"))
        .select(
            "sn",
            "hour_utc",
            "channel",
            "mean_value",
            "temp",
            validity.alias("validity"),
        )
    )
