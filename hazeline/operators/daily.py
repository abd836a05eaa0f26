"""Daily air quality metrics in the form used by health standards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    explode,
    from_utc_timestamp,
    lit,
    to_date,
    when,
)

from hazeline.config import DEFAULTS, Settings
from hazeline.functions.times import HOUR

# A mean is valid only if at least 75% of its hours have data.
PM_DAY_MIN_HOURS = 18
OZONE_WINDOW_HOURS, OZONE_WINDOW_MIN_HOURS = 8, 6


def daily_air_quality(hourly: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute mean calibrated PM2.5 and the maximum 8-hour ozone mean per sensor and local date.

    Only complete hours are used. A sliding ozone window starts at every clock hour and is assigned
    to its start date. Each hour is exploded into all the windows that contain it, which also
    generates the windows that start in a data gap.
    """
    is_window_start = col("hours_in") == 0
    window_start = (col("hour_utc") - col("hours_in") * lit(HOUR)).alias("start")
    windows = (
        hourly.filter(col("n_obs") >= settings.complete_hour_obs)
        .withColumn("hours_in", explode(lit(list(range(OZONE_WINDOW_HOURS)))))
        .groupBy("sn", window_start)
        .agg(
            bool_or(is_window_start).alias("measured"),
            F.max(when(is_window_start, col("pm25_cal"))).alias("pm25"),
            when(count("o3_cal") >= OZONE_WINDOW_MIN_HOURS, avg("o3_cal")).alias("o3"),
        )
    )
    local_date = to_date(from_utc_timestamp("start", settings.local_zone)).alias(
        "local_date"
    )
    daily_stats = windows.groupBy("sn", local_date).agg(
        count("pm25").alias("pm25_hours"),
        avg("pm25").alias("pm25_mean"),
        (count("pm25") >= PM_DAY_MIN_HOURS).alias("pm25_complete"),
        count("o3").alias("o3_windows"),
        F.max("o3").alias("o3_max_8h"),
        bool_or("measured").alias("measured"),
    )
    return daily_stats.filter("measured").drop("measured")
