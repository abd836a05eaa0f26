"""Data profiling for stored readings: completeness and value distributions.

Channels are aggregated in wide format and unpivoted afterwards to avoid row explosion.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    date_add,
    explode,
    from_utc_timestamp,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    isnotnull,
    lit,
    minute,
    percentile_approx,
    sequence,
    struct,
    to_date,
    when,
    xxhash64,
)

from hazeline.config import DEFAULTS, Settings
from hazeline.functions.times import HOUR, date_of, floor_timestamp
from hazeline.schemas import CHANNELS

MINUTES_PER_DAY = 1440
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_QUANTILE_ACCURACY = 1000  # rank error of at most 0.1%
_HLL_LG_CONFIG_K = 14  # standard error of 0.8%


def channel_coverage(readings: DataFrame) -> DataFrame:
    """Compute the non-null fraction of each channel, per sensor and across the fleet."""
    counts = readings.groupBy("sn").agg(
        count("*").alias("n_rows"), *[count(name).alias(name) for name in CHANNELS]
    )
    channel_counts = counts.unpivot(["sn", "n_rows"], CHANNELS, "channel", "n_values")
    fleet_coverage = channel_counts.groupBy("channel").agg(
        (F.sum("n_values") / F.sum("n_rows")).alias("fleet_coverage")
    )
    coverage = (col("n_values") / col("n_rows")).alias("coverage")
    # `fleet_coverage` has one row per channel, so it is safe to broadcast.
    return channel_counts.join(broadcast(fleet_coverage), "channel").select(
        "sn", "channel", "n_rows", "n_values", coverage, "fleet_coverage"
    )


def compute_daily_completeness(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct reported minutes and complete hours per sensor and local date."""
    local_time = from_utc_timestamp("timestamp", settings.local_zone)
    # Count distinct minutes with a bitmap to avoid shuffling one row per minute.
    minute_bit = call_function("shiftleft", lit(1).cast("long"), minute(local_time))
    hours = readings.groupBy(
        "sn", floor_timestamp(HOUR, local_time).alias("local_hour")
    ).agg(count("*").alias("n_obs"), bit_or(minute_bit).alias("minutes"))
    n_minutes = F.sum(bit_count("minutes"))
    return hours.groupBy("sn", to_date("local_hour").alias("local_date")).agg(
        F.sum("n_obs").alias("n_rows"),
        n_minutes.alias("n_minutes"),
        (n_minutes / MINUTES_PER_DAY).alias("completeness"),
        count_if(col("n_obs") >= settings.complete_hour_obs).alias("complete_hours"),
    )


def compute_channel_quantiles(
    readings: DataFrame, channels: Sequence[str]
) -> DataFrame:
    """Compute exact min/max and sketch-based approximate quantiles per sensor and channel."""

    def build_summary(name: str) -> Column:
        estimates = percentile_approx(
            name, list(QUANTILES.values()), _QUANTILE_ACCURACY
        )
        return struct(
            count(name).alias("n_values"),
            F.min(name).alias("min_value"),
            *[estimates[index].alias(label) for index, label in enumerate(QUANTILES)],
            F.max(name).alias("max_value"),
        ).alias(name)

    return (
        readings.groupBy("sn")
        .agg(*map(build_summary, channels))
        .unpivot("sn", list(channels), "channel", "summary")
        .select("sn", "channel", "summary.*")
        .filter(col("n_values") > 0)
    )


def estimate_fleet_activity(readings: DataFrame) -> DataFrame:
    """Estimated sensors and sensor-hours per date, and sensors over the week that ends on it.

    The readings are scanned once into daily sketches; a week is the union of seven of them.
    """
    sensor_hash = xxhash64("sn")

    def build_sketch(column: Column) -> Column:
        return hll_sketch_agg(column, _HLL_LG_CONFIG_K)

    def estimate_distinct(column: Column) -> Column:
        return hll_sketch_estimate(build_sketch(column))

    daily_metrics = struct(
        count("*").alias("n_rows"),
        estimate_distinct(sensor_hash).alias("n_sensors"),
        estimate_distinct(when(isnotnull("pm25"), sensor_hash)).alias("n_pm_sensors"),
        estimate_distinct(xxhash64("sn", hour("timestamp"))).alias("n_sensor_hours"),
    )
    daily = readings.groupBy(date_of().alias("day")).agg(
        daily_metrics.alias("daily"), build_sketch(sensor_hash).alias("sensors")
    )
    rolling = (
        daily.withColumn("obs_date", explode(sequence("day", date_add("day", 6))))
        .groupBy("obs_date")
        .agg(
            F.max(when(col("day") == col("obs_date"), col("daily"))).alias("daily"),
            hll_sketch_estimate(hll_union_agg("sensors")).alias("n_sensors_7d"),
        )
    )
    return rolling.filter(isnotnull("daily")).select(
        "obs_date", "daily.*", "n_sensors_7d"
    )
