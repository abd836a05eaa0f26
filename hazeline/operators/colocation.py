"""Join hourly sensor data to colocated regulatory monitors and compute agreement metrics."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    trunc,
    when,
)

from hazeline.config import DEFAULTS, Settings
from hazeline.functions.stats import correlation, r_squared, rmse
from hazeline.functions.times import timestamp_literal, floor_timestamp
from hazeline.operators.calibration import O3, PM25, apply_curves, assign_curves

# Multipliers that convert each monitor column to the sensor's units.
MONITOR_FACTORS = {"pm25": 1, "o3": 1000, "co": 1, "no": 1, "no2": 1}


def pair_with_monitors(
    sensor_hours: DataFrame, monitor_hours: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Complete sensor-hours beside their monitor's hour. Repeated downloads count once.

    The hour is part of the join key, so a monitor that serves many sensors is spread out.
    """
    join_keys = ["monitor_id", "hour_utc"]
    # Duplicates are identical, so `max` keeps their value; unlike `distinct`, it allows column pruning.
    value_aggs = [
        F.max(name).alias(name)
        for name in monitor_hours.columns
        if name not in join_keys
    ]
    complete_hours = sensor_hours.filter(col("n_obs") >= settings.complete_hour_obs)
    return complete_hours.join(
        monitor_hours.groupBy(join_keys).agg(*value_aggs), join_keys
    )


def split_chronologically(
    pairs: DataFrame,
    settings: Settings = DEFAULTS,
    is_usable: Column | None = None,
    by: Sequence[str] = ("sn",),
) -> DataFrame:
    """Add `is_train`: true for each sensor's earliest pairs, false for later ones, null if unusable.

    Adjacent hours are autocorrelated, so a random split would inflate test scores. Only each
    sensor's cutoff (its first test hour) is computed; its pairs are never sorted or moved to one task.
    """
    is_usable = lit(True) if is_usable is None else is_usable
    # Weekly buckets limit each array to 168 hours and the window's input to one row per week.
    weekly_buckets = (
        pairs.filter(is_usable)
        .groupBy(*by, floor_timestamp(timedelta(weeks=1), "hour_utc").alias("week"))
        .agg(sort_array(collect_list("hour_utc")).alias("hours"))
    )
    group_window = Window.partitionBy(*by)
    n_hours = size("hours")
    n_train = floor(F.sum(n_hours).over(group_window) * settings.train_percent / 100)
    n_preceding = F.sum(n_hours).over(group_window.orderBy("week")) - n_hours
    first_test_hour = get("hours", (n_train - n_preceding).cast("int")).alias(
        "first_test"
    )
    cutoffs = weekly_buckets.select(*by, first_test_hour).filter(
        isnotnull("first_test")
    )
    is_train = when(is_usable, col("hour_utc") < col("first_test"))
    return (
        pairs.join(cutoffs, list(by), "left")
        .withColumn("is_train", is_train)
        .drop("first_test")
    )


def monthly_agreement(pairs: DataFrame) -> DataFrame:
    """Compare raw channels with the monitor per sensor and UTC month to detect drift."""
    month = trunc("hour_utc", "month").alias("month_start")
    unpivoted = _channel_pairs(pairs, list(MONITOR_FACTORS))
    return unpivoted.groupBy("sn", month, "channel").agg(*_agreement_metrics())


def agreement_around(
    pairs: DataFrame, sensors: DataFrame, changed_at: datetime, channels: Sequence[str]
) -> DataFrame:
    """Compute agreement metrics before and after a change, such as a firmware update.

    Every sensor gets a row per channel and phase, so phases with no data to validate are reported.
    """
    phase = when(col("hour_utc") < timestamp_literal(changed_at), "before").otherwise(
        "after"
    )
    metrics = (
        _channel_pairs(pairs.join(sensors, "sn", "left_semi"), channels)
        .groupBy("sn", "channel", phase.alias("phase"))
        .agg(*_agreement_metrics())
    )
    all_keys = sensors.select(
        "sn", explode(lit(list(channels))).alias("channel")
    ).withColumn("phase", explode(lit(["before", "after"])))
    return all_keys.join(metrics, ["sn", "channel", "phase"], "left").fillna(
        {"n_pairs": 0}
    )


def score_curves(pairs: DataFrame, curves: DataFrame, devices: DataFrame) -> DataFrame:
    """Score calibrated values against the monitor and include the active curve's expected R2."""
    pollutant_structs = [
        struct(
            lit(model.pollutant).alias("pollutant"),
            col(model.output).alias("sensor"),
            col(model.monitor).alias("monitor"),
            col(curve_col)["expected_field_r2"].alias("promised"),
        )
        for model, curve_col in ((PM25, "pm_curve"), (O3, "o3_curve"))
    ]
    sensor = col("sensor")
    monitor = col("monitor")
    return (
        apply_curves(assign_curves(pairs, curves, devices))
        .select("sn", inline(array(*pollutant_structs)))
        .dropna(subset=["sensor", "monitor"])
        .groupBy("sn", "pollutant")
        .agg(
            count("*").alias("n_pairs"),
            avg(sensor - monitor).alias("bias"),
            rmse(sensor, monitor).alias("rmse"),
            r_squared(sensor, monitor).alias("r2"),
            F.max("promised").alias("expected_field_r2"),
        )
    )


def _channel_pairs(pairs: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Unpivot to one row per pair and channel, dropping rows where either value is missing."""
    channel_structs = [
        struct(
            lit(name).alias("channel"),
            col(name).alias("sensor"),
            (col(f"{name}_ref") * MONITOR_FACTORS[name]).alias("monitor"),
        )
        for name in channels
    ]
    unpivoted = pairs.select("sn", "hour_utc", inline(array(*channel_structs)))
    return unpivoted.dropna(subset=["sensor", "monitor"])


def _agreement_metrics() -> list[Column]:
    sensor = col("sensor")
    monitor = col("monitor")
    return [
        count("*").alias("n_pairs"),
        avg(sensor).alias("sensor_mean"),
        avg(monitor).alias("monitor_mean"),
        avg(sensor - monitor).alias("bias"),
        rmse(sensor, monitor).alias("rmse"),
        correlation(sensor, monitor).alias("r"),
    ]
