"""Sensor reporting sessions, reporting gaps and the time range of the store.

A span is an interval of one sensor's readings within a UTC date: `sn, first_obs, last_obs, n_obs`.
Rows of the hourly table are valid spans, so these functions need not scan minute-level data.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
)

from hazeline.config import DEFAULTS, Settings
from hazeline.functions.times import (
    format_timestamp,
    date_of,
    hours_between,
    timestamp_literal,
    floor_timestamp,
    within_last,
)
from hazeline.schemas import SPANS


def to_point_spans(readings: DataFrame) -> DataFrame:
    """Convert each reading to a zero-length span, for summaries that aggregate downstream."""
    timestamp = col("timestamp")
    return readings.select(
        "sn",
        timestamp.alias("first_obs"),
        timestamp.alias("last_obs"),
        lit(1).alias("n_obs"),
    )


def build_contiguous_spans(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate readings into time buckets too short to contain an offline gap.

    Downstream windows then sort only a few rows per day, even for a high-frequency sensor.
    """
    buckets = readings.groupBy(
        "sn", date_of(), floor_timestamp(settings.offline_after, "timestamp")
    ).agg(
        F.min("timestamp").alias("first_obs"),
        F.max("timestamp").alias("last_obs"),
        count("*").alias("n_obs"),
    )
    return buckets.select(SPANS.names)


def reporting_gaps(
    spans: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find gaps longer than the offline threshold. `first_after` is null for an ongoing gap."""
    sensor_window = Window.partitionBy("sn").orderBy("first_obs")
    candidate_gaps = spans.select(
        "sn",
        col("last_obs").alias("last_before"),
        lead("first_obs").over(sensor_window).alias("first_after"),
    )
    start = col("last_before")
    end = coalesce("first_after", timestamp_literal(as_of))
    gaps = candidate_gaps.filter(end > start + lit(settings.offline_after))
    return gaps.withColumn("gap_hours", hours_between(start, end))


def build_reporting_sessions(
    spans: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize spans at offline gaps and flag whether each sensor's latest session is active."""
    sensor_window = Window.partitionBy("sn").orderBy("first_obs")
    timeout_at = lag("last_obs").over(sensor_window) + lit(settings.offline_after)
    is_last = lead("first_obs").over(sensor_window).isNull()
    is_online = is_last & within_last(settings.offline_after, as_of, "last_obs")
    return (
        spans.withColumns(
            {"reopens": col("first_obs") > timeout_at, "online": is_online}
        )
        .withColumn("session", count_if("reopens").over(sensor_window))
        .groupBy("sn", "session")
        .agg(
            F.min("first_obs").alias("session_start"),
            F.max("last_obs").alias("session_end"),
            F.sum("n_obs").alias("n_readings"),
            bool_or("online").alias("still_online"),
        )
        .drop("session")
    )


def compute_store_stats(spans: DataFrame) -> DataFrame:
    """Return one row with the exact reading count and the first and last timestamps as strings."""
    return spans.agg(
        coalesce(F.sum("n_obs"), lit(0)).alias("n_records"),
        format_timestamp(F.min("first_obs")).alias("first_obs"),
        format_timestamp(F.max("last_obs")).alias("last_obs"),
    )
