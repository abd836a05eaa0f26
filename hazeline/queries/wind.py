"""Queries for per-site wind statistics and pollution by wind direction."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.config import DEFAULTS
from hazeline.functions.times import within_last
from hazeline.operators import wind
from hazeline.sources.snapshot import DEFAULT_AS_OF, Snapshot


def wind_rose(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Bin each sensor's recent wind readings by direction and speed."""
    wind_df = Snapshot(spark, data_dir)["sensor_wind"]
    return wind.wind_rose(wind_df.filter(within_last(DEFAULTS.wind_window, as_of)))


def hourly_wind_circular_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mean wind speed, circular mean direction and steadiness."""
    return wind.aggregate_hourly_wind(Snapshot(spark, data_dir)["sensor_wind"])


def pollution_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sensor's PM2.5 by the direction the wind came from."""
    snapshot = Snapshot(spark, data_dir)
    return wind.compute_pollution_rose(snapshot["sensor_data"], snapshot["sensor_wind"])
