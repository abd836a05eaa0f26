"""Wind aggregations. Directions are binned or averaged as vectors, never averaged as scalars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    hypot,
    isnotnull,
    least,
    lit,
    radians,
    sin,
    try_divide,
    when,
)

from hazeline.config import DEFAULTS, Settings
from hazeline.functions.compass import bearing, compass_sector
from hazeline.functions.stats import all_of
from hazeline.functions.times import hour_of
from hazeline.schemas import KEY

SECTORS = 16
SPEED_BANDS = (0, 2, 4, 6, 10)
_MIN_RESULTANT_LENGTH = 1e-9


def filter_complete_wind(wind: DataFrame) -> DataFrame:
    """Return readings with non-null wind speed and direction."""
    return wind.filter(isnotnull("ws") & isnotnull("wd"))


def wind_rose(
    wind: DataFrame,
    settings: Settings = DEFAULTS,
    n_sectors: int = SECTORS,
    speed_bands: Sequence[int] = SPEED_BANDS,
) -> DataFrame:
    """Count readings per sensor, compass sector and speed band (labelled by its lower bound)."""
    band = coalesce(*[when(col("ws") >= low, low) for low in sorted(speed_bands)[::-1]])
    counts = (
        _with_sector(wind, n_sectors, settings)
        .groupBy("sn", "sector", band.alias("speed_from"))
        .agg(count("*").alias("n_obs"))
    )
    return counts.withColumn("share", _share_of_sensor_total("n_obs"))


def compute_pollution_rose(
    readings: DataFrame,
    wind: DataFrame,
    settings: Settings = DEFAULTS,
    n_sectors: int = SECTORS,
) -> DataFrame:
    """Aggregate PM2.5 per sensor and wind direction sector, joining on sensor and timestamp."""
    particulates = readings.select(*KEY, "pm25").filter(isnotnull("pm25"))
    sector_stats = (
        particulates.join(_with_sector(wind, n_sectors, settings), KEY)
        .groupBy("sn", "sector")
        .agg(
            count("*").alias("n_obs"),
            avg("pm25").alias("pm25_mean"),
            F.max("pm25").alias("pm25_max"),
            avg("ws").alias("ws_mean"),
            F.sum("pm25").alias("load"),
        )
    )
    return sector_stats.withColumn("pm25_share", _share_of_sensor_total("load")).drop(
        "load"
    )


def aggregate_hourly_wind(wind: DataFrame) -> DataFrame:
    """Compute the mean speed and circular mean direction per sensor-hour.

    `steadiness` is the mean resultant length, from 0 (directions cancel, mean undefined) to 1.
    """
    angle = radians("wd")
    east = avg(sin(angle))
    north = avg(cos(angle))
    resultant_length = least(hypot(east, north), lit(1.0))
    has_mean_direction = resultant_length >= _MIN_RESULTANT_LENGTH
    return (
        filter_complete_wind(wind)
        .groupBy("sn", hour_of())
        .agg(
            count("*").alias("n_obs"),
            avg("ws").alias("ws_mean"),
            when(has_mean_direction, bearing(east, north)).alias("wd_mean"),
            when(has_mean_direction, resultant_length)
            .otherwise(0.0)
            .alias("steadiness"),
        )
    )


def _with_sector(wind: DataFrame, n_sectors: int, settings: Settings) -> DataFrame:
    in_range = all_of(
        col(name).between(*settings.plausible[name]) for name in ("ws", "wd")
    )
    return wind.filter(in_range).withColumn(
        "sector", compass_sector(col("wd"), n_sectors)
    )


def _share_of_sensor_total(column: str) -> Column:
    return try_divide(column, F.sum(column).over(Window.partitionBy("sn")))
