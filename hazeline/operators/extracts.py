"""Dashboard extracts, each filtered to a lookback window to keep its size bounded."""

from datetime import datetime

from pyspark.sql import DataFrame

from hazeline.config import DEFAULTS, Settings
from hazeline.functions.times import within_last
from hazeline.operators.wind import filter_complete_wind
from hazeline.schemas import HISTORY, MINUTE_FEED, WIND_FEED


def hourly_history(
    hourly: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the labelled, calibrated hourly rows that start within the history window."""
    recent = hourly.filter(within_last(settings.history_window, as_of, "hour_utc"))
    return recent.select(HISTORY.names)


def minute_feed(
    readings: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return recent uncalibrated readings at full resolution."""
    return readings.filter(within_last(settings.feed_window, as_of)).select(
        MINUTE_FEED.names
    )


def wind_feed(
    wind: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return recent complete wind readings at full resolution, for the dashboard to bin."""
    recent = wind.filter(within_last(settings.wind_window, as_of))
    return filter_complete_wind(recent).select(WIND_FEED.names)
