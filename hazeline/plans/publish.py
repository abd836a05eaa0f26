"""Publish precomputed dashboard files, so no computation is needed on page load."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from hazeline.config import DEFAULTS, Settings
from hazeline.functions.times import to_utc
from hazeline.operators.extracts import hourly_history, minute_feed, wind_feed
from hazeline.operators.spans import compute_store_stats
from hazeline.operators.status import (
    get_latest_readings,
    compute_sensor_status,
    get_status_lookback,
)
from hazeline.plans.summary import HistorySummary
from hazeline.session import run_in_parallel
from hazeline.sources.exports import (
    FEED,
    FEED_CSV,
    HISTORY,
    LATEST,
    STATUS,
    WIND_FEED,
    Artifact,
    ExportFolder,
)
from hazeline.sources.tables import DatePartitionedTable

log = logging.getLogger(__name__)

# Returns at least the stored readings from a timestamp on, like `DatePartitionedTable.read_from`.
ReadingsLoader = Callable[[datetime], DataFrame]


def publish_dashboard(
    exports: ExportFolder,
    load_readings: ReadingsLoader,
    hourly: DatePartitionedTable,
    history: HistorySummary,
    as_of: datetime,
    calibration: str,
    settings: Settings = DEFAULTS,
) -> dict[str, Any]:
    """Overwrite the five air-quality files for one `as_of`, then write and return their manifest.

    Each export reads only its own time window. Values that depend on the full history, such as when
    an offline sensor was last seen, come from `history`, which must be up to date.
    """
    now, last_seen = to_utc(as_of), history.last_seen
    feed = minute_feed(load_readings(now - settings.feed_window), now, settings)
    datasets = {
        LATEST: get_latest_readings(
            load_readings(now - settings.latest_window), now, settings
        ),
        STATUS: compute_sensor_status(
            load_readings(now - get_status_lookback(settings)),
            now,
            settings,
            sightings=last_seen,
        ),
        HISTORY: hourly_history(
            hourly.read_from(now - settings.history_window), now, settings
        ),
        FEED: feed,
        FEED_CSV: feed,
    }
    stats_df = compute_store_stats(history.days)
    stats, n_sensors = run_in_parallel(exports.spark, stats_df.first, last_seen.count)
    with exports.publishing(datasets, now) as manifest:
        manifest.update(stats.asDict(), n_sensors=n_sensors, calibration=calibration)
        manifest["feed_rows"] = manifest["rows"][FEED.name]
    log.info("published rows: %s", manifest["rows"])
    return manifest


def publish_wind(
    exports: ExportFolder,
    wind: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> int:
    """Overwrite the wind file and return its row count."""
    n_rows = exports.publish(WIND_FEED, wind_feed(wind, as_of, settings), as_of)
    log.info("published %d wind rows", n_rows)
    return n_rows


def summarise_exports(
    exports: ExportFolder, now: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each export's freshness, row count and sensor count, read from its fixed path."""

    def summarise_artifact(artifact: Artifact) -> DataFrame:
        generated_at = exports.announcement(artifact)["generated_utc"]
        age = to_utc(now) - datetime.fromisoformat(generated_at)
        return exports.read(artifact).agg(
            lit(artifact.name).alias("artifact"),
            lit(generated_at).alias("generated_utc"),
            lit(age > settings.export_stale_after).alias("stale"),
            count("*").alias("n_rows"),
            count_distinct("sn").alias("n_sensors"),
        )

    return reduce(
        DataFrame.union,
        map(summarise_artifact, (LATEST, STATUS, HISTORY, FEED, FEED_CSV, WIND_FEED)),
    )
