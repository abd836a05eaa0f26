"""Full-history statistics, computed incrementally from the changed date partitions."""

import logging
from collections import Counter
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from hazeline.functions.labels import PM_REASONS
from hazeline.functions.times import date_of
from hazeline.operators.calibration import MODELS
from hazeline.schemas import SPANS
from hazeline.session import run_in_parallel, create_small_dataframe
from hazeline.sources.tables import Dates, DatePartitionedTable
from hazeline.sources.workspace import Workspace

log = logging.getLogger(__name__)

_TIMESTAMP_COLUMNS = ("first_obs", "last_obs")


@dataclass(frozen=True)
class HistorySummary:
    """`days` holds one fleet-wide span per date; `last_seen` holds each sensor's latest timestamp.

    `hours` holds hourly row counts: in total, per calibrated column and per label.
    """

    days: DataFrame
    last_seen: DataFrame
    hours: Counter[str]


def summarise_history(workspace: Workspace) -> HistorySummary:
    """Summarise the hourly table, reading only the partitions written since the last summary."""
    hourly = workspace.hourly
    last_seen = workspace.last_seen

    def process_dates(dates: Dates) -> dict[date, dict[str, Any]]:
        stats_by_date, _ = run_in_parallel(
            workspace.spark,
            lambda: _collect_daily_stats(hourly.read(dates)),
            lambda: _update_last_seen(workspace, dates),
        )
        return stats_by_date

    daily_stats = hourly.per_day("summary", process_dates).values()
    if not last_seen.exists() or not daily_stats:
        _update_last_seen(workspace, hourly.dates())
    hour_counts = sum((Counter(row["hours"]) for row in daily_stats), Counter())
    log.info("stored hours: %s", dict(hour_counts))
    spans = [
        row | {name: datetime.fromisoformat(row[name]) for name in _TIMESTAMP_COLUMNS}
        for row in daily_stats
    ]
    return HistorySummary(
        create_small_dataframe(workspace.spark, spans, SPANS),
        last_seen.read(),
        hour_counts,
    )


def count_stored_rows(store: DatePartitionedTable) -> int:
    """Return the store's total row count, scanning only partitions written since the last count."""

    def count_by_date(dates: Dates) -> dict[date, int]:
        return dict(store.read(dates).groupBy(date_of()).count().collect())

    return sum(store.per_day("rows", count_by_date).values())


def _collect_daily_stats(hourly_df: DataFrame) -> dict[date, dict[str, Any]]:
    counts = struct(
        count("*").alias("n_hours"),
        *[count(model.output).alias(f"{model.output}_hours") for model in MODELS],
        *[count_if(col("pm_status") == label).alias(label) for label in PM_REASONS],
    )
    daily_stats = hourly_df.groupBy(date_of("hour_utc")).agg(
        F.sum("n_obs").alias("n_obs"),
        F.min("first_obs").cast("string").alias("first_obs"),
        F.max("last_obs").cast("string").alias("last_obs"),
        counts.alias("hours"),
    )
    return {row.pop("obs_date"): row for row in daily_stats.toArrow().to_pylist()}


def _update_last_seen(workspace: Workspace, dates: Dates) -> None:
    """Update each sensor's last-seen time. Merging is safe because a date never loses readings."""
    hourly = workspace.hourly
    table = workspace.last_seen

    def get_latest_timestamps(df: DataFrame) -> DataFrame:
        return df.groupBy("sn").agg(F.max("last_obs").alias("timestamp"))

    table.recover()
    if table.exists() and hourly.dates().difference(dates):
        updates = hourly.read(dates).select("sn", "last_obs")
        table.rewrite(lambda stored: get_latest_timestamps(updates.union(stored)))
    else:
        table.overwrite(get_latest_timestamps(hourly.read()))
