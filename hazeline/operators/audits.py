"""Ingestion audits: late-arriving data, value provenance and run summaries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnotnull,
    lag,
    last,
    lit,
    row_number,
    shiftright,
    struct,
    unix_micros,
    when,
)

from hazeline.config import DEFAULTS, Settings
from hazeline.functions.times import hour_of
from hazeline.operators.merge import get_latest_versions
from hazeline.operators.payloads import (
    FATAL,
    PROCESSED,
    PULL_ORDER,
    flatten_records,
    health_aggregates,
)
from hazeline.schemas import CHANNELS, KEY

# Delivery ids are unique, so dropping this many low bits groups them into slices of bounded size.
SLICE_BITS = 14


def delivery_lags(deliveries: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count new readings, duplicates and revisions by delivery lag in UTC calendar days.

    Each delivery is compared with the previous one for the same key. To avoid skew from frequently
    redelivered keys, the first window is partitioned by key and delivery id slice. A second window
    then compares only the first delivery of each slice with the last one of the previous slice.
    """
    records = deliveries.filter(isnotnull("timestamp")).select(
        *KEY,
        "delivery_id",
        shiftright("delivery_id", SLICE_BITS).alias("slice"),
        datediff("delivered_at", "timestamp").alias("lag_days"),
        struct(*CHANNELS).alias("sent"),
    )
    slice_window = Window.partitionBy(*KEY, "slice").orderBy("delivery_id")
    full_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sliced = records.withColumns(
        {
            "before": lag("sent").over(slice_window),
            "closing": last("sent").over(full_frame),
        }
    )
    # Deliveries whose predecessor is already known get single-row partitions in the second window.
    resolved_id = when(isnotnull("before"), col("delivery_id"))
    cross_slice_window = Window.partitionBy(*KEY, resolved_id).orderBy("slice")
    previous_slice_last = lag("closing").over(cross_slice_window)
    with_previous = sliced.withColumn("before", coalesce("before", previous_slice_last))

    previous, current = col("before"), col("sent")
    lag_counts = with_previous.groupBy("lag_days").agg(
        count_if(previous.isNull()).alias("n_new"),
        count_if(previous == current).alias("n_repeats"),
        count_if(previous != current).alias("n_revisions"),
        count_if(previous["pm25"].isNotNull() & current["pm25"].isNull()).alias(
            "n_pm25_erased"
        ),
    )
    return lag_counts.withColumn(
        "within_window", col("lag_days") < settings.repair_days
    )


def extract_source_values(pulls: DataFrame, source_keys: list[str]) -> DataFrame:
    """Unpivot the given top-level keys of each reading's latest record into `candidate` rows."""
    field_paths = {f"value_{i}": (key,) for i, key in enumerate(source_keys)}
    records = flatten_records(pulls, field_paths).filter(isnotnull("timestamp"))
    candidates = [
        struct(lit(key).alias("candidate"), col(name).alias("value"))
        for name, key in zip(field_paths, source_keys)
    ]
    return get_latest_versions(records, PULL_ORDER).select(
        *KEY, inline(array(*candidates))
    )


def match_provenance(
    readings: DataFrame, channel: str, candidates: DataFrame
) -> DataFrame:
    """Score each candidate from `extract_source_values` against a stored channel, per sensor.

    The best match should be the source field that the curves were fitted on. Applying them to a
    different field would correct its values twice.
    """
    scores = (
        readings.filter(isnotnull(channel))
        .join(candidates.filter(isnotnull("value")), KEY)
        .groupBy("sn", "candidate")
        .agg(
            count("*").alias("n_compared"),
            avg(F.abs(col(channel) - col("value"))).alias("mean_abs_diff"),
        )
    )
    rank_window = Window.partitionBy("sn").orderBy(
        F.round("mean_abs_diff", 6), "candidate"
    )
    return scores.withColumn("best", row_number().over(rank_window) == 1)


def summarize_finished_runs(
    parsed_pulls: DataFrame, readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report records, failures and published history rows per run that passed the health check.

    `readings` is the state of the store before the first run in `parsed_pulls`. A sensor-hour is
    added to the history by the first run that contains it and expires once it falls outside the
    history window, so one cumulative sum over those events gives the row count for every run.
    """
    runs = (
        parsed_pulls.groupBy("run_at")
        .agg(*health_aggregates(PROCESSED))
        .filter(col("verdict") != FATAL)
        .select("run_at", col("staged_rows").alias("n_rows"), "failures")
        .withColumn("moment", unix_micros("run_at"))
    )
    timeline = runs.join(
        _history_changes(parsed_pulls, readings, settings), "moment", "full"
    )
    # This unpartitioned window has one row per run and per clock hour, regardless of fleet size.
    running_total = F.sum("change").over(Window.orderBy("moment"))
    return (
        timeline.withColumn("hourly_rows", coalesce(running_total, lit(0)))
        .filter(isnotnull("run_at"))
        .select("run_at", "n_rows", "failures", "hourly_rows")
    )


def _history_changes(
    parsed_pulls: DataFrame, readings: DataFrame, settings: Settings
) -> DataFrame:
    """The net number of sensor-hours that enter the history at each moment, in microseconds."""
    before_all_runs = lit(-(2**62))
    stored_hours = readings.select("sn", hour_of(), before_all_runs.alias("known"))
    pulled_hours = parsed_pulls.filter(isnotnull("timestamp")).select(
        "sn", hour_of(), unix_micros("run_at").alias("known")
    )
    expires_at = unix_micros(col("hour_utc") + lit(settings.history_window)) + 1

    def build_event(event_time: Column, delta: int) -> Column:
        return struct(event_time.alias("moment"), lit(delta).alias("change"))

    return (
        stored_hours.unionByName(pulled_hours)
        .groupBy("sn", "hour_utc")
        .agg(F.min("known").alias("enters"))
        .filter(col("enters") < expires_at)
        .select(
            inline(array(build_event(col("enters"), 1), build_event(expires_at, -1)))
        )
        .groupBy("moment")
        .agg(F.sum("change").alias("change"))
    )
