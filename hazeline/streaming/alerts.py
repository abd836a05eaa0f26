"""Alerts: an append-only log of status changes, emitted even when the feed delivers no data.

Statuses are evaluated at every hour boundary (tick) that the job's clock has passed, using the
data delivered by then. A delivery that arrives after its tick was evaluated counts from the next
one. Per-sensor state holds the three timestamps that determine status, plus updates for pending
ticks. Revisions can't retract those timestamps here; use `keep_sensor_status` for that.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from hazeline.config import DEFAULTS, Settings
from hazeline.functions.labels import (
    STATUS_TIMESTAMP_COLUMNS,
    OFFLINE,
    reading_status_timestamps,
    status_at,
)
from hazeline.functions.times import HOUR, timestamp_literal, ceil_to_hour
from hazeline.operators.payloads import clean_records
from hazeline.plans.ingest import get_distinct_dates
from hazeline.schemas import BOOLEAN, DELIVERIES, STRING, TIMESTAMP, schema
from hazeline.session import cached
from hazeline.sources.tables import Table
from hazeline.sources.workspace import Workspace
from hazeline.streaming.inbox import Clock, Inbox, wall_clock

_STATE_SCHEMA = schema(
    sn=STRING,
    **dict.fromkeys(["tick", *STATUS_TIMESTAMP_COLUMNS], TIMESTAMP),
    judged=BOOLEAN,
)


def log_status_changes(
    inbox: Inbox,
    workspace: Workspace,
    clock: Clock = wall_clock,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Append a row to `workspace.status_changes` for each tick where a sensor's status changes."""
    state = Table(workspace.live / "alert_evidence", _STATE_SCHEMA)
    alerts = workspace.status_changes

    def process_batch(batch_df: DataFrame) -> None:
        state.recover()
        last_tick_micros = (
            state.read().filter("judged").agg(unix_micros(F.max("tick"))).first()[0]
        )
        last_tick = timestamp_micros(lit(last_tick_micros).cast("long"))
        cutoff = greatest(
            ceil_to_hour(timestamp_literal(clock())) - lit(HOUR), last_tick
        )
        tick = greatest(ceil_to_hour("delivered_at"), last_tick + lit(HOUR))
        status_timestamps = reading_status_timestamps(settings)
        updates_df = clean_records(batch_df, settings).select(
            "sn", tick, *status_timestamps, lit(False)
        )

        # Write the log before the state and skip existing keys, so replaying a batch is idempotent.
        with cached(
            _detect_status_changes(state.read().union(updates_df), cutoff, settings)
        ) as changes_df:
            alerts.insert_absent(
                get_distinct_dates(changes_df, "changed_at"), changes_df
            )
        state.rewrite(
            lambda state_df: _compact_evidence(state_df.union(updates_df), cutoff)
        )

    return inbox.start(inbox.read_with_heartbeat(DELIVERIES), process_batch)


def _detect_status_changes(
    state_df: DataFrame, cutoff: Column, settings: Settings
) -> DataFrame:
    """Return the status changes at unevaluated ticks up to and including `cutoff`."""
    sensor_window = Window.partitionBy("sn").orderBy("tick")
    step = lit(HOUR)
    end_tick = least(lead("tick").over(sensor_window) - step, cutoff)
    cumulative_df = _aggregate_by_tick(state_df.filter(col("tick") <= cutoff)).select(
        "sn",
        when(col("judged"), col("tick")).alias("judged_at"),
        sequence("tick", end_tick, step).alias("ticks"),
        *[
            F.max(name).over(sensor_window).alias(name)
            for name in STATUS_TIMESTAMP_COLUMNS
        ],
    )
    return (
        cumulative_df.withColumn("tick", explode("ticks"))
        .withColumn("status", status_at(col("tick"), settings))
        .withColumn("previous_status", lag("status", 1, OFFLINE).over(sensor_window))
        .filter("status != previous_status AND tick IS DISTINCT FROM judged_at")
        .select("sn", col("tick").alias("changed_at"), "previous_status", "status")
    )


def _compact_evidence(state_df: DataFrame, cutoff: Column) -> DataFrame:
    """Collapse each sensor's ticks up to `cutoff` into a single evaluated row at `cutoff`."""
    tick = col("tick")
    clamped_df = state_df.withColumns(
        {"tick": greatest(tick, cutoff), "judged": tick <= cutoff}
    )
    return _aggregate_by_tick(clamped_df)


def _aggregate_by_tick(state_df: DataFrame) -> DataFrame:
    max_exprs = [
        F.max(name).alias(name) for name in (*STATUS_TIMESTAMP_COLUMNS, "judged")
    ]
    return state_df.groupBy("sn", "tick").agg(*max_exprs)
