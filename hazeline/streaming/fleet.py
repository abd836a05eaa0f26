"""Streaming jobs for live fleet views: latest readings, sensor status and reporting sessions.

These views depend on the current time, so every trigger refreshes them even if no data arrives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, max_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hazeline.config import DEFAULTS, Settings
from hazeline.functions.times import to_utc, within_last
from hazeline.operators.merge import upsert
from hazeline.operators.payloads import clean_records
from hazeline.operators.spans import build_reporting_sessions, build_contiguous_spans
from hazeline.operators.status import compute_sensor_status, get_status_lookback
from hazeline.plans.ingest import DELIVERY_ORDER, get_distinct_dates
from hazeline.schemas import CHANNELS, DELIVERIES, KEY, POSITION, SIGHTINGS, SPANS
from hazeline.session import cached
from hazeline.sources.tables import DatePartitionedTable, Table
from hazeline.sources.workspace import Workspace
from hazeline.streaming.inbox import Clock, Inbox, wall_clock

_STATUS_INPUTS = StructType([DELIVERIES[name] for name in (*KEY, "pm25", "temp")])


def keep_latest_readings(
    inbox: Inbox,
    workspace: Workspace,
    clock: Clock = wall_clock,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Maintain the latest reading for each active sensor in `workspace.latest`.

    The streaming aggregation holds one state row per sensor and emits only updated sensors. As in
    the store, a reading takes its values from its last delivery and its position from its first.
    """
    last_delivery_order = struct("timestamp", "delivery_id")
    first_delivery_order = struct("timestamp", bitwise_not("delivery_id"))
    latest_df = (
        clean_records(inbox.read_with_heartbeat(DELIVERIES), settings)
        .groupBy("sn")
        .agg(
            F.max("timestamp").alias("timestamp"),
            max_by(struct(*POSITION), first_delivery_order).alias("position"),
            max_by(struct(*CHANNELS), last_delivery_order).alias("channels"),
        )
        .select(*KEY, "position.*", "channels.*")
    )

    def process_batch(updates_df: DataFrame) -> None:
        def upsert_and_expire(existing_df: DataFrame) -> DataFrame:
            merged_df = existing_df.join(updates_df, "sn", "left_anti").unionByName(
                updates_df.select(existing_df.columns)
            )
            return merged_df.filter(within_last(settings.latest_window, clock()))

        with cached(updates_df):
            workspace.latest.rewrite(upsert_and_expire)

    return inbox.start_aggregation(latest_df, process_batch)


def keep_sensor_status(
    inbox: Inbox,
    workspace: Workspace,
    clock: Clock = wall_clock,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Recompute `workspace.status` for all sensors on every trigger, so inactive ones go offline.

    A revision can retract the only PM value that kept a sensor `ok`, so readings within the status
    lookback window are retained. For older readings, only each sensor's last-seen time is stored.
    """
    recent_table = Table(workspace.live / "recent_readings", _STATUS_INPUTS)
    lookback = get_status_lookback(settings)

    def process_batch(deliveries_df: DataFrame) -> None:
        now = to_utc(clock())
        in_window = within_last(lookback, now)
        updates_df = clean_records(deliveries_df, settings).filter(in_window)
        recent_table.rewrite(
            lambda existing_df: upsert(
                existing_df.filter(in_window), updates_df, DELIVERY_ORDER
            )
        )

        def recompute_status(previous_df: DataFrame) -> DataFrame:
            seen_keys_df = (
                deliveries_df.select(KEY)
                .dropna()
                .union(previous_df.select("sn", "last_seen"))
            )
            return compute_sensor_status(
                recent_table.read(), now, settings, sightings=seen_keys_df
            )

        workspace.status.rewrite(recompute_status)

    return inbox.start(inbox.read_with_heartbeat(DELIVERIES), process_batch)


def keep_reporting_sessions(
    inbox: Inbox,
    workspace: Workspace,
    clock: Clock = wall_clock,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Maintain `workspace.sessions`. A late reading may extend a session or merge two sessions.

    Lateness is unbounded, so every key must be retained. Keys are appended to a table from which
    each batch reads only its own date partitions. Sessions are built from spans, which are far
    fewer than keys. Only sensors in the batch are sessionized again; for the rest, only
    `still_online` is refreshed.
    """
    keys_table = DatePartitionedTable(workspace.live / "reading_keys", SIGHTINGS)
    spans_table = DatePartitionedTable(workspace.live / "spans", SPANS, "first_obs")

    def process_batch(batch_df: DataFrame) -> None:
        dates = get_distinct_dates(batch_df)
        sensors_df = batch_df.select("sn").distinct()
        now = clock()

        def replace_sensor_rows(
            existing_df: DataFrame, updates_df: DataFrame
        ) -> DataFrame:
            return existing_df.join(sensors_df, "sn", "left_anti").unionByName(
                updates_df
            )

        def rebuild_sessions(existing_df: DataFrame) -> DataFrame:
            is_recent = within_last(settings.offline_after, now, "session_end")
            refreshed_df = existing_df.withColumn(
                "still_online", col("still_online") & is_recent
            )
            sensor_spans_df = spans_table.read(None if dates else []).join(
                sensors_df, "sn", "left_semi"
            )
            return replace_sensor_rows(
                refreshed_df, build_reporting_sessions(sensor_spans_df, now, settings)
            )

        if dates:
            keys_table.insert_absent(dates, batch_df.distinct())
            new_spans_df = build_contiguous_spans(
                keys_table.read(dates), settings
            ).join(sensors_df, "sn", "left_semi")
            spans_table.rewrite_days(
                dates,
                lambda existing_df: replace_sensor_rows(existing_df, new_spans_df),
            )
        workspace.sessions.rewrite(rebuild_sessions)

    return inbox.start(
        inbox.read_with_heartbeat(DELIVERIES).select(KEY).dropna(), process_batch
    )
