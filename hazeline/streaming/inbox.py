"""A checkpointed streaming source over a landing directory of Parquet files."""

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hazeline.functions.times import format_interval
from hazeline.session import cached
from hazeline.sources.files import Location
from hazeline.sources.tables import conform_to_schema, land

Clock = Callable[[], datetime]
BatchHandler = Callable[[DataFrame], object]

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def wall_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class Inbox:
    """A streaming file source. Files must land in id order, and each job needs its own `checkpoint`.

    `every` sets the processing-time trigger interval. Without it, the job processes the available
    files and stops, which suits a cluster that is started on a schedule.

    Spark coalesces batch shuffle partitions, but never streaming state partitions. Set
    `state_partitions` if the session's shuffle partition count is too high for the state store;
    the count is fixed when the checkpoint is created.
    """

    folder: Location
    checkpoint: Location
    every: timedelta | None = None
    state_partitions: int | None = None

    def read(self, schema: StructType) -> DataFrame:
        """Read incoming files as a streaming DataFrame."""
        reader = self.folder.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.folder.path)

    def read_with_heartbeat(self, schema: StructType) -> DataFrame:
        """Read incoming files, forcing a micro-batch on every trigger even if there are none.

        A polling query on this stream is never idle, so `processAllAvailable` would block forever.
        """
        rate_reader = self.folder.spark.readStream.format("rate-micro-batch")
        heartbeat_df = (
            rate_reader.options(rowsPerBatch=1, numPartitions=1)
            .load()
            .filter(col("value") < 0)
        )
        return self.read(schema).union(conform_to_schema(heartbeat_df, schema))

    def start(
        self, stream_df: DataFrame, handler: BatchHandler, *, cache: bool = True
    ) -> StreamingQuery:
        """Start a query that calls `handler` on each micro-batch. A restart may replay the last one.

        Disable `cache` if the handler reads its batch only once.
        """

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with cached(batch_df) if cache else nullcontext():
                handler(batch_df)

        return self._writer(stream_df).foreachBatch(process_batch).start()

    def start_aggregation(
        self, aggregated_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Start an aggregation in update mode, passing each batch's updated rows to `handler`."""
        writer = self._writer(aggregated_df).outputMode("update")
        # A query copies the session config at startup, so the override can be reverted afterwards.
        conf = self.folder.spark.conf
        original_partitions = conf.get(_SHUFFLE_PARTITIONS)
        conf.set(_SHUFFLE_PARTITIONS, self.state_partitions or original_partitions)
        try:
            return writer.foreachBatch(
                lambda updates_df, _: handler(updates_df)
            ).start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS, original_partitions)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint.path
        )
        if self.every:
            return writer.trigger(processingTime=format_interval(self.every))
        return writer.trigger(availableNow=True)


def update_latest_delivery_time(
    state_file: Location, deliveries_df: DataFrame
) -> datetime | None:
    """Update and return the high-water mark of `delivered_at`, persisted in `state_file`."""
    batch_max = deliveries_df.agg(F.max("delivered_at")).toArrow()[0][0].as_py()
    stored_times = [
        datetime.fromisoformat(value) for value in state_file.read_json().values()
    ]
    latest_time = max(filter(None, [batch_max, *stored_times]), default=None)
    if latest_time and latest_time not in stored_times:
        state_file.write_json({"delivered_at": latest_time.isoformat()})
    return latest_time


def replay(
    feed_df: DataFrame,
    id_column: str,
    folder: Location,
    job: Callable[[Inbox], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay a recorded feed through a streaming job in id order, in batches of roughly equal size.

    The job stops after each batch and resumes from its checkpoint under `folder`.
    """
    parallelism = folder.spark.sparkContext.defaultParallelism
    record_id = col(id_column)
    inbox = Inbox(folder / "inbox", folder / "progress", state_partitions=parallelism)
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = feed_df.agg(percentile_approx(record_id, quantiles)).first()[0] or []
    for lower_bound, upper_bound in pairwise(
        [None, *sorted(set(boundaries[:-1])), None]
    ):
        batch_df = (
            feed_df if lower_bound is None else feed_df.filter(record_id > lower_bound)
        )
        batch_df = (
            batch_df
            if upper_bound is None
            else batch_df.filter(record_id <= upper_bound)
        )
        land(batch_df, inbox.folder)
        job(inbox).awaitTermination()
