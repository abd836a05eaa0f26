"""Plan which sensor-days to request and fetch them on the executors."""

import time
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sequence,
    size,
    spark_partition_id,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from hazeline.config import DEFAULTS, Settings
from hazeline.functions.times import timestamp_literal, trailing_date_range, to_utc
from hazeline.schemas import PULLS

# A source takes a request row and the attempt number, and returns the payload or raises.
Source = Callable[[Mapping[str, Any], int], str | None]

_IDS_PER_RUN = 10**9
_ROWS_PER_PARTITION = 1 << 33


class SourceError(Exception):
    """Raised when the source rejects a request. The message is recorded verbatim."""

    def __init__(self, message: str | None) -> None:
        super().__init__(message)
        self.message = message


def filter_to_repair_window(pulls: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Filter pulls to the trailing `days` dates ending on `as_of`."""
    return pulls.where(col("pull_date").between(*trailing_date_range(as_of, days)))


def build_pull_plan(devices: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Return one row per registered sensor and date in the repair window."""
    start, end = trailing_date_range(as_of, days)
    return devices.select(
        "sn", explode(sequence(lit(start), lit(end))).alias("pull_date")
    )


def compute_pull_progress(plan: DataFrame, pulls: DataFrame) -> DataFrame:
    """Count pulls per planned sensor-day and report whether the latest one returned a payload."""
    pull_stats = pulls.groupBy("sn", "pull_date").agg(
        count("*").alias("n_pulls"),
        F.max("pull_id").alias("last_pull_id"),
        max_by(isnotnull("payload"), "pull_id").alias("answered"),
    )
    has_payload = col("answered")
    state = (
        when(has_payload, "answered").when(~has_payload, "unanswered").otherwise("due")
    )
    return (
        plan.join(pull_stats, ["sn", "pull_date"], "left")
        .fillna({"n_pulls": 0})
        .withColumn("pull_state", state)
        .drop("answered")
    )


def assign_request_ids(plan: DataFrame, as_of: datetime, connections: int) -> DataFrame:
    """Split the plan into `connections` partitions and assign IDs above those of earlier runs.

    Each task sends one request at a time, so `connections` limits concurrency at the source.
    """
    row_index = monotonically_increasing_id() % _ROWS_PER_PARTITION
    base_id = int(to_utc(as_of).timestamp()) * _IDS_PER_RUN
    pull_id = lit(base_id) + row_index * connections + spark_partition_id()
    partitioned = plan.repartition(connections, "sn", "pull_date").sortWithinPartitions(
        "sn", "pull_date"
    )
    return partitioned.withColumns(
        {"pull_id": pull_id, "run_at": timestamp_literal(as_of)}
    )


def fetch(
    requests: DataFrame, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Send each request with retries and return one pull per request with its payload and errors.

    A None response counts as a failed attempt with no message and is retried without backoff.
    A request that exhausts its retries yields a null payload and does not affect the others.
    Write the result before using it, because every Spark action on it calls the source again.
    """
    max_attempts = settings.fetch_tries
    backoff_seconds = settings.retry_wait.total_seconds()
    arrow_schema = to_arrow_schema(PULLS)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                # Payloads can be several megabytes, so yield each one before fetching the next.
                pull = request | _fetch_with_retries(
                    source, request, max_attempts, backoff_seconds
                )
                yield pa.RecordBatch.from_pylist([pull], arrow_schema)

    return requests.mapInArrow(fetch_partition, PULLS)


def summarise_fetch_outcomes(
    pulls: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the attempt count, success flag, last error and payload size of each pull."""
    return pulls.select(
        "pull_id",
        "sn",
        "pull_date",
        least(size("errors") + 1, lit(settings.fetch_tries)).alias("attempts"),
        isnotnull("payload").alias("fetched"),
        try_element_at(array_compact("errors"), lit(-1)).alias("last_error"),
        octet_length("payload").cast("long").alias("payload_bytes"),
    )


def _fetch_with_retries(
    source: Source,
    request: Mapping[str, Any],
    max_attempts: int,
    backoff_seconds: float,
) -> dict[str, Any]:
    errors = []
    for attempt in range(1, max_attempts + 1):
        try:
            payload = source(request, attempt)
        except Exception as error:
            # Catch any client library exception so that one sensor-day cannot fail the whole task.
            is_source_error = isinstance(error, SourceError)
            errors.append(
                error.message if is_source_error else f"{type(error).__name__}: {error}"
            )
            time.sleep(backoff_seconds * attempt)
            continue
        if payload is not None:
            return {"errors": errors, "payload": payload}
        errors.append(None)
    return {"errors": errors, "payload": None}
