"""Append-only ledger of completed runs. Gaps in the ledger indicate silent failures."""

import time
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hazeline.config import DEFAULTS, Settings
from hazeline.functions.times import to_utc
from hazeline.operators.audits import summarize_finished_runs
from hazeline.operators.payloads import parse_pulls
from hazeline.plans.ingest import IngestReport
from hazeline.schemas import LEDGER
from hazeline.session import cached, freeze, create_small_dataframe
from hazeline.sources.tables import Table


def record_run(
    ledger: Table,
    run_at: datetime,
    report: IngestReport,
    hourly_rows: int,
    start_time: float,
) -> None:
    """Append a run record to the ledger. `start_time` is a `time.monotonic()` value."""
    record = {
        "run_at": to_utc(run_at),
        "n_rows": report.staged_rows,
        "failures": report.failures,
        "hourly_rows": hourly_rows,
        "elapsed_min": _minutes_since(start_time),
    }
    ledger.append(create_small_dataframe(ledger.spark, [record], LEDGER))


def record_landed_runs(
    ledger: Table, pulls: DataFrame, readings: DataFrame, settings: Settings = DEFAULTS
) -> int:
    """Append a record for each completed run in the reading `pulls` that isn't in the ledger.

    `readings` is the store's state before the first of those runs. The runs are processed in one
    batch, so they share the same elapsed time. Returns the number of records appended.
    """
    start_time = time.monotonic()
    with cached(parse_pulls(pulls, {})) as parsed:
        runs = summarize_finished_runs(parsed, readings, settings)
        new_runs = freeze(runs.join(ledger.read(), "run_at", "left_anti"))
    return ledger.append(
        new_runs.withColumn("elapsed_min", lit(_minutes_since(start_time)))
    )


def _minutes_since(start_time: float) -> float:
    return round((time.monotonic() - start_time) / 60, 1)
