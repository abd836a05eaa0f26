"""Archive completed days and restore them to the store."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, to_date

from hazeline.config import DEFAULTS, Settings
from hazeline.functions.times import date_of, timestamp_literal
from hazeline.operators.archive import (
    REPLACE,
    WRITE,
    archive_drift,
    plan_archive,
    day_inventory,
)
from hazeline.operators.merge import find_new_rows
from hazeline.schemas import KEY
from hazeline.session import freeze, create_small_dataframe
from hazeline.sources.archive import Archive
from hazeline.sources.tables import Dates, DatePartitionedTable

log = logging.getLogger(__name__)

# Returns the stored readings for the given dates, like `DatePartitionedTable.read`.
DayReader = Callable[[Dates], DataFrame]


@dataclass(frozen=True)
class ArchiveReport:
    """The action taken for each day, the dates written and the number of days skipped."""

    plan: DataFrame
    written: list[date]
    skipped: int


def make_day_reader(readings: DataFrame) -> DayReader:
    """Create a `DayReader` for readings that aren't stored in a `DatePartitionedTable`."""
    day = to_date("timestamp")

    def read(dates: Dates) -> DataFrame:
        if not dates:
            return readings.filter(lit(False))
        # The range filter allows data skipping via Parquet statistics; `isin` alone does not.
        return readings.filter(
            day.between(min(dates), max(dates)) & day.isin(list(dates))
        )

    return read


def archive_days(
    archive: Archive,
    spans: DataFrame,
    read_days: DayReader,
    today: date,
    settings: Settings = DEFAULTS,
    *,
    dates: Dates | None = None,
    include_today: bool = False,
    from_store: bool = False,
) -> ArchiveReport:
    """Write, in one job, each completed day whose archive is missing, incomplete or unreadable.

    `spans` summarises the stored readings (for example, the hourly table). Pass the `dates` it
    covers to avoid scanning other archived days. Set `from_store` if `read_days` reads a
    `DatePartitionedTable`, whose sorted files are cheaper to copy.
    """
    archive.recover()
    inventory = day_inventory(spans, today, settings)
    plan = plan_archive(inventory, archive.row_counts(dates), today, include_today)
    # Collect the plan (one row per date) so it still reflects the archive before the write.
    plan_rows = plan.toArrow().sort_by("obs_date").to_pylist()
    dates_to_write = [
        row["obs_date"] for row in plan_rows if row["action"] in (WRITE, REPLACE)
    ]
    if dates_to_write:
        write = archive.copy_days if from_store else archive.replace_days
        write(read_days(dates_to_write))
    n_skipped = len(plan_rows) - len(dates_to_write)
    log.info("archive: %d days written, %d skipped", len(dates_to_write), n_skipped)
    return ArchiveReport(
        create_small_dataframe(archive.spark, plan_rows, plan.schema),
        dates_to_write,
        n_skipped,
    )


def summarise_archived_days(archive: Archive, dates: Dates | None = None) -> DataFrame:
    """Read the archive and return the row count, sensor count and latest timestamp per date."""
    by_date = archive.read(dates).groupBy(date_of())
    return by_date.agg(
        count("*").alias("n_rows"),
        count_distinct("sn").alias("n_sensors"),
        F.max("timestamp").alias("last_obs"),
    )


def count_archived_rows(archive: Archive, dates: Dates) -> DataFrame:
    """Return the archive's current row count per date as `rows_after`."""
    return summarise_archived_days(archive, dates).select(
        "obs_date", col("n_rows").alias("rows_after")
    )


def refresh_revised_days(archive: Archive, read_days: DayReader) -> DataFrame:
    """Rewrite archived days whose values differ from the store's, which row counts can't detect.

    Archive-only rows are preserved. Returns the differences for each day present in both.
    """
    archive.recover()
    drift = freeze(
        archive_drift(read_days(archive.dates()), archive.read()).withColumn(
            "rewritten", col("revised_rows") + col("added_rows") > 0
        )
    )
    is_stale = dict(drift.select("obs_date", "rewritten").collect())
    stale_dates = [day for day in is_stale if is_stale[day]]
    if stale_dates:
        stored = read_days(stale_dates)
        archive.rewrite_days(
            stale_dates,
            lambda archived: stored.unionByName(find_new_rows(stored, archived)),
        )
    return drift.join(count_archived_rows(archive, is_stale), "obs_date", "left")


def restore(store: DatePartitionedTable, archive: Archive, as_of: datetime) -> int:
    """Insert archived rows missing from the store and return their count. Existing rows are kept.

    If the archive is corrupt, log a warning with the affected dates and restore all readable rows,
    so that a single corrupt file cannot block a cold start.
    """

    def insert_missing(archived: DataFrame, presorted: bool = False) -> int:
        candidates = archived.withColumn("ingested_at", timestamp_literal(as_of))
        return store.insert_absent(archive.dates(), candidates, presorted=presorted)

    archive.recover()
    try:
        n_restored = insert_missing(
            archive.read(), presorted=not archive.has_single_files()
        )
    except (Py4JJavaError, PySparkException):
        unreadable = archive.audit().filter(col("file_state") == "unreadable")
        corrupt_dates = {row.file_date for row in unreadable.collect()}
        if not corrupt_dates:
            raise
        log.warning(
            "archived days are damaged: %s", ", ".join(map(str, sorted(corrupt_dates)))
        )
        salvaged = archive.salvage(corrupt_dates).dropDuplicates(KEY)
        n_restored = insert_missing(
            archive.read(archive.dates() - corrupt_dates).unionByName(salvaged)
        )
    log.info("restored %d rows from the archive", n_restored)
    return n_restored


def restore_if_missing(
    store: DatePartitionedTable, archive: Archive, as_of: datetime
) -> int:
    """Restore the store only if it is missing or a previous restore was interrupted."""
    return 0 if store.exists() else restore(store, archive, as_of)
