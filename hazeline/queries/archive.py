"""Queries for archiving, restoring and reconciling the archive against the store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazeline.functions.times import to_utc
from hazeline.operators.archive import archive_parity, day_inventory, recovery_report
from hazeline.operators.payloads import PROCESSED, flatten_records
from hazeline.operators.spans import to_point_spans
from hazeline.plans.archive import (
    archive_days,
    make_day_reader,
    refresh_revised_days,
    restore,
)
from hazeline.plans.run import collect_readings
from hazeline.schemas import KEY
from hazeline.sources.snapshot import DEFAULT_AS_OF, Snapshot
from hazeline.sources.workspace import Workspace


def archive_day_inventory(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the dates in the store and whether each is eligible for archiving."""
    readings = Snapshot(spark, data_dir)["sensor_data"]
    return day_inventory(to_point_spans(readings), to_utc(as_of).date())


def restore_from_archive(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Restore missing rows from the archive and return the store with a `restored` flag."""
    tables = Snapshot(spark, data_dir)
    workspace = tables.workspace(PROCESSED, archive=True)
    store = workspace.readings
    archived_dates = workspace.archive.dates()
    restore(store, workspace.archive, as_of)

    not_restored = lit(False).alias("restored")
    existing_keys = make_day_reader(tables["sensor_data"])(archived_dates).select(
        *KEY, not_restored
    )
    flagged_rows = (
        store.read(archived_dates)
        .join(existing_keys, KEY, "left")
        .fillna({"restored": True})
    )
    return flagged_rows.unionByName(
        store.read(store.dates() - archived_dates).select("*", not_restored)
    )


def cold_start_run(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Bootstrap a missing store from the archive and the repair window's pulls, and return it."""
    tables = Snapshot(spark, data_dir)
    workspace = tables.workspace(archive=True)
    collect_readings(workspace, tables.pulls(PROCESSED), as_of)
    return workspace.readings.read()


def archive_and_restore_wind(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Archive completed days of wind readings and return the store restored from them."""
    wind = Snapshot(spark, data_dir)["sensor_wind"]
    workspace = Workspace.scratch(spark)
    archive_days(
        workspace.wind_archive,
        to_point_spans(wind),
        make_day_reader(wind),
        to_utc(as_of).date(),
    )
    restore(workspace.wind, workspace.wind_archive, as_of)
    return workspace.wind.read()


def refresh_revised_archive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the archive and report revised, added and final row counts per archived date."""
    tables = Snapshot(spark, data_dir)
    archive = tables.workspace(archive=True).archive
    return refresh_revised_days(archive, make_day_reader(tables["sensor_data"]))


def store_archive_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the archive with the store row by row, summarised per date and field."""
    tables = Snapshot(spark, data_dir)
    return archive_parity(tables["sensor_data"], tables["archive_rows"])


def restore_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which dates would lose readings in a store rebuild from the archive and pulls."""
    tables = Snapshot(spark, data_dir)
    pulled_keys = flatten_records(tables.pulls(PROCESSED), {}).select(KEY).dropna()
    return recovery_report(
        tables["sensor_data"], tables["archive_rows"].select(KEY).union(pulled_keys)
    )
