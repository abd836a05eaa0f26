"""A point-in-time snapshot of a fleet's tables, stored as one Parquet dataset per table."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazeline import schemas
from hazeline.operators.payloads import PROCESSED, RAW, Feed
from hazeline.schemas import LONG, STRING, TIMESTAMP, double_columns, schema
from hazeline.session import configure, run_in_parallel
from hazeline.sources.files import Location
from hazeline.sources.workspace import Workspace

# The as-of time for snapshot queries when the caller doesn't provide one.
DEFAULT_AS_OF = datetime(2026, 1, 5, 23, 50, tzinfo=timezone.utc)

TABLES = {
    "devices": schemas.DEVICES,
    "sensor_data": schemas.READINGS,
    "sensor_wind": schemas.WIND,
    "reading_pulls": schemas.PULLS,
    "wind_pulls": schemas.PULLS,
    "reading_deliveries": schemas.DELIVERIES,
    "archive_rows": schemas.READINGS,
    "calibration_curves": schemas.CURVES,
    "coloc_hours": schema(
        sn=STRING,
        hour_utc=TIMESTAMP,
        monitor_id=LONG,
        n_obs=LONG,
        **double_columns(*schemas.CHANNELS),
    ),
    "monitor_hours": schema(
        monitor_id=LONG,
        hour_utc=TIMESTAMP,
        **double_columns("pm25_ref", "o3_ref", "co_ref", "no_ref", "no2_ref"),
    ),
}
_PULL_TABLES = {PROCESSED.name: "reading_pulls", RAW.name: "wind_pulls"}
_STORE_TABLES = {PROCESSED.name: "sensor_data", RAW.name: "sensor_wind"}


class Snapshot:
    """Reads tables by name, as in `snapshot["devices"]`, using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = Location(spark, str(folder))

    def __getitem__(self, name: str) -> DataFrame:
        if name == "calibration_curves":
            # An explicit schema would mask missing columns, which calibration must reject.
            return self.spark.read.parquet(self.place(name).path)
        return self.spark.read.schema(TABLES[name]).parquet(self.place(name).path)

    def place(self, name: str) -> Location:
        """Return the location of the named table."""
        return self.folder / f"{name}.parquet"

    def pulls(self, feed: Feed) -> DataFrame:
        """Return a feed's pulls, repartitioned for parsing on all cores.

        Parsing a payload costs far more than shuffling it, and a high-volume sensor's large
        payloads tend to share a file. Repartitioning by pull ID avoids that skew and still allows
        predicate pushdown.
        """
        parallelism = self.spark.sparkContext.defaultParallelism
        return self[_PULL_TABLES[feed.name]].repartition(parallelism, "pull_id")

    def workspace(self, *feeds: Feed, archive: bool = False) -> Workspace:
        """Create a scratch workspace with copies of the feeds' stores and optionally the archive."""
        workspace = Workspace.scratch(self.spark)
        targets = {_STORE_TABLES[feed.name]: workspace.store_of(feed) for feed in feeds}
        if archive:
            targets["archive_rows"] = workspace.archive
        copy_tasks = [
            partial(table.load, self[name]) for name, table in targets.items()
        ]
        run_in_parallel(self.spark, *copy_tasks)
        return workspace
