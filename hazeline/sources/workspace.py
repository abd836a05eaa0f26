"""Storage layout for one fleet's stores, archive, exports and logs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from hazeline import schemas
from hazeline.operators.payloads import PROCESSED, RAW, Feed
from hazeline.session import configure, new_scratch_path
from hazeline.sources.archive import Archive
from hazeline.sources.exports import ExportFolder
from hazeline.sources.files import Location
from hazeline.sources.tables import DatePartitionedTable, Table


class Workspace:
    """The tables under one root directory. Each table rejects concurrent writers.

    The store is a cache that can be rebuilt from the archive and the source, so the archive is
    often kept on more durable storage than the root. Exports often go to a public location.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        archive_dir: str | None = None,
        export_dir: str | None = None,
    ) -> None:
        self.spark = configure(spark)
        self.root = Location(spark, str(root))
        store = self.root / "store"
        logs = self.root / "logs"
        archive = (
            Location(spark, str(archive_dir)) if archive_dir else self.root / "archive"
        )
        exports = (
            Location(spark, str(export_dir)) if export_dir else self.root / "export"
        )

        self.readings = DatePartitionedTable(store / "readings", schemas.READINGS)
        self.wind = DatePartitionedTable(store / "wind", schemas.WIND)
        self.hourly = DatePartitionedTable(store / "hourly", schemas.HOURLY, "hour_utc")
        self.last_seen = Table(store / "last_seen", schemas.SIGHTINGS)
        self.archive = Archive(archive, schemas.READINGS)
        self.wind_archive = Archive(archive.with_suffix("_wind"), schemas.WIND)
        self.exports = ExportFolder(exports)
        self.ledger = Table(logs / "runs", schemas.LEDGER)
        self.failed_pulls = Table(logs / "failed_pulls", schemas.FAILED_PULLS)

        # Maintained only by the streaming jobs.
        self.live = self.root / "live"
        self.latest = Table(self.live / "latest", schemas.LATEST)
        self.status = Table(self.live / "status", schemas.STATUS)
        self.sessions = Table(self.live / "sessions", schemas.SESSIONS)
        self.closed_hours = DatePartitionedTable(
            self.live / "closed_hours", schemas.HOURLY, "hour_utc"
        )
        self.status_changes = DatePartitionedTable(
            self.live / "alerts", schemas.STATUS_CHANGES, "changed_at"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def store_of(self, feed: Feed) -> DatePartitionedTable:
        """Return the table that a feed's records are merged into."""
        return {PROCESSED.name: self.readings, RAW.name: self.wind}[feed.name]

    def archive_of(self, feed: Feed) -> Archive:
        """Return the archive from which a feed's store can be restored."""
        return {PROCESSED.name: self.archive, RAW.name: self.wind_archive}[feed.name]
