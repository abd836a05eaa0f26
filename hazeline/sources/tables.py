"""Plain Parquet tables with single-writer, crash-safe updates.

Spark overwrites a directory by deleting the old one and then moving the new one in, so a job
killed between the two steps would lose data. Updates that depend on existing rows are therefore
written to a staging directory first, and the next writer completes any that were interrupted.
"""

import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    broadcast,
    col,
    count,
    regexp_extract,
    to_date,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from hazeline.functions.times import date_of, to_utc
from hazeline.operators.merge import changed_rows, prefilter_by_keys
from hazeline.operators.parcels import upsert_partitions, range_partition_sorted
from hazeline.schemas import DATE, INT, STRING
from hazeline.session import cached, create_small_dataframe
from hazeline.sources.files import Location, ScratchFolder
from hazeline.sources.lease import Lease

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]
Dates = Collection[date]

# Marker files. Parquet readers skip names that start with an underscore.
_CREATED = "_CREATED"
_READY = "_READY"
_APPLIED = "_APPLIED"
_TAG = "_TAG_"
_PATCH, _REVISION = "_PATCH", "_REVISION"
# In a staged patch, the partition value for inserted rows, which belong to no existing file.
_NEW_FILE = "new"
_FILE_NUMBERS = StructType().add("obs_date", DATE).add("file", STRING).add("part", INT)
_LANDING_ROW_GROUP = 4 * 1024 * 1024
# A merge sorts each changed file in a single task. This many readings fit in task memory.
_ROWS_PER_FILE = 1 << 19
# Range boundaries are estimated by sampling, so target fewer rows than the per-file limit.
_ROWS_PER_WRITER = _ROWS_PER_FILE * 3 // 4


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match the schema, filling missing columns with null."""
    source_types = {field.name: field.dataType for field in rows.schema}

    def build_expr(name: str, target_type: DataType) -> str:
        if source_types.get(name) == target_type:
            return f"`{name}`"
        value = f"`{name}`" if name in source_types else "NULL"
        return f"CAST({value} AS {target_type.simpleString()}) AS `{name}`"

    return rows.selectExpr(
        *[build_expr(field.name, field.dataType) for field in schema]
    )


class Table:
    """A Parquet directory with a declared schema. A missing table reads as empty."""

    def __init__(self, folder: Location, schema: StructType) -> None:
        self.folder = folder
        self.schema = schema
        self.spark = folder.spark
        self.notes = folder.with_suffix(".notes")
        self._staging = folder.with_suffix(".staged")
        self._lease = Lease(self.notes / "writers")

    def exists(self) -> bool:
        """Return whether any write has completed. An interrupted initial load doesn't count."""
        return (self.folder / _CREATED).exists()

    def read(self) -> DataFrame:
        """Read the current rows. The DataFrame is valid until a write replaces them."""
        return self._scan([self.folder] if self.folder.exists() else [])

    def append(self, rows: DataFrame) -> int:
        """Append rows and return the number written."""
        observation = Observation()
        with self.writing():
            self._save(self._writer(rows, observation).mode("append"))
        return observation.get.get("rows", 0)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table. `rows` must not be derived from this table."""
        with self.writing():
            writer = self._writer(rows).mode("overwrite")
            self._save(writer.option("partitionOverwriteMode", "static"))

    def rewrite(self, transform: Transform) -> None:
        """Apply `transform` to the existing rows and replace them with the result."""
        with self.writing():
            self._stage_and_replace(transform(self.read()))

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the write lease and recover pending updates, or raise `WriterBusy`."""
        with self._lease.held():
            self.recover()
            yield

    def recover(self) -> None:
        """Complete updates that an earlier job fully staged but may not have applied.

        The staged data is marked as applied rather than deleted; it is safe to delete afterwards.
        """
        if not self._unfinished():
            return
        with self._lease.held():
            for staged in self._unfinished():
                log.warning("finishing the interrupted update in %s", staged.path)
                self._apply(staged)
                (staged / _APPLIED).write_bytes(b"")

    def _unfinished(self) -> list[Location]:
        ready = (
            staged for staged in self._staging.glob("*") if (staged / _READY).exists()
        )
        return [staged for staged in ready if not (staged / _APPLIED).exists()]

    def _stage_and_replace(self, rows: DataFrame) -> None:
        staged = ScratchFolder(self._staging)
        conform_to_schema(rows, self.schema).write.parquet(staged.path)
        self._commit(staged)

    def _commit(self, staged: ScratchFolder) -> None:
        (staged / _READY).write_bytes(b"")
        self._apply(staged)
        staged.discard(_READY)

    def _apply(self, staged: Location) -> None:
        self._replace(self._scan([staged]))

    def _replace(self, rows: DataFrame) -> None:
        self._save(
            self._writer(rows)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )

    def _writer(
        self, rows: DataFrame, observation: Observation | None = None
    ) -> DataFrameWriter:
        return track_row_count(conform_to_schema(rows, self.schema), observation).write

    def _save(self, writer: DataFrameWriter) -> None:
        writer.parquet(self.folder.path, compression="zstd")
        if not self.exists():
            (self.folder / _CREATED).write_bytes(b"")

    def _scan(self, locations: Collection[Location], **options: bool) -> DataFrame:
        if not locations:
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).options(
            recursiveFileLookup=True, **options
        )
        return reader.parquet(*[location.path for location in locations])


class DatePartitionedTable(Table):
    """A table partitioned by UTC date, so reads and updates touch only the relevant partitions.

    Each partition is split into as many files as its size requires, sorted by sensor and time
    across files. Keys that arrive later go into new files. File size doesn't grow with the fleet,
    so neither does the cost of updating one row.
    """

    def __init__(
        self, folder: Location, schema: StructType, time_column: str = "timestamp"
    ) -> None:
        super().__init__(folder, schema)
        self.time_column = time_column
        self.key = ["sn", time_column]

    def dates(self) -> set[date]:
        """Return the partition dates, using only the directory names."""
        return set(self._days())

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the given dates, or all by default. Files in other partitions are not listed."""
        return self._scan(self._places(dates))

    def read_from(self, start: datetime) -> DataFrame:
        """Read all partitions on or after the UTC date of `start`."""
        start_date = to_utc(start).date()
        return self._scan(
            [location for day, location in self._days().items() if day >= start_date]
        )

    def load(self, rows: DataFrame) -> None:
        """Bulk-append a plain, possibly unsorted file scan, counting it first to size the shuffle."""
        with self.writing():
            self._save(self._writer(rows, n_rows=rows.count()).mode("append"))

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`, which must not be derived from this table."""
        with self.writing():
            self._replace(rows)

    def copy_days(self, rows: DataFrame) -> None:
        """Overwrite partitions with presorted rows read from another `DatePartitionedTable`.

        Equivalent to `replace_days`, but with a much smaller shuffle.
        """
        with self.writing():
            writer = self._writer(rows, presorted=True).mode("overwrite")
            self._save(writer.option("partitionOverwriteMode", "dynamic"))

    def rewrite_days(self, dates: Dates, transform: Transform) -> None:
        """Apply `transform` to the given date partitions and overwrite them with the result."""
        with self.writing():
            self._stage_and_replace(transform(self.read(dates)))

    def insert_absent(
        self, dates: Dates, rows: DataFrame, *, presorted: bool = False
    ) -> int:
        """Append rows with new keys and return their count. Existing files are not modified.

        All rows must fall on `dates`. Set `presorted` for rows read from another
        `DatePartitionedTable`, which are cheaper to shuffle.
        """
        with self.writing():
            if self.exists() and not dates:
                return 0
            if presorted and not self._places(dates):
                observation = Observation()
                self._save(self._writer(rows, observation, presorted).mode("append"))
                return observation.get.get("rows", 0)
            return self.append(rows.join(self.read(dates), self.key, "left_anti"))

    def patch(self, dates: Dates, rows: DataFrame, keep: Sequence[str] = ()) -> None:
        """Upsert rows, preserving the existing values of the `keep` columns.

        Rows must be unique by key and fall on `dates`. Only files with changed rows are rewritten,
        and only once: each staged file atomically replaces the original.
        """
        with self.writing():
            locations = self._places(dates)
            if not locations:
                self.insert_absent(dates, rows)
                return
            with cached(conform_to_schema(rows, self.schema)) as updates_df:
                # Counting also materializes the cache, so Spark plans joins with accurate sizes.
                n_keys = updates_df.count()
                existing_df = prefilter_by_keys(
                    self._scan_with_files(locations), updates_df, self.key, n_keys
                )
                with cached(
                    changed_rows(existing_df, updates_df, self.key, keep)
                ) as changes_df:
                    by_file = changes_df.groupBy(date_of(self.time_column), "file")
                    if file_stats := by_file.agg(
                        count("*"), bool_or("is_news")
                    ).collect():
                        self._commit(
                            self._stage_patch(changes_df.drop("is_news"), file_stats)
                        )

    def day_versions(self, dates: Dates | None = None) -> dict[date, int]:
        """Return a fingerprint per date that changes whenever its files do, using only metadata."""
        return self._versions(dates, xxhash64("file_id", "length", "modificationTime"))

    def value_versions(self) -> dict[date, tuple[int, str | None]]:
        """Return versions like `day_versions`, ignoring merges that only updated `ingested_at`."""
        partitions = self._days()
        return {
            day: (paths_hash, (partitions[day] / _REVISION).read_json().get("patch"))
            for day, paths_hash in self._versions(None, col("file_id")).items()
        }

    def per_day(
        self,
        cache_name: str,
        compute: Callable[[Dates], Mapping[date, Any]],
        dates: Dates | None = None,
        *,
        afresh: bool = False,
    ) -> dict[date, Any]:
        """Compute a small JSON value per date partition, cached until its files change.

        Dates for which `compute` returns no value are omitted. Set `afresh` to force recomputation.
        """
        cache_file = self.notes / f"{cache_name}.json"
        versions = self.day_versions(dates)
        cache = {
            date.fromisoformat(day): entry
            for day, entry in cache_file.read_json().items()
        }
        stale = {
            d
            for d in versions
            if afresh or d not in cache or cache[d][0] != versions[d]
        }
        if stale:
            computed = compute(stale)
            cache |= {day: (versions[day], computed.get(day)) for day in stale}
            cache_file.write_json(
                {day.isoformat(): cache[day] for day in sorted(cache)}
            )
        return {day: cache[day][1] for day in versions if cache[day][1] is not None}

    def tag(self, notes: Mapping[date, str]) -> None:
        """Tag existing date partitions. Overwriting a partition removes its tag."""
        partitions = self._days()
        for day, tag in notes.items():
            (partitions[day] / f"{_TAG}{tag}").write_bytes(b"")

    def tags(self) -> dict[date, str]:
        """Return the tag of each tagged date partition."""
        path_parts = (
            marker.path.rpartition(f"/{_TAG}")
            for marker in self.folder.glob(f"*/{_TAG}*")
        )
        return {date.fromisoformat(folder[-10:]): tag for folder, _, tag in path_parts}

    def _stage_patch(
        self, changes_df: DataFrame, file_stats: Collection[tuple]
    ) -> ScratchFolder:
        """Write new and updated files to a staging directory and return it.

        `file_stats` has each file's date, name, changed row count and whether a measurement changed.
        """
        staged = ScratchFolder(self._staging)
        file_col = col("file")
        date_col = date_of(self.time_column)
        inserts_df = (
            changes_df.filter(file_col.isNull())
            .fillna({"file": _NEW_FILE})
            .select("*", date_col)
        )
        n_inserts = sum(n_rows for _, name, n_rows, _ in file_stats if not name)
        output_df = _repartition_by_range(
            inserts_df, ["obs_date", *self.key], n_inserts
        )
        if updated_files := [(day, name) for day, name, *_ in file_stats if name]:
            output_df = output_df.unionByName(
                self._revised_files(updated_files, changes_df)
            )
        writer = output_df.sortWithinPartitions("obs_date", "file", *self.key).write
        writer.option("maxRecordsPerFile", 0).parquet(
            staged.path, partitionBy=["obs_date", "file"], compression="zstd"
        )
        for day in {
            day for day, *_, measurement_changed in file_stats if measurement_changed
        }:
            marker = staged / f"obs_date={day}" / f"file={_REVISION}" / "part-0"
            marker.write_bytes(f'{{"patch": "{staged.name}"}}'.encode())
        (staged / _PATCH).write_bytes(b"")
        return staged

    def _revised_files(
        self, files: Sequence[tuple[date, str]], changes_df: DataFrame
    ) -> DataFrame:
        """Return all rows of the given files with changes applied, one Spark partition per file."""
        partitions = self._days()
        date_col = date_of(self.time_column)
        file_records = [
            {"obs_date": day, "file": name, "part": n}
            for n, (day, name) in enumerate(files)
        ]
        lookup_df = broadcast(
            create_small_dataframe(self.spark, file_records, _FILE_NUMBERS)
        )
        existing_df, updates_df = (
            df.select("*", date_col)
            .join(lookup_df, ["obs_date", "file"])
            .drop("obs_date", "file")
            for df in (
                self._scan_with_files([partitions[day] / name for day, name in files]),
                changes_df,
            )
        )
        merged_df = upsert_partitions(existing_df, updates_df, self.key, len(files))
        return merged_df.join(lookup_df, "part").drop("part")

    def _apply(self, staged: Location) -> None:
        if not (staged / _PATCH).exists():
            super()._apply(staged)
            return
        for file in staged.glob("obs_date=*/file=*/part-*"):
            date_dir, file_dir, part_name = file.path.split("/")[-3:]
            name = file_dir.removeprefix("file=")
            file.install_as(
                self.folder / date_dir / (part_name if name == _NEW_FILE else name)
            )

    def _scan_with_files(self, locations: Collection[Location]) -> DataFrame:
        return self._scan(locations).select(
            "*", col("_metadata.file_name").alias("file")
        )

    def _versions(self, dates: Dates | None, file_hash: Column) -> dict[date, int]:
        if not self._places(dates):
            return {}
        return dict(
            self._file_dates(dates)
            .groupBy("obs_date")
            .agg(bit_xor(file_hash))
            .collect()
        )

    def _days(self) -> dict[date, Location]:
        return {
            date.fromisoformat(path.name[-10:]): path
            for path in self.folder.glob("obs_date=*")
        }

    def _places(self, dates: Dates | None) -> list[Location]:
        partitions = self._days()
        return [
            partitions[day]
            for day in sorted(
                partitions if dates is None else partitions.keys() & dates
            )
        ]

    def _files(self, dates: Dates | None) -> DataFrame:
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load([location.path for location in self._places(dates)])

    def _file_dates(self, dates: Dates | None = None) -> DataFrame:
        """Return each data file's metadata, with the date parsed from its file or directory name."""
        date_str = regexp_extract("path", r"(\d{4}-\d\d-\d\d)(\.parquet)?(/[^/]*)?$", 1)
        columns = [
            "path",
            "length",
            "modificationTime",
            date_str.try_cast("date").alias("obs_date"),
        ]
        return self._files(dates).select(file_id(), *columns)

    def _writer(
        self,
        rows: DataFrame,
        observation: Observation | None = None,
        presorted: bool = False,
        n_rows: int = 0,
    ) -> DataFrameWriter:
        # Range partitioning spreads a skewed date or sensor evenly across tasks. It also clusters
        # each sensor's readings, so files compress well and rollups benefit from map-side aggregation.
        partition_cols = self._folder_columns()
        key = self.key
        dated_df = conform_to_schema(rows, self.schema).withColumns(partition_cols)
        sort_cols = ["obs_date", *key]
        partitioned_df = (
            range_partition_sorted(dated_df, sort_cols)
            if presorted
            else _repartition_by_range(dated_df, sort_cols, n_rows)
        )
        sorted_df = track_row_count(partitioned_df, observation).sortWithinPartitions(
            *partition_cols, *key
        )
        return sorted_df.write.partitionBy(*partition_cols).option(
            "maxRecordsPerFile", _ROWS_PER_FILE
        )

    def _folder_columns(self) -> dict[str, Column]:
        return {"obs_date": to_date(self.time_column)}


def land(rows: DataFrame, folder: Location) -> None:
    """Append incoming rows to a landing directory as Parquet files.

    Spark decodes thousands of rows of a row group at once. Small row groups limit memory use
    when each row holds a multi-megabyte payload.
    """
    rows.write.option("parquet.block.size", _LANDING_ROW_GROUP).parquet(
        folder.path, mode="append"
    )


def track_row_count(rows: DataFrame, observation: Observation | None) -> DataFrame:
    """Count rows as they are written. Apply after the last shuffle so retries count only once."""
    return rows.observe(observation, count("*").alias("rows")) if observation else rows


def file_id() -> Column:
    """Return a hash of each row's source file path. Grouping by the full path is much slower."""
    return xxhash64("_metadata.file_path").alias("file_id")


def _repartition_by_range(
    rows: DataFrame, sort_cols: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by range. For large `n_rows`, use enough partitions to sort without spilling."""
    if n_rows <= _ROWS_PER_WRITER:
        return rows.repartitionByRange(*sort_cols)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartitionByRange(
        max(parallelism, ceil(n_rows / _ROWS_PER_WRITER)), *sort_cols
    )
