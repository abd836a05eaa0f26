"""Durable archive of readings: completed days as sorted zstd Parquet, partitioned by year/date."""

from datetime import date
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    isnull,
    when,
    year,
)

from hazeline.schemas import BOOLEAN, DATE, KEY, LONG, STRING, TIMESTAMP, schema
from hazeline.session import run_in_parallel, create_small_dataframe
from hazeline.sources.files import Location
from hazeline.sources.tables import Dates, DatePartitionedTable, file_id

ROW_COUNTS = schema(obs_date=DATE, n_rows=LONG)
AUDIT = schema(
    file_date=DATE, file_state=STRING, n_rows=LONG, n_sensors=LONG, last_obs=TIMESTAMP
)

_VALID_ROWS = "sound_rows"


class Archive(DatePartitionedTable):
    """Readings archive partitioned as `year=YYYY/obs_date=YYYY-MM-DD/`.

    Days stored as single files, `YYYY/YYYY-MM-DD.parquet`, are also read. These files are never
    modified: when a day is rewritten, its new partition directory takes precedence.
    """

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read one row per key. Only externally written single files need a deduplication shuffle."""
        locations = self._places(dates)
        single_files = [
            location for location in locations if location.name.endswith(".parquet")
        ]
        partition_dirs = [
            location for location in locations if not location.name.endswith(".parquet")
        ]
        return self._scan(partition_dirs).unionByName(
            self._scan(single_files).dropDuplicates(KEY)
        )

    def has_single_files(self) -> bool:
        """Return whether any day is stored as an externally written file, which may be unsorted."""
        return any(
            location.name.endswith(".parquet") for location in self._places(None)
        )

    def salvage(self, dates: Dates | None = None) -> DataFrame:
        """Read all recoverable rows, skipping corrupt files."""
        return self._scan(self._places(dates), ignoreCorruptFiles=True)

    def row_counts(self, dates: Dates | None = None) -> DataFrame:
        """Return the row count per archived day, or null if any part of the day can't be decoded.

        Counts are cached until a day's files change, and refreshed by every `audit`.
        """
        days = self.dates() if dates is None else self.dates().intersection(dates)
        valid_counts = self.per_day(
            _VALID_ROWS,
            lambda stale_days: _extract_row_counts(self._sound_days(stale_days)),
            days,
        )
        rows = [{"obs_date": day, "n_rows": valid_counts.get(day)} for day in days]
        return create_small_dataframe(self.spark, rows, ROW_COUNTS)

    def audit(self) -> DataFrame:
        """Report each calendar date in the archive's range as absent, unreadable or readable.

        Every column is decoded to detect corruption even when the footer is intact. Results are
        saved alongside the archive so that the next archive job rewrites corrupt days.
        """
        days, rows = self.dates(), []
        if days:
            valid_day_stats = self._sound_days(days)
            self.per_day(
                _VALID_ROWS, lambda _: _extract_row_counts(valid_day_stats), afresh=True
            )
            day_ordinals = range(min(days).toordinal(), max(days).toordinal() + 1)
            for day in map(date.fromordinal, day_ordinals):
                state = (
                    "readable"
                    if day in valid_day_stats
                    else "unreadable" if day in days else "absent"
                )
                rows.append(
                    {
                        "file_date": day,
                        "file_state": state,
                        **valid_day_stats.get(day, {}),
                    }
                )
        return create_small_dataframe(self.spark, rows, AUDIT)

    def _sound_days(self, days: Dates) -> dict[date, dict[str, Any]]:
        """Return stats for days whose files are all readable and match their footer row counts."""
        footer_counts_df = self.salvage(days).groupBy(file_id()).count()
        paths_without_rows = collect_list(when(isnull("count"), col("path")))
        files_by_day = (
            self._file_dates(days)
            .join(footer_counts_df, "file_id", "left")
            .groupBy("obs_date")
        )
        footer_totals, decoded_stats = run_in_parallel(
            self.spark,
            files_by_day.agg(F.sum("count"), paths_without_rows).collect,
            lambda: self._decoded(days),
        )
        empty_paths = self._empty_files(
            [path for *_, paths in footer_totals for path in paths]
        )
        stats_by_day = {
            day: decoded_stats.get(day, {"n_rows": 0, "n_sensors": 0})
            for day, *_ in footer_totals
        }
        return {
            day: stats_by_day[day]
            for day, expected_count, paths in footer_totals
            if stats_by_day[day]["n_rows"] == (expected_count or 0)
            and empty_paths.issuperset(paths)
        }

    def _decoded(self, days: Dates) -> dict[date, dict[str, Any]]:
        """Decode all columns and return each day's row count, sensor count and latest timestamp."""
        max_non_null_count = greatest(*map(count, self.schema.names))
        daily_stats_df = (
            self.salvage(days)
            .groupBy(file_id(), "sn")
            .agg(
                max_non_null_count.alias("n_rows"), F.max("timestamp").alias("last_obs")
            )
            .join(self._file_dates(days), "file_id")
            .groupBy("obs_date")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                count_distinct("sn").alias("n_sensors"),
                F.max("last_obs").alias("last_obs"),
            )
        )
        return {
            row.pop("obs_date"): row for row in daily_stats_df.toArrow().to_pylist()
        }

    def _empty_files(self, paths: list[str]) -> set[str]:
        """Find empty files by opening them on executors; a scan can't tell empty from corrupt."""
        if not paths:
            return set()
        files_df = self.spark.read.format("binaryFile").load(paths)
        empty_files_df = files_df.filter(
            arrow_udf(_are_empty_parquet_files, BOOLEAN)("content")
        )
        return {row.path for row in empty_files_df.select("path").collect()}

    def _days(self) -> dict[date, Location]:
        single_files = self.folder.glob("[0-9][0-9][0-9][0-9]/????-??-??.parquet")
        partition_dirs = self.folder.glob("year=*/obs_date=*")
        return {
            **{date.fromisoformat(file.name[:10]): file for file in single_files},
            **{
                date.fromisoformat(directory.name[-10:]): directory
                for directory in partition_dirs
            },
        }

    def _folder_columns(self) -> dict[str, Column]:
        return {"year": year(self.time_column), **super()._folder_columns()}


def _extract_row_counts(stats_by_day: dict[date, dict[str, Any]]) -> dict[date, int]:
    return {day: stats["n_rows"] for day, stats in stats_by_day.items()}


def _are_empty_parquet_files(contents: pa.Array) -> pa.Array:
    def is_empty(content: pa.Scalar) -> bool:
        try:
            return pq.read_metadata(pa.BufferReader(content.as_buffer())).num_rows == 0
        except (pa.ArrowException, OSError):
            return False

    return pa.array(map(is_empty, contents), pa.bool_())
