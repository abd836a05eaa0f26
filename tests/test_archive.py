"""Writing, auditing and restoring the archive. The damaged files are made up for the tests."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, timestamp_seconds, when
from pyspark.sql.pandas.types import to_arrow_schema

from hazeline.operators.spans import to_point_spans
from hazeline.plans.archive import (
    archive_days,
    make_day_reader,
    refresh_revised_days,
    restore,
    restore_if_missing,
)
from hazeline.schemas import READINGS
from tests.builders import NOW, TODAY, at, reading
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.files import get_compression_codecs, list_data_files


@pytest.fixture
def archive(workspace):
    return workspace.archive


def make_day_readings(day, count, **values):
    return [reading(at(day, 23, minute), **values) for minute in range(count)]


def write_single_file_partition(archive, day, content):
    """Write rows (with timezone-naive timestamps) or raw bytes as a single-file daily partition."""
    path = Path(archive.folder.path, "2030", f"{at(day).date()}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    if isinstance(content, bytes):
        path.write_bytes(content)
    else:
        schema = to_arrow_schema(READINGS, timestamp_utc=False)
        pq.write_table(pa.Table.from_pylist(content, schema), path, compression="zstd")
    return path


def corrupt_column_pages(path):
    """Corrupt one column chunk of a Parquet file, leaving the footer intact."""
    column_chunk = (
        pq.read_metadata(path).row_group(0).column(READINGS.names.index("pm25"))
    )
    with path.open("r+b") as file:
        file.seek(column_chunk.dictionary_page_offset)
        file.write(b"\xff" * column_chunk.total_compressed_size)


def run_archive(archive, readings, **options):
    return archive_days(
        archive, to_point_spans(readings), make_day_reader(readings), TODAY, **options
    )


def get_actions_by_day(report):
    return {
        obs_date.day: action
        for obs_date, action in collect_sorted_rows(report.plan, "obs_date", "action")
    }


def test_archives_only_past_days_with_data_through_23_00(make, archive):
    timestamps = [
        at(6, 16, 21),
        at(7, 22, 59, 59, 999_999),
        at(8, 23),
        at(10, 23, 30),
        at(11, 1),
    ]
    readings = make.readings(
        *map(reading, timestamps), reading(at(8, 2), "stops early")
    )
    assert get_actions_by_day(run_archive(archive, readings)) == {
        6: "skip_incomplete",
        7: "skip_incomplete",
        8: "write",
        10: "skip_open",
        11: "skip_open",
    }
    assert archive.read().count() == 2
    report_with_today = run_archive(archive, readings, include_today=True)
    assert (report_with_today.written, report_with_today.skipped) == ([TODAY], 4)


def test_overwrites_only_incomplete_or_unreadable_partitions(make, archive):
    archive.append(
        make.readings(
            *make_day_readings(2, 2, sn="old"),
            *make_day_readings(3, 3),
            *make_day_readings(4, 4),
        )
    )
    unchanged_files = [
        file for file in list_data_files(archive.folder) if "03-02" not in str(file)
    ]
    write_single_file_partition(archive, 5, b"not parquet")
    write_single_file_partition(archive, 6, b"")
    write_single_file_partition(archive, 7, make_day_readings(7, 1))
    readings = make.readings(
        *[row for day in range(1, 8) for row in make_day_readings(day, 3, pm25=1.0)]
    )

    first_report = run_archive(archive, readings)
    assert list(get_actions_by_day(first_report).values()) == (
        [
            "write",
            "replace",
            "skip_present",
            "skip_present",
            "replace",
            "replace",
            "replace",
        ]
    )
    assert_same_rows(
        archive.read(first_report.written),
        make_day_reader(readings)(first_report.written),
    )
    assert all(file.exists() for file in unchanged_files)
    assert run_archive(archive, readings).written == []


def test_large_partition_is_split_into_zstd_files_sorted_by_key(
    spark, spark_conf, archive
):
    spark_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    readings = spark.range(3000).select(
        when(col("id") % 3 == 0, "B").otherwise("A").alias("sn"),
        timestamp_seconds(col("id") * 7 % 3001).alias("timestamp"),
    )
    archive.replace_days(readings)
    files = list_data_files(archive.folder / "year=1970" / "obs_date=1970-01-01")
    partition = pa.concat_tables(pq.ParquetFile(file).read() for file in files)
    assert len(files) == 8
    assert get_compression_codecs(files) == {"ZSTD"}
    assert partition.column_names == READINGS.names
    assert partition.equals(
        partition.sort_by([("sn", "ascending"), ("timestamp", "ascending")])
    )


def test_audit_distinguishes_empty_missing_and_corrupt_partitions(make, archive):
    write_single_file_partition(
        archive, 1, [*make_day_readings(1, 2), reading(at(1), "B")]
    )
    write_single_file_partition(archive, 2, [])
    write_single_file_partition(archive, 4, b"PAR1 not a footer PAR1")
    write_single_file_partition(archive, 5, b"")
    corrupt_column_pages(
        write_single_file_partition(archive, 6, make_day_readings(6, 9, pm25=1.0))
    )
    archive.append(make.readings(*make_day_readings(7, 1), *make_day_readings(8, 1)))
    list_data_files(archive.folder)[-1].with_name("part-99999.parquet").write_bytes(
        b"cut off"
    )

    assert [row[1:] for row in collect_sorted_rows(archive.audit())] == [
        ("readable", 3, 2, at(1, 23, 1)),
        ("readable", 0, 0, None),
        ("absent", None, None, None),
        *[("unreadable", None, None, None)] * 3,
        ("readable", 1, 1, at(7, 23)),
        ("unreadable", None, None, None),
    ]


def test_restore_inserts_only_missing_rows(make, workspace, archive):
    archive.append(make.readings(*make_day_readings(1, 2, pm25=4.0)))
    write_single_file_partition(archive, 2, make_day_readings(2, 1, pm25=4.0) * 2)
    workspace.readings.append(make.readings(*make_day_readings(1, 1)))
    assert [restore(workspace.readings, archive, NOW) for _ in range(2)] == [2, 0]
    assert collect_sorted_rows(
        workspace.readings.read(), "timestamp", "pm25", "ingested_at"
    ) == [
        (at(1, 23, 0), None, at(1)),
        (at(1, 23, 1), 4.0, NOW),
        (at(2, 23, 0), 4.0, NOW),
    ]


def test_restore_logs_corrupt_partition_and_continues(workspace, archive, caplog):
    write_single_file_partition(archive, 1, make_day_readings(1, 3))
    write_single_file_partition(archive, 2, b"not parquet")
    assert restore(workspace.readings, archive, NOW) == 3
    assert "damaged: 2030-03-02" in caplog.text


def test_restore_if_missing_skips_existing_store(make, workspace, archive):
    assert restore_if_missing(workspace.readings, archive, NOW) == 0
    assert workspace.readings.exists()
    archive.append(make.readings(*make_day_readings(1, 1)))
    assert restore_if_missing(workspace.readings, archive, NOW) == 0


def test_refresh_upserts_revisions_without_dropping_archived_rows(make, archive):
    archive.append(
        make.readings(
            *make_day_readings(1, 2, pm25=1.0),
            *make_day_readings(2, 1),
            *make_day_readings(3, 1),
        )
    )
    unchanged_files = list_data_files(archive.folder)[1:]
    stored = make.readings(
        *make_day_readings(1, 1),
        *make_day_readings(2, 1, ingested_at=NOW),
        *make_day_readings(4, 1),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            refresh_revised_days(archive, make_day_reader(stored))
        )
    ] == [
        (1, 0, 1, True, 2),
        (0, 0, 0, False, 1),
    ]
    assert collect_sorted_rows(archive.read([at(1).date()]), "timestamp", "pm25") == [
        (at(1, 23, 0), None),
        (at(1, 23, 1), 1.0),
    ]
    assert list_data_files(archive.folder)[1:] == unchanged_files
    assert (
        refresh_revised_days(archive, make_day_reader(stored))
        .where("rewritten")
        .isEmpty()
    )


def test_partition_deleted_by_interrupted_refresh_is_not_treated_as_new(
    make, archive, monkeypatch
):
    def fail_after_delete(table, df):
        for file in list_data_files(archive.folder):
            file.unlink()
        raise InterruptedError

    archive.append(make.readings(*make_day_readings(1, 3)))
    stored = make.readings(*make_day_readings(1, 1, pm25=2.0))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(type(archive), "_replace", fail_after_delete)
        refresh_revised_days(archive, make_day_reader(stored))
    assert run_archive(archive, stored).written == []
    assert archive.read().count() == 3


def test_empty_file_with_large_footer_is_readable(archive):
    schema = to_arrow_schema(READINGS).with_metadata({"remarks": "x" * 70_000})
    pq.write_table(schema.empty_table(), write_single_file_partition(archive, 1, b""))
    assert collect_sorted_rows(archive.audit(), "file_state", "n_rows") == [
        ("readable", 0)
    ]


def test_partition_is_decoded_once_per_version_and_overwritten_if_corrupt(
    make, archive, monkeypatch
):
    rows = make_day_readings(1, 9, pm25=1.0)
    file = write_single_file_partition(archive, 1, rows)
    readings = make.readings(*rows)
    assert get_actions_by_day(run_archive(archive, readings)) == {1: "skip_present"}
    with monkeypatch.context() as patch:
        patch.setattr(archive, "salvage", None)
        assert get_actions_by_day(run_archive(archive, readings)) == {1: "skip_present"}
    corrupt_column_pages(file)
    assert get_actions_by_day(run_archive(archive, readings)) == {1: "replace"}
    assert_same_rows(archive.read(), readings)
