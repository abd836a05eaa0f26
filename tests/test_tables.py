"""Tests for table storage: incremental writes, file sizing, crash recovery and write leases."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    raise_error,
    timestamp_add,
    timestamp_micros,
    to_timestamp,
    when,
)

from hazeline.operators.payloads import PROCESSED
from hazeline.plans.ingest import merge_deliveries
from hazeline.schemas import READINGS
from hazeline.sources import lease, tables
from hazeline.sources.files import Location
from hazeline.sources.snapshot import Snapshot
from hazeline.sources.tables import DatePartitionedTable, Table
from tests.builders import at, reading
from tests.compare import collect_sorted_rows
from tests.files import list_data_files, get_file_fingerprints

LARGE_DATE, SORTED_AT_ONCE = 600_000, 1 << 19


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture
def store(make, workspace):
    rows = [reading(at(day), sn, pm25=1.0) for day in (7, 8, 9) for sn in "AB"]
    assert workspace.readings.append(make.readings(*rows)) == 6
    return workspace.readings


@pytest.fixture
def large_date(spark, spark_conf):
    """Readings for one date that exceed the per-task sort limit, with one shuffle partition."""
    spark_conf("spark.sql.shuffle.partitions", "1")
    timestamp = timestamp_add("millisecond", "id", to_timestamp(lit(str(at(8)))))
    return spark.range(LARGE_DATE).select(
        lit("C").alias("sn"), timestamp.alias("timestamp")
    )


def count_parquet_rows(file):
    return pq.read_metadata(file).num_rows


def inject_crash_between_delete_and_move(monkeypatch, folder):
    def delete_and_crash(table, df):
        for file in list_data_files(folder):
            file.unlink()
        raise SimulatedCrash

    monkeypatch.setattr(Table, "_replace", delete_and_crash)


def test_missing_table_reads_as_empty_with_schema(workspace):
    assert not workspace.readings.exists()
    assert workspace.readings.read().schema == READINGS
    assert workspace.readings.read().count() == workspace.ledger.read().count() == 0


def test_read_prunes_date_partitions(store):
    assert len(store.read([at(8).date(), at(20).date()]).inputFiles()) == 1
    assert len(store.read_from(at(8, 23)).inputFiles()) == 2


def test_merge_rewrites_only_affected_partitions(make, store):
    versions = store.day_versions()
    merge_deliveries(store, make.deliveries(reading(at(8), pm25=2.0)))
    changed = {
        day for day, version in store.day_versions().items() if version != versions[day]
    }
    assert changed == {at(8).date()}
    assert collect_sorted_rows(store.read(changed), "sn", "pm25") == [
        ("A", 2.0),
        ("B", 1.0),
    ]
    assert not list_data_files(store.folder.with_suffix(".staged"))


@pytest.mark.parametrize(
    "limit, join", [("1k", "BroadcastHashJoin"), ("1", "SortMergeJoin")]
)
def test_merge_broadcasts_keys_only_below_threshold(
    make, store, spark_conf, monkeypatch, capsys, limit, join
):
    original_changed_rows = tables.changed_rows

    def explain_changed_rows(*args):
        changes_df = original_changed_rows(*args)
        changes_df.explain()
        return changes_df

    monkeypatch.setattr(tables, "changed_rows", explain_changed_rows)
    spark_conf("spark.sql.autoBroadcastJoinThreshold", limit)
    merge_deliveries(
        store, make.deliveries(*[reading(at(8), sn, pm25=2.0) for sn in "AC"] * 200)
    )
    assert re.search(f"{join} .* LeftSemi", capsys.readouterr().out)
    merged_rows = collect_sorted_rows(store.read([at(8).date()]), "sn", "pm25")
    assert merged_rows == [("A", 2.0), ("B", 1.0), ("C", 2.0)]


def test_next_writer_recovers_rewrite_after_crash_mid_swap(make, store, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_between_delete_and_move(
            patch, store.folder / "obs_date=2030-03-08"
        )
        updated_pm25 = when(col("sn") == "A", 2.0).otherwise(col("pm25"))
        store.rewrite_days(
            [at(8).date()], lambda df: df.withColumn("pm25", updated_pm25)
        )
    assert store.read().count() == 4

    reopened = DatePartitionedTable(store.folder, READINGS)
    dates = [at(8).date()]
    merge_deliveries(reopened, make.deliveries(reading(at(8), "C", pm25=3.0)))
    reopened.recover()
    assert collect_sorted_rows(reopened.read(dates), "sn", "pm25") == [
        ("A", 2.0),
        ("B", 1.0),
        ("C", 3.0),
    ]


def test_staging_failure_leaves_table_unchanged(store):
    def inject_error(df):
        return df.withColumn("pm25", raise_error("made up for the test").cast("double"))

    rows_before = collect_sorted_rows(store.read())
    with pytest.raises(Exception, match="made up for the test"):
        store.rewrite_days(store.dates(), inject_error)
    store.recover()
    assert collect_sorted_rows(store.read()) == rows_before


def test_unpartitioned_table_recovers_after_crash_mid_swap(
    make, workspace, monkeypatch
):
    table = Table(workspace.root / "flat", READINGS)
    table.overwrite(make.readings(reading(at(8), pm25=1.0)))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_between_delete_and_move(patch, table.folder)
        table.rewrite(lambda df: df.withColumn("pm25", col("pm25") + 1))
    table.rewrite(lambda df: df.withColumn("pm25", col("pm25") * 10))
    assert collect_sorted_rows(table.read(), "pm25") == [(20.0,)]


def test_skewed_sensor_day_is_split_evenly_across_tasks(spark, spark_conf, workspace):
    spark_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(100_000, numPartitions=1).select(
        lit("A").alias("sn"), timestamp_micros("id").alias("timestamp")
    )
    assert workspace.readings.append(skewed_df) == 100_000
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in list_data_files(workspace.readings.folder)
    ]
    assert len(row_counts) == 8
    assert max(row_counts) < 20_000


def test_merge_rewrites_only_files_with_changed_rows(make, store):
    store.append(make.readings(reading(at(8), "C")))
    files_before = get_file_fingerprints(store.folder)
    late_batch = make.deliveries(reading(at(8, 5)))
    merge_deliveries(store, late_batch)
    files_after_insert = get_file_fingerprints(store.folder)
    assert files_before.items() < files_after_insert.items()

    merge_deliveries(store, late_batch)
    assert get_file_fingerprints(store.folder) == files_after_insert

    merge_deliveries(store, make.deliveries(reading(at(8), "C", pm25=2.0)))
    ((rewritten_file, _),) = (
        get_file_fingerprints(store.folder).items() - files_after_insert.items()
    )
    assert rewritten_file in files_before
    assert pq.ParquetFile(rewritten_file).read(["sn", "pm25"]).to_pylist() == [
        {"sn": "C", "pm25": 2.0}
    ]


def test_update_in_large_partition_rewrites_one_bounded_file(
    make, workspace, large_date
):
    store = workspace.readings
    store.append(large_date)
    files_before = get_file_fingerprints(store.folder)
    merge_deliveries(store, make.deliveries(reading(at(8), "C", pm25=2.0)))
    ((rewritten_file, _),) = (
        get_file_fingerprints(store.folder).items() - files_before.items()
    )
    assert count_parquet_rows(rewritten_file) <= SORTED_AT_ONCE
    agg_exprs = count("*"), count_distinct("timestamp"), F.sum("pm25")
    assert collect_sorted_rows(store.read().agg(*agg_exprs)) == [
        (LARGE_DATE, LARGE_DATE, 2.0)
    ]


def test_bulk_insert_limits_rows_per_file(store, large_date):
    store.patch([at(8).date()], large_date)
    row_counts = [count_parquet_rows(file) for file in list_data_files(store.folder)]
    assert sum(row_counts) == LARGE_DATE + 6
    assert max(row_counts) <= SORTED_AT_ONCE


def test_large_snapshot_load_limits_rows_per_task(spark, large_date, tmp_path):
    large_date.write.parquet(str(tmp_path / "sensor_data.parquet"))
    rows_per_task = Counter()
    for file in list_data_files(
        Snapshot(spark, tmp_path).workspace(PROCESSED).readings.folder
    ):
        rows_per_task[file.name.split("-")[1]] += count_parquet_rows(file)
    assert rows_per_task.total() == LARGE_DATE
    assert max(rows_per_task.values()) <= SORTED_AT_ONCE


@pytest.mark.parametrize("files_moved", [0, 2, 5])
def test_next_writer_recovers_interrupted_merge(make, store, monkeypatch, files_moved):
    original_install_as = Location.install_as
    completed_moves = []

    def install_or_crash(file, target):
        if len(completed_moves) == files_moved:
            raise SimulatedCrash
        completed_moves.append(original_install_as(file, target))

    batch = make.deliveries(*[reading(at(day), pm25=2.0) for day in (7, 8, 10)])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "install_as", install_or_crash)
        merge_deliveries(store, batch)
    assert store.read().count() == 6

    reopened = DatePartitionedTable(store.folder, READINGS)
    merge_deliveries(reopened, make.deliveries(reading(at(8), "B", pm25=3.0)))
    values = [
        pm25
        for *_, pm25 in collect_sorted_rows(reopened.read(), "sn", "timestamp", "pm25")
    ]
    assert values == [2.0, 2.0, 1.0, 2.0, 1.0, 3.0, 1.0]


def test_concurrent_write_is_rejected_until_lease_is_released(make, store):
    second_writer = DatePartitionedTable(store.folder, READINGS)
    batch = make.deliveries(reading(at(8), "C"))
    with store.writing(), pytest.raises(lease.WriterBusy):
        merge_deliveries(second_writer, batch)
    merge_deliveries(second_writer, batch)
    assert store.read().count() == 7


def test_crashed_writer_lease_expires(make, store, monkeypatch):
    monkeypatch.setattr(lease, "EXPIRY_SECONDS", 1.5)
    (store.notes / "writers" / "killed" / "alive").write_bytes(b".")
    assert store.append(make.readings(reading(at(8), "C"))) == 1
