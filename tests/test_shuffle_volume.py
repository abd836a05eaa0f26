"""Tests that bound each job's shuffle volume relative to the size of the files it modifies."""

from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    pmod,
    timestamp_add,
    to_timestamp,
    xxhash64,
)

from hazeline.operators import parcels
from hazeline.operators.merge import prefilter_by_keys, summarize_upsert_changes
from hazeline.plans.archive import restore_if_missing
from hazeline.schemas import CHANNELS, DELIVERIES, KEY
from hazeline.sources.exports import HISTORY
from hazeline.sources.tables import conform_to_schema, land
from hazeline.streaming import hours, stores
from hazeline.streaming.inbox import Inbox
from tests.builders import NOW, at, reading
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.files import list_data_files

SECONDS, SENSORS = 24 * 3600, 4


@pytest.fixture
def busy_day(spark):
    """Generate one day of per-second readings for a few sensors, with pseudo-random values."""
    midnight = to_timestamp(lit(str(at(8))))
    return spark.range(SENSORS * SECONDS).select(
        "id",
        concat(lit("S"), expr(f"id div {SECONDS}")).alias("sn"),
        timestamp_add("second", col("id") % SECONDS, midnight).alias("timestamp"),
        *[(pmod(F.hash("id", lit(name)), 1000) / 10).alias(name) for name in CHANNELS],
    )


@pytest.fixture
def revisions(busy_day, workspace):
    """Store `busy_day` and return an inbox that updates `pm25` to 500 in every 100th reading."""
    workspace.readings.append(busy_day)
    inbox = Inbox(workspace.root / "inbox", workspace.root / "progress")
    update_columns = {
        "delivery_id": col("id"),
        "delivered_at": lit(str(NOW)),
        "pm25": lit(500.0),
    }
    land(
        conform_to_schema(
            busy_day.filter("id % 100 = 0").withColumns(update_columns), DELIVERIES
        ),
        inbox.folder,
    )
    return inbox


@pytest.fixture
def shuffling_at_most(spark, spark_conf):
    """Return a context manager that asserts an upper bound on shuffle bytes written.

    The broadcast threshold is lowered so joins are planned as they would be for large inputs.
    """
    spark_conf("spark.sql.autoBroadcastJoinThreshold", "1")
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_block_manager.localDirsString()]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def get_file_size(file):
        try:
            return file.stat().st_size
        except FileNotFoundError:
            return 0

    @contextmanager
    def assert_shuffle_limit(max_bytes):
        existing_files = list_shuffle_files()
        yield
        assert (
            sum(map(get_file_size, list_shuffle_files() - existing_files)) <= max_bytes
        )

    return assert_shuffle_limit


def get_table_size_bytes(table):
    return sum(file.stat().st_size for file in list_data_files(table.folder))


def test_stream_merges_and_archives_without_shuffling_stored_rows(
    workspace, revisions, shuffling_at_most
):
    with shuffling_at_most(3 * get_table_size_bytes(workspace.readings)):
        stores.keep_archiving(revisions, workspace).awaitTermination()
    aggregates = count("*"), count_distinct(*KEY), count_if(col("pm25") == 500)
    n_rows = SENSORS * SECONDS
    assert collect_sorted_rows(workspace.archive.read().agg(*aggregates)) == [
        (n_rows, n_rows, n_rows // 100)
    ]

    key_tables = [
        pq.ParquetFile(file).read(KEY)
        for file in list_data_files(workspace.archive.folder)
    ]
    keys_by_file = sorted(
        list(zip(table["sn"].to_pylist(), table["timestamp"].to_numpy()))
        for table in key_tables
    )
    assert all(
        a < b
        for a, b in pairwise(key for file_keys in keys_by_file for key in file_keys)
    )


def test_stream_updates_history_without_shuffling_stored_rows(
    make, workspace, revisions, shuffling_at_most
):
    args = make.curves(), make.devices(), lambda: NOW
    with shuffling_at_most(2 * get_table_size_bytes(workspace.readings)):
        hours.keep_calibrated_history(revisions, workspace, *args).awaitTermination()
    # Without the updates, each hourly mean would be close to 50.
    aggregates = count("*"), F.sum("n_obs"), F.min("pm25") > 52.5
    history = workspace.exports.read(HISTORY)
    assert collect_sorted_rows(history.agg(*aggregates)) == [
        (SENSORS * 24, SENSORS * SECONDS, True)
    ]


def test_missing_store_is_restored_without_shuffling_archived_rows(
    busy_day, workspace, shuffling_at_most
):
    store = workspace.readings
    archive = workspace.archive
    archive.append(busy_day)
    with shuffling_at_most(1.5 * get_table_size_bytes(archive)):
        assert restore_if_missing(store, archive, NOW) == SENSORS * SECONDS
    checksum = bit_xor(xxhash64(*KEY, *CHANNELS))
    restored_checksums = store.read().groupBy("ingested_at").agg(checksum)
    assert collect_sorted_rows(restored_checksums) == [
        (NOW, busy_day.agg(checksum).first()[0])
    ]


def test_upsert_changes_are_counted_without_shuffling_unaffected_rows(
    busy_day, workspace, shuffling_at_most
):
    store = workspace.readings
    n_per_sensor = SECONDS // 100
    store.append(busy_day)
    updates = busy_day.filter("id % 100 = 0 AND sn < 'S2'").withColumn(
        "pm25", lit(500.0)
    )
    inserts = updates.withColumn(
        "timestamp", timestamp_add("microsecond", lit(1), "timestamp")
    )
    with shuffling_at_most(0.5 * get_table_size_bytes(store)):
        changes = collect_sorted_rows(
            summarize_upsert_changes(
                store.read(), updates.union(inserts), ["id"], 4 * n_per_sensor
            )
        )
    assert changes == [
        (sn, at(8).date(), SECONDS, n_per_sensor, n_per_sensor, SECONDS + n_per_sensor)
        for sn in ("S0", "S1")
    ]


def test_prefilter_keeps_all_matches_with_few_false_positives(busy_day):
    is_updated = col("id") % 100 == 0
    n_updates = SENSORS * SECONDS // 100
    filtered_df = prefilter_by_keys(
        busy_day, busy_day.filter(is_updated), KEY, n_updates
    )
    n_matches, n_false_positives = filtered_df.agg(
        count_if(is_updated), count_if(~is_updated)
    ).first()
    assert n_matches == n_updates
    assert n_false_positives < 0.02 * SENSORS * SECONDS


def test_upsert_replaces_only_matching_key_in_same_partition(make):
    def make_partition(partition_id, *rows):
        return make.readings(*rows).withColumn("part", lit(partition_id))

    existing_rows = [reading(at(8), sn, pm25=1.0) for sn in ("A", "B", "B", None)]
    stored_df = make_partition(0, *existing_rows).union(
        make_partition(1, *existing_rows)
    )
    updates = make_partition(1, reading(at(8)))
    expected = (
        make_partition(0, *existing_rows)
        .union(make_partition(1, *existing_rows[1:]))
        .union(updates)
    )
    assert_same_rows(parcels.upsert_partitions(stored_df, updates, KEY, 2), expected)


def test_packed_range_partitioning_matches_spark_sort_order(make, monkeypatch):
    monkeypatch.setattr(parcels, "_PACKED_FROM_ROWS", 1)
    serials = ("é", "a", None, "Z", "", "a")
    timestamps = (at(9), None, at(8, microsecond=1), at(8))
    readings = make.readings(
        *[reading(timestamp, sn) for timestamp in timestamps for sn in serials]
    )
    partitioned_df = parcels.range_partition_sorted(readings, KEY).sortWithinPartitions(
        KEY
    )
    assert partitioned_df.collect() == readings.orderBy(KEY).collect()
