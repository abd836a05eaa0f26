"""Tests for streaming jobs under restarts, replayed batches and late data."""

import time
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from hazeline.operators.payloads import PROCESSED
from hazeline.queries.streams_sql import STREAM_HOURLY_QC_WITH_REVISIONS
from hazeline.sources.exports import HISTORY
from hazeline.sources.snapshot import Snapshot
from hazeline.sources.tables import land
from hazeline.streaming import alerts, fleet, hours, stores
from hazeline.streaming.inbox import Inbox, replay
from tests.builders import NOW, ago, at, o3_curve, pull, reading, record
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql


class BatchReplayHarness:
    """Write one batch at a time to the inbox and process it twice to exercise idempotency.

    The checkpoint commit file is deleted between runs to simulate a crash just before the
    commit. The restarted job replays the same batch, which must not change the output.
    """

    def __init__(self, make, workspace, job, **options):
        self.make, self.next_id = make, 1
        self.inbox = Inbox(workspace.root / "inbox", workspace.root / "progress")
        self.start = partial(job, self.inbox, workspace, **options)

    def deliver(self, *rows):
        self.land(self.make.deliveries(*rows, first_id=self.next_id))
        self.next_id += len(rows)

    def land(self, batch_df):
        land(batch_df, self.inbox.folder)
        self.poll()
        commits_dir = Path(self.inbox.checkpoint.path, "commits")
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        self.poll()

    def poll(self):
        self.start().awaitTermination()


@pytest.fixture
def feeder(make, workspace):
    return partial(BatchReplayHarness, make, workspace)


def make_on_time_reading(timestamp, sn="A", **values):
    return reading(timestamp, sn, delivered_at=timestamp, **values)


def test_ingest_merges_pulls_of_any_age_and_continues_after_failed_pulls(
    make, workspace, feeder
):
    harness = feeder(stores.keep_ingesting, feed=PROCESSED)
    harness.land(
        make.pulls(
            pull([record(at(1), pm25=1, geo={"lat": 1})], pull_date=at(1).date())
        )
    )
    harness.land(make.pulls(pull(None, pull_id=2)))
    harness.land(make.pulls(pull([record(at(1), pm25=2, geo={"lat": 2})], pull_id=3)))
    assert collect_sorted_rows(workspace.readings.read(), "geo_lat", "pm25") == [
        (1.0, 2.0)
    ]


def test_rollup_ignores_updates_and_readings_over_72_hours_late(workspace, feeder):
    harness = feeder(hours.keep_first_copy_hours)
    harness.deliver(reading(ago(hours=72), pm25=1.0), reading(at(30), "fast clock"))
    harness.deliver(
        reading(ago(hours=72), pm25=9.0),
        reading(ago(hours=72, minutes=-1), pm25=3.0),
        reading(ago(hours=72, microseconds=1), pm25=9.0),
    )
    assert collect_sorted_rows(
        workspace.hourly.read(), "hour_utc", "n_obs", "pm25"
    ) == [
        (ago(hours=72), 2, 2.0),
        (at(30), 1, None),
    ]


def test_hour_is_emitted_once_after_allowed_lateness_expires(workspace, feeder):
    harness = feeder(hours.log_closed_hours)
    closed_hours = workspace.closed_hours
    harness.deliver(
        make_on_time_reading(at(1), pm25=1.0),
        make_on_time_reading(at(1), pm25=9.0),
        reading(at(30), "broken clock", delivered_at=at(1)),
    )
    harness.deliver(reading(at(1, 0, 30), pm25=3.0, delivered_at=at(4)))
    assert closed_hours.read().isEmpty()
    harness.deliver(make_on_time_reading(at(5, 1)))
    assert collect_sorted_rows(closed_hours.read(), "hour_utc", "n_obs", "pm25") == [
        (at(1), 2, 2.0)
    ]


def test_late_and_invalidated_pm_values_relabel_other_hours_of_same_day(
    workspace, feeder
):
    def read_labels():
        return [
            label
            for _, label in collect_sorted_rows(
                workspace.hourly.read(), "hour_utc", "pm_status"
            )
        ]

    harness = feeder(hours.keep_labelled_hours)
    harness.deliver(reading(at(1, 23, 59), pm25=1.0), reading(at(2, 0, 10), temp=50.0))
    assert read_labels() == ["ok", "opc_down"]
    harness.deliver(reading(at(2, 2), pm25=1.0))
    assert read_labels() == ["ok", "thermal_cutoff", "ok"]
    harness.deliver(reading(at(2, 2), pm25=1001.0))
    assert read_labels() == ["ok", "opc_down", "opc_down"]


def test_history_is_published_after_each_batch_and_includes_unchanged_hours(
    make, workspace, feeder
):
    workspace.readings.append(
        make.readings(reading(at(1), o3=500.0), reading(ago(days=31)))
    )
    calibration = {"curves": make.curves(o3_curve("A")), "devices": make.devices()}
    harness = feeder(hours.keep_calibrated_history, clock=lambda: NOW, **calibration)
    for o3 in (250.0, 750.0):
        harness.deliver(reading(at(2), o3=o3))
        assert collect_sorted_rows(
            workspace.exports.read(HISTORY), "hour_utc", "o3_cal"
        ) == [
            ("2030-03-01 00:00:00", 0.5),
            ("2030-03-02 00:00:00", o3 / 1000),
        ]


def test_latest_reading_applies_updates_but_keeps_original_coordinates(
    workspace, feeder
):
    harness = feeder(fleet.keep_latest_readings, clock=lambda: NOW)
    harness.deliver(reading(NOW, pm25=1.0), reading(ago(hours=13), "B"))
    harness.deliver(
        reading(NOW, pm25=2.0, geo_lat=2.0),
        reading(ago(hours=1), pm25=3.0, geo_lat=3.0),
    )
    assert collect_sorted_rows(
        workspace.latest.read(), "timestamp", "geo_lat", "pm25"
    ) == [(NOW, None, 2.0)]


def test_status_reflects_updates_and_refreshes_without_new_input(workspace, feeder):
    now = NOW
    harness = feeder(fleet.keep_sensor_status, clock=lambda: now)
    harness.deliver(reading(ago(hours=1), pm25=1.0), reading(at(1), "B"))
    assert collect_sorted_rows(workspace.status.read(), "sn", "status") == [
        ("A", "ok"),
        ("B", "offline"),
    ]
    harness.deliver(reading(ago(hours=1)))
    assert collect_sorted_rows(workspace.status.read(), "sn", "status") == [
        ("A", "opc_down"),
        ("B", "offline"),
    ]
    now += timedelta(hours=3)
    harness.poll()
    assert collect_sorted_rows(workspace.status.read(), "status") == [("offline",)] * 2


def test_late_reading_merges_two_sessions(workspace, feeder):
    harness = feeder(fleet.keep_reporting_sessions, clock=lambda: NOW)
    harness.deliver(reading(at(9, 22)), reading(at(9, 22)), reading(at(10, 4)))
    assert workspace.sessions.read().count() == 2
    harness.deliver(reading(at(10, 1)), reading(at(10, 4)))
    assert collect_sorted_rows(workspace.sessions.read()) == [
        ("A", at(9, 22), at(10, 4), 3, False)
    ]


def test_day_is_archived_when_delivery_date_advances_and_rearchived_on_late_data(
    workspace, feeder
):
    harness = feeder(stores.keep_archiving)
    harness.deliver(make_on_time_reading(at(8, 23)))
    assert workspace.archive.dates() == set()
    harness.deliver(reading(None, delivered_at=at(9)))
    assert workspace.archive.read().count() == 1
    harness.deliver(reading(at(8, 5), delivered_at=at(8, 6)))
    assert workspace.archive.read().count() == 2


def test_each_status_change_is_logged_once(workspace, feeder):
    now = at(9, 1)
    harness = feeder(alerts.log_status_changes, clock=lambda: now)
    harness.deliver(make_on_time_reading(at(9, 1), pm25=1.0))
    now = at(9, 7, 30)
    harness.deliver(make_on_time_reading(at(9, 7, 30), "B"))
    now = at(9, 9, 15)
    harness.deliver(
        make_on_time_reading(at(9, 7, 45), temp=50.0),
        make_on_time_reading(at(9, 9, 15), "B"),
    )
    assert collect_sorted_rows(workspace.status_changes.read()) == [
        ("A", at(9, 1), "offline", "ok"),
        ("A", at(9, 5), "ok", "offline"),
        ("A", at(9, 8), "offline", "thermal_cutoff"),
        ("B", at(9, 8), "offline", "opc_down"),
    ]


def test_alerts_process_late_files_and_mark_all_sensors_offline_when_input_stops(
    workspace, feeder
):
    now = at(9, 2, 30)
    harness = feeder(alerts.log_status_changes, clock=lambda: now)
    harness.deliver(make_on_time_reading(at(9, 2), pm25=1.0))
    harness.deliver(make_on_time_reading(at(9, 1), "late", pm25=1.0))
    now += timedelta(hours=4)
    harness.poll()
    harness.poll()
    assert collect_sorted_rows(
        workspace.status_changes.read(), "sn", "changed_at", "status"
    ) == [
        ("A", at(9, 2), "ok"),
        ("A", at(9, 6), "offline"),
        ("late", at(9, 3), "ok"),
        ("late", at(9, 5), "offline"),
    ]


def test_future_dated_reading_is_included_in_its_closed_hour(workspace, feeder):
    harness = feeder(hours.log_closed_hours)
    harness.deliver(
        reading(at(2, 1), pm25=100.0, delivered_at=at(1)),
        make_on_time_reading(at(2, 1, 5), pm25=2.0),
    )
    harness.deliver(make_on_time_reading(at(5, 2)))
    assert collect_sorted_rows(workspace.closed_hours.read(), "n_obs", "pm25") == [
        (2, 51.0)
    ]


def test_status_job_evicts_readings_older_than_its_window(spark, workspace, feeder):
    now = at(1)
    harness = feeder(fleet.keep_sensor_status, clock=lambda: now)
    harness.deliver(reading(at(1), "old"), reading(at(9)))
    now = at(9)
    harness.poll()
    assert collect_sorted_rows(
        spark.read.parquet((workspace.live / "recent_readings").path), "sn"
    ) == [("A",)]
    assert workspace.status.read().count() == 2


@pytest.mark.parametrize(
    "job",
    [stores.keep_archiving, hours.keep_first_copy_hours, hours.keep_labelled_hours],
)
def test_stream_restores_missing_store_before_merging(make, workspace, feeder, job):
    workspace.archive.append(make.readings(reading(at(1)), reading(at(2))))
    feeder(job, clock=lambda: NOW).deliver(reading(at(9)))
    assert collect_sorted_rows(workspace.readings.read(), "ingested_at") == [(NOW,)] * 3


def test_micro_batches_produce_same_hourly_rollup_as_single_batch(
    spark, workspace, snapshots
):
    folder = snapshots / "sf0.001"
    job = partial(hours.keep_labelled_hours, workspace=workspace)
    replay(
        Snapshot(spark, folder)["reading_deliveries"],
        "delivery_id",
        workspace.root,
        job,
        12,
    )
    expected = run_sql(folder, STREAM_HOURLY_QC_WITH_REVISIONS)
    assert_same_rows(workspace.hourly.read().select(expected.column_names), expected)


def wait_for_input_rows(query, min_rows):
    deadline = time.monotonic() + 60
    while min_rows > sum(
        source.numInputRows
        for progress in query.recentProgress
        for source in progress.sources
        if "inbox" in source.description
    ):
        assert query.isActive and time.monotonic() < deadline
        time.sleep(0.1)


def test_polling_job_processes_files_that_arrive_while_running(make, workspace):
    inbox = Inbox(
        workspace.root / "inbox", workspace.root / "progress", timedelta(seconds=0.5)
    )
    land(make.deliveries(reading(NOW, pm25=1.0)), inbox.folder)
    query = fleet.keep_latest_readings(inbox, workspace, lambda: NOW)
    try:
        wait_for_input_rows(query, 1)
        land(make.deliveries(reading(NOW, pm25=2.0), first_id=2), inbox.folder)
        wait_for_input_rows(query, 2)
    finally:
        query.stop()
    # Stopping the query may have interrupted a micro-batch; restarting completes it.
    restarted_query = fleet.keep_latest_readings(
        replace(inbox, every=None), workspace, lambda: NOW
    )
    assert restarted_query.awaitTermination(60)
    assert collect_sorted_rows(workspace.latest.read(), "pm25") == [(2.0,)]
