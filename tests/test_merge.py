"""Tests for upsert operators and keyed merges into stored tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hazeline.operators.merge import (
    get_first_versions,
    upsert,
    summarize_upsert_changes,
)
from hazeline.operators.payloads import PROCESSED, RAW
from hazeline.plans.ingest import (
    DELIVERY_ORDER,
    backfill,
    read_failure_log,
    ingest_pulls,
    merge_deliveries,
)
from tests.builders import NOW, at, pull, reading, record
from tests.compare import assert_same_rows, collect_sorted_rows

VALUE_STRATEGY = st.sampled_from([None, 0.0, 1.0, 2.0])
READING_STRATEGY = st.builds(
    reading,
    timestamp=st.sampled_from([at(8), at(8, microsecond=1), at(9)]),
    sn=st.sampled_from(["A", "a"]),
    pm25=VALUE_STRATEGY,
    geo_lat=VALUE_STRATEGY,
)


def key_of(row):
    return row["sn"], row["timestamp"]


def make_updates(make, rows):
    return make.deliveries(*rows).withColumnRenamed("delivered_at", "ingested_at")


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    stored=st.lists(READING_STRATEGY, unique_by=key_of),
    updates=st.lists(READING_STRATEGY, max_size=20),
)
def test_upsert_matches_sequential_updates(make, stored, updates):
    expected = {key_of(row): (row["geo_lat"], row["pm25"]) for row in stored}
    for row in updates:
        position, _ = expected.get(key_of(row), (row["geo_lat"], None))
        expected[key_of(row)] = position, row["pm25"]
    merged = upsert(make.readings(*stored), make_updates(make, updates), DELIVERY_ORDER)
    rows = collect_sorted_rows(merged, "sn", "timestamp", "geo_lat", "pm25")
    assert rows == [(*key, *expected[key]) for key in sorted(expected)]


def test_upsert_overwrites_values_with_null_but_never_updates_position(make):
    stored = make.readings(
        reading(at(8), pm25=5.0, geo_lat=32.0), reading(at(9), pm25=5.0)
    )
    updates = make_updates(
        make, [reading(at(8), geo_lat=33.0), reading(at(9), geo_lat=33.0)]
    )
    merged = upsert(stored, updates, DELIVERY_ORDER)
    assert collect_sorted_rows(
        merged, "timestamp", "geo_lat", "pm25", "ingested_at"
    ) == [
        (at(8), 32.0, None, NOW),
        (at(9), None, None, NOW),
    ]


def test_deduplication_keeps_first_version_even_with_null_values(make):
    updates = make.deliveries(reading(at(8)), reading(at(8), pm25=1.0))
    assert collect_sorted_rows(get_first_versions(updates, DELIVERY_ORDER), "pm25") == [
        (None,)
    ]


def test_upsert_summary_counts_only_net_channel_changes(make):
    stored = make.readings(
        *[reading(at(8, hour), pm25=1.0) for hour in range(4)], reading(at(7))
    )
    updates = [
        reading(at(8, 0), pm25=1.0, geo_lat=9.0),
        reading(at(8, 1), pm25=2.0),
        reading(at(8, 1), pm25=1.0),
        reading(at(8, 2)),
        reading(at(8, 5)),
    ]
    summary = summarize_upsert_changes(
        stored, make_updates(make, updates), DELIVERY_ORDER
    )
    assert collect_sorted_rows(summary) == [("A", at(8).date(), 4, 1, 1, 5)]


def test_ingest_creates_store_and_is_idempotent(make, workspace):
    pulls = make.pulls(
        pull(
            [record(at(9), pm25=1, geo={"lat": 1}), record(at(9), pm25=2)],
            run_at=at(9, 5),
        ),
        pull(None, errors=["slow", "gone"]),
        pull([record(at(9), pm25=4), record(at(9), pm25=3, pm1=-1, geo={"lat": 2})]),
    )
    for _ in range(2):
        report = ingest_pulls(workspace, PROCESSED, pulls, NOW)
        assert (report.attempted, report.failures, report.staged_rows) == (3, 1, 4)
        stored = collect_sorted_rows(
            workspace.readings.read(), "geo_lat", "pm1", "pm25", "ingested_at"
        )
        assert stored == [(1.0, None, 3.0, NOW)]
        assert collect_sorted_rows(
            read_failure_log(workspace), "pull_id", "last_error"
        ) == [(2, "gone")]


def test_ingest_writes_wind_to_separate_store(make, workspace):
    pulls = make.pulls(pull([record(at(9), **{"met.ws": 2, "met.wd": 400})]))
    ingest_pulls(workspace, RAW, pulls, NOW)
    assert collect_sorted_rows(workspace.wind.read()) == [("A", at(9), 2.0, None, NOW)]
    assert not workspace.readings.exists()


def test_incremental_merges_match_single_batch_upsert(make, workspace):
    rows = [
        reading(at(8 + n % 2, n % 3), pm25=float(n), geo_lat=float(n))
        for n in range(14)
    ]
    merge_deliveries(workspace.readings, make.deliveries(*rows[:4]))
    merge_deliveries(workspace.readings, make.deliveries(*rows[4:], first_id=5))
    expected = upsert(make.readings(), make_updates(make, rows), DELIVERY_ORDER)
    assert_same_rows(workspace.readings.read(), expected)


def test_backfill_respects_lookback_window_and_is_idempotent(make, workspace):
    pulls = make.pulls(
        *[pull([record(at(day))], pull_date=at(day).date()) for day in (1, 2)]
    )
    assert collect_sorted_rows(backfill(workspace, pulls, NOW, days=9)) == [
        ("A", at(2).date(), 0, 1, 0, 1)
    ]
    assert collect_sorted_rows(backfill(workspace, pulls, NOW, days=9)) == [
        ("A", at(2).date(), 1, 0, 0, 1)
    ]
