"""Tests for request planning, fetching and retries."""

import time
from dataclasses import replace
from datetime import timedelta

from hazeline.config import DEFAULTS
from hazeline.operators.payloads import PROCESSED
from hazeline.operators.pulls import (
    SourceError,
    fetch,
    summarise_fetch_outcomes,
    assign_request_ids,
    build_pull_plan,
    compute_pull_progress,
)
from hazeline.plans.ingest import pull_repair_window
from hazeline.sources.remote import UrlSource
from tests.builders import NOW, TODAY, at, pull
from tests.compare import collect_sorted_rows

NO_RETRY_WAIT_CONFIG = replace(DEFAULTS, retry_wait=timedelta(0), repair_days=1)


def test_latest_pull_determines_sensor_day_state(make):
    pulls = make.pulls(
        pull("[]"),
        pull(None),
        pull(None, pull_date=at(9).date()),
        pull("not json", pull_date=at(9).date()),
        pull("[]", sn="a"),
    )
    assert collect_sorted_rows(
        compute_pull_progress(build_pull_plan(make.devices("A"), NOW, 3), pulls)
    ) == [
        ("A", at(8).date(), 0, None, "due"),
        ("A", at(9).date(), 2, 4, "answered"),
        ("A", TODAY, 2, 2, "unanswered"),
    ]


def test_request_ids_are_unique_and_increase_across_runs(make):
    plan = build_pull_plan(make.devices(*map(str, range(40))), NOW, 5)
    earlier_ids, later_ids = (
        [row.pull_id for row in assign_request_ids(plan, run_at, 7).collect()]
        for run_at in (NOW, NOW + timedelta(seconds=1))
    )
    assert len(set(earlier_ids)) == 200
    assert max(earlier_ids) < min(later_ids)


def test_each_request_gets_up_to_three_attempts_and_records_last_error(make):
    def flaky_source(request, attempt):
        if request["sn"] == "crash":
            raise KeyError("token")
        if attempt <= int(request["sn"]):
            raise SourceError(f'busy\t"{attempt}"\n')
        return "[µ]"

    plan = build_pull_plan(make.devices("0", "2", "3", "crash"), NOW, 1)
    outcomes = summarise_fetch_outcomes(
        fetch(assign_request_ids(plan, NOW, 1), flaky_source, NO_RETRY_WAIT_CONFIG)
    )
    assert collect_sorted_rows(
        outcomes, "sn", "attempts", "fetched", "last_error", "payload_bytes"
    ) == [
        ("0", 1, True, None, 4),
        ("2", 3, True, 'busy\t"2"\n', 4),
        ("3", 3, False, 'busy\t"3"\n', None),
        ("crash", 3, False, "KeyError: 'token'", None),
    ]


def test_retry_backoff_increases_with_each_attempt(make):
    def failing_source(request, attempt):
        raise SourceError(str(time.monotonic()))

    requests = assign_request_ids(build_pull_plan(make.devices("A"), NOW, 1), NOW, 1)
    pulls = fetch(
        requests, failing_source, replace(DEFAULTS, retry_wait=timedelta(seconds=0.2))
    )
    first, second, third = map(float, pulls.first().errors)
    assert second - first >= 0.2
    assert third - second >= 0.4


def test_reading_landed_pulls_does_not_refetch(make, workspace, tmp_path):
    payload_path = tmp_path / f"A-{TODAY}.json"
    payload_path.write_text("[1]")
    source = UrlSource(tmp_path.as_uri() + "/{sn}-{date}.json")
    landed_df = pull_repair_window(
        workspace, PROCESSED, source, make.devices("A", "B"), NOW, NO_RETRY_WAIT_CONFIG
    )
    payload_path.write_text("[2]")
    assert collect_sorted_rows(landed_df, "sn", "payload") == [
        ("A", "[1]"),
        ("B", None),
    ]


def test_source_repr_omits_credentials():
    # This is a dummy token, not a real credential.
    source = UrlSource(
        "https://example.org/{sn}/{date}", {"Authorization": "Bearer not-real"}
    )
    assert "not-real" not in repr(source)


def test_none_response_is_failed_attempt_without_error_message_or_backoff(make):
    def flaky_source(request, attempt):
        return "[]" if attempt == int(request["sn"]) else None

    long_backoff_config = replace(DEFAULTS, retry_wait=timedelta(hours=1))
    requests = assign_request_ids(
        build_pull_plan(make.devices("2", "4"), NOW, 1), NOW, 1
    )
    outcomes = summarise_fetch_outcomes(
        fetch(requests, flaky_source, long_backoff_config)
    )
    assert collect_sorted_rows(outcomes, "attempts", "fetched", "last_error") == [
        (2, True, None),
        (3, False, None),
    ]
