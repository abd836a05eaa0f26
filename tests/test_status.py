"""Window boundary tests for live status, latest readings, reporting gaps and sessions."""

from datetime import timedelta, timezone

from hazeline.operators.spans import (
    reporting_gaps,
    build_reporting_sessions,
    build_contiguous_spans,
)
from hazeline.operators.status import (
    build_dispatch_list,
    get_latest_readings,
    compute_sensor_status,
    build_status_history,
)
from tests.builders import NOW, ago, at, pm_curve, reading
from tests.compare import assert_close, assert_same_rows, collect_sorted_rows


def test_status_window_start_is_inclusive(make):
    high_temp_rows = [
        reading(NOW, sn, temp=50.0) for sn in ("pm 6h", "pm 7h", "pm 24h", "pm 25h")
    ]
    readings = make.readings(
        reading(ago(hours=3), "seen 3h", pm25=1.0),
        reading(ago(hours=3, microseconds=1), "seen earlier", pm25=1.0),
        *high_temp_rows,
        *[
            reading(ago(hours=hours), f"pm {hours}h", pm25=1.0)
            for hours in (6, 7, 24, 25)
        ],
        reading(ago(hours=7), "cooled", pm25=1.0, temp=50.0),
        reading(ago(hours=-2), "cooled", temp=47.4),
    )
    assert dict(
        collect_sorted_rows(compute_sensor_status(readings, NOW), "sn", "status")
    ) == {
        "seen 3h": "ok",
        "seen earlier": "offline",
        "pm 6h": "ok",
        "pm 7h": "thermal_cutoff",
        "pm 24h": "thermal_cutoff",
        "pm 25h": "opc_down",
        "cooled": "no_pm",
    }


def test_status_metrics_are_null_without_recent_rows_but_count_is_zero_without_pm(make):
    readings = make.readings(
        reading(ago(hours=25), pm25=1.0, temp=9.0), reading(NOW, "B")
    )
    assert collect_sorted_rows(
        compute_sensor_status(readings, NOW), "sn", "last_pm25", "temp_recent", "pm_24h"
    ) == [
        ("A", None, None, None),
        ("B", None, None, 0),
    ]


def test_status_from_last_seen_records_matches_full_history(make):
    old_row = reading(at(1), "B", pm25=1.0)
    recent_row = reading(ago(hours=1), pm25=1.0)
    all_readings = make.readings(old_row, recent_row)
    status_df = compute_sensor_status(
        make.readings(recent_row), NOW, sightings=all_readings
    )
    assert_same_rows(status_df, compute_sensor_status(all_readings, NOW))


def test_status_is_independent_of_as_of_timezone(make):
    readings = make.readings(reading(ago(hours=3)), reading(ago(hours=4), "B"))
    local_now = NOW.replace(tzinfo=timezone.utc).astimezone(
        timezone(timedelta(hours=-7))
    )
    assert_same_rows(
        compute_sensor_status(readings, local_now), compute_sensor_status(readings, NOW)
    )


def test_latest_reading_does_not_fill_nulls_from_older_rows(make):
    readings = make.readings(
        reading(ago(minutes=1), pm25=5.0),
        reading(ago(minutes=-30), rh=9.0),
        reading(ago(hours=12), "B", pm25=1.0),
        reading(ago(hours=12, seconds=1), "C", pm25=1.0),
    )
    latest_rows = collect_sorted_rows(
        get_latest_readings(readings, NOW), "sn", "pm25", "rh"
    )
    assert latest_rows == [("A", None, 9.0), ("B", 1.0, None)]


def test_status_history_ignores_readings_after_each_evaluation_time(make):
    readings = make.readings(
        reading(at(10, 7), pm25=1.0),
        reading(at(10, 11, microsecond=1)),
        reading(at(10, 12), "B"),
        reading(at(10, 12, 1), "C"),
    )
    history = build_status_history(readings, at(10, 12, 30), timedelta(hours=3))
    assert collect_sorted_rows(history) == [
        ("A", at(10, 10), at(10, 7), "ok"),
        ("A", at(10, 11), at(10, 7), "offline"),
        ("A", at(10, 12), at(10, 11, microsecond=1), "ok"),
        ("B", at(10, 12), at(10, 12), "opc_down"),
    ]


def test_dispatch_lists_non_reporting_sensors_but_excludes_thermal_cutoff(make):
    readings = make.readings(
        reading(NOW, "dead"),
        *[reading(ago(hours=8), sn, pm25=1.0) for sn in ("hot", "odd")],
        reading(NOW, "hot", temp=50.0),
        reading(NOW, "odd"),
        reading(at(1), "retired"),
    )
    curves = make.curves(
        pm_curve("dead", site="First"), pm_curve("dead", site="Second")
    )
    devices = make.devices("dead", "hot", "odd", "never")
    assert collect_sorted_rows(
        build_dispatch_list(readings, devices, curves, NOW), "sn", "site", "action"
    ) == [
        ("dead", "First", "service_call"),
        ("never", None, "site_visit"),
        ("odd", None, "investigate"),
    ]


def test_interval_of_exactly_three_hours_is_not_a_gap(make):
    after_gap = at(10, 4, microsecond=1)
    timestamps = [at(9, 22), at(10, 1), after_gap, at(10, 5)]
    spans = build_contiguous_spans(
        make.readings(*map(reading, timestamps), reading(ago(hours=3), "B"))
    )
    expected_gaps = [
        ("A", at(10, 1), after_gap, 3 + 1 / 3.6e9),
        ("A", at(10, 5), None, 7.0),
    ]
    assert_close(
        collect_sorted_rows(reporting_gaps(spans, NOW)), expected_gaps, tolerance=1e-14
    )
    assert collect_sorted_rows(build_reporting_sessions(spans, NOW)) == [
        ("A", at(9, 22), at(10, 1), 2, False),
        ("A", after_gap, at(10, 5), 2, False),
        ("B", ago(hours=3), ago(hours=3), 1, True),
    ]


def test_only_latest_session_can_be_online(make):
    spans = build_contiguous_spans(make.readings(reading(NOW), reading(ago(hours=-5))))
    sessions = collect_sorted_rows(
        build_reporting_sessions(spans, NOW), "session_start", "still_online"
    )
    assert sessions == [(NOW, False), (ago(hours=-5), True)]
