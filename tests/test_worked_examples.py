"""Tests for queries on small inputs with hand-calculated expected results."""

from datetime import date, timedelta
from math import sqrt

import pytest

from hazeline.queries import archive, calibration, quality, study
from tests.builders import NOW, ago, at, o3_curve, pm_curve, pull, reading, record
from tests.compare import assert_close, collect_sorted_rows

OTHER_INPUTS = {"pm1": 1.0, "pm10": 1.0, "rh": 1.0, "temp": 1.0}


@pytest.fixture
def snapshot_of(tmp_path):
    def write_snapshot(**tables):
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_snapshot


def test_parity_counts_each_mismatch_type(spark, make, snapshot_of):
    stored = [1.0, 5.0, None, 2.0, 9.0]
    archived = [1.0, 2.5, 4.0, None]
    folder = snapshot_of(
        sensor_data=make.readings(
            *[reading(at(1, n), pm25=x) for n, x in enumerate(stored)]
        ),
        archive_rows=make.readings(
            *[reading(at(1, n), pm25=x) for n, x in enumerate(archived)]
        ),
    )
    pm25_parity_df = archive.store_archive_parity(spark, folder).filter(
        "field = 'pm25'"
    )
    assert collect_sorted_rows(pm25_parity_df) == [
        (at(1).date(), "pm25", 4, 2, 1, 1, 2.5, 1)
    ]


def test_restore_drill_detects_rows_missing_from_archive_and_source(
    spark, make, snapshot_of
):
    folder = snapshot_of(
        sensor_data=make.readings(reading(at(1)), reading(at(1, 1)), reading(at(2))),
        archive_rows=make.readings(reading(at(1)), reading(at(1, 2))),
        reading_pulls=make.pulls(
            pull([record(at(1, 1)), record(at(1)), record(at(2), sn="a")])
        ),
    )
    assert collect_sorted_rows(archive.restore_drill(spark, folder)) == [
        (at(1).date(), 2, 3, 0, 1, True),
        (at(2).date(), 1, 1, 1, 1, False),
    ]


def test_recalibration_compares_values_after_clamping(spark, make, snapshot_of):
    rows = [reading(at(1), pm25=1.0, o3=10.0), reading(at(1, 1), pm25=5.0)]
    folder = snapshot_of(
        sensor_data=make.readings(*[row | OTHER_INPUTS for row in rows]),
        calibration_curves=make.curves(
            pm_curve("A"), o3_curve("A"), pm_curve("A", -3.0), o3_curve("A", slope=None)
        ),
        devices=make.devices("A"),
    )
    assert collect_sorted_rows(
        calibration.recalibrate_after_curve_revision(spark, folder)
    ) == [
        ("A", "O3", 2, 0, 1, 0, None, None),
        ("A", "PM2.5", 2, 2, 0, 0, 3.0, -2.0),
    ]


def test_map_snapshot_pairs_latest_reading_with_calibrated_hourly_mean(
    spark, make, snapshot_of
):
    readings_df = make.readings(
        reading(ago(minutes=30), pm25=2.0, **OTHER_INPUTS),
        reading(ago(minutes=20), pm25=4.0),
        reading(ago(hours=3), "hot", pm25=1.0),
        reading(ago(hours=1), "hot", temp=50.0),
        reading(ago(hours=13), "gone"),
    )
    curves_df = make.curves(pm_curve("A", 10.0))
    devices_df = make.devices("A")
    folder = snapshot_of(
        sensor_data=readings_df, calibration_curves=curves_df, devices=devices_df
    )
    map_df = quality.calibrated_map_snapshot(spark, folder, NOW)
    assert collect_sorted_rows(
        map_df, "sn", "pm25", "pm25_cal", "pm_status", "status", "labels_agree"
    ) == [
        ("A", 4.0, 13.0, "ok", "ok", True),
        ("hot", None, None, "thermal_cutoff", "ok", False),
    ]


def test_monthly_agreement_uses_complete_hours_in_sensor_units(
    spark, make, snapshot_of
):
    join_keys = [{"monitor_id": 1, "hour_utc": at(1, hour)} for hour in range(4)]
    sensor_hours = zip(join_keys, [10.0, 20.0, 30.0, 99.0], [60, 45, 60, 44])
    monitor_rows = [
        key | {"o3_ref": ppm} for key, ppm in zip(join_keys, [0.011, 0.031, 0.021, 0.0])
    ]
    folder = snapshot_of(
        coloc_hours=make.table(
            "coloc_hours",
            *[key | {"sn": "A", "o3": ppb, "n_obs": n} for key, ppb, n in sensor_hours],
        ),
        monitor_hours=make.table("monitor_hours", *monitor_rows, monitor_rows[0]),
    )
    expected = (
        "A",
        date(2030, 3, 1),
        "o3",
        3,
        20.0,
        21.0,
        -1.0,
        sqrt((1 + 121 + 81) / 3),
        0.5,
    )
    assert_close(
        collect_sorted_rows(study.monthly_monitor_agreement(spark, folder)), [expected]
    )


def test_ozone_windows_start_in_gaps_and_cross_local_midnight(spark, make, snapshot_of):
    """The input has seven complete hours from 22:00 local time; the first is only in the archive."""
    rows = [
        reading(
            at(2, 5) + timedelta(hours=n, minutes=m),
            o3=10.0 * n,
            pm25=1.0 * n,
            **OTHER_INPUTS,
        )
        for n in range(8)
        for m in range(45 if n < 7 else 44)
    ]
    folder = snapshot_of(
        sensor_data=make.readings(*rows[45:]),
        archive_rows=make.readings(*rows[:45], rows[45] | {"o3": 999.0}),
        calibration_curves=make.curves(pm_curve("A"), o3_curve("A")),
        devices=make.devices("A"),
    )
    expected = [
        ("A", date(2030, 3, 1), 2, 0.5, False, 4, 0.035),
        ("A", date(2030, 3, 2), 5, 4.0, False, 0, None),
    ]
    assert_close(
        collect_sorted_rows(calibration.daily_air_quality(spark, folder)), expected
    )
