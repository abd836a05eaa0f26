"""Tests for calibration curve assignment and application, and curve and registry file I/O."""

import pytest

from hazeline.operators.calibration import (
    POOL_ID,
    assign_curves,
    calibrate,
    calibration_coverage,
    calibration_version,
)
from hazeline.operators.hourly import hourly_rollup
from hazeline.sources.curve_file import read_curves, write_curves
from hazeline.sources.registry import read_devices
from tests.builders import at, o3_curve, pm_curve, reading
from tests.compare import assert_close, assert_same_rows, collect_sorted_rows

INPUTS = {"pm25": 10.0, "pm1": 6.0, "pm10": 32.0, "rh": 32.0, "temp": 24.0, "o3": 40.0}
SHARED_WEIGHTS = {"b_pm10_raw": -0.03125, "b_met_rh": -0.015625}
OWN = {"b_pm25_raw": 1.5, "b_pm1_raw": -1.0, "b_met_temp": -0.125, **SHARED_WEIGHTS}
POOLED_WEIGHTS = {
    "b_pm25_raw": 1.25,
    "b_pm1_raw": -0.75,
    "b_met_temp": -0.0625,
    **SHARED_WEIGHTS,
}


def make_hourly_rollup(make, **overrides_by_sensor):
    rows = [
        reading(at(9), sn, **INPUTS | values)
        for sn, values in overrides_by_sensor.items()
    ]
    return hourly_rollup(make.readings(*rows))


def get_calibrated_rows(hourly_df, curves, devices):
    return collect_sorted_rows(
        calibrate(hourly_df, curves, devices), "sn", "pm25_cal", "o3_cal"
    )


def test_calibrate_applies_per_sensor_pooled_or_no_curve(make):
    sensors_with_curves = ["own", "forced", "out", "unregistered"]
    curves = make.curves(
        *[pm_curve(sn, 2.0, **OWN) for sn in sensors_with_curves],
        *[o3_curve(sn, -0.01) for sn in [*sensors_with_curves, POOL_ID]],
        pm_curve(POOL_ID, 4.0, **POOLED_WEIGHTS),
    )
    devices = make.devices(
        "own", "forced", "out", "new", force_pool=["forced"], excluded=["out"]
    )
    hourly_df = make_hourly_rollup(
        make, **dict.fromkeys([*sensors_with_curves, "new", "OWN"], {})
    )
    assert_close(
        get_calibrated_rows(hourly_df, curves, devices),
        [
            ("own", 6.5, 0.03),
            ("unregistered", 6.5, 0.03),
            ("forced", 9.0, None),
            ("new", 9.0, None),
            ("OWN", 9.0, None),
            ("out", None, None),
        ],
    )


def test_calibrate_floors_pm_at_zero_and_preserves_nulls(make):
    curves = make.curves(pm_curve(POOL_ID, -11.0), o3_curve("A", -0.01))
    hourly_df = make_hourly_rollup(make, A={"o3": 5.0}, B={"rh": None})
    assert_close(
        get_calibrated_rows(hourly_df, curves, make.devices()),
        [("A", 0.0, -0.005), ("B", None, None)],
    )
    coverage = calibration_coverage(calibrate(hourly_df, curves, make.devices()))
    assert collect_sorted_rows(coverage) == [(2, 1, 1, 50.0, 50.0)]


def test_calibrate_uses_first_matching_curve_even_with_null_coefficient(make):
    curves = make.curves(
        pm_curve("A", b_met_rh=None),
        pm_curve("A"),
        pm_curve("B", pollutant="pm2.5"),
        pm_curve(None),
        pm_curve(POOL_ID, 1.0),
        pm_curve(POOL_ID, 2.0),
    )
    hourly_df = make_hourly_rollup(make, A={}, B={})
    assert get_calibrated_rows(hourly_df, curves, make.devices()) == [
        ("A", None, None),
        ("B", 11.0, None),
    ]


def test_force_pool_assigns_no_curve_when_pooled_curve_is_missing(make):
    devices = make.devices("A", force_pool=["A"])
    assigned = assign_curves(devices.select("sn"), make.curves(pm_curve("A")), devices)
    assert collect_sorted_rows(assigned, "pm_source") == [("none",)]


def test_calibrate_rejects_curves_missing_required_column(make):
    with pytest.raises(ValueError, match="b_intercept"):
        calibrate(
            make_hourly_rollup(make), make.curves().drop("b_intercept"), make.devices()
        )


def test_version_depends_on_curves_and_flags_but_not_row_order(make):
    curves = make.curves(pm_curve("A"), o3_curve("A"))
    devices = make.devices("A", "B")
    version = calibration_version(curves, devices)
    assert (
        calibration_version(curves.orderBy("pollutant"), make.devices("B", "A"))
        == version
    )
    assert (
        calibration_version(make.curves(pm_curve("A", 1e-9), o3_curve("A")), devices)
        != version
    )
    assert (
        calibration_version(curves, make.devices("A", "B", excluded=["B"])) != version
    )


def test_curve_file_round_trip_preserves_special_characters_and_precision(
    spark, make, tmp_path
):
    notes = [
        'a, "b"',
        " padded\t",
        "two\nlines",
        "dos\r\nlines",
        "old\rmac",
        "back\\slash\\",
    ]
    notes += ["µg/m³ 空", "NA", "# no comment", '"', '""', " ", '\\"', None]
    curves = make.curves(
        *[pm_curve("A", 0.1 + 0.2, site=text, notes=text) for text in notes]
    )
    write_curves(curves, str(tmp_path / "curves.csv"))
    assert_same_rows(
        read_curves(spark, str(tmp_path / "curves.csv")), curves, tolerance=0
    )


def test_read_curves_matches_columns_by_name_and_preserves_line_order(spark, tmp_path):
    lines = [
        "\N{BYTE ORDER MARK}b_intercept,insample_R2,owner,pollutant,sensor_id,notes"
    ]
    lines += ['2.5,,me,O3,A,""', ",0.5,me,O3,A,refit"]
    path = tmp_path / "curves.csv"
    path.write_bytes("\r\n".join(lines).encode())
    curves = read_curves(spark, str(path))
    assert collect_sorted_rows(
        curves, "line_no", "b_intercept", "insample_r2", "b_o3_ppm", "notes"
    ) == [
        (1, 2.5, None, None, None),
        (2, None, 0.5, None, "refit"),
    ]


def test_read_curves_fails_on_missing_column_or_malformed_number(spark, tmp_path):
    (tmp_path / "short.csv").write_text("sensor_id,b_intercept\nA,1\n")
    with pytest.raises(ValueError, match="pollutant"):
        read_curves(spark, str(tmp_path / "short.csv"))
    (tmp_path / "typo.csv").write_text("sensor_id,pollutant,b_intercept\nA,O3,1.o\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_curves(spark, str(tmp_path / "typo.csv")).collect()


def test_write_curves_does_not_overwrite_existing_file(make, tmp_path):
    (tmp_path / "curves.csv").write_text("deployed")
    with pytest.raises(Exception, match="already exists"):
        write_curves(make.curves(pm_curve("A")), str(tmp_path / "curves.csv"))


def test_read_devices_deduplicates_sensors_and_defaults_flags_to_false(spark, tmp_path):
    (tmp_path / "devices.csv").write_text("excluded,SN\n,A\ntrue,B\nfalse,B\ntrue,\n")
    devices = read_devices(spark, str(tmp_path / "devices.csv"))
    assert collect_sorted_rows(devices) == [
        ("A", False, False, False),
        ("B", False, True, False),
    ]
