"""Tests for hourly rollups, QC labels and incremental refresh of the hourly table."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql.functions import lit

from hazeline.config import DEFAULTS
from hazeline.operators.calibration import calibrate
from hazeline.operators.hourly import (
    fill_offline_hours,
    gas_validity,
    hourly_qc,
    hourly_rollup,
    label_hours,
    outage_episodes,
    recent_hourly_qc,
    status_histogram,
)
from hazeline.plans.hourly import refresh_hourly, repair_hours
from hazeline.plans.ingest import merge_deliveries
from hazeline.plans.summary import summarise_history
from tests.builders import NOW, at, pm_curve, reading
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.files import get_file_fingerprints

ALL_INPUTS = {"pm25": 4.0, "pm1": 1.0, "pm10": 9.0, "rh": 20.0, "temp": 25.0}


def labels(hourly_df):
    return [
        label
        for _, _, label in collect_sorted_rows(hourly_df, "sn", "hour_utc", "pm_status")
    ]


def test_rollup_ignores_nulls_in_means_and_uses_first_non_null_position(make):
    readings = make.readings(
        reading(at(9, 1, 0), pm25=10.0),
        reading(at(9, 1, 30), geo_lat=2.0),
        reading(at(9, 1, 59, 59, 999_999), pm25=20.0, geo_lat=1.0),
        reading(at(9, 2)),
    )
    assert collect_sorted_rows(
        hourly_rollup(readings), "hour_utc", "n_obs", "n_pm25", "pm25", "geo_lat"
    ) == [
        (at(9, 1), 3, 2, 15.0, 2.0),
        (at(9, 2), 1, 0, None, None),
    ]


def test_hour_is_complete_at_45_rows_even_with_null_values(make):
    rows = [
        reading(at(9, hour, minute)) for hour in (1, 2) for minute in range(43 + hour)
    ]
    hourly_df = hourly_qc(make.readings(*rows))
    assert collect_sorted_rows(hourly_df, "n_obs", "hour_complete") == [
        (44, False),
        (45, True),
    ]


def test_thermal_cutoff_requires_pm_reading_on_same_day(make):
    hourly_df = hourly_qc(
        make.readings(
            reading(at(8, 1), temp=47.5),
            reading(at(8, 2), temp=47.4),
            reading(at(8, 3)),
            reading(at(8, 23, 59), pm25=1.0, temp=55.0),
            reading(at(9, 0, 10), temp=55.0),
        )
    )
    assert labels(hourly_df) == ["thermal_cutoff", "no_pm", "no_pm", "ok", "opc_down"]
    assert collect_sorted_rows(
        status_histogram(hourly_df), "place", "pm_status", "n_hours"
    ) == [
        (1, "no_pm", 2),
        (2, "ok", 1),
        (3, "opc_down", 1),
        (4, "thermal_cutoff", 1),
    ]


def test_recent_qc_uses_full_day_when_window_starts_mid_day(make):
    readings = make.readings(
        reading(at(8)), reading(at(9, 1), pm25=1.0), reading(at(9, 20))
    )
    assert labels(recent_hourly_qc(readings, NOW, timedelta(days=1))) == ["ok", "no_pm"]


def test_gap_filling_includes_only_registered_sensors(make):
    hourly_df = hourly_qc(
        make.readings(reading(at(10, 11), pm25=1.0), reading(NOW, "retired"))
    )
    settings = replace(DEFAULTS, history_window=timedelta(hours=3))
    filled = fill_offline_hours(
        hourly_df, make.devices("A", "B"), at(10, 12, 30), settings
    )
    assert labels(filled) == ["offline", "ok", *["offline"] * 4]
    assert sum(n_obs for (n_obs,) in collect_sorted_rows(filled, "n_obs")) == 1


def test_outages_span_midnight_and_end_at_pm_reading_or_data_gap(make):
    readings = make.readings(
        reading(at(8, 23, 0), temp=48.0),
        reading(at(8, 23, 1), temp=48.0),
        reading(at(9, 0), temp=51.0),
        reading(at(9, 1), pm25=1.0),
        reading(at(9, 2)),
        reading(at(9, 4)),
        reading(at(9, 6), pm25=1.0),
    )
    assert collect_sorted_rows(outage_episodes(readings).drop("sn")) == [
        (at(8, 23), at(9, 0), 2, 49.0, 51.0, True),
        (at(9, 2), at(9, 2), 1, None, None, False),
        (at(9, 4), at(9, 4), 1, None, None, False),
    ]


def test_co_temperature_limit_is_inclusive(make):
    readings = make.readings(
        *[reading(at(9, 1, minute), co=1.0, temp=30.7) for minute in range(7)],
        reading(at(9, 2), co=1.0, temp=30.71),
        reading(at(9, 3), co=1.0, no2=-2.0),
    )
    assert collect_sorted_rows(
        gas_validity(readings), "hour_utc", "channel", "validity"
    ) == [
        (at(9, 1), "co", "indicative"),
        (at(9, 2), "co", "unusable"),
        (at(9, 3), "co", "unknown"),
        (at(9, 3), "no2", "non_quantitative"),
    ]


def test_late_reading_relabels_only_affected_sensor_day(make, workspace):
    store = workspace.readings
    hourly_table = workspace.hourly
    high_temp_rows = [
        reading(at(day, 0, 10), sn, temp=50.0) for sn in "AB" for day in (8, 9)
    ]
    store.append(make.readings(*high_temp_rows))
    hourly_table.overwrite(hourly_qc(store.read()).withColumn("o3_cal", lit(7.0)))

    late_deliveries = make.deliveries(reading(at(9, 2), pm25=3.0), reading(None, "B"))
    repair_hours(
        store,
        hourly_table,
        late_deliveries,
        merge_deliveries(store, late_deliveries),
        label_hours,
    )

    rebuilt = hourly_qc(store.read())
    assert_same_rows(hourly_table.read().select(rebuilt.columns), rebuilt)
    assert labels(rebuilt) == [
        "opc_down",
        "thermal_cutoff",
        "ok",
        "opc_down",
        "opc_down",
    ]
    assert hourly_table.read().filter("o3_cal = 7").count() == 3


def test_late_reading_with_earlier_timestamp_updates_hourly_position(make, workspace):
    store = workspace.readings
    hourly_table = workspace.hourly
    store.append(make.readings(reading(at(9, 0, 30), geo_lat=2.0)))
    hourly_table.overwrite(hourly_qc(store.read()))
    late_deliveries = make.deliveries(reading(at(9, 0, 10), geo_lat=1.0))
    repair_hours(
        store,
        hourly_table,
        late_deliveries,
        merge_deliveries(store, late_deliveries),
        label_hours,
    )
    assert collect_sorted_rows(hourly_table.read(), "n_obs", "geo_lat") == [(2, 1.0)]


def test_refresh_rebuilds_exactly_the_dates_whose_inputs_changed(make, workspace):
    store = workspace.readings
    devices = make.devices("A")
    curves = make.curves(pm_curve("A", 1.0))
    store.append(make.readings(*[reading(at(day), **ALL_INPUTS) for day in (7, 8, 9)]))

    def refresh_and_verify(curves, settings=DEFAULTS):
        dates = refresh_hourly(workspace, curves, devices, settings).dates
        rebuilt = calibrate(hourly_qc(store.read(), settings), curves, devices)
        assert_same_rows(workspace.hourly.read().select(rebuilt.columns), rebuilt)
        return sorted(date.day for date in dates)

    assert refresh_and_verify(curves) == [7, 8, 9]
    assert refresh_and_verify(curves) == []
    merge_deliveries(store, make.deliveries(reading(at(8), pm25=6.0)))
    assert refresh_and_verify(curves) == [8]
    workspace.hourly.replace_days(hourly_qc(store.read([at(9).date()])))
    assert refresh_and_verify(curves) == [9]
    revised_curves = make.curves(pm_curve("A", 2.0))
    assert refresh_and_verify(revised_curves) == []
    assert refresh_and_verify(
        revised_curves, replace(DEFAULTS, complete_hour_obs=1)
    ) == [7, 8, 9]
    store.overwrite(make.readings(reading(at(7))))
    assert refresh_and_verify(curves) == [7]


def test_refresh_writes_only_when_values_change(make, workspace, monkeypatch):
    store = workspace.readings
    curves = [pm_curve("A", 1.0), pm_curve("B", 1.0)]
    readings = [reading(at(7), **ALL_INPUTS), reading(at(8), "B", **ALL_INPUTS)]
    store.append(make.readings(*readings))
    refresh_hourly(workspace, make.curves(*curves), make.devices("A", "B"))
    fingerprints_before = get_file_fingerprints(workspace.hourly.folder)

    merge_deliveries(store, make.deliveries(*readings))
    assert collect_sorted_rows(store.read(), "ingested_at") == [(NOW,)] * 2
    monkeypatch.setattr(store, "read", None)
    curves = [curves[0] | {"notes": "edited"}, curves[1], pm_curve("silent", 5.0)]
    devices = make.devices("A", "B", "silent", excluded=["silent"])
    refresh_hourly(workspace, make.curves(*curves), devices)
    assert get_file_fingerprints(workspace.hourly.folder) == fingerprints_before

    pm25_before = dict(collect_sorted_rows(workspace.hourly.read(), "sn", "pm25_cal"))
    result = refresh_hourly(
        workspace, make.curves(pm_curve("B", 3.0), *curves), devices
    )
    assert (result.dates, result.recalibrated) == (set(), {at(8).date()})
    assert dict(
        collect_sorted_rows(workspace.hourly.read(), "sn", "pm25_cal")
    ) == pm25_before | {"B": pm25_before["B"] + 2}


def test_summary_reads_only_partitions_written_since_last_run(
    make, workspace, monkeypatch
):
    hourly_table, dates_read = workspace.hourly, []
    hourly_table.overwrite(
        hourly_qc(make.readings(reading(at(7), "B"), reading(at(8), pm25=1.0)))
    )
    summarise_history(workspace)
    hourly_table.replace_days(hourly_qc(make.readings(reading(at(9, 5)))))

    original_read = hourly_table.read
    monkeypatch.setattr(
        hourly_table,
        "read",
        lambda dates: dates_read.extend(dates) or original_read(dates),
    )
    history = summarise_history(workspace)
    assert set(dates_read) == {at(9).date()}
    assert history.hours == {"n_hours": 3, "ok": 1, "opc_down": 2}
    assert collect_sorted_rows(history.last_seen) == [("A", at(9, 5)), ("B", at(7))]
    assert collect_sorted_rows(history.days, "last_obs", "n_obs") == [
        (at(7), 1),
        (at(8), 1),
        (at(9, 5), 1),
    ]
