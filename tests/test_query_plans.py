"""Tests for physical plan properties that only matter on a large cluster."""

import re
from types import SimpleNamespace

import pytest

from hazeline.operators.calibration import calibrate
from hazeline.operators.extracts import minute_feed
from hazeline.operators.hourly import hourly_qc, label_hours
from hazeline.operators.merge import upsert
from hazeline.operators.payloads import PROCESSED, parse_pulls, clean_records
from hazeline.operators.status import compute_sensor_status
from hazeline.operators.thermal import count_warm_readings
from hazeline.plans.archive import make_day_reader
from hazeline.plans.hourly import repair_hours
from hazeline.queries.catalogue import discover_snapshot_queries
from hazeline.session import freeze
from hazeline.sources.snapshot import DEFAULT_AS_OF, Snapshot

FULL_TABLE_WINDOW_QUERIES = [
    "pm_status_histogram",
    "pm_outage_episodes",
    "pm_availability_by_temp",
    "reporting_gaps",
    "status_history_replay",
    "wind_rose",
]


@pytest.fixture(scope="module")
def tables(spark, sample):
    return Snapshot(spark, sample)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_hourly_calibration_uses_one_pruned_scan_and_no_python_udfs(tables, plan_of):
    hourly_df = hourly_qc(tables["sensor_data"])
    plan = plan_of(
        calibrate(hourly_df, tables["calibration_curves"], tables["devices"]),
        "formatted",
    )
    (read_schema,) = re.findall(r"ReadSchema: (.*pm25:double.*)", plan)
    assert "ingested_at" not in read_schema
    assert not re.search("Python|NestedLoop|Cartesian", plan)


def test_curves_above_broadcast_threshold_use_shuffle_join(tables, plan_of, spark_conf):
    args = (
        hourly_qc(tables["sensor_data"]),
        tables["calibration_curves"],
        tables["devices"],
    )
    assert plan_of(calibrate(*args)).count("BroadcastHashJoin") == 2
    spark_conf("spark.sql.autoBroadcastJoinThreshold", "1")
    assert "Broadcast" not in plan_of(calibrate(*args))


def test_time_filter_is_pushed_down_to_parquet_scan(tables, plan_of):
    plan = plan_of(minute_feed(tables["sensor_data"], DEFAULT_AS_OF), "formatted")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(timestamp", plan)


def test_date_list_is_pushed_down_to_parquet_scan_as_range(tables, plan_of):
    plan = plan_of(
        make_day_reader(tables["sensor_data"])([DEFAULT_AS_OF.date()]), "formatted"
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(timestamp.*LessThan\(timestamp", plan
    )


def test_status_uses_one_scan_and_one_shuffle(tables, plan_of):
    plan = plan_of(compute_sensor_status(tables["sensor_data"], DEFAULT_AS_OF))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_upsert_partially_aggregates_duplicate_keys_before_shuffle(tables, plan_of):
    updates = tables["reading_deliveries"].withColumnRenamed(
        "delivered_at", "ingested_at"
    )
    plan = plan_of(upsert(tables["sensor_data"], updates, ["delivery_id"]))
    assert "partial_max_by" in plan
    assert (plan.count("Exchange"), plan.count("Window")) == (2, 0)


def test_cleaning_does_not_reparse_payloads(tables, plan_of):
    plan = plan_of(
        clean_records(parse_pulls(tables["reading_pulls"], PROCESSED.fields))
    )
    assert sum("from_json" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize("name", FULL_TABLE_WINDOW_QUERIES)
def test_readings_are_aggregated_before_any_shuffle_or_window(
    spark, sample, plan_of, name
):
    plan = plan_of(discover_snapshot_queries()[name](spark, sample))
    assert plan.count("FileScan") == 1
    assert plan.rindex("partial_") > plan.rindex("Exchange") > plan.rindex("Window")


def test_thermal_fit_scans_once_and_aggregates_before_any_shuffle(tables, plan_of):
    plan = plan_of(count_warm_readings(tables["sensor_data"], 45.0))
    assert (plan.count("FileScan"), plan.count("Join")) == (1, 0)
    assert plan.rindex("partial_") > plan.rindex("Exchange")


@pytest.mark.parametrize("name", ["holdout_scores", "fit_pooled_fallback"])
def test_fitting_query_joins_monitors_once(spark, sample, plan_of, monkeypatch, name):
    plans = []

    def record_plan_and_freeze(df):
        plans.append(plan_of(df))
        return freeze(df)

    monkeypatch.setattr("hazeline.operators.fitting.freeze", record_plan_and_freeze)
    plans.append(plan_of(discover_snapshot_queries()[name](spark, sample)))
    assert len(re.findall(r"Join \[monitor_id", "".join(plans))) == 1


def test_ozone_curves_are_fitted_without_python_udfs(spark, sample, plan_of):
    assert "Python" not in plan_of(
        discover_snapshot_queries()["fit_o3_curves"](spark, sample)
    )


def test_repair_filters_out_unaffected_sensors_before_aggregation(tables, plan_of):
    store = SimpleNamespace(read=lambda dates: tables["sensor_data"])
    plans = []
    hourly_table = SimpleNamespace(
        patch=lambda dates, hourly_df: plans.append(plan_of(hourly_df))
    )
    repair_hours(store, hourly_table, tables["reading_deliveries"], [], label_hours)
    (plan,) = plans
    assert plan.rindex("LeftSemi") > plan.rindex("partial_avg")
