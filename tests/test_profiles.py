"""Tests for daily completeness and the accuracy of approximate aggregates."""

import numpy as np
from pyspark.sql.functions import col, lit, timestamp_seconds

from hazeline.operators.profiles import (
    QUANTILES,
    compute_daily_completeness,
    estimate_fleet_activity,
)
from hazeline.queries import quality
from hazeline.queries.quality_sql import EXACT_FLEET_ACTIVITY
from tests.builders import at, reading
from tests.compare import collect_sorted_rows, run_sql


def is_near(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_completeness_starts_local_days_at_07_00_utc_and_counts_distinct_minutes(make):
    same_minute_rows = [reading(at(9, 7, 0, second)) for second in range(45)]
    readings = make.readings(
        reading(at(9, 6, 59)), reading(at(9, 6, 27)), *same_minute_rows
    )
    assert collect_sorted_rows(compute_daily_completeness(readings).drop("sn")) == [
        (at(8).date(), 2, 2, 2 / 1440, 0),
        (at(9).date(), 45, 1, 1 / 1440, 1),
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, snapshot):
    readings = run_sql(
        snapshot, "SELECT sn, pm1, pm25, pm10, o3, temp FROM sensor_data"
    )
    groups = (
        readings.to_pandas().melt("sn").dropna().groupby(["sn", "variable"])["value"]
    )
    estimates = quality.approx_channel_quantiles(spark, snapshot).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        values = np.sort(groups.get_group((row.sn, row.channel)))
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, probability in QUANTILES.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert (
                np.abs(ranks - probability * len(values)).min()
                <= 0.005 * len(values) + 1
            )


def test_fleet_activity_estimates_are_close_to_exact_counts(spark, snapshot):
    estimates = collect_sorted_rows(quality.approx_fleet_activity(spark, snapshot))
    exact = collect_sorted_rows(run_sql(snapshot, EXACT_FLEET_ACTIVITY))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert all(
        all(map(is_near, actual[2:], expected[2:]))
        for actual, expected in zip(estimates, exact)
    )


def test_fleet_activity_sketches_stay_accurate_at_high_cardinality(spark):
    day = lit([0, 6, 7])[col("id") % 3]
    readings = spark.range(300_000).select(
        col("id").cast("string").alias("sn"),
        timestamp_seconds(day * 86_400).alias("timestamp"),
        lit(None).cast("double").alias("pm25"),
    )
    for row, weekly_count in zip(
        collect_sorted_rows(estimate_fleet_activity(readings)),
        [1e5, 2e5, 2e5],
        strict=True,
    ):
        assert all(map(is_near, row[1:], [1e5, 1e5, 0, 1e5, weekly_count]))
