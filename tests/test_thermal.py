"""Tests for PM2.5 availability by temperature and the logistic cutoff curve."""

import math
from datetime import timedelta

import numpy as np
import pytest

from hazeline.operators.thermal import compute_availability_by_temp, fit_cutoff_curve
from hazeline.queries import quality
from tests.builders import at, reading
from tests.compare import assert_close, collect_sorted_rows, run_sql

WARM_READINGS_ON_ACTIVE_DAYS_SQL = """
    SELECT temp, pm25 IS NOT NULL AS reported FROM sensor_data
    QUALIFY temp >= 45 AND count(pm25) OVER (PARTITION BY sn, timestamp::DATE) > 0"""


def make_readings_from_counts(make, counts_by_temp):
    """Build an active sensor-day from (non-null, null) PM2.5 counts per temperature.

    Also includes one reading from a sensor that never reports PM2.5.
    """
    values = [(20.0, 1.0)]
    for temp, (n_reported, n_missing) in counts_by_temp.items():
        values += [(temp, 1.0)] * n_reported + [(temp, None)] * n_missing
    rows = [
        reading(at(9) + timedelta(seconds=second), temp=float(temp), pm25=pm25)
        for second, (temp, pm25) in enumerate(values)
    ]
    return make.readings(*rows, reading(at(9), "dead", temp=46.0))


def test_live_availability_excludes_sensor_days_without_pm25(make):
    readings_df = make.readings(
        reading(at(9, 1), pm25=1.0),
        reading(at(9, 2), temp=-0.5),
        reading(at(9, 3), temp=-1.0, pm25=1.0),
        *[
            reading(at(8, hour), temp=temp)
            for hour, temp in enumerate([-0.1, -0.2, 50.0])
        ],
    )
    assert collect_sorted_rows(compute_availability_by_temp(readings_df)) == [
        (-1, 4, 1, 0.25, 2, 0.5),
        (50, 1, 0, 0.0, 0, None),
    ]


def test_fit_is_exact_for_two_temperatures(make):
    slope = -math.log(9) / 2
    curve_df = fit_cutoff_curve(
        make_readings_from_counts(make, {47: (9, 1), 49: (5, 5)})
    )
    assert_close(
        collect_sorted_rows(curve_df), [(20, 14, -49 * slope, slope, 49.0, 47.0)]
    )


def test_zero_slope_gives_null_threshold_temperatures(make):
    curve_df = fit_cutoff_curve(
        make_readings_from_counts(make, {46: (2, 1), 50: (4, 2)})
    )
    assert_close(collect_sorted_rows(curve_df), [(9, 6, math.log(2), 0.0, None, None)])


@pytest.mark.parametrize(
    "tallies",
    [
        {46: (2, 0), 50: (3, 0)},
        {48: (2, 2)},
        {46: (2, 0), 50: (0, 2)},
        {46: (2, 0), 48: (1, 1), 50: (0, 2)},
    ],
)
def test_estimates_are_null_without_unique_finite_mle(make, tallies):
    (row,) = collect_sorted_rows(
        fit_cutoff_curve(make_readings_from_counts(make, tallies))
    )
    assert row[0] == sum(map(sum, tallies.values()))
    assert row[2:] == (None,) * 4


def assert_maximum_likelihood(curve, temp, has_pm25):
    """Check row counts and the MLE conditions: raw and temperature-weighted residuals sum to 0."""
    residuals = has_pm25 - np.exp(-np.logaddexp(0, -(curve.b0 + curve.b1 * temp)))
    assert (curve.n_rows, curve.n_pm25) == (len(temp), has_pm25.sum())
    assert [residuals.sum(), residuals @ (temp - 48)] == pytest.approx([0, 0], abs=1e-5)


def test_fit_converges_with_sharp_cutoff_and_extreme_outlier(make):
    counts_by_temp = {
        47.9: (500, 0),
        48.0: (20, 1),
        48.1: (1, 20),
        48.2: (0, 500),
        9999: (0, 1),
    }
    readings_df = make_readings_from_counts(make, counts_by_temp)
    warm_pdf = readings_df.where("sn = 'A' AND temp >= 45").toArrow().to_pandas()
    assert_maximum_likelihood(
        fit_cutoff_curve(readings_df).first(), warm_pdf.temp, warm_pdf.pm25.notna()
    )


def test_fit_maximises_likelihood_on_sample_data(spark, sample):
    warm_pdf = run_sql(sample, WARM_READINGS_ON_ACTIVE_DAYS_SQL).to_pandas()
    curve = quality.fit_thermal_cutoff_curve(spark, sample).first()
    assert_maximum_likelihood(curve, warm_pdf.temp, warm_pdf.reported)
    assert curve.temp_at_90 < curve.temp_at_50
