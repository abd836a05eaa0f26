"""Tests for circular averaging of wind direction, wind roses and pollution roses."""

import math

from hazeline.operators.wind import (
    aggregate_hourly_wind,
    compute_pollution_rose,
    wind_rose,
)
from tests.builders import at, reading
from tests.compare import assert_close, collect_sorted_rows


def test_directions_are_averaged_as_vectors(make):
    directions_by_hour = [(350.0, 10.0), (0.0, 360.0), (90.0, 270.0), (270.0, 0.0)]
    rows = [
        reading(at(9, hour, minute), ws=1.0 + 8 * minute, wd=wd)
        for hour, directions in enumerate(directions_by_hour)
        for minute, wd in enumerate(directions)
    ]
    hourly_df = aggregate_hourly_wind(make.wind(*rows, reading(at(9, 0, 5), wd=180.0)))
    assert_close(
        collect_sorted_rows(hourly_df, "hour_utc", "ws_mean", "wd_mean", "steadiness"),
        [
            (at(9, 0), 5.0, 0.0, math.cos(math.radians(10))),
            (at(9, 1), 5.0, 0.0, 1.0),
            (at(9, 2), 5.0, None, 0.0),
            (at(9, 3), 5.0, 315.0, math.sqrt(0.5)),
        ],
    )


def test_boundary_values_fall_in_next_sector_and_speed_band(make):
    pairs = [
        (0.0, 360.0),
        (1.99, 348.75),
        (2.0, 11.25),
        (50.0, 348.74),
        (51.0, 0.0),
        (1.0, None),
    ]
    wind_df = make.wind(
        *[reading(at(9, hour), ws=ws, wd=wd) for hour, (ws, wd) in enumerate(pairs)]
    )
    rose_df = wind_rose(wind_df).drop("sn")
    assert collect_sorted_rows(rose_df) == [
        (0, 0, 2, 0.5),
        (1, 2, 1, 0.25),
        (15, 10, 1, 0.25),
    ]


def test_pollution_rose_joins_on_exact_timestamp_and_has_null_share_for_zero_total(
    make,
):
    readings_df = make.readings(
        reading(at(9), pm25=0.0), reading(at(9, microsecond=1), pm25=9.0)
    )
    rose_df = compute_pollution_rose(
        readings_df, make.wind(reading(at(9), ws=3.0, wd=90.0))
    )
    assert collect_sorted_rows(rose_df) == [("A", 4, 1, 0.0, 0.0, 3.0, None)]
