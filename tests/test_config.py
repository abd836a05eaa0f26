"""Tests for loading and validating settings overrides from a TOML file."""

from dataclasses import replace
from datetime import time, timedelta

import pytest

from hazeline.config import DEFAULTS, read_settings
from hazeline.operators.payloads import clean_records
from tests.builders import NOW, reading
from tests.compare import collect_sorted_rows


@pytest.fixture
def settings_from(tmp_path):
    def load_settings(*lines):
        path = tmp_path / "settings.toml"
        path.write_text("\n".join(lines))
        return read_settings(str(path))

    return load_settings


def test_file_overrides_only_specified_settings(settings_from):
    lines = [
        "thermal_limit_c = 49",
        "feed_window = { days = 2 }",
        "day_complete_from = 22:30:00",
    ]
    assert settings_from(*lines) == replace(
        DEFAULTS,
        thermal_limit_c=49.0,
        feed_window=timedelta(2),
        day_complete_from=time(22, 30),
    )


def test_custom_plausible_range_is_merged_with_defaults(make, settings_from):
    readings = make.readings(reading(NOW, rh=101.0, pm25=1001.0, temp=200.0))
    cleaned = clean_records(readings, settings_from("plausible.rh = [0, 100]"))
    assert collect_sorted_rows(cleaned, "rh", "pm25", "temp") == [(None, None, 200.0)]


@pytest.mark.parametrize(
    "line", ["repair_days = 0", "repair_day = 3", "feed_window = 8"]
)
def test_invalid_setting_raises_error_with_key_name(settings_from, line):
    with pytest.raises(ValueError, match=line.split()[0]):
        settings_from(line)
