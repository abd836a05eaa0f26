"""Thresholds and time windows shared by all jobs."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import time, timedelta
from pathlib import Path
from typing import Any

# Inclusive instrument measurement ranges, in µg/m³, m/s and degrees.
PLAUSIBLE_RANGES = {
    "pm1": (0.0, 1000.0),
    "pm25": (0.0, 1000.0),
    "pm10": (0.0, 1000.0),
    "ws": (0.0, 50.0),
    "wd": (0.0, 360.0),
}


@dataclass(frozen=True)
class Settings:
    """Fleet-wide configuration. Per-sensor overrides belong in the device registry."""

    # Each run refetches this many dates, including today, so missed runs are backfilled.
    repair_days: int = 3
    fetch_tries: int = 3
    fetch_connections: int = 8
    retry_wait: timedelta = timedelta(seconds=2)
    plausible: Mapping[str, tuple[float, float]] = field(
        default_factory=PLAUSIBLE_RANGES.copy
    )

    # Particle counters start to cut out at this enclosure temperature and resume once cool.
    thermal_limit_c: float = 47.5
    complete_hour_obs: int = 45

    # Live status lookback windows for any reading, for current PM and for a recovery.
    offline_after: timedelta = timedelta(hours=3)
    recent_window: timedelta = timedelta(hours=6)
    recovery_window: timedelta = timedelta(hours=24)

    # Lookback windows for the dashboard exports.
    latest_window: timedelta = timedelta(hours=12)
    history_window: timedelta = timedelta(days=30)
    feed_window: timedelta = timedelta(days=8)
    wind_window: timedelta = timedelta(days=30)
    export_stale_after: timedelta = timedelta(hours=6)

    # A day is archived only if the fleet's readings reach this UTC time of day.
    day_complete_from: time = time(23)
    archive_wind: bool = False
    local_zone: str = "America/Phoenix"

    # Acceptance criteria for models fitted from a co-location study.
    train_percent: int = 70
    min_coloc_hours: int = 500
    min_own_r2: float = 0.3
    min_gas_r2: float = 0.4
    co_usable_max_c: float = 30.7
    # Number of tasks used to train a random forest. Changing it changes the bootstrap samples.
    forest_tasks: int = 8

    def __post_init__(self) -> None:
        for name in ("repair_days", "fetch_tries", "fetch_connections", "forest_tasks"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")


DEFAULTS = Settings()


def read_settings(path: str) -> Settings:
    """Load settings from a TOML file, using the defaults for missing keys.

    Durations are tables such as `{ hours = 2 }`. `plausible` ranges are merged into the defaults.
    """
    overrides = tomllib.loads(Path(path).read_text())
    return Settings(
        **{name: _coerce_setting(name, value) for name, value in overrides.items()}
    )


def _coerce_setting(name: str, value: Any) -> Any:
    if name not in vars(DEFAULTS):
        raise ValueError(f"there is no setting {name}")
    expected_type = type(getattr(DEFAULTS, name))
    if expected_type is timedelta and isinstance(value, dict):
        return timedelta(**value)
    if expected_type is float and isinstance(value, int):
        return float(value)
    if not isinstance(value, expected_type):
        raise ValueError(f"{name} must be of type {expected_type.__name__}")
    if name == "plausible":
        return PLAUSIBLE_RANGES | {
            channel: (low, high) for channel, (low, high) in value.items()
        }
    return value
