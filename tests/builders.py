"""Builders for small test DataFrames. Rows are dicts, and omitted columns default to null."""

import json
from datetime import datetime, timedelta

from hazeline import schemas
from hazeline.session import create_small_dataframe
from hazeline.sources.snapshot import TABLES

NOW = datetime(2030, 3, 10, 12, 0)
TODAY = NOW.date()


def at(day, hour=0, minute=0, second=0, microsecond=0):
    """Return a naive UTC datetime in the same month as `NOW`."""
    return datetime(NOW.year, NOW.month, day, hour, minute, second, microsecond)


def ago(**duration):
    return NOW - timedelta(**duration)


def reading(timestamp, sn="A", **values):
    return {"sn": sn, "timestamp": timestamp, "ingested_at": at(1), **values}


def record(timestamp, **values):
    """Build a reading in the source's payload format."""
    return {"timestamp": timestamp.isoformat(), **values}


def pull(payload, sn="A", **columns):
    """Build a pull row from a raw payload string or a list of records."""
    text = json.dumps(payload) if isinstance(payload, list) else payload
    return {
        "sn": sn,
        "run_at": NOW,
        "pull_date": TODAY,
        "errors": [],
        "payload": text,
        **columns,
    }


def pm_curve(sensor_id, intercept=0.0, **coefficients):
    """Build a PM2.5 calibration curve that leaves `pm25` unchanged by default."""
    zero_coefficients = dict.fromkeys(
        ["b_pm1_raw", "b_pm10_raw", "b_met_rh", "b_met_temp"], 0.0
    )
    base_row = {"sensor_id": sensor_id, "pollutant": "PM2.5", "b_intercept": intercept}
    return {**base_row, "b_pm25_raw": 1.0, **zero_coefficients, **coefficients}


def o3_curve(sensor_id, intercept=0.0, slope=1.0):
    return {
        "sensor_id": sensor_id,
        "pollutant": "O3",
        "b_intercept": intercept,
        "b_o3_ppm": slope,
    }


class DataFrameFactory:
    """Creates DataFrames from dict rows, assigning ids and line numbers in row order."""

    def __init__(self, spark):
        self.spark = spark

    def readings(self, *rows):
        return create_small_dataframe(self.spark, rows, schemas.READINGS)

    def wind(self, *rows):
        return create_small_dataframe(self.spark, rows, schemas.WIND)

    def pulls(self, *rows):
        return self._numbered(rows, schemas.PULLS)

    def curves(self, *rows):
        return self._numbered(rows, schemas.CURVES)

    def deliveries(self, *rows, first_id=1):
        rows = [{"delivered_at": NOW, **row} for row in rows]
        return self._numbered(rows, schemas.DELIVERIES, first_id)

    def devices(self, *serials, force_pool=(), excluded=(), colocated=()):
        flags = {"force_pool": force_pool, "excluded": excluded, "colocated": colocated}
        rows = [
            {"sn": sn, **{name: sn in flagged for name, flagged in flags.items()}}
            for sn in serials
        ]
        return create_small_dataframe(self.spark, rows, schemas.DEVICES)

    def table(self, name, *rows):
        return create_small_dataframe(self.spark, rows, TABLES[name])

    def _numbered(self, rows, schema, first_id=1):
        rows_with_ids = [
            {schema.names[0]: row_id, **row}
            for row_id, row in enumerate(rows, first_id)
        ]
        return create_small_dataframe(self.spark, rows_with_ids, schema)
