"""A small synthetic snapshot in which nearly every row exercises an edge case."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hazeline.schemas import CHANNELS, CURVES, POSITION
from hazeline.sources.snapshot import DEFAULT_AS_OF, TABLES

AS_OF = DEFAULT_AS_OF.replace(tzinfo=None)
MIDNIGHT = AS_OF.replace(hour=0, minute=0)
SERIALS = ["A", "a", "B", "C", "D", "NA", "", " pad ", 'x,"y"\n', "µ", "NETWORK_POOL"]
BOUNDARY_TIMESTAMPS = [
    *[
        AS_OF - timedelta(hours=hours)
        for hours in (-5, 0, 3, 6, 12, 24, 72, 8 * 24, 30 * 24)
    ],
    *[
        MIDNIGHT - timedelta(hours=hours)
        for hours in (-23, -7, 0, 1, 25, 6 * 24, 29 * 24)
    ],
    datetime(1969, 12, 31, 23),
]
BOUNDARY_OFFSETS = [
    timedelta(seconds=seconds) for seconds in (-1, -1e-6, 0, 0, 1e-6, 60, 3600)
]
VALUES = {
    "temp": [None, -0.5, 30.7, 47.25, 47.5, 52.0],
    "ws": [None, -1.0, 0.0, 2.0, 10.0, 50.0, 50.5],
    "wd": [None, 0.0, 11.25, 90.0, 180.0, 270.0, 348.75, 360.0, 361.0],
}
OTHER_VALUES = [None, None, -0.25, 0.0, 7.5, 7.5, 1000.0, 1000.5]


class AdversarialSnapshot:
    """Generates tables from a seed, with the same uniqueness constraints as the real tables."""

    def __init__(self, seed):
        self.dice = random.Random(seed)
        self.edges_of = {sn: self.dice.sample(BOUNDARY_TIMESTAMPS, 6) for sn in SERIALS}

    def write(self, folder):
        measurement_columns = [*POSITION, *CHANNELS]
        tables = {
            "devices": self._devices(),
            "sensor_data": self._store(measurement_columns, 200),
            "archive_rows": self._store(measurement_columns, 100),
            "sensor_wind": self._store(["ws", "wd"], 200),
            "reading_pulls": self._pulls(self._nested_record),
            "wind_pulls": self._pulls(self._flat_record),
            "reading_deliveries": self._deliveries(measurement_columns),
            "calibration_curves": self._curves(),
            **self._study(),
        }
        for name, rows in tables.items():
            self.dice.shuffle(rows)
            schema = to_arrow_schema(TABLES[name])
            pq.write_table(
                pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet"
            )
        return str(folder)

    def _values(self, columns):
        return {
            name: self.dice.choice(VALUES.get(name, OTHER_VALUES)) for name in columns
        }

    def _time(self, sn):
        return self.dice.choice(self.edges_of[sn]) + self.dice.choice(BOUNDARY_OFFSETS)

    def _row(self, columns):
        sn = self.dice.choice(SERIALS)
        return {"sn": sn, "timestamp": self._time(sn), **self._values(columns)}

    def _ids(self, count):
        return sorted(self.dice.sample(range(-(2**61), 2**61), count))

    def _devices(self):
        flags = ("force_pool", "excluded", "colocated")
        serials = [*SERIALS[2:], "never reported"]
        return [
            {"sn": sn, **{name: self.dice.random() < 0.3 for name in flags}}
            for sn in serials
        ]

    def _store(self, columns, count):
        rows = [
            self._row(columns) | {"ingested_at": self.dice.choice(BOUNDARY_TIMESTAMPS)}
            for _ in range(count)
        ]
        return list({(row["sn"], row["timestamp"]): row for row in rows}.values())

    def _deliveries(self, columns):
        rows = [self._row(columns) for _ in range(200)]
        rows += self.dice.sample(rows, 50)
        delivery_times = sorted(
            self.dice.choices(BOUNDARY_TIMESTAMPS[1:8], k=len(rows))
        )
        return [
            row | {"delivery_id": delivery_id, "delivered_at": delivered_at}
            for row, delivery_id, delivered_at in zip(
                rows, self._ids(len(rows)), delivery_times
            )
        ]

    def _sent(self, columns):
        converters = [float, float, float, str, lambda value: "n/a"]
        values = self._values(columns).items()
        return {
            name: self.dice.choice(converters)(value)
            for name, value in values
            if value is not None
        }

    def _nested_record(self):
        nested = {
            "geo": self._sent(["lat", "lon"]) or None,
            "met": self._sent(["rh", "temp"]),
        }
        return self._sent(CHANNELS) | nested

    def _flat_record(self):
        wind = {
            f"met.{name}": value for name, value in self._sent(["ws", "wd"]).items()
        }
        return (
            wind | self._sent(["opc.pm25", "neph.pm25"]) | {"met": self._sent(["ws"])}
        )

    def _pulls(self, generate_measurements):
        def generate_record(sn):
            timestamp = self._time(sn).isoformat()
            timestamp = self.dice.choice(
                [
                    timestamp,
                    timestamp,
                    timestamp,
                    f"{timestamp}+07:00",
                    timestamp[:10],
                    None,
                ]
            )
            sn_field = self.dice.choice(
                [{}, {"sn": None}, {"sn": sn}, {"sn": sn.lower()}]
            )
            return self.dice.choices(
                [{"timestamp": timestamp} | sn_field | generate_measurements(), 7],
                [19, 1],
            )[0]

        def generate_pull(pull_id):
            sn = self.dice.choice(SERIALS)
            payload = json.dumps(
                [generate_record(sn) for _ in range(self.dice.randrange(12))]
            )
            return {
                "pull_id": pull_id,
                "run_at": self.dice.choice(BOUNDARY_TIMESTAMPS[:9]),
                "sn": sn,
                "pull_date": AS_OF.date()
                - timedelta(self.dice.choice([-1, 0, 1, 2, 3, 13, 14])),
                "errors": ["busy"] * self.dice.randrange(3),
                "payload": self.dice.choice([payload] * 5 + [payload[:-1], "{}", None]),
            }

        return [generate_pull(pull_id) for pull_id in self._ids(60)]

    def _curves(self):
        numeric_columns = [
            name for name in CURVES.names if name.startswith(("b_", "expected"))
        ]
        return [
            {
                "line_no": line_no,
                "sensor_id": self.dice.choice([*SERIALS, None]),
                "pollutant": self.dice.choice(
                    ["PM2.5", "PM2.5", "O3", "O3", "o3", None]
                ),
                "site": self.dice.choice([*SERIALS, None]),
                **{
                    name: self.dice.choice([None, *[-0.5, 0.0, 0.25, 2.0] * 5])
                    for name in numeric_columns
                },
            }
            for line_no in self._ids(40)
        ]

    def _study(self):
        start = datetime(2025, 8, 31)
        hours = [start + timedelta(hours=6 * step) for step in range(24)]
        reference_columns = TABLES["monitor_hours"].names[2:]
        monitor_rows = [
            {
                "monitor_id": monitor_id,
                "hour_utc": hour,
                **self._values(reference_columns),
            }
            for monitor_id in (1, 2)
            for hour in hours
        ]
        sensor_rows = [
            {"sn": sn, "hour_utc": hour, **self._values(CHANNELS)}
            | {
                "monitor_id": self.dice.randint(1, 3),
                "n_obs": self.dice.choice([44, 45, 60]),
            }
            for sn in SERIALS
            for hour in self.dice.sample(hours, self.dice.randrange(len(hours)))
        ]
        return {
            "coloc_hours": sensor_rows,
            "monitor_hours": self.dice.choices(monitor_rows, k=100),
        }
