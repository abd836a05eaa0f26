"""Schemas for the tables that the jobs read and write. All timestamps are UTC."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

KEY = ["sn", "timestamp"]
POSITION = ["geo_lat", "geo_lon"]
CHANNELS = ["pm1", "pm25", "pm10", "co", "no", "no2", "o3", "rh", "temp"]
HOURLY_MEANS = ["pm25", "pm10", "pm1", "o3", "co", "no2", "rh", "temp"]


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def double_columns(*names: str) -> dict[str, DataType]:
    """Map each column name to `DoubleType`, for unpacking into `schema`."""
    return dict.fromkeys(names, DOUBLE)


DEVICES = schema(sn=STRING, force_pool=BOOLEAN, excluded=BOOLEAN, colocated=BOOLEAN)

READINGS = schema(
    sn=STRING,
    timestamp=TIMESTAMP,
    **double_columns(*POSITION, *CHANNELS),
    ingested_at=TIMESTAMP,
)

WIND = schema(
    sn=STRING, timestamp=TIMESTAMP, ws=DOUBLE, wd=DOUBLE, ingested_at=TIMESTAMP
)

PULLS = schema(
    pull_id=LONG,
    run_at=TIMESTAMP,
    sn=STRING,
    pull_date=DATE,
    errors=ArrayType(STRING),
    payload=STRING,
)

FAILED_PULLS = schema(
    feed=STRING,
    pull_id=LONG,
    run_at=TIMESTAMP,
    sn=STRING,
    pull_date=DATE,
    failure=STRING,
    last_error=STRING,
)

DELIVERIES = schema(
    delivery_id=LONG,
    delivered_at=TIMESTAMP,
    sn=STRING,
    timestamp=TIMESTAMP,
    **double_columns(*POSITION, *CHANNELS),
)

# `first_obs` and `last_obs` let full-history summaries scan hourly rows instead of minute data.
HOURLY = schema(
    sn=STRING,
    hour_utc=TIMESTAMP,
    n_obs=LONG,
    n_pm25=LONG,
    **double_columns(*HOURLY_MEANS, "temp_max", *POSITION),
    first_obs=TIMESTAMP,
    last_obs=TIMESTAMP,
    pm_status=STRING,
    hour_complete=BOOLEAN,
    pm25_cal=DOUBLE,
    o3_cal=DOUBLE,
)

SIGHTINGS = schema(sn=STRING, timestamp=TIMESTAMP)

SPANS = schema(sn=STRING, first_obs=TIMESTAMP, last_obs=TIMESTAMP, n_obs=LONG)

SESSIONS = schema(
    sn=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    n_readings=LONG,
    still_online=BOOLEAN,
)

STATUS = schema(
    sn=STRING,
    last_seen=TIMESTAMP,
    last_pm25=TIMESTAMP,
    temp_recent=DOUBLE,
    pm_24h=LONG,
    status=STRING,
)

STATUS_CHANGES = schema(
    sn=STRING, changed_at=TIMESTAMP, previous_status=STRING, status=STRING
)

LATEST = schema(
    sn=STRING,
    timestamp=TIMESTAMP,
    **double_columns(*POSITION, "pm1", "pm25", "pm10", "o3", "co", "no2", "rh", "temp"),
)

HISTORY = schema(
    sn=STRING,
    hour_utc=TIMESTAMP,
    **double_columns(
        "pm25", "pm25_cal", "pm10", "pm1", "o3", "o3_cal", "co", "no2", "rh", "temp"
    ),
    n_obs=LONG,
    pm_status=STRING,
    hour_complete=BOOLEAN,
)

MINUTE_FEED = schema(
    sn=STRING,
    timestamp=TIMESTAMP,
    **double_columns(
        *POSITION, "co", "no", "no2", "o3", "pm1", "pm10", "pm25", "rh", "temp"
    ),
)

WIND_FEED = schema(sn=STRING, timestamp=TIMESTAMP, ws=DOUBLE, wd=DOUBLE)

MANIFEST = schema(
    generated_utc=STRING,
    n_records=LONG,
    n_sensors=LONG,
    first_obs=STRING,
    last_obs=STRING,
    calibration=STRING,
    feed_rows=LONG,
    artifacts=ArrayType(STRING),
)

LEDGER = schema(
    run_at=TIMESTAMP, n_rows=LONG, failures=LONG, hourly_rows=LONG, elapsed_min=DOUBLE
)

CURVES = schema(
    line_no=LONG,
    sensor_id=STRING,
    site=STRING,
    district=STRING,
    pollutant=STRING,
    model=STRING,
    n_coloc_hours=INT,
    **double_columns("insample_r2", "expected_field_r2", "b_intercept"),
    **double_columns(
        "b_pm25_raw", "b_pm1_raw", "b_pm10_raw", "b_o3_ppm", "b_met_rh", "b_met_temp"
    ),
    input_units=STRING,
    output_units=STRING,
    formula=STRING,
    notes=STRING,
)
