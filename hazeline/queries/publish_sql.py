"""DuckDB reference SQL for the contents of the dashboard files."""

from hazeline.queries.common_sql import (
    AS_OF,
    TIME_TEXT,
    select_hourly_history,
    select_latest_readings,
    status_label_expr,
)

PUBLISH_LATEST_READINGS = f"""
    SELECT sn, strftime(timestamp, {TIME_TEXT}) AS timestamp, geo_lat, geo_lon, pm1, pm25, pm10,
           o3, co, no2, rh, temp
    FROM {select_latest_readings("sensor_data")}"""

PUBLISH_SENSOR_STATUS = f"""
    SELECT sn, strftime(max(timestamp), {TIME_TEXT}) AS last_seen,
           strftime(max(timestamp) FILTER (in_6h AND pm25 IS NOT NULL), {TIME_TEXT}) AS last_pm25,
           max(temp) FILTER (in_6h) AS temp_recent,
           (sum((pm25 IS NOT NULL)::INTEGER) FILTER (in_24h))::BIGINT AS pm_24h,
           {status_label_expr(AS_OF)} AS status
    FROM (SELECT *, timestamp >= {AS_OF} - INTERVAL 6 HOUR AS in_6h,
                 timestamp >= {AS_OF} - INTERVAL 24 HOUR AS in_24h
          FROM sensor_data)
    GROUP BY 1"""

PUBLISH_HOURLY_HISTORY = select_hourly_history("sensor_data")

PUBLISH_MINUTE_FEED = f"""
    SELECT sn, timestamp, geo_lat, geo_lon, co, no, no2, o3, pm1, pm10, pm25, rh, temp
    FROM sensor_data WHERE timestamp >= {AS_OF} - INTERVAL 8 DAY"""

PUBLISH_MINUTE_FEED_CSV = f"""
    SELECT * REPLACE (strftime(timestamp, {TIME_TEXT}) AS timestamp)
    FROM ({PUBLISH_MINUTE_FEED})"""

PUBLISH_WIND_FEED = f"""
    SELECT * EXCLUDE (ingested_at) FROM sensor_wind
    WHERE ws + wd IS NOT NULL AND timestamp >= {AS_OF} - INTERVAL 30 DAY"""

# Expected manifest fields, excluding the calibration label and file names.
MANIFEST_FIGURES = f"""
    SELECT strftime({AS_OF}, '%Y-%m-%dT%H:%M:%SZ') AS generated_utc, count(*) AS n_records,
           count(DISTINCT sn) AS n_sensors, strftime(min(timestamp), {TIME_TEXT}) AS first_obs,
           strftime(max(timestamp), {TIME_TEXT}) AS last_obs,
           count(*) FILTER (timestamp >= {AS_OF} - INTERVAL 8 DAY) AS feed_rows
    FROM sensor_data"""
