"""Batch DuckDB reference SQL for each streaming job's output after its last micro-batch."""

from hazeline.queries.common_sql import (
    AS_OF,
    EMPTY_STORE,
    RESTORED_STORE,
    SCREENED_DELIVERIES,
    select_hourly_history,
    labelled_hours,
    select_latest_readings,
    status_label_expr,
    upsert_deliveries,
    merge_reading_pulls,
    merge_wind_pulls,
)

_DELIVERED = upsert_deliveries(EMPTY_STORE)
_ROLLUP = (
    "sn, hour_utc, n_obs, n_pm25, pm25, pm10, pm1, o3, co, no2, rh, temp, temp_max"
)
_DEDUPLICATED_DELIVERIES = f"""(
    SELECT DISTINCT ON (sn, timestamp) * FROM {SCREENED_DELIVERIES}
    WHERE delivered_at <= timestamp + INTERVAL 72 HOUR ORDER BY delivery_id)"""

STREAM_INGEST_READINGS = (
    f"SELECT * FROM {merge_reading_pulls('sensor_data', days=None)}"
)

STREAM_INGEST_WIND = f"SELECT * FROM {merge_wind_pulls(days=None)}"

STREAM_HOURLY_ROLLUP = (
    f"SELECT {_ROLLUP} FROM {labelled_hours(_DEDUPLICATED_DELIVERIES)}"
)

STREAM_CLOSED_HOURS = f"""
    {STREAM_HOURLY_ROLLUP}
    WHERE hour_utc + INTERVAL 73 HOUR <= (SELECT max(delivered_at) FROM reading_deliveries)"""

STREAM_HOURLY_QC_WITH_REVISIONS = f"""
    SELECT {_ROLLUP}, pm_status, hour_complete FROM {labelled_hours(_DELIVERED)}"""

STREAM_CALIBRATED_HISTORY = select_hourly_history(upsert_deliveries("sensor_data"))

STREAM_SENSOR_STATUS = f"""
    SELECT sn, max(timestamp) AS last_seen, {status_label_expr(AS_OF)} AS status
    FROM {_DELIVERED} GROUP BY 1"""

STREAM_STATUS_CHANGES = f"""
    WITH ticks AS (
        SELECT unnest(generate_series(date_trunc('hour', min(delivered_at)),
                                      {AS_OF}, INTERVAL 1 HOUR)) AS changed_at
        FROM {SCREENED_DELIVERIES})
    SELECT sn, changed_at,
           lag(status, 1, 'offline') OVER (PARTITION BY sn ORDER BY changed_at) AS previous_status,
           status
    FROM (SELECT sn, changed_at, {status_label_expr("changed_at")} AS status
          FROM ticks JOIN {SCREENED_DELIVERIES} ON delivered_at <= changed_at GROUP BY 1, 2)
    QUALIFY status <> previous_status"""

STREAM_LATEST_READINGS = f"""
    SELECT sn, timestamp, geo_lat, geo_lon, pm1, pm25, pm10, o3, co, no2, rh, temp
    FROM {select_latest_readings(_DELIVERED)}"""

STREAM_REPORTING_SESSIONS = f"""
    WITH marked AS (
        SELECT *, coalesce(timestamp > lag(timestamp) OVER in_order + INTERVAL 3 HOUR, true)
                      AS opens
        FROM {_DELIVERED} WINDOW in_order AS (PARTITION BY sn ORDER BY timestamp))
    SELECT sn, session_start, max(timestamp) AS session_end, count(*) AS n_readings,
           session_start = max(session_start) OVER (PARTITION BY sn)
               AND session_end >= {AS_OF} - INTERVAL 3 HOUR AS still_online
    FROM (SELECT *, max(timestamp) FILTER (opens) OVER (PARTITION BY sn ORDER BY timestamp)
                        AS session_start
          FROM marked)
    GROUP BY 1, 2"""

STREAM_DAILY_ARCHIVE = f"""
    SELECT timestamp::DATE AS obs_date, count(*) AS n_rows, count(DISTINCT sn) AS n_sensors,
           max(timestamp) AS last_obs
    FROM {upsert_deliveries("sensor_data")}
    WHERE timestamp::DATE < (SELECT max(delivered_at)::DATE FROM reading_deliveries)
    GROUP BY 1 HAVING hour(last_obs) = 23"""

RESTORE_BEFORE_INGEST = f"""
    SELECT 'backfill' AS route, * FROM {merge_reading_pulls(RESTORED_STORE, days=14)}
    UNION ALL SELECT 'stream', * FROM {upsert_deliveries(RESTORED_STORE)}"""
