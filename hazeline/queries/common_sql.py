"""Shared DuckDB SQL fragments. The session time zone must be UTC.

The SQL deliberately uses simple windows and joins over whole groups, so that it validates the
Spark jobs independently instead of mirroring their implementation.
"""

AS_OF = "TIMESTAMPTZ '2026-01-05 23:50:00+00'"
TODAY = "DATE '2026-01-05'"
TIME_TEXT = "'%Y-%m-%d %H:%M:%S'"
CHANNELS = "pm1, pm25, pm10, co, no, no2, o3, rh, temp"

READING_KEYS = {
    "geo_lat": "geo.lat",
    "geo_lon": "geo.lon",
    **{name: name for name in ("pm1", "pm25", "pm10", "co", "no", "no2", "o3")},
    "rh": "met.rh",
    "temp": "met.temp",
}
WIND_KEYS = {"ws": '"met.ws"', "wd": '"met.wd"'}

IS_JSON_ARRAY = (
    "(CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END)"
)


def records(pulls: str, json_paths: dict[str, str], days: int | None = None) -> str:
    """Build SQL that flattens pulls into records, optionally for the last `days` pull dates."""
    date_filter = (
        f"AND pull_date BETWEEN {TODAY} - {days - 1} AND {TODAY}" if days else ""
    )
    numeric_columns = "".join(
        f""", CASE WHEN isfinite(TRY_CAST(record ->> '$.{path}' AS DOUBLE))
                   THEN TRY_CAST(record ->> '$.{path}' AS DOUBLE) END AS {name}"""
        for name, path in json_paths.items()
    )
    return f"""(
        SELECT pull_id, run_at, CAST(place - 1 AS INTEGER) AS record_pos,
               coalesce(record ->> '$.sn', sn) AS sn,
               CASE WHEN regexp_matches(record ->> '$.timestamp',
                        '^[0-9]{{4}}(-[0-9]{{2}}){{2}}T[0-9]{{2}}(:[0-9]{{2}}){{2}}')
                    THEN try_strptime(left(record ->> '$.timestamp', 19), '%Y-%m-%dT%H:%M:%S')
               END::TIMESTAMPTZ AS timestamp
               {numeric_columns}
        FROM (SELECT pull_id, run_at, sn, unnest(items) AS record,
                     generate_subscripts(items, 1) AS place
              FROM (SELECT *, json_extract(payload, '$[*]') AS items
                    FROM {pulls} WHERE {IS_JSON_ARRAY} {date_filter})))"""


def screen_rows(rows: str, **limits: int) -> str:
    """Build SQL that drops rows without a timestamp and nulls values outside [0, limit]."""
    range_checks = ", ".join(
        f"CASE WHEN {name} BETWEEN 0 AND {limit} THEN {name} END AS {name}"
        for name, limit in limits.items()
    )
    return (
        f"(SELECT * REPLACE ({range_checks}) FROM {rows} WHERE timestamp IS NOT NULL)"
    )


def upsert_rows(
    store: str,
    updates: str,
    ingested_at: str,
    order_by: str,
    value_columns: str = CHANNELS,
) -> str:
    """Build upsert SQL that keeps the latest values and, for readings, the first coordinates."""
    position_columns = ["geo_lat", "geo_lon"] if value_columns == CHANNELS else []
    first_position = "".join(
        f"first_value({name}) OVER so_far AS {name}, " for name in position_columns
    )
    return f"""(
        SELECT sn, timestamp, {first_position} {value_columns}, ingested_at
        FROM (SELECT *, 0 AS version FROM {store}
              UNION ALL BY NAME
              SELECT *, {ingested_at} AS ingested_at, row_number() OVER (ORDER BY {order_by}) AS version
              FROM {updates})
        WINDOW so_far AS (PARTITION BY sn, timestamp ORDER BY version)
        QUALIFY version = max(version) OVER (PARTITION BY sn, timestamp))"""


SCREENED_DELIVERIES = screen_rows("reading_deliveries", pm1=1000, pm25=1000, pm10=1000)
EMPTY_STORE = "(SELECT * FROM sensor_data WHERE false)"
RESTORED_STORE = f"(SELECT * REPLACE ({AS_OF} AS ingested_at) FROM archive_rows)"


def merge_reading_pulls(store: str, days: int | None) -> str:
    """Build SQL that upserts reading pulls from the last `days` dates, or all pulls if None."""
    updates = screen_rows(
        records("reading_pulls", READING_KEYS, days), pm1=1000, pm25=1000, pm10=1000
    )
    return upsert_rows(store, updates, "run_at", "pull_id, record_pos")


def merge_wind_pulls(days: int | None) -> str:
    """Build SQL that upserts wind pulls from the last `days` dates, or all pulls if None."""
    updates = screen_rows(records("wind_pulls", WIND_KEYS, days), ws=50, wd=360)
    return upsert_rows(
        "sensor_wind", updates, "run_at", "pull_id, record_pos", "ws, wd"
    )


def upsert_deliveries(store: str) -> str:
    """Build SQL that upserts all deliveries into a readings store."""
    return upsert_rows(store, SCREENED_DELIVERIES, "delivered_at", "delivery_id")


def labelled_hours(readings: str) -> str:
    """Build SQL that aggregates readings into hourly means and QC labels per sensor."""
    return f"""(
        WITH readings AS (SELECT * FROM {readings}),
        sensor_hours AS (
            SELECT sn, date_trunc('hour', timestamp) AS hour_utc, count(*) AS n_obs,
                   count(pm25) AS n_pm25, avg(pm25) AS pm25, avg(pm10) AS pm10, avg(pm1) AS pm1,
                   avg(o3) AS o3, avg(co) AS co, avg(no2) AS no2, avg(rh) AS rh,
                   max(temp) AS temp_max, avg(temp) AS temp,
                   arg_min(geo_lat, timestamp) AS geo_lat, arg_min(geo_lon, timestamp) AS geo_lon
            FROM readings GROUP BY 1, 2),
        pm_days AS (
            SELECT DISTINCT sn, timestamp::DATE AS pm_date FROM readings WHERE pm25 IS NOT NULL)
        SELECT h.*,
               CASE WHEN n_pm25 > 0 THEN 'ok'
                    WHEN pm_date IS NULL THEN 'opc_down'
                    WHEN temp_max >= 47.5 THEN 'thermal_cutoff'
                    ELSE 'no_pm' END AS pm_status,
               n_obs >= 45 AS hour_complete
        FROM sensor_hours h LEFT JOIN pm_days d ON d.sn = h.sn AND pm_date = hour_utc::DATE)"""


def apply_calibration(
    hourly_rows: str, curves: str = "calibration_curves", line: str = "min"
) -> str:
    """Build SQL that calibrates hourly rows using each curve's `min` or `max` line number."""
    return f"""(
        WITH in_use AS (
            SELECT * FROM {curves}
            QUALIFY line_no = {line}(line_no) OVER (PARTITION BY sensor_id, pollutant)),
        chosen AS (
            SELECT h.*,
                   CASE WHEN d.excluded THEN NULL
                        WHEN d.force_pool OR own.line_no IS NULL THEN 'NETWORK_POOL'
                        ELSE h.sn END AS pm_id,
                   CASE WHEN d.excluded OR d.force_pool THEN NULL ELSE h.sn END AS o3_id
            FROM {hourly_rows} h
            LEFT JOIN devices d ON d.sn = h.sn
            LEFT JOIN in_use own ON own.sensor_id = h.sn AND own.pollutant = 'PM2.5')
        SELECT h.*,
               p.b_intercept + p.b_pm25_raw * pm25 + p.b_pm1_raw * pm1 + p.b_pm10_raw * pm10
                   + p.b_met_rh * rh + p.b_met_temp * temp AS unfloored,
               CASE WHEN unfloored < 0 THEN 0 ELSE unfloored END AS pm25_cal,
               z.b_intercept + z.b_o3_ppm * o3 / 1000 AS o3_cal,
               p.expected_field_r2 AS pm25_promise, z.expected_field_r2 AS o3_promise
        FROM chosen h
        LEFT JOIN in_use p ON p.sensor_id = pm_id AND p.pollutant = 'PM2.5'
        LEFT JOIN in_use z ON z.sensor_id = o3_id AND z.pollutant = 'O3')"""


def select_hourly_history(readings: str) -> str:
    """Build SQL for the published 30-day history of labelled, calibrated hourly rows."""
    return f"""
        SELECT sn, strftime(h.hour_utc, {TIME_TEXT}) AS hour_utc, pm25, pm25_cal, pm10, pm1, o3,
               o3_cal, co, no2, rh, temp, n_obs, pm_status, hour_complete
        FROM {apply_calibration(labelled_hours(readings))} h
        WHERE h.hour_utc >= {AS_OF} - INTERVAL 30 DAY"""


def status_label_expr(as_of: str) -> str:
    """Build an aggregate expression over one sensor's readings for its status at `as_of`."""
    return f"""
        CASE WHEN count(*) FILTER (timestamp >= {as_of} - INTERVAL 3 HOUR) = 0 THEN 'offline'
             WHEN count(pm25) FILTER (timestamp >= {as_of} - INTERVAL 6 HOUR) > 0 THEN 'ok'
             WHEN count(pm25) FILTER (timestamp >= {as_of} - INTERVAL 24 HOUR) = 0 THEN 'opc_down'
             WHEN max(temp) FILTER (timestamp >= {as_of} - INTERVAL 6 HOUR) >= 47.5
                 THEN 'thermal_cutoff'
             ELSE 'no_pm' END"""


def select_latest_readings(readings: str) -> str:
    """Build SQL that selects each sensor's latest reading from the last 12 hours."""
    return f"""(
        SELECT DISTINCT ON (sn) * FROM {readings}
        WHERE timestamp >= {AS_OF} - INTERVAL 12 HOUR ORDER BY sn, timestamp DESC)"""


def summarise_store_days(readings: str) -> str:
    """Build SQL for the row count and latest reading time per date."""
    return f"""(
        SELECT timestamp::DATE AS obs_date, count(*) AS n_rows,
               strftime(max(timestamp), '%H:%M:%S') AS last_time
        FROM {readings} GROUP BY 1)"""
