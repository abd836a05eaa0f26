"""DuckDB reference SQL for the data quality and sensor health queries."""

from hazeline.queries.common_sql import (
    AS_OF,
    CHANNELS,
    apply_calibration,
    labelled_hours,
    select_latest_readings,
    status_label_expr,
    upsert_deliveries,
)

_HOURS = labelled_hours("sensor_data")

BUILD_HOURLY_QC = f"""
    SELECT sn, hour_utc, n_obs, n_pm25, pm25, pm10, pm1, o3, co, no2, rh, temp, temp_max,
           geo_lat, geo_lon, pm_status, hour_complete
    FROM {_HOURS}"""

PM_STATUS_HISTOGRAM = f"""
    SELECT pm_status, count(*) AS n_hours,
           (row_number() OVER (ORDER BY n_hours DESC, pm_status))::INTEGER AS place
    FROM {_HOURS} GROUP BY 1"""

REPAIR_HOURLY_INCREMENTAL = f"""
    SELECT sn, hour_utc, h.n_obs, h.n_pm25, h.pm25, h.temp_max, h.pm_status,
           earlier.pm_status AS previous_status
    FROM {labelled_hours(upsert_deliveries("sensor_data"))} h
    LEFT JOIN {_HOURS} earlier USING (sn, hour_utc)
    WHERE EXISTS (SELECT 1 FROM reading_deliveries d
                  WHERE d.sn = h.sn AND d.timestamp::DATE = h.hour_utc::DATE)"""

FILL_OFFLINE_HOURS = f"""
    SELECT sn, hour_utc, coalesce(n_obs, 0) AS n_obs, pm25,
           coalesce(pm_status, 'offline') AS pm_status
    FROM (SELECT sn, date_trunc('hour', {AS_OF}) - to_hours(unnest(range(720))) AS hour_utc
          FROM devices)
    LEFT JOIN {_HOURS} USING (sn, hour_utc)"""

PM_OUTAGE_EPISODES = f"""
    WITH all_hours AS {_HOURS},
    gaps AS (
        SELECT sn, hour_utc,
               hour_utc - INTERVAL 1 HOUR IS DISTINCT FROM lag(hour_utc) OVER in_order AS opens
        FROM all_hours WHERE n_pm25 = 0
        WINDOW in_order AS (PARTITION BY sn ORDER BY hour_utc)),
    numbered AS (
        SELECT *, max(hour_utc) FILTER (opens) OVER (PARTITION BY sn ORDER BY hour_utc)
                      AS start_hour
        FROM gaps),
    episodes AS (
        SELECT g.sn, start_hour, max(hour_utc) AS end_hour, count(DISTINCT hour_utc) AS n_hours,
               avg(temp) AS temp_mean, max(temp) AS temp_max
        FROM numbered g
        JOIN sensor_data r ON r.sn = g.sn AND date_trunc('hour', r.timestamp) = hour_utc
        GROUP BY 1, 2)
    SELECT e.*, coalesce(n_pm25 > 0, false) AS recovered
    FROM episodes e
    LEFT JOIN all_hours h ON h.sn = e.sn AND h.hour_utc = end_hour + INTERVAL 1 HOUR"""

FLAG_GAS_CHANNEL_VALIDITY = """
    SELECT sn, hour_utc, channel, mean_value, temp,
           CASE WHEN channel IN ('no', 'no2') THEN 'non_quantitative'
                WHEN round(temp, 6) > 30.7 THEN 'unusable'
                WHEN temp IS NOT NULL THEN 'indicative'
                ELSE 'unknown' END AS validity
    FROM (SELECT sn, date_trunc('hour', timestamp) AS hour_utc, avg(temp) AS temp,
                 avg(co) AS co, avg(no) AS no, avg(no2) AS no2
          FROM sensor_data GROUP BY 1, 2)
    UNPIVOT (mean_value FOR channel IN (co, no, no2))"""

REPORTING_GAPS = f"""
    SELECT *, (epoch_us(coalesce(first_after, {AS_OF})) - epoch_us(last_before)) / 3.6e9
                  AS gap_hours
    FROM (SELECT sn, timestamp AS last_before,
                 lead(timestamp) OVER (PARTITION BY sn ORDER BY timestamp) AS first_after
          FROM sensor_data)
    WHERE gap_hours > 3"""

STATUS_HISTORY_REPLAY = f"""
    SELECT sn, tick, max(timestamp) AS last_seen, {status_label_expr("tick")} AS status
    FROM (SELECT date_trunc('hour', {AS_OF}::TIMESTAMP) - to_hours(unnest(range(168))) AS tick)
    JOIN (SELECT sn, timestamp::TIMESTAMP AS timestamp, pm25, temp FROM sensor_data)
      ON timestamp <= tick
    GROUP BY 1, 2"""

SERVICE_DISPATCH_LIST = f"""
    SELECT sn, site, district, status, action, last_seen, last_pm25_ever
    FROM (SELECT sn, {status_label_expr(AS_OF)} AS status, max(timestamp) AS last_seen,
                 max(timestamp) FILTER (pm25 IS NOT NULL) AS last_pm25_ever
          FROM devices LEFT JOIN sensor_data USING (sn) GROUP BY 1)
    JOIN (VALUES ('offline', 'site_visit'), ('opc_down', 'service_call'), ('no_pm', 'investigate'))
        AS actions(status, action) USING (status)
    LEFT JOIN (SELECT DISTINCT ON (sensor_id) sensor_id AS sn, site, district
               FROM calibration_curves ORDER BY line_no) USING (sn)"""

CALIBRATED_MAP_SNAPSHOT = f"""
    SELECT r.sn, timestamp, r.geo_lat, r.geo_lon, r.pm25, pm25_cal, o3_cal, pm_status, status,
           status = pm_status AS labels_agree
    FROM {select_latest_readings("sensor_data")} r
    JOIN {apply_calibration(_HOURS)} h ON h.sn = r.sn AND hour_utc = date_trunc('hour', timestamp)
    JOIN (SELECT sn, {status_label_expr(AS_OF)} AS status FROM sensor_data GROUP BY 1) s
      ON s.sn = r.sn"""

CHANNEL_COVERAGE = f"""
    SELECT sn, channel, count(*) AS n_rows, count(measured) AS n_values,
           n_values / n_rows AS coverage,
           sum(n_values) OVER (PARTITION BY channel) / (SELECT count(*) FROM sensor_data)
               AS fleet_coverage
    FROM sensor_data UNPIVOT INCLUDE NULLS (measured FOR channel IN ({CHANNELS}))
    GROUP BY 1, 2"""

DAILY_COMPLETENESS_LOCAL = """
    SELECT sn, (timestamp - INTERVAL 7 HOUR)::DATE AS local_date, count(*) AS n_rows,
           count(DISTINCT date_trunc('minute', timestamp)) AS n_minutes,
           n_minutes / 1440 AS completeness,
           count(DISTINCT hour(timestamp)) FILTER (rows_in_hour >= 45) AS complete_hours
    FROM (SELECT *, count(*) OVER (PARTITION BY sn, date_trunc('hour', timestamp)) AS rows_in_hour
          FROM sensor_data)
    GROUP BY 1, 2"""

PM_AVAILABILITY_BY_TEMP = """
    SELECT floor(temp)::BIGINT AS temp_bin, count(*) AS n_rows, count(pm25) AS n_pm25,
           n_pm25 / n_rows AS availability, count(*) FILTER (live) AS n_live_rows,
           n_pm25 / nullif(n_live_rows, 0) AS live_availability
    FROM (SELECT *, count(pm25) OVER (PARTITION BY sn, timestamp::DATE) > 0 AS live
          FROM sensor_data)
    WHERE temp IS NOT NULL GROUP BY 1"""

# Exact counts for validating the approximate fleet activity query.
EXACT_FLEET_ACTIVITY = """
    WITH readings AS (SELECT *, timestamp::DATE AS obs_date FROM sensor_data)
    SELECT *, (SELECT count(DISTINCT sn) FROM readings r
               WHERE r.obs_date BETWEEN d.obs_date - 6 AND d.obs_date) AS n_sensors_7d
    FROM (SELECT obs_date, count(*) AS n_rows, count(DISTINCT sn) AS n_sensors,
                 count(DISTINCT sn) FILTER (pm25 IS NOT NULL) AS n_pm_sensors,
                 count(DISTINCT (sn, hour(timestamp))) AS n_sensor_hours
          FROM readings GROUP BY 1) d"""
