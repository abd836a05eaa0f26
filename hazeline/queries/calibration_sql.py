"""DuckDB reference SQL for the calibration queries."""

from hazeline.queries.common_sql import (
    apply_calibration,
    labelled_hours,
    merge_reading_pulls,
)

_HOURS = labelled_hours("sensor_data")

LOAD_CALIBRATION_CURVES = """
    SELECT * REPLACE (
        nullif(sensor_id, '') AS sensor_id, nullif(site, '') AS site,
        nullif(district, '') AS district, nullif(pollutant, '') AS pollutant,
        nullif(model, '') AS model, nullif(input_units, '') AS input_units,
        nullif(output_units, '') AS output_units, nullif(formula, '') AS formula,
        nullif(notes, '') AS notes)
    FROM calibration_curves"""

CALIBRATE_HOURLY = f"""
    SELECT sn, hour_utc, pm25, pm1, pm10, o3, rh, temp, pm25_cal, o3_cal
    FROM {apply_calibration(_HOURS)}"""

RESOLVE_SENSOR_CURVES = """
    WITH first_lines AS (
        SELECT sensor_id AS sn, min(line_no) FILTER (pollutant = 'PM2.5') AS pm_line,
               min(line_no) FILTER (pollutant = 'O3') AS o3_line
        FROM calibration_curves GROUP BY 1),
    pool AS (SELECT min(pm_line) AS pool_line FROM first_lines WHERE sn = 'NETWORK_POOL')
    SELECT sn,
           CASE WHEN d.excluded THEN 'excluded'
                WHEN pm_line IS NOT NULL AND force_pool IS NOT TRUE THEN 'own'
                WHEN pool_line IS NOT NULL THEN 'pool'
                ELSE 'none' END AS pm_source,
           CASE pm_source WHEN 'own' THEN pm_line WHEN 'pool' THEN pool_line END AS pm_line_no,
           CASE WHEN d.excluded OR force_pool THEN NULL ELSE o3_line END AS o3_line_no
    FROM (SELECT sn FROM devices UNION SELECT sn FROM sensor_data)
    LEFT JOIN devices d USING (sn) LEFT JOIN first_lines USING (sn), pool"""

_COVERAGE = """
    count(*) AS n_hours, count(pm25_cal) AS pm25_cal_hours, count(o3_cal) AS o3_cal_hours,
    100 * pm25_cal_hours / greatest(n_hours, 1) AS pm25_cal_pct,
    100 * o3_cal_hours / greatest(n_hours, 1) AS o3_cal_pct"""

CALIBRATION_COVERAGE = f"SELECT {_COVERAGE} FROM {apply_calibration(_HOURS)}"

_MERGED = merge_reading_pulls("sensor_data", days=3)

REFRESH_CHANGED_HOURS = f"""
    SELECT hour_utc::DATE AS obs_date, {_COVERAGE}, bool_or(changed IS NOT NULL) AS rebuilt
    FROM {apply_calibration(labelled_hours(_MERGED))}
    LEFT JOIN (SELECT DISTINCT timestamp::DATE AS changed
               FROM (SELECT * EXCLUDE (ingested_at) FROM {_MERGED}
                     EXCEPT SELECT * EXCLUDE (ingested_at) FROM sensor_data))
      ON changed = hour_utc::DATE
    GROUP BY 1"""

RECALIBRATE_AFTER_CURVE_REVISION = f"""
    SELECT sn, pollutant, count(*) AS n_hours, count(new - old) AS n_compared,
           count(old) - n_compared AS only_old, count(new) - n_compared AS only_new,
           max(abs(new - old)) AS max_abs_diff, avg(new - old) AS mean_diff
    FROM (SELECT sn, unnest(['PM2.5', 'O3']) AS pollutant,
                 unnest([deployed.pm25_cal, deployed.o3_cal]) AS old,
                 unnest([revised.pm25_cal, revised.o3_cal]) AS new
          FROM {apply_calibration(_HOURS, line="min")} deployed
          JOIN {apply_calibration(_HOURS, line="max")} revised USING (sn, hour_utc))
    GROUP BY 1, 2"""

_ALL_READINGS = """(
    SELECT * FROM sensor_data
    UNION ALL SELECT * FROM archive_rows ANTI JOIN sensor_data USING (sn, timestamp))"""

DAILY_AIR_QUALITY = f"""
    WITH counted AS (
        SELECT sn, hour_utc::TIMESTAMP - INTERVAL 7 HOUR AS local_hour, pm25_cal, o3_cal
        FROM {apply_calibration(labelled_hours(_ALL_READINGS))} WHERE n_obs >= 45),
    days AS (
        SELECT sn, local_hour::DATE AS local_date, count(pm25_cal) AS pm25_hours,
               avg(pm25_cal) AS pm25_mean, pm25_hours >= 18 AS pm25_complete
        FROM counted GROUP BY 1, 2),
    windows AS (
        SELECT sn, local_date, avg(o3_cal) AS o3
        FROM (SELECT sn, local_date, local_date + to_hours(unnest(range(24))) AS start FROM days)
        JOIN counted USING (sn) WHERE local_hour BETWEEN start AND start + INTERVAL 7 HOUR
        GROUP BY sn, local_date, start HAVING count(o3_cal) >= 6)
    SELECT days.*, count(o3) AS o3_windows, max(o3) AS o3_max_8h
    FROM days LEFT JOIN windows USING (sn, local_date) GROUP BY ALL"""
