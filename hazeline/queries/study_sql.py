"""DuckDB reference SQL for the co-location queries that don't need multiple regression."""

from hazeline.queries.common_sql import apply_calibration

MONITOR_PAIRS = """
    SELECT * FROM coloc_hours
    JOIN (SELECT DISTINCT * FROM monitor_hours) USING (monitor_id, hour_utc)
    WHERE n_obs >= 45"""

_CHANNEL_PAIRS = f"""(
    SELECT * FROM (
        SELECT sn, hour_utc, unnest(['pm25', 'o3', 'co', 'no', 'no2']) AS channel,
               unnest([pm25, o3, co, no, no2]) AS x,
               unnest([pm25_ref, o3_ref * 1000, co_ref, no_ref, no2_ref]) AS y
        FROM ({MONITOR_PAIRS}))
    WHERE x IS NOT NULL AND y IS NOT NULL)"""

_AGREEMENT = """
    count(x) AS n_pairs, avg(x) AS sensor_mean, avg(y) AS monitor_mean, avg(x - y) AS bias,
    sqrt(avg((x - y) ** 2)) AS rmse,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS r"""

MONTHLY_MONITOR_AGREEMENT = f"""
    SELECT sn, date_trunc('month', hour_utc)::DATE AS month_start, channel, {_AGREEMENT}
    FROM {_CHANNEL_PAIRS} GROUP BY 1, 2, 3"""

GAS_AGREEMENT_AROUND_FIX = f"""
    SELECT sn, channel, phase, {_AGREEMENT}
    FROM (SELECT sn, unnest(['no', 'no', 'no2', 'no2']) AS channel,
                 unnest(['before', 'after', 'before', 'after']) AS phase
          FROM devices WHERE colocated)
    LEFT JOIN (SELECT *, if(hour_utc::DATE < DATE '2025-09-04', 'before', 'after') AS phase
               FROM {_CHANNEL_PAIRS}) USING (sn, channel, phase)
    GROUP BY 1, 2, 3"""

SCORE_DEPLOYED_CURVES = f"""
    SELECT sn, pollutant, count(*) AS n_pairs, avg(x - y) AS bias, sqrt(avg((x - y) ** 2)) AS rmse,
           CASE WHEN count(DISTINCT y) > 1 THEN 1 - sum((x - y) ** 2) / regr_syy(y, x) END AS r2,
           min(promise) AS expected_field_r2
    FROM (SELECT sn, unnest(['PM2.5', 'O3']) AS pollutant, unnest([pm25_cal, o3_cal]) AS x,
                 unnest([pm25_ref, o3_ref]) AS y, unnest([pm25_promise, o3_promise]) AS promise
          FROM {apply_calibration(f"({MONITOR_PAIRS})")})
    WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2"""

FIT_O3_CURVES = f"""
    SELECT sn, count(*) AS n_coloc_hours,
           CASE WHEN count(DISTINCT o3) > 1 THEN regr_intercept(o3_ref, o3 / 1000) END
               AS b_intercept,
           CASE WHEN count(DISTINCT o3) > 1 THEN regr_slope(o3_ref, o3 / 1000) END AS b_o3_ppm,
           CASE WHEN count(DISTINCT o3) > 1 AND count(DISTINCT o3_ref) > 1
                THEN regr_r2(o3_ref, o3 / 1000) END AS insample_r2
    FROM ({MONITOR_PAIRS}) WHERE o3 IS NOT NULL AND o3_ref IS NOT NULL GROUP BY 1"""
