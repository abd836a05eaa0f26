"""DuckDB reference SQL for the wind queries."""

from hazeline.queries.common_sql import AS_OF

_BY_SECTOR = """(
    SELECT *, floor((wd + 11.25) / 22.5)::INTEGER % 16 AS sector
    FROM sensor_wind WHERE ws BETWEEN 0 AND 50 AND wd BETWEEN 0 AND 360)"""

WIND_ROSE = f"""
    SELECT sn, sector, list_max([edge FOR edge IN [0, 2, 4, 6, 10] IF edge <= ws]) AS speed_from,
           count(*) AS n_obs, n_obs / sum(n_obs) OVER (PARTITION BY sn) AS share
    FROM {_BY_SECTOR} WHERE timestamp >= {AS_OF} - INTERVAL 30 DAY
    GROUP BY 1, 2, 3"""

HOURLY_WIND_CIRCULAR_MEAN = """
    SELECT sn, hour_utc, n_obs, ws_mean,
           CASE WHEN size < 1e-9 THEN NULL
                WHEN abs(angle) <= 1e-6 THEN 0
                WHEN angle < 0 THEN angle + 360
                ELSE angle END AS wd_mean,
           CASE WHEN size < 1e-9 THEN 0 ELSE size END AS steadiness
    FROM (SELECT sn, date_trunc('hour', timestamp) AS hour_utc, count(*) AS n_obs,
                 avg(ws) AS ws_mean, avg(sin(radians(wd))) AS east, avg(cos(radians(wd))) AS north,
                 sqrt(east * east + north * north) AS size, degrees(atan2(east, north)) AS angle
          FROM sensor_wind WHERE ws + wd IS NOT NULL GROUP BY 1, 2)"""

POLLUTION_ROSE = f"""
    SELECT sn, sector, count(*) AS n_obs, avg(pm25) AS pm25_mean, max(pm25) AS pm25_max,
           avg(ws) AS ws_mean,
           sum(pm25) / nullif(sum(sum(pm25)) OVER (PARTITION BY sn), 0) AS pm25_share
    FROM sensor_data JOIN {_BY_SECTOR} USING (sn, timestamp)
    WHERE pm25 IS NOT NULL GROUP BY 1, 2"""
