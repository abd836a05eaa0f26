"""DuckDB reference SQL for the ingest queries."""

from hazeline.queries.common_sql import (
    CHANNELS,
    IS_JSON_ARRAY,
    READING_KEYS,
    TODAY,
    WIND_KEYS,
    records,
    upsert_deliveries,
    merge_reading_pulls,
    merge_wind_pulls,
)

PLAN_SENSOR_DAY_PULLS = f"""
    SELECT sn, pull_date, count(pull_id) AS n_pulls, max(pull_id) AS last_pull_id,
           CASE WHEN n_pulls = 0 THEN 'due'
                WHEN last_pull_id = max(pull_id) FILTER (payload IS NULL) THEN 'unanswered'
                ELSE 'answered' END AS pull_state
    FROM (SELECT sn, {TODAY} - unnest(range(14))::INTEGER AS pull_date FROM devices)
    LEFT JOIN reading_pulls USING (sn, pull_date)
    GROUP BY 1, 2"""

FLATTEN_READING_PAYLOADS = f"""
    SELECT * EXCLUDE (run_at) FROM {records("reading_pulls", READING_KEYS)}"""

FLATTEN_WIND_PAYLOADS = f"""
    SELECT * EXCLUDE (run_at) FROM {records("wind_pulls", WIND_KEYS)}"""

_ALL_PULLS = """(
    SELECT 'processed' AS feed, * FROM reading_pulls UNION ALL SELECT 'raw', * FROM wind_pulls)"""

_ALL_RECORDS = f"""(
    SELECT 'processed' AS feed, * FROM {records("reading_pulls", READING_KEYS)}
    UNION ALL BY NAME
    SELECT 'raw' AS feed, * FROM {records("wind_pulls", WIND_KEYS)})"""

INGEST_REJECT_REPORT = f"""
    WITH parsed AS {_ALL_RECORDS}
    SELECT feed, pull_id, -1 AS record_pos, 'payload' AS field, NULL::DOUBLE AS bad_value
    FROM {_ALL_PULLS} WHERE payload IS NOT NULL AND NOT {IS_JSON_ARRAY}
    UNION ALL
    SELECT feed, pull_id, record_pos, 'timestamp', NULL FROM parsed WHERE timestamp IS NULL
    UNION ALL
    SELECT feed, pull_id, record_pos, field, bad_value
    FROM parsed UNPIVOT (bad_value FOR field IN (pm1, pm25, pm10, ws, wd))
    WHERE timestamp IS NOT NULL
      AND bad_value NOT BETWEEN 0 AND CASE field WHEN 'ws' THEN 50 WHEN 'wd' THEN 360 ELSE 1000 END
    """

LIST_FAILED_PULLS = f"""
    SELECT feed, pull_id, run_at, sn, pull_date,
           if(payload IS NULL, 'unanswered', 'unreadable') AS failure,
           [error FOR error IN errors IF error IS NOT NULL][-1] AS last_error
    FROM {_ALL_PULLS} WHERE NOT {IS_JSON_ARRAY}"""

INGEST_HEALTH_GATE = f"""
    SELECT feed, run_at, attempted, failures, coalesce(staged, 0) AS staged_rows,
           CASE WHEN feed = 'raw' THEN 'not_gated'
                WHEN staged_rows = 0 AND failures > 0 THEN 'fatal'
                WHEN failures > attempted / 2 THEN 'degraded'
                ELSE 'pass' END AS verdict
    FROM (SELECT feed, run_at, count(*) AS attempted,
                 count(*) FILTER (NOT {IS_JSON_ARRAY}) AS failures
          FROM {_ALL_PULLS} GROUP BY 1, 2)
    LEFT JOIN (SELECT feed, run_at, count(timestamp) AS staged FROM {_ALL_RECORDS} GROUP BY 1, 2)
    USING (feed, run_at)"""

INGEST_READINGS = f"SELECT * FROM {merge_reading_pulls('sensor_data', days=3)}"

INGEST_WIND = f"SELECT * FROM {merge_wind_pulls(days=3)}"

UPSERT_READING_DELIVERIES = f"SELECT * FROM {upsert_deliveries('sensor_data')}"

BACKFILL_RUN = f"""
    WITH before AS (SELECT sn, timestamp, [{CHANNELS}] AS old FROM sensor_data),
    after AS (
        SELECT sn, timestamp, timestamp::DATE AS obs_date, [{CHANNELS}] AS new
        FROM {merge_reading_pulls("sensor_data", days=14)}),
    received AS (
        SELECT DISTINCT sn, timestamp::DATE AS obs_date FROM {records("reading_pulls", {}, 14)})
    SELECT sn, obs_date, count(old) AS rows_before, count(*) - count(old) AS rows_inserted,
           count(old) FILTER (old IS DISTINCT FROM new) AS rows_changed, count(*) AS rows_after
    FROM after JOIN received USING (sn, obs_date) LEFT JOIN before USING (sn, timestamp)
    GROUP BY 1, 2"""

# Expected ledger rows, excluding the measured run duration.
LEDGER_COUNTS = f"""
    WITH known AS (
        SELECT sn, date_trunc('hour', timestamp) AS hour_utc, NULL AS since FROM sensor_data
        UNION
        SELECT sn, date_trunc('hour', timestamp), run_at FROM {records("reading_pulls", {})})
    SELECT run_at, staged_rows AS n_rows, failures,
           (SELECT count(DISTINCT (sn, hour_utc)) FROM known
            WHERE coalesce(since <= run_at, true) AND hour_utc >= run_at - INTERVAL 30 DAY
           ) AS hourly_rows
    FROM ({INGEST_HEALTH_GATE}) WHERE verdict IN ('pass', 'degraded')"""

REPAIR_WINDOW_AUDIT = f"""
    SELECT lag_days, count(*) FILTER (earlier IS NULL) AS n_new,
           count(earlier) FILTER (earlier IS NOT DISTINCT FROM sent) AS n_repeats,
           count(earlier) FILTER (earlier IS DISTINCT FROM sent) AS n_revisions,
           count(earlier_pm25) FILTER (pm25 IS NULL) AS n_pm25_erased,
           lag_days <= 2 AS within_window
    FROM (SELECT (delivered_at::DATE - timestamp::DATE)::INTEGER AS lag_days, pm25,
                 [{CHANNELS}] AS sent, lag([{CHANNELS}]) OVER copies AS earlier,
                 lag(pm25) OVER copies AS earlier_pm25
          FROM reading_deliveries WHERE timestamp IS NOT NULL
          WINDOW copies AS (PARTITION BY sn, timestamp ORDER BY delivery_id))
    GROUP BY 1"""


def _last_source_value(pulls: str, key: str) -> str:
    json_paths = {"offered": f'"{key}"'}
    return f"""(
        SELECT DISTINCT ON (sn, timestamp) sn, timestamp, '{key}' AS candidate, offered
        FROM {records(pulls, json_paths)} ORDER BY pull_id DESC, record_pos DESC)"""


MATCH_PM25_PROVENANCE = f"""
    SELECT sn, candidate, count(*) AS n_compared, avg(abs(pm25 - offered)) AS mean_abs_diff,
           row_number() OVER (PARTITION BY sn ORDER BY round(mean_abs_diff, 6), candidate) = 1
               AS best
    FROM ({_last_source_value("reading_pulls", "pm25")}
          UNION ALL {_last_source_value("wind_pulls", "opc.pm25")}
          UNION ALL {_last_source_value("wind_pulls", "neph.pm25")})
    JOIN sensor_data USING (sn, timestamp)
    WHERE pm25 IS NOT NULL AND offered IS NOT NULL
    GROUP BY 1, 2"""
