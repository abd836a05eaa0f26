"""DuckDB reference SQL for the archive queries."""

from hazeline.queries.common_sql import (
    AS_OF,
    CHANNELS,
    RESTORED_STORE,
    TODAY,
    records,
    summarise_store_days,
    merge_reading_pulls,
)

_FIELDS = f"geo_lat, geo_lon, {CHANNELS}"
_STORE_ARCHIVE_JOIN = f"""(
    SELECT timestamp::DATE AS obs_date, in_store, in_archive
    FROM (SELECT sn, timestamp, [{_FIELDS}] AS in_store FROM sensor_data)
    FULL JOIN (SELECT sn, timestamp, [{_FIELDS}] AS in_archive FROM archive_rows)
    USING (sn, timestamp))"""

ARCHIVE_DAY_INVENTORY = f"""
    SELECT *, last_time >= '23:00:00' AND obs_date < {TODAY} AS eligible,
           last_time >= '23:00:00' AS eligible_with_today
    FROM {summarise_store_days("sensor_data")}"""

RESTORE_FROM_ARCHIVE = f"""
    SELECT DISTINCT ON (sn, timestamp) *
    FROM (SELECT *, false AS restored FROM sensor_data
          UNION ALL SELECT *, true FROM {RESTORED_STORE})
    ORDER BY restored"""

COLD_START_RUN = f"SELECT * FROM {merge_reading_pulls(RESTORED_STORE, days=3)}"

ARCHIVE_AND_RESTORE_WIND = f"""
    SELECT * REPLACE ({AS_OF} AS ingested_at) FROM sensor_wind
    WHERE timestamp::DATE < {TODAY}
    QUALIFY max(hour(timestamp)) OVER (PARTITION BY timestamp::DATE) = 23"""

REFRESH_REVISED_ARCHIVE_DAYS = f"""
    SELECT obs_date,
           count(in_store) FILTER (in_archive IS NOT NULL AND in_store IS DISTINCT FROM in_archive)
               AS revised_rows,
           count(*) - count(in_archive) AS added_rows, count(*) - count(in_store) AS kept_rows,
           revised_rows > 0 OR added_rows > 0 AS rewritten, count(*) AS rows_after
    FROM {_STORE_ARCHIVE_JOIN}
    GROUP BY 1 HAVING count(in_store) > 0 AND count(in_archive) > 0"""

STORE_ARCHIVE_PARITY = f"""
    SELECT obs_date, field, count(*) FILTER (is_match) AS n_matched, count(s - a) AS n_compared,
           count(a) FILTER (is_match AND s IS NULL) AS null_in_store,
           count(s) FILTER (is_match AND a IS NULL) AS null_in_archive,
           max(abs(s - a)) AS max_abs_diff, count(*) - n_matched AS n_unmatched
    FROM (SELECT obs_date, in_store IS NOT NULL AND in_archive IS NOT NULL AS is_match,
                 unnest(string_split('{_FIELDS}', ', ')) AS field,
                 unnest(in_store) AS s, unnest(in_archive) AS a
          FROM {_STORE_ARCHIVE_JOIN})
    GROUP BY 1, 2 HAVING n_matched > 0"""

RESTORE_DRILL = f"""
    SELECT timestamp::DATE AS obs_date, count(ingested_at) AS store_keys,
           count(rebuilt) AS rebuilt_keys, count(*) - rebuilt_keys AS lost_keys,
           count(*) - store_keys AS extra_keys, lost_keys = 0 AS recoverable
    FROM sensor_data
    FULL JOIN (SELECT sn, timestamp, true AS rebuilt FROM archive_rows
               UNION
               SELECT sn, timestamp, true FROM {records("reading_pulls", {})}
               WHERE timestamp IS NOT NULL) USING (sn, timestamp)
    GROUP BY 1"""
