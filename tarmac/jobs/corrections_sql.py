"""DuckDB reference queries for the correction jobs."""

from tarmac.jobs.common_sql import (
    CLEAN_SUBQUERY,
    LATEST_MESSAGES,
    RECORD_FIELDS,
    clean_flights_sql,
    count_where,
    mean,
    number,
)

AUDIT_FLIGHT_FEED = f"""
SELECT CAST(sent_at AS DATE) AS sent_date, count(DISTINCT message_id) AS messages, count(*) - messages AS copies,
       count(DISTINCT message_id) FILTER (flight_id IS NULL) AS unaddressed,
       count(DISTINCT message_id) FILTER (flight_id IS NOT NULL AND NOT stands) AS superseded,
       count(DISTINCT message_id) FILTER (stands AND withdrawn) AS withdrawals,
       count(DISTINCT message_id) FILTER (stands AND withdrawn IS NOT TRUE) AS current_records
FROM (SELECT *, message_id IN (SELECT message_id FROM {LATEST_MESSAGES}) AS stands FROM flight_feed)
GROUP BY sent_date
"""

MERGE_FLIGHT_CORRECTIONS = f"""
SELECT flight_id, {RECORD_FIELDS}, 'kept' AS change_kind
FROM flights ANTI JOIN {LATEST_MESSAGES} USING (flight_id)
UNION ALL
SELECT flight_id, {RECORD_FIELDS},
       CASE WHEN flight_id IN (SELECT flight_id FROM flights) THEN 'updated' ELSE 'inserted' END
FROM {LATEST_MESSAGES} WHERE NOT withdrawn
"""

_CORRECTED = f"(SELECT * EXCLUDE (change_kind) FROM ({MERGE_FLIGHT_CORRECTIONS}))"

FIND_CHANGED_MONTHS = f"""
WITH corrected AS {_CORRECTED},
sides AS (
    SELECT 'before' AS side, * FROM flights
    UNION ALL SELECT 'after', * FROM corrected
    UNION ALL SELECT 'removed', * FROM (FROM flights EXCEPT FROM corrected)
    UNION ALL SELECT 'added', * FROM (FROM corrected EXCEPT FROM flights))
SELECT flight_year, flight_month,
       count(*) FILTER (side = 'before') AS rows_before, count(*) FILTER (side = 'after') AS rows_after,
       count(*) FILTER (side = 'removed') AS rows_removed, count(*) FILTER (side = 'added') AS rows_added,
       rows_removed + rows_added > 0 AS changed
FROM sides GROUP BY flight_year, flight_month
"""

REFRESH_DAILY_REPORT = f"""
SELECT rebuilt.*, coalesce(earlier.total_flights, 0) AS flights_before
FROM (SELECT flight_date, {mean("dep_delay")} AS avg_dep_delay, {mean("arr_delay")} AS avg_arr_delay,
             count(*) AS total_flights
      FROM {clean_flights_sql(_CORRECTED)} GROUP BY flight_date) rebuilt
LEFT JOIN (SELECT flight_date, count(*) AS total_flights FROM {CLEAN_SUBQUERY} GROUP BY flight_date) earlier
       ON rebuilt.flight_date IS NOT DISTINCT FROM earlier.flight_date
"""

_RECORD = f"""flight_id, unique_carrier, to_json(struct_pack({RECORD_FIELDS})) AS record,
    coalesce({number("arr_delay")} > 15, false) AS late"""

MEASURE_CORRECTION_IMPACT = f"""
SELECT a.unique_carrier, count(*) AS flights, {count_where("m.withdrawn")} AS withdrawn,
       {count_where("NOT m.withdrawn AND a.record = m.record")} AS restated,
       {count_where("NOT m.withdrawn AND a.record <> m.record")} AS edited,
       {count_where("NOT m.withdrawn AND m.late > a.late")} AS became_late,
       {count_where("NOT m.withdrawn AND m.late < a.late")} AS no_longer_late
FROM (SELECT {_RECORD} FROM flights) a JOIN (SELECT {_RECORD}, withdrawn FROM {LATEST_MESSAGES}) m USING (flight_id)
GROUP BY a.unique_carrier
"""
