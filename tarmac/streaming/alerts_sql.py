"""DuckDB SQL for the expected output of the alerting streams after all input is processed."""

from tarmac.jobs.common_sql import (
    FLIGHT_DATE_EXPR,
    count_where,
    number,
    scored,
    typed_flights_sql,
)

STREAM_OVERDUE_OUTCOMES = f"""
WITH flights AS (
    SELECT DISTINCT flight_id, {FLIGHT_DATE_EXPR} AS flight_date, unique_carrier, origin,
           flight_date + INTERVAL 72 HOUR AS deadline
    FROM flight_schedule),
closings AS (
    SELECT flight_id, message_id, sent_at FROM flight_feed
    WHERE sent_at IS NOT NULL AND (withdrawn OR cancelled = 1 OR {number("arr_delay")} IS NOT NULL))
SELECT flight_id, flight_date, unique_carrier, origin,
       (SELECT first(message_id ORDER BY sent_at, message_id) FROM closings c WHERE c.flight_id = f.flight_id)
           AS closed_by
FROM flights f
WHERE deadline <= (SELECT max(sent_at) FROM flight_feed)
  AND NOT EXISTS (FROM closings c WHERE c.flight_id = f.flight_id AND c.sent_at < f.deadline)
"""

_OUTCOMES = f"""(
    SELECT *, unique_carrier AS carrier_code FROM {typed_flights_sql("(SELECT DISTINCT * FROM flight_feed)")}
    WHERE withdrawn IS NOT TRUE AND sent_at IS NOT NULL AND unique_carrier IS NOT NULL AND arr_delay IS NOT NULL)"""

STREAM_DRIFT_ALARMS = f"""
WITH RECURSIVE errors AS MATERIALIZED (
    SELECT unique_carrier, CAST(sent_at AS DATE) AS sent_date, CAST(arr_delay > 15 AS DOUBLE) - probability AS error,
           row_number() OVER (PARTITION BY unique_carrier ORDER BY sent_at, message_id) AS place
    FROM {scored(_OUTCOMES)}),
levels AS (
    SELECT DISTINCT unique_carrier, CAST(0 AS BIGINT) AS place, CAST(0 AS DOUBLE) AS reached FROM errors
    UNION ALL
    SELECT e.unique_carrier, e.place, greatest(0, if(reached >= 5, 0, reached) + error - 0.05)
    FROM levels l JOIN errors e ON e.unique_carrier = l.unique_carrier AND e.place = l.place + 1)
SELECT unique_carrier, sent_date, count(*) AS outcomes, {count_where("reached >= 5")} AS alarms,
       arg_max(if(reached >= 5, 0, reached), place) AS level
FROM errors JOIN levels USING (unique_carrier, place) GROUP BY unique_carrier, sent_date
"""
