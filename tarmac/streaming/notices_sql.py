"""DuckDB reference queries for the notice streams' output when no message arrives more than a day late."""

from tarmac.jobs.common_sql import FLIGHT_DATE_EXPR, number, scored, typed_flights_sql

OUTCOME_NOTICES_WITHOUT_LATE_DATA = f"""
WITH flights AS (
    SELECT DISTINCT flight_id, {FLIGHT_DATE_EXPR} AS flight_date, unique_carrier, origin,
           flight_date + INTERVAL 72 HOUR AS due_at
    FROM flight_schedule),
closings AS (
    SELECT flight_id, sent_at FROM flight_feed
    WHERE flight_id IS NOT NULL AND (withdrawn OR cancelled = 1 OR {number("arr_delay")} IS NOT NULL))
SELECT * FROM flights f
WHERE due_at <= (SELECT max(sent_at) - INTERVAL 24 HOUR FROM closings)
  AND NOT EXISTS (
      FROM closings c WHERE c.flight_id = f.flight_id AND sent_at < due_at AND sent_at >= due_at - INTERVAL 60 DAY)
"""

_TIMELY_MESSAGES = f"""(
    SELECT DISTINCT * FROM flight_feed WHERE CAST(sent_at AS DATE) - {FLIGHT_DATE_EXPR} BETWEEN 0 AND 1)"""

_TIMELY_OUTCOMES = f"""(
    SELECT *, unique_carrier AS carrier_code FROM {typed_flights_sql(_TIMELY_MESSAGES)}
    WHERE withdrawn IS NOT TRUE AND unique_carrier IS NOT NULL AND arr_delay IS NOT NULL)"""

HOURLY_ERRORS_WITHOUT_LATE_DATA = f"""
WITH hours AS (
    SELECT unique_carrier, date_trunc('hour', sent_at) AS starts_at, count(*) AS events,
           sum(CAST(arr_delay > 15 AS DOUBLE) - probability) AS total
    FROM {scored(_TIMELY_OUTCOMES)} GROUP BY ALL)
SELECT * FROM hours WHERE starts_at + INTERVAL 1 HOUR <= (SELECT max(starts_at) - INTERVAL 24 HOUR FROM hours)
"""
