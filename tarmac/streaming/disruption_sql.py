"""DuckDB reference queries for the disruption streams' output after all input is processed."""

from tarmac.jobs.common_sql import FLIGHT_DATE_EXPR, FRESH_MESSAGES

_INCIDENTS = f"(SELECT origin, sent_at, message_id FROM {FRESH_MESSAGES} WHERE cancelled = 1 OR dep_delay > 15)"

_DISRUPTION_SESSIONS = f"""(
    SELECT origin, first(message_id ORDER BY sent_at, message_id) AS first_message_id,
           last(message_id ORDER BY sent_at, message_id) AS last_message_id, count(*) AS incidents,
           min(sent_at) AS starts_at, max(sent_at) + INTERVAL 60 MINUTE AS ends_at
    FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY origin ORDER BY sent_at, message_id) AS spell
          FROM (SELECT *, sent_at >= lag(sent_at) OVER (PARTITION BY origin ORDER BY sent_at, message_id)
                              + INTERVAL 60 MINUTE AS after_pause
                FROM {_INCIDENTS}))
    GROUP BY origin, spell)"""

STREAM_DISRUPTION_SPELLS = f"""
WITH departures AS (
    SELECT flight_id, origin, {FLIGHT_DATE_EXPR} + to_minutes(crs_dep_time // 100 % 24 * 60 + crs_dep_time % 100) AS due_at
    FROM flight_schedule WHERE crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60)
SELECT s.origin, first_message_id, last_message_id, incidents, count(DISTINCT flight_id) AS scheduled_flights
FROM {_DISRUPTION_SESSIONS} s LEFT JOIN departures d ON d.origin = s.origin AND due_at >= starts_at AND due_at < ends_at
GROUP BY ALL
"""

# Expected bursts when no incident arrives more than a day late.
BURSTS_WITHOUT_LATE_DATA = f"""
SELECT * FROM {_DISRUPTION_SESSIONS}
WHERE ends_at - INTERVAL 1 MICROSECOND
      <= (SELECT date_trunc('millisecond', max(sent_at)) - INTERVAL 24 HOUR FROM {_INCIDENTS})
"""
