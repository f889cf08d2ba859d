"""DuckDB reference queries for the feed streams' output after all input is processed."""

from tarmac.jobs.common_sql import (
    LATEST_MESSAGES,
    RECORD_FIELDS,
    count_where,
    mean,
    percent,
    typed_flights_sql,
)

STREAM_CURRENT_FLIGHTS = f"SELECT flight_id, message_id, {RECORD_FIELDS} FROM {LATEST_MESSAGES} WHERE NOT withdrawn"

STREAM_CARRIER_SCORECARD = f"""
SELECT description AS carrier_name, count(*) AS total_flights, {mean("arr_delay")} AS avg_arr_delay,
       {percent("cancelled = 1")} AS cancel_rate
FROM {typed_flights_sql(LATEST_MESSAGES)} JOIN carriers ON unique_carrier = code
WHERE NOT withdrawn GROUP BY description
"""

STREAM_AIRPORT_HOURLY_DELAYS = f"""
SELECT origin, CAST(sent_at AS DATE) AS sent_date, CAST(hour(sent_at) AS INT) AS sent_hour,
       count(*) AS message_count, {count_where("cancelled = 1")} AS cancelled_messages,
       {mean("dep_delay")} AS avg_dep_delay
FROM {typed_flights_sql("(SELECT DISTINCT * FROM flight_feed)")}
WHERE sent_at IS NOT NULL AND origin IS NOT NULL AND withdrawn IS NOT TRUE
GROUP BY origin, sent_date, sent_hour
"""
