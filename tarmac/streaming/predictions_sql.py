"""DuckDB reference queries for the prediction streams' output after all input is processed."""

from tarmac.jobs.common_sql import (
    LATEST_MESSAGES,
    SCORED_SCHEDULE,
    auroc,
    count_where,
    typed_flights_sql,
)

STREAM_SCORE_SCHEDULE = f"""
SELECT origin, flight_date, count(*) AS scored_flights, sum(probability) AS expected_late,
       {count_where("margin > 0")} AS flagged_flights
FROM {SCORED_SCHEDULE} GROUP BY origin, flight_date
"""

_MATCHED = f"""(
    SELECT s.flight_year, s.flight_month, s.margin, m.arr_delay
    FROM {SCORED_SCHEDULE} s JOIN {typed_flights_sql(LATEST_MESSAGES)} m USING (flight_id)
    WHERE NOT m.withdrawn AND m.arr_delay IS NOT NULL)"""

STREAM_MODEL_MONITOR = f"""
SELECT flight_year, flight_month, late_rows + other_rows AS matched_flights, late_rows AS late_flights, auroc
FROM {auroc(_MATCHED, "flight_year, flight_month", late="arr_delay > 15")}
"""
