"""DuckDB reference queries for the cleaning jobs."""

from tarmac.jobs.common_sql import (
    CLEAN_SUBQUERY,
    count_where,
    percent,
    typed_flights_sql,
)

TYPE_FLIGHT_RECORDS = f"""
SELECT flight_id, flight_date, crs_dep_time, distance, dep_delay, arr_delay, cancelled FROM {typed_flights_sql()}
"""

ENRICH_WITH_CARRIERS = """
SELECT flight_id, unique_carrier, origin, code AS carrier_code, description AS carrier_name
FROM flights LEFT JOIN carriers ON unique_carrier = code
"""

CLEAN_FLIGHTS = f"""
SELECT flight_id, flight_date, flight_month, day_of_month, crs_dep_time, carrier_code, carrier_name,
       origin, distance, dep_delay, arr_delay, cancelled
FROM {CLEAN_SUBQUERY}
"""

QUARANTINE_INCOMPLETE_FLIGHTS = f"""
SELECT flight_id,
       concat_ws(',',
           CASE WHEN arr_delay IS NULL THEN 'arr_delay' END,
           CASE WHEN flight_month IS NULL THEN 'flight_month' END,
           CASE WHEN day_of_month IS NULL THEN 'day_of_month' END,
           CASE WHEN distance IS NULL THEN 'distance' END,
           CASE WHEN crs_dep_time IS NULL THEN 'crs_dep_time' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM carriers WHERE code = unique_carrier) THEN 'carrier' END,
           CASE WHEN origin IS NULL THEN 'origin' END) AS reasons,
       coalesce(cancelled = 1, false) AS was_cancelled
FROM {typed_flights_sql()}
WHERE flight_id NOT IN (SELECT flight_id FROM {CLEAN_SUBQUERY})
"""

CLEANING_LOSS_BY_MONTH = f"""
SELECT flight_year, flight_month, count(*) AS records, count(reasons) AS rejected_records,
       {percent("reasons IS NOT NULL")} AS rejected_pct, {count_where("unexpected")} AS unexpected_records,
       first(reasons ORDER BY alike DESC, reasons) FILTER (unexpected) AS main_reasons
FROM (SELECT *, count(*) OVER (PARTITION BY flight_year, flight_month, reasons, unexpected) AS alike
      FROM (SELECT *, NOT (reasons = 'arr_delay' AND was_cancelled) AS unexpected
            FROM flights LEFT JOIN ({QUARANTINE_INCOMPLETE_FLIGHTS}) USING (flight_id)))
GROUP BY flight_year, flight_month
"""
