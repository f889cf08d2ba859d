"""DuckDB SQL equivalents of the reporting jobs."""

from tarmac.jobs.common_sql import (
    CLEAN_SUBQUERY,
    count_where,
    mean,
    percent,
    ratio,
    typed_flights_sql,
)

_IS_LATE = "arr_delay > 15"

DAILY_DELAY_REPORT = f"""
SELECT flight_date, {mean("dep_delay")} AS avg_dep_delay, {mean("arr_delay")} AS avg_arr_delay,
       count(*) AS total_flights, row_number() OVER (ORDER BY flight_date NULLS FIRST) AS row_no
FROM {CLEAN_SUBQUERY} GROUP BY flight_date
"""

CARRIER_SCORECARD = f"""
SELECT carrier_name, {mean("arr_delay")} AS avg_arr_delay, count(*) AS total_flights,
       {percent("cancelled = 1")} AS cancel_rate,
       row_number() OVER (ORDER BY count(*) DESC, carrier_name NULLS FIRST) AS row_no
FROM {CLEAN_SUBQUERY} GROUP BY carrier_name
"""

AIRPORT_TRAFFIC_REPORT = f"""
SELECT origin, count(*) AS total_departures, {mean("dep_delay")} AS avg_dep_delay,
       row_number() OVER (ORDER BY count(*) DESC, origin) AS row_no
FROM {CLEAN_SUBQUERY} GROUP BY origin
"""

DASHBOARD_SUBTOTALS = f"""
SELECT ['yco', 'yc', 'yo', 'y', 'co', 'c', 'o', 'all'][1 + grouping(flight_year, carrier_name, origin)] AS grouped_by,
       flight_year, carrier_name, origin, count(*) AS total_flights, {count_where(_IS_LATE)} AS late_flights,
       {mean("dep_delay")} AS avg_dep_delay, {mean("arr_delay")} AS avg_arr_delay
FROM {CLEAN_SUBQUERY} GROUP BY CUBE (flight_year, carrier_name, origin) HAVING count(*) > 0
"""

CANCELLATION_RATE_ALL_FLIGHTS = f"""
SELECT description AS carrier_name, count(*) AS total_flights, {count_where("cancelled = 1")} AS cancelled_flights,
       {percent("cancelled = 1")} AS cancel_rate, {mean("arr_delay")} AS avg_arr_delay
FROM {typed_flights_sql()} LEFT JOIN carriers ON unique_carrier = code GROUP BY description
"""

LATE_RATE_BY_DEPARTURE_HOUR = f"""
SELECT CAST(isodow(flight_date) AS INT) AS week_day,
       CASE WHEN crs_dep_time = 2400 THEN 0
            WHEN crs_dep_time BETWEEN 0 AND 2400 AND CAST(crs_dep_time AS INT) % 100 < 60
            THEN CAST(crs_dep_time AS INT) // 100 END AS dep_hour,
       count(*) AS total_flights, {count_where(_IS_LATE)} AS late_flights, {percent(_IS_LATE)} AS late_pct,
       {mean("arr_delay")} AS avg_arr_delay
FROM {CLEAN_SUBQUERY} GROUP BY week_day, dep_hour
"""

CARRIER_MONTHLY_TREND = f"""
WITH months AS (
    SELECT carrier_code, CAST(date_trunc('month', flight_date) AS DATE) AS month_start, count(*) AS total_flights,
           {mean("arr_delay")} AS avg_arr_delay, {percent(_IS_LATE)} AS late_pct
    FROM {CLEAN_SUBQUERY} WHERE flight_date IS NOT NULL GROUP BY carrier_code, month_start)
SELECT this.*, earlier.late_pct AS late_pct_year_before
FROM months this
LEFT JOIN months earlier
       ON earlier.carrier_code = this.carrier_code AND earlier.month_start = this.month_start - INTERVAL 1 YEAR
"""

ROUTE_DELAY_REPORT = f"""
SELECT origin, dest, count(*) AS total_flights, count(DISTINCT carrier_code) AS carrier_count,
       {mean("arr_delay")} AS avg_arr_delay, {ratio("median(CAST(arr_delay AS DOUBLE))", "1")} AS median_arr_delay,
       {percent(_IS_LATE)} AS late_pct
FROM {CLEAN_SUBQUERY} GROUP BY origin, dest
"""

ROLLING_AIRPORT_DELAY = f"""
WITH dated AS (SELECT * FROM {CLEAN_SUBQUERY} WHERE flight_date IS NOT NULL),
days AS (
    SELECT origin, flight_date, count(*) AS departures, {mean("dep_delay")} AS avg_dep_delay
    FROM dated GROUP BY origin, flight_date)
SELECT days.*, count(*) AS departures_7d, {mean("dated.dep_delay")} AS avg_dep_delay_7d
FROM days JOIN dated
  ON dated.origin = days.origin AND dated.flight_date BETWEEN days.flight_date - 6 AND days.flight_date
GROUP BY ALL
"""

WORST_AIRPORTS_BY_YEAR = f"""
SELECT flight_year,
       CAST(row_number() OVER (PARTITION BY flight_year
                               ORDER BY late_flights / total_flights DESC, total_flights DESC, origin) AS INT) AS place,
       origin, total_flights, late_flights, late_pct
FROM (SELECT flight_year, origin, count(*) AS total_flights, {count_where(_IS_LATE)} AS late_flights,
             {percent(_IS_LATE)} AS late_pct
      FROM {CLEAN_SUBQUERY} WHERE flight_year IS NOT NULL GROUP BY flight_year, origin HAVING count(*) >= 30)
QUALIFY place <= 10
"""

LABEL_THRESHOLD_SWEEP = f"""
SELECT carrier_code, threshold_minutes, count(*) AS total_flights,
       {count_where("arr_delay > threshold_minutes")} AS late_flights,
       {percent("arr_delay > threshold_minutes")} AS late_pct
FROM (SELECT *, unnest([0, 15, 30, 60, 120, 180]) AS threshold_minutes FROM {CLEAN_SUBQUERY})
GROUP BY carrier_code, threshold_minutes
"""

LEGS_FROM_HUBS = """
WITH RECURSIVE flown AS (
    SELECT unique_carrier, origin, dest FROM flights
    WHERE cancelled IS DISTINCT FROM 1 AND unique_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL),
routes AS MATERIALIZED (SELECT DISTINCT * FROM flown),
hubs AS (
    SELECT unique_carrier, origin AS hub FROM flown GROUP BY unique_carrier, origin
    QUALIFY row_number() OVER (PARTITION BY unique_carrier ORDER BY count(*) DESC, origin) = 1),
within_reach AS (
    SELECT unique_carrier, 0 AS legs, [hub] AS airports FROM hubs
    UNION ALL
    SELECT unique_carrier, legs + 1, airports || list(DISTINCT dest)
    FROM within_reach JOIN routes USING (unique_carrier)
    WHERE list_contains(airports, origin) AND NOT list_contains(airports, dest)
    GROUP BY unique_carrier, legs, airports),
fewest AS (
    SELECT unique_carrier, airport, min(legs) AS legs
    FROM (SELECT unique_carrier, legs, unnest(airports) AS airport FROM within_reach) GROUP BY unique_carrier, airport)
SELECT unique_carrier, hub, airport, legs,
       (SELECT min(origin) FROM routes r JOIN fewest p ON p.unique_carrier = r.unique_carrier AND p.airport = r.origin
        WHERE r.unique_carrier = f.unique_carrier AND r.dest = f.airport AND p.legs = f.legs - 1) AS via
FROM fewest f JOIN hubs USING (unique_carrier)
"""
