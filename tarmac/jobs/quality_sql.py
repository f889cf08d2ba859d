"""DuckDB SQL equivalents of the data quality checks for the flight archive and the carrier lookup table."""

from tarmac.jobs.common_sql import CLEAN_SUBQUERY, bucket, count_where, number, ratio
from tarmac.schemas import INTEGER_FIELDS, MEASURES, RECORD_FIELDS


def _column_profile_sql(name: str) -> str:
    value_expr, unparseable_count = "NULL", "0"
    if name in MEASURES:
        value_expr = number(name)
        unparseable_count = count_where(f"{name} IS NOT NULL AND {value_expr} IS NULL")
    elif name in (*INTEGER_FIELDS, "crs_dep_time"):
        value_expr = name
    return f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_values,
           count(DISTINCT {name}) AS distinct_values, CAST({unparseable_count} AS BIGINT) AS unreadable_values,
           min(CAST({value_expr} AS DOUBLE)) AS min_value, max(CAST({value_expr} AS DOUBLE)) AS max_value
    FROM flights"""


def _fingerprint_sql(table: str, columns: tuple[str, ...]) -> str:
    string_exprs = [f"CAST({name} AS VARCHAR)" for name in columns]
    row_expr = " || ".join(
        f"coalesce(strlen({expr}) || ':' || {expr}, 'N')" for expr in string_exprs
    )
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           CAST(coalesce(sum(CAST('0x' || substr(md5({row_expr}), 1, 15) AS BIGINT)), 0) AS VARCHAR) AS digest
    FROM {table}"""


AUDIT_CARRIER_LOOKUP = """
SELECT unique_carrier, flight_rows, lookup_rows, flight_rows * lookup_rows AS joined_rows,
       CASE lookup_rows WHEN 0 THEN 'unlisted' WHEN 1 THEN 'ok' ELSE 'repeated' END AS status,
       EXISTS (SELECT 1 FROM carriers own JOIN carriers other USING (description)
               WHERE own.code = unique_carrier AND other.code <> own.code) AS shares_name
FROM (SELECT unique_carrier, count(*) AS flight_rows,
             (SELECT count(*) FROM carriers WHERE code = unique_carrier) AS lookup_rows
      FROM flights GROUP BY unique_carrier)
"""

PROFILE_FLIGHT_COLUMNS = " UNION ALL ".join(map(_column_profile_sql, RECORD_FIELDS))

FIND_REPEATED_FLIGHTS = """
SELECT min(flight_id) AS first_flight_id, max(flight_id) AS last_flight_id, count(*) AS records,
       count(DISTINCT (tail_num, dest, distance, dep_delay, arr_delay, cancelled)) AS variants
FROM flights
WHERE COLUMNS(['flight_year', 'flight_month', 'day_of_month', 'crs_dep_time', 'unique_carrier',
               'flight_num', 'origin']) IS NOT NULL
GROUP BY flight_year, flight_month, day_of_month, crs_dep_time, unique_carrier, flight_num, origin
HAVING count(*) > 1
"""

MEASURE_SPLIT_LEAKAGE = f"""
WITH split AS (SELECT *, {bucket("split", "flight_id")} < 8000 AS trains FROM {CLEAN_SUBQUERY})
SELECT carrier_code, {count_where("NOT trains")} AS test_rows, {count_where("NOT trains AND seen")} AS leaked_rows,
       {ratio("(100 * leaked_rows)", "test_rows")} AS leaked_pct
FROM (SELECT *, EXISTS (
          SELECT 1 FROM split twin
          WHERE twin.trains AND twin.flight_year = own.flight_year AND twin.flight_month = own.flight_month
            AND twin.day_of_month = own.day_of_month AND twin.crs_dep_time = own.crs_dep_time
            AND twin.carrier_code = own.carrier_code AND twin.flight_num = own.flight_num
            AND twin.origin = own.origin) AS seen
      FROM split own)
GROUP BY carrier_code
"""

FINGERPRINT_INPUTS = f"""
{_fingerprint_sql("flights", ("flight_id", *RECORD_FIELDS))}
UNION ALL
{_fingerprint_sql("carriers", ("code", "description"))}
"""
