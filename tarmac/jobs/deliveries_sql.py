"""DuckDB SQL equivalents of the file delivery jobs."""

from tarmac.jobs.common_sql import DECIMAL_PATTERN, count_where, integer, number
from tarmac.schemas import CSV_HEADER, FLOAT_FIELDS, INTEGER_FIELDS, RECORD_FIELDS

_QUOTED_FIELD_PATTERN = '"(?:[^"]|"")*"'


def _fields(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line} || ',', '({_QUOTED_FIELD_PATTERN}|[^,]*),', 1),
        lambda f: CASE WHEN regexp_full_match(f, '{_QUOTED_FIELD_PATTERN}') THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def _typed_field_sql(position: int, name: str) -> str:
    raw_expr = f"nullif(fields[{position}], '')"
    typed_expr = (
        number(raw_expr)
        if name in FLOAT_FIELDS
        else integer(raw_expr) if name in INTEGER_FIELDS else raw_expr
    )
    return f"{typed_expr} AS {name}"


TYPED_LINES = f"""(
    SELECT line_id, file_name, line,
           {", ".join(_typed_field_sql(position, name) for position, name in enumerate(RECORD_FIELDS, start=1))},
           len(fields) <> 13 AS malformed
    FROM (SELECT *, {_fields("line")} AS fields FROM flight_lines))"""

LOAD_FLIGHT_FILES = f"""
SELECT * EXCLUDE (line) FROM {TYPED_LINES} WHERE trim(line, ' ') <> '' AND NOT starts_with(line, 'Year,')
"""

AUDIT_FLIGHT_FILES = f"""
WITH kinds AS (
    SELECT *, string_split(line, '"') AS parts,
           CASE WHEN trim(line, ' ') = '' THEN 'blank'
                WHEN line = '{CSV_HEADER}' THEN 'header'
                WHEN len(parts) % 2 = 1
                     AND len(string_split(array_to_string(parts[1:-1:2], ''), ',')) = 13 THEN 'good'
                ELSE 'malformed' END AS kind
    FROM flight_lines)
SELECT file_name, bool_or(line_no = 1 AND kind = 'header') AS header_ok, count(*) AS total_lines,
       {count_where("kind = 'blank'")} AS blank_lines, {count_where("kind = 'header'")} AS header_lines,
       {count_where("kind = 'good'")} AS good_lines, {count_where("kind = 'malformed'")} AS malformed_lines
FROM kinds GROUP BY file_name
"""

INFER_FILE_SCHEMAS = f"""
WITH headers AS (
    SELECT file_name, arg_min(line, line_id) AS header FROM flight_lines WHERE line_no = 1 GROUP BY file_name),
header_fields AS (
    SELECT file_name, header, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS column_no
    FROM (SELECT *, {_fields("header")} AS fields FROM headers)),
field_values AS (
    SELECT h.*, nullif(l.fields[h.column_no], '') AS value, regexp_full_match(value, '[+-]?[0-9]+') AS whole
    FROM header_fields h
    LEFT JOIN (SELECT *, {_fields("line")} AS fields FROM flight_lines WHERE trim(line, ' ') <> '') l
           ON l.file_name = h.file_name AND l.line <> h.header)
SELECT file_name, CAST(column_no AS INT) AS column_no, column_name, count(value) AS filled_values,
       CASE WHEN filled_values = 0 THEN 'string'
            WHEN {count_where("whole AND TRY_CAST(value AS INT) IS NOT NULL")} = filled_values THEN 'int'
            WHEN {count_where("whole AND TRY_CAST(value AS BIGINT) IS NOT NULL")} = filled_values THEN 'bigint'
            WHEN {count_where(f"regexp_full_match(value, {DECIMAL_PATTERN}) OR value = 'NaN'")} = filled_values THEN 'double'
            ELSE 'string' END AS inferred_type
FROM field_values GROUP BY file_name, column_no, column_name
"""

FIND_RESENT_FILES = """
SELECT file_name, len(lines) AS line_count, min(file_name) OVER (PARTITION BY lines) AS same_as,
       same_as <> file_name AS is_resent
FROM (SELECT file_name, list(line ORDER BY line) AS lines FROM flight_lines GROUP BY file_name)
"""
