"""DuckDB SQL equivalent of the file ingestion ledger."""

from tarmac.jobs.common_sql import count_where, integer, number
from tarmac.schemas import CSV_HEADER

INGEST_DELIVERIES = f"""
WITH contents AS (
    SELECT file_name, list(line ORDER BY line) AS lines, bool_or(line_no = 1 AND line = '{CSV_HEADER}') AS headed
    FROM flight_lines GROUP BY file_name),
statuses AS (
    SELECT file_name,
           CASE WHEN NOT headed THEN 'rejected'
                WHEN file_name > min(file_name) OVER (PARTITION BY headed, lines) THEN 'resent'
                ELSE 'loaded' END AS status
    FROM contents),
split AS (
    SELECT file_name, len(string_split(line, '"')) % 2 = 1 AS paired,
           list_transform(regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1),
                          lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\\1'), '')) AS f
    FROM flight_lines JOIN statuses USING (file_name)
    WHERE status = 'loaded' AND trim(line, ' ') <> '' AND line <> '{CSV_HEADER}'),
records AS (
    SELECT file_name, NOT paired OR len(f) <> 13 AS malformed, {number("f[12]")} AS arr_delay,
           CASE WHEN malformed OR arr_delay IS NULL OR f[8] IS NULL
                     OR {integer("f[2]")} IS NULL OR {integer("f[3]")} IS NULL
                     OR {number("f[4]")} IS NULL OR {number("f[10]")} IS NULL THEN 0
                ELSE coalesce(listings, 0) END AS copies
    FROM split LEFT JOIN (SELECT code, count(*) AS listings FROM carriers GROUP BY code) ON code = f[5])
SELECT file_name, status, {count_where("malformed")} AS malformed_lines,
       {count_where("NOT malformed AND copies = 0")} AS incomplete_lines,
       CAST(coalesce(sum(copies), 0) AS BIGINT) AS stored_rows,
       CAST(coalesce(sum(copies) FILTER (arr_delay > 15), 0) AS BIGINT) AS late_rows
FROM statuses LEFT JOIN records USING (file_name) GROUP BY file_name, status
"""
