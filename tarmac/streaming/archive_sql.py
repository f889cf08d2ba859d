"""DuckDB SQL for the expected output of the training set and daily report streams after all input is processed."""

from tarmac.jobs.common_sql import bucket
from tarmac.jobs.deliveries_sql import TYPED_LINES
from tarmac.jobs.reports_sql import DAILY_DELAY_REPORT

STREAM_PREPARE_TRAINING_SET = f"""
SELECT * FROM (
    SELECT line_id, flight_month, day_of_month, distance, crs_dep_time, code AS carrier_code, origin, arr_delay,
           CAST(arr_delay > 15 AS DOUBLE) AS label
    FROM {TYPED_LINES} JOIN carriers ON unique_carrier = code
    WHERE {bucket("sample", "line_id")} < 1000)
WHERE COLUMNS(*) IS NOT NULL
"""

STREAM_DAILY_REPORT = f"SELECT * EXCLUDE (row_no) FROM ({DAILY_DELAY_REPORT})"
