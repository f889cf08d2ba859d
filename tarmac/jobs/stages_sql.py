"""DuckDB SQL equivalents of the pipeline stages that do not train a model."""

from tarmac.jobs.common_sql import CLEAN_SUBQUERY, bucket
from tarmac.jobs.evaluation_sql import GATE_MODEL_VERSIONS

PREPARE_TRAINING_SET = f"""
SELECT flight_id, flight_month, day_of_month, distance, crs_dep_time, carrier_code, origin, arr_delay,
       CAST(arr_delay > 15 AS DOUBLE) AS label
FROM {CLEAN_SUBQUERY} WHERE {bucket("sample", "flight_id")} < 1000
"""

EVALUATE_STORED_MODEL = f"""
SELECT model_version, late_rows + other_rows AS test_rows, auroc, status
FROM ({GATE_MODEL_VERSIONS}) ORDER BY model_version DESC LIMIT 1
"""
