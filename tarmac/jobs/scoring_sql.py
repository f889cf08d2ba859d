"""DuckDB SQL equivalents of the scoring jobs."""

from tarmac.jobs.common_sql import SCORED_HOLDOUT, SCORED_SCHEDULE

SCORE_HOLDOUT = f"""
SELECT flight_id, label, margin, probability, CAST(margin > 0 AS DOUBLE) AS prediction FROM {SCORED_HOLDOUT}
"""

SCORE_SCHEDULE = f"""
SELECT flight_id, model_version, probability, CAST(margin > 0 AS DOUBLE) AS prediction FROM {SCORED_SCHEDULE}
"""

RISKIEST_DEPARTURES = f"""
SELECT origin, flight_date,
       CAST(row_number() OVER (PARTITION BY origin, flight_date ORDER BY margin DESC, flight_id) AS INT) AS place,
       flight_id, probability
FROM {SCORED_SCHEDULE} WHERE origin IS NOT NULL AND flight_date IS NOT NULL
QUALIFY place <= 3
"""
