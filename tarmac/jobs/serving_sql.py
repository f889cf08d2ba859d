"""DuckDB SQL equivalent of the model release and serving job."""

from tarmac.jobs.common_sql import SCHEDULED, scored
from tarmac.jobs.evaluation_sql import GATE_MODEL_VERSIONS

SERVE_RELEASED_MODEL = f"""
WITH releases AS (
    SELECT model_version, auroc, status,
           max(model_version) FILTER (status = 'passed') OVER (ORDER BY model_version) AS served_version
    FROM ({GATE_MODEL_VERSIONS})),
predictions AS (
    SELECT model_version AS served_version, count(*) AS flights, sum(probability) AS late
    FROM {scored(SCHEDULED, "(SELECT DISTINCT model_version FROM model_weights)")} GROUP BY model_version)
SELECT releases.*, coalesce(flights, 0) AS scored_flights, coalesce(late, 0) AS expected_late
FROM releases LEFT JOIN predictions USING (served_version)
"""
