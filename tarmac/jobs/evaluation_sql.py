"""DuckDB SQL equivalents of the evaluation jobs."""

from tarmac.jobs.common_sql import (
    CLEAN_SUBQUERY,
    SCORED_HOLDOUT,
    auroc,
    count_where,
    scored,
)

_ALL_VERSIONS = "(SELECT DISTINCT model_version FROM model_weights)"
_NUMBERED_HOLDOUT = "(SELECT *, row_number() OVER () AS row_no FROM holdout_flights)"

GATE_MODEL_VERSIONS = f"""
SELECT model_version, coalesce(late_rows, 0) AS late_rows, coalesce(other_rows, 0) AS other_rows, auroc,
       CASE WHEN auroc >= 0.5 THEN 'passed' ELSE 'failed' END AS status
FROM {_ALL_VERSIONS} LEFT JOIN {auroc(scored("holdout_flights", _ALL_VERSIONS), "model_version")} USING (model_version)
"""

COMPARE_MODEL_VERSIONS = f"""
SELECT * FROM {_ALL_VERSIONS} LEFT JOIN (
    SELECT model_version,
           avg(CASE WHEN abs(error) > 500 THEN greatest(error, 0) ELSE ln(1 + exp(error)) END) AS log_loss,
           avg(pow(probability - label, 2)) AS brier, avg(CAST((margin > 0) = (label = 1) AS INT)) AS accuracy,
           CAST(sum(CAST((margin > 0) <> (earlier_margin > 0) AS INT)) AS BIGINT) AS flipped_rows
    FROM (SELECT *, CASE WHEN label = 1 THEN -margin ELSE margin END AS error,
                 lag(margin) OVER (PARTITION BY row_no ORDER BY model_version) AS earlier_margin
          FROM {scored(_NUMBERED_HOLDOUT, _ALL_VERSIONS)})
    GROUP BY model_version) USING (model_version)
"""

_SEGMENTS = f"""(
    SELECT unnest(['carrier_code', 'origin']) AS feature, unnest([carrier_code, origin]) AS category, margin, label
    FROM {SCORED_HOLDOUT})"""

AUROC_BY_SEGMENT = f"""
SELECT feature, category, late_rows + other_rows AS test_rows, late_rows, auroc
FROM {auroc(_SEGMENTS, "feature, category")}
"""

_SCORE_NAMES = "unnest(['flight_month', 'day_of_month', 'distance', 'crs_dep_time', 'dep_delay']) AS score_name"
_SINGLE_SCORES = f"""(
    SELECT * FROM (
        SELECT {_SCORE_NAMES}, arr_delay,
               unnest([CAST(flight_month AS DOUBLE), day_of_month, distance, crs_dep_time, dep_delay]) AS score
        FROM {CLEAN_SUBQUERY})
    WHERE score IS NOT NULL)"""

SINGLE_FEATURE_BASELINES = f"""
SELECT score_name, coalesce(late_rows + other_rows, 0) AS scored_rows, coalesce(late_rows, 0) AS late_rows, auroc
FROM (SELECT {_SCORE_NAMES})
LEFT JOIN {auroc(_SINGLE_SCORES, "score_name", "score", "arr_delay > 15")} USING (score_name)
"""

_HISTORY_SCORES = f"""(
    WITH dated AS (
        SELECT unnest(['carrier_code', 'origin']) AS feature, unnest([carrier_code, origin]) AS category,
               flight_date, arr_delay > 15 AS is_late
        FROM {CLEAN_SUBQUERY} WHERE flight_date IS NOT NULL),
    spans AS (SELECT *, unnest([1, 7, 28, 365]) AS history_days FROM dated)
    SELECT feature, history_days, is_late, avg(CAST(is_late AS INT)) OVER earlier AS score
    FROM spans
    WINDOW earlier AS (PARTITION BY feature, category, history_days ORDER BY flight_date - DATE '2000-01-01'
                       RANGE BETWEEN history_days PRECEDING AND 1 PRECEDING)
    QUALIFY score IS NOT NULL)"""

RECENT_HISTORY_BASELINES = f"""
SELECT feature, history_days, late_rows + other_rows AS scored_rows, late_rows, auroc
FROM {auroc(_HISTORY_SCORES, "feature, history_days", "score", "is_late")}
"""

AUROC_CONFIDENCE_INTERVAL = f"""
WITH placed AS (
    SELECT label = 1 AS late,
           (count(*) FILTER (label <> 1) OVER below + count(*) FILTER (label <> 1) OVER tied / 2)
               / count(*) FILTER (label <> 1) OVER () AS among_others,
           (count(*) FILTER (label = 1) OVER below + count(*) FILTER (label = 1) OVER tied / 2)
               / count(*) FILTER (label = 1) OVER () AS among_late
    FROM {SCORED_HOLDOUT}
    WINDOW below AS (ORDER BY margin RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP),
           tied AS (PARTITION BY margin)),
summary AS (
    SELECT avg(among_others) FILTER (late) AS area,
           1.959963984540054 * sqrt(var_samp(among_others) FILTER (late) / {count_where("late")}
                                    + var_samp(among_late) FILTER (NOT late) / {count_where("NOT late")}) AS reach
    FROM placed WHERE isfinite(among_others) AND isfinite(among_late))
SELECT (SELECT max(model_version) FROM model_weights) AS model_version,
       CASE WHEN reach IS NOT NULL THEN area END AS auroc,
       CASE WHEN reach IS NOT NULL THEN greatest(area - reach, 0) END AS ci_low,
       CASE WHEN reach IS NOT NULL THEN least(area + reach, 1) END AS ci_high
FROM summary
"""

ROC_CURVE = f"""
SELECT row_number() OVER falling AS point_no, margin,
       CAST(sum(late) OVER falling AS BIGINT) AS true_positives,
       CAST(sum(other) OVER falling AS BIGINT) AS false_positives,
       true_positives / nullif(sum(late) OVER (), 0) AS tpr, false_positives / nullif(sum(other) OVER (), 0) AS fpr,
       true_positives / (true_positives + false_positives) AS precision_rate
FROM (SELECT margin, {count_where("label = 1")} AS late, {count_where("label <> 1")} AS other
      FROM {SCORED_HOLDOUT} GROUP BY margin)
WINDOW falling AS (ORDER BY margin DESC)
"""

DECISION_THRESHOLD_SWEEP = f"""
SELECT threshold_pct, {count_where("flagged AND label = 1")} AS tp, {count_where("flagged AND label <> 1")} AS fp,
       {count_where("NOT flagged AND label = 1")} AS fn, {count_where("NOT flagged AND label <> 1")} AS tn,
       tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall_rate,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (SELECT CAST(pct AS INT) AS threshold_pct, label, probability > pct / 100 AS flagged
      FROM range(5, 100, 5) cut_offs(pct) LEFT JOIN {SCORED_HOLDOUT} ON true)
GROUP BY threshold_pct
"""

CALIBRATION_REPORT = f"""
SELECT decile, count(*) AS test_rows, {count_where("label = 1")} AS late_rows, avg(probability) AS mean_probability,
       late_rows / test_rows AS late_rate, late_rate / nullif(any_value(overall_rate), 0) AS lift
FROM (SELECT *, avg(label) OVER () AS overall_rate,
             row_number() OVER (ORDER BY margin DESC, flight_id) - 1 AS place,
             CAST(10 * place // count(*) OVER () + 1 AS INT) AS decile
      FROM {SCORED_HOLDOUT})
GROUP BY decile
"""
