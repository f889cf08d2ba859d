"""DuckDB SQL equivalents of the feature jobs."""

from tarmac.jobs.common_sql import FRESH_MESSAGES, SCHEDULED, bucket, count_where

_CATEGORIES = """(
    SELECT 'carrier_code' AS feature, carrier_code AS category, * FROM labelled_flights
    UNION ALL SELECT 'origin', origin, * FROM labelled_flights)"""

_VOCABULARY = f"""(
    SELECT feature, CAST(row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1 AS INT)
               AS category_index,
           category, count(*) AS training_rows
    FROM {_CATEGORIES} GROUP BY feature, category)"""

_CARRIER_COUNT = (
    "(SELECT CAST(count(DISTINCT carrier_code) AS INT) FROM labelled_flights)"
)
_ORIGIN_COUNT = "(SELECT CAST(count(DISTINCT origin) AS INT) FROM labelled_flights)"

_ENCODED = f"""(
    SELECT s.*, coalesce(c.category_index, {_CARRIER_COUNT}) AS carrier_slot, {_CARRIER_COUNT} + 1 AS carrier_width,
           coalesce(o.category_index, {_ORIGIN_COUNT}) AS origin_slot, {_ORIGIN_COUNT} + 1 AS origin_width
    FROM {SCHEDULED} s
    LEFT JOIN {_VOCABULARY} c ON c.feature = 'carrier_code' AND c.category = s.carrier_code
    LEFT JOIN {_VOCABULARY} o ON o.feature = 'origin' AND o.category = s.origin)"""

INDEX_CATEGORIES = f"""
SELECT * FROM {_VOCABULARY}
UNION ALL SELECT 'carrier_code', {_CARRIER_COUNT}, NULL, 0
UNION ALL SELECT 'origin', {_ORIGIN_COUNT}, NULL, 0
"""

ONE_HOT_ENCODE = f"SELECT flight_id, carrier_slot, carrier_width, origin_slot, origin_width FROM {_ENCODED}"

ASSEMBLE_FEATURE_VECTORS = f"""
SELECT * FROM (
    SELECT flight_id, unnest([0, 1, 2, 3, 4 + carrier_slot, 4 + carrier_width + origin_slot]) AS slot,
           unnest([CAST(flight_month AS DOUBLE), day_of_month, distance, crs_dep_time, 1, 1]) AS slot_value,
           4 + carrier_width + origin_width AS width
    FROM {_ENCODED}
    WHERE COLUMNS(['flight_month', 'day_of_month', 'distance', 'crs_dep_time']) IS NOT NULL)
WHERE slot_value <> 0
"""

SPLIT_BALANCE_REPORT = f"""
SELECT feature, category, {count_where("trains")} AS train_rows, {count_where("NOT trains")} AS test_rows,
       {count_where("trains AND label = 1")} AS train_late, {count_where("NOT trains AND label = 1")} AS test_late,
       train_rows = 0 AS unseen
FROM (SELECT *, {bucket("split", "flight_id")} < 8000 AS trains FROM {_CATEGORIES})
GROUP BY feature, category
"""


def _feature_bins_sql(relation: str, is_upcoming: bool) -> str:
    def bin_sql(column: str, bin_width: int) -> str:
        value_expr = f"CAST({column} AS DOUBLE)"
        return f"CASE WHEN NOT isnan({value_expr}) THEN CAST(CAST(floor({value_expr} / {bin_width}) AS BIGINT) AS VARCHAR) END"

    return f"""
    SELECT {is_upcoming} AS upcoming,
           unnest(['flight_month', 'day_of_month', 'distance', 'crs_dep_time', 'carrier_code', 'origin']) AS feature,
           unnest([{bin_sql("flight_month", 1)}, {bin_sql("day_of_month", 1)}, {bin_sql("distance", 250)},
                   {bin_sql("crs_dep_time", 100)}, carrier_code, origin]) AS bin
    FROM {relation}"""


FEATURE_DRIFT_REPORT = f"""
WITH counts AS (
    SELECT feature, {count_where("NOT upcoming")} AS trained, {count_where("upcoming")} AS scheduled
    FROM ({_feature_bins_sql("labelled_flights", False)} UNION ALL {_feature_bins_sql(SCHEDULED, True)})
    GROUP BY feature, bin),
shares AS (
    SELECT *, (trained + 0.5e0) / sum(trained + 0.5e0) OVER (PARTITION BY feature) AS p,
           (scheduled + 0.5e0) / sum(scheduled + 0.5e0) OVER (PARTITION BY feature) AS q
    FROM counts)
SELECT feature, count(*) AS bins, sum((q - p) * ln(q / p)) AS psi,
       CAST(coalesce(sum(scheduled) FILTER (trained = 0), 0) AS BIGINT) AS unseen_flights
FROM shares GROUP BY feature
"""

BUILD_POINT_IN_TIME_FEATURES = f"""
SELECT s.flight_id, last(message_id ORDER BY sent_at, message_id) AS last_message_id,
       last(dep_delay ORDER BY sent_at, message_id) AS last_dep_delay,
       min(epoch_us(published_at) - epoch_us(sent_at)) // 1000000 AS age_seconds,
       {count_where("sent_at >= published_at - INTERVAL 24 HOUR")} AS reports_24h,
       avg(CAST(dep_delay AS DOUBLE)) FILTER (sent_at >= published_at - INTERVAL 24 HOUR) AS avg_dep_delay_24h
FROM (SELECT DISTINCT * FROM flight_schedule) s
LEFT JOIN {FRESH_MESSAGES} m ON m.origin = s.origin AND sent_at < published_at AND dep_delay IS NOT NULL
GROUP BY s.flight_id
"""
