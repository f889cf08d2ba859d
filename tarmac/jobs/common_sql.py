"""DuckDB SQL fragments shared by the jobs' reference queries.

The queries expect each input table to be registered as a view of the same name. They favour simplicity
over efficiency, so that they verify the jobs independently instead of mirroring their implementation.
"""

DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

RECORD_FIELDS = """flight_year, flight_month, day_of_month, crs_dep_time, unique_carrier, flight_num,
    tail_num, origin, dest, distance, dep_delay, arr_delay, cancelled"""

FLIGHT_DATE_EXPR = """CASE WHEN flight_year BETWEEN 1000 AND 9999
    THEN TRY(make_date(flight_year, flight_month, day_of_month)) END"""


def number(text: str) -> str:
    value = f"TRY_CAST(trim({text}) AS FLOAT)"
    return f"(CASE WHEN regexp_full_match({text}, {DECIMAL_PATTERN}) AND isfinite({value}) THEN {value} END)"


def integer(text: str) -> str:
    value = f"TRY_CAST(trunc(TRY_CAST(trim({text}) AS DOUBLE)) AS INT)"
    return f"(CASE WHEN regexp_full_match({text}, {DECIMAL_PATTERN}) THEN {value} END)"


def bucket(salt: str, key: str) -> str:
    return f"(CAST('0x' || substr(md5('{salt}:42:' || {key}), 1, 8) AS BIGINT) % 10000)"


def ratio(total: str, count: str) -> str:
    """Build a ratio rounded to two decimals, half away from zero. DuckDB's built-in rounding misses ties like 1.005."""
    return f"(sign({total}) * floor((200 * abs(CAST({total} AS DOUBLE)) + {count}) / nullif(2 * {count}, 0)) / 100)"


def mean(value: str) -> str:
    return ratio(f"sum(CAST({value} AS DOUBLE))", f"count({value})")


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def percent(condition: str) -> str:
    return ratio(f"(100 * {count_where(condition)})", "count(*)")


def typed_flights_sql(flights: str = "flights") -> str:
    return f"""(
        SELECT * REPLACE (CAST(crs_dep_time AS FLOAT) AS crs_dep_time, {number("distance")} AS distance,
                          {number("dep_delay")} AS dep_delay, {number("arr_delay")} AS arr_delay),
               {FLIGHT_DATE_EXPR} AS flight_date
        FROM {flights})"""


def clean_flights_sql(flights: str = "flights") -> str:
    return f"""(
        SELECT t.*, c.code AS carrier_code, c.description AS carrier_name
        FROM {typed_flights_sql(flights)} t JOIN carriers c ON t.unique_carrier = c.code
        WHERE flight_month IS NOT NULL AND day_of_month IS NOT NULL AND crs_dep_time IS NOT NULL
          AND origin IS NOT NULL AND distance IS NOT NULL AND arr_delay IS NOT NULL)"""


def scored(
    relation: str,
    versions: str = "(SELECT max(model_version) AS model_version FROM model_weights)",
) -> str:
    """Build a subquery adding `model_version`, `margin` and `probability` to rows with all numeric features."""

    def weight_sql(feature: str, category_filter: str = "TRUE") -> str:
        return f"""coalesce((SELECT w.weight FROM model_weights w WHERE w.model_version = v.model_version
                             AND w.feature = '{feature}' AND {category_filter}), 0)"""

    numeric_features = ("flight_month", "day_of_month", "distance", "crs_dep_time")
    terms = [
        weight_sql("intercept"),
        *[
            f"{weight_sql(name)} * CAST(r.{name} AS DOUBLE)"
            for name in numeric_features
        ],
        *[
            weight_sql(name, f"w.category = r.{name}")
            for name in ("carrier_code", "origin")
        ],
    ]
    return f"""(
        SELECT *, 1 / (1 + exp(-margin)) AS probability
        FROM (SELECT r.*, v.model_version, {" + ".join(terms)} AS margin
              FROM {relation} r, {versions} v
              WHERE {" AND ".join(f"NOT isnan(CAST(r.{name} AS DOUBLE))" for name in numeric_features)}))"""


def auroc(
    relation: str, group_by: str, score: str = "margin", late: str = "label = 1"
) -> str:
    """Build a subquery computing `late_rows`, `other_rows` and `auroc` per group with the rank-sum formula."""
    return f"""(
        SELECT {group_by}, {count_where("late")} AS late_rows, {count_where("NOT late")} AS other_rows,
               (sum(mid_rank) FILTER (late) - late_rows * (late_rows + 1) / 2)
                   / nullif(late_rows * other_rows, 0) AS auroc
        FROM (SELECT {group_by}, {late} AS late,
                     rank() OVER (PARTITION BY {group_by} ORDER BY {score})
                         + (count(*) OVER (PARTITION BY {group_by}, {score}) - 1) / 2 AS mid_rank
              FROM {relation})
        GROUP BY {group_by})"""


CLEAN_SUBQUERY = clean_flights_sql()

LATEST_MESSAGES = """(
    SELECT * REPLACE (coalesce(withdrawn, false) AS withdrawn) FROM flight_feed WHERE flight_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1)"""

FRESH_MESSAGES = f"""(
    SELECT * FROM {typed_flights_sql("(SELECT DISTINCT * FROM flight_feed)")}
    WHERE withdrawn IS NOT TRUE AND origin IS NOT NULL AND CAST(sent_at AS DATE) - flight_date IN (0, 1))"""

SCHEDULED = f"""(
    SELECT flight_id, flight_year, {FLIGHT_DATE_EXPR} AS flight_date, flight_month, day_of_month,
           {number("distance")} AS distance, crs_dep_time, unique_carrier AS carrier_code, origin
    FROM (SELECT DISTINCT * FROM flight_schedule))"""

SCORED_HOLDOUT = scored("holdout_flights")
SCORED_SCHEDULE = scored(SCHEDULED)
