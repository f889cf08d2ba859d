"""Schemas for the flight tables and the source CSV files."""

# A flight is late when it arrives more than this many minutes after its scheduled time.
LATE_THRESHOLD_MINUTES = 15

# Maps source CSV header fields to column names, in file order.
CSV_COLUMNS = {
    "Year": "flight_year",
    "Month": "flight_month",
    "DayofMonth": "day_of_month",
    "CRSDepTime": "crs_dep_time",
    "UniqueCarrier": "unique_carrier",
    "FlightNum": "flight_num",
    "TailNum": "tail_num",
    "Origin": "origin",
    "Dest": "dest",
    "Distance": "distance",
    "DepDelay": "dep_delay",
    "ArrDelay": "arr_delay",
    "Cancelled": "cancelled",
}
CSV_HEADER = ",".join(CSV_COLUMNS)

RECORD_FIELDS = tuple(CSV_COLUMNS.values())
MEASURES = ("distance", "dep_delay", "arr_delay")
FLOAT_FIELDS = ("crs_dep_time", *MEASURES)
INTEGER_FIELDS = (
    "flight_year",
    "flight_month",
    "day_of_month",
    "flight_num",
    "cancelled",
)

# Measures are stored as raw strings so that no data is lost before cleaning.
_RECORD_SCHEMA = """flight_year int, flight_month int, day_of_month int, crs_dep_time int,
    unique_carrier string, flight_num int, tail_num string, origin string, dest string,
    distance string, dep_delay string, arr_delay string, cancelled int"""

_LABELLED_SCHEMA = """flight_id bigint, flight_month int, day_of_month int, distance float,
    crs_dep_time float, carrier_code string, origin string, arr_delay float, label double"""

# Timestamps are UTC and read as timestamp_ntz, so results do not depend on the session time zone.
TABLES = {
    "flights": f"flight_id bigint, {_RECORD_SCHEMA}",
    "carriers": "code string, description string",
    "flight_lines": "line_id bigint, file_name string, line_no bigint, line string",
    "flight_schedule": """flight_id bigint, published_at timestamp_ntz, flight_year int,
        flight_month int, day_of_month int, crs_dep_time int, unique_carrier string,
        flight_num int, origin string, dest string, distance string""",
    "flight_feed": f"""message_id bigint, flight_id bigint, sent_at timestamp_ntz,
        withdrawn boolean, {_RECORD_SCHEMA}""",
    "labelled_flights": _LABELLED_SCHEMA,
    "holdout_flights": _LABELLED_SCHEMA,
    "model_weights": "model_version bigint, feature string, category string, weight double",
}
