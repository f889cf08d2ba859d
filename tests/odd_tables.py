"""Small flight tables covering the edge cases that real data could contain.

All data, including the corrupted text, is synthetic. It is deliberately skewed: about a third of
the rows share one origin, one carrier, one departure or one flight id.
"""

import math
import random
from datetime import datetime, timedelta

from tarmac.schemas import CSV_HEADER, RECORD_FIELDS

CARRIERS = [
    ("AA", "Alpha"),
    ("AB", "Alpha"),
    ("BB", 'Beta, "the" Airline'),
    ("GG", "Gamma I"),
    ("GG", "Gamma II"),
    ("HH", " padded "),
    ("HH", " padded "),
    ("NN", None),
    ("NA", ""),
    ("aa", "alpha"),
    ("LF", "two\nlines\\"),
    ("", "#unnamed"),
    ("UU", "Ünï 航空 \U0001f6eb"),
    ("ZY", 'Beta, "the" Airline'),
    (None, "Gamma I"),
    (None, None),
]
CODES = ["AA", "AB", "BB", "GG", "HH", "NN", "NA", "aa", "LF", "", "UU"]
ORIGINS = [
    "XXA",
    "XXB",
    "xxa",
    " XXA",
    "XXA ",
    "NA",
    "",
    "NaN",
    "__unknown",
    'X,"Y',
    "Ｘ",
    "\U0001d4b3",
    "L" * 400,
]
UNPARSEABLE_NUMBERS = [
    *[None, "NA", "NaN", "", " ", "12 min", "1,204", "−5", "٣", "+", "."],
    # A plain cast would accept these.
    *["Infinity", "-inf", "5d", "0x1p3", "\t5", "5\n", "1e99"],
]
PARSEABLE_NUMBERS = [
    "+12",
    " 7 ",
    "0630",
    "15",
    "15.0",
    "15.5",
    "1e2",
    "-0",
    ".5",
    "16.",
    "-1440",
    "2.5E1",
]

_START = datetime(2025, 3, 30, 0, 0)


def build(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    flights = _generate_flights(rng)
    schedule = _generate_schedule(rng)
    return {
        "flights": flights,
        "carriers": [{"code": code, "description": name} for code, name in CARRIERS],
        "flight_lines": _lines(rng),
        "flight_schedule": schedule,
        "flight_feed": _generate_feed(rng, flights, schedule),
        "labelled_flights": labelled(rng, 3000, first_id=100_000),
        "holdout_flights": labelled(rng, 900, first_id=200_000, extra_codes=["NEW"]),
        "model_weights": _generate_weights(rng),
    }


def record(rng: random.Random) -> dict:
    def maybe_replace(value, *replacements, rate=0.06):
        return rng.choice(replacements) if rng.random() < rate else value

    def make_numeric_string(value: int) -> str | None:
        return maybe_replace(
            maybe_replace(str(value), *PARSEABLE_NUMBERS, rate=0.1),
            *UNPARSEABLE_NUMBERS,
        )

    hour = rng.randrange(5, 23)
    delay = round(rng.gauss(2 * hour - 22, 25))
    return {
        "flight_year": maybe_replace(
            rng.choice([2019, 2020, 2020, 2022, 2023]), None, 999, 1500, 10_000
        ),
        "flight_month": maybe_replace(rng.choice([1, 2, 2, 3, 12]), None, 0, 13),
        "day_of_month": maybe_replace(
            rng.choice([1, 2, 3, 7, 8, 9, 28, 29, 30, 31]), None, 0, 32, -1
        ),
        "crs_dep_time": maybe_replace(
            hour * 100 + rng.randrange(60), None, 0, 2400, 2401, 1275, -5
        ),
        "unique_carrier": maybe_replace(
            maybe_replace(rng.choice(CODES), "AA", rate=0.33), None, "ZZ", "AA "
        ),
        "flight_num": maybe_replace(rng.randrange(1, 9), None),
        "tail_num": maybe_replace(f"T{rng.randrange(60)}", None, "", "UNKNOWN"),
        "origin": maybe_replace(
            maybe_replace(rng.choice(ORIGINS), "HUB", rate=0.33), None
        ),
        "dest": maybe_replace(rng.choice(ORIGINS[:4]), None, ""),
        "distance": make_numeric_string(rng.randrange(0, 2500)),
        "dep_delay": make_numeric_string(delay + rng.randrange(-9, 9)),
        "arr_delay": make_numeric_string(delay),
        "cancelled": maybe_replace(0, 1, 1, 2, None, rate=0.15),
    }


def labelled(
    rng: random.Random, count: int, first_id: int, extra_codes: list[str] | None = None
) -> list[dict]:
    """Generate flights whose label depends on departure time, carrier and origin. Two rare origins are single-class."""
    rows = []
    for flight_id in range(first_id, first_id + count):
        carrier = (
            "AA" if rng.random() < 0.33 else rng.choice(CODES + (extra_codes or []))
        )
        origin = (
            "HUB" if rng.random() < 0.33 else rng.choice(ORIGINS + (extra_codes or []))
        )
        dep_time = float(rng.choice([600, 900, 1230, 1800, 2100]))
        margin = (
            -2.6
            + dep_time / 900
            + len(carrier) % 2 * 0.5
            + (0.6 if origin == "HUB" else 0)
        )
        is_late = rng.random() < 1 / (1 + math.exp(-margin))
        if flight_id % 400 == 0:
            origin = "ALWAYS" if is_late else "NEVER"
        row = {
            "flight_id": flight_id,
            "flight_month": rng.choice([0, 1, 6, 7, 13]),
            "day_of_month": rng.choice([1, 15]),
            "distance": (
                math.nan if flight_id % 97 == 0 else rng.choice([0.0, 250.0, 999.5])
            ),
            "crs_dep_time": math.nan if flight_id % 211 == 0 else dep_time,
            "carrier_code": carrier,
            "origin": origin,
            "arr_delay": 40.0 if is_late else 15.0,
            "label": float(is_late),
        }
        rows += [row] * (
            count // 4 if flight_id == first_id + 1 else rng.choice([1, 1, 1, 2])
        )
    rng.shuffle(rows)
    return rows


def csv_line(values, quote_all: bool = False) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        needs_quotes = quote_all or "," in text or '"' in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(map(format_field, values))


def _generate_flights(rng: random.Random) -> list[dict]:
    records = [record(rng) for _ in range(4000)]
    values = [2020, 2, 29, 900, "BB", 1, "T1", "XXB", None, "300", "NA", "16", 0]
    duplicate = dict(zip(RECORD_FIELDS, values, strict=True))
    records += [
        duplicate | {"arr_delay": rng.choice(["16", "16.0", "3"])} for _ in range(1500)
    ]
    records += [
        rng.choice(records) | rng.choice([{}, {"tail_num": None}]) for _ in range(100)
    ]
    rng.shuffle(records)
    return [{"flight_id": i - 20, **fields} for i, fields in enumerate(records)]


def _generate_schedule(rng: random.Random) -> list[dict]:
    rows = []
    for flight_id in range(50_000, 50_600):
        fields = record(rng) | rng.choice(
            [{}, {}, {"crs_dep_time": 900, "distance": "100", "unique_carrier": "AA"}]
        )
        row = {
            "flight_id": flight_id,
            "published_at": rng.choice([None, _START]),
            **fields,
        }
        rows += [row] * (300 if flight_id == 50_001 else rng.choice([1, 1, 2]))
    rng.shuffle(rows)
    return rows


def _generate_feed(
    rng: random.Random, flights: list[dict], schedule: list[dict]
) -> list[dict]:
    target_flights = (
        rng.sample(flights, 300)
        + schedule[:700]
        + [{"flight_id": None}, {"flight_id": 99_999}] * 5
    )
    messages = []
    for message_id in range(2500):
        target_flight = (
            target_flights[0] if rng.random() < 0.33 else rng.choice(target_flights)
        )
        original_fields = {name: target_flight.get(name) for name in RECORD_FIELDS}
        withdrawn = rng.choice([False] * 6 + [True, None])
        message = {
            "message_id": message_id,
            "flight_id": target_flight["flight_id"],
            "sent_at": rng.choice(
                [None] + [_START + timedelta(minutes=30 * rng.randrange(8))] * 9
            ),
            "withdrawn": withdrawn,
            **(
                {}
                if withdrawn and message_id % 2
                else rng.choice([original_fields, record(rng), record(rng)])
            ),
        }
        messages += [message] * rng.choice([1, 1, 1, 3])
    rng.shuffle(messages)
    return messages


def _lines(rng: random.Random) -> list[dict]:
    def make_data_line() -> str:
        values = list(record(rng).values())
        if rng.random() < 0.1:
            values[rng.choice([0, 1, 2, 3, 5, 12])] = rng.choice(
                ["1.9", "-1.9", " 3 ", "1e1", "x", "2147483648"]
            )
        values = (values + ["note", ""])[: rng.choice([13] * 20 + [1, 4, 12, 14, 15])]
        return csv_line(values, quote_all=rng.random() < 0.1)

    header_like_line = "Year,1,2,900,AA,1,T,XXA,XXB,1,2,3,0"
    big_file = [
        CSV_HEADER,
        *[make_data_line() for _ in range(2500)],
        "",
        "   ",
        CSV_HEADER,
        header_like_line,
    ]
    small_file = [CSV_HEADER, *[make_data_line() for _ in range(30)]]
    lines_by_file = {
        "big.csv": big_file,
        "small.csv": small_file,
        "Resent.txt": [CSV_HEADER, *reversed(small_file[1:])],
        "one_more_copy.csv": [*small_file, small_file[1]],
        "other_copy.csv": [*small_file, small_file[2]],
        "only_header": [CSV_HEADER],
        "own_header.csv": [
            'a,"b,c",d,e,f,g,h',
            "1,2147483648, 1,NaN,,NA,1",
            '-0,"+5",2,1.5,"",1,99999999999999999999,9',
            "7",
        ],
        "starts_late.csv": small_file[:5],
    }
    numbered_lines = [
        {
            "file_name": name,
            "line_no": line_no + (name == "starts_late.csv"),
            "line": line,
        }
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return [{"line_id": line_id, **line} for line_id, line in enumerate(numbered_lines)]


def _generate_weights(rng: random.Random) -> list[dict]:
    """Generate weights for four models: constant, worse than chance, no intercept, and full.

    Weights are multiples of a power of two, so equal margins tie regardless of summation order.
    """
    categorical_weights = [
        ("carrier_code", code, rng.randrange(-8, 8) / 16) for code in CODES[:-1]
    ]
    categorical_weights += [
        ("origin", origin, rng.randrange(-8, 8) / 16)
        for origin in ["HUB", *ORIGINS[:-2]]
    ]
    numeric_weights = [
        ("flight_month", None, 1 / 64),
        ("distance", None, 1 / 4096),
        ("crs_dep_time", None, 1 / 1024),
    ]
    weights_by_version = {
        1: [("intercept", None, 0.0)],
        3: [("intercept", None, 700.0), ("crs_dep_time", None, -0.5)],
        4: categorical_weights[::2],
        10: [("intercept", None, -2.0), *numeric_weights, *categorical_weights],
    }
    return [
        {
            "model_version": version,
            "feature": feature,
            "category": category,
            "weight": weight,
        }
        for version, weights in weights_by_version.items()
        for feature, category, weight in weights
    ]
