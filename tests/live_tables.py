"""A week of synthetic schedule and feed data, with timestamps often tied or exactly an hour or a day apart."""

import random
from datetime import datetime, timedelta

from tests import odd_tables

# This week includes a daylight saving time transition in much of Europe.
START = datetime(2025, 3, 27)


def build_tables(seed: int = 5) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def random_timestamp() -> datetime:
        return START + timedelta(
            minutes=20 * rng.randrange(7 * 72),
            microseconds=rng.choice([0, 0, 0, 1, -1]),
        )

    def random_record(day: datetime) -> dict:
        fields = odd_tables.record(rng) | {
            "origin": rng.choice(["HUB", "HUB", "HUB", "XXA", "xxa", "", None])
        }
        date_fields = {
            "flight_year": day.year,
            "flight_month": day.month,
            "day_of_month": day.day,
        }
        aligned_dep_time = {
            "crs_dep_time": 100 * rng.randrange(25) + 20 * rng.randrange(3)
        }
        return (
            fields
            | rng.choice([date_fields] * 15 + [{}])
            | rng.choice([aligned_dep_time, {}])
        )

    schedule, feed = [], []
    for flight_id in range(500):
        flight = {
            "flight_id": flight_id,
            "published_at": rng.choice([random_timestamp()] * 15 + [None]),
            **random_record(random_timestamp()),
        }
        schedule += [flight] * rng.choice([1, 1, 2])
    for message_id in rng.sample(range(5_000), 1_200):
        sent_at = random_timestamp()
        flight_id = rng.choice([rng.randrange(600)] * 5 + [7, 7, None])
        header = {
            "message_id": message_id,
            "flight_id": flight_id,
            "sent_at": rng.choice([sent_at] * 15 + [None]),
        }
        header["withdrawn"] = rng.choice([False] * 9 + [True, None])
        feed += [
            header
            | random_record(
                sent_at - timedelta(days=rng.choice([0, 0, 0, 1, 1, 2, -1]))
            )
        ] * rng.choice([1, 1, 3])
    rng.shuffle(schedule)
    rng.shuffle(feed)
    return {"flight_schedule": schedule, "flight_feed": feed}


def flight(flight_id: int, day: int = 0, **fields) -> dict:
    """Build a record for a flight departing XXA at 09:00, `day` days after `START`."""
    date = START + timedelta(days=day)
    record = {
        "flight_year": date.year,
        "flight_month": date.month,
        "day_of_month": date.day,
        "crs_dep_time": 900,
    }
    return {
        "flight_id": flight_id,
        **record,
        "unique_carrier": "AA",
        "origin": "XXA",
        "distance": "1",
        **fields,
    }


def message(
    message_id: int, hours: float, flight_id: int | None = None, **fields
) -> dict:
    """Build a feed message sent `hours` hours after `START`, for a flight on the same day."""
    sent_at = START + timedelta(hours=hours)
    return {
        "message_id": message_id,
        "sent_at": sent_at,
        **flight(flight_id, int(hours // 24), **fields),
    }
