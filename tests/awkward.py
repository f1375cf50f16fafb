"""Generate a small database and feeds full of the edge cases that the declared constraints allow.

All data is synthetic, and many values are deliberately malformed. IDs are drawn from small pools
to cause frequent collisions, and are skewed so that the first ID gets about a third of the rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.rows import day

CITIES = ["Aÿr", "Aÿr", "aÿr", "Aÿr ", "", None, "Brim", "Коль"]
TITLES = ["Loft", "loft", "Loft ", "", "Café Room", "Café Room", "NULL", "🏠"]
TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "\\N",
    'say "hi", \\',
    "a\r\nb\rc\n",
    "\0",
    "Warm bread. Cold bath",
]
STATUSES = [
    "confirmed",
    "cancelled",
    " CANCELLED ",
    "cancelled\t",
    "Confirmed",
    "pending",
    "",
]
PHONES = [
    None,
    None,
    None,
    "",
    "n/a",
    "12 34 56",
    "123-4567",
    "(123) 4567",
    "٠١٢٣٤٥٦٧",
    "7654321",
]
PRICES = [
    "80",
    "80",
    "79.99",
    "0",
    "-0.05",
    "0.04",
    "10.01",
    "99999999.99",
    "-99999999.99",
    "120",
]
NEW_PRICES = [
    None,
    "80",
    "80.004",
    "80.005",
    "-1.005",
    "99999999.994",
    "99999999.995",
    "-1e8",
]
TYPED_NUMBERS = [
    *(
        None,
        "",
        " 7 ",
        "+3",
        "-4.5",
        "4.5",
        "1.005",
        "007",
        "12,50",
        "1e3",
        ".5",
        "5.",
        "four",
    ),
    *(
        "8\n",
        "\t8",
        "٣",
        "99999999.994",
        "99999999.995",
        "2147483647.4",
        "2147483647.5",
        "9" * 60,
    ),
]
TYPED_DAYS = [
    *(
        None,
        "",
        " 2026-03-01 ",
        "2026",
        "2026-3-1",
        "2026-02-30",
        "2024-02-29",
        "0000-01-01",
    ),
    *(
        "2026-03-01 10:00",
        "2026-03-01T",
        "2026-03-01\n",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
    ),
]
# Start of daylight saving time in the test session's time zone.
CLOCK_CHANGE = datetime(2026, 3, 8)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_ids(count: int) -> list[int]:
        return rng.sample([*range(-3, 2 * count), *range(2**40, 2**40 + count)], count)

    user_ids = sample_ids(40)
    property_ids = sample_ids(25)
    booking_ids = sample_ids(200)
    review_ids = sample_ids(120)

    def maybe_replace(value, edge_cases):
        return value if rng.random() < 0.85 else rng.choice(edge_cases)

    def pick_skewed(pool: list[int], edge_cases=(9999,)):
        return maybe_replace(
            pool[0] if rng.random() < 0.35 else rng.choice(pool), edge_cases
        )

    def pick_foreign_key(pool: list[int]):
        return pick_skewed(pool, (None, 9999, max(pool) + 1, max(pool) + 2))

    def make_timestamp():
        start = rng.choice(
            [datetime(2023, 12, 31, 23, 59, 59), datetime(2025, 3, 9, 2, 30)]
        )
        offset = timedelta(
            days=rng.choice([0, 0, 30, 61, 92, 150]), microseconds=rng.randrange(9)
        )
        return maybe_replace(start + offset, [None, datetime(2024, 1, 1)])

    def make_stay_dates() -> dict:
        start = rng.randrange(-70, 70)
        return {
            "check_in": day(start),
            "check_out": day(start + maybe_replace(3, [-1, 0, 1, 2, 9, 40])),
        }

    def make_text(default: str, max_len: int):
        return maybe_replace(
            default,
            [
                None,
                "",
                "é" * max_len + "  ",
                "😀" * (max_len + 1),
                "x" * max_len + "\t",
            ],
        )

    def pick_amount(choices):
        amount = rng.choice(choices)
        return amount and Decimal(amount)

    def make_feed(count: int, make_payload) -> list[dict]:
        rows = []
        for seq in sample_ids(count):
            sent_at = CLOCK_CHANGE + timedelta(minutes=30 * rng.randrange(12))
            sent_at = maybe_replace(
                sent_at, [None, sent_at + timedelta(microseconds=1)]
            )
            rows.append({"seq": seq, "sent_at": sent_at, **make_payload()})
        rows += rng.sample(rows, count // 5) + [rows[0]] * (count // 2)
        return rng.sample(rows, len(rows))

    def make_review_fields() -> dict:
        rating = maybe_replace(rng.randint(1, 5), [None, 0, 6, -7, 2**31 - 1])
        return {"rating": rating, "comment": rng.choice(TEXTS)}

    return {
        "users": [
            {
                "user_id": user_id,
                "name": rng.choice(["Ana", " Ana ", "", "Бо", "x" * 120]),
                "email": ["{}@x", "{}@X", " {}@x", "{}@х"][index % 4].format(
                    index // 4
                ),
                "phone": maybe_replace(None, PHONES),
                "created_at": make_timestamp(),
            }
            for index, user_id in enumerate(user_ids)
        ],
        "rental_properties": [
            {
                "property_id": property_id,
                "host_id": pick_skewed(user_ids[:12]),
                "title": rng.choice(TITLES),
                "description": rng.choice(TEXTS),
                "city": pick_skewed(CITIES[5:] + CITIES[:5], CITIES),
                "address": rng.choice(TEXTS),
                "price_per_night": pick_amount(PRICES),
                "max_guests": rng.choice([None, -1, 1, 2, 4, 999]),
            }
            for property_id in property_ids
        ],
        "bookings": [
            {
                "booking_id": booking_id,
                "property_id": pick_skewed(property_ids[:20]),
                "guest_id": pick_skewed(user_ids[:30]),
                **maybe_replace(
                    make_stay_dates(), [{"check_in": day(0), "check_out": day(9)}]
                ),
                "total_price": pick_amount([None, *PRICES]),
                "status": rng.choice([*STATUSES, None]),
            }
            for booking_id in booking_ids
        ],
        "reviews": [
            {
                "review_id": review_id,
                "booking_id": pick_foreign_key(booking_ids),
                **make_review_fields(),
                "created_at": make_timestamp(),
            }
            for review_id in review_ids
        ],
        "user_signups": make_feed(
            150,
            lambda: {
                "batch_id": rng.randrange(90),
                "name": make_text("Ana", 100),
                "email": make_text(f"{rng.randrange(50)}@x", 150),
                "phone": make_text(rng.choice(PHONES), 20),
                "created_at": make_timestamp(),
                "created_at_given": rng.random() < 0.5,
            },
        ),
        "property_submissions": make_feed(
            200,
            lambda: {
                "host_id": pick_foreign_key(user_ids),
                "title": make_text("Loft", 200),
                "description": rng.choice(TEXTS),
                "city": make_text("Brim", 100),
                "address": make_text("1 Row", 200),
                "price_per_night": rng.choice(["85", rng.choice(TYPED_NUMBERS)]),
                "max_guests": rng.choice(["2", rng.choice(TYPED_NUMBERS)]),
            },
        ),
        "booking_imports": make_feed(
            200,
            lambda: {
                "batch_id": rng.randrange(150),
                "proposed_id": pick_foreign_key(booking_ids),
                "property_id": pick_foreign_key(property_ids),
                "guest_id": pick_foreign_key(user_ids),
                "check_in": maybe_replace("2026-03-05", TYPED_DAYS),
                "check_out": maybe_replace("2026-03-07", TYPED_DAYS),
                "total_price": maybe_replace("85", TYPED_NUMBERS),
                "status": make_text("confirmed", 50),
            },
        ),
        "booking_requests": make_feed(
            250,
            lambda: {
                "guest_id": pick_foreign_key(user_ids),
                "property_id": pick_foreign_key(
                    property_ids[::-1] if rng.random() < 0.5 else property_ids
                ),
                **maybe_replace(
                    make_stay_dates(), [{"check_in": date(2025, 1, 1)}, {}]
                ),
            },
        ),
        "review_submissions": make_feed(
            150,
            lambda: {
                "booking_id": pick_foreign_key(booking_ids),
                **make_review_fields(),
            },
        ),
        "price_changes": make_feed(
            150,
            lambda: {
                "property_id": pick_foreign_key(property_ids),
                "new_price": pick_amount(NEW_PRICES),
            },
        ),
        "review_edits": make_feed(
            150,
            lambda: {"review_id": pick_foreign_key(review_ids), **make_review_fields()},
        ),
        "delete_requests": make_feed(
            400,
            lambda: {
                "user_id": maybe_replace(None, [9999, *user_ids[8:]]),
                "property_id": maybe_replace(None, [9999, *property_ids[12:]]),
                "booking_id": pick_foreign_key(booking_ids),
                "review_id": rng.choice([None, pick_foreign_key(review_ids)]),
            },
        ),
    }
