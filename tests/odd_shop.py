"""Generate a small synthetic shop dataset in which nearly every row is an edge case.

Keys have low cardinality, so duplicates occur within and across scans. The data is skewed toward
one user and one hot key. Timestamps fall on day, month and warehouse range boundaries, and any
field may be null. Collections are scanned on different dates, and each has one all-null scan.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from tests.shop import Shop, at

SCANS = [
    date(2024, 1, 20),
    date(2024, 2, 29),
    date(2024, 3, 1),
    date(2024, 4, 2),
    date(2024, 6, 1),
]
TIMESTAMPS = [
    *map(
        at,
        [
            "2024-01-01",
            "2024-01-07 23:59:59.999",
            "2024-01-08",
            "2024-01-31 23:59:59.9",
        ],
    ),
    *map(
        at,
        ["2024-02-29 12:00", "2024-02-29 12:00:01", "2024-03-01", "2024-03-31 23:50"],
    ),
    *map(at, ["2024-04-01", "2024-04-06 14:00", "2024-04-30 23:59:59.999999"]),
    *map(
        at,
        [
            "2023-12-31 23:59:59.999",
            "2024-05-01",
            "2024-07-01",
            "1969-12-31 23:59:59.5",
        ],
    ),
]
DURATIONS_SEC = [
    0,
    0.2,
    -0.9,
    1,
    -18,
    18,
    450,
    -450,
    601.5,
    86_400,
    4e6,
    2**31 - 0.5,
    2**31,
    -(2**31),
]
USERS = ["guest"] * 8 + [
    "u1",
    "U1",
    "u1 ",
    "",
    "é",
    "e\u0301",
    "\uffff",
    "😀",
    "u2",
    "u3",
    "u4",
]
EMAILS = [
    "a@x.test",
    " A@X.test ",
    "b@x.test",
    "\tb@x.test",
    "Ä@x.test",
    "ä@x.test",
    "",
    "  ",
]
PRICES = [
    1.005,
    2.675,
    -0.125,
    0.0,
    -0.0,
    1e-9,
    19.99,
    9999999999.994,
    9999999999.995,
    1e300,
]
PAGES = [
    "/",
    "/a",
    "/A",
    "",
    '/"q"\\',
    "/т\t",
    "/😀",
    "/\uffff",
    None,
    *(f"/{n}" for n in range(6)),
]
ACTIONS = [
    "view_product",
    "add_to_cart",
    "checkout_start",
    "purchase",
    "Purchase",
    None,
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "17",
    "{",
    "{} {}",
    '{},1]"',
    "{'a': 1}",
    "{}",
]
WRONG_TYPE_VALUES = [
    17,
    1.5,
    True,
    [],
    [1],
    {},
    {"type": 3},
    "soon",
    "2024-02-30T10:00:00Z",
]


def make_edge_case_shop(folder: Path, seed: int) -> Shop:
    rng, shop = random.Random(seed), Shop(folder)
    choice = rng.choice

    def inject_nulls(fields: dict) -> dict:
        return {
            name: value if rng.random() > 0.07 else None
            for name, value in fields.items()
        }

    def random_list(values: list, max_size: int) -> list:
        return rng.choices(values, k=rng.randint(0, max_size))

    def random_key_and_interval(prefix: str) -> tuple[str, datetime, datetime]:
        is_hot_key = rng.random() < 0.3
        key, start = (
            ("hot", TIMESTAMPS[4])
            if is_hot_key
            else (f"{prefix}{choice('abcdeA ')}", choice(TIMESTAMPS))
        )
        return key, start, start + timedelta(seconds=choice(DURATIONS_SEC))

    def random_user() -> dict:
        high_cardinality = rng.random() < 0.7
        return {
            "user_id": (
                f"n{rng.randrange(60)}" if high_cardinality else choice(USERS[:-2])
            ),
            "name": choice(["Анна", "", ' "x" ']),
            "email": (
                f"{rng.randrange(600)}@x.test" if high_cardinality else choice(EMAILS)
            ),
            "created_at": choice(TIMESTAMPS[:3]),
        }

    def random_product() -> dict:
        return {
            "product_id": f"p{choice('aaabcdefghA ')}",
            "name": "Lamp",
            "category": choice(["home", "home", "Home", "", "unknown"]),
            "price": choice([*PRICES, float("nan"), float("-inf")]),
            "created_at": TIMESTAMPS[0],
        }

    def random_session() -> dict:
        key, start, end = random_key_and_interval("s")
        return {
            "session_id": key,
            "user_id": choice(USERS),
            "start_time": start,
            "end_time": end,
            "pages_visited": random_list(PAGES, 6),
            "device": {"type": choice(["mobile", "Mobile", "", "unknown", None])},
            "actions": random_list(ACTIONS, choice([1, 30])),
        }

    def random_event() -> dict:
        key, event_time, _ = random_key_and_interval("e")
        details = {
            "page": choice(PAGES),
            "product_id": f"p{choice('aaabz')}",
            "user_id": choice(USERS),
        }
        return {
            "event_id": key,
            "timestamp": event_time + timedelta(seconds=choice([0, 0, 0, 18])),
            "event_type": choice(
                ["purchase", "purchase", "Purchase", "view", "", "unknown"]
            ),
            "details": inject_nulls(details),
        }

    def random_ticket() -> dict:
        key, created_at, updated_at = random_key_and_interval("t")
        sent_times = [
            created_at + timedelta(seconds=seconds)
            for seconds in random_list(DURATIONS_SEC[:10], 4)
        ]
        senders = ["user", "support", "support", "Support", "bot"]
        messages = [
            inject_nulls({"sender": choice(senders), "message": "hi", "timestamp": t})
            for t in sent_times
        ]
        return {
            "ticket_id": key,
            "user_id": choice(USERS),
            "status": choice(
                ["open", "in_progress", "closed", "closed", "Closed", "closed "]
            ),
            "issue_type": choice(["bug", "bug", "Bug", "bug ", ""]),
            "messages": [
                message if rng.random() > 0.1 else None for message in messages
            ],
            "created_at": created_at,
            "updated_at": updated_at,
        }

    def format_in_random_timezone(timestamp: datetime) -> str:
        tz = timezone(timedelta(minutes=choice([0, 330, -300])))
        return timestamp.astimezone(tz).isoformat().replace("+00:00", "Z")

    def random_export_line(ingest_seq: int) -> dict:
        name = choice(list(factories))
        fields = {
            k: v
            for k, v in inject_nulls(factories[name]()).items()
            if rng.random() > 0.03
        }
        if rng.random() < 0.25:
            fields[choice([*fields, "extra", "User_id"])] = choice(WRONG_TYPE_VALUES)
        body = json.dumps(
            fields,
            default=format_in_random_timezone,
            ensure_ascii=choice([True, False]),
        )
        if rng.random() < 0.08 or "NaN" in body or "Infinity" in body:
            body = choice(MALFORMED_BODIES)
        collection = (
            name if rng.random() > 0.05 else choice([None, name.upper(), "wishlists"])
        )
        return {"ingest_seq": ingest_seq, "collection": collection, "body": body}

    factories = {
        "users": random_user,
        "products": random_product,
        "user_sessions": random_session,
        "event_logs": random_event,
        "support_tickets": random_ticket,
    }
    for name, factory in factories.items():
        null_scan_date, *scan_dates = rng.sample(SCANS, 4)
        shop.scan(null_scan_date, **{name: [dict.fromkeys(factory())]})
        for scan_date in scan_dates:
            documents = [inject_nulls(factory()) for _ in range(130)]
            with_duplicates = documents + rng.sample(documents, 15)
            object_ids = (
                {"object_id": f"o{rng.randrange(40)}"} for _ in with_duplicates
            )
            shop.scan(
                scan_date,
                **{name: [a | b for a, b in zip(with_duplicates, object_ids)]},
            )
    for scan_index, scan_date in enumerate(SCANS[1:4]):
        lines = [random_export_line(1_000 * scan_index + n) for n in range(300)]
        shop.scan(scan_date, export_lines=lines).scan(
            scan_date, export_lines=rng.choices(lines, k=30)
        )
    return shop
