"""Generate small edge-case tables with ties, boundary values, nulls and duplicates.

All data, including the malformed JSON, is synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import to_arrow_table, make_order
from tillroll.sources.warehouse import TABLE_SCHEMAS

BASE_ARRIVAL_TIME = datetime(2024, 7, 31, 23, 20, tzinfo=UTC)

PRODUCTS = [None, "", "P1", "p1", "p1 ", "é", "\U0001f600", "￮", *["hot"] * 6]
LOCATIONS = [
    None,
    "",
    "  ",
    "Izmir",
    "İzmir",
    " IZMIR ",
    "ızmır",
    "Çay",
    "Çay",
    "x" * 3000,
]
STATUSES = [
    None,
    "",
    "Created ",
    "Pending",
    "Returned",
    "RETURNED",
    "Cancelled",
    "cancelled",
]
STATUSES += ["Created", "created", "CREATED"] * 4
PRICES = [None, 0.0, -0.0, -5.0, 0.1, 2.5, 10.0, 10.0, 10.0, 12.25, 40.0, 1000.0]
BAD_DATES = [
    None,
    "",
    "unknown",
    "2024-03-05",
    "2024-3-5T10:00:00.000Z",
    "2024-02-30T10:00:00.000Z",
    "2024-03-05T24:00:00.000Z",
    "2024-03-05T10:00:00Z",
    "2024-03-05T10:00:00.000",
    "2024-03-05T10:00:00.000Z\n",
    " 2024-03-05T10:00:00.000Z",
    "1969-12-31T23:59:59.999Z",
    "1970-01-01T03:00:00.000+03:00",
    "1500-06-01T10:00:00.000Z",
    "2099-12-31T23:00:00.000-05:00",
]
MALFORMED_JSON = [
    "",
    "  ",
    "\t",
    "null",
    "42",
    '"order"',
    "}",
    "{}",
    '{"price":',
    "timed out",
]


def write_tables(output_dir: Path, seed: int, size: int = 600) -> str:
    """Write all six tables to ``output_dir``. A ``size`` of 0 produces empty tables."""
    rng = random.Random(seed)
    history = [_random_order(rng, _random_timestamp(rng)) for _ in range(size)] + (
        _random_basket_orders(rng) if size else []
    )
    history += rng.sample(history, size // 10) + [{}] * (size // 200)
    exported = [_random_order(rng, _random_timestamp(rng)) for _ in range(size // 3)]
    exported += rng.sample(history, size // 10)
    arrival_times = _random_arrival_times(rng, size)
    delays = [
        timedelta(seconds=seconds)
        for seconds in (-0.001, 0, 0, 7, 20, 20.001, 321, 9000)
    ]
    streamed = [
        _random_order(rng, arrived_at - rng.choice(delays))
        for arrived_at in arrival_times
    ]
    for index in rng.sample(range(size), size // 8):
        streamed[index] = rng.choice(rng.choice([streamed, exported]))

    def generate_products() -> list[dict]:
        return [_random_product(rng) for _ in range(size // 40)]

    tables = {
        "order_records": history,
        "order_file_lines": _make_line_rows(rng, exported),
        "order_messages": _make_messages(rng, streamed, arrival_times),
        "product_records": generate_products(),
        "product_file_lines": _make_line_rows(rng, generate_products()),
        "product_messages": _make_messages(rng, generate_products() * 3, arrival_times),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            to_arrow_table(rows, TABLE_SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _random_timestamp(rng: random.Random) -> datetime:
    day = rng.choice([0, 1, 6, 7, 8, 14, 21, 30, 31, 37, 44, 59, 60, 121, 128])
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(
        day, hours=rng.choice([0, 0.001, 12, 22])
    )


def _random_arrival_times(rng: random.Random, count: int) -> list[datetime]:
    minutes = [0, 1, 4, 5, 10, 16, 30, 31, 35, 39, 40, 46, 65, 70]
    seconds = [0, 0, 0.001, 20]
    return sorted(
        BASE_ARRIVAL_TIME
        + timedelta(minutes=rng.choice(minutes), seconds=rng.choice(seconds))
        for _ in range(count)
    )


def _random_order(rng: random.Random, event_time: datetime) -> dict:
    tz = timezone(timedelta(hours=rng.choice([3, 3, 0, -5, 5.5])))
    order_date = (
        event_time.astimezone(tz)
        .isoformat(timespec="milliseconds")
        .replace("+00:00", "Z")
    )
    return {
        "customer_id": rng.choice([None, "", *(f"c{n}" for n in range(25))]),
        "location": rng.choice(LOCATIONS),
        "order_date": rng.choice(BAD_DATES) if rng.random() < 0.15 else order_date,
        "order_id": rng.choice([None, "", *(f"o{n}" for n in range(12))]),
        "price": rng.choice(PRICES),
        "product_id": rng.choice(
            [*PRODUCTS, *(f"rare{rng.randrange(30)}" for _ in range(3))]
        ),
        "seller_id": rng.choice([None, "", "s1", "s1", "s2", f"s{rng.randrange(9)}"]),
        "status": rng.choice(STATUSES),
    }


def _random_basket_orders(rng: random.Random) -> list[dict]:
    product_ids = [f"g{n}" for n in range(150)]
    baskets = [rng.sample(product_ids, size) for size in (150, 70, 45, 40, 40, 35)]
    baskets += [rng.sample(product_ids[:6], rng.randint(3, 6)) for _ in range(15)]
    return [
        make_order(order_id=f"basket{basket_id}", product_id=product_id)
        for basket_id, basket in enumerate(baskets)
        for product_id in basket
    ]


def _random_product(rng: random.Random) -> dict:
    return {
        "brandname": rng.choice([None, "", "Acme", "acme"]),
        "categoryname": rng.choice([None, "", "Toys", "Tea, Coffee"]),
        "productid": rng.choice([*PRODUCTS[:9], "unsold", "rare1"]),
        "productname": rng.choice([None, "", 'Kite 12"', "Tea\tpot\n\U0001f375"]),
    }


def _to_noisy_json(rng: random.Random, record: dict) -> str:
    if rng.random() < 0.06:
        return rng.choice(MALFORMED_JSON)
    fields = {
        name: value for name, value in record.items() if value or rng.random() < 0.7
    }
    if rng.random() < 0.2:
        fields |= rng.choice(
            [
                {
                    "price": rng.choice(
                        ["12.505", "12,50", "1e3", "NaN", True, 7, 1.005, 1e15, [1]]
                    )
                },
                {"seller_id": rng.choice([42, True]), "brandname": 7},
                {"productId": "other", "note": None},
                {"tags": rng.choice([[], ["gift", 1], "none"])},
                {
                    "coupon": rng.choice(
                        [{"code": 5, "percent": 10}, {"percent": "ten"}, "none"]
                    )
                },
            ]
        )
    shuffled = dict(rng.sample(list(fields.items()), len(fields)))
    text = json.dumps(shuffled, ensure_ascii=rng.random() < 0.5)
    return (
        text[: rng.randrange(len(text))]
        if rng.random() < 0.03
        else rng.choice(["", " "]) + text
    )


def _make_line_rows(rng: random.Random, records: list[dict]) -> list[dict]:
    file_names = ["day-1.json", "day 2 [late].json", "sub/day={3}.json"]
    return [
        {
            "file_name": file_names[i % 3],
            "line_no": i // 3 + 1,
            "line_text": _to_noisy_json(rng, record),
        }
        for i, record in enumerate(records)
    ]


def _make_messages(
    rng: random.Random, records: list[dict], arrival_times: list[datetime]
) -> list[dict]:
    messages = []
    for offset, (record, arrived_at) in enumerate(
        zip(records, arrival_times), start=2**32
    ):
        value = _to_noisy_json(rng, record).encode()
        if rng.random() < 0.04:
            value = rng.choice(
                [None, b"[" + value + b"]", b'{"location":"\xff"}', b"\x8f\xc3("]
            )
        messages.append(
            {
                "partition_id": rng.randrange(3),
                "msg_offset": offset,
                "arrived_at": arrived_at,
                "msg_value": value,
            }
        )
    return messages
