"""Generate a small shop dataset in which edge cases are common.

All people, contact details and malformed files are synthetic. Each feed is skewed so that one id
accounts for a third of its rows, sequence numbers are out of order with load dates, timestamps
tie and fall in the daylight saving time gap, and any value may be null or empty.
"""

import csv
import io
from datetime import date, datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support.rows import arrow_table
from tillhouse.sources import shop
from tillhouse.sources.feeds import FEEDS, Feed

LOAD_DAYS = [date(2024, 3, 10), *(date(2025, 1, day) for day in (1, 2, 5, 6, 8, 9, 25))]
_DAYS = [
    "1970-01-01",
    "2023-12-31",
    "2024-01-01",
    "2024-01-08",
    "2024-02-07",
    "2024-02-14",
    "2024-02-29",
    "2024-03-10",
    "2024-09-20",
    "2024-10-26",
    "2024-10-27",
    "2024-11-03",
    "2024-11-26",
    "2024-11-29",
    "2024-12-18",
    "2024-12-25",
    "2024-12-26",
    "2025-01-01",
    "2025-01-08",
    "2025-01-11",
    "2025-01-24",
    "2025-01-25",
    "2035-01-01",
]
_TIMES = [
    "00:00",
    "02:00",
    "02:30",
    "03:00",
    "03:30:00.000001",
    "23:59:59.5",
    "23:59:59.999999",
]
_TIMESTAMPS = [
    datetime.fromisoformat(f"{day} {time}") for day in _DAYS for time in _TIMES
]
_EDGE_CASE_IDS = ["", " ", "É", "～", "\U0001f600", "x" * 65]
_FREE_TEXT = [
    'a, "b"',
    "line\nbreak",
    "cr\r\nlf",
    " padded ",
    "back\\slash\\",
    '"',
    "#1",
    "ab",
    "",
]

_IDS = {
    "customerid": [f"c{i}" for i in range(200)] + _EDGE_CASE_IDS,
    "productid": [f"p{i}" for i in range(14)] + _EDGE_CASE_IDS,
    "orderid": [f"o{i}" for i in range(250)] + _EDGE_CASE_IDS,
    "orderdetailid": [f"l{i}" for i in range(9000)] + _EDGE_CASE_IDS * 50,
}
_CHOICES = {
    "name": [
        "Ada Example",
        "Dr. Bo Sample",
        "Cy",
        " Di  Test",
        "Éa\xa0Muster",
        "n" * 65,
        "",
    ],
    "email": [
        "n/a",
        "",
        *(f"{pad}user{n}@example.com" for n in range(900) for pad in ("", " ")),
    ],
    "phone": [
        "0000",
        "",
        *(f"000{sep}{n:04}" for n in range(900) for sep in ("", "-")),
    ],
    "address": [*_FREE_TEXT * 9, "long " * 13_108],
    "city": ["Alpha", " alpha ", "ALPHA", "Beta", "c", "bc", " ", ""],
    "state": ["North", "South"],
    "zipcode": ["007", "12345"],
    "country": ["Aland", "aland", "ab", "a", ""],
    "signup_date": [date.fromisoformat(day) for day in _DAYS],
    "productname": ["Lamp", "Desk", "", "\U0001f600" * 64, "Mug", "Pen", "n" * 65],
    "brandname": ["Acme", "acme", "Bolt", ""],
    "productdescription": _FREE_TEXT,
    "price": [
        0.0,
        -5.0,
        0.004,
        1.005,
        2.675,
        10.1,
        25.0,
        95.0,
        100.0,
        105.0,
        110.0,
        1250.0,
        1e7,
    ],
    "productcategory": ["Electronics", "Clothing", "Food & Grocery", "electronics", ""],
    "orderdate": _TIMESTAMPS,
    "paymentmethod": ["UPI", " upi", "Wallet", ""],
    "orderplatform": ["Website", "WEBSITE ", "Mobile App", " "],
    "quantity": [1, 1, 2, 3, 0, -2, 400],
    "op": [*"IIIIIUUUUUD" * 2, "u", "U ", "X", "", "U" * 51],
    "change_rate": [0.05, -0.05, 0.025, -0.035, 0.1, -0.3, -1.0, 15.0, 0.0],
}
_FILE_VALUES = [
    "7",
    "-0",
    "007",
    "+7",
    " 7",
    "7.50",
    "1e3",
    "9223372036854775807",
    "9223372036854775808",
    "2025-01-26",
    "2025-02-30",
    "2025-1-5",
    "2025-01-26 10:00:00.123456",
    "2025-01-26 24:00:00",
    "2025-01-26T10:00:00",
    "2024-03-10 02:30:00",
    "7\n",
    *_FREE_TEXT,
]
_VALID_VALUES = {
    "bigint": "7",
    "double": "7.5",
    "date": "2025-01-26",
    "timestamp_ntz": "2025-01-26",
}
_FEED_ROW_COUNTS = {
    "customers": 700,
    "products": 300,
    "orders": 700,
    "order_details": 3000,
}


def write_edge_case_shop(output_dir: Path, seed: int = 1, scale: float = 1.0) -> None:
    """Write all shop extracts to a directory as Parquet. A scale of 0 writes empty tables."""
    rng = Random(seed)

    def write_extract(
        name: str, schema: str, rows: list, add_duplicates: bool = True
    ) -> None:
        rows = rows[: int(len(rows) * scale)]
        if add_duplicates:
            rows += rng.sample(rows, len(rows) // 10) + rows[:1] * 30
        rng.shuffle(rows)
        pq.write_table(arrow_table(schema, rows), output_dir / f"{name}.parquet")

    for feed in FEEDS:
        rows = [
            _random_feed_row(rng, feed, seq)
            for seq in range(_FEED_ROW_COUNTS[feed.name])
        ]
        write_extract(f"bronze_{feed.name}", f"{feed.schema}, process_date date", rows)
    change_schemas = {
        "price_changes": shop.PRICE_CHANGES_SCHEMA,
        "profile_edits": shop.PROFILE_EDITS_SCHEMA,
    }
    for name, schema in change_schemas.items():
        columns = [column.split()[0] for column in schema.split(",")][1:-1]
        rows = [
            (
                i,
                *[_random_value(rng, column, 0.3) for column in columns],
                rng.choice(_TIMESTAMPS),
            )
            for i in range(200)
        ]
        write_extract(name, schema, rows)
    files = [_random_landed_file(rng, i) for i in range(120)]
    write_extract("landed_files", shop.LANDED_FILES_SCHEMA, files, add_duplicates=False)


def _random_value(rng: Random, column: str, null_rate: float = 0.04) -> object:
    if rng.random() < null_rate:
        return None
    if column in _IDS:
        return _IDS[column][0] if rng.random() < 1 / 3 else rng.choice(_IDS[column])
    return rng.choice(_CHOICES[column])


def _random_feed_row(rng: Random, feed: Feed, seq: int) -> dict:
    row = {field.raw: _random_value(rng, field.raw) for field in feed.own_fields}
    load_date = rng.choice(LOAD_DAYS)
    timestamp = datetime(
        load_date.year, load_date.month, load_date.day, rng.choice([1, 2])
    )
    batch_id = f"{timestamp:%Y%m%d_%H%M%S}"
    if feed.name in ("customers", "products"):
        if rng.random() < 0.03:
            row[feed.id_field.raw] = f"never-ordered-{seq}"
        timestamp = rng.choice(_TIMESTAMPS[len(_TIMES) : -len(_TIMES)])
        if rng.random() < 0.5:
            key_rng = Random(str(row[feed.id_field.raw]))
            row |= {
                field.raw: _random_value(key_rng, field.raw)
                for field in feed.own_fields[1:]
            }
    audit = {
        "created_at": timestamp,
        "updated_at": timestamp,
        "batch_id": batch_id,
        "source": "test",
    }
    return {
        "seq": seq,
        **row,
        "op": _random_value(rng, "op"),
        **audit,
        "process_date": load_date,
    }


def _random_landed_file(rng: Random, file_index: int) -> tuple:
    feed = rng.choice(FEEDS)
    column_types = {
        rng.choice(f.spellings).upper(): f.data_type for f in feed.sent_fields
    }
    header = list(column_types)
    if rng.random() < 0.5:
        header += rng.choices(["remark", "order_status", header[0]], k=rng.randrange(3))
        header = rng.sample(header, len(header) - rng.randrange(2))
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
    for line_no in range(rng.randrange(9)):
        buffer.write(rng.choice(["", "", line_ending]))
        record = [
            rng.choice(
                [
                    _VALID_VALUES.get(column_types.get(name), "id"),
                    rng.choice(_FILE_VALUES),
                ]
            )
            for name in [*header, "surplus"]
        ]
        writer.writerow(
            record[: len(header) + rng.choice([0, 0, 0, 1, -3])] if line_no else header
        )
    table = rng.choice([feed.name] * 12 + ["returns"])
    partition_date = rng.choice(
        ["2025-01-26", "2025-01-26", "2025-01-27", "2025-02-30"]
    )
    suffix = rng.choice([".csv"] * 12 + [".csv.tmp"])
    content = buffer.getvalue().removesuffix(rng.choice(["", line_ending]))
    return (
        f"Bronze/{table}/date={partition_date}/file {file_index}{suffix}",
        _TIMESTAMPS[0],
        content,
    )
