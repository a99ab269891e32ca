"""Builders for test input tables. All values, including the corrupt ones, are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from tillscope.sources.csv import HEADER

TEXT = pa.string()
WHOLE = pa.int64()
REAL = pa.float64()
TIME = pa.timestamp("us")

_INTERACTION = {
    "event_time": TIME,
    "event_type": TEXT,
    "product_id": WHOLE,
    "category_code": TEXT,
    "brand": TEXT,
    "price": REAL,
    "user_id": WHOLE,
}
SCHEMAS = {
    "interactions": _INTERACTION,
    "interaction_uploads": {"upload_date": pa.date32(), **_INTERACTION},
    "interaction_lines": {"line_id": WHOLE, "file_name": TEXT, "line_text": TEXT},
    "events": {
        "event_id": WHOLE,
        "ts": TIME,
        "user_id": WHOLE,
        "event_type": TEXT,
        "value": REAL,
        "props": TEXT,
    },
    "part": {"p_partkey": WHOLE, "p_brand": TEXT, "p_type": TEXT},
    "orders": {"o_custkey": WHOLE, "o_totalprice": REAL, "o_orderdate": TIME},
}

# A Monday at noon.
BASE_TIME = datetime(2024, 3, 4, 12)


class Interaction(NamedTuple):
    """A raw interaction record with valid defaults for fields a test does not set."""

    event_time: datetime | None = BASE_TIME
    event_type: str | None = "view"
    product_id: int | None = 1
    category_code: str | None = "home.lamps"
    brand: str | None = "acme"
    price: float | None = 10.0
    user_id: int | None = 1


def time_after(**offset) -> datetime:
    return BASE_TIME + timedelta(**offset)


def make_arrow_table(table_name: str, rows) -> pa.Table:
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir: Path, num_files: int = 3, **tables) -> str:
    """Write each input table as a directory of Parquet files. Omitted tables are written empty."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(num_files):
            table = make_arrow_table(name, rows[part::num_files])
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)


EDGE_CASE_TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(1970, 1, 1, 0, 29, 59, 900_000),
    datetime(2001, 1, 1),
    # Falls in the daylight saving gap of the test session's time zone (America/New_York).
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 1, 45),
    datetime(2024, 3, 10, 3, 10),
]
EDGE_CASE_EVENT_TYPES = [None, "", "View", "purchase ", "remove_from_cart", "all"]
BRANDS = ["acme", "Acme", "acme ", "bolt, ltd", "crane", "écru", "écru", "ｚ", "😀"]
EDGE_CASE_BRANDS = [None, None, "", " ", "unknown", "all", "x" * 3000]
CATEGORIES = [
    None,
    "",
    ".",
    "a",
    "a.",
    "a..b",
    "a.b",
    "a.b.c.d.e",
    ".a",
    "unknown",
    "工房.b",
]
PRICES = [0.1, 0.2, 19.99, 49.99, 50.0, 75.25, 199.99, 200.0, 250.0, 499.99]
EDGE_CASE_PRICES = [None, math.nan, 0.0, -0.0, -250.0, 99_999.99, 0.00390625]
EXTREME_IDS = [0, -1, 2**63 - 1, -(2**63)]

EDGE_CASE_LINES = [
    "",
    "   ",
    "\t",
    HEADER,
    HEADER + ",",
    ",".join(f'"{name}"' for name in HEADER.split(",")),
    ",,,,,,",
    "# a remark",
    "2024-03-04 12:00:00,view",
    "2024-03-10 02:30:00,view,1,a,b,1.5,2,surplus",
    "2024-03-04 12:00:00,view,1,a,b,1.5,2" + "," * 30_000,
    '2024-03-04 12:00:00,view,1,"' + "a," * 2000 + '",b,1.5,2',
    '2024-03-04 12:00:00,view,1,"' + "a," * 2000 + '",b,1.5,"2,3"',
    '"2024-03-04 12:00:00 UTC","cart","1","","b, c","1e2","2"',
    "2024-02-30 12:00:00,view,+1, a , b ,-.5,-2",
    "2024-13-01 12:00:00,view,1.0,a,b,5.,2",
    "2024-03-04 24:00:00,view,1,a,b,NaN,007",
    "2024-03-04 12:00:60,view,1,a,b,nan,2",
    "0000-01-01 00:00:00,view,1,a,b,Infinity,2",
    "2024-03-04,view,1,a,b,1d,2",
    "2024-3-4 12:00:00,view, 1,a,b, 1,2",
    "2024-03-04T12:00:00,view,1,a,b,0x10,2 ",
    "2024-03-04 12:00:00.5,view,1,a,b,1E-2,9223372036854775807",
    "2024-03-04 12:00:00 CET,view,1,a,b,1e,9223372036854775808",
    "2024-03-04 12:00:00 UTC, ,١,a,b,1,2 ",
    "2024-03-04 12:00:00,purchase,1," + "a" * 1100 + ',"the ""best"", ltd",1.5,2',
    "2024-03-04 12:00:00,purchase,1,a,b,1.5,2\r",
    HEADER + "\r",
    " \r",
    "1500-03-01 00:00:00,purchase,2147483648,null,NULL,1e3,2",
]

EDGE_CASE_PROPS = [
    None,
    "",
    "3",
    "null",
    "{}",
    '[{"k": 1}]',
    "{'k': 1}",
    '{"k": 1',
    '{"k": 1} x',
    '{"k": 1}}',
    '{"k":1},"x":2',
    '{"k":1},"body":{"k":9}',
    '{"k":1}] x',
    '{"k": "1"}',
    '{"k": 1.0}',
    '{"k": 1e0}',
    '{"k": true}',
    '{"k": null}',
    '{"k": [1]}',
    '{"k": {"k": 1}}',
    '{"K": 1}',
    '{"a": {"k": 1}}',
    ' {"a": [{"k": 1}], "k": -2} ',
    '{"k": 9223372036854775807}',
    '{"k": 9223372036854775808}',
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Build small tables with ties, boundary and extreme values, duplicates and one hot key."""
    rng = random.Random(seed)

    def sample_value(default, edge_cases, edge_case_rate=0.1):
        return rng.choice(edge_cases) if rng.random() < edge_case_rate else default

    def make_interaction(day_offsets):
        # A coarse time grid produces frequent ties and gaps of exactly 30 minutes or one day.
        offset = timedelta(days=rng.choice(day_offsets), minutes=30 * rng.randrange(48))
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
        user_id = int(150 * rng.random() ** 2)
        product_id = rng.randrange(4)
        if rng.random() < 1 / 3:
            user_id, product_id = 2**40, 1
        return Interaction(
            sample_value(BASE_TIME + offset + jitter, EDGE_CASE_TIMES, 0.04),
            sample_value(
                rng.choice(["view", "view", "view", "cart", "purchase"]),
                EDGE_CASE_EVENT_TYPES,
            ),
            sample_value(product_id, [None, *EXTREME_IDS, *range(4, 30)]),
            rng.choice(CATEGORIES),
            sample_value(rng.choice(BRANDS), EDGE_CASE_BRANDS, 0.25),
            sample_value(rng.choice(PRICES), EDGE_CASE_PRICES),
            sample_value(user_id, [None, *EXTREME_IDS], 0.03),
        )

    def make_interactions(count, day_offsets):
        rows = [make_interaction(day_offsets) for _ in range(count)]
        return rows + rng.choices(rows, k=count // 10)

    history = make_interactions(1500, [0, 1, 2, 5, 6, 13, 20, 62, 69, 76, 77, 84]) + [
        Interaction(None, "purchase", user_id=900),
        Interaction(
            BASE_TIME, "purchase", 901, "limitless", "limitless", math.inf, 901
        ),
        Interaction(BASE_TIME, "view", 902, "bottomless", "bottomless", -math.inf, 902),
    ]
    # A single session that lasts four days.
    long_session = [
        Interaction(time_after(days=84, minutes=30 * step), user_id=903)
        for step in range(200)
    ]
    upload_dates = [date(2024, 5, 28) + timedelta(days=day) for day in range(6)]
    uploads = [
        (rng.choice(upload_dates), *row)
        for row in make_interactions(700, range(83, 89)) + long_session
    ]

    def to_csv_line(row):
        timestamp = (
            row.event_time
            and f"{row.event_time:%Y-%m-%d %H:%M:%S}{rng.choice(['', ' UTC'])}"
        )
        fields = (
            "" if value is None else str(value) for value in (timestamp, *row[1:])
        )
        return ",".join(f'"{field}"' if "," in field else field for field in fields)

    lines_by_file = {
        "plain.csv": [HEADER, *map(to_csv_line, make_interactions(600, range(4)))],
        "../_odd name=é.csv": [HEADER, *EDGE_CASE_LINES],
        "": [HEADER, ",view,1,,2,3,4"],
        "only-a-header.csv": [HEADER],
    }
    lines = [
        (file_name, text)
        for file_name, texts in lines_by_file.items()
        for text in texts
    ]

    def make_event(row):
        props = sample_value(f'{{"k": {rng.randrange(5)}}}', EDGE_CASE_PROPS, 0.5)
        event_type = rng.choice(["click", "Click", "view", None])
        return (
            rng.randrange(100),
            row.event_time,
            row.user_id,
            event_type,
            row.price,
            props,
        )

    return {
        "interactions": history,
        "interaction_uploads": uploads,
        "interaction_lines": [(7 * i - 50, *line) for i, line in enumerate(lines)],
        "events": [make_event(row) for row in history[:400]],
        "part": [
            (1, "acme", "lamp"),
            (2, None, "desk"),
            (-2, "bolt", None),
            (2**63 - 1, "", ""),
        ],
        "orders": [(row.user_id, row.price, row.event_time) for row in history[-400:]],
    }
