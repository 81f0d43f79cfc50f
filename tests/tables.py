"""Builders for small test tables. All IP addresses, reviews and malformed files here are synthetic."""

import json
import random
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopstream.schemas import ITEM_FIELDS
from shopstream.sources.shop import TABLE_SCHEMAS

START = datetime(2020, 12, 30, tzinfo=UTC)
HOUR, DAY = 3_600, 86_400


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def format_epoch(seconds: float) -> str:
    return f"{START.timestamp() + seconds:.6f}"


def view(
    ip: str | None,
    seconds: float = 0,
    item: str | None = "1",
    arrived: float | None = None,
) -> tuple:
    """Build a view row with an event time `seconds` after `START`. The arrival time defaults to the event time."""
    return (
        item,
        format_epoch(seconds),
        "mobile",
        ip,
        at(seconds if arrived is None else arrived),
    )


def review(
    ip: str | None,
    text: str | None,
    seconds: float = 0,
    item: str = "1",
    stars: str = "5",
    arrived: float | None = None,
) -> tuple:
    """Build a review row with a fixed title. Event and arrival times work as in `view`."""
    return (
        item,
        format_epoch(seconds),
        "mobile",
        ip,
        "title",
        text,
        stars,
        at(seconds if arrived is None else arrived),
    )


def make_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(
            rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples with UTC timestamps, sorted with nulls first."""
    rows = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    return sort_rows(rows)


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def add_parquet_file(directory: Path, rows: Sequence[tuple], schema: StructType) -> str:
    """Atomically add a Parquet file to `directory` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(rows, schema), directory / f".{name}")
    (directory / f".{name}").rename(directory / name)
    return str(directory)


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every table to `data_dir` and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


_EDGE_CASE_TEXT = [
    None,
    "",
    " ",
    "a,b",
    '"',
    '"x y"',
    "\\",
    '\\"',
    "a\tb",
    "a\nb",
    "a\r\nb",
    "\r",
    "#1",
    "null",
    "﻿é😀",
]
_EDGE_CASE_ITEM_IDS = [
    "007",
    "1\n",
    " 1",
    "+1",
    "-1",
    "1.0",
    "١",
    "9" * 18,
    "1" * 19,
    "99",
    "0",
    "5000000000",
    *_EDGE_CASE_TEXT,
]
_EDGE_CASE_TIMES = [
    "0",
    "9999999999.999999",
    "1609286400\n",
    "1609286400.",
    "1609286400.1234567",
    "1e9",
    "NaN",
    "-1.0",
    *_EDGE_CASE_TEXT,
]
_MISFORMATTED_TIMES = [
    "1609286399001",
    "1608681600000",
    "1608681599999",
    "1609286399,5",
    "1,609,286,399",
    "1609286399,1234567",
    "2020-12-29T23:59:59Z",
    "2020-12-32T00:00:00Z",
    "2031-01-01T00:00:00Z",
]
_EDGE_CASE_IPS = [
    "192.0.2.1 ",
    "192.0.2.01",
    "192.0.2.256",
    "192.0.2.1\n",
    "2001:db8::1",
    "￿",
    "😀",
    "Z",
    *_EDGE_CASE_TEXT,
]
_EDGE_CASE_STARS = ["10", "5\n", "five", "٥", "-1", *_EDGE_CASE_TEXT]
_EDGE_CASE_REVIEWS = [
    "\n",
    "\t",
    " \n ",
    " ",
    "ÉTÉ chaud",
    " été CHAUD  ",
    "été  chaud",
    "a FREEzer",
    "clicK here",
    "ſubscribe",
    "Buy Now",
    "buy  now",
    "mail a@b.example",
    "not @b.example or a@b.c",
    "long " * 5_000,
    "x" * 20_000 + " click here",
    *_EDGE_CASE_TEXT,
]
_EDGE_CASE_PAYLOADS = [
    "",
    "ping",
    "null",
    "{}",
    '[{"item_id": "1", "ip": "a"}]',
    "{'item_id': '1', 'ip': 'a'}",
    '{"item_id": "1", "ip": "a"} and more',
    '{"item_id": "1", "ip": "a"}{"item_id": "2"}',
    '{"item_id": "1", "ip": "a"}]',
    '{"item_id": "1", "ip": "a',
    ' \t{"item_id": 1, "ip": 7, "device_type": ["mobile"], "ts": {"ts": "2021-01-04T09:30:00Z"}}\r\n',
    '{"client": {"item_id": "3", "ip": "b"}, "IP": "c"}',
    '{"item_id": "\\u0032", "ip": "\\ud83d\\ude00", "device_type": ""}',
]
_EDGE_CASE_ISO_TIMES = [
    "1969-12-31T23:59:59Z",
    "1970-01-01T00:00:00Z",
    "2020-02-29T00:00:00Z",
    "2021-02-29T00:00:00Z",
    "2021-00-10T00:00:00Z",
    "2021-01-04T24:00:00Z",
    "2021-01-04T09:30:60Z",
    "2021-1-4T09:30:00Z",
    "2021-01-04T09:30:00Z\n",
    "2021-01-04T09:30:00.5Z",
    "9999-12-31T23:59:59Z",
    None,
]
_EDGE_CASE_ITEM_OBJECTS = [
    {},
    {"item_id": "3", "title": 5},
    {"item_id": 2**63},
    {"item_id": 4.0},
    {"item_id": 5, "x": [{"a": {}}, {}]},
]
_EXPORT_ENDINGS = [
    "",
    "\n",
    '{"item_id": 1, "ti',
    ',{"item_id": 1}',
    '}{"item_id": 1}',
    " x {}",
    "[{}]",
]

# Offsets in seconds on and near second, time bucket, session, hour and day boundaries.
_BOUNDARY_OFFSETS = [
    0,
    0.000001,
    0.5,
    0.999999,
    1,
    9.5,
    10,
    10.499999,
    59.999999,
    60,
    1_800,
    1_860.000001,
    HOUR - 0.000001,
    HOUR,
]
_DELAYS = [0, 0, 1, 1, 30, 30, 600, HOUR, DAY, DAY + 0.000001, 3 * DAY, -0.000001]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate shop tables with ties, boundary timestamps, dirty values, duplicates, and views skewed to one IP."""
    rng = random.Random(seed)
    ips = [
        f"{network}.{host}"
        for network in ("192.0.2", "198.51.100")
        for host in range(1, 16)
    ]

    def perturb(
        default: object, edge_cases: Sequence, probability: float = 0.08
    ) -> object:
        return rng.choice(edge_cases) if rng.random() < probability else default

    def make_event(ip: str, seconds: float | None = None) -> tuple:
        if seconds is None:
            seconds = rng.choice(
                [0, DAY - HOUR, 2 * DAY - HOUR, 2 * DAY, 5 * DAY]
            ) + rng.choice(_BOUNDARY_OFFSETS)
        return (
            perturb(str(rng.randint(1, 14)), _EDGE_CASE_ITEM_IDS),
            perturb(format_epoch(seconds), _EDGE_CASE_TIMES),
            perturb(
                rng.choice(["desktop", "mobile", "tablet"]),
                ["Mobile", "mobile ", *_EDGE_CASE_TEXT],
            ),
            perturb(ip, _EDGE_CASE_IPS),
            at(seconds + rng.choice(_DELAYS)),
        )

    def make_review_text() -> str | None:
        campaign = f"campaign {rng.randint(1, 40)} has a text that is long enough to link its posters"
        return perturb(
            perturb(f"honest words {rng.random()}", [campaign, campaign.upper()], 0.1),
            _EDGE_CASE_REVIEWS,
            0.1,
        )

    def make_review(ip: str) -> tuple:
        *fields, arrived_at = make_event(ip)
        stars = perturb(
            str(rng.randint(0, 2) if arrived_at > at(5 * DAY) else rng.randint(0, 9)),
            _EDGE_CASE_STARS,
        )
        return (
            *fields,
            perturb("title", _EDGE_CASE_TEXT),
            make_review_text(),
            stars,
            arrived_at,
        )

    def make_delimited_text(
        header: str, rows: Sequence[Sequence], separator: str
    ) -> str:
        lines = [perturb(header, ["", "1\t2\t3\t4"], 0.3)]
        for row in rows:
            line = separator.join(value or "" for value in row)
            lines.append(
                perturb(
                    line,
                    [
                        "",
                        " \t ",
                        "\t\t\t",
                        line[:3],
                        f"{line}{separator}extra",
                        f"{line}\r",
                    ],
                )
            )
        return perturb("\n".join(lines) + rng.choice(["", "\n"]), ["", "\n", header])

    def make_log_files(events: Sequence[tuple]) -> list[tuple]:
        texts = [
            make_delimited_text("header", [row[:-1] for row in events[index::12]], "\t")
            for index in range(12)
        ]
        texts += [
            texts[0],
            "item_id\ttimestamp\tdevice_type\tip\n",
            "item_id\ttimestamp\tdevice_type\tip\n",
        ]
        return [
            (f"node/{index}.tsv", at(2 * DAY + (index - 6) * 1_200), text)
            for index, text in enumerate(texts)
        ]

    def make_message(message_id: int) -> tuple:
        item_id, _, device, ip, arrived_at = make_event(rng.choice(ips))
        timestamp = perturb("2021-01-04T09:30:00Z", _EDGE_CASE_ISO_TIMES, 0.3)
        payload = {"item_id": item_id, "ts": timestamp, "device_type": device, "ip": ip}
        return (
            message_id,
            arrived_at,
            perturb(json.dumps(payload), _EDGE_CASE_PAYLOADS, 0.2) + "\n",
        )

    def make_item(item_id: int) -> tuple:
        title, category = (
            perturb(default, _EDGE_CASE_TEXT[1:], 0.3)
            for default in (f"lamp {item_id}", str(item_id % 12))
        )
        return (
            item_id,
            title.ljust(50),
            perturb("a }{ lamp", _EDGE_CASE_TEXT, 0.5),
            category.ljust(50),
        )

    def make_item_export() -> str:
        objects = [
            dict(zip(ITEM_FIELDS, make_item(rng.randint(1, 20)), strict=True))
            for _ in range(4)
        ]
        body = rng.choice(["", " \n"]).join(
            json.dumps(perturb(entry, _EDGE_CASE_ITEM_OBJECTS, 0.2))
            for entry in objects
        )
        return body + rng.choice(_EXPORT_ENDINGS)

    def make_item_csv() -> str:
        names = ["é" * 50, "😀" * 50 + "  ", "x" * 51, " " * 60, *_EDGE_CASE_TEXT]
        rows = [
            (
                "1000",
                perturb("lamp", names, 0.4),
                perturb("bright", _EDGE_CASE_TEXT),
                perturb("3", names),
            )
            for _ in range(12)
        ]
        return make_delimited_text("item_id,title,description,category", rows, ",")

    views = [make_event(rng.choice(ips)) for _ in range(1_200)] + [
        make_event("203.0.113.9") for _ in range(1_000)
    ]
    for host in range(20, 32):
        views += [
            make_event(f"203.0.113.{host}", 2 * DAY - 1 + 1.4 * rng.random())
            for _ in range(host - 16)
        ]
    views += [view("203.0.113.40", DAY + 40 * step + step % 3) for step in range(20)]
    views += rng.sample(views, 100) + [view("203.0.113.9", 10, "2")] * 1_500
    reviews = [make_review(rng.choice([*ips, "203.0.113.9"])) for _ in range(600)]
    reviews += rng.sample(reviews, 30)
    messages = [make_message(message_id) for message_id in range(400)]
    misformatted_views = [
        ("1", timestamp, "mobile", "203.0.113.41", at(0))
        for timestamp in _MISFORMATTED_TIMES
    ]
    file_names = ["B", "a", "a/1", "￿", "😀", "10", "9", "é"]
    return {
        "item_views": rng.sample(views, len(views)) + misformatted_views,
        "item_reviews": reviews
        + [review("203.0.113.9", "one text with most of the rows", 10, "2")] * 1_500,
        "view_log_files": make_log_files(views[:2_400]),
        "review_log_files": make_log_files(reviews),
        "view_messages": messages + messages[:40],
        "item_catalog": [
            make_item(item_id) for item_id in [*range(13), 17, 5_000_000_000, -3]
        ],
        "item_export_files": [(name, make_item_export()) for name in file_names]
        + [("empty", "")],
        "item_csv_files": [(name, make_item_csv()) for name in file_names],
        "blocked_ips": [
            (ip,) for ip in [*ips[::7], "", "203.0.113.31", "203.0.113.200"]
        ],
        "moderated_reviews": [
            (
                n,
                perturb("title", _EDGE_CASE_TEXT),
                make_review_text(),
                perturb(n % 3 == 0, [None]),
            )
            for n in range(300)
        ],
    }
