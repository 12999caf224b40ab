"""Builders for small shop test datasets. All records, including malformed ones, are synthetic."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.cleaning import clean
from tillworks.schemas import (
    FEEDS,
    REVIEWS,
    SOCIAL,
    TRANSACTIONS,
    WEBLOGS,
    Feed,
    to_ddl,
)
from tillworks.sources.tables import MESSAGE_COLUMNS, UPLOAD_LINE_COLUMNS

NAN = float("nan")

# DST starts on this day in the test session's time zone: clocks skip from 02:00 to 03:00.
START = datetime(2025, 3, 9, 1, 30)

TABLES = {f"raw_{feed.name}": feed.columns for feed in FEEDS} | {
    "upload_lines": UPLOAD_LINE_COLUMNS,
    "topic_messages": MESSAGE_COLUMNS,
    "stored_transactions": TRANSACTIONS.live.types,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def at(**elapsed: float) -> datetime:
    return START + timedelta(**elapsed)


def hit(time: datetime = START, **values) -> dict:
    defaults = {
        "timestamp": time.isoformat(),
        "customer_id": "C1",
        "session_id": "S1",
        "page": "/home",
    }
    return (
        defaults
        | {"status_code": 200, "response_time_ms": 100, "device": "mobile"}
        | values
    )


def order(**values) -> dict:
    defaults = {
        "transaction_id": "T1",
        "customer_id": "C1",
        "product_id": "P1",
        "category": "Games",
    }
    amounts = {
        "quantity": 1,
        "unit_price": 10.0,
        "discount_pct": 0.0,
        "total_amount": 10.0,
    }
    order_details = {
        "payment_method": "card",
        "status": "completed",
        "order_date": START,
    }
    return defaults | amounts | order_details | values


def review(**values) -> dict:
    defaults = {"review_id": "R1", "customer_id": "C1", "product_id": "P1", "rating": 4}
    return defaults | {"review_text": "fine", "review_date": START.isoformat()} | values


def post(**values) -> dict:
    defaults = {
        "post_id": "O1",
        "customer_id": "C1",
        "platform": "forum",
        "content": "fine",
    }
    return defaults | {"sentiment": "neutral", "posted_at": START.isoformat()} | values


def payload(feed: Feed, record: dict, **values) -> str:
    """Serialize a raw record as a JSON message payload for its feed."""
    fields = {name: record.get(name) for name in feed.message_fields}
    fields["timestamp"] = record.get(feed.time_column)
    if feed is SOCIAL:
        fields["hashtags"] = record.get("hashtags")
    return as_json(fields | values)


def make_message(
    topic: str, offset: int, text: str | None, arrived_at: datetime = START
) -> dict:
    metadata = {"partition_no": 0, "offset_no": offset, "arrived_at": arrived_at}
    return {"topic": topic, **metadata, "payload": text}


def make_upload_rows(feed: Feed, file_name: str, lines: list[str]) -> list[dict]:
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "feed": feed.name,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, 1)
    ]


def as_json(record: dict, ascii_only: bool = True) -> str:
    sanitized = {
        k: None if isinstance(v, float) and math.isnan(v) else v
        for k, v in record.items()
    }
    return json.dumps(sanitized, default=datetime.isoformat, ensure_ascii=ascii_only)


def as_lines(feed: Feed, records: list[dict]) -> list[str]:
    """Serialize records as lines in the feed's file format (JSON Lines or CSV)."""
    if feed.file_format == "json":
        return [
            as_json(record, ascii_only=bool(i % 2)) for i, record in enumerate(records)
        ]
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(feed.columns), lineterminator="\n")
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue().split("\n")[:-1]


def write_upload(
    upload_dir: Path, feed: Feed, file_name: str, records: list[dict]
) -> None:
    feed_dir = upload_dir / feed.name
    feed_dir.mkdir(parents=True, exist_ok=True)
    (feed_dir / file_name).write_text(
        "\n".join(as_lines(feed, records)) + "\n", encoding="utf-8"
    )


def create_df(
    spark: SparkSession, columns: dict[str, str], rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(columns, rows), to_ddl(columns))


def create_clean_df(spark: SparkSession, feed: Feed, rows: list[dict]) -> DataFrame:
    return clean(create_df(spark, feed.columns, rows), feed)


def write_shop_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all shop tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLES.items():
        pq.write_table(
            _to_arrow_table(columns, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _to_arrow_table(columns: dict[str, str], rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns.items()]
    )
    return pa.Table.from_pylist(rows, schema)


class EdgeCaseDataGenerator:
    """Generate random low-cardinality tables with many ties, duplicates, nulls and boundary values."""

    CUSTOMERS = ["GUEST"] * 9 + [
        "C1",
        " C1 ",
        "c1",
        "\tC1",
        "\xa0C1",
        "",
        "  ",
        "Ｃ",
        "😀",
        None,
    ]
    UNREADABLE = [
        None,
        "",
        "n/a",
        "2025",
        "2025-02-30",
        "09/03/2025 01:30",
        "2025-03-09T01:30:00Z",
    ]
    BROKEN = [
        "",
        "  ",
        "null",
        "17",
        "[]",
        '[{"a": 1}]',
        '{"a": "cut',
        '{"a": 1} x',
        "{}",
        "{}{}",
    ]
    MISFITS = [
        None,
        "unknown",
        "7",
        7,
        2**31,
        1.5,
        True,
        ["x"],
        "x" * 21,
        "😀" * 20,
        "y" * 101,
    ]

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.makers = {
            WEBLOGS: self.hit,
            TRANSACTIONS: self.order,
            REVIEWS: self.review,
            SOCIAL: self.post,
        }

    def tables(self, rows: int = 400) -> dict[str, list[dict]]:
        stored_by_id = {
            row["transaction_id"]: row for row in self.records(TRANSACTIONS, 15)
        }
        return {f"raw_{feed.name}": self.records(feed, rows) for feed in FEEDS} | {
            "upload_lines": [
                line for feed in FEEDS for line in self.uploads(feed, rows // 10)
            ],
            "topic_messages": self.messages(rows),
            "stored_transactions": [
                row
                | {
                    "timestamp": row["order_date"],
                    "ingested_at": self.pick(START, None),
                }
                for key, row in stored_by_id.items()
                if key is not None
            ],
        }

    def pick(self, *values):
        return self.random.choice(values)

    def mostly(self, default, *edge_cases):
        return default if self.random.random() < 0.85 else self.pick(*edge_cases)

    def name(self, prefix: str, cardinality: int) -> str | None:
        return self.mostly(
            f"{prefix}{self.random.randrange(cardinality)}", None, "", prefix.lower()
        )

    def customer(self) -> str | None:
        return self.pick(*self.CUSTOMERS, *[f"C{self.random.randrange(30)}"] * 8)

    def time(self) -> datetime:
        timestamp = at(
            days=self.pick(0, 0, 0, 0, 1, 7, 8, -9),
            minutes=15 * self.random.randrange(8),
        )
        return self.mostly(
            timestamp,
            timestamp + timedelta(microseconds=1),
            timestamp.replace(year=1969),
        )

    def time_text(self) -> str | None:
        timestamp = self.time()
        return self.mostly(
            timestamp.isoformat(self.pick("T", " ")), "2025-03-09", *self.UNREADABLE
        )

    def hit(self) -> dict:
        return {
            "timestamp": self.time_text(),
            "customer_id": self.customer(),
            "session_id": self.name("S", 25),
            "ip_address": self.pick("gateway", None, self.name("10.0.0.", 150)),
            "page": self.mostly(
                self.pick("/product", "/cart", "/checkout"), "/CART", "", None
            ),
            "status_code": self.mostly(
                self.pick(200, 200, 503), 399, 400, 499, 500, 599, 600, None
            ),
            "response_time_ms": self.mostly(
                self.random.randint(1, 9), 0, -1, 2**31, None
            ),
            "device": self.pick("mobile", "Mobile", "", 'a "b", c', None),
            "country": self.pick("NA", "DE", None),
            "bytes_transferred": self.pick(0, 2**33, None),
        }

    def order(self) -> dict:
        amounts = (1.0, 1.01, 1.005, 2.675, 0.0001, 0.00005, 25000.0, 1234567.89)
        return {
            "transaction_id": self.name("T", 200),
            "customer_id": self.customer(),
            "product_id": self.mostly(self.name("P", 25), "P" * 21),
            "product_name": self.pick(
                '12" wide', "a, b", " é ", "NA", "\\N", "#1", "a\\", None
            ),
            "category": self.pick(
                "Games", "Games", "games", 'Café, "Tea"', "", " ", None
            ),
            "quantity": self.mostly(self.random.randint(1, 3), 0, -1, None),
            "unit_price": self.mostly(self.pick(*amounts), -1.005, NAN, None),
            "discount_pct": self.mostly(
                self.pick(0.0, 0.0, 0.05, 0.1234), 15.0, -0.00005, None
            ),
            "total_amount": self.mostly(self.pick(*amounts), 0.0, -1.005, NAN, None),
            "payment_method": self.pick("card", "Card", "", None),
            "status": self.pick(
                "completed", "completed", "cancelled", "refunded", "Pending", None
            ),
            "order_date": self.mostly(self.time(), None),
            "delivery_date": self.mostly(self.time(), None),
            "shipping_country": self.pick("NA", None),
            "shipping_city": self.pick("A", "B", None),
        }

    def review(self) -> dict:
        return {
            "review_id": self.name("R", 200),
            "customer_id": self.customer(),
            "product_id": self.name("P", 30),
            "rating": self.mostly(self.random.randint(1, 5), 0, 6, -3, None),
            "review_text": self.pick(
                "", " ", "GOOD one", 'a\r\n"b"\\', "\\N", "نعم 😀", None
            ),
            "helpful_votes": self.pick(0, 2**31, None),
            "verified_purchase": self.pick(True, False, None),
            "review_date": self.time_text(),
            "language": self.pick("en", "ar", None),
        }

    def post(self) -> dict:
        tags = [
            self.pick("#É", "#é", self.name("#T", 20))
            for _ in range(self.random.randrange(5))
        ]
        return {
            "post_id": self.name("O", 200),
            "customer_id": self.customer(),
            "platform": self.mostly("forum", "Forum", "", None),
            "content": self.mostly("so good 😀", "", None),
            "sentiment": self.pick("positive", "negative", "neutral", "POSITIVE", None),
            "hashtags": self.mostly(tags, None),
            "likes": self.mostly(3, 2**40, -1, None),
            "shares": self.pick(1, None),
            "posted_at": self.time_text(),
            "is_mention": self.pick(True, None),
        }

    def records(self, feed: Feed, count: int) -> list[dict]:
        rows = [self.makers[feed]() for _ in range(count)]
        return rows + self.random.choices(rows[:5], k=count // 4)

    def damaged(self, text: str) -> str:
        """Return the JSON text, occasionally with malformed syntax, a missing field or a wrong type."""
        record = json.loads(text)
        field = self.pick(*record)
        return self.mostly(
            text,
            self.pick(*self.BROKEN),
            json.dumps(record | {field: self.pick(*self.MISFITS)}),
            json.dumps(record | {field: self.pick(*self.MISFITS)}),
            json.dumps({k.upper() if k == field else k: v for k, v in record.items()}),
            json.dumps({"origin": record, "rate": self.pick(1, 0.5)} | record),
        )

    def uploads(self, feed: Feed, count: int) -> list[dict]:
        rows = []
        for file_name in (
            f"{feed.name}.txt",
            f"_{feed.name} 50%+[1]/é",
            f"00{FEEDS.index(feed)}",
        ):
            lines = as_lines(feed, self.records(feed, count))
            if feed.file_format == "json":
                lines = [self.damaged(line) for line in lines]
            else:
                lines += [
                    "",
                    " ",
                    lines[0],
                    lines[1] + ",gift",
                    "T9,C1",
                    'T8,C1,"",,,1.5,2d,,NaN',
                ]
            rows += make_upload_rows(feed, file_name, lines)
        return rows

    def messages(self, count: int) -> list[dict]:
        arrival_dates = [
            datetime(2025, 3, 30),
            datetime(2025, 3, 31),
            datetime(2025, 4, 3),
            datetime(2025, 4, 4),
        ]
        topic_payloads = [(topic, "{}") for topic in ("heartbeats", "Weblogs", "")] + [
            ("social", None)
        ]
        for feed in FEEDS:
            topic_payloads += [
                (feed.name, self.damaged(payload(feed, r)))
                for r in self.records(feed, count)
            ]
        self.random.shuffle(topic_payloads)
        return [
            make_message(topic, 2**32 + 3 * i, text)
            | {
                "partition_no": self.random.randrange(3),
                "arrived_at": self.pick(*arrival_dates)
                + timedelta(minutes=30 * self.random.randint(-3, 3)),
            }
            for i, (topic, text) in enumerate(topic_payloads)
        ]
