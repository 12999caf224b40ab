"""Fuzz the decoders with synthetic, randomly mutated JSON and compare with Python's parser."""

import json
import random
import re
from datetime import datetime

import pytest

from tests.shop import (
    as_json,
    create_df,
    hit,
    make_message,
    order,
    payload,
    post,
    review,
)
from tillworks.schemas import FEEDS, REVIEWS, SOCIAL, TRANSACTIONS, WEBLOGS
from tillworks.sources.tables import MESSAGE_COLUMNS
from tillworks.streaming.messages import decode

VALID_RECORDS = {
    WEBLOGS: hit(),
    TRANSACTIONS: order(),
    REVIEWS: review(),
    SOCIAL: post(hashtags=["#a"]),
}

VALUES = [
    *[
        "null",
        "true",
        "0",
        "-0",
        "7",
        "07",
        "7.0",
        "7e0",
        "-1.5E+300",
        "1e999",
        "1e-999",
        "9" * 60,
    ],
    *[
        "2147483647",
        "2147483648",
        "0." + "1" * 60,
        '""',
        '"7"',
        '"NaN"',
        '"true"',
        '"\\u0000"',
    ],
    *[
        '"2025-03-09"',
        '"\\ud83d\\ude00"',
        f'"{"x" * 51}"',
        "[]",
        '[1, "a", null, [2]]',
        "{}",
    ],
    *['{"a": 1, "a": 2}', '{"likes": 1}', "[" * 200 + "]" * 200],
]
FUZZ_FRAGMENTS = [*'{}[]",:\\ \t0e.-\x00﻿', "//", "NaN", '],"closed":true}', '],"x":[1']
PYTHON_TYPES = {
    "string": [str],
    "int": [int],
    "double": [int, float],
    "boolean": [bool],
}


def damaged(text, rng):
    fields = [(name, json.dumps(value)) for name, value in json.loads(text).items()]
    for _ in range(rng.randrange(3)):
        index = rng.randrange(len(fields))
        name = rng.choice([fields[index][0]] * 4 + [f"extra{index}"])
        fields[index] = (name, rng.choice(VALUES))
    text = "{" + ", ".join(f'"{name}": {value}' for name, value in fields) + "}"
    pos = rng.choice([0, len(text), *rng.choices(range(len(text)), k=4)])
    fragment = rng.choice(FUZZ_FRAGMENTS)
    variants = [
        text[:pos],
        text[:pos] + text[pos + 1 :],
        text[:pos] + fragment + text[pos:],
    ]
    return rng.choice([text] * 4 + variants)


def parse_json_object(text):
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_valid_timestamp(value):
    pattern = r"(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d):(\d\d)(?:\.\d{1,6})?)?"
    match = isinstance(value, str) and re.fullmatch(pattern, value)
    try:
        return bool(match and datetime(*map(int, match.groups("0"))))
    except ValueError:
        return False


def reason(feed, text):
    record = parse_json_object(text)
    if record is None:
        return "bad_json"
    if not feed.message_fields.keys() <= record.keys():
        return "missing_field"
    if not is_valid_timestamp(record["timestamp"]):
        return "bad_time"
    typed_values = [
        (record[name], t)
        for name, t in feed.message_fields.items()
        if t in PYTHON_TYPES
    ]
    for value, sql_type in typed_values:
        if value is not None and type(value) not in PYTHON_TYPES[sql_type]:
            return "bad_value"
        if sql_type == "int" and not -(2**31) <= (value or 0) < 2**31:
            return "bad_value"
    if any(
        len(record[name] or "") > limit for name, limit in feed.live.max_lengths.items()
    ):
        return "too_long"
    return "null_key" if record[feed.id_column] is None else None


def test_fuzzed_message_rejection_reasons_match_python_reference(spark):
    rng = random.Random(0)
    cases = [
        (f, damaged(payload(f, VALID_RECORDS[f]), rng))
        for f in FEEDS
        for _ in range(3_000)
    ]
    rows = [
        make_message(feed.name, offset, text)
        for offset, (feed, text) in enumerate(cases)
    ]
    decoded_df = decode(
        create_df(spark.newSession(), MESSAGE_COLUMNS, rows), FEEDS, extras=["hashtags"]
    )
    actual = dict(decoded_df.select("offset_no", "reason").collect())
    comparisons = [
        (actual[n], reason(feed, text), text) for n, (feed, text) in enumerate(cases)
    ]
    assert [
        comparison for comparison in comparisons if comparison[0] != comparison[1]
    ] == []


@pytest.fixture
def lines():
    rng = random.Random(1)
    valid_line = as_json(dict.fromkeys(SOCIAL.columns) | VALID_RECORDS[SOCIAL])
    return [
        valid_line,
        *filter(str.strip, (damaged(valid_line, rng) for _ in range(5_000))),
    ]
