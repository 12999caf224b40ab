"""Tests for message encoding and decoding. All malformed payloads are synthetic."""

import json
from collections import Counter
from datetime import datetime
from unittest.mock import MagicMock

from pyspark.sql.functions import expr, lit

from tests.shop import (
    EdgeCaseDataGenerator,
    create_df,
    make_message,
    order,
    payload,
    post,
    write_shop_tables,
)
from tillworks.functions.json_records import may_contain_non_string
from tillworks.schemas import FEEDS, SOCIAL, TRANSACTIONS
from tillworks.sources.tables import MESSAGE_COLUMNS
from tillworks.sources.topics import FolderTopics, KafkaTopics
from tillworks.streaming.messages import decode
from tillworks.streaming.publish import encode, publish_job, run_publish_events


def sent(**values):
    return payload(TRANSACTIONS, order(), **values)


def drop_json_field(field, text):
    return json.dumps(
        {name: value for name, value in json.loads(text).items() if name != field}
    )


def test_decode_assigns_first_matching_rejection_reason(spark):
    cases = {
        None: [
            *[
                sent(),
                f" {sent()}\n",
                sent(category=None),
                sent(extra={"quantity": "x"}),
            ],
            *[sent(total_amount=-3), sent(quantity=-(2**31)), sent(status="😀" * 20)],
            *[
                sent(transaction_id=text)
                for text in ("", "7", "true", "{}", "[1]", '"', "a\n7\nb")
            ],
        ],
        "bad_json": [
            *[
                None,
                "",
                "null",
                "17",
                f"[{sent()}]",
                sent()[:-1],
                sent() + "x",
                sent() * 2,
            ],
            *[
                sent().replace("10.0", "NaN"),
                sent().replace('"', "'"),
                sent()[:-1] + ",}",
            ],
        ],
        "missing_field": [
            *[
                "{}",
                drop_json_field("status", sent(timestamp="soon")),
                sent().replace("status", "Status"),
            ],
            drop_json_field("status", sent(origin={"status": "completed"})),
        ],
        "bad_time": [
            sent(timestamp=time, quantity="x") for time in (None, "2025", 20250309, "")
        ],
        "bad_value": [
            *[
                sent(quantity=value)
                for value in ("3", "", 3.0, 2**31, True, [3], {"a": 3})
            ],
            *[sent(total_amount=value) for value in ("1.5", "NaN", "", False)],
            *[
                sent(status=value, category="x" * 51)
                for value in (7, -1.5e300, True, [], {"a": "b"})
            ],
        ],
        "too_long": [
            sent(status="x" * 21, transaction_id=None),
            sent(customer_id="C" + " " * 20),
        ],
        "null_key": [sent(transaction_id=None)],
    }
    expected = [
        (text, reason) for reason, payloads in cases.items() for text in payloads
    ]
    rows = [
        make_message("transactions", offset, text)
        for offset, (text, _) in enumerate(expected)
    ]
    decoded_df = decode(create_df(spark, MESSAGE_COLUMNS, rows), [TRANSACTIONS])
    assert (
        decoded_df.orderBy("offset_no").select("payload", "reason").collect()
        == expected
    )


def test_ip_addresses_and_ids_with_numeric_prefix_do_not_require_reparsing(spark):
    unambiguous = ["10.0.109.218", "1e4d-5377", "2025-03-09", "true love", ""]
    ambiguous = ["17", "-1.5E300", "0.25", "false", "[1]", '{"a":1}']
    df = create_df(
        spark, {"text": "string"}, [{"text": text} for text in unambiguous + ambiguous]
    )
    assert [
        row.text for row in df.filter(may_contain_non_string(["text"])).collect()
    ] == ambiguous


def test_decode_ignores_fields_from_other_topics(spark):
    text = payload(
        SOCIAL, post(), total_amount=5.0, quantity="many", session_id="x" * 101
    )
    decoded_df = decode(
        create_df(spark, MESSAGE_COLUMNS, [make_message("social", 0, text)]), FEEDS
    )
    assert decoded_df.select("record_id", "total_amount", "reason").first() == (
        "O1",
        None,
        None,
    )


def test_published_payloads_decode_to_raw_rows(spark, tmp_path):
    tables = EdgeCaseDataGenerator(seed=3).tables(rows=100)
    published = run_publish_events(
        spark, write_shop_tables(tmp_path, **tables)
    ).collect()

    def normalize_payload(topic, text):
        fields = json.loads(text)
        if topic == "transactions" and fields["timestamp"]:
            assert "T" in fields["timestamp"]
            fields["timestamp"] = datetime.fromisoformat(
                fields["timestamp"]
            ).isoformat()
        return json.dumps(fields, sort_keys=True)

    expected = [
        (
            feed.name,
            row[feed.id_column],
            row["customer_id"],
            normalize_payload(feed.name, payload(feed, row)),
        )
        for feed in FEEDS
        for row in tables[f"raw_{feed.name}"]
    ]
    assert not any("\n" in row.payload for row in published)
    decoded = [
        (*row[:3], normalize_payload(row.topic, row.payload)) for row in published
    ]
    assert Counter(decoded) == Counter(expected)


def test_infinite_amounts_are_published_as_null(spark):
    orders_df = create_df(
        spark, TRANSACTIONS.columns, [order(unit_price=float("-inf"))]
    )
    assert (
        json.loads(encode(orders_df, TRANSACTIONS).first().payload)["unit_price"]
        is None
    )


def test_republishing_assigns_new_offsets(spark, tmp_path):
    topics = FolderTopics(spark, str(tmp_path))
    posts_df = create_df(spark, SOCIAL.columns, [post()] * 20)
    assert [publish_job({SOCIAL: posts_df}, topics) for _ in range(2)] == [20, 20]
    assert (
        topics.read().select("topic", "partition_no", "offset_no").distinct().count()
        == 40
    )


def test_messages_round_trip_through_kafka_record_schema(spark):
    topics = KafkaTopics(spark, "unused", prefix="shop-")
    records_df = topics.to_records(
        create_df(spark, MESSAGE_COLUMNS, [make_message("social", 0, "é😀")])
    )
    assert records_df.first() == ("shop-social", "é😀".encode())

    broker_time = expr("TIMESTAMP '2025-03-09 02:30:00.000001Z'")
    consumed_df = records_df.withColumns(
        {"partition": lit(2), "offset": lit(2**40), "timestamp": broker_time}
    )
    arrival_time = datetime(2025, 3, 9, 2, 30, 0, 1)
    assert topics.from_records(consumed_df).first() == (
        "social",
        2,
        2**40,
        arrival_time,
        "é😀",
    )
    invalid_utf8_df = consumed_df.withColumn("value", lit(b"\xff"))
    assert topics.from_records(invalid_utf8_df).first().payload is None


def test_kafka_stream_sets_topic_offset_and_security_options(spark):
    mock_spark = MagicMock(spec=spark)
    topics = KafkaTopics(
        mock_spark, "broker", "shop-", {"kafka.security.protocol": "SSL"}
    )
    topics.stream(["social", "reviews"], max_messages=20, from_latest=True)
    assert mock_spark.readStream.format("kafka").options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker",
        "kafka.security.protocol": "SSL",
        "subscribe": "shop-social,shop-reviews",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": 20,
    }
