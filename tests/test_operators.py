"""Compare skew-aware operators with brute-force results on random rows, a third sharing one key."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit, spark_partition_id

from tests.shop import at, create_df
from tillworks.operators import skew
from tillworks.operators.ordered import asof_join, with_running_measures
from tillworks.operators.sessions import hits_to_spans, compact_spans, sessionize
from tillworks.operators.skew import find_hot_keys, repeated_join, salted_join
from tillworks.operators.thinning import throttle_events
from tillworks.sources.workspace import materialize

COLUMNS = {
    "id": "int",
    "key": "string",
    "time": "timestamp_ntz",
    "value": "int",
    "page": "string",
}


def make_random_rows(seed, count=150):
    rng = random.Random(seed)
    return [
        {
            "id": row_id,
            "key": rng.choice(["hot", "hot", None, *[f"k{rng.randrange(25)}"] * 3]),
            "time": at(
                minutes=15 * rng.randrange(90), microseconds=rng.choice([0, 0, 1])
            ),
            "value": rng.choice([None, None, 1, 2, -5]),
            "page": rng.choice(["/a", "/b", "/checkout"]),
        }
        for row_id in range(count)
    ]


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups.values()


def get_max_partition_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
def test_running_measures(spark, any_skew, keys):
    rows, expected = make_random_rows(1), {}
    for group in group_rows(rows, *keys):
        values = [row["value"] for row in group if row["value"] is not None]
        seen = []
        for row in reversed(group):
            previous = seen[-1] if seen else None
            seen += [row["value"]] * (row["value"] is not None)
            expected[row["id"]] = (
                sum(seen) if seen else None,
                sum(values) if values else None,
                previous,
            )
    measures = {name: {name: "value"} for name in ("so_far", "overall", "previous")}
    result = with_running_measures(
        create_df(spark, COLUMNS, rows), keys, [desc("id")], **measures
    ).collect()
    assert {
        row.id: (row.so_far, row.overall, row.previous) for row in result
    } == expected
    assert len(result) == len(rows)


def test_asof_join(spark, any_skew):
    probes = make_random_rows(2)
    events = make_random_rows(3, 400)
    probes[0]["time"] = events[0]["time"] = None
    expected = {}
    for probe in probes:
        is_joinable = probe["key"] is not None and probe["time"] is not None
        same_key = [
            e for e in events if is_joinable and e["key"] == probe["key"] and e["time"]
        ]
        candidates = [e for e in same_key if e["time"] <= probe["time"]]
        sort_keys = [
            (probe["time"] - e["time"], e["value"] is None, e["value"], e["id"])
            for e in candidates
        ]
        expected[probe["id"]] = (
            min(sort_keys)[-1] if sort_keys else None,
            len(candidates),
        )
    input_dfs = [create_df(spark, COLUMNS, rows) for rows in (probes, events)]
    result_df = asof_join(
        *input_dfs, ["key"], "time", "time", prefer=["value", "id"], count_as="seen"
    )
    assert {
        row.id: (row.match and row.match.id, row.seen) for row in result_df.collect()
    } == expected


@pytest.mark.parametrize("condensed", [False, True], ids=["hits", "condensed"])
def test_sessionize(spark, any_skew, condensed):
    rows = [row for row in make_random_rows(4) * 2 if row["key"]]
    sessions = []
    for group in group_rows(rows, "key"):
        last = None
        for row in sorted(group, key=lambda row: (row["time"], row["page"])):
            if last is None or row["time"] - last > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(row)
            last = row["time"]
    expected = []
    for session in sessions:
        first = session[0]
        last = session[-1]
        pages = {row["page"] for row in session}
        summary = (first["key"], first["time"], last["time"], len(session), len(pages))
        expected.append((*summary, first["page"], last["page"], "/checkout" in pages))
    spans_df = hits_to_spans(create_df(spark, COLUMNS, rows), "key", "time")
    result_df = sessionize(
        compact_spans(spans_df, "key") if condensed else spans_df, "key"
    )
    assert sorted(result_df.collect()) == sorted(expected)


def test_throttle_events_handles_long_event_chains(spark, any_skew):
    rows = [
        duplicates[0]
        for duplicates in group_rows(make_random_rows(5), "key", "time")
        if duplicates[0]["key"]
    ]
    expected = []
    for group in group_rows(rows, "key"):
        last_emitted_at = None
        for row in sorted(group, key=lambda row: row["time"]):
            if last_emitted_at is None or row["time"] - last_emitted_at > timedelta(
                hours=1
            ):
                expected.append(row["id"])
                last_emitted_at = row["time"]
    result_df = throttle_events(
        create_df(spark, COLUMNS, rows), ["key"], "time", timedelta(hours=1)
    )
    assert sorted(row.id for row in result_df.collect()) == sorted(expected)


def test_throttle_events_keeps_first_event_on_timestamp_ties(spark, any_skew):
    rows = [
        {"id": n, "key": "hot", "time": at(hours=n % 3)} for n in reversed(range(12))
    ]
    result_df = throttle_events(
        create_df(spark, COLUMNS, rows * 2),
        ["key"],
        "time",
        timedelta(hours=1),
        ties=["id"],
    )
    assert sorted(row.id for row in result_df.collect()) == [0, 2]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, any_skew, how):
    facts_df = create_df(spark, COLUMNS, make_random_rows(6) * 2)
    lookup_rows = [
        {"key": key, "name": "x"} for key in ("hot", "hot", "k1", "unused", None)
    ]
    lookup_df = create_df(spark, {"key": "string", "name": "string"}, lookup_rows)
    result_df = salted_join(facts_df, lookup_df, ["key"], how)
    assert Counter(result_df.collect()) == Counter(
        facts_df.join(lookup_df, "key", how).collect()
    )


def test_salted_join_rejects_mismatched_key_types_even_without_hot_keys(spark):
    with pytest.raises(TypeError, match="same types"):
        salted_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


def test_repeated_join_on_cached_facts_matches_plain_join(spark, any_skew, monkeypatch):
    monkeypatch.setattr(skew, "_WORTH_CACHING_BYTES", 0)
    facts_df = create_df(spark, COLUMNS, make_random_rows(7) * 2)
    with repeated_join(facts_df, ["key"]) as join:
        for keys in (["hot", "k1", None], ["k2", "hot", "hot"]):
            lookup_df = create_df(
                spark, {"key": "string"}, [{"key": key} for key in keys]
            )
            assert Counter(join(lookup_df).collect()) == Counter(
                facts_df.join(lookup_df, "key").collect()
            )


def test_repeated_join_keeps_salted_rows_when_shuffle_partitions_decrease(spark):
    session = spark.newSession()
    session.conf.set(skew.HOT_KEY_SETTING, "5")
    facts_df = create_df(
        session, COLUMNS, [{"id": row_id, "key": "hot"} for row_id in range(100)]
    )
    with repeated_join(facts_df, ["key"]) as join:
        session.conf.set("spark.sql.shuffle.partitions", "1")
        assert (
            join(create_df(session, {"key": "string"}, [{"key": "hot"}])).count() == 100
        )


def test_million_duplicate_rows_are_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    duplicates_df = session.range(0, 10**6, 1, 32).select((col("id") < 0).alias("key"))
    assert find_hot_keys(session.range(10**6), ["id"]) is None

    numbered_df = with_running_measures(
        duplicates_df, ["key"], ["key"], so_far={"number": lit(1)}
    )
    assert numbered_df.agg(count_distinct("number"), F.max("number")).first() == (
        10**6,
        10**6,
    )
    assert get_max_partition_share(numbered_df.filter("number > 0")) < 0.3
    assert (
        get_max_partition_share(
            salted_join(duplicates_df, duplicates_df.limit(1), ["key"])
        )
        < 0.3
    )


def test_hot_key_is_detected_in_highly_compressed_data(spark):
    duplicates_df = materialize(
        spark.range(3_000_000).select(lit("guest").alias("key"))
    )
    assert find_hot_keys(duplicates_df, ["key"]).count == 1


@pytest.mark.parametrize(
    "broadcast_limit", [10**6, 0], ids=["broadcast", "too many for that"]
)
def test_operators_handle_thousands_of_hot_keys(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_limit)
    monkeypatch.setattr(skew, "_LOOKUP_SALTS", 4)
    session = spark.newSession()
    session.conf.set(skew.HOT_KEY_SETTING, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(25_003).selectExpr("id", "id div 10 AS key")
    non_hot_df, hot_df = find_hot_keys(df, ["key"]).split(df)
    assert (non_hot_df.count(), hot_df.count()) == (3, 25_000)

    numbered_df = with_running_measures(df, ["key"], ["id"], so_far={"number": lit(1)})
    assert numbered_df.filter("number = id % 10 + 1").count() == 25_003
    assert salted_join(df, session.range(2_501).toDF("key"), ["key"]).count() == 25_003
