"""Test money and time expressions against Python's exact arithmetic."""

import random
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import count

from tests.shop import NAN, create_df
from tillworks.functions import money, times


def round_half_away_from_zero(value: Fraction, places: int = 2) -> float:
    units = int(abs(value) * 10**places + Fraction(1, 2))
    return float(Fraction(units if value >= 0 else -units, 10**places))


def as_printed(amount: float) -> Fraction:
    return Fraction(repr(amount))


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_and_means_are_exact_regardless_of_partitioning(spark, partitions):
    rng = random.Random(0)
    groups = [
        [1.005],
        [1.0, 1.01],
        [-1.0, -1.01],
        [0.1] * 3,
        [1e15, 0.005, -1e15],
        [0.0049999],
    ]
    groups += [
        [
            round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 9), rng.randint(0, 7))
            for _ in range(9)
        ]
        for _ in range(200)
    ]
    rows = [
        {"group": n, "amount": a}
        for n, amounts in enumerate(groups)
        for a in [*amounts, None]
    ]
    amounts_df = create_df(
        spark, {"group": "int", "amount": "double"}, rows
    ).repartition(partitions)
    total = money.exact_sum("amount")
    result_df = amounts_df.groupBy("group").agg(
        money.as_decimal(total),
        money.round_total(total),
        money.mean_amount(total, count("amount")),
    )
    for group, exact, rounded, mean in result_df.collect():
        expected = sum(map(as_printed, groups[group]))
        assert exact == expected
        assert (rounded, mean) == (
            round_half_away_from_zero(expected),
            round_half_away_from_zero(expected / len(groups[group])),
        )


def test_sum_without_finite_values_is_null(spark):
    rows = [{"amount": amount} for amount in (None, NAN, float("inf"))]
    amounts_df = create_df(spark, {"amount": "double"}, rows)
    assert (
        amounts_df.agg(money.round_total(money.exact_sum("amount"))).first()[0] is None
    )


def test_percent_of_total_avoids_double_rounding(spark):
    cases = [
        (1.0, 3.0, 33.33),
        (1.0, 32.0, 3.13),
        (-1.0, 32.0, -3.13),
        (1.0, 0.0, None),
    ]
    cases.append((31_249_999.99, 1e9, 3.12))
    rows = [{"part": part, "whole": whole} for part, whole, _ in cases]
    part, whole = (
        money.build_total(*money.split_amount(name).values())
        for name in ("part", "whole")
    )
    percentages_df = create_df(
        spark, {"part": "double", "whole": "double"}, rows
    ).select(money.percent_of_total(part, whole))
    assert [row[0] for row in percentages_df.collect()] == [
        expected for _, _, expected in cases
    ]


def test_order_totals_keep_full_precision_until_rounding(spark):
    finite_cases = [
        (1, 1.005, 0.0),
        (1, 50.0, 0.0001),
        (1, 49.9999, 0.9999),
        (3, 2.5, 15.0),
        (2**31 - 1, 1e12, 0.5),
        (1, 1.0049999999999, 0.0),
        (1, 1.005, 1e-30),
        (1, -1.005, -1e-30),
        (7, 0.1 + 0.2, 1 / 3),
        (2**31 - 1, 123456.78901234567, 0.12345678901234568),
        (1, 1e20, 0.0),
        (3, 1.1e33, 0.1),
        (5, 1e300, 1.0),
        (10**9, 1e-20, -1e17),
        (2, 3.0, 1e40),
    ]
    invalid_cases = [(1, None, 0.0), (1, 1.0, NAN), (1, float("inf"), 0.0)]
    columns = {"quantity": "int", "price": "double", "discount": "double"}
    orders_df = create_df(
        spark,
        columns,
        [dict(zip(columns, case)) for case in finite_cases + invalid_cases],
    )
    expected = [
        round_half_away_from_zero(q * as_printed(p) * (1 - as_printed(d)))
        for q, p, d in finite_cases
    ]
    totals_df = orders_df.select(
        money.check_total(*columns, charged="price")["expected"]
    )
    assert [row[0] for row in totals_df.collect()] == expected + [None] * len(
        invalid_cases
    )


def test_parse_timestamp_accepts_only_valid_iso_strings(spark):
    valid = [
        "2024-02-29",
        "2025-03-09T02:30:00",
        "2025-03-09 02:30:00.5",
        "1500-01-01T23:59:59.999999",
    ]
    invalid = [
        *[
            "",
            "2025",
            "2025-3-9",
            "2025-02-30",
            "0000-01-01",
            " 2025-03-09",
            "2025-03-09\n",
        ],
        *[
            "2025-03-09T02:30",
            "2025-03-09T24:00:00",
            "2025-03-09T02:30:60",
            "2025-03-09T02:30:00Z",
        ],
        *[
            "2025-03-09T02:30:00.",
            "2025-03-09T02:30:00.1234567",
            "٢٠٢٥-٠٣-٠٩",
            "today",
            None,
        ],
    ]
    df = create_df(
        spark, {"text": "string"}, [{"text": text} for text in valid + invalid]
    )
    actual = [
        row[0]
        for row in df.select(
            times.format_iso_timestamp(times.parse_timestamp("text"))
        ).collect()
    ]
    expected = ["2024-02-29T00:00:00", *[text.replace(" ", "T") for text in valid[1:]]]
    assert actual == expected + [None] * len(invalid)


def test_time_arithmetic_ignores_session_timezone_dst_transition(spark):
    before_dst = datetime(2025, 3, 9, 1, 59)
    in_dst_gap = datetime(2025, 3, 9, 2, 44, 0, 1)
    df = spark.range(1).select(times.timestamp_literal(in_dst_gap).alias("time"))
    start, seconds = df.select(
        times.period_start("time", timedelta(minutes=15)),
        times.seconds_between(times.timestamp_literal(before_dst), "time"),
    ).first()
    assert (start, seconds) == (
        datetime(2025, 3, 9, 2, 30),
        Fraction(2_700_000_001, 10**6),
    )
