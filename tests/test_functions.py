"""Tests for type conversions, durations and exact sums."""

import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from farelake.functions.columns import fingerprint, alias_columns, text
from farelake.functions.convert import convert, parse_text
from farelake.functions.exact import (
    exact_linear_combination,
    exact_sum,
    merge_totals,
    round_to_cents,
    total_to_double,
)
from farelake.functions.times import TRIP_MINUTES, floor_div
from farelake.session import local_frame
from tests.support import collect_rows, collect_sorted_values

# Synthetic input strings, both valid and malformed, mapped to their expected values for each target type.
TEXT_CASES = {
    "double": {
        " 1.5 ": 1.5,
        "-.5e1": -5.0,
        "7.": 7.0,
        **dict.fromkeys(["NaN", "1e999", "7d", "1,5", "1\n"]),
    },
    "int": {
        "7.0": 7,
        "-2.9": -2,
        "1e3": 1000,
        "2147483647": 2147483647,
        "2147483648": None,
        "x": None,
        "": None,
    },
    "timestamp": {
        " 2024-02-29T23:59:59.1234567 ": datetime(2024, 2, 29, 23, 59, 59, 123456),
        "2023-02-29 00:00:00": None,
        "2024-01-01 24:00:00": None,
        "2024-01-01 00:00:00+01:00": None,
        "2024-01-01": None,
    },
    "string": {" N": " N", "": ""},
}


@pytest.mark.parametrize("target", TEXT_CASES)
def test_parse_text_returns_typed_value_or_null(spark, target):
    df = local_frame(
        spark, [(raw_value,) for raw_value in TEXT_CASES[target]], "cell string"
    )
    assert (
        dict(
            collect_sorted_values(df, "cell", f"{parse_text('cell', target)} AS value")
        )
        == TEXT_CASES[target]
    )


@pytest.mark.parametrize(
    ("value", "target", "expected"),
    [
        ("4294967295L", "int", None),
        ("double('NaN')", "int", None),
        ("-3.9D", "int", -3),
        ("float('-Infinity')", "double", None),
        ("12.50BD", "double", 12.5),
        ("DATE '2024-01-02'", "timestamp", datetime(2024, 1, 2)),
        ("1700000000L", "timestamp", None),
        ("TIMESTAMP '2024-01-02 03:04:05'", "double", None),
        ("array(1)", "int", None),
        ("1", "string", "1"),
    ],
)
def test_convert_casts_based_on_source_type(spark, value, target, expected):
    df = spark.sql(f"SELECT {value} AS value")
    assert collect_sorted_values(
        df, convert("value", df.schema[0].dataType, target)
    ) == [expected]


def test_trip_minutes_round_half_up_for_every_duration(spark):
    trips_df = spark.range(-100, 86_500).selectExpr(
        "id",
        "timestamp_micros(-100000) AS pickup_datetime",
        "timestamp_seconds(id - 1) AS dropoff_datetime",
    )
    assert trips_df.filter(f"{TRIP_MINUTES} != round(id / 60, 2)").isEmpty()


def test_floor_div_rounds_negative_values_down(spark):
    assert collect_sorted_values(spark.range(-7, 7), floor_div("id", 3)) == [
        number // 3 for number in range(-7, 7)
    ]


def test_text_escapes_literals_and_fingerprint_distinguishes_null_positions(spark):
    unescaped_text = "it's a back\\slash"
    hashes_differ = (
        f"{fingerprint('int(NULL)', '5')} != {fingerprint('5', 'int(NULL)')}"
    )
    assert collect_sorted_values(
        spark.range(1), text(unescaped_text), hashes_differ
    ) == [(unescaped_text, True)]


def test_sums_and_means_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    amounts = [
        "1.005",
        "-1.005",
        "0.004999",
        "2.675",
        "-0.01",
        "999999999.995",
        "1000000000.125",
        "9.435",
    ]
    groups = {group: rng.choices(amounts, k=rng.randint(1, 5)) for group in range(300)}
    rows = [
        (group, index % 2, float(amount))
        for group, values in groups.items()
        for index, amount in enumerate(values)
    ]

    totals_df = (
        local_frame(spark, rows, "id int, part int, amount double")
        .groupBy("id", "part")
        .agg(*alias_columns(total=exact_sum("amount"), n="count(*)"))
        .groupBy("id")
        .agg(*alias_columns(total=merge_totals("total"), n="sum(n)"))
    )

    def compute_expected(values, divisor):
        return float(
            (sum(map(Decimal, values)) / divisor).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )

    expected = [
        (group, compute_expected(values, 1), compute_expected(values, len(values)))
        for group, values in groups.items()
    ]
    assert (
        collect_sorted_values(
            totals_df, "id", round_to_cents("total"), round_to_cents("total", "n")
        )
        == expected
    )


@pytest.mark.parametrize(
    ("amounts", "weight", "expected"),
    [
        ([None], 1, None),
        ([1e300, 1.0], 1, 1e300),
        ([1e300, -1e300, 0.25], 1, 0.25),
        ([30.25], 4 * 10**12, 1.21e14),
    ],
)
def test_exact_sum_does_not_overflow_on_extreme_amounts_or_weights(
    spark, amounts, weight, expected
):
    df = local_frame(
        spark, [(amount, weight) for amount in amounts], "amount double, weight bigint"
    )
    total_df = df.select(alias_columns(total=exact_sum("amount", "weight")))
    assert collect_sorted_values(
        total_df, total_to_double("total"), round_to_cents("total")
    ) == [(expected, expected)]


@pytest.mark.parametrize("partitions", [1, 4, 16])
def test_large_sums_are_exact_regardless_of_partition_count(spark, partitions):
    df = spark.range(100_000, numPartitions=partitions).selectExpr(
        "1000000000.01D AS billions",
        "CASE id WHEN 0 THEN 1e30 WHEN 99999 THEN -1e30 ELSE 0.01D END AS mixed",
    )
    totals_df = df.select(
        alias_columns(
            billions=exact_sum("billions"),
            mixed=exact_sum("mixed"),
            over=exact_sum("1e31"),
        )
    )
    rounded_totals = collect_sorted_values(
        totals_df,
        round_to_cents("billions"),
        round_to_cents("mixed"),
        round_to_cents("over"),
    )
    assert rounded_totals == [(100_000_000_001_000.0, 999.98, pytest.approx(1e36))]


def test_linear_combination_is_exact_for_large_amounts(spark):
    df = spark.sql("SELECT 30000000000.03D AS total, 10000000000.01D AS part")
    assert collect_sorted_values(
        df, exact_linear_combination({"total": 1, "part": -3})
    ) == [0.0]


def test_linear_combination_avoids_floating_point_error(spark):
    df = spark.sql("SELECT 0.3D AS total, 0.1D AS part, double(NULL) AS unknown")
    assert collect_rows(
        df, f"{exact_linear_combination({'total': 1, 'part': -3, 'unknown': 1})} AS gap"
    ) == [{"gap": 0.0}]
