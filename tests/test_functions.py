import math
import random
from decimal import Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerhound.functions.clock import (
    parse_hhmmss,
    hour_of_day,
    is_night,
    is_valid_time,
    is_weekend,
)
from ledgerhound.functions.money import money_stddev, money_sum
from ledgerhound.functions.numbers import finite_or_zero, number, parse_integer


def evaluate(spark, expression, values):
    return [
        row[0]
        for row in spark.createDataFrame(pa.table({"x": list(values)}))
        .select(expression)
        .collect()
    ]


def assert_evaluates_to(spark, expression, cases: dict):
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


def test_number_parses_valid_strings_and_returns_null_otherwise(spark):
    valid = {
        "007": 7,
        "+3.50": 3.5,
        ".5": 0.5,
        "5.": 5,
        "2E-2": 0.02,
        " -4 ": -4,
        "999999999999": 1e12 - 1,
    }
    invalid = [
        *"1,200 12d 0x1F NaN inf 12:30:00 ５ 1e12 1000000000000".split(),
        "",
        " ",
        "5\n",
        "\t5",
        None,
    ]
    assert_evaluates_to(
        spark, number("x"), valid | {"0000000000000001": 1} | dict.fromkeys(invalid)
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123456789+-.eE d", max_size=7), min_size=50, max_size=100))
def test_number_matches_python_float_on_numeric_like_strings(spark, texts):
    def parse(text):
        try:
            return float(text) if abs(float(text)) < 1e12 else None
        except ValueError:
            return None

    assert evaluate(spark, number("x"), texts) == list(map(parse, texts))


def test_number_normalizes_negative_zero(spark):
    assert [
        math.copysign(1, value)
        for value in evaluate(spark, number("x"), ["-0", "-0.0"])
    ] == [1, 1]


def test_parse_integer_truncates_toward_zero(spark):
    assert_evaluates_to(
        spark, parse_integer("x"), {"2.9": 2, "-2.5": -2, "1e3": 1000, "D17": None}
    )


def test_non_finite_values_become_zero(spark):
    assert evaluate(
        spark, finite_or_zero(F.col("x")), [math.nan, math.inf, -math.inf, None, -2.0]
    ) == [0, 0, 0, 0, -2]


def test_night_includes_both_boundary_hours(spark):
    assert_evaluates_to(
        spark,
        is_night(F.col("x")),
        {65959: True, 70000: False, 215959: False, 220000: True, -1: True},
    )
    assert_evaluates_to(spark, hour_of_day(F.col("x")), {-1: -1, 9999: 0, 240000: 24})


def test_is_weekend_handles_negative_days(spark):
    assert_evaluates_to(
        spark,
        is_weekend(F.col("x")),
        {4: False, 5: True, 6: True, 7: False, -1: True, -3: False},
    )


def test_parses_and_validates_times(spark):
    assert_evaluates_to(
        spark,
        parse_hhmmss("x"),
        {"93000": 93000, "09:30:00": 93000, " 9:30:00 ": 93000, "9:30": None},
    )
    assert_evaluates_to(
        spark,
        is_valid_time(F.col("x")),
        {0: True, 235959: True, 240000: False, 126000: False, 60: False},
    )


def test_money_sum_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    amounts = [Decimal(rng.randint(-(10**9), 10**9)) / 100 for _ in range(2_000)]
    df = spark.createDataFrame(pa.table({"x": list(map(float, amounts))}))
    totals = {
        df.repartition(num_partitions).agg(money_sum(F.col("x"))).first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert totals == {float(sum(amounts))}


def test_money_sum_preserves_sub_cent_precision(spark):
    assert evaluate(spark, money_sum(F.col("x")), [1e-10, 1e-10]) == [2e-10]


def test_money_stddev_of_equal_amounts_is_exactly_zero(spark):
    constant_df = spark.range(0, 1_000, numPartitions=7).select(F.lit(0.1).alias("x"))
    assert constant_df.agg(money_stddev(F.col("x"))).first()[0] == 0
    assert evaluate(spark, money_stddev(F.col("x")), [0.1]) == [None]
