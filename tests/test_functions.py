import math

import pytest
from pyspark.sql import functions as F

from pricekpi.functions import (
    is_decimal_text,
    month_start_from_text,
    next_month,
    parse_day_month_year,
    parse_iso_date_strict,
    ratio_change,
    round_half_even,
)


def _one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "value, expected",
    [(290.125, 290.12), (1.015, 1.01), (0.545, 0.55), (-0.001, 0.0), (0.125, 0.12), (2.675, 2.68)],
)
def test_round_half_even_on_binary_double(spark, value, expected):
    got = _one(spark, round_half_even, value, "double")
    assert got == expected
    assert math.copysign(1.0, got) == math.copysign(1.0, expected)


def test_round_keeps_infinity_and_null(spark):
    df = spark.createDataFrame([(float("inf"),), (float("-inf"),), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [float("inf"), float("-inf"), None]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1/2023", "2023-01-01"),
        ("01/2023", "2023-01-01"),
        ("12/2022", "2022-12-01"),
        ("13/2023", None),
        ("00/2019", None),
        ("2021-05", None),
        ("Total", None),
        (" 01/2020", None),
        ("01/2020\n", None),
        ("", None),
        (None, None),
    ],
)
def test_month_labels(spark, text, expected):
    got = _one(spark, month_start_from_text, text, "string")
    assert (got.isoformat() if got else None) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("01/12/2022", "2022-12-01"), ("1/12/2022", "2022-12-01"), ("31/02/2023", None), ("2022-12-01", None)],
)
def test_feed_dates(spark, text, expected):
    got = _one(spark, parse_day_month_year, text, "string")
    assert (got.isoformat() if got else None) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("2024-03-01", "2024-03-01"), ("2024-3-1", "fail"), ("01/03/2024", "fail"), ("2024-02-30", "fail")],
)
def test_iso_dates(spark, text, expected):
    got = _one(spark, parse_iso_date_strict, text, "string")
    assert (got.isoformat() if got else "fail") == expected


@pytest.mark.parametrize(
    "text, ok",
    [("310.5", True), ("-1", True), ("+2.5e3", True), ("1.234,56", False), ("12,5", False), ("-", False),
     ("n/d", False), ("R$ 210,00", False), ("1.", False), ("NaN", False), ("Infinity", False)],
)
def test_decimal_text(spark, text, ok):
    assert _one(spark, is_decimal_text, text, "string") is ok


def test_next_month(spark):
    df = spark.createDataFrame([("2022-12-01",), ("2023-01-31",)], "d string").select(F.to_date("d").alias("d"))
    assert [r[0].isoformat() for r in df.select(next_month("d")).collect()] == ["2023-01-01", "2023-02-01"]


def test_ratio_change_handles_zero_divisor(spark):
    rows = [(103.3, 100.0), (5.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (None, 1.0), (1.0, None)]
    df = spark.createDataFrame(rows, "cur double, prev double")
    got = [r[0] for r in df.select(round_half_even(ratio_change("cur", "prev"))).collect()]
    assert got == [0.03, float("inf"), float("-inf"), None, None, None]
