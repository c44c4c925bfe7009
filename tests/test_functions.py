"""Column functions on small hand-made inputs, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.dates import parse_day_first
from tallyspark.functions.missing import missing_to_null, nan_to_null
from tallyspark.functions.numeric import round_half_even
from tallyspark.functions.text import standardize, strip_whitespace, title_case


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("t-shirt", "T-Shirt"),
        ("men's wear", "Men'S Wear"),
        ("4k tv", "4K Tv"),
        ("UPI", "Upi"),
        ("\t new  DELHI\n", "New  Delhi"),
        ("PORT ÉLAN", "Port Élan"),
        ("   ", ""),
        ("", ""),
        ("\x1c\x1dabc\x1f", "Abc"),
        ("　ashford bay ", "Ashford Bay"),
        (None, None),
    ],
)
def test_standardize(spark, raw, expected):
    got = one_column(spark, [raw]).select(standardize(F.col("v"))).first()[0]
    assert got == expected


def test_title_case_is_idempotent(spark):
    values = ["t-shirt", "men's wear", "o'donnell springs", "brookhaven-on-tarn", "st. aubrey"]
    df = one_column(spark, values).select(title_case(F.col("v")).alias("a"))
    twice = df.select("a", title_case(F.col("a")).alias("b")).collect()
    assert all(r.a == r.b for r in twice)


def test_strip_keeps_inner_space(spark):
    got = one_column(spark, ["  a \t b  "]).select(strip_whitespace(F.col("v"))).first()[0]
    assert got == "a \t b"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("3/4/2024", dt.datetime(2024, 4, 3)),
        ("03-04-2024", dt.datetime(2024, 4, 3)),
        ("2024-04-03", dt.datetime(2024, 4, 3)),
        ("3 Apr 2024", dt.datetime(2024, 4, 3)),
        (" 03/04/2024 ", dt.datetime(2024, 4, 3)),
        ("03/04/2024 13:05:09", dt.datetime(2024, 4, 3, 13, 5, 9)),
        ("2024-04-03 7:5:9", dt.datetime(2024, 4, 3, 7, 5, 9)),
        ("31/02/2024", None),
        ("04/13/2024", None),
        ("03/04/24", None),
        ("00/04/2024", None),
        ("03/04/2024 25:00:00", None),
        ("junk", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_day_first(spark, text, expected):
    got = one_column(spark, [text]).select(parse_day_first(F.col("v"))).first()[0]
    assert got == expected


def test_single_layout_rejects_others(spark):
    df = one_column(spark, ["3/4/2024", "2024-04-03", "3/4/2024 10:00:00"])
    got = [r[0] for r in df.select(parse_day_first(F.col("v"), ("d/M/yyyy",), False)).collect()]
    assert got == [dt.datetime(2024, 4, 3), None, None]


def test_parse_result_type_has_no_time_zone(spark):
    df = one_column(spark, ["3/4/2024"]).select(parse_day_first(F.col("v")).alias("d"))
    assert df.schema["d"].dataType.simpleString() == "timestamp_ntz"


@pytest.mark.parametrize(
    "x, expected",
    [(0.125, 0.12), (0.375, 0.38), (1.015, 1.01), (8.345, 8.35), (-0.125, -0.12), (2.5, 2.5)],
)
def test_round_half_even(spark, x, expected):
    got = one_column(spark, [x], "double").select(round_half_even(F.col("v"), 2)).first()[0]
    assert got == expected


def test_missing_tokens(spark):
    values = ["N/A", "NA", "null", "NULL", "None", "nan", "#N/A", "n/a", "", " N/A", "Pune"]
    got = [r[0] for r in one_column(spark, values).select(missing_to_null(F.col("v"))).collect()]
    assert got == [None] * 9 + [" N/A", "Pune"]


def test_nan_is_null(spark):
    df = one_column(spark, [float("nan"), 1.0, None], "double")
    assert [r[0] for r in df.select(nan_to_null(F.col("v"))).collect()] == [None, 1.0, None]
