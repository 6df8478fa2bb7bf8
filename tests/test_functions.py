"""Column functions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wasteline import functions as W


def _eval(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_parse_number(spark):
    values = ["12", " 12.5 ", "-3", "1e3", ".5", "5.", "1,200", "12 lbs", "NaN", "12d", "0x1p3", "", None, "inf", "+7"]
    assert _eval(spark, values, W.parse_number) == [12.0, 12.5, -3.0, 1000.0, 0.5, 5.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 7.0]


def test_parse_service_date(spark):
    values = [
        "2024-10-05", "2024-10-05 14:30:00", " 2024-10-05", "10/5/2024", "10/05/2024 9:15", "2/30/2024",
        "45570", "Oct 5, 2024", "pending", None, "2024-13-01", "1/2/2024 25:00",
    ]
    got = _eval(spark, values, W.parse_service_date)
    assert got[:5] == [
        dt.datetime(2024, 10, 5), dt.datetime(2024, 10, 5, 14, 30), dt.datetime(2024, 10, 5),
        dt.datetime(2024, 10, 5), dt.datetime(2024, 10, 5, 9, 15),
    ]
    assert got[5:] == [None] * 7


def test_clean_cell_label(spark):
    # Made-up labels: tabs, ideographic and no-break spaces, tokens and a file separator.
    values = ["North ", "\tNorth　", "NA", None, " ", " South\u001f", "Main  Campus", "nan"]
    assert _eval(spark, values, W.clean_cell_label) == ["North", "North", "nan", "nan", "", "South", "Main  Campus", "nan"]


def test_normalize_header(spark):
    values = [" SERVICE  Date ", "Site Name ", "Weight (LBS)", None, "\tMaterial\nClass"]
    assert _eval(spark, values, W.normalize_header) == ["service date", "site name", "weight (lbs)", "", "material class"]


def test_missing_tokens(spark):
    values = list(W.MISSING_TOKENS) + ["", None, " ", "n.a."]
    assert _eval(spark, values, W.is_missing) == [True] * (len(W.MISSING_TOKENS) + 2) + [False, False]


@pytest.mark.parametrize(
    "x,expected", [(2.5, "3"), (-2.5, "-2"), (1234.5, "1,235"), (-1234.49, "-1,234"), (0.0, "0"), (354.5, "355")]
)
def test_format_whole(spark, x, expected):
    assert _eval(spark, [x], W.format_whole, "double") == [expected]


def test_round_metric_matches_python_round(spark):
    values = [0.12345, 0.00005, 1.00015, 24.13445, 2.675, 35.0, 23.333333333]
    assert _eval(spark, values, W.round_metric, "double") == [round(v, 4) for v in values]


def test_month_and_year_numbers(spark):
    assert _eval(spark, ["January", "march", "Sept", None, "December"], W.month_number) == [1, 1, 1, 1, 12]
    assert _eval(spark, ["2025", "FY", "2024.0", None, "2O25"], W.year_number) == [2025.0, 2024.0, 2024.0, 2024.0, 2024.0]


def test_scaled_ratio_zero_denominator(spark):
    df = spark.createDataFrame([(10.0, 2.0), (5.0, 0.0)], "a double, b double")
    assert [r[0] for r in df.select(W.scaled_ratio("a", "b")).collect()] == [3.5, None]
