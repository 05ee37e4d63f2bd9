"""Scalar parsing functions on small columns of text, including odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake.functions import parsing as P
from builders import CATEGORIES


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_capacity_gb(spark):
    values = ["128GB", " 256 gb", "1.5 TB", "512MB", "GB", None, "512GB / 1TB", "1TB Fusion", "128 Go", "1 To", ""]
    assert one_column(spark, values, P.capacity_gb) == [128, 256, 1536, None, None, None, 512, 1024, None, None, None]


def test_screen_inches(spark):
    assert one_column(spark, ["6.5 in", "13-inch", "6,1", "N/A", '6.1"', "16,2 pouces", None],
                      P.first_number) == [6.5, 13, 6, None, 6.1, 16, None]


def test_standardize_category(spark):
    def fn(c):
        return P.standardize_category(c, CATEGORIES)

    values = [" IPHONE ", "apple watch", "toaster", None, "Apple  Watch", "airpods", "cables & adapters", "",
              "iPhone ", "écouteurs"]
    assert one_column(spark, values, fn) == ["iPhone", "Apple Watch", "Toaster", None, "Apple  Watch", "AirPods",
                                             "Cables & Adapters", "", "Iphone ", "Écouteurs"]


def test_price_tier_bounds(spark):
    values = [499.99, 500.0, 999.99, 1000.0, 1999.99, 2000.0, None]
    assert one_column(spark, values, P.price_tier, "double") == ["Budget", "Mid-Range", "Mid-Range", "Premium",
                                                                 "Premium", "Luxury", None]


def test_plain_numbers(spark):
    values = ["1530.49", "899", " 799 ", "1,299.00", "$499", "1 099,00", "899.99 EUR", "N/A", None, "-1", "free",
              "4,5", "1.2e6", "+3.5"]
    assert one_column(spark, values, P.plain_decimal) == [1530.49, 899, 799, None, None, None, None, None, None,
                                                          -1, None, None, None, 3.5]
    ints = ["12", "09", "1,234", "12k", "-3", "", None, "1.0", "99999999999"]
    assert one_column(spark, ints, P.plain_integer) == [12, 9, None, None, -3, None, None, None, None]
    assert one_column(spark, ints, lambda c: P.plain_integer(c, "bigint"))[-1] == 99999999999


def test_integer_part(spark):
    values = ["2020.0", " 2021", "n/a", "20l9", "", None, "2020.9"]
    assert one_column(spark, values, P.integer_part) == [2020, 2021, None, None, None, None, 2020]


def test_trading_day(spark):
    import datetime as dt
    values = ["2021-7-4", "2019-02-30", "2020/03/05", "05/03/2020", "", "not-a-date", None, "2020-02-29",
              "2021-07-04"]
    assert one_column(spark, values, P.trading_day) == [dt.date(2021, 7, 4), None, None, None, None, None, None,
                                                        dt.date(2020, 2, 29), dt.date(2021, 7, 4)]


@pytest.mark.parametrize("cpu,expected", [("M1", True), ("M2 Pro", True), ("m3", True), (" M4 Max ", True),
                                          ("Core i7", False), ("A17 Pro", False), (None, False), ("M12", False),
                                          ("MX", False)])
def test_m_series(spark, cpu, expected):
    assert one_column(spark, [cpu], P.is_m_series) == [expected]


def test_quarter_of_month(spark):
    assert one_column(spark, [1, 3, 4, 6, 7, 9, 10, 12, 0, 13, None], P.quarter_of_month, "int") == \
        [1, 1, 2, 2, 3, 3, 4, 4, None, None, None]


def test_numbers_with_a_trailing_line_break_are_not_plain(spark):
    row = spark.createDataFrame([("899\n",)], "t string").select(
        P.plain_decimal("t"), P.plain_integer("t"), P.integer_part("t"), P.trading_day(F.lit("2021-01-01\n"))).first()
    assert tuple(row) == (None, None, None, None)


def test_any_number_of_categories_is_allowed(spark):
    names = [f"Line {i}x" for i in range(10_001)]
    rows = spark.createDataFrame([(" LINE 10000X ",), ("line 3",)], "t string").select(P.standardize_category("t", names)).collect()
    assert [r[0] for r in rows] == ["Line 10000x", "Line 3"]
