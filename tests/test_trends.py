"""Delivery-quality trends and exact positions on small and large made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import CATEGORIES, product, products_df, quote, quotes_df
from marketlake.operators import trends
from marketlake.operators.products import type_products
from marketlake.operators.quotes import type_quotes
from marketlake.operators.ranking import number_rows

D1, D2, D3 = dt.date(2024, 12, 2), dt.date(2024, 12, 9), dt.date(2024, 12, 16)


def test_loads_are_judged_alone(spark):
    products = [product("P1", price=None, run_date="2024-12-02"), product("P1", price=None, run_date="2024-12-02"),
                product("P2", run_date="2024-12-02"), product("P1", run_date="2024-12-09"), product(None, run_date="2024-12-09"),
                product(None, run_date="2024-12-09")]
    quotes = [quote(ticker="OTHER", run_date="2024-12-02"), quote(volume="-1", run_date="2024-12-09")]
    rows = trends.reject_trend(type_products(products_df(spark, products), CATEGORIES), type_quotes(quotes_df(spark, quotes)),
                               CATEGORIES, ("AAPL",)).collect()
    got = {(r.feed, r.run_date, r.code): (r.rows_checked, r.rows_rejected, r.rejected_share, r.share_change) for r in rows}
    assert len(got) == len(rows) == 40
    assert got["products", D1, "price_null"] == (2, 1, 0.5, None)
    assert got["products", D2, "price_null"] == (3, 0, 0.0, -0.5)
    assert got["products", D2, "any"][:2] == (3, 2)
    assert got["quotes", D1, "any"] == (0, 0, None, None)
    assert got["quotes", D2, "volume_negative"] == (1, 1, 1.0, None)


def test_rejected_products_are_followed_to_their_cure(spark):
    rows = [product("cured", price="0", run_date="2024-12-02"), product("cured", run_date="2024-12-09"), product("fine"),
            product("again", rating=None, run_date="2024-12-02"), product("again", run_date="2024-12-09"),
            product("again", price=None, rating="9", run_date="2024-12-16"), product(None, price="0")]
    got = {r.product_id: tuple(r)[1:] for r in trends.reject_followup(
        type_products(products_df(spark, rows), CATEGORIES), CATEGORIES, dt.date(2025, 1, 15)).collect()}
    assert got == {"cured": (D1, D1, 1, ["price_out_of_range"], D2),
                   "again": (D1, D3, 2, ["price_null", "rating_out_of_range"], None)}


@pytest.mark.parametrize("descending", [False, True])
def test_positions_of_many_rows_with_other_columns(spark, descending):
    rows = spark.range(500_000, numPartitions=7).select(
        F.pmod(F.hash("id"), F.lit(1000)).alias("k"), "id", F.repeat(F.lit("x"), F.pmod("id", F.lit(40)).cast("int")).alias("payload"))
    order = [F.desc("k") if descending else F.asc("k"), F.asc("id")]
    got = number_rows(rows, [], order, num_partitions=9)
    expected = rows.select("id", F.row_number().over(Window.orderBy(*order)).alias("expected"))
    assert got.join(expected, "id").where("position = expected").count() == 500_000


def test_suspicious_prices_by_hand(spark):
    from marketlake.operators.insights import suspicious_prices
    from marketlake.operators.rollups import pricing_yearly
    prices = [("a", "iPad", 2020, 100.0), ("b", "iPad", 2020, 120.0), ("c", "iPad", 2020, 1000.0), ("d", "iPad", 2020, 20.0),
              ("e", "iPad", 2021, 9.0), ("f", "iMac", 2020, 500.0), ("g", "iMac", 2020, 99.0)]
    rows = spark.createDataFrame(prices, "product_id string, category string, release_year int, price double").selectExpr(
        "*", "4.0D AS rating", "0 AS is_premium", "0 AS is_luxury")
    found = suspicious_prices(rows, pricing_yearly(rows, exact_median=True)).collect()
    # The middle iPad of 2020 costs 100, the lower of the two iMacs 99.
    assert {tuple(r)[:1] + tuple(r)[3:] for r in found} == {("c", 1000.0, 100.0, 310.0, 110.0), ("d", 20.0, 100.0, 310.0, 110.0),
                                                          ("f", 500.0, 99.0, 299.5, 99.0)}


def test_changed_products_by_hand(spark):
    from marketlake.operators.audit import changed_products
    schema = "product_id string, price double, cpu string, run_date string, ingestion_ts int"
    before = spark.createDataFrame([("a", 1.0, None, "d1", 1), ("b", 2.0, "x", "d1", 1), ("c", 3.0, "x", "d1", 1), ("d", 4.0, None, "d2", 1)], schema)
    after = spark.createDataFrame([("a", 1.0, None, "d1", 9), ("b", 2.0, "y", "d1", 1), ("d", 5.0, None, "d1", 1), ("e", 6.0, None, "d2", 1)], schema)
    assert {tuple(r) for r in changed_products(before, after).collect()} == {
        ("b", 2.0, 2.0, "d1"), ("c", 3.0, None, None), ("d", 4.0, 5.0, "d1"), ("e", None, 6.0, "d2")}
