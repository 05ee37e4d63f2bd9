"""Mart filters, sorting, paging, totals and their error cases."""

from __future__ import annotations

import pytest

from marketlake.operators import serving as S

MONTHLY = S.MARTS["dm_stock_performance_monthly"]
TOP = S.MARTS["dm_top_products"]


def monthly_mart(spark, n):
    rows = [("AAPL", 2000 + i // 12, i % 12 + 1, float(i % 7) if i % 5 else None, i, 0.1) for i in range(n)]
    return spark.createDataFrame(rows, "ticker string, year_event int, month_event int, avg_close double, "
                                       "sum_volume bigint, avg_volatility_7d double")


def test_totals_for_empty_and_partial_pages(spark):
    empty = monthly_mart(spark, 0)
    t = S.page_totals(empty, MONTHLY, 1, 100).collect()[0]
    assert (t.total_rows, t.total_pages, t.has_next, t.has_previous) == (0, 1, False, False)
    assert S.page_mart(empty, MONTHLY, 1, 100).count() == 0
    m = monthly_mart(spark, 150)
    t2 = S.page_totals(m, MONTHLY, 2, 100).collect()[0]
    assert (t2.total_pages, t2.has_next, t2.has_previous) == (2, False, True)
    assert S.page_mart(m, MONTHLY, 2, 100).count() == 50
    assert S.page_mart(m, MONTHLY, 3, 100).count() == 0


def test_pages_concatenate_to_the_sorted_mart(spark):
    m = monthly_mart(spark, 95)
    pages = [S.page_mart(m, MONTHLY, p, 10, "avg_close", "desc").collect() for p in range(1, 11)]
    flat = [r for page in pages for r in page]
    whole = S.sort_mart(m, MONTHLY, "avg_close", "desc").orderBy("position").collect()
    assert sorted(flat, key=lambda r: r.position) == whole
    assert [r.position for r in whole] == list(range(1, 96))


def test_sort_puts_nulls_last_ascending_and_first_descending(spark):
    m = monthly_mart(spark, 30)
    asc = S.sort_mart(m, MONTHLY, "avg_close", "asc").orderBy("position").collect()
    desc = S.sort_mart(m, MONTHLY, "avg_close", "desc").orderBy("position").collect()
    assert asc[-1].avg_close is None and desc[0].avg_close is None
    assert asc[0].avg_close == 0.0
    firsts = [r for r in desc if r.avg_close is None]
    assert [(r.year_event, r.month_event) for r in firsts] == sorted((r.year_event, r.month_event) for r in firsts)


def test_errors_are_errors_not_empty_results(spark):
    m = monthly_mart(spark, 5)
    with pytest.raises(ValueError):
        S.mart_spec("dm_missing")
    assert not S.mart_exists("dm_missing") and S.mart_exists("dm_top_products")
    with pytest.raises(ValueError):
        S.filter_mart(m, MONTHLY, year=2031)
    with pytest.raises(ValueError):
        S.filter_mart(m, MONTHLY, category="iPhone")
    with pytest.raises(ValueError):
        S.sort_mart(m, MONTHLY, "no_such_column")
    with pytest.raises(ValueError):
        S.page_mart(m, MONTHLY, 0, 10)
    with pytest.raises(ValueError):
        S.page_mart(m, MONTHLY, 1, 1001)


def test_filters_use_each_marts_year_column(spark):
    top = spark.createDataFrame([("P1", "iPhone", "M", 2023, 10.0, "Budget", 4.0, 1, 2025, 1, 15),
                                 ("P2", "iPad", "M", 2022, 10.0, "Budget", 4.0, 1, 2025, 1, 15)],
                                "product_id string, category string, model_name string, release_year int, "
                                "price double, price_tier string, rating double, review_count bigint, "
                                "year int, month int, day int")
    got = S.filter_mart(top, TOP, year=2023, category="iPhone")
    assert [r.product_id for r in got.collect()] == ["P1"]
    assert "year" not in got.columns
    assert S.filter_mart(top, TOP, category="iphone").count() == 0


def test_latest_year_slice_and_facets(spark):
    pricing = spark.createDataFrame([(2020, "iPad", 1), (2022, "iPhone", 1), (2021, "iPad", 1), (None, "iMac", 1)],
                                    "year_event int, category string, products_count bigint")
    assert [r.year_event for r in S.latest_year_slice(pricing, category="iPad").collect()] == [2021]
    assert S.latest_year_slice(pricing, category="Vision").count() == 0
    facets = {(r.facet, r.value): r.position for r in S.mart_facets(pricing).collect()}
    assert facets == {("year", "2020"): 1, ("year", "2021"): 2, ("year", "2022"): 3, ("category", "iMac"): 1,
                      ("category", "iPad"): 2, ("category", "iPhone"): 3}
