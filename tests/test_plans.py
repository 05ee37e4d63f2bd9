"""Physical plan shapes the library relies on for scale, and results that do not depend on layout."""

from __future__ import annotations

import re

import pytest

from marketlake.operators import rollups, serving
from marketlake.plans import jobs, queries
from marketlake.plans.study import Study
from marketlake.sources.feeds import Feeds


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    """The formatted explain text, which lists each scan's full pushed filters and read schema."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def rows(df) -> list:
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


def test_run_date_filter_and_ticker_filter_reach_the_scan(spark, base):
    text = formatted(queries.study(spark, base, "2024-12-16").silver_quotes)
    assert "PushedFilters" in text
    assert re.search(r"LessThanOrEqual\(day,16\)", text)
    assert "EqualTo(Ticker,AAPL)" in text


def test_descriptions_are_never_read(spark, base):
    for df in (queries.study(spark, base).silver_products, queries.typed_products(spark, base)):
        schemas = re.findall(r"ReadSchema: struct<[^>]*>", formatted(df))
        assert schemas and all("description" not in s for s in schemas)


def test_deduplication_combines_before_the_shuffle(spark, base):
    text = plan(queries.study(spark, base).latest_product_snapshot)
    assert "partial_min" in text


def test_top_products_limit_each_group_before_the_shuffle(spark, base):
    df = queries.study(spark, base).top_products
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_typing_stays_in_generated_code(spark, base):
    text = queries.typed_products(spark, base)._jdf.queryExecution().executedPlan().toString()
    project = [line for line in text.splitlines() if "Project [" in line][0]
    assert project.lstrip("+- :").startswith("*(")


def test_row_numbering_never_uses_an_unpartitioned_window_on_rows(spark, base):
    text = queries.mart_sort(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number()" not in text
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert windows and all("_slice_rows" in line for line in windows)


def test_each_feed_is_scanned_once_for_deduplication(spark, base):
    assert formatted(queries.study(spark, base).silver_products).count("Location: InMemoryFileIndex") == 1
    assert formatted(queries.study(spark, base).silver_quotes).count("Location: InMemoryFileIndex") == 1


def test_results_do_not_depend_on_input_partitioning(spark, base):
    feeds = Feeds.load(spark, base)
    shuffled = Feeds(products=feeds.products.repartition(5), quotes=feeds.quotes.repartition(3),
                     categories=feeds.categories, tracked=feeds.tracked, primary=feeds.primary)
    a, b = Study(feeds), Study(shuffled)
    for name in ("silver_products", "reject_products", "silver_quotes", "top_products"):
        assert rows(getattr(a, name)) == rows(getattr(b, name)), name
    assert rows(rollups.price_quartiles(a.silver_products)) == rows(rollups.price_quartiles(b.silver_products))
    spec = serving.MARTS["dm_top_products"]
    ma = serving.sort_mart(a.marts()["dm_top_products"], spec, "price", "desc")
    mb = serving.sort_mart(b.marts()["dm_top_products"], spec, "price", "desc")
    assert rows(ma) == rows(mb)


def test_serving_queries_read_a_lakes_published_marts(spark, base):
    lake = jobs.published_lake(spark, base)
    for query in (queries.mart_filter, queries.mart_page, queries.page_totals, queries.price_vs_close, queries.mart_facets):
        # Means may differ in their last digit with the order in which rows were added up.
        got, want = ([[round(v, 9) if isinstance(v, float) else v for v in r] for r in rows(query(spark, source))]
                     for source in (lake, base))
        assert got == want, query.__name__
    scans = formatted(queries.mart_filter(spark, lake))
    assert scans.count("Location: InMemoryFileIndex") == 1 and "gold/dm_top_products" in scans
