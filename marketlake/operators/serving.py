"""Serving operators over the published marts: filter, sort, page, totals and chart series.

The operators take a mart as a DataFrame, wherever it comes from (a catalog
table, a Parquet folder, a database read or a lazily computed refined
table), together with its :class:`MartSpec`.  Row numbering for sorted or
paged output uses :func:`marketlake.operators.ranking.number_rows`, so even a
large mart is never pulled into one task to be numbered.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import parsing as P
from marketlake.operators.ranking import number_rows

PUBLISH_COLUMNS = ("year", "month", "day")
MIN_FILTER_YEAR, MAX_FILTER_YEAR = 2010, 2030
MAX_PAGE_SIZE = 1000


@dataclass(frozen=True)
class MartSpec:
    """A published mart: its refined source, key, business-year column and category support."""

    name: str
    source: str
    key_columns: tuple[str, ...]
    year_column: str
    has_category: bool


# The five published marts, each a copy of one refined table.
MARTS: dict[str, MartSpec] = {
    "dm_product_pricing_strategy": MartSpec("dm_product_pricing_strategy", "pricing_yearly",
                                            ("year_event", "category"), "year_event", True),
    "dm_stock_performance_monthly": MartSpec("dm_stock_performance_monthly", "stock_monthly",
                                             ("ticker", "year_event", "month_event"), "year_event", False),
    "dm_stock_performance_yearly": MartSpec("dm_stock_performance_yearly", "stock_yearly",
                                            ("ticker", "year_event"), "year_event", False),
    "dm_product_stock_correlation_yearly": MartSpec("dm_product_stock_correlation_yearly", "product_stock_yearly",
                                                    ("year_event", "category", "ticker"), "year_event", True),
    "dm_top_products": MartSpec("dm_top_products", "top_products", ("product_id",), "release_year", True),
}


def mart_exists(name: str) -> bool:
    return name in MARTS


def mart_spec(name: str) -> MartSpec:
    """The spec of a published mart; an unknown name is an error, never an empty result."""
    try:
        return MARTS[name]
    except KeyError:
        raise ValueError(f"unknown mart {name!r}; known marts: {', '.join(sorted(MARTS))}") from None


def stamp_publish_date(df: DataFrame, published: dt.date) -> DataFrame:
    """Replace any ``year, month, day`` columns with the publishing date."""
    return df.drop(*PUBLISH_COLUMNS).withColumns({
        "year": F.lit(published.year).cast("int"),
        "month": F.lit(published.month).cast("int"),
        "day": F.lit(published.day).cast("int"),
    })


def mart_rows(mart: DataFrame) -> DataFrame:
    """The mart's own columns, without the publish stamp."""
    return mart.drop(*PUBLISH_COLUMNS)


def filter_mart(mart: DataFrame, spec: MartSpec, year: int | None = None, category: str | None = None) -> DataFrame:
    """Rows matching the optional year (on the mart's year column) and exact category filters."""
    df = mart_rows(mart)
    if year is not None:
        if isinstance(year, bool) or not isinstance(year, int) or not MIN_FILTER_YEAR <= year <= MAX_FILTER_YEAR:
            raise ValueError(f"year must be an integer from {MIN_FILTER_YEAR} to {MAX_FILTER_YEAR}, got {year!r}")
        df = df.where(F.col(spec.year_column) == F.lit(year))
    if category is not None:
        if not spec.has_category:
            raise ValueError(f"mart {spec.name} has no category column to filter on")
        df = df.where(F.col("category") == F.lit(category))
    return df


def _direction(column: str, order: str) -> Column:
    if order == "asc":
        return F.col(column).asc_nulls_last()
    if order == "desc":
        return F.col(column).desc_nulls_first()
    raise ValueError(f"sort order must be 'asc' or 'desc', got {order!r}")


def sort_order(df: DataFrame, spec: MartSpec, sort_by: str | None, order: str = "asc") -> list[Column]:
    """Sort column (NULLs sort as the largest value) then the mart key ascending as tie-break."""
    keys = [F.col(k).asc_nulls_last() for k in spec.key_columns]
    if sort_by is None:
        return keys
    if sort_by not in df.columns:
        raise ValueError(f"mart {spec.name} has no column {sort_by!r}")
    return [_direction(sort_by, order)] + keys


def sort_mart(mart: DataFrame, spec: MartSpec, sort_by: str | None = None, order: str = "asc",
              year: int | None = None, category: str | None = None) -> DataFrame:
    """Every filtered mart row with its ``position`` 1..n in the requested order."""
    df = filter_mart(mart, spec, year, category)
    return number_rows(df, [], sort_order(df, spec, sort_by, order))


def _check_page(page: int, page_size: int) -> None:
    if isinstance(page, bool) or not isinstance(page, int) or page < 1:
        raise ValueError(f"page must be an integer of at least 1, got {page!r}")
    if isinstance(page_size, bool) or not isinstance(page_size, int) or not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page_size must be an integer from 1 to {MAX_PAGE_SIZE}, got {page_size!r}")


def page_mart(mart: DataFrame, spec: MartSpec, page: int = 1, page_size: int = 100, sort_by: str | None = None,
              order: str = "asc", year: int | None = None, category: str | None = None) -> DataFrame:
    """One page of the filtered, sorted mart, with positions; empty past the end."""
    _check_page(page, page_size)
    first = (page - 1) * page_size + 1
    return (sort_mart(mart, spec, sort_by, order, year, category)
            .where(F.col("position").between(first, first + page_size - 1)))


def page_totals(mart: DataFrame, spec: MartSpec, page: int = 1, page_size: int = 100, year: int | None = None,
                category: str | None = None) -> DataFrame:
    """One row: total rows, total pages (at least 1) and whether next and previous pages exist."""
    _check_page(page, page_size)
    total = F.count(F.lit(1))
    pages = F.greatest(F.lit(1).cast("bigint"), F.ceil(total / F.lit(page_size)).cast("bigint"))
    return (filter_mart(mart, spec, year, category)
            .agg(total.alias("total_rows"), pages.alias("total_pages"))
            .select("total_rows", "total_pages", F.lit(page).cast("int").alias("page"),
                    F.lit(page_size).cast("int").alias("page_size"),
                    (F.lit(page) < F.col("total_pages")).alias("has_next"),
                    F.lit(page > 1).alias("has_previous")))


def export_all_pages(mart: DataFrame, spec: MartSpec, page_size: int = 100, sort_by: str | None = None,
                     order: str = "asc", year: int | None = None, category: str | None = None) -> DataFrame:
    """All pages of the mart at once, each row exactly once with its position.

    Walking pages one request at a time would re-sort the mart per page; here
    every row gets its position in one distributed pass and the page it
    falls on is ``ceil(position / page_size)``, so the union of all pages is
    produced by a single job.
    """
    _check_page(1, page_size)
    return sort_mart(mart, spec, sort_by, order, year, category)


def _numbered(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    return number_rows(df, [], list(order))


def pricing_series(pricing: DataFrame, year: int | None = None, category: str | None = None) -> DataFrame:
    """Mean and median price per year and category, ordered by year, then dearest first."""
    df = filter_mart(pricing, MARTS["dm_product_pricing_strategy"], year, category)
    df = df.select("year_event", "category", "avg_price", "median_price", "products_count")
    return _numbered(df, [F.col("year_event").asc_nulls_last(), F.col("avg_price").desc_nulls_first(),
                          F.col("category").asc_nulls_last()])


def monthly_series(monthly: DataFrame) -> DataFrame:
    """The whole monthly stock mart in time order, with each month's first day."""
    df = mart_rows(monthly).select("ticker", "year_event", "month_event",
                                   P.month_start("year_event", "month_event").alias("month_start"),
                                   "avg_close", "sum_volume", "avg_volatility_7d")
    return _numbered(df, [F.col("ticker").asc_nulls_last(), F.col("year_event"), F.col("month_event")])


def price_vs_close(joined: DataFrame, year: int | None = None, category: str | None = None) -> DataFrame:
    """Mean price per year and category beside the stock's yearly close and volatility."""
    df = filter_mart(joined, MARTS["dm_product_stock_correlation_yearly"], year, category)
    df = df.select("year_event", "category", "avg_price", "ticker", "avg_close_year", "avg_volatility_7d_year")
    return _numbered(df, [F.col("year_event").asc_nulls_last(), F.col("avg_price").desc_nulls_first(),
                          F.col("category").asc_nulls_last(), F.col("ticker").asc_nulls_last()])


def top_products_overall(top: DataFrame, year: int | None = None, category: str | None = None,
                         n: int = 200) -> DataFrame:
    """The ``n`` dearest rows of the filtered top-products mart, with positions.

    The limit is the report itself; Spark plans it as a top-k that keeps at
    most ``n`` rows per task before the final merge.
    """
    df = filter_mart(top, MARTS["dm_top_products"], year, category)
    head = df.orderBy(F.col("price").desc_nulls_first(), F.col("product_id").asc_nulls_last()).limit(n)
    return _numbered(head, [F.col("price").desc_nulls_first(), F.col("product_id").asc_nulls_last()])


def mart_row_counts(marts: Mapping[str, DataFrame], year: int | None = None,
                    category: str | None = None) -> DataFrame:
    """Filtered row counts of the pricing, joined and top marts; unfiltered monthly count."""
    parts = []
    for name in ("dm_product_pricing_strategy", "dm_product_stock_correlation_yearly", "dm_top_products"):
        df = filter_mart(marts[name], MARTS[name], year, category)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("mart_name"),
                                                                         "row_count"))
    monthly = mart_rows(marts["dm_stock_performance_monthly"])
    parts.append(monthly.agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit("dm_stock_performance_monthly").alias("mart_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mart_facets(pricing: DataFrame) -> DataFrame:
    """Sorted distinct years and categories of the pricing mart, numbered within each facet."""
    df = mart_rows(pricing)
    years = (df.where(F.col("year_event").isNotNull()).select("year_event").distinct()
             .select(F.lit("year").alias("facet"), F.col("year_event").cast("string").alias("value"),
                     F.col("year_event").cast("bigint").alias("_num")))
    cats = (df.where(F.col("category").isNotNull()).select("category").distinct()
            .select(F.lit("category").alias("facet"), F.col("category").alias("value"),
                    F.lit(None).cast("bigint").alias("_num")))
    numbered = number_rows(years.unionByName(cats), ["facet"], [F.col("_num"), F.col("value")])
    return numbered.select("facet", "value", "position")


def latest_year_slice(pricing: DataFrame, year: int | None = None, category: str | None = None) -> DataFrame:
    """Pricing rows of the chosen year, or of the latest year left after the category filter."""
    df = filter_mart(pricing, MARTS["dm_product_pricing_strategy"], year, category)
    if year is not None:
        return df
    latest = df.agg(F.max("year_event").alias("year_event"))
    return df.join(latest, "year_event", "left_semi")


def mart_catalog(marts: Mapping[str, DataFrame]) -> DataFrame:
    """One row per published mart: year column, category support, key columns and row count."""
    parts = []
    for name, spec in MARTS.items():
        parts.append(marts[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("mart_name"), F.lit(spec.year_column).alias("year_column"),
            F.lit(spec.has_category).alias("has_category"),
            F.array(*[F.lit(k) for k in spec.key_columns]).alias("key_columns"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
