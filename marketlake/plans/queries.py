"""Ready-made queries of the study over a folder of feed tables.

Each function takes a SparkSession and the folder holding ``product_feed``,
``quote_feed``, ``category_allowlist`` and ``tracked_tickers`` as Parquet,
plus an optional run date, and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import parsing as P
from marketlake.operators import audit, insights, rollups, serving, trends
from marketlake.operators.quotes import moving_average
from marketlake.plans import layers
from marketlake.plans.study import Study, as_date
from marketlake.sources.feeds import Feeds, read_table
from marketlake.sources.lake import Lake, checkpointed, fresh_folder

RunDate = dt.date | str | None


def study(spark: SparkSession, base_dir: str, run_date: RunDate = None, universe: bool = False) -> Study:
    return Study(Feeds.load(spark, base_dir), as_date(run_date), universe)


REFINED = ("silver_products", "silver_quotes")
# Columns the analyses and marts read from the refined tables; only these are staged.
ANALYSIS_COLUMNS = {
    "silver_products": ["product_id", "category", "model_name", "release_year", "release_month", "price", "rating",
                        "review_count", "price_tier", "is_premium", "is_luxury"],
    "silver_quotes": ["Ticker", "Date", "Close", "Volume", "daily_return", "volatility_7d", "year_event",
                      "month_event"],
}


def branching_study(spark: SparkSession, base_dir: str, run_date: RunDate = None, universe: bool = False,
                    tables: tuple[str, ...] = REFINED) -> Study:
    """A study whose refined tables are computed once, for queries that read them along several branches."""
    return study(spark, base_dir, run_date, universe).materialized(*tables, columns=ANALYSIS_COLUMNS)


def written(study: Study, table: str) -> DataFrame:
    """Write one refined table's partition of the study's run date in a new lake; its rows read back."""
    spark = study.feeds.products.sparkSession
    lake = Lake(spark, fresh_folder(spark, "marketlake-lake"))
    lake.write_partition(getattr(study, table), layers.REFINED, table, study.as_of)
    return layers.refined_table(lake, table, study.as_of)


# -- typing, deduplication, validation ---------------------------------------------------------------

def typed_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw catalogue row typed: numbers parsed, category standardized, specs converted."""
    return study(spark, base_dir).typed_products


def latest_product_snapshot(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Current catalogue, each load merged into its table: one row per product id, the latest load winning."""
    lake = Lake(spark, fresh_folder(spark, "marketlake-lake"))
    layers.sync_catalogue(lake, Feeds.load(spark, base_dir), as_date(run_date))
    return layers.read_catalogue(lake)


def product_verdicts(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Each deduplicated catalogue row with the codes of the rules it breaks."""
    return study(spark, base_dir, run_date).product_verdicts


def silver_products(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Valid catalogue products with price tier and premium and luxury flags."""
    return written(study(spark, base_dir, run_date), "silver_products")


def reject_products(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Catalogue rows that fail validation, with their error codes."""
    return written(study(spark, base_dir, run_date), "reject_products")


def typed_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw quote row typed: trading day, prices and volume parsed."""
    return study(spark, base_dir).typed_quotes


def quote_verdicts(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Tracked quotes, one per ticker and day (latest load wins), with rule codes."""
    return study(spark, base_dir, run_date).quote_verdicts


def silver_quotes(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Valid tracked quotes with previous close, return, seven-row mean and volatility."""
    return written(study(spark, base_dir, run_date), "silver_quotes")


def reject_quotes(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Tracked or ticker-less quotes that fail validation, with their error codes."""
    return written(study(spark, base_dir, run_date), "reject_quotes")


def universe_quotes(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Refined quotes of every ticker in the feed, not only the tracked ones."""
    return study(spark, base_dir, run_date, universe=True).silver_quotes


# -- aggregates --------------------------------------------------------------------------------------

def pricing_yearly(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Per release year and category: count, mean and approximate median price, rating, tier shares."""
    return study(spark, base_dir, run_date).pricing_yearly


def pricing_yearly_exact(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """The yearly pricing table with an exact lower median price."""
    return study(spark, base_dir, run_date).pricing_yearly_exact


def pricing_by_load(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """The yearly pricing table with exact medians, brought up to date by each load's changed products alone."""
    feeds, last = Feeds.load(spark, base_dir), as_date(run_date)
    lake = Lake(spark, fresh_folder(spark, "marketlake-lake"))
    layers.sync_catalogue(lake, feeds, last)
    loads = feeds.products.select(P.run_date().alias("day")).distinct().where(F.col("day") < last).collect()
    for day in sorted(r.day for r in loads):
        layers.update_price_counts(lake, feeds.categories, day)
    return layers.update_price_counts(lake, feeds.categories, last)


def stock_monthly(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Per tracked ticker and month: mean close, total volume, mean volatility."""
    return written(study(spark, base_dir, run_date), "stock_monthly")


def stock_yearly(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Per tracked ticker and year: mean close, mean volatility, total volume."""
    return written(study(spark, base_dir, run_date), "stock_yearly")


def product_stock_yearly(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Yearly pricing per category beside the tracked stock's yearly measures."""
    return written(study(spark, base_dir, run_date), "product_stock_yearly")


def top_products(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """The ten dearest valid products per category and release year."""
    return written(study(spark, base_dir, run_date), "top_products")


def universe_monthly(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Monthly close, volume and volatility of every ticker in the feed."""
    return study(spark, base_dir, run_date, universe=True).stock_monthly


def universe_yearly(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Yearly close, volatility, volume and return of every ticker in the feed."""
    return rollups.stock_yearly_with_return(study(spark, base_dir, run_date, universe=True).silver_quotes)


def moving_average_30(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Thirty-row moving average of the close of every valid tracked quote."""
    q = study(spark, base_dir, run_date).silver_quotes
    return moving_average(q, 30).select(F.col("Ticker").alias("ticker"), F.col("Date").alias("trade_date"),
                                        F.col("Close").alias("close"), "ma_close_30")


def quote_calendar(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Year, month, quarter and month start of each valid trading day."""
    q = study(spark, base_dir, run_date).silver_quotes
    return q.select(F.col("Ticker").alias("ticker"), F.col("Date").alias("trade_date"), "year_event",
                    "month_event", F.quarter("Date").alias("quarter_event"),
                    P.month_start("year_event", "month_event").alias("month_start"))


def yearly_return(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """First and last close and percentage return per tracked ticker and year."""
    return study(spark, base_dir, run_date).yearly_return


def monthly_return(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """First and last close, trading days and percentage return per tracked ticker and month."""
    return study(spark, base_dir, run_date).monthly_return


def price_quartiles(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Price quartile of each valid product within its category and release year."""
    return rollups.price_quartiles(study(spark, base_dir, run_date).silver_products)


def price_quartile_bounds(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Approximate quartile prices per category and release year."""
    return rollups.price_quartile_bounds(study(spark, base_dir, run_date).silver_products)


def pricing_monthly(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Per release year and month: launches, mean price, premium share, distinct categories."""
    return study(spark, base_dir, run_date).pricing_monthly


def product_stock_monthly(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Monthly launches and pricing beside the tracked stock's monthly close, return and volatility."""
    return branching_study(spark, base_dir, run_date, tables=("silver_quotes",)).product_stock_monthly


def category_evolution(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Per category and release year: mean storage and memory, M-series share."""
    return rollups.category_evolution(study(spark, base_dir, run_date).silver_products)


def top_products_quarterly(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """The ten dearest valid products per release quarter, ranked."""
    return rollups.top_products_quarterly(study(spark, base_dir, run_date).silver_products)


# -- analyses ----------------------------------------------------------------------------------------

def price_stock_correlation(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Correlation across years of pricing with the primary stock, overall and per category."""
    return branching_study(spark, base_dir, run_date).price_stock_correlation


def headline_kpis(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """One-row dashboard headline per primary ticker."""
    return branching_study(spark, base_dir, run_date).headline_kpis


def tier_mix(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Price-tier shares of each release year beside the primary stock's mean close."""
    s = study(spark, base_dir, run_date)
    return insights.tier_mix(s.silver_products, s.stock_yearly, s.feeds.primary)


def price_growth(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Yearly mean price per category and its change since the category's first year."""
    return insights.price_growth(study(spark, base_dir, run_date).pricing_yearly_exact)


def quarter_seasonality(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Launches and the primary stock's mean daily return per calendar quarter."""
    s = study(spark, base_dir, run_date)
    return insights.quarter_seasonality(s.silver_products, s.silver_quotes, s.feeds.primary)


def pricing_trend_fit(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Least-squares trend of each category's yearly mean price."""
    return insights.pricing_trend_fit(study(spark, base_dir, run_date).pricing_yearly_exact)


# -- data quality ------------------------------------------------------------------------------------

def category_spellings(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Each raw category spelling with its standardized value, allowed flag and row count."""
    s = study(spark, base_dir, run_date)
    return audit.category_spellings(s.feeds.products, s.feeds.categories, s.as_of)


def product_price_changes(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Products whose price changed across loads."""
    s = study(spark, base_dir, run_date)
    return audit.product_price_changes(s.typed_products_until, s.as_of)


def catalogue_history(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Every version of each product across loads, with validity dates and price change."""
    s = study(spark, base_dir, run_date)
    return audit.catalogue_history(s.typed_products_until, s.as_of)


def ticker_coverage(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Trading days of every ticker and its gaps against the primary ticker's calendar."""
    s = study(spark, base_dir, run_date, universe=True)
    return audit.ticker_coverage(s.silver_quotes, s.feeds.primary)


def late_quote_revisions(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Tracked trading days re-sent with a different close."""
    s = study(spark, base_dir, run_date)
    return audit.late_quote_revisions(s.typed_quotes_until, s.feeds.tracked, s.as_of)


def load_audit(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Rows read, filtered, deduplicated, kept and rejected per feed, and rejects per rule."""
    return written(study(spark, base_dir, run_date), "load_audit")


# -- trends ------------------------------------------------------------------------------------------

def reject_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of rejected rows per feed, run date and rule, and its change since the load before."""
    s = study(spark, base_dir)
    return trends.reject_trend(s.typed_products, s.typed_quotes, s.feeds.categories, s.feeds.tracked)


def reject_followup(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Every product ever rejected: since when, for which rules last, and which delivery cured it."""
    s = study(spark, base_dir, run_date)
    return trends.reject_followup(s.typed_products_until, s.feeds.categories, s.as_of)


def category_price_index(spark: SparkSession, base_dir: str, run_date: RunDate = None, base_year: int | None = None) -> DataFrame:
    """Yearly price index per category with 100 in a common base year."""
    return trends.category_price_index(study(spark, base_dir, run_date).pricing_yearly_exact, base_year)


def price_mix_effect(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Yearly change in mean price split into price and category mix, beside the primary stock's return."""
    s = study(spark, base_dir, run_date)
    return trends.price_mix_effect(checkpointed(s.pricing_yearly_exact), s.yearly_return, s.feeds.primary)


def market_adjusted_returns(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """The primary stock's daily returns against the mean of all other tickers, per year."""
    s = branching_study(spark, base_dir, run_date, universe=True, tables=("silver_quotes",))
    return trends.market_adjusted_returns(s.silver_quotes, s.feeds.primary)


def launch_window_returns(spark: SparkSession, base_dir: str, run_date: RunDate = None, days: int = 7) -> DataFrame:
    """The primary stock's return after months with product launches against months without."""
    s = study(spark, base_dir, run_date)
    return trends.launch_window_returns(s.silver_quotes, read_table(spark, base_dir, "launch_events"), s.feeds.primary, days)


def suspicious_prices(spark: SparkSession, base_dir: str, run_date: RunDate = None, factor: float = 5.0) -> DataFrame:
    """Valid products whose price is probably a typing error, and how far such prices move their group's mean."""
    s = branching_study(spark, base_dir, run_date, tables=("silver_products",))
    return insights.suspicious_prices(s.silver_products, s.pricing_yearly_exact, factor)


def correlation_significance(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Whether the correlations between pricing and the primary stock could be chance or two rising trends."""
    s = branching_study(spark, base_dir, run_date)
    return insights.correlation_significance(s.yearly_pairs)


def spec_price_drivers(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """What a doubling of storage or memory, an inch of screen and a release year add to a product's price."""
    return insights.spec_price_drivers(study(spark, base_dir, run_date).silver_products)


# -- serving -----------------------------------------------------------------------------------------
# The marts are the refined aggregates of the run date, stamped with it as the publishing date.  In place of
# the feeds' folder, each function here also takes a ``Lake`` and then reads its published marts.  The
# default arguments below are example requests a dashboard makes.

def marts(spark: SparkSession, base_dir: str | Lake, run_date: RunDate = None) -> dict[str, DataFrame]:
    """The marts as last published in a lake, or built from a folder of feeds for one request."""
    if isinstance(base_dir, Lake):
        return layers.published_marts(base_dir)
    return study(spark, base_dir, run_date).marts()


def all_marts(spark: SparkSession, base_dir: str | Lake, run_date: RunDate = None) -> dict[str, DataFrame]:
    """The marts for requests that read several of them, over refined tables computed once."""
    return marts(spark, base_dir) if isinstance(base_dir, Lake) else branching_study(spark, base_dir, run_date).marts()


def mart_catalog(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Registry of the five marts with their keys, year column, category support and row counts."""
    return serving.mart_catalog(all_marts(spark, base_dir, run_date))


def mart_filter(spark: SparkSession, base_dir: str, mart: str = "dm_top_products", year: int | None = 2023,
                category: str | None = "iPhone", run_date: RunDate = None) -> DataFrame:
    """Rows of a mart matching optional year and category filters."""
    spec = serving.mart_spec(mart)
    return serving.filter_mart(marts(spark, base_dir, run_date)[mart], spec, year, category)


def mart_sort(spark: SparkSession, base_dir: str, mart: str = "dm_stock_performance_monthly",
              sort_by: str | None = "avg_close", order: str = "desc", year: int | None = None,
              category: str | None = None, run_date: RunDate = None) -> DataFrame:
    """A mart ordered by a chosen column with a stable tie-break, rows numbered."""
    spec = serving.mart_spec(mart)
    return serving.sort_mart(marts(spark, base_dir, run_date)[mart], spec, sort_by, order, year, category)


def mart_page(spark: SparkSession, base_dir: str, mart: str = "dm_stock_performance_monthly", page: int = 1,
              page_size: int = 20, sort_by: str | None = None, order: str = "asc", year: int | None = 2020,
              category: str | None = None, run_date: RunDate = None) -> DataFrame:
    """One page of a filtered, sorted mart."""
    spec = serving.mart_spec(mart)
    return serving.page_mart(marts(spark, base_dir, run_date)[mart], spec, page, page_size, sort_by, order, year,
                             category)


def product_page(spark: SparkSession, base_dir: str, page: int = 2, page_size: int = 50, category: str | None = "iPhone",
                 release_year: int | None = None, run_date: RunDate = None) -> DataFrame:
    """One page of all valid products, dearest first, from the refined table's stored page index."""
    s = study(spark, base_dir, run_date)
    lake = Lake(spark, fresh_folder(spark, "marketlake-lake"))
    lake.write_partition(s.silver_products, layers.REFINED, "silver_products", s.as_of)
    layers.index_products(lake, s.as_of)
    return layers.product_page(lake, s.as_of, page, page_size, category, release_year)


def page_totals(spark: SparkSession, base_dir: str, mart: str = "dm_product_pricing_strategy", page: int = 1,
                page_size: int = 10, year: int | None = None, category: str | None = "iPhone",
                run_date: RunDate = None) -> DataFrame:
    """Paging totals of a filtered mart."""
    spec = serving.mart_spec(mart)
    return serving.page_totals(marts(spark, base_dir, run_date)[mart], spec, page, page_size, year, category)


def export_all_pages(spark: SparkSession, base_dir: str, mart: str = "dm_top_products", page_size: int = 100,
                     sort_by: str | None = "price", order: str = "desc", year: int | None = None,
                     category: str | None = None, run_date: RunDate = None) -> DataFrame:
    """Every page of a mart, each row once with its position."""
    spec = serving.mart_spec(mart)
    return serving.export_all_pages(marts(spark, base_dir, run_date)[mart], spec, page_size, sort_by, order, year,
                                    category)


def pricing_series(spark: SparkSession, base_dir: str, year: int | None = None, category: str | None = None,
                   run_date: RunDate = None) -> DataFrame:
    """Chart series of mean and median price per year and category."""
    return serving.pricing_series(marts(spark, base_dir, run_date)["dm_product_pricing_strategy"], year, category)


def monthly_series(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """The monthly stock mart in time order with each month's first day."""
    return serving.monthly_series(marts(spark, base_dir, run_date)["dm_stock_performance_monthly"])


def price_vs_close(spark: SparkSession, base_dir: str, year: int | None = None, category: str | None = None,
                   run_date: RunDate = None) -> DataFrame:
    """Chart series of mean price beside the stock's yearly close and volatility."""
    return serving.price_vs_close(marts(spark, base_dir, run_date)["dm_product_stock_correlation_yearly"], year,
                                  category)


def top_products_overall(spark: SparkSession, base_dir: str, year: int | None = None, category: str | None = None,
                         run_date: RunDate = None) -> DataFrame:
    """The 200 dearest rows of the filtered top-products mart."""
    return serving.top_products_overall(marts(spark, base_dir, run_date)["dm_top_products"], year, category)


def mart_row_counts(spark: SparkSession, base_dir: str, year: int | None = 2023, category: str | None = None,
                    run_date: RunDate = None) -> DataFrame:
    """Dashboard row counts of the marts under the chosen filters."""
    return serving.mart_row_counts(all_marts(spark, base_dir, run_date), year, category)


def mart_facets(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Sorted distinct years and categories of the pricing mart."""
    return serving.mart_facets(marts(spark, base_dir, run_date)["dm_product_pricing_strategy"])


def latest_year_slice(spark: SparkSession, base_dir: str, year: int | None = None, category: str | None = "MacBook",
                      run_date: RunDate = None) -> DataFrame:
    """Pricing rows of the chosen year, or of the latest year left after the category filter."""
    return serving.latest_year_slice(marts(spark, base_dir, run_date)["dm_product_pricing_strategy"], year,
                                     category)
