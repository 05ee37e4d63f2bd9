"""Aggregate tables of the product and stock study.

Each function is a ``groupBy().agg()`` over refined rows, so Spark computes
partial aggregates before the shuffle and the shuffled volume is bounded by
the number of groups, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import parsing as P
from marketlake.operators.ranking import ntile_from_position, number_rows, top_n

PRICING_COLUMNS = ["year_event", "category", "products_count", "avg_price", "median_price", "avg_rating",
                   "premium_ratio", "luxury_ratio"]
MEDIAN_ACCURACY = 10000


def pricing_yearly(products: DataFrame, exact_median: bool = False) -> DataFrame:
    """Per release year and category: product count, mean and median price, mean rating, tier shares.

    The median is ``percentile_approx`` (a price of the group whose rank is
    within n / 10000 of the middle) unless ``exact_median``, which gives the
    lower median exactly.  Refined products are unique per id, so counting
    rows counts distinct products without a second shuffle.
    """
    median = (F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)") if exact_median
              else F.percentile_approx("price", 0.5, MEDIAN_ACCURACY))
    return (products.groupBy(F.col("release_year").alias("year_event"), "category")
            .agg(F.count("product_id").alias("products_count"),
                 F.avg("price").alias("avg_price"),
                 median.cast("double").alias("median_price"),
                 F.avg("rating").alias("avg_rating"),
                 F.avg("is_premium").alias("premium_ratio"),
                 F.avg("is_luxury").alias("luxury_ratio")))


def stock_monthly(quotes: DataFrame) -> DataFrame:
    """Per ticker and calendar month: mean close, total volume, mean seven-row volatility."""
    return (quotes.groupBy(F.col("Ticker").alias("ticker"), "year_event", "month_event")
            .agg(F.avg("Close").alias("avg_close"),
                 F.sum("Volume").alias("sum_volume"),
                 F.avg("volatility_7d").alias("avg_volatility_7d")))


def stock_yearly(quotes: DataFrame) -> DataFrame:
    """Per ticker and calendar year, from daily rows: mean close and volatility, total volume."""
    return stock_yearly_with_return(quotes).drop("yearly_return_pct")


def stock_yearly_with_return(quotes: DataFrame) -> DataFrame:
    """The yearly stock table with each year's return, in one aggregation."""
    return (quotes.groupBy(F.col("Ticker").alias("ticker"), "year_event")
            .agg(F.avg("Close").alias("avg_close_year"),
                 F.avg("volatility_7d").alias("avg_volatility_7d_year"),
                 F.sum("Volume").alias("sum_volume_year"),
                 pct_change(F.max_by("Close", "Date"), F.min_by("Close", "Date")).alias("yearly_return_pct")))


def period_returns(quotes: DataFrame, by: list[str]) -> DataFrame:
    """First and last close of each ticker and period, trading days and percentage return."""
    return (quotes.groupBy(F.col("Ticker").alias("ticker"), *by)
            .agg(F.min_by("Close", "Date").alias("first_close"),
                 F.max_by("Close", "Date").alias("last_close"),
                 F.count(F.lit(1)).alias("trading_days"))
            .withColumn("return_pct", pct_change(F.col("last_close"), F.col("first_close"))))


def pct_change(new, old):
    """100 * (new / old - 1), NULL when ``old`` is 0 or either side is NULL."""
    return F.lit(100.0) * (F.try_divide(new, old) - F.lit(1.0))


def yearly_return(quotes: DataFrame) -> DataFrame:
    """Per ticker and year: first and last close and the year's percentage return."""
    return (period_returns(quotes, ["year_event"])
            .select("ticker", "year_event", "first_close", "last_close",
                    F.col("return_pct").alias("yearly_return_pct")))


def monthly_return(quotes: DataFrame) -> DataFrame:
    """Per ticker and month, labelled ``yyyy-MM``: first and last close, trading days, return."""
    return (period_returns(quotes, ["year_event", "month_event"])
            .select("ticker", "year_event", "month_event",
                    F.format_string("%04d-%02d", "year_event", "month_event").alias("period"),
                    "first_close", "last_close", "trading_days",
                    F.col("return_pct").alias("monthly_return_pct")))


def product_stock_yearly(pricing: DataFrame, stock: DataFrame) -> DataFrame:
    """Yearly pricing per category beside each ticker's yearly close, volatility and volume.

    A left join on the year: years without quotes keep NULL stock measures and
    stock years without products drop out.  Both sides are aggregates bounded
    by years x categories and years x tickers.
    """
    return (pricing.join(stock, "year_event", "left")
            .select("year_event", "category", "products_count", "avg_price", "median_price",
                    "premium_ratio", "luxury_ratio", "ticker", "avg_close_year",
                    "avg_volatility_7d_year", "sum_volume_year"))


TOP_PRODUCT_COLUMNS = ["product_id", "category", "model_name", "release_year", "price", "price_tier", "rating",
                       "review_count"]


def top_products(products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` dearest products per category and release year, cheaper ids first on ties."""
    ranked = top_n(products, ["category", "release_year"], [F.col("price").desc(), F.col("product_id")], n)
    return ranked.select(*TOP_PRODUCT_COLUMNS)


def with_release_quarter(products: DataFrame) -> DataFrame:
    """Products whose release month is 1-12, with their release quarter."""
    return (products.where(F.col("release_month").between(1, 12))
            .withColumn("release_quarter", P.quarter_of_month("release_month")))


def top_products_quarterly(products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` dearest products per release year and quarter, with their rank."""
    ranked = top_n(with_release_quarter(products), ["release_year", "release_quarter"],
                   [F.col("price").desc(), F.col("product_id")], n, rank_col="price_rank")
    return ranked.select("release_year", "release_quarter", F.col("price_rank").cast("int").alias("price_rank"),
                         "product_id", "category", "model_name", "price", "price_tier")


def price_quartiles(products: DataFrame, buckets: int = 4) -> DataFrame:
    """Price quartile of each product within its category and release year.

    Rows are ordered by price then id and cut into runs whose sizes differ by
    at most one, larger runs first (the ``ntile`` rule), computed from exact
    positions that never put a whole group in one task.
    """
    numbered = number_rows(products.select("product_id", "category", "release_year", "price"),
                           ["category", "release_year"], [F.col("price"), F.col("product_id")],
                           position_col="_pos", size_col="_size")
    return numbered.select("product_id", "category", "release_year", "price",
                           ntile_from_position(F.col("_pos"), F.col("_size"), buckets).alias("price_quartile"))


def price_quartile_bounds(products: DataFrame) -> DataFrame:
    """Approximate 25th, 50th and 75th percentile prices per category and release year."""
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], MEDIAN_ACCURACY)
    return (products.groupBy("category", "release_year")
            .agg(F.count(F.lit(1)).alias("products_count"), q.alias("_q"))
            .select("category", "release_year", "products_count",
                    F.col("_q")[0].alias("p25_price"), F.col("_q")[1].alias("p50_price"),
                    F.col("_q")[2].alias("p75_price")))


def pricing_monthly(products: DataFrame) -> DataFrame:
    """Per release year and month 1-12: count, mean price, premium share, distinct categories."""
    return (products.where(F.col("release_month").between(1, 12))
            .groupBy(F.col("release_year").alias("year_event"), F.col("release_month").alias("month_event"))
            .agg(F.count(F.lit(1)).alias("products_count"),
                 F.avg("price").alias("avg_price"),
                 F.avg("is_premium").alias("premium_ratio"),
                 F.count_distinct("category").alias("category_diversity")))


def product_stock_monthly(pricing: DataFrame, stock: DataFrame, returns: DataFrame) -> DataFrame:
    """Monthly launches and pricing beside each ticker's monthly close, return and volatility."""
    stock_side = stock.join(returns.select("ticker", "year_event", "month_event", "monthly_return_pct"),
                            ["ticker", "year_event", "month_event"], "left")
    return (pricing.join(stock_side, ["year_event", "month_event"], "left")
            .select("year_event", "month_event", "products_count", "avg_price", "premium_ratio",
                    "category_diversity", "ticker", "avg_close", "monthly_return_pct", "avg_volatility_7d"))


def category_evolution(products: DataFrame) -> DataFrame:
    """Per category and release year: mean storage and memory, share of M-series processors."""
    return (products.groupBy("category", "release_year")
            .agg(F.count(F.lit(1)).alias("products_count"),
                 F.avg("storage_gb").alias("avg_storage_gb"),
                 F.avg("ram_gb").alias("avg_ram_gb"),
                 F.avg(P.is_m_series("cpu").cast("double")).alias("m_series_share")))
