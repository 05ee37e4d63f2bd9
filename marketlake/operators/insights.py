"""Cross-cutting analyses: does product pricing move with the share price?

Every input here is already an aggregate (per year, quarter or category), so
the joins are between small tables.  Primary tickers are a short parameter
list; pairing each analysis row with them is a bounded ``explode`` rather
than a cartesian join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.rollups import pct_change, with_release_quarter


def _for_each(df: DataFrame, tickers: Sequence[str], name: str = "ticker") -> DataFrame:
    """Repeat every row once per ticker of a short parameter list."""
    return df.withColumn(name, F.explode(F.array(*[F.lit(t) for t in tickers]).cast("array<string>")))


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation over rows where both values are present.

    NULL with fewer than two such rows or when either side is constant.
    """
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def yearly_series(products: DataFrame, pricing_exact: DataFrame) -> DataFrame:
    """Per scope and year: mean price and premium share; scope ``all`` or a category."""
    overall = (products.groupBy(F.col("release_year").alias("year_event"))
               .agg(F.avg("price").alias("avg_price"), F.avg("is_premium").alias("premium_ratio"))
               .withColumn("scope", F.lit("all")))
    by_category = pricing_exact.select(F.col("category").alias("scope"), "year_event", "avg_price", "premium_ratio")
    return overall.select("scope", "year_event", "avg_price", "premium_ratio").unionByName(by_category)


def yearly_pairs(series: DataFrame, stock_yearly: DataFrame, yearly_return: DataFrame, primary: Sequence[str]) -> DataFrame:
    """Per scope, ticker, measure and year: pricing ``x`` and the stock's ``y``, which is NULL in years without quotes."""
    stock = (stock_yearly.where(F.col("ticker").isin(list(primary)))
             .join(yearly_return.select("ticker", "year_event", "yearly_return_pct"), ["ticker", "year_event"], "left")
             .select("ticker", "year_event", "avg_close_year", "yearly_return_pct"))
    paired = _for_each(series, primary).join(stock, ["ticker", "year_event"], "left")
    measures = F.explode(F.array(
        F.struct(F.lit("price_vs_close").alias("measure"), F.col("avg_price").alias("x"),
                 F.col("avg_close_year").alias("y")),
        F.struct(F.lit("premium_vs_return").alias("measure"), F.col("premium_ratio").alias("x"),
                 F.col("yearly_return_pct").alias("y")),
    )).alias("m")
    return paired.select("scope", "ticker", "year_event", measures).select("scope", "ticker", "year_event", "m.*")


def price_stock_correlation(series: DataFrame, stock_yearly: DataFrame, yearly_return: DataFrame,
                            primary: Sequence[str]) -> DataFrame:
    """Correlation across years of mean price with mean close and of premium share with yearly return."""
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    return (yearly_pairs(series, stock_yearly, yearly_return, primary).groupBy("scope", "ticker", "measure")
            .agg(F.count_if(both).alias("years_used"), pearson(F.col("x"), F.col("y")).alias("r")))


# Up to this many points every order is tried; beyond, so many random ones, which puts a share's standard error below 0.002.
ALL_ORDERS_POINTS, RANDOM_ORDERS = 8, 100_000


@lru_cache(maxsize=32)
def _orders(points: int) -> np.ndarray:
    if points <= ALL_ORDERS_POINTS:
        return np.array(list(permutations(range(points))))
    return np.random.default_rng(points).permuted(np.tile(np.arange(points), (RANDOM_ORDERS, 1)), axis=1)


def chance_of_correlation(x: np.ndarray, y: np.ndarray) -> float:
    """Share of the orders of ``y`` that correlate with ``x`` at least as strongly as the given one."""
    x, y = x - x.mean(), y - y.mean()
    scale = np.sqrt((x @ x) * (y @ y))
    return float(np.mean(np.abs(y[_orders(len(x))] @ x / scale) >= abs(x @ y / scale) - 1e-9))


def correlation_significance(pairs: DataFrame) -> DataFrame:
    """Could the correlations of :func:`yearly_pairs` be chance, or merely two rising trends?

    Each is judged twice: on the yearly ``levels``, and on the ``changes``
    from one calendar year to the next, which two trends alone don't
    correlate.  ``p_value`` is the share of all ways to assign the stock's
    values to the years that correlate as strongly; NULL where ``r`` is.
    A group holds one point a year, so it stays small whatever the feeds hold.
    """
    group = ["scope", "ticker", "measure"]
    known = F.col("x").isNotNull() & F.col("y").isNotNull()
    # Years without a pair sort into a window of their own.
    before = Window.partitionBy(*group, known).orderBy("year_event")
    follows = known & (F.col("year_event") - F.lag("year_event").over(before) == 1)
    levels = F.struct(F.lit("levels").alias("series"), F.when(known, F.col("x")).alias("x"), F.when(known, F.col("y")).alias("y"))
    changes = F.struct(F.lit("changes").alias("series"), F.when(follows, F.col("x") - F.lag("x").over(before)).alias("x"),
                       F.when(follows, F.col("y") - F.lag("y").over(before)).alias("y"))
    points = (pairs.select(*group, "year_event", levels.alias("levels"), changes.alias("changes"))
              .select(*group, "year_event", F.explode(F.array("levels", "changes")).alias("p")).select(*group, "year_event", "p.*"))
    in_order = F.array_sort(F.collect_list(F.when(F.col("x").isNotNull(), F.struct("year_event", "x", "y"))))

    @F.pandas_udf("double")
    def chance(x: pd.Series, y: pd.Series, r: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(c) else chance_of_correlation(np.array(a), np.array(b)) for a, b, c in zip(x, y, r)],
                         dtype="float64")

    return (points.groupBy(*group, "series")
            .agg(F.count("x").alias("years_used"), pearson(F.col("x"), F.col("y")).alias("r"), in_order.alias("p"))
            .select(*group, "series", "years_used", "r", chance("p.x", "p.y", "r").alias("p_value")))


def headline_kpis(products: DataFrame, quotes: DataFrame, correlation: DataFrame, primary: Sequence[str]) -> DataFrame:
    """One row per primary ticker: catalogue size, mean price, premium share, latest close, r."""
    catalogue = products.agg(F.count(F.lit(1)).alias("products_count"), F.avg("price").alias("avg_price"),
                             F.avg("is_premium").alias("premium_ratio"))
    latest = (quotes.where(F.col("Ticker").isin(list(primary)))
              .groupBy(F.col("Ticker").alias("ticker"))
              .agg(F.max("Date").alias("latest_date"), F.max_by("Close", "Date").alias("latest_close")))
    r = (correlation.where((F.col("scope") == "all") & (F.col("measure") == "price_vs_close"))
         .select("ticker", F.col("r").alias("r_price_vs_close")))
    return (_for_each(catalogue, primary).join(latest, "ticker", "left").join(r, "ticker", "left")
            .select("ticker", "products_count", "avg_price", "premium_ratio", "latest_date", "latest_close",
                    "r_price_vs_close"))


TIER_SHARES = (("Budget", "budget_share"), ("Mid-Range", "mid_range_share"), ("Premium", "premium_share"),
               ("Luxury", "luxury_share"))


def tier_mix(products: DataFrame, stock_yearly: DataFrame, primary: Sequence[str]) -> DataFrame:
    """Share of each price tier among a release year's products, beside the stock's mean close."""
    shares = [F.avg((F.col("price_tier") == tier).cast("double")).alias(name) for tier, name in TIER_SHARES]
    mix = products.groupBy(F.col("release_year").alias("year_event")).agg(F.count(F.lit(1)).alias("products_count"),
                                                                         *shares)
    close = stock_yearly.select("ticker", "year_event", "avg_close_year")
    return (_for_each(mix, primary).join(close, ["ticker", "year_event"], "left")
            .select("year_event", "ticker", "products_count", *[n for _, n in TIER_SHARES], "avg_close_year"))


def price_growth(pricing_exact: DataFrame) -> DataFrame:
    """Yearly mean price per category and its percentage change since the category's first year."""
    w = Window.partitionBy("category")
    return (pricing_exact.select("category", "year_event", "avg_price")
            .withColumn("first_year", F.min("year_event").over(w))
            .withColumn("first_avg_price", F.min_by("avg_price", "year_event").over(w))
            .withColumn("growth_pct", pct_change(F.col("avg_price"), F.col("first_avg_price"))))


def quarter_seasonality(products: DataFrame, quotes: DataFrame, primary: Sequence[str]) -> DataFrame:
    """Per calendar quarter and primary ticker: launches over all years, mean daily return."""
    spark = products.sparkSession
    launches = (with_release_quarter(products).groupBy(F.col("release_quarter").alias("quarter"))
                .agg(F.count(F.lit(1)).alias("launches")))
    returns = (quotes.where(F.col("Ticker").isin(list(primary)))
               .groupBy(F.col("Ticker").alias("ticker"), F.quarter("Date").alias("quarter"))
               .agg(F.avg("daily_return").alias("avg_daily_return")))
    quarters = _for_each(spark.range(1, 5).select(F.col("id").cast("int").alias("quarter")), primary)
    return (quarters.join(launches, "quarter", "left").join(returns, ["ticker", "quarter"], "left")
            .select("quarter", "ticker", F.coalesce("launches", F.lit(0)).alias("launches"), "avg_daily_return"))


def pricing_trend_fit(pricing_exact: DataFrame) -> DataFrame:
    """Least-squares line of each category's yearly mean price over release years."""
    x = F.col("year_event").cast("double")
    y = F.col("avg_price")
    slope = F.try_divide(F.covar_samp(x, y), F.var_samp(x))
    return (pricing_exact.groupBy("category")
            .agg(F.count(F.lit(1)).alias("years_used"), slope.alias("slope"),
                 (F.avg(y) - slope * F.avg(x)).alias("intercept"),
                 F.try_divide(F.covar_samp(x, y) * F.covar_samp(x, y), F.var_samp(x) * F.var_samp(y))
                 .alias("r_squared")))


def suspicious_prices(products: DataFrame, pricing_exact: DataFrame, factor: float = 5.0) -> DataFrame:
    """Products whose price is ``factor`` times their group's median or more, or that part of it or less.

    A slipped decimal point moves a price tenfold.  Groups are a category and
    release year; beside each product stands the group's mean price with and
    without all such products.
    """
    if factor <= 1:
        raise ValueError("factor must be above 1")
    group = ["category", "release_year"]
    known = pricing_exact.select("category", F.col("year_event").alias("release_year"), "median_price", "avg_price")
    same = F.col("category").eqNullSafe(F.col("g_category")) & F.col("release_year").eqNullSafe(F.col("g_release_year"))
    off = (F.col("price") >= factor * F.col("median_price")) | (F.col("price") <= F.col("median_price") / factor)
    judged = (products.select("product_id", *group, "price")
              .join(known.withColumnsRenamed({c: f"g_{c}" for c in group}), same).withColumn("off", off))
    usual = judged.where(~F.col("off")).groupBy("g_category", "g_release_year").agg(F.avg("price").alias("avg_price_without"))
    return (judged.where("off").join(usual.withColumnsRenamed({"g_category": "u_category", "g_release_year": "u_release_year"}),
                                     F.col("g_category").eqNullSafe(F.col("u_category")) & F.col("g_release_year").eqNullSafe(F.col("u_release_year")))
            .select("product_id", *group, "price", "median_price", "avg_price", "avg_price_without"))


# What may explain a product's price, by driver.
PRICE_DRIVERS = {"storage": F.log2, "memory": F.log2, "screen": F.col, "year": F.col}
_DRIVER_COLUMNS = ("storage_gb", "ram_gb", "screen_inches", "release_year")
# Variances below this are rounding; so are the smallest eigenvalues of a correlation matrix below the second figure.
_NO_VARIANCE, _NO_EIGENVALUE = 1e-20, 1e-10


def fit_drivers(cov: np.ndarray) -> tuple[np.ndarray | None, float | None]:
    """Least-squares coefficients and share of variance explained, from covariances whose last row is the target's.

    Both are None if the coefficients aren't unique; the share also if the target is constant.
    """
    x, xy, yy = cov[:-1, :-1], cov[:-1, -1], cov[-1, -1]
    spread = np.sqrt(np.diag(x))
    if not np.all(np.diag(x) > _NO_VARIANCE) or np.linalg.eigvalsh(x / np.outer(spread, spread))[0] < _NO_EIGENVALUE:
        return None, None
    fitted = np.linalg.solve(x / np.outer(spread, spread), xy / spread) / spread
    return fitted, float(fitted @ xy / yy) if yy > _NO_VARIANCE else None


def spec_price_drivers(products: DataFrame) -> DataFrame:
    """Per category: how many per cent dearer a product is per doubling of storage or memory, inch of screen and year.

    One regression of the logarithm of the price on all four, over products
    that state them.  Spark adds up the covariances in one pass, and only
    those of each category are solved, so any number of products will do.
    """
    stated = (F.col("storage_gb") > 0) & (F.col("ram_gb") > 0) & F.col("screen_inches").isNotNull()
    values = [F.when(stated, of(c).cast("double")) for of, c in zip(PRICE_DRIVERS.values(), _DRIVER_COLUMNS)]
    values.append(F.when(stated, F.ln("price")))
    size = len(values)
    moments = [F.covar_pop(values[max(i, j)], values[min(i, j)]) for i in range(size) for j in range(size)]
    sums = products.groupBy("category").agg(F.count(values[-1]).alias("products_used"), F.array(*moments).alias("cov"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for category, used, cov in batch.itertuples(index=False):
                fitted, explained = fit_drivers(np.array(cov, dtype="f8").reshape(size, size)) if used else (None, None)
                effects = [None] * len(PRICE_DRIVERS) if fitted is None else (100 * np.expm1(fitted)).tolist()
                rows += [(category, driver, effect, used, explained) for driver, effect in zip(PRICE_DRIVERS, effects)]
            yield pd.DataFrame(rows, columns=["category", "driver", "effect_pct", "products_used", "r_squared"]).astype(
                {"effect_pct": "float64", "r_squared": "float64"})

    return sums.mapInPandas(solve, "category string, driver string, effect_pct double, products_used bigint, r_squared double")
