"""Analyses across loads and years: delivery quality, rejected products, price indices and event returns.

Rows are reduced to one version per key and load before anything is compared,
and every later step works on aggregates per run date, year or month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketlake.operators.insights import _for_each, pearson
from marketlake.operators.products import TYPED_PRODUCT_COLUMNS, latest_versions
from marketlake.operators.quotes import TYPED_QUOTE_COLUMNS, select_tickers, ticker_days
from marketlake.operators.rollups import pct_change
from marketlake.operators.validation import Rule, product_rules, quote_rules, with_verdict

def _together() -> WindowSpec:
    """One window over a whole table; only for aggregates with a row per category and year."""
    return Window.partitionBy(F.lit(0))


def _fired(typed: DataFrame, verdicts: DataFrame, rules: Sequence[Rule], feed: str) -> DataFrame:
    """Rows checked and rejected per run date and code; run dates without a checked row are kept."""
    counts = verdicts.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows_checked"), F.count_if(~F.col("is_valid")).alias("any"),
        *[F.count_if(F.array_contains("validation_errors", r.code)).alias(r.code) for r in rules])
    long = F.explode(F.array(*[F.struct(F.lit(c).alias("code"), F.coalesce(c, F.lit(0)).alias("rows_rejected"))
                               for c in [*(r.code for r in rules), "any"]]))
    return (typed.select("run_date").distinct().join(counts, "run_date", "left")
            .select(F.lit(feed).alias("feed"), "run_date", F.coalesce("rows_checked", F.lit(0)).alias("rows_checked"), long.alias("c"))
            .select("feed", "run_date", "c.code", "rows_checked", "c.rows_rejected"))


def reject_trend(products: DataFrame, quotes: DataFrame, categories: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Share of rejected rows per feed, run date and rule, each load judged alone, and its change since the load before."""
    p_rules, q_rules = product_rules(categories, F.year("run_date")), quote_rules()
    p = with_verdict(latest_versions(products, ["run_date", "product_id"], TYPED_PRODUCT_COLUMNS, "price"), p_rules)
    q = with_verdict(latest_versions(select_tickers(quotes, tracked), ["run_date", "Ticker", "Date"], TYPED_QUOTE_COLUMNS,
                                     "Close"), q_rules)
    counts = _fired(products, p, p_rules, "products").unionByName(_fired(quotes, q, q_rules, "quotes"))
    before = F.lag("rejected_share").over(Window.partitionBy("feed", "code").orderBy("run_date"))
    return (counts.withColumn("rejected_share", F.try_divide("rows_rejected", "rows_checked"))
            .withColumn("share_change", F.col("rejected_share") - before))


def reject_followup(products: DataFrame, categories: Sequence[str], as_of: dt.date) -> DataFrame:
    """Every product that a load ever brought in an invalid version: since when, why last, and which load cured it."""
    versions = with_verdict(latest_versions(products.where("product_id IS NOT NULL"), ["run_date", "product_id"],
                                            TYPED_PRODUCT_COLUMNS, "price"), product_rules(categories, as_of.year))
    bad = ~F.col("is_valid")
    history = versions.groupBy("product_id").agg(
        F.min(F.when(bad, F.col("run_date"))).alias("first_rejected_on"),
        F.max(F.when(bad, F.col("run_date"))).alias("last_rejected_on"),
        F.count_if(bad).alias("rejected_versions"),
        F.max_by("validation_errors", F.when(bad, F.col("run_date"))).alias("last_errors"),
        # One date per load at most.
        F.collect_list(F.when(~bad, F.col("run_date"))).alias("valid_on"))
    return (history.where("rejected_versions > 0")
            .withColumn("resolved_on", F.expr("array_min(filter(valid_on, d -> d > last_rejected_on))")).drop("valid_on"))


def category_price_index(pricing: DataFrame, base_year: int | None = None) -> DataFrame:
    """Each category's mean price as an index with 100 in a year common to all, and its yearly change.

    Chaining the yearly ratios from the base year leaves the price over the
    base year's price, so gaps in a category's years don't matter.
    """
    years = Window.partitionBy("category").orderBy("year_event")
    everyone = F.size(F.collect_set("category").over(_together()))
    here = F.size(F.collect_set("category").over(Window.partitionBy("year_event")))
    common = F.min(F.when(F.col("_shared"), F.col("year_event"))).over(_together())
    based = F.max(F.when(F.col("year_event") == F.col("base_year"), F.col("avg_price"))).over(Window.partitionBy("category"))
    return (pricing.select("category", "year_event", "avg_price").withColumn("_shared", everyone == here)
            .withColumn("base_year", common if base_year is None else F.lit(base_year))
            .select("category", "year_event", "avg_price", pct_change(F.col("avg_price"), F.lag("avg_price").over(years)).alias("change_pct"),
                    "base_year", (F.lit(100.0) * F.try_divide("avg_price", based)).alias("price_index")))


def price_mix_effect(pricing: DataFrame, yearly_return: DataFrame, primary: Sequence[str]) -> DataFrame:
    """Each year's change in mean price, split into dearer products and a shift between categories, beside the stock's return."""
    share = F.col("products_count") / F.sum("products_count").over(Window.partitionBy("year_event"))
    parts = pricing.select("year_event", "category", F.col("avg_price").alias("price"), share.alias("share"))
    order = _together().orderBy("year_event")
    years = (parts.groupBy("year_event").agg(F.sum(F.col("share") * F.col("price")).alias("avg_price"))
             .withColumn("previous_year", F.lag("year_event").over(order))
             .withColumn("price_change", F.col("avg_price") - F.lag("avg_price").over(order)))
    before = parts.select(F.col("year_event").alias("previous_year"), "category", F.col("price").alias("old_price"))
    effect = (parts.join(years.select("year_event", "previous_year"), "year_event").join(before, ["previous_year", "category"])
              .groupBy("year_event").agg(F.sum(F.col("share") * (F.col("price") - F.col("old_price"))).alias("price_effect")))
    both = years.join(effect, "year_event", "left").withColumn(
        "price_effect", F.when(F.col("previous_year").isNotNull(), F.coalesce("price_effect", F.lit(0.0))))
    returns = yearly_return.select("ticker", "year_event", "yearly_return_pct")
    return (_for_each(both, primary).join(returns, ["ticker", "year_event"], "left")
            .select("year_event", "ticker", "avg_price", "previous_year", "price_change", "price_effect",
                    (F.col("price_change") - F.col("price_effect")).alias("mix_effect"), "yearly_return_pct"))


def market_adjusted_returns(quotes: DataFrame, primary: Sequence[str]) -> DataFrame:
    """Per primary ticker and year: how its daily returns move with the mean return of all properly spelled other tickers."""
    year = ["ticker", "year_event"]
    own = (quotes.where(F.col("Ticker").isin(list(primary)))
           .select(F.col("Ticker").alias("ticker"), "Date", "year_event", F.col("daily_return").alias("own")))
    peers = (quotes.where((F.col("Ticker") == F.upper(F.trim("Ticker"))) & F.col("daily_return").isNotNull())
             .select("Date", F.col("Ticker").alias("peer"), "daily_return"))
    paired = own.where("own IS NOT NULL").join(peers, "Date").where("peer <> ticker")
    days = paired.groupBy(*year, "Date", "own").agg(F.avg("daily_return").alias("market"))
    moves = days.groupBy(*year).agg(
        F.count(F.lit(1)).alias("paired_days"), F.try_divide(F.covar_samp("own", "market"), F.var_samp("market")).alias("beta"),
        pearson(F.col("own"), F.col("market")).alias("r"), (F.lit(100.0) * F.avg(F.col("own") - F.col("market"))).alias("excess_return_pct"))
    names = paired.groupBy(*year).agg(F.countDistinct("peer").alias("peers"))
    return (own.select(*year).distinct().join(moves, year, "left").join(names, year, "left")
            .select(*year, F.coalesce("peers", F.lit(0)).alias("peers"), F.coalesce("paired_days", F.lit(0)).alias("paired_days"),
                    "beta", "r", "excess_return_pct"))


def launch_window_returns(quotes: DataFrame, launches: DataFrame, primary: Sequence[str], days: int = 7) -> DataFrame:
    """The return over the ``days`` trading days after each month with product launches, against the months without."""
    month = ["year_event", "month_event"]
    later = (quotes.where(F.col("Ticker").isin(list(primary)))
             .withColumn("later", F.lead("Close", days).over(ticker_days())))
    months = (later.groupBy(F.col("Ticker").alias("ticker"), *month)
              .agg(F.max_by(F.struct("Close", "later"), "Date").alias("end"))
              .select("ticker", *month, pct_change(F.col("end.later"), F.col("end.Close")).alias("window_return_pct")))
    held = (launches.where("launch_date IS NOT NULL")
            .groupBy(F.year("launch_date").alias(month[0]), F.month("launch_date").alias(month[1]))
            .agg(F.count(F.lit(1)).alias("launches")))
    joined = months.join(held, month, "left")
    quiet = F.when(F.col("launches").isNull(), F.col("window_return_pct"))
    ticker = Window.partitionBy("ticker")
    return (joined.withColumn("other_months", F.count(quiet).over(ticker)).withColumn("other_mean_pct", F.avg(quiet).over(ticker))
            .where("launches IS NOT NULL")
            .select("ticker", *month, "launches", "window_return_pct", "other_months", "other_mean_pct",
                    (F.col("window_return_pct") - F.col("other_mean_pct")).alias("excess_pct")))
