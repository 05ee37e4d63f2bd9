"""The product-pricing and share-price study for one run date, as lazy DataFrames.

:class:`Study` wires the operators together.  Each property builds a plan and
returns it without running anything; Spark optimises whatever the caller
finally asks for, reading only the columns and loads it needs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from marketlake.operators import audit, insights, products, quotes, rollups, serving
from marketlake.sources.feeds import Feeds
from marketlake.sources.lake import checkpointed

DEFAULT_RUN_DATE = dt.date(2025, 1, 15)


def as_date(value: dt.date | str | None) -> dt.date:
    if value is None:
        return DEFAULT_RUN_DATE
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


@dataclass
class Study:
    """All refined tables and analyses of the feeds as of run date ``as_of``.

    ``universe`` refines every ticker of the quote feed instead of the tracked ones.
    """

    feeds: Feeds
    as_of: dt.date = DEFAULT_RUN_DATE
    universe: bool = False

    # -- catalogue -------------------------------------------------------------------------------
    @cached_property
    def typed_products(self) -> DataFrame:
        return products.type_products(self.feeds.products, self.feeds.categories)

    @cached_property
    def typed_products_until(self) -> DataFrame:
        """Typed rows of the loads up to the run date, filtered before typing so the scan skips the rest."""
        return products.type_products(products.raw_loads_until(self.feeds.products, self.as_of),
                                      self.feeds.categories)

    @cached_property
    def latest_product_snapshot(self) -> DataFrame:
        return products.latest_product_snapshot(self.typed_products_until, self.as_of)

    @cached_property
    def product_verdicts(self) -> DataFrame:
        return products.product_verdicts(self.typed_products_until, self.feeds.categories, self.as_of)

    @cached_property
    def silver_products(self) -> DataFrame:
        return products.silver_products(self.product_verdicts)

    @cached_property
    def reject_products(self) -> DataFrame:
        return products.rejected_rows(self.product_verdicts)

    # -- quotes ----------------------------------------------------------------------------------
    @property
    def ticker_filter(self) -> tuple[str, ...] | None:
        return None if self.universe else self.feeds.tracked

    @cached_property
    def typed_quotes(self) -> DataFrame:
        return quotes.type_quotes(self.feeds.quotes)

    @cached_property
    def typed_quotes_until(self) -> DataFrame:
        return quotes.type_quotes(products.raw_loads_until(self.feeds.quotes, self.as_of))

    @cached_property
    def quote_verdicts(self) -> DataFrame:
        return quotes.quote_verdicts(self.typed_quotes_until, self.ticker_filter, self.as_of)

    @cached_property
    def silver_quotes(self) -> DataFrame:
        return quotes.silver_quotes(self.quote_verdicts)

    @cached_property
    def reject_quotes(self) -> DataFrame:
        return quotes.rejected_quotes(self.quote_verdicts)

    # -- aggregates ------------------------------------------------------------------------------
    @cached_property
    def pricing_yearly(self) -> DataFrame:
        return rollups.pricing_yearly(self.silver_products)

    @cached_property
    def pricing_yearly_exact(self) -> DataFrame:
        return rollups.pricing_yearly(self.silver_products, exact_median=True)

    @cached_property
    def stock_monthly(self) -> DataFrame:
        return rollups.stock_monthly(self.silver_quotes)

    @cached_property
    def stock_yearly(self) -> DataFrame:
        return rollups.stock_yearly(self.silver_quotes)

    @cached_property
    def product_stock_yearly(self) -> DataFrame:
        return rollups.product_stock_yearly(self.pricing_yearly, self.stock_yearly)

    @cached_property
    def top_products(self) -> DataFrame:
        return rollups.top_products(self.silver_products)

    @cached_property
    def yearly_return(self) -> DataFrame:
        return rollups.yearly_return(self.silver_quotes)

    @cached_property
    def monthly_return(self) -> DataFrame:
        return rollups.monthly_return(self.silver_quotes)

    @cached_property
    def pricing_monthly(self) -> DataFrame:
        return rollups.pricing_monthly(self.silver_products)

    # -- analyses --------------------------------------------------------------------------------
    @cached_property
    def yearly_pairs(self) -> DataFrame:
        series = insights.yearly_series(self.silver_products, self.pricing_yearly_exact)
        return insights.yearly_pairs(series, self.stock_yearly, self.yearly_return, self.feeds.primary)

    @cached_property
    def price_stock_correlation(self) -> DataFrame:
        series = insights.yearly_series(self.silver_products, self.pricing_yearly_exact)
        return insights.price_stock_correlation(series, self.stock_yearly, self.yearly_return, self.feeds.primary)

    @cached_property
    def headline_kpis(self) -> DataFrame:
        return insights.headline_kpis(self.silver_products, self.silver_quotes, self.price_stock_correlation,
                                      self.feeds.primary)

    @cached_property
    def product_stock_monthly(self) -> DataFrame:
        return rollups.product_stock_monthly(self.pricing_monthly, self.stock_monthly, self.monthly_return)

    @cached_property
    def load_audit(self) -> DataFrame:
        return audit.load_audit(self.feeds.products, self.product_verdicts, self.feeds.quotes, self.quote_verdicts,
                                self.feeds.tracked, self.as_of)

    def materialized(self, *names: str, columns: dict[str, list[str]] | None = None) -> "Study":
        """This study with the named tables computed once and staged, for queries that branch.

        ``columns`` may restrict what is staged per table to the columns the
        branches read.
        """
        for name in names:
            df = getattr(self, name)
            keep = (columns or {}).get(name)
            self.__dict__[name] = checkpointed(df.select(*keep) if keep else df)
        return self

    def marts(self, published: dt.date | None = None) -> dict[str, DataFrame]:
        """The five serving marts built from this run date's refined tables, stamped with ``published``."""
        refined = self.refined_tables()
        stamp = published or self.as_of
        return {name: serving.stamp_publish_date(refined[spec.source], stamp) for name, spec in serving.MARTS.items()}

    def refined_tables(self) -> dict[str, DataFrame]:
        """The nine tables the refining job writes for the run date, by name."""
        return {
            "silver_products": self.silver_products,
            "silver_quotes": self.silver_quotes,
            "reject_products": self.reject_products,
            "reject_quotes": self.reject_quotes,
            "pricing_yearly": self.pricing_yearly,
            "stock_monthly": self.stock_monthly,
            "stock_yearly": self.stock_yearly,
            "product_stock_yearly": self.product_stock_yearly,
            "top_products": self.top_products,
        }
