"""Readers for the raw feeds and the two small reference tables.

The raw tables arrive as Parquet with every source column as text plus the
load lineage (``year, month, day`` of the run date, ``ingestion_ts``,
``source_file``).  The allowlist and the tracked tickers are configuration:
they are read once and passed to the operators as parameters, so that category
and ticker matching stay simple column expressions that reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRODUCT_FEED = "product_feed"
QUOTE_FEED = "quote_feed"
CATEGORY_ALLOWLIST = "category_allowlist"
TRACKED_TICKERS = "tracked_tickers"

PRODUCT_SOURCE_COLUMNS = ["product_id", "category", "model_name", "release_year", "release_month", "price", "rating",
                          "review_count", "storage", "ram", "screen_size", "cpu", "description"]
QUOTE_SOURCE_COLUMNS = ["Date", "Ticker", "Open", "High", "Low", "Close", "Volume"]
LINEAGE_COLUMNS = ["year", "month", "day", "ingestion_ts", "source_file"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def allowed_categories(allowlist: DataFrame) -> list[str]:
    """Canonical category spellings from the allowlist, in table order."""
    return [r.category for r in allowlist.select("category").collect() if r.category is not None]


def tickers(tracked: DataFrame, primary_only: bool = False) -> list[str]:
    """Tracked tickers (optionally only primary ones), sorted."""
    df = tracked.where(F.col("is_primary")) if primary_only else tracked
    return sorted(r.ticker for r in df.select("ticker").collect() if r.ticker is not None)


@dataclass(frozen=True)
class Feeds:
    """The study's inputs: two raw feeds and the configuration lists."""

    products: DataFrame
    quotes: DataFrame
    categories: tuple[str, ...]
    tracked: tuple[str, ...]
    primary: tuple[str, ...]

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "Feeds":
        """Read all four tables from ``base_dir/<name>.parquet``."""
        allow = read_table(spark, base_dir, CATEGORY_ALLOWLIST)
        tracked = read_table(spark, base_dir, TRACKED_TICKERS)
        return cls(products=read_table(spark, base_dir, PRODUCT_FEED),
                   quotes=read_table(spark, base_dir, QUOTE_FEED),
                   categories=tuple(allowed_categories(allow)),
                   tracked=tuple(tickers(tracked)),
                   primary=tuple(tickers(tracked, primary_only=True)))
