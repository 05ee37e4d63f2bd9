"""Small raw-feed frames built inside the tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.feeds import Feeds

PRODUCT_FIELDS = ["product_id", "category", "model_name", "release_year", "release_month", "price", "rating",
                  "review_count", "storage", "ram", "screen_size", "cpu", "description"]
QUOTE_FIELDS = ["Date", "Ticker", "Open", "High", "Low", "Close", "Volume"]
CATEGORIES = ("iPhone", "iPad", "MacBook", "iMac", "Apple Watch", "AirPods")

_PRODUCT_SCHEMA = ", ".join(f"{c} string" for c in PRODUCT_FIELDS) + \
    ", year int, month int, day int, ingestion_ts timestamp, source_file string"
_QUOTE_SCHEMA = ", ".join(f"{c} string" for c in QUOTE_FIELDS) + \
    ", year int, month int, day int, ingestion_ts timestamp, source_file string"


def _lineage(run_date: str, hour: int = 1):
    d = dt.date.fromisoformat(run_date)
    loaded = dt.datetime(d.year, d.month, d.day) + dt.timedelta(hours=hour)
    return d.year, d.month, d.day, loaded, f"file_{d:%Y%m%d}.csv"


def product(product_id="P1", category="iPhone", price="999", release_year="2020", rating="4.5", run_date="2025-01-15",
            hour=1, **extra) -> tuple:
    values = {"product_id": product_id, "category": category, "model_name": "Model", "release_year": release_year,
              "release_month": "9", "price": price, "rating": rating, "review_count": "10", "storage": "128GB",
              "ram": "8GB", "screen_size": "6.1 in", "cpu": "M1", "description": None}
    values.update(extra)
    return tuple(values[c] for c in PRODUCT_FIELDS) + _lineage(run_date, hour)


def quote(date="2020-01-02", ticker="AAPL", close="100", high=None, low=None, volume="1000", open_="100",
          run_date="2025-01-15", hour=2) -> tuple:
    c = float(close) if close not in (None, "") and close.replace(".", "", 1).lstrip("-").isdigit() else 0.0
    high = str(c + 10) if high is None else high
    low = str(c - 10) if low is None else low
    return (date, ticker, open_, high, low, close, volume) + _lineage(run_date, hour)


def products_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, _PRODUCT_SCHEMA)


def quotes_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, _QUOTE_SCHEMA)


def feeds(spark: SparkSession, product_rows: list[tuple], quote_rows: list[tuple],
          tracked=("AAPL",), primary=("AAPL",)) -> Feeds:
    return Feeds(products=products_df(spark, product_rows), quotes=quotes_df(spark, quote_rows),
                 categories=CATEGORIES, tracked=tuple(tracked), primary=tuple(primary))
