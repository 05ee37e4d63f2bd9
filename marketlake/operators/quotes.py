"""Daily-quote refinement: typing, ticker selection, deduplication, validation and windows.

Windows run per ticker in trading-day order.  After deduplication a ticker has
at most one row per calendar day, so a window partition is bounded by the
calendar (about 260 rows a year) however many copies the feed delivers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import parsing as P
from marketlake.operators.products import latest_versions, loads_until, with_source_columns
from marketlake.operators.validation import quote_rules, with_verdict

# Typed quote columns in output order.
TYPED_QUOTE_COLUMNS = ["Date", "Ticker", "Open", "High", "Low", "Close", "Volume", "run_date", "ingestion_ts",
                       "source_file"]
QUOTE_SOURCE_COLUMNS = ["Date", "Ticker", "Open", "High", "Low", "Close", "Volume"]
WINDOW_COLUMNS = ["prev_close", "daily_return", "ma_close_7d", "volatility_7d", "year_event", "month_event"]


def type_quotes(raw: DataFrame) -> DataFrame:
    """One typed row per raw quote row; the ticker text passes through untouched."""
    raw = with_source_columns(raw, QUOTE_SOURCE_COLUMNS)
    return raw.select(
        P.trading_day("Date").alias("Date"),
        F.col("Ticker"),
        P.plain_decimal("Open").alias("Open"),
        P.plain_decimal("High").alias("High"),
        P.plain_decimal("Low").alias("Low"),
        P.plain_decimal("Close").alias("Close"),
        P.plain_integer("Volume", "bigint").alias("Volume"),
        P.run_date().alias("run_date"),
        F.col("ingestion_ts"),
        F.col("source_file"),
    )


def select_tickers(typed: DataFrame, tickers: Sequence[str] | None) -> DataFrame:
    """Keep exact matches of ``tickers`` and NULL tickers; ``None`` keeps every ticker."""
    if tickers is None:
        return typed
    return typed.where(F.col("Ticker").isNull() | F.col("Ticker").isin(list(tickers)))


def dedup_quotes(quotes: DataFrame) -> DataFrame:
    """One row per (Ticker, Date), latest load winning; rows missing either key are each kept."""
    return latest_versions(quotes, ["Ticker", "Date"], TYPED_QUOTE_COLUMNS, "Close")


def quote_verdicts(typed: DataFrame, tickers: Sequence[str] | None, as_of: dt.date | str) -> DataFrame:
    """Verdict of each deduplicated quote of the selected tickers loaded on or before ``as_of``."""
    selected = select_tickers(loads_until(typed, as_of), tickers)
    return with_verdict(dedup_quotes(selected), quote_rules())


def ticker_days() -> Window:
    return Window.partitionBy("Ticker").orderBy("Date")


def with_quote_windows(valid: DataFrame) -> DataFrame:
    """Previous close, daily return, seven-row mean close and volatility, calendar parts.

    Frames count rows, not days, and never reset at month or year ends.  The
    volatility is the sample standard deviation of the returns in the frame,
    NULL with fewer than two.
    """
    w = ticker_days()
    frame = w.rowsBetween(-6, 0)
    with_prev = valid.withColumn("prev_close", F.lag("Close").over(w))
    return with_prev.withColumns({
        "daily_return": F.try_divide(F.col("Close") - F.col("prev_close"), F.col("prev_close")),
    }).withColumns({
        "ma_close_7d": F.avg("Close").over(frame),
        "volatility_7d": F.stddev_samp("daily_return").over(frame),
        "year_event": F.year("Date"),
        "month_event": F.month("Date"),
    })


def silver_quotes(verdicts: DataFrame) -> DataFrame:
    """Valid quotes with their window columns."""
    return with_quote_windows(verdicts.where(F.col("is_valid")))


def rejected_quotes(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(~F.col("is_valid"))


def moving_average(quotes: DataFrame, rows: int = 30, column: str = "Close", name: str | None = None) -> DataFrame:
    """Mean of ``column`` over this row and up to ``rows - 1`` earlier rows of the same ticker."""
    frame = ticker_days().rowsBetween(-(rows - 1), 0)
    return quotes.withColumn(name or f"ma_close_{rows}", F.avg(column).over(frame))
