"""Reference SQL (DuckDB) for the streaming jobs' final tables, over the feed tables as views.

A streaming job that has processed every file must leave the same table as
the batch query over all loads.
"""

from __future__ import annotations

from marketlake.plans.reference_sql import LATEST_PRODUCT_SNAPSHOT_SQL, SILVER_QUOTES_SQL, STOCK_MONTHLY_SQL


def _arrivals(table: str, feed: str) -> str:
    return f"""
SELECT '{feed}' AS feed, make_date(year, month, day) AS run_date, count(*) AS rows_read,
       count(*) FILTER (WHERE epoch_us(ingestion_ts) >= (CAST(make_date(year, month, day) - DATE '1970-01-01'
                                                              AS BIGINT) + 1) * 86400000000) AS late_rows,
       count(DISTINCT source_file) AS files, min(ingestion_ts) AS first_ingestion,
       max(ingestion_ts) AS last_ingestion
FROM {table} GROUP BY 1, 2"""


STREAM_LOAD_ARRIVALS_SQL = _arrivals("product_feed", "products") + "\nUNION ALL" + _arrivals("quote_feed", "quotes")
STREAM_PRODUCT_SNAPSHOT_SQL = LATEST_PRODUCT_SNAPSHOT_SQL
STREAM_QUOTE_REFINE_SQL = SILVER_QUOTES_SQL
STREAM_STOCK_MONTHLY_SQL = STOCK_MONTHLY_SQL
