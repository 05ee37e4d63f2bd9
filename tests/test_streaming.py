"""Streaming jobs end where the batch queries are, whatever the arrival order and across restarts."""

from __future__ import annotations

import datetime as dt
import pathlib

from pyspark.sql import functions as F

from builders import CATEGORIES, feeds, product, products_df, quote, quotes_df
from marketlake.plans.layers import read_catalogue
from marketlake.plans.study import Study
from marketlake.sources.lake import Lake
from marketlake.streaming import jobs, queries

R = dt.date(2025, 1, 15)


def deliver(df, folder: str, run_dates: list[str]) -> None:
    """Write the rows of each run date as its own Parquet file set, in the given (arrival) order."""
    for d in run_dates:
        day = dt.date.fromisoformat(d)
        part = df.where((F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day))
        part.coalesce(1).write.mode("append").parquet(folder)


def test_catalogue_from_late_and_reordered_loads_across_a_restart(spark, scratch):
    rows = [product("P1", price="100", run_date="2024-12-02"), product("P1", price="300", run_date="2025-01-06"),
            product("P2", price="50", run_date="2024-12-02"), product("P2", price="60", run_date="2025-01-15"),
            product("P3", price="70", run_date="2025-01-06"), product(None, price="1", run_date="2025-01-06")]
    df = products_df(spark, rows)
    folder, ckpt = f"{scratch}/in", f"{scratch}/ckpt"
    lake = Lake(spark, f"{scratch}/lake", "stream_catalogue")
    deliver(df, folder, ["2025-01-15", "2025-01-06"])
    jobs.catalogue_snapshot(jobs.table_stream(spark, folder, df.schema, max_files=1), CATEGORIES, lake,
                            ckpt).awaitTermination()
    deliver(df, folder, ["2024-12-02"])
    jobs.catalogue_snapshot(jobs.table_stream(spark, folder, df.schema, max_files=1), CATEGORIES, lake,
                            ckpt).awaitTermination()
    got = sorted(read_catalogue(lake).collect())
    want = sorted(Study(feeds(spark, rows, []), R).latest_product_snapshot.collect())
    assert got == want
    assert {r.product_id: r.price for r in got} == {"P1": 300.0, "P2": 60.0, "P3": 70.0}


def test_late_correction_revises_windows_and_months(spark, scratch):
    base = [quote(f"2020-01-{d:02d}", close=str(100 + d), run_date="2024-12-02") for d in range(2, 12)]
    fix = [quote("2020-01-03", close="150", high="160", low="140", run_date="2025-01-06"),
           quote(None, close="1", run_date="2025-01-06")]
    rows = base + fix
    df = quotes_df(spark, rows)
    folder, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    deliver(df, folder, ["2024-12-02"])
    jobs.await_all(jobs.refine_quotes(jobs.table_stream(spark, folder, df.schema), ["AAPL"], out, ckpt))
    deliver(df, folder, ["2025-01-06"])
    jobs.await_all(jobs.refine_quotes(jobs.table_stream(spark, folder, df.schema), ["AAPL"], out, ckpt))
    tables = jobs.refined_quote_tables(spark, out)
    s = Study(feeds(spark, [], rows), R)
    assert sorted(tables["silver_quotes"].collect()) == sorted(s.silver_quotes.collect())
    assert sorted(tables["stock_monthly"].collect()) == sorted(s.stock_monthly.collect())
    assert tables["reject_quotes"].count() == s.reject_quotes.count() == 1
    jan3 = [r for r in tables["silver_quotes"].collect() if r.Date == dt.date(2020, 1, 3)][0]
    assert jan3.Close == 150.0


def test_a_correction_leaves_other_tickers_files_alone(spark, scratch):
    tickers = ["AAPL", "META", "NFLX", "AMZN"]
    base = [quote(f"2020-01-{d:02d}", t, str(100 + d), run_date="2024-12-02") for d in range(2, 6) for t in tickers]
    # The correction leaves the ticker without a valid day in its only month.
    fix = [quote(f"2020-01-{d:02d}", "META", "100", volume="-1", run_date="2025-01-06") for d in range(2, 6)]
    df = quotes_df(spark, base + fix)
    folder, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"

    def refresh(day):
        deliver(df, folder, [day])
        jobs.await_all(jobs.refine_quotes(jobs.table_stream(spark, folder, df.schema), None, out, ckpt))
        return {str(f) for t in ("days", "months") for f in pathlib.Path(out, t).rglob("*.parquet")}

    before, after = refresh("2024-12-02"), refresh("2025-01-06")
    place = {r.Ticker: r.bucket for r in spark.read.parquet(f"{out}/days").select("Ticker", "bucket").distinct().collect()}
    assert {f for f in before if f"bucket={place['META']}/" not in f} <= after
    assert len(set(place.values())) > 1 and not any(f in after for f in before if f"bucket={place['META']}/" in f)
    tables, s = jobs.refined_quote_tables(spark, out), Study(feeds(spark, [], base + fix), R, universe=True)
    for name in ("silver_quotes", "stock_monthly"):
        assert sorted(tables[name].collect()) == sorted(getattr(s, name).collect())
    assert tables["reject_quotes"].count() == 4


def test_load_arrivals_count_late_rows(spark, scratch):
    p = products_df(spark, [product("P1", run_date="2025-01-15", hour=1), product("P2", run_date="2025-01-15", hour=30)])
    q = quotes_df(spark, [quote()])
    pf, qf, out = f"{scratch}/p", f"{scratch}/q", f"{scratch}/out"
    deliver(p, pf, ["2025-01-15"])
    deliver(q, qf, ["2025-01-15"])
    jobs.load_arrivals(jobs.table_stream(spark, pf, p.schema), jobs.table_stream(spark, qf, q.schema), out,
                       f"{scratch}/ckpt").awaitTermination()
    got = {r.feed: (r.rows_read, r.late_rows, r.files) for r in spark.read.parquet(out).collect()}
    assert got == {"products": (2, 1, 1), "quotes": (1, 0, 1)}


def tables_of_several_files(spark, folder: str) -> Study:
    """Write small feed tables, each a folder of several files; the batch results over the same rows."""
    products = [product(f"P{i % 3}", price=str(100 + i), run_date=d) for i, d in enumerate(["2024-12-02", "2025-01-06"] * 3)]
    quotes = [quote(f"2020-01-{d:02d}", close=str(100 + d)) for d in range(2, 12)]
    tables = {"product_feed": products_df(spark, products), "quote_feed": quotes_df(spark, quotes),
              "category_allowlist": spark.createDataFrame([(c,) for c in CATEGORIES], "category string"),
              "tracked_tickers": spark.createDataFrame([("AAPL", True)], "ticker string, is_primary boolean")}
    for name, rows in tables.items():
        rows.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return Study(feeds(spark, products, quotes), R)


def test_arrivals_of_tables_of_several_files(spark, scratch):
    tables_of_several_files(spark, scratch)
    got = {(r.feed, str(r.run_date)): r.rows_read for r in queries.stream_load_arrivals(spark, scratch).collect()}
    assert got == {("products", "2024-12-02"): 3, ("products", "2025-01-06"): 3, ("quotes", "2025-01-15"): 10}


def test_catalogue_of_a_table_of_several_files(spark, scratch):
    want = tables_of_several_files(spark, scratch).latest_product_snapshot
    assert sorted(queries.stream_product_snapshot(spark, scratch).collect()) == sorted(want.collect())


def test_refined_quotes_of_a_table_of_several_files(spark, scratch):
    want = tables_of_several_files(spark, scratch).silver_quotes
    assert sorted(queries.stream_quote_refine(spark, scratch).collect()) == sorted(want.collect())


def test_stock_months_of_a_table_of_several_files(spark, scratch):
    want = tables_of_several_files(spark, scratch).stock_monthly
    assert sorted(queries.stream_stock_monthly(spark, scratch).collect()) == sorted(want.collect())
