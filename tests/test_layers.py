"""Batch jobs and sinks: landing CSV, rerunning run dates, publishing, exports and the database copy."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import feeds, product, quote
from marketlake.operators import products
from marketlake.plans import jobs, layers
from marketlake.sources import files
from marketlake.sources.lake import Lake
from marketlake.streaming import jobs as streams

R = dt.date(2025, 1, 15)
LOADED = dt.datetime(2025, 1, 15, 1, 0)


def write_text(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


# Made-up delivery with awkward text: commas, doubled quotes, a line break, padding and a column named year.
DELIVERY = (
    'product_id,category,price,description,year\n'
    'P1,iPhone,999,"plain",1999\n'
    'P2," iPad ","1,299.00","says ""hi"", then\nbreaks",1999\n'
    'P3,,,,\n'
)


def test_landing_round_trips_text_and_replaces_the_run_date(spark, scratch):
    path = f"{scratch}/drop/catalog_export_20250115.csv"
    write_text(path, DELIVERY)
    lake = Lake(spark, f"{scratch}/lake", "landing_test")
    for _ in range(2):
        report = layers.bronze_ingest(lake, [("products", path)], loaded_at=LOADED).collect()
        assert [(r.feed, r.run_date, r.rows_written) for r in report] == [("products", R, 3)]
    raw = lake.read(layers.RAW, "raw_products").orderBy("product_id").collect()
    assert len(raw) == 3
    assert raw[1].price == "1,299.00" and raw[1].category == " iPad "
    assert raw[1].description == 'says "hi", then\nbreaks'
    assert raw[2].category is None
    assert {(r.year, r.month, r.day, r.source_file) for r in raw} == {(2025, 1, 15, "catalog_export_20250115.csv")}
    assert raw[0].ingestion_ts == LOADED
    assert spark.catalog.tableExists("raw_products", "landing_test")


def small_feeds(spark):
    products = [product("P1", price="100"), product("P2", price="2500", category="macbook"),
                product("P3", price="free"), product(None)]
    quotes = [quote("2020-01-02", close="100"), quote("2020-01-03", close="110"), quote(None)]
    return feeds(spark, products, quotes)


def test_refine_rerun_and_empty_rejects_replace_partitions(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake", "refine_test")
    f = small_feeds(spark)
    first = {r.table_name: r.rows_written for r in layers.silver_refine(lake, f, R).collect()}
    again = {r.table_name: r.rows_written for r in layers.silver_refine(lake, f, R).collect()}
    assert first == again
    assert first["silver_products"] == 2 and first["reject_products"] == 2 and first["reject_quotes"] == 1
    assert layers.refined_table(lake, "silver_products", R).count() == 2
    clean = feeds(spark, [product("P1", price="100")], [quote("2020-01-02", close="100")])
    counts = {r.table_name: r.rows_written for r in layers.silver_refine(lake, clean, R).collect()}
    assert counts["reject_products"] == 0 and layers.refined_table(lake, "reject_products", R).count() == 0
    published = {r.mart_name: r.rows_published for r in layers.gold_publish(lake, R).collect()}
    assert published == {r.mart_name: r.rows_published for r in layers.gold_publish(lake, R).collect()}
    top = layers.read_mart(lake, "dm_top_products").collect()
    assert [(r.product_id, r.year, r.month, r.day) for r in top] == [("P1", 2025, 1, 15)]


def test_backfill_resumes_without_redoing_finished_dates(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake", "backfill_test")
    f = feeds(spark, [product("P1", price="100", run_date="2024-12-02"),
                      product("P1", price="150", run_date="2024-12-09", release_year="2025")],
              [quote("2020-01-02", close="100", run_date="2024-12-02")])
    partial = feeds(spark, [product("P1", price="100", run_date="2024-12-02")],
                    [quote("2020-01-02", close="100", run_date="2024-12-02")])
    layers.backfill_run_dates(lake, partial)
    out = {r.run_date: r for r in layers.backfill_run_dates(lake, f).collect()}
    assert sorted(out) == [dt.date(2024, 12, 2), dt.date(2024, 12, 9)]
    assert out[dt.date(2024, 12, 9)].products_rejected == 1 and out[dt.date(2024, 12, 9)].catalogue_size == 1
    assert out[dt.date(2024, 12, 2)].products_valid == 1


def test_parquet_export_append_doubles_overwrite_keeps_one(spark, scratch):
    df = spark.createDataFrame([("P1", 1.0, 1999), ("P2", 2.0, 1999)], "product_id string, price double, year int")
    target = f"{scratch}/export"
    assert files.export_parquet(df, target, R).count() == 2
    assert files.export_parquet(df, target, R, "append").count() == 4
    back = files.export_parquet(df, target, R, "overwrite")
    assert back.count() == 2 and back.select("year").distinct().collect()[0].year == 2025
    assert files.export_parquet(df, target, dt.date(2025, 1, 16), "overwrite").count() == 2
    assert spark.read.parquet(target).count() == 4


def test_csv_export_reads_back_exactly(spark, scratch):
    values = [1.0, 0.1, 1e-9, 123456789.125, 1.2345678901234567e-5, -2.5, None, 3.0e20]
    df = spark.createDataFrame([(f"t{i}", v, i) for i, v in enumerate(values)], "ticker string, x double, n bigint")
    target = f"{scratch}/csv"
    files.export_csv(df, target)
    text = ""
    for name in sorted(os.listdir(target)):
        if name.endswith(".csv"):
            with open(os.path.join(target, name), encoding="utf-8") as f:
                text += f.read()
    assert "E" not in text.replace("ticker", "")
    back = files.read_csv_export(spark, target, df.schema)
    assert sorted(back.collect(), key=lambda r: r.ticker) == sorted(df.collect(), key=lambda r: r.ticker)


def test_streaming_landing_survives_a_restart(spark, scratch):
    drop = f"{scratch}/drop"
    write_text(f"{drop}/catalog_export_20241202.csv", "product_id,price\nP1,1\nP2,2\n")
    write_text(f"{drop}/catalog_export_20241209.csv", "product_id,price\nP3,3\n")
    lake = Lake(spark, f"{scratch}/lake", "stream_landing_test")
    streams.land_deliveries(lake, "products", drop, f"{scratch}/ckpt", LOADED).awaitTermination()
    write_text(f"{drop}/catalog_export_20241216.csv", "product_id,price\nP4,4\nP5,5\nP6,6\n")
    streams.land_deliveries(lake, "products", drop, f"{scratch}/ckpt", LOADED).awaitTermination()
    got = {(r.run_date, r.rows_written) for r in lake.read(layers.RAW, "raw_products")
           .groupBy(F.make_date("year", "month", "day").alias("run_date")).agg(F.count(F.lit(1)).alias("rows_written"))
           .collect()}
    assert got == {(dt.date(2024, 12, 2), 2), (dt.date(2024, 12, 9), 1), (dt.date(2024, 12, 16), 3)}


def test_daily_refresh_resumes_after_a_stop_and_reruns_identically(spark, scratch):
    from builders import CATEGORIES
    header = "product_id,category,model_name,release_year,release_month,price,rating,review_count\n"
    write_text(f"{scratch}/p/catalog_export_20241202.csv", header + "P1,iPhone,A,2020,9,100,4,1\nP2,iPad,B,2020,9,200,4,1\n")
    write_text(f"{scratch}/p/catalog_export_20250115.csv", header + "P1,iPhone,A,2020,9,150,4,1\n")
    qh = "Date,Ticker,Open,High,Low,Close,Volume\n"
    write_text(f"{scratch}/q/market_quotes_20241202.csv", qh + "2020-01-02,AAPL,1,12,8,10,5\n2020-01-03,AAPL,1,12,8,11,5\n")
    drops = {"products": f"{scratch}/p", "quotes": f"{scratch}/q"}

    def refresh(lake):
        return sorted(layers.daily_refresh(lake, drops, R, CATEGORIES, ("AAPL",), ("AAPL",), LOADED).collect(),
                      key=str)

    stopped = Lake(spark, f"{scratch}/lake1", "refresh_a")
    layers.land_file(stopped, "products", f"{scratch}/p/catalog_export_20241202.csv", loaded_at=LOADED)
    resumed = refresh(stopped)
    rerun = refresh(stopped)
    clean = refresh(Lake(spark, f"{scratch}/lake2", "refresh_b"))
    assert resumed == rerun == clean
    assert [(r.category, r.products_count, r.avg_price, r.ticker) for r in clean] == [("iPad", 1, 200.0, "AAPL"),
                                                                                     ("iPhone", 1, 150.0, "AAPL")]
    assert stopped.read(layers.RAW, "raw_products").count() == 3


def test_catalogue_upserts_each_load_in_place(spark, scratch):
    from builders import CATEGORIES, products_df
    from marketlake.operators.products import type_products
    from marketlake.plans.study import Study
    loads = {"2024-12-02": [product("P1", price="100", run_date="2024-12-02"),
                            product("P2", price="50", run_date="2024-12-02")],
             "2024-12-09": [product("P1", price="120", run_date="2024-12-09"),
                            product("P3", price="70", run_date="2024-12-09"), product(None, run_date="2024-12-09")],
             "2025-01-15": [product("P2", price="40", run_date="2025-01-15"),
                            product("P2", price="45", run_date="2025-01-15", hour=5)]}
    lake = Lake(spark, f"{scratch}/lake", "catalogue_test")
    everything = []
    for day, rows in loads.items():
        everything += rows
        typed = type_products(products_df(spark, rows), CATEGORIES)
        for _ in range(2):
            size = layers.upsert_catalogue(lake, typed, dt.date.fromisoformat(day), bucket_rows=1)
        want = Study(feeds(spark, everything, []), dt.date.fromisoformat(day)).latest_product_snapshot
        got = layers.read_catalogue(lake)
        assert size == want.count()
        assert sorted(got.collect()) == sorted(want.collect())
    assert {r.product_id: r.price for r in layers.read_catalogue(lake).collect()} == {"P1": 120.0, "P2": 45.0,
                                                                                         "P3": 70.0}


def test_catalogue_merge_resumes_from_its_staged_table(spark, scratch):
    from builders import CATEGORIES, products_df
    from marketlake.operators.products import type_products
    lake = Lake(spark, f"{scratch}/lake", "catalogue_resume")
    first = type_products(products_df(spark, [product("P1", price="100", run_date="2024-12-02")]), CATEGORIES)
    layers.upsert_catalogue(lake, first, dt.date(2024, 12, 2))
    staged = f"{scratch}/staged"
    rows = type_products(products_df(spark, [product("P1", price="90", run_date="2024-12-09")]), CATEGORIES)
    rows.withColumns({"ended_on": F.lit(None).cast("date"), "buckets": F.lit(1), "bucket": F.lit(0)}).write.parquet(staged)
    layers._log_merge(spark, lake.path(layers.REFINED, "catalogue_merges"), "2024-12-09", "staged", staged)
    layers.upsert_catalogue(lake, first.limit(0), dt.date(2024, 12, 16))
    assert [r.price for r in layers.read_catalogue(lake).collect()] == [90.0]


@pytest.mark.parametrize("bucket_rows", [13, 1000])
def test_catalogue_keeps_products_that_a_load_does_not_contain(spark, scratch, bucket_rows):
    from builders import CATEGORIES, products_df
    from marketlake.operators.products import type_products
    lake = Lake(spark, f"{scratch}/lake", f"catalogue_keeps_{bucket_rows}")

    def load(numbers, price, day):
        rows = [product(f"P{i}", price=price, run_date=day) for i in numbers]
        return layers.upsert_catalogue(lake, type_products(products_df(spark, rows), CATEGORIES), day, bucket_rows=bucket_rows)

    assert load(range(50), "100", "2024-12-02") == 50
    assert load(range(5), "90", "2024-12-09") == 50
    assert load(range(40, 200), "80", "2024-12-16") == 200
    assert load([], "1", "2024-12-17") == 200
    prices = {r.product_id: r.price for r in layers.read_catalogue(lake).collect()}
    assert prices == {f"P{i}": 90.0 if i < 5 else 100.0 if i < 40 else 80.0 for i in range(200)}


def test_a_corrected_load_is_deduplicated_without_the_others(spark, scratch, monkeypatch):
    seen, latest = [], layers.latest_versions
    monkeypatch.setattr(layers, "latest_versions", lambda rows, *a: (seen.append(rows.count()), latest(rows, *a))[1])
    lake, day = Lake(spark, f"{scratch}/lake", "catalogue_corrected"), dt.date(2024, 12, 9)
    kept = [product(f"P{i}", price="100", run_date="2024-12-02") for i in range(20)]
    wrong = [product(f"P{i}", price="90", run_date="2024-12-09") for i in range(3)]
    layers.sync_catalogue(lake, feeds(spark, kept + wrong, []), day)
    assert layers.sync_catalogue(lake, feeds(spark, kept + wrong[:2], []), day) == 20
    assert {r.product_id: r.price for r in layers.read_catalogue(lake).collect()} == {f"P{i}": 90.0 if i < 2 else 100.0 for i in range(20)}
    assert seen == [23, 2]


def test_a_load_that_grew_is_merged_again(spark, scratch):
    lake, day = Lake(spark, f"{scratch}/lake", "catalogue_grows"), dt.date(2024, 12, 2)
    rows = [product("P1", run_date="2024-12-02")]
    assert layers.sync_catalogue(lake, feeds(spark, rows, []), day) == 1
    assert layers.sync_catalogue(lake, feeds(spark, [*rows, product("P2", run_date="2024-12-02")], []), day) == 2


def test_catalog_names_show_what_this_lake_holds(spark, scratch):
    def numbers(lake):
        return sorted((r.x, r.day) for r in lake.table("t").collect())

    first = Lake(spark, f"{scratch}/a", "names_test", f"{scratch}/own")
    for day, n in ((1, 2), (1, 2), (2, 1), (1, 3)):
        first.write_partition(spark.range(n).toDF("x"), "silver", "t", dt.date(2025, 1, day))
    assert numbers(first) == [(0, 1), (0, 2), (1, 1), (2, 1)]
    second = Lake(spark, f"{scratch}/b", "names_test")
    second.write_partition(spark.range(1).toDF("x"), "silver", "t", dt.date(2025, 1, 3))
    assert numbers(second) == [(0, 3)]
    first.write_partition(spark.range(1).selectExpr("id AS x", "'new' AS y"), "silver", "t", dt.date(2025, 1, 4))
    assert numbers(first) == [(0, 1), (0, 2), (0, 4), (1, 1), (2, 1)]
    assert {r.y for r in first.table("t").collect()} == {None, "new"}
    for n in (3, 0, 2):
        first.replace_table(spark.range(n).toDF("x"), "gold", "mart")
        assert first.table("mart").count() == n


@pytest.mark.parametrize("streamed", [False, True])
def test_files_of_one_run_date_stand_side_by_side(spark, scratch, streamed):
    # Made-up deliveries: other column order, a missing column, a field with a line break and padding.
    files_ = {"a_20250115.csv": 'product_id,price,cpu\nP1," 1\n2 ",M1\n', "b_20250115.csv": "price,product_id\n3,P2\n",
              "c_20250116.csv": "cpu,product_id,price\nM2,P3,4\n"}
    lake = Lake(spark, f"{scratch}/lake", f"side_by_side_{streamed}".lower())
    for name, text in files_.items():
        write_text(f"{scratch}/drop/{name}", text)
    for _ in range(2):
        if streamed:
            streams.land_deliveries(lake, "products", f"{scratch}/drop", f"{scratch}/ckpt", LOADED).awaitTermination()
        else:
            layers.bronze_ingest(lake, [("products", f"{scratch}/drop/{n}") for n in files_], loaded_at=LOADED)
    rows = {(r.product_id, r.price, r.cpu, r.day, r.source_file) for r in layers.raw_table(lake, "products").collect()}
    assert rows == {("P1", " 1\n2 ", "M1", 15, "a_20250115.csv"), ("P2", "3", None, 15, "b_20250115.csv"),
                    ("P3", "4", "M2", 16, "c_20250116.csv")}
    assert lake.table("raw_products").count() == 3


def test_load_time_does_not_depend_on_the_machines_zone(spark, scratch, monkeypatch):
    import time
    write_text(f"{scratch}/a_20250115.csv", "product_id\nP1\n")
    lake = Lake(spark, f"{scratch}/lake", "zone_test")
    monkeypatch.setenv("TZ", "Europe/Paris")
    time.tzset()
    try:
        layers.land_file(lake, "products", f"{scratch}/a_20250115.csv", loaded_at=dt.datetime(2025, 1, 15, 1))
        micros = layers.raw_table(lake, "products").select(F.unix_micros("ingestion_ts")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert micros == dt.datetime(2025, 1, 15, 1, tzinfo=dt.timezone.utc).timestamp() * 1e6


def test_exports_keep_spaces_line_breaks_digits_and_nothing(spark, scratch):
    rows = [(" a ", 1.234567890123456e-20), ("two\nlines, \"quoted\"", 1e300), (None, 5e-324), ("", None)]
    df = spark.createDataFrame(rows, "text string, number double")
    files.export_csv(df, f"{scratch}/csv")
    assert {tuple(r) for r in files.read_csv_export(spark, f"{scratch}/csv", df.schema).collect()} == set(rows)
    files.export_parquet(df, f"{scratch}/parquet", R, "overwrite")
    assert files.export_parquet(df.where("false"), f"{scratch}/parquet", R, "overwrite").count() == 0


def test_journal_adds_up_and_a_rerun_replaces_its_entries(spark, scratch):
    from builders import CATEGORIES
    header = "product_id,category,model_name,release_year,release_month,price,rating,review_count\n"
    write_text(f"{scratch}/p/catalog_20250115.csv", header + "P1,iPhone,A,2020,9,100,4,1\nP1,iPhone,A,2020,9,100,4,1\nP2,iPad,B,2020,9,0,4,1\n")
    write_text(f"{scratch}/q/quotes_20250115.csv", "Date,Ticker,Open,High,Low,Close,Volume\n2020-01-02,AAPL,1,12,8,10,5\n2020-01-02,ZZZZ,1,12,8,10,5\n")
    lake = Lake(spark, f"{scratch}/lake", "journal_test")
    for _ in range(2):
        rows = layers.journaled_refresh(lake, {"products": f"{scratch}/p", "quotes": f"{scratch}/q"}, CATEGORIES, ("AAPL",),
                                        ("AAPL",), LOADED).collect()
    got = {(r.job, r.item): tuple(r)[3:8] for r in rows}
    assert len(got) == len(rows) == 9 and all(r.run_date == R and r.seconds >= 0 for r in rows)
    assert got["bronze_ingest", "products"] == (3, 0, 0, 0, 3)
    assert got["silver_refine", "products"] == (3, 0, 1, 1, 1)
    assert got["silver_refine", "quotes"] == (2, 1, 0, 0, 1)
    assert got["gold_publish", "dm_top_products"] == (1, 0, 0, 0, 1)


def test_journaled_dates_share_one_merge_and_notice_a_load_landed_again(spark, scratch):
    from builders import CATEGORIES
    header = "product_id,category,model_name,release_year,release_month,price,rating,review_count\n"
    write_text(f"{scratch}/p/catalog_20250106.csv", header + "P1,iPhone,A,2020,9,100,4,1\nP2,iPad,B,2020,9,50,4,1\n")
    write_text(f"{scratch}/q/quotes_20250115.csv", "Date,Ticker,Open,High,Low,Close,Volume\n2020-01-02,AAPL,1,12,8,10,5\n")
    lake, days = Lake(spark, f"{scratch}/lake", "journal_merge_test"), (dt.date(2025, 1, 6), R)
    # The second delivery of the later load has as many rows and the same load time, but another price.
    for price in (300, 0):
        write_text(f"{scratch}/p/catalog_20250115.csv", header + f"P1,iPhone,A,2020,9,{price},4,1\n")
        rows = layers.journaled_refresh(lake, {"products": f"{scratch}/p", "quotes": f"{scratch}/q"}, CATEGORIES, ("AAPL",),
                                        ("AAPL",), LOADED).collect()
        refined = {r.run_date: tuple(r)[3:8] for r in rows if (r.job, r.item) == ("silver_refine", "products")}
        assert refined == {days[0]: (2, 0, 0, 0, 2), days[1]: (3, 0, 1, 0, 2) if price else (3, 0, 1, 1, 1)}
        prices = [{r.product_id: r.price for r in layers.refined_table(lake, "silver_products", d).collect()} for d in days]
        assert prices == [{"P1": 100, "P2": 50}, {"P1": 300, "P2": 50} if price else {"P2": 50}]
    merges = spark.read.parquet(lake.path(layers.REFINED, "catalogue_merges")).where("state = 'done'")
    assert merges.count() == 2


def test_journaled_dates_share_one_search_for_rows_without_an_id(spark, scratch, monkeypatch):
    from builders import CATEGORIES
    typed, audited, type_products, load_audit = [], [], layers.type_products, layers.load_audit
    monkeypatch.setattr(layers, "type_products", lambda *a: (typed.append(1), type_products(*a))[1])
    monkeypatch.setattr(layers, "load_audit", lambda *a, **b: (audited.append((a[1].count(), a[3].count())), load_audit(*a, **b))[1])
    header = "product_id,category,model_name,release_year,release_month,price,rating,review_count\n"
    write_text(f"{scratch}/p/catalog_20250106.csv", header + "P1,iPhone,A,2020,9,100,4,1\n,iPad,B,2020,9,50,4,1\n,iPad,B,2020,9,50,4,1\n")
    write_text(f"{scratch}/p/catalog_20250115.csv", header + "P1,iPhone,A,2020,9,100,4,1\n,iPad,B,2020,9,50,4,1\nP2,iPad,B,2020,9,0,4,1\n")
    write_text(f"{scratch}/q/quotes_20250106.csv", "Date,Ticker,Open,High,Low,Close,Volume\n2020-01-02,AAPL,1,12,8,10,5\n2020-01-03,AAPL,1,12,8,10,-5\n")
    rows = layers.journaled_refresh(Lake(spark, f"{scratch}/lake", "journal_loose"), {"products": f"{scratch}/p", "quotes": f"{scratch}/q"},
                                    CATEGORIES, ("AAPL",), ("AAPL",), LOADED).collect()
    refined = {(r.run_date.day, r.item): tuple(r)[3:8] for r in rows if r.job == "silver_refine"}
    assert refined == {(6, "products"): (3, 0, 0, 2, 1), (15, "products"): (6, 0, 1, 4, 1),
                       (6, "quotes"): (2, 0, 0, 1, 1), (15, "quotes"): (2, 0, 0, 1, 1)}
    # Typed for the merge and for the search, and no valid row read again to be counted.
    assert len(typed) == 2 and audited == [(2, 1), (4, 1)]


def test_a_delivery_is_shared_by_tasks_unless_a_field_spans_lines(spark, scratch):
    rows = "".join(f'P{i},"6.1"" screen, black",{i}\n' for i in range(2000))
    for name, extra, broken in (("plain", "", False), ("broken", 'P,"two\nlines",1\n', True)):
        path = f"{scratch}/{name}.csv"
        write_text(path, "product_id,screen_size,price\n" + rows + extra)
        assert files.has_line_breaks(spark, path) == broken
        found = files.read_delivery(spark, path)
        assert found.count() == 2000 + broken
        assert sorted(found.collect()) == sorted(files.read_delivery(spark, path, line_breaks=True).collect())


def test_a_feed_without_any_delivery_has_no_rows(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake", "one_feed_test")
    path = f"{scratch}/drop/catalog_export_20250115.csv"
    write_text(path, DELIVERY)
    layers.bronze_ingest(lake, [("products", path)], loaded_at=LOADED)
    raw = layers.raw_feeds(lake, ["iPhone"], ["AAPL"], ["AAPL"])
    assert raw.products.count() == 3 and raw.quotes.count() == 0
    assert {r.table_name: r.rows_written for r in layers.silver_refine(lake, raw, R).collect()}["silver_quotes"] == 0


def test_catalogue_as_of_an_earlier_date(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake", "catalogue_as_of")
    loads = [("P1", "10", "2024-12-02"), ("P2", "20", "2025-01-06"), ("P1", "15", "2025-01-06"), ("P3", "30", "2025-01-15"), ("P2", "25", "2025-01-15")]
    raw = feeds(spark, [product(p, price=price, run_date=day) for p, price, day in loads], [])
    assert layers.sync_catalogue(lake, raw, dt.date(2025, 1, 15)) == 3
    assert layers.sync_catalogue(lake, raw, dt.date(2025, 1, 6)) == 2

    def prices(day):
        return {r.product_id: r.price for r in layers.read_catalogue(lake, day).collect()}

    assert prices(dt.date(2024, 12, 1)) == {} and prices(dt.date(2024, 12, 31)) == {"P1": 10}
    assert prices(dt.date(2025, 1, 6)) == {"P1": 15, "P2": 20} and prices(None) == {"P1": 15, "P2": 25, "P3": 30}
    backfilled = {r.run_date: r.catalogue_size for r in layers.backfill_run_dates(lake, raw).collect()}
    assert list(map(backfilled.get, sorted(backfilled))) == [1, 2, 3]


@pytest.mark.parametrize("stopped", [False, True])
def test_a_corrected_load_takes_back_what_it_no_longer_has(spark, scratch, monkeypatch, stopped):
    lake = Lake(spark, f"{scratch}/lake", f"catalogue_corrected_{stopped}".lower())
    first = [product("P1", price="10", run_date="2024-12-02"), product("P1", price="11", run_date="2025-01-06"),
             product("P2", price="20", run_date="2025-01-06")]
    assert layers.sync_catalogue(lake, feeds(spark, first, []), R) == 2
    later = feeds(spark, [first[0], product("P3", price="1", run_date="2025-01-06")], [])
    if stopped:
        with monkeypatch.context() as m:
            m.setattr(layers, "_replace_buckets", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
            with pytest.raises(OSError):
                layers.sync_catalogue(lake, later, R)
    assert layers.sync_catalogue(lake, later, R) == 2
    assert {r.product_id: r.price for r in layers.read_catalogue(lake).collect()} == {"P1": 10, "P3": 1}


def test_refining_from_the_catalogue_equals_refining_all_loads(spark, data_dir, scratch):
    from marketlake.sources.feeds import Feeds
    for size in ("sf0.001", "odd"):
        raw = Feeds.load(spark, f"{data_dir}/{size}")
        lakes = [Lake(spark, f"{scratch}/{size}{way}", f"refine_{way}") for way in ("all", "catalogue")]
        layers.sync_catalogue(lakes[1], raw, R)
        for day in (dt.date(2024, 12, 16), R):
            for lake in lakes:
                layers.silver_refine(lake, raw, day, from_catalogue=lake is lakes[1])
            for table in (*layers.REFINED_TABLES, "load_audit"):
                a, b = (layers.refined_table(lake, table, day) for lake in lakes)
                if table in ("silver_products", "reject_products", "top_products", "load_audit"):
                    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), table
                else:
                    assert a.count() == b.count()


def test_changed_files_land_again_and_unchanged_ones_do_not(spark, scratch):
    from builders import CATEGORIES
    path, header = f"{scratch}/p/catalog_20250106.csv", "product_id,category,model_name,release_year,price,rating\n"
    write_text(path, header + "P1,iPhone,A,2020,100,4\nP2,iPhone,B,2020,300,4\n")
    write_text(f"{scratch}/q/quotes_20250106.csv", "Date,Ticker,Open,High,Low,Close,Volume\n2020-01-02,AAPL,1,12,8,10,5\n")
    lake, drops = Lake(spark, f"{scratch}/lake", "changed_files"), {"products": f"{scratch}/p", "quotes": f"{scratch}/q"}

    def refresh():
        rows = layers.daily_refresh(lake, drops, R, CATEGORIES, ("AAPL",), ("AAPL",), LOADED).collect()
        return [(r.products_count, r.avg_price) for r in rows]

    assert refresh() == [(2, 200.0)]
    assert layers.land_changed(lake, drops, R, LOADED) == []
    os.utime(path, (1, 1))
    assert layers.land_changed(lake, drops, R, LOADED) == []
    # The same number of lines and characters.
    write_text(path, header + "P1,iPhone,A,2020,100,4\nP2,iPhone,B,2020,500,4\n")
    os.utime(path, (2, 2))
    assert refresh() == [(2, 300.0)]
    write_text(path, header + "P1,iPhone,A,2020,100,4\n")
    assert refresh() == [(1, 100.0)]
    assert [r.product_id for r in layers.read_catalogue(lake).collect()] == ["P1"]


def test_a_refresh_searches_no_file_twice_and_counts_no_catalogue(spark, scratch, monkeypatch):
    from builders import CATEGORIES
    searched, read, search, read_catalogue = [], [], files.has_line_breaks, layers.read_catalogue
    monkeypatch.setattr(files, "has_line_breaks", lambda s, path: (searched.append(os.path.basename(path)), search(s, path))[1])
    monkeypatch.setattr(layers, "read_catalogue", lambda *a: (read.append(a[1:]), read_catalogue(*a))[1])
    header = "product_id,category,model_name,release_year,price,rating,description\n"
    write_text(f"{scratch}/p/catalog_20250106.csv", header + 'P1,iPhone,A,2020,100,4,"6.1"" screen"\n,iPhone,A,2020,100,4,\n')
    write_text(f"{scratch}/p/catalog_20250115.csv", header + 'P2,iPhone,B,2020,300,4,"two\nlines"\n')
    write_text(f"{scratch}/p/catalog_20250114.csv", "")
    write_text(f"{scratch}/q/quotes_20250106.csv", "Date,Ticker,Open,High,Low,Close,Volume\n2020-01-02,AAPL,1,12,8,10,5\n")
    lake = Lake(spark, f"{scratch}/lake", "one_search")
    rows = layers.daily_refresh(lake, {"products": f"{scratch}/p", "quotes": f"{scratch}/q"}, R, CATEGORIES, ("AAPL",), ("AAPL",), LOADED)
    assert [(r.products_count, r.avg_price) for r in rows.collect()] == [(2, 200.0)]
    assert {r.description for r in layers.raw_table(lake, "products").collect()} == {'6.1" screen', "two\nlines", None}
    # Only the file with an odd number of quotes in a line is looked at again.
    assert searched == ["catalog_20250115.csv"] and read == [(R,)]


def _marts(spark, figure):
    return {name: spark.createDataFrame([(figure,)], "figure int") for name in layers.MARTS}


def _shown(lake):
    by_path = {layers.read_mart(lake, name).first().figure for name in layers.MARTS}
    assert by_path == {lake.table(name).first().figure for name in layers.MARTS}
    return by_path


def test_marts_change_together_and_can_be_put_back(spark, scratch, monkeypatch):
    lake, days = Lake(spark, f"{scratch}/lake", "publications_test"), [dt.date(2025, 1, d) for d in (1, 2, 3)]
    with pytest.raises(ValueError):
        layers.restore_publication(lake, days[0])
    for i, day in enumerate(days[:2]):
        layers.publish(lake, _marts(spark, i), day)
        assert _shown(lake) == {i}
    with monkeypatch.context() as m:
        m.setattr(layers, "_announce", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            layers.publish(lake, _marts(spark, 9), days[2])
    assert _shown(lake) == {1}
    for _ in range(2):
        layers.restore_publication(lake, days[0])
        assert _shown(lake) == {0}
    with pytest.raises(ValueError):
        layers.restore_publication(lake, days[2])
    assert _shown(lake) == {0}
    layers.publish(lake, _marts(spark, 2), days[2])
    assert _shown(lake) == {2}
    layers.restore_publication(lake, days[1])
    assert _shown(lake) == {1}


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", [64, 1000, 1 << 27])
def test_records_that_span_lines_are_parsed_by_many_tasks(spark, scratch, split_bytes, end):
    import csv
    import random
    # Made-up fields with everything that can confuse a reader of parts.
    texts = ["a", "", " x ", 'say ""', '"', "two\nlines", "\n\n", ',"\n",', "a,b", 'end"\n', "long " * 40 + "\nlast"]
    rng, path = random.Random(4), f"{scratch}/drop.csv"
    rows = [[f"P{i}", *(rng.choice(texts) for _ in range(3))] for i in range(150)]
    with open(path, "w", newline="") as f:
        writer = csv.writer(f, lineterminator=end)
        writer.writerows([["id", "a", "b c", "d"], *rows])
        f.write(f'Q,6.1" screen,5" x,last{end}')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        found = files.read_delivery(spark, path)
        assert found.columns == ["id", "a", "b c", "d"]
        got = {r.id: tuple(r)[1:] for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {r[0]: tuple(v or None for v in r[1:]) for r in rows} | {"Q": ('6.1" screen', '5" x', "last")}


def test_streaming_lands_a_folder_of_parts_once(spark, scratch):
    # Made-up delivery in two parts, beside one that is a single file.
    for part, row in (("part-0", "P1,1"), ("part-1", "P2,2")):
        write_text(f"{scratch}/drop/catalog_export_20241202.csv/{part}.csv", f"product_id,price\n{row}\n")
    write_text(f"{scratch}/drop/catalog_export_20241209.csv", "product_id,price\nP3,3\n")
    lake = Lake(spark, f"{scratch}/lake", "stream_folder_test")
    streams.land_deliveries(lake, "products", f"{scratch}/drop", f"{scratch}/ckpt", LOADED).awaitTermination()
    got = {(r.product_id, r.day, r.source_file) for r in lake.read(layers.RAW, "raw_products").collect()}
    first = "catalog_export_20241202.csv"
    assert got == {("P1", 2, first), ("P2", 2, first), ("P3", 9, "catalog_export_20241209.csv")}


def test_a_changed_part_lands_its_folder_again(spark, scratch):
    folder, lake = f"{scratch}/p/catalog_20250106.csv", Lake(spark, f"{scratch}/lake", "changed_parts")
    for i in range(2):
        write_text(f"{folder}/part-{i}.csv", f"product_id,price\nP{i},1\n")
    land = lambda: [files.base_name(p) for p in layers.land_changed(lake, {"products": f"{scratch}/p"}, R, LOADED)]
    assert (land(), land()) == (["catalog_20250106.csv"], [])
    # Writing over a part leaves the folder's own time and size as they were.
    write_text(f"{folder}/part-1.csv", "product_id,price\nP1,250\n")
    assert land() == ["catalog_20250106.csv"]
    assert {(r.product_id, r.price) for r in lake.read(layers.RAW, "raw_products").collect()} == {("P0", "1"), ("P1", "250")}


def count_merges(monkeypatch) -> list:
    merges, merge = [], layers.upsert_catalogue
    monkeypatch.setattr(layers, "upsert_catalogue", lambda *a, **b: (merges.append(a[2]), merge(*a, **b))[1])
    return merges


def test_backfill_merges_all_loads_at_once(spark, scratch, monkeypatch):
    merges = count_merges(monkeypatch)
    loads = [product("P1", run_date="2024-12-02"), product("P2", run_date="2025-01-06"), product("P1", run_date="2025-01-06")]
    rows = layers.backfill_run_dates(Lake(spark, f"{scratch}/lake", "one_merge"), feeds(spark, loads, [quote(run_date="2024-12-02")]))
    assert {(str(r.run_date), r.products_valid, r.catalogue_size) for r in rows.collect()} == {("2024-12-02", 1, 1), ("2025-01-06", 2, 2)}
    assert len(merges) == 1


def test_revisions_of_a_mart_share_one_deduplication(spark, monkeypatch):
    keys, latest = [], products.latest_versions
    monkeypatch.setattr(products, "latest_versions", lambda *a: (keys.append(a[1]), latest(*a))[1])
    loads = [product("P1", price="100", run_date="2024-12-02"), product("P2", price="200", run_date="2025-01-06"),
             product("P1", price="300", run_date="2025-01-15"), product("P2", price="0", run_date="2025-01-15"),
             product(None, run_date="2024-12-02")]
    monkeypatch.setattr(jobs.Feeds, "load", lambda *_: feeds(spark, loads, []))
    rows = jobs.mart_revisions(spark, "").orderBy("run_date").collect()
    assert [(r.run_date.day, r.products_count, r.avg_price, r.previous_count, r.change) for r in rows] == [
        (2, 1, 100.0, None, "added"), (6, 2, 150.0, 1, "kept"), (15, 1, 300.0, 2, "kept")]
    assert len(keys) == 1


def test_publications_of_all_dates_share_one_catalogue(spark, monkeypatch):
    merges = count_merges(monkeypatch)
    loads = [product("P1", price="100", run_date="2025-01-06"), product("P1", price="300", run_date="2025-01-15")]
    monkeypatch.setattr(jobs.Feeds, "load", lambda *_: feeds(spark, loads, [quote(run_date="2025-01-06")]))
    assert [(r.avg_price, r.day) for r in jobs.restore_publication(spark, "").collect()] == [(100.0, 6)]
    assert len(merges) == 1
