"""Catalogue typing, latest-load-wins deduplication, the nine rules and enrichment."""

from __future__ import annotations

import datetime as dt


from builders import CATEGORIES, feeds, product, products_df
from marketlake.operators import products as ops
from marketlake.plans.study import Study

R = dt.date(2025, 1, 15)


def study(spark, rows, as_of=R):
    return Study(feeds(spark, rows, []), as_of)


def test_later_load_wins_and_null_ids_each_reach_the_rejects(spark):
    rows = [product("P1", price="100", run_date="2024-12-02"),
            product("P1", price="200", run_date="2025-01-06"),
            product(None, price="1"), product(None, price="1")]
    s = study(spark, rows)
    snap = s.latest_product_snapshot.collect()
    assert [(r.product_id, r.price) for r in snap] == [("P1", 200.0)]
    verdicts = s.product_verdicts.collect()
    assert sorted((r.product_id or "", r.is_valid) for r in verdicts) == [("", False), ("", False), ("P1", True)]


def test_ties_go_to_latest_ingestion_then_lowest_price_then_columns(spark):
    rows = [product("P1", price="300", hour=1), product("P1", price="250", hour=3),
            product("P2", price="500", hour=1), product("P2", price=None, hour=1), product("P2", price="400", hour=1),
            product("P3", price="10", model_name="B"), product("P3", price="10", model_name="A"),
            product("P3", price="10", model_name=None)]
    snap = {r.product_id: r for r in study(spark, rows).latest_product_snapshot.collect()}
    assert snap["P1"].price == 250.0
    assert snap["P2"].price == 400.0
    assert snap["P3"].model_name is None


def test_loads_after_the_run_date_change_nothing(spark):
    rows = [product("P1", price="100", run_date="2024-12-02"), product("P1", price="900", run_date="2025-02-01")]
    assert study(spark, rows).latest_product_snapshot.collect()[0].price == 100.0


def test_loading_a_load_twice_changes_nothing(spark):
    rows = [product("P1", price="100"), product("P2", price="300", category="ipad")]
    once = sorted(study(spark, rows).silver_products.collect())
    twice = sorted(study(spark, rows + rows).silver_products.collect())
    assert once == twice


def codes(spark, **fields):
    row = product("P1", **fields)
    return study(spark, [row]).product_verdicts.collect()[0].validation_errors


def test_rules_at_their_bounds(spark):
    assert codes(spark, price="0.01", rating="1", release_year="2010") == []
    assert codes(spark, price="9999.99", rating="5", release_year="2025") == []
    assert codes(spark, price="10000", release_year="2009", rating="5.5") == [
        "price_out_of_range", "release_year_out_of_range", "rating_out_of_range"]
    assert codes(spark, price="0", release_year="2026", rating="0.5") == [
        "price_out_of_range", "release_year_out_of_range", "rating_out_of_range"]


def test_null_values_fire_only_their_null_rule(spark):
    assert codes(spark, category=None, price="free", release_year="n/a", rating="-") == [
        "category_null", "price_null", "release_year_null", "rating_null"]
    assert codes(spark, category="Toaster") == ["category_invalid"]
    assert codes(spark, category=" iphone ") == []


def test_enrichment_and_laws(spark):
    rows = [product("A", price="400"), product("B", price="800"), product("C", price="1200"),
            product("D", price="2400"), product("E", price="-1"), product(None)]
    s = study(spark, rows)
    silver = {r.product_id: r for r in s.silver_products.collect()}
    assert {k: (v.price_tier, v.is_premium, v.is_luxury) for k, v in silver.items()} == {
        "A": ("Budget", 0, 0), "B": ("Mid-Range", 0, 0), "C": ("Premium", 1, 0), "D": ("Luxury", 1, 1)}
    assert all(r.validation_errors == [] and r.is_valid for r in silver.values())
    assert s.silver_products.count() + s.reject_products.count() == s.product_verdicts.count()


def test_typed_products_keep_every_row_and_lineage(spark):
    rows = [product("P1"), product("P1"), product(None, category="  apple watch ")]
    typed = ops.type_products(products_df(spark, rows), CATEGORIES).collect()
    assert len(typed) == 3
    assert typed[2].category == "Apple Watch"
    assert typed[0].run_date == R and typed[0].source_file == "file_20250115.csv"
    assert "description" not in ops.type_products(products_df(spark, rows), CATEGORIES).columns


def test_validation_year_bound_follows_the_run_date(spark):
    row = product("P1", release_year="2025", run_date="2024-12-02")
    s = study(spark, [row], dt.date(2024, 12, 2))
    assert s.product_verdicts.collect()[0].validation_errors == ["release_year_out_of_range"]


def test_snapshot_aggregates_before_the_shuffle(spark):
    rows = [product("HOT", price=str(100 + i), hour=i % 20) for i in range(200)]
    df = study(spark, rows).latest_product_snapshot
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan
    assert df.collect()[0].price == 119.0


def test_dated_versions_show_the_rows_of_every_date(spark):
    loads = [product("P1", price="5", run_date="2024-12-02"), product("P1", price="5", run_date="2024-12-02"),
             product("P1", price="4", run_date="2024-12-02"), product("P1", price=None, run_date="2025-01-06"),
             product("P2", category=None, run_date="2025-01-06"), product("", run_date="2024-12-02"),
             product(None, run_date="2024-12-02"), product(None, run_date="2024-12-02"), product(None, run_date="2025-01-15")]
    typed = ops.type_products(products_df(spark, loads), CATEGORIES)
    versions = ops.dated_versions(typed).cache()
    for day, rows in (("2024-12-01", 0), ("2024-12-02", 4), ("2025-01-06", 5), ("2025-01-15", 6)):
        want, got = (ops.validation_input(df, day) for df in (typed, versions))
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) and got.count() == rows
    versions.unpersist()


def test_catalogue_history_versions(spark):
    from marketlake.operators.audit import catalogue_history
    rows = [product("P1", price="100", run_date="2024-12-02"), product("P1", price="90", run_date="2024-12-02", hour=5),
            product("P1", price="90", run_date="2024-12-09"), product("P1", price=None, run_date="2025-01-06"),
            product("P2", price="10", run_date="2025-01-06"), product(None, price="1")]
    s = study(spark, rows)
    got = [(r.product_id, str(r.valid_from), str(r.valid_to), r.price, r.previous_price, r.price_changed, r.is_current)
           for r in catalogue_history(s.typed_products_until, R).orderBy("product_id", "valid_from").collect()]
    assert got == [("P1", "2024-12-02", "2024-12-09", 90.0, None, False, False),
                   ("P1", "2024-12-09", "2025-01-06", 90.0, 90.0, False, False),
                   ("P1", "2025-01-06", "None", None, 90.0, True, True),
                   ("P2", "2025-01-06", "None", 10.0, None, False, True)]
