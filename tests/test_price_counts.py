"""Pricing kept up to date from load to load equals pricing computed from all products."""

from __future__ import annotations

import datetime as dt

from builders import CATEGORIES, feeds, product
from marketlake.operators import rollups
from marketlake.operators.price_counts import count_prices, pricing_from_counts
from marketlake.plans import layers
from marketlake.plans.study import Study
from marketlake.sources.lake import Lake

DAYS = [dt.date(2024, 12, 2), dt.date(2024, 12, 16), dt.date(2025, 1, 6)]


def figures(df):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*rollups.PRICING_COLUMNS).collect()}


def test_median_by_hand(spark):
    prices = [(2020, "iPad", p, r, 0, 0) for p, r in [(5.0, 1.0), (5.0, 4.0), (7.0, 4.0), (9.0, 3.0)]] + [(2021, "iPad", 8.0, 2.0, 1, 0)]
    rows = spark.createDataFrame(prices, "release_year int, category string, price double, rating double, is_premium int, is_luxury int")
    assert figures(pricing_from_counts(count_prices(rows))) == {(2020, "iPad", 4, 6.5, 5.0, 3.0, 0.0, 0.0), (2021, "iPad", 1, 8.0, 8.0, 2.0, 1.0, 0.0)}


def test_each_load_changes_only_what_it_brings(spark, scratch, monkeypatch):
    rows = [product(f"P{i}", price=str(100 + 7 * i % 50), run_date="2024-12-02") for i in range(20)]
    # Announced for 2025, so not valid before that year.
    rows += [product("next", release_year="2025", run_date="2024-12-02")]
    rows += [product("P1", price="900", run_date="2024-12-16"), product("P2", price="0", run_date="2024-12-16"),
             product("P3", category="iPad", run_date="2024-12-16"), product(None, run_date="2024-12-16")]
    rows += [product("P2", price="5", run_date="2025-01-06"), product("P1", price="901", run_date="2025-01-06")]
    lake, merges = Lake(spark, f"{scratch}/lake", "price_counts"), []
    merge = layers.merge_counts
    monkeypatch.setattr(layers, "merge_counts", lambda *a, **k: merges.append(1) or merge(*a, **k))

    def check(rows):
        raw = feeds(spark, rows, [])
        layers.sync_catalogue(lake, raw, DAYS[-1])
        for day in DAYS:
            assert figures(layers.update_price_counts(lake, CATEGORIES, day)) == figures(Study(raw, day).pricing_yearly_exact), day

    check(rows)
    assert len(merges) == 2
    # A correction of the first load makes all counts start anew.
    check([product("P0", price="1", run_date="2024-12-02", hour=5), *rows[1:-1]])
    assert len(merges) == 4
