"""Price drivers and the chance of correlations against plain calculations on made-up rows."""

from __future__ import annotations

import math
from itertools import permutations

import numpy as np
import pytest

from marketlake.operators import insights

SPECS = "category string, price double, storage_gb double, ram_gb double, screen_inches double, release_year int"


def drivers(spark, rows):
    return {(r.category, r.driver): (r.effect_pct, r.products_used, r.r_squared)
            for r in insights.spec_price_drivers(spark.createDataFrame(rows, SPECS).repartition(5)).collect()}


def test_known_effects_are_found_again(spark):
    # Each doubling of storage costs 10 %, of memory 20 %, an inch 5 % and a year 3 % less.
    rows = [("iPad", 300 * 1.1 ** s * 1.2 ** m * 1.05 ** i * 0.97 ** (y - 2020), 2.0 ** s, 2.0 ** m, float(i), y)
            for s in (5, 6, 8) for m in (2, 3) for i in (8, 11) for y in (2019, 2022)]
    unstated = [("iPad", 9.0, None, 8.0, 8.0, 2020), ("iPad", 9.0, 0.0, 8.0, 8.0, 2020), ("iPad", 9.0, 8.0, 8.0, None, 2020)]
    got = drivers(spark, rows + unstated)
    for driver, effect in {"storage": 10, "memory": 20, "screen": 5, "year": -3}.items():
        assert got["iPad", driver] == pytest.approx((effect, 24, 1.0))


def test_noisy_prices_equal_plain_least_squares(spark):
    rng = np.random.default_rng(5)
    rows = [("iMac", float(rng.uniform(500, 3000)), float(rng.choice([128, 256, 512])), float(rng.choice([8, 16, 24])),
             float(rng.choice([21.5, 24, 27])), int(rng.integers(2012, 2025))) for _ in range(200)]
    x = np.array([[1, math.log2(r[2]), math.log2(r[3]), r[4], r[5]] for r in rows])
    y = np.log([r[1] for r in rows])
    fitted = np.linalg.lstsq(x, y, rcond=None)[0]
    explained = 1 - np.var(y - x @ fitted) / np.var(y)
    for dearer in (1, 3):
        got = drivers(spark, [(r[0], r[1] * dearer, *r[2:]) for r in rows])
        for driver, c in zip(("storage", "memory", "screen", "year"), fitted[1:]):
            assert got["iMac", driver] == pytest.approx((100 * math.expm1(c), 200, explained), rel=1e-6)


def test_undetermined_effects_are_null(spark):
    same_screen = [("iPhone", 100.0 + i, 2.0 ** (i % 3), 2.0 ** (i % 4), 6.1, 2000 + i % 5) for i in range(60)]
    tied = [("iPad", 100.0 + i, 2.0 ** (i % 3), 2.0 ** (i % 3 + 1), 6.0 + i % 4, 2000 + i % 5) for i in range(60)]
    one_price = [("iMac", 99.0, 2.0 ** (i % 3), 2.0 ** (i % 4), 6.0 + i % 7, 2000 + i % 5) for i in range(60)]
    got = drivers(spark, same_screen + tied + one_price + [("AirPods", 99.0, None, None, None, 2020)])
    assert len(got) == 16
    for driver in ("storage", "memory", "screen", "year"):
        assert got["iPhone", driver] == got["iPad", driver] == (None, 60, None)
        assert got["AirPods", driver] == (None, 0, None)
        assert got["iMac", driver] == (pytest.approx(0, abs=1e-9), 60, None)


def pairs(spark, points):
    return spark.createDataFrame([("all", "AAPL", "price_vs_close", year, x, y) for year, x, y in points],
                                 "scope string, ticker string, measure string, year_event int, x double, y double")


def test_chance_counts_all_orders(spark):
    points = [(2015, 1.0, 2.0), (2016, 2.0, 1.0), (2017, 4.0, 5.0), (2019, 5.0, 7.0), (2020, 9.0, 7.5), (2021, 3.0, None)]
    got = {r.series: r for r in insights.correlation_significance(pairs(spark, points)).collect()}

    def chance(xs, ys):
        r = abs(np.corrcoef(xs, ys)[0, 1])
        return np.mean([abs(np.corrcoef(xs, order)[0, 1]) >= r - 1e-9 for order in permutations(ys)])

    assert got["levels"].years_used == 5 and got["changes"].years_used == 3
    assert got["levels"].p_value == pytest.approx(chance([1, 2, 4, 5, 9], [2, 1, 5, 7, 7.5]))
    assert got["changes"].r == pytest.approx(np.corrcoef([1, 2, 4], [-1, 4, 0.5])[0, 1])
    assert got["changes"].p_value == pytest.approx(chance([1, 2, 4], [-1, 4, 0.5]))


def test_two_trends_correlate_in_levels_only(spark):
    wobble = [0.3, -0.2, 0.1, 0.4, -0.3, 0.0, 0.2, -0.4, 0.1, -0.1, 0.3, -0.2]
    points = [(2010 + i, i + wobble[i], 2.0 * i + wobble[(5 * i + 3) % 12]) for i in range(12)]
    got = {r.series: r for r in insights.correlation_significance(pairs(spark, points)).collect()}
    assert got["levels"].r > 0.98 and got["levels"].p_value < 0.01
    assert got["changes"].years_used == 11 and got["changes"].p_value > 0.05
    again = {r.series: r for r in insights.correlation_significance(pairs(spark, [(t, x, 7 * y) for t, x, y in points])).collect()}
    assert all(again[s].p_value == got[s].p_value for s in got)


def test_no_correlation_has_no_chance(spark):
    got = insights.correlation_significance(pairs(spark, [(2015, 1.0, 2.0), (2016, 1.0, None)])).collect()
    assert {(r.series, r.years_used, r.r, r.p_value) for r in got} == {("levels", 1, None, None), ("changes", 0, None, None)}
