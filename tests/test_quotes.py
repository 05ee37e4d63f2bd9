"""Quote typing, ticker selection, deduplication, the nine rules and the row windows."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import feeds, quote
from marketlake.plans.study import Study

R = dt.date(2025, 1, 15)


def study(spark, rows, universe=False):
    return Study(feeds(spark, [], rows), R, universe)


def test_returns_means_and_volatility_follow_rows(spark):
    rows = [quote("2020-01-02", close="100"), quote("2020-01-03", close="110"), quote("2020-01-06", close="99")]
    out = study(spark, rows).silver_quotes.orderBy("Date").collect()
    assert [r.daily_return for r in out][0] is None
    assert [round(r.daily_return, 6) for r in out[1:]] == [0.1, -0.1]
    assert [r.ma_close_7d for r in out] == [100, 105, 103]
    assert out[0].volatility_7d is None and out[1].volatility_7d is None
    assert round(out[2].volatility_7d, 6) == 0.141421
    assert [(r.year_event, r.month_event) for r in out] == [(2020, 1)] * 3


def test_frames_count_rows_across_gaps(spark):
    days = ["2020-01-01", "2020-01-02", "2020-01-03", "2020-01-06", "2020-01-07", "2020-01-08", "2020-01-09",
            "2020-01-10"]
    rows = [quote(d, close=str(i + 1)) for i, d in enumerate(days)]
    out = study(spark, rows).silver_quotes.orderBy("Date").collect()
    assert out[-1].ma_close_7d == 5.0


def test_zero_close_gives_null_next_return(spark):
    rows = [quote("2020-01-02", close="0", high="0", low="0", volume="0"), quote("2020-01-03", close="5")]
    out = study(spark, rows).silver_quotes.orderBy("Date").collect()
    assert out[0].validation_errors == [] and out[1].daily_return is None


def test_cross_column_rules(spark):
    rows = [quote("2020-01-02", close="11", high="10", low="12")]
    assert study(spark, rows).quote_verdicts.collect()[0].validation_errors == ["low_gt_high", "close_outside_range"]


@pytest.mark.parametrize("fields,expected", [
    (dict(date="not-a-date"), ["date_null"]),
    (dict(close="x"), ["close_null"]),
    (dict(close="10", high=None, low="5"), []),
    (dict(close="10", high="", low="5"), ["high_null"]),
    (dict(close="10", high="20", low=""), ["low_null"]),
    (dict(volume="-1"), ["volume_negative"]),
    (dict(volume="1.2e6"), ["volume_null"]),
    (dict(ticker=None), ["ticker_null"]),
])
def test_each_rule(spark, fields, expected):
    assert study(spark, [quote(**fields)]).quote_verdicts.collect()[0].validation_errors == expected


def test_untracked_and_padded_tickers_are_dropped(spark):
    rows = [quote(ticker=" AAPL"), quote(ticker="aapl"), quote(ticker="META"), quote(ticker="AAPL")]
    assert study(spark, rows).quote_verdicts.count() == 1
    assert study(spark, rows, universe=True).quote_verdicts.count() == 4


def test_latest_load_wins_per_day_and_keyless_rows_are_each_kept(spark):
    rows = [quote("2020-01-02", close="100", run_date="2024-12-02"),
            quote("2020-01-02", close="105", run_date="2025-01-06"),
            quote("2020-01-02", close="104", run_date="2025-01-06"),
            quote(None, close="1"), quote(None, close="1"), quote("2020-01-03", ticker=None),
            quote("2020-01-03", ticker=None)]
    s = study(spark, rows)
    kept = s.quote_verdicts.collect()
    assert len(kept) == 5
    assert [r.Close for r in kept if r.Date == dt.date(2020, 1, 2) and r.Ticker == "AAPL"] == [104.0]
    assert s.silver_quotes.count() + s.reject_quotes.count() == s.quote_verdicts.count()


def test_ticker_coverage_counts_gaps_against_the_primary_calendar(spark):
    from marketlake.operators.audit import ticker_coverage
    days = [f"2020-01-{d:02d}" for d in (2, 3, 6, 7, 8, 9)]
    rows = [quote(d, ticker="AAPL") for d in days]
    rows += [quote(d, ticker="ZZZZZ") for d in ("2020-01-03", "2020-01-08", "2020-01-04")]
    s = study(spark, rows, universe=True)
    got = {r.ticker: (r.trading_days, r.shared_days, r.calendar_days, r.missing_days, r.extra_days)
           for r in ticker_coverage(s.silver_quotes, ["AAPL"]).collect()}
    assert got == {"AAPL": (6, 6, 6, 0, 0), "ZZZZZ": (3, 2, 4, 2, 1)}
