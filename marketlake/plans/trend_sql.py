"""Reference SQL for the analyses across years, written the plain way for DuckDB."""

from __future__ import annotations

from marketlake.plans.reference_sql import (PRICING_YEARLY_EXACT_SQL, SILVER_PRODUCTS_SQL, SILVER_QUOTES_SQL, UNIVERSE_QUOTES_SQL,
                                            YEARLY_RETURN_SQL)

CATEGORY_PRICE_INDEX_SQL = f"""
WITH p AS ({PRICING_YEARLY_EXACT_SQL}),
base AS (SELECT min(year_event) AS base_year FROM (
    SELECT year_event FROM p GROUP BY 1 HAVING count(DISTINCT category) = (SELECT count(DISTINCT category) FROM p)) y)
SELECT p.category, p.year_event, p.avg_price,
       100 * (p.avg_price / lag(p.avg_price) OVER (PARTITION BY p.category ORDER BY p.year_event) - 1) AS change_pct,
       (SELECT base_year FROM base) AS base_year, 100 * p.avg_price / b.avg_price AS price_index
FROM p LEFT JOIN p b ON b.category = p.category AND b.year_event = (SELECT base_year FROM base)
"""

SUSPICIOUS_PRICES_SQL = f"""
WITH p AS (SELECT *, quantile_disc(price, 0.5) OVER g AS median_price, avg(price) OVER g AS avg_price FROM ({SILVER_PRODUCTS_SQL}) s
           WINDOW g AS (PARTITION BY category, release_year)),
f AS (SELECT *, price >= 5 * median_price OR price <= median_price / 5 AS off FROM p),
w AS (SELECT *, avg(CASE WHEN NOT off THEN price END) OVER (PARTITION BY category, release_year) AS avg_price_without FROM f)
SELECT product_id, category, release_year, price, median_price, avg_price, avg_price_without FROM w WHERE off
"""

PRODUCT_PAGE_SQL = f"""
SELECT * FROM (SELECT product_id, category, model_name, release_year, price, price_tier, rating,
                      row_number() OVER (ORDER BY price DESC, product_id) AS position
               FROM ({SILVER_PRODUCTS_SQL}) s WHERE category = 'iPhone') p
WHERE position BETWEEN 51 AND 100
"""

PRICE_MIX_EFFECT_SQL = f"""
WITH p AS (SELECT *, products_count / sum(products_count) OVER (PARTITION BY year_event) AS share
           FROM ({PRICING_YEARLY_EXACT_SQL}) x),
y AS (SELECT year_event, sum(share * avg_price) AS avg_price FROM p GROUP BY 1),
z AS (SELECT *, lag(year_event) OVER (ORDER BY year_event) AS previous_year,
             avg_price - lag(avg_price) OVER (ORDER BY year_event) AS price_change FROM y),
e AS (SELECT *, CASE WHEN previous_year IS NOT NULL THEN coalesce((
          SELECT sum(a.share * (a.avg_price - b.avg_price)) FROM p a JOIN p b ON a.category = b.category
          WHERE a.year_event = z.year_event AND b.year_event = z.previous_year), 0) END AS price_effect FROM z)
SELECT e.year_event, t.ticker, e.avg_price, e.previous_year, e.price_change, e.price_effect,
       e.price_change - e.price_effect AS mix_effect, r.yearly_return_pct
FROM e CROSS JOIN (SELECT ticker FROM tracked_tickers WHERE is_primary) t
LEFT JOIN ({YEARLY_RETURN_SQL}) r ON r.ticker = t.ticker AND r.year_event = e.year_event
"""

MARKET_ADJUSTED_RETURNS_SQL = f"""
WITH q AS ({UNIVERSE_QUOTES_SQL}),
own AS (SELECT * FROM q WHERE "Ticker" IN (SELECT ticker FROM tracked_tickers WHERE is_primary)),
pairs AS (SELECT o."Ticker" AS ticker, o.year_event, o."Date" AS d, o.daily_return AS own, p."Ticker" AS peer, p.daily_return AS r
          FROM own o JOIN q p ON p."Date" = o."Date" AND p."Ticker" <> o."Ticker" AND p."Ticker" = upper(trim(p."Ticker", ' '))
          WHERE o.daily_return IS NOT NULL AND p.daily_return IS NOT NULL),
days AS (SELECT ticker, year_event, d, own, avg(r) AS market FROM pairs GROUP BY ALL),
moves AS (SELECT ticker, year_event, count(*) AS n, CASE WHEN count(*) > 1 AND var_samp(market) > 0 THEN covar_samp(own, market) / var_samp(market) END AS beta,
          CASE WHEN count(*) > 1 AND stddev_samp(own) * stddev_samp(market) > 0 THEN corr(own, market) END AS r, 100 * avg(own - market) AS excess
          FROM days GROUP BY ALL)
SELECT y.ticker, y.year_event, (SELECT count(DISTINCT peer) FROM pairs p WHERE p.ticker = y.ticker AND p.year_event = y.year_event) AS peers,
       coalesce(m.n, 0) AS paired_days, m.beta, m.r, m.excess AS excess_return_pct
FROM (SELECT DISTINCT "Ticker" AS ticker, year_event FROM own) y LEFT JOIN moves m USING (ticker, year_event)
"""

LAUNCH_WINDOW_RETURNS_SQL = f"""
WITH q AS (SELECT *, lead("Close", 7) OVER (PARTITION BY "Ticker" ORDER BY "Date") AS later,
                  row_number() OVER (PARTITION BY "Ticker", year_event, month_event ORDER BY "Date" DESC) AS back
           FROM ({SILVER_QUOTES_SQL}) s WHERE "Ticker" IN (SELECT ticker FROM tracked_tickers WHERE is_primary)),
m AS (SELECT "Ticker" AS ticker, year_event, month_event, 100 * (later / nullif("Close", 0) - 1) AS w,
             (SELECT count(*) FROM launch_events l WHERE year(l.launch_date) = year_event AND month(l.launch_date) = month_event) AS launches
      FROM q WHERE back = 1),
o AS (SELECT ticker, count(w) FILTER (launches = 0) AS n, avg(w) FILTER (launches = 0) AS mean FROM m GROUP BY 1)
SELECT ticker, year_event, month_event, launches, w AS window_return_pct, n AS other_months, mean AS other_mean_pct, w - mean AS excess_pct
FROM m JOIN o USING (ticker) WHERE launches > 0
"""

TREND_SQL = {
    "suspicious_prices": SUSPICIOUS_PRICES_SQL,
    "product_page": PRODUCT_PAGE_SQL,
    "pricing_by_load": PRICING_YEARLY_EXACT_SQL,
    "category_price_index": CATEGORY_PRICE_INDEX_SQL,
    "price_mix_effect": PRICE_MIX_EFFECT_SQL,
    "market_adjusted_returns": MARKET_ADJUSTED_RETURNS_SQL,
    "launch_window_returns": LAUNCH_WINDOW_RETURNS_SQL,
}
