"""Reference SQL for the study's queries, written independently of the Spark code.

Each constant is a complete DuckDB query over the four feed tables registered
as views under their own names (``product_feed``, ``quote_feed``,
``category_allowlist``, ``tracked_tickers``) at the default run date
2025-01-15.  The tests run both engines on small inputs and compare results;
the SQL is deliberately written the straightforward way (windows,
``row_number``, sorted lists) rather than the way the Spark plans work.

Medians and quartiles are stated exactly (the element at position
``ceil(q * n)``), which is what Spark's approximate percentile returns while
a group holds fewer than 10,000 rows.
"""

from __future__ import annotations

RUN_DATE = "DATE '2025-01-15'"

_PLAIN_DECIMAL = r"'[+-]?[0-9]+(\.[0-9]+)?'"
_PLAIN_INTEGER = r"'[+-]?[0-9]+'"


def _decimal(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}, ' '), {_PLAIN_DECIMAL}) THEN TRY_CAST(trim({col}, ' ') AS DOUBLE) END"


def _integer(col: str, dtype: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}, ' '), {_PLAIN_INTEGER}) THEN TRY_CAST(trim({col}, ' ') AS {dtype}) END"


def _gb(col: str) -> str:
    pattern = r"'(?i)([0-9]+(\.[0-9]+)?) *(TB|GB)'"
    num = f"TRY_CAST(regexp_extract({col}, {pattern}, 1) AS DOUBLE)"
    unit = f"upper(regexp_extract({col}, {pattern}, 3))"
    return f"CASE WHEN {unit} = 'TB' THEN {num} * 1024.0 WHEN {unit} = 'GB' THEN {num} END"


def _title(col: str) -> str:
    return (f"array_to_string(list_transform(string_split({col}, ' '), "
            f"lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ')")


def _standard_category(col: str) -> str:
    """Canonical spelling via the allowlist, else title-cased words; NULL stays NULL."""
    t = f"trim({col}, ' ')"
    return (f"CASE WHEN {col} IS NULL THEN NULL "
            f"ELSE coalesce((SELECT min(a.category) FROM category_allowlist a WHERE lower(a.category) = lower({t})), "
            f"{_title(t)}) END")


TYPED_PRODUCTS_SQL = f"""
SELECT product_id,
       {_standard_category('product_feed.category')} AS category,
       model_name,
       CASE WHEN regexp_full_match(trim(release_year, ' '), {_PLAIN_DECIMAL})
            THEN TRY_CAST(regexp_extract(trim(release_year, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS release_year,
       {_integer('release_month', 'INTEGER')} AS release_month,
       {_decimal('price')} AS price,
       {_decimal('rating')} AS rating,
       {_integer('review_count', 'BIGINT')} AS review_count,
       storage, ram, screen_size, cpu,
       {_gb('storage')} AS storage_gb,
       {_gb('ram')} AS ram_gb,
       TRY_CAST(regexp_extract(screen_size, '([0-9]+(\\.[0-9]+)?)', 1) AS DOUBLE) AS screen_inches,
       make_date(year, month, day) AS run_date,
       ingestion_ts,
       source_file
FROM product_feed
"""

_PRODUCT_COLS = ("product_id, category, model_name, release_year, release_month, price, rating, review_count, "
                 "storage, ram, screen_size, cpu, storage_gb, ram_gb, screen_inches, run_date, ingestion_ts, "
                 "source_file")

_SNAPSHOT_ORDER = ("run_date DESC, ingestion_ts DESC, price ASC NULLS LAST, category NULLS FIRST, "
                   "model_name NULLS FIRST, release_year NULLS FIRST, release_month NULLS FIRST, "
                   "rating NULLS FIRST, review_count NULLS FIRST, storage NULLS FIRST, ram NULLS FIRST, "
                   "screen_size NULLS FIRST, cpu NULLS FIRST, storage_gb NULLS FIRST, ram_gb NULLS FIRST, "
                   "screen_inches NULLS FIRST, source_file NULLS FIRST")

LATEST_PRODUCT_SNAPSHOT_SQL = f"""
WITH typed AS ({TYPED_PRODUCTS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {_SNAPSHOT_ORDER}) AS rn
  FROM typed WHERE run_date <= {RUN_DATE} AND product_id IS NOT NULL)
SELECT {_PRODUCT_COLS} FROM ranked WHERE rn = 1
"""

_PRODUCT_ERRORS = f"""list_filter([
    CASE WHEN product_id IS NULL THEN 'product_id_null' END,
    CASE WHEN category IS NULL THEN 'category_null' END,
    CASE WHEN price IS NULL THEN 'price_null' END,
    CASE WHEN price <= 0 OR price >= 10000 THEN 'price_out_of_range' END,
    CASE WHEN release_year IS NULL THEN 'release_year_null' END,
    CASE WHEN release_year < 2010 OR release_year > year({RUN_DATE}) THEN 'release_year_out_of_range' END,
    CASE WHEN rating IS NULL THEN 'rating_null' END,
    CASE WHEN rating < 1 OR rating > 5 THEN 'rating_out_of_range' END,
    CASE WHEN NOT (category IN (SELECT category FROM category_allowlist)) THEN 'category_invalid' END
  ], lambda e: e IS NOT NULL)"""

PRODUCT_VERDICTS_SQL = f"""
WITH typed AS ({TYPED_PRODUCTS_SQL}),
snapshot AS ({LATEST_PRODUCT_SNAPSHOT_SQL}),
input AS (
  SELECT * FROM snapshot
  UNION ALL
  SELECT {_PRODUCT_COLS} FROM typed WHERE product_id IS NULL AND run_date <= {RUN_DATE}),
checked AS (SELECT *, {_PRODUCT_ERRORS} AS validation_errors FROM input)
SELECT *, len(validation_errors) = 0 AS is_valid FROM checked
"""

SILVER_PRODUCTS_SQL = f"""
SELECT *,
       CASE WHEN price < 500 THEN 'Budget' WHEN price < 1000 THEN 'Mid-Range'
            WHEN price < 2000 THEN 'Premium' WHEN price IS NOT NULL THEN 'Luxury' END AS price_tier,
       CAST(price >= 1000 AS INTEGER) AS is_premium,
       CAST(price >= 2000 AS INTEGER) AS is_luxury
FROM ({PRODUCT_VERDICTS_SQL}) v WHERE is_valid
"""

REJECT_PRODUCTS_SQL = f"SELECT * FROM ({PRODUCT_VERDICTS_SQL}) v WHERE NOT is_valid"


def _quote_day(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END")


TYPED_QUOTES_SQL = f"""
SELECT {_quote_day('"Date"')} AS "Date",
       "Ticker",
       {_decimal('"Open"')} AS "Open",
       {_decimal('"High"')} AS "High",
       {_decimal('"Low"')} AS "Low",
       {_decimal('"Close"')} AS "Close",
       {_integer('"Volume"', 'BIGINT')} AS "Volume",
       make_date(year, month, day) AS run_date,
       ingestion_ts,
       source_file
FROM quote_feed
"""

_QUOTE_COLS = '"Date", "Ticker", "Open", "High", "Low", "Close", "Volume", run_date, ingestion_ts, source_file'
_QUOTE_ORDER = ('run_date DESC, ingestion_ts DESC, "Close" ASC NULLS LAST, "Open" NULLS FIRST, '
                '"High" NULLS FIRST, "Low" NULLS FIRST, "Volume" NULLS FIRST, source_file NULLS FIRST')

_QUOTE_ERRORS = """list_filter([
    CASE WHEN "Date" IS NULL THEN 'date_null' END,
    CASE WHEN "Close" IS NULL THEN 'close_null' END,
    CASE WHEN "High" IS NULL THEN 'high_null' END,
    CASE WHEN "Low" IS NULL THEN 'low_null' END,
    CASE WHEN "Low" > "High" THEN 'low_gt_high' END,
    CASE WHEN "Close" < "Low" OR "Close" > "High" THEN 'close_outside_range' END,
    CASE WHEN "Volume" IS NULL THEN 'volume_null' END,
    CASE WHEN "Volume" < 0 THEN 'volume_negative' END,
    CASE WHEN "Ticker" IS NULL THEN 'ticker_null' END
  ], lambda e: e IS NOT NULL)"""


def _quote_verdicts(ticker_filter: str) -> str:
    return f"""
WITH typed AS ({TYPED_QUOTES_SQL}),
selected AS (SELECT * FROM typed WHERE run_date <= {RUN_DATE} AND {ticker_filter}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "Ticker", "Date" ORDER BY {_QUOTE_ORDER}) AS rn
  FROM selected WHERE "Ticker" IS NOT NULL AND "Date" IS NOT NULL),
kept AS (
  SELECT {_QUOTE_COLS} FROM ranked WHERE rn = 1
  UNION ALL
  SELECT {_QUOTE_COLS} FROM selected WHERE "Ticker" IS NULL OR "Date" IS NULL),
checked AS (SELECT *, {_QUOTE_ERRORS} AS validation_errors FROM kept)
SELECT *, len(validation_errors) = 0 AS is_valid FROM checked
"""


QUOTE_VERDICTS_SQL = _quote_verdicts('("Ticker" IS NULL OR "Ticker" IN (SELECT ticker FROM tracked_tickers))')
UNIVERSE_QUOTE_VERDICTS_SQL = _quote_verdicts("TRUE")


def _silver_quotes(verdicts: str) -> str:
    return f"""
WITH valid AS (SELECT * FROM ({verdicts}) v WHERE is_valid),
prev AS (SELECT *, lag("Close") OVER (PARTITION BY "Ticker" ORDER BY "Date") AS prev_close FROM valid),
ret AS (SELECT *, CASE WHEN prev_close = 0 THEN NULL ELSE ("Close" - prev_close) / prev_close END AS daily_return
        FROM prev)
SELECT *,
       avg("Close") OVER w AS ma_close_7d,
       stddev_samp(daily_return) OVER w AS volatility_7d,
       CAST(year("Date") AS INTEGER) AS year_event,
       CAST(month("Date") AS INTEGER) AS month_event
FROM ret
WINDOW w AS (PARTITION BY "Ticker" ORDER BY "Date" ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


SILVER_QUOTES_SQL = _silver_quotes(QUOTE_VERDICTS_SQL)
REJECT_QUOTES_SQL = f"SELECT * FROM ({QUOTE_VERDICTS_SQL}) v WHERE NOT is_valid"
UNIVERSE_QUOTES_SQL = _silver_quotes(UNIVERSE_QUOTE_VERDICTS_SQL)


def _pricing(median: str) -> str:
    return f"""
SELECT release_year AS year_event, category,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products_count,
       avg(price) AS avg_price,
       {median} AS median_price,
       avg(rating) AS avg_rating,
       avg(is_premium) AS premium_ratio,
       avg(is_luxury) AS luxury_ratio
FROM ({SILVER_PRODUCTS_SQL}) s
GROUP BY release_year, category
"""


PRICING_YEARLY_EXACT_SQL = _pricing("quantile_disc(price, 0.5)")
PRICING_YEARLY_SQL = PRICING_YEARLY_EXACT_SQL


def _stock_monthly(silver: str) -> str:
    return f"""
SELECT "Ticker" AS ticker, year_event, month_event,
       avg("Close") AS avg_close, CAST(sum("Volume") AS BIGINT) AS sum_volume,
       avg(volatility_7d) AS avg_volatility_7d
FROM ({silver}) q GROUP BY ALL
"""


def _stock_yearly(silver: str) -> str:
    return f"""
SELECT "Ticker" AS ticker, year_event,
       avg("Close") AS avg_close_year, avg(volatility_7d) AS avg_volatility_7d_year,
       CAST(sum("Volume") AS BIGINT) AS sum_volume_year
FROM ({silver}) q GROUP BY ALL
"""


def _yearly_return(silver: str) -> str:
    return f"""
SELECT "Ticker" AS ticker, year_event,
       arg_min("Close", "Date") AS first_close, arg_max("Close", "Date") AS last_close,
       CASE WHEN arg_min("Close", "Date") = 0 THEN NULL
            ELSE 100.0 * (arg_max("Close", "Date") / arg_min("Close", "Date") - 1) END AS yearly_return_pct
FROM ({silver}) q GROUP BY ALL
"""


STOCK_MONTHLY_SQL = _stock_monthly(SILVER_QUOTES_SQL)
STOCK_YEARLY_SQL = _stock_yearly(SILVER_QUOTES_SQL)
UNIVERSE_MONTHLY_SQL = _stock_monthly(UNIVERSE_QUOTES_SQL)
YEARLY_RETURN_SQL = _yearly_return(SILVER_QUOTES_SQL)

UNIVERSE_YEARLY_SQL = f"""
SELECT y.*, r.yearly_return_pct
FROM ({_stock_yearly(UNIVERSE_QUOTES_SQL)}) y
LEFT JOIN ({_yearly_return(UNIVERSE_QUOTES_SQL)}) r USING (ticker, year_event)
"""

PRODUCT_STOCK_YEARLY_SQL = f"""
SELECT p.year_event, p.category, p.products_count, p.avg_price, p.median_price, p.premium_ratio, p.luxury_ratio,
       s.ticker, s.avg_close_year, s.avg_volatility_7d_year, s.sum_volume_year
FROM ({PRICING_YEARLY_SQL}) p LEFT JOIN ({STOCK_YEARLY_SQL}) s ON p.year_event = s.year_event
"""

TOP_PRODUCTS_SQL = f"""
SELECT product_id, category, model_name, release_year, price, price_tier, rating, review_count
FROM (SELECT *, row_number() OVER (PARTITION BY category, release_year ORDER BY price DESC, product_id) AS rn
      FROM ({SILVER_PRODUCTS_SQL}) s) r
WHERE rn <= 10
"""

MOVING_AVERAGE_30_SQL = f"""
SELECT "Ticker" AS ticker, "Date" AS trade_date, "Close" AS close,
       avg("Close") OVER (PARTITION BY "Ticker" ORDER BY "Date" ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
         AS ma_close_30
FROM ({SILVER_QUOTES_SQL}) q
"""

QUOTE_CALENDAR_SQL = f"""
SELECT "Ticker" AS ticker, "Date" AS trade_date, year_event, month_event,
       CAST(quarter("Date") AS INTEGER) AS quarter_event, make_date(year_event, month_event, 1) AS month_start
FROM ({SILVER_QUOTES_SQL}) q
"""

MONTHLY_RETURN_SQL = f"""
SELECT "Ticker" AS ticker, year_event, month_event,
       printf('%04d-%02d', year_event, month_event) AS period,
       arg_min("Close", "Date") AS first_close, arg_max("Close", "Date") AS last_close,
       CAST(count(*) AS BIGINT) AS trading_days,
       CASE WHEN arg_min("Close", "Date") = 0 THEN NULL
            ELSE 100.0 * (arg_max("Close", "Date") / arg_min("Close", "Date") - 1) END AS monthly_return_pct
FROM ({SILVER_QUOTES_SQL}) q GROUP BY ALL
"""

PRICE_QUARTILES_SQL = f"""
SELECT product_id, category, release_year, price,
       CAST(ntile(4) OVER (PARTITION BY category, release_year ORDER BY price, product_id) AS INTEGER)
         AS price_quartile
FROM ({SILVER_PRODUCTS_SQL}) s
"""

PRICE_QUARTILE_BOUNDS_SQL = f"""
SELECT category, release_year, CAST(count(*) AS BIGINT) AS products_count,
       quantile_disc(price, 0.25) AS p25_price, quantile_disc(price, 0.5) AS p50_price,
       quantile_disc(price, 0.75) AS p75_price
FROM ({SILVER_PRODUCTS_SQL}) s GROUP BY ALL
"""

PRICING_MONTHLY_SQL = f"""
SELECT release_year AS year_event, release_month AS month_event,
       CAST(count(*) AS BIGINT) AS products_count, avg(price) AS avg_price, avg(is_premium) AS premium_ratio,
       CAST(count(DISTINCT category) AS BIGINT) AS category_diversity
FROM ({SILVER_PRODUCTS_SQL}) s WHERE release_month BETWEEN 1 AND 12 GROUP BY ALL
"""

PRODUCT_STOCK_MONTHLY_SQL = f"""
SELECT p.year_event, p.month_event, p.products_count, p.avg_price, p.premium_ratio, p.category_diversity,
       s.ticker, s.avg_close, r.monthly_return_pct, s.avg_volatility_7d
FROM ({PRICING_MONTHLY_SQL}) p
LEFT JOIN ({STOCK_MONTHLY_SQL}) s ON p.year_event = s.year_event AND p.month_event = s.month_event
LEFT JOIN ({MONTHLY_RETURN_SQL}) r
       ON r.ticker = s.ticker AND r.year_event = s.year_event AND r.month_event = s.month_event
"""

CATEGORY_EVOLUTION_SQL = f"""
SELECT category, release_year, CAST(count(*) AS BIGINT) AS products_count,
       avg(storage_gb) AS avg_storage_gb, avg(ram_gb) AS avg_ram_gb,
       avg(CASE WHEN regexp_full_match(trim(cpu, ' '), '(?s)[Mm][0-9]( .*)?') THEN 1.0 ELSE 0.0 END)
         AS m_series_share
FROM ({SILVER_PRODUCTS_SQL}) s GROUP BY ALL
"""

TOP_PRODUCTS_QUARTERLY_SQL = f"""
SELECT release_year, release_quarter, CAST(rn AS INTEGER) AS price_rank, product_id, category, model_name, price,
       price_tier
FROM (SELECT *, row_number() OVER (PARTITION BY release_year, release_quarter ORDER BY price DESC, product_id) AS rn
      FROM (SELECT *, CAST((release_month + 2) // 3 AS INTEGER) AS release_quarter
            FROM ({SILVER_PRODUCTS_SQL}) s WHERE release_month BETWEEN 1 AND 12) q) r
WHERE rn <= 10
"""

_PRIMARY = "(SELECT ticker FROM tracked_tickers WHERE is_primary)"


def _r(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    xs, ys = f"CASE WHEN {both} THEN {x} END", f"CASE WHEN {both} THEN {y} END"
    den = f"(stddev_samp({xs}) * stddev_samp({ys}))"
    return f"CASE WHEN {den} = 0 THEN NULL ELSE covar_samp({xs}, {ys}) / {den} END"


PRICE_STOCK_CORRELATION_SQL = f"""
WITH series AS (
  SELECT 'all' AS scope, release_year AS year_event, avg(price) AS avg_price, avg(is_premium) AS premium_ratio
  FROM ({SILVER_PRODUCTS_SQL}) s GROUP BY release_year
  UNION ALL
  SELECT category, year_event, avg_price, premium_ratio FROM ({PRICING_YEARLY_EXACT_SQL}) p),
stock AS (
  SELECT y.ticker, y.year_event, y.avg_close_year, r.yearly_return_pct
  FROM ({STOCK_YEARLY_SQL}) y LEFT JOIN ({YEARLY_RETURN_SQL}) r USING (ticker, year_event)
  WHERE y.ticker IN {_PRIMARY}),
paired AS (
  SELECT s.scope, t.ticker, s.avg_price, s.premium_ratio, k.avg_close_year, k.yearly_return_pct
  FROM series s CROSS JOIN {_PRIMARY} t
  LEFT JOIN stock k ON k.ticker = t.ticker AND k.year_event = s.year_event),
long AS (
  SELECT scope, ticker, 'price_vs_close' AS measure, avg_price AS x, avg_close_year AS y FROM paired
  UNION ALL
  SELECT scope, ticker, 'premium_vs_return', premium_ratio, yearly_return_pct FROM paired)
SELECT scope, ticker, measure, CAST(count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS BIGINT) AS years_used,
       {_r('x', 'y')} AS r
FROM long GROUP BY ALL
"""

HEADLINE_KPIS_SQL = f"""
WITH cat AS (SELECT CAST(count(*) AS BIGINT) AS products_count, avg(price) AS avg_price,
                    avg(is_premium) AS premium_ratio FROM ({SILVER_PRODUCTS_SQL}) s),
latest AS (SELECT "Ticker" AS ticker, max("Date") AS latest_date, arg_max("Close", "Date") AS latest_close
           FROM ({SILVER_QUOTES_SQL}) q GROUP BY 1),
r AS (SELECT ticker, r FROM ({PRICE_STOCK_CORRELATION_SQL}) c WHERE scope = 'all' AND measure = 'price_vs_close')
SELECT t.ticker, cat.products_count, cat.avg_price, cat.premium_ratio, latest.latest_date, latest.latest_close,
       r.r AS r_price_vs_close
FROM {_PRIMARY} t CROSS JOIN cat
LEFT JOIN latest ON latest.ticker = t.ticker LEFT JOIN r ON r.ticker = t.ticker
"""

TIER_MIX_SQL = f"""
WITH mix AS (
  SELECT release_year AS year_event, CAST(count(*) AS BIGINT) AS products_count,
         avg(CASE WHEN price_tier = 'Budget' THEN 1.0 ELSE 0.0 END) AS budget_share,
         avg(CASE WHEN price_tier = 'Mid-Range' THEN 1.0 ELSE 0.0 END) AS mid_range_share,
         avg(CASE WHEN price_tier = 'Premium' THEN 1.0 ELSE 0.0 END) AS premium_share,
         avg(CASE WHEN price_tier = 'Luxury' THEN 1.0 ELSE 0.0 END) AS luxury_share
  FROM ({SILVER_PRODUCTS_SQL}) s GROUP BY 1)
SELECT m.year_event, t.ticker, m.products_count, m.budget_share, m.mid_range_share, m.premium_share,
       m.luxury_share, y.avg_close_year
FROM mix m CROSS JOIN {_PRIMARY} t
LEFT JOIN ({STOCK_YEARLY_SQL}) y ON y.ticker = t.ticker AND y.year_event = m.year_event
"""

PRICE_GROWTH_SQL = f"""
WITH p AS ({PRICING_YEARLY_EXACT_SQL}),
f AS (SELECT category, min(year_event) AS first_year, arg_min(avg_price, year_event) AS first_avg_price
      FROM p GROUP BY 1)
SELECT p.category, p.year_event, p.avg_price, f.first_year, f.first_avg_price,
       CASE WHEN f.first_avg_price = 0 THEN NULL ELSE 100.0 * (p.avg_price / f.first_avg_price - 1) END AS growth_pct
FROM p JOIN f USING (category)
"""

QUARTER_SEASONALITY_SQL = f"""
WITH launches AS (
  SELECT CAST((release_month + 2) // 3 AS INTEGER) AS quarter, CAST(count(*) AS BIGINT) AS launches
  FROM ({SILVER_PRODUCTS_SQL}) s WHERE release_month BETWEEN 1 AND 12 GROUP BY 1),
rets AS (
  SELECT "Ticker" AS ticker, CAST(quarter("Date") AS INTEGER) AS quarter, avg(daily_return) AS avg_daily_return
  FROM ({SILVER_QUOTES_SQL}) q GROUP BY ALL)
SELECT CAST(g.quarter AS INTEGER) AS quarter, t.ticker, coalesce(l.launches, 0) AS launches, r.avg_daily_return
FROM range(1, 5) g(quarter) CROSS JOIN {_PRIMARY} t
LEFT JOIN launches l ON l.quarter = g.quarter
LEFT JOIN rets r ON r.ticker = t.ticker AND r.quarter = g.quarter
"""

PRICING_TREND_FIT_SQL = f"""
SELECT category, CAST(count(*) AS BIGINT) AS years_used,
       CASE WHEN var_samp(year_event) = 0 THEN NULL
            ELSE covar_samp(year_event, avg_price) / var_samp(year_event) END AS slope,
       avg(avg_price) - (CASE WHEN var_samp(year_event) = 0 THEN NULL
            ELSE covar_samp(year_event, avg_price) / var_samp(year_event) END) * avg(year_event) AS intercept,
       CASE WHEN var_samp(year_event) * var_samp(avg_price) = 0 THEN NULL
            ELSE covar_samp(year_event, avg_price) * covar_samp(year_event, avg_price)
                 / (var_samp(year_event) * var_samp(avg_price)) END AS r_squared
FROM ({PRICING_YEARLY_EXACT_SQL}) p GROUP BY 1
"""

CATEGORY_SPELLINGS_SQL = f"""
WITH c AS (SELECT category AS raw_category, CAST(count(*) AS BIGINT) AS row_count FROM product_feed
           WHERE make_date(year, month, day) <= {RUN_DATE} GROUP BY 1),
s AS (SELECT raw_category, {_standard_category('raw_category')} AS category, row_count FROM c)
SELECT raw_category, category,
       CASE WHEN category IS NULL THEN NULL ELSE category IN (SELECT category FROM category_allowlist) END AS allowed,
       row_count
FROM s
"""

PRODUCT_PRICE_CHANGES_SQL = f"""
WITH t AS (SELECT * FROM ({TYPED_PRODUCTS_SQL}) x WHERE run_date <= {RUN_DATE} AND product_id IS NOT NULL),
priced AS (SELECT * FROM t WHERE price IS NOT NULL),
agg AS (
  SELECT product_id, CAST(count(DISTINCT price) AS BIGINT) AS versions,
         min(run_date) AS first_run_date, max(run_date) AS last_run_date
  FROM priced GROUP BY 1 HAVING count(DISTINCT price) >= 2),
firsts AS (
  SELECT product_id, price AS first_price FROM (
    SELECT product_id, price,
           row_number() OVER (PARTITION BY product_id ORDER BY run_date, ingestion_ts, price) AS rn
    FROM priced) z WHERE rn = 1),
snap AS ({LATEST_PRODUCT_SNAPSHOT_SQL})
SELECT a.product_id, a.versions, f.first_price, s.price AS final_price, a.first_run_date, a.last_run_date,
       CASE WHEN f.first_price = 0 THEN NULL ELSE 100.0 * (s.price / f.first_price - 1) END AS change_pct
FROM agg a JOIN firsts f USING (product_id) JOIN snap s USING (product_id)
"""

CATALOGUE_HISTORY_SQL = f"""
WITH t AS (SELECT * FROM ({TYPED_PRODUCTS_SQL}) x WHERE run_date <= {RUN_DATE} AND product_id IS NOT NULL),
v AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, run_date ORDER BY {_SNAPSHOT_ORDER}) AS rn FROM t) y
      WHERE rn = 1)
SELECT product_id, run_date AS valid_from,
       lead(run_date) OVER (PARTITION BY product_id ORDER BY run_date) AS valid_to,
       category, model_name, release_year, price,
       lag(price) OVER (PARTITION BY product_id ORDER BY run_date) AS previous_price,
       CASE WHEN row_number() OVER (PARTITION BY product_id ORDER BY run_date) = 1 THEN FALSE
            ELSE price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY run_date) END
         AS price_changed,
       lead(run_date) OVER (PARTITION BY product_id ORDER BY run_date) IS NULL AS is_current
FROM v
"""

TICKER_COVERAGE_SQL = f"""
WITH u AS (SELECT "Ticker" AS ticker, "Date" FROM ({UNIVERSE_QUOTES_SQL}) q),
cal AS (SELECT "Date", dense_rank() OVER (ORDER BY "Date") AS pos
        FROM (SELECT DISTINCT "Date" FROM u WHERE ticker IN {_PRIMARY}) d)
SELECT ticker, min(u."Date") AS first_day, max(u."Date") AS last_day, count(*) AS trading_days,
       count(pos) AS shared_days, max(pos) - min(pos) + 1 AS calendar_days,
       max(pos) - min(pos) + 1 - count(pos) AS missing_days, count(*) - count(pos) AS extra_days
FROM u LEFT JOIN cal USING ("Date") GROUP BY ticker
"""

LATE_QUOTE_REVISIONS_SQL = f"""
WITH t AS (SELECT * FROM ({TYPED_QUOTES_SQL}) x
           WHERE run_date <= {RUN_DATE} AND "Ticker" IN (SELECT ticker FROM tracked_tickers) AND "Date" IS NOT NULL),
agg AS (
  SELECT "Ticker", "Date", CAST(count(DISTINCT "Close") AS BIGINT) AS versions,
         min(run_date) FILTER (WHERE "Close" IS NOT NULL) AS first_run_date,
         max(run_date) FILTER (WHERE "Close" IS NOT NULL) AS last_run_date
  FROM t GROUP BY ALL HAVING count(DISTINCT "Close") >= 2),
v AS ({QUOTE_VERDICTS_SQL})
SELECT a."Ticker", a."Date", a.versions, a.first_run_date, a.last_run_date,
       v."Close" AS final_close, v.is_valid AS final_is_valid
FROM agg a JOIN v ON v."Ticker" = a."Ticker" AND v."Date" = a."Date"
"""

LOAD_AUDIT_SQL = f"""
WITH pv AS ({PRODUCT_VERDICTS_SQL}),
qv AS ({QUOTE_VERDICTS_SQL}),
pr AS (SELECT count(*) AS n FROM product_feed WHERE make_date(year, month, day) <= {RUN_DATE}),
qr AS (SELECT count(*) AS n,
              count(*) FILTER (WHERE "Ticker" IS NOT NULL AND "Ticker" NOT IN (SELECT ticker FROM tracked_tickers))
                AS out
       FROM quote_feed WHERE make_date(year, month, day) <= {RUN_DATE}),
pc AS (SELECT count(*) FILTER (WHERE is_valid) AS v, count(*) FILTER (WHERE NOT is_valid) AS r FROM pv),
qc AS (SELECT count(*) FILTER (WHERE is_valid) AS v, count(*) FILTER (WHERE NOT is_valid) AS r FROM qv),
rows AS (
  SELECT 'products' AS feed, 'rows_read' AS measure, NULL AS code, pr.n AS value FROM pr
  UNION ALL SELECT 'products', 'rows_filtered_out', NULL, 0
  UNION ALL SELECT 'products', 'duplicates_removed', NULL, pr.n - pc.v - pc.r FROM pr, pc
  UNION ALL SELECT 'products', 'rows_valid', NULL, pc.v FROM pc
  UNION ALL SELECT 'products', 'rows_rejected', NULL, pc.r FROM pc
  UNION ALL SELECT 'quotes', 'rows_read', NULL, qr.n FROM qr
  UNION ALL SELECT 'quotes', 'rows_filtered_out', NULL, qr.out FROM qr
  UNION ALL SELECT 'quotes', 'duplicates_removed', NULL, qr.n - qr.out - qc.v - qc.r FROM qr, qc
  UNION ALL SELECT 'quotes', 'rows_valid', NULL, qc.v FROM qc
  UNION ALL SELECT 'quotes', 'rows_rejected', NULL, qc.r FROM qc
  UNION ALL SELECT 'products', 'rule_fired', e, count(*) FROM (SELECT unnest(validation_errors) AS e FROM pv) GROUP BY e
  UNION ALL SELECT 'quotes', 'rule_fired', e, count(*) FROM (SELECT unnest(validation_errors) AS e FROM qv) GROUP BY e)
SELECT feed, measure, CAST(code AS VARCHAR) AS code, CAST(value AS BIGINT) AS value FROM rows
"""

# Serving queries over the marts, with the example requests of the serving functions.
_DM_PRICING = PRICING_YEARLY_SQL
_DM_MONTHLY = STOCK_MONTHLY_SQL
_DM_JOINED = PRODUCT_STOCK_YEARLY_SQL
_DM_TOP = TOP_PRODUCTS_SQL

MART_CATALOG_SQL = f"""
SELECT 'dm_product_pricing_strategy' AS mart_name, 'year_event' AS year_column, TRUE AS has_category,
       ['year_event', 'category'] AS key_columns, (SELECT count(*) FROM ({_DM_PRICING}) a) AS row_count
UNION ALL SELECT 'dm_stock_performance_monthly', 'year_event', FALSE, ['ticker', 'year_event', 'month_event'],
       (SELECT count(*) FROM ({_DM_MONTHLY}) b)
UNION ALL SELECT 'dm_stock_performance_yearly', 'year_event', FALSE, ['ticker', 'year_event'],
       (SELECT count(*) FROM ({STOCK_YEARLY_SQL}) c)
UNION ALL SELECT 'dm_product_stock_correlation_yearly', 'year_event', TRUE, ['year_event', 'category', 'ticker'],
       (SELECT count(*) FROM ({_DM_JOINED}) d)
UNION ALL SELECT 'dm_top_products', 'release_year', TRUE, ['product_id'], (SELECT count(*) FROM ({_DM_TOP}) e)
"""

MART_FILTER_SQL = f"SELECT * FROM ({_DM_TOP}) t WHERE release_year = 2023 AND category = 'iPhone'"

MART_SORT_SQL = f"""
SELECT *, row_number() OVER (ORDER BY avg_close DESC NULLS FIRST, ticker NULLS LAST, year_event NULLS LAST,
                                      month_event NULLS LAST) AS position
FROM ({_DM_MONTHLY}) m
"""

MART_PAGE_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (ORDER BY ticker NULLS LAST, year_event NULLS LAST, month_event NULLS LAST)
    AS position
  FROM ({_DM_MONTHLY}) m WHERE year_event = 2020) p
WHERE position BETWEEN 1 AND 20
"""

PAGE_TOTALS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(greatest(1, ceil(count(*) / 10.0)) AS BIGINT) AS total_pages,
       CAST(1 AS INTEGER) AS page, CAST(10 AS INTEGER) AS page_size,
       1 < greatest(1, ceil(count(*) / 10.0)) AS has_next, FALSE AS has_previous
FROM ({_DM_PRICING}) p WHERE category = 'iPhone'
"""

EXPORT_ALL_PAGES_SQL = f"""
SELECT *, row_number() OVER (ORDER BY price DESC NULLS FIRST, product_id NULLS LAST) AS position
FROM ({_DM_TOP}) t
"""

PRICING_SERIES_SQL = f"""
SELECT year_event, category, avg_price, median_price, products_count,
       row_number() OVER (ORDER BY year_event NULLS LAST, avg_price DESC NULLS FIRST, category NULLS LAST)
         AS position
FROM ({_DM_PRICING}) p
"""

MONTHLY_SERIES_SQL = f"""
SELECT ticker, year_event, month_event, make_date(year_event, month_event, 1) AS month_start, avg_close,
       sum_volume, avg_volatility_7d,
       row_number() OVER (ORDER BY ticker NULLS LAST, year_event, month_event) AS position
FROM ({_DM_MONTHLY}) m
"""

PRICE_VS_CLOSE_SQL = f"""
SELECT year_event, category, avg_price, ticker, avg_close_year, avg_volatility_7d_year,
       row_number() OVER (ORDER BY year_event NULLS LAST, avg_price DESC NULLS FIRST, category NULLS LAST,
                                   ticker NULLS LAST) AS position
FROM ({_DM_JOINED}) j
"""

TOP_PRODUCTS_OVERALL_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (ORDER BY price DESC NULLS FIRST, product_id NULLS LAST) AS position
  FROM ({_DM_TOP}) t) r
WHERE position <= 200
"""

MART_ROW_COUNTS_SQL = f"""
SELECT 'dm_product_pricing_strategy' AS mart_name,
       (SELECT count(*) FROM ({_DM_PRICING}) a WHERE year_event = 2023) AS row_count
UNION ALL SELECT 'dm_product_stock_correlation_yearly', (SELECT count(*) FROM ({_DM_JOINED}) b WHERE year_event = 2023)
UNION ALL SELECT 'dm_top_products', (SELECT count(*) FROM ({_DM_TOP}) c WHERE release_year = 2023)
UNION ALL SELECT 'dm_stock_performance_monthly', (SELECT count(*) FROM ({_DM_MONTHLY}) d)
"""

MART_FACETS_SQL = f"""
WITH p AS ({_DM_PRICING})
SELECT 'year' AS facet, CAST(year_event AS VARCHAR) AS value,
       row_number() OVER (ORDER BY year_event) AS position
FROM (SELECT DISTINCT year_event FROM p WHERE year_event IS NOT NULL) y
UNION ALL
SELECT 'category', category, row_number() OVER (ORDER BY category) FROM (SELECT DISTINCT category FROM p
                                                                        WHERE category IS NOT NULL) c
"""

LATEST_YEAR_SLICE_SQL = f"""
WITH p AS (SELECT * FROM ({_DM_PRICING}) x WHERE category = 'MacBook')
SELECT * FROM p WHERE year_event = (SELECT max(year_event) FROM p)
"""


# Jobs and sinks: what they report or read back.
SILVER_REFINE_SQL = f"""
SELECT 'silver_products' AS table_name, (SELECT count(*) FROM ({SILVER_PRODUCTS_SQL}) a) AS rows_written
UNION ALL SELECT 'silver_quotes', (SELECT count(*) FROM ({SILVER_QUOTES_SQL}) b)
UNION ALL SELECT 'reject_products', (SELECT count(*) FROM ({REJECT_PRODUCTS_SQL}) c)
UNION ALL SELECT 'reject_quotes', (SELECT count(*) FROM ({REJECT_QUOTES_SQL}) d)
UNION ALL SELECT 'pricing_yearly', (SELECT count(*) FROM ({PRICING_YEARLY_SQL}) e)
UNION ALL SELECT 'stock_monthly', (SELECT count(*) FROM ({STOCK_MONTHLY_SQL}) f)
UNION ALL SELECT 'stock_yearly', (SELECT count(*) FROM ({STOCK_YEARLY_SQL}) g)
UNION ALL SELECT 'product_stock_yearly', (SELECT count(*) FROM ({PRODUCT_STOCK_YEARLY_SQL}) h)
UNION ALL SELECT 'top_products', (SELECT count(*) FROM ({TOP_PRODUCTS_SQL}) i)
"""


def _mart_counts(column: str) -> str:
    return f"""
SELECT 'dm_product_pricing_strategy' AS mart_name, (SELECT count(*) FROM ({PRICING_YEARLY_SQL}) a) AS {column}
UNION ALL SELECT 'dm_stock_performance_monthly', (SELECT count(*) FROM ({STOCK_MONTHLY_SQL}) b)
UNION ALL SELECT 'dm_stock_performance_yearly', (SELECT count(*) FROM ({STOCK_YEARLY_SQL}) c)
UNION ALL SELECT 'dm_product_stock_correlation_yearly', (SELECT count(*) FROM ({PRODUCT_STOCK_YEARLY_SQL}) d)
UNION ALL SELECT 'dm_top_products', (SELECT count(*) FROM ({TOP_PRODUCTS_SQL}) e)
"""


GOLD_PUBLISH_SQL = _mart_counts("rows_published")
RESTORE_PUBLICATION_SQL = f"""
SELECT *, 2025 AS year, 1 AS month, 6 AS day FROM ({PRODUCT_STOCK_YEARLY_SQL.replace(RUN_DATE, "DATE '2025-01-06'")}) j
"""
JDBC_PUBLISH_SQL = _mart_counts("rows_in_store")
JDBC_READ_MARTS_SQL = TOP_PRODUCTS_SQL
CSV_EXPORT_SQL = STOCK_MONTHLY_SQL
PARQUET_EXPORT_SQL = f"""
SELECT *, CAST(year({RUN_DATE}) AS INTEGER) AS year, CAST(month({RUN_DATE}) AS INTEGER) AS month,
       CAST(day({RUN_DATE}) AS INTEGER) AS day
FROM ({SILVER_PRODUCTS_SQL}) s
"""


# Reference SQL by query name.
REFERENCE_SQL = {
    "restore_publication": RESTORE_PUBLICATION_SQL,
    "typed_products": TYPED_PRODUCTS_SQL,
    "latest_product_snapshot": LATEST_PRODUCT_SNAPSHOT_SQL,
    "product_verdicts": PRODUCT_VERDICTS_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "reject_products": REJECT_PRODUCTS_SQL,
    "typed_quotes": TYPED_QUOTES_SQL,
    "quote_verdicts": QUOTE_VERDICTS_SQL,
    "silver_quotes": SILVER_QUOTES_SQL,
    "reject_quotes": REJECT_QUOTES_SQL,
    "universe_quotes": UNIVERSE_QUOTES_SQL,
    "pricing_yearly": PRICING_YEARLY_SQL,
    "pricing_yearly_exact": PRICING_YEARLY_EXACT_SQL,
    "stock_monthly": STOCK_MONTHLY_SQL,
    "stock_yearly": STOCK_YEARLY_SQL,
    "product_stock_yearly": PRODUCT_STOCK_YEARLY_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "universe_monthly": UNIVERSE_MONTHLY_SQL,
    "universe_yearly": UNIVERSE_YEARLY_SQL,
    "moving_average_30": MOVING_AVERAGE_30_SQL,
    "quote_calendar": QUOTE_CALENDAR_SQL,
    "yearly_return": YEARLY_RETURN_SQL,
    "monthly_return": MONTHLY_RETURN_SQL,
    "price_quartiles": PRICE_QUARTILES_SQL,
    "price_quartile_bounds": PRICE_QUARTILE_BOUNDS_SQL,
    "pricing_monthly": PRICING_MONTHLY_SQL,
    "product_stock_monthly": PRODUCT_STOCK_MONTHLY_SQL,
    "category_evolution": CATEGORY_EVOLUTION_SQL,
    "top_products_quarterly": TOP_PRODUCTS_QUARTERLY_SQL,
    "price_stock_correlation": PRICE_STOCK_CORRELATION_SQL,
    "headline_kpis": HEADLINE_KPIS_SQL,
    "tier_mix": TIER_MIX_SQL,
    "price_growth": PRICE_GROWTH_SQL,
    "quarter_seasonality": QUARTER_SEASONALITY_SQL,
    "pricing_trend_fit": PRICING_TREND_FIT_SQL,
    "category_spellings": CATEGORY_SPELLINGS_SQL,
    "product_price_changes": PRODUCT_PRICE_CHANGES_SQL,
    "late_quote_revisions": LATE_QUOTE_REVISIONS_SQL,
    "catalogue_history": CATALOGUE_HISTORY_SQL,
    "ticker_coverage": TICKER_COVERAGE_SQL,
    "load_audit": LOAD_AUDIT_SQL,
    "mart_catalog": MART_CATALOG_SQL,
    "mart_filter": MART_FILTER_SQL,
    "mart_sort": MART_SORT_SQL,
    "mart_page": MART_PAGE_SQL,
    "page_totals": PAGE_TOTALS_SQL,
    "export_all_pages": EXPORT_ALL_PAGES_SQL,
    "pricing_series": PRICING_SERIES_SQL,
    "monthly_series": MONTHLY_SERIES_SQL,
    "price_vs_close": PRICE_VS_CLOSE_SQL,
    "top_products_overall": TOP_PRODUCTS_OVERALL_SQL,
    "mart_row_counts": MART_ROW_COUNTS_SQL,
    "mart_facets": MART_FACETS_SQL,
    "latest_year_slice": LATEST_YEAR_SLICE_SQL,
    "silver_refine": SILVER_REFINE_SQL,
    "gold_publish": GOLD_PUBLISH_SQL,
    "jdbc_publish": JDBC_PUBLISH_SQL,
    "jdbc_read_marts": JDBC_READ_MARTS_SQL,
    "csv_export": CSV_EXPORT_SQL,
    "parquet_export": PARQUET_EXPORT_SQL,
}
