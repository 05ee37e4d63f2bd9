"""Data-quality views of the feeds: spellings, price revisions, late corrections, load counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import parsing as P
from marketlake.operators.products import (TYPED_PRODUCT_COLUMNS, latest_load_key, loads_until,
                                           raw_loads_until)
from marketlake.operators.quotes import TYPED_QUOTE_COLUMNS
from marketlake.operators.ranking import number_rows
from marketlake.operators.rollups import pct_change
from marketlake.operators.validation import quote_rules, with_verdict


def category_spellings(raw_products: DataFrame, allowed: Sequence[str], as_of: dt.date | str) -> DataFrame:
    """Each exact raw category text with its standardized value, allowed flag and row count.

    Rows are counted per raw text first, so standardizing runs once per
    distinct spelling.
    """
    counts = (raw_loads_until(raw_products, as_of).groupBy(F.col("category").alias("raw_category"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    standard = P.standardize_category("raw_category", allowed)
    return (counts.withColumn("category", standard)
            .withColumn("allowed", F.when(F.col("category").isNotNull(), F.col("category").isin(list(allowed))))
            .select("raw_category", "category", "allowed", "row_count"))


def product_price_changes(typed_products: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Products with two or more distinct prices across loads: first, final and change.

    One aggregation per product id yields both the first price seen and the
    version that stands in the catalogue, so no join back to the snapshot
    is needed.
    """
    rows = loads_until(typed_products, as_of).where(F.col("product_id").isNotNull())
    priced = F.col("price").isNotNull()
    g = rows.groupBy("product_id").agg(
        F.count_distinct("price").alias("versions"),
        F.min(F.when(priced, F.struct("run_date", "ingestion_ts", "price"))).alias("first"),
        F.min(F.when(priced, F.col("run_date"))).alias("first_run_date"),
        F.max(F.when(priced, F.col("run_date"))).alias("last_run_date"),
        F.min(latest_load_key(TYPED_PRODUCT_COLUMNS, "price")).alias("best"),
    )
    return (g.where(F.col("versions") >= 2)
            .select("product_id", "versions", F.col("first.price").alias("first_price"),
                    F.col("best.row.price").alias("final_price"), "first_run_date", "last_run_date")
            .withColumn("change_pct", pct_change(F.col("final_price"), F.col("first_price"))))


def catalogue_history(typed_products: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Every version of each product: the row standing after each load that contained it.

    Within one load the usual survivor order applies (latest load time, then
    lowest price, then the remaining columns).  A version is valid from its
    load's run date until the next load containing the product
    (``valid_to`` NULL for the current one); ``previous_price`` is the price
    of the version before and ``price_changed`` is true when it differs (NULL
    and a number count as different).  The window per product holds one row
    per load, so it is bounded by the number of loads, not by copies.
    """
    rows = loads_until(typed_products, as_of).where(F.col("product_id").isNotNull())
    versions = (rows.groupBy("product_id", "run_date")
                .agg(F.min(latest_load_key(TYPED_PRODUCT_COLUMNS, "price")).alias("best"))
                .select("best.row.*"))
    w = Window.partitionBy("product_id").orderBy("run_date")
    previous = F.lag("price").over(w)
    first = F.row_number().over(w) == 1
    return versions.select(
        "product_id", F.col("run_date").alias("valid_from"), F.lead("run_date").over(w).alias("valid_to"),
        "category", "model_name", "release_year", "price", previous.alias("previous_price"),
        F.when(first, F.lit(False)).otherwise(~F.col("price").eqNullSafe(previous)).alias("price_changed"),
        F.lead("run_date").over(w).isNull().alias("is_current"))


def ticker_coverage(quotes: DataFrame, primary: Sequence[str]) -> DataFrame:
    """Per ticker: trading days, and gaps against the primary tickers' trading calendar.

    The calendar is the distinct days with a valid quote of a primary ticker,
    numbered in order.  ``shared_days`` counts the ticker's days on the
    calendar; ``calendar_days`` is the number of calendar days from its first
    to its last shared day; ``missing_days`` the calendar days in that span it
    lacks; ``extra_days`` its days that are not on the calendar.  The calendar
    is bounded by the number of trading days, so the join to it stays small.
    """
    days = quotes.select(F.col("Ticker").alias("ticker"), "Date")
    calendar = number_rows(days.where(F.col("ticker").isin(list(primary))).select("Date").distinct(), [],
                           [F.col("Date")], position_col="pos")
    placed = days.join(calendar, "Date", "left")
    g = placed.groupBy("ticker").agg(
        F.min("Date").alias("first_day"), F.max("Date").alias("last_day"),
        F.count(F.lit(1)).alias("trading_days"), F.count("pos").alias("shared_days"),
        (F.max("pos") - F.min("pos") + 1).alias("calendar_days"))
    return g.select("ticker", "first_day", "last_day", "trading_days", "shared_days", "calendar_days",
                    (F.col("calendar_days") - F.col("shared_days")).alias("missing_days"),
                    (F.col("trading_days") - F.col("shared_days")).alias("extra_days"))


def late_quote_revisions(typed_quotes: DataFrame, tracked: Sequence[str], as_of: dt.date | str) -> DataFrame:
    """Tracked trading days re-sent with a different close, and the close that finally stands."""
    rows = (loads_until(typed_quotes, as_of)
            .where(F.col("Ticker").isin(list(tracked)) & F.col("Date").isNotNull()))
    closed = F.col("Close").isNotNull()
    g = rows.groupBy("Ticker", "Date").agg(
        F.count_distinct("Close").alias("versions"),
        F.min(F.when(closed, F.col("run_date"))).alias("first_run_date"),
        F.max(F.when(closed, F.col("run_date"))).alias("last_run_date"),
        F.min(latest_load_key(TYPED_QUOTE_COLUMNS, "Close")).alias("best"),
    ).where(F.col("versions") >= 2)
    final = with_verdict(g.select("versions", "first_run_date", "last_run_date", "best.row.*"), quote_rules())
    return final.select("Ticker", "Date", "versions", "first_run_date", "last_run_date",
                        F.col("Close").alias("final_close"), F.col("is_valid").alias("final_is_valid"))


def _measures(feed: str, *items: tuple[str, str | None, object]) -> F.Column:
    return F.explode(F.array(*[
        F.struct(F.lit(feed).alias("feed"), F.lit(m).alias("measure"), F.lit(code).cast("string").alias("code"),
                 F.coalesce(F.lit(v) if isinstance(v, int) else v, F.lit(0)).cast("bigint").alias("value"))
        for m, code, v in items
    ]))


def load_audit(raw_products: DataFrame, product_verdicts: DataFrame, raw_quotes: DataFrame,
               quote_verdicts: DataFrame, tracked: Sequence[str], as_of: dt.date | str,
               valid: tuple[int, int] = (0, 0)) -> DataFrame:
    """Per feed: rows read, filtered out, duplicates removed, valid, rejected, and rejects per rule.

    Every input contributes signed counts to the measures it affects (rows
    read add to duplicates removed; filtered, valid and rejected rows
    subtract), and one final aggregation adds them up, so
    ``rows_read = rows_filtered_out + duplicates_removed + rows_valid + rows_rejected``
    holds by construction.  Each verdict frame is aggregated once: its error
    lists are exploded with positions, a valid row giving one row without a
    code, so per-code counts, valid rows and (first positions) rejected rows
    come out of one small aggregate.  ``valid`` gives the number of valid
    products and quotes that the verdict frames leave out, if they were
    counted before.
    """
    n = F.count(F.lit(1))
    zero = F.lit(0)
    p_read = raw_loads_until(raw_products, as_of).agg(n.alias("read")).select(
        _measures("products", ("rows_read", None, F.col("read")), ("duplicates_removed", None, F.col("read") - valid[0]),
                  ("rows_filtered_out", None, 0), ("rows_valid", None, valid[0]), ("rows_rejected", None, zero)
                  ).alias("m"))
    untracked = F.col("Ticker").isNotNull() & ~F.col("Ticker").isin(list(tracked))
    q_read = raw_loads_until(raw_quotes, as_of).agg(n.alias("read"), F.count_if(untracked).alias("out")).select(
        _measures("quotes", ("rows_read", None, F.col("read")), ("rows_filtered_out", None, F.col("out")),
                  ("duplicates_removed", None, F.col("read") - F.col("out") - valid[1]), ("rows_valid", None, valid[1]),
                  ("rows_rejected", None, zero)).alias("m"))

    def verdict_counts(verdicts: DataFrame, feed: str) -> DataFrame:
        per_code = (verdicts.select(F.posexplode_outer("validation_errors").alias("pos", "code"))
                    .groupBy("code").agg(n.alias("rows"), F.count_if(F.col("pos") == 0).alias("firsts")))
        valid = F.col("code").isNull()
        entered = F.when(valid, F.col("rows")).otherwise(F.col("firsts"))
        return per_code.select(F.explode(F.array(
            F.struct(F.lit(feed).alias("feed"), F.when(valid, "rows_valid").otherwise("rule_fired").alias("measure"),
                     F.col("code"), F.col("rows").cast("bigint").alias("value")),
            F.struct(F.lit(feed).alias("feed"), F.lit("rows_rejected").alias("measure"),
                     F.lit(None).cast("string").alias("code"), F.col("firsts").cast("bigint").alias("value")),
            F.struct(F.lit(feed).alias("feed"), F.lit("duplicates_removed").alias("measure"),
                     F.lit(None).cast("string").alias("code"), (-entered).cast("bigint").alias("value")),
        )).alias("m"))

    long = (p_read.unionByName(q_read).unionByName(verdict_counts(product_verdicts, "products"))
            .unionByName(verdict_counts(quote_verdicts, "quotes")))
    return (long.select("m.*").groupBy("feed", "measure", "code")
            .agg(F.sum("value").cast("bigint").alias("value")))


def changed_products(before: DataFrame, after: DataFrame) -> DataFrame:
    """Products whose catalogue row differs between two catalogues, load times aside: both prices and the later row's run date.

    What belongs to a catalogue that lacks the product is NULL.
    """
    content = [c for c in before.columns if c not in ("product_id", "ingestion_ts")]
    old, new = (df.select("product_id", F.struct(*content).alias(name)) for df, name in ((before, "old"), (after, "new")))
    return (old.join(new, "product_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select("product_id", F.col("old.price").alias("price_before"), F.col("new.price").alias("price_after"),
                    F.col("new.run_date").alias("run_date_after")))
