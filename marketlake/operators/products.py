"""Catalogue refinement: typing, latest-load-wins deduplication, validation and enrichment.

All functions are lazy ``DataFrame -> DataFrame`` steps.  Deduplication is a
``groupBy(product_id)`` keeping the minimum of a survivor key, so Spark
combines copies map-side before the shuffle: a product id that repeats across
a third of all rows still reaches the reducer as one row per map task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import parsing as P
from marketlake.operators.validation import product_rules, with_verdict

# Typed catalogue columns in output order.
TYPED_PRODUCT_COLUMNS = [
    "product_id", "category", "model_name", "release_year", "release_month", "price", "rating",
    "review_count", "storage", "ram", "screen_size", "cpu", "storage_gb", "ram_gb", "screen_inches",
    "run_date", "ingestion_ts", "source_file",
]
VERDICT_COLUMNS = ["validation_errors", "is_valid"]
ENRICHED_COLUMNS = ["price_tier", "is_premium", "is_luxury"]


# Source columns the typing reads; a delivery without some of them has them as NULL text.
PRODUCT_SOURCE_COLUMNS = ["product_id", "category", "model_name", "release_year", "release_month", "price", "rating",
                          "review_count", "storage", "ram", "screen_size", "cpu"]


def with_source_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add any of ``columns`` the raw rows lack as NULL text, so older or slimmer deliveries type cleanly."""
    missing = [c for c in columns if c not in raw.columns]
    return raw.withColumns({c: F.lit(None).cast("string") for c in missing}) if missing else raw


def type_products(raw: DataFrame, allowed_categories: Sequence[str]) -> DataFrame:
    """One typed row per raw catalogue row, copies included; the description is dropped."""
    raw = with_source_columns(raw, PRODUCT_SOURCE_COLUMNS)
    return raw.select(
        F.col("product_id"),
        P.standardize_category("category", allowed_categories).alias("category"),
        F.col("model_name"),
        P.integer_part("release_year").alias("release_year"),
        P.plain_integer("release_month").alias("release_month"),
        P.plain_decimal("price").alias("price"),
        P.plain_decimal("rating").alias("rating"),
        P.plain_integer("review_count", "bigint").alias("review_count"),
        F.col("storage"),
        F.col("ram"),
        F.col("screen_size"),
        F.col("cpu"),
        P.capacity_gb("storage").alias("storage_gb"),
        P.capacity_gb("ram").alias("ram_gb"),
        P.first_number("screen_size").alias("screen_inches"),
        P.run_date().alias("run_date"),
        F.col("ingestion_ts"),
        F.col("source_file"),
    )


def loads_until(df: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Rows of loads dated on or before ``as_of``; typed frames filter on ``run_date``."""
    return df.where(F.col("run_date") <= F.lit(as_of).cast("date"))


def raw_loads_until(raw: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Raw rows of loads dated on or before ``as_of``.

    The condition is spelled on the integer ``year, month, day`` columns so
    that Parquet scans push it down and partitioned tables prune whole run
    dates.
    """
    d = _as_date(as_of)
    y, m, day = F.col("year"), F.col("month"), F.col("day")
    return raw.where((y < d.year) | ((y == d.year) & ((m < d.month) | ((m == d.month) & (day <= d.day)))))


def latest_load_key(row_columns: Sequence[str], tie_column: str) -> Column:
    """Survivor key whose minimum is the row that stands.

    Order: latest ``run_date``, latest ``ingestion_ts``, lowest ``tie_column``
    with NULL last, then the row's columns in output order with NULL first
    (struct comparison puts NULL fields first).
    """
    return F.struct(
        (-F.unix_date("run_date")).alias("k_run"),
        (-F.unix_micros("ingestion_ts")).alias("k_ts"),
        F.col(tie_column).isNull().alias("k_tie_null"),
        F.col(tie_column).alias("k_tie"),
        F.struct(*row_columns).alias("row"),
    )


def latest_versions(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], tie_column: str) -> DataFrame:
    """One row per key, the latest load winning; a row in which a key is NULL stands for itself.

    Such rows get a number of their own beside the keys, so one scan and one
    shuffle serve both kinds.
    """
    missing = reduce(or_, [F.col(k).isNull() for k in keys])
    best = (rows.withColumn("_own", F.when(missing, F.monotonically_increasing_id()))
            .groupBy(*keys, "_own").agg(F.min(latest_load_key(columns, tie_column)).alias("best")))
    return best.select("best.row.*")


def latest_product_snapshot(typed: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Current catalogue at ``as_of``: one row per exact product id, latest load winning."""
    rows = loads_until(typed, as_of).where(F.col("product_id").isNotNull())
    return latest_versions(rows, ["product_id"], TYPED_PRODUCT_COLUMNS, "price")


def dated_versions(typed: DataFrame) -> DataFrame:
    """Every product's version after each load, with the date ``ended_on`` of the product's next load.

    Takes the place of the typed rows in :func:`validation_input` if several
    dates are asked for: one deduplication then serves them all.  Rows without
    an id are each kept and never end.
    """
    versions = latest_versions(typed, ["product_id", "run_date"], TYPED_PRODUCT_COLUMNS, "price")
    # A number of their own keeps the rows without an id from meeting in one task.
    own = F.when(F.col("product_id").isNull(), F.monotonically_increasing_id())
    following = F.lead("run_date").over(Window.partitionBy("product_id", "_own").orderBy("run_date"))
    return versions.withColumn("_own", own).withColumn("ended_on", following).drop("_own")


def validation_input(typed: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Rows that enter validation: the snapshot plus every NULL-id row, each kept."""
    if "ended_on" in typed.columns:
        ended = F.col("ended_on") <= F.lit(as_of).cast("date")
        return loads_until(typed, as_of).where(F.col("ended_on").isNull() | ~ended).drop("ended_on")
    return latest_versions(loads_until(typed, as_of), ["product_id"], TYPED_PRODUCT_COLUMNS, "price")


def product_verdicts(typed: DataFrame, allowed_categories: Sequence[str], as_of: dt.date | str) -> DataFrame:
    """Validation verdict of every deduplicated row; release years may not pass ``as_of``'s year."""
    year = _as_date(as_of).year
    return with_verdict(validation_input(typed, as_of), product_rules(allowed_categories, year))


def enrich_products(valid: DataFrame) -> DataFrame:
    """Add the price tier and the overlapping premium (>= 1000) and luxury (>= 2000) flags."""
    return valid.withColumns({
        "price_tier": P.price_tier("price"),
        "is_premium": P.at_least("price", P.PREMIUM_FROM),
        "is_luxury": P.at_least("price", P.LUXURY_FROM),
    })


def valid_rows(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("is_valid"))


def rejected_rows(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(~F.col("is_valid"))


def silver_products(verdicts: DataFrame) -> DataFrame:
    """Valid, enriched catalogue rows: one per product id."""
    return enrich_products(valid_rows(verdicts))


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))
