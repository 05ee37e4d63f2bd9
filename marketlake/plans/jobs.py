"""Ready-made runs of the batch jobs and sinks over a folder of feed tables.

Each function takes a SparkSession and the folder holding the feed tables,
works in a new folder under the session's shared work root
(``spark.checkpoint.dir``), and returns a small DataFrame describing what it
wrote or the rows it reads back.  The feed tables in the folder are the raw
layer as delivered: text columns with load lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.products import dated_versions
from marketlake.operators.serving import MARTS, filter_mart
from marketlake.plans import layers
from marketlake.plans.queries import ANALYSIS_COLUMNS, RunDate, study
from marketlake.plans.study import Study, as_date
from marketlake.sources import files, jdbc
from marketlake.sources.feeds import Feeds
from marketlake.sources.lake import Lake, checkpointed, fresh_folder


def new_lake(spark: SparkSession) -> Lake:
    return Lake(spark, fresh_folder(spark, "marketlake-lake"))


def silver_refine(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Refine the raw feeds for a run date into the nine refined tables; rows written per table."""
    return layers.silver_refine(new_lake(spark), Feeds.load(spark, base_dir), as_date(run_date))


def gold_publish(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> DataFrame:
    """Refine a run date and publish its five marts; rows published per mart."""
    lake = new_lake(spark)
    d = as_date(run_date)
    layers.silver_refine(lake, Feeds.load(spark, base_dir), d)
    return layers.gold_publish(lake, d)


def backfill_run_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refine every run date of the feeds in ascending order; the outcome of each date."""
    return layers.backfill_run_dates(new_lake(spark), Feeds.load(spark, base_dir))


def parquet_export(spark: SparkSession, base_dir: str, run_date: RunDate = None, mode: str = "append",
                   target: str | None = None) -> DataFrame:
    """Export the refined products of a run date as partitioned Parquet; the partition read back."""
    s = study(spark, base_dir, run_date)
    return files.export_parquet(s.silver_products, target or fresh_folder(spark, "marketlake-export"), s.as_of, mode)


def csv_export(spark: SparkSession, base_dir: str, year: int | None = None, run_date: RunDate = None,
               target: str | None = None) -> DataFrame:
    """Export the monthly stock mart (optionally one year) as headered CSV; the rows read back."""
    s = study(spark, base_dir, run_date)
    mart = filter_mart(s.marts()["dm_stock_performance_monthly"], MARTS["dm_stock_performance_monthly"], year)
    folder = target or fresh_folder(spark, "marketlake-csv")
    files.export_csv(mart, folder)
    return files.read_csv_export(spark, folder, mart.schema)


def in_process_database(spark: SparkSession) -> str:
    """URL of an embedded in-memory database visible only to this Spark process."""
    return f"jdbc:derby:memory:{fresh_folder(spark, 'db').rsplit('/', 1)[-1].replace('-', '_')};create=true"


DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def published_lake(spark: SparkSession, base_dir: str, run_date: RunDate = None) -> Lake:
    """A new lake with the run date refined and its marts published."""
    lake, d = new_lake(spark), as_date(run_date)
    layers.silver_refine(lake, Feeds.load(spark, base_dir), d)
    layers.gold_publish(lake, d)
    return lake


def jdbc_publish(spark: SparkSession, base_dir: str, url: str | None = None, schema: str = "marts",
                 properties: dict[str, str] | None = None, mode: str = "overwrite",
                 run_date: RunDate = None) -> DataFrame:
    """Publish the five marts and copy them into a database schema; rows in the store per mart."""
    marts = layers.published_marts(published_lake(spark, base_dir, run_date))
    return jdbc.publish_marts(marts, url or in_process_database(spark), schema, properties or DERBY, mode)


def jdbc_read_marts(spark: SparkSession, base_dir: str, year: int | None = None, category: str | None = None,
                    url: str | None = None, schema: str = "marts", properties: dict[str, str] | None = None,
                    run_date: RunDate = None) -> DataFrame:
    """Copy the top-products mart to a database and read it back with filters applied there."""
    url, props, name = url or in_process_database(spark), properties or DERBY, "dm_top_products"
    jdbc.publish_marts({name: study(spark, base_dir, run_date).marts()[name]}, url, schema, props)
    return jdbc.read_mart(spark, url, schema, name, props, year, category)


def mart_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each publication of the pricing mart changed its figures, read from the mart by its catalog name."""
    feeds, lake, name = Feeds.load(spark, base_dir), new_lake(spark), "dm_product_pricing_strategy"
    days = sorted(r.d for r in feeds.products.select(F.make_date("year", "month", "day").alias("d")).distinct().collect())
    key, shown = ["run_date", "year_event", "category"], None
    # All dates share one deduplication, of which only what validation and the mart read is kept.
    versions = checkpointed(dated_versions(Study(feeds, max(days)).typed_products_until)
                            .select("product_id", "category", "release_year", "price", "rating", "run_date", "ended_on"))
    for day in days:
        dated = Study(feeds, day)
        dated.typed_products_until = versions
        layers.publish(lake, {name: dated.pricing_yearly}, day)
        # The next publication replaces the mart, so its figures are kept now.
        mart = checkpointed(lake.table(name).select(F.lit(day).alias("run_date"), *key[1:], "products_count", "avg_price"))
        shown = mart if shown is None else shown.unionByName(mart)
    following = F.coalesce(*[F.when(F.col("run_date") == a, F.lit(b)) for a, b in zip(days, days[1:])], F.lit(None).cast("date"))
    before = (shown.withColumn("run_date", following).where("run_date IS NOT NULL")
              .withColumnsRenamed({"products_count": "previous_count", "avg_price": "previous_avg_price"}))
    change = (F.when(F.col("previous_count").isNull(), "added").when(F.col("products_count").isNull(), "removed").otherwise("kept"))
    return (shown.join(before, key, "full")
            .select(*key, "products_count", "previous_count", "avg_price", "previous_avg_price", change.alias("change")))


def restore_publication(spark: SparkSession, base_dir: str, restored: RunDate = "2025-01-06") -> DataFrame:
    """Publish the marts of every run date in order, then put all five back to the publication of one of them.

    Returns the product-stock mart by its catalog name.
    """
    feeds, lake = Feeds.load(spark, base_dir), new_lake(spark)
    days = layers.run_dates(feeds)
    # The catalogue knows the products as of each date, so the loads are typed and deduplicated once.
    layers.sync_catalogue(lake, feeds, max(days, default=as_date(restored)))
    for day in days:
        dated = Study(feeds, day)
        dated.product_verdicts = layers.catalogue_verdicts(lake, feeds, day)
        refined = dated.materialized("silver_products", "silver_quotes", columns=ANALYSIS_COLUMNS).refined_tables()
        layers.publish(lake, {name: refined[spec.source] for name, spec in MARTS.items()}, day)
    layers.restore_publication(lake, as_date(restored))
    return lake.table("dm_product_stock_correlation_yearly")


def default_load_time(run_date: dt.date) -> dt.datetime:
    """Early morning of the run date, the usual delivery time."""
    return dt.datetime(run_date.year, run_date.month, run_date.day, 1, 0, 0)
