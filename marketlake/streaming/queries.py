"""Ready-made streaming runs over a folder of feed tables.

Each function reads ``product_feed`` and/or ``quote_feed`` from the folder as
a stream, runs the streaming job until everything available is processed,
and returns the table the job maintains.  Working folders and checkpoints
go under the session's shared work root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.feeds import PRODUCT_FEED, QUOTE_FEED, Feeds, read_table, table_path
from marketlake.plans.layers import read_catalogue
from marketlake.sources.lake import Lake, fresh_folder, hadoop_fs
from marketlake.streaming import jobs


def _stream(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """A table as a stream, be it a single file or a folder of them."""
    schema = read_table(spark, base_dir, table).schema
    fs, path = hadoop_fs(spark, table_path(base_dir, table))
    if fs.getFileStatus(path).isDirectory():
        return jobs.table_stream(spark, table_path(base_dir, table), schema)
    # A stream can't start from a single file, only from its folder.
    return jobs.table_stream(spark, base_dir, schema, glob=f"{table}.parquet")


def stream_load_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, late rows, files and load times per feed and run date, counted as the feeds stream in."""
    work = fresh_folder(spark, "marketlake-stream")
    q = jobs.load_arrivals(_stream(spark, base_dir, PRODUCT_FEED), _stream(spark, base_dir, QUOTE_FEED),
                           f"{work}/load_arrivals", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/load_arrivals")


def stream_product_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current catalogue maintained from the product feed read as a stream."""
    work = fresh_folder(spark, "marketlake-stream")
    feeds = Feeds.load(spark, base_dir)
    lake = Lake(spark, f"{work}/lake")
    q = jobs.catalogue_snapshot(_stream(spark, base_dir, PRODUCT_FEED), feeds.categories, lake, f"{work}/checkpoint")
    q.awaitTermination()
    return read_catalogue(lake)


def _refined_quotes(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    work = fresh_folder(spark, "marketlake-stream")
    feeds = Feeds.load(spark, base_dir)
    quotes = _stream(spark, base_dir, QUOTE_FEED)
    jobs.await_all(jobs.refine_quotes(quotes, feeds.tracked, f"{work}/quotes", f"{work}/checkpoint"))
    return jobs.refined_quote_tables(spark, f"{work}/quotes")


def stream_quote_refine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refined tracked quotes maintained from the quote feed read as a stream."""
    return _refined_quotes(spark, base_dir)["silver_quotes"]


def stream_stock_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly stock rollup maintained as quotes stream in."""
    return _refined_quotes(spark, base_dir)["stock_monthly"]
