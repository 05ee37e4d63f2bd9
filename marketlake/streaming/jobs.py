"""Structured Streaming versions of the landing and refining jobs.

Every query keeps its progress in a checkpoint folder, so a restart resumes
where it stopped: the file sources remember which files were processed, and
stateful aggregations keep their state in the state store.

* Landing (:func:`land_deliveries`) lands CSV deliveries as they appear in a drop
  folder, one file per micro-batch, and replaces the file's own part of the raw
  table, so replaying a batch after a failure writes the same part again
  instead of appending.
* The catalogue (:func:`catalogue_snapshot`) merges each micro-batch into the
  bucketed catalogue table; a late row from an older load never beats a newer
  version.
* The refined quotes (:func:`refine_quotes`) are merged with the days already
  known of the tickers in the batch; their windows and months are computed
  again, so a late correction revises every value it affects and leaves other
  tickers' files alone.
* Load arrivals (:func:`load_arrivals`) is a running aggregate per feed and
  run date; late rows are counted, never dropped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions import parsing as P
from marketlake.operators.products import latest_versions, type_products
from marketlake.operators.quotes import TYPED_QUOTE_COLUMNS, WINDOW_COLUMNS, select_tickers, type_quotes, with_quote_windows
from marketlake.operators.rollups import stock_monthly
from marketlake.operators.validation import quote_rules, with_verdict
from marketlake.plans.layers import RAW_TABLES, land_file, raw_table, upsert_catalogue
from marketlake.sources.files import base_name
from marketlake.sources.lake import Lake, hadoop_fs, list_files, path_exists

MICROS_PER_DAY = 86_400_000_000


def table_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally matching ``glob``) as a stream."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _start(df: DataFrame, checkpoint: str, batch_fn, mode: str) -> StreamingQuery:
    return (df.writeStream.outputMode(mode).foreachBatch(batch_fn)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# -- landing -------------------------------------------------------------------------------------------

def land_deliveries(lake: Lake, feed: str, drop_folder: str, checkpoint: str, loaded_at: dt.datetime | None = None,
                    files_per_batch: int = 1) -> StreamingQuery:
    """Land each CSV delivery that arrives in ``drop_folder`` into the feed's raw table.

    A delivery is a file or a folder of part files; either has to arrive whole,
    for example by being moved there.  The stream only tells which files are
    new; each delivery is landed as the batch job lands it, its columns found
    by header name and its run date in its name.  Processes what is there and
    stops; run it again (same checkpoint) to pick up newer deliveries.
    """
    arrived = (lake.spark.readStream.format("binaryFile")
               .schema("path string, modificationTime timestamp, length long, content binary")
               .option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", True)
               .load(drop_folder).select("path"))
    fs, drop = hadoop_fs(lake.spark, drop_folder)
    drop = fs.makeQualified(drop).toString()

    def land(batch: DataFrame, epoch: int) -> None:
        for (path,) in batch.collect():
            folder = path.rsplit("/", 1)[0]
            if folder == drop:
                land_file(lake, feed, path, loaded_at=loaded_at)
            # The first part brings the whole folder, so that it is landed once.
            elif path == next(p for p in list_files(lake.spark, folder) if base_name(p)[0] not in "._"):
                land_file(lake, feed, folder, loaded_at=loaded_at)

    return _start(arrived, checkpoint, land, "append")


def landed_counts(lake: Lake) -> DataFrame:
    """Rows of each feed's raw table per run date."""
    parts = []
    for feed in RAW_TABLES:
        parts.append(raw_table(lake, feed).groupBy(F.lit(feed).alias("feed"), P.run_date().alias("run_date"))
                     .agg(F.count(F.lit(1)).alias("rows_written")))
    return parts[0].unionByName(parts[1])


# -- load arrivals -------------------------------------------------------------------------------------

def _arrivals(stream: DataFrame, feed: str) -> DataFrame:
    d = P.run_date()
    late = F.unix_micros("ingestion_ts") >= (F.unix_date(d).cast("bigint") + 1) * MICROS_PER_DAY
    return stream.select(F.lit(feed).alias("feed"), d.alias("run_date"), late.alias("late"), "ingestion_ts",
                         "source_file")


def load_arrivals(products: DataFrame, quotes: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Running counts per feed and run date: rows, late rows (24 hours or more after the run
    date's midnight UTC), files, first and last load time; written in full each trigger."""
    counts = (_arrivals(products, "products").unionByName(_arrivals(quotes, "quotes"))
              .groupBy("feed", "run_date")
              .agg(F.count(F.lit(1)).alias("rows_read"), F.count_if("late").alias("late_rows"),
                   F.size(F.collect_set("source_file")).cast("bigint").alias("files"),
                   F.min("ingestion_ts").alias("first_ingestion"), F.max("ingestion_ts").alias("last_ingestion")))

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return _start(counts, checkpoint, write, "complete")


# -- catalogue ------------------------------------------------------------------------------------------

def catalogue_snapshot(products: DataFrame, categories: Sequence[str], lake: Lake, checkpoint: str) -> StreamingQuery:
    """Keep the lake's catalogue table current (latest load wins per product id) as rows arrive.

    The catalogue table is the only state: every micro-batch is reduced to one
    row per product and merged into the buckets it touches.  A replayed batch
    merges the same rows again, which changes nothing.
    """
    typed = type_products(products, categories)
    stream_id = checkpoint.rstrip("/").rsplit("/", 1)[-1]

    def merge(batch: DataFrame, epoch: int) -> None:
        upsert_catalogue(lake, batch, f"stream-{stream_id}-{epoch}")

    return _start(typed, checkpoint, merge, "append")


# -- quotes ---------------------------------------------------------------------------------------------

# Tickers share this many folders of the refined quote tables.
QUOTE_BUCKETS = 64


def refine_quotes(quotes: DataFrame, tracked: Sequence[str] | None, output: str,
                  checkpoint: str) -> list[StreamingQuery]:
    """Refine quotes as they arrive into ``output``/{days, months, rejects_loose}.

    ``days`` holds every deduplicated quote with a ticker and a day, valid or
    not, with its verdict and windows; ``months`` the monthly rollup.  Both are
    partitioned by a hash of the ticker, and a batch replaces only the
    partitions of the tickers it brings.  Quotes missing a ticker or a day are
    appended to the loose rejects as they arrive.
    """
    typed = select_tickers(type_quotes(quotes), tracked)
    whole = F.col("Ticker").isNotNull() & F.col("Date").isNotNull()
    loose = with_verdict(typed.where(~whole), quote_rules())
    bucket = F.pmod(F.xxhash64("Ticker"), F.lit(QUOTE_BUCKETS)).cast("int")

    def refresh(batch: DataFrame, epoch: int) -> None:
        spark, staged = batch.sparkSession, f"{output}/staged/{epoch}"
        # A batch that stopped while replacing partitions is replayed from what it had merged.
        if not path_exists(spark, f"{staged}/_SUCCESS"):
            rows = batch.withColumn("bucket", bucket)
            if path_exists(spark, f"{output}/days"):
                touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
                known = spark.read.parquet(f"{output}/days").where(F.col("bucket").isin(touched))
                rows = known.select(*rows.columns).unionByName(rows)
            latest_versions(rows, ["Ticker", "Date"], TYPED_QUOTE_COLUMNS, "Close").write.mode("overwrite").parquet(staged)
        verdicts = with_verdict(spark.read.parquet(staged), quote_rules())
        valid = with_quote_windows(verdicts.where("is_valid"))
        days = valid.unionByName(verdicts.where("NOT is_valid"), allowMissingColumns=True)
        # Months left without a valid quote stay as empty rows, so that a correction replaces their figures too.
        all_months = verdicts.select(F.col("Ticker").alias("ticker"), F.year("Date").alias("year_event"),
                                     F.month("Date").alias("month_event")).distinct()
        months = all_months.join(stock_monthly(valid), ["ticker", "year_event", "month_event"], "left")
        for table, name in ((days.withColumn("bucket", bucket), "days"), (months.withColumn("bucket", bucket), "months")):
            (table.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("bucket").parquet(f"{output}/{name}"))

    q_keyed = _start(typed.where(whole), f"{checkpoint}/keyed", refresh, "append")
    q_loose = (loose.writeStream.format("parquet").outputMode("append").option("path", f"{output}/rejects_loose")
               .option("checkpointLocation", f"{checkpoint}/loose").trigger(availableNow=True).start())
    return [q_keyed, q_loose]


def refined_quote_tables(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """The tables :func:`refine_quotes` maintains, as DataFrames."""
    days = spark.read.parquet(f"{output}/days").drop("bucket")
    rejects = days.where("NOT is_valid").drop(*WINDOW_COLUMNS)
    loose = spark.read.schema(rejects.schema).parquet(f"{output}/rejects_loose")
    return {"silver_quotes": days.where("is_valid"), "reject_quotes": rejects.unionByName(loose),
            "stock_monthly": spark.read.parquet(f"{output}/months").where("avg_close IS NOT NULL").drop("bucket")}


def await_all(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
