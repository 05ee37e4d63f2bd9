"""Stored page indexes: a table sorted once, so that any page of it reads one or two ranges.

The rows are written in ranges of the requested order, each range a folder,
beside a small table of how many rows every range holds for each combination
of the filter columns.  A page adds up those counts to find the ranges it lies
in and reads nothing else, however large the table is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RANGE_ROWS = 100_000


def store_pages(df: DataFrame, folder: str, order: Sequence[Column], filters: Sequence[str] = (), range_rows: int = RANGE_ROWS) -> None:
    """Write ``df`` to ``folder`` in ``order``, which should end with a unique key, for :func:`read_page`.

    ``filters`` are the columns that pages can be filtered on; they should
    have few values.  Ranges hold about ``range_rows`` rows each.  ``df`` is read more than once, so it should be a written table.
    """
    ranges = -(-df.count() // range_rows)
    # The generated id holds the number of the task, which is the range, above the row's place in it.
    placed = (df.repartitionByRange(max(1, ranges), *order).sortWithinPartitions(*order)
              .withColumns({"_place": F.monotonically_increasing_id(), "_range": F.spark_partition_id()}))
    placed.write.mode("overwrite").option("compression", "snappy").partitionBy("_range").parquet(f"{folder}/rows")
    if not ranges:
        # Without any range, nothing would tell readers the columns.
        placed.drop("_range").write.parquet(f"{folder}/rows/_range=0")
    rows = df.sparkSession.read.schema(_stored(df)).parquet(f"{folder}/rows")
    (rows.groupBy("_range", *filters).agg(F.count(F.lit(1)).alias("_rows"))
     .write.mode("overwrite").parquet(f"{folder}/counts"))


def _stored(df: DataFrame) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields), "_place bigint", "_range int"])


def page_ranges(spark: SparkSession, folder: str, first: int, last: int, **equal: object) -> dict[int, int]:
    """The ranges that hold positions ``first`` to ``last`` of the filtered rows, each with the rows before it."""
    counts = _matching(spark.read.parquet(f"{folder}/counts"), equal).groupBy("_range").agg(F.sum("_rows").alias("_rows"))
    # One row a range, so a single task adds them up.
    until = F.sum("_rows").over(Window.orderBy("_range"))
    found = counts.select("_range", "_rows", until.alias("_until")).where((F.col("_until") >= first) & (F.col("_until") - F.col("_rows") < last))
    return {r._range: r._until - r._rows for r in found.collect()}


def _matching(df: DataFrame, equal: dict[str, object]) -> DataFrame:
    for column, value in equal.items():
        df = df.where(F.col(column) == F.lit(value))
    return df


def read_page(spark: SparkSession, folder: str, page: int = 1, page_size: int = 100, **equal: object) -> DataFrame:
    """One page of the stored rows that equal the given filter values, each with its 1-based ``position`` among them.

    A page past the end is empty.  At most two ranges are read but for those that lie wholly within the page.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be at least 1")
    first, last = (page - 1) * page_size + 1, page * page_size
    ranges = page_ranges(spark, folder, first, last, **equal)
    rows = _matching(spark.read.parquet(f"{folder}/rows").where(F.col("_range").isin(list(ranges))), equal)
    position = F.row_number().over(Window.orderBy("_place")) + F.lit(min(ranges.values(), default=0))
    return (rows.withColumn("position", position.cast("bigint")).where(F.col("position").between(first, last))
            .drop("_place", "_range"))
