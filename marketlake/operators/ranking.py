"""Ranking within groups.

Two strategies:

* :func:`top_n` keeps the first ``n`` rows per group with ``row_number() <= n``.
  Spark plans this as a ``WindowGroupLimit`` on both sides of the shuffle, so
  each map task forwards at most ``n`` rows per group and a hot group costs
  no more than a cold one.
* :func:`number_rows` gives every row its exact position (and its group's
  size) when all rows are needed, for example for quartiles or to number a
  sorted mart.  A window over the whole group would sort it in a single task;
  instead the rows are range-partitioned on (group, order) so that a hot group
  is spread over many tasks, each task numbers its slice locally, and a small
  table of per-slice counts supplies the offset of each slice.  The slices are
  written once, so that rows and counts see the same borders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.sources.lake import checkpointed


def top_n(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], n: int,
          rank_col: str | None = None) -> DataFrame:
    """First ``n`` rows of each group in the given order; ``rank_col`` keeps the rank if named."""
    name = rank_col or "_rank"
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def number_rows(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                position_col: str = "position", size_col: str | None = None,
                num_partitions: int | None = None) -> DataFrame:
    """Add the exact 1-based position of each row within its group, in ``order_cols`` order.

    ``order_cols`` should end with a unique key so that positions are
    deterministic.  ``size_col``, if named, receives the group's row count.
    The per-slice count table holds at most one row per (range partition,
    group) pair; Spark's adaptive execution broadcasts it when it is small.
    """
    group_cols = list(group_cols)
    keys = [F.col(c) for c in group_cols] + list(order_cols)
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = checkpointed(df.repartitionByRange(parts, *keys)
                          .sortWithinPartitions(*keys)
                          .withColumn("_slice", F.spark_partition_id())
                          .withColumn("_row_id", F.monotonically_increasing_id()))
    counts = sliced.groupBy("_slice", *group_cols).agg(F.min("_row_id").alias("_first_id"),
                                                       F.count(F.lit(1)).alias("_slice_rows"))
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_slice_rows").over(earlier), F.lit(0)))
    if size_col:
        offsets = offsets.withColumn(size_col, F.sum("_slice_rows").over(Window.partitionBy(*group_cols)))
    renamed = {c: f"_g{i}" for i, c in enumerate(group_cols)}
    offsets = offsets.select(F.col("_slice").alias("_o_slice"), "_first_id", "_offset",
                             *[F.col(c).alias(renamed[c]) for c in group_cols],
                             *([size_col] if size_col else []))
    on = [F.col("_slice") == F.col("_o_slice")] + [F.col(c).eqNullSafe(F.col(renamed[c])) for c in group_cols]
    joined = sliced.join(offsets, on, "inner")
    position = (F.col("_row_id") - F.col("_first_id") + F.col("_offset") + 1).alias(position_col)
    extra = [size_col] if size_col else []
    return joined.select(*df.columns, position, *extra)


def ntile_from_position(position: Column, size: Column, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a 1-based position in a group of ``size`` rows.

    Buckets hold consecutive rows, sizes differ by at most one and the larger
    buckets come first; groups smaller than ``buckets`` use the first numbers.
    """
    base = F.floor(size / buckets)
    extra = size % buckets
    big = extra * (base + 1)
    return F.when(position <= big, F.floor((position - 1) / (base + 1)) + 1) \
        .otherwise(extra + F.floor((position - big - 1) / base) + 1).cast("int")
