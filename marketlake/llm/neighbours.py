"""What the near-duplicate searches share: dealing out buckets, merging links, connected groups."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.sources.lake import checkpointed


def deal_buckets(entries: DataFrame, bucket: str, member: str, block_rows: int, details: DataFrame | None = None) -> DataFrame:
    """Deal the members of each bucket out so that every two of them meet once and no task holds a large bucket.

    A bucket is split into blocks of about ``block_rows``; each pair of blocks,
    and each block with itself, becomes one unit of work.  Adds ``_block`` and
    ``_unit`` (the other block's number is in it); rows of one bucket and unit
    are neighbours in one partition.  Buckets with one member are left out.
    ``details`` has one row per ``member`` with what the units need to know of it.
    """
    sizes = (entries.groupBy(bucket).agg(F.count(F.lit(1)).alias("_size")).where("_size > 1"))
    blocks = F.ceil(F.col("_size") / F.lit(block_rows)).cast("int")
    dealt = (entries.join(sizes, bucket).withColumn("_blocks", blocks)
             .withColumn("_block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .withColumn("_unit", F.struct(F.least("_block", "_other").alias("a"), F.greatest("_block", "_other").alias("b")))
             .withColumn("_unit", F.col("_unit.a").cast("long") * F.lit(1 << 31) + F.col("_unit.b")))
    if details is not None:
        dealt = dealt.join(details, member)
    return (dealt.drop("_blocks", "_other").repartition(bucket, "_unit")
            .sortWithinPartitions("_size", bucket, "_unit"))


def whole_units(batches: Iterator[pa.RecordBatch], bucket: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows of a partition from :func:`deal_buckets` in parts that never cut a unit, with the number of each row's unit."""
    rest: list[pa.RecordBatch] = []

    def part(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        changed = np.zeros(table.num_rows, dtype=bool)
        for name in (bucket, "_unit"):
            values = table.column(name).to_numpy()
            changed[1:] |= values[1:] != values[:-1]
        return table, np.cumsum(changed)

    for batch in batches:
        rest.append(batch)
        table = pa.Table.from_batches(rest)
        if not table.num_rows:
            continue
        _, unit = part(table)
        cut = int(np.searchsorted(unit, unit[-1]))
        if cut:
            yield part(table.slice(0, cut).combine_chunks())
            rest = table.slice(cut).combine_chunks().to_batches()
    if rest and (table := pa.Table.from_batches(rest)).num_rows:
        yield part(table.combine_chunks())


def merge_links(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows, and all rows labelled like them, the smallest label among them."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        high = np.maximum(labels[a], labels[b])
        open_ = low != high
        if not open_.any():
            return
        a, b = a[open_], b[open_]
        np.minimum.at(labels, high[open_], low[open_])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def connected(links: DataFrame) -> DataFrame:
    """Connected groups of ``links`` (columns ``a``, ``b``): each linked node and the smallest node it reaches.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows.
    Groups collapse to stars in a few rounds.  Each round is written to the
    shared folder, so a lost executor costs one round at most.
    """
    def pointed(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        return edges.join(least, "a")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first())

    edges = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a > b").distinct())
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = pointed(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        near = pointed(larger)
        edges = checkpointed(near.select("a", F.col("least").alias("b"))
                             .unionByName(near.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                             .distinct())
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def link_rows(ids: np.ndarray, labels: np.ndarray) -> Sequence[pa.Array]:
    """Links that join each row to the first row of its label, leaving out rows that stand alone."""
    tied = np.flatnonzero(labels != np.arange(len(labels)))
    return [pa.array(ids[tied]), pa.array(ids[labels[tied]])]
