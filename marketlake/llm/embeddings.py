"""Near duplicates among vectors by cross-polytope hashing.

A vector is spun by fast Hadamard rotations (random signs, then a Hadamard
transform, three times over); the signed axis it then lies closest to is its
hash.  Several hashes make a bucket (the last one chooses among fewer axes, so
that the buckets can grow in step with the vectors), several tables of buckets make up for
unlucky rotations, and each vector also enters the bucket of its second best
axis.  Vectors that share a bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.neighbours import connected, deal_buckets, merge_links, whole_units
from marketlake.sources.lake import checkpointed

# Bits of a bucket's code for the vectors' length, the table and the axes in it, from the highest down.
LENGTH_BITS, TABLE_BITS, AXIS_BITS = 20, 9, 33


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the row length is a power of two."""
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
        step *= 2
    return x


def _two_codes(spun: Sequence[np.ndarray]) -> np.ndarray:
    """The closest bucket of each row and the runner-up, from one spun matrix for each hash.

    The runner-up takes the second best axis in the hash where it loses least.
    """
    rows = np.arange(len(spun[0]))
    best, other, loss = [], [], []
    for x in spun:
        length = np.abs(x)
        top = np.argpartition(length, x.shape[1] - 2, axis=1)[:, -2:]
        swap = length[rows, top[:, 0]] > length[rows, top[:, 1]]
        first, second = np.where(swap, top[:, 0], top[:, 1]), np.where(swap, top[:, 1], top[:, 0])
        best.append(first * 2 + (x[rows, first] < 0))
        other.append(second * 2 + (x[rows, second] < 0))
        loss.append(length[rows, first] - length[rows, second])
    weakest = np.argmin(loss, axis=0)
    codes = np.zeros((len(rows), 2), dtype="i8")
    for h, x in enumerate(spun):
        codes[:, 0] = codes[:, 0] * (2 * x.shape[1]) + best[h]
        codes[:, 1] = codes[:, 1] * (2 * x.shape[1]) + np.where(weakest == h, other[h], best[h])
    return codes


def _padded_length(length: int) -> int:
    """The next power of two; short vectors get 16 places, since fewer allow too few different rotations."""
    return max(16, 1 << (length - 1).bit_length())


@lru_cache(maxsize=1024)
def search_plan(length: int, rows: int, threshold: float = 0.9, missed: float = 1e-4) -> tuple[int, tuple[int, ...]]:
    """Hash tables for ``rows`` vectors of one length, and the number of axes that each hash of a table chooses from.

    A table gets a bucket for every four to eight vectors, so that chance meetings
    stay level however many vectors there are.  More buckets part more near
    vectors, too: how often two at ``threshold`` share one is measured on
    random pairs, and there are as many tables as miss only the part
    ``missed`` of such pairs.  Very short vectors get fewer buckets, as most
    of their neighbours are real.
    """
    size = _padded_length(length)
    whole = size.bit_length()
    bits = max(2, min((max(rows, 1) - 1).bit_length() - 2, 2 * length, AXIS_BITS))
    while True:
        full, rest = divmod(bits, whole)
        axes = (size,) * full + ((1 << rest - 1,) if rest else ())
        if rest == 1:
            # A hash has at least two axes and so takes two bits; the one before gives up one of its own.
            axes = (*axes[:-2], size // 2, 2)
        rng = np.random.default_rng(11)
        # After a random rotation, the places of a vector are as good as independent normal numbers.
        left = [rng.normal(size=(4000, n)) for n in axes]
        right = [threshold * x + np.sqrt(max(0.0, 1 - threshold ** 2)) * rng.normal(size=x.shape) for x in left]
        met = (_two_codes(left)[:, :, None] == _two_codes(right)[:, None, :]).any(axis=(1, 2)).mean()
        tables = max(12, int(np.ceil(np.log(missed) / np.log1p(-min(met, 0.999)))) if met else 1 << TABLE_BITS)
        if tables < 1 << TABLE_BITS or bits <= 2:
            return min(tables, (1 << TABLE_BITS) - 1), axes
        bits -= 1


def bucket_codes(vectors: np.ndarray, tables: int, axes: Sequence[int], seed: int = 7) -> np.ndarray:
    """Two buckets for each vector and table, shape ``(vectors, tables, 2)``: the closest one and the runner-up."""
    n, d = vectors.shape
    size = _padded_length(d)
    rng = np.random.default_rng([seed, d])
    padded = np.zeros((n, size))
    padded[:, :d] = vectors
    codes = np.empty((n, tables, 2), dtype="i8")
    for table in range(tables):
        spun = []
        for places in axes:
            x = padded
            for _ in range(3):
                x = _hadamard(x * rng.choice([-1.0, 1.0], size)) / np.sqrt(size)
            spun.append(x[:, :places])
        codes[:, table] = _two_codes(spun) | (d << TABLE_BITS | table) << AXIS_BITS
    return codes


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as unit rows in double precision."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = values.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(values), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _first_meeting(codes: np.ndarray, a: np.ndarray, b: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Whether this bucket is the lowest that both vectors share, so that a pair found in many counts once.

    The answer is the same for ``a, b`` and ``b, a``: rows reach each task in any order.
    """
    lowest = np.full(len(a), np.iinfo("i8").max)
    for own in range(codes.shape[1]):
        shared = (codes[a, own][:, None] == codes[b]).any(axis=1)
        lowest = np.where(shared, np.minimum(lowest, codes[a, own]), lowest)
    return lowest == bucket


def link_vectors(vectors: DataFrame, threshold: float = 0.9, missed: float = 1e-4, id_col: str = "vec_id",
                 vector_col: str = "embedding", block_rows: int = 4096) -> DataFrame:
    """Link vectors whose cosine reaches ``threshold``: ``n_links, component_id, kept`` beside each id.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest id reachable over links, ``kept`` marks the vector that has
    it.  Vectors that are NULL, zero or hold NULL, infinite or undefined
    components link with nothing, and neither do vectors of different lengths
    or of 1,048,576 components and more.
    Equal vectors are one class from the start, so copies are counted, not
    compared.  :func:`search_plan` chooses the hashes; about the part
    ``missed`` of the links right at the threshold is not found.
    """
    value = F.col(vector_col)
    sound = (value.isNotNull() & F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
             & F.exists(value, lambda v: v != 0) & (F.size(value) < 1 << LENGTH_BITS))
    rows = checkpointed(vectors.select(F.col(id_col).alias("id"), F.when(sound, value).alias("vector")))
    count = rows.count()
    classes = (rows.where("vector IS NOT NULL").groupBy("vector")
               .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).where("first IS NOT NULL"))

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(sizes):
                own = batch.take(pa.array(np.flatnonzero(sizes == size)))
                codes = bucket_codes(_matrix(own.column("vector")), *search_plan(int(size), count, threshold, missed)).reshape(len(own), -1)
                listed = pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel()), codes.shape[1]).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*own.columns, listed], names=[*own.schema.names, "codes"])

    coded = classes.mapInArrow(enter, T.StructType([*classes.schema.fields, T.StructField("codes", T.ArrayType(T.LongType()))]))
    classes = checkpointed(coded.withColumn("key", F.monotonically_increasing_id()))
    # Buckets are counted and dealt out by key alone; a vector only travels to the units that compare it.
    entries = classes.select("key", F.explode(F.array_distinct("codes")).alias("bucket"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, unit in whole_units(batches, "bucket"):
            ids, copies = (table.column(c).to_numpy() for c in ("first", "copies"))
            block, bucket, number = (table.column(c).to_numpy() for c in ("_block", "bucket", "_unit"))
            labels, links = np.arange(len(ids)), np.zeros(len(ids), dtype="i8")
            for start, end in zip(*(lambda c: (c[:-1], c[1:]))(np.searchsorted(unit, np.arange(unit[-1] + 2)))):
                x = _matrix(table.column("vector").slice(start, end - start))
                codes = np.stack(table.column("codes").slice(start, end - start).to_numpy())
                across = number[start] >> 31 != number[start] & (1 << 31) - 1
                for at in range(0, len(x), 512):
                    a, b = np.nonzero(x[at:at + 512] @ x[at:].T >= threshold)
                    a, b = a + at + start, b + at + start
                    good = (a < b) & (~across | (block[a] != block[b]))
                    a, b = a[good], b[good]
                    good = _first_meeting(codes, a - start, b - start, bucket[a])
                    a, b = a[good], b[good]
                    np.add.at(links, a, copies[b])
                    np.add.at(links, b, copies[a])
                    merge_links(labels, a, b)
            tied = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(c[tied]) for c in (ids, ids[labels], links)], names=["a", "b", "links"])

    found = checkpointed(deal_buckets(entries, "bucket", "key", block_rows, classes.select("key", "first", "copies", "vector", "codes"))
                         .mapInArrow(compare, "a long, b long, links long"))
    groups = connected(found)
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    # Written before the join, so that Spark can deal the copies of a very common vector to several tasks.
    known = checkpointed(classes.join(counts, F.col("first") == F.col("a"), "left").join(groups, F.col("first") == F.col("node"), "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    return (rows.join(known, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
