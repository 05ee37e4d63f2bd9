"""Clusters of vectors around centroids, exact in whole numbers.

Components are turned into whole numbers, so that distances, sums and ties come
out the same however the rows are dealt to tasks.  Each vector remembers its
nearest and second nearest centroid with an upper bound on its distance to the
first and a lower bound on its distance to all others.  While the bounds stay
apart, a round costs the vector nothing.  Otherwise the search starts from the
closer of the two remembered centroids and visits that one's neighbours from
near to far, only as far out as a better or second best one can lie; that
distance shrinks with every find.  What is compared is always whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.sources.lake import checkpointed

# Whole components stay below this size, so that squared distances fit in 64 bits.
LARGEST = 1 << 27
# What rounding may do to a bound.
SLACK = 1e-9


@dataclass(frozen=True)
class Centroids:
    """Whole-number centroids, each one's neighbours from near to far, and how far each moved in the last round."""

    points: np.ndarray
    moved: np.ndarray

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the other centroids in order of distance, itself first, and those distances."""
        apart = self.points[:, None, :] - self.points[None, :, :]
        gaps = np.sqrt((apart * apart).sum(axis=2).astype("f8"))
        np.fill_diagonal(gaps, -1)
        order = np.argsort(gaps, axis=1, kind="stable")
        return order, np.take_along_axis(gaps, order, axis=1)

    def digest(self, number: int) -> str:
        return hashlib.sha256(",".join(map(str, self.points[number].tolist())).encode()).hexdigest()


@dataclass(frozen=True)
class Nearest:
    """What the vectors of a batch remember between rounds."""

    first: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray


def _squared(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    apart = x - points
    return np.einsum("ij,ij->i", apart, apart)


def search(x: np.ndarray, known: Nearest, centroids: Centroids, order: np.ndarray, gaps: np.ndarray) -> Nearest:
    """The nearest centroid of each row, ties going to the smaller number, from what the rows knew a round ago."""
    points, count = centroids.points, len(centroids.points)
    upper = (known.upper + centroids.moved[known.first]) * (1 + SLACK)
    # All centroids but the own one may have come closer by as much as the one that moved most.
    fast = np.argsort(centroids.moved)[::-1]
    lower = known.lower - centroids.moved[np.where(known.first == fast[0], fast[min(1, count - 1)], fast[0])]
    if count == 1:
        return replace(known, upper=upper, lower=lower)
    rest = np.flatnonzero(upper >= np.maximum(lower, gaps[known.first, 1] / 2) * (1 - SLACK))
    if not len(rest):
        return replace(known, upper=upper, lower=lower)
    own, first, second = x[rest], known.first[rest], known.second[rest]
    near, far = _squared(own, points[first]), _squared(own, points[second])
    swap = (far < near) | ((far == near) & (second < first))
    first, second = np.where(swap, second, first), np.where(swap, first, second)
    near, far = np.where(swap, far, near), np.where(swap, near, far)
    start, seen, reach, open_ = first.copy(), second.copy(), np.sqrt(near), np.arange(len(rest))
    for rank in range(1, count):
        open_ = open_[gaps[start[open_], rank] <= (reach[open_] + np.sqrt(far[open_])) * (1 + SLACK)]
        if not len(open_):
            break
        met = order[start[open_], rank]
        at, met = open_[met != seen[open_]], met[met != seen[open_]]
        found = _squared(own[at], points[met])
        best = (found < near[at]) | ((found == near[at]) & (met < first[at]))
        runner_up = ~best & (found < far[at])
        second[at] = np.where(best, first[at], np.where(runner_up, met, second[at]))
        far[at] = np.where(best, near[at], np.where(runner_up, found, far[at]))
        first[at], near[at] = np.where(best, met, first[at]), np.where(best, found, near[at])
    result = Nearest(known.first.copy(), known.second.copy(), upper, lower)
    result.first[rest], result.second[rest] = first, second
    result.upper[rest], result.lower[rest] = np.sqrt(near), np.sqrt(far)
    return result


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype("i8").reshape(len(column), -1)


def _assign(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """One round: every vector with what it now knows of its nearest centroids."""
    order, gaps = centroids.neighbours()

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                known = Nearest(*(batch.column(c).to_numpy() for c in ("first", "second", "upper", "lower")))
                now = search(_rows(batch.column("vector")), known, centroids, order, gaps)
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(now.first), pa.array(now.second),
                                                  pa.array(now.upper), pa.array(now.lower)], names=batch.schema.names)

    return vectors.mapInArrow(step, vectors.schema)


def _means(assigned: DataFrame, centroids: Centroids) -> Centroids:
    """Every centroid at the rounded-down mean of its vectors; one without vectors stays."""
    count, width = centroids.points.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, width + 1), dtype="i8")
        for batch in batches:
            if batch.num_rows:
                own = batch.column("first").to_numpy()
                order = np.argsort(own, kind="stable")
                numbers, starts = np.unique(own[order], return_index=True)
                rows = np.hstack([_rows(batch.column("vector")), np.ones((len(own), 1), dtype="i8")])
                total[numbers] += np.add.reduceat(rows[order], starts, axis=0)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], names=["cell", "value"])

    sums = (assigned.select("first", "vector").mapInArrow(add, "cell long, value long")
            .groupBy("cell").agg(F.sum("value").alias("value"))).toArrow()
    total = np.zeros(count * (width + 1), dtype="i8")
    total[sums.column("cell").to_numpy()] = sums.column("value").to_numpy()
    total = total.reshape(count, -1)
    points = np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), centroids.points)
    return Centroids(points, np.sqrt(_squared(points, centroids.points).astype("f8")))


def cluster(vectors: DataFrame, count: int, rounds: int, length: int, scale: int = 256, seed: int = 0,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Deal vectors out to ``count`` centroids in ``rounds`` rounds and a last assignment.

    Components ``v`` become the whole numbers ``floor(scale * v)``.  Vectors
    count if they have ``length`` components, none of them NULL, infinite,
    undefined or, once whole, of size ``LARGEST`` or more; others are left
    out.  The first centroids are the vectors with the smallest SHA-256 of
    ``"<seed>:<id>"``.  With fewer vectors than ``count`` each starts a
    cluster; equal vectors share one, the one with the smaller number.  An
    empty table gives an empty result.

    Returns per vector its id, ``cluster``, the squared ``distance`` to that
    centroid, the distances' sums ``cluster_inertia`` and ``inertia``, and
    ``centroid_sha256`` of the centroid's components joined by commas.
    """
    value = F.col(vector_col)
    whole = F.transform(value, lambda v: F.floor(v.cast("double") * scale))
    sound = (F.size(value) == length) & F.forall(
        value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) * scale < LARGEST - 1))
    rows = checkpointed(vectors.where(value.isNotNull()).where(sound).select(
        F.col(id_col).alias("id"), whole.cast("array<int>").alias("vector"), F.lit(0).cast("long").alias("first"),
        F.lit(min(1, count - 1)).cast("long").alias("second"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower")))
    ticket = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = rows.orderBy(ticket, "vector").limit(count).select("vector").collect()
    points = np.array([r.vector for r in first], dtype="i8").reshape(-1, length)
    if not len(points):
        points = np.zeros((1, length), dtype="i8")
    if len(points) == 1:
        rows = rows.withColumn("second", F.lit(0).cast("long"))
    centroids = Centroids(points, np.zeros(len(points)))
    for _ in range(rounds):
        rows = checkpointed(_assign(rows, centroids))
        centroids = _means(rows, centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = batch.column("first").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(own.astype("i4")), pa.array(_squared(_rows(batch.column("vector")), centroids.points[own]))],
                    names=["id", "cluster", "distance"])

    fields = [rows.schema["id"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())]
    measured = checkpointed(_assign(rows, centroids).mapInArrow(measure, T.StructType(fields)))
    sums = {r.cluster: r.total for r in measured.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    # One row per centroid.
    known = measured.sparkSession.createDataFrame(
        [(c, total, sum(sums.values()), centroids.digest(c)) for c, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (measured.join(F.broadcast(known), "cluster")
            .select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
