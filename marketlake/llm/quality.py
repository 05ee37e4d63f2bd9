"""A text quality classifier learned from labelled documents.

Whole texts are described by a few statistics.  Random Fourier features turn
these into a space where a straight line does the work of a Gaussian kernel;
tasks add up their part of the normal equations, whose size depends on the
number of features alone, and ridge regression solves them.  Isotonic
regression on labelled documents that the line has not seen turns raw scores
into probabilities.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.batches import slices, with_columns
from marketlake.sources.lake import checkpointed

STATISTICS = ("characters", "word length", "capitals", "digits", "marks", "marks alone", "repeats", "variety", "line length")
FEATURES = 128
WIDTH = 1.5
RIDGE = 1e-3
# Raw scores are gathered in this many steps between -0.5 and 1.5 for calibration.
STEPS = 2000

_CLASS = np.zeros(256, dtype="u1")
_CLASS[33:127] = 3
_CLASS[48:58] = 2
_CLASS[65:91] = 1
_CLASS[97:123] = 0


def statistics(text: str | None) -> np.ndarray:
    """The numbers that describe a whole text; all 0 for a text without words."""
    counts, words, alone, repeats, lines = np.zeros(4), 0, 0, 0, 1
    distinct: set[str] = set()
    last: list[str] = []
    for part in slices(text or ""):
        own = part.split()
        counts += np.bincount(_CLASS[np.frombuffer(part.encode(), dtype="u1")], minlength=4)[:4]
        kinds = set(own)
        words += len(own)
        distinct |= kinds
        repeats += sum(map(operator.eq, own, own[1:])) + (last == own[:1] != [])
        last = own[-1:] or last
        marks = {w for w in kinds if not any(map(str.isalnum, w))}
        alone += sum(map(marks.__contains__, own))
        lines += part.count("\n")
    if not words:
        return np.zeros(len(STATISTICS))
    size = counts.sum()
    return np.array([np.log1p(size), np.log1p(size / words), *counts[1:] / size, alone / words, repeats / words,
                     len(distinct) / words, np.log1p(words / lines)])


def describe(docs: DataFrame, text_col: str = "text", column: str = "statistics") -> DataFrame:
    """``docs`` with the statistics of each whole text."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        for batch in batches:
            yield [pa.array([statistics(t.as_py()) for t in batch.column(text_col)], pa.list_(pa.float64()))]

    return with_columns(docs, compute, [T.StructField(column, T.ArrayType(T.DoubleType()))])


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def raw(self, x: np.ndarray) -> np.ndarray:
        return fourier(x, self.centre, self.scale) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.steps, self.chances)


def fourier(x: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features of a Gaussian kernel, and a constant."""
    rng = np.random.default_rng(11)
    spin = rng.normal(size=(x.shape[1], FEATURES - 1)) / (WIDTH * np.sqrt(x.shape[1]))
    z = np.sqrt(2 / FEATURES) * np.cos(np.clip((x - centre) / scale, -5, 5) @ spin + rng.uniform(0, 2 * np.pi, FEATURES - 1))
    return np.hstack([z, np.ones((len(x), 1))])


def isotonic(total: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Least-squares means of neighbouring groups that never fall."""
    blocks: list[list[float]] = []
    for t, c in zip(total.tolist(), n.tolist()):
        blocks.append([t, c, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.repeat([t / c for t, c, _ in blocks], [k for *_, k in blocks])


def _summed(rows: DataFrame, part) -> dict[int, float]:
    """``part`` of each batch's statistics and labels is an array; the sum of all, added up by cell."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = np.stack(batch.column("statistics").to_numpy(zero_copy_only=False))
                own = part(x, batch.column("label").to_numpy().astype("f8"))
                total = own if total is None else total + own
        if total is not None:
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "value"])

    sums = (rows.select("statistics", "label").mapInArrow(add, "cell long, value double")
            .groupBy("cell").agg(F.sum("value").alias("value"))).toArrow()
    return dict(zip(sums.column("cell").to_pylist(), sums.column("value").to_pylist()))


def _filled(cells: dict[int, float], size: int) -> np.ndarray:
    out = np.zeros(size)
    out[list(cells)] = list(cells.values())
    return out


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality") -> QualityModel:
    """Learn from all documents that ``labels`` marks 0 or 1; unlabelled and NULL ones are ignored.

    A quarter of the labelled documents, chosen by a hash of the id, calibrates
    the scores.  Without any labelled document every score is 0.5.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).alias("label"))
    described = describe(docs.select(id_col, text_col), text_col).select(F.col(id_col).alias("_id"), "statistics")
    rows = checkpointed(described.join(known, "_id").withColumn("fold", F.pmod(F.xxhash64("_id"), F.lit(4))))
    width = len(STATISTICS)
    sums = _filled(_summed(rows, lambda x, y: np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)])), 1 + 2 * width)
    n = max(sums[0], 1)
    centre = sums[1:width + 1] / n
    scale = np.sqrt(np.maximum(sums[width + 1:] / n - centre**2, 1e-6))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = fourier(x, centre, scale)
        return np.vstack([z.T @ z, y @ z]).ravel()

    cells = _filled(_summed(rows.where("fold > 0"), equations), FEATURES * (FEATURES + 1)).reshape(-1, FEATURES)
    weights = np.linalg.solve(cells[:-1] + RIDGE * max(cells[-2, -1], 1) / FEATURES * np.eye(FEATURES), cells[-1])
    line = QualityModel(centre, scale, weights, np.zeros(1), np.zeros(1))

    def gather(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        step = np.clip((line.raw(x) + 0.5) / 2 * STEPS, 0, STEPS - 1).astype(int)
        return np.concatenate([np.bincount(step, minlength=STEPS), np.bincount(step, y, minlength=STEPS)])

    seen, good = np.split(_filled(_summed(rows.where("fold = 0"), gather), 2 * STEPS), 2)
    used = np.flatnonzero(seen)
    if not len(used):
        return QualityModel(centre, scale, weights, np.zeros(1), np.full(1, 0.5))
    return QualityModel(centre, scale, weights, (used + 0.5) / STEPS * 2 - 0.5, isotonic(good[used], seen[used]))


def score(docs: DataFrame, model: QualityModel, text_col: str = "text", column: str = "score") -> DataFrame:
    """``docs`` with the chance, from 0 to 1, that each whole text is of good quality; NULL and empty texts count as one."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        for batch in batches:
            x = np.array([statistics(t.as_py()) for t in batch.column(text_col)]).reshape(-1, len(STATISTICS))
            yield [pa.array(model.score(x))]

    return with_columns(docs, compute, [T.StructField(column, T.DoubleType())])
