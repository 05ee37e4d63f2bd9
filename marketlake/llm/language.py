"""Language identification by the nearest centroid.

A text is a vector of character n-gram counts, hashed to a fixed width,
weighted by how rare each n-gram is and scaled to length one.  Every
language has several centroids, found by clustering, since one average can't
stand for prose, lists and headlines alike.  A text takes the language of the
centroid with the largest cosine and is rejected if even that one is far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.batches import slices, with_columns

WIDTH = 4096
CENTROIDS = 4
# Documents per language that the centroids are clustered from.
SAMPLE = 1000
# Cosine below which no language is near.
NEAR = 0.1
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngrams(text: str | None) -> np.ndarray:
    """Counts of the letter runs' 1- to 3-grams, borders included, hashed to ``WIDTH`` cells; all 0 without letters."""
    counts, is_letter = np.zeros(WIDTH), _letters()
    for part in slices(text or ""):
        code = np.frombuffer(part.lower().encode("utf-32-le", "replace"), dtype="<u4")
        letter = is_letter[code]
        if not letter.any():
            continue
        code = np.where(letter, code, 32).astype("u8")
        gram, some = code, letter
        for size in (1, 2, 3):
            if size > 1:
                gram, some = gram[:-1] * np.uint64(0x110000) + code[size - 1:], some[:-1] | letter[size - 1:]
            cell = (gram[some] * np.uint64(0x9E3779B97F4A7C15 + 2 * size)) >> np.uint64(52)
            counts += np.bincount(cell.astype("i8"), minlength=WIDTH)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    rarity: np.ndarray
    languages: list[str]
    centroids: np.ndarray

    def judge(self, counts: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language and cosine of each row of n-gram counts."""
        if not self.languages:
            return [UNKNOWN] * len(counts), np.zeros(len(counts))
        near = weighted(counts, self.rarity) @ self.centroids.T
        best = near.argmax(axis=1)
        none = ~counts.any(axis=1)
        return ([UNKNOWN if n else self.languages[i] for i, n in zip(best.tolist(), none.tolist())],
                np.where(none, 0, np.clip(near[np.arange(len(near)), best], 0, 1)))


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    x = counts * rarity
    return (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)).astype("f4")


def _cluster(x: np.ndarray) -> np.ndarray:
    """Up to ``CENTROIDS`` directions that the rows gather around."""
    picked = [int((x @ x.mean(axis=0)).argmax())]
    while len(picked) < min(CENTROIDS, len(x)):
        picked.append(int((x @ x[picked].T).max(axis=1).argmin()))
    centre = x[picked]
    for _ in range(15):
        own = (x @ centre.T).argmax(axis=1)
        centre = np.stack([x[own == k].mean(axis=0) if (own == k).any() else centre[k] for k in range(len(centre))])
        centre /= np.maximum(np.linalg.norm(centre, axis=1, keepdims=True), 1e-12)
    return centre


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from the documents whose language is known; rows without a language or a letter teach nothing.

    How rare an n-gram is comes from all of these documents.  The centroids
    come from about ``SAMPLE`` documents of each language, picked by a hash of
    the id.
    """
    known = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, holding = 0, np.zeros(WIDTH, dtype="i8")
        for batch in batches:
            for text in batch.column(0):
                own = ngrams(text.as_py()) > 0
                documents += bool(own.any())
                holding += own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, WIDTH)), pa.array(np.concatenate([[documents], holding]))],
                                         names=["cell", "n"])

    sums = (known.select("text").mapInArrow(presence, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))).toArrow()
    held = np.zeros(WIDTH + 1)
    held[sums.column("cell").to_numpy() + 1] = sums.column("n").to_numpy()
    rarity = np.log((1 + held[0]) / (1 + held[1:])) + 1

    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(SAMPLE / n)) for k, n in sizes.items()], F.lit(0.0))
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30))

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                own = batch.slice(at, 500)
                x = np.array([ngrams(t.as_py()) for t in own.column("text")])
                some = x.any(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [own.column("lang").filter(pa.array(some)),
                     pa.array([v.tobytes() for v in weighted(x[some], rarity)], pa.binary())], names=["lang", "vector"])

    def centre(table: pa.Table) -> pa.Table:
        x = np.stack([np.frombuffer(v.as_py(), dtype="f4") for v in table.column("vector")])
        centres = _cluster(x[np.lexsort(x[:, :8].T)])
        return pa.table({"lang": [table.column("lang")[0].as_py()] * len(centres), "vector": [c.tobytes() for c in centres]},
                        schema=table.schema)

    found = (sample.mapInArrow(shrink, "lang string, vector binary").groupBy("lang")
             .applyInArrow(centre, "lang string, vector binary")).toArrow().sort_by("lang")
    centroids = [np.frombuffer(v, dtype="f4") for v in found.column("vector").to_pylist()]
    return LanguageModel(rarity, found.column("lang").to_pylist(), np.array(centroids).reshape(-1, WIDTH))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred",
             score_col: str = "score", near_col: str = "near") -> DataFrame:
    """``docs`` with the nearest language of each whole text, its cosine, and whether it is near enough to trust.

    NULL texts and texts without a letter are ``und`` with score 0, and never near.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        for batch in batches:
            langs, cosine = model.judge(np.array([ngrams(t.as_py()) for t in batch.column(text_col)]))
            yield [pa.array(langs, pa.string()), pa.array(cosine.astype("f8")), pa.array(cosine >= NEAR)]

    return with_columns(docs, compute, [T.StructField(lang_col, T.StringType()), T.StructField(score_col, T.DoubleType()),
                                        T.StructField(near_col, T.BooleanType())])
