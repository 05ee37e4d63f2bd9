"""A toxicity score that sees through disguised words.

A writer who hides an insult sends it through a noisy channel: letters become
digits or marks, are repeated, or are spaced out.  Every token is a lattice of
what each of its characters may have stood for, with a price for each way to
write it; the cheapest path under a letter model of the corpus restores the
word.  The restored words are then weighed by how much more often labelled
toxic texts hold them than others do.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.batches import slices, with_columns
from marketlake.sources.lake import checkpointed

# Letters that digits and marks stand for.
LOOKS_LIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
# Prices, as negative logarithms, of what the channel does to a letter.
SWAPPED, DOUBLED, MASKED, ADDED, PARTED = 1.0, 6.0, 3.0, 7.0, 2.0
# Labelled documents that a model is fit on, at most about as many.
SAMPLE = 100_000
# How many toxic texts' worth of doubt each word starts with.
DOUBT = 3
# The letter model tells this many symbols apart; 0 is the border of a word.
SYMBOLS = 64
# Tokens are decoded in parts of this many characters.
PART = 64

# Marks around a word that say nothing; one or two @ or $ may be letters.
_EDGES = re.compile(r"^(?:[^\w@$]|_|[@$]{3,})+|(?:[^\w@$]|_|[@$]{3,})+$")
# Single characters with one space or mark between them, three or more in a row.
_SPACED = re.compile(r"(?<!\S)[\w@$!](?:[ ._*-][\w@$!]){2,}(?!\S)")
_PLAIN = re.compile(r"(?:([^\W\d_])(?!\1))+")


def _symbol(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27 + ord(letter) % 37 if letter.isalpha() else 0


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    return np.fromiter((_symbol(chr(c)) for c in range(0x110000)), dtype="u4", count=0x110000)


def letter_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Price of each letter after any two others, from all texts; flat, by ``(first * SYMBOLS + second) * SYMBOLS + third``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, dtype="i8")
        for batch in batches:
            for text in batch.column(0):
                for part in slices(text.as_py() or ""):
                    code = _symbols()[np.frombuffer(f"  {part.lower()} ".encode("utf-32-le", "replace"), dtype="<u4")]
                    total += np.bincount((code[:-2] * SYMBOLS + code[1:-1]) * SYMBOLS + code[2:], minlength=SYMBOLS**3)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    sums = docs.select(text_col).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(SYMBOLS**3)
    seen[sums.column("cell").to_numpy()] = sums.column("n").to_numpy()
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    # Each longer context leans on the shorter one as if it had seen that four times.
    for own in (seen.reshape(-1, SYMBOLS).sum(axis=0), seen.reshape(SYMBOLS, SYMBOLS, SYMBOLS).sum(axis=0), seen.reshape(SYMBOLS, SYMBOLS, SYMBOLS)):
        chance = (own + 4 * chance) / (own.sum(axis=-1, keepdims=True) + 4)
    return -np.log(chance).ravel()


def _meanings(char: str, before: str) -> list[tuple[str, float]]:
    """What a character of a disguised word may have stood for, and at what price; an empty text drops it."""
    if char.isalpha():
        return [(char, 0.0), ("", DOUBLED)] if char == before else [(char, 0.0)]
    if char in LOOKS_LIKE:
        return [*((c, SWAPPED) for c in LOOKS_LIKE[char]), ("", SWAPPED if char == before else ADDED)]
    if char == "*":
        return [*((c, MASKED) for c in "abcdefghijklmnopqrstuvwxyz"), ("", ADDED)]
    return [("", 0.0), (" ", PARTED)]


class Restorer:
    """Restores words under a letter model, remembering those it has met."""

    def __init__(self, prices: np.ndarray) -> None:
        self.prices = prices.tolist()
        self.known: dict[str, tuple[int, ...]] = {}

    def decode(self, token: str) -> str:
        """The cheapest reading of a token."""
        done = ""
        for at in range(0, len(token), PART):
            paths = {(0, 0): (0.0, "")}
            for before, char in zip(f"{token[at - 1:at] or ' '}{token[at:at + PART]}", token[at:at + PART]):
                reached: dict[tuple[int, int], tuple[float, str]] = {}
                for (a, b), (cost, text) in paths.items():
                    for letter, price in _meanings(char, before):
                        c = _symbol(letter) if letter else 0
                        key = (b, c) if letter else (a, b)
                        total = cost + price + (self.prices[(a * SYMBOLS + b) * SYMBOLS + c] if letter else 0)
                        if key not in reached or total < reached[key][0]:
                            reached[key] = total, text + letter
                paths = reached
            ends = ((cost + self.prices[(a * SYMBOLS + b) * SYMBOLS], text) for (a, b), (cost, text) in paths.items())
            done += min(ends)[1]
        return done

    def words(self, token: str) -> tuple[str, ...]:
        """The words that a token of a lower-case text stands for; numbers and bare marks stand for themselves."""
        bare = _EDGES.sub("", token)
        if _PLAIN.fullmatch(bare) or not any(map(str.isalpha, bare)):
            return (bare,) if bare else ()
        return tuple(self.decode(bare).split())

    def cells(self, text: str | None) -> set[int]:
        """Checksums of the distinct restored words of a whole text."""
        cells: set[int] = set()
        for part in slices(text or ""):
            low = part.lower()
            tokens = {*low.split(), *_SPACED.findall(low)}
            if len(self.known) > 500_000:
                self.known.clear()
            for token in tokens.difference(self.known):
                self.known[token] = tuple(zlib.crc32(w.encode("utf-8", "replace")) for w in self.words(token))
            cells.update(chain.from_iterable(map(self.known.__getitem__, tokens)))
        return cells


@dataclass(frozen=True)
class ToxicityModel:
    """Letter prices, how far each word (by checksum) speaks for a toxic text, and what follows for the text."""

    prices: np.ndarray
    cells: np.ndarray
    evidence: np.ndarray
    weights: np.ndarray

    def score(self, traits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(traits @ self.weights, -30, 30)))


def _traits(evidence: Sequence[float], words: int) -> list[float]:
    """The strongest word's evidence, that of the next four together, the number of words, and a constant."""
    top = sorted((e for e in evidence if e > 0), reverse=True)[:5]
    return [top[0] if top else 0.0, sum(top[1:]), np.log(max(words, 20)), 1.0]


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        bend = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(bend, x.T @ (y - p) - 0.1 * weights)
    return weights


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> ToxicityModel:
    """Learn letters from all texts and words from those that ``labels`` marks 0 or 1.

    With more than ``SAMPLE`` labels, about as many are picked by a hash of the
    id.  Unlabelled and NULL ones teach no words; a document that is labelled
    twice counts twice.  Without any label every score is close to 0.
    """
    prices = letter_model(docs, text_col)
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
    share = min(1.0, SAMPLE / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(prices)
        for batch in batches:
            cells = pa.array([list(restorer.cells(t.as_py())) for t in batch.column("text")], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), cells], names=["label", "cells"])

    # About SAMPLE ids and labels at most go to every task, so that no text has to move.
    rows = checkpointed(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "_id")
                        .select("label", "text").mapInArrow(restore, "label int, cells array<long>"))
    size, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    base = (toxic + 0.5) / (size + 1)
    usual = np.log(base / (1 - base))
    # Only words that toxic texts hold more often than others do are of use.
    counts = (rows.select("label", F.explode("cells").alias("cell")).groupBy("cell")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic"))
              .where(F.col("toxic") > F.col("n") * F.lit(base)).toArrow().sort_by("cell"))
    cells, n, hits = (counts.column(c).to_numpy() for c in ("cell", "n", "toxic"))

    def evidence(hits: np.ndarray, n: np.ndarray) -> np.ndarray:
        share = np.clip((hits + DOUBT * base) / (n + DOUBT), 1e-6, 1 - 1e-6)
        return np.log(share / (1 - share)) - usual

    # What a text itself taught doesn't count for it: the words' evidence for texts marked 0 and for those marked 1.
    others = [evidence(hits - label, n - 1) for label in (0, 1)]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [dict(zip(cells.tolist(), e.tolist())) for e in others]
        for batch in batches:
            traits = [_traits([known[label][c] for c in own if c in known[label]], len(own))
                      for label, own in zip(batch.column("label").to_pylist(), batch.column("cells").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(traits, pa.list_(pa.float64()))], names=["label", "traits"])

    seen = rows.mapInArrow(describe, "label int, traits array<double>").toArrow()
    x = np.array(seen.column("traits").to_pylist()).reshape(-1, 4)
    order = np.lexsort(x.T)
    weights = _logistic(x[order], seen.column("label").to_numpy()[order]) if toxic else np.array([0.0, 0.0, 0.0, -10.0])
    return ToxicityModel(prices, cells, evidence(hits, n), weights)


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", column: str = "score") -> DataFrame:
    """``docs`` with the chance, from 0 to 1, that each whole text is toxic; NULL and empty texts count as one."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        restorer, known = Restorer(model.prices), dict(zip(model.cells.tolist(), model.evidence.tolist()))
        for batch in batches:
            traits = []
            for text in batch.column(text_col):
                own = restorer.cells(text.as_py())
                traits.append(_traits([known[c] for c in own if c in known], len(own)))
            yield [pa.array(model.score(np.array(traits).reshape(-1, 4)))]

    return with_columns(docs, compute, [T.StructField(column, T.DoubleType())])
