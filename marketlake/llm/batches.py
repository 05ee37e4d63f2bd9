"""Helpers shared by the operators that work on Arrow batches inside tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Rows that a task works on at a time; texts are long, so Spark's own batches are cut up.
ROWS = 1000
# A place where every tokenizer used here starts a new token: a space after a visible character.
_CUT = re.compile(r"\S(?= )")


def with_columns(df: DataFrame, compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence[pa.Array]]],
                 fields: Sequence[T.StructField]) -> DataFrame:
    """``df`` with new columns that ``compute`` yields batch by batch, in row order and without a shuffle.

    A column of ``df`` that has the name of a new one is replaced.
    """
    new = [f.name for f in fields]
    kept = T.StructType([f for f in df.schema.fields if f.name not in new])
    names = [*kept.names, *new]

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # ``compute`` reads one batch at a time, so the last one handed out is the one it answers for.
        current: list[pa.RecordBatch] = []

        def handed() -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, whole.num_rows, ROWS):
                    current[:] = [whole.slice(at, ROWS)]
                    yield current[0]

        for columns in compute(handed()):
            batch = current[0]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept.names), *columns], names=names)

    return df.mapInArrow(extend, T.StructType([*kept.fields, *fields]))


def slices(text: str, size: int = 1_000_000) -> Iterable[str]:
    """Consecutive parts of a text of at least ``size`` characters, cut only before a space that ends a word."""
    start = 0
    while len(text) - start > size:
        cut = _CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:] if start else text
