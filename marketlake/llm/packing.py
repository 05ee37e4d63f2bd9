"""Best-fit packing of tokenized documents into training sequences of a fixed length.

Every document becomes its token ids and an end mark.  Longer documents than a
sequence are cut; then all pieces are packed so that few sequences are needed.

Lengths are whole numbers up to the sequence length, so documents of one
length are interchangeable.  They are numbered within their length by the
tasks that read them, and each round of the packing matches the longest
lengths left with the smallest gaps that hold them: the first ``k`` numbers of
the length take the ``k`` gaps, which then shrink.  Only the number of pieces
per length reaches the driver, and the matching that goes back is a list of
number ranges whose size depends on the sequence length, not on the data.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.batches import slices, with_columns
from marketlake.sources.lake import checkpointed

# How a byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space runs that the pattern, which looks back from their end, can't match.
_BLANK = re.compile(r"[^\S\x1c-\x1f]{100000,}")


@dataclass(frozen=True)
class Vocabulary:
    """Base64 byte strings and their ids, and the added tokens: strings that are one id wherever a text holds them."""

    pieces: dict[str, int]
    added: dict[str, int]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """A byte-level BPE in the ``tokenizers`` JSON format.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``
    names.  The file is read here, so executors need no copy of it.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = json.load(f)
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # The format writes printable bytes as themselves and the others as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return Vocabulary({base64.b64encode(bytes(byte[c] for c in token)).decode(): i
                       for token, i in spec["model"]["vocab"].items() if token not in added}, added)


@lru_cache(maxsize=2)
def _encoding(vocabulary: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): i for token, i in vocabulary}
    return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _ordinary_ids(text: str, encoding: tiktoken.Encoding) -> Iterator[list[int]]:
    """Ids of a text without added tokens.

    A very long run of white space is a piece of its own, but for its last
    character if a word follows, just as the pattern splits short ones.
    """
    at = 0
    for run in _BLANK.finditer(text):
        yield from map(encoding.encode_ordinary, slices(text[at:run.start()]))
        at = run.end() - (run.end() < len(text))
        yield encoding._encode_single_piece(text[run.start():at])
    yield from map(encoding.encode_ordinary, slices(text[at:]))


def _token_ids(text: str, encoding: tiktoken.Encoding, added: Mapping[str, int]) -> np.ndarray:
    """Ids of a whole text; the text between two added tokens is encoded by itself."""
    # Of two added tokens that start at one place, the longer one counts.
    marks = "|".join(map(re.escape, sorted(added, key=len, reverse=True)))
    parts = []
    for i, part in enumerate(re.split(f"({marks})", text) if marks else [text]):
        if i % 2:
            parts.append([added[part]])
        elif part:
            parts += _ordinary_ids(part, encoding)
    return np.concatenate([np.array(ids, dtype="<u4") for ids in [[], *parts]])


def cut_pieces(docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024, end_id: int = 2,
               keep_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole texts and cut those of more than ``capacity`` ids.

    One row per piece: the document's id, ``piece`` from 0, ``start`` (ids of
    the document before it), ``length`` and ``ids_crc32`` of the ids as
    little-endian 32-bit numbers; with ``keep_ids`` also the ids.  All pieces
    but the first are full.  A NULL or empty text is its end mark alone;
    an added token of the vocabulary in a text, such as ``<|endoftext|>``, is
    its single id.
    """
    items, added = tuple(vocabulary.pieces.items()), vocabulary.added
    fields = [T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
              T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
              T.StructField("ids_crc32", T.LongType())]
    if keep_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))
    names = [f.name for f in fields]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(items)
        for batch in batches:
            rows, piece, start, length, crc, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = np.append(_token_ids(text.as_py() or "", encoding, added), np.uint32(end_id))
                at, size = 0, len(tokens) % capacity or capacity
                while at < len(tokens):
                    own = tokens[at:at + size]
                    rows.append(row)
                    piece.append(0 if at == 0 else piece[-1] + 1)
                    start.append(at)
                    length.append(size)
                    crc.append(zlib.crc32(own.tobytes()))
                    if keep_ids:
                        ids.append(own.astype("i4"))
                    at, size = at + size, capacity
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            if keep_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(id_col, text_col).mapInArrow(cut, T.StructType(fields))


def match_lengths(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Best fit for ``counts[length]`` pieces of each length, longest first.

    Returns ``(position, pieces, sequence, offset)`` ranges.  A position counts
    all pieces from the longest to the shortest length; the ``i``-th piece of a
    range goes to sequence ``sequence + i`` at ``offset``.
    """
    matches, gaps, sizes = [], defaultdict(list), []
    position = sequences = 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not gaps[gap]:
                insort(sizes, gap)
            gaps[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            fit = bisect_left(sizes, length)
            if fit == len(sizes):
                opened = -(-left // (capacity // length))
                leave(capacity, sequences, opened)
                sequences += opened
                continue
            gap = sizes[fit]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                sizes.pop(fit)
            taken = min(n, left)
            matches.append((position, taken, first, capacity - gap))
            leave(gap, first + taken, n - taken)
            leave(gap - length, first, taken)
            position, left = position + taken, left - taken
    return matches


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Each row's task and its number among the task's rows of the same length."""
    seen: dict[int, int] = defaultdict(int)
    task = TaskContext.get().partitionId()
    for batch in batches:
        lengths = batch.column("length").to_numpy()
        order = np.argsort(lengths, kind="stable")
        values, first, n = np.unique(lengths[order], return_index=True, return_counts=True)
        numbers = np.empty(len(lengths), dtype="i8")
        numbers[order] = np.arange(len(lengths)) + np.repeat([seen[v] for v in values.tolist()] - first, n)
        for value, count in zip(values.tolist(), n.tolist()):
            seen[value] += count
        yield [pa.array(np.full(len(lengths), task, dtype="i8")), pa.array(numbers)]


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and an ``offset`` in it, by its ``length``.

    Lengths run from 1 to ``capacity``.  Sequences are filled without gaps from
    offset 0.  All other columns are kept; an empty table gives an empty one.
    """
    numbered = checkpointed(with_columns(pieces, _number, [T.StructField("_task", T.LongType()),
                                                           T.StructField("_number", T.LongType())]))
    runs = numbered.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_rows"))
    counts = {r["length"]: r["n"] for r in runs.groupBy("length").agg(F.sum("_rows").alias("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    matches = np.array(match_lengths(counts, capacity), dtype="i8").reshape(-1, 4)
    start, position = {}, 0
    for length in sorted(counts, reverse=True):
        start[length], position = position, position + counts[length]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            at = batch.column("_number").to_numpy() + np.array([start[n] for n in lengths.tolist()], dtype="i8")
            match = np.searchsorted(matches[:, 0], at, side="right") - 1
            yield [pa.array(matches[match, 2] + at - matches[match, 0]), pa.array(matches[match, 3])]

    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = runs.select("length", "_task", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    ranked = (numbered.join(before, ["length", "_task"])
              .withColumn("_number", F.col("_number") + F.col("_before")))
    placed = with_columns(ranked, place, [T.StructField("sequence_id", T.LongType()),
                                          T.StructField("offset", T.LongType())])
    return placed.select(*[c for c in pieces.columns if c not in ("sequence_id", "offset")], "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``ids``, from pieces cut with ``keep_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))
