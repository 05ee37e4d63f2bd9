"""Near duplicates by SimHash fingerprints, compared as vertical bit planes.

Fingerprints within a small Hamming distance must agree on some of a few parts
of their bits, so only fingerprints that share two parts are compared.  Inside
such a bucket the bits are stored by plane: one machine word holds the same bit
of 64 fingerprints.  Shifting the planes by ``k`` places lines every
fingerprint up with its ``k``-th neighbour, and a few bitwise counters add up 64
distances at once.  Words in which every distance has passed the radius are
given up before their remaining planes are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.neighbours import connected, deal_buckets, link_rows, merge_links, whole_units
from marketlake.sources.lake import checkpointed

BITS = 64
SEED = 42
_ALL = np.uint64(2**64 - 1)
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Majority bits of the hashes of all word shingles; 0 for a text without words."""
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    line, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), dtype="i8", count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest, ones, n = xxhash.xxh64_intdigest, np.zeros(BITS, dtype="i8"), len(words) - size + 1
    for at in range(0, n, 1 << 16):
        spans = zip(starts[at:min(n, at + (1 << 16))].tolist(), ends[at + size - 1:].tolist())
        hashes = np.array([digest(line[a:b], SEED) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and 64-bit ``fingerprint`` (as a signed number) of every whole text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], dtype="u8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view("i8"))], names=[id_col, "fingerprint"])

    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(read, T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())]))


def near_labels(prints: np.ndarray, unit: np.ndarray, radius: int) -> np.ndarray:
    """For each row, the first row reached from it by steps of at most ``radius`` differing bits inside its unit."""
    n, labels = len(prints), np.arange(len(prints))
    bits = np.unpackbits(prints.astype("<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little").T
    words = -(-n // 64) + 1
    planes = np.zeros((BITS, words * 8), dtype="u1")
    packed = np.packbits(bits, axis=1, bitorder="little")
    planes[:, :packed.shape[1]] = packed
    planes = planes.view("<u8")
    counters = radius.bit_length()
    # Counters start so far up that the distance after the radius overflows them.
    first = (1 << counters) - 1 - radius
    for shift in range(1, int(np.bincount(unit).max())):
        lanes = n - shift
        paired = np.zeros((words - 1) * 8, dtype="u1")
        same = np.packbits(unit[shift:] == unit[:-shift], bitorder="little")
        paired[:len(same)] = same
        beyond = ~paired.view("<u8")
        live = np.flatnonzero(beyond != _ALL)
        beyond = beyond[live]
        count = [np.full(len(live), _ALL if first >> c & 1 else 0, dtype="u8") for c in range(counters)]
        whole, part = divmod(shift, 64)
        for plane in range(BITS):
            if plane % 8 == 0:
                open_ = beyond != _ALL
                live, beyond, count = live[open_], beyond[open_], [c[open_] for c in count]
                if not len(live):
                    break
            own = planes[plane]
            moved = own[live + whole] >> np.uint64(part)
            if part:
                moved |= own[np.minimum(live + whole + 1, words - 1)] << np.uint64(64 - part)
            carry = own[live] ^ moved
            for c in count:
                c ^= carry
                carry &= ~c
            beyond |= carry
        if len(live):
            near = np.unpackbits((~beyond).view("u1").reshape(-1, 8), axis=1, bitorder="little")
            word, bit = np.nonzero(near)
            row = live[word] * 64 + bit
            row = row[row < lanes]
            merge_links(labels, row, row + shift)
    return labels


def group_near(prints: DataFrame, radius: int = 3, id_col: str = "doc_id", block_rows: int = 8192) -> DataFrame:
    """Documents linked by at most ``radius`` differing bits, directly or through others.

    Returns ``prints`` with ``component_id``, the smallest id that can be
    reached.  Equal fingerprints form one class first, however many there are.
    """
    prints = checkpointed(prints)
    classes = checkpointed(prints.groupBy("fingerprint").agg(F.min(id_col).alias("_first")))
    # Of radius + 2 parts, two at least are the same in both fingerprints.
    edges = np.linspace(0, BITS, radius + 3).astype(int).tolist()
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [int(np.array(a | b, dtype="u8").view("i8")) for a, b in combinations(parts, 2)]
    entries = classes.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])).alias("bucket"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, unit in whole_units(batches, "bucket"):
            own = table.column("fingerprint").to_numpy()
            yield pa.RecordBatch.from_arrays(link_rows(own, near_labels(own.view("u8"), unit, radius)), names=["a", "b"])

    found = deal_buckets(entries, "bucket", "fingerprint", block_rows).mapInArrow(compare, "a long, b long").distinct()
    groups = connected(found)
    # The groups are of fingerprints; their documents' smallest id names them.
    member = (classes.join(groups, classes["fingerprint"] == groups["node"], "left")
              .select("fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_group")))
    named = member.groupBy("_group").agg(F.min("_first").alias("component_id"))
    # Written before the join, so that Spark can deal the documents of a very common fingerprint to several tasks.
    names = checkpointed(member.join(named, "_group").select("fingerprint", "component_id"))
    return prints.join(names, "fingerprint").select(id_col, "fingerprint", "component_id")
