"""Exact duplicates among whole texts, found by polynomial fingerprints and proved by comparison.

A fingerprint reads a text's bytes as the digits of a number, taken modulo two
primes.  The fingerprint of joined chunks follows from the chunks' own ones by
shifting the left one by the right one's length, so a text of any size is
hashed in chunks of bounded size.

Equal fingerprints only suggest equal texts.  The texts that share one are
compared chunk by chunk: of all chunks at the same place, the smallest and the
largest must be the same.  Tasks reduce their own texts to these two before
anything moves, so thousands of copies cost no more than one per task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.sources.lake import checkpointed

CHUNK = 1 << 16
PRIMES = (2**31 - 1, 2**31 - 19)
BASES = (911_382_323, 972_663_749)
# Most bits of the table that tells texts with a repeated fingerprint from most others: 64 MB in each worker.
MOST_BITS = 1 << 29

_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def _powers(base: int, prime: int) -> np.ndarray:
    powers = [1]
    for _ in range(CHUNK - 1):
        powers.append(powers[-1] * base % prime)
    return np.array(powers[::-1], dtype="u8")


_POWERS = [_powers(b, p) for b, p in zip(BASES, PRIMES)]


def normalized(text: bytes | None) -> bytes:
    """UTF-8 text with every run of ASCII white space as one space; NULL is empty."""
    text = (text or b"").translate(_SPACES)
    return re.sub(b"  +", b" ", text) if b"  " in text else text


def combine(left: tuple[int, ...], right: tuple[int, ...], right_length: int) -> tuple[int, ...]:
    """Fingerprint of two joined texts from their own fingerprints."""
    return tuple((a * pow(b, right_length, p) + c) % p for a, c, b, p in zip(left, right, BASES, PRIMES))


def fingerprint(text: bytes) -> tuple[int, ...]:
    whole = (0,) * len(PRIMES)
    for at in range(0, len(text), CHUNK):
        chunk = np.frombuffer(text, dtype="u1", count=min(CHUNK, len(text) - at), offset=at).astype("u8")
        own = tuple(int(np.dot(chunk, w[CHUNK - len(chunk):]) % p) for w, p in zip(_POWERS, PRIMES))
        whole = combine(whole, own, len(chunk)) if at else own
    return whole


def _key(text: bytes, bits: int) -> int:
    high, low = fingerprint(text)
    return (high << 31 | low) & ((1 << bits) - 1)


def _fingerprints(docs: DataFrame, id_col: str, text_col: str, bits: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [normalized(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([_key(t, bits) for t in texts], pa.int64()),
                 pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())],
                names=[id_col, "fingerprint", "n_bytes", "text_sha256"])

    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(read, T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType()),
        T.StructField("n_bytes", T.LongType()), T.StructField("text_sha256", T.StringType())]))


def table_size(repeated: int, most: int = MOST_BITS) -> int:
    """Bits of the table for so many repeated fingerprints: 16 to 32 for each, so that one in 16 other texts passes at most.

    Where ``most`` doesn't allow that many, more of them pass.  Each then moves
    once to be compared with nothing, as a join would have moved every text.
    """
    return min(most, 1 << max(16, (16 * repeated - 1).bit_length()))


def _bit_table(repeated: DataFrame, size: int) -> np.ndarray:
    """One bit for each repeated fingerprint, folded to ``size`` bits."""
    place = F.pmod(F.col("fingerprint"), F.lit(size))
    bit = F.expr("shiftleft(1L, int(pmod(fingerprint, 64)))")
    words = (repeated.select(F.floor(place / 64).alias("word"), bit.alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits"))).toArrow()
    table = np.zeros(size // 64, dtype="i8")
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return table


def passes(table: np.ndarray, key: int) -> bool:
    """Whether the table has the fingerprint's bit."""
    return bool(table[key % (64 * len(table)) // 64] >> (key % 64) & 1)


def _disputed(docs: DataFrame, text_col: str, table: np.ndarray, bits: int) -> DataFrame:
    """Fingerprints whose texts differ somewhere."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text in batch.column(0):
                text = normalized(text.as_py())
                key = _key(text, bits)
                if passes(table, key):
                    out += [(key, len(text), at, text[at:at + CHUNK]) for at in range(0, len(text), CHUNK)]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 4, kinds)],
                                             names=["fingerprint", "n_bytes", "at", "chunk"])

    chunks = docs.select(F.col(text_col).cast("binary")).mapInArrow(
        split, "fingerprint long, n_bytes long, at long, chunk binary")
    return (chunks.groupBy("fingerprint", "n_bytes", "at").agg(F.min("chunk").alias("least"), F.max("chunk").alias("most"))
            .where(F.col("least") != F.col("most")).select("fingerprint", "n_bytes").distinct())


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits: int = 62,
                 most_bits: int = MOST_BITS) -> DataFrame:
    """Each document's group of equal texts: ``keep_id, group_size, kept, text_sha256`` beside its id.

    Texts are equal if they are identical once each run of ASCII white space is
    one space; NULL counts as empty.  The smallest id of a group stays.  Rows
    that repeat an id with the same text are all counted and share its fate.
    ``bits`` shortens the fingerprint and ``most_bits`` bounds the table of
    repeated ones; fewer bits cost time, never correctness.
    """
    prints = checkpointed(_fingerprints(docs, id_col, text_col, bits))
    text = ["fingerprint", "n_bytes"]
    repeated = checkpointed(prints.groupBy(*text).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("fingerprint"))
    table = _bit_table(repeated, table_size(repeated.count(), most_bits))
    disputed = checkpointed(_disputed(docs, text_col, table, bits)).withColumn("_disputed", F.lit(True))
    # Where different texts share a fingerprint, their digests part them.
    part: Column = F.when(F.col("_disputed"), F.col("text_sha256")).otherwise("").alias("_part")
    parted = prints.join(disputed, text, "left").select(*prints.columns, part)
    # Written before the join, so that Spark can deal the rows of a very large group to several tasks.
    groups = checkpointed(parted.groupBy(*text, "_part")
                          .agg(F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1"))
    return (parted.join(groups, [*text, "_part"], "left")
            .withColumn("keep_id", F.coalesce("_first", id_col)).withColumn("group_size", F.coalesce("_rows", F.lit(1)))
            .select(id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
