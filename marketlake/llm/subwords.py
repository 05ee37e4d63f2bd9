"""Encoding and decoding with a SentencePiece model through a table of distinct words.

When no piece of the model reaches across a word's leading space mark, a text's
ids are the ids of its marked words in order.  Words repeat, so each task keeps
a table of the words it has met, lets the library segment each new one once and
joins the stored ids back by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as model_format

from marketlake.llm.batches import slices, with_columns

MARK = "▁"
_MARKED_WORD = re.compile(" +[^ ]*")
# The table is emptied beyond this many words, which bounds a worker's memory and changes no result.
TABLE_WORDS = 250_000


def read_model(path: str | None = None) -> bytes:
    """A model file's content; ``path`` defaults to ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class WordTable:
    """Ids of texts, exactly as the library gives them for the whole text."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = model_format.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        self.by_word = (rules.name == "identity" and rules.add_dummy_prefix and rules.escape_whitespaces
                        and not rules.remove_extra_whitespaces and not spec.trainer_spec.treat_whitespace_as_suffix
                        and not any(re.search(f"[^{MARK}]{MARK}", p.piece) for p in spec.pieces))
        self.mark = self.library.piece_to_id(MARK)
        self.by_word = self.by_word and self.mark != self.library.unk_id()
        self.words: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit numbers."""
        if not text or not self.by_word:
            return np.array(self.library.encode(text, num_threads=1), dtype="<i4").tobytes()
        return b"".join(self._encode_part(part) for part in slices(" " + text.replace(MARK, " ")))

    def _encode_part(self, text: str) -> bytes:
        marked = _MARKED_WORD.findall(text)
        new = [w for w in set(marked) if w not in self.words]
        if new:
            if len(self.words) + len(new) > TABLE_WORDS:
                self.words.clear()
                new = list(set(marked))
            # The library puts one space mark before what it is given, unless that is nothing.
            for word, ids in zip(new, self.library.encode([w[1:] for w in new], num_threads=1)):
                self.words[word] = np.array(ids or [self.mark], dtype="<i4").tobytes()
        return b"".join(map(self.words.__getitem__, marked))


@lru_cache(maxsize=1)
def _table(model: bytes) -> WordTable:
    return WordTable(model)


def encode(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``ids``: the whole text's ids, without begin or end ids.

    NULL and empty texts have no ids.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        table = _table(model)
        for batch in batches:
            parts = [table.encode(text.as_py() or "") for text in batch.column(text_col)]
            ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype="i4")
            ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(parts))])
            yield [pa.ListArray.from_arrays(pa.array(ends), ids)]

    return with_columns(docs, compute, [T.StructField("ids", T.ArrayType(T.IntegerType()))])


def decode(encoded: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``: the text of its ids; NULL or no ids give an empty text."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        library = _table(model).library
        for batch in batches:
            yield [pa.array([library.decode((ids.values.to_numpy() if ids.is_valid else np.array([])).tolist())
                             for ids in batch.column(ids_col)], pa.string())]

    return with_columns(encoded, compute, [T.StructField("decoded", T.StringType())])
