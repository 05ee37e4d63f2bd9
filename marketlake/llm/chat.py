"""Chat conversations as training text with a loss mask.

A template is plain data: which role may follow which, which roles are learned
and how a turn is marked.  The roles drive a finite-state machine that accepts
or refuses each turn's place; every turn is formatted either way, so nothing is
lost before a caller decides what to do with refused conversations.

Conversations are streamed: their turns arrive in order in one task, and
neither writing nor reading holds more than one turn at a time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


@dataclass(frozen=True)
class Template:
    """Marks around a turn, the turn order as role -> roles that may follow ("" starts), and the learned roles.

    ``opening`` and ``closing`` begin with ``<|``.  Inside texts and roles that
    pair is written ``<\\|``, and each backslash already between the two
    characters is kept behind the added one, so reading back is exact.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    learned: frozenset[str] = frozenset({"assistant"})


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


_SEGMENT = [("turn", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("loss", pa.bool_()),
            ("in_order", pa.bool_())]


def format_conversations(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """Segments of every conversation: ``conv_id, turn, part, text, loss, in_order``.

    ``rows`` has ``conv_id, turn, role, text``.  Rows are ordered by ``turn``
    (NULL first), equal turns by role and text; repeated rows all count.  NULL
    texts and roles are empty, line breaks in roles become spaces.  ``turn`` in
    the result counts from 0.  Joining
    the texts of a conversation in order gives the training text; ``loss``
    marks the segments to learn, which hold a learned role's text and nothing
    else.  ``in_order`` is false where the state machine refuses the turn.
    """
    ordered = (rows.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, turn, state = object(), 0, ""
        for batch in batches:
            out: list[tuple] = []
            for conv, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if conv != current:
                    current, turn, state = conv, 0, ""
                role = role or ""
                in_order, state = role in template.follows.get(state, ()), role
                head = f"{template.opening}{escape(role).replace(chr(10), ' ')}\n"
                for part, (piece, loss) in enumerate(((head, False), (escape(text or ""), role in template.learned),
                                                      (template.closing, False))):
                    out.append((conv, turn, part, piece, loss, in_order))
                turn += 1
            columns = list(zip(*out)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.column(0).type), *(pa.array(c, t) for c, (_, t) in zip(columns[1:], _SEGMENT))],
                names=["conv_id", *(n for n, _ in _SEGMENT)])

    key = T.StructField("conv_id", rows.schema["conv_id"].dataType)
    return ordered.mapInArrow(write, T.StructType([
        key, T.StructField("turn", T.LongType()), T.StructField("part", T.IntegerType()),
        T.StructField("text", T.StringType()), T.StructField("loss", T.BooleanType()),
        T.StructField("in_order", T.BooleanType())]))


class _Reader:
    """Reads one conversation's training text back, turn by turn."""

    def __init__(self, template: Template):
        self.template, self.unread = template, ""
        self.turns = self.loss_chars = self.chars = 0
        self.in_order = True
        self.said, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, loss: bool, in_order: bool) -> None:
        self.chars += len(text)
        self.in_order &= in_order
        if loss:
            learned = unescape(text)
            self.loss_chars += len(learned)
            self.learned.update(learned.encode())
        self.unread += text
        while self.unread.endswith(self.template.closing):
            turn, _, self.unread = self.unread.partition(self.template.closing)
            role, _, said = turn.removeprefix(self.template.opening).partition("\n")
            self.said.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
            self.turns += 1


def read_back(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """What the formatted text of each conversation says, parsed from the text alone.

    ``segments`` comes straight from :func:`format_conversations`, whose order
    it needs.  Per conversation: ``n_turns``, ``turns_sha256`` (role, line
    break, text, line break for each turn), ``loss_chars`` and ``loss_sha256``
    of the unescaped text under the loss mask, ``formatted_chars`` and
    ``in_order``, true if every turn was accepted.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, reader, kind = None, None, None

        def result(done: list[tuple]) -> pa.RecordBatch:
            types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)

        def close() -> tuple:
            return (current, reader.turns, reader.said.hexdigest(), reader.loss_chars, reader.learned.hexdigest(),
                    reader.chars, reader.in_order)

        for batch in batches:
            kind, done = batch.column(0).type, []
            for conv, text, loss, in_order in zip(*(batch.column(i).to_pylist() for i in (0, 3, 4, 5))):
                if reader is None or conv != current:
                    if reader is not None:
                        done.append(close())
                    current, reader = conv, _Reader(template)
                reader.add(text, loss, in_order)
            if done:
                yield result(done)
        if reader is not None:
            yield result([close()])

    text, long = T.StringType(), T.LongType()
    return segments.mapInArrow(read, T.StructType([
        T.StructField("conv_id", segments.schema["conv_id"].dataType),
        *(T.StructField(n, t) for n, t in zip(names[1:], (long, text, long, text, long, T.BooleanType())))]))
