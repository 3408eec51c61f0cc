"""Formatting conversations as training text, with a loss flag for every segment.

A template says how turns are marked, which roles are trained on, and which
role may follow which. A finite-state machine walks through the roles of each
conversation and emits its text as segments.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_BROKEN = "broken"


@dataclass(frozen=True)
class Template:
    """Markers around turns and conversations, and the allowed order of roles.

    ``turns`` maps each state to the roles allowed next and the state they lead
    to; a conversation is complete in one of the ``final`` states. Texts never
    contain a marker: a backslash is put before each place where one starts (an
    opening counts up to its role), and before every backslash. So a marker
    can't start with a backslash.
    """

    opening: str = "<turn {role}>\n"
    closing: str = "</turn>\n"
    end: str = "<end>\n"
    trained: frozenset[str] = frozenset({"assistant"})
    start: str = "start"
    final: frozenset[str] = frozenset({"answered"})
    turns: dict[str, dict[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "instructed", "user": "asked"},
            "instructed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )

    def __post_init__(self):
        markers = {m.strip() for m in (self.opening.split("{role}")[0], self.closing, self.end)} - {""}
        if any(marker[0] == "\\" for marker in markers):
            raise ValueError("a marker can't start with a backslash")
        starts = "|".join(f"(?={re.escape(marker)})" for marker in sorted(markers))
        object.__setattr__(self, "_escaped", re.compile(rf"(?=\\)|{starts}" if starts else r"(?=\\)"))

    def escape(self, text: str) -> str:
        return self._escaped.sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def role_of(self, opening: str) -> str:
        before, after = self.opening.split("{role}")
        return self.unescape(opening.removeprefix(before).removesuffix(after))

    def segments(self, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str, bool, bool]]:
        """Kind, text, loss flag, and whether the order of roles has been right so far."""
        state = self.start
        for role, text in turns:
            state = self.turns.get(state, {}).get(role, ORDER_BROKEN)
            in_order = state != ORDER_BROKEN
            yield "opening", self.opening.format(role=self.escape(role)), False, in_order
            yield "text", self.escape(text), role in self.trained, in_order
            yield "closing", self.closing, False, in_order
        yield "end", self.end, False, state in self.final


def format_conversations(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """The text of every conversation in segments.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by
    ``turn`` (NULL first), then role and text, and repeated rows stay. A NULL
    role or text is empty. Returns ``conv_id``, the segment's ``place``,
    ``kind``, ``text``, whether it counts for the ``loss``, and ``valid``: on
    the last segment of a conversation, whether its roles came in an allowed
    order and the conversation is complete. Conversations with a wrong order
    are formatted too, for the reader to keep or leave.

    A conversation is read and written turn by turn, never held as a whole.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        segments = (
            (conv_id, place, *segment)
            for conv_id, turns in groupby(rows, key=lambda row: row["conv_id"])
            for place, segment in enumerate(template.segments((t["role"] or "", t["text"] or "") for t in turns))
        )
        for part in batched(segments, 2000):
            yield pa.RecordBatch.from_arrays(_columns(part, schema), schema=schema)

    schema = pa.schema(
        [("conv_id", pa.int64()), ("place", pa.int64()), ("kind", pa.string()), ("text", pa.string()),
         ("loss", pa.bool_()), ("valid", pa.bool_())]
    )
    turns = conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
    in_order = turns.sortWithinPartitions("conv_id", "turn", "role", "text")
    return in_order.mapInArrow(emit, "conv_id long, place long, kind string, text string, loss boolean, valid boolean")


def _columns(rows: tuple[tuple, ...], schema: pa.Schema) -> list[pa.Array]:
    return [pa.array(values, kind.type) for values, kind in zip(zip(*rows), schema)]


def describe_formatted(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Reads formatted conversations back and digests them.

    Per conversation: ``n_turns``; ``turns_sha256`` over role, line break, text
    and line break of every turn; ``loss_chars`` and ``loss_sha256`` of the text
    that counts for the loss; ``formatted_chars`` of all segments; and ``valid``.
    Texts are unescaped first.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for part in batched((one(c, own) for c, own in groupby(rows, key=lambda row: row["conv_id"])), 2000):
            yield pa.RecordBatch.from_arrays(_columns(part, schema), schema=schema)

    def one(conv_id: int | None, segments: Iterable[dict]) -> tuple:
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = chars = 0
        valid = False
        for segment in segments:
            chars += len(segment["text"])
            valid = segment["valid"]
            if segment["kind"] == "opening":
                n_turns += 1
                turns.update(f"{template.role_of(segment['text'])}\n".encode())
            elif segment["kind"] == "text":
                text = template.unescape(segment["text"])
                turns.update(f"{text}\n".encode())
                if segment["loss"]:
                    loss_chars += len(text)
                    loss.update(text.encode())
        return conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, valid

    schema = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
         ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("valid", pa.bool_())]
    )
    in_order = segments.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return in_order.mapInArrow(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, valid boolean",
    )
